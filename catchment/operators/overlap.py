"""How many points every two circles have in common.

Circles and points meet in regions of space. A task counts the points of its region that every two circles share, by a
product of matrices, and only these counts are shuffled: neither the pairs of circle and point nor lists of circles are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.geo import EARTH_RADIUS_M
from catchment.operators.radius import CUBE, deal_crowded, with_cube, with_reach

# Points of a region that one task compares with the region's circles.
_REGION_POINTS = 100_000
_ROWS, _COLUMNS = 1000, 4000  # circles and points of one matrix, which bound a task's memory
_UNSURE = 1e-12  # error of a cosine, below which the distance itself decides


def _unit(at: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(at.T)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _within(circles: np.ndarray, points: np.ndarray, radius_m: float) -> np.ndarray:
    """1 where a point lies within the radius of a circle's centre, else 0; one row per circle."""
    above = _unit(circles) @ _unit(points).T - math.cos(min(radius_m / EARTH_RADIUS_M, math.pi))
    inside = above >= 0
    i, j = np.nonzero(np.abs(above) < _UNSURE)
    (p, q), (r, s) = np.radians(circles[i].T), np.radians(points[j].T)
    a = np.sin((r - p) / 2) ** 2 + np.cos(p) * np.cos(r) * np.sin((s - q) / 2) ** 2
    inside[i, j] = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(1.0, a))) <= radius_m
    return inside.astype(np.float32)


def shared_points(circles: DataFrame, points: DataFrame, radius_m: float, id_col: str, point_id: str) -> DataFrame:
    """Points within the radius of both ``a`` and ``b``, for every two circles with such points.

    Returns ``a`` <= ``b`` and ``points``; where both are the same circle it is the number of its points. Ids are whole
    numbers, and each belongs to one place. Copies of a point count once.
    """
    size = 2.0 * radius_m
    row = lambda df, key, circle: df.select(F.col(key).cast("long").alias("id"), "latitude", "longitude", F.lit(circle).alias("circle"))
    reach = with_reach(row(circles, id_col, True), "latitude", "longitude", radius_m, size)
    placed = with_cube(row(points, point_id, False), "latitude", "longitude", size)
    reach, placed = deal_crowded(reach, placed, ["id"], _REGION_POINTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        ids, circle = rows["id"].to_numpy(), rows["circle"].to_numpy()
        at = np.stack([rows["latitude"].to_numpy(), rows["longitude"].to_numpy()], axis=1)
        (names, first), (_, one) = (np.unique(ids[kind], return_index=True) for kind in (circle, ~circle))
        centres, spots = at[circle][first], at[~circle][one]
        for i in range(0, len(names) if len(spots) else 0, _ROWS):
            for j in range(i, len(names), _ROWS):
                shared = np.zeros((len(names[i:i + _ROWS]), len(names[j:j + _ROWS])), np.int64)
                for k in range(0, len(spots), _COLUMNS):
                    some = spots[k:k + _COLUMNS]
                    left = _within(centres[i:i + _ROWS], some, radius_m)
                    right = left if i == j else _within(centres[j:j + _ROWS], some, radius_m)
                    shared += (left @ right.T).astype(np.int64)
                a, b = np.nonzero(np.triu(shared) if i == j else shared)
                yield pa.RecordBatch.from_arrays([pa.array(names[i + a]), pa.array(names[j + b]), pa.array(shared[a, b])], ["a", "b", "points"])

    counted = reach.unionByName(placed).groupBy(*CUBE, "_part").applyInArrow(count, "a long, b long, points long")
    # Two circles meet in few regions, so adding up before the shuffle would fill a task's memory for little.
    return counted.repartition("a", "b").groupBy("a", "b").agg(F.sum("points").alias("points"))
