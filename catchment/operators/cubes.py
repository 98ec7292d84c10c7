"""Answers about the points around an anchor, from counts per small cube instead of pairs.

Points lie in cubes of Earth-centred space (see ``radius``). A cube's corners bound its distance from an anchor, so a
cube can lie wholly inside the anchor's circle, outside it, or across its edge. Points of an inner cube are counted
without being looked at, and only those of crossing cubes are measured. The nearest points are found the same way: the
counts tell within which distance enough points lie, before any pair is formed, and crowded cubes are divided until
few points are left to measure. The work per anchor therefore does not grow with the number of points in a city.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.geo import EARTH_RADIUS_M, ecef, haversine_m
from catchment.operators.dedup import head_per_group
from catchment.operators.radius import CUBE, with_cube, with_reach
from catchment.session import ensure_checkpoint_dir

_CELL = ["_rx", "_ry", "_rz"]  # a cube as large as the radius, which holds whole small cubes
_MARGIN_M = 1.0  # absorbs floating-point error and ties of rounded distances
_SMALLEST_M = 10.0
_PARTS = 4  # a crowded cube is divided into parts so many times narrower


def chord_m(arc_m: float) -> float:
    """Length of the straight line between two points ``arc_m`` apart on the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def _bounds(size: float) -> tuple[Column, Column]:
    """Shortest and longest straight line from (_x, _y, _z) to the points of a cube."""
    near, far = [], []
    for at, c in zip(("_x", "_y", "_z"), CUBE):
        below, above = F.col(c) * size - F.col(at), F.col(at) - (F.col(c) + 1) * size
        near.append(F.greatest(below, above, F.lit(0.0)) ** 2)
        far.append(F.greatest(-below, -above) ** 2)
    return F.sqrt(sum(near[1:], near[0])), F.sqrt(sum(far[1:], far[0]))


def _divided(cubes: DataFrame, parts: int, into: list[str]) -> DataFrame:
    """Add the larger cube, ``parts`` times as wide, that holds each cube."""
    return cubes.withColumns({name: F.floor(F.col(c) / parts) for c, name in zip(CUBE, into)})


def cubes_near(anchors: DataFrame, cubes: DataFrame, radius_m: float, parts: int, lat: str = "latitude",
               lon: str = "longitude") -> DataFrame:
    """Anchors with every cube, ``radius_m / parts`` wide, that reaches into their circle.

    Adds the shortest and longest straight line to the cube, ``_near`` and ``_far``, and whether it lies wholly
    ``_inside``. ``cubes`` has one row per cube, so anchors meet as many rows as the circle has occupied cubes.
    """
    x, y, z = ecef(F.col(lat), F.col(lon))
    cells = with_reach(anchors, lat, lon, radius_m, radius_m).withColumnsRenamed(dict(zip(CUBE, _CELL)))
    near, far = _bounds(radius_m / parts)
    # x, y and z follow the join, so the anchors are shuffled without them, and once for all readers.
    return (cells.join(_divided(cubes, parts, _CELL), _CELL).drop(*_CELL).withColumns({"_x": x, "_y": y, "_z": z})
            .withColumn("_near", near).where(F.col("_near") <= chord_m(radius_m) + _MARGIN_M)
            .withColumn("_far", far).withColumn("_inside", F.col("_far") <= chord_m(radius_m) - _MARGIN_M))


def _counts(points: DataFrame, size: float, sums: Sequence[str] = (), groups: Sequence[str] = ()) -> DataFrame:
    return (with_cube(points, "latitude", "longitude", size).groupBy(*CUBE, *groups)
            .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in sums]))


def _measured(near: DataFrame, points: DataFrame, size: float, lat: str, lon: str, groups: Sequence[str] = ()) -> DataFrame:
    """Anchors with the points of their cubes, and the distance."""
    return (near.join(with_cube(points, "latitude", "longitude", size), [*CUBE, *groups])
            .withColumn("distance_m", haversine_m(F.col(lat), F.col(lon), F.col("latitude"), F.col("longitude"))))


def _anchors(anchors: DataFrame, id_col: str) -> DataFrame:
    return anchors.select(id_col, F.col("latitude").alias("_alat"), F.col("longitude").alias("_alon"))


def count_within(anchors: DataFrame, points: DataFrame, radius_m: float, id_col: str, sums: Sequence[str] = (),
                 parts: int = 8) -> DataFrame:
    """How many points lie within ``radius_m`` of each anchor, and the sums of their columns ``sums``.

    Returns ``id_col``, ``points`` and the sums; anchors without any point are missing. Both inputs have ``latitude``
    and ``longitude``.
    """
    size = radius_m / parts
    points = points.select("latitude", "longitude", *sums)
    near = cubes_near(_anchors(anchors, id_col), _counts(points, size, sums), radius_m, parts, "_alat", "_alon")
    crossing = _measured(near.where("not _inside").drop(*sums), points, size, "_alat", "_alon").where(F.col("distance_m") <= radius_m)
    return (near.where("_inside").select(id_col, "_n", *sums)
            .unionByName(crossing.select(id_col, F.lit(1).cast("long").alias("_n"), *sums))
            .groupBy(id_col).agg(F.sum("_n").alias("points"), *[F.sum(c).alias(c) for c in sums]))


def any_within(anchors: DataFrame, points: DataFrame, radius_m: float, id_col: str, parts: int = 8,
               groups: Sequence[str] = ()) -> DataFrame:
    """The ids of anchors with a point within ``radius_m``. Only anchors without an inner cube have points measured.

    With ``groups``, columns of the points, it returns every distinct id and group that are so near. Anchors may share
    an id: one of them is enough.
    """
    size, found = radius_m / parts, [id_col, *groups]
    points = points.select("latitude", "longitude", *groups)
    near = cubes_near(_anchors(anchors, id_col), _counts(points, size, groups=groups), radius_m, parts, "_alat", "_alon")
    sure = near.where("_inside").select(found).distinct()
    unsure = near.where("not _inside").join(sure, found, "left_anti")
    measured = _measured(unsure, points, size, "_alat", "_alon", groups).where(F.col("distance_m") <= radius_m)
    return sure.unionByName(measured.select(found).distinct())


def _cells(spots: DataFrame, radius_m: float, crowd: int) -> tuple[DataFrame, int, bool]:
    """Cubes of different width that together hold all ``spots``, none with more than ``crowd`` points.

    The widest are as wide as the radius. A crowded cube is replaced by its parts, a quarter as wide, as long as those
    aren't too small. Also returns the number of widths, and whether a smallest cube is still crowded.
    """
    found, level, inside = [], 0, spots
    while True:
        size = radius_m / _PARTS ** level
        # The ids are fixed by the checkpoint. A partition's ids leave room for the levels.
        counted = (with_cube(inside, "latitude", "longitude", size).groupBy(CUBE).agg(F.sum("_n").alias("_n"))
                   .withColumns({"_level": F.lit(level), "_cell": F.monotonically_increasing_id() * 16 + level}).checkpoint())
        full, level = counted.where(F.col("_n") > crowd).select(CUBE), level + 1
        crowded = not full.isEmpty()
        if not crowded or size / _PARTS < _SMALLEST_M:
            return reduce(DataFrame.unionByName, found, counted), level, crowded
        found.append(counted.where(F.col("_n") <= crowd))
        # Broadcast: crowded cubes are at most one for every ``crowd`` points.
        inside = with_cube(spots, "latitude", "longitude", size).join(F.broadcast(full), CUBE, "left_semi").drop(*CUBE)


def _placed(df: DataFrame, cells: DataFrame, levels: int, radius_m: float, lat: str, lon: str) -> DataFrame:
    """Add the one cell that holds each row. Cells are far fewer than points, so they are broadcast."""
    at = ecef(F.col(lat), F.col(lon))
    cubes = [F.struct(F.lit(level).alias("_level"), *[F.floor(v / F.lit(radius_m / _PARTS ** level)).cast("bigint").alias(c)
                                                      for v, c in zip(at, CUBE)]) for level in range(levels)]
    located = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return located.select("*", F.inline(F.array(*cubes))).join(F.broadcast(cells.drop("_n")), ["_level", *CUBE])


def nearest_candidates(anchors: DataFrame, points: DataFrame, radius_m: float, k: int, id_col: str, tie_col: str,
                       crowd: int = 500) -> DataFrame:
    """Pairs of anchor and point, with ``distance_m``, that hold the ``k`` nearest points within ``radius_m`` of each
    anchor and few others.

    Space is cut into cells of at most ``crowd`` points, small ones where points are dense. An anchor first looks into its
    own cell: the ``k``-th point there tells how far the nearest can be. It then visits only the cells within that
    distance and takes at most ``k`` points from each. Every point is thus shuffled once, whatever the number of anchors.
    Points at one and the same place can't be divided; of those only the first ``k`` by ``tie_col`` are compared.
    """
    ensure_checkpoint_dir(anchors.sparkSession)
    crowd, known = max(crowd, k), _anchors(anchors, id_col)
    spots = (points.select("latitude", "longitude", F.lit(1).alias("_n"))
             .unionByName(anchors.select("latitude", "longitude", F.lit(0).alias("_n"))))
    cells, levels, crowded = _cells(spots, radius_m, crowd)
    placed = _placed(points, cells.withColumn("_full", F.col("_n") > crowd), levels, radius_m, "latitude", "longitude")
    if crowded:
        # Only the few cells that couldn't be divided pay for the ranking; other points go straight to their cell.
        first = head_per_group(placed.where("_full"), ["latitude", "longitude"], [tie_col], k, rank_col="_place").drop("_place")
        placed = placed.where("not _full").unionByName(first)
    stored = (placed.repartition("_cell").groupBy("_cell")
              .agg(F.collect_list(F.struct(*points.columns)).alias("_points")))
    metres = lambda p: haversine_m(F.col("_alat"), F.col("_alon"), p["latitude"], p["longitude"])
    x, y, z = ecef(F.col("_alat"), F.col("_alon"))

    # The cube around a cell was crowded, so it holds k points too, should the cell itself have fewer.
    _, far = _bounds(radius_m / F.pow(F.lit(float(_PARTS)), F.col("_level")))
    around = 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), far / (2 * EARTH_RADIUS_M)))
    own = (_placed(known, cells, levels, radius_m, "_alat", "_alon").withColumns({"_x": x, "_y": y, "_z": z, "_level": F.col("_level") - 1})
           .withColumns({c: F.floor(F.col(c) / _PARTS) for c in CUBE}).withColumn("_around", F.when(F.col("_level") >= 0, around))
           .select(id_col, "_alat", "_alon", "_around", "_cell"))
    kth = F.get(F.array_sort(F.transform("_points", metres)), F.lit(k - 1))
    reach = F.least(F.lit(float(radius_m)), F.col("_around") + _MARGIN_M, kth + _MARGIN_M)
    reaching = own.join(stored, "_cell", "left").select(id_col, "_alat", "_alon", reach.alias("_reach"))

    near, _ = _bounds(radius_m / F.pow(F.lit(float(_PARTS)), F.col("_level")))
    widest = {name: F.floor(F.col(c) / F.pow(F.lit(float(_PARTS)), F.col("_level"))) for c, name in zip(CUBE, _CELL)}
    visits = (with_reach(reaching, "_alat", "_alon", F.col("_reach"), radius_m).withColumnsRenamed(dict(zip(CUBE, _CELL)))
              .join(F.broadcast(cells.where("_n > 0").drop("_n").withColumns(widest)), _CELL).withColumns({"_x": x, "_y": y, "_z": z})
              .where(near <= F.col("_reach") + _MARGIN_M).select(id_col, "_alat", "_alon", "_reach", "_cell"))
    measured = F.transform("_points", lambda p: F.struct(metres(p).alias("distance_m"), p.alias("point")))
    within = F.filter(measured, lambda m: (m["distance_m"] <= radius_m) & (m["distance_m"] <= F.col("_reach")))
    ranked = F.array_sort(F.transform(within, lambda m: F.struct(
        F.round(m["distance_m"], 3).alias("rounded"), m["point"][tie_col].alias("tie"), m["distance_m"].alias("distance_m"), m["point"].alias("point"))))
    return (visits.join(stored, "_cell").select(id_col, F.inline(F.slice(ranked, 1, k)))
            .select(id_col, *[F.col("point")[c].alias(c) for c in points.columns], "distance_m"))


def anchors_around(points: DataFrame, anchors: DataFrame, radius_m: float, point_id: str, anchor_id: str, value_col: str,
                   parts: int = 8) -> DataFrame:
    """The search seen from the points: how many anchors lie within ``radius_m`` of each, and the nearest of them.

    Returns every point once: ``point_id``, ``anchors``, ``total`` (the sum of the anchors' ``value_col``, null if none is
    known), ``nearest`` (an ``anchor_id``; ties of distances rounded to millimetres go to the smaller one) and
    ``nearest_m``. Anchors whose circle holds a point's whole cube are counted per cube; a point measures only the
    others, and those that can be the nearest.
    """
    size = radius_m / parts
    located = points.select(point_id, "latitude", "longitude")
    known = anchors.select(anchor_id, F.col(value_col).alias("_value"), F.col("latitude").alias("_alat"), F.col("longitude").alias("_alon"))
    near = cubes_near(known, _counts(located, size).drop("_n"), radius_m, parts, "_alat", "_alon")
    whole = near.groupBy(CUBE).agg(F.min("_far").alias("_reach"), F.count_if("_inside").alias("_whole"),
                                   F.sum(F.when(F.col("_inside"), F.col("_value"))).alias("_whole_total"))
    some = near.join(whole, CUBE).where(~F.col("_inside") | (F.col("_near") <= F.col("_reach") + _MARGIN_M))
    pairs = _measured(some, located, size, "_alat", "_alon").where(F.col("distance_m") <= radius_m)
    order = F.struct(F.round("distance_m", 3).alias("rounded"), F.col(anchor_id).alias("nearest"), F.col("distance_m").alias("nearest_m"))
    crossing = ~F.col("_inside")
    found = pairs.groupBy(point_id).agg(
        (F.first("_whole") + F.count_if(crossing)).alias("anchors"), F.first("_whole_total").alias("_whole_total"),
        F.sum(F.when(crossing, F.col("_value"))).alias("_total"), F.min(order).alias("_nearest"))
    total = F.coalesce(F.col("_whole_total") + F.col("_total"), "_whole_total", "_total")
    return (points.select(point_id).join(found, point_id, "left")
            .select(point_id, F.coalesce("anchors", F.lit(0)).cast("long").alias("anchors"), total.alias("total"),
                    "_nearest.nearest", "_nearest.nearest_m"))
