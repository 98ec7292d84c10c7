"""Tables behind maps and charts: labelled points and circles, density cells, shared points, chart series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def point_layer(df: DataFrame, layer: str, id_col: str, label_col: str, lat: str = "latitude",
                lon: str = "longitude", radius_m: float | None = None,
                require_label: bool = False) -> DataFrame:
    """One map feature per row with coordinates: (layer, source_id, label, latitude, longitude, radius_m)."""
    keep = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    if require_label:
        keep = keep & F.col(label_col).isNotNull()
    return df.where(keep).select(
        F.lit(layer).alias("layer"), F.col(id_col).cast("bigint").alias("source_id"),
        F.col(label_col).alias("label"), F.col(lat).alias("latitude"), F.col(lon).alias("longitude"),
        F.lit(radius_m).cast("double").alias("radius_m"))


def density_grid(points: DataFrame, cell_deg: float, lat: str = "latitude", lon: str = "longitude",
                 count_col: str = "shops") -> DataFrame:
    """Number of points per latitude/longitude cell of ``cell_deg`` degrees; empty cells are absent."""
    return (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .groupBy(F.floor(F.col(lat) / F.lit(cell_deg)).cast("bigint").alias("cell_lat"),
                     F.floor(F.col(lon) / F.lit(cell_deg)).cast("bigint").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias(count_col)))


def shared_points(pairs: DataFrame, point_col: str, anchor_col: str, out_col: str) -> DataFrame:
    """Points paired with more than one distinct anchor, with that number."""
    return (pairs.groupBy(point_col).agg(F.count_distinct(anchor_col).alias(out_col))
            .where(F.col(out_col) > 1))


def chart_series(points: DataFrame, series: Mapping[str, tuple[str, Mapping[str, tuple[float | None,
                                                                                     float | None]]]],
                 analysis_col: str = "analysis", x: str = "x", y: str = "y") -> DataFrame:
    """Label points of several analyses as chart series with an in-view flag.

    ``series`` maps a series name to (analysis, limits), where limits maps 'x' or 'y' to an inclusive
    (low, high) range with None for an open end. Limits only set the flag; every point is kept.
    """
    choices = []
    for name, (analysis, limits) in series.items():
        flag: Column = F.lit(True)
        for axis, (low, high) in limits.items():
            v = F.col(x) if axis == "x" else F.col(y)
            if low is not None:
                flag = flag & (v >= F.lit(low))
            if high is not None:
                flag = flag & (v <= F.lit(high))
        choice = F.struct(F.lit(name).alias("series"), F.coalesce(flag, F.lit(False)).alias("in_view"))
        choices.append(F.when(F.col(analysis_col) == analysis, choice))
    # One pass: each point is repeated for the series that show its analysis.
    return (points.select(F.explode(F.array_compact(F.array(*choices))).alias("_s"), F.col(x).alias("x"), F.col(y).alias("y"))
            .select("_s.series", "x", "y", "_s.in_view"))
