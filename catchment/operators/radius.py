"""Radius join: every pair of an anchor point and a candidate point within a given distance.

A bare distance predicate makes Spark plan a nested-loop join. Here both sides get equi-join keys instead:
points are placed in Earth-centred x, y, z metres and space is cut into cubes. Each candidate falls into
exactly one cube; each anchor is listed in every cube on the surface that its ``radius`` reaches. A chord is never longer
than its arc, so every pair within ``radius`` shares a cube, and because a candidate has one cube no pair is
produced twice. The exact haversine filter then keeps the true pairs. This holds across the 180° meridian
and at the poles, where latitude/longitude grids break down.

Only the anchor side is replicated (to some ten cubes with the default size). A crowded cube's candidates are dealt
into parts, as many as their counted number asks for, and its anchors are listed once for each; other cubes stay whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.geo import EARTH_RADIUS_M, ecef, haversine_m

# Candidates of a cube that one task compares with the cube's anchors.
PART_POINTS = 1000
CUBE = ["_cx", "_cy", "_cz"]
# Extra margin, in metres, added to the anchor's box to absorb floating-point error in x, y, z.
_BOX_MARGIN_M = 1.0


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("bigint")


def _cell_range(v: Column, radius_m: float, size: float) -> Column:
    reach = radius_m + _BOX_MARGIN_M
    return F.sequence(_cell(v - F.lit(reach), size), _cell(v + F.lit(reach), size))


def with_cube(df: DataFrame, lat: str, lon: str, cube_m: float) -> DataFrame:
    """Add the cube (cx, cy, cz) that holds each point with non-null coordinates."""
    x, y, z = ecef(F.col(lat), F.col(lon))
    return (df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .withColumn("_cx", _cell(x, cube_m))
            .withColumn("_cy", _cell(y, cube_m))
            .withColumn("_cz", _cell(z, cube_m)))


def with_reach(df: DataFrame, lat: str, lon: str, radius_m: float, cube_m: float) -> DataFrame:
    """One row per point and cube that ``radius_m`` leads to, without cubes that the Earth's surface doesn't touch."""
    x, y, z = ecef(F.col(lat), F.col(lon))
    lows = [F.col(c) * F.lit(float(cube_m)) for c in ("_cx", "_cy", "_cz")]
    square = lambda values: sum((v * v for v in values[1:]), values[0] * values[0])
    gap = square([F.greatest(low - at, at - low - cube_m, F.lit(0.0)) for low, at in zip(lows, (x, y, z))])
    deep = square([F.greatest(low, -low - cube_m, F.lit(0.0)) for low in lows])
    high = square([F.greatest(F.abs(low), F.abs(low + cube_m)) for low in lows])
    return (df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .withColumn("_cx", F.explode(_cell_range(x, radius_m, cube_m)))
            .withColumn("_cy", F.explode(_cell_range(y, radius_m, cube_m)))
            .withColumn("_cz", F.explode(_cell_range(z, radius_m, cube_m)))
            .where((deep <= (EARTH_RADIUS_M + _BOX_MARGIN_M) ** 2) & (high >= (EARTH_RADIUS_M - _BOX_MARGIN_M) ** 2)
                   & (gap <= (radius_m + _BOX_MARGIN_M) ** 2)))


def deal_crowded(reach: DataFrame, placed: DataFrame, by: list[str], part_points: int) -> tuple[DataFrame, DataFrame]:
    """Add ``_part`` to anchors listed per cube and to points in their cubes.

    The points of a crowded cube are dealt by a hash of the columns ``by`` into parts of about ``part_points``, and its
    anchors are listed once for each part.
    """
    # Broadcast: crowded cubes are at most one for every part_points points, and at most as many as cover the Earth.
    crowded = F.broadcast(placed.groupBy(CUBE).agg((F.floor(F.count(F.lit(1)) / part_points) + 1).alias("_parts")).where("_parts > 1"))
    parts = F.coalesce("_parts", F.lit(1)).cast("bigint")
    reach = reach.join(crowded, CUBE, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("_parts")
    return reach, placed.join(crowded, CUBE, "left").withColumn("_part", F.pmod(F.xxhash64(*by), parts)).drop("_parts")


def radius_join(anchors: DataFrame, candidates: DataFrame, radius_m: float,
                anchor_lat: str = "latitude", anchor_lon: str = "longitude",
                cand_lat: str = "latitude", cand_lon: str = "longitude",
                distance_col: str = "distance_m", cube_m: float | None = None) -> DataFrame:
    """Inner join of anchors and candidates at haversine distance <= ``radius_m``, with the distance.

    Column names of the two sides must not collide, except for the coordinate names, which are taken
    from the candidate side in the output (prefix anchor coordinates beforehand to keep both).
    """
    size = float(cube_m or radius_m)
    a = with_reach(anchors.withColumnsRenamed({anchor_lat: "_alat", anchor_lon: "_alon"}),
                   "_alat", "_alon", radius_m, size)
    c = with_cube(candidates, cand_lat, cand_lon, size)
    a, c = deal_crowded(a, c, candidates.columns, PART_POINTS)
    # The hint keeps the join on these keys even where a side is small, so it never runs in the scan's few tasks.
    joined = a.hint("shuffle_hash").join(c, on=[*CUBE, "_part"], how="inner")
    dist = haversine_m(F.col("_alat"), F.col("_alon"), F.col(cand_lat), F.col(cand_lon))
    return (joined.withColumn(distance_col, dist)
            .where(F.col(distance_col) <= F.lit(radius_m))
            .drop("_cx", "_cy", "_cz", "_part", "_alat", "_alon"))


def cube_density(points: DataFrame, lat: str, lon: str, cube_m: float) -> DataFrame:
    """Count points per small cube, with the cube's centre of mass as latitude and longitude.

    The output has one row per occupied cube, so it is bounded by the area covered rather than by the
    number of points; it is the input for approximate radius counts.
    """
    x, y, z = ecef(F.col(lat), F.col(lon))
    cubes = (with_cube(points, lat, lon, cube_m)
             .groupBy("_cx", "_cy", "_cz")
             .agg(F.count(F.lit(1)).alias("points"),
                  F.avg(x).alias("_mx"), F.avg(y).alias("_my"), F.avg(z).alias("_mz")))
    # Back to latitude and longitude of the mass centre, projected onto the sphere.
    return cubes.select(
        "points",
        F.degrees(F.atan2(F.col("_mz"), F.sqrt(F.col("_mx") ** 2 + F.col("_my") ** 2))).alias("latitude"),
        F.degrees(F.atan2(F.col("_my"), F.col("_mx"))).alias("longitude"))
