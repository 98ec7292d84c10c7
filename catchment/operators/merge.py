"""Entity resolution and survivorship: attach places to listing rows and merge sources into one record.

Resolution is an equi-join on a normalised name key against an alias table reduced to its best candidate
per key, so the listing side is never replicated. Survivorship picks, per column, the first or last non-null
value in a (source rank, position) order with ``min`` and ``max`` over structs; both combine partially
before the shuffle, so a place with very many rows costs one small record per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.text import name_key


def best_alias_candidates(aliases: DataFrame, alias_col: str = "alias", place_col: str = "place_id",
                          rank_col: str = "match_rank") -> DataFrame:
    """One row per alias key: the candidate with the lowest rank, ties to the smallest place id.

    Repeated alias rows count once; candidates without a place id are ignored.
    """
    keyed = (aliases.where(F.col(place_col).isNotNull())
             .select(name_key(F.col(alias_col)).alias("name_key"), F.col(place_col), F.col(rank_col))
             .where(F.col("name_key").isNotNull()))
    best = keyed.groupBy("name_key").agg(
        F.min(F.struct(F.col(rank_col).isNull().alias("_no_rank"), F.col(rank_col), F.col(place_col)))
        .alias("_best"))
    return best.select("name_key", F.col("_best")[place_col].alias(place_col))


def resolve_names(rows: DataFrame, name_col: str, aliases: DataFrame, places: DataFrame | None = None,
                  place_col: str = "place_id", description_col: str = "description",
                  out_name_col: str = "normalize_name") -> DataFrame:
    """Attach the best candidate place, and its description when ``places`` is given, to every row.

    A null name or a name without candidates gets nulls; the row count never changes.
    """
    best = best_alias_candidates(aliases, place_col=place_col)
    keyed = rows.withColumn("_name_key", name_key(F.col(name_col)))
    resolved = keyed.join(best.withColumnRenamed("name_key", "_name_key"), on="_name_key", how="left") \
        .drop("_name_key")
    if places is None:
        return resolved
    described = places.select(F.col(place_col), F.col(description_col).alias(out_name_col))
    return resolved.join(described, on=place_col, how="left")


def attach_coordinates(rows: DataFrame, places: DataFrame, place_col: str = "place_id",
                       lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Left-join a place's coordinates; a null or unknown place gets nulls."""
    coords = places.select(place_col, lat_col, lon_col)
    return rows.join(coords, on=place_col, how="left")


def survivorship_merge(rows: DataFrame, key: str, rank_col: str, order_col: str,
                       first_cols: Sequence[str], last_cols: Sequence[str],
                       renames: Mapping[str, str] | None = None) -> DataFrame:
    """One row per key: ``first_cols`` take the first non-null value in (rank, order) order and
    ``last_cols`` the last non-null one. Rows with a null key are dropped."""
    renames = dict(renames or {})
    order = [F.col(rank_col), F.col(order_col)]

    def pick(col: str, agg) -> Column:
        value = F.col(col)
        ranked = F.when(value.isNotNull(), F.struct(*order, value.alias("_v")))
        return agg(ranked)["_v"].alias(renames.get(col, col))

    aggs = [pick(c, F.min) for c in first_cols] + [pick(c, F.max) for c in last_cols]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def ranked_survivors(rows: DataFrame, key: str, rank_col: str, order_col: str, first_cols: Sequence[str],
                     last_cols: Sequence[str]) -> DataFrame:
    """What ``survivorship_merge`` keeps, each value together with its source rank and position, so that rows of a
    later delivery can still be merged in (``merge_survivors``)."""
    def ranked(col: str) -> Column:
        return F.when(F.col(col).isNotNull(), F.struct(F.col(rank_col).alias("rank"), F.col(order_col).alias("position"),
                                                       F.col(col).alias("value")))

    aggs = [F.min(ranked(c)).alias(c) for c in first_cols] + [F.max(ranked(c)).alias(c) for c in last_cols]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def merge_survivors(known: DataFrame, further: DataFrame, key: str, first_cols: Sequence[str],
                    last_cols: Sequence[str]) -> DataFrame:
    """Survivors of both inputs together. Merging the same rows twice, or in another order, gives the same."""
    return (known.unionByName(further).groupBy(key)
            .agg(*[F.min(c).alias(c) for c in first_cols], *[F.max(c).alias(c) for c in last_cols]))


def survivor_values(survivors: DataFrame, key: str) -> DataFrame:
    """The bare values of ranked survivors."""
    return survivors.select(key, *[F.col(c)["value"].alias(c) for c in survivors.columns if c != key])
