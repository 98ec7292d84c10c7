"""Duplicate detection and removal on ordered rows.

Keys compare exactly and a null key is one value, as in ``GROUP BY``. Per-key facts (first position, count,
last row) are computed with a grouped aggregation, which Spark combines map-side before the shuffle, and then
joined back. A key holding a third of all rows therefore never lands whole in one window partition; the join
back is split by AQE's skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _join_back(df: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach per-key columns to every row, matching keys null-safely."""
    renamed = per_key.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                             *[c for c in per_key.columns if c not in keys])
    cond = [df[k].eqNullSafe(renamed[f"_key{i}"]) for i, k in enumerate(keys)]
    joined = df.join(renamed, on=cond, how="inner")
    return joined.drop(*[f"_key{i}" for i in range(len(keys))])


def duplicates_after_first(df: DataFrame, keys: Sequence[str], order_col: str,
                           first_col: str = "first_row_ord") -> DataFrame:
    """Rows whose key already occurred at a smaller position, with the key's first position."""
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias(first_col))
    return _join_back(df, firsts, keys).where(F.col(order_col) > F.col(first_col))


def duplicates_all(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Every row of a key that occurs more than once, with the key's row count."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
    return _join_back(df, counts, keys)


def dedup_keep_last(df: DataFrame, keys: Sequence[str], order_col: str | Column) -> DataFrame:
    """One row per key: the whole row at the largest position."""
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    cols = df.columns
    kept = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return kept.select(*[F.col("_row")[c].alias(c) for c in cols])


def head_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int,
                   rank_col: str = "rank") -> DataFrame:
    """The first n rows of each group in the given order, numbered from 1.

    A filter on ``row_number`` lets Spark insert a per-partition group limit before the shuffle, so at most
    n rows per group and input partition are exchanged however large a group is.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def distinct_entities(df: DataFrame, keys: Sequence[str], id_col: str, count_col: str = "n_listings",
                      min_id_col: str = "min_business_id") -> DataFrame:
    """Count rows per distinct complete key; keys with a null part are dropped."""
    complete = reduce(and_, (F.col(k).isNotNull() for k in keys))
    return (df.where(complete)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_col), F.min(id_col).alias(min_id_col)))
