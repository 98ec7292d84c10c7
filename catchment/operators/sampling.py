"""Seeded, repeatable orders and group samples.

The random order is the MD5 of ``seed:key``, so it is the same on any engine, partitioning or rerun, and
needs no shuffle to compute. Sampling groups takes the groups whose smallest hash is lowest (a top-k over
one row per group) and a bounded head of each, so nothing is collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def seeded_hash(seed: int | str, *cols: Column) -> Column:
    """Lower-case hex MD5 of the seed and the values joined by ':'; nulls are skipped."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols]))


def sample_groups(df: DataFrame, group_col: str, order_key: Column, n_groups: int, per_group: int,
                  tie_break: Sequence[Column] = ()) -> DataFrame:
    """Rows of the first ``n_groups`` groups to appear in ``order_key`` order, at most ``per_group`` each.

    A group appears at its smallest key, so larger groups are likelier to be chosen. The chosen group list
    has at most ``n_groups`` rows, which bounds the broadcast semi-join.
    """
    keyed = df.withColumn("_order", order_key)
    firsts = keyed.groupBy(group_col).agg(F.min("_order").alias("_first"))
    chosen = firsts.orderBy(F.col("_first").asc(), F.col(group_col).asc_nulls_last()).limit(n_groups) \
        .select(group_col)
    picked = keyed.join(F.broadcast(chosen), on=group_col, how="left_semi")
    w = Window.partitionBy(group_col).orderBy(F.col("_order").asc(), *tie_break)
    return picked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_group) \
        .drop("_rn")
