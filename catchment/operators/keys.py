"""Gapless ordered ids and first-appearance dictionaries.

A ``row_number`` over an unpartitioned window would move every row into one task. Instead rows are
range-partitioned and sorted on the ordering, each row records its partition and its position inside it,
and the result is checkpointed so the sampled range boundaries are fixed. Per-partition counts (one number
per partition, so bounded by the partition count rather than the data) give each partition's offset, and a
row's id is its offset plus its position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


@dataclass(frozen=True)
class Numbered:
    """Rows with their ids, and how many rows there are."""

    frame: DataFrame
    count: int


def number_rows(df: DataFrame, order: Sequence[Column], id_col: str, partitions: int | None = None) -> Numbered:
    """Number rows 1..n in the given total order, without gaps and without a single-task window.

    ``order`` must be a total order (add a unique tie-breaker) for the ids to be repeatable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = {r["_part"]: r["_n"] for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()}
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                             F.col("_part") + 1)
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS)
    numbered = (tagged.withColumn(id_col, offset_of + position + 1)
                .drop("_part", "_mono"))
    return Numbered(numbered, running)


def encode_first_appearance(df: DataFrame, value_cols: Sequence[str], order_col: str, id_col: str,
                            partitions: int | None = None) -> Numbered:
    """Number the distinct values 1..n in order of their first appearance; null is one value."""
    firsts = df.groupBy(*value_cols).agg(F.min(order_col).alias("_first"))
    numbered = number_rows(firsts, [F.col("_first").asc_nulls_last()], id_col, partitions)
    return Numbered(numbered.frame.drop("_first"), numbered.count)


def extend_keys(known: DataFrame, values: DataFrame, value_cols: Sequence[str], order: Sequence[Column],
                id_col: str) -> DataFrame:
    """Ids for all values: those in ``known`` keep theirs, and the others get the next ones in the given order.

    ``known`` holds ``id_col`` and ``value_cols``; null is a value like any other. Known values stay even where
    ``values`` lacks them.
    """
    old = known.select(*[F.col(c).alias(f"_known_{c}") for c in value_cols])
    same = [values[c].eqNullSafe(old[f"_known_{c}"]) for c in value_cols]
    top = known.agg(F.max(id_col)).first()[0] or 0
    further = number_rows(values.join(old, same, "left_anti"), order, "_n").frame
    return (known.select(F.col(id_col).cast("bigint"), *value_cols)
            .unionByName(further.select((F.col("_n") + top).alias(id_col), *value_cols)))
