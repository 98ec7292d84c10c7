"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W


def held_out(id_col: str | Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part kept for testing: the CRC-32 of its id as text, modulo ``parts``.
    False where the id is null."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int,
                   leave_out: tuple[int, int] | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``text``, ``label`` and ``weight`` of at most ``per_label`` ids of each label, chosen evenly by a hash.

    The weight is the number of labelled ids that each chosen one stands for. Ids with a null or contradicting label are left out, and so is the part that ``leave_out`` = (parts, part)
    keeps for testing. Only the sample's ids are sent to every executor, so the texts are not shuffled.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("label"), F.max(label_col).alias("_top"))
             .where("label = _top"))
    if leave_out:
        known = known.where(~held_out("_id", *leave_out))
    order = W.Window.partitionBy("label").orderBy(F.xxhash64("_id"), "_id")
    sizes = known.groupBy("label").agg((F.count("*") / F.least(F.count("*"), F.lit(per_label))).alias("weight"))
    chosen = (known.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label)
              .join(F.broadcast(sizes), "label").select("_id", F.col("label").cast("double"), "weight"))
    return (docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "_id").select("text", "label", "weight"))

