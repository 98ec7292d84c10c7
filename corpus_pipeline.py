"""From raw documents to training batches: drop bad and toxic ones, keep one of each group of near copies, pack.

Each stage takes the documents that the one before kept and returns them with the columns of ``documents``; the
last returns each document's place in a batch. ``run`` writes every stage's result below the shared work folder
and reads it again, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.llm.jobs import KEEP_FROM
from catchment.llm.packing import pack_documents
from catchment.llm.quality import fit_quality, quality_score
from catchment.llm.similarity import similar_documents
from catchment.llm.toxicity import fit_toxicity, toxicity_score
from catchment.sources.storage import new_stage_path, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model) >= KEEP_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model) < KEEP_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id (one without an id only if none has one)."""
    # Ids may repeat, so a row is known by its id and a hash of its text.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = similar_documents(docs.select(key.alias("key"), "text"), id_col="key")
    judged = (groups.groupBy("key").agg((F.count("*") > 1).alias("repeated"), F.bool_or(F.expr("key = component_id")).alias("kept"))
              .checkpoint())
    # Texts are too large to shuffle them all. Keys to drop or that repeat are marked in a bitmap of 16 bits a key, 32 MB at
    # most, which every task gets. An unmarked text stays where it is; only the others are joined with their keys.
    bits = min(16 * judged.count(), 1 << 28) + 1
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(bits))
    marks = (judged.where("repeated or not kept").select(place("key").alias("_place")).groupBy(F.expr("_place div 32768").alias("_part"))
             .agg(F.bitmap_construct_agg(F.expr("_place % 32768")).alias("_marks")))
    byte = "cast(conv(hex(substring(_marks, cast(_place % 32768 div 8 as int) + 1, 1)), 16, 10) as int)"
    marked = (docs.withColumn("_place", place(key)).withColumn("_part", F.expr("_place div 32768")).join(F.broadcast(marks), "_part", "left")
              .withColumn("_marked", F.expr(f"_marks is not null and getbit({byte}, cast(_place % 8 as int)) = 1")).select(*docs.columns, "_marked"))
    kept = judged.where("kept").select(F.to_json("key").alias("_key"))
    unsure = (marked.where("_marked").withColumn("_key", F.to_json(key)).join(kept, "_key", "left_semi").dropDuplicates(["_key"]))
    return marked.where("not _marked").select(docs.columns).unionByName(unsure.select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in a padded training batch."""
    return pack_documents(docs)


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_stage_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
