"""Removing lines that many documents share, such as menus, notices and boilerplate.

Three scans, none of which shuffles a line's text. The first counts a hash of every line and keeps those that occur
often enough at all; the second finds the places of these lines and counts their documents exactly; the last takes
the lines out by their positions. Counts combine on each partition first, so a line that most documents hold costs
one row per partition.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"

# What ``drop_repeated_lines`` leaves of the table documents, as digests.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
shared AS (
  SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.last AS gone FROM keyed k LEFT JOIN shared s ON k.key = s.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Each document without the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at their ends and with A-Z as a-z; those shorter than ``min_chars`` code
    points then always stay. The document with the largest id keeps its copies. Returns one row per row of ``docs``:
    ``id_col``, ``text_col`` (the lines that stay), ``n_lines`` (before) and ``n_dropped``. A null text is an empty
    one, which is one empty line. Rows with the same id count as one document; rows without an id don't count and
    stay whole.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    key = F.btrim("line", F.lit(WHITE_SPACE))
    lines = (texts.where("id is not null")
             .select("id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
             .where(F.length(key) >= min_chars)
             .withColumn("key", F.translate(key, string.ascii_uppercase, string.ascii_lowercase))
             .select("id", "version", "at", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2")))
    # As many lines as documents are needed at least, so this drops most lines before documents are told apart.
    often = lines.groupBy("hash").count().where(F.col("count") >= min_docs).select("hash")
    repeated = lines.join(often, "hash").checkpoint()
    shared = (repeated.groupBy("hash", "hash2").agg(F.count_distinct("id").alias("n"), F.max("id").alias("last"))
              .where(F.col("n") >= min_docs).drop("n"))
    gone = (repeated.join(shared, ["hash", "hash2"]).where("id != last")
            .groupBy("id", "version").agg(F.sort_array(F.collect_set("at")).alias("gone")))
    # From positions to one flag per line, up to the last line that goes.
    since = F.concat(F.array(F.lit(-1)), F.slice("gone", 1, F.size("gone") - 1))
    flags = F.flatten(F.zip_with(since, "gone", lambda a, b: F.concat(F.array_repeat(F.lit(False), b - a - 1), F.array(F.lit(True)))))
    kept = F.array_join(F.zip_with(F.split("text", "\n", -1), flags, lambda line, goes: F.when(~F.coalesce(goes, F.lit(False)), line)), "\n")
    return (texts.withColumn("version", F.xxhash64("text")).join(gone, ["id", "version"], "left")
            .select(F.col("id").alias(id_col), F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias(text_col),
                    F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped")))
