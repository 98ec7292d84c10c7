"""What became of every listing row on its way into the college snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.operators.merge import ranked_survivors, resolve_names
from catchment.plans import study as S
from catchment.plans.study_jobs import raw_tables
from catchment.plans.study_sql import COLLEGE_SNAPSHOT_CTES, MERGE_ORDER, with_ctes

FIRST, LAST = ["college_city", "enrollment", "year_founded"], ["url", "tuition"]

_PICKED = ", ".join(f"{{'field': '{c}', 'position': {pick}({MERGE_ORDER}) FILTER (WHERE {c} IS NOT NULL)}}"
                    for pick, columns in (("min", FIRST), ("max", LAST)) for c in columns)

TRACE_LISTING_ROWS_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, f"""
picked AS (SELECT place_id, unnest([{_PICKED}], recursive := true) FROM resolved GROUP BY place_id),
used AS (SELECT position, list_sort(list(field)) AS used FROM picked WHERE position IS NOT NULL GROUP BY position),
every_row AS (
  SELECT 'wiki' AS source, 1 AS source_rank, row_ord FROM wiki_rows
  UNION ALL SELECT 'directory', 2, row_ord FROM directory_rows),
placed AS (SELECT source_rank, row_ord, place_id FROM resolved),
kept AS (SELECT source_rank, row_ord, true AS kept FROM listing)
""") + f"""
SELECT source, row_ord, CASE WHEN kept IS NULL THEN 'repeated' WHEN place_id IS NULL THEN 'unresolved' ELSE 'merged' END AS outcome,
       place_id, coalesce(used, []) AS used
FROM every_row LEFT JOIN kept USING (source_rank, row_ord) LEFT JOIN placed USING (source_rank, row_ord)
LEFT JOIN used ON position = {MERGE_ORDER}"""


def trace_listing_rows(wiki: DataFrame, directory: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per listing row: ``source``, ``row_ord``, ``outcome``, ``place_id`` and ``used``.

    ``outcome`` is ``repeated`` for a directory row whose exact name comes again later, ``unresolved`` for a name without
    a place, else ``merged``. ``used`` lists the columns whose value the merged record took from this row.
    """
    rows = resolve_names(S.listing_rows(wiki, directory), "college_name", aliases)
    winners = ranked_survivors(rows, "place_id", "source_rank", "row_ord", FIRST, LAST)
    taken = winners.select(F.inline(F.array(*[
        F.struct(F.col(c)["rank"].alias("source_rank"), F.col(c)["position"].alias("row_ord"), F.lit(c).alias("column"))
        for c in FIRST + LAST]))).where("row_ord is not null")
    used = taken.groupBy("source_rank", "row_ord").agg(F.sort_array(F.collect_list("column")).alias("used"))
    kept = (rows.join(used, ["source_rank", "row_ord"], "left")
            .select("source", "row_ord", F.when(F.col("place_id").isNull(), "unresolved").otherwise("merged").alias("outcome"),
                    "place_id", "used"))
    every = wiki.select(F.lit("wiki").alias("source"), "row_ord").union(directory.select(F.lit("directory"), "row_ord"))
    return (every.join(kept, ["source", "row_ord"], "left")
            .select("source", "row_ord", F.coalesce("outcome", F.lit("repeated")).alias("outcome"), "place_id",
                    F.coalesce("used", F.array().cast("array<string>")).alias("used")))


def trace_listing_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every row of both listings."""
    t = raw_tables(spark, data_dir)
    return trace_listing_rows(t.wiki, t.directory, t.aliases)
