"""Jobs over stored service responses: decoding, answers, outcomes, the response route of the study, and
the per-place table of nearby businesses kept current by upserts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchment.functions import json as J
from catchment.operators import responses as R
from catchment.operators.upsert import items_only, newest_group_rows, with_markers
from catchment.plans import study as S
from catchment.plans import study_sql as Q
from catchment.plans.study_jobs import DEFAULT_DATABASE, snapshot_root, store_star_schema
from catchment.session import ensure_checkpoint_dir
from catchment.sources.storage import (create_partitioned_table, overwrite_partitions, read_table, save_snapshot,
                                       table_or_none)

SEARCH_TABLE = "nearby_businesses"
# Buckets of place ids in the nearby-business table; a merge rewrites only the buckets it touches.
PLACE_BUCKETS = 64
SEARCH_COLUMNS = ["place_id", "business_id", "rank", "name", "review_count", "rating", "latitude", "longitude",
                  "distance", "price", "categories"]


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


# Decoding -------------------------------------------------------------------------------------------------

def json_top_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top prediction of each successful name-lookup response."""
    return R.decode_predictions(R.ok_responses(responses(spark, data_dir), "autocomplete")).dropDuplicates(["response_id"])


def json_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of each successful geocoding response."""
    return R.decode_coordinates(R.ok_responses(responses(spark, data_dir), "geocode")).dropDuplicates(["response_id"])


def json_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business listed in each successful radius-search response."""
    listed = R.decode_businesses(R.ok_responses(responses(spark, data_dir), "search"))
    return listed.dropDuplicates(["response_id", "position"])


def latest_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successful response of each request."""
    return R.latest_answers(responses(spark, data_dir))


def request_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, final status, success and timing of every request."""
    return R.request_outcomes(responses(spark, data_dir))


# The response route ---------------------------------------------------------------------------------------

def answers_of(answers: DataFrame, endpoint: str) -> DataFrame:
    return answers.where(F.col("endpoint") == endpoint).select("request_key", "body")


def college_snapshot_from_responses(wiki: DataFrame, directory: DataFrame, api: DataFrame) -> DataFrame:
    """The college snapshot with places and coordinates taken from stored lookup and geocoding answers.

    A listing row resolves when the lookup answer for its exact name lists a prediction; the first one
    gives the place and its description.
    """
    answers = R.latest_answers(api)
    top = J.top_prediction(F.col("answer"))
    lookups = J.decode(answers_of(answers, "autocomplete"), J.AUTOCOMPLETE_SCHEMA).select(
        F.col("request_key").alias("college_name"), top["place_id"].alias("place_id"),
        top["description"].alias("normalize_name")).where(F.col("place_id").isNotNull())
    rows = S.listing_rows(wiki, directory).join(lookups, on="college_name", how="inner")
    merged = S.merge_resolved(rows, extra_first=("normalize_name",))
    loc = J.first_location(F.col("answer"))
    coords = J.decode(answers_of(answers, "geocode"), J.GEOCODE_SCHEMA).select(
        F.col("request_key").alias("place_id"), loc["lat"].alias("latitude"), loc["lng"].alias("longitude"))
    located = merged.join(coords, on="place_id", how="left")
    return S.fill_city(located).select(*S.SNAPSHOT_COLUMNS)


def shop_snapshot_from_responses(colleges: DataFrame, api: DataFrame) -> DataFrame:
    """Per college, the businesses of its stored search answer, in body order, as aligned arrays."""
    answers = J.decode(answers_of(R.latest_answers(api), "search"), J.SEARCH_SCHEMA) \
        .select(F.col("request_key").alias("place_id"), J.search_businesses(F.col("answer")).alias("_b"))
    fields = {
        "store_name": (lambda b: b["name"], T.StringType()),
        "review_count": (lambda b: b["review_count"], T.LongType()),
        "rating": (lambda b: b["rating"], T.DoubleType()),
        "latitude": (lambda b: b["coordinates"]["latitude"], T.DoubleType()),
        "longitude": (lambda b: b["coordinates"]["longitude"], T.DoubleType()),
        "price": (lambda b: b["price"], T.StringType()),
        "distance_from_college": (lambda b: b["distance"], T.DoubleType()),
    }
    joined = colleges.select("place_id", "normalize_name").join(answers, on="place_id", how="left")
    return joined.select("place_id", "normalize_name", *[
        F.coalesce(F.transform(F.col("_b"), get), F.array().cast(T.ArrayType(t))).alias(name)
        for name, (get, t) in fields.items()])


def enrich_from_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The college snapshot built from stored lookup and geocoding responses."""
    return college_snapshot_from_responses(read_table(spark, data_dir, "wiki_rows"),
                                           read_table(spark, data_dir, "directory_rows"),
                                           responses(spark, data_dir))


def shop_snapshot_from_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop snapshot built from stored radius-search responses."""
    api = responses(spark, data_dir)
    ensure_checkpoint_dir(spark)
    colleges = enrich_from_responses_job(spark, data_dir).checkpoint(eager=True)
    return shop_snapshot_from_responses(colleges, api)


# The stored-response route keeps its own tables, apart from the local route's.
RESPONSES_DATABASE = f"{DEFAULT_DATABASE}_responses"


def study_from_responses_job(spark: SparkSession, data_dir: str, database: str = RESPONSES_DATABASE) -> DataFrame:
    """The eight correlations along the stored-response route; saves both snapshots and stores the tables."""
    api = responses(spark, data_dir)
    root = snapshot_root(spark) + "/responses"
    colleges = college_snapshot_from_responses(read_table(spark, data_dir, "wiki_rows"),
                                               read_table(spark, data_dir, "directory_rows"), api)
    colleges = spark.read.parquet(save_snapshot(colleges, root, "college_snapshot"))
    shops = spark.read.parquet(save_snapshot(shop_snapshot_from_responses(colleges, api), root, "shop_snapshot"))
    schema = S.star_schema(colleges, shops)
    store_star_schema(spark, schema, database)
    stored_colleges = spark.table(f"`{database}`.`colleges`")
    stored_facts = spark.table(f"`{database}`.`facts`")
    return S.study_correlations(stored_colleges, stored_facts)


# Nearby businesses per place, kept current --------------------------------------------------------------

def search_answer_rows(api: DataFrame) -> DataFrame:
    """Rows (with markers) of every successful search response, versioned by (requested_at, response_id).

    A business listed twice in one answer keeps its first position.
    """
    ok = (api.where((F.col("endpoint") == "search") & (F.col("status") == 200))
          .select(F.col("request_key").alias("place_id"), "body",
                  F.struct("requested_at", "response_id").alias("_version")))
    decoded = R.decode_businesses(ok, keep=("place_id", "_version"))
    values = ["position", "name", "review_count", "rating", "latitude", "longitude", "distance", "price",
              "categories"]
    first = decoded.groupBy("place_id", "_version", "business_id").agg(
        F.min_by(F.struct(*values), F.col("position")).alias("_r"))
    items = first.select("place_id", "_version", "business_id", F.col("_r.position").alias("rank"),
                         *[F.col(f"_r.{c}").alias(c) for c in values[1:]])
    return with_markers(items, ok, ["place_id"], "_version")


def merge_search_answers(spark: SparkSession, api_batch: DataFrame, database: str = DEFAULT_DATABASE,
                         table: str = SEARCH_TABLE) -> DataFrame:
    """Upsert a batch of stored responses into the nearby-business table.

    Each place keeps exactly the businesses of its newest successful answer; rows the newer answer dropped
    disappear. Merging batches in any order, or a batch twice, gives the same table.

    The table is partitioned into ``PLACE_BUCKETS`` buckets of place ids, and a merge rewrites only the
    buckets its places fall in (dynamic partition overwrite), so its cost follows the batch, not the table.
    """
    incoming = search_answer_rows(api_batch).withColumn("_bucket", _place_bucket())
    current = table_or_none(spark, database, table)
    if current is None:
        merged = newest_group_rows(None, incoming, ["place_id"], "_version", ["business_id"])
        return create_partitioned_table(merged, database, table, "_bucket")
    touched = incoming.select("_bucket").distinct()  # at most PLACE_BUCKETS rows
    affected = current.join(F.broadcast(touched), on="_bucket", how="left_semi")
    merged = newest_group_rows(affected, incoming, ["place_id"], "_version", ["business_id"])
    return overwrite_partitions(merged.select(*current.columns), database, table)


def nearby_business_view(stored: DataFrame) -> DataFrame:
    """The stored table in its public form: one row per place and business."""
    return items_only(stored).select(*SEARCH_COLUMNS).withColumn("rank", F.col("rank").cast("int"))


def _place_bucket():
    return F.pmod(F.xxhash64(F.col("place_id")), F.lit(PLACE_BUCKETS)).cast("int")


def search_results_upsert_job(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Upsert all stored responses into the nearby-business table of this folder, which later calls keep current."""
    table = f"{SEARCH_TABLE}_{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:8]}"
    return nearby_business_view(merge_search_answers(spark, responses(spark, data_dir), database, table))


# Reference SQL (DuckDB, over the raw tables registered as views) stating what each job returns.

REQUEST_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_responses),
last AS (
  SELECT endpoint, request_key, status AS final_status FROM r
  QUALIFY row_number() OVER (PARTITION BY endpoint, request_key
                             ORDER BY requested_at DESC, attempt DESC, response_id DESC) = 1)
SELECT a.endpoint, a.request_key, a.attempts, l.final_status, a.succeeded, a.first_requested_at,
       a.last_received_at
FROM (SELECT endpoint, request_key, count(DISTINCT response_id) AS attempts, bool_or(status = 200) AS succeeded,
             min(requested_at) AS first_requested_at, max(received_at) AS last_received_at
      FROM r GROUP BY endpoint, request_key) a
JOIN last l ON a.endpoint = l.endpoint AND a.request_key = l.request_key
"""

LATEST_ANSWERS_SQL = """
SELECT endpoint, request_key, response_id, requested_at, body
FROM (SELECT DISTINCT * FROM api_responses WHERE status = 200)
QUALIFY row_number() OVER (PARTITION BY endpoint, request_key
                           ORDER BY requested_at DESC, attempt DESC, response_id DESC) = 1
"""

JSON_TOP_PREDICTION_SQL = """
SELECT DISTINCT response_id, request_key,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.predictions[0].description') END AS description,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.predictions[0].place_id') END AS place_id
FROM api_responses WHERE endpoint = 'autocomplete' AND status = 200
"""

JSON_COORDINATES_SQL = """
SELECT DISTINCT response_id, request_key,
       CASE WHEN json_valid(body)
            THEN TRY_CAST(json_extract(body, '$.results[0].geometry.location.lat') AS DOUBLE) END AS latitude,
       CASE WHEN json_valid(body)
            THEN TRY_CAST(json_extract(body, '$.results[0].geometry.location.lng') AS DOUBLE) END AS longitude
FROM api_responses WHERE endpoint = 'geocode' AND status = 200
"""

# The stored-response route. Bodies are read with json_transform, which leaves a missing field null.
_BUSINESS_JSON = ('{"businesses":[{"id":"VARCHAR","name":"VARCHAR","review_count":"BIGINT","rating":"DOUBLE",'
                  '"coordinates":{"latitude":"DOUBLE","longitude":"DOUBLE"},"distance":"DOUBLE","price":"VARCHAR",'
                  '"categories":[{"alias":"VARCHAR"}]}]}')

JSON_BUSINESSES_SQL = f"""
WITH r AS (SELECT DISTINCT response_id, request_key, body FROM api_responses
           WHERE endpoint = 'search' AND status = 200 AND json_valid(body)),
b AS (SELECT response_id, request_key, json_transform(body, '{_BUSINESS_JSON}').businesses AS bs FROM r),
u AS (SELECT response_id, request_key, unnest(range(1, len(bs) + 1)) AS position, unnest(bs) AS x FROM b)
SELECT response_id, request_key, CAST(position AS INTEGER) AS position, TRY_CAST(x.id AS BIGINT) AS business_id,
       x.name, x.review_count, x.rating, x.coordinates.latitude AS latitude, x.coordinates.longitude AS longitude,
       x.distance, x.price, list_transform(x.categories, lambda c: c.alias) AS categories
FROM u
"""

SEARCH_RESULTS_UPSERT_SQL = f"""
WITH w AS (
  SELECT request_key AS place_id, body FROM (SELECT DISTINCT * FROM api_responses
                                             WHERE endpoint = 'search' AND status = 200)
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY requested_at DESC, response_id DESC) = 1),
b AS (SELECT place_id, json_transform(body, '{_BUSINESS_JSON}').businesses AS bs FROM w WHERE json_valid(body)),
u AS (SELECT place_id, unnest(range(1, len(bs) + 1)) AS rank, unnest(bs) AS x FROM b)
SELECT place_id, TRY_CAST(x.id AS BIGINT) AS business_id, CAST(rank AS INTEGER) AS rank, x.name, x.review_count,
       x.rating, x.coordinates.latitude AS latitude, x.coordinates.longitude AS longitude, x.distance, x.price,
       list_transform(x.categories, lambda c: c.alias) AS categories
FROM u
QUALIFY row_number() OVER (PARTITION BY place_id, TRY_CAST(x.id AS BIGINT) ORDER BY rank) = 1
"""

RESPONSE_SNAPSHOT_CTES = Q.LISTING_CTES.rstrip() + f""",
answers AS (
  SELECT endpoint, request_key, body FROM (SELECT DISTINCT * FROM api_responses WHERE status = 200)
  QUALIFY row_number() OVER (PARTITION BY endpoint, request_key
                             ORDER BY requested_at DESC, attempt DESC, response_id DESC) = 1),
lookups AS (
  SELECT request_key AS college_name, json_extract_string(body, '$.predictions[0].place_id') AS place_id,
         json_extract_string(body, '$.predictions[0].description') AS normalize_name
  FROM answers WHERE endpoint = 'autocomplete' AND json_valid(body)),
resolved AS (
  SELECT l.*, k.place_id, k.normalize_name FROM listing l JOIN lookups k ON k.college_name = l.college_name
  WHERE k.place_id IS NOT NULL),
merged AS (
  SELECT place_id,
         arg_min(normalize_name, {Q.MERGE_ORDER}) FILTER (WHERE normalize_name IS NOT NULL) AS normalize_name,
         arg_min(college_city, {Q.MERGE_ORDER}) FILTER (WHERE college_city IS NOT NULL) AS college_city,
         arg_min(enrollment, {Q.MERGE_ORDER}) FILTER (WHERE enrollment IS NOT NULL) AS enrollment,
         arg_min(year_founded, {Q.MERGE_ORDER}) FILTER (WHERE year_founded IS NOT NULL) AS year_founded,
         arg_max(url, {Q.MERGE_ORDER}) FILTER (WHERE url IS NOT NULL) AS url,
         arg_max(tuition, {Q.MERGE_ORDER}) FILTER (WHERE tuition IS NOT NULL) AS tuition
  FROM resolved GROUP BY place_id),
coords AS (
  SELECT request_key AS place_id,
         TRY_CAST(json_extract(body, '$.results[0].geometry.location.lat') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract(body, '$.results[0].geometry.location.lng') AS DOUBLE) AS longitude
  FROM answers WHERE endpoint = 'geocode' AND json_valid(body)),
snapshot AS (
  SELECT m.place_id, m.normalize_name, coalesce(m.college_city, {Q.third_from_end('m.normalize_name')}) AS college_city,
         m.enrollment, m.url, m.tuition, m.year_founded, c.latitude, c.longitude
  FROM merged m LEFT JOIN coords c ON c.place_id = m.place_id),
search AS (
  SELECT request_key AS place_id, json_transform(body, '{_BUSINESS_JSON}').businesses AS bs
  FROM answers WHERE endpoint = 'search' AND json_valid(body)),
top20 AS (
  SELECT place_id, rank, x.name, x.review_count, x.rating, x.coordinates.latitude AS latitude,
         x.coordinates.longitude AS longitude, x.price, x.distance AS distance_m
  FROM (SELECT s.place_id, unnest(range(1, len(q.bs) + 1)) AS rank, unnest(q.bs) AS x
        FROM snapshot s JOIN search q ON q.place_id = s.place_id))
"""

ENRICH_FROM_RESPONSES_SQL = Q.with_ctes(RESPONSE_SNAPSHOT_CTES) + """
SELECT place_id, normalize_name, college_city, enrollment, url, tuition, year_founded, latitude, longitude
FROM snapshot
"""

SHOP_SNAPSHOT_FROM_RESPONSES_SQL = Q.with_ctes(RESPONSE_SNAPSHOT_CTES) + """
SELECT s.place_id, s.normalize_name,
       coalesce(list_transform(q.bs, lambda x: x.name), []) AS store_name,
       coalesce(list_transform(q.bs, lambda x: x.review_count), []) AS review_count,
       coalesce(list_transform(q.bs, lambda x: x.rating), []) AS rating,
       coalesce(list_transform(q.bs, lambda x: x.coordinates.latitude), []) AS latitude,
       coalesce(list_transform(q.bs, lambda x: x.coordinates.longitude), []) AS longitude,
       coalesce(list_transform(q.bs, lambda x: x.price), []) AS price,
       coalesce(list_transform(q.bs, lambda x: x.distance), []) AS distance_from_college
FROM snapshot s LEFT JOIN search q ON q.place_id = s.place_id
"""

STUDY_FROM_RESPONSES_SQL = Q.with_ctes(RESPONSE_SNAPSHOT_CTES, Q.MODEL_CTES, Q.ANALYSIS_CTES) + Q.CORRELATIONS_SELECT
