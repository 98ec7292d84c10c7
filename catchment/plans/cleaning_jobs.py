"""Cleaning and profiling jobs over single raw tables.

Each job takes a session and the folder holding the raw tables and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchment.functions.numbers import parse_currency, parse_grouped_number, price_tier
from catchment.functions.text import token_from_end
from catchment.operators.dedup import (dedup_keep_last, distinct_entities, duplicates_after_first,
                                       duplicates_all, head_per_group)
from catchment.plans.study import TRIM_HIGH, TRIM_LOW, matched_categories, searched_businesses
from catchment.sources.storage import new_stage_path, read_csv, read_table, write_csv

DIRECTORY_SCHEMA = T.StructType([
    T.StructField("row_ord", T.LongType()),
    T.StructField("college_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("college_city", T.StringType()),
    T.StructField("enrollment", T.StringType()),
    T.StructField("tuition", T.StringType()),
])


def category_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses in a searched category, with the searched categories they carry."""
    b = read_table(spark, data_dir, "businesses")
    return searched_businesses(b).select("business_id", "name",
                                         matched_categories(F.col("categories")).alias("matched"))


def price_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business with its price tier 1-4 ('$' to '$$$$')."""
    b = read_table(spark, data_dir, "businesses")
    return b.select("business_id", "price", price_tier(F.col("price")).cast("int").alias("price_tier"))


def place_city_from_description_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place with the city taken from its description, counted from the end."""
    g = read_table(spark, data_dir, "gazetteer")
    return g.select("place_id", token_from_end(F.col("description"), 3).alias("city"))


def duplicates_after_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encyclopedia rows whose exact name already appeared earlier in the listing."""
    w = read_table(spark, data_dir, "wiki_rows").select("row_ord", "college_name")
    return duplicates_after_first(w, ["college_name"], "row_ord", "first_row_ord") \
        .select("row_ord", "college_name", "first_row_ord")


def duplicates_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directory row whose exact name occurs more than once."""
    d = read_table(spark, data_dir, "directory_rows").select("row_ord", "college_name")
    return duplicates_all(d, ["college_name"], "n_rows").select("row_ord", "college_name", "n_rows")


def dedup_keep_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last directory row of each exact name."""
    d = read_table(spark, data_dir, "directory_rows").select(*DIRECTORY_SCHEMA.names)
    return dedup_keep_last(d, ["college_name"], "row_ord")


def distinct_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per distinct shop identity (name, latitude, longitude)."""
    b = read_table(spark, data_dir, "businesses")
    return distinct_entities(b, ["name", "latitude", "longitude"], "business_id")


def head_per_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five directory rows of each exact city value, in listing order."""
    d = read_table(spark, data_dir, "directory_rows").select("row_ord", "college_city")
    return head_per_group(d, ["college_city"], [F.col("row_ord").asc()], 5, "rank") \
        .select("row_ord", "college_city", F.col("rank").cast("int"))


def directory_numbers(directory: DataFrame) -> DataFrame:
    """Directory rows with enrollment and tuition read as numbers."""
    return directory.withColumns({"enrollment_value": parse_grouped_number(F.col("enrollment")),
                                  "tuition_value": parse_currency(F.col("tuition"))})


def parse_directory_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory enrollment and tuition texts as numbers."""
    d = directory_numbers(read_table(spark, data_dir, "directory_rows"))
    return d.select("row_ord", "enrollment_value", "tuition_value")


def range_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory rows with enrollment strictly between 5,000 and 90,000."""
    d = directory_numbers(read_table(spark, data_dir, "directory_rows"))
    v = F.col("enrollment_value")
    return d.where((v > TRIM_LOW) & (v < TRIM_HIGH)).select("row_ord", "college_name", "enrollment_value")


def complete_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses without a missing value in any column."""
    businesses = read_table(spark, data_dir, "businesses")
    return businesses.where(reduce(and_, (F.col(c).isNotNull() for c in businesses.columns)))


def listing_csv_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the directory listing as a CSV folder with a header and read it back by header."""
    d = read_table(spark, data_dir, "directory_rows").select(*DIRECTORY_SCHEMA.names)
    path = write_csv(d, new_stage_path(spark, "directory-csv"))
    return read_csv(spark, path, DIRECTORY_SCHEMA)


# Reference SQL (DuckDB, over the raw tables registered as views) stating what each job returns.

CATEGORY_FILTER_SQL = """
SELECT business_id, name,
       list_filter(['bubbletea', 'coffee', 'tea'], lambda c: list_contains(categories, c)) AS matched
FROM businesses
WHERE len(list_filter(['bubbletea', 'coffee', 'tea'], lambda c: list_contains(categories, c))) > 0
"""

PRICE_TIER_SQL = """
SELECT business_id, price, CAST(length(price) AS INTEGER) AS price_tier FROM businesses
"""

PLACE_CITY_FROM_DESCRIPTION_SQL = """
SELECT place_id,
       CASE WHEN len(string_split(description, ',')) >= 3
            THEN trim(string_split(description, ',')[-3]) END AS city
FROM gazetteer
"""

DUPLICATES_AFTER_FIRST_SQL = """
SELECT w.row_ord, w.college_name, f.first_row_ord
FROM wiki_rows w
JOIN (SELECT college_name, min(row_ord) AS first_row_ord FROM wiki_rows GROUP BY college_name) f
  ON w.college_name IS NOT DISTINCT FROM f.college_name
WHERE w.row_ord > f.first_row_ord
"""

DUPLICATES_ALL_SQL = """
SELECT d.row_ord, d.college_name, c.n_rows
FROM directory_rows d
JOIN (SELECT college_name, count(*) AS n_rows FROM directory_rows GROUP BY college_name HAVING count(*) > 1) c
  ON d.college_name IS NOT DISTINCT FROM c.college_name
"""

DEDUP_KEEP_LAST_SQL = """
SELECT row_ord, college_name, url, college_city, enrollment, tuition
FROM directory_rows
QUALIFY row_number() OVER (PARTITION BY college_name ORDER BY row_ord DESC) = 1
"""

DISTINCT_ENTITIES_SQL = """
SELECT name, latitude, longitude, count(*) AS n_listings, min(business_id) AS min_business_id
FROM businesses
WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY name, latitude, longitude
"""

HEAD_PER_GROUP_SQL = """
SELECT row_ord, college_city, CAST(rank AS INTEGER) AS rank
FROM (SELECT row_ord, college_city,
             row_number() OVER (PARTITION BY college_city ORDER BY row_ord) AS rank
      FROM directory_rows)
WHERE rank <= 5
"""

# Text that is a plain decimal number after removing separators and surrounding white space.
_DECIMAL_SQL = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

PARSE_DIRECTORY_NUMBERS_SQL = f"""
SELECT row_ord,
       CASE WHEN regexp_matches(trim(replace(enrollment, ',', '')), {_DECIMAL_SQL})
            THEN CAST(trim(replace(enrollment, ',', '')) AS DOUBLE) END AS enrollment_value,
       CASE WHEN regexp_matches(trim(replace(replace(tuition, '$', ''), ',', '')), {_DECIMAL_SQL})
            THEN CAST(trim(replace(replace(tuition, '$', ''), ',', '')) AS DOUBLE) END AS tuition_value
FROM directory_rows
"""

RANGE_FILTER_SQL = f"""
SELECT row_ord, college_name, enrollment_value
FROM (SELECT row_ord, college_name,
             CASE WHEN regexp_matches(trim(replace(enrollment, ',', '')), {_DECIMAL_SQL})
                  THEN CAST(trim(replace(enrollment, ',', '')) AS DOUBLE) END AS enrollment_value
      FROM directory_rows)
WHERE enrollment_value > 5000 AND enrollment_value < 90000
"""

COMPLETE_CASES_SQL = """
SELECT * FROM businesses
WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL AND review_count IS NOT NULL
  AND rating IS NOT NULL AND price IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND city IS NOT NULL AND updated_at IS NOT NULL
"""

LISTING_CSV_ROUNDTRIP_SQL = """
SELECT row_ord, college_name, url, college_city, enrollment, tuition FROM directory_rows
"""
