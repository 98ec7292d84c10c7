"""The study's jobs along the local route: lookup tables for names and places, the business table for
the radius search.

Every job reads the raw tables below ``data_dir``. Intermediate results that several later steps read (the
two snapshots and the numbered dimensions) are checkpointed to the shared folder, which cuts their lineage
and survives the loss of an executor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.operators.merge import attach_coordinates, resolve_names, survivorship_merge
from catchment.plans import study as S
from catchment.session import ensure_checkpoint_dir, work_root
from catchment.sources.storage import (append_table, ensure_database, read_table, recreate_tables,
                                       replace_table, save_snapshot)

# The four study tables and their declared columns.
STUDY_TABLES = {
    "cities": "city_id BIGINT, city_name STRING",
    "colleges": ("college_id BIGINT, normalize_name STRING, city_id BIGINT, enrollment DOUBLE, place_id STRING, "
                 "url STRING, tuition DOUBLE, year_founded INT, latitude DOUBLE, longitude DOUBLE"),
    "shops": "shop_id BIGINT, shop_name STRING, latitude DOUBLE, longitude DOUBLE",
    "facts": ("college_id BIGINT, shop_id BIGINT, review_count BIGINT, rating DOUBLE, latitude DOUBLE, "
              "longitude DOUBLE, price INT, distance_from_college DOUBLE"),
}
DEFAULT_DATABASE = "catchment_study"


@dataclass(frozen=True)
class RawTables:
    wiki: DataFrame
    directory: DataFrame
    aliases: DataFrame
    gazetteer: DataFrame
    businesses: DataFrame


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(*(read_table(spark, data_dir, n) for n in
                       ("wiki_rows", "directory_rows", "place_aliases", "gazetteer", "businesses")))


def snapshot_root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/snapshots"


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def college_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return _cut(S.college_snapshot(t.wiki, t.directory, t.aliases, t.gazetteer))


def numbered_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The college snapshot with its college ids; numbering materializes it in the checkpoint folder."""
    t = raw_tables(spark, data_dir)
    return S.number_colleges(S.college_snapshot(t.wiki, t.directory, t.aliases, t.gazetteer)).frame


def snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """College and shop snapshots of the local route. Jobs read the shop snapshot once, so it isn't materialized."""
    colleges = college_snapshot(spark, data_dir)
    return colleges, S.shop_snapshot(colleges, read_table(spark, data_dir, "businesses"))


def flat_kept(spark: SparkSession, data_dir: str, colleges: DataFrame) -> DataFrame:
    """Kept businesses per college in long form, as the flattened shop snapshot (without building it)."""
    return S.flat_shops(colleges, S.kept_businesses(colleges, read_table(spark, data_dir, "businesses")))


def schema_of(spark: SparkSession, data_dir: str) -> S.StarSchema:
    """The star schema of the local route; the long-form kept businesses feed both shops and facts, so
    they are materialized once."""
    numbered = numbered_snapshot(spark, data_dir)
    return S.star_schema_from_flat(numbered, _cut(flat_kept(spark, data_dir, numbered)))


def analysis_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per analysis and x, computed without the id-bearing dimensions the statistics do not need."""
    colleges = college_snapshot(spark, data_dir)
    return S.means_of_rows(S.analysis_rows_from_flat(colleges, flat_kept(spark, data_dir, colleges)))


def numbered_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colleges dimension (with cities resolved)."""
    numbered = numbered_snapshot(spark, data_dir)
    return S.colleges_dimension(numbered, S.cities_dimension(numbered))


# Snapshots ------------------------------------------------------------------------------------------------

def build_college_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both listings into one row per resolved place, located and with a city, and save it."""
    t = raw_tables(spark, data_dir)
    snap = S.college_snapshot(t.wiki, t.directory, t.aliases, t.gazetteer)
    return spark.read.parquet(save_snapshot(snap, snapshot_root(spark), "college_snapshot"))


def build_shop_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each college, its nearest twenty searched businesses within the radius as arrays; saved."""
    colleges = college_snapshot(spark, data_dir)
    snap = S.shop_snapshot(colleges, read_table(spark, data_dir, "businesses"))
    return spark.read.parquet(save_snapshot(snap, snapshot_root(spark), "shop_snapshot"))


def snapshot_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the shop snapshot and read the saved copy back."""
    _, shops = snapshots(spark, data_dir)
    return spark.read.parquet(save_snapshot(shops, snapshot_root(spark), "shop_snapshot"))


def flatten_shop_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop snapshot back in long form: one row per college and kept business."""
    _, shops = snapshots(spark, data_dir)
    return S.flatten_shops(shops)


# Resolution and merge -------------------------------------------------------------------------------------

def _all_listing_rows(t: RawTables) -> DataFrame:
    wiki = t.wiki.select(F.lit("wiki").alias("source"), "row_ord", "college_name")
    directory = t.directory.select(F.lit("directory").alias("source"), "row_ord", "college_name")
    return wiki.unionByName(directory)


def resolve_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row with its best-ranked place and the place's description."""
    t = raw_tables(spark, data_dir)
    resolved = resolve_names(_all_listing_rows(t), "college_name", t.aliases, t.gazetteer)
    return resolved.select("source", "row_ord", "college_name", "place_id", "normalize_name")


def geocode_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of each resolved place."""
    t = raw_tables(spark, data_dir)
    places = resolve_names(_all_listing_rows(t), "college_name", t.aliases) \
        .where(F.col("place_id").isNotNull()).select("place_id").distinct()
    return attach_coordinates(places, t.gazetteer)


def survivorship_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per place from both listings, encyclopedia values first; no city filled."""
    t = raw_tables(spark, data_dir)
    rows = S.listing_rows(t.wiki, t.directory)
    resolved = resolve_names(rows, "college_name", t.aliases, t.gazetteer).where(F.col("place_id").isNotNull())
    merged = survivorship_merge(resolved, key="place_id", rank_col="source_rank", order_col="row_ord",
                                first_cols=["normalize_name", "college_city", "enrollment", "year_founded"],
                                last_cols=["url", "tuition"])
    return merged.select("place_id", "normalize_name", "college_city", "enrollment", "url", "tuition",
                         "year_founded")


def shuffle_rows_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The college snapshot in a seeded, repeatable random order."""
    return S.shuffled_positions(college_snapshot(spark, data_dir), seed)


# Radius search --------------------------------------------------------------------------------------------

def radius_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (college, searched business) pair within the radius, with the distance, uncapped."""
    colleges = college_snapshot(spark, data_dir)
    return S.nearby_pairs(colleges, read_table(spark, data_dir, "businesses")) \
        .select("place_id", "business_id", "distance_m")


def nearby_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest searched businesses per college, ranked."""
    colleges = college_snapshot(spark, data_dir)
    nearest = S.nearest_businesses(colleges, read_table(spark, data_dir, "businesses"))
    return nearest.select("place_id", F.col("rank").cast("int"), "business_id", "distance_m")


def colleges_without_shops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colleges without any searched business in range."""
    colleges = numbered_snapshot(spark, data_dir)  # ids only; no city key needed
    return S.colleges_without_shops(colleges, read_table(spark, data_dir, "businesses"))


def catchment_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched shops within the radius per college, uncapped, and per square kilometre."""
    colleges = numbered_snapshot(spark, data_dir)  # ids only; no city key needed
    return S.catchment_density(colleges, read_table(spark, data_dir, "businesses"))


def approx_nearby_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated searched shops within the radius per college, for very large business tables."""
    colleges = numbered_snapshot(spark, data_dir)  # ids only; no city key needed
    return S.approx_nearby_counts(colleges, read_table(spark, data_dir, "businesses"))


# Star schema ----------------------------------------------------------------------------------------------

def load_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cities dimension."""
    return S.cities_dimension(numbered_snapshot(spark, data_dir))


def load_colleges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colleges dimension."""
    return numbered_colleges(spark, data_dir)


def load_shops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shops dimension, unknown shop last."""
    colleges = college_snapshot(spark, data_dir)
    dim, _ = S.shops_dimension(flat_kept(spark, data_dir, colleges))
    return dim


def load_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The college-to-shop facts."""
    return schema_of(spark, data_dir).facts


def facts_by_shop_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with shops looked up by name alone, so a chain's branches share one id."""
    numbered = numbered_snapshot(spark, data_dir)
    flat = _cut(flat_kept(spark, data_dir, numbered))
    schema = S.star_schema_from_flat(numbered, flat)
    return S.facts_by_shop_name(flat, schema.colleges, schema.shops, schema.unknown_shop_id)


def store_star_schema(spark: SparkSession, schema: S.StarSchema, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Drop and recreate the four tables, append cities and colleges, replace shops and facts, and check
    that every foreign key resolves. Returns the stored facts."""
    recreate_tables(spark, database, STUDY_TABLES)
    frames = {"cities": schema.cities, "colleges": schema.colleges, "shops": schema.shops, "facts": schema.facts}
    typed = {}
    for name, frame in frames.items():
        cols = [c.strip().split(" ") for c in STUDY_TABLES[name].split(",")]
        typed[name] = frame.select(*[F.col(c).cast(t.lower()).alias(c) for c, t in cols])
    append_table(typed["cities"], database, "cities")
    append_table(typed["colleges"], database, "colleges")
    replace_table(typed["shops"], database, "shops")
    replace_table(typed["facts"], database, "facts")
    check_foreign_keys(spark, database)
    return spark.table(f"`{database}`.`facts`")


def check_foreign_keys(spark: SparkSession, database: str) -> None:
    """Raise when a fact's college or shop, or a college's city, is missing from its dimension."""
    t = {n: spark.table(f"`{database}`.`{n}`") for n in STUDY_TABLES}
    orphans = (t["facts"].select("college_id").join(t["colleges"], "college_id", "left_anti")
               .select(F.lit("facts.college_id").alias("key"))
               .unionByName(t["facts"].select("shop_id").join(t["shops"], "shop_id", "left_anti")
                            .select(F.lit("facts.shop_id").alias("key")))
               .unionByName(t["colleges"].select("city_id").join(t["cities"], "city_id", "left_anti")
                            .select(F.lit("colleges.city_id").alias("key"))))
    bad = orphans.groupBy("key").count().collect()
    if bad:
        raise ValueError(f"unresolved foreign keys: {[(r['key'], r['count']) for r in bad]}")


def load_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and fill the four study tables; returns the stored facts."""
    ensure_database(spark, DEFAULT_DATABASE)
    return store_star_schema(spark, schema_of(spark, data_dir))


# Analysis -------------------------------------------------------------------------------------------------

def group_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shop measure per analysis and distinct college attribute value."""
    return analysis_means(spark, data_dir).select("analysis", "x", "mean_y", "n_rows")


def study_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight correlations between college attributes and nearby shops' mean attributes."""
    return S.correlations_of_means(analysis_means(spark, data_dir))


def study_wide_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four tables denormalised into one wide table."""
    return S.wide_table(schema_of(spark, data_dir))


def measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table's name and numeric columns, without building the id-bearing dimensions."""
    colleges = college_snapshot(spark, data_dir)
    return S.measure_rows(colleges, flat_kept(spark, data_dir, colleges))


def study_pair_plot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """n and r for every pair of the wide table's numeric columns."""
    return S.pair_plot(measures(spark, data_dir))


def column_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of the wide table's numeric columns."""
    return S.histograms(measures(spark, data_dir))


def distance_review_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's distance and review count in (college, distance) order, numbered."""
    return S.distance_review_rows(measures(spark, data_dir))


def study_distance_sample_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded sample of five colleges with up to five nearby shops each."""
    return S.distance_sample(S.wide_table(schema_of(spark, data_dir)), seed)


def study_maps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layers: colleges, their catchment circles and shops."""
    numbered = numbered_snapshot(spark, data_dir)
    schema = S.star_schema_from_flat(numbered, flat_kept(spark, data_dir, numbered))  # only the shops read the flat rows
    return S.map_layers(schema.colleges, schema.shops)


def density_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops per 0.01-degree cell, the heat map's data."""
    return S.shop_density(load_shops_job(spark, data_dir))


def shared_shops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops near more than one college."""
    schema = schema_of(spark, data_dir)
    return S.shared_shops(schema.facts, schema.shops).select("shop_id", "shop_name", "colleges")


def chart_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points of the analyses with their in-view flags."""
    return S.chart_points(analysis_means(spark, data_dir))


def linear_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of mean price on trimmed enrollment."""
    return S.trimmed_price_fit(analysis_means(spark, data_dir))
