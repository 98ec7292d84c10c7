"""Study tables that outlive a session, and further deliveries merged into them.

The tables lie below a folder that the caller names, each in versions of its own: a merge writes a new version and
deletes nothing, and readers see the newest complete one. Ids once given are kept. Beside the study's tables the
folder holds what a merge needs and the tables no longer show: every college's surviving values with their rank
(``college_records``), and the businesses kept near each college (``nearby_businesses``). So a merge reads the new
delivery only, never an earlier one, and merging a delivery again changes nothing. Dimensions are written before the
tables that refer to them; a merge that was stopped half-way is completed by running it again.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.operators.keys import extend_keys
from catchment.operators.merge import merge_survivors, ranked_survivors, resolve_names, survivor_values
from catchment.plans import study as S
from catchment.plans.study_jobs import numbered_colleges, raw_tables
from catchment.sources.storage import load_snapshot, new_stage_path, save_snapshot

FIRST, LAST = ["college_city", "enrollment", "year_founded"], ["url", "tuition"]
SHOP_KEY = ["shop_name", "latitude", "longitude"]
LATER_DELIVERY = datetime(2026, 7, 1, tzinfo=UTC)


def _store(df: DataFrame, place: str, name: str) -> DataFrame:
    return df.sparkSession.read.parquet(save_snapshot(df, place, name))


def merge_listing(spark: SparkSession, place: str, wiki: DataFrame, directory: DataFrame, aliases: DataFrame,
                  gazetteer: DataFrame) -> DataFrame:
    """Merge listing rows into the tables ``cities`` and ``colleges`` below ``place``; returns the colleges.

    The first delivery creates the tables. Afterwards they equal those built from all deliveries at once, except
    that known colleges and cities keep their ids and new ones get the next. The last row of a directory name counts
    within its delivery.
    """
    resolved = resolve_names(S.listing_rows(wiki, directory), "college_name", aliases)
    records = ranked_survivors(resolved, "place_id", "source_rank", "row_ord", FIRST, LAST)
    known = load_snapshot(spark, place, "college_records")
    if known is not None:
        records = merge_survivors(known, records, "place_id", FIRST, LAST)
    records = _store(records, place, "college_records")
    snapshot = S.locate(survivor_values(records, "place_id"), gazetteer)

    colleges, cities = (load_snapshot(spark, place, name) for name in ("colleges", "cities"))
    if colleges is None or cities is None:
        numbered = S.number_colleges(snapshot).frame
        cities = S.cities_dimension(numbered)
    else:
        ids = extend_keys(colleges, snapshot, ["place_id"], [F.col("normalize_name").asc_nulls_last(), F.col("place_id")],
                          "college_id")
        numbered = snapshot.join(ids, "place_id")
        names = numbered.groupBy(F.col("college_city").alias("city_name")).agg(F.min("college_id").alias("first"))
        cities = extend_keys(cities, names, ["city_name"], [F.col("first")], "city_id")
    return _store(S.colleges_dimension(numbered, _store(cities, place, "cities")), place, "colleges")


def merge_businesses(spark: SparkSession, place: str, businesses: DataFrame) -> DataFrame:
    """Merge businesses into the tables ``shops`` and ``facts`` below ``place``, for its stored colleges; returns the
    facts.

    Only the delivery is searched: the nearest twenty of a college are found among those kept before and the new
    ones. Known shops, the unknown one included, keep their ids and new ones get the next. A business that is
    delivered again replaces its former self.
    """
    colleges = load_snapshot(spark, place, "colleges")
    if colleges is None:
        raise ValueError(f"no stored colleges in {place}")
    near = S.nearest_businesses(colleges, businesses).drop("rank")
    kept = load_snapshot(spark, place, "nearby_businesses")
    if kept is not None:
        near = near.unionByName(kept.drop("rank").join(businesses.select("business_id").distinct(), "business_id", "left_anti"))
    kept = _store(S.nearest_k(near), place, "nearby_businesses")
    flat = S.flat_shops(colleges, S.shop_fields(kept))

    shops = load_snapshot(spark, place, "shops")
    if shops is None:
        shops, _ = S.shops_dimension(flat)
    else:
        found = flat.withColumnRenamed("store_name", "shop_name").select(SHOP_KEY).dropna().distinct()
        shops = extend_keys(shops, found, SHOP_KEY, [F.col(c) for c in SHOP_KEY], "shop_id")
    shops = _store(shops, place, "shops")
    unknown = shops.where("shop_name is null").first()["shop_id"]
    return _store(S.facts_table(flat, colleges, shops.where("shop_name is not null"), unknown), place, "facts")


def merge_stored_colleges_job(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """The colleges after two deliveries: the encyclopedia listing in one session, the directory in a later one."""
    place = place or new_stage_path(spark, "study-tables")
    for session, empty in ((spark, "directory"), (spark.newSession(), "wiki")):
        t = raw_tables(session, data_dir)
        listings = {name: getattr(t, name).where(F.lit(name != empty)) for name in ("wiki", "directory")}
        merge_listing(session, place, **listings, aliases=t.aliases, gazetteer=t.gazetteer)
    return load_snapshot(spark, place, "colleges")


def merge_stored_shops_job(spark: SparkSession, data_dir: str, place: str | None = None,
                           later: datetime = LATER_DELIVERY) -> DataFrame:
    """The facts after two deliveries of businesses: those last updated before ``later`` or at an unknown time in one
    session, the others in a later one."""
    place = place or new_stage_path(spark, "study-tables")
    save_snapshot(numbered_colleges(spark, data_dir), place, "colleges")
    is_later = F.coalesce(F.col("updated_at") >= F.lit(later), F.lit(False))
    merge_businesses(spark, place, raw_tables(spark, data_dir).businesses.where(~is_later))
    session = spark.newSession()
    merge_businesses(session, place, raw_tables(session, data_dir).businesses.where(is_later))
    return load_snapshot(spark, place, "facts")
