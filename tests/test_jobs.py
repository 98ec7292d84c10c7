"""Jobs without a reference statement: checked against their laws, brute force or exact round trips."""
import os

import pytest
from pyspark.sql import functions as F
from catchment.plans import response_jobs as R
from catchment.plans import study as S
from catchment.plans import study_jobs as SJ
from catchment.sources.storage import load_snapshot, new_stage_path, read_csv, save_snapshot, write_csv


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_counts_within_allowed_error(spark, folder):
    exact = {r.college_id: r.shops for r in SJ.catchment_density_job(spark, folder).collect()}
    approx = {r.college_id: r.shops_estimate for r in SJ.approx_nearby_counts_job(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(v >= 0 for v in approx.values())
    good = sum(1 for k, n in exact.items() if abs(approx[k] - n) <= max(0.05 * n, 2))
    assert good >= 0.95 * len(exact)
    no_coords = {r.college_id for r in SJ.load_colleges_job(spark, folder).collect() if r.latitude is None or r.longitude is None}
    assert all(approx[k] == 0 for k in no_coords)


def test_distance_sample_laws(spark, folder):
    wide = SJ.study_wide_table_job(spark, folder).checkpoint()
    population = wide.where("normalize_name IS NOT NULL AND review_count IS NOT NULL AND distance_from_college IS NOT NULL")
    pop_rows = {(r.normalize_name, r.distance_from_college, r.review_count) for r in population.collect()}
    sizes = {r.normalize_name: r["count"] for r in population.groupBy("normalize_name").count().collect()}
    a = S.distance_sample(wide, seed=7).collect()
    b = S.distance_sample(wide, seed=7).collect()
    assert a == b
    assert [r.position for r in a] == list(range(1, len(a) + 1))
    series = {}
    for r in a:
        assert (r.series, r.x, r.y) in pop_rows
        series.setdefault(r.series, []).append(r)
    assert len(series) == min(5, len(sizes)) and len(a) <= 25
    for name, rs in series.items():
        assert len(rs) == min(5, sizes[name])
    assert [(r.series, r.x) for r in a] == sorted((r.series, r.x) for r in a)


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up rows with the characters that break naive CSV handling.
    data = [(1, 'Alder, "The" College', " padded ", "École\nNorth", "", None),
            (2, None, "$31,200", "  ", "-", "x")]
    df = spark.createDataFrame(data, "row_ord long, college_name string, url string, college_city string, "
                                     "enrollment string, tuition string")
    from catchment.plans.cleaning_jobs import DIRECTORY_SCHEMA
    back = read_csv(spark, write_csv(df, new_stage_path(spark, "test-csv")), DIRECTORY_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(data)


def test_snapshot_round_trip_keeps_arrays(spark):
    df = spark.createDataFrame([("p1", ["a", None], [1, None]), ("p2", [], [])],
                               "place_id string, store_name array<string>, review_count array<bigint>")
    root = new_stage_path(spark, "test-snapshots")
    assert load_snapshot(spark, root, "shops") is None
    save_snapshot(df, root, "shops")
    back = load_snapshot(spark, root, "shops")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_search_upsert_is_order_independent_and_idempotent(spark, folder):
    api = spark.read.parquet(f"{folder}/api_responses.parquet")
    received = [r.received_at for r in api.select("received_at").orderBy("received_at").collect()]
    cut1, cut2 = received[len(received) // 3], received[2 * len(received) // 3]
    parts = [api.where(F.col("received_at") < cut1),
             api.where((F.col("received_at") >= cut1) & (F.col("received_at") < cut2)),
             api.where(F.col("received_at") >= cut2)]
    whole = sorted(tuple(r) for r in R.search_results_upsert_job(spark, folder).collect())
    for db, order in (("upsert_a", [2, 0, 1]), ("upsert_b", [0, 1, 2, 1, 0])):
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{R.SEARCH_TABLE}`") if spark.catalog.databaseExists(db) else None
        stored = None
        for i in order:
            stored = R.merge_search_answers(spark, parts[i], database=db)
        assert sorted(tuple(r) for r in R.nearby_business_view(stored).collect()) == whole


def test_star_schema_tables_and_rerun(spark, folder):
    facts = SJ.load_star_schema_job(spark, folder)
    n = facts.count()
    again = SJ.load_star_schema_job(spark, folder)
    assert again.count() == n
    types = {c: t for c, t in spark.table("catchment_study.colleges").dtypes}
    assert types["college_id"] == "bigint" and types["enrollment"] == "double" and types["year_founded"] == "int"
    assert dict(spark.table("catchment_study.facts").dtypes)["price"] == "int"


def test_flatten_then_group_restores_snapshot(spark, folder):
    _, shops = SJ.snapshots(spark, folder)
    flat = S.flatten_shops(shops).where("position IS NOT NULL")
    regrouped = S.flatten_shops(shops).select("place_id").distinct()
    rebuilt = {r.place_id: r.names for r in flat.groupBy("place_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "store_name"))), lambda s: s["store_name"]).alias("names")).collect()}
    for r in shops.collect():
        assert rebuilt.get(r.place_id, []) == r.store_name
    assert regrouped.count() == shops.count()


def test_csv_inferred_types(spark):
    # Made-up listing rows.
    df = spark.createDataFrame([(1, "Alder, College", 1901), (2, None, 1950)], "row_ord long, name string, year int")
    back = read_csv(spark, write_csv(df, new_stage_path(spark, "test-infer")))
    assert dict(back.dtypes) == {"row_ord": "int", "name": "string", "year": "int"}
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Alder, College", 1901), (2, None, 1950)]
