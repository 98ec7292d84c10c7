"""Physical plans: filters and column pruning reach the scan, top-k and per-key work combine early."""
import os

import pytest

from catchment.operators.layers import chart_series
from catchment.plans import cleaning_jobs as C
from catchment.plans import response_jobs as R
from catchment.plans import study_jobs as SJ


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(C.category_filter_job(spark, folder))
    assert "ReadSchema: struct<business_id:bigint,name:string,categories:array<string>>" in plan


def test_null_filters_reach_the_scan(spark, folder):
    plan = plan_of(SJ.radius_join_job(spark, folder))
    assert "PushedFilters: [IsNotNull(categories), IsNotNull(latitude), IsNotNull(longitude)]" in plan
    assert "updated_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_k_limits_before_the_shuffle(spark, folder):
    plan = plan_of(SJ.nearby_top_k_job(spark, folder))
    assert "WindowGroupLimit" in plan


def test_shops_with_one_reader_are_not_stored_on_the_way(spark, folder, monkeypatch):
    stored, cut = [], SJ._cut
    monkeypatch.setattr(SJ, "_cut", lambda df: stored.extend(df.columns) or cut(df))
    for job in (SJ.flatten_shop_snapshot_job, SJ.snapshot_roundtrip_job, SJ.density_grid_job, SJ.study_maps_job):
        job(spark, folder)
    assert "place_id" in stored and "store_name" not in stored


def test_per_key_work_combines_map_side(spark, folder):
    assert "partial_max_by" in plan_of(C.dedup_keep_last_job(spark, folder))
    assert "partial_min" in plan_of(C.duplicates_after_first_job(spark, folder))


def shuffled_columns(df):
    """The columns that any exchange of the plan carries."""
    found, todo = set(), [df._jdf.queryExecution().sparkPlan(), df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        if "Exchange" in node.nodeName():
            found |= {node.output().apply(i).name() for i in range(node.output().size())}
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_each_body_is_parsed_once(spark, folder):
    for job, parsers in ((R.json_top_prediction_job, 1), (R.json_coordinates_job, 1), (R.json_businesses_job, 1), (R.enrich_from_responses_job, 2)):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == parsers, plan


def test_chart_series_reads_its_points_once(spark):
    points = spark.range(3).selectExpr("'a' AS analysis", "double(id) AS x", "double(id) AS y")
    got = chart_series(points, {"all": ("a", {}), "low": ("a", {"x": (None, 1)}), "none": ("b", {})})
    assert plan_of(got).count("Range (") == 1
    assert sorted(map(tuple, got.collect())) == [
        ("all", 0.0, 0.0, True), ("all", 1.0, 1.0, True), ("all", 2.0, 2.0, True),
        ("low", 0.0, 0.0, True), ("low", 1.0, 1.0, True), ("low", 2.0, 2.0, False)]
