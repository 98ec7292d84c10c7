"""Each job with a reference SQL statement returns exactly what DuckDB computes from the same tables."""
import math
import os

import duckdb
import pytest

from catchment.plans import cleaning_jobs as C
from catchment.plans import response_jobs as R
from catchment.plans import study_jobs as SJ
from catchment.plans import study_sql as Q
from catchment.plans.run import study_run_job

TABLES = ["listing_pages", "wiki_rows", "directory_rows", "place_aliases", "gazetteer", "businesses",
          "api_responses", "categories"]

CASES = [
    (C.category_filter_job, C.CATEGORY_FILTER_SQL),
    (C.price_tier_job, C.PRICE_TIER_SQL),
    (C.place_city_from_description_job, C.PLACE_CITY_FROM_DESCRIPTION_SQL),
    (C.duplicates_after_first_job, C.DUPLICATES_AFTER_FIRST_SQL),
    (C.duplicates_all_job, C.DUPLICATES_ALL_SQL),
    (C.dedup_keep_last_job, C.DEDUP_KEEP_LAST_SQL),
    (C.distinct_entities_job, C.DISTINCT_ENTITIES_SQL),
    (C.head_per_group_job, C.HEAD_PER_GROUP_SQL),
    (C.parse_directory_numbers_job, C.PARSE_DIRECTORY_NUMBERS_SQL),
    (C.range_filter_job, C.RANGE_FILTER_SQL),
    (C.complete_cases_job, C.COMPLETE_CASES_SQL),
    (C.listing_csv_roundtrip_job, C.LISTING_CSV_ROUNDTRIP_SQL),
    (R.request_outcomes_job, R.REQUEST_OUTCOMES_SQL),
    (R.latest_answers_job, R.LATEST_ANSWERS_SQL),
    (R.json_top_prediction_job, R.JSON_TOP_PREDICTION_SQL),
    (R.json_coordinates_job, R.JSON_COORDINATES_SQL),
    (SJ.resolve_names_job, Q.RESOLVE_NAMES_SQL),
    (SJ.geocode_places_job, Q.GEOCODE_PLACES_SQL),
    (SJ.survivorship_merge_job, Q.SURVIVORSHIP_MERGE_SQL),
    (SJ.build_college_snapshot_job, Q.BUILD_COLLEGE_SNAPSHOT_SQL),
    (SJ.radius_join_job, Q.RADIUS_JOIN_SQL),
    (SJ.nearby_top_k_job, Q.NEARBY_TOP_K_SQL),
    (SJ.shuffle_rows_job, Q.SHUFFLE_ROWS_SQL),
    (SJ.load_cities_job, Q.LOAD_CITIES_SQL),
    (SJ.load_colleges_job, Q.LOAD_COLLEGES_SQL),
    (SJ.load_shops_job, Q.LOAD_SHOPS_SQL),
    (SJ.load_facts_job, Q.LOAD_FACTS_SQL),
    (SJ.load_star_schema_job, Q.LOAD_FACTS_SQL),
    (SJ.facts_by_shop_name_job, Q.FACTS_BY_SHOP_NAME_SQL),
    (SJ.colleges_without_shops_job, Q.COLLEGES_WITHOUT_SHOPS_SQL),
    (SJ.catchment_density_job, Q.CATCHMENT_DENSITY_SQL),
    (SJ.density_grid_job, Q.DENSITY_GRID_SQL),
    (SJ.shared_shops_job, Q.SHARED_SHOPS_SQL),
    (SJ.study_maps_job, Q.STUDY_MAPS_SQL),
    (SJ.group_mean_job, Q.GROUP_MEAN_SQL),
    (SJ.study_correlations_job, Q.STUDY_CORRELATIONS_SQL),
    (SJ.linear_fit_job, Q.LINEAR_FIT_SQL),
    (study_run_job, Q.STUDY_CORRELATIONS_SQL),
    (SJ.build_shop_snapshot_job, Q.SHOP_SNAPSHOT_SQL),
    (SJ.snapshot_roundtrip_job, Q.SHOP_SNAPSHOT_SQL),
    (SJ.flatten_shop_snapshot_job, Q.FLATTEN_SHOP_SNAPSHOT_SQL),
    (SJ.study_wide_table_job, Q.STUDY_WIDE_TABLE_SQL),
    (SJ.study_pair_plot_job, Q.STUDY_PAIR_PLOT_SQL),
    (SJ.column_histograms_job, Q.COLUMN_HISTOGRAMS_SQL),
    (SJ.distance_review_rows_job, Q.DISTANCE_REVIEW_ROWS_SQL),
    (SJ.chart_series_job, Q.CHART_SERIES_SQL),
    (R.json_businesses_job, R.JSON_BUSINESSES_SQL),
    (R.search_results_upsert_job, R.SEARCH_RESULTS_UPSERT_SQL),
    (R.enrich_from_responses_job, R.ENRICH_FROM_RESPONSES_SQL),
    (R.shop_snapshot_from_responses_job, R.SHOP_SNAPSHOT_FROM_RESPONSES_SQL),
    (R.study_from_responses_job, R.STUDY_FROM_RESPONSES_SQL),
]


def normalise(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canonical(rows):
    return sorted((tuple(normalise(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    folder, con = tables
    got = canonical(tuple(r) for r in job(spark, folder).collect())
    want = canonical(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
