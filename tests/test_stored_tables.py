"""Stored study tables keep their ids when later sessions merge further deliveries into them."""
import os
import subprocess
import sys

import duckdb
import pytest
from pyspark.sql import functions as F

from catchment.plans import stored_jobs as T
from catchment.plans import study_sql as Q
from catchment.plans.study_jobs import raw_tables
from catchment.sources.storage import load_snapshot, new_stage_path, open_tables, save_snapshot

TABLES = ["wiki_rows", "directory_rows", "place_aliases", "gazetteer", "businesses"]


def query(folder, sql, **conditions):
    """Rows of a reference statement, with some of the tables cut down to rows that fulfil a condition."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet') WHERE {conditions.get(t, 'true')}")
    cursor = con.execute(sql)
    names = [c[0] for c in cursor.description]
    return [dict(zip(names, row)) for row in cursor.fetchall()]


def rounded(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=str)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_colleges_and_cities_keep_their_ids(spark, folder):
    place = new_stage_path(spark, "test-tables")
    got = [r.asDict() for r in T.merge_stored_colleges_job(spark, folder, place).collect()]
    before, first_cities = (query(folder, sql, directory_rows="false") for sql in (Q.LOAD_COLLEGES_SQL, Q.LOAD_CITIES_SQL))
    after, names = query(folder, Q.LOAD_COLLEGES_SQL), {r["city_id"]: r["city_name"] for r in query(folder, Q.LOAD_CITIES_SQL)}
    ids = {r["place_id"]: r["college_id"] for r in before}
    new = sorted((r for r in after if r["place_id"] not in ids), key=lambda r: (r["normalize_name"] is None, r["normalize_name"], r["place_id"]))
    ids |= {r["place_id"]: len(before) + 1 + i for i, r in enumerate(new)}
    cities = {r["city_name"]: r["city_id"] for r in first_cities}
    for r in sorted(after, key=lambda r: ids[r["place_id"]]):
        cities.setdefault(names[r["city_id"]], len(cities) + 1)
    want = [r | {"college_id": ids[r["place_id"]], "city_id": cities[names[r["city_id"]]]} for r in after]
    assert new and rounded(r.values() for r in got) == rounded([r[c] for c in got[0]] for r in want)
    assert {r.city_name: r.city_id for r in load_snapshot(spark, place, "cities").collect()} == cities

    # Once more, in a session of its own that is only told the place.
    code = f"""
from catchment.plans.stored_jobs import merge_listing
from catchment.plans.study_jobs import raw_tables
from catchment.session import build_session
spark = build_session(master="local[2]", extra={{"spark.checkpoint.dir": {place!r} + "-work"}})
t = raw_tables(spark, {folder!r})
merge_listing(spark, {place!r}, t.wiki.where("false"), t.directory, t.aliases, t.gazetteer)
"""
    if folder.endswith("odd"):
        subprocess.run([sys.executable, "-c", code], check=True, timeout=600)
        assert {"cities", "colleges"} <= set(open_tables(spark, place))
        again = spark.sql("SELECT * FROM colleges").select(list(got[0])).collect()
        assert rounded(again) == rounded(r.values() for r in got)


def test_shops_keep_their_ids(spark, folder):
    place = new_stage_path(spark, "test-tables")
    got = [r.asDict() for r in T.merge_stored_shops_job(spark, folder, place).collect()]
    early = {"businesses": "updated_at IS NULL OR updated_at < '2026-07-01 00:00:00+00'"}
    key = lambda r: (r["shop_name"], r["latitude"], r["longitude"])
    before = {key(r): r["shop_id"] for r in query(folder, Q.LOAD_SHOPS_SQL, **early)}
    after = {r["shop_id"]: key(r) for r in query(folder, Q.LOAD_SHOPS_SQL)}
    ids = before | {k: len(before) + 1 + i for i, k in enumerate(sorted(k for k in after.values() if k not in before))}
    want = [r | {"shop_id": ids[after[r["shop_id"]]]} for r in query(folder, Q.LOAD_FACTS_SQL)]
    assert len(ids) > len(before) and rounded(r.values() for r in got) == rounded([r[c] for c in got[0]] for r in want)
    assert {key(r): r["shop_id"] for r in load_snapshot(spark, place, "shops").collect()} == ids
    # The same delivery again.
    businesses = raw_tables(spark, folder).businesses.where(F.col("updated_at") >= F.lit(T.LATER_DELIVERY))
    assert rounded(T.merge_businesses(spark, place, businesses).collect()) == rounded(r.values() for r in got)


def test_a_merge_forms_no_pairs_of_all_shops(spark, monkeypatch):
    monkeypatch.delattr(T.S, "nearby_pairs")
    place = new_stage_path(spark, "test-near")
    save_snapshot(spark.createDataFrame([(1, "p", 10.0, 20.0)], "college_id long, place_id string, latitude double, longitude double"),
                  place, "colleges")
    shops = spark.range(1, 31).selectExpr("id as business_id", "concat('s', id) as name", "array('tea') as categories", "id as review_count",
                                          "4.0D as rating", "'$' as price", "10 + id / 1000 as latitude", "20.0D as longitude")
    for part in ("business_id % 2 = 0", "business_id % 2 = 1"):
        facts = T.merge_businesses(spark, place, shops.where(part))
    assert sorted(r.review_count for r in facts.collect()) == list(range(1, 21))


def test_businesses_need_stored_colleges(spark):
    with pytest.raises(ValueError, match="no stored colleges"):
        T.merge_businesses(spark, new_stage_path(spark, "test-empty"), spark.createDataFrame([], "business_id bigint"))
