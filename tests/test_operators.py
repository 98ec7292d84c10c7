import math
import random

import pytest
from pyspark.sql import functions as F

from catchment.operators.dedup import dedup_keep_last, duplicates_after_first, duplicates_all, head_per_group
from catchment.operators.keys import encode_first_appearance, number_rows
from catchment.operators.merge import best_alias_candidates, survivorship_merge
from catchment.operators.nested import flatten_nested, nest_by_key
from catchment.operators.radius import radius_join, with_reach


@pytest.fixture
def abaa(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "a"), (5, None), (6, None)], "o long, k string")


def test_duplicate_rules(abaa):
    assert sorted(r.o for r in duplicates_after_first(abaa, ["k"], "o").collect()) == [3, 4, 6]
    assert sorted(r.o for r in duplicates_all(abaa, ["k"]).collect()) == [1, 3, 4, 5, 6]
    assert sorted(r.o for r in dedup_keep_last(abaa, ["k"], "o").collect()) == [2, 4, 6]


def test_head_per_group_keeps_small_groups_whole(spark):
    df = spark.createDataFrame([(i, "big" if i < 20 else "small") for i in range(22)], "o long, g string")
    got = head_per_group(df, ["g"], [F.col("o")], 5).collect()
    assert sorted((r.g, r.o) for r in got) == [("big", i) for i in range(5)] + [("small", 20), ("small", 21)]


def test_number_rows_is_gapless_and_ordered_across_partitions(spark):
    values = list(range(1000))
    random.Random(7).shuffle(values)
    df = spark.createDataFrame([(v, None if v % 97 == 0 else f"n{v % 13:02d}") for v in values], "v long, name string")
    numbered = number_rows(df, [F.col("name").asc_nulls_last(), F.col("v").asc()], "id", partitions=7)
    got = sorted(numbered.frame.collect(), key=lambda r: r.id)
    assert numbered.count == 1000
    assert [r.id for r in got] == list(range(1, 1001))
    expected = sorted(values, key=lambda v: (v % 97 == 0, "" if v % 97 == 0 else f"n{v % 13:02d}", v))
    assert [r.v for r in got] == expected


def test_first_appearance_encoding(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "c"), (5, None)], "o long, v string")
    got = {r.v: r.id for r in encode_first_appearance(df, ["v"], "o", "id").frame.collect()}
    assert got == {"b": 1, "a": 2, "c": 3, None: 4}


def test_survivorship_first_and_last_non_null(spark):
    rows = spark.createDataFrame([
        ("p", 1, 1, None, "Lakeview", None),
        ("p", 2, 5, "950", "Other", "$1"),
        ("p", 2, 9, None, None, "$2"),
        (None, 1, 1, "1", "x", "y"),
    ], "place_id string, rank int, ord long, enrollment string, city string, tuition string")
    got = survivorship_merge(rows, "place_id", "rank", "ord", ["enrollment", "city"], ["tuition"]).collect()
    assert [tuple(r) for r in got] == [("p", "950", "Lakeview", "$2")]


def test_best_alias_prefers_rank_then_smallest_place(spark):
    aliases = spark.createDataFrame([("Alder College", "p2", 1), ("alder  college!", "p1", 1), ("Alder College", "p0", 2),
                                     ("Alder College", "p2", 1)], "alias string, place_id string, match_rank int")
    assert [tuple(r) for r in best_alias_candidates(aliases).collect()] == [("alder college", "p1")]


def _brute(anchors, cands, r):
    out = set()
    for pid, a, b in anchors:
        for bid, c, d in cands:
            p1, p2 = math.radians(a), math.radians(c)
            x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
            if 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, x))) <= r:
                out.add((pid, bid))
    return out


def test_radius_join_equals_brute_force_at_edges(spark):
    rnd = random.Random(3)
    # Made-up points: a random cloud plus the cases near the pole, across 180 degrees and on the radius.
    anchors = [(f"a{i}", rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(40)]
    anchors += [("pole", 89.99, 10.0), ("east", 0.0, 179.95), ("origin", 0.0, 0.0)]
    cands = [(i, rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(400)]
    deg = 16093.0 / 6371008.8 * 180 / math.pi
    cands += [(1000, 89.95, -170.0), (1001, 0.0, -179.97), (1002, 0.0, 0.0), (1003, 0.0, deg * 0.99999),
              (1004, 0.0, deg * 1.00001), (1005, None, 1.0)]
    for i, (pid, a, b) in enumerate(anchors[:40]):
        for k in range(5):
            cands.append((2000 + i * 10 + k, a + rnd.uniform(-0.2, 0.2), b + rnd.uniform(-0.2, 0.2)))
    a_df = spark.createDataFrame(anchors, "place_id string, latitude double, longitude double")
    c_df = spark.createDataFrame(cands, "business_id long, latitude double, longitude double")
    got = radius_join(a_df, c_df, 16093.0)
    pairs = {(r.place_id, r.business_id) for r in got.collect()}
    assert pairs == _brute(anchors, [c for c in cands if c[1] is not None], 16093.0)
    assert got.count() == len(pairs)
    assert ("origin", 1003) in pairs and ("origin", 1004) not in pairs
    assert ("pole", 1000) in pairs and ("east", 1001) in pairs


def test_reach_leaves_out_cubes_beyond_the_surface(spark):
    points = spark.createDataFrame([(i * 1.7 - 80, i * 3.1) for i in range(95)], "latitude double, longitude double")
    assert with_reach(points, "latitude", "longitude", 800.0, 800.0).count() < 14 * 95


def test_radius_join_plans_an_equi_join(spark):
    a = spark.createDataFrame([("a", 1.0, 1.0)], "place_id string, latitude double, longitude double")
    c = spark.createDataFrame([(1, 1.0, 1.0)], "business_id long, latitude double, longitude double")
    plan = radius_join(a, c, 16093.0)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_nest_and_flatten_round_trip(spark):
    anchors = spark.createDataFrame([("p1",), ("p2",)], "place_id string")
    items = spark.createDataFrame([("p1", 2, "b", None), ("p1", 1, "a", "$"), ("p1", 3, "c", "$$")],
                                  "place_id string, rank int, name string, price string")
    nested = {r.place_id: r for r in nest_by_key(anchors, items, "place_id", "rank", ["name", "price"]).collect()}
    assert nested["p1"].name == ["a", "b", "c"] and nested["p1"].price == ["$", None, "$$"]
    assert nested["p2"].name == [] and nested["p2"].price == []
    flat = flatten_nested(nest_by_key(anchors, items, "place_id", "rank", ["name", "price"]), ["place_id"],
                          ["name", "price"])
    assert sorted(flat.collect(), key=str) == sorted([("p1", 1, "a", "$"), ("p1", 2, "b", None), ("p1", 3, "c", "$$"),
                                                      ("p2", None, None, None)], key=str)


def test_one_crowded_cube_is_shared_by_tasks(spark):
    from catchment.operators.radius import radius_join
    shops = spark.range(4000).select(F.col("id").alias("shop"), F.lit(10.0).alias("latitude"), (F.col("id") / 1e7).alias("longitude"))
    place = spark.createDataFrame([("p", 10.0, 0.0)], "place string, latitude double, longitude double")
    started = spark.sparkContext.statusTracker().getJobIdsForGroup()
    pairs = radius_join(place, shops, 1000.0)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == started  # building the join runs nothing
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        rows = pairs.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    finally:
        spark.conf.unset(key)
    assert sum(r["count"] for r in rows) == 4000 and len(rows) > 2
