"""Searches by cube counts, similar names, models with several terms and growing dictionaries, against plain versions."""
import math
import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from catchment.operators import overlap, radius
from catchment.operators.cubes import any_within, anchors_around, count_within, nearest_candidates
from catchment.operators.keys import extend_keys
from catchment.plans.study import nearest_k

RADIUS = 16093.0
TABLES = ["wiki_rows", "directory_rows", "place_aliases", "gazetteer", "businesses", "business_openings"]


def distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    x = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((math.radians(b[1]) - math.radians(a[1])) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, x)))


@pytest.fixture(scope="module")
def places(spark):
    """Made-up points around a city, a pole and the 180 degree meridian, with copies and gaps."""
    rng = random.Random(3)
    centres = [(40.0, -75.0), (89.95, 10.0), (10.0, 179.98)]
    near = lambda c, spread: (max(-90.0, min(90.0, c[0] + rng.gauss(0, spread))), (c[1] + rng.gauss(0, spread) + 180) % 360 - 180)
    anchors = {f"a{i}": near(centres[i % 3], 0.05) for i in range(24)} | {"far": (-30.0, 5.0), "none": (None, 1.0)}
    points = {i: near(centres[i % 3], 0.1) for i in range(600)} | {600 + i: anchors["a0"] for i in range(40)}
    frame = lambda rows, name, kind: spark.createDataFrame([(k, i % 7, *v) for i, (k, v) in enumerate(rows.items())],
                                                           f"{name} {kind}, value long, latitude double, longitude double")
    pairs = {(a, p): distance(x, y) for a, x in anchors.items() if x[0] is not None for p, y in points.items()}
    return (frame(anchors, "place_id", "string"), frame(points | {9999: (None, None)}, "business_id", "long"),
            {k: d for k, d in pairs.items() if d <= RADIUS})


def test_counts_and_existence(places):
    anchors, points, pairs = places
    want = {}
    for a, p in pairs:
        n, total = want.get(a, (0, 0))
        want[a] = n + 1, total + p % 7
    points = points.where("latitude is not null")
    assert {r.place_id: (r.points, r.value) for r in count_within(anchors, points, RADIUS, "place_id", ["value"]).collect()} == want
    found = [r.place_id for r in any_within(anchors, points, RADIUS, "place_id").collect()]
    assert sorted(found) == sorted(want)
    assert count_within(anchors, points.limit(0), RADIUS, "place_id").count() == 0


@pytest.mark.parametrize("crowd", [5, 500])
def test_nearest_points(places, crowd):
    anchors, points, pairs = places
    want = {}
    for (a, p), d in sorted(pairs.items(), key=lambda item: (round(item[1], 3), item[0][1])):
        want.setdefault(a, []).append(p)
    found = {}
    for r in nearest_k(nearest_candidates(anchors, points, RADIUS, 20, "place_id", "business_id", crowd), 20).orderBy("rank").collect():
        found.setdefault(r.place_id, []).append(r.business_id)
    assert found == {a: p[:20] for a, p in want.items()}


def test_a_growing_city_adds_no_candidates(spark):
    def candidates(shops):
        rng = np.random.default_rng(1)
        at = rng.normal(0, 0.05, (shops, 2)) + [40.0, -75.0]
        points = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(at)], "business_id long, latitude double, longitude double")
        anchors = spark.createDataFrame([(f"a{i}", 40.0 + i / 500, -75.0) for i in range(10)], "place_id string, latitude double, longitude double")
        return nearest_candidates(anchors, points, RADIUS, 20, "place_id", "business_id", crowd=50).count()

    assert candidates(20_000) < 2 * candidates(2_000) < 10 * 2_000


def test_an_anchor_brings_few_points_to_the_ranking(spark):
    at = np.random.default_rng(2).normal(0, 0.05, (5000, 2)) + [40.0, -75.0]
    points = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(at)], "business_id long, latitude double, longitude double")
    anchors = spark.createDataFrame([(f"a{i}", 40.0 + i / 500, -75.0) for i in range(30)], "place_id string, latitude double, longitude double")
    assert 30 * 20 <= nearest_candidates(anchors, points, RADIUS, 20, "place_id", "business_id").count() < 2 * 30 * 20


def shuffled_rows(df):
    """Run the query and count the rows that all its exchanges carry."""
    df.collect()
    rows, todo = 0, [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            todo.append(node.plan())
        elif node.nodeName() == "Exchange":
            rows += node.metrics().apply("shuffleRecordsWritten").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_one_crowded_place_leaves_other_points_alone(spark):
    """Made-up shops: 4,000 spread over a city, and 600 at one address."""
    at = [*(np.random.default_rng(4).normal(0, 0.05, (4000, 2)) + [40.0, -75.0]), *[(40.01, -75.01)] * 600]
    points = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(at)], "business_id long, latitude double, longitude double")
    anchors = spark.createDataFrame([("a", 40.01, -75.01)], "place_id string, latitude double, longitude double")
    near = nearest_candidates(anchors, points, RADIUS, 20, "place_id", "business_id", crowd=50)
    assert 4000 < shuffled_rows(near) < 5000
    assert [r.business_id for r in nearest_k(near, 20).orderBy("rank").collect()] == [*range(4000, 4020)]


def test_anchors_seen_from_the_points(places):
    anchors, points, pairs = places
    values = {r.place_id: r.value for r in anchors.collect()}
    got = {r.business_id: tuple(r)[1:] for r in anchors_around(points, anchors, RADIUS, "business_id", "place_id", "value").collect()}
    assert len(got) == 641
    for p, (n, total, nearest, nearest_m) in got.items():
        own = sorted((round(d, 3), a) for (a, q), d in pairs.items() if q == p)
        assert (n, total, nearest) == (len(own), sum(values[a] for _, a in own) if own else None, own[0][1] if own else None)
        assert not own or nearest_m == pytest.approx(own[0][0], abs=1e-3)


def test_only_crowded_cubes_are_dealt_into_parts(spark, monkeypatch, places):
    anchors, points, pairs = places
    monkeypatch.setattr(radius, "PART_POINTS", 50)
    got = radius.radius_join(anchors.drop("value"), points.drop("value"), RADIUS)
    assert sorted((r.place_id, r.business_id) for r in got.collect()) == sorted(pairs)


@pytest.mark.parametrize("limits", [(100_000, 1000, 4000), (50, 3, 40)])
def test_shared_points_equal_comparing_every_two_circles(spark, monkeypatch, places, limits):
    for name, limit in zip(("_REGION_POINTS", "_ROWS", "_COLUMNS"), limits):
        monkeypatch.setattr(overlap, name, limit)
    anchors, points, pairs = places
    number = {r.place_id: i for i, r in enumerate(anchors.collect())}
    near = {}
    for (a, p), _ in pairs.items():
        near.setdefault(number[a], set()).add(p)
    want = {(a, b): len(near[a] & near[b]) for a in near for b in near if a <= b and near[a] & near[b]}
    circles = spark.createDataFrame([(number[r.place_id], r.latitude, r.longitude) for r in anchors.collect()], "n long, latitude double, longitude double")
    got = overlap.shared_points(circles, points.union(points), RADIUS, "n", "business_id")
    assert {(r.a, r.b): r.points for r in got.collect()} == want
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan  # pairs of circle and point are never rows


def test_known_values_keep_their_ids(spark):
    known = spark.createDataFrame([(1, "b"), (2, None), (5, "gone")], "id long, city string")
    values = spark.createDataFrame([("z", 1), (None, 2), ("a", 3), ("b", 4)], "city string, first long")
    got = {r.city: r.id for r in extend_keys(known, values, ["city"], [F.col("first")], "id").collect()}
    assert got == {"b": 1, None: 2, "gone": 5, "z": 6, "a": 7}


def rounded(rows):
    value = lambda v: float(f"{v:.9g}") if isinstance(v, float) else v
    return sorted((tuple(map(value, r)) for r in rows), key=str)
