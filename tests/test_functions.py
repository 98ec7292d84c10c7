import math

import pytest
from pyspark.sql import functions as F

from catchment.functions import (haversine_m, name_key, parse_currency, parse_grouped_number, parse_whole_number,
                                 price_tier, replace_hyphens, require_comma, strip_markers, token_from_end)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_name_key_ignores_case_punctuation_and_spacing_but_not_accents(spark):
    assert one(spark, name_key, "  St. Mary's   College--North ") == "st mary s college north"
    assert one(spark, name_key, "ÉCOLE Supérieure") == "école supérieure"
    assert one(spark, name_key, "Ecole Superieure") != one(spark, name_key, "École Supérieure")
    assert one(spark, name_key, None) is None


def test_numbers(spark):
    assert one(spark, parse_currency, "$1,234,567") == 1234567.0
    assert one(spark, parse_grouped_number, "42,519") == 42519.0
    assert one(spark, parse_currency, "$12,500 (in-state)") is None
    assert one(spark, parse_grouped_number, "") is None
    assert one(spark, parse_grouped_number, " 950 ") == 950.0
    assert one(spark, parse_grouped_number, "NaN") is None
    assert one(spark, parse_grouped_number, None) is None
    assert one(spark, price_tier, "$$$") == 3
    assert one(spark, price_tier, None) is None
    assert one(spark, parse_whole_number, "1901.0") == 1901
    assert one(spark, parse_whole_number, "1901*") is None


def test_text_rules(spark):
    assert one(spark, lambda c: token_from_end(c, 3), "U, Lakeview, CA, USA") == "Lakeview"
    assert one(spark, lambda c: token_from_end(c, 3, trim=False), "U, Lakeview, CA, USA") == " Lakeview"
    assert one(spark, lambda c: token_from_end(c, 3), "U, USA") is None
    assert one(spark, require_comma, "950") is None
    assert one(spark, require_comma, "12,345") == "12,345"
    assert one(spark, strip_markers, " 1901* \n") == "1901"
    assert one(spark, replace_hyphens, "Alder-College") == "Alder College"


def _hav(a, b, c, d):
    r = 6371008.8
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, x)))


@pytest.mark.parametrize("pts", [(0.0, 0.0, 0.0, 0.0), (10.0, 179.99, 10.0, -179.99), (89.99, 0.0, 89.99, 180.0), (34.0, -118.0, 34.1, -118.2)])
def test_haversine_matches_python_and_nulls(spark, pts):
    df = spark.createDataFrame([pts], "a double, b double, c double, d double")
    got = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert got == pytest.approx(_hav(*pts), abs=1e-6)
    nulls = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    assert nulls.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] is None


def test_only_valid_json_bodies_are_decoded(spark):
    from catchment.functions import json as J
    bodies = {
        (J.AUTOCOMPLETE_SCHEMA, J.top_prediction): '{"predictions": [{"description": "A, B", "place_id": "p"}], "status": "OK"}',
        (J.GEOCODE_SCHEMA, J.first_location): '{"results": [{"geometry": {"location": {"lat": 1.5, "lng": 2}}}]}',
        (J.SEARCH_SCHEMA, J.search_businesses): '{"businesses": [{"id": "1", "name": "T", "coordinates": {"latitude": 1.0}}], "total": 1}',
    }
    for (schema, read), good in bodies.items():
        bad = [good.replace('"', "'"), good + " and more", good + "}", good + "," + good, good[:-9], "", "null", "[]", None]
        rows = spark.createDataFrame([(good,), (f" {good}\n",), *((b,) for b in bad)], "body string")
        decoded = [r[0] for r in J.decode(rows.coalesce(1), schema).select(read(F.col("answer"))).collect()]
        assert decoded[0] and decoded[1] == decoded[0] and decoded[2:] == [None] * len(bad), decoded
