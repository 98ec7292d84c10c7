"""Property tests over generated inputs: the radius join equals brute force, ids are gapless and ordered."""
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catchment.operators.keys import number_rows
from catchment.operators.radius import radius_join

R = 6371008.8

lat = st.floats(min_value=-89.999, max_value=89.999, allow_nan=False)
lon = st.floats(min_value=-180.0, max_value=180.0, allow_nan=False)
jitter = st.floats(min_value=-0.3, max_value=0.3, allow_nan=False)


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, x)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(anchors=st.lists(st.tuples(lat, lon), min_size=1, max_size=6),
       offsets=st.lists(st.tuples(st.integers(min_value=0, max_value=5), jitter, jitter), min_size=1, max_size=40),
       radius=st.sampled_from([500.0, 16093.0, 40000.0]))
def test_radius_join_equals_brute_force(spark, anchors, offsets, radius):
    cands = []
    for i, (k, dlat, dlon) in enumerate(offsets):
        a_lat, a_lon = anchors[k % len(anchors)]
        c_lon = (a_lon + dlon + 180.0) % 360.0 - 180.0
        cands.append((i, max(-90.0, min(90.0, a_lat + dlat)), c_lon))
    a_df = spark.createDataFrame([(f"a{i}", a, b) for i, (a, b) in enumerate(anchors)],
                                 "place_id string, latitude double, longitude double")
    c_df = spark.createDataFrame(cands, "business_id long, latitude double, longitude double")
    got = {(r.place_id, r.business_id) for r in radius_join(a_df, c_df, radius).collect()}
    want = {(f"a{i}", j) for i, (a, b) in enumerate(anchors) for j, c, d in cands if haversine(a, b, c, d) <= radius}
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="abcé ", max_size=3)), min_size=0, max_size=60),
       parts=st.integers(min_value=1, max_value=9))
def test_number_rows_gapless_in_order(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "name string, pos long")
    numbered = number_rows(df, [F.col("name").asc_nulls_last(), F.col("pos").asc()], "id", partitions=parts)
    rows = sorted(numbered.frame.collect(), key=lambda r: r.id)
    assert numbered.count == len(values)
    assert [r.id for r in rows] == list(range(1, len(values) + 1))
    expected = sorted(range(len(values)), key=lambda i: (values[i] is None, (values[i] or "").encode(), i))
    assert [r.pos for r in rows] == expected
