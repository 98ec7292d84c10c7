"""Fetching with an in-process fake transport: no network and no server are involved."""
import json
import sys

from pyspark import cloudpickle

from catchment.sources.fetch import FetchPolicy, attach_responses, fetch_responses

# The fake transport below runs in Python workers, which cannot import this test module; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def expect_three_seconds(seconds):
    if seconds != 3.0:
        raise AssertionError(f"unexpected pause {seconds}")


class ScriptedTransport:
    """Made-up service answers: a fixed status sequence per requested name."""

    script = {"flaky": [500, 500, 200], "down": [500] * 20, "missing": [404], "fine": [200]}

    def __init__(self):
        self.calls = {}

    def __call__(self, url, params, headers):
        name = params["input"]
        n = self.calls.get(name, 0)
        self.calls[name] = n + 1
        status = self.script[name][min(n, len(self.script[name]) - 1)]
        return status, json.dumps({"input": name, "attempt": n + 1, "auth": "Authorization" in headers})


def test_retries_and_attempts(spark):
    rows = spark.createDataFrame([("flaky",), ("down",), ("missing",), ("fine",), ("fine",), (None,)], "name string")
    got = fetch_responses(rows, "name", {"input": "name"}, "https://service.invalid/lookup",
                          transport_factory=ScriptedTransport, headers={"Authorization": "made-up-token"},
                          policy=FetchPolicy(retry_statuses=frozenset({500}), max_retries=10, wait_s=3.0),
                          partitions=2, sleep=expect_three_seconds)
    assert got.count() == 4  # one call sequence per distinct non-null key
    result = {r.request_key: (r.status, r.attempts) for r in got.collect()}
    assert result == {"flaky": (200, 3), "down": (500, 11), "missing": (404, 1), "fine": (200, 1)}
    body = json.loads(got.where("request_key = 'fine'").first().body)
    assert body["auth"] is True and "made-up-token" not in got.where("request_key = 'fine'").first().body
    joined = attach_responses(rows, "name", got)
    assert joined.count() == 6 and joined.where("status IS NULL").count() == 1


def test_failed_connections_are_retried_and_reported(spark):
    class Unreachable:
        def __call__(self, url, params, headers):
            return None, "TimeoutError: made up for the test"

    rows = spark.createDataFrame([("a",), ("b",)], "name string")
    got = fetch_responses(rows, "name", {"input": "name"}, "https://service.invalid/", transport_factory=Unreachable,
                          policy=FetchPolicy(max_retries=2), sleep=expect_three_seconds).collect()
    assert [(r.status, r.attempts, r.body[:12]) for r in got] == [(None, 3, "TimeoutError")] * 2
