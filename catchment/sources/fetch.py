"""Enrich rows with service responses fetched on the executors.

The lookups of the study (name lookup, geocoding, radius search) are GET requests whose parameters come from
row values. ``fetch_responses`` sends each distinct request once, spread over ``partitions`` tasks so the
number of concurrent calls is bounded, retries the statuses listed in ``retry_statuses`` a fixed number of
times with a pause, and returns one row per request with the final status, the number of attempts and the
body. A null request key skips the call.

Spark may run a task again, so only idempotent GET requests belong here, and results should be saved
(for example with ``storage.save_snapshot``) before anything reads them twice. Credentials are passed as
headers to the transport and never stored in a column.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fetch loop travels with each task by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# A transport takes (url, params, headers) and returns (status, body text).
Transport = Callable[[str, Mapping[str, str], Mapping[str, str]], tuple[int | None, str]]


def urllib_transport(timeout_s: float = 30.0) -> Transport:
    """GET with the standard library; HTTP errors are returned as their status and body, and a
    failed connection as a null status with the error's text."""
    def get(url: str, params: Mapping[str, str], headers: Mapping[str, str]) -> tuple[int, str]:
        full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
        request = urllib.request.Request(full, headers=dict(headers), method="GET")
        try:
            with urllib.request.urlopen(request, timeout=timeout_s) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException) as err:
            return None, f"{type(err).__name__}: {err}"
    return get


@dataclass(frozen=True)
class FetchPolicy:
    """Retry rule: statuses to retry (None stands for a failed connection), how many retries after the first attempt, and the pause between."""

    retry_statuses: frozenset[int | None] = frozenset({500, None})
    max_retries: int = 10
    wait_s: float = 3.0


def _fetch_batches(url: str, transport_factory: Callable[[], Transport], headers: Mapping[str, str],
                   policy: FetchPolicy, sleep: Callable[[float], None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for key, params in zip(pdf["request_key"], pdf["params"]):
                if key is None:
                    continue
                attempts, status, body = 0, None, None
                while True:
                    attempts += 1
                    status, body = transport(url, json.loads(params) if params else {}, headers)
                    if status not in policy.retry_statuses or attempts > policy.max_retries:
                        break
                    sleep(policy.wait_s)
                out.append({"request_key": key, "status": status, "attempts": attempts, "body": body})
            yield pd.DataFrame.from_records(out, columns=RESPONSE_SCHEMA.names).astype({"status": "Int32"})
    return run


def fetch_responses(requests: DataFrame, key_col: str, params: Mapping[str, str], url: str,
                    transport_factory: Callable[[], Transport] = urllib_transport,
                    headers: Mapping[str, str] | None = None, policy: FetchPolicy = FetchPolicy(),
                    partitions: int = 8, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One response row (request_key, status, attempts, body) per distinct non-null request key.

    ``params`` maps a request parameter to the column holding its value; the key column identifies the
    request. Requests are de-duplicated before any call and spread over ``partitions`` tasks.
    """
    param_json = F.to_json(F.struct(*[F.col(c).cast("string").alias(p) for p, c in params.items()]))
    distinct = (requests.where(F.col(key_col).isNotNull())
                .select(F.col(key_col).cast("string").alias("request_key"), param_json.alias("params"))
                .dropDuplicates(["request_key"])
                .repartition(partitions, "request_key"))
    return distinct.mapInPandas(_fetch_batches(url, transport_factory, dict(headers or {}), policy, sleep),
                                RESPONSE_SCHEMA)


def attach_responses(rows: DataFrame, key_col: str, responses: DataFrame) -> DataFrame:
    """Join fetched responses back to every row with that request key; rows without one get nulls."""
    return rows.join(responses.withColumnRenamed("request_key", key_col), on=key_col, how="left")
