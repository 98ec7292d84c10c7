"""Bookkeeping over stored service responses: copies, answers, outcomes and decoded bodies.

A request (endpoint, key) may have several attempts, and a response may have been delivered twice as an
identical copy with the same ``response_id``. Every function here is a grouped aggregate that combines
partially before the shuffle, so a request or key with very many rows is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions import json as J

REQUEST_KEY = ["endpoint", "request_key"]


def _latest_order() -> Column:
    """Recency of a response: requested_at, then attempt, then response_id."""
    return F.struct(F.col("requested_at"), F.col("attempt"), F.col("response_id"))


def ok_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Successful (status 200) responses of one endpoint, delivered copies included.

    Copies are identical, so they are best dropped after decoding, when a row no longer carries its body.
    """
    return responses.where((F.col("endpoint") == endpoint) & (F.col("status") == 200))


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per request with a successful response: the latest successful one (requested_at, attempt, id)."""
    ok = responses.where(F.col("status") == 200)
    latest = ok.groupBy(*REQUEST_KEY).agg(
        F.max_by(F.struct("response_id", "requested_at", "body"), _latest_order()).alias("_a"))
    return latest.select(*REQUEST_KEY, "_a.response_id", "_a.requested_at", "_a.body")


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Per request: attempts, final status, success and timing; copies count once."""
    return responses.groupBy(*REQUEST_KEY).agg(
        F.count_distinct("response_id").alias("attempts"),
        F.max_by(F.col("status"), _latest_order()).alias("final_status"),
        F.bool_or(F.col("status") == 200).alias("succeeded"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("received_at").alias("last_received_at"))


def decode_predictions(ok: DataFrame) -> DataFrame:
    """Top prediction's description and place id per autocomplete response."""
    top = J.top_prediction(F.col("answer"))
    return J.decode(ok, J.AUTOCOMPLETE_SCHEMA).select("response_id", "request_key", top["description"].alias("description"),
                     top["place_id"].alias("place_id"))


def decode_coordinates(ok: DataFrame) -> DataFrame:
    """First geocoding result's latitude and longitude per geocode response."""
    loc = J.first_location(F.col("answer"))
    return J.decode(ok, J.GEOCODE_SCHEMA).select("response_id", "request_key", loc["lat"].alias("latitude"), loc["lng"].alias("longitude"))


def decode_businesses(ok: DataFrame, keep: tuple[str, ...] = ("response_id", "request_key")) -> DataFrame:
    """One row per listed business of each search response, position from 1 in body order."""
    # The outer form, because Spark would parse the bodies again to filter out those without businesses beforehand.
    exploded = J.decode(ok, J.SEARCH_SCHEMA).select(*keep, F.posexplode_outer(J.search_businesses(F.col("answer"))).alias("_pos", "_b"))
    fields = J.business_fields(F.col("_b"))
    return exploded.where("_pos is not null").select(*keep, (F.col("_pos") + 1).cast("int").alias("position"),
                           *[c.alias(name) for name, c in fields.items()])
