"""Decoders for the bodies of stored service responses.

``decode`` parses the bodies against a fixed schema, and the other functions read from the parsed answer. A body that
is not valid JSON, or lacks the path, yields nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name lookup: {"predictions": [{"description", "place_id"}, ...], "status"}
AUTOCOMPLETE_SCHEMA = T.StructType([
    T.StructField("predictions", T.ArrayType(T.StructType([
        T.StructField("description", T.StringType()),
        T.StructField("place_id", T.StringType()),
    ]))),
    T.StructField("status", T.StringType()),
])

# Geocoding: {"results": [{"formatted_address", "place_id", "geometry": {"location": {"lat", "lng"}}}], ...}
GEOCODE_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("formatted_address", T.StringType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("geometry", T.StructType([
            T.StructField("location", T.StructType([
                T.StructField("lat", T.DoubleType()),
                T.StructField("lng", T.DoubleType()),
            ])),
        ])),
    ]))),
    T.StructField("status", T.StringType()),
])

# Radius search: {"businesses": [{"id", "name", "review_count", "rating", "coordinates", "distance",
# "price"?, "categories": [{"alias"}]}], "total", "region"}. The id is read as text, then as a number.
BUSINESS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("distance", T.DoubleType()),
    T.StructField("price", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StructType([T.StructField("alias", T.StringType())]))),
])
SEARCH_SCHEMA = T.StructType([
    T.StructField("businesses", T.ArrayType(BUSINESS_SCHEMA)),
    T.StructField("total", T.LongType()),
])

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode(responses: DataFrame, schema: T.StructType) -> DataFrame:
    """Replace ``body`` by ``answer``: the body as a struct, null unless it is one valid JSON value.

    Parsing is a step of its own, so that each body is parsed once however many fields are read from the answer.
    Spark stops reading after the first value. As the only item of an array, a value with text after it is
    either malformed or one of several.
    """
    items = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(schema), _STRICT)
    return (responses.withColumn("_items", items)
            .withColumn("answer", F.when(F.size("_items") == 1, F.get("_items", F.lit(0)))).drop("body", "_items"))


def top_prediction(answer: Column) -> Column:
    """Struct (description, place_id) of the first prediction; null when there is none."""
    return F.get(answer["predictions"], 0)


def first_location(answer: Column) -> Column:
    """Struct (lat, lng) of the first geocoding result; null when there is none."""
    return F.get(answer["results"], 0)["geometry"]["location"]


def search_businesses(answer: Column) -> Column:
    """Array of business structs of a radius search; null when the answer has none."""
    return answer["businesses"]


def business_fields(b: Column) -> dict[str, Column]:
    """The flat fields of one decoded business struct."""
    return {
        "business_id": b["id"].try_cast("bigint"),
        "name": b["name"],
        "review_count": b["review_count"],
        "rating": b["rating"],
        "latitude": b["coordinates"]["latitude"],
        "longitude": b["coordinates"]["longitude"],
        "distance": b["distance"],
        "price": b["price"],
        "categories": F.transform(b["categories"], lambda c: c["alias"]),
    }
