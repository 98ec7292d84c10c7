"""Nesting rows into aligned arrays per key, and flattening them back.

Arrays are built from structs, never from separate ``collect_list`` calls, because ``collect_list`` drops
nulls and would misalign parallel arrays. Callers bound the group size (for example with a top-k) before
nesting, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field_getter(name: str):
    return lambda item: item[name]


def nest_by_key(anchors: DataFrame, items: DataFrame, key: str, position_col: str,
                fields: Sequence[str]) -> DataFrame:
    """Add one array column per field to every anchor row, items in position order.

    Anchors without items get empty (not null) arrays.
    """
    types = {f.name: f.dataType for f in items.schema.fields}
    grouped = items.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(position_col).alias("_pos"), *[F.col(f) for f in fields])))
        .alias("_items"))
    out = anchors.join(grouped, on=key, how="left")
    arrays = {f: F.coalesce(F.transform(F.col("_items"), _field_getter(f)),
                            F.array().cast(T.ArrayType(types[f])))
              for f in fields}
    return out.withColumns(arrays).drop("_items")


def flatten_nested(df: DataFrame, keep_cols: Sequence[str], array_cols: Sequence[str],
                   position_col: str = "position") -> DataFrame:
    """One row per array position (numbered from 1); a row with empty arrays gives one row of nulls."""
    zipped = F.arrays_zip(*[F.col(c) for c in array_cols])
    exploded = df.select(*keep_cols, F.posexplode_outer(zipped).alias("_pos", "_item"))
    return exploded.select(
        *keep_cols,
        (F.col("_pos") + 1).cast("int").alias(position_col),
        *[F.col("_item")[c].alias(c) for c in array_cols])
