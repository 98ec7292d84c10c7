"""Packing documents into padded training batches with little padding.

Texts of similar length share a bucket and are padded to its upper boundary. The boundaries come from the
histogram of all lengths: dynamic programming finds those that waste the fewest tokens. Inside a bucket,
neighbours in length fill batches up to a budget of tokens, padding included.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.operators.keys import number_rows


def word_tokens(text_col: str = "text") -> Column:
    """A text's words plus one end mark; 1 for a null text."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class Buckets:
    """Upper boundaries in tokens, and how many texts lie below each bucket."""

    edges: list[int]
    before: list[int]


def best_buckets(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> Buckets:
    """The at most ``n_buckets`` boundaries among the distinct ``lengths`` (ascending) that minimise padding, given how
    many texts have each length."""
    sizes = [int(x) for x in lengths]
    texts = [0, *map(int, np.cumsum(counts))]
    # The texts' own tokens are the same in every case, so the fewest padded tokens mean the least padding.
    best, cuts = [size * n for size, n in zip(sizes, texts[1:])], []
    for _ in range(min(n_buckets, len(sizes)) - 1):
        best, cut = _add_bucket(best, sizes, texts)
        cuts.append(cut)
    at, edges = len(sizes) - 1, []
    for cut in reversed([[0] * len(sizes), *cuts]):
        edges.append(at)
        if cut[at] == 0:
            break
        at = cut[at] - 1
    edges.reverse()
    return Buckets([sizes[e] for e in edges], [texts[e + 1] for e in [-1, *edges[:-1]]])


def _add_bucket(best: list[int], sizes: list[int], texts: list[int]) -> tuple[list[int], list[int]]:
    """The fewest padded tokens up to each length with one bucket more than ``best`` has, and where that bucket starts.

    A last bucket that starts at i costs ``best[i - 1] + size * (texts up to here - texts before i)``: a line over size.
    Later starts have flatter lines and sizes only grow, so the lowest line is found by walking along their lower hull.
    """
    lines, lowest = [(0, 0, 0)], 0  # slope, height at size 0, start
    totals, starts = [], []
    for j, size in enumerate(sizes):
        if j:
            slope, height = -texts[j], best[j - 1]
            while len(lines) - lowest > 1:
                (m1, h1, _), (m2, h2, _) = lines[-2:]
                if (height - h1) * (m1 - m2) > (h2 - h1) * (m1 - slope):
                    break
                lines.pop()
            lines.append((slope, height, j))
        value = lambda line: line[0] * size + line[1]
        while lowest + 1 < len(lines) and value(lines[lowest + 1]) < value(lines[lowest]):
            lowest += 1
        totals.append(value(lines[lowest]) + size * texts[j + 1])
        starts.append(lines[lowest][2])
    return totals, starts


def pack_documents(docs: DataFrame, id_col: str = "doc_id", length: Column | None = None, n_buckets: int = 16,
                   batch_tokens: int = 65_536) -> DataFrame:
    """Assign every document to a batch of at most ``batch_tokens`` tokens, padding included.

    ``length`` counts a document's tokens (by default its words and an end mark). Returns one row per document:
    ``id_col``, ``n_tokens``, ``bucket`` (from 0), ``padded_tokens`` (the bucket's boundary), ``batch`` (numbered
    within the bucket, from 0) and ``place`` in the batch (from 0). A document longer than the budget is a batch of
    its own; a null or empty text has its end mark only. The histogram of distinct lengths is
    gathered in one place; it has at most as many rows as the longest text has tokens.
    """
    sized = docs.select(F.col(id_col), F.coalesce(word_tokens() if length is None else length, F.lit(1))
                        .cast("long").alias("n_tokens"))
    order = [F.col("n_tokens"), F.xxhash64(id_col), F.col(id_col)]
    numbered = number_rows(sized, order, "_rank").frame
    histogram = numbered.groupBy("n_tokens").agg(F.count("*").alias("n")).orderBy("n_tokens").toPandas()
    buckets = (best_buckets(histogram["n_tokens"].to_numpy(), histogram["n"].to_numpy(), n_buckets)
               if len(histogram) else Buckets([1], [0]))
    bucket = sum((F.col("n_tokens") > edge).cast("int") for edge in buckets.edges)
    pick = lambda values: F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("bucket") + 1)
    place = F.col("_rank") - 1 - pick(buckets.before)
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_tokens")))
    return (numbered.withColumn("bucket", bucket).withColumn("padded_tokens", pick(buckets.edges))
            .select(id_col, "n_tokens", "bucket", "padded_tokens", F.floor(place / rows).alias("batch"),
                    (place % rows).alias("place")))
