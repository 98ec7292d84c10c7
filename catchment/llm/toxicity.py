"""Toxicity classifier: averaged character n-gram embeddings under a linear softmax.

A word is the average of the vectors of its character n-grams (3 to 5 bytes, word ends included), a text the
average of its distinct words, and a softmax over two classes reads that average. A misspelt or inflected insult
shares most n-grams with the spellings seen in training, so it lands near them. A few neutral words are counted
into every average, which keeps one odd word from deciding over a short or repetitive text.

Vectors and softmax are trained together. With two classes only the difference of the class weights counts, and
averaging is linear, so a trained vector acts through one number: its product with that difference. Scoring looks
up these numbers for all n-grams of a block of texts at once.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.labelled import labelled_texts
from catchment.llm.words import Words, words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAMS = (3, 4, 5)
BUCKET_BITS = 17
NEUTRAL_WORDS = 40
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _grams(block: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket of the n-gram at each place, and each word's first and last place."""
    length = block.ends - block.starts
    inside = np.repeat(block.starts - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
    spaced = np.full(length.sum() + len(length) + 1 + max(GRAMS), ord(" "), np.uint8)
    spaced[np.arange(len(inside)) + np.repeat(np.arange(1, len(length) + 1), length)] = _LOWER[block.data[inside]]
    to = np.cumsum(length + 1)
    start = to - length - 1
    value = spaced.astype(np.uint32) + np.uint32(1)
    h = np.zeros(len(spaced), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        h = h[:len(spaced) - n + 1] * np.uint32(0x01000193) + value[n - 1:]
        if n in GRAMS:
            bucket = ((h ^ (h >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - BUCKET_BITS)
            yield bucket, start, np.maximum(start, to + 2 - n)


@dataclass(frozen=True)
class ToxicityModel:
    """By n-gram bucket, what it adds to the log-odds, and what a text starts with."""

    weights: np.ndarray
    base: float

    def probability(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        out = [np.zeros(0)]
        for block in map(Words.distinct, words(column)):
            total, count = np.zeros(len(block.starts)), np.zeros(len(block.starts))
            for bucket, start, to in _grams(block):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[bucket], dtype=np.float64)])
                total += sums[to] - sums[start]
                count += to - start
            sums = np.concatenate([[0.0], np.cumsum(total / np.maximum(count, 1))])
            mean = np.diff(sums[block.first]) / (np.diff(block.first) + NEUTRAL_WORDS)
            out.append(1 / (1 + np.exp(-(mean + self.base))))
        return np.concatenate(out)


def gram_shares(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each text, the n-gram buckets it has and the share of each in its average."""
    for block in map(Words.distinct, words(column)):
        n_words, places = np.diff(block.first), list(_grams(block))
        in_word = np.maximum(sum(to - start for _, start, to in places), 1)
        text_of = np.repeat(np.arange(len(n_words)), n_words)
        keys, shares = [np.zeros(0, np.int64)], [np.zeros(0)]
        for bucket, start, to in places:
            n = to - start
            at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            keys.append((np.repeat(text_of, n) << BUCKET_BITS) + bucket[at])
            shares.append(np.repeat(1 / in_word / (n_words + NEUTRAL_WORDS)[text_of], n))
        key, own = np.unique(np.concatenate(keys), return_inverse=True)
        share = np.bincount(own, np.concatenate(shares), len(key)).astype(np.float32)
        ends = np.searchsorted(key, np.arange(len(n_words) + 1) << BUCKET_BITS)
        for i, j in zip(ends[:-1], ends[1:]):
            yield (key[i:j] & ((1 << BUCKET_BITS) - 1)).astype(np.int32), share[i:j]


def fit_embeddings(grams: pa.ListArray, shares: pa.ListArray, y: np.ndarray, weight: np.ndarray, width: int = 8,
                   epochs: int = 12, batch: int = 100, rate: float = 0.3, decay: float = 1e-4) -> ToxicityModel:
    """Train n-gram vectors and the softmax together by Adam on small batches of texts.

    ``grams`` and ``shares`` are as from ``gram_shares``; ``weight`` says how many texts each one stands for.
    Without two labels, every score is the labels' share.
    """
    share = ((y * weight).sum() + 0.5) / (weight.sum() + 1)
    base = np.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(base))
    offsets = np.concatenate([[0], np.cumsum(grams.value_lengths().to_numpy())])
    gram, part = grams.flatten().to_numpy(), shares.flatten().to_numpy()
    rng = np.random.default_rng(7)
    parts = [rng.normal(0, 0.1, (1 << BUCKET_BITS, width)).astype(np.float32), rng.normal(0, 1, width), np.array([base])]
    mean, square = [np.zeros_like(p) for p in parts], [0.0, 0.0, 0.0]
    step, n_batches = 0, -(-len(y) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for chosen in np.array_split(order, n_batches):
            # Steps shrink to nothing: at full size, the last few batches could spoil what all others taught.
            pace = rate * (1 - step / (epochs * n_batches))
            step += 1
            vectors, softmax, start = parts
            n = offsets[chosen + 1] - offsets[chosen]
            at = np.repeat(offsets[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
            own, used, text_of = part[at], gram[at], np.repeat(np.arange(len(chosen)), n)
            logit = np.bincount(text_of, (vectors @ softmax)[used] * own, len(chosen)) + start
            error = (1 / (1 + np.exp(-logit)) - y[chosen]) * weight[chosen] / weight.mean() / len(chosen)
            each = np.bincount(used, error[text_of] * own, len(vectors))
            slopes = [np.outer(each, softmax), each @ vectors, error.sum(keepdims=True)]
            for i, (p, g, m) in enumerate(zip(parts, slopes, mean)):
                m += 0.1 * (g - m)
                # One step size for all n-grams, so that rare ones do not learn as fast as telling ones.
                square[i] += 0.01 * (float((g * g).max()) - square[i])
                size = np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-12
                p -= (pace * (20 if i == 0 else 1) / (1 - 0.9 ** step) / size) * m
                if i == 0:
                    p *= 1 - decay
    return ToxicityModel((parts[0] @ parts[1]).astype(np.float32), float(parts[2][0]))


def _gram_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = list(gram_shares(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in rows], pa.list_(pa.int32())),
                                          pa.array([s for _, s in rows], pa.list_(pa.float32())),
                                          batch.column(1), batch.column(2), pa.array([zlib.crc32(g) for g, _ in rows], pa.int64())],
                                         ["grams", "shares", "label", "weight", "place"])


def _fit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if parts := list(batches):
        rows = pa.Table.from_batches(parts)
        model = fit_embeddings(rows["grams"].combine_chunks(), rows["shares"].combine_chunks(),
                               rows["label"].to_numpy(), rows["weight"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.base])], ["weights", "base"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4_000,
                 leave_out: tuple[int, int] | None = None, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityModel:
    """Fit the model on at most ``per_label`` documents of either label (see ``labelled_texts``).

    One executor trains on the sample; the driver receives the finished model only. A text takes 8 bytes for each
    distinct n-gram bucket it has, 1 MB at most.
    """
    sample = labelled_texts(docs, labels, label_col, per_label, leave_out, id_col, text_col)
    rows = (sample.mapInArrow(_gram_rows, "grams array<int>, shares array<float>, label double, weight double, place bigint")
            .repartition(1).sortWithinPartitions("place").mapInArrow(_fit_rows, "weights binary, base double").collect())
    if not rows:
        return fit_embeddings(pa.array([], pa.list_(pa.int32())), pa.array([], pa.list_(pa.float32())), np.zeros(0), np.zeros(0))
    return ToxicityModel(np.frombuffer(rows[0]["weights"], np.float32), rows[0]["base"])


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """The probability that a whole text is toxic, as a column; a null text scores as an empty one."""
    return F.arrow_udf(lambda texts: pa.array(model.probability(texts), pa.float64()), "double")(F.col(text_col))
