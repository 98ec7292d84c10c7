"""Quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few numbers (lengths, shares of kinds of characters, repetition). The model keeps
one lookup table per number and one per interacting pair of numbers, indexed by bins; a score is the sum of
the entries a text falls into, so every decision can be read off the tables. The tables are learned by cyclic
boosting: turn by turn, each gets a small step from a shallow tree fitted to what the others leave unexplained.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.labelled import labelled_texts
from catchment.llm.words import words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("log_bytes", "log_words", "word_length", "upper", "digits", "sentence_marks", "symbols", "non_ascii",
            "lines_per_word", "new_words", "new_pairs", "repeats", "commonest_word", "symbol_ends", "letter_words")
_KINDS = {"upper": range(65, 91), "digits": range(48, 58), "sentence_marks": map(ord, ".,;:?'\"-()"),
          "symbols": map(ord, "!#$%&*+/<=>@[\\]^_`{|}~"), "non_ascii": range(128, 256), "lines_per_word": [10]}
_IS_KIND = {name: np.isin(np.arange(256), list(codes)) for name, codes in _KINDS.items()}
_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def describe(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of ``FEATURES`` per text; a text without words has zeros."""
    rows = [np.zeros((0, len(FEATURES)), np.float32)]
    for block in words(column):
        n_bytes, n_words = np.diff(block.offsets), np.diff(block.first)
        share = {}
        for name, is_kind in _IS_KIND.items():
            sums = np.concatenate([[0], np.cumsum(is_kind[block.data])])
            share[name] = np.diff(sums[block.offsets]) / np.maximum(n_words if name == "lines_per_word" else n_bytes, 1)
        h = block.hashes()
        per_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[block.first]) / np.maximum(n_words, 1)
        again = np.zeros(len(h), bool)
        again[1:] = h[1:] == h[:-1]
        pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
        own = np.zeros((len(n_words), 3))
        for i, (a, b) in enumerate(zip(block.first[:-1].tolist(), block.first[1:].tolist())):
            if b > a:
                change = np.flatnonzero(np.diff(np.sort(h[a:b])))
                runs = np.diff(np.concatenate([[-1], change, [b - a - 1]]))
                own[i] = (len(runs) / (b - a), (1 + np.count_nonzero(np.diff(np.sort(pairs[a:b - 1])))) / (b - a),
                          runs.max() / (b - a))
        last = block.data[block.ends - 1] if len(h) else block.data[:0]
        letters = np.concatenate([[0], np.cumsum(_IS_LETTER[block.data])])
        table = np.column_stack([
            np.log1p(n_bytes), np.log1p(n_words), per_text(block.ends - block.starts),
            *(share[name] for name in _KINDS), own[:, 0], own[:, 1], per_text(again), own[:, 2],
            per_text(_IS_KIND["symbols"][last]), per_text(letters[block.ends] > letters[block.starts])])
        rows.append(np.where(n_words[:, None] > 0, table, 0).astype(np.float32))
    return np.concatenate(rows)


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges by feature, a table of log-odds by feature, and tables of interacting pairs."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)]) if len(x) else \
            np.zeros((len(self.edges), 0), int)

    def probability(self, x: np.ndarray) -> np.ndarray:
        at = self.bins(x)
        total = np.full(len(x), self.base)
        for table, b in zip(self.tables, at):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[at[i], at[j]]
        return 1 / (1 + np.exp(-total))


def _step(g: np.ndarray, h: np.ndarray, leaf_weight: float, depth: int) -> np.ndarray:
    """The values of a shallow tree over ordered bins, from their sums of gradients and curvatures."""
    value = g.sum() / (h.sum() + leaf_weight)
    out = np.full(len(g), value)
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left_g ** 2 / (left_h + leaf_weight) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + leaf_weight)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g.sum() * value + 1e-9:
            out[:cut] = _step(g[:cut], h[:cut], leaf_weight, depth - 1)
            out[cut:] = _step(g[cut:], h[cut:], leaf_weight, depth - 1)
    return out


def _pair_step(g: np.ndarray, h: np.ndarray, leaf_weight: float) -> tuple[np.ndarray, float]:
    """The same over two features: one cut of the first, then one of the second on either side. Also its gain."""
    best, gain = np.full(g.shape, g.sum() / (h.sum() + leaf_weight)), -1.0
    for cut in range(1, len(g)):
        out, total = np.empty(g.shape), 0.0
        for side in (slice(None, cut), slice(cut, None)):
            own_g, own_h = g[side].sum(0), h[side].sum(0)
            out[side] = _step(own_g, own_h, leaf_weight, 1)
            total += float((out[side][0] * own_g).sum())
        if total > gain:
            best, gain = out, total
    return best, gain


def fit_additive_model(x: np.ndarray, y: np.ndarray, weight: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.15,
                       n_pairs: int = 6, leaf_weight: float = 2.0) -> AdditiveModel:
    """Learn the tables by cyclic boosting on the logistic loss; ``weight`` says how many texts a row stands for.
    With fewer than two labels or no rows, every score is the labels' share (a half without any)."""
    share = ((y * weight).sum() + 0.5) / (weight.sum() + 1)
    base = float(np.log(share / (1 - share)))
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(y) else np.zeros(0) for column in x.T]
    model = AdditiveModel(base, edges, [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(y)) < 2:
        return model
    at, total = model.bins(x), np.full(len(y), base)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return weight * (y - p), weight * p * (1 - p)

    for _ in range(rounds):
        for table, b in zip(model.tables, at):
            g, h = gradients()
            step = rate * _step(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)), leaf_weight, 2)
            table += step
            total += step[b]

    def sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        flat = at[i] * shape[1] + at[j]
        return tuple(np.bincount(flat, v, shape[0] * shape[1]).reshape(shape) for v in gradients())

    gain = {(i, j): _pair_step(*sums(i, j), leaf_weight)[1] for i in range(len(edges)) for j in range(i)}
    for pair in sorted(gain, key=gain.get, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]])))
    for _ in range(rounds // 5):
        for (i, j), table in model.pairs.items():
            step = rate * _pair_step(*sums(i, j), leaf_weight)[0]
            table += step
            total += step[at[i], at[j]]
    return model


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = describe(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float32())), batch.column(1),
                                          batch.column(2)], ["x", "label", "weight"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 10_000,
                leave_out: tuple[int, int] | None = None, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text") -> AdditiveModel:
    """Fit the model on at most ``per_label`` documents of either label (see ``labelled_texts``)."""
    sample = labelled_texts(docs, labels, label_col, per_label, leave_out, id_col, text_col)
    rows = sample.mapInArrow(_described, "x array<float>, label double, weight double").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the same model whatever order the rows arrive in
    return fit_additive_model(x[order], rows["label"].to_numpy()[order], rows["weight"].to_numpy()[order])


def quality_score(model: AdditiveModel, text_col: str = "text") -> Column:
    """The probability that a whole text is good, as a column; a null text scores as an empty one."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(describe(texts)), pa.float64())

    return F.arrow_udf(score, "double")(F.col(text_col))
