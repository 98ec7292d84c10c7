"""Language-model scores of documents: smoothed word frequencies, refined by a hashed maximum-entropy model.

The probability of a word is split into that of its class given the words before it, and that of the word within
its class. Classes come from word endings, so unseen words have one too. The class is predicted by a softmax over
hashed features of the context: the last word, the one before it, and both their classes. The table of features
grows with the vocabulary. Within a class, words follow their smoothed frequencies.

Word counts cover all training texts. Each text's distinct words are sent once, in blocks of the vocabulary; a block
counts its words and returns what they add to each text's score, so no task holds the whole vocabulary. The
softmax weights are trained in turns: tasks take gradient steps through their own texts, and their changes are
averaged.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchment.llm.words import Words, mix, words
from catchment.session import ensure_checkpoint_dir
from catchment.sources.storage import new_stage_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLASSES = 32  # the last one is the end of a text
END = CLASSES - 1
LEAST_BUCKETS = 1 << 11
WORDS_A_BUCKET = 64  # at most, on average
SLICES = 32  # of the weights, to average the tasks' changes
TURNS = 4  # each takes its share of the training texts, together they take all
BLOCK_ENTRIES = 1_000_000
ROW_BITS = 12  # sums travel together for so many neighbouring rows

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)


def _classes(block: Words) -> np.ndarray:
    last, one_before = block.data[block.ends - 1], block.data[np.maximum(block.ends - 2, block.starts)]
    return (mix(_LOWER[last] * np.uint64(256) + _LOWER[one_before]) % np.uint64(END)).astype(np.int64)


def table_buckets(types: int) -> int:
    """How many buckets the words before a token are hashed into, for so many distinct words in training."""
    return max(LEAST_BUCKETS, 1 << (types // WORDS_A_BUCKET).bit_length())


def _tokens(block: Words, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of each token (words and, after each text, its end), its three features and its text."""
    n = np.diff(block.first)
    text_of = np.repeat(np.arange(len(n)), n + 1)
    is_end = np.zeros(len(text_of), bool)
    is_end[np.cumsum(n + 1) - 1] = True
    word, kind = np.zeros(len(text_of), np.uint64), np.full(len(text_of), END)
    word[~is_end], kind[~is_end] = block.hashes(), _classes(block)
    # Two places before a text's first token belong to the text before it; its end stands in for them.
    before = np.concatenate([[0], word[:-1]]).astype(np.uint64)
    kind_before = np.concatenate([[END], kind[:-1]])
    first = np.concatenate([[True], is_end[:-1]])
    skipped = np.where(first, np.uint64(0), np.concatenate([[0], before[:-1]]).astype(np.uint64))
    kind_skipped = np.where(first, END, np.concatenate([[END], kind_before[:-1]]))
    features = np.stack([before % np.uint64(buckets), skipped % np.uint64(buckets) + np.uint64(buckets),
                         (kind_before * CLASSES + kind_skipped + 2 * buckets).astype(np.uint64)]).astype(np.int64)
    return kind, features, text_of


def _log_softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = weights[features[0]] + weights[features[1]] + weights[features[2]]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _entries(batches: Iterable[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words and their counts, by block of the vocabulary."""
    for batch in batches:
        rows, train = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
        for block in words(batch.column(1)):
            text_of = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first))
            h = block.hashes()
            _, at, n = np.unique(h + mix(text_of.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
            part = (mix(h[at]) % np.uint64(blocks)).astype(np.int32)
            order = np.argsort(part.astype(np.int64) * len(block.first) + text_of[at], kind="stable")
            at, n, part = at[order], n[order], part[order]
            own, starts = np.unique(part, return_index=True)
            cut = lambda x: pa.array([p.tobytes() for p in np.split(x, starts[1:])] if len(x) else [], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), cut(h[at]), cut(n.astype(np.uint32)), cut(rows[block.texts][text_of[at]]),
                 cut(_classes(block)[at].astype(np.uint8)), cut(train[block.texts][text_of[at]])],
                ["block", "words", "counts", "rows", "classes", "train"])


def _add_up(block: pa.Table) -> pa.Table:
    """What a block's words add to each text, by range of rows; in part -1, each class's training tokens and types."""
    column = lambda name, kind: np.frombuffer(b"".join(block.column(name).to_pylist()), kind)
    n, train, kind = column("counts", np.uint32), column("train", bool), column("classes", np.uint8)
    _, example, word = np.unique(column("words", np.uint64), return_index=True, return_inverse=True)
    times = np.bincount(word, n * train, len(example))
    rows, text = np.unique(column("rows", np.int64), return_inverse=True)
    totals = np.bincount(text, n * np.log10(times + 0.5)[word], len(rows))
    known = np.bincount(text, n * (times > 0)[word], len(rows)).astype(np.uint32)
    part, starts = np.unique(rows >> ROW_BITS, return_index=True)
    cut = lambda x, more: pa.array([p.tobytes() for p in np.split(x, starts[1:])] + [more.astype(x.dtype).tobytes()], pa.binary())
    types = np.bincount(kind[example], times > 0, CLASSES)
    return pa.table({"part": np.append(part, -1), "rows": cut((rows & ((1 << ROW_BITS) - 1)).astype(np.uint16), np.arange(CLASSES)),
                     "totals": cut(totals, np.bincount(kind, n * train, CLASSES)),
                     "known": cut(known, types)})


def _by_row(part: pa.Table) -> pa.Table:
    """The sums of all blocks for each text of a range of rows (for the part -1: for each class)."""
    column = lambda name, kind: np.frombuffer(b"".join(part.column(name).to_pylist()), kind)
    rows, at = np.unique(column("rows", np.uint16), return_inverse=True)
    own = part["part"][0].as_py()
    return pa.table({"part": np.full(len(rows), own), "row": rows + np.int64(max(own, 0) << ROW_BITS),
                     "total": np.bincount(at, column("totals", np.float64), len(rows)),
                     "known": np.bincount(at, column("known", np.uint32), len(rows)).astype(np.int64)})


def _train(batches: Iterable[pa.RecordBatch], weights: np.ndarray, buckets: int, rate: float) -> Iterator[pa.RecordBatch]:
    """One task's gradient steps, as the change of the weights."""
    own, seen, steps = weights.copy(), np.full(weights.shape, 1e-3, np.float32), 0
    for batch in batches:
        for block in words(batch.column(0)):
            kind, features, _ = _tokens(block, buckets)
            slope = np.exp(_log_softmax(own, features))
            slope[np.arange(len(kind)), kind] -= 1
            for feature in features:
                order = np.argsort(feature, kind="stable")
                bucket, starts = np.unique(feature[order], return_index=True)
                g = np.add.reduceat(slope[order], starts, axis=0)
                seen[bucket] += g * g
                own[bucket] -= rate * g / np.sqrt(seen[bucket])
            steps += 1
    if steps:
        changes = np.array_split((own - weights).astype(np.float16), SLICES)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()),
                                          pa.array([x.tobytes() for x in changes], pa.binary())], ["slice", "change"])


def _average_changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    tasks: Counter[int] = Counter()
    for batch in batches:
        for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            change = np.frombuffer(packed.as_py(), np.float16).astype(np.float32)
            total[part] = total[part] + change if part in total else change
            tasks[part] += 1
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()),
                                          pa.array([(x / np.float32(tasks[part])).tobytes() for part, x in total.items()],
                                                   pa.binary())], ["slice", "change"])


def fit_context_weights(texts: DataFrame, share: np.ndarray, buckets: int, text_col: str = "text",
                        rate: float = 0.1) -> np.ndarray:
    """The softmax weights, by hashed feature and class, trained on every token of every text.

    ``texts`` has a number ``row`` for each text, which deals the texts out to the turns.
    They start from ``share``, the log10 share of each class, so without training texts the context says nothing.
    """
    context = texts.sparkSession.sparkContext
    weights = np.zeros((2 * buckets + CLASSES * CLASSES, CLASSES), np.float32)
    weights[2 * buckets:] = share * np.log(10)
    for turn in range(TURNS):
        sent = context.broadcast(weights)
        # Every task returns a whole table, so there are only as many tasks as run at once.
        changes = (texts.where(F.pmod(F.hash("row"), F.lit(TURNS)) == turn).select(text_col)
                   .coalesce(context.defaultParallelism)
                   .mapInArrow(lambda batches: _train(batches, sent.value, buckets, rate), "slice int, change binary")
                   .repartition(SLICES, "slice").mapInArrow(_average_changes, "slice int, change binary").collect())
        if changes:
            weights = weights + np.concatenate([np.frombuffer(r["change"], np.float32)
                                                for r in sorted(changes)]).reshape(weights.shape)
    return weights


def score_documents(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text, learning from those for which ``train`` holds.

    Returns one row per document: ``id_col``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens`` (all of them), ``base_score`` (log10 probability by smoothed frequencies alone) and ``score``
    (log10 probability by the model). A null text counts as empty: its end is its only token.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # A row is known by a number, as ids may be missing or repeated. The numbers depend on how the input is cut into
    # tasks, so they are written down once.
    stored = new_stage_path(spark, "numbered-texts")
    docs.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"),
                F.coalesce(train, F.lit(False)).alias("train"), F.col(id_col).alias("id")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    size = rows.agg(F.sum(F.length("text")).alias("chars"), F.count_if("train").alias("texts")).first()
    blocks = 1 + int((size["chars"] or 0) / 8 / BLOCK_ENTRIES)
    entries = "block int, words binary, counts binary, rows binary, classes binary, train binary"
    parts = (rows.select("row", "text", "train").mapInArrow(lambda batches: _entries(batches, blocks), entries)
             .groupBy("block").applyInArrow(_add_up, "part bigint, rows binary, totals binary, known binary")
             .groupBy("part").applyInArrow(_by_row, "part bigint, row bigint, total double, known bigint").checkpoint())
    mass, types = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in parts.where("part = -1").collect():
        mass[r["row"]], types[r["row"]] = r["total"], r["known"]
    mass[END], types[END] = size["texts"], size["texts"] > 0
    n_train = int(mass.sum())
    log_size = float(np.log10(n_train + 0.5 * (types.sum() + 1)))
    # A class's share of the smoothed frequencies; each class also holds an unseen word.
    share = np.log10(mass + 0.5 * types + 0.5) - log_size
    buckets = table_buckets(int(types.sum()))
    weights = fit_context_weights(rows.where("train"), share, buckets)
    model = spark.sparkContext.broadcast((weights, share))

    def gain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, n_tokens = [np.zeros(0)], [np.zeros(0, np.int64)]
            for block in words(batch.column(2)):
                kind, features, text_of = _tokens(block, buckets)
                logs = _log_softmax(model.value[0], features)[np.arange(len(kind)), kind] / np.log(10)
                out.append(np.bincount(text_of, logs - model.value[1][kind], len(block.first) - 1))
                n_tokens.append(np.diff(block.first) + 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(n_tokens)),
                                              pa.array(np.concatenate(out))], ["row", "id", "n_tokens", "gain"])

    schema = (T.StructType().add("row", "long").add("id", docs.schema[id_col].dataType).add("n_tokens", "long")
              .add("gain", "double"))
    scored = rows.select("row", "id", "text").mapInArrow(gain, schema)
    by_row = parts.where("part >= 0").select("row", "total", "known")
    base = (F.coalesce("total", F.lit(0.0)) + float(np.log10(size["texts"] + 0.5)) - F.col("n_tokens") * log_size)
    return (scored.join(by_row, "row", "left")
            .select(F.col("id").alias(id_col), "n_tokens",
                    (F.coalesce("known", F.lit(0)) + int(size["texts"] > 0)).alias("n_known"),
                    F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("gain")).alias("score")))
