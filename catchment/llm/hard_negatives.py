"""Hard negatives for contrastive training: vectors of another label that score almost as high as a true match.

Candidates are sorted by label and along a Hilbert curve, and stored as Parquet blocks of neighbours. Each block keeps a
zone map: the smallest and largest value of every dimension, and of the label. Interval arithmetic on a zone map bounds
the inner products of an anchor with all vectors of a block, so an anchor reads only blocks that can still hold
something for one of its windows of scores. Neighbouring blocks form shards. An anchor travels to the shards whose
own zone maps allow a result, and the shard's blocks stay in its task while the anchors pass by in batches.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from catchment.session import ensure_checkpoint_dir
from catchment.sources.storage import new_stage_path

# Executors get this module with each task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
ANCHORS = 512
LARGEST = 2 ** 26  # products of up to 2,047 components then fit 64 bits
_EXACT = 2.0 ** 53
_NONE = np.iinfo(np.int64).min

Batches = Iterable[pa.RecordBatch]


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def hilbert_key(x: np.ndarray, bits: int = 2) -> list[bytes]:
    """Each row's place on a Hilbert curve through its direction, with ``bits`` bits per dimension.

    Follows the published transform from coordinates to the curve's bits by exclusive-or steps.
    """
    rows, dims = x.shape
    unit = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    cell = np.floor((unit * np.sqrt(dims) / 3 + 1) / 2 * 2 ** bits)
    return _curve_place(np.clip(cell, 0, 2 ** bits - 1).astype(np.uint8), bits)


def _curve_place(cells: np.ndarray, bits: int) -> list[bytes]:
    axis = np.ascontiguousarray(cells.T)
    for level in (2 ** b for b in range(bits - 1, 0, -1)):
        for i in range(len(axis)):
            upper = (axis[i] & level) != 0
            swap = np.where(upper, 0, (axis[0] ^ axis[i]) & (level - 1))
            axis[0] ^= np.where(upper, level - 1, swap).astype(np.uint8)
            axis[i] ^= swap.astype(np.uint8)
    axis = np.bitwise_xor.accumulate(axis, axis=0)
    turn = np.zeros(axis.shape[1], np.uint8)
    for level in (2 ** b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(axis[-1] & level, level - 1, 0).astype(np.uint8)
    axis ^= turn
    highest_first = [(axis >> b) & 1 for b in reversed(range(bits))]
    return [row.tobytes() for row in np.packbits(np.concatenate(highest_first), axis=0).T]


def _whole_numbers(scale: float) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Usable vectors as 32-bit whole numbers, with their place on the curve."""
    def change(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.and_(pc.and_(batch["vec_id"].is_valid(), batch["label"].is_valid()), batch["vector"].is_valid()))
            lengths = pc.list_value_length(batch["vector"])
            for dims in pc.unique(lengths).to_pylist():
                part = batch.filter(pc.equal(lengths, dims))
                if not dims:
                    continue
                x = part["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
                finite = np.isfinite(x).all(axis=1)
                x = x[finite]
                whole = np.clip(np.floor(np.clip(x, -1e300, 1e300) * scale), -LARGEST, LARGEST).astype(np.int32)
                part = part.filter(pa.array(finite))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], part["label"], pa.array(np.full(len(x), dims, np.int32)),
                     pa.array(hilbert_key(whole.astype(np.float64)), pa.binary()), pa.array([v.tobytes() for v in whole], pa.binary())],
                    ["vec_id", "label", "dims", "key", "vector"])
    return change


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, dims)


def _to_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sorted rows as blocks with their zone maps; exact repeats, which are neighbours, count once."""
    before = None
    for batch in batches:
        rows = list(zip(*(batch[c].to_pylist() for c in ("dims", "label", "vec_id", "vector"))))
        fresh = np.array([row != last for row, last in zip(rows, [before, *rows])], bool)
        before = rows[-1] if rows else before
        dims = batch["dims"].to_numpy()
        blocks = []
        for d in np.unique(dims).tolist():
            part = batch.filter(pa.array(fresh & (dims == d)))
            for at in range(0, len(part), BLOCK_ROWS):
                block = part[at:at + BLOCK_ROWS]
                x, ids, labels = _matrix(block["vector"], d), block["vec_id"].to_numpy(), block["label"].to_numpy()
                blocks.append((block["shard"][0].as_py(), d, int(labels.min()), int(labels.max()), x.min(0).tobytes(),
                               x.max(0).tobytes(), ids.tobytes(), labels.tobytes(), x.tobytes()))
        if blocks:
            types = [pa.int32()] * 2 + [pa.int64()] * 2 + [pa.binary()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), types)], _names(_BLOCK))


_ZONE = "shard int, dims int, label_low bigint, label_high bigint, low binary, high binary"
_BLOCK = f"{_ZONE}, ids binary, labels binary, vectors binary"
_REQUEST = "anchor_id bigint, label bigint, dims int, vector binary, tags array<bigint>, tag_scores array<bigint>"


def _merge_zones(zones: pa.Table) -> pa.Table:
    """One zone map around those of a shard's blocks."""
    dims = zones["dims"][0].as_py()
    low, high = (_matrix(zones[c].combine_chunks(), dims) for c in ("low", "high"))
    return pa.table({"shard": zones["shard"][:1], "dims": zones["dims"][:1], "label_low": [pc.min(zones["label_low"]).as_py()],
                     "label_high": [pc.max(zones["label_high"]).as_py()], "low": [low.min(0).tobytes()], "high": [high.max(0).tobytes()]})


@dataclass(frozen=True)
class Windows:
    """Which scores an anchor looks for: all, or those between two percentages of each of its ``tag_scores``."""

    same_label: bool
    percent: tuple[int, int] | None = None

    def limits(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.percent is None:
            return np.full(scores.shape, _NONE + 1), np.full(scores.shape, np.iinfo(np.int64).max)
        least, most = self.percent
        hundreds, rest = scores // 100, scores % 100
        return least * hundreds - -least * rest // 100, most * hundreds + most * rest // 100


class _Anchors:
    """Anchors of one length, with their windows; a missing window has limits that nothing fits."""

    def __init__(self, batch: pa.RecordBatch, dims: int, windows: Windows):
        self.ids, self.labels = batch["anchor_id"].to_numpy(), batch["label"].to_numpy()
        self.vectors, self.same = _matrix(batch["vector"], dims).astype(np.int64), windows.same_label
        tags, scores = batch["tags"].to_pylist(), batch["tag_scores"].to_pylist()
        shape = len(tags), max(map(len, tags), default=0)
        self.tags, self.scores, there = np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape, bool)
        for i, (own, score) in enumerate(zip(tags, scores)):
            self.tags[i, :len(own)], self.scores[i, :len(own)], there[i, :len(own)] = own, score, True
        low, high = windows.limits(self.scores)
        self.low, self.high = np.where(there, low, 1), np.where(there, high, 0)

    def may_find(self, zone: dict, least: np.ndarray) -> np.ndarray:
        """Whether vectors inside a zone map can have the right label and a score from ``least`` (per window) to the
        window's upper limit."""
        own = ((zone["label_low"] <= self.labels) & (self.labels <= zone["label_high"]) if self.same else
               (zone["label_low"] != self.labels) | (self.labels != zone["label_high"]))
        low, high = (np.frombuffer(zone[c], np.int32).astype(np.int64) for c in ("low", "high"))
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, fewest = up @ high + down @ low, up @ low + down @ high
        return own & ((most[:, None] >= least) & (fewest[:, None] <= self.high) & (self.low <= self.high)).any(axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.astype(np.int64).T


def _keep_best(best: np.ndarray, ids: np.ndarray, rows: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
    """Merge finds, given as row, score and id, into the k best of each row; higher scores first, then smaller ids."""
    k, met = best.shape[1], np.unique(rows)
    rows = np.concatenate([np.repeat(met, k), rows])
    scores, found = np.concatenate([best[met].ravel(), scores]), np.concatenate([ids[met].ravel(), found])
    order = np.lexsort((found, -scores, rows))
    rows = rows[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = place < k
    best[rows[kept], place[kept]], ids[rows[kept], place[kept]] = scores[order][kept], found[order][kept]


def _read_blocks(blocks: list[dict], anchors: _Anchors, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The best ``k`` of a shard in each window of each anchor, reading only blocks that can change the result."""
    shape = *anchors.low.shape, k
    best, ids = np.full(shape, _NONE + 1), np.zeros(shape, np.int64)
    for block in blocks:
        reading = np.nonzero(anchors.may_find(block, np.maximum(anchors.low, best[:, :, -1])))[0]
        if not len(reading):
            continue
        candidates, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
        scores = _products(anchors.vectors[reading], _matrix(pa.array([block["vectors"]]), anchors.vectors.shape[1]))
        fits = ((labels == anchors.labels[reading, None]) == anchors.same) & (candidates != anchors.ids[reading, None])
        for w in range(shape[1]):
            inside = fits & (scores >= anchors.low[reading, w, None]) & (scores <= anchors.high[reading, w, None])
            value = np.where(inside, scores, _NONE)
            least = best[reading, w, -1]
            if len(candidates) > k:
                least = np.maximum(least, np.partition(value, -k, axis=1)[:, -k])
            row, column = np.nonzero(inside & (value >= least[:, None]))
            _keep_best(best[:, w], ids[:, w], reading[row], value[row, column], candidates[column])
    row, window, place = np.nonzero(best > _NONE + 1)
    yield (anchors.ids[row], anchors.tags[row, window], anchors.scores[row, window], ids[row, window, place],
           best[row, window, place])


def _search(requests: DataFrame, blocks: DataFrame, zones: list[dict], windows: Windows, k: int) -> DataFrame:
    """The ``k`` best candidates in each window: ``anchor_id``, ``tag``, ``tag_score``, ``vec_id``, ``score``, ``rank``."""
    def choose(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d in pc.unique(batch["dims"]).to_pylist():
                part = batch.filter(pc.equal(batch["dims"], d))
                anchors = _Anchors(part, d, windows)
                for zone in (z for z in zones if z["dims"] == d):
                    sent = part.filter(pa.array(anchors.may_find(zone, anchors.low)))
                    yield sent.append_column("shard", pa.array(np.full(len(sent), zone["shard"], np.int32)))

    def read(batches: Batches) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[dict]] = {}
        for batch in batches:
            is_block = batch["vectors"].is_valid()
            for block in batch.filter(is_block).select(_names(_BLOCK)).to_pylist():
                held.setdefault(block["dims"], []).append(block)
            asked = batch.filter(pc.invert(is_block))
            for d in pc.unique(asked["dims"]).to_pylist():
                part = asked.filter(pc.equal(asked["dims"], d))
                for at in range(0, len(part), ANCHORS):
                    for found in _read_blocks(held.get(d, []), _Anchors(part[at:at + ANCHORS], d, windows), k):
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["anchor_id", "tag", "tag_score", "vec_id", "score"])

    sent = requests.mapInArrow(choose, f"{_REQUEST}, shard int")
    # Blocks come first in their shard's task, then the anchors that read them.
    together = (blocks.unionByName(sent, allowMissingColumns=True)
                .repartitionById(1 + max((z["shard"] for z in zones), default=0), F.col("shard"))
                .sortWithinPartitions(F.col("vectors").isNull()))
    best = W.Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "vec_id")
    return (together.mapInArrow(read, "anchor_id bigint, tag bigint, tag_score bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), scale: float = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the nearest ones of other labels that are
    still clearly less near.

    Nearness is the inner product of the components ``floor(scale * x)``; ties go to the smaller id. An anchor's
    positives are its first ``positives`` other vectors of the same label. Their negatives are the first ``negatives``
    vectors of other labels whose score lies between the two percentages of the positive's. ``is_anchor`` may refer to
    ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``, and no row where nothing fits.

    Labels are whole numbers. Rows take no part if their id, label or vector is null, or the vector is empty or has a
    null or non-finite component. Exact repeats of a row count once. Only vectors of equal length are compared.
    Components beyond 2**26 count as that.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).alias("vector"))
    usable = "vec_id bigint, label bigint, dims int, key binary, vector binary"
    n_shards = min(1 + vectors.count() // SHARD_ROWS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["dims", "label", "key", "vec_id", "vector"]
    stored = new_stage_path(spark, "vector-blocks")
    (rows.mapInArrow(_whole_numbers(scale), usable).repartitionByRange(n_shards, *order).sortWithinPartitions(*order)
     .withColumn("shard", F.spark_partition_id()).mapInArrow(_to_blocks, _BLOCK).write.parquet(stored))
    blocks = spark.read.parquet(stored)
    # One zone map per shard: its size depends on the number of shuffle partitions, not on that of vectors.
    zones = [r.asDict() for r in blocks.select(_names(_ZONE)).groupBy("shard", "dims")
             .applyInArrow(_merge_zones, _ZONE).collect()]
    anchors = (rows.where(is_anchor).mapInArrow(_whole_numbers(scale), usable)
               .groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "dims", "vector")).alias("own"))
               .select("anchor_id", "own.*").checkpoint())
    all_scores = anchors.withColumn("tags", F.array("anchor_id")).withColumn("tag_scores", F.array(F.lit(0).cast("long")))
    near = _search(all_scores, blocks, zones, Windows(same_label=True), positives).checkpoint()
    tags = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("vec_id", "score"))).alias("near"))
    requests = anchors.join(tags, "anchor_id").select("anchor_id", "label", "dims", "vector", F.col("near.vec_id").alias("tags"),
                                                      F.col("near.score").alias("tag_scores"))
    found = _search(requests, blocks, zones, Windows(same_label=False, percent=percent), negatives)
    return found.select("anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                        F.col("tag_score").alias("positive_score"), F.col("score").alias("negative_score"))
