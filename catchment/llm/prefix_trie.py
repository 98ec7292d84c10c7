"""The trie of conversation prefixes: which conversations begin alike, and what sharing their beginnings saves.

Conversations are sorted by the digests of their turns and dealt out in ranges, so all conversations below a node lie
next to each other. A node that reaches over a border between two ranges is a prefix of the paths on both sides of
that border. These few nodes are the skeleton; it is broadcast. Each shard then walks its own sorted conversations once
and finishes every other node by itself, holding only one path of open nodes. Of a skeleton node it returns a partial
result, and these are combined. A crowd of equal conversations is split like any other range, since their ids are part
of the order.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.session import ensure_checkpoint_dir

# Executors get this module with each task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP = 16  # bytes of a turn's digest
ROWS = 10_000
_NODE = ("conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint")
_FOUND = f"{_NODE}, node int, parent_node int, shard int, ends array<bigint>"


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per node, known by its smallest conversation (``conv_id``) and its ``depth``. ``ends`` lists
    the conversations that end at a node: ``conv_id``, ``depth``, ``part`` and ``ids``, ascending within a part and from
    part to part."""

    nodes: DataFrame
    ends: DataFrame


@dataclass
class _Open:
    """A node whose conversations are still being read, and its finished children that wait for its smallest one."""

    depth: int
    words: int
    number: int | None
    first: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list[list] = field(default_factory=list)

    def meet(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    most = min(len(a), len(b)) // STEP
    if a[:most * STEP] == b[:most * STEP]:
        return most
    return next(i for i in range(most) if a[i * STEP:(i + 1) * STEP] != b[i * STEP:(i + 1) * STEP])


Border = tuple[bytes, list[int]]  # the path that both sides of a border share, and its nodes' numbers from the root on


class _Skeleton:
    """Nodes that reach over a border, numbered from the root (0), parents before children."""

    def __init__(self, shards: Iterable[tuple[int, bytes, bytes]]):
        self.parents, self.borders = [None], {}
        known: dict[tuple[int, bytes], int] = {}
        for (left, _, last), (right, first, _) in pairwise(sorted(shards)):
            path, numbers = first[:_shared(last, first) * STEP], [0]
            for at in range(0, len(path), STEP):
                key = numbers[-1], path[at:at + STEP]
                if key not in known:
                    known[key] = len(self.parents)
                    self.parents.append(numbers[-1])
                numbers.append(known[key])
            for shard in (left, right):
                self.borders.setdefault(shard, []).append((path, numbers))

    def combine(self, parts: Iterable[tuple]) -> list[tuple]:
        """Rows (node, then the columns of a node) from the summed partial results of all shards."""
        rows = {number: list(values) for number, *values in parts}
        for number in sorted(rows, reverse=True):
            first, depth, convs, children, leaves, saved, words = rows[number]
            leaves, saved = leaves if children else 1, saved + (convs - 1) * words
            parent = self.parents[number]
            rows[number] = [first, depth, None, convs, children, leaves, saved]
            if parent is not None:
                for at, value in ((3, 1), (4, leaves), (5, saved)):
                    rows[parent][at] += value
        return [(number, first, depth, None if self.parents[number] is None else rows[self.parents[number]][0], *rest)
                for number, (first, depth, _, *rest) in rows.items()]


def _walk(borders: dict[int, list[Border]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes of one shard from its conversations in the order of their paths."""
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "node",
             "parent_node", "shard", "ends", "words"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64()]

    def batch(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack, before, out, shard = [_Open(0, 0, 0)], b"", [], None

        def close() -> None:
            node = stack.pop()
            for child in node.waiting:
                child[2] = node.first
            out.extend(node.waiting)
            local, parent = node.number is None, stack[-1] if stack else None
            if local:
                node.leaves = node.leaves or 1
                node.saved += (node.convs - 1) * node.words
                parent.children, parent.leaves, parent.saved = (parent.children + 1, parent.leaves + node.leaves,
                                                                parent.saved + node.saved)
            if parent:
                parent.meet(node.first, node.convs)
            row = [node.first, node.depth, None, node.convs, node.children, node.leaves, node.saved, node.number,
                   parent.number if local else None, shard, node.ends, node.words]
            (parent.waiting if local and parent.number is None else out).append(row)

        for rows in batches:
            for shard, conv_id, path, words in zip(*(c.to_pylist() for c in rows.columns)):
                common = _shared(before, path)
                while len(stack) > common + 1:
                    close()
                if len(path) // STEP > common:
                    over, numbers = max(((_shared(path, p), n) for p, n in borders.get(shard, [])), key=lambda b: b[0],
                                        default=(0, []))
                    stack += [_Open(d, words[d - 1], numbers[d] if d <= over else None)
                              for d in range(common + 1, len(path) // STEP + 1)]
                stack[-1].meet(conv_id, 1)
                stack[-1].ends.append(conv_id)
                before = path
                if len(out) >= ROWS:
                    yield batch(out)
                    out.clear()
        while stack and shard is not None:
            close()
        if out:
            yield batch(out)

    return walk


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations' beginnings, from their ``conv_id``, ``turn``, ``role`` and ``text``.

    A node stands for a distinct sequence of first turns, compared by role and text; the root, at depth 0, for none.
    ``n_convs`` counts the conversations that begin so and ``parent_conv_id`` is the parent's ``conv_id``;
    ``n_children`` counts child nodes, ``n_leaves`` the childless nodes at or below the node, and ``saved_tokens`` the
    words that need not be stored or computed again there: those of each node's last turn, once for every conversation
    but the first.

    Turns are put in the order of ``turn``, null first; turns with equal numbers in an order that only their contents
    decide. A null role or text is an empty one. Rows without a ``conv_id`` are ignored. ``ids`` may list further
    conversations by ``conv_id``, for those that have no turns. No conversation gives no node. A conversation is held
    as 20 bytes per turn.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    steps = turns.select("conv_id", F.struct("turn", digest.alias("digest"), words.alias("words")).alias("step"))
    if ids is not None:
        steps = steps.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    paths = (steps.where("conv_id is not null").groupBy(F.col("conv_id").cast("long"))
             .agg(F.sort_array(F.collect_list("step")).alias("steps"))
             .select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.words").alias("words")))
    shards = (paths.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "conv_id")
              .sortWithinPartitions("path", "conv_id")
              .select(F.spark_partition_id().alias("shard"), "conv_id", "path", "words").checkpoint())
    # Two paths from each shard.
    skeleton = _Skeleton((r.shard, bytes(r.first), bytes(r.last)) for r in
                         shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).collect())
    found = shards.mapInArrow(_walk(skeleton.borders), f"{_FOUND}, words bigint").checkpoint()
    parts = (found.where("node is not null").groupBy("node")
             .agg(F.min("conv_id"), F.first("depth"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
                  F.first("words")))
    # At most one node per border and turn that its two sides share, and the root.
    over = F.broadcast(spark.createDataFrame(skeleton.combine(parts.collect()), f"node int, {_NODE}"))
    columns = [c.split()[0] for c in _NODE.split(", ")]
    parent = over.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("over_conv_id"))
    nodes = (found.where("node is null").join(parent, "parent_node", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "over_conv_id")).select(columns)
             .unionByName(over.select(columns)))
    own = over.select("node", F.col("conv_id").alias("over_conv_id"))
    ends = (found.where(F.size("ends") > 0).join(own, "node", "left")
            .select(F.coalesce("over_conv_id", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("part"),
                    F.col("ends").alias("ids")))
    return PrefixTrie(nodes, ends)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, sha = None, None
    for batch in batches:
        done = []
        for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key == node:
                sha.update(b",")
            else:
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = key, hashlib.sha256()
            sha.update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "depth", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, sha.hexdigest())], ["conv_id", "depth", "ends_sha256"])


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``: the SHA-256 of the ids of the conversations that end there, joined by commas.

    A node's ids are read in order and never held together, so their number is not limited.
    """
    texts = trie.ends.select("conv_id", F.col("depth").cast("long"), "part", F.array_join(F.col("ids").cast("array<string>"), ",").alias("text"))
    digests = (texts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").drop("part")
               .mapInArrow(_digest, "conv_id bigint, depth bigint, ends_sha256 string"))
    return (trie.nodes.join(digests, ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))))
