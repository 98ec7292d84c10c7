"""Top-k search by inner product: an approximate graph index and an exact scan of approximations.

Both searches share their distribution. Equal vectors enter once, with their smallest ids, since more than k + 1
of them can never be among a query's best. Distinct vectors are dealt into shards of bounded size by a hash, and
queries into blocks; each pair of a shard and a block is a task of its own, and the best of all shards are merged.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from catchment.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_VECTORS = 8192
BLOCK_QUERIES = 512
Found = tuple[np.ndarray, np.ndarray]  # by query: places in the shard (-1: none) and scores


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _to_bytes(batches: Iterable[pa.RecordBatch], change: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as bytes: not null, not empty, with finite components only."""
    for batch in batches:
        ids, packed = [], []
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if i is None or not vector.is_valid or vector.values.null_count or not len(vector.values):
                continue
            x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all() and len(x := change(x)):
                ids.append(i)
                packed.append((x + 0.0).tobytes())  # -0.0 becomes 0.0
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["vec_id", "vector"])


def _search_vectors(vectors: DataFrame, is_query: Column, k: int, change: Callable[[np.ndarray], np.ndarray],
                    index: Callable[[np.ndarray], dict[str, np.ndarray]],
                    search: Callable[[dict[str, np.ndarray], np.ndarray, int], Found], id_col: str, vector_col: str,
                    score_type: str) -> DataFrame:
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
              .mapInArrow(lambda batches: _to_bytes(batches, change), "vec_id bigint, vector binary")
              .withColumn("query", F.coalesce(is_query, F.lit(False))).checkpoint())
    # The smallest ids of each distinct vector, and its smallest query id, which stands for all its queries.
    first = W.Window.partitionBy("vector").orderBy("vec_id")
    ids = (usable.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
           .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = usable.where("query").groupBy("vector").agg(F.min("vec_id").alias("asked"))
    counts = ids.select(F.count("*")).first()[0], asked.count()
    n_shards, n_blocks = 1 + counts[0] // SHARD_VECTORS, 1 + counts[1] // BLOCK_QUERIES

    def build(shard: pa.Table) -> pa.Table:
        groups = shard["ids"].combine_chunks()
        members = np.full((len(groups), k + 1), -1, np.int64)
        lengths = groups.value_lengths().to_numpy()
        members[np.arange(k + 1) < lengths[:, None]] = groups.flatten().to_numpy()
        packed = _pack(members=members, **index(_matrix(shard["vector"])))
        return pa.table({"dims": shard["dims"][:1], "shard": shard["shard"][:1], "index": pa.array([packed], pa.binary())})

    def gather(block: pa.Table) -> pa.Table:
        packed = _pack(asked=block["asked"].to_numpy(), queries=_matrix(block["vector"]))
        return pa.table({"dims": block["dims"][:1], "block": block["block"][:1], "queries": pa.array([packed], pa.binary())})

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_index, packed_queries in zip(batch.column(0), batch.column(1)):
                shard = dict(np.load(io.BytesIO(packed_index.as_py())))
                queries = np.load(io.BytesIO(packed_queries.as_py()))
                places, scores = search(shard, queries["queries"], k + 1)
                members = np.where(places[:, :, None] >= 0, shard["members"][places], -1).reshape(len(places), -1)
                score = np.repeat(scores, k + 1, axis=1)
                order = np.lexsort((members, -score, members < 0))[:, :k + 1]
                members, score = np.take_along_axis(members, order, 1), np.take_along_axis(score, order, 1)
                query, keep = np.repeat(queries["asked"], members.shape[1]), members.ravel() >= 0
                yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (query, members.ravel(), score.ravel())],
                                                 ["asked", "vec_id", "score"])

    dims = F.octet_length("vector").alias("dims")
    shards = (ids.select("vector", "ids", dims, F.pmod(F.xxhash64("vector"), F.lit(n_shards)).alias("shard"))
              .groupBy("dims", "shard").applyInArrow(build, "dims int, shard bigint, index binary"))
    blocks = (asked.select("vector", "asked", dims, F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(n_blocks)).alias("block"))
              .groupBy("dims", "block").applyInArrow(gather, "dims int, block bigint, queries binary")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<bigint>"))))
    best = W.Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    found = (shards.checkpoint().join(blocks, ["dims", "shard"]).repartition(n_shards * n_blocks, "shard", "block")
             .select("index", "queries").mapInArrow(find, f"asked bigint, vec_id bigint, score {score_type}")
             .withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).drop("_n"))
    own = W.Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = usable.where("query").select(F.col("vec_id").alias("query_id"), "vector").join(asked, "vector")
    return (queries.select("query_id", "asked").distinct().join(found, "asked").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


# Approximate: a hierarchical navigable small-world graph by shard ---------------------------------------------

NEIGHBOURS = 16
CANDIDATES = 64
BEAM = 128


def _links(x: np.ndarray) -> np.ndarray:
    """Each node's links in one layer, as rows of a flat array padded with -1: near nodes in different directions,
    then nodes that chose it."""
    n, width = len(x), min(CANDIDATES, len(x) - 1)
    out = np.full((n, 2 * NEIGHBOURS), -1, np.int32)
    if width < 1:
        return out
    norms = (x * x).sum(1)
    for at in range(0, n, 256):
        rows = np.arange(at, min(at + 256, n))
        distance = norms[rows, None] + norms - 2 * x[rows] @ x.T
        distance[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(distance, width - 1, axis=1)[:, :width]
        own = np.take_along_axis(distance, near, 1)
        order = np.argsort(own, axis=1)
        near, own = np.take_along_axis(near, order, 1), np.take_along_axis(own, order, 1)
        between = norms[near][:, :, None] + norms[near][:, None, :] - 2 * x[near] @ x[near].transpose(0, 2, 1)
        kept = np.zeros(near.shape, bool)
        for j in range(width):
            # Leave out a node that is nearer to one already linked than to this node.
            hidden = (kept & (between[:, :, j] < own[:, j, None])).any(axis=1)
            kept[:, j] = ~hidden & (kept.sum(axis=1) < NEIGHBOURS)
        row, column = np.nonzero(kept)
        out[rows[row], np.cumsum(kept, axis=1)[row, column] - 1] = near[row, column]
    chooser, place = np.nonzero(out[:, :NEIGHBOURS] >= 0)
    chosen = out[chooser, place]
    one_way = (out[chosen, :NEIGHBOURS] != chooser[:, None]).all(axis=1)
    chosen, chooser, place = chosen[one_way], chooser[one_way], place[one_way]
    order = np.lexsort((place, chosen))
    chosen, chooser = chosen[order], chooser[order]
    nth = np.arange(len(chosen)) - np.searchsorted(chosen, chosen)
    fits = nth < NEIGHBOURS
    out[chosen[fits], NEIGHBOURS + nth[fits]] = chooser[fits]
    return out


def _build_graph(x: np.ndarray) -> dict[str, np.ndarray]:
    """Layers from all vectors up to a few, each about a sixteenth of the one below."""
    # One more component gives all vectors the same length, so the nearest has the largest inner product.
    norms = (x * x).sum(1)
    flat = np.column_stack([x, np.sqrt(norms.max() - norms)]).astype(np.float32)
    layers, order = {}, np.random.default_rng(len(x)).permutation(len(x))
    size, level = len(x), 0
    while True:
        nodes = np.sort(order[:size])
        layers |= {f"nodes{level}": nodes.astype(np.int32), f"links{level}": _links(flat[nodes])}
        if size <= 2 * NEIGHBOURS:
            return {"x": x, "levels": np.array(level + 1), **layers}
        size, level = -(-size // NEIGHBOURS), level + 1


def _walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """Best-first search of all queries in step; returns the best ``width`` nodes of each, -1 where fewer were met."""
    n, every = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(x) + 1), bool)
    seen[:, -1] = True  # the place that padding (-1) points to
    beam = np.full((n, width), -1)
    score, done = np.full((n, width), -np.inf), np.ones((n, width), bool)
    new = start
    while True:
        fresh = ~seen[every, new]
        seen[every, new] = True
        gain = np.where(fresh, np.einsum("qnd,qd->qn", x[new], queries), -np.inf)
        beam = np.concatenate([beam, np.where(fresh, new, -1)], axis=1)
        score, done = np.concatenate([score, gain], axis=1), np.concatenate([done, ~fresh], axis=1)
        best = np.argpartition(-score, width - 1, axis=1)[:, :width]
        beam, score, done = (np.take_along_axis(a, best, 1) for a in (beam, score, done))
        if done.all():
            return np.take_along_axis(beam, np.argsort(-score, axis=1), 1)
        following = np.argmax(np.where(done, -np.inf, score), axis=1)[:, None]
        finished = np.take_along_axis(done, following, 1)
        new = np.where(finished, -1, links[np.take_along_axis(beam, following, 1)[:, 0]])
        np.put_along_axis(done, following, True, 1)


def _search_graph(shard: dict[str, np.ndarray], queries: np.ndarray, k: int) -> Found:
    x, at = shard["x"].astype(np.float32), None
    narrow = queries.astype(np.float32)
    for level in reversed(range(int(shard["levels"]))):
        nodes, links = shard[f"nodes{level}"], shard[f"links{level}"]
        start = (np.tile(np.arange(len(nodes)), (len(queries), 1)) if at is None else
                 np.where(at >= 0, np.searchsorted(nodes, at), -1))
        found = _walk(x[nodes], links, narrow, start, max(BEAM, k) if level == 0 else NEIGHBOURS)
        at = np.where(found >= 0, nodes[found], -1)
    score = np.where(at >= 0, np.einsum("qnd,qd->qn", shard["x"][at], queries), -np.inf)
    order = np.argsort(-score, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(at, order, 1), np.take_along_axis(score, order, 1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other vectors by inner product, found with a graph index of every vector.

    ``is_query`` may refer to ``vec_id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (in double
    precision, exact for what is found); ties go to the smaller id. Rows take no part if their id or vector is null,
    or the vector is empty, all zero or has a null or non-finite component. Only vectors of equal length are compared.
    """
    return _search_vectors(vectors, is_query, k, lambda x: x if x.any() else x[:0], _build_graph, _search_graph,
                           id_col, vector_col, "double")


# Exact: vector approximations -------------------------------------------------------------------------------

CELLS = 32
STEP = 64
_SAFE = 2.0 ** 53


def _build_cells(x: np.ndarray) -> dict[str, np.ndarray]:
    """Each component's cell among at most ``CELLS`` ranges, with the smallest and largest value in each."""
    low, high = x.min(0), x.max(0)
    cell = np.minimum((x - low) / np.maximum((high - low) / CELLS, 1e-300), CELLS - 1).astype(np.uint8)
    bottom, top = np.full((CELLS, x.shape[1]), np.inf), np.full((CELLS, x.shape[1]), -np.inf)
    columns = np.broadcast_to(np.arange(x.shape[1]), x.shape)
    np.minimum.at(bottom, (cell, columns), x)
    np.maximum.at(top, (cell, columns), x)
    return {"x": x, "cell": cell, "bottom": bottom, "top": top}


def _search_cells(shard: dict[str, np.ndarray], queries: np.ndarray, k: int) -> Found:
    """Scan the cells for the largest possible score of every vector, then read vectors in that order until the
    k-th best score is certain."""
    x, columns = shard["x"], np.arange(shard["x"].shape[1])
    above, below = shard["top"][shard["cell"], columns], shard["bottom"][shard["cell"], columns]
    most = np.maximum(queries, 0) @ above.T + np.minimum(queries, 0) @ below.T
    places, scores = np.full((len(queries), k), -1), np.zeros((len(queries), k), np.int64)
    largest = np.abs(x).max() * np.abs(queries).max() * x.shape[1]
    slack = largest * x.shape[1] * 2.0 ** -52 if largest >= _SAFE else 0
    for i, query in enumerate(queries):
        order, read = np.argsort(-most[i], kind="stable"), 0
        exact = np.zeros(0, np.int64 if largest < _SAFE else object)
        while read < len(order):
            if read >= k and np.partition(exact, read - k)[read - k] > most[i, order[read]] + slack:
                break
            part = x[order[read:read + STEP]]
            if largest < _SAFE:
                own = (part @ query).astype(np.int64)
            else:
                own = np.array([sum(int(a) * int(b) for a, b in zip(row, query)) for row in part], object)
            exact, read = np.concatenate([exact, own]), read + len(part)
        best = np.lexsort((shard["members"][order[:read], 0], -exact))[:k]
        places[i, :len(best)] = order[best]
        scores[i, :len(best)] = [min(max(int(s), -2 ** 63), 2 ** 63 - 1) for s in exact[best]]
    return places, scores


def highest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest integer inner products with other vectors, exactly.

    Every component becomes ``floor(scale * x)``. Columns, ties and rows that take no part are as in
    ``nearest_vectors``, except that all-zero vectors do take part; ``score`` is a whole number, held at the limits of
    64 bits.
    """
    return _search_vectors(vectors, is_query, k, lambda x: np.floor(scale * x), _build_cells, _search_cells, id_col,
                           vector_col, "bigint")
