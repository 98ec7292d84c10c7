"""Similarity join of documents on the Jaccard similarity of their word shingles.

Documents and shingles form a sparse 0/1 matrix, and the overlap of two documents is an entry of its product
with its own transpose. That product is formed in blocks of shingles, and only where it can matter:

- Documents with equal shingle sets are one class and enter once.
- A document's shingles are ordered from rare to frequent. Two documents that reach the threshold must share
  one among the first ``n - ceil(t * n) + 1`` of each, so only those enter the product.
- Sizes ``n`` and ``m`` need an overlap of ``t / (1 + t) * (n + m)``, so of two given documents even fewer first
  shingles need to meet. A passage that many texts quote comes late in their order and stays out of the product,
  unless it fills so much of them that they are near copies. Pairs that meet are settled on the whole sets.
- Classes that links have already joined need no further comparison. A first product compares each class
  only with its neighbours in size, which joins large groups of near copies; a second one compares the most
  typical class of each group, which joins nearly all that belong together; the third forms every remaining
  pair between different groups. So a group costs about its size instead of its square, and no link between
  groups is lost.

The order of the shingles comes from a table of counters over all documents. Its size is fixed, counters may be
shared, and any order gives the same result: the counters only keep frequent passages out of the product.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from catchment.llm.words import mix, shingle_sets
from catchment.operators.components import connected_components
from catchment.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTERS = 1 << 22
SLICES = 32
BLOCK_ENTRIES = 1_000_000
HEAVY = 20_000
NEIGHBOURS = 4

_BLOCK = "block int, shingles binary, fingerprints binary, sizes binary, places binary"


def _fingerprint(shingles: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True)
                   + np.uint64(len(shingles))).view(np.int64)[0])


def _describe(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Each text's fingerprint and size, then this task's shingle counts in slices."""
    counts, waiting, n_waiting = np.zeros(COUNTERS, np.uint32), [], 0

    def count() -> None:
        if waiting:
            np.add.at(counts, np.concatenate(waiting), 1)
            waiting.clear()

    id_type = None
    for batch in batches:
        id_type = batch.schema.field(0).type
        prints, sizes = [], []
        for shingles in shingle_sets(batch.column(1)):
            prints.append(_fingerprint(shingles))
            sizes.append(len(shingles))
            waiting.append((shingles & np.uint64(COUNTERS - 1)).astype(np.int64))
            n_waiting += len(shingles)
            if n_waiting > BLOCK_ENTRIES:
                count()
                n_waiting = 0
        empty = pa.nulls(len(prints), pa.int32()), pa.nulls(len(prints), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64()), pa.array(sizes, pa.int64()),
                                          *empty], names)
    count()
    if id_type is not None:
        none = pa.nulls(SLICES, pa.int64())
        packed = [zlib.compress(part.tobytes(), 1) for part in np.split(counts, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.nulls(SLICES, id_type), none, none, pa.array(range(SLICES), pa.int32()),
                                          pa.array(packed, pa.binary())], names)


def _add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(zlib.decompress(packed.as_py()), np.uint32)
            total[part] = total[part] + counts if part in total else counts
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()),
                                          pa.array([zlib.compress(x.tobytes(), 1) for x in total.values()],
                                                   pa.binary())], ["slice", "counts"])


def _first_shingles(batches: Iterable[pa.RecordBatch], counts: np.ndarray, blocks: int,
                    percent: int) -> Iterator[pa.RecordBatch]:
    """The entries of the product's matrix, grouped into blocks of shingles."""
    seen: set[int] = set()
    for batch in batches:
        shingles, prints, sizes, places = [], [], [], []
        for own in shingle_sets(batch.column(0)):
            fingerprint = _fingerprint(own) if len(own) else None
            if fingerprint is None or fingerprint in seen:
                continue
            seen.add(fingerprint)
            often = counts[(own & np.uint64(COUNTERS - 1)).astype(np.int64)]
            first = np.argsort(often, kind="stable")[:len(own) + (-percent * len(own) // 100) + 1]
            shingles.append(own[first])
            # A very frequent shingle goes to several blocks; a flag in its size tells that others exist.
            parts = 1 + often[first] // HEAVY
            sizes.append(np.uint32(len(own)) | ((parts > 1).astype(np.uint32) << np.uint32(31)))
            prints.append(np.full(len(first), fingerprint, np.int64))
            places.append(np.arange(len(first), dtype=np.uint32))
            block = mix(shingles[-1] + (np.uint64(fingerprint & 0xFFFFFFFF) % parts.astype(np.uint64)))
            shingles[-1] = np.stack([block % np.uint64(blocks), shingles[-1]])
        if not shingles:
            continue
        block, shingle = np.concatenate(shingles, axis=1)
        order = np.argsort(block, kind="stable")
        at, starts = np.unique(block[order], return_index=True)
        cut = lambda x: pa.array([p.tobytes() for p in np.split(x[order], starts[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), cut(shingle), cut(np.concatenate(prints)),
                                          cut(np.concatenate(sizes)), cut(np.concatenate(places))],
                                         ["block", "shingles", "fingerprints", "sizes", "places"])


def _shared_entries(block: pa.Table) -> pa.Table:
    """The entries of one block whose shingle occurs in more than one class."""
    column = lambda name, kind: np.frombuffer(b"".join(block.column(name).to_pylist()), kind)
    shingle, fingerprint = column("shingles", np.int64), column("fingerprints", np.int64)
    size, place = column("sizes", np.uint32), column("places", np.uint32)
    order = np.lexsort((fingerprint, shingle))
    shingle, fingerprint, size, place = shingle[order], fingerprint[order], size[order], place[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (fingerprint[1:] != fingerprint[:-1])
    shingle, fingerprint, size, place = shingle[new], fingerprint[new], size[new], place[new]
    same = shingle[1:] == shingle[:-1]
    shared = np.append(same, False) | np.insert(same, 0, False) | (size >> np.uint32(31)).astype(bool)
    return pa.table({"shingle": shingle[shared], "fingerprint": fingerprint[shared],
                     "n": (size[shared] & np.uint32(0x7FFFFFFF)).astype(np.int64), "place": place[shared].astype(np.int64)})


def _pack_set(shingles: np.ndarray) -> bytes:
    """The first 40 bits of each sorted hash: 32 bits as they are, the 8 before them as one bitmap for the whole set.

    The bitmap has a one for each hash, after as many zeros as its first 8 bits say.
    """
    bits = np.zeros(len(shingles) + 256, np.uint8)
    bits[(shingles >> np.uint64(56)).astype(np.int64) + np.arange(len(shingles))] = 1
    return (shingles >> np.uint64(24)).astype("<u4").tobytes() + np.packbits(bits).tobytes()


def _unpack_set(packed: bytes) -> np.ndarray:
    n = (8 * len(packed) - 256) // 33  # 32 bits and one of the bitmap for each; the last byte's filling is too short to count
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=4 * n)))
    return np.frombuffer(packed, "<u4", n).astype(np.uint64) | ((ones - np.arange(n)).astype(np.uint64) << np.uint64(32))


def _pack_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        prints, sets = [], []
        for own in shingle_sets(batch.column(0)):
            fingerprint = _fingerprint(own)
            if fingerprint not in seen:
                seen.add(fingerprint)
                prints.append(fingerprint)
                sets.append(_pack_set(own))
        yield pa.RecordBatch.from_arrays([pa.array(prints, pa.int64()), pa.array(sets, pa.binary())],
                                         ["fingerprint", "shingles"])


def _keep_links(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2), batch.column(3)):
            both = np.sort(np.concatenate([_unpack_set(left.as_py()), _unpack_set(right.as_py())]))
            overlap = int((both[1:] == both[:-1]).sum())
            keep.append(100 * overlap >= percent * (len(both) - overlap))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _needed(n: Column, m: Column, percent: int) -> Column:
    """The overlap that links sets of these sizes."""
    return F.ceil((n + m) * percent / (100 + percent))


def _sizes_fit(n: Column, m: Column, percent: int) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 75) -> DataFrame:
    """Group documents by links of Jaccard similarity ``percent`` / 100 or more between their shingle sets.

    Returns one row per input row: ``id_col``, ``n_shingles`` (the size of its set) and ``component_id``, the
    smallest id among all documents that links reach from it, its own included. A text without words, null
    included, has no shingles and no links. A row without an id links others but lends no id to its group;
    alone, its component is null. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType
    schema = (T.StructType().add("id", id_type).add("fingerprint", "long").add("n_shingles", "long")
              .add("slice", "integer").add("counts", "binary"))
    names = schema.names
    described = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                 .mapInArrow(lambda batches: _describe(batches, names), schema).checkpoint())
    members = described.where("slice is null").select("id", "fingerprint", "n_shingles")
    slices = (described.where("slice is not null").select("slice", "counts").repartition(SLICES, "slice")
              .mapInArrow(_add_counts, "slice int, counts binary").collect())
    if not slices:
        return members.select(F.col("id").alias(id_col), "n_shingles", F.col("id").alias("component_id"))
    counts = spark.sparkContext.broadcast(np.concatenate(
        [np.frombuffer(zlib.decompress(r["counts"]), np.uint32) for r in sorted(slices)]))
    entries = members.agg(F.sum("n_shingles")).first()[0] * (100 - percent) / 100
    blocks = 1 + int(entries / BLOCK_ENTRIES)
    shared = (texts.mapInArrow(lambda batches: _first_shingles(batches, counts.value, blocks, percent), _BLOCK)
              .groupBy("block").applyInArrow(_shared_entries, "shingle bigint, fingerprint bigint, n bigint, place bigint")
              .checkpoint())
    # The sets are large: they are dealt out by fingerprint once, and every later join brings its pairs to them.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sets = (texts.mapInArrow(_pack_sets, "fingerprint bigint, shingles binary").repartition(partitions, "fingerprint")
            .join(shared.select("fingerprint").distinct().hint("shuffle_hash"), "fingerprint", "left_semi")
            .dropDuplicates(["fingerprint"]).checkpoint())

    def links(pairs: DataFrame) -> DataFrame:
        return (pairs.select("a", "b").hint("shuffle_hash")
                .join(sets.select(F.col("fingerprint").alias("a"), F.col("shingles").alias("left")), "a")
                .join(sets.select(F.col("fingerprint").alias("b"), F.col("shingles").alias("right")), "b")
                .select("a", "b", "left", "right")
                .mapInArrow(lambda batches: _keep_links(batches, percent), "a bigint, b bigint"))

    def grouped(entries: DataFrame, near: DataFrame) -> DataFrame:
        return (entries.join(near, entries.fingerprint == near.node, "left")
                .withColumn("grp", F.coalesce("component", "fingerprint")).drop("node", "component"))

    def join_groups(near: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links(pairs)))

    near = connected_components(links(_neighbours(shared, percent)))
    marked = _mark_typical(grouped(shared, near)).checkpoint()
    near = join_groups(near, _between_groups(marked.where("typical").withColumn("typical", F.lit(False)), percent))
    near = join_groups(near, _between_groups(grouped(marked.drop("grp"), near), percent))
    member_of = members.join(near, members.fingerprint == near.node, "left").withColumn(
        "grp", F.when(F.col("n_shingles") > 0, F.coalesce("component", "fingerprint")))
    smallest = member_of.where("grp is not null").groupBy("grp").agg(F.min("id").alias("smallest"))
    return (member_of.join(smallest, "grp", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("smallest", "id").alias("component_id")))


def _neighbours(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs worth comparing first: of each shingle, every class with the smallest and with the next one in size
    among a share of them. Each class keeps the few partners it meets most often."""
    order = W.Window.partitionBy("shingle", F.pmod("fingerprint", F.lit(16))).orderBy("n", "fingerprint")
    smallest = shared.groupBy("shingle").agg(F.min(F.struct("n", "fingerprint")).alias("other"))
    most_often = W.Window.partitionBy("a").orderBy(F.desc("count"), "b")
    return (shared.join(smallest, "shingle").select("fingerprint", "n", "other")
            .union(shared.select("fingerprint", "n", F.lag(F.struct("n", "fingerprint")).over(order)))
            .where((F.col("fingerprint") != F.col("other.fingerprint"))
                   & _sizes_fit(F.col("n"), F.col("other.n"), percent))
            .groupBy(F.col("fingerprint").alias("a"), F.col("other.fingerprint").alias("b")).count()
            .withColumn("_n", F.row_number().over(most_often)).where(F.col("_n") <= NEIGHBOURS)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _mark_typical(grouped: DataFrame) -> DataFrame:
    """Mark one class of each group as ``typical``: the one whose first shingles most of the group has."""
    often = grouped.groupBy("grp", "shingle").agg(F.count("*").alias("often"))
    typical = (grouped.join(often, ["grp", "shingle"])
               .groupBy("grp", "fingerprint").agg((F.sum("often") / F.first("n")).alias("score"))
               .groupBy("grp").agg(F.max_by("fingerprint", F.struct("score", "fingerprint")).alias("best")))
    return grouped.join(typical, "grp").withColumn("typical", F.col("fingerprint") == F.col("best")).drop("best")


def _between_groups(grouped: DataFrame, percent: int) -> DataFrame:
    """Every pair of classes in different groups that share one of the first shingles their sizes leave.

    Two ``typical`` classes have been compared before and are left out.
    Of each shingle, the classes outside its largest group meet all that have it, so a shingle that only
    one group has costs nothing.
    """
    largest = (grouped.groupBy("shingle", "grp").count()
               .groupBy("shingle").agg(F.max_by("grp", F.struct("count", "grp")).alias("most"), F.count("*").alias("groups"))
               .where("groups > 1"))
    rows = grouped.join(largest.select("shingle", "most"), "shingle")
    left, right = rows.where("grp != most").alias("l"), rows.alias("r")
    once = (F.col("r.grp") == F.col("r.most")) | (F.col("l.fingerprint") < F.col("r.fingerprint"))
    n, m = F.col("l.n"), F.col("r.n")
    needed = _needed(n, m, percent)
    early = (F.col("l.place") <= n - needed) & (F.col("r.place") <= m - needed)
    return (left.join(right, "shingle")
            .where((F.col("l.grp") != F.col("r.grp")) & ~(F.col("l.typical") & F.col("r.typical")) & once & _sizes_fit(n, m, percent) & early)
            .select(F.least("l.fingerprint", "r.fingerprint").alias("a"),
                    F.greatest("l.fingerprint", "r.fingerprint").alias("b")).distinct())
