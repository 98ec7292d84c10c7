"""Byte-pair encoding and decoding with reuse of chunks that texts share.

A text is cut at the end of a word where the word's rolling hash says so, so equal passages are cut alike wherever they
stand, and white space stays with what follows. Each distinct chunk is encoded once per worker and its ids are reused.
Cutting is only right where the tokenizer treats both sides apart: the first join of each kind (the characters on both
sides and the white space between them) is encoded across, and where the ids differ from those of the two sides, joins
of that kind are undone and the joined chunk is encoded whole. So the ids equal those of the whole text for every
tokenizer that splits words by the characters around white space.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchment.llm.words import Words, span_hashes, words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CACHED_BYTES = 96 << 20
ENTRY_BYTES = 100  # of a dictionary, about


class ChunkEncoder:
    """Encodes and decodes texts as a ``tokenizers`` file says; keeps the ids of recent chunks.

    ``chunk_words`` is the mean length of a chunk. Short chunks recur most.
    """

    def __init__(self, definition: str, chunk_words: int = 1):
        self.definition, self.chunk_words = definition, chunk_words

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "chunk_words": self.chunk_words}

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.recent_bytes = 0
        self.apart: dict[int, bool] = {}  # by the kind of a join

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _cuts(self, block: Words, raw: bytes) -> np.ndarray:
        """For each word but the last, whether a chunk ends with it."""
        if len(block.starts) < 2:
            return np.zeros(0, bool)
        position = np.arange(len(block.data) + 1)
        first_byte = np.append((block.data & 0xC0) != 0x80, True)
        character = np.maximum.accumulate(np.where(first_byte, position, 0))
        following = np.minimum.accumulate(np.where(first_byte, position, len(block.data))[::-1])[::-1]
        kinds, example, which = np.unique(
            span_hashes(block.data, character[block.ends[:-1] - 1], following[block.starts[1:] + 1]),
            return_index=True, return_inverse=True)
        kinds = kinds.tolist()
        new = [(k, i) for k, i in zip(kinds, example.tolist()) if k not in self.apart]
        sides = [(raw[block.starts[i]:block.ends[i]], raw[block.ends[i]:block.ends[i + 1]]) for _, i in new]
        ids = self._ids([part for left, right in sides for part in (left + right, left, right)])
        for at, (k, _) in enumerate(new):
            self.apart[k] = ids[3 * at] == ids[3 * at + 1] + ids[3 * at + 2]
        cut = np.array([self.apart[k] for k in kinds])[which]
        if self.chunk_words > 1:
            cut &= block.hashes()[:-1] % np.uint64(self.chunk_words) == 0
        return cut

    def _known(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of distinct chunks; those not met lately are encoded."""
        found = [self.recent.get(c) for c in chunks]
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = self.older.get(chunks[i])
        unknown = [i for i in missing if found[i] is None]
        for i, ids in zip(unknown, self._ids([chunks[i] for i in unknown])):
            found[i] = ids
        for i in missing:
            self.recent[chunks[i]] = found[i]
            self.recent_bytes += sys.getsizeof(chunks[i]) + sys.getsizeof(found[i]) + ENTRY_BYTES
        if self.recent_bytes > CACHED_BYTES:
            self.older, self.recent, self.recent_bytes = self.recent, {}, 0
        return found

    def encode(self, column: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
        """The ids of neighbouring texts, each as little-endian unsigned 32-bit integers."""
        if not hasattr(self, "tokenizer"):
            self._start()
        for block in words(column):
            raw = block.data.tobytes()
            edges = np.union1d(block.ends[:-1][self._cuts(block, raw)], block.offsets)
            _, example, which = np.unique(span_hashes(block.data, edges[:-1], edges[1:]), return_index=True, return_inverse=True)
            known = self._known([raw[a:b] for a, b in zip(edges[example].tolist(), edges[example + 1].tolist())])
            ids = list(map(known.__getitem__, which.tolist()))
            ends = np.searchsorted(edges, block.offsets).tolist()
            yield block.texts, [b"".join(ids[a:b]) for a, b in zip(ends, ends[1:])]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(i, "<u4").tolist() for i in ids], skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk_words: int = 1) -> DataFrame:
    """``id_col``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (those ids as text again).

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library, read where the job is started. Special tokens
    are not added, but are recognised in the text and kept in the decoded text. A null text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        # A broadcast object stays in a worker from task to task, and so do the chunks it has seen.
        encoder = docs.sparkSession.sparkContext.broadcast(ChunkEncoder(f.read(), chunk_words))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, ids in encoder.value.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at], pa.array(ids, pa.binary()), pa.array(encoder.value.decode(ids), pa.string())],
                    ["id", "ids", "decoded"])

    schema = T.StructType().add("id", docs.schema[id_col].dataType).add("ids", "binary").add("decoded", "string")
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
            .withColumnRenamed("id", id_col))
