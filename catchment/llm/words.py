"""Words and shingles of whole Arrow batches as numpy arrays of 64-bit hashes.

A word is a run of bytes other than the white space characters 0x20 and 0x09-0x0D; A-Z compare equal to a-z.
All functions work on the UTF-8 bytes of many texts at once, so a text costs a few nanoseconds per byte and
no Python object per word. A null text counts as empty.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Executors get this module with each task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 18
SHINGLE_WORDS = 5

_RNG = np.random.default_rng(20_240_607)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT_VALUE = _BYTE_VALUE.copy()
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_PLACE_VALUE = _RNG.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _EXACT_VALUE) -> np.ndarray:
    """A 64-bit rolling hash of the bytes of each span; ``values`` says which bytes compare equal."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


@dataclass(frozen=True)
class Words:
    """The words of some neighbouring texts: text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    texts: slice
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends, _BYTE_VALUE)

    def distinct(self) -> Words:
        """The same texts with only the first occurrence of each word."""
        text_of = np.repeat(np.arange(len(self.first) - 1, dtype=np.uint64), np.diff(self.first))
        _, keep = np.unique(self.hashes() + mix(text_of + np.uint64(1)), return_index=True)
        keep.sort()
        return replace(self, starts=self.starts[keep], ends=self.ends[keep], first=np.searchsorted(keep, self.first))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each text starts (and the last one ends)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """The words of every text, in blocks of about ``BLOCK_BYTES`` (a longer text has a block of its own)."""
    data, offsets = utf8(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        part, own = data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = ~_SPACE[part]
        starts = np.flatnonzero(np.diff(inside) == 1)
        ends = np.flatnonzero(np.diff(inside) == -1)
        # A word that runs over the end of a text is two words.
        joints = np.unique(own[1:-1])
        joints = joints[(joints > 0) & (joints < len(part))]
        joints = joints[(inside[joints] & inside[joints + 1]).astype(bool)]
        if len(joints):
            starts, ends = np.sort(np.append(starts, joints)), np.sort(np.append(ends, joints))
        yield Words(slice(at, to), part, own, starts, ends, np.searchsorted(starts, own))
        at = to


def shingle_sets(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Of each text, the sorted distinct hashes of its runs of five words.

    A text of one to four words has one shingle, the whole sequence; one without words has none.
    """
    for block in words(column):
        h = block.hashes()
        runs = np.zeros(max(0, len(h) - SHINGLE_WORDS + 1), np.uint64)
        for j in range(SHINGLE_WORDS):
            runs += h[j:len(runs) + j] * _PLACE_VALUE[j]
        runs = mix(runs)
        for a, b in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                own = np.sort(runs[a:b - SHINGLE_WORDS + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif b > a:
                yield mix(np.sum(h[a:b] * _PLACE_VALUE[:b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield runs[:0]
