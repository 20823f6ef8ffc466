"""Words of many texts at once: NumPy over the bytes of an Arrow batch.

A word is a run of bytes other than ASCII white space. Words and runs of words
get 64-bit hashes, so later steps sort and compare integers. Two different
words share a hash with a probability of about n^2 / 2^65 for n distinct words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
LOWER_BYTE_CODES = BYTE_CODES.copy()
LOWER_BYTE_CODES[65:91] = BYTE_CODES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> np.ndarray:
    out = np.full(1 << bits, _ODD, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` holds about ``limit`` bytes in each part;
    a longer value makes a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in one array and where each value starts (one
    entry more than values). Null values are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    if size == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8, size, int(offsets[0])), offsets - offsets[0]


def segment_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``data`` from one start to the next; bytes
    whose code is zero count only by the places they take."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    sizes = np.diff(starts, append=len(data))
    place = np.arange(int(starts[0]), len(data)) - np.repeat(starts, sizes)
    powers = _powers(max(8, int(sizes.max()).bit_length()))
    return mix(np.add.reduceat(codes[data[starts[0]:]] * powers[place], starts - starts[0]))


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word starts, word ends, and the first word of each value (one
    entry more than values)."""
    data, offsets = raw(column)
    space = SPACE[data]
    after = np.ones(len(data) + 1, bool)  # after white space or at the start of a value
    after[1:] = space
    after[offsets] = True
    starts = np.flatnonzero(after[:-1] & ~space)
    last = np.zeros(len(data), bool)
    last[:-1] = space[1:]
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(last & ~space) + 1
    return data, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool) -> np.ndarray:
    """A hash of each word; with ``lower`` A-Z count as a-z."""
    codes = (LOWER_BYTE_CODES if lower else BYTE_CODES).copy()
    codes[SPACE] = 0
    return segment_hashes(data, starts, codes)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive entries."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * _ODD + hashes[i:i + n]
    return mix(out)
