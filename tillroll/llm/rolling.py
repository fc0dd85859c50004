"""Vectorised hashing of byte ranges, shared by the text operators.

A chunk of documents is one byte array. Prefix sums of a polynomial over random byte values give
the hash of any range in constant time, so lines, words and overlapping windows are all hashed
without a loop over characters. Equal bytes always give equal hashes, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 1 << 16

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept up to the usual chunk size."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= CHUNK_BYTES + 1:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHasher:
    """Hashes of byte ranges of one array."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n), out=self.sums[1:])
        self.inverse = _power_table(_BASE_INVERSE, n + 1)

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unmixed hashes of the ranges ``start:end``."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def every(self, width: int) -> np.ndarray:
        """Unmixed hashes of all ranges of ``width`` bytes, by start."""
        m = len(self.sums) - width
        if m <= 0:
            return np.zeros(0, dtype=np.uint64)
        return (self.sums[width:] - self.sums[:m]) * self.inverse[:m]


def text_chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``chunk_bytes`` of text each, never splitting a document.

    Yields the slice, its text as one byte array, and the document bounds in it (one more than
    documents). A null text is empty. A document longer than a chunk is a chunk of its own.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            continue
        bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
        i = 0
        while i < len(column):
            j = int(np.searchsorted(bounds, bounds[i] + chunk_bytes, side="right")) - 1
            j = min(max(j, i + 1), len(column), i + CHUNK_ROWS)
            yield batch.slice(i, j - i), data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
            i = j


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``starts[i] .. starts[i]+lengths[i]-1``, one range after another."""
    ends = np.cumsum(lengths)
    out = np.arange(ends[-1] if len(ends) else 0, dtype=np.int64)
    return out + np.repeat(starts - (ends - lengths), lengths)


def as_signed(h: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed longs."""
    return h.view(np.int64)
