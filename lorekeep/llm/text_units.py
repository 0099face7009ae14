"""Whole texts as numpy arrays: bytes, words and their hashes.

Operators that compare long texts read the Arrow column's bytes in place and
work on pieces of about ``CHUNK_BYTES`` (a longer text is one piece), so a
task's memory depends on its longest text and not on the batch.  Words are
runs of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
# One odd 64-bit number per byte value, from a fixed linear congruence.
_BYTE_VALUE = np.cumprod(np.full(256, 6364136223846793005, np.uint64), dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.ones(size, np.uint64)
    powers[1:] = _BASE
    inverse = np.ones(size, np.uint64)
    inverse[1:] = pow(_BASE, -1, 1 << 64)
    return np.cumprod(powers, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can order or split them."""
    values = values ^ (values >> _HALF)
    values *= _MIX
    values ^= values >> _HALF
    values *= _MIX
    values ^= values >> _HALF
    return values


class SpanHash:
    """Hashes of any spans of one sequence, each in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        size = 1 << max(18, int(len(values) + 1).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def grams(self, width: int) -> np.ndarray:
        """Hashes of all runs of ``width`` values."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count])


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, end row, bytes, offsets)``; a null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words:
    """The words of a chunk of texts: their place in the bytes, their text's number and their hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, space: np.ndarray = _SPACE) -> None:
        if lower:
            data = _LOWER[data]
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~space[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        before[offsets] = False
        self.starts = np.flatnonzero(inside & ~before)
        # A word ends where no word goes on: at white space or at its text's end.
        going_on = inside.copy()
        going_on[offsets] = False
        after = np.zeros(len(data) + 1, bool)
        after[1:] = inside[:-1]
        self.ends = np.flatnonzero(after & ~going_on)
        self.counts = np.diff(np.searchsorted(self.starts, offsets))
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)])
        self.hashes = SpanHash(_BYTE_VALUE[data]).spans(self.starts, self.ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUE[data]
