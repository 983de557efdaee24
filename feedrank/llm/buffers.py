"""Views of Arrow text columns as flat NumPy byte arrays, in bounded slices."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows one after another, and the row offsets
    (one more than rows).  A null counts as an empty text."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Gives freed memory back to the system, where its C library can.  Idle
    workers stay alive for a while, and later stages need what they hold."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of the column with about ``most`` bytes of text each;
    a longer text has a slice of its own.  Temporary arrays of the callers are
    several times the text, so this bounds a task's memory; it is released after
    the last slice."""
    _, offsets = flat_bytes(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1
        end = max(end, row + 1)
        yield column.slice(row, end - row)
        row = end
    release_memory()


_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Lower-cased byte of every word character; 0 for bytes between words.
#: Bytes of multi-byte characters count as letters.
_FOLDED = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()], np.uint8)


def _powers(count: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < count:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(count, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


class Words:
    """The words of many texts: runs of letters and digits, without regard to
    the case of ASCII and Latin-1 letters.  ``starts`` and ``ends`` are byte
    positions, ``owner`` is each word's row, and any span can be hashed.  With
    ``unspaced``, each character of Chinese or Japanese writing is a word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unspaced: bool = False):
        folded = _FOLDED[data]
        accented = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
        folded[1:][accented] += 0x20
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = folded != 0
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        if unspaced:
            signs = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
            edge[signs] = edge[signs + 3] = True
        self.starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        self.ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        self.owner = np.searchsorted(offsets, self.starts, "right") - 1
        powers, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(folded * powers[:len(data)], dtype=np.uint64, out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the spans; equal spans of folded bytes agree."""
        found = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        found ^= found >> np.uint64(32)
        found *= _MIX
        return found ^ (found >> np.uint64(29))
