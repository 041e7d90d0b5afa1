"""Vectorised access to a column of texts: raw UTF-8 bytes, words and their hashes.

Python tasks that hash or scan whole texts work on the column's own byte
buffer, a block at a time, so memory does not depend on how many rows
an Arrow batch holds. A row longer than a block forms a block by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough for the arrays of a block to stay in a processor's cache.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows; a null text is empty.

    ``offsets`` has one entry more than the block has rows and starts at 0.
    """
    col = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(col):
        return
    offsets = np.frombuffer(col.buffers()[1], np.int64)[col.offset : col.offset + len(col) + 1]
    raw = col.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(col):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(col))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_bounds(separator: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of non-separator bytes within a row."""
    n = len(separator)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    inside = ~separator
    start = inside.copy()
    start[1:] &= separator[:-1] | edge[1:n]
    end = inside.copy()
    end[:-1] &= separator[1:] | edge[1:n]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base of running hashes, and of its inverse."""
    values = []
    for base in (_BASE, pow(_BASE, -1, _MASK + 1)):
        power = np.full(n + 1, base, np.uint64)
        power[0] = 1
        values.append(np.multiply.accumulate(power, out=power))
    return values[0], values[1]


@cache
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BLOCK_BYTES)


class RunningHash:
    """64-bit polynomial hashes of any byte ranges of one block."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        power, self._inverse = _block_powers() if n <= BLOCK_BYTES else _powers(n)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * power[:n], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def each(self, width: int) -> np.ndarray:
        """Hashes of all ranges of ``width`` bytes, in order."""
        n = len(self._sums) - width
        return mix64((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row, the sorted hashes of its distinct word shingles.

    Words are runs of bytes other than white space, in lower case (A-Z only).
    A row with fewer words than ``width`` has its whole word sequence as its
    only shingle; a row without words has none.
    """
    data = lower_ascii(data)
    starts, ends, rows = word_bounds(_BLANK[data], offsets)
    words = RunningHash(data)(starts, ends)
    bounds = np.searchsorted(rows, np.arange(len(offsets)))
    n = max(0, len(words) - width + 1)
    whole = np.zeros(n, np.uint64)
    for k in range(width):
        whole = mix64(whole * np.uint64(_BASE) + words[k : k + n])
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= width:
            values = np.sort(whole[first : last - width + 1])
            keep = np.ones(len(values), bool)
            np.not_equal(values[1:], values[:-1], out=keep[1:])
            yield values[keep]
        else:
            value = np.zeros(min(1, last - first), np.uint64)
            for k in range(first, last):
                value = mix64(value * np.uint64(_BASE) + words[k])
            yield value
