"""Word and word-window hashes over Arrow string columns, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are handled in slices of a quarter megabyte, so
the arrays stay small whatever a batch holds.  Hashes are 64-bit polynomials
over odd multipliers, which makes the hash of any word or window a difference
of two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
#: Rows of a slice at most, so that a row's number fits in few bits.
SLICE_ROW_BITS = 12
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """step**i and its inverse modulo 2**64, for i below n (kept and grown as needed)."""
    got = _powers.get(step)
    if got is None or len(got[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(step, -1, 1 << 64)
        up = np.full(size, step, dtype=np.uint64)
        down = np.full(size, inverse, dtype=np.uint64)
        up[0] = down[0] = 1
        got = np.cumprod(up), np.cumprod(down)
        _powers[step] = got
    return got


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Slice:
    """Consecutive rows of a batch: their bytes, and the words in them.

    ``first`` is the first row's index in the batch; ``row_words[i]`` and
    ``row_words[i + 1]`` bound row i's words; word j spans bytes
    ``starts[j]:ends[j]`` of ``data``, and row i ends at byte ``row_bytes[i]``.
    """

    first: int
    data: np.ndarray
    row_bytes: np.ndarray
    row_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.row_words) - 1

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        up, down = powers(_BYTE_STEP, len(self.data) + 1)
        values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def window_hashes(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one row."""
        n = len(words)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        up, down = powers(_WORD_STEP, n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(words * up[:n], out=sums[1:])
        hashes = mix((sums[size:] - sums[:-size]) * down[: n - size + 1])
        row_end = np.repeat(self.row_words[1:], np.diff(self.row_words))
        whole = np.arange(size, n + 1) <= row_end[: n - size + 1]
        return hashes, whole


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row offsets, bytes) of a string column; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of one longer row; all below 2**SLICE_ROW_BITS rows."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), n, at + (1 << SLICE_ROW_BITS) - 1)
        yield at, to
        at = to


def word_slices(column: pa.Array) -> Iterator[Slice]:
    """The words of a string column, slice by slice."""
    offsets, data = string_buffers(column)
    for at, to in row_slices(offsets):
        part = data[offsets[at] : offsets[to]]
        bounds = offsets[at : to + 1] - offsets[at]
        space = np.ones(len(part) + 1, dtype=bool)
        space[:-1] = _IS_SPACE[part]
        before = np.ones(len(part) + 1, dtype=bool)
        before[1:] = space[:-1]
        before[bounds] = True  # a row's first byte starts a word
        begins = ~space & before
        starts = np.flatnonzero(begins)
        after = space.copy()
        after[bounds] = True
        ends = np.flatnonzero(~space[:-1] & after[1:]) + 1
        yield Slice(at, part, bounds[1:], np.searchsorted(starts, bounds), starts, ends)
