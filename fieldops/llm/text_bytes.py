"""Numpy views of Arrow text columns: word positions and hashes of any span, without per-word Python.

Operators that hash every word or byte window of a corpus work on these views.  A text column is
cut into slices of bounded size first, so memory follows the slice (or the longest single text),
not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i in 0..n-1; the longest table asked for so far is kept."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        size = max(n, 2 * SLICE_BYTES)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 8 * SLICE_BYTES:
            _powers[int(base)] = table
    return table[:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    return table


def _lower_bytes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


IS_WORD = _word_bytes()
#: The same without digits.
IS_LETTER = IS_WORD & ~np.isin(np.arange(256), np.arange(48, 58))
LOWER = _lower_bytes()


class Texts:
    """The UTF-8 bytes of several texts, one after another.

    ``data`` holds the bytes and ``offsets`` the start of each text, plus the end.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        buffers = column.buffers()
        offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]] if len(offsets) else data[:0]
        self.offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word.

        A word is a run of bytes that ``is_word`` holds: by default ASCII letters, ASCII digits and
        non-ASCII characters.
        """
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = is_word[self.data]
        change = inside[1:] != inside[:-1]
        starts = np.flatnonzero(change & inside[1:])
        ends = np.flatnonzero(change & inside[:-1])
        # A word that runs over the border of two texts is two words.
        borders = self.offsets[1:-1]
        borders = np.unique(borders[(borders > 0) & (borders < len(self.data))])
        borders = borders[inside[borders] & inside[borders + 1]]
        if len(borders):
            starts = np.sort(np.concatenate([starts, borders]))
            ends = np.sort(np.concatenate([ends, borders]))
        text = np.repeat(np.arange(len(self)), np.diff(np.searchsorted(starts, self.offsets)))
        return starts, ends, text

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes hash alike wherever they stand.

        With ``lower``, ASCII letters hash as lower case.
        """
        n = len(self.data)
        prefix = np.zeros(n + 1, dtype=np.uint64)
        data = LOWER[self.data] if lower else self.data
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n), out=prefix[1:])
        return mix64((prefix[ends] - prefix[starts]) * _power_table(_INVERSE, n + 1)[starts])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``SLICE_BYTES`` in all.

    A longer text stands alone.  Empty batches are dropped.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(sizes):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(first, last - first)
            first = last
