"""Words of whole Arrow text columns as numpy arrays.

Texts are cut and hashed as UTF-8 bytes: every separator is ASCII, and ASCII
bytes never occur inside a longer UTF-8 character, so cutting bytes equals
cutting characters.  A column is worked through in pieces of bounded size, so
memory does not depend on how many rows an Arrow batch holds; only a single
text longer than a piece needs more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_BASE, _WINDOW_BASE = 0x9E3779B97F4A7C15 | 1, 0xC2B2AE3D27D4EB4F | 1


def byte_table(separators: list[tuple[int, int]]) -> np.ndarray:
    """True for each byte that belongs to a word."""
    table = np.ones(256, dtype=bool)
    for first, last in separators:
        table[first : last + 1] = False
    return table


#: Everything but white space.
SPACED = byte_table([(0x20, 0x20), (0x09, 0x0D)])
#: Letters, digits and all non-ASCII characters, once A-Z are lower-cased.
ALPHANUMERIC = byte_table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as needed."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(max(n, PIECE_BYTES * 5 // 4), factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_WINDOW_BASE)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; equal values stay equal and different ones different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """A hash of each run values[start:end] that does not depend on where it lies."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of the rows first_row, first_row + 1, ... of a column.

    starts and ends are byte positions in data, where row i lies from edges[i]
    to edges[i + 1]; its words are those from bounds[i] up to bounds[i + 1].
    """

    first_row: int
    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """For each word its row, counted from first_row."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return _span_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, _byte_powers)

    def spread(self, values: pa.Array) -> pa.Array:
        """The values of another column of the batch for the rows of this piece."""
        return values.slice(self.first_row, len(self.bounds) - 1)

    def window_starts(self, length: int) -> np.ndarray:
        """Each word at which a window of that many words of one row begins."""
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))
        return np.flatnonzero(left >= length)

    def joined(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All words with one space after each, and where each begins and ends there."""
        lengths = self.ends - self.starts
        ends = np.cumsum(lengths + 1) - 1
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[self.starts] += 1
        np.subtract.at(inside, self.ends, 1)
        spaced = np.full(int(lengths.sum()) + len(lengths), ord(" "), dtype=np.uint8)
        places = np.ones(len(spaced), dtype=bool)
        places[ends] = False
        spaced[places] = self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        return spaced.tobytes(), ends - lengths, ends

    def kept(self, keep: np.ndarray, single_spaces: bool, source: pa.Array | None = None) -> pa.Array:
        """The texts of the rows without the words that keep does not mark.

        With single_spaces, the kept words joined by one space each; else each
        other word goes with what separates it from the next, and the rest stays.
        source: the texts as they were, if the words are in lower case.
        """
        at = np.append(self.edges[:-1], len(self.data))
        change = np.zeros(len(self.data) + 1, dtype=np.int8)
        if single_spaces:
            data = self.data.copy()
            np.add.at(change, self.starts[keep], 1)
            np.add.at(change, self.ends[keep], -1)
            stays = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
            picked = np.flatnonzero(keep)
            rows = self.rows[picked]
            gaps = self.ends[picked[:-1][rows[1:] == rows[:-1]]]
            data[gaps], stays[gaps] = ord(" "), True
        else:
            data = self.data if source is None else _bytes(source)[0]
            after = np.append(self.starts[1:], len(data))
            last = self.bounds[1:][self.counts > 0] - 1
            after[last] = at[1:][self.counts > 0]
            np.add.at(change, self.starts[~keep], 1)
            np.add.at(change, after[~keep], -1)
            stays = ~np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        length = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(stays, out=length[1:])
        return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(length[at]), pa.py_buffer(data[stays])).cast(pa.string())


def window_hashes(word_hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the word sequence of each window that begins at starts."""
    return _span_hashes(word_hashes, starts, starts + length, _word_powers)


def column_words(column: pa.Array, table: np.ndarray, lower: bool = False, piece_bytes: int = PIECE_BYTES) -> Iterator[Words]:
    """Cut a text column into words, a piece of its rows at a time; null has none."""
    raw, offsets = _bytes(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, side="right")) - 1)
        data, at = raw[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        yield _cut(row, _LOWER[data] if lower else data, at, table)
        row = last


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts one after another as UTF-8, and where each begins; null counts as empty."""
    column = column.cast(pa.large_string())
    column = column.fill_null("") if column.null_count else column
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    raw = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _cut(first_row: int, data: np.ndarray, at: np.ndarray, table: np.ndarray) -> Words:
    inside = table[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(first_row, data, at, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, at))
