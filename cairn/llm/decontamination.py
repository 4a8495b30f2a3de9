"""Benchmark passages inside training texts, found through a full-text index.

Each task indexes its share of the training texts, a shard of a few megabytes
at a time, as an FM-index over words: the Burrows-Wheeler transform of the word
sequence in a wavelet matrix.  Phrases are looked up by backward search, all of
them at once, and their places come from sampled suffix positions.  The texts
are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.words import ALPHANUMERIC, Words, column_words, window_hashes

SHARD_BYTES = 1 << 21
#: Benchmark text that is sent to the tasks at once; a larger benchmark is looked up in several blocks.
BLOCK_BYTES = 4 << 20
#: One in so many text positions is kept with its place in the suffix order.
SAMPLE_STEP = 16

_END, _OTHER, _FIRST = 1, 2, 3


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the sequences that begin there.

    The first sort takes as many symbols as fit into a number.  Each later one
    doubles them, and only for the suffixes that are still equal.
    """
    bits = max(1, int(symbols.max()).bit_length())
    reach = 63 // bits
    padded = np.concatenate([symbols, np.zeros(reach, dtype=symbols.dtype)])
    keys = np.zeros(len(symbols), dtype=np.int64)
    for k in range(reach):
        keys = (keys << bits) | padded[k : k + len(symbols)]
    order = np.argsort(keys, kind="stable")
    places, keys = np.arange(len(symbols)), keys[order]
    ranks = np.empty(len(symbols) + 1, dtype=np.int64)
    ranks[-1] = 0  # what follows the end comes first
    while len(places):
        new = np.append(True, keys[1:] != keys[:-1])
        ranks[order[places]] = places[new][np.cumsum(new) - 1] + 1
        places = places[~(new & np.append(new[1:], True))]
        tied = order[places]
        keys = (ranks[tied] << 32) | ranks[np.minimum(tied + reach, len(symbols))]
        sort = np.argsort(keys, kind="stable")
        order[places], keys = tied[sort], keys[sort]
        reach *= 2
    return order


class _Bits:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(len(bits) // 64 * 64 + 64, dtype=bool)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        block, bit = place >> 6, (place & 63).astype(np.uint64)
        return self.before[block] + np.bitwise_count(self.blocks[block] & ((np.uint64(1) << bit) - np.uint64(1)))

    def __getitem__(self, place: np.ndarray) -> np.ndarray:
        return (self.blocks[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


class FmIndex:
    """Counts and finds phrases in a sequence of small positive integers.

    A zero closes the sequence.  Only with a smallest symbol that occurs once
    do steps back keep the order of the suffixes.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0)
        order = _suffix_order(symbols)
        counts = np.bincount(symbols)
        self.size, self.highest = len(symbols), len(counts) - 1
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        sampled = order % SAMPLE_STEP == 0
        self.sampled, self.samples = _Bits(sampled), order[sampled]
        self.levels: list[tuple[int, _Bits, int]] = []
        column = symbols[order - 1]  # the symbol before each suffix
        for shift in reversed(range(max(1, self.highest.bit_length()))):
            ones = (column >> shift) & 1 == 1
            self.levels.append((shift, _Bits(ones), len(ones) - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])

    def _before(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transform."""
        starts = np.zeros_like(places)
        for shift, bits, zeros in self.levels:
            ones = (symbols >> shift) & 1 == 1
            a, b = bits.ones(starts), bits.ones(places)
            starts, places = np.where(ones, zeros + a, starts - a), np.where(ones, zeros + b, places - b)
        return places - starts

    def _symbols(self, places: np.ndarray) -> np.ndarray:
        found = np.zeros_like(places)
        for shift, bits, zeros in self.levels:
            ones = bits[places]
            before = bits.ones(places)
            found |= ones.astype(np.int64) << shift
            places = np.where(ones, zeros + before, places - before)
        return found

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the phrases (one per row, all of one length) those that occur, each with its range of suffixes."""
        live = np.flatnonzero((phrases <= self.highest).all(axis=1))
        low, high = np.zeros(len(live), dtype=np.int64), np.full(len(live), self.size, dtype=np.int64)
        for k in reversed(range(phrases.shape[1])):
            symbols = phrases[live, k]
            low = self.smaller[symbols] + self._before(symbols, low)
            high = self.smaller[symbols] + self._before(symbols, high)
            found = low < high
            live, low, high = live[found], low[found], high[found]
        return live, low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """The text positions of suffixes, by steps back to the nearest sampled one."""
        found, steps = np.empty_like(places), 0
        waiting = np.arange(len(places))
        while len(waiting):
            known = self.sampled[places]
            found[waiting[known]] = self.samples[self.sampled.ones(places[known])] + steps
            waiting, places = waiting[~known], places[~known]
            symbols = self._symbols(places)
            places = self.smaller[symbols] + self._before(symbols, places)
            steps += 1
        return found


class _Phrases:
    """The windows of a block of benchmark texts, over the words that occur in them."""

    def __init__(self, texts: pa.Array, items: list[str | None], window: int) -> None:
        hashes, starts, lengths, owners = [np.zeros(0, dtype=np.uint64)], [], [], []
        at = 0
        for words in column_words(texts, ALPHANUMERIC, lower=True):
            hashes.append(words.hashes())
            whole = np.flatnonzero((words.counts > 0) & (words.counts < window))
            full = words.window_starts(window)
            starts += [full + at, words.bounds[whole] + at]
            lengths += [np.full(len(full), window), words.counts[whole]]
            owners += [words.rows[full] + words.first_row, whole + words.first_row]
            at += len(words.starts)
        self.items, words = items, np.concatenate(hashes)
        self.vocabulary, symbols = np.unique(words, return_inverse=True)
        self.by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        starts, lengths, owners = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (starts, lengths, owners))
        for length in np.unique(lengths).tolist():
            own = lengths == length
            _, first, which = np.unique(window_hashes(words, starts[own], length), return_index=True, return_inverse=True)
            phrases = symbols[starts[own][first][:, None] + np.arange(length)] + _FIRST
            order = np.argsort(which, kind="stable")
            self.by_length.append((phrases, np.searchsorted(which[order], np.arange(len(first) + 1)), owners[own][order]))
        self.longest = int(lengths.max(initial=0))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the words of a shard whether a phrase covers them, and the pairs of row and item that met."""
        row_of = words.rows
        hashes = words.hashes()
        known = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        symbols = np.full(len(hashes) + len(words.counts), _END, dtype=np.int64)
        place = np.arange(len(hashes)) + row_of  # each text ends with a symbol that no phrase has
        symbols[place] = np.where(self.vocabulary[known] == hashes, known + _FIRST, _OTHER)
        rows = np.repeat(np.arange(len(words.counts)), words.counts + 1)
        index = FmIndex(symbols)
        change, pairs = np.zeros(len(hashes) + 1, dtype=np.int64), [np.zeros((0, 2), dtype=np.int64)]
        for phrases, owned, owners in self.by_length:
            which, low, high = index.search(phrases)
            times = high - low
            suffixes = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
            at = index.locate(suffixes)
            row, which = rows[at], np.repeat(which, times)
            np.add.at(change, at - row, 1)
            np.add.at(change, at - row + phrases.shape[1], -1)
            met = np.unique(np.stack([row, which], axis=1), axis=0)
            items = owned[met[:, 1] + 1] - owned[met[:, 1]]
            each = np.arange(items.sum()) + np.repeat(owned[met[:, 1]] - np.cumsum(items) + items, items)
            pairs.append(np.stack([np.repeat(met[:, 0], items), owners[each]], axis=1))
        return np.cumsum(change[:-1]) > 0, *np.concatenate(pairs).T


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, keep: tuple[str, ...] = ()) -> DataFrame:
    """Find the benchmark's word windows in whole documents and cut them out.

    Takes documents with ``doc_id`` and ``text`` and a benchmark with
    ``item_id`` and ``text``.  Words are runs of letters, digits and non-ASCII
    characters, with A-Z as lower case.  An item of fewer words than a window
    is one window; one without words is none.

    Returns for each document doc_id, the columns named in keep, n_words, spans
    (merged ranges of covered words, the end not included), items (the ids of
    the items that occur, as sorted strings) and text: the document without the
    covered words.  A null text has no words and stays null.  Items without an
    id are cut out but not listed; repeated rows each get the same result.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = documents.select("doc_id", *keep, F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"), F.array().cast("array<string>").alias("items"), "text")
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else benchmark
        rows = part.select(F.col("item_id").cast("string"), F.col("text").cast("string")).collect()
        phrases = _Phrases(pa.array([row.text for row in rows], pa.string()), [row.item_id for row in rows], window)
        found = found.mapInArrow(_searched(phrases, last=block == blocks - 1), found.schema)
    return found


def _searched(phrases: _Phrases, last: bool):
    """Adds the finds of one block to those before; only the last one cuts the text, so that all see all of it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in column_words(batch.column("text"), ALPHANUMERIC, lower=True, piece_bytes=SHARD_BYTES):
                piece = batch.slice(words.first_row, len(words.counts))
                covered, row, item = phrases.find(words) if phrases.longest and len(words.starts) else (np.zeros(len(words.starts), dtype=bool), [], [])
                covered |= _covered(words, piece.column("spans"))
                items = [set(x) for x in piece.column("items").to_pylist()]
                for r, i in zip(np.asarray(row).tolist(), np.asarray(item).tolist()):
                    if phrases.items[i] is not None:
                        items[r].add(phrases.items[i])
                new = {"n_words": pa.array(words.counts), "spans": _spans(words, covered), "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
                if last:
                    untouched = pa.array(np.bincount(words.rows[covered], minlength=len(items)) == 0)
                    text = piece.column("text")
                    new["text"] = pa.compute.if_else(untouched, text, words.kept(~covered, False, source=text))
                yield pa.RecordBatch.from_pydict({name: new.get(name, piece.column(name)) for name in piece.schema.names})

    return search


def _covered(words: Words, spans: pa.Array) -> np.ndarray:
    counts = np.diff(spans.offsets.to_numpy())
    first = np.repeat(words.bounds[:-1], counts)
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    inner = spans.flatten()
    np.add.at(change, first + inner.field("start").to_numpy(), 1)
    np.add.at(change, first + inner.field("end").to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0


def _spans(words: Words, covered: np.ndarray) -> pa.Array:
    rows = words.rows
    new_row = np.append(True, rows[1:] != rows[:-1])[: len(rows)]
    before = np.append(False, covered[:-1])[: len(rows)]
    starts = np.flatnonzero(covered & (new_row | ~before))
    ends = np.flatnonzero(covered & np.append(new_row[1:] | ~covered[1:], True)[: len(rows)]) + 1
    base = words.bounds[:-1][rows[starts]]
    inner = pa.StructArray.from_arrays([pa.array((starts - base).astype(np.int32)), pa.array((ends - base).astype(np.int32))], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, words.bounds).astype(np.int32)), inner)
