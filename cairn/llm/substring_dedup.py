"""Removal of long passages that another document already holds.

A passage is a window of consecutive words.  Hashing every window of a corpus
would shuffle a row per word.  Instead, shorter *anchors* are hashed, and only
where their position modulo a period lies in a difference cover: a set whose
differences give every number modulo the period.  Wherever one passage lies in
two documents, some anchor inside it lies on a cover position of both.  So the
full windows need to be compared only around anchors that several documents
share, which leaves out most of a corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import carrying, written
from cairn.llm.words import SPACED, column_words, window_hashes

#: Perfect difference covers: period and positions.
COVERS: dict[int, list[int]] = {
    7: [0, 1, 3],
    13: [0, 1, 3, 9],
    21: [0, 1, 4, 14, 16],
    31: [0, 1, 3, 8, 12, 18],
}


def cover_for(window: int) -> tuple[int, list[int]]:
    """The longest period that leaves anchors of at least a third of the window (1 for very short windows)."""
    periods = [period for period in COVERS if 3 * (window - period + 1) >= window]
    return (max(periods), COVERS[max(periods)]) if periods else (1, [0])


def remove_repeated_passages(documents: DataFrame, window: int = 50, single_spaces: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut each word that lies in a passage which a document with a smaller id holds too.

    Takes rows with ``doc_id`` (an integer) and ``text`` and returns for each
    row doc_id, the columns named in keep, n_words, n_removed and text: what is
    left.  All passages are judged on the texts as given, so the result does not depend on an order of
    removal.  single_spaces joins the kept words by single spaces; otherwise
    the white space between them stays as it is.

    A null text has no words and stays null (empty with single_spaces).  A row
    without an id is never the smaller one and loses nothing.  Repeated rows
    each get the same result; rows that share an id but not a text are treated
    as documents of their own, none of which is smaller than the other.
    """
    whole = documents.select("doc_id", *keep, "text", F.xxhash64("doc_id", "text").alias("row_key"))
    rows = whole.select("doc_id", "text", "row_key")
    shared = written(_shared_anchors(rows, window), "anchors")
    near = written(_positions(_anchors(rows, window, True).join(shared.hint("shuffle_hash"), "hash"), "row_key"), "anchored")
    return _without(whole, _repeated(rows, near, window), window, single_spaces)


def _anchor_starts(words, window: int) -> tuple[np.ndarray, int]:
    period, cover = cover_for(window)
    length = window - period + 1
    on_cover = np.zeros(period, dtype=bool)
    on_cover[cover] = True
    place = np.arange(len(words.starts)) - np.repeat(words.bounds[:-1], words.counts)
    left = np.repeat(words.counts, words.counts) - place
    # a text shorter than a window cannot share one
    return np.flatnonzero(on_cover[place % period] & (left >= length) & (place + left >= window)), length


def _anchors(rows: DataFrame, window: int, with_place: bool) -> DataFrame:
    """One row per anchor: with its place in the text, or once per document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in column_words(batch.column("text"), SPACED):
                starts, length = _anchor_starts(words, window)
                hashes = window_hashes(words.hashes(), starts, length).view(np.int64)
                row = words.rows[starts]
                if with_place:
                    columns = {"hash": hashes, "row_key": words.spread(batch.column("row_key")).take(pa.array(row)), "place": (starts - words.bounds[row]).astype(np.int32)}
                else:
                    columns = {"hash": hashes, "doc_id": words.spread(batch.column("doc_id")).take(pa.array(row))}
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(hashed, "hash long, row_key long, place int" if with_place else "hash long, doc_id long")


def _shared_anchors(rows: DataFrame, window: int) -> DataFrame:
    """Anchors that lie in documents with different ids; a frequent one is reduced before the shuffle."""
    groups = _anchors(rows.where("doc_id is not null"), window, False).groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return groups.where("low < high").select("hash")


def _positions(found: DataFrame, key: str) -> DataFrame:
    """Places gathered per text as 64-bit masks, which combine before the shuffle and are bounded by the text's length."""
    masks = found.groupBy(key, F.expr("place div 64").cast("int").alias("block")).agg(F.expr("bit_or(shiftleft(1L, place % 64))").alias("mask"))
    return masks.groupBy(key).agg(F.collect_list("block").alias("blocks"), F.collect_list("mask").alias("masks"))


def _marked(words, blocks: pa.Array, masks: pa.Array) -> np.ndarray:
    """For each word of the piece, whether its place is set in its row's masks."""
    marks = np.zeros(len(words.starts), dtype=bool)
    blocks, masks = words.spread(blocks), words.spread(masks)
    counts = np.nan_to_num(np.asarray(pa.compute.list_value_length(blocks).to_numpy(zero_copy_only=False), dtype=float)).astype(np.int64)
    first = np.repeat(words.bounds[:-1], counts) + 64 * blocks.flatten().to_numpy().astype(np.int64)
    which, bit = np.nonzero(np.unpackbits(masks.flatten().to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    marks[first[which] + bit] = True
    return marks


def _reach(marks: np.ndarray, back: int, ahead: int) -> np.ndarray:
    """Marks spread over that many places before and after each of them."""
    at, change = np.flatnonzero(marks), np.zeros(len(marks) + 1, dtype=np.int64)
    np.add.at(change, np.maximum(at - back, 0), 1)
    np.add.at(change, np.minimum(at + ahead + 1, len(marks)), -1)
    return np.cumsum(change[:-1]) > 0


def _repeated(rows: DataFrame, near: DataFrame, window: int) -> DataFrame:
    """Per text, the places of the windows that a smaller document holds too."""
    period, _ = cover_for(window)

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in column_words(batch.column("text"), SPACED):
                around = _reach(_marked(words, batch.column("blocks"), batch.column("masks")), period - 1, 0)
                starts = words.window_starts(window)
                starts = starts[around[starts]]
                row = words.rows[starts]
                taken = pa.array(row)
                yield pa.RecordBatch.from_pydict(
                    {
                        "hash": window_hashes(words.hashes(), starts, window).view(np.int64),
                        "doc_id": words.spread(batch.column("doc_id")).take(taken),
                        "row_key": words.spread(batch.column("row_key")).take(taken),
                        "place": (starts - words.bounds[row]).astype(np.int32),
                    }
                )

    windows = written(rows.join(near.hint("shuffle_hash"), "row_key").mapInArrow(extended, "hash long, doc_id long, row_key long, place int"), "windows")
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high")
    first = written(first, "first")  # joined as a table of its own, so that the rows of a frequent window can be split
    return written(_positions(windows.join(first.hint("shuffle_hash"), "hash").where("low < doc_id"), "row_key"), "repeated")


def _without(rows: DataFrame, repeated: DataFrame, window: int, single_spaces: bool) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in column_words(batch.column("text"), SPACED):
                covered = _reach(_marked(words, batch.column("blocks"), batch.column("masks")), 0, window - 1)
                removed = np.bincount(words.rows[covered], minlength=len(words.counts))
                text = words.kept(~covered, single_spaces)
                if not single_spaces:
                    text = pa.compute.if_else(words.spread(batch.column("text")).is_valid(), text, None)
                new = {"n_words": words.counts, "n_removed": removed, "text": text}
                yield pa.RecordBatch.from_pydict({name: new[name] if name in new else words.spread(batch.column(name)) for name in columns.names})

    columns = carrying(rows, [name for name in rows.columns if name not in ("row_key", "text")], "n_words long, n_removed long, text string")
    return rows.join(repeated.hint("shuffle_hash"), "row_key", "left").mapInArrow(cut, columns)
