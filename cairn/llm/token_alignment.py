"""Align the tokens that two tokenizers make of the same text.

One tokenizer cuts texts into byte-level tokens, the other into word pieces.
Where a token of each ends at the same byte, the text falls into groups that
hold the same bytes in both.  To find them, every token points to the token of
the other kind that covers its last byte, which is the one that overlaps it
and reaches farthest.  Doubling these pointers leads each token to the last
one of its group.

Neither tokenizer joins what lies on both sides of a space between two other
characters, so a text is cut there first and each part is aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cairn.llm.storage import carrying

_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Parts of texts, and characters in them, that a task remembers.
_MEMORY_PARTS, _MEMORY_CHARACTERS = 200_000, 5_000_000


def byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for each byte: visible ones stand for themselves, the others follow from 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(others)}


@dataclass(frozen=True)
class Vocabularies:
    """The contents of both tokenizers' files, which travel to the executors with the tasks."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str | None = None, pieces_path: str | None = None) -> Vocabularies:
        """A byte-level BPE as JSON and a sentencepiece model; by default those in the folder TOKENIZER_DIR."""
        folder = os.environ.get("TOKENIZER_DIR", "")
        with open(byte_level_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
            byte_level = file.read()
        with open(pieces_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
            return cls(byte_level, file.read())


def group_ends(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each token, those of the first kind before those of the second, the last second-kind token of its group.

    first and second are the positions at which the tokens end, in order; both
    cover the same bytes and no token is empty.
    """
    own = len(first) + np.arange(len(second))
    after = np.searchsorted(first, second)  # the token of the first kind that covers the last byte
    to = np.concatenate([len(first) + np.searchsorted(second, first), np.where(first[after] > second, after, own)])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to - len(first)
        to = further


class Aligner:
    """Aligns parts of texts and remembers those that it has met."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.first = Tokenizer.from_str(vocabularies.byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
        byte_of = byte_characters()
        self.first_bytes = [bytes(byte_of.get(c, 0) for c in self.first.id_to_token(k)) for k in range(self.first.get_vocab_size())]
        pieces = [(self.second.is_byte(k), self.second.id_to_piece(k)) for k in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(piece[3:-1], 16)]) if is_byte else piece.replace("▁", " ").encode() for is_byte, piece in pieces]
        self.first_lengths, self.second_lengths = (np.array(list(map(len, each))) for each in (self.first_bytes, self.second_bytes))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        #: For each part the tokens of both kinds and the groups, or -1 where tokens are other bytes than the text; the ids of its groups; the links of all parts.
        self.counts = np.zeros((0, 3), dtype=np.int64)
        self.groups: list[str] = []
        self.links = np.zeros(0, dtype=np.int64)
        #: In how many texts each part was met.
        self.met = np.zeros(0, dtype=np.int64)

    def forget_rare(self) -> None:
        """Remember only parts that were met in several texts, and none if they are most of what there is room for."""
        parts = [part for part, times in zip(self.known, self.met[list(self.known.values())].tolist()) if times > 1]
        places = np.array([self.known[part] for part in parts], dtype=np.int64)
        counts, groups, links = self.counts[places], [self.groups[k] for k in places.tolist()], self.links_of(places)
        self.forget()
        if len(parts) <= _MEMORY_PARTS // 2 and sum(map(len, parts)) <= _MEMORY_CHARACTERS // 2:
            self._remember(parts, counts, groups)
            self.links = links

    def links_of(self, places: np.ndarray) -> np.ndarray:
        """The links of remembered parts, one part after another."""
        kept = self.counts[:, 2].clip(0)
        n = kept[places]
        return self.links[np.repeat((np.cumsum(kept) - kept)[places] - np.cumsum(n) + n, n) + np.arange(n.sum())]

    def learn(self, parts: list[str], together: int = 200) -> None:
        """Align new parts, many in one text, as spaces between parts don't change their tokens."""
        alone = dict.fromkeys(part for part in parts if together == 1 or part[0].isspace() or part[-1].isspace())
        joined = [part for part in parts if part not in alone]
        blocks = [[part] for part in alone] + [joined[k : k + together] for k in range(0, len(joined), together)]
        texts = [" ".join(block) for block in blocks]
        firsts = [found.ids for found in self.first.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)]
        seconds = [self.second.encode(text) for text in texts]
        whole, again, altered = [], [], []
        for k, (text, a, b) in enumerate(zip(texts, firsts, seconds)):
            data = b" " + text.encode()
            if b"".join([self.first_bytes[x] for x in a]) == data == b"".join([self.second_bytes[x] for x in b]):
                whole.append(k)
            elif len(blocks[k]) > 1:
                again += blocks[k]
            else:
                altered += blocks[k]
        if whole:
            self._add([part for k in whole for part in blocks[k]], *([x for k in whole for x in each[k]] for each in (firsts, seconds)))
        if altered:
            self._remember(altered, np.full((len(altered), 3), -1), [""] * len(altered))
        if again:
            self.learn(again, together=1)

    def _remember(self, parts: list[str], counts: np.ndarray, groups: list[str]) -> None:
        self.known.update(zip(parts, range(len(self.groups), len(self.groups) + len(parts))))
        self.characters += sum(map(len, parts))
        self.counts = np.concatenate([self.counts, counts])
        self.groups += groups
        self.met = np.append(self.met, np.zeros(len(parts), dtype=np.int64))

    def _add(self, parts: list[str], a: list[int], b: list[int]) -> None:
        a_ids, b_ids = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.first_lengths[a_ids]), np.cumsum(self.second_lengths[b_ids])
        last = group_ends(a_ends, b_ends)
        ends = np.unique(last)
        group = np.searchsorted(ends, last)
        self.links = np.concatenate([self.links, a_ids[np.searchsorted(a_ends, b_ends[ends])] * len(self.second_bytes) + b_ids[ends]])

        more = np.append(group[1:] == group[:-1], False)
        more[len(a) - 1] = False
        more = more.tolist()
        ids = [f"{k}," if on else f"{k}|" for k, on in zip(a, more)] + [f"{k}," if on else f"{k};" for k, on in zip(b, more[len(a) :])]
        order = np.argsort(2 * group + (np.arange(len(ids)) >= len(a)), kind="stable").tolist()
        ids = [ids[k] for k in order]

        part_ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        until = np.stack([np.searchsorted(each, part_ends, side="right") for each in (a_ends, b_ends, b_ends[ends])], axis=1)
        written = np.append(0, np.cumsum([len(text) for text in ids]))[until[:, 0] + until[:, 1]].tolist()
        text = "".join(ids)
        self._remember(parts, np.diff(until, axis=0, prepend=0), [text[x:y] for x, y in zip([0, *written], written)])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For each text the tokens of both kinds and the groups, and the groups' ids; then the links of all texts.

        Null and empty texts have none, and neither have those of which the tokens don't give the text back.
        """
        if len(self.known) > _MEMORY_PARTS or self.characters > _MEMORY_CHARACTERS:
            self.forget_rare()
        cut = [_CUT.split(text) if text else [] for text in texts]
        new = {part for parts in cut for part in parts if part not in self.known}
        if new:
            self.learn(list(new))
        own = [[self.known[part] for part in parts] for parts in cut]
        sums, groups, aligned = np.zeros((len(texts), 3), dtype=np.int64), [""] * len(texts), [np.zeros(0, dtype=np.int64)]
        for k, parts in enumerate(own):
            places = np.array(parts, dtype=np.int64)
            self.met[places] += 1
            counts = self.counts[places]
            if parts and counts.min() >= 0:
                sums[k] = counts.sum(axis=0)
                groups[k] = "".join([self.groups[part] for part in parts])[:-1]
                aligned.append(places)
        return sums, groups, self.links_of(np.concatenate(aligned))


@lru_cache(maxsize=1)
def _aligner(vocabularies: Vocabularies) -> Aligner:
    """One for all tasks that a worker process runs."""
    return Aligner(vocabularies)


def _short(batches: Iterable[pa.RecordBatch], rows: int = 128) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as the words and links of many texts take much memory."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def align(documents: DataFrame, vocabularies: Vocabularies, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokenize each text with both tokenizers and align the tokens.

    Takes rows with ``doc_id`` and ``text`` and returns doc_id, the columns
    named in keep, n_first and n_second (tokens of each kind), n_groups, groups
    and links.  groups lists the token ids of the groups as
    ``a1,a2|b1;a3|b2,b3``.  links has for each place where tokens of both kinds
    end together their ids as one number: the first id times the size of the
    second vocabulary, plus the second id.

    Both tokenizers see the text after one space.  Null and empty texts have no
    tokens, and neither have texts that a tokenizer alters, such as those with
    the character U+2581.  Repeated rows each get the same result.
    """
    carried = ["doc_id", *keep]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabularies)
        for batch in batches:
            for rows in _short([batch]):
                sums, groups, links = aligner.align(rows.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict(
                    {
                        **{name: rows.column(name) for name in carried},
                        **{name: sums[:, k] for k, name in enumerate(["n_first", "n_second", "n_groups"])},
                        "groups": groups,
                        "links": pa.ListArray.from_arrays(np.append(0, np.cumsum(sums[:, 2])).astype(np.int32), links),
                    }
                )

    result = carrying(documents, carried, "n_first long, n_second long, n_groups long, groups string, links array<long>")
    return documents.select("doc_id", "text", *[name for name in keep if name != "text"]).mapInArrow(aligned, result)


def link_counts(aligned: DataFrame) -> DataFrame:
    """link and times: how often each pair of token ids ends together in all rows of ``links``.

    Of two tokens that end together, one holds the bytes with which the other
    ends.  So there are at most as many pairs as both vocabularies have bytes,
    some 500,000, however many texts there are; each task adds its own up first.
    What the worker processes remember of texts is given up before.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()
        links, times = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in _short(batches):
            new, n = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
            links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"link": links, "times": times})

    return aligned.select("links").mapInArrow(counted, "link long, times long").groupBy("link").agg({"times": "sum"}).toDF("link", "times")


def rate_links(aligned: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Replace ``links`` by n_links, n_best and count_sum.

    n_best counts the links that are the most frequent of their second id in
    all rows, ties included; count_sum adds up how often each link occurs.  The
    rows are read twice and should be written before.
    """
    second_size = _aligner(vocabularies).second.get_piece_size()
    counts = link_counts(aligned).orderBy("link").toArrow()  # bounded by the vocabularies
    links, times = (counts[name].to_numpy() for name in ("link", "times"))
    highest = np.zeros(second_size, dtype=np.int64)
    np.maximum.at(highest, links % second_size, times)
    best = times == highest[links % second_size]
    carried = [name for name in aligned.columns if name != "links"]

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _short(batches):
            column = batch.column("links")
            place = np.searchsorted(links, column.flatten().to_numpy())
            ends = np.cumsum(column.value_lengths().to_numpy())
            begins = np.append(0, ends[:-1])[: len(ends)]
            added = {"n_links": ends - begins}
            for name, values in (("n_best", best), ("count_sum", times)):
                sums = np.append(0, np.cumsum(values[place], dtype=np.int64))
                added[name] = sums[ends] - sums[begins]
            yield pa.RecordBatch.from_pydict({**{name: batch.column(name) for name in carried}, **added})

    return aligned.mapInArrow(rated, carrying(aligned, carried, "n_links long, n_best long, count_sum long"))
