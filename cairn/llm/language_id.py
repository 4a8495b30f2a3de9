"""Language of a text by unigram models that sum over all segmentations.

All languages share a fixed public vocabulary of word pieces; each has its own
piece probabilities.  The probability of a word is the sum over every way to
cut it into pieces, which a forward pass over its characters adds up, so no
single segmentation has to be chosen.  Probabilities are fitted by expectation
maximisation on labelled texts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import carrying, written

UNDETERMINED = "und"
#: Runs of letters; longer runs, as in scripts without spaces, are cut so that no probability underflows.
_LETTERS = re.compile(r"[^\W\d_]{1,32}")
_WORD_BEGIN = "▁"
#: Probability of a character that no piece covers, alike for all languages.
_UNKNOWN = 1e-8
_CHARACTER_BITS = 21
#: Words whose scores a task remembers.
_MEMORY = 300_000


@dataclass
class Vocabulary:
    """The pieces as a tree of characters: edges (node and character) in sorted order, and the node each leads to."""

    pieces: list[str]
    edges: np.ndarray
    nodes: np.ndarray
    piece_of_node: np.ndarray
    longest: int

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Lower-case letter pieces of a sentencepiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        found = {model.id_to_piece(k).lower() for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_byte(k) or model.is_unknown(k))}
        return cls.of(sorted(piece for piece in found if re.fullmatch(rf"{_WORD_BEGIN}?[^\W\d_]*", piece) and piece))

    @classmethod
    def of(cls, pieces: list[str]) -> Vocabulary:
        nodes: dict[str, int] = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = sorted(((nodes[text[:-1]] << _CHARACTER_BITS) + ord(text[-1]), node) for text, node in nodes.items() if text)
        piece_of_node = np.full(len(nodes), -1)
        piece_of_node[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        edges, targets = (np.array(x, dtype=np.int64) for x in zip(*steps))
        return cls(pieces, edges, targets, piece_of_node, max(map(len, pieces)))

    def lattice(self, characters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For words of one length (a row each): start, end, and the words that have a piece there with that piece."""
        for start in range(characters.shape[1]):
            words, node = np.arange(len(characters)), np.zeros(len(characters), dtype=np.int64)
            for end in range(start + 1, min(start + self.longest, characters.shape[1]) + 1):
                wanted = (node << _CHARACTER_BITS) + characters[words, end - 1]
                at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
                found = self.edges[at] == wanted
                words, node = words[found], self.nodes[at[found]]
                if not len(words):
                    break
                piece = self.piece_of_node[node]
                whole = piece >= 0
                yield start, end, words[whole], piece[whole]


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and character codes (with a word-begin mark) of the words of each length, a bounded number at a time."""
    lengths = np.array([len(word) for word in words], dtype=np.int64)
    for length in np.unique(lengths).tolist():
        of_length = np.flatnonzero(lengths == length)
        for at in np.array_split(of_length, 1 + len(of_length) // 20_000):
            text = "".join([_WORD_BEGIN + words[k] for k in at.tolist()])
            yield at, np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64).reshape(-1, length + 1)


def _forward(vocabulary: Vocabulary, characters: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, list]:
    """The summed probability of all segmentations of each beginning of each word, and the pieces met."""
    total = np.zeros((characters.shape[1] + 1, len(characters), chances.shape[1]))
    total[0] = 1
    arcs, reached = [], 0
    for start, end, words, piece in vocabulary.lattice(characters):
        while reached < start:  # everything that ends here has been added
            total[reached + 1] += total[reached] * _UNKNOWN
            reached += 1
        total[end][words] += total[start][words] * chances[piece]
        arcs.append((start, end, words, piece))
    while reached < characters.shape[1]:
        total[reached + 1] += total[reached] * _UNKNOWN
        reached += 1
    return total, arcs


def word_scores(vocabulary: Vocabulary, words: list[str], chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    scores = np.zeros((len(words), chances.shape[1]))
    for at, characters in _by_length(words):
        scores[at] = np.log(_forward(vocabulary, characters, chances)[0][-1])
    return scores


def expected_pieces(vocabulary: Vocabulary, words: list[str], counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words of one language, over all segmentations."""
    expected = np.zeros(len(vocabulary.pieces))
    for at, characters in _by_length(words):
        before, arcs = _forward(vocabulary, characters, chances[:, None])
        before = before[:, :, 0]
        after = np.zeros_like(before)
        after[-1] = 1
        reached = characters.shape[1]
        for start, end, found, piece in reversed(arcs):
            while reached > start:
                reached -= 1
                after[reached] += after[reached + 1] * _UNKNOWN
            after[start][found] += after[end][found] * chances[piece]
        weight = counts[at] / before[-1]
        for start, end, found, piece in arcs:
            np.add.at(expected, piece, weight[found] * before[start][found] * chances[piece] * after[end][found])
    return expected


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]
    #: Probability of each piece (rows) in each language (columns).
    chances: np.ndarray
    log_priors: np.ndarray


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fit(labelled: DataFrame, vocabulary_path: str | None = None, texts_per_language: int = 3000, rounds: int = 4) -> LanguageModel:
    """Learn piece probabilities from rows with ``text`` and ``lang``.

    Of each language about texts_per_language texts are used, picked by a hash
    of the text; the shares of the languages come from all labelled rows.  Rows
    without text or language are left out; if none are left, the model knows no
    language and finds every text undetermined.
    """
    vocabulary = Vocabulary.read(vocabulary_path or default_vocabulary())
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    rows = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    if not languages:
        return LanguageModel(vocabulary, [], np.zeros((len(vocabulary.pieces), 0)), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / rows[lang]))]), F.col("lang"))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter((lang, word) for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()) for word in _LETTERS.findall(text.lower()))
            yield pa.RecordBatch.from_pydict({"lang": [x for x, _ in words], "word": [x for _, x in words], "times": list(words.values())}, schema=pa.schema([("lang", pa.string()), ("word", pa.string()), ("times", pa.int64())]))

    words = picked.mapInArrow(counted, "lang string, word string, times long").groupBy("lang", "word").agg(F.sum("times").alias("times"))
    words = written(words, "words")
    chances = np.full((len(vocabulary.pieces), len(languages)), 1 / len(vocabulary.pieces))
    for _ in range(rounds):
        chances = _improved(words, vocabulary, languages, chances)
    counts = np.array([rows[lang] for lang in languages], dtype=float)
    return LanguageModel(vocabulary, languages, chances, np.log(counts / counts.sum()))


def _improved(words: DataFrame, vocabulary: Vocabulary, languages: list[str], chances: np.ndarray) -> np.ndarray:
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            for k, lang in enumerate(languages):
                own = batch.filter(pa.array(langs == lang))
                if own.num_rows:
                    expected = expected_pieces(vocabulary, own.column("word").to_pylist(), own.column("times").to_numpy().astype(float), chances[:, k])
                    met = np.flatnonzero(expected)
                    yield pa.RecordBatch.from_pydict({"language": np.full(len(met), k), "piece": met, "expected": expected[met]})

    sums = words.mapInArrow(expect, "language long, piece long, expected double").groupBy("language", "piece").agg(F.sum("expected").alias("expected"))
    found = sums.toArrow()  # at most a row per piece and language
    expected = np.full(chances.shape, 0.05)
    expected[found["piece"].to_numpy(), found["language"].to_numpy()] += found["expected"].to_numpy()
    return expected / expected.sum(axis=0)


def identify(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give each document its most likely language.

    Takes rows with ``doc_id`` and ``text``; returns doc_id, lang_pred (``und``
    if the text is null or has no letter) and score: the language's posterior
    probability, 0 for ``und``, and before them the columns named in keep.
    Repeated rows each get the same result.
    """
    carried = ["doc_id", *keep]
    if not model.languages:
        return documents.select(*carried, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        scores, lettered = np.zeros((0, len(model.languages))), np.zeros(0, dtype=bool)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                if len(known) > _MEMORY:
                    known, scores, lettered = {}, scores[:0], lettered[:0]
                words = [_LETTERS.findall(text.lower()) if text else [] for text in rows.column("text").to_pylist()]
                new = list({word for own in words for word in own if word not in known})
                known.update(zip(new, range(len(known), len(known) + len(new))))
                scores = np.concatenate([scores, word_scores(model.vocabulary, new, model.chances)])
                # the pattern also takes numerals such as a superscript two
                lettered = np.append(lettered, np.array([word.isalpha() or any(map(str.isalpha, word)) for word in new], dtype=bool))
                counts = np.array([len(own) for own in words])
                total = np.tile(model.log_priors, (len(words), 1))
                met = counts > 0
                if met.any():
                    each = np.fromiter((known[word] for own in words for word in own), dtype=np.int64, count=counts.sum())
                    begins = (np.cumsum(counts) - counts)[met]
                    total[met] += np.add.reduceat(scores[each], begins)
                    met[met] = np.logical_or.reduceat(lettered[each], begins)
                best = total.argmax(axis=1)
                score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_pydict(
                    {
                        **{name: rows.column(name) for name in carried},
                        "lang_pred": [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best.tolist(), met.tolist())],
                        "score": np.where(met, score, 0.0),
                    }
                )

    return documents.select("doc_id", "text", *[name for name in keep if name != "text"]).mapInArrow(predicted, carrying(documents, carried, "lang_pred string, score double"))
