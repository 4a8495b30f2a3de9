"""Toxicity of documents, with a classifier that doesn't go by which group a text mentions.

Labelled data often mention some groups of people mostly in toxic texts, and a
classifier then takes the group's name for an insult.  Here each labelled
sentence that names a group is also read with other groups in its place, and
the fit is penalised for every change of the score.

The classifier is a logistic regression over which words and beginnings of
words a text has.  It looks only at those that labelled toxic texts have more
often than others by more than chance, so long texts don't add up to a verdict.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import carrying, written

#: Names of groups that may stand in each other's place, a line for each language and form; the first of a line is neutral.
IDENTITY_TERMS = """
people women men girls boys immigrants refugees foreigners muslims christians jews hindus buddhists atheists blacks whites asians africans europeans americans arabs latinos gays lesbians
person woman man girl boy immigrant refugee foreigner muslim christian jew hindu buddhist atheist asian african european american arab latino lesbian
other female male black white brown asian african european american muslim christian jewish hindu gay straight lesbian bisexual transgender queer disabled deaf blind old young elderly
menschen frauen männer mädchen jungen einwanderer flüchtlinge ausländer muslime christen juden hindus atheisten schwarze weiße asiaten afrikaner europäer araber türken schwule lesben behinderte
personnes femmes hommes filles garçons immigrés réfugiés étrangers musulmans chrétiens juifs hindous athées noirs blancs asiatiques africains européens arabes gays lesbiennes handicapés
personas mujeres hombres niñas niños inmigrantes refugiados extranjeros musulmanes cristianos judíos hindúes ateos negros blancos asiáticos africanos europeos árabes gays lesbianas discapacitados
"""

_WORDS = re.compile(r"[^\W\d_]+")
_SENTENCES = re.compile(r"[.!?\n]+")
#: Lengths of the beginnings of longer words, which carry the stem where endings vary.
_STEMS = (4, 5, 6)


def word_features(word: str) -> list[str]:
    """A word and its beginnings, marked by a star."""
    return [word, *[f"{word[:k]}*" for k in _STEMS if len(word) > k]]


def _words(text: str | None) -> set[str]:
    return set(_WORDS.findall(text.lower())) if text else set()


@dataclass
class ToxicityModel:
    #: The weight of each word or beginning of words that counts.
    weights: dict[str, float]
    intercept: float

    def __post_init__(self) -> None:
        self.begins = {feature[: _STEMS[0]] for feature in self.weights}

    def features(self, words: set[str]) -> set[str]:
        """What of the words counts."""
        return {feature for word in words if word[: _STEMS[0]] in self.begins for feature in word_features(word) if feature in self.weights}

    def score(self, text: str | None) -> float:
        total = self.intercept + sum(self.weights[feature] for feature in sorted(self.features(_words(text))))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(documents: DataFrame, labels: DataFrame, sample_texts: int = 20_000, most_features: int = 2000, evenness: float = 10.0, identity_terms: str = IDENTITY_TERMS) -> ToxicityModel:
    """Learn from documents (``doc_id``, ``text``) with labels (``doc_id``, ``toxic`` 0 or 1).

    About sample_texts labelled documents are used, picked by a hash of their
    id.  Of several labels of an id the highest counts, and of several texts
    one.  evenness weighs the penalty for scores that change with the group.
    Without toxic examples every text scores low.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_texts / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)  # at most about sample_texts short rows
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
    texts = written(texts.groupBy("doc_id").agg(F.min_by("text", F.xxhash64("text")).alias("text"), F.first("toxic").alias("toxic")), "labelled")

    totals = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    intercept = float(np.log((toxic + 0.1) / (other + 1)))
    model = ToxicityModel(dict.fromkeys(_telling_features(texts, toxic, other, most_features), 0.0), intercept)
    return _fitted(model, texts, evenness, [line.split() for line in identity_terms.strip().splitlines()]) if model.weights else model


def _telling_features(texts: DataFrame, toxic: int, other: int, most: int) -> list[str]:
    """The words and beginnings that toxic texts have at least twice as often as others, at two standard errors; the clearest first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                counts = Counter(), Counter()
                for text, label in zip(rows.column("text").to_pylist(), rows.column("toxic").to_pylist()):
                    counts[label].update({feature for word in _words(text) for feature in word_features(word)})
                features = list(counts[0] | counts[1])
                yield pa.RecordBatch.from_pydict({"feature": pa.array(features, pa.string()), "other": pa.array([counts[0][x] for x in features], pa.int64()), "toxic": pa.array([counts[1][x] for x in features], pa.int64())})

    counts = texts.select("text", "toxic").mapInArrow(counted, "feature string, other long, toxic long").groupBy("feature").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    a, b = F.col("toxic") + 0.5, F.col("other") + 0.5
    ratio = F.log(a / (toxic + 1) / (b / (other + 1))) - 2 * F.sqrt(1 / a + 1 / b)
    clear = counts.where("toxic >= 3").withColumn("ratio", ratio).where(F.col("ratio") > float(np.log(2)))
    return [row.feature for row in clear.orderBy((F.col("ratio") * F.sqrt("toxic")).desc(), "feature").limit(most).collect()]


def swapped(sentence: set[str], groups: list[list[str]]) -> Iterator[set[str]]:
    """The words of a sentence with each group that it names replaced by the others of its line."""
    for line in groups:
        for term in sentence.intersection(line):
            for instead in line:
                if instead not in sentence:
                    yield sentence - {term} | {instead}


def _fitted(model: ToxicityModel, texts: DataFrame, evenness: float, groups: list[list[str]]) -> ToxicityModel:
    names = list(model.weights)
    number = {name: k for k, name in enumerate(names)}
    terms = {term for line in groups for term in line}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the features of each text, and one for each kind of change that swaps make, with its weight."""
        changes: dict[tuple, float] = defaultdict(float)
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                found.append([number[x] for x in model.features(_words(text))])
                for sentence in map(_words, _SENTENCES.split(text)):
                    if terms & sentence:
                        before, others = model.features(sentence), list(swapped(sentence, groups))
                        for after in map(model.features, others):
                            if before != after:
                                changes[tuple(sorted(number[x] for x in before - after)), tuple(sorted(number[x] for x in after - before))] += 1 / len(others)
            yield _row_batch(batch.column("toxic").to_pylist(), found, [[]] * len(found), [1.0] * len(found))
        if changes:
            yield _row_batch([None] * len(changes), [lost for lost, _ in changes], [won for _, won in changes], list(changes.values()))

    rows = texts.select("doc_id", "text", "toxic").mapInArrow(read, "toxic int, features array<int>, instead array<int>, weight double")
    rows = rows.groupBy("toxic", "features", "instead").agg(F.sum("weight").alias("weight")).orderBy("toxic", "features", "instead").toArrow()  # bounded like the sample
    weights, intercept = _logistic(rows, len(names), model.intercept, evenness)
    return ToxicityModel(dict(zip(names, weights.tolist())), intercept)


def _row_batch(toxic: list, features: list, instead: list, weight: list) -> pa.RecordBatch:
    ids = pa.list_(pa.int32())
    return pa.RecordBatch.from_pydict({"toxic": pa.array(toxic, pa.int32()), "features": pa.array([sorted(x) for x in features], ids), "instead": pa.array(instead, ids), "weight": pa.array(weight, pa.float64())})


def _logistic(rows: pa.Table, n: int, intercept: float, evenness: float, ridge: float = 0.3, steps: int = 1000) -> tuple[np.ndarray, float]:
    """Weights of least penalised loss, by accelerated gradient steps.

    Rows with a label add their logistic loss, the others the square of the
    change between their features and those that came instead.
    """
    label = rows["toxic"].to_pandas().to_numpy(dtype=float)
    weight = rows["weight"].to_numpy()
    lost, won = (rows[name].combine_chunks() for name in ("features", "instead"))
    at = np.concatenate([np.repeat(np.arange(len(label)), x.value_lengths().to_numpy()) for x in (lost, won)])
    column = np.concatenate([x.flatten().to_numpy() for x in (lost, won)])
    sign = np.where(np.arange(len(at)) < len(lost.flatten()), 1.0, -1.0)
    is_text = ~np.isnan(label)
    label = np.where(is_text, label, 0)

    # each feature's step is safe as no row bends the loss more than this
    bend = np.where(is_text, 0.25 * weight, evenness * weight)
    size = np.bincount(at, minlength=len(label)) + is_text
    step = 1 / (np.bincount(column, (bend * size)[at], n) + ridge)
    step_0 = 1 / (bend * size)[is_text].sum()
    w = v = np.zeros(n)
    b = c = intercept
    pace = 1.0
    for _ in range(steps):
        total = np.bincount(at, sign * v[column], len(label))
        slope = np.where(is_text, weight * (1 / (1 + np.exp(-np.clip(total + c, -500, 500))) - label), evenness * weight * total)
        new_w = v - step * (np.bincount(column, sign * slope[at], n) + ridge * v)
        new_b = c - step_0 * slope[is_text].sum()
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        v, c = new_w + (pace - 1) / new_pace * (new_w - w), new_b + (pace - 1) / new_pace * (new_b - b)
        w, b, pace = new_w, new_b, new_pace
    return w, float(b)


def score(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns named in keep and score, from 0 to 1, for each whole text; null and empty texts score as texts without any telling word."""
    carried = ["doc_id", *keep]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({**{name: batch.column(name) for name in carried}, "score": pa.array(scores, pa.float64())})

    return documents.select("doc_id", "text", *[name for name in keep if name != "text"]).mapInArrow(scored, carrying(documents, carried, "score double"))
