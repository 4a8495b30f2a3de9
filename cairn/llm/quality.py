"""Quality of documents: an isolation forest over the figures that quality rules use.

Random splits isolate an unusual row after few steps, so a short mean path
through many random trees marks an anomaly.  As in any isolation forest a few
random rows choose the splits of each tree.  All documents are then counted in
its leaves, which gives the path lengths, and all labelled documents set the
usual ranges and the path length from which a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import written
from cairn.llm.words import SPACED, Words, byte_table, column_words, mix, window_hashes

REPEAT_WINDOW = 5
_LINES = byte_table([(0x0A, 0x0A)])


def _members(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _members("#*$%&|<>")
_CAPITALS = _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = _members("!\"'()+,-./:;=?@[\\]^_`{}~")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]


def statistics(documents: DataFrame) -> DataFrame:
    """doc_id and for each whole text the counts that rules use.

    Words are runs without white space; word_chars counts their characters,
    n_symbols the symbols ``#*$%&|<>``, n_dup_lines the lines with a word that
    equal an earlier line, n_repeat_words the words in five-word windows that
    occur at least twice in the text.  A null text counts as empty.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            for words, lines in zip(column_words(text, SPACED), column_words(text, _LINES)):
                yield pa.RecordBatch.from_pydict({"doc_id": words.spread(batch.column("doc_id")), **_counts(words, lines)})

    return documents.select("doc_id", "text").mapInArrow(counted, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS))


def _counts(words: Words, lines: Words) -> dict[str, np.ndarray]:
    def within(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[ends] - sums[starts]

    n, data, rows = len(words.counts), words.data, words.rows
    begins, stops = words.edges[:-1], words.edges[1:]
    characters = within((data & 0xC0) != 0x80, words.starts, words.ends)
    spoken = within(SPACED[data], lines.starts, lines.ends) > 0
    first, _ = _first_and_repeated(lines.hashes()[spoken], lines.rows[spoken])
    starts = words.window_starts(REPEAT_WINDOW)
    _, repeated = _first_and_repeated(window_hashes(words.hashes(), starts, REPEAT_WINDOW), rows[starts])
    change = np.zeros(len(rows) + 1, dtype=np.int64)
    np.add.at(change, starts[repeated], 1)
    np.add.at(change, starts[repeated] + REPEAT_WINDOW, -1)
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(rows, characters, n).astype(np.int64),
        "n_symbols": within(_SYMBOLS[data], begins, stops),
        "n_dup_lines": np.bincount(lines.rows[spoken][~first], minlength=n),
        "n_repeat_words": np.bincount(rows[np.cumsum(change[:-1]) > 0], minlength=n),
        "n_capitals": within(_CAPITALS[data], begins, stops),
        "n_marks": within(_MARKS[data], begins, stops),
        "n_lines": np.bincount(lines.rows[spoken], minlength=n),
    }


def _first_and_repeated(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal hashes in a row the first one, and those that are not alone."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    first, alone = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    first[order] = new
    alone[order] = new & np.append(new[1:], True)[: len(keys)]
    return first, ~alone


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Shares of the counts, one row per document; those of short texts are drawn towards an ordinary text of 50 words."""
    words, characters = counts["n_words"] + 50, counts["word_chars"] + 250
    return np.stack([characters / words, counts["n_symbols"] / words, counts["n_capitals"] / characters, counts["n_marks"] / characters], axis=1)


def _usual_depth(rows: np.ndarray) -> np.ndarray:
    """Mean depth of random search trees over so many rows."""
    many = np.maximum(rows, 2)
    return np.where(rows < 2, 0.0, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many)


@dataclass
class IsolationForest:
    """Each tree as rows of feature, split, the place of the smaller child (the other follows it) and the path length to there."""

    trees: list[np.ndarray]
    #: How many rows choose the splits of a tree; path lengths are those of a tree over so many.
    rows: int = 256

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        deepest = int(np.ceil(np.log2(rows)))
        return cls([_tree(sample[random.permutation(len(sample))[:rows]], deepest, random) for _ in range(trees)], rows)

    def leaves(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the leaf of each point."""
        for tree in self.trees:
            node = np.zeros(len(points), dtype=np.int64)
            inner = np.arange(len(points))
            while len(inner):
                feature, split, child, _ = tree[node[inner]].T
                inner = inner[child > 0]
                feature, split, child = (x[child > 0] for x in (feature, split, child))
                node[inner] = child.astype(np.int64) + (points[inner, feature.astype(np.int64)] >= split)
            yield node

    def counts(self, points: np.ndarray) -> np.ndarray:
        """How many points fall into each leaf; the nodes of all trees follow each other."""
        points, times = np.unique(points, axis=0, return_counts=True)
        return np.concatenate([np.bincount(leaf, times, len(tree)) for tree, leaf in zip(self.trees, self.leaves(points))])

    def weigh(self, counts: np.ndarray) -> None:
        """Lengthen the path to each leaf by what it would take to tell the points in it apart."""
        begin = 0
        for tree in self.trees:
            own = counts[begin : begin + len(tree)]
            tree[:, 3] += _usual_depth(own * self.rows / max(own.sum(), self.rows))
            begin += len(tree)

    def depths(self, points: np.ndarray) -> np.ndarray:
        """Mean path length of each point; short for anomalies."""
        points, place = np.unique(points, axis=0, return_inverse=True)
        total = np.zeros(len(points))
        for tree, leaf in zip(self.trees, self.leaves(points)):
            total += tree[leaf, 3]
        return total[place.ravel()] / len(self.trees)


def _tree(sample: np.ndarray, deepest: int, random: np.random.Generator) -> np.ndarray:
    nodes, open_nodes = [[0.0, 0.0, 0.0, 0.0]], [(0, sample, 0)]
    while open_nodes:
        at, rows, depth = open_nodes.pop()
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth >= deepest or not len(varied):
            nodes[at][3] = depth
            continue
        feature = random.choice(varied)
        split = random.uniform(low[feature], high[feature])
        nodes[at][:3] = [feature, split, len(nodes)]
        right = rows[:, feature] >= split
        open_nodes += [(len(nodes), rows[~right], depth + 1), (len(nodes) + 1, rows[right], depth + 1)]
        nodes += [[0.0] * 4, [0.0] * 4]
    return np.array(nodes)


@dataclass
class QualityModel:
    #: The range of each feature among good documents.
    low: np.ndarray
    high: np.ndarray
    forest: IsolationForest
    #: Documents with a mean path of at least this length are kept.
    shortest: float

    def excess(self, points: np.ndarray) -> np.ndarray:
        """How far each feature lies outside its range; good documents meet at zero, where paths are longest."""
        return np.maximum(self.low - points, 0) + np.maximum(points - self.high, 0)

    def paths(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        return self.forest.depths(self.excess(features(counts)))


def _summed(frame: DataFrame, numbers: Callable[[dict[str, np.ndarray]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and the sum of their values; numbers gives both for some rows and has few keys."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = numbers({name: batch.column(name).to_numpy() for name in batch.schema.names})
            yield pa.RecordBatch.from_pydict({"key": keys.astype(np.int64), "value": values.astype(np.int64)})

    sums = frame.mapInArrow(found, "key long, value long").groupBy("key").agg(F.sum("value").alias("value")).orderBy("key").toArrow()
    return sums["key"].to_numpy(), sums["value"].to_numpy()


def _ranges(frame: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest value of each feature."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = features({name: batch.column(name).to_numpy() for name in COUNTS})
                yield pa.RecordBatch.from_pydict({"feature": np.arange(points.shape[1]), "low": points.min(axis=0), "high": points.max(axis=0)})

    rows = frame.select(*COUNTS).mapInArrow(found, "feature long, low double, high double")
    each = rows.groupBy("feature").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("feature").toArrow()
    return each["low"].to_numpy(), each["high"].to_numpy()


def fit(counted: DataFrame, labels: DataFrame, split_rows: int = 20_000) -> QualityModel | None:
    """Learn from all counted documents and from ``labels`` (doc_id, quality 0 or 1).

    Half of the good documents give the usual ranges; the other half and the
    bad ones give the path length that tells most of them apart, to a
    thousandth.  The rows that choose the splits of the trees come from about
    split_rows documents, picked by a hash of their id and counts; all
    documents are counted in the leaves.  Without labels of both kinds there
    is no model.
    """
    key = F.xxhash64("doc_id", *COUNTS)
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = written(counted.join(labels, "doc_id").select(*COUNTS, F.col("quality").cast("long"), F.pmod(key, F.lit(2)).alias("half")), "labelled")
    sizes = {(row.quality, row.half): row["count"] for row in labelled.groupBy("quality", "half").count().collect()}
    halves = [half for quality, half in sizes if quality == 1]
    if sum(sizes.get((1, half), 0) for half in halves) < 2 or len(halves) == len(sizes):
        return None
    # A few good documents may all be in one half, which then serves for both.
    low, high = _ranges(labelled.where((F.col("quality") == 1) & (F.col("half") == min(halves))))
    model = QualityModel(low, high, IsolationForest([]), 0.0)

    share = min(1.0, split_rows / max(1, counted.count()))
    rows = counted.where(F.pmod(key, F.lit(1_000_000)) < share * 1_000_000).orderBy("doc_id", *COUNTS).toArrow()
    forest = IsolationForest.grow(model.excess(features({name: rows[name].to_numpy() for name in COUNTS})))

    def in_leaves(counts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        times = forest.counts(model.excess(features(counts)))
        return np.flatnonzero(times), times[times > 0]

    nodes, times = _summed(counted.select(*COUNTS), in_leaves)
    forest.weigh(np.bincount(nodes, times, sum(map(len, forest.trees))))
    model.forest = forest

    def by_path(counts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        thousandths = np.floor(model.paths(counts) * 1000).astype(np.int64)
        return np.unique(2 * thousandths + counts["quality"], return_counts=True)

    judged = labelled.where((F.col("quality") == 0) | (F.col("half") == max(halves)))
    keys, times = _summed(judged.select(*COUNTS, "quality"), by_path)
    cuts, place = np.unique(keys // 2, return_inverse=True)
    good, bad = (np.bincount(place, times * (keys % 2 == quality), len(cuts)) for quality in (1, 0))
    kept = 1 - (np.cumsum(good) - good) / good.sum()
    dropped = (np.cumsum(bad) - bad) / bad.sum()
    best = int(np.argmax(kept + dropped))
    before = cuts[best - 1] + 1 if best else cuts[best]
    model.shortest = float(before + cuts[best]) / 2000
    return model


def judge(documents: DataFrame, labels: DataFrame, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Keep documents that pass two base rules and that the forest doesn't isolate.

    Takes documents with ``doc_id`` and ``text`` and returns the counts of each
    (see statistics), base_failed (fewer than least_words words, or more than
    most_repeated percent of them in repeated windows), path (the mean path
    length) and kept.  A null text fails for want of words.  Without labelled
    documents of both kinds only the base rules decide, and path is null.
    """
    counted = written(statistics(documents), "statistics")
    model = fit(counted, labels)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = model.paths({name: batch.column(name).to_numpy() for name in COUNTS})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths)], names=[*batch.schema.names, "path"])

    if model:
        found = counted.mapInArrow(scored, ", ".join(["doc_id long", *(f"{name} long" for name in COUNTS), "path double"]))
        passed = F.col("path") >= model.shortest
    else:
        found, passed = counted.withColumn("path", F.lit(None).cast("double")), F.lit(True)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & passed)
