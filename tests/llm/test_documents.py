"""Operators on documents against plain Python over small, made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cairn.llm import components, decontamination, language_id, mixing, quality, simhash, substring_dedup

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
NO_ROWS = "doc_id long, text string, extra string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages, repeat themselves, or are null, empty or very long."""
    pick = random.Random(3)
    words = [f"w{k}" for k in range(400)] + ["Ünï", "日本"]
    passage = [pick.choice(words) for _ in range(90)]
    rows = [(k, " ".join(pick.choice(words) for _ in range(pick.randrange(5, 200)))) for k in range(40)]
    for k in range(40, 70):
        a = pick.randrange(0, 40)
        rows.append((k, " ".join([*pick.choices(words, k=20), *passage[a : a + 50 + k % 3], "\n\n", *pick.choices(words, k=9)])))
    rows += [(70, None), (71, ""), (72, " \t\n "), (73, "same " * 300), (74, "same " * 120), (75, rows[3][1]), (76, rows[3][1]), (76, rows[3][1])]
    return rows + [(77, " ".join(pick.choice(words) for _ in range(30_000))), (None, rows[50][1])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # extra columns with names that the operators use themselves
    return spark.createDataFrame([(*row, "x", 1) for row in texts], "doc_id long, text string, hash string, row_key int").repartition(5)


@pytest.mark.parametrize("window", [3, 12, 50])
def test_repeated_passages(documents, texts, window):
    first = {}
    split = [(doc, WORDS.findall(text or "")) for doc, text in texts]
    for doc, words in split:
        for k in range(len(words) - window + 1):
            if doc is not None:
                key = tuple(words[k : k + window])
                first[key] = min(first.get(key, doc), doc)
    expected = []
    for doc, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[k : k + window])] < doc:
                gone.update(range(k, k + window))
        expected.append((str(doc), len(words), len(gone), " ".join(word for k, word in enumerate(words) if k not in gone)))
    found = substring_dedup.remove_repeated_passages(documents, window, single_spaces=True).collect()
    assert sorted((str(row.doc_id), row.n_words, row.n_removed, row.text) for row in found) == sorted(expected)
    assert any(row[2] for row in expected)


def test_white_space_stays_where_nothing_is_removed(spark):
    rows = [(1, "a b  c\n\nd e"), (2, "x\ty b  c\n\nd z"), (3, None)]
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=3)
    assert {row.doc_id: row.text for row in found.collect()} == {1: "a b  c\n\nd e", 2: "x\ty z", 3: None}


def test_covers_hold_every_difference():
    for period, cover in substring_dedup.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("block_bytes", [4 << 20, 40])
def test_benchmark_passages(spark, documents, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    lower = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [(1, " ".join(texts[5][1].split()[2:30])), (2, "same, SAME same"), (10, texts[20][1].upper()), (3, None), (4, " .. "), (None, texts[8][1])]
    windows = {}
    for item, text in items:
        words = lower(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    expected = []
    for doc, text in texts:
        words, hit, met = lower(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    met |= owners
        expected.append((str(doc), len(words), sorted(hit), sorted(str(item) for item in met if item is not None)))
    found = decontamination.benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    inside = lambda spans: [k for span in spans for k in range(span.start, span.end)]
    assert sorted((str(row.doc_id), row.n_words, inside(row.spans), row["items"]) for row in found) == sorted(expected)
    for row in found:
        assert len(lower(row.text)) == row.n_words - len(inside(row.spans))


def test_index_places_passages_at_the_start_of_texts():
    pick = np.random.default_rng(3)
    texts = [pick.integers(2, 6, n).tolist() for n in [*pick.integers(0, 30, 60), 0]]
    symbols = np.array([symbol for text in texts for symbol in [*text, 1]])  # 1 ends each text, the last one is empty
    index = decontamination.FmIndex(symbols)
    phrases = np.unique([text[:3] for text in texts if len(text) > 2], axis=0)
    which, low, high = index.search(phrases)
    assert which.tolist() == list(range(len(phrases)))
    for phrase, first, end in zip(phrases, low, high):
        expected = [k for k in range(len(symbols) - 2) if (symbols[k : k + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(first, end)).tolist()) == expected


def test_benchmark_passages_that_open_a_document(spark):
    rows = [(1, "b"), (2, "a x"), (3, "c a"), (4, "")]
    found = decontamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), spark.createDataFrame([(7, "a x")], "item_id long, text string"))
    assert {row.doc_id: row["items"] for row in found.collect()} == {1: [], 2: ["7"], 3: [], 4: []}


def _groups(prints, max_bits):
    label = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[a] != label[b]:
                label = [label[b] if x == label[a] else x for x in label]
    return label


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("crowd", [1, 48])
def test_close_fingerprints(spark, monkeypatch, max_bits, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    pick = random.Random(max_bits)
    prints = [pick.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    prints += [value ^ sum(1 << bit for bit in pick.sample(range(64), pick.randrange(1, 5))) for value in prints for _ in range(6)]
    prints = sorted(set(prints))
    classes = spark.createDataFrame([(simhash._signed(value),) for value in prints], "fingerprint long")
    links = components.connected_components(simhash._close_pairs(classes, max_bits)).collect()
    found = {row.node: row.component for row in links}
    expected = _groups(prints, max_bits)
    lowest = {group: min(simhash._signed(value) for value, own in zip(prints, expected) if own == group) for group in expected}
    assert [found.get(x := simhash._signed(value), x) for value in prints] == [lowest[group] for group in expected]


def test_fingerprints_and_groups(documents, texts):
    found = sorted((str(row.doc_id), row.fingerprint, row.component_id) for row in simhash.near_duplicates(documents).collect())
    prints = []
    for _, text in texts:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)))
    label = _groups(prints, 2)
    first = {group: min(doc for (doc, _), own in zip(texts, label) if own == group and doc is not None) for group in label}
    assert found == sorted((str(doc), simhash._signed(value), first[group]) for (doc, _), value, group in zip(texts, prints, label))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(200)] + [(1000, k) for k in range(1001, 1100)] + [(5, 5), (2000, 2000)]
    found = {row.node: row.component for row in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 201)}, **{k: 1000 for k in range(1001, 1100)}}


def test_all_segmentations_are_summed():
    vocabulary = language_id.Vocabulary.of(["▁", "▁a", "a", "b", "ab", "▁ab"])
    chances = {"▁": 0.1, "▁a": 0.2, "a": 0.3, "b": 0.15, "ab": 0.05, "▁ab": 0.2}

    def total(text):
        return 1.0 if not text else sum(p * total(text[len(piece) :]) for piece, p in chances.items() if text.startswith(piece))

    import numpy as np

    table = np.array([[chances[piece]] for piece in vocabulary.pieces])
    scores = np.exp(language_id.word_scores(vocabulary, ["ab", "aab", "b"], table))[:, 0]
    assert scores == pytest.approx([total("▁ab"), total("▁aab"), total("▁b")], rel=1e-5)
    pieces = language_id.expected_pieces(vocabulary, ["ab"], np.array([1.0]), table[:, 0])
    assert pieces[vocabulary.pieces.index("▁ab")] == pytest.approx(0.2 / total("▁ab"), rel=1e-5)


def test_languages_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.fit(documents.where("doc_id % 2 = 0"))
    found = language_id.identify(documents.where("doc_id % 2 = 1"), model, keep=("lang",))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ² !?"), (4, "é" * 5000)], "doc_id long, text string")
    found = {row.doc_id: row for row in language_id.identify(odd, model).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and found[4].lang_pred in model.languages
    assert all(0 <= row.score <= 1 for row in found.values())


def test_quality_separates_labelled_documents(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    judged = quality.judge(documents, labels).join(labels, "doc_id").where("not base_failed")
    kept = {row.quality: row.kept for row in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("double")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_quality_learns_from_every_document(spark):
    """Made-up counts: bad documents hold far more symbols than good ones."""
    counts = [(k, 100, 500, k % 5, 0, 0, 10, 10, 1, 1) for k in range(400)] + [(k, 100, 500, 90 + k % 5, 0, 0, 10, 10, 1, 0) for k in range(400, 440)]
    rows = spark.createDataFrame(counts, ", ".join(["doc_id long", *(f"{name} long" for name in quality.COUNTS), "quality int"])).repartition(3)
    model = quality.fit(rows.drop("quality"), rows.select("doc_id", "quality"), split_rows=60)
    assert model.high[1] == 4 / 150
    points = {name: np.array([row[k + 1] for row in counts]) for k, name in enumerate(quality.COUNTS)}
    leaf = model.forest.counts(model.excess(quality.features(points)))
    assert leaf.sum() == 440 * len(model.forest.trees)
    assert ((model.paths(points) >= model.shortest) == np.array([row[-1] == 1 for row in counts])).all()


def test_quality_counts(spark, documents, texts):
    found = quality.judge(documents, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert all(row.path is None for row in found)
    line = "one two\none two\n \n \none  two\na b c d e a b c d e#"
    row = quality.statistics(spark.createDataFrame([(1, line)], "doc_id long, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (16, 29, 1, 1, 0)
    assert len(found) == len(texts)


def test_rates_meet_the_targets(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    targets = {"en": 1, "fr": 1, "de": 1, "es": 0}
    rates = mixing.mix(documents, documents.withColumnRenamed("lang", "domain"), targets).cache()
    tokens = {row.domain: row.tokens for row in rates.select(F.explode("shares").alias("domain", "share"), "rate", "tokens").groupBy("domain").agg(F.sum(F.expr("share * rate * tokens")).alias("tokens")).collect()}
    total = sum(tokens.values())
    assert all(abs(tokens[name] / total - targets[name] / 3) < 0.02 for name in targets)
    assert rates.agg(F.min("rate")).first()[0] >= 0 and rates.count() == documents.count()


def test_empty_tables(spark):
    none = spark.createDataFrame([], NO_ROWS)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontamination.benchmark_passages(none, items).count() == 0
    assert quality.judge(none, labels).count() == 0
    assert mixing.mix(none, none.withColumnRenamed("extra", "domain"), {"en": 1}).count() == 0
    model = language_id.fit(none.withColumnRenamed("extra", "lang"))
    assert language_id.identify(none, model).count() == 0
    unlabelled = spark.createDataFrame([(1, "a text"), (None, None)], "doc_id long, text string")
    assert [tuple(row) for row in language_id.identify(unlabelled, model, keep=("text",)).collect()] == [(1, "a text", "und", 0.0), (None, None, "und", 0.0)]
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert decontamination.benchmark_passages(some, items).first().spans == []
