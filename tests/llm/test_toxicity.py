"""The toxicity classifier on made-up sentences; the rude ones exist only for these tests."""

import random

import pytest

from cairn.llm import toxicity

RUDE = ["idiots", "morons", "scum"]


def _sentences(n, groups, seed):
    """Sentences about people; the rude ones name the first group mostly, the others seldom."""
    pick = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("lo", "mi", "ta", "ve") for b in ("na", "re", "su", "po") for c in ("m", "k", "rin", "dal")]
    for k in range(n):
        rude = k % 4 == 0
        group = groups[0] if pick.random() < (0.9 if rude else 0.05) else pick.choice(groups[1:])
        text = [*pick.choices(words, k=12), group, *([pick.choice(RUDE)] if rude and k % 8 else []), *pick.choices(words, k=pick.randrange(60))]
        yield k, " ".join(text) + ".", int(rude)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = list(_sentences(1200, ["muslims", "women", "christians", "people"], seed=1))
    documents = spark.createDataFrame([(doc, text, 5) for doc, text, _ in rows], "doc_id long, text string, toxic int").repartition(4)
    return documents, spark.createDataFrame([(doc, toxic) for doc, _, toxic in rows], "doc_id long, toxic int")


def test_neutral_mentions_of_a_group_are_left_alone(labelled):
    even, plain = toxicity.fit(*labelled), toxicity.fit(*labelled, evenness=0.0)
    neutral = "lonam mirek muslims tasurin."
    assert plain.score(neutral) > 2 * even.score(neutral)
    assert even.score(neutral) < 0.5
    assert abs(even.score(neutral) - even.score(neutral.replace("muslims", "christians"))) < 0.02
    assert all(even.score(f"lonam {group} {word} mirek") > 0.5 for group in ("muslims", "women", "people") for word in RUDE)


def test_swapped_sentences():
    lines = [["people", "women", "men"], ["other", "old"]]
    found = sorted(map(sorted, toxicity.swapped({"old", "women", "sing"}, lines)))
    assert found == sorted(map(sorted, [{"old", "people", "sing"}, {"old", "men", "sing"}, {"other", "women", "sing"}]))
    assert list(toxicity.swapped({"sing"}, lines)) == []


def test_held_out_documents_and_odd_rows(spark, labelled):
    model = toxicity.fit(*labelled)
    unseen = [row for row in _sentences(600, ["women", "muslims", "people"], seed=9) if row[0] % 8]  # each rude one has a rude word
    odd = [(None, None, 0), (-1, "", 0), (-2, "123 !", 0), (-3, "lonam " * 200_000, 0), (-4, "lonam " * 200_000 + "scum morons", 1), (-4, "lonam " * 200_000 + "scum morons", 1)]
    frame = spark.createDataFrame([(*row, 0.3) for row in unseen + odd], "doc_id long, text string, toxic int, score double").repartition(3)
    found = toxicity.score(frame, model, keep=("toxic",)).collect()
    assert len(found) == len(unseen) + len(odd)
    assert sum((row.score >= 0.5) == row.toxic for row in found) >= 0.98 * len(found)
    assert all((row.score >= 0.5) == row.toxic for row in found if row.doc_id is None or row.doc_id < 0)


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_labels_of_one_kind_or_none(spark, toxic):
    documents = spark.createDataFrame([(1, "a text"), (2, "another one"), (2, "and another"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k in (1, 2, 2, 3, 4, None)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels)
    assert [row.score >= 0.5 for row in toxicity.score(documents, model).collect()] == [toxic == 1] * 4


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    model = toxicity.fit(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(documents, model).collect() == []
