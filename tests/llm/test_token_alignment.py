"""Aligned tokens against a plain comparison of both tokenizations of each whole text; all texts are made up."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cairn.llm import token_alignment
from cairn.llm.token_alignment import Aligner, Vocabularies


@pytest.fixture(scope="module")
def vocabularies():
    return Vocabularies.read()


def _texts():
    pick = random.Random(5)
    letters = [" ", "a", "e", "th", "ing", "\n", "\t", "é", "日", ".", "'s", "7", "😀", "  ", "\xa0", "<|endoftext|>", "<s>"]
    texts = ["".join(pick.choices(letters, k=pick.randrange(1, 40))) for _ in range(300)]
    return [*texts, None, "", " ", "the mark ▁ becomes a space", "same text", "same text", "long word " + "ab" * 20_000, " ".join(pick.choices(texts, k=3000))]


def _plain(aligner, text):
    """Token ids of each group, found by comparing all ends."""
    if not text:
        return []
    a, b = aligner.first.encode(" " + text, add_special_tokens=False).ids, aligner.second.encode(text)
    ends = []
    for ids, data in ((a, aligner.first_bytes), (b, aligner.second_bytes)):
        if b"".join(data[k] for k in ids) != (" " + text).encode():
            return []
        ends.append(np.cumsum([len(data[k]) for k in ids]).tolist())
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        up_to = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
        groups.append((a[i : up_to[0]], b[j : up_to[1]]))
        i, j = up_to
    return groups


def test_alignment(spark, vocabularies):
    aligner = Aligner(vocabularies)
    rows = list(enumerate(_texts())) + [(None, "no id")]
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, links int, groups string").repartition(3)
    expected = [(doc, _plain(aligner, text)) for doc, text in rows]
    size = len(aligner.second_bytes)
    times = Counter(a[-1] * size + b[-1] for _, groups in expected for a, b in groups)
    highest = Counter()
    for link, n in times.items():
        highest[link % size] = max(highest[link % size], n)

    aligned = token_alignment.align(documents, vocabularies)
    found = {row.doc_id: row for row in token_alignment.rate_links(aligned, vocabularies).collect()}
    assert len(found) == len(rows)
    for doc, groups in expected:
        links = [a[-1] * size + b[-1] for a, b in groups]
        row = found[doc]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_first, row.n_second) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert row.n_groups == row.n_links == len(groups)
        assert row.n_best == sum(times[link] == highest[link % size] for link in links)
        assert row.count_sum == sum(times[link] for link in links)
    assert not found[303].groups and found[304].groups == found[305].groups != ""


def test_no_documents(spark, vocabularies):
    aligned = token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), vocabularies)
    assert token_alignment.rate_links(aligned, vocabularies).collect() == []


def test_groups_end_where_both_kinds_do():
    # bytes: aaa|bb|c|dd and a|aab|b|cdd
    assert token_alignment.group_ends(np.array([3, 5, 6, 8]), np.array([1, 4, 5, 8])).tolist() == [2, 2, 3, 3, 2, 2, 2, 3]


def test_what_a_task_remembers_does_not_change_results(vocabularies, monkeypatch):
    texts = _texts()
    whole = Aligner(vocabularies).align(texts)
    monkeypatch.setattr(token_alignment, "_MEMORY_PARTS", 5)
    forgetful = Aligner(vocabularies)
    pieces = [forgetful.align(texts[k : k + 7]) for k in range(0, len(texts), 7)]
    assert [x for _, groups, _ in pieces for x in groups] == whole[1]
    assert np.array_equal(np.concatenate([links for *_, links in pieces]), whole[2])


def test_a_task_remembers_the_parts_that_texts_share(vocabularies, monkeypatch):
    texts = [f"the {word} of rare{k}" for k, word in enumerate(["sun", "moon", "sun", "sea", "sky", "sun"])]
    whole = Aligner(vocabularies).align(texts)
    monkeypatch.setattr(token_alignment, "_MEMORY_PARTS", 8)
    forgetful = Aligner(vocabularies)
    forgetful.align(texts)
    again = forgetful.align(texts[:1])
    assert set(forgetful.known) == {"the", "sun", "of", "rare0"}
    assert again[1] == whole[1][:1] and np.array_equal(again[2], whole[2][: len(again[2])])


def test_links_are_rated_few_texts_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000))})
    parts = list(token_alignment._short([batch, batch]))
    assert max(part.num_rows for part in parts) <= 128
    assert [k for part in parts for k in part.column("doc_id").to_pylist()] == [*range(1000), *range(1000)]
