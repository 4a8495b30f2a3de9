"""Every query of the corpus operators, and the pipeline, on empty tables and on tables with odd rows and further columns; all rows are made up."""

import pytest

import corpus_pipeline
from cairn.llm import queries

QUERIES = {name: query for name, query in vars(queries).items() if callable(query) and getattr(query, "__module__", "") == queries.__name__ and not name.startswith("_")} | {"pipeline": corpus_pipeline.run}
#: Names that operators use themselves.
MORE = "domain string, hash string, tokens int, score double, rule string, edges string"
TABLES = {
    "documents": ("doc_id long, text string, lang string, source string, n_chars long", [(1, "the house and the garden are near the old river bank", "en", "a", 9), (2, None, "en", None, None), (2, "", None, "b", 0), (None, "a word", "de", "b", 6), (3, "das Haus und der Garten sind alt", "de", "b", 3)] * 2),
    "pages": ("page_id long, url string, html string", [(1, "http://a.example/x", "<p>One</p>"), (1, None, None), (None, "x", "<article><p>Two"), (2, "http://b.net/", "")] * 2),
    "labels": ("doc_id long, quality int, toxic int", [(1, 1, 0), (3, 0, 1), (3, None, 0), (None, 1, 1)]),
    "benchmark": ("item_id long, text string", [(1, "the old river bank"), (1, None), (None, "a word")]),
}


def _landed(spark, folder, kind):
    for name, (schema, rows) in TABLES.items():
        frame = spark.createDataFrame([] if kind == "empty" else [(*row, *[None] * 6) for row in rows], f"{schema}, {MORE}")
        frame.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=["empty", "odd"])
def landing(request, spark, tmp_path_factory):
    return request.param, _landed(spark, tmp_path_factory.mktemp(request.param), request.param)


@pytest.mark.parametrize("name", QUERIES)
def test_query(spark, landing, name):
    kind, folder = landing
    rows = QUERIES[name](spark, folder).collect()
    if kind == "empty":
        assert rows == []
    elif name != "pipeline":
        table = "pages" if "page_id" in rows[0] else "documents"
        assert len(rows) == len(TABLES[table][1])
    else:
        assert {row.doc_id for row in rows} == {1, 3}  # the others have no text, or only that of a benchmark item
