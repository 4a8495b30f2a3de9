"""Operators on web pages and token files; all pages and addresses are made up."""

import gzip
import hashlib
import os
import re

import numpy as np
import pytest

from cairn.llm import token_files, url_filter, warc, wrappers
from cairn.llm.storage import new_folder

PAGES = "page_id long, url string, html string, text string"


def _page(k, extra=""):
    rows = "".join(f"<p>Paragraph {j} of {k} &amp; more<br>text</p>" for j in range(1 + k % 3))
    return f"""<!doctype html><head><title>t</title><script>var a = "</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <ul class="menu"><li>one<li>two</ul><div id="cookie-notice">We use cookies</div>
    <article class="post"><h2>Title <b>{k}</b></h2>{rows}{extra}<form>Mail <input></form></article>
    <div class="comments"><p>First!</p></div><aside>Other</aside><footer>(c)</footer>"""


def test_article_text(spark):
    rows = [(k, f"https://a.example/{k}", _page(k, "<span class='ad'>Buy</span>" if k % 2 else ""), "x") for k in range(6)]
    rows += [(10, None, None, None), (11, "https://b.example/", "", None), (12, "https://a.example/x", "<p>Only text", None)]
    found = {row.page_id: row.text for row in wrappers.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    for k in range(6):
        assert found[k] == "\n\n".join([f"Title {k}", *(f"Paragraph {j} of {k} & more text" for j in range(1 + k % 3))])
    assert (found[10], found[11], found[12]) == ("", "", "Only text")


def test_pages_without_an_article_element(spark):
    page = "<body><div class=top><a href=/>Home</a></div><div class=content><p>{}</p><p>Second</p></div></body>"
    rows = [(k, f"http://c.example/{k}", page.format(f"Long text number {k} " * 9), None) for k in range(4)]
    found = {row.page_id: row.text for row in wrappers.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[2] == ("Long text number 2 " * 9).strip() + "\n\nSecond"


def _texts(spark, pages):
    rows = [(k, f"http://d.example/{k}", page, None) for k, page in enumerate(pages)]
    found = {row.page_id: row.text.split("\n\n") for row in wrappers.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    return [found[k] for k in range(len(pages))]


def test_text_of_the_template_inside_articles(spark):
    page = "<article><h1>Title {0}</h1><p>Text of {0}</p><div>Readers like you pay for this site</div><p>End of {0}</p></article>{1}"
    assert _texts(spark, [page.format(k, "") for k in range(5)]) == [[f"Title {k}", f"Text of {k}", f"End of {k}"] for k in range(5)]
    versions = _texts(spark, [page.format(7, f"<div>{k}</div>") for k in range(5)])  # of one article, so nothing tells its text from the template
    assert all({"Title 7", "Text of 7", "End of 7"} <= set(text) for text in versions)


def test_notices_and_subheadings_among_paragraphs(spark):
    page = "<article><h1>Title {0}</h1><p>Text of {0}</p><p>{1}</p><h2>In short</h2><p>End of {0}, said {2}</p><p>Yes.</p><p>Never miss a story: write to the desk</p><h3>More</h3><p>All rights reserved by the paper</p></article>"
    pages = [page.format(k, f"Long text {k} " * (30 + k), f"{k}" * 9) for k in range(5)]
    assert _texts(spark, pages) == [[f"Title {k}", f"Text of {k}", (f"Long text {k} " * (30 + k)).strip(), "In short", f"End of {k}, said {k}{k}{k}{k}{k}{k}{k}{k}{k}", "Yes."] for k in range(5)]
    near = [f"<article><h1>Title {k}</h1><p>Edition {k}</p><p>{'Most of the text ' * 20}</p><p>The end of it all, at last</p></article>" for k in range(5)]
    assert all(len(text) == 4 for text in _texts(spark, near))  # near copies share their text, not a template


def test_texts_in_common_keep_their_order():
    common = lambda a, b: "".join(wrappers._in_common(dict.fromkeys(a, 1), dict.fromkeys(b, 1)))
    assert (common("abcdef", "xaczdbf"), common("abc", "xyz"), common("", "a")) == ("acdf", "", "")
    assert len(common("abcdefgh", "hgfedcba")) == 1


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout has-sidebar'><article><h1>Title {0}</h1><p>{1}</p></article><div class=sidebar>Links {0}</div></div>",
        "<div class='layout has-sidebar'><div><h1>Title {0}</h1><p>{1}</p></div><div class=sidebar>Links {0}</div></div>",
        "<div class='widget title'><h1>Title {0}</h1></div><div class='widget text'><p>{1}</p></div><div class=related>Next {0}</div>",
        "<form id=page><h1>Title {0}</h1><p>{1}</p><div class=comments>First {0}</div></form>",
        "<div class=widget><article><h1>Title {0}</h1><p>{1}</p></article></div><div class=related><article>Next {0}</article></div>",
    ],
)
def test_names_that_are_also_given_to_what_holds_the_article(spark, page):
    assert _texts(spark, [page.format(k, f"Text {k} " * 9) for k in range(4)]) == [[f"Title {k}", (f"Text {k} " * 9).strip()] for k in range(4)]


def test_all_parts_of_an_article_without_its_element(spark):
    page = "<div class=top>Home</div><div class=post><h1>Title {0}</h1><div class=lead>Lead {0}</div><div class=body>{1}</div></div>"
    pages = [page.format(k, f"Text {k} " * 9) for k in range(4)]
    pages[3] += "<article>Teaser</article>"
    whole = [[f"Title {k}", f"Lead {k}", (f"Text {k} " * 9).strip()] for k in range(4)]
    assert _texts(spark, pages) == [*whole[:3], [*whole[3], "Teaser"]]


def test_alignment_makes_groups_and_options():
    first, second = (wrappers.wrapper_of(wrappers.blocks(page)[1]) for page in ("<h1>a</h1><h2>b</h2><p>c</p><h2>d</h2><p>e</p>", "<h1>a</h1><h2>b</h2><p>c</p><table><tr><td>x</table>"))
    assert wrappers.expression(first) == "[h1[#] (h2[#] p[#])+]"
    assert "table" in wrappers.expression(wrappers._merged(first, second)) and "?" in wrappers.expression(wrappers._merged(first, second))


@pytest.mark.parametrize("file_bytes", [1 << 30, 2000])
def test_archives_return_what_was_written(spark, file_bytes):
    long = "é" * 80
    rows = [(k, f"http://a.example/ü {k}", f"<p>{k}</p>" * 40, None) for k in range(50)]
    rows += [(60, None, long, None), (61, "http://b.example", long, None), (60, None, long, None), (62, "x", "short", None), (63, "x", "short", None), (64, "x", None, None), (None, "x", long, None)]
    folders = [new_folder(spark, "archives") for _ in range(2)]
    for folder in folders:
        warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder, file_bytes=file_bytes, least_shards=3)
    found = warc.read_archives(spark, folders[0]).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in found) == sorted((str(k), len((text or "").encode()), digest(text)) for k, _, text, _ in rows)
    assert all(row.html is None if row.record_type == "revisit" else digest(row.html) == row.payload_digest for row in found)
    assert sorted((row.page_id, row.refers_to) for row in found if row.record_type == "revisit") == [(60, 60), (61, 60)]
    contents = [{name: open(os.path.join(path, name), "rb").read() for name in os.listdir(path) if name.endswith(".gz")} for path in (folder.removeprefix("file://") for folder in folders)]
    heads = [part for data in contents[0].values() for part in gzip.decompress(data).decode().split("WARC/1.1\r\n")]
    names = {re.search("WARC-Record-ID: (.*)\r", part)[1] for part in heads if part}
    assert len(names) == len([part for part in heads if part])
    targets = [re.search("WARC-Refers-To: (.*)\r", part)[1] for part in heads if "WARC-Refers-To: " in part]
    assert len(targets) == 2 and set(targets) <= names
    assert contents[0] == contents[1] and (len(contents[0]) > 3) == (file_bytes < 10_000)


def test_block_spreads_over_aliases_unless_one_is_allowed(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://a.example/x#top", canonical("/y")),
        (2, "http://A.example/y", '<META http-equiv="refresh" content="0; url=http://bad.test/q">'),
        (3, "http://a.example/y", '<META http-equiv="refresh" content="0; url=http://bad.test/q">'),
        (4, "http://c.example/", canonical("http://bad.test/r")),
        (5, "http://c.example/ok/", canonical("http://bad.test/r")),
        (6, None, None),
        (7, "no address", "<p>"),
        (8, "http://sub.bad.test/", None),
        (9, "http://D.example/a/b", canonical("http://bad.test/s?x=1&amp;y=2")),
        (10, "http://e.example/", canonical("http://Bad.test/s?x=1&y=2")),
        (11, "http://f.example/one/two/", canonical("../.././g")),
        (12, "http://F.example/g", canonical("http://d.example/a/b")),
    ]
    pages = spark.createDataFrame([(*row, None) for row in rows], PAGES)
    rules = spark.createDataFrame([("bad.test/", "block"), ("c.example/ok", "allow"), ("test/", "allow")], "rule string, decision string")
    found = {row.page_id: (row.rule, row.verdict) for row in url_filter.judge(pages, rules).collect()}
    assert found == {1: (None, "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: ("c.example/ok", "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: ("bad.test/", "block"), **dict.fromkeys(range(9, 13), (None, "block"))}


def test_empty_tables(spark):
    none = spark.createDataFrame([], PAGES)
    rules = spark.createDataFrame([], "rule string, decision string")
    folder = new_folder(spark, "archives")
    warc.write_archives(none, folder)
    assert warc.read_archives(spark, folder).count() == 0
    assert wrappers.extract_text(none).count() == 0
    assert url_filter.judge(none, rules).count() == 0


@pytest.mark.parametrize("block_bytes", [8, 26, 1 << 20])
def test_documents_in_token_files(spark, tmp_path, block_bytes):
    pick = np.random.default_rng(5)
    expected = []
    for name, ended in (("a", True), ("b", False), ("c", True)):
        lengths = pick.integers(0, 40, 12).tolist() if name != "c" else []
        ids = [token for n in lengths for token in [*pick.integers(1, 99, n), 0]]
        np.array(ids if ended else ids + [5, 6, 7], dtype=np.uint16).tofile(tmp_path / f"{name}.tokens")
        starts = np.cumsum([0, *(n + 1 for n in lengths)]).tolist()
        expected += [(f"{name}.tokens", k, starts[k], n, True) for k, n in enumerate(lengths)]
        expected += [] if ended else [(f"{name}.tokens", len(lengths), starts[-1], 3, False)]
    found = token_files.document_lengths(spark, f"file://{tmp_path}", end_id=0, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == expected
