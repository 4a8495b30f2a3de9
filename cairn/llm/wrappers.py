"""Main text of web pages by wrappers that are inferred per host.

Pages of one host come from few templates.  Aligning their element streams one
after another gives a union-free regular expression, the wrapper: what some
pages lack becomes optional, what occurs several times in a row becomes a
repeated group, and text becomes a slot.  Slots that hold the same text on all
pages belong to the template, and pages are read by those that vary.  A slot is
told by its element's path or, among several of one path, by its text's place in the
sequence that all pages of the host have in common.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import written

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe|noscript|template|svg)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME_PART = re.compile(r"[a-z]+")

#: Elements that mark up text inside a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no part of an article.
APART = frozenset("head nav header footer aside button select dialog menu object canvas".split())
APART_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
#: Parts of class names and ids with which sites mark what doesn't belong to an article, unless most of their text is there.
APART_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer discussion footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo
    promotion recommended related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_NEVER_APART = frozenset("html body main article".split())
#: An element ends where another of its kind, or of those named, begins beside it.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_LONGEST_GROUP = 4
#: Text is the template's if it is equal on so many different pages at least; two may share it by chance.
TEMPLATE_PAGES = 3
#: Among several texts of one path, texts of fewer characters than this need more pages, as short ones are shared by chance.
TELLING_CHARACTERS = 20
_SUBHEADING = re.compile(r"/h[2-6][^/]*\Z")


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """The element with its class and id, and whether it stands apart from any article."""
    if "=" not in attributes and "hidden" not in attributes:
        return tag, tag in APART
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    names = _NAME_PART.findall(f"{values.get('class', '')} {values.get('id', '')}")
    hidden = re.search(r"(?<![\w-])hidden(?![\w-])", _ATTRIBUTE.sub("", attributes)) or "display:none" in values.get("style", "").replace(" ", "")
    apart = tag in APART or values.get("role") in APART_ROLES or bool(hidden)
    label = "main" if values.get("role") == "main" else tag
    return ".".join([label, *dict.fromkeys(names)]), apart and label not in _NEVER_APART


@lru_cache(100_000)
def _signs(label: str) -> frozenset[str]:
    """What in the names of an element says that it may stand apart."""
    tag, *names = label.split(".")
    return frozenset() if tag in _NEVER_APART else APART_NAMES.intersection(names) | {"form"}.intersection([tag])


@lru_cache(100_000)
def _named_apart(path: str) -> tuple[str, ...]:
    """The elements on a path that may stand apart by their names."""
    parts = path.split("/")
    return tuple("/".join(parts[: k + 1]) for k, part in enumerate(parts) if _signs(part))


@lru_cache(100_000)
def _article(path: str, tag: str) -> str:
    """The outermost element of a kind on a path, or nothing."""
    parts = path.split("/")
    return next(("/".join(parts[: k + 1]) for k, part in enumerate(parts) if part.split(".")[0] == tag), "")


def blocks(page: str) -> tuple[list[tuple[str, bool, str]], list]:
    """The text blocks of a page (path of the element, whether it stands apart, raw text) and its tree of elements."""
    found: list[tuple[str, bool, str]] = []
    root: list = ["", []]
    stack: list[tuple[str, str, bool, list]] = [("", "", False, root)]  # tag, path, apart, node
    text: list[str] = []

    def finish() -> None:
        if text:
            if whole := "".join(text).strip():
                _, path, apart, node = stack[-1]
                found.append((path, apart, whole))
                node[1].append(["#", []])
            text.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in VOID:
            if tag == "br":
                text.append("\n")
            elif tag == "hr":
                finish()
        elif token["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    finish()
                    del stack[k:]
                    break
        else:
            label, apart = _label(tag, token["attributes"])
            if tag in INLINE and not apart and not _signs(label):
                continue
            finish()
            if stack[-1][0] == "p" and tag not in INLINE or stack[-1][0] in _ENDED_BY and tag in _ENDED_BY[stack[-1][0]]:
                stack.pop()
            node = [label, []]
            stack[-1][3][1].append(node)
            stack.append((tag, f"{stack[-1][1]}/{label}", apart or stack[-1][2], node))
    text.append(page[at:])
    finish()
    return found, root


# A wrapper node is [label, mark, children]; the label of a repeated group of several elements is "()".


def _same(nodes: list, others: list) -> bool:
    return [node[0] for node in nodes] == [node[0] for node in others]


def _folded(nodes: list) -> list:
    """Put elements or groups of elements that follow one another several times into one repeated node."""
    for size in range(1, _LONGEST_GROUP + 1):
        at, done = 0, []
        while at < len(nodes):
            group, after = nodes[at : at + size], at + size
            while len(group) == size and _same(group, nodes[after : after + size]):
                group = [_merged(a, b) for a, b in zip(group, nodes[after : after + size])]
                after += size
            if after > at + size:
                done.append([group[0][0], "+", group[0][2]] if size == 1 else ["()", "+", group])
                at = after
            else:
                done.append(nodes[at])
                at += 1
        nodes = done
    return nodes


def wrapper_of(node: list) -> list:
    """The wrapper of a single page's tree."""
    return [node[0], "", _folded([wrapper_of(child) for child in node[1]])]


def _merged(wrapper: list, other: list) -> list:
    """Align two wrappers of the same element; what only one of them has becomes optional."""
    if wrapper == other:
        return wrapper
    mark = "".join(sorted(set(wrapper[1] + other[1])))
    nodes, others = wrapper[2], other[2]
    if _same(nodes, others):
        return [wrapper[0], mark, [_merged(a, b) for a, b in zip(nodes, others)]]
    children: list = []
    for kind, a, b, c, d in SequenceMatcher(None, [x[0] for x in nodes], [x[0] for x in others], autojunk=False).get_opcodes():
        if kind == "equal":
            children += [_merged(x, y) for x, y in zip(nodes[a:b], others[c:d])]
        else:
            children += [[x[0], x[1] if "?" in x[1] else x[1] + "?", x[2]] for x in nodes[a:b] + others[c:d]]
    return [wrapper[0], mark, _folded(children)]


def expression(wrapper: list) -> str:
    """The wrapper as a regular expression over elements and text slots (#)."""
    label, mark, children = wrapper
    inner = " ".join(map(expression, children))
    text = f"({inner})" if label == "()" else f"{label}[{inner}]" if inner else label
    return text + ("*" if len(mark) > 1 else mark)


def _slots(found: list[tuple[str, bool, str]]) -> dict[str, list]:
    """For each path of a page a digest of its text, the page and the characters.

    A page goes by its titles and its longest slot, so that versions of one article count as one page.
    """
    texts: dict[str, list[str]] = {}
    for path, apart, text in found:
        if not apart:
            texts.setdefault(path, []).append(text)
    digests = {path: hashlib.blake2b("\0".join(own).encode("utf-8", "replace"), digest_size=8).hexdigest() for path, own in texts.items()}
    characters = {path: sum(map(len, own)) for path, own in texts.items()}
    longest = max(texts, key=lambda path: (not _named_apart(path), characters[path], path), default="")
    page = "".join(digest for path, digest in digests.items() if path == longest or re.search(r"/h1[^/]*\Z", path))
    page = hashlib.blake2b(page.encode(), digest_size=8).hexdigest()
    return {path: [digests[path], [page], characters[path]] for path in texts}


def _place(path: str, text: str) -> str:
    return hashlib.blake2b(f"{path}\0{text}".encode("utf-8", "replace"), digest_size=8).hexdigest()


def _sequence(found: list[tuple[str, bool, str]]) -> dict[str, int]:
    """The different texts of a page in their order, each with its characters."""
    return {_place(path, text): len(text) for path, apart, text in found if not apart}


def _in_common(texts: dict[str, int], others: dict[str, int]) -> dict[str, int]:
    """The longest sequence of texts that both have in the same order."""
    at = {text: k for k, text in enumerate(others)}
    both = [text for text in texts if text in at]
    ends: list[int] = []  # the lowest end of a sequence of each length, and the text there
    last: list[str] = []
    before: dict[str, str | None] = {}
    for text in both:
        k = bisect_left(ends, at[text])
        ends[k:k + 1], last[k:k + 1] = [at[text]], [text]
        before[text] = last[k - 1] if k else None
    text, kept = last[-1] if last else None, []
    while text is not None:
        kept.append(text)
        text = before[text]
    return {text: texts[text] for text in reversed(kept)}


class _Host:
    """The wrapper of the pages seen so far and its slots: their text while it is equal, some of the pages, and the characters.

    Beside them the texts that all pages have in common, with the number of pages and all their characters.
    """

    def __init__(self) -> None:
        self.wrapper: list | None = None
        self.seen: set[str] = set()
        self.slots: dict[str, list] = {}
        self.common: dict[str, int] | None = None
        self.pages: set[str] = set()
        self.count = 0

    def add(self, wrapper: list, slots: dict[str, list], common: dict[str, int], count: int = 1, pages: list[str] | None = None) -> None:
        self.common = common if self.common is None else _in_common(self.common, common)
        self.count += count
        if len(self.pages) < TEMPLATE_PAGES + TELLING_CHARACTERS:
            self.pages.update(pages if pages is not None else next(iter(slots.values()))[1] if slots else [])
        for path, (text, pages, n) in slots.items():
            own = self.slots.setdefault(path, [text, pages, 0])
            own[0] = text if own[0] == text else None
            if own[1] != pages:
                own[1] = sorted({*own[1], *pages})[:TEMPLATE_PAGES]
            own[2] += n
        if (form := json.dumps(wrapper)) not in self.seen:
            if len(self.seen) < 1000:  # spares alignments; the result is the same without
                self.seen.add(form)
            self.wrapper = wrapper if self.wrapper is None else _merged(self.wrapper, wrapper)

    def row(self, host: str) -> dict[str, str]:
        return {"host": host, "wrapper": json.dumps(self.wrapper), "slots": json.dumps([self.slots, self.common, self.count, sorted(self.pages)])}

    def template(self) -> list[str]:
        """The slots with the same text on all pages."""
        return sorted(path for path, (text, pages, _) in self.slots.items() if text is not None and len(pages) == TEMPLATE_PAGES)

    def fixed(self) -> list[str]:
        """The texts that are on all pages in the same order, unless they are most of the text: then the pages are versions of one article."""
        common = self.common or {}
        if 2 * self.count * sum(common.values()) > sum(n for _, _, n in self.slots.values()):
            return []
        return sorted(text for text, n in common.items() if len(self.pages) >= TEMPLATE_PAGES + TELLING_CHARACTERS // n)

    def apart(self) -> list[str]:
        template = set(self.template())
        return _apart({path: n for path, (_, _, n) in self.slots.items() if path not in template})


def _within(path: str, top: str) -> bool:
    return path == top or path.startswith(top + "/")


def _apart(characters: dict[str, int]) -> list[str]:
    """The elements that stand apart by their names, given the characters of text that varies under each path.

    Names such as has-sidebar or widget are also given to what holds the
    article.  So an element with an article inside is none of them, nor is one
    with most of the text, or a like one beside it, if no article is elsewhere.
    """
    total, inside, articles = sum(characters.values()), {}, {}
    for path, n in characters.items():
        for top in _named_apart(path):
            inside[top] = inside.get(top, 0) + n
        if top := _article(path, "article") or _article(path, "main"):
            articles[top] = articles.get(top, 0) + n
    largest = max(articles.values(), default=0)  # the others may be teasers or comments
    articles = {top: n for top, n in articles.items() if 2 * n >= largest and 10 * n >= total}
    spared = {top for top in inside if any(_within(article, top) for article in articles)}
    most = set()
    for top, n in inside.items():
        around = [own for article, own in articles.items() if _within(top, article)]
        if 2 * n > (around[0] if around else total) and (around or not articles):
            most.add(top)
    label = lambda top: _signs(top.rpartition("/")[2])
    alike = {top for top in inside if any(label(top) <= label(other) and not _within(top, other) for other in most)}
    return sorted(inside.keys() - spared - most - alike)


_WRAPPERS = "host string, wrapper string, slots string"
_READ_BY = "host string, wrapper string, template array<string>, fixed array<string>, apart array<string>"


def _host() -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[^/?#]*://([^/?#]*)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host of the pages.

    Returns host, wrapper (an expression over elements and text slots), template
    (the paths of slots with the same text on all pages), fixed (digests of
    further texts that are on all pages in the same order) and apart (the paths
    of elements that stand apart by their names).

    Each task first aligns its own pages of a host, so of a host with very many
    pages only one wrapper per task is shuffled.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts: dict[str, _Host] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                found, tree = blocks(page or "")
                hosts.setdefault(host, _Host()).add(wrapper_of(tree), _slots(found), _sequence(found))
            if len(hosts) > 10_000:
                yield pa.RecordBatch.from_pylist([own.row(host) for host, own in hosts.items()])
                hosts = {}
        if hosts:
            yield pa.RecordBatch.from_pylist([own.row(host) for host, own in hosts.items()])

    def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            paths = pa.list_(pa.string())
            return pa.RecordBatch.from_pydict({"host": [host], "wrapper": [expression(own.wrapper)], "template": pa.array([own.template()], paths), "fixed": pa.array([own.fixed()], paths), "apart": pa.array([own.apart()], paths)})

        host, own = None, _Host()
        for batch in batches:
            for row in batch.to_pylist():
                if host is not None and row["host"] != host:
                    yield done()
                    own = _Host()
                host = row["host"]
                own.add(json.loads(row["wrapper"]), *json.loads(row["slots"]))
        if host is not None:
            yield done()

    parts = pages.select(_host().alias("host"), "html").mapInArrow(aligned, _WRAPPERS)
    return parts.repartition("host").sortWithinPartitions("host", "wrapper", "slots").mapInArrow(united, _READ_BY)


def _varying(found: list[tuple[str, bool, str]], template: set[str], fixed: set[str], away: set[str]) -> list[tuple[str, str]]:
    """The blocks that don't belong to the template.  A subheading stays with the text under it, though all pages may have it."""
    kept: list[tuple[str, str]] = []
    below = ""  # the path of the next block if that stays
    for path, aside, text in reversed(found):
        stays = not aside and path not in template and (not fixed or _place(path, text) not in fixed)
        if not stays and not aside and below and _SUBHEADING.search(path):
            stays = _within(below, path.rpartition("/")[0]) and away.isdisjoint(_named_apart(below))
        if stays:
            kept.append((path, text))
        below = path if stays else ""
    return kept[::-1]


def main_text(page: str, template: list[str], fixed: list[str], apart: list[str]) -> str:
    """The blocks of a page in the slots that vary on its host, with an empty line between them.

    Where article elements (or else the main one) hold most of that text, only theirs.
    """
    away = set(apart)
    varying = _varying(blocks(page)[0], set(template), set(fixed), away)
    found = [(path, text) for path, text in varying if away.isdisjoint(_named_apart(path))]
    if not found and varying:  # a page of another form than its host's others
        own: dict[str, int] = {}
        for path, text in varying:
            own[path] = own.get(path, 0) + len(text)
        away = set(_apart(own))
        found = [(path, text) for path, text in varying if away.isdisjoint(_named_apart(path))]
    size = sum(len(text) for _, text in found)
    for tag in ("article", "main"):
        inside = [(path, text) for path, text in found if _article(path, tag)]
        if 2 * sum(len(text) for _, text in inside) > size:
            found = inside
            break
    plain = (" ".join(html.unescape(text).split()) for _, text in found)
    return "\n\n".join(text for text in plain if text)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the main text, empty if there is none) of each page.

    Takes rows with ``page_id``, ``url`` and ``html``.  Pages without a host in
    their url are treated as those of one host, and null html as empty.
    Repeated rows each get the same text.
    """
    wrappers = written(infer_wrappers(pages), "wrappers").select("host", "template", "fixed", "apart")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                text = [main_text(page or "", *paths) for page, *paths in zip(*(rows.column(name).to_pylist() for name in ("html", "template", "fixed", "apart")))]
                yield pa.RecordBatch.from_pydict({"page_id": rows.column("page_id"), "url": rows.column("url"), "text": pa.array(text, pa.string())})

    return pages.select("page_id", "url", "html", _host().alias("host")).join(wrappers, "host").select("page_id", "url", "html", "template", "fixed", "apart").mapInArrow(extracted, "page_id long, url string, text string")
