"""The main text of web pages, found by the tag paths that carry it.

Every text node has a path of tags from the root. Running prose gathers under few paths, with long
texts and much punctuation; menus and notices have short texts and little. The paths that score high
name the element that holds the article, and its text is kept, apart from parts whose tag or class
says that they are something else. A tag or class that holds most of the page's prose says no such
thing: it wraps the article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import ready_for_texts
from matchflow.sources.tables import read_table

#: Paths that score below this share of the best path are no prose.
LEAST_SCORE = 0.2
#: An <article> or <main> is the article if it has at least this share of the prose.
ARTICLE_SHARE = 0.8
#: A tag or class wraps the article if it holds more than this share of the prose, and at least so many characters of it.
WRAPPER_SHARE = 0.5
WRAPPER_CHARS = 80
#: The same share for comments, footers, consent texts and the like, which can be longer than the article beside them.
APART_SHARE = 0.95

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNREAD = frozenset("script style noscript template textarea title iframe svg".split())
APART_TAGS = frozenset("nav footer aside select menu dialog".split())
OTHER_TAGS = frozenset("header form button".split()) | APART_TAGS
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HOLDERS = frozenset(("", "article", "main", "section", "div", "td"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words of a class, id or role that name something else than an article; the first ones name text apart from one.
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising comment comments consent cookie cookies disqus footer newsletter promo promos"
    " promotion promotions related replies reply sponsor sponsored sponsors subscribe subscription".split())
OTHER_WORDS = APART_WORDS | frozenset(
    "banner breadcrumb breadcrumbs complementary contentinfo header masthead menu modal nav navbar navigation notice popup share sharing sidebar social toolbar widget widgets".split())
#: Words that can stand beside them without giving the name another sense: `comment-list`, but not `related-work`.
ARTICLE_WORDS = frozenset("article blog content entry page post section story".split())
BESIDE_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box button buttons column container fixed floating form gdpr global group icons inner item items label left"
    " link links list main mobile outer overlay panel posts primary privacy reader readers right row secondary signup site slot sticky stories text"
    " thread top unit user users wrap wrapper".split())

#: No name of an element has more words than this; what does is no name.
MOST_WORDS = 12

_TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_JOINT = re.compile(r"[-_]+")
_PUNCTUATION = re.compile(r"[.,;:!?\u060c\u061b\u061f\u0964\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f]")

#: What says that an element is something else than an article, and whether it names text apart from one.
Mark = tuple[str, bool]


class Node(NamedTuple):
    element: int
    path: int
    block: int
    text: str
    linked: bool


@dataclass
class Page:
    """Elements that can hold an article or have marks, numbered in page order, and the text in them."""

    tags: list[str]
    parents: list[int]
    marks: list[set[Mark]]
    nodes: list[Node]
    #: Tag paths that end in a heading.
    headings: set[int]


def names_other(words: list[str]) -> bool:
    """Whether a name says as a whole that its element is something else than an article."""
    some = [word for word in words if word and not word.isdecimal()]
    if "header" in some and not ARTICLE_WORDS.isdisjoint(some):
        return False
    return not OTHER_WORDS.isdisjoint(some) and all(word in OTHER_WORDS or word in BESIDE_WORDS for word in some)


def marks_of(tag: str, attributes: str, in_article: bool) -> set[Mark]:
    """The tag, and each class name, id and role, that names something else than an article.

    Headings have no marks, nor has the header of an article. A name that extends another one of the
    element (`part-widget part-widget-menu`) is read from there on.
    """
    marks = {(f"<{tag}>", tag in APART_TAGS)} if tag in OTHER_TAGS and not (tag == "header" and in_article) else set()
    if tag in HEADINGS or tag in ("html", "body", "main", "article"):
        return marks
    names = {name for group in _NAMES.findall(attributes) for name in _HUMP.sub("-", " ".join(group)).lower().split()}
    for name in names:
        words = _JOINT.split(name)
        if len(words) > MOST_WORDS:
            continue
        start = next((k for k in range(len(words) - 1, 0, -1) if "-".join(words[:k]) in names), 0)
        if names_other(words[start:]):
            marks.add((name, not APART_WORDS.isdisjoint(words[start:])))
    return marks


def read_page(html: str) -> Page:
    page = Page([""], [0], [set()], [], set())
    paths: dict[tuple[int, str], int] = {}
    stack = [("", 0, 0)]  # tag, element, tag path
    still_open: Counter[str] = Counter()
    block = at = 0

    def add(text: str) -> None:
        if text:
            page.nodes.append(Node(*stack[-1][1:], block, unescape(text), still_open["a"] > 0))

    def close(tag: str, within: tuple[str, ...] = ()) -> None:
        depth = len(stack) - 1 if still_open[tag] else 0
        while depth and stack[depth][0] != tag:
            depth = 0 if stack[depth][0] in within else depth - 1
        if depth:
            still_open.subtract(entry[0] for entry in stack[depth:])
            del stack[depth:]

    while m := _TOKEN.search(html, at):
        add(html[at : m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        block += tag not in INLINE
        if m["close"]:
            close(tag, () if tag in ("table", "tbody", "tr", "td", "th") else ("td", "th", "table"))
            continue
        if tag in UNREAD:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in INLINE and tag != "br":
            close("p", ("button", "td", "th", "table", "div", "li"))
        if tag in ("li", "td", "tr", "dt", "dd"):
            close(tag, ("ul", "ol", "dl", "table"))
        if tag not in VOID:
            _, element, path = stack[-1]
            marks = marks_of(tag, m["rest"], still_open["article"] + still_open["main"] > 0)
            if marks or tag in HOLDERS:
                page.tags.append(tag)
                page.parents.append(element)
                page.marks.append(marks)
                element = len(page.tags) - 1
            if tag not in INLINE:
                path = paths.setdefault((path, tag), len(paths) + 1)
                if tag in HEADINGS:
                    page.headings.add(path)
            stack.append((tag, element, path))
            still_open[tag] += 1
    add(html[at:])
    return page


def with_inner(page: Page, sizes: list[int]) -> list[int]:
    """The size of each element together with all elements in it."""
    sums = list(sizes)
    for element in range(len(sums) - 1, 0, -1):
        sums[page.parents[element]] += sums[element]
    return sums


def within(page: Page, marks: set[Mark]) -> list[bool]:
    """Whether each element has one of `marks` or lies in an element that has."""
    inside = [False] * len(page.tags)
    for element in range(1, len(inside)):
        inside[element] = inside[page.parents[element]] or not marks.isdisjoint(page.marks[element])
    return inside


def other_parts(page: Page) -> list[bool]:
    """Whether each element is something else than the article, or part of it."""
    prose_blocks = {node.block for node in page.nodes if _PUNCTUATION.search(node.text)}
    sizes = [0] * len(page.tags)
    for node in page.nodes:
        sizes[node.element] += len(node.text.strip()) * (node.block in prose_blocks)
    ends = list(range(1, len(sizes) + 1))
    for element in range(len(sizes) - 1, 0, -1):
        ends[page.parents[element]] = max(ends[page.parents[element]], ends[element])

    def others(apart: bool, share: float) -> set[Mark]:
        sums = with_inner(page, sizes)
        held: Counter[Mark] = Counter()
        counted: dict[Mark, int] = {}
        for element, marks in enumerate(page.marks):
            for mark in marks:
                if mark[1] == apart and counted.get(mark, 0) <= element:
                    held[mark] += sums[element]
                    counted[mark] = ends[element]
        return {mark for mark, size in held.items() if size < WRAPPER_CHARS or size <= share * sums[0]}

    apart = others(True, APART_SHARE)
    sizes = [size * (not inside) for size, inside in zip(sizes, within(page, apart))]
    return within(page, apart | others(False, WRAPPER_SHARE))


def path_scores(nodes: list[Node]) -> dict[int, float]:
    """Text and punctuation per text block under each tag path, smoothed with the neighbouring blocks in
    page order, then multiplied."""
    blocks: dict[int, list[int]] = {}
    for node in nodes:
        entry = blocks.setdefault(node.block, [node.path, 0, 0])
        entry[1] += len(node.text.strip())
        entry[2] += len(_PUNCTUATION.findall(node.text))
    seen = [entry for entry in blocks.values() if entry[1]]
    sums: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for k, (path, _, _) in enumerate(seen):
        near = seen[max(0, k - 1) : k + 2]
        for part, value in enumerate((1, sum(x[1] for x in near) / len(near), sum(x[2] for x in near) / len(near))):
            sums[path][part] += value
    return {path: length / count * (1 + marks / count) for path, (count, length, marks) in sums.items()}


def opening(page: Page, nodes: list[Node], first: int) -> int:
    """Where the text that begins with node `first` opens: at the headings before it, unless links stand between."""
    start = first
    for k in range(first - 1, -1, -1):
        if nodes[k].path in page.headings:
            start = k
        elif nodes[k].linked:
            break
    return start


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by one space; empty if the page has none."""
    page = read_page(html)
    other = other_parts(page)
    nodes = [node for node in page.nodes if not other[node.element]]
    scores = path_scores(nodes)
    if not scores:
        return ""
    least = LEAST_SCORE * max(scores.values())
    is_prose = [bool(node.text.strip()) and scores.get(node.path, 0) >= least for node in nodes]
    first = is_prose.index(True)
    start = opening(page, nodes, first)
    sizes = [0] * len(page.tags)
    for k, node in enumerate(nodes):
        sizes[node.element] += len(node.text.strip()) * (is_prose[k] or start <= k < first)
    prose = with_inner(page, sizes)
    named = [[e for e, size in enumerate(prose) if page.tags[e] == tag and size >= ARTICLE_SHARE * prose[0]] for tag in ("article", "main")]
    article = max(named[0] or named[1] or [e for e, size in enumerate(prose) if size == prose[0] and page.tags[e] in HOLDERS])
    inside = [False] * len(page.tags)
    for element, parent in enumerate(page.parents):
        inside[element] = element == article or (element > 0 and inside[parent])
    blocks: dict[int, list[str]] = {}
    for node in nodes:
        if inside[node.element]:
            blocks.setdefault(node.block, []).append(node.text)
    return " ".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extracted(html: Column) -> Column:
    """The main text of each page; empty for null and empty ones."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)


def main_text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every row of `pages`."""
    ready_for_texts(spark)
    rows = read_table(spark, tables, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))
