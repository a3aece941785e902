"""Main text of web pages, through wrappers learned per host.

Pages of one host share a template.  A few pages of each host are aligned by simple
tree matching, which finds the largest common top-down part of two element trees
with the order of children kept.  Aligned blocks with the same text on all of them belong
to the template, whatever they are called; blocks whose text varies are slots.  The wrapper of
the host is the list of its constant blocks.  Every page of the host keeps all other text,
wherever it stands: a headline, table or second section may be outside the element with most text.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments may
vary from page to page as well.  Of the slots, those inside elements that say that they are one of
these, by tag, class, id or role, are no content.  Names such as ``with-sidebar`` or ``no-comments``
speak of the page and count for nothing.

NULL or empty html gives an empty text; a NULL url belongs to the host ``''``.  Texts of any length
and elements nested to any depth are read whole.  A column that is called like the new one is replaced.
An empty table gives an empty result.
"""

from __future__ import annotations

import html as references
import json
import re
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carlot.llm.columns import free_names
from carlot.llm.storage import sized
from carlot.sources.tables import read_table

SAMPLES = 8
#: Distinct pages that must share a block before it counts as template inside the content.
AGREEING = 4

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr img".split())
_NOT_CONTENT = frozenset("head nav header footer aside form button select menu dialog".split())
_NOT_CONTENT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo comment comments reply replies "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer cookie cookies notice consent popup modal "
    "newsletter subscribe share sharing social related widget contentinfo complementary search form".split())
#: Parts of names that say what a page has, not what an element is.
_STATES = frozenset("with without no not has have is hide hidden show".split())
_ALWAYS_CONTENT = frozenset("html body main article".split())


def _may_be_content(tag: str, names: str) -> bool:
    """Whether neither tag nor names say that an element is something beside the content."""
    if tag in _ALWAYS_CONTENT or tag in _NOT_CONTENT:
        return tag in _ALWAYS_CONTENT
    parts = (set(re.split(r"[^a-z]+", name)) for name in names.split())
    return all(_NOT_CONTENT_NAMES.isdisjoint(p) or not _STATES.isdisjoint(p) for p in parts)


class Node:
    """An element: its label, whether it may be content, and its texts and child elements in order."""

    __slots__ = ("label", "tag", "content", "parts", "parent")

    def __init__(self, tag: str, names: str, parent: Node | None):
        self.tag, self.parent, self.parts = tag, parent, []
        self.label = f"{tag}.{names}" if names else tag
        self.content = _may_be_content(tag, names) if names or tag in _NOT_CONTENT else True

    def runs(self) -> list[list[Node]]:
        """Child blocks in order; neighbours alike that hold no blocks, such as paragraphs, are one run."""
        found: list[list[Node]] = []
        leaf_run = False
        for x in self.parts:
            if isinstance(x, Node) and x.tag not in _INLINE:
                leaf = all(isinstance(y, str) or y.tag in _INLINE for y in x.parts)
                if leaf and found and found[-1][0].label == x.label and leaf_run:
                    found[-1].append(x)
                else:
                    found.append([x])
                leaf_run = leaf
        return found


def parse(html: str) -> Node:
    """The element tree of a page; unclosed elements end with their parent, a paragraph with the next block."""
    root = node = Node("", "", None)
    done = 0
    for m in _TOKEN.finditer(html):
        if m.start() > done:
            node.parts.append(references.unescape(html[done:m.start()]))
        done = m.end()
        closing, tag, rest = m.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            at = node
            while at.parent and at.tag != tag:
                at = at.parent
            node = at.parent or node
            continue
        if tag not in _INLINE and tag != "br":  # a block ends an open paragraph
            at = node
            while at.parent and (at.tag in _INLINE or at.tag == "p"):
                at = at.parent
                if at.tag not in _INLINE and at.tag != "p":
                    node = at
                    break
        names = " ".join(x[1].strip("\"'").lower() for x in _NAMED.findall(rest)) if "=" in rest else ""
        child = Node(tag, names, node)
        node.parts.append(child)
        if tag not in _VOID and not rest.endswith("/"):
            node = child
    if len(html) > done:
        node.parts.append(references.unescape(html[done:]))
    return root


def blocks(root: Node, every: bool = False) -> list[tuple[Node, str]]:
    """Blocks of text below ``root`` in order, white space tidied, each with the element it stands in.

    Without ``every``, only of elements that may be content.
    """
    found, current, inside = [], [], [root]

    def end() -> None:
        text = " ".join("".join(current).split())
        current.clear()
        if text:
            found.append((inside[-1], text))

    stack = [iter(root.parts)]
    closing: list[bool] = [False]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if closing.pop():
                end()
                inside.pop()
        elif isinstance(part, str):
            current.append(part)
        elif part.tag == "br":
            current.append(" ")
        elif every or part.content:
            block = part.tag not in _INLINE
            if block:
                end()
                inside.append(part)
            stack.append(iter(part.parts))
            closing.append(block)
        elif part.tag not in _INLINE:
            end()
    end()
    return found


def align(a: Node, b: Node) -> list[tuple[list[Node], list[Node]]]:
    """Runs of nodes that match in the largest common top-down part of two trees."""
    one, two = a.runs(), b.runs()
    pairs = {(i, j): align_runs(x, y) for i, x in enumerate(one) for j, y in enumerate(two) if x[0].label == y[0].label}
    best = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
    for i in range(len(one)):
        for j in range(len(two)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + len(pairs.get((i, j), ())))
    found, i, j = [([a], [b])], len(one), len(two)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found += pairs[i, j]
    return found


def align_runs(x: list[Node], y: list[Node]) -> list[tuple[list[Node], list[Node]]]:
    """A run that holds blocks is a single node."""
    return align(x[0], y[0]) if len(x) == len(y) == 1 else [(x, y)]


def induce(pages: list[str]) -> dict:
    """The wrapper of a host: ``fixed`` texts of the template."""
    trees, seen = [], set()
    for page in pages:  # copies of a page would make its text look like template
        tree = parse(page)
        texts = {text for _, text in blocks(tree)}
        if texts and len(texts & seen) * 2 <= len(texts):
            trees.append(tree)
            seen |= texts
    if len(trees) < AGREEING:
        return {"fixed": []}
    first, *others = trees
    same: dict[tuple[int, str], int] = {}
    own = texts_of(first)
    before = sys.getrecursionlimit()
    sys.setrecursionlimit(max(before, 4 * max(map(depth, trees)) + 1000))
    for other in others:
        theirs = texts_of(other)
        for x, y in align(first, other):
            there = {text for node in y for text in theirs.get(id(node), ())}
            for place in {(id(node), text) for node in x for text in own.get(id(node), ()) if text in there}:
                same[place] = same.get(place, 0) + 1
    sys.setrecursionlimit(before)
    return {"fixed": sorted({text for (_, text), n in same.items() if n == len(others)})}


def texts_of(tree: Node) -> dict[int, list[str]]:
    """The blocks of text that stand directly in each element."""
    found: dict[int, list[str]] = {}
    for node, text in blocks(tree, every=True):
        found.setdefault(id(node), []).append(text)
    return found


def depth(tree: Node) -> int:
    """Levels of elements in a tree."""
    level, found = [tree], 0
    while level:
        level, found = [x for node in level for x in node.parts if isinstance(x, Node)], found + 1
    return found


def extract(html: str | None, wrapper: dict | None) -> str:
    """The main text of a page under its host's wrapper."""
    if not html:
        return ""
    fixed = set(wrapper["fixed"]) if wrapper else set()
    return " ".join(text for _, text in blocks(parse(html)) if text not in fixed)


def learn_wrappers(pages: DataFrame, id: str, host: str, html: str) -> DataFrame:
    """``(host, wrapper)`` as JSON, from at most ``SAMPLES`` pages of every host, chosen by a hash of the id."""
    draw, = free_names(pages, "draw")
    pages = pages.where(F.length(html) > 0).withColumn(draw, F.xxhash64(id))
    chosen = (pages.groupBy(host, F.pmod(draw, F.lit(SAMPLES))).agg(F.min(draw).alias("chosen"))
              .select("chosen").distinct())
    samples = pages.join(sized(chosen), F.col(draw) == F.col("chosen"), "left_semi").select(
        F.col(host).alias("host"), F.col(draw).alias("draw"), F.col(html).alias("html"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "html"])
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(induce(list(rows["html"][:SAMPLES])))]})
    return samples.groupBy("host").applyInPandas(run, "host string, wrapper string")


def extract_texts(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html",
                  into: str = "text") -> DataFrame:
    """``pages`` with the main text of each in the column ``into``."""
    host, key, wrapper = free_names(pages, "page_host", "wrapper_host", "page_wrapper")
    pages = pages.withColumn(host, F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "://([^/?#]*)", 1)))
    wrappers = learn_wrappers(pages, id, host, html).select(F.col("host").alias(key), F.col("wrapper").alias(wrapper))

    @F.pandas_udf(StringType())
    def run(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        known = {w: json.loads(w) for w in wrapper.dropna().unique()}
        return pd.Series([extract(h, known.get(w)) for h, w in zip(html, wrapper)], dtype=object)
    # Hosts differ in size, so pages stay where they are as long as the wrappers are small enough to come to them.
    return (pages.join(sized(wrappers), F.col(host) == F.col(key), "left")
            .withColumn(into, run(F.col(html), F.col(wrapper))).drop(host, key, wrapper))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page and its length."""
    pages = extract_texts(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
