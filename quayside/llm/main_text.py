"""Main text of web pages by boosted trees over the nodes of their document tree.

Trees are trained on a sample of pages that mark their article themselves. Each page is used
in several variations, some with the names in its markup hidden, so that text density, links and
position alone suffice where a page marks nothing. Decoding picks the likeliest labels under one rule: what lies
inside a rejected node is rejected too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 400
TOGETHER = 500  # pages whose nodes are scored at once
UNREAD = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "textarea", "button"}
HEAD = {"head", "title", "meta", "link", "base", "style", "script", "noscript", "template"}  # what a head may hold
BEYOND_BUTTON = set("article main section aside nav header footer table ul ol p h1 h2 h3 h4 h5 h6 form body".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt rp s samp small span strike strong sub sup time tt u var".split())
ENDS_BEFORE = {  # open elements that end where another begins
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "header", "form", "menu", "dialog"}
MAIN_WORDS = set("article articlebody body content entry main post story text".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie consent footer header masthead menu "
    "modal nav navbar navigation newsletter notice popup promo recommended related reply respond share sidebar social "
    "sponsor sponsored subscribe toolbar widget complementary contentinfo".split()
)
SHOWN = 12  # features that don't depend on names in the markup


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    words: set[str] = field(default_factory=set)
    chars: int = 0
    linked: int = 0
    stops: int = 0
    nodes: int = 1
    paragraphs: int = 0
    children: int = 0
    place: int = 0


class Page(HTMLParser):
    """Block elements of a page and its text in blocks, each with the node that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes, self.blocks, self.open = [Node("", -1, 0)], [], [0]
        self.piece: list[str] = []
        self.unread, self.link = [], False
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.piece).split())
        if text:
            self.blocks.append((self.open[-1], text))
            node = self.nodes[self.open[-1]]
            node.chars += len(text)
            node.stops += text.count(",") + text.count(".")
        self.piece = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread and self.unread[0] in ("button", "select") and tag in BEYOND_BUTTON:
            self.unread = []  # it was never closed
        if self.unread or tag in UNREAD:
            if tag not in VOID:
                self.unread.append(tag)
            return
        if tag in VOID:
            self.piece.append(" ")
            if tag == "hr":
                self._end_block()
            return
        if tag in INLINE:
            self.link = self.link or tag == "a"
            return
        self._end_block()
        self.link = False
        while (top := self.nodes[self.open[-1]].tag) == "p" or top in ENDS_BEFORE.get(tag, ()) or (top == "head" and tag not in HEAD):
            self.open.pop()
        above = self.nodes[self.open[-1]]
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        words = {*re.split(r"[^a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", named).lower())} if named else set()
        self.nodes.append(Node(tag, self.open[-1], above.depth + 1, words, place=above.children, paragraphs=tag == "p"))
        above.children += 1
        self.open.append(len(self.nodes) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.unread:
            del self.unread[len(self.unread) - 1 - self.unread[::-1].index(tag) :]
            return
        if self.unread:
            if tag in INLINE or all(self.nodes[i].tag != tag for i in self.open):
                return
            self.unread = []  # what holds the unclosed element ends
        if tag == "a":
            self.link = False
        if tag in INLINE or tag in VOID:
            return
        self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[i]].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.piece.append(data)
            if self.link:
                self.nodes[self.open[-1]].linked += len(data.strip())


def features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Per node its features, and whether the page's own markup counts it to the article.

    The second is -1 throughout for a page that marks no article.
    """
    nodes = page.nodes
    for n in reversed(nodes[1:]):
        above = nodes[n.parent]
        above.chars += n.chars
        above.linked += n.linked
        above.stops += n.stops
        above.nodes += n.nodes
        above.paragraphs += n.paragraphs
    main = [n.tag in MAIN or bool(n.words & {"articlebody"}) for n in nodes]
    aside = [n.tag in ASIDE or bool(n.words & ASIDE_WORDS) for n in nodes]
    holds, within, out = main[:], main[:], aside[:]
    for i in range(len(nodes) - 1, 0, -1):
        holds[nodes[i].parent] |= holds[i]
    for i, n in enumerate(nodes[1:], 1):
        within[i] |= within[n.parent]
        # an article's own header belongs to it
        out[i] = out[n.parent] or (aside[i] and not (n.tag == "header" and within[i]) and not main[i])
    total = max(nodes[0].chars, 1)
    rows = [
        (
            n.depth, np.log1p(n.chars), n.linked / (n.chars + 1), n.chars / n.nodes, nodes[n.parent].children, n.place,
            n.chars / total, n.chars / (nodes[n.parent].chars + 1), n.paragraphs / n.nodes, 100 * n.stops / (n.chars + 1),
            n.tag[:1] == "h" and n.tag[1:].isdigit(), n.tag == "p",
            holds[0], main[i], within[i], holds[i], aside[i], out[i], bool(n.words & MAIN_WORDS),
        )
        for i, n in enumerate(nodes)
    ]
    marked = [(w and not o) or h for w, o, h in zip(within, out, holds, strict=True)] if holds[0] else [-1] * len(nodes)
    return np.array(rows, float), np.array(marked, int)


class Trees:
    """A boosted ensemble as arrays, so that tasks can score nodes beside the parser."""

    def __init__(self, trees: list[tuple[float, list[tuple[int, float, int, int, float]]]]):
        self.trees = [(weight, *map(np.array, zip(*nodes, strict=True))) for weight, nodes in trees]

    @classmethod
    def of(cls, model) -> Trees:
        def flat(node, into: list) -> int:
            at = len(into)
            into.append((0, 0.0, at, at, float(node.prediction())))
            if node.subtreeDepth():
                split = node.split()
                sides = flat(node.leftChild(), into), flat(node.rightChild(), into)
                into[at] = (split.featureIndex(), float(split.threshold()), *sides, 0.0)
            return at

        trees = []
        for weight, tree in zip(model.treeWeights, model.trees, strict=True):
            flat(tree._call_java("rootNode"), nodes := [])
            trees.append((weight, nodes))
        return cls(trees)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for weight, feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (left[at] != at).any():
                at = np.where(left[at] == at, at, np.where(rows[each, feature[at]] <= threshold[at], left[at], right[at]))
            total += weight * value[at]
        return 2 * total


@dataclass
class Scorer:
    """Trees for pages that mark their article, and others for pages that don't."""

    marked: Trees
    plain: Trees

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return np.where(rows[:, SHOWN] > 0, self.marked.log_odds(rows), self.plain.log_odds(rows))


def decode(page: Page, log_odds: np.ndarray) -> str:
    """The blocks of accepted nodes, one per line.

    Accepting a node is worth its log-odds and what its children are worth on their own;
    rejecting it rejects the whole subtree and is worth nothing. Nodes are accepted where the
    sum is positive, or zero.
    """
    worth = log_odds.copy()
    for i in range(len(worth) - 1, 0, -1):
        worth[page.nodes[i].parent] += max(worth[i], 0)
    kept = [True] * len(worth)  # the root itself is no element
    for i, n in enumerate(page.nodes[1:], 1):
        kept[i] = kept[n.parent] and worth[i] >= 0
    return "\n".join(text for node, text in page.blocks if kept[node])


def variations(html: str, turn: int) -> Iterator[tuple[str, bool]]:
    """A page, the page with running text in other elements than p, and the page with blocks
    of a few letters and long remarks inside its article; and whether each can be told apart
    without names in the markup."""
    yield html, True
    yield re.sub(r"(</?)p\b", r"\1blockquote", html), True
    paragraph = max(re.findall(r"<p>[^<]+", html), key=len, default="<p>")
    aside = f'<div class="{sorted(ASIDE_WORDS)[turn % len(ASIDE_WORDS)]}">{paragraph}</p>{paragraph}</p></div>'
    short = re.sub(r"(<(?:p|h\d)>[^<]{1,3})[^<]*", r"\1", html)
    yield re.sub("(?=</(article|main)>)", lambda _: aside, short, count=1), False


def train(pages: DataFrame) -> Scorer:
    """Trees fitted on the nodes of at most TRAINING_PAGES pages that mark their article.

    Without such pages there are no trees, and all text is kept.
    """

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page_id, page in zip(batch["page_id"], batch["html"], strict=True):
                for html, plain in variations(page, int(page_id or 0)):
                    rows, marked = features(Page(html))
                    if marked[0] >= 0:
                        yield pd.DataFrame({"label": marked, "row": [*rows]})
                    if marked[0] >= 0 and plain:
                        rows[:, SHOWN:] = 0
                        yield pd.DataFrame({"label": marked, "row": [*rows]})

    sample = pages.where("html IS NOT NULL").select("page_id", "html").orderBy(F.xxhash64("page_id"), "html").limit(TRAINING_PAGES)
    found = sample.mapInPandas(nodes, "label double, row array<double>").persist()
    rows = found.select("label", array_to_vector("row").alias("features"), (F.col("row")[SHOWN] > 0).alias("marked"))
    both = rows.groupBy("marked").agg(F.count_distinct("label").alias("n")).where("n = 2").count() == 2
    # Names in the markup tell nearly all; without them it takes more trees.
    fitted = [
        Trees.of(GBTClassifier(maxIter=n, maxDepth=4, stepSize=0.3, seed=3).fit(rows.where(which))) if both else Trees([])
        for which, n in (("marked", 3), ("NOT marked", 24))
    ]
    found.unpersist()
    return Scorer(*fitted)


def main_text(pages: DataFrame, trees: Scorer | None = None) -> DataFrame:
    """(page_id, url, text) for every row of pages (page_id, url, html).

    text holds the main text, a line per block, with character references decoded and white
    space inside a block reduced to single spaces. It is empty for pages without main text and
    for a NULL html. trees are trained on the pages themselves unless given.
    """
    trees = trees or train(pages)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        texts = []
        for start in range(0, len(html), TOGETHER):
            parsed = [Page(h) for h in html[start : start + TOGETHER]]
            rows = [features(p)[0] for p in parsed]
            odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
            texts += map(decode, parsed, odds)
        return pd.Series(texts, dtype=object)

    return pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
