"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A small classifier, fitted to pages
whose elements name their parts, judges what a block looks like; elements
and class names around it add to that. The result is the cost of calling
the block boilerplate, or content. Neighbouring blocks, and blocks that follow each other in
one element, pay for being called differently. The labelling of least
total cost is a minimum cut of the graph with those capacities.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haveli.llm.arrays import slices
from haveli.sources.scratch import Scratch

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_CLASS = re.compile(r"\b(?:class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Names of a layout, such as ``with-sidebar``, tell what stands beside an element's text, not what it is.
_LAYOUT = re.compile(r"\S*\b(?:with|without|has|no|layout)[-_]\S*", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that hold no other elements, only text, up to their closing tag.
RAW_TEXT = set("script style textarea title iframe noscript".split())
#: Further elements whose text a reader never sees as text.
UNREAD = set("template object svg math head select button audio video canvas".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold blocks; a page part's purpose is read off them.
CONTAINERS = set(
    "html body main article section div nav aside header footer form fieldset ul ol dl table figure details dialog menu"
    " blockquote center".split()
)
#: Elements that begin and end a block.
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption thead tbody pre address hr figcaption summary".split())
BOILERPLATE_ELEMENTS = set("nav aside footer form menu dialog fieldset".split())
#: Words in class, id or role that mark a part beside the article.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adsense banner sponsor sponsored promo promotion nav navigation navbar menu"
    " breadcrumb breadcrumbs pagination pager sidebar aside widget rail footer masthead topbar header cookie cookies consent"
    " gdpr notice alert popup modal overlay comment comments reply replies disqus discussion respond share sharing social"
    " related recommended recommendations newsletter subscribe subscription signup login search complementary contentinfo"
    " toolbar copyright legal disclaimer".split()
)
COMMENT_WORDS = set("comment comments reply replies".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CONTENT_WORDS = set("article content story main post entry body text".split())
#: Weights for tables without a page whose elements name its parts: constant, then as :func:`features`.
PLAIN_WEIGHTS = (-4.0, 1.0, -6.0, 2.0, -0.5, 1.0)
#: Log odds that a named part of a page adds; more than all edges of a block can outweigh.
NAMED_PART = 8.0


class Block(NamedTuple):
    text: str
    parent: int
    inside: str  # "article", "beside" or "" for neither
    linked: int  # characters within links
    heading: bool
    listed: bool  # an item or cell


def _purpose(tag: str, attributes: str, around: str, wraps: bool) -> str:
    """Whether an element lies inside the article, beside it, or neither, given the same of what holds it.

    One that ``wraps`` the article isn't beside it, whatever its name. The
    id of a heading is a link's target and says nothing of its purpose.
    """
    if around == "beside" or tag in BOILERPLATE_ELEMENTS and not wraps:
        return "beside"
    names = (_CLASS if tag in HEADINGS else _NAMED).finditer(attributes)
    words = {w.lower() for m in names for w in _WORD.findall(_LAYOUT.sub(" ", m[1] or m[2] or m[3] or ""))}
    if wraps:
        words -= BOILERPLATE_WORDS
    if tag in ("article", "main") and not words & COMMENT_WORDS:
        return "article"
    if tag in ("html", "body"):
        return around
    if words & BOILERPLATE_WORDS and not (words & CONTENT_WORDS and around == "article"):
        return "beside"
    if tag == "header":
        return "header" if around == "article" else "beside"
    return "article" if words & CONTENT_WORDS and not around else around


def _tokens(page: str) -> tuple[list[re.Match[str]], dict[int, int], set[int]]:
    """Tags and comments outside raw text, where each element to be skipped ends, and which elements wrap the article.

    Elements are known by where their content begins. The article is the
    first ``main`` element, or else the first ``article``. A form that holds
    parts of a page wraps it too.

    An unread element that isn't closed before its parent ends with its
    parent or at the next block, whichever comes first.
    """
    tokens, ends, at = [], {}, 0
    opened: list[tuple[str, int]] = []
    names: Counter[str] = Counter()
    waiting: list[int] = []  # unread elements without a block since
    wraps: dict[str, set[int]] = {}
    forms: set[int] = set()
    while token := _TOKEN.search(page, at):
        tokens.append(token)
        at = token.end()
        if not token[2]:
            continue
        closing, tag = bool(token[1]), token[2].lower()
        if tag in BLOCKS:
            for start in waiting:
                ends.setdefault(start, token.start())
            waiting = []
        if closing:
            while names[tag]:
                name, start = opened.pop()
                names[name] -= 1
                if name == tag:
                    if tag in UNREAD:
                        ends[start] = at
                    break
                if name in UNREAD:
                    ends[start] = min(ends.get(start, len(page)), token.start())
        elif tag in RAW_TEXT and not token[3].endswith("/"):
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            ends[at] = end.end() if end else at if tag == "title" else len(page)
            at = ends[at]
        elif tag not in VOID and not token[3].endswith("/"):
            if tag in ("main", "article") and tag not in wraps:
                wraps[tag] = {start for _, start in opened}
            if names["form"] and tag in ("main", "article", "nav", "footer", "h1"):
                forms.update(start for name, start in opened if name == "form")
            opened.append((tag, at))
            names[tag] += 1
            if tag in UNREAD:
                waiting.append(at)
    return tokens, ends, forms | wraps.get("main", wraps.get("article", set()))


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order. Unclosed and stray tags are tolerated."""
    found: list[Block] = []
    stack = [("", 0, "")]  # element, number, purpose
    number, at, links, linked = 0, 0, 0, 0
    parts: list[str] = []
    own, heading, listed = "", False, False

    def close() -> None:
        nonlocal parts, linked, own, heading, listed
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            around = own or stack[-1][2]
            if around == "header":
                around = "article" if heading else "beside"
            found.append(Block(text, stack[-1][1], around, linked, heading, listed))
        parts, linked, own, heading, listed = [], 0, "", False, False

    tokens, ends, wraps = _tokens(page)
    for token in tokens:
        if token.start() < at:
            continue
        text = page[at : token.start()]
        parts.append(text)
        linked += len(text) if links else 0
        at = token.end()
        if not token[2]:
            continue
        closing, tag = bool(token[1]), token[2].lower()
        if tag in RAW_TEXT or tag in UNREAD:
            if not closing and not token[3].endswith("/"):
                at = ends.get(at, len(page))
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        close()
        if tag in CONTAINERS:
            links = 0
            if not closing:
                number += 1
                stack.append((tag, number, _purpose(tag, token[3], stack[-1][2], at in wraps)))
            elif any(name == tag for name, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif not closing:
            heading = tag in ("h1", "h2", "h3")
            listed = tag in ("li", "td", "th", "dt", "dd")
            own = _purpose(tag, token[3], stack[-1][2], at in wraps) if token[3] else ""
    parts.append(page[at:])
    close()
    return found


def features(block: Block) -> list[float]:
    """What a block looks like: length, share of links, heading, item or cell, end of a sentence."""
    size = len(block.text)
    ends = block.text.rstrip("\"')»”")[-1:] in tuple(".!?…。")
    return [math.log1p(size), min(block.linked / size, 1.0), float(block.heading), float(block.listed), float(ends)]


def costs(block: Block, has_article: bool, weights: Sequence[float] = PLAIN_WEIGHTS) -> tuple[float, float]:
    """(cost of calling the block boilerplate, cost of calling it content), from its log odds of being content."""
    odds = weights[0] + sum(w * x for w, x in zip(weights[1:], features(block)))
    odds = max(-4.0, min(4.0, odds))
    if block.inside == "article":
        odds += NAMED_PART
    elif block.inside == "beside" or has_article:
        odds -= NAMED_PART
    return max(odds, 0.0), max(-odds, 0.0)


def minimum_cut(source: list[float], sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut; ``edges`` have one capacity both ways.

    Flow is pushed from each node with some left to the nearest node that
    can pass it on to the sink. Nodes that reach none are closed at once.
    """
    excess = [a - b for a, b in zip(source, sink)]
    left: list[dict[int, float]] = [{} for _ in excess]
    for a, b, capacity in edges:
        left[a][b] = left[a].get(b, 0.0) + capacity
        left[b][a] = left[b].get(a, 0.0) + capacity
    closed = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 1e-9 and not closed[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                one = queue.popleft()
                for other, capacity in left[one].items():
                    if capacity > 1e-9 and other not in came and not closed[other]:
                        came[other] = one
                        if excess[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for one in came:
                    closed[one] = True
                break
            path, one = [], end
            while one != start:
                path.append((came[one], one))
                one = came[one]
            flow = min(excess[start], -excess[end], *(left[a][b] for a, b in path))
            for a, b in path:
                left[a][b] -= flow
                left[b][a] += flow
            excess[start] -= flow
            excess[end] += flow
    return closed


def main_text(
    page: str | None, weights: Sequence[float] = PLAIN_WEIGHTS, beside: float = 0.5, same_parent: float = 1.0
) -> str:
    """Content blocks of a page, joined by an empty line; empty for a page without any."""
    blocks = blocks_of(page or "")
    has_article = any(b.inside == "article" for b in blocks)
    edges, last = [(i, i + 1, beside) for i in range(len(blocks) - 1)], {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, same_parent))
        last[block.parent] = i
    pairs = [costs(b, has_article, weights) for b in blocks]
    keep = minimum_cut([a for a, _ in pairs], [b for _, b in pairs], edges)
    return "\n\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def train(pages: DataFrame, page: str = "html", most_pages: int = 2_000) -> tuple[float, ...]:
    """Weights for :func:`costs` from pages whose elements name an article and what is beside it.

    Of more than ``most_pages`` with an article, the first in hash order
    are used, copies once. Without blocks of both kinds the result is PLAIN_WEIGHTS.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "page"):
            found = [b for p in part.column("page").to_pylist() for b in blocks_of(p) if b.inside]
            rows = [pa.array([float(b.inside == "article") for b in found], pa.float64())]
            rows.append(pa.array([features(b) for b in found], pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(rows, ["label", "looks"])

    marked = pages.select(F.col(page).alias("page")).where(F.col("page").rlike("(?i)<(article|main)\\b"))
    marked = marked.withColumn("hash", F.xxhash64("page"))
    first = marked.select("hash").distinct().orderBy("hash").limit(most_pages)
    marked = marked.join(F.broadcast(first), "hash", "left_semi").dropDuplicates(["hash"])
    blocks = Scratch(pages.sparkSession, "page-blocks").write("marked", marked.mapInArrow(run, "label double, looks array<double>"))
    if blocks.select("label").distinct().count() < 2:
        return PLAIN_WEIGHTS
    fitted = LogisticRegression(regParam=0.01).fit(blocks.select("label", array_to_vector("looks").alias("features")))
    return (float(fitted.intercept), *map(float, fitted.coefficients))


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", page: str = "html", weights: Sequence[float] = PLAIN_WEIGHTS
) -> DataFrame:
    """(id, text) for every row of ``pages``: the article's text without what surrounds it.

    Character references are decoded, white space inside a block becomes
    one space and blocks are joined by an empty line. A null or empty page,
    or one without an article, has an empty text. ``weights`` come from
    :func:`train`.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "page"):
            texts = [main_text(p, weights) for p in part.column("page").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(page).alias("page"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_column)
