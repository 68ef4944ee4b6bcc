"""Main text of web pages by a minimum cut.

A page is read into blocks of text. Each block has a price for calling it
content and a price for calling it boilerplate, from its containers, length
and links. A container's name speaks against what it holds, unless it holds
most of the page's text, as "has-sidebar" does. Neighbouring blocks, and blocks next to each other under the same
parent, pay for being labelled differently. The cheapest labelling of the
whole page is a minimum cut, found as a maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.llm.common import python_workers, read_table

#: Comments, elements whose content is no text, and tags; attribute values may hold ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|select|textarea|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|</?[a-z][^<>]*\Z|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Formulas run on within their sentence.
INLINE |= frozenset(
    "math maction annotation annotation-xml menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are boilerplate whatever they contain.
BOILERPLATE = frozenset("nav footer aside menu dialog head".split())
#: Words in class, id or role that speak for boilerplate, and those of readers' comments, whose articles are no main text.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navigation navbar menu breadcrumb breadcrumbs footer contentinfo "
    "sidebar aside complementary related recommended comment comments disqus respond replies cookie cookies consent gdpr notice alert popup modal dialog "
    "newsletter subscribe subscription signup login share sharing social pagination pager toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond replies".split())
#: Elements and words that do so less, and not for an article or main element inside.
FRAMES, FRAME_NAMES = frozenset({"header", "form", "fieldset"}), frozenset("header masthead banner form search topbar".split())
ARTICLE, ARTICLE_NAMES = frozenset({"article", "main"}), frozenset("article main".split())
#: Prices of separating two blocks: neighbours on the page, neighbours under one parent.
NEXT, SIBLING = 0.6, 0.8


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    place: int  # 1 in an article, -2 in boilerplate, else 0
    marks: frozenset[str]
    key: int
    holder: int = 0  # place in the stack of the innermost element, up to this one, that is no formatting


class Block(NamedTuple):
    text: str
    place: int
    marks: frozenset[str]
    parent: int
    linked: int  # characters inside links
    tag: str


def place_of(tag: str, attributes: str, outer: Element) -> tuple[int, frozenset[str]]:
    """Where an element lies, and the marks on it and around it: words that speak for boilerplate, after a "-" if they are part of a longer name."""
    if outer.place == -2 or tag in BOILERPLATE:
        return -2, outer.marks
    words: set[str] = set()
    marks = {tag} & FRAMES
    if attributes and tag not in ("html", "body"):
        if HIDDEN.search(attributes):
            return -2, outer.marks
        for found in NAMES.findall(attributes):
            for name in "".join(found).split():
                some = {w.lower() for w in WORDS.findall(name)}
                words |= some
                marks.update(w if len(some) == 1 else f"-{w}" for w in some & (BOILERPLATE_NAMES | FRAME_NAMES))
    against = words & (COMMENT_NAMES if tag in ARTICLE | {"h1", "p"} else BOILERPLATE_NAMES)
    if against:
        return int(tag in ARTICLE), outer.marks | {m for m in marks if m.lstrip("-") in against}
    if tag in ARTICLE or words & ARTICLE_NAMES:
        return 1, frozenset(m for m in outer.marks if m.lstrip("-") not in FRAME_NAMES | FRAMES)
    if tag == "header" and outer.place == 1:
        return 1, outer.marks  # an article's own heading
    marks = {m for m in marks if m.lstrip("-") in FRAME_NAMES | FRAMES}
    return (0, outer.marks | marks) if marks else (outer.place, outer.marks)


def blocks(html: str) -> list[Block]:
    """The page's text blocks."""
    found, text, linked = [], [], 0
    stack = [Element("", 0, frozenset(), 0)]
    opened: Counter[str] = Counter()
    n = at = links = 0

    def leave() -> str:
        tag = stack.pop().tag
        opened[tag] -= 1
        return tag

    def close() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            holder = stack[-1].holder
            found.append(Block(joined, stack[-1].place, stack[-1].marks, stack[max(0, holder - 1)].key, linked, stack[holder].tag))
        text.clear()
        linked = 0

    for m in MARKUP.finditer(html):
        if m.start() > at:
            piece = html[at : m.start()]
            text.append(piece)
            linked += len(piece) if links else 0
        at = m.end()
        tag = m[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            if tag == "br":
                text.append(" ")
                continue
            close()
        if m[2]:
            if opened[tag]:
                while leave() != tag:
                    pass
        elif tag not in VOID and not m[4].endswith("/"):
            if tag not in INLINE:  # formatting left open and paragraphs end where the next block begins
                while stack[-1].tag in INLINE or stack[-1].tag == "p" or tag == stack[-1].tag in ("li", "dt", "dd", "td", "th", "tr", "option"):
                    leave()
            n += 1
            opened[tag] += 1
            stack.append(Element(tag, *place_of(tag, m[4], stack[-1]), n, stack[-1].holder if tag in INLINE else len(stack)))
        links = tag == "a" and not m[2] or links and tag in INLINE and tag != "a"
    if at < len(html):
        text.append(html[at:])
    close()
    return found


def telling_marks(found: list[Block]) -> set[str]:
    """The marks that speak against the text inside.

    A mark around more than half of the page's text, where articles count
    threefold, only tells how the page is laid out. A whole name such as "ad"
    must also hold the page's first heading for that, if there is one, and
    comments, which can be longer than what they are about, in any case.
    """
    marks = {m for b in found for m in b.marks}
    titles = [b.marks for b in found if b.tag == "h1" and b.place > -2]
    comments = {m for m in marks if m.lstrip("-") in COMMENT_NAMES}.difference(*titles[:1])
    untitled = {m for m in marks if m[0] != "-"} - titles[0] if titles else set()
    inside: Counter[str] = Counter()
    total = 0
    for b in found:
        if b.place > -2 and not b.marks & comments:
            n = (len(b.text) - b.linked) * (3 if b.place == 1 else 1)
            total += n
            for m in b.marks:
                inside[m] += n
    return {m for m in marks if 2 * inside[m] <= total} | untitled


def mark_price(mark: str, place: int) -> float:
    """How much a telling mark speaks against a block; long text among content outweighs all but those of comments."""
    word = mark.lstrip("-")
    if word in COMMENT_NAMES:
        return 12.0
    return 6.0 if word in BOILERPLATE_NAMES and place < 1 else 3.3


def content_price(block: Block, telling: set[str]) -> float:
    """How much more it costs to call a block boilerplate than to call it content."""
    text, place, marks, _, linked, tag = block
    price = {1: 3.0, 0: 0.3, -2: -9.0}[place] - max((mark_price(m, place) for m in marks & telling), default=0.0)
    return price + min(len(text), 200) / 80 - 3.0 * min(1.0, linked / len(text)) + (0.5 if text[-1] in ".!?…" else 0) + (1.0 if tag == "h1" else 0)


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes to keep so that the lost positive gains, kept negative ones and cut edges cost least."""
    if all(g >= 0 for g in gain) or all(g <= 0 for g in gain):
        return [g > 0 for g in gain]
    source, sink = len(gain), len(gain) + 1
    left: list[dict[int, float]] = [{} for _ in range(len(gain) + 2)]
    for i, g in enumerate(gain):
        a, b = (source, i) if g > 0 else (i, sink)
        left[a][b], left[b][a] = abs(g), 0.0
    for a, b, w in edges:
        left[a][b] = left[a].get(b, 0.0) + w
        left[b][a] = left[b].get(a, 0.0) + w
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for b, w in left[a].items():
                if w > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(len(gain))]
        ways = [[b for b in x if level.get(b) == level.get(a, -2) + 1] for a, x in enumerate(left)]
        path = [source]
        while path:  # every path of this length, one after another; a way once used up is not tried again
            a = path[-1]
            if a == sink:
                flow = min(left[x][y] for x, y in zip(path, path[1:], strict=False))
                for x, y in zip(path, path[1:], strict=False):
                    left[x][y] -= flow
                    left[y][x] += flow
                path = [source]
                continue
            while ways[a] and left[a][ways[a][-1]] <= 1e-9:
                ways[a].pop()
            if ways[a]:
                path.append(ways[a][-1])
            else:
                path.pop()
                if path:
                    ways[path[-1]].pop()


def extract(html: str) -> str:
    """The main text of a page; empty if it has none."""
    found = blocks(html)
    telling = telling_marks(found)
    gain = [content_price(b, telling) for b in found]
    # Two neighbours on either side can't save a block below this price, so it has no say in what they are.
    open_blocks = [i for i, g in enumerate(gain) if g > -2 * (NEXT + SIBLING)]
    edges, last = [(i, j, NEXT) for i, j in pairwise(open_blocks)], {}
    for i in open_blocks:
        parent = found[i].parent
        if parent in last:
            edges.append((last[parent], i, SIBLING))
        last[parent] = i
    return " ".join(b.text for b, keep in zip(found, minimum_cut(gain, edges), strict=True) if keep)


def main_text(html: Column) -> Column:
    """The main text of each page; empty for null and empty pages."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.fillna("").map(extract)

    return run(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    python_workers(spark)
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
