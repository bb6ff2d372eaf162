"""Main text of web pages by minimum-cut labelling of their text blocks.

A page becomes a sequence of text blocks.  A classifier scores each block from
its surroundings (elements, class names, roles), links and length.  The score is
the block's capacity to the content terminal or to the boilerplate terminal.
Neighbouring blocks and siblings are joined by smoothness edges.  The minimum
cut of that graph splits content from boilerplate at the least total cost, so a
doubtful block follows its neighbours.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import carried, limit_batches

# Elements whose content is never text of the page, where they are closed.
UNSEEN = frozenset("noscript template svg math iframe object canvas audio video select button".split())
# Only these may be written as closed by their own tag.
SELF_CLOSED = frozenset({"svg", "math"})
# Scripts, styles and text fields hold no elements and run to the end of the page if
# they are not closed.  A title is all that a head shows besides, so the head needs no end.
# No tag goes past a "<" outside quotes, or each tag of a broken page would be sought to its end.
TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea)(?=[\s/>])(?:[^<>"']+|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<title(?=[\s/>])[^<>]*>(?:(?!<title[\s/>]).)*?</title\s*>"""
    r"""|<(/?)([a-z][^\s/<>]*+)((?:[^<>"']+|"[^"]*"|'[^']*')*+)>|<[!?][^<>]*>""",
    re.IGNORECASE | re.DOTALL,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
# A new element of the first kind ends an open one of the second.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
VOID = frozenset({"hr"})

BOILERPLATE_ELEMENTS = frozenset({"nav", "footer", "aside", "form", "dialog", "menu"})
CONTENT_ELEMENTS = frozenset({"article", "main"})
ATTRIBUTES = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words in class names, ids and roles that mark what is not the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer gdpr"
    " login masthead menu modal nav navbar navigation newsletter notice notification outbrain overlay pager"
    " pagination popup promo promoted promotion recommended related replies reply respond search share sharing"
    " sidebar signup skip social sponsor sponsored subscribe subscription taboola tags toolbar widget".split()
)
# What follows one of these in a class name is something that the element has or is about.
QUALIFIERS = frozenset("with has no tag".split())
CONTENT_NAMES = frozenset("article articlebody content entry main post prose story".split())

# Scores of the classifier; positive speaks for content.
OPENING = 0.5
BOILERPLATE_PLACE = -8.0
CONTENT_PLACE = 3.0
OUTSIDE_ARTICLE = -2.5
MOSTLY_LINKS = -2.5
LONG_TEXT, LONG = 1.5, 80
SENTENCE, ENDINGS = 0.5, ".!?…:;\"'”»"
# Capacities of smoothness edges.
NEXT_BLOCK, SAME_PARENT = 0.4, 0.6


@dataclass
class Block:
    text: str
    linked: int
    place: float
    in_article: bool
    parent: int
    # Share of ``place`` that comes from names on or around the article.
    named: float


def name_words(value: str) -> set[str]:
    """The words of a class, id or role that name the element itself."""
    words: set[str] = set()
    for name in value.split():
        parts = [w.lower() for w in NAME_PARTS.findall(name)]
        words.update(itertools.takewhile(lambda w: w not in QUALIFIERS, parts))
    return words


def place_score(name: str, attributes: str, in_article: bool) -> tuple[float, float]:
    """What an element says about the text inside it, and what only its names say against it."""
    # The heading of an article may stand in a header of its own.
    score = BOILERPLATE_PLACE if name in BOILERPLATE_ELEMENTS or name == "header" and not in_article else 0.0
    named = 0.0
    if name in CONTENT_ELEMENTS:
        score += CONTENT_PLACE
    if attributes and name not in ("body", "html"):
        for key, value in ATTRIBUTES.findall(attributes):
            key, value = key.lower(), value.strip("\"'")
            if key == "style":
                hidden = re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.IGNORECASE)
            else:
                hidden = key == "hidden" or key == "aria-hidden" and value.lower() == "true"
            words = set() if hidden or key == "style" else name_words(value)
            if hidden:
                score += BOILERPLATE_PLACE
            elif words & BOILERPLATE_NAMES:
                named += BOILERPLATE_PLACE
            elif words & CONTENT_NAMES:
                score += CONTENT_PLACE / 2
    return score, named


def seen_tokens(page: str) -> Iterator[tuple[re.Match, int]]:
    """The markup outside unseen elements and where each piece ends; an unseen element is one piece."""
    tokens = list(TOKENS.finditer(page))
    ends: dict[int, int] = {}
    open_unseen: dict[str, list[int]] = {name: [] for name in UNSEEN}
    for i, token in enumerate(tokens):
        name = (token[3] or "").lower()
        if name not in UNSEEN:
            continue
        if not token[2]:
            if name in SELF_CLOSED and token[4].endswith("/"):
                continue
            open_unseen[name].append(i)
        elif open_unseen[name]:
            ends[open_unseen[name].pop()] = token.end()
    at = 0
    for i, token in enumerate(tokens):
        if token.start() >= at:
            at = ends.get(i, token.end())
            yield token, at


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; unclosed and misnested elements are tolerated."""
    found: list[Block] = []
    # Open block elements: (name, score of the place, inside an article, number, scores of names
    # on or around the innermost article, and of those inside it).
    open_elements = [("", 0.0, False, 0, 0.0, 0.0)]
    parts: list[str] = []
    linked = at = number = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                _, place, in_article, _, around, inside = open_elements[-1]
                parent = open_elements[-2][3] if len(open_elements) > 1 else 0
                found.append(Block(text, linked, place + around + inside, in_article, parent, around))
            parts.clear()
        linked = 0

    for token, end in seen_tokens(page):
        if token.start() > at:
            parts.append(plain := page[at : token.start()])
            linked += len(plain) * in_link
        at = end
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close_block()
            if token[2]:
                for depth in range(len(open_elements) - 1, 0, -1):
                    if open_elements[depth][0] == name:
                        del open_elements[depth:]
                        break
            elif name not in VOID:
                in_link = False
                ended = ENDED_BY.get(name, set())
                while open_elements[-1][0] == "p" or open_elements[-1][0] in ended:
                    open_elements.pop()
                _, place, in_article, _, around, inside = open_elements[-1]
                number += 1
                score, named = place_score(name, token[4], in_article)
                inside += named
                if name in CONTENT_ELEMENTS:
                    around, inside = around + inside, 0.0
                open_elements.append((name, place + score, in_article or name in CONTENT_ELEMENTS, number, around, inside))
    parts.append(page[at:])
    close_block()
    return found


def scores(found: list[Block]) -> list[float]:
    """Terminal capacities: how strongly each block belongs to content (or, below 0, to boilerplate)."""
    has_article = any(b.in_article for b in found)
    # Names mark an article as a comment or teaser only beside another one that has none of them.
    has_other = any(b.in_article and b.place > 0 and (len(b.text) >= LONG or b.text[-1] in ENDINGS) for b in found)
    return [
        OPENING + b.place - b.named * (not has_other)
        + OUTSIDE_ARTICLE * (has_article and not b.in_article)
        + MOSTLY_LINKS * (2 * b.linked > len(b.text))
        + LONG_TEXT * (len(b.text) >= LONG)
        + SENTENCE * (b.text[-1] in ENDINGS)
        for b in found
    ]


def content_side(terminal: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source side of a minimum cut.

    ``terminal`` holds each node's capacity from the source, or to the sink if
    negative; ``edges`` join nodes both ways.  Flow is pushed from one source at a
    time along shortest free paths.  What a source reaches once no path is left can
    never reach the sink again, so these nodes are settled and not searched twice.
    """
    supply = [max(t, 0.0) for t in terminal]
    demand = [max(-t, 0.0) for t in terminal]
    free: list[dict[int, float]] = [{} for _ in terminal]
    for a, b, capacity in edges:
        free[a][b] = free[a].get(b, 0.0) + capacity
        free[b][a] = free[b].get(a, 0.0) + capacity
    settled = [False] * len(terminal)
    for source in range(len(terminal)):
        while supply[source] > 1e-9 and not settled[source]:
            came, queue, end = {source: source}, deque([source]), None
            while queue:
                node = queue.popleft()
                if demand[node] > 1e-9:
                    end = node
                    break
                for other, capacity in free[node].items():
                    if capacity > 1e-9 and other not in came and not settled[other]:
                        came[other] = node
                        queue.append(other)
            if end is None:
                for node in came:
                    settled[node] = True
                break
            path = [end]
            while path[-1] != source:
                path.append(came[path[-1]])
            pushed = min([supply[source], demand[end], *(free[a][b] for b, a in zip(path, path[1:]))])
            supply[source] -= pushed
            demand[end] -= pushed
            for b, a in zip(path, path[1:]):
                free[a][b] -= pushed
                free[b][a] += pushed
    return settled


def main_text(page: str | None) -> str:
    """The page's content blocks, joined by blank lines; empty where there are none."""
    if not page:
        return ""
    found = blocks(page)
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, NEXT_BLOCK))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    kept = content_side(scores(found), edges)
    return "\n\n".join(block.text for block, keep in zip(found, kept) if keep)


def extracted(page: Column) -> Column:
    """Main text of every page, computed in batches on the executors."""

    @F.arrow_udf("string")
    def apply(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return apply(page)


def extract_main_text(df: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every page.

    A null or empty page and one without content have the empty text.  Repeated
    rows get equal answers; an empty table gives an empty result.  Input columns
    named like an added one are replaced.
    """
    limit_batches(df.sparkSession)
    return df.withColumn("_text", extracted(F.col(page))).select(
        *(F.col(f"`{c}`") for c in carried(df, ["text", "n_chars", "_text"])),
        F.col("_text").alias("text"),
        F.char_length("_text").cast("long").alias("n_chars"),
    )
