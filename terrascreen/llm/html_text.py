"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped into lines, one for each block of the page. Lines of page
parts beside the main text (menus, footers, forms, comments and the like) are
left out, unless nothing else stands out and such a part holds most of the page. The lengths of the others are summed over a sliding window of
lines. The main text begins where these sums surge and ends where they dive and
no later text outweighs the gap. Short lines at its ends, such as a headline or
a closing word, are told from the page's own by the section they stand in.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.llm.tables import table

WINDOW = 3
#: Characters a line in the main text, on average over a window.
DENSE = 40
#: Elements inside so many others count as part of the last of them, as in browsers.
DEPTH = 512
#: Link texts over this share of a line's characters make it part of a menu.
LINKED = 0.7

#: Attributes up to the end of a tag. A quote that is never closed counts as any other character. No part is read twice,
#: so a page of unclosed tags takes no longer than others.
_REST = r"""(?:(?:[^<>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^<>]*+)"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object|select|math|audio|video|canvas)\b{_REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>{_REST})(?:>|(?=<)|\Z)|<[!?/][^<>]*+>?", re.S | re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
_NEVER = frozenset("nav footer aside form head button dialog menu fieldset".split())
#: Blocks that hold one piece of a text; the others group such pieces into sections.
_PIECES = frozenset("p h1 h2 h3 h4 h5 h6 hgroup header ul ol li dl dt dd pre blockquote address figure figcaption center".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Classes, ids and roles of page parts beside the main text. They count as whole names only.
_NOISE = frozenset(
    "ad ads advert adverts advertisement advertisements adsbygoogle banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies cookie-banner cookie-notice dialog disclaimer dropdown footer gdpr login main-menu main-nav masthead menu modal nav navbar "
    "navigation newsletter notice notices page-footer pager pagination popup promo promoted promotion related related-posts search share "
    "sharing sidebar signup site-footer site-header skip-link social social-links sponsor sponsored subscribe subscription toolbar widget".split())
#: Reader comments are left out however long they are.
_COMMENTS = frozenset("comment comments comments-area comment-list commentlist disqus disqus_thread replies responses".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: So many elements beside the main text are told apart around a line; what lies deeper belongs to the last of them.
_NESTED = 8
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


class Line(NamedTuple):
    """The text of one block."""

    text: str
    #: Characters in links outside articles.
    linked: int
    #: Numbers of the elements around it that count as beside the main text; negative ones hold reader comments or are hidden.
    beside: tuple[int, ...]
    headline: bool
    #: Numbers of the elements around the text, from the outermost; an article hides those inside it.
    around: tuple[int, ...]
    #: The element that groups this text with others, or 0 for the page itself.
    section: int
    article: bool


def lines(page: str) -> list[Line]:
    """The page's blocks in order."""
    out: list[Line] = []
    text: list[str] = []
    opened: list[tuple[str, tuple[int, ...], int]] = []  # open blocks, those around them beside the main text, and their numbers
    count: Counter[str] = Counter()  # open blocks by tag
    linked, in_link, article, number = 0, False, 0, 0

    def end_line() -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            around = [(t, n) for t, _, n in opened[:DEPTH] if t not in ("html", "body")]
            if article:
                around = around[: next((i for i, (t, _) in enumerate(around) if t == "article"), len(around)) + 1]
            section = next((n for t, n in reversed(around) if t not in _PIECES), 0)
            out.append(Line(line, 0 if article else linked, opened[-1][1] if opened else (), any(t == "h1" for t, _, _ in opened[-DEPTH:]),
                            tuple(n for _, n in around), section, article > 0))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            text.append(piece)
            linked += len(piece.strip()) * in_link

    at = 0
    for m in _TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        closing, rest = bool(m["close"]), m["rest"]
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not closing
        mark = 0 if closing else _beside(tag, rest, article > 0)
        if tag not in _BLOCKS and tag not in _NEVER and not mark:
            if closing and opened and opened[-1][0] == tag:
                end_line()
                count[opened.pop()[0]] -= 1
            continue
        end_line()
        if closing:
            if count[tag]:
                while (last := opened.pop()[0]) != tag:
                    count[last] -= 1
                count[tag] -= 1
            article -= tag == "article" and article > 0
        elif tag not in _EMPTY and not rest.endswith("/"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th") and opened and opened[-1][0] == tag:
                count[opened.pop()[0]] -= 1  # these end where the next one begins
            number += 1
            around = opened[-1][1] if opened else ()
            opened.append((tag, (*around, mark * number) if mark and len(around) < _NESTED else around, number))
            count[tag] += 1
            article += tag == "article"
    add(page[at:])
    end_line()
    return out


def _beside(tag: str, attributes: str, in_article: bool) -> int:
    """1 if an element lies beside the main text by its tag or names, -1 if it is hidden or holds reader comments, else 0."""
    if tag in ("html", "body", "main", "article") or tag in _HEADINGS:
        return 0
    names = {n for a, b, c in _NAMES.findall(attributes) for n in (a or b or c).lower().split()} if "=" in attributes else set()
    if not names.isdisjoint(_COMMENTS) or _HIDDEN.search(attributes):
        return -1
    # A header inside an article is its headline; any other is the page's own.
    return int(tag in _NEVER or tag == "header" and not in_article or not names.isdisjoint(_NOISE))


def _wrappers(every: list[Line]) -> set[int]:
    """Elements that seem to lie beside the main text, but hold most of the page's."""
    held: Counter[int] = Counter()
    for x in every:
        for n in x.beside:
            held[n] += len(x.text)
    total = sum(len(x.text) for x in every)
    return {n for n, size in held.items() if n > 0 and 2 * size > total}


def _stretch(sizes: list[int]) -> tuple[int, int]:
    """First line and end of the stretch whose window sums exceed those of sparse text by most; empty if none do."""
    best, start, end, excess, begin = 0, 0, 0, 0, 0
    for i in range(len(sizes)):
        if excess <= 0:
            excess, begin = 0, i
        excess += sum(sizes[max(0, i - WINDOW // 2) : i + WINDOW // 2 + 1]) - WINDOW * DENSE
        if excess > best:
            best, start, end = excess, begin, i + 1
    return start, end


def _sizes(found: list[Line]) -> list[int]:
    """Text lengths. Links make no text surge, but those inside it are part of it."""
    return [len(x.text) if x.linked <= LINKED * len(x.text) else 0 for x in found]


def main_text(page: str | None) -> str:
    """The lines between the surge and the dive of the text distribution, one per block."""
    every = lines(page or "")
    found = [x for x in every if not x.beside]
    sizes = _sizes(found)
    start, end = _stretch(sizes)
    if start == end and not any(x.article for x in found) and (wrappers := _wrappers(every)):
        more = [x for x in every if wrappers.issuperset(x.beside)]
        if any(_stretch(_sizes(more))):  # such as a form around the whole page
            found, sizes = more, _sizes(more)
            start, end = _stretch(sizes)
    if start == end:  # nothing stands out from the rest
        own = [x for x in found if x.article] or [x for x, n in zip(found, sizes, strict=True) if n]
        return "\n".join(x.text for x in own)
    wide = range(max(0, start - WINDOW // 2), min(len(found), end + WINDOW // 2))
    reached = [i for i in range(start, end) if sizes[i]] or [i for i in wide if sizes[i]]
    start, end = reached[0], reached[-1] + 1
    # A window reaches over the ends of the text, so the sections there must have enough text to surge by themselves.
    runs = [list(run) for _, run in groupby(range(start, end), lambda i: found[i].section)]
    large = [k for k, run in enumerate(runs) if sum(sizes[i] for i in run) > WINDOW * DENSE]
    if large:
        start, end = runs[large[0]][0], runs[large[-1]][-1] + 1
    # Sections of the text belong to it as a whole. Of one that is the whole page, only the neighbours up to other sections do.
    page_wide = set.intersection(*(set(x.around) for x in every)) - {x.section for x in every if x.article}
    shared = set.intersection(*(set(found[i].around) for i in range(start, end)))
    sections = ({found[i].section for i in range(start, end)} | {max(shared, default=0)}) - page_wide - {0}
    inside = [i for i, x in enumerate(found) if not sections.isdisjoint(x.around)]
    start, end = min([start, *inside]), max([end - 1, *inside]) + 1
    first, last = start, end
    while start and not found[start].headline and found[start - 1].section == found[start].section:
        start -= 1
    while end < len(found) and found[end].section == found[end - 1].section:
        end += 1
    start = next((i for i in range(start, max(start - WINDOW, 0) - 1, -1) if found[i].headline), start)
    return "\n".join(found[i].text for i in range(start, end) if sizes[i] or first <= i < last)


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to the columns ``page_id`` and ``url``.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by a line break. Null, empty and text-free pages give
    an empty text. Repeated rows are each returned; other columns are ignored.
    """
    def extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part[["page_id", "url"]].assign(text=[main_text(p) for p in part["page"]])

    rows = pages.select("page_id", "url", F.col(html_col).alias("page"))
    types = dict(rows.dtypes)
    return rows.mapInPandas(extract, f"page_id {types['page_id']}, url {types['url']}, text string")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every one of ``pages``."""
    return page_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
