"""Main text of web pages.

A page's parser events become lines of text, one per block. Lines rich in text
and poor in tags, after smoothing over their neighbours, mark where the
content is; the text is that of the element around them, without the blocks
that are known to be navigation, notices, adverts, forms or comments.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var img wbr".split()
)
# Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header"
    " hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
# Elements whose start ends an open one of the same list, and the elements that such an end does not reach beyond.
CELLS, ROWS, ROW_GROUPS = {"td", "th"}, {"tr"}, {"thead", "tbody", "tfoot", "caption", "colgroup"}
ENDS_OPEN = (
    dict.fromkeys(ENDS_PARAGRAPH, ({"p"}, {"table", "caption", "td", "th", "button", "object", "template"}))
    | dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, {"table"}))
    | dict.fromkeys(ROWS, (CELLS | ROWS | {"caption", "colgroup"}, {"table"}))
    | dict.fromkeys(ROW_GROUPS, (CELLS | ROWS | ROW_GROUPS, {"table"}))
    | dict.fromkeys(["option", "optgroup"], ({"option"}, {"select"}))
)
ENDS_ITEM = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
# Elements that never hold article text.
LEFT_OUT = set(
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that mark a block as something else than the article.
LEFT_OUT_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo consent"
    " cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related"
    " replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# What a block has or lacks does not say what it is: has-sidebar, no-banner.
HAS_OR_LACKS = re.compile(r"\b(?:has|have|no|non|not|with|without)[-_]+[a-z]+")
SMOOTHING = np.exp(-0.5 * np.arange(-3, 4) ** 2 / 1.5**2)
# A form or a block with more than this share of the text-rich lines is not left out for what it is called.
WRAPPER_SHARE = 0.5


class Piece(NamedTuple):
    """Text between two tags, whether it is in a link, and the closest element around it that its name speaks against."""

    text: str
    linked: bool
    named: int


@dataclass
class Line:
    """Text of one block: its pieces, the block element and outermost article around them, and the tags in it."""

    pieces: list[Piece]
    block: int
    article: int
    tags: int = 0

    def size(self, linked: bool) -> int:
        """Characters inside or outside links."""
        return sum(len(piece.text.strip()) for piece in self.pieces if piece.linked == linked)


class Element(NamedTuple):
    """An open element. Others are given by their place among all of the page, 0 for none; each may be the element itself."""

    tag: str
    left_out: bool
    linked: bool
    block: int
    named: int
    article: int


class PageLines(HTMLParser):
    """Collects lines from a stream of parser events.

    Elements know what is closest around them, not all of it, so that pages
    with thousands of nested blocks take no longer than flat ones.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False, 0, 0, 0)]
        self.open_tags: Counter[str] = Counter()
        self.around: dict[int, int] = {}  # the block element around each block element
        self.named_around: dict[int, int] = {0: 0}
        self.articles: set[int] = set()
        self.lines: list[Line] = [Line([], 0, 0)]
        self.made = 0

    def _break(self) -> None:
        element = self.open[-1]
        if self.lines[-1].pieces:
            self.lines.append(Line([], element.block, element.article))
        else:
            self.lines[-1].block, self.lines[-1].article = element.block, element.article

    def _close(self, at: int) -> None:
        """End the open elements from the given one on."""
        self.open_tags.subtract(element.tag for element in self.open[at:])
        del self.open[at:]

    def _named(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the element's class, role or id names something else than an article.

        An id is often made from a heading (related-work). Headings' ids say
        nothing, and those of sections and of elements in an article count only
        if every word speaks against the element.
        """
        if tag in ("html", "body", "article", "main"):
            return False
        given = {k: HAS_OR_LACKS.sub("", (v or "").lower()) for k, v in attrs if k in ("class", "id", "role")}
        words = {k: set(re.split(r"[^a-z]+", v)) - {""} for k, v in given.items()}
        own = words.pop("id", set())
        topic = tag == "section" or self.open[-1].article or "section" in words.get("class", ())
        return (
            tag == "form"
            or any(not LEFT_OUT_WORDS.isdisjoint(w) for w in words.values())
            or tag not in HEADINGS and bool(own and own <= LEFT_OUT_WORDS if topic else own & LEFT_OUT_WORDS)
        )

    def _end_open(self, tag: str) -> None:
        """End the elements whose end tag may be omitted before ``tag``."""
        if any(self.open_tags[t] for t in ENDS_ITEM.get(tag, ())):
            for at in range(len(self.open) - 1, 0, -1):
                around = self.open[at].tag
                if around in ENDS_ITEM[tag]:
                    self._close(at)
                    break
                if around not in INLINE and around not in ("address", "div", "p"):
                    break
        ended, beyond = ENDS_OPEN.get(tag, ((), ()))
        outermost = len(self.open)
        for at in range(len(self.open) - 1, 0, -1) if any(self.open_tags[t] for t in ended) else ():
            if self.open[at].tag in ended:
                outermost = at
            elif self.open[at].tag in beyond:
                break
        self._close(outermost)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_open(tag)
        if tag not in VOID:
            self.made += 1
            _, left_out, linked, block, named, article = self.open[-1]
            left_out = left_out or tag in LEFT_OUT or (tag == "header" and not article)
            if self._named(tag, attrs):
                self.named_around[self.made] = named
                named = self.made
            if tag in ("article", "main"):
                self.articles.add(self.made)
                article = article or self.made
            if tag not in INLINE:
                self.around[self.made] = block
                block = self.made
            self.open.append(Element(tag, left_out, linked or tag == "a", block, named, article))
            self.open_tags[tag] += 1
        if tag not in INLINE:
            self._break()
        self.lines[-1].tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1) if self.open_tags[tag] else ():
            if self.open[at].tag == tag:
                self._close(at)
                break
            if tag in INLINE and self.open[at].tag not in INLINE:
                break
        if tag not in INLINE:
            self._break()

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.left_out:
            self.lines[-1].pieces.append(Piece(data, element.linked, element.named))


def text_rich(lines: list[Line]) -> np.ndarray:
    """Characters outside links of each text-rich line, 0 for the other lines.

    A line is rich by its own ratio of text to tags or by that of its
    neighbourhood. Short lines belong to a rich one if only lines of text, not
    of links, lie between them: an article's first and last words are often few.
    """
    sizes = np.array([line.size(linked=False) for line in lines], dtype=float)
    ratios = sizes / np.array([max(1, line.tags) for line in lines])
    smooth = np.convolve(ratios, SMOOTHING / SMOOTHING.sum(), mode="full")[3:-3]
    rich = np.maximum(ratios, smooth) >= min(smooth.mean(), smooth.std() or smooth.mean())
    text = sizes > [line.size(linked=True) for line in lines]
    run = np.cumsum(np.diff(text, prepend=False))
    return np.where(rich | text & np.isin(run, run[rich & text]), sizes, 0)


def with_text(lines: list[Line]) -> list[Line]:
    return [line for line in lines if any(piece.text.strip() for piece in line.pieces)]


def without_named(lines: list[Line], page: PageLines) -> list[Line]:
    """The lines without the text of forms and of blocks whose names speak against them.

    One that holds most of the page's text-rich lines is the page's content,
    whatever its name, unless an article element stands beside it.
    """
    if len(page.named_around) == 1:
        return lines
    mass: dict[int, int] = defaultdict(int)
    related: dict[int, set[int]] = defaultdict(set)
    rich = text_rich(lines)
    written = {line.article for line, size in zip(lines, rich, strict=True) if size} - {0}
    for line, size in zip(lines, rich, strict=True):
        for piece in line.pieces if size else ():
            mass[piece.named] += len(piece.text.strip()) * (not piece.linked)
            related[piece.named].add(line.article)
    for element in sorted(page.named_around, reverse=True):  # an element's number is above that of the elements around it
        mass[page.named_around[element]] += mass[element] if element else 0
        related[page.named_around[element]] |= related[element]
    kept = {0}
    for element in sorted(page.named_around):
        if page.named_around[element] in kept and mass[element] > WRAPPER_SHARE * rich.sum() and written <= related[element]:
            kept.add(element)
    for line in lines:
        line.pieces = [piece for piece in line.pieces if piece.named in kept]
    return with_text(lines)


def content_lines(lines: list[Line], page: PageLines) -> list[Line]:
    """The lines of the innermost element that leaves no text-rich line out."""
    mass: dict[int, float] = defaultdict(float)
    blocks: dict[int, int] = defaultdict(int)
    for line, size in zip(lines, text_rich(lines).tolist(), strict=True):
        mass[line.block] += size
        blocks[line.block] += 1
    for element in sorted(page.around, reverse=True):
        mass[page.around[element]] += mass[element]
        blocks[page.around[element]] += blocks[element]
    inside = 0
    for element in sorted(page.around):
        whole = mass[element] == mass[0] > 0 and (blocks[element] > 1 or element in page.articles)
        if whole and inside not in page.articles:
            inside = element
    within = {inside}
    for element in sorted(page.around):
        if page.around[element] in within:
            within.add(element)
    return [line for line in lines if line.block in within]


def main_text(html: str | None) -> str:
    """The article of one page, blocks joined by a space; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    lines = without_named(with_text(page.lines), page)
    if not lines:
        return ""
    return " ".join(" ".join("".join(piece.text for piece in line.pieces).split()) for line in content_lines(lines, page))


def extract_main_text(html: Column) -> Column:
    """Column of main texts of whole pages; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def of_pages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None).astype(object)

    return of_pages(html)
