"""Main text of web pages by the ratio of text to tags.

Parser events cut a page into blocks of text.  Blocks rich in text and poor in tags and links lie
close together in an article; smoothing their ratios along the page and parting them at a threshold
finds them, and the element that holds them is the content region.  Names in the markup (``sidebar``,
``comments``) only hint at side parts: a part with most of the page's text is never left out for its name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termweave.llm.text_batches import text_slices

#: Elements whose content is never main text.
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input label legend map menu nav noscript "
    "object option script select style svg template textarea title video".split()
)
#: Words in class, id or role that name parts beside the main text.
SIDE_PARTS = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|header|menu|modal|nav\w*|newsletter|notice|"
    r"pagination|popup|promo\w*|related(?=$|[_-](?:posts?|articles?|stories|links|content|items|news))|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)(?:$|[_-])",
    re.IGNORECASE,
)
#: Words that name what readers wrote, which may be longer than the article.
COMMENTS = re.compile(r"(?:^|[_-])(?:comments?|disqus|respond|replies)(?:$|[_-])", re.IGNORECASE)
#: Names that speak of a part without being it (no-sidebar), and the head of an article (post-header).
LAYOUT = re.compile(r"(?:^|[_-])(?:no|has|with|without)[_-]|^(?:article|content|entry|page|post|story)[_-]header$", re.IGNORECASE)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may hold a whole article.
REGIONS = frozenset("article body center div html main section table tbody td tr".split())
#: An open element of these ends when one of the named begins; an open paragraph ends at any block.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "p": BLOCKS}
#: Elements of running text.
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
#: The part of the rich text that an element must hold for the content region to lie inside it.
REGION_SHARE = 0.9
#: A block with this part of its text inside links is a menu.
LINKED_SHARE = 0.9

KERNEL = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)
KERNEL /= KERNEL.sum()


class Element(NamedTuple):
    """A block element: its tag, the number of the one around it, and what its names hint at."""

    tag: str
    parent: int
    side: bool
    comments: bool


class Block(NamedTuple):
    """A piece of text between block tags, with its number of tags and the characters inside links."""

    text: str
    tags: int
    linked: int
    element: int


class BlockReader(HTMLParser):
    """Collects text blocks and the tree of block elements around them; an element's number is greater than its parent's."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, False, False)]
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int]] = []  # tag, number of the block element that it is or stands in
        self.hidden = 0
        self.links = 0
        self.text: list[str] = []
        self.tags = 0
        self.linked = 0

    def _inside(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self.tags, self.linked, self._inside()))
        self.text, self.tags, self.linked = [], 0, 0

    def _close(self, count: int) -> None:
        for _ in range(count):
            tag, _ = self.open.pop()
            self.hidden -= tag in LEFT_OUT
            self.links -= tag == "a"

    def _close_before(self, tag: str) -> None:
        """Close what the beginning of a block ends without an end tag of its own."""
        while True:
            for depth, (name, _) in enumerate(reversed(self.open), 1):
                if name in BLOCKS:
                    break
            else:
                return
            if tag not in CLOSED_BY.get(name, ()):
                return
            self._close(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close_before(tag)
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        number = self._inside()
        if tag in BLOCKS:
            names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split() if not LAYOUT.search(n)]
            side = any(SIDE_PARTS.search(n) for n in names)
            self.elements.append(Element(tag, number, side, any(COMMENTS.search(n) for n in names)))
            number = len(self.elements) - 1
        self.open.append((tag, number))
        self.hidden += tag in LEFT_OUT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements end here

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self.tags += 1
        for depth, (name, _) in enumerate(reversed(self.open), 1):
            if name == tag:
                self._close(depth)
                return
            if name in BLOCKS and tag not in BLOCKS:
                return  # an inline element does not end the block inside it

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len("".join(data.split()))

    def finish(self) -> None:
        self.close()
        self._end_block()


def _sums(elements: list[Element], blocks: Iterable[Block]) -> list[int]:
    """Characters of the blocks in each element, those of the elements inside it included."""
    total = [0] * len(elements)
    for block in blocks:
        total[block.element] += len(block.text)
    for number in range(len(elements) - 1, 0, -1):
        total[elements[number].parent] += total[number]
    return total


def _within(elements: list[Element], chosen: set[int]) -> list[bool]:
    """Whether each element is one of the chosen or stands in one."""
    inside: list[bool] = []
    for number, element in enumerate(elements):
        inside.append(number in chosen or element.parent >= 0 and inside[element.parent])
    return inside


def _side_parts(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Which elements are beside the main text: by their names, unless those can only describe the page's layout.

    A side part holds at most half of the text; readers' comments may hold more, but not the title.
    """
    total = _sums(elements, blocks)
    titled = [e.tag in ("h1", "main") for e in elements]
    for number in range(len(elements) - 1, 0, -1):
        titled[elements[number].parent] |= titled[number]
    named = set()
    for number, element in enumerate(elements):
        if element.tag in ("html", "body", "main"):
            continue
        comments = element.comments and not titled[number] and total[number] < REGION_SHARE * total[0]
        if comments or element.side and element.tag != "article" and 2 * total[number] <= total[0]:
            named.add(number)
    return _within(elements, named)


def _region(elements: list[Element], rich: list[Block]) -> int:
    """The innermost element that holds nearly all rich text, or the article around it."""
    total = _sums(elements, rich)
    region = 0
    for number, element in enumerate(elements):
        if element.parent == region and element.tag in REGIONS and total[number] >= REGION_SHARE * total[0]:
            region = number
    around = region
    while around > 0 and elements[around].tag not in ("article", "main"):
        around = elements[around].parent
    return around if around > 0 else region


def main_text(html: str | None) -> str:
    """The blocks of the page's main text, joined by an empty line; empty if there are none.

    Blocks whose smoothed ratio of text to tags lies above the threshold are rich.  The content region is
    the innermost element that holds nearly all of their text, and every block in it counts, however short,
    unless it is a menu or a side part.  Where only the whole page holds them, the region reaches from the
    first to the last rich block and on over the paragraphs and headings next to them.
    """
    if not html:
        return ""
    reader = BlockReader()
    reader.feed(html)
    reader.finish()
    elements = reader.elements
    side = _side_parts(elements, reader.blocks)
    blocks = [b for b in reader.blocks if not side[b.element]]
    if not blocks:
        return ""
    ratios = np.array([max(0, len(b.text) - 2 * b.linked) / (1 + b.tags) for b in blocks])
    smooth = np.convolve(np.pad(ratios, len(KERNEL) // 2, mode="edge"), KERNEL, mode="valid")
    rich = np.flatnonzero(smooth >= _threshold(smooth))
    region = _region(elements, [blocks[i] for i in rich])
    headers = _within(elements, {n for n, e in enumerate(elements) if e.tag == "header"})
    marked = elements[region].tag in ("article", "main")

    def is_menu(block: Block) -> bool:
        return not marked and block.linked >= LINKED_SHARE * len(block.text.replace(" ", ""))

    if elements[region].tag not in ("html", "body"):
        inside = _within(elements, {region})
        # the title may stand above the element that holds the paragraphs
        above = [i for i in range(rich[0]) if elements[blocks[i].element].tag == "h1" and not inside[blocks[i].element]]
        title = {i for i in above[-1:] if not headers[blocks[i].element]}
        return "\n\n".join(b.text for i, b in enumerate(blocks) if i in title or inside[b.element] and not is_menu(b))
    first, last = int(rich[0]), int(rich[-1])
    while first > 0 and elements[blocks[first - 1].element].tag in PROSE:
        first -= 1
    while last + 1 < len(blocks) and elements[blocks[last + 1].element].tag in PROSE:
        last += 1
    return "\n\n".join(b.text for b in blocks[first : last + 1] if not is_menu(b) and not headers[b.element])


def _threshold(values: np.ndarray) -> float:
    """The mean of the centres of two clusters of the values."""
    low, high = float(values.min()), float(values.max())
    for _ in range(20):
        upper = values > (low + high) / 2
        if not upper.any() or upper.all():
            break
        new = float(values[~upper].mean()), float(values[upper].mean())
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2 if high > 3 * low + 1 else 0.0


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Pages with ``text``, the main text of the column ``html``, in its place (or of an existing ``text``).

    Null or empty pages give an empty text.
    """
    others = [c for c in pages.columns if c not in (html, "text")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html):
            texts = [main_text(page) for page in batch.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], [*others, "text"])

    fields = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in others)
    return pages.select(*(f"`{c}`" for c in others), f"`{html}`").mapInArrow(read, f"{fields}text string")


def page_text_report(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_main_text(pages.select("page_id", "url", "html")).selectExpr("page_id", "url", "text", "cast(length(text) as long) n_chars")
