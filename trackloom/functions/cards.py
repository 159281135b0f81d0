"""Extract train cards from rendered HTML.

A card's train number and link may be in an ancestor element. Resolving that requires tracking tag nesting, which
Spark's string functions cannot do, so this step parses the HTML in Python using an Arrow UDF.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser
from io import StringIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Text patterns that identify a card element, its train number and its detail link.
CARD_MARKER = "Train No"
CARD_NUMBER_PATTERN = re.compile(r"Train\s+No:\s*([0-9]+)", re.IGNORECASE)
DETAIL_LINK_PATTERN = re.compile("Detail|Schedule|Train")

_CONTAINER_TAGS = {"div", "section"}
_HIDDEN_TAGS = {"script", "style"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote dd div dl dt fieldset footer form h1 h2 h3 h4 h5 h6 header hr li main "
    "nav ol p pre section table ul".split()
)
_TEXT_BREAK_TAGS = _BLOCK_TAGS | {"br", "tr", "td", "th"}

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _TEXT_BREAK_TAGS),
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dd": ({"dd", "dt"}, {"dl", "table"}),
    "dt": ({"dd", "dt"}, {"dl", "table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(eq=False)
class _Element:
    """An HTML element with its offset ranges into the page's text and link list."""

    tag: str
    container: _Element | None
    href: str | None
    text_from: int
    links_from: int
    text_to: int | None = None
    links_to: int | None = None
    has_text: bool = False
    is_card: bool = False


class _PageParser(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements: list[_Element] = []
        self.links: list[_Element] = []
        self._open: list[_Element] = []
        self._open_depths: dict[str, list[int]] = defaultdict(list)
        self._text = StringIO()
        self._unfinished_text: list[str] = []
        self.feed(html)
        self.close()
        self._end_text()
        self._close_from(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_text()
        if tag in _BLOCK_TAGS:
            self._close_nearest({"p"}, _TEXT_BREAK_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if tag in _TEXT_BREAK_TAGS:
            self._text.write("\n")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1] if self._open else None
        container = parent and (
            parent if parent.tag in _CONTAINER_TAGS else parent.container
        )
        href = next((value or "" for name, value in attrs if name == "href"), None)
        element = _Element(
            tag, container, href, self._text.tell(), len(self.links) + (tag == "a")
        )
        self.elements.append(element)
        self._open_depths[tag].append(len(self._open))
        self._open.append(element)
        if tag == "a":
            self.links.append(element)

    # Browsers treat a self-closing tag such as <div/> as a start tag.
    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        self._end_text()
        self._close_nearest({tag}, set())
        if tag in _TEXT_BREAK_TAGS:
            self._text.write("\n")

    def handle_data(self, data: str) -> None:
        self._unfinished_text.append(data)

    def handle_comment(self, data: str) -> None:
        self._end_text()

    def searcher(self, pattern: re.Pattern) -> Callable[[_Element], re.Match | None]:
        """Return a function that finds the first match in an element's text. The page is scanned only once."""
        text = self._text.getvalue()
        starts = [*(match.start() for match in pattern.finditer(text)), len(text)]
        return lambda element: pattern.match(
            text, starts[bisect_left(starts, element.text_from)], element.text_to
        )

    def _end_text(self) -> None:
        text = "".join(self._unfinished_text)
        self._unfinished_text.clear()
        if text and self._open and self._open[-1].tag not in _HIDDEN_TAGS:
            self._text.write(text)
            parent = self._open[-1]
            if not parent.has_text:
                parent.has_text, parent.is_card = (
                    True,
                    CARD_MARKER in _collapse_whitespace(text),
                )

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        nearest_depth = self._deepest_open(tags)
        if nearest_depth >= 0 and nearest_depth > self._deepest_open(
            boundary_tags - tags
        ):
            self._close_from(nearest_depth)

    def _deepest_open(self, tags: set[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._open_depths[tag])),
            default=-1,
        )

    def _close_from(self, depth: int) -> None:
        for element in self._open[depth:]:
            element.text_to, element.links_to = self._text.tell(), len(self.links)
            self._open_depths[element.tag].pop()
        del self._open[depth:]


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())


def parse_cards(html: str | None) -> list[tuple[str, str | None]]:
    """Return (train_no, href) for each card in document order, skipping cards without a train number.

    A card is an element whose first direct text node contains "Train No". The train number and detail link are
    looked up in the card first, then in its container (the nearest div or section ancestor).
    """
    page = _PageParser(html or "")
    find_number = page.searcher(CARD_NUMBER_PATTERN)
    find_detail_keyword = page.searcher(DETAIL_LINK_PATTERN)
    link_indices = range(len(page.links))
    detail_link_indices = [
        index for index in link_indices if find_detail_keyword(page.links[index])
    ]

    def find_first_link(
        element: _Element | None, indices: list[int] | range
    ) -> _Element | None:
        pos = bisect_left(indices, element.links_from) if element else len(indices)
        return (
            page.links[indices[pos]]
            if pos < len(indices) and indices[pos] < element.links_to
            else None
        )

    cards = []
    for card in page.elements:
        if card.is_card and (
            match := find_number(card)
            or (card.container and find_number(card.container))
        ):
            link = find_first_link(card, detail_link_indices) or find_first_link(
                card.container, link_indices
            )
            cards.append((match[1], link and link.href))
    return cards


def extract_cards(html: Column | str) -> Column:
    """Apply :func:`parse_cards` to an HTML column, returning an array of (train_no, href) structs."""

    @arrow_udf("array<struct<train_no:string,href:string>>")
    def parse_cards_udf(pages: pa.Array) -> pa.Array:
        card_type = pa.struct([("train_no", pa.string()), ("href", pa.string())])
        return pa.array(
            [parse_cards(page.as_py()) for page in pages], pa.list_(card_type)
        )

    return parse_cards_udf(html)
