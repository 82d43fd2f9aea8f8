"""Parse HTML into an element tree and a list of text blocks, with browser-like error tolerance.

Parsing is iterative and runs in linear time, even for deeply nested or malformed markup.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# HTML tags grouped by their effect on text: block tags start a new block, and void tags have no content.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open tags that it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dd", "dt"],
    "dd": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea)(?=[\s>]) [^>]*+ (?<!/) .*? (?:</(?P=raw)[^>]*+>?|\Z)
           | (?P<end>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with fields for the subtree totals that are accumulated during scoring."""

    tag: str
    attributes: str
    parent: "Element | None"
    depth: int = 0
    in_link: bool = False
    box: "Element | None" = None
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        """The fraction of the element's text that is inside links."""
        return self.link_chars / max(self.chars, 1)


TextRun = tuple[Element, str]


class PageTree:
    """A parsed HTML page.

    ``elements`` is in document order, parents first. Each entry in ``blocks`` holds the text runs between two
    block boundaries. An element's ``box`` is itself if block-level, otherwise its nearest block-level ancestor.
    """

    def __init__(self, page: str):
        root = Element("", "", None)
        root.box = root
        self.elements, self.blocks = [root], []
        self._current = root
        self._open = defaultdict(list)
        self._runs: list[TextRun] = []
        self._after_break = False

        position = 0
        for match in _MARKUP.finditer(page):
            if position < match.start():
                self._add_text(page[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(page[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
        self._runs.append((self._current, text))
        self._after_break = self._after_break and text.isspace()

    def _end_block(self) -> None:
        if self._runs:
            self.blocks.append(self._runs)
        self._runs, self._after_break = [], False

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            for implied_end_tag in ["p", *_IMPLIED_END_TAGS.get(tag, ())]:
                if self._current.box.tag == implied_end_tag:
                    self._close(self._current.box)
        elif tag == "br":
            # Treat a single <br> as whitespace and a second consecutive one as a paragraph break.
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (tag != "a" and attributes.endswith("/")):
            return
        parent = self._current
        is_link = tag == "a" and "href" in attributes.lower()
        self._current = element = Element(
            tag, attributes, parent, parent.depth + 1, parent.in_link or is_link
        )
        element.box = element if tag in _BLOCK_TAGS else parent.box
        self.elements.append(element)
        self._open[tag].append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open[tag]:
            self._close(self._open[tag][-1])

    def _close(self, element: Element) -> None:
        """Close an element and all of its open descendants."""
        if self._current.box.depth > element.depth:
            self._end_block()
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent
