"""A lenient, non-recursive HTML parser that runs in linear time, even on large or malformed pages."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Tags grouped by how the HTML standard treats them.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Open blocks that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICIT_END_TAGS |= {"tr": {"tr", "td", "th"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# Overlong numeric character references are truncated because Python rejects integer strings with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element and the character count of its direct text content.

    ``block`` is the index of the nearest block ancestor, or the element's own index if it is a block.
    """

    __slots__ = ("number", "tag", "attributes", "parent", "block", "characters")

    def __init__(self, index: int, tag: str, attributes: str, parent: Element | None):
        self.number = index
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.characters = 0
        self.block = index if tag in BLOCK_TAGS else parent.block


class Page:
    """A parsed page, with its ``elements`` in preorder starting at the body and its text ``runs`` in document order.

    Each run is an (element index, text) pair with character references decoded. Block boundaries and line breaks are
    single-space runs with index -1. Comments, scripts, styles and the title are excluded.
    """

    def __init__(self, html: str):
        self.elements = [Element(0, "body", "", None)]
        self.runs: list[tuple[int, str]] = []
        self._current = self.elements[0]
        self._open = Counter()
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in BLOCK_TAGS or tag == "br":
                self.runs.append((-1, " "))
            if tag in ("", "html", "head", "body"):
                continue
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).end()
            else:
                self._start(tag, attributes)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._current.characters += len(text.strip())
        self.runs.append((self._current.number, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                block := self.elements[self._current.block]
            ).tag == "p" or block.tag in _IMPLICIT_END_TAGS.get(tag, ()):
                self._close_through(block.tag)
        elif tag == "a":
            self._end(tag)
        element = Element(len(self.elements), tag, attributes, self._current)
        self.elements.append(element)
        if tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._current = element
            self._open[self._scope(element)] += 1

    def _end(self, tag: str) -> None:
        block = self.elements[self._current.block]
        if tag in HEADING_TAGS and block.tag in HEADING_TAGS:
            tag = block.tag
        if self._open[tag if tag in BLOCK_TAGS else (tag, block.number)]:
            self._close_through(tag)
        elif block.tag == "p" and self._open[tag, block.parent.block]:
            self._close_through(tag)

    def _close_through(self, tag: str) -> None:
        while True:
            closed_element, self._current = self._current, self._current.parent
            self._open[self._scope(closed_element)] -= 1
            if closed_element.tag == tag:
                return

    @staticmethod
    def _scope(element: Element) -> str | tuple[str, int]:
        """Return the key that matches an end tag to this element. Inline tags are scoped to their enclosing block."""
        return (
            element.tag if element.tag in BLOCK_TAGS else (element.tag, element.block)
        )
