"""Parse possibly malformed HTML into an element tree and its leaf text blocks.

The parser makes a single, non-recursive pass over the tags in linear time. Missing end tags are
inferred using an approximation of browser rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)

# Inline tags do not split a text block, void tags have no content, and ignored tags carry no
# information about the text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = _VOID_TAGS | {"html", "head", "body"}

# Open elements that a start tag implicitly closes, innermost first. By default, a block-level tag
# closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dd", "dt"),
    "dd": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
    "a": ("a",),
    **dict.fromkeys(["button", "label", "select", "svg"], ()),
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``parent`` is an index into the page's element list, where 0 is the root."""

    tag: str
    attributes: str
    parent: int


@dataclass(slots=True)
class Block:
    """Text between block-level tags, with the index of the element holding its longest fragment."""

    text: str
    element: int
    link_share: float


def is_inline(tag: str) -> bool:
    """Return whether the tag is inline, meaning it does not split a text block."""
    return tag in _INLINE_TAGS


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents before children) and its text blocks in document order.

    Character references are decoded and whitespace is collapsed. Scripts, styles and other
    elements whose content is not rendered as text are skipped.
    """
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
            if tag == "br":
                builder.add_text(" ")
            elif closing:
                builder.close(tag)
            else:
                builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("body", "", 0)]
        self.blocks: list[Block] = []
        self._stack = [0]
        self._block_depths = [0]
        self._depths_by_tag: dict[str, list[int]] = defaultdict(list)
        self._texts: list[tuple[str, int, bool]] = []

    def add_text(self, text: str) -> None:
        self._texts.append(
            (unescape(text), self._stack[-1], bool(self._depths_by_tag["a"]))
        )

    def end_block(self) -> None:
        if not self._texts:
            return
        fragments, self._texts = self._texts, []
        if text := " ".join("".join([part for part, _, _ in fragments]).split()):
            sizes = [
                (len(part.strip()), element, is_link)
                for part, element, is_link in fragments
            ]
            link_chars = sum(size for size, _, is_link in sizes if is_link)
            self.blocks.append(
                Block(text, max(sizes)[1], min(link_chars / len(text), 1.0))
            )

    def open(self, tag: str, attributes: str) -> None:
        inline = tag in _INLINE_TAGS
        if not inline:
            self.end_block()
        for end_tag in _IMPLIED_END_TAGS.get(tag, () if inline else ("p",)):
            self._close_in_block(end_tag)
        if (
            tag == "hr"
            or (tag == "svg" or inline)
            and attributes.endswith((" /", '"/', "'/"))
        ):
            return
        self._depths_by_tag[tag].append(len(self._stack))
        if not inline:
            self._block_depths.append(len(self._stack))
        self.elements.append(Element(tag, attributes, self._stack[-1]))
        self._stack.append(len(self.elements) - 1)

    def close(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._close_in_block(tag)
            return
        self.end_block()
        if depths := self._depths_by_tag[tag]:
            self._unwind(depths[-1])

    def _close_in_block(self, tag: str) -> None:
        """Close the innermost ``tag`` unless another block-level element is open inside it."""
        depths = self._depths_by_tag[tag]
        if depths and depths[-1] >= self._block_depths[-1]:
            self._unwind(depths[-1])

    def _unwind(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths_by_tag[self.elements[self._stack.pop()].tag].pop()
        while self._block_depths[-1] >= depth:
            self._block_depths.pop()
