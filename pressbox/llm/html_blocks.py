"""Parse an HTML page into blocks of visible text and track their enclosing elements.

The parser tolerates unclosed, unmatched and truncated tags, and runs in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML elements that delimit a text block.
_BLOCK_LEVEL_TAGS = HEADING_TAGS.union(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements with no content, with raw text content, and with no visible prose, respectively.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps elements whose end tag may be omitted to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "p": _BLOCK_LEVEL_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
}

_MARKUP_RE = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_RAW_TEXT_END_RES = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Matches overlong decimal character references, which can make ``unescape`` raise an error.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's blocks from ``start`` to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    start: int = 0
    end: int = 0
    hidden: bool = False
    in_link: bool = False


@dataclass
class Block:
    """A text block, with the ``tag`` and ``parent`` of its enclosing block-level element."""

    text: str
    link_density: float
    tag: str
    parent: Element


class Page:
    """A parsed page with text ``blocks`` and block-level ``elements``, both in document order."""

    def __init__(self, html: str):
        root = Element("", {})
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [root]
        self._open_boxes = [root, root]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_texts: list[str] = []
        prev_was_br = False
        for text, is_end_tag, tag, raw_attributes in _tokenize_html(html):
            if text and not self._open[-1].hidden:
                self._add(text)
            if tag == "br":
                # A single <br> is whitespace; two consecutive ones start a new paragraph.
                if prev_was_br and not text.strip():
                    self._end_block()
                self._texts.append(" ")
            elif is_end_tag:
                self._close(tag)
            elif tag:
                self._begin(tag, raw_attributes)
            prev_was_br = tag == "br"
        self._end_block()
        for element in self._open:
            element.end = len(self.blocks)

    def _add(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
        self._texts.append(text)
        if self._open[-1].in_link:
            self._link_texts.append(text)

    def _begin(self, tag: str, raw_attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open_boxes[-1].tag, ()):
            self._close(self._open_boxes[-1].tag)
        if tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._close(self._open[-1].tag)
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        if tag in _VOID_TAGS or (
            tag in _NON_TEXT_TAGS and raw_attributes.endswith("/")
        ):
            return
        matches = _ATTRIBUTE_RE.findall(raw_attributes) if raw_attributes else ()
        attributes = {k.lower(): v.strip("\"'") for k, v in matches}
        parent = self._open[-1]
        hidden = parent.hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element = Element(
            tag, attributes, len(self.blocks), hidden=hidden, in_link=in_link
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_LEVEL_TAGS:
            self._open_boxes.append(element)
            self.elements.append(element)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            element = self._open.pop()
            element.end = len(self.blocks)
            self._open_tags[element.tag] -= 1
            if element is self._open_boxes[-1]:
                self._end_block()
                self._open_boxes.pop().end = len(self.blocks)
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if words := "".join(self._texts).split():
            text = " ".join(words)
            link_chars = sum(map(len, "".join(self._link_texts).split()))
            parent, element = self._open_boxes[-2:]
            self.blocks.append(
                Block(
                    text, link_chars / (len(text) - len(words) + 1), element.tag, parent
                )
            )
        self._texts.clear()
        self._link_texts.clear()


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, tag, raw_attributes)`` for each text run and the tag after it.

    Comments, declarations and raw text elements such as scripts have an empty tag name.
    """
    pos = 1 if html.startswith("\ufeff") else 0
    while markup := _MARKUP_RE.search(html, pos):
        text = html[pos : markup.start()]
        pos = markup.end()
        end_slash, tag, raw_attributes = markup.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END_RES and not end_slash:
            tag, pos = "", (
                pos
                if raw_attributes.endswith("/")
                else _RAW_TEXT_END_RES[tag].search(html, pos).end()
            )
        yield text, bool(end_slash), tag, raw_attributes
    yield html[pos:], False, "", ""


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(
        style and _HIDDEN_STYLE_RE.search(style.lower())
    )
