"""Parse possibly malformed HTML into blocks of visible text, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by layout and parsing behavior.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s "
    "samp select small span strike strong sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
UNNAMED_TAGS = INLINE_TAGS | SUBHEADING_TAGS | {"html", "body", "h1"}
SENTENCE_ENDS = ".!?。"

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names like "has-sidebar" and "tag-social" are modifiers and do not identify the element's role.
DESCRIPTIVE_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A node in the HTML element tree.

    ``names`` holds the words of each name in its ``NAMING_ATTRIBUTES``. ``length`` counts text characters, and
    ``prose`` counts those outside links.
    """

    tag: str
    parent: Element | None = None
    depth: int = 0
    names: tuple[frozenset[str], ...] = ()
    is_hidden: bool = False
    in_link: bool = False
    has_title: bool = False
    first_block: Block | None = None
    first_running_text: Block | None = None
    length: int = 0
    prose: float = 0.0
    box: Element | None = None

    @property
    def has_running_text(self) -> bool:
        return self.first_running_text is not None

    def ancestors(self) -> Iterator[Element]:
        element = self
        while element := element.parent:
            yield element


@dataclass(frozen=True)
class Block:
    """Whitespace-normalized text, its block-level element, and its tree distance (``steps``) from the previous block."""

    text: str
    linked_share: float
    element: Element
    steps: int

    @property
    def prose(self) -> float:
        return len(self.text) * (1 - self.linked_share)


class Page(NamedTuple):
    """A page's blocks and the elements that contain them, both in document order. The first element is the root."""

    blocks: list[Block]
    elements: list[Element]


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(
        tag, parent, parent.depth + (tag not in INLINE_TAGS), in_link=parent.in_link
    )
    element.box = parent.box if tag in INLINE_TAGS else element
    element.is_hidden = parent.is_hidden or tag in INVISIBLE_TAGS
    if attributes:
        values = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        element.is_hidden |= "hidden" in values or bool(
            HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        )
        element.in_link |= "href" in values
        if tag not in UNNAMED_TAGS:
            names = DESCRIPTIVE_NAME_PATTERN.sub(
                "", " ".join(values.get(name, "") for name in NAMING_ATTRIBUTES)
            )
            element.names = tuple(
                frozenset(map(str.lower, NAME_WORD_PATTERN.findall(name)))
                for name in names.split()
            )
    return element


def _record_first_block(block: Block, field: str) -> None:
    """Set ``field`` to ``block`` on each enclosing element where it is not yet set."""
    element = block.element
    while element and not getattr(element, field):
        setattr(element, field, block)
        element = element.parent


class _BlockParser:
    """Builds text blocks from a stream of start tags, end tags and text."""

    def __init__(self) -> None:
        self.current = Element("")
        self.current.box = self.current
        self.elements, self.blocks = [self.current], []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._shallowest = 0

    def add_text(self, raw_text: str) -> None:
        if not self.current.is_hidden:
            self._pieces.append(_unescape_html(raw_text))
            self._linked += len(self._pieces[-1].strip()) * self.current.in_link

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            box = self.current.box
            link_density = min(1.0, self._linked / len(text))
            prev_depth = self.blocks[-1].element.depth if self.blocks else 0
            self.blocks.append(
                block := Block(
                    text,
                    link_density,
                    box,
                    prev_depth + box.depth - 2 * self._shallowest,
                )
            )
            box.length += len(text)
            box.prose += block.prose
            box.has_title |= box.tag == "h1"
            _record_first_block(block, "first_block")
            if box.tag == "p" or (text[-1] in SENTENCE_ENDS and box.tag != "h1"):
                _record_first_block(block, "first_running_text")
            self._shallowest = box.depth
        self._pieces, self._linked = [], 0

    def _is_in_flow(self) -> bool:
        """Return whether a block-level start tag here ends the current block.

        It never does inside SVG. In other hidden content it does only if it implicitly closes a paragraph.
        """
        return not self._open_tags["svg"] and (
            not self.current.is_hidden or self.current.box.tag == "p"
        )

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag not in INLINE_TAGS and self._is_in_flow():
            self.end_block()
            if self.current.box.tag == "p":
                self.close("p")
            if tag in SIBLING_CLOSED_TAGS and self.current.box.tag == tag:
                self.close(tag)
        if (
            tag not in VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self.current = _create_element(tag, attributes, self.current)
            self.elements.append(self.current)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its open descendants. Unmatched end tags are ignored."""
        while self._open_tags[tag]:
            element = self.current
            if element.box is element:
                if tag in INLINE_TAGS and not element.is_hidden and not element.in_link:
                    return
                if not element.is_hidden:
                    self.end_block()
            self._open_tags[element.tag] -= 1
            self.current = element.parent
            self._shallowest = min(self._shallowest, self.current.depth)
            if element.tag == tag:
                return


def _unescape_html(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text))


def parse_page(html: str) -> Page:
    """Parse ``html`` into text blocks in document order, decoding character references. Runs in linear time."""
    parser, position = _BlockParser(), 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position, (closing_slash, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in RAW_TEXT_END_PATTERNS:
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            parser.start(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    root, *descendants = parser.elements
    non_empty = [element for element in descendants if element.first_block]
    for element in reversed(non_empty):
        element.parent.length += element.length
        element.parent.prose += element.prose
        element.parent.has_title |= element.has_title
    return Page(parser.blocks, [root, *non_empty])
