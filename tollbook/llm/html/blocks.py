"""Parse an HTML page into leaf blocks: the spans of visible text between block-level tags."""

import functools
import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from tollbook.llm.html.markup import BOILERPLATE_NAMES

PATH_BITS = 1024

# Tags grouped by how browsers render them: block-level, void (no content), or not rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

_NAMING_ATTRIBUTES = ("class", "id", "role")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A numeric character reference that may exceed Python's digit limit for int conversion.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{640,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the state it inherits from its ancestors.

    `path` is a bitset of the hashed tags and attribute tokens of the element and its ancestors. `box` is the nearest
    block-level ancestor. The element contains the blocks in the range `first:end`.
    """

    tag: str
    box: "Element | None" = None
    depth: int = 0
    path: int = 0
    first: int = 0
    end: float = math.inf
    in_article: bool = False
    in_boilerplate: bool = False
    in_link: bool = False
    unseen: bool = False

    @property
    def own_box(self) -> "Element":
        return self if self.tag in _BLOCK_TAGS else self.box


class Block(NamedTuple):
    """A span of text with its enclosing block-level element, tag path and link density."""

    text: str
    element: Element
    path: int
    linked: float


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, with character references decoded and whitespace collapsed.

    A single <br> is treated as whitespace, and two in a row end a block. Unclosed, unmatched and misnested tags are
    handled roughly as in a browser.
    """
    parser = _BlockParser()
    # Treat marked sections as comments, as browsers do. HTMLParser rejects the ones it does not recognize.
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.replace("<![", "<!")))
    parser.close()
    parser.end_block()
    return parser.blocks


@functools.lru_cache(maxsize=2**14)
def name_bits(name: str) -> int:
    """Hash a name to two tag-path bits: one for the full name and one for its prefix, which its variants share."""
    return (
        1 << zlib.crc32(name.encode()) % PATH_BITS
        | 1 << zlib.crc32(f"{name[:5]}*".encode()) % PATH_BITS
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("html")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._path = -1
        self._letters = self._linked_letters = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
            while (
                container := self._open[-1].own_box
            ).tag == "p" or container.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(container.tag)
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._enter(tag, _attribute_tokens(attrs) if attrs else [])

    def handle_endtag(self, tag: str) -> None:
        top = self._open[-1]
        if tag in _BLOCK_TAGS and not top.unseen:
            self.end_block()
        # An inline end tag does not close block-level elements that were opened inside it.
        if self._open_tags[tag] and (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or tag == "a"
            or top is not top.own_box
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        self._pieces.append(data)
        if num_chars := len(data.strip()):
            self._path &= element.path
            self._letters += num_chars
            self._linked_letters += num_chars * element.in_link
            self._after_break = False

    def end_block(self) -> None:
        if self._letters:
            text = " ".join("".join(self._pieces).split())
            container = self._open[-1].own_box
            path = self._path | name_bits(f">{container.tag}")
            self.blocks.append(
                Block(text, container, path, self._linked_letters / self._letters)
            )
        self._pieces, self._path, self._letters, self._linked_letters = [], -1, 0, 0

    def _break_line(self) -> None:
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _enter(self, tag: str, tokens: list[str]) -> None:
        parent = self._open[-1]
        path = parent.path | name_bits(f"<{tag}")
        for token in tokens:
            path |= name_bits(token)
        element = Element(
            tag,
            parent.own_box,
            parent.depth + (tag in _BLOCK_TAGS),
            path,
            len(self.blocks),
        )
        element.in_article = parent.in_article or tag == "article"
        element.in_boilerplate = (
            parent.in_boilerplate or not BOILERPLATE_NAMES.isdisjoint((tag, *tokens))
        )
        element.in_link = parent.in_link or tag == "a"
        element.unseen = parent.unseen or tag in _SKIPPED_TAGS
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with its open descendants."""
        while True:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self.end_block()
            element = self._open.pop()
            element.end = len(self.blocks)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return


def _attribute_tokens(attrs: list[tuple[str, str | None]]) -> list[str]:
    tokens = []
    for attribute, value in attrs:
        if attribute in _NAMING_ATTRIBUTES and value:
            tokens += map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", value)))
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE.search(value or "")
        ):
            tokens.append("hidden")
    return tokens
