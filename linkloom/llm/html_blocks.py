"""Split an HTML page into leaf blocks: the runs of text between block-level tags.

Like a browser, the parser tolerates missing and unmatched end tags. It never fails on malformed
input and runs in linear time regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Synthetic tag for text between blocks that has no element of its own.
LOOSE_TEXT = "#text"

_PARAGRAPH_TAGS = HEADINGS | {"p", "pre"}
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)

# Tags that do not create an element: HTML void tags, plus `html`, `head` and `body`.
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# Elements whose content is not parsed as markup, and elements whose content is not page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style textarea title".split()
}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

# Elements that a start tag implicitly closes, innermost first. Any block tag also closes a `<p>`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z][a-z])")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A DOM node, with its index in document order as `number`.

    `names` joins its class, id and role in lower case, with `adBox` normalised to `ad-box`.
    """

    tag: str
    names: str
    number: int
    parent: "Element | None"
    is_link: bool = False
    is_hidden: bool = False
    block: "Element | None" = None


@dataclass
class Block:
    """A run of whitespace-normalised text and its nearest enclosing block-level element."""

    text: str
    link_share: float
    element: Element
    follows_rule: bool


@dataclass
class Page:
    """A parsed page: its title, elements (parents before children) and blocks in document order."""

    title: str = ""
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, skipping scripts, styles, comments and hidden elements.

    A single `<br>` becomes a space; two consecutive ones end the block.
    """
    parser, pos = _PageParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            end = (
                markup
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            )
            if tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    _decode_entities(html[pos : end.start()]).split()
                )
            pos = end.end()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.page


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python rejects integer strings with
    thousands of digits.
    """
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _PageParser:
    def __init__(self):
        self._current = Element("body", "", 0, None)
        self._current.block = self._current
        self.page = Page(elements=[self._current])
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = self._after_rule = False

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._current.is_hidden:
            self._parts.append(text := _decode_entities(raw_text))
            self._after_break = self._after_break and text.isspace()
            if self._current.is_link:
                self._link_chars += len(text.strip())

    def end_block(self, is_followed: bool = False) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_density = min(self._link_chars / len(text), 1)
                element = self._holder(is_followed)
                self.page.blocks.append(
                    Block(text, link_density, element, self._after_rule)
                )
                self._after_rule = False
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "a" and self._current.tag == "a":
            self.close("a")
        elif tag in _BLOCK_TAGS:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.block.tag == implied_end_tag:
                    self.close(implied_end_tag)
            self.end_block(is_followed=True)
            self._after_rule |= tag == "hr"
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return

        parent = self._current
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        names = " ".join(
            attrs[name] for name in ("class", "id", "role") if name in attrs
        )
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        element = self._current = Element(
            tag,
            names and _CAMEL_CASE_BOUNDARY.sub("-", names).lower(),
            len(self.page.elements),
            parent,
            is_link=parent.is_link or (tag == "a" and "href" in attrs),
            is_hidden=parent.is_hidden or is_hidden or tag in _NON_TEXT_TAGS,
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        self.page.elements.append(element)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in HEADINGS and self._current.block.tag in HEADINGS:
            tag = self._current.block.tag
        target_open_count = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_open_count:
            if self._current.block is self._current:
                # An inline end tag does not close block elements opened inside it.
                if tag not in _BLOCK_TAGS and not self._current.is_hidden:
                    return
                self.end_block()
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def _holder(self, is_followed: bool) -> Element:
        """Return the element that contains the current text.

        As in a browser, text with sibling blocks is wrapped in an anonymous block element.
        """
        container = self._current.block
        blocks = self.page.blocks
        is_preceded = bool(blocks) and blocks[-1].element.number >= container.number
        if container.tag in _PARAGRAPH_TAGS or not (is_preceded or is_followed):
            return container
        wrapper = Element(LOOSE_TEXT, "", len(self.page.elements), container)
        wrapper.block = wrapper
        self.page.elements.append(wrapper)
        return wrapper

    def _break_line(self) -> None:
        if self._after_break:
            self.end_block(is_followed=True)
        self.add_text(" ")
        self._after_break = True
