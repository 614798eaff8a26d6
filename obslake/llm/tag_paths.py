"""Parse HTML, including malformed markup, into text nodes and their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by their HTML parsing rules.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open blocks that each start tag implicitly closes, in addition to `p`, which any block closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}

# Tags and class, id or role keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Words that mark a modifier class, such as "has-sidebar", which does not identify the element itself.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of block elements and their classes from the page root, with statistics for the text at that path."""

    parent: TagPath | None = None
    tag: str = "body"
    is_furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    blocks: int = 0
    last_block: int = -1
    characters: int = 0
    link_characters: int = 0
    punctuation: int = 0


class TextNode(NamedTuple):
    """A span of text. Nodes with the same `block` number form one paragraph, heading or cell."""

    path: TagPath
    block: int
    in_link: bool
    text: str


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with the `position` of its start tag and the range of text nodes it contains."""

    tag: str
    path: TagPath
    nearest_block: str = ""
    parent: Element | None = None
    position: int | None = None
    first_node: int = 0
    end_node: int | None = None


class Page:
    """A parsed HTML page: `nodes` in document order, `paths` with parents first, and `titles` (the `h1` elements).

    If `main_at` is given, the element at that offset is treated as the page's only `main`. Parsing time is linear
    in the page length, regardless of nesting depth.
    """

    def __init__(self, html: str, main_at: int | None = None) -> None:
        self.nodes: list[TextNode] = []
        self.paths = [TagPath()]
        self.titles: list[Element] = []
        self._main_at = main_at
        self._children: dict[tuple, TagPath] = {}
        self._stack = [Element("", self.paths[0])]
        self._open: Counter[str] = Counter()
        self._block = 0

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag:
                self._start(tag, attributes, markup.start())
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
        if text:
            self.nodes.append(
                TextNode(self._stack[-1].path, self._block, self._open["a"] > 0, text)
            )

    def _start(self, tag: str, attributes: str, position: int) -> None:
        is_block = tag in _BLOCK_TAGS
        self._block += is_block or tag in ("br", "hr")
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        if tag == "a":
            self._end(tag)
        while is_block and (
            (open_tag := self._stack[-1].nearest_block) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end(open_tag)

        parent = self._stack[-1]
        path = parent.path
        label, is_boilerplate, is_header = _classify_element(tag, attributes)
        if is_block or is_boilerplate:
            is_main = (
                tag == "main" if self._main_at is None else position == self._main_at
            )
            # A header inside the article contains its title, while a nested article is a comment or a teaser.
            is_boilerplate |= is_header and not (path.in_article or path.in_main)
            is_boilerplate |= path.is_furniture or (
                tag == "article" and path.in_article
            )
            # Never treat `main` as boilerplate: some pages wrap everything in a form.
            path = self._child(
                path, tag, label, is_boilerplate and not is_main, is_main
            )
        elif tag != "a" and not self._open[tag]:
            return
        element = Element(
            tag,
            path,
            tag if is_block else parent.nearest_block,
            parent,
            position,
            len(self.nodes),
        )
        self._stack.append(element)
        self._open[tag] += 1
        if tag == "h1":
            self.titles.append(element)

    def _end(self, tag: str) -> None:
        self._block += tag in _BLOCK_TAGS
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            element = self._stack.pop()
            element.end_node = len(self.nodes)
            self._open[element.tag] -= 1

    def _child(
        self, parent: TagPath, tag: str, label: str, is_boilerplate: bool, is_main: bool
    ) -> TagPath:
        key = (parent, tag, label, is_boilerplate, is_main)
        if key not in self._children:
            in_main = parent.in_main or is_main
            in_article = parent.in_article or (
                tag == "article" and (in_main or self._main_at is None)
            )
            self._children[key] = TagPath(
                parent, tag, is_boilerplate, in_article, in_main
            )
            self.paths.append(self._children[key])
        return self._children[key]


@lru_cache(maxsize=256)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label (class, id and role without digits), hidden-or-boilerplate flag and header flag."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words: set[str] = set()
    # Skip keyword matching for these tags: their classes describe the whole page, and a heading's id describes its topic.
    if tag not in ("html", "body", "main") and tag not in HEADINGS:
        for identifier in identifiers.split():
            parts = {
                part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", identifier)
            }
            words |= parts if parts.isdisjoint(_MODIFIER_WORDS) else set()
    is_hidden = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).lower().replace(" ", "")
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    return (
        re.sub(r"\d+", "", identifiers),
        is_boilerplate,
        tag == "header" or "header" in words,
    )
