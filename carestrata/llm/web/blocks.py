"""Parse an HTML page into text blocks, each with its tag path.

Pages are parsed in a single pass without recursion. Like a browser, the parser tolerates missing
or unmatched end tags and truncated markup.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by how they are parsed and rendered.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Tags that structure prose within a container instead of opening a new one.
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody thead tr ul".split()
)
# The open blocks that each start tag implicitly closes. Any block closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?:[!?]|/(?![a-z]))[^>]*+>?
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises an error when parsing integers with thousands of digits. No code point is that long.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False)
class TagPath:
    """The path of tags from the root to a block. ``names`` holds the last tag's class, id and role.

    Paragraphs in the same container share a path, while each container gets its own.
    """

    parent: "TagPath | None" = field(repr=False)
    tag: str
    names: str


class Block(NamedTuple):
    """A text block with its tag path, its full text, and its text excluding links."""

    path: TagPath
    text: str
    unlinked: str


class _Element(NamedTuple):
    tag: str
    path: TagPath
    in_link: bool
    unseen: bool


class Page:
    """A parsed page: ``title``, visible ``blocks`` in document order, and ``paths``, parents first.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """

    def __init__(self, html: str):
        root = TagPath(None, "", "")
        self.title = ""
        self.blocks: list[Block] = []
        self.paths = [root]
        self._prose_paths: dict[tuple, TagPath] = {}
        self._open = [_Element("", root, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, bool]] = []
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["slash"] and tag != "br":
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not markup["attributes"].endswith("/"):
                end_tag = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[position : end_tag.start()]).split()
                    )
                position = end_tag.end()
            elif tag and tag not in _DOCUMENT_TAGS:
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            self._pieces.append((_decode_entities(text), self._open[-1].in_link))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            self._add_text(" " if tag in ("br", "hr") else "")
            return
        names, hidden = _parse_attributes(attributes) if attributes else ("", False)
        if tag == "a":
            self._end("a")
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        path = self._start_block(tag, names) if is_block else self._open[-1].path
        parent = self._open[-1]
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(
            _Element(
                tag, path, in_link, parent.unseen or hidden or tag in _NON_TEXT_TAGS
            )
        )
        self._open_tags[tag] += 1

    def _start_block(self, tag: str, names: str) -> TagPath:
        self._end_block()
        while self._open[-1].path.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._end(self._open[-1].path.tag)
        path_key = (self._open[-1].path, tag, names)
        if path_key in self._prose_paths:
            return self._prose_paths[path_key]
        self.paths.append(TagPath(*path_key))
        if tag in PROSE_TAGS:
            self._prose_paths[path_key] = self.paths[-1]
        return self.paths[-1]

    def _end(self, tag: str) -> None:
        if tag == "p":
            self._end_block()
        while self._open_tags[tag]:
            element, parent = self._open[-1], self._open[-2]
            if element.path is not parent.path:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                break

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(fragment for fragment, _ in self._pieces).split()):
            unlinked_fragments = [
                fragment for fragment, in_link in self._pieces if not in_link
            ]
            has_no_links = len(unlinked_fragments) == len(self._pieces)
            unlinked_text = (
                text if has_no_links else " ".join("".join(unlinked_fragments).split())
            )
            self.blocks.append(Block(self._open[-1].path, text, unlinked_text))
        self._pieces.clear()


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role as one string, and whether the element is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return names, hidden or values.get("aria-hidden") == "true"
