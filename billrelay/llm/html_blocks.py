"""Parse an HTML page into text blocks, each with a root-to-leaf tag path.

A path segment is a block element with its class and id; layout containers that are unnamed or only numbered
are distinguished by position. The paths of a page form a tree in which all elements with the same path share a
node, so parsing takes linear time and space at any nesting depth. An inline element is part of its block's text.
It becomes the last segment of the block's path only if it is named and contains all of that text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main nav search section td".split()
)
_GENERIC_CONTAINER_TAGS = frozenset("div td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | set("caption tbody tfoot th thead tr".split())
    | set(
        "address blockquote dd dl dt figcaption figure hgroup legend li menu ol p pre summary table ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead"}}

_NUMBER = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class TagPath:
    """A path from the root, with the names of its last element and totals for the blocks that end there.

    ``names`` holds the classes, role and id. A section's id often repeats its heading and goes in ``anchor`` instead.
    """

    parent: TagPath | None = field(default=None, repr=False)
    tag: str = ""
    names: str = ""
    anchor: str = ""
    is_anonymous: bool = False
    blocks: int = 0
    characters: int = 0
    link_characters: int = 0
    punctuation: int = 0

    @property
    def is_container(self) -> bool:
        """Whether the last element is a layout container rather than a text-structuring element."""
        return self.tag in _CONTAINER_TAGS

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return self.characters - self.link_characters


def parse_blocks(html: str) -> tuple[list[TagPath], list[tuple[TagPath, str]]]:
    """Return the tag paths, parents first, and the blocks in document order. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("�", html))
    parser.close()
    return list(parser.paths.values()), parser.blocks


@dataclass
class _OpenElement:
    tag: str
    path: TagPath
    unseen: bool = False
    in_link: bool = False
    inline_names: str = ""


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple, TagPath] = {(): TagPath()}
        self.blocks: list[tuple[TagPath, str]] = []
        self._open = [_OpenElement("", self.paths[()])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_characters = 0
        self._inline_names: set[str] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if tag in _BLOCK_TAGS and not (
            self._open[-1].unseen and self._open[-1].tag in _IGNORED_TAGS
        ):
            self._end_block()
            while (
                innermost := self._open[-1].path.tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(innermost)
        elif tag == "a":
            self.handle_endtag("a")

        parent = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        names = " ".join(
            attr_map[name] for name in ("class", "role", "itemprop") if name in attr_map
        ).strip()
        is_anonymous = (
            tag in _GENERIC_CONTAINER_TAGS
            and not names
            and bool(_NUMBER.search(attr_map.get("id", "0")))
        )
        element_id = (
            "" if tag in HEADING_TAGS else _NUMBER.sub("", attr_map.get("id", ""))
        )
        names, anchor = (
            (names, element_id)
            if tag == "section"
            else (f"{names} {element_id}".strip(), "")
        )
        hidden = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        element = _OpenElement(
            tag,
            parent.path,
            bool(hidden),
            parent.in_link or (tag == "a" and "href" in attr_map),
        )
        if tag in _BLOCK_TAGS:
            element.path = self._step(parent.path, tag, names, anchor, is_anonymous)
        elif not (
            self._open_tags["pre"]
            or self._open_tags["code"]
            or parent.path.tag in HEADING_TAGS
        ):
            # Inside code, a class such as "comment" is only syntax highlighting.
            element.inline_names = parent.inline_names or names
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.handle_data(" " if tag in ("p", "br") else "")
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
        # A premature inline end tag does not close the block elements nested inside it.
        while (
            tag in _BLOCK_TAGS
            or self._open[-1].unseen
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_characters += len(data) if self._open[-1].in_link else 0
            if data and not data.isspace():
                self._inline_names.add(self._open[-1].inline_names)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment that the base class would emit as text."""
        if not _MARKUP.match(self.rawdata):
            super().close()
        self._end_block()

    def _step(
        self,
        parent: TagPath,
        tag: str,
        names: str,
        anchor: str = "",
        is_anonymous: bool = False,
    ) -> TagPath:
        key = (parent, tag, len(self.paths) if is_anonymous else names, anchor)
        if key not in self.paths:
            self.paths[key] = TagPath(parent, tag, names, anchor, is_anonymous)
        return self.paths[key]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            path = self._open[-1].path
            if len(self._inline_names) == 1 and "" not in self._inline_names:
                path = self._step(
                    path, "li" if path.tag == "li" else "span", *self._inline_names
                )
            path.blocks += 1
            path.characters += len(text)
            path.link_characters += min(self._link_characters, len(text))
            path.punctuation += sum(map(text.count, ".,;:!?。，、；！？"))
            self.blocks.append((path, text))
        self._pieces, self._link_characters, self._inline_names = [], 0, set()
