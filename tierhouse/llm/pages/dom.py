"""Parse possibly malformed HTML into a tree of block elements with visible text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# HTML tags grouped by parsing behaviour. All other tags are treated as block elements.
_IGNORED_TAGS = {"html", "head", "body"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{9,})")


@dataclass
class Node:
    """An element, or a text block if `tag` is `TEXT_TAG`. `names` holds its class, id, role and itemprop values."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


class Page(NamedTuple):
    """A parsed page. `nodes` is in document order: the root is first and parents precede their children."""

    title: str
    nodes: list[Node]


def parse(html: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace in each block. `<br>` ends a block."""
    builder = _TreeBuilder()
    # Truncate long numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
    html = _LONG_CHAR_REF_PATTERN.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    )
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    builder.end_block()
    return Page(" ".join("".join(builder.title).split()), builder.nodes)


class _OpenElement(NamedTuple):
    """An unclosed element. `node` indexes the nearest block; `names` comes from inline elements inside that block."""

    tag: str
    node: int
    hidden: bool
    names: str


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, 0, "body")]
        self.title: list[str] = []
        self._stack = [_OpenElement("body", 0, False, "")]
        self._open: Counter[str] = Counter()
        self._runs: list[str] = []
        self._run_names: set[str] = set()
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._stack[-1].node].controls += 1
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        names, hidden = "", tag in _NON_CONTENT_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                names += f" {value}"
            hidden = (
                hidden
                or name == "hidden"
                or (name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value or "")))
            )

        if tag in _INLINE_TAGS or tag in _NON_CONTENT_TAGS:
            if tag == "a":
                self.handle_endtag("a")
            node_idx = self._stack[-1].node
            names = names or self._stack[-1].names
        else:
            self.end_block()
            while (
                block_tag := self.nodes[self._stack[-1].node].tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._stack[-1].tag in _NON_CONTENT_TAGS:
                    break
                self.handle_endtag(block_tag)
            node_idx, names = self._add(tag, names), ""
        self._stack.append(
            _OpenElement(tag, node_idx, hidden or self._stack[-1].hidden, names)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._stack[-1].node != self._stack[-2].node:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.tag == "title" and not self._open["svg"]:
            self.title.append(data)
        elif not element.hidden:
            self._runs.append(data)
            if not data.isspace():
                self._run_names.add(element.names)
                self._link_chars += len(data.strip()) if self._open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![` as the start of a comment, as browsers do. The standard library parser may raise on it."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                leaf = self.nodes[
                    self._add(
                        TEXT_TAG,
                        self._run_names.pop() if len(self._run_names) == 1 else "",
                    )
                ]
                leaf.text, leaf.link_chars = text, min(self._link_chars, len(text))
            self._runs, self._run_names, self._link_chars = [], set(), 0

    def _add(self, tag: str, names: str) -> int:
        parent_idx = self._stack[-1].node
        self.nodes.append(
            Node(parent_idx, self.nodes[parent_idx].depth + 1, tag, names)
        )
        return len(self.nodes) - 1
