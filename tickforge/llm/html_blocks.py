"""The leaf blocks of an HTML page: runs of text between block-level tags, with their surroundings."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg math iframe object select textarea title".split())
# What a head may hold; anything else ends it, with or without its end tag.
HEAD_PARTS = frozenset("base link meta title noscript script style template".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# A start tag of the left kind ends an open element of the right kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset(("ul", "ol", "dl", "table"))
NAME = re.compile(r"[a-z]+")
TAG_START = re.compile(r"<[a-zA-Z/!?]")


@dataclass
class Block:
    text: str
    tags: tuple[str, ...]       # open elements, outermost first
    marks: frozenset[str]       # words in the class, id and role of those elements
    linked: float               # share of the characters inside links


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.hidden = self.links = 0
        self.parts: list[str] = []
        self.link_chars = 0
        self.blocks: list[Block] = []

    def flush(self):
        text = " ".join("".join(self.parts).split())
        if text:
            marks = frozenset().union(*(m for _, m in self.open))
            self.blocks.append(Block(text, tuple(t for t, _ in self.open), marks, min(1.0, self.link_chars / len(text))))
        self.parts, self.link_chars = [], 0

    def pop(self, at: int):
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def last(self, tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> int:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                return at
            if self.open[at][0] in within:
                break
        return -1

    def end_head(self):
        if self.open and self.open[-1][0] == "head":
            self.pop(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_PARTS:
            self.end_head()
        if tag not in INLINE:
            self.flush()
            if (at := self.last(("p",), LISTS)) >= 0:
                self.pop(at)
            if tag in ENDS and (at := self.last(ENDS[tag], LISTS)) >= 0:
                self.pop(at)
            if self.hidden and tag == "body":
                self.pop(self.last(("head",)) if self.last(("head",)) >= 0 else len(self.open))
        elif tag in ("br", "img"):
            self.parts.append(" ")
        if tag not in VOID:
            marks = frozenset(w for k, v in attrs if k in ("class", "id", "role") and v for w in NAME.findall(v.lower()))
            self.open.append((tag, marks))
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        if (at := self.last((tag,))) >= 0:
            self.pop(at)

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data.strip())


def leaf_blocks(html: str | None) -> list[Block]:
    """Text blocks in page order, white space collapsed and character references decoded.

    Unclosed and truncated markup is read as far as it goes; null gives no blocks.
    """
    html = html or ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and TAG_START.match(html, cut):
        html = html[:cut]
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks
