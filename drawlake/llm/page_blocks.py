"""Text blocks of web pages, with the elements that they lie in."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

UNSEEN = {"script", "style", "template", "noscript", "svg", "iframe", "object"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
NAME = re.compile(r"[a-z]+")
COMMENT = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*)>)", re.DOTALL)


@dataclass(frozen=True)
class Block:
    """The text between two block-level tags; ``context`` names the elements around it."""

    text: str
    context: frozenset[str]
    linked: bool


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.context: frozenset[str] | None = None
        self.linked = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and self.context is not None:
            self.blocks.append(Block(text, self.context, 2 * self.linked > len(text)))
        self.parts, self.context, self.linked = [], None, 0

    def parse_comment(self, i: int, report: bool = True) -> int:
        """The end of the comment at i, closed as browsers close it; -1 if it is left open."""
        comment = COMMENT.match(self.rawdata, i)
        return comment.end() if comment else -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.finish_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        around = self.stack[-1][1]
        names = {tag, *(f".{n}" for k, v in attrs if k in ("class", "id", "role") for n in NAME.findall((v or "").lower()))}
        # Elements that add no name share their parent's set, so deep nesting stays cheap.
        self.stack.append((tag, around if names <= around else around | names))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish_block()
        if self.open[tag]:
            while True:
                closed, _ = self.stack.pop()
                self.open[closed] -= 1
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if any(self.open[tag] for tag in UNSEEN):
            return
        self.parts.append(data)
        if self.context is None and not data.isspace():
            self.context = self.stack[-1][1]
        if self.open["a"]:
            self.linked += len(data)


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded, white space single.

    Unclosed and stray tags are tolerated; a tag or comment cut off by the end of
    the page is dropped.
    """
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"<[a-zA-Z/!?]|<\Z", html[last : last + 2]):
        html = html[:last]
    reader = _Reader()
    reader.feed(html)
    # What the parser has left begins with the comment that no mark closes.
    if reader.rawdata.startswith("<!--"):
        reader.rawdata = ""
    reader.close()
    reader.finish_block()
    return reader.blocks
