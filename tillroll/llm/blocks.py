"""Cutting web pages into blocks of text with the tags around each."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_PART = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)"
    r"""|<svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    r"|<(script|style|template|noscript|svg|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/a-z][^>]*(?:>|\Z)"
    r"|<|[^<]+")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_WORD = re.compile(r"[a-z]+")
# Tags inside a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What the start of a tag closes when it is still open.
_CLOSES = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}


class Block(NamedTuple):
    """A leaf of the page: its text, the tags and class names around it, and
    the share of its characters that are links."""

    text: str
    path: tuple[str, ...]
    linked: float


def _tokens(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if "=" in attributes else ""
    return (tag, *(f".{word}" for word in _WORD.findall(names.lower())))


def page_blocks(page: str | None) -> Iterator[Block]:
    """The page's blocks in order, white space turned into single spaces and
    character references decoded. Comments, scripts and styles hold no text.
    Tags left open are closed as browsers do."""
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked = 0

    def finished() -> Iterator[Block]:
        nonlocal linked
        whole = " ".join("".join(text).split())
        if whole:
            path = tuple(token for tag, tokens in open_tags if tag not in INLINE for token in tokens)
            yield Block(whole, path, min(1.0, linked / len(whole)))
        text.clear()
        linked = 0

    def close(tag: str, barrier: frozenset[str] = frozenset()) -> None:
        for at in range(len(open_tags) - 1, -1, -1):
            if open_tags[at][0] == tag:
                del open_tags[at:]
                return
            if open_tags[at][0] in barrier:
                return

    for part in _PART.finditer(page or ""):
        tag = (part[3] or "").lower()
        if not tag:
            if part[1] is None and (part[0] == "<" or part[0][0] != "<"):
                piece = html.unescape(part[0])
                text.append(piece)
                if any(name == "a" for name, _ in open_tags):
                    linked += len(piece.strip())
            continue
        if tag not in INLINE:
            yield from finished()
        elif tag == "br":
            text.append(" ")
        if part[2]:
            close(tag)
        elif tag not in VOID:
            if tag not in INLINE:
                close("p", frozenset({"table", "td", "article", "section", "div", "main"}))
                if tag in _CLOSES:
                    close(tag, frozenset({"ul", "ol", "table", "dl", "select"}))
            open_tags.append((tag, _tokens(tag, part[4])))
    yield from finished()
