"""The block elements of an HTML page with their text, read leniently."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# What follows a tag's name. An unfinished quote or tag ends with the page, so a page is read once however broken.
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|title)\b" + _ATTRIBUTES + r"(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)(" + _ATTRIBUTES + r")(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
#: Elements that only mark up text within a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr img".split()
)
_VOID = frozenset("area base br col embed hr input link meta param source track".split())
#: Elements that end an open one of the same kind.
_SELF_CLOSING = {
    "p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
    "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
_CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre"
    " section table ul".split()
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+")


def _words(names: str) -> frozenset[str]:
    """Each name of a list as its lower-case words joined by hyphens."""
    return frozenset("-".join(w.lower() for w in _WORD.findall(name)) for name in names.split())


@dataclass(slots=True)
class Block:
    """An element; ``parts`` holds its own text and, as numbers, its child blocks in page order."""

    tag: str
    parent: int
    depth: int
    names: frozenset[str]
    parts: list[str | int] = field(default_factory=list)
    link_chars: int = 0


def read_blocks(html: str) -> list[Block]:
    """Blocks of a page in page order; the first stands for the page and has no parent."""
    blocks = [Block("", -1, 0, frozenset())]
    stack, done, in_link = [0], 0, False
    open_tags: Counter[str] = Counter()

    def add(text: str) -> None:
        if text:
            here = blocks[stack[-1]]
            here.parts.append(text)
            here.link_chars += len(text) * in_link

    for found in _MARKUP.finditer(html):
        add(html[done : found.start()])
        done = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
        elif tag in _VOID:
            add(" ")
        elif closing:
            while open_tags[tag]:
                last = blocks[stack.pop()].tag
                open_tags[last] -= 1
                in_link = False
                if last == tag:
                    break
        else:
            ends = _SELF_CLOSING.get(tag, ("p",) if tag in _CLOSES_P else ())
            if blocks[stack[-1]].tag in ends:
                open_tags[blocks[stack.pop()].tag] -= 1
            words = _words(" ".join(_NAMES.findall(found[4]))) if found[4] else frozenset()
            open_tags[tag] += 1
            blocks[stack[-1]].parts.append(len(blocks))
            blocks.append(Block(tag, stack[-1], len(stack), words))
            stack.append(len(blocks) - 1)
            in_link = False
    add(html[done:])
    return blocks


def block_text(parts: list[str]) -> str:
    """Text with its character references decoded and white space made single."""
    return " ".join(unescape("".join(parts)).split())
