"""Cutting a web page into its text blocks, each with the path of elements around it."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Elements that don't break a line of text; every other element starts a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't shown as text.
HIDDEN = set("script style template noscript textarea select title svg iframe object".split())
# A start tag of these ends an open paragraph; list items, cells and rows end their own kind.
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre "
    "section table ul".split()
)
ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "option": ("option",)}

# A quote hides the end of a tag only where it begins an attribute's value.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Block:
    """Text of one block, the names on its path (tags and the words of their classes and ids), and its share of link text."""

    text: str
    path: tuple[str, ...]
    links: float


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    words = {w.lower() for m in NAMES.finditer(attributes) for w in PARTS.findall(m[1] or m[2] or m[3] or "")}
    return (tag, *sorted("." + w for w in words))


def blocks(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page in order, character references decoded and white space collapsed."""
    page = page or ""
    stack: list[tuple[str, tuple[str, ...]]] = []
    found: list[Block] = []
    pieces: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            path = tuple(n for tag, names in stack if tag not in INLINE for n in names)
            found.append(Block(text, path, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    at, size = 0, len(page)
    while at < size:
        token = TOKEN.search(page, at)
        end = token.start() if token else size
        if end > at:
            pieces.append(page[at:end])
            if any(tag == "a" for tag, _ in stack):
                linked += end - at
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag not in INLINE:
            close()
        if token[1]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag == "svg" and token[3].endswith("/"):
            continue
        if tag in HIDDEN:
            shut = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = shut.end() if shut else size
            continue
        ends = ("p",) if tag in ENDS_PARAGRAPH else ENDS_ITSELF.get(tag, ())
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in ends:
                del stack[k:]
                break
            if stack[k][0] not in INLINE and stack[k][0] != "p":
                break
        if tag not in VOID and not token[3].endswith("/"):
            stack.append((tag, _names(tag, token[3])))
    close()
    return found
