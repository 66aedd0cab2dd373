"""Cut a web page into blocks of text and tell what its markup says about each."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Comments; elements whose content is no text, up to their end tag; tags, also broken ones at the end of a cut page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^'">])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

# Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements whose end matters; all others need no end tag here, so unclosed paragraphs do no harm.
PARTS = frozenset("article aside button dialog div dl footer form header main menu nav ol section select table ul".split())
FURNITURE = frozenset("aside button dialog footer form menu nav select".split())
# Class, id and role names of page parts that are not the article.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer menu "
    "modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)
COMMENTS = frozenset("comment comments disqus replies".split())

UNKNOWN, ARTICLE, ASIDE, REMARK = range(4)


class Block(NamedTuple):
    part: int  # UNKNOWN, ARTICLE, ASIDE (named as something else) or REMARK (readers' comments)
    element: str  # the tag that the block follows
    words: list[str]


def _part(outer: int, tag: str, attributes: str) -> int:
    """What an element's own name and its class, id and role say, within a part of kind ``outer``."""
    names = frozenset(WORD.findall(" ".join(NAMES.findall(attributes)).lower())) if attributes else frozenset()
    if outer == REMARK or names & COMMENTS:
        return REMARK
    if tag in ("article", "main"):
        return ARTICLE
    if tag in FURNITURE or names & FURNITURE_NAMES or (tag == "header" and outer != ARTICLE):
        return ASIDE
    return outer


def blocks_of(html: str) -> list[Block]:
    """The page's blocks with any words, in page order; character references are decoded."""
    found: list[Block] = []
    open_parts: list[tuple[str, int]] = [("", UNKNOWN)]
    pieces: list[str] = []
    element, at = "", 0

    def close() -> None:
        words = "".join(pieces).split()
        pieces.clear()
        if words:
            found.append(Block(open_parts[-1][1], element, words))

    for match in MARKUP.finditer(html):
        if match.start() > at:
            text = html[at : match.start()]
            pieces.append(unescape(text) if "&" in text else text)
        at = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if tag in INLINE:
            continue
        close()
        element = match[2] + tag
        if tag not in PARTS:
            continue
        if not match[2]:
            open_parts.append((tag, _part(open_parts[-1][1], tag, match[4])))
        elif any(tag == name for name, _ in open_parts):
            while open_parts.pop()[0] != tag:
                pass
    text = html[at:]
    pieces.append(unescape(text) if "&" in text else text)
    close()
    return found
