"""Cut web pages into leaf blocks: runs of text without a block element inside, each with the path of elements around it."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What these hold is not text of the page.
HIDDEN = frozenset("head iframe noscript object script style svg template textarea title".split())
# Elements inside a line of text; all others begin a block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# An element that ends an open one of the same group, whose end tag may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# How many of the closest names describe a block.
PATH = 60

_TAG = re.compile(r"""<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|$)|'[^']*(?:'|$))*+)(?:>|$))""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    path: tuple[str, ...]  # element names, and after each its class, id and role words with a dot before them
    text: str
    linked: int  # characters inside links


def name_words(attributes: str) -> tuple[str, ...]:
    """Lower-case words of class, id and role: ``class="cookieBanner-top"`` gives .cookie, .banner and .top."""
    return tuple("." + w.lower() for found in _NAMES.findall(attributes) for w in _PARTS.findall(" ".join(found)))


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space turned into single spaces.

    Blocks without text are left out. Markup that is not well formed is read as browsers do: end tags may be
    missing, an unknown one is skipped, and a comment or script that never ends takes the rest of the page.
    """
    html, blocks = html or "", []
    open_, names, paths = [], Counter(), [()]  # open elements, how often each name is open, and the path below each
    pieces, linked = [], 0

    def flush():
        nonlocal pieces, linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                blocks.append(Block(paths[-1], text, min(linked, len(text))))
            pieces, linked = [], 0

    def close(name: str):
        while open_:
            last = open_.pop()
            names[last] -= 1
            paths.pop()
            if last == name:
                break

    at = 0
    while at < len(html):
        tag = _TAG.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if names["a"] else 0
        if not tag:
            break
        comment, declared, ends, name, attributes = tag.groups()
        at = tag.end()
        if comment or declared:
            end = html.find("-->" if comment else ">", at)
            at = len(html) if end < 0 else end + (3 if comment else 1)
            continue
        name = name.lower()
        if name == "br":
            pieces.append(" ")
        if name not in INLINE:
            flush()
        if ends:
            if names[name]:
                close(name)
        elif name in HIDDEN:
            end = re.compile(rf"</{name}(?![\w-])[^>]*>?", re.IGNORECASE).search(html, at)
            if not end and name == "head":
                continue
            at = end.end() if end else len(html)
        elif name not in VOID:
            if name not in INLINE and names["p"]:
                close("p")
            while open_ and open_[-1] in CLOSES.get(name, ()):
                close(open_[-1])
            open_.append(name)
            names[name] += 1
            # Names on the page as a whole, such as "has-sidebar", say nothing about a block.
            own = () if name in ("html", "body") else name_words(attributes)
            paths.append(paths[-1] if name in INLINE else (*paths[-1], name, *own)[-PATH:])
    flush()
    return blocks
