"""Web pages as sequences of text blocks, each with the path of elements that holds it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|style)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not text of the page.
SKIPPED = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "object"}
#: Elements that begin and end a block.
BLOCKS = set("""html head body div article section main header footer nav aside ul ol li dl dt dd table
 caption thead tbody tfoot tr td th form fieldset legend label button select option blockquote pre
 h1 h2 h3 h4 h5 h6 figure figcaption address details summary dialog menu center p hr""".split())
#: Elements that a following element of the same set closes.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
BREAKS = {"br", "img", "input", "wbr"}


class Block(NamedTuple):
    path: tuple[str, ...]  # for each element around the text: its tag, then words of its names
    text: str
    linked: int  # characters inside links


def _element(tag: str, attributes: str) -> str:
    """The tag and the words of its class, id and role, in lower case."""
    names = [tag]
    for kind, value, hidden in ATTRIBUTE.findall(attributes):
        if hidden or kind.lower() == "style":
            if hidden or "none" in value and "display" in value:
                names.append("hidden")
        else:
            names += [part.lower() for part in NAME_PART.findall(value)]
    return " ".join(names)


def page_blocks(html: str) -> list[Block]:
    """The page's non-empty blocks in order, with references decoded and white space collapsed.

    Unclosed and stray tags are tolerated: a closing tag closes what it can, and paragraphs, items
    and cells end where the next one starts.
    """
    blocks: list[Block] = []
    tags: list[str] = []
    path: list[str] = []
    parts: list[str] = []
    linked = link_depth = at = 0

    def finish() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(tuple(path), text, linked))
            parts.clear()
        linked = 0

    last = html.rfind(">")  # no tag ends after it, and looking for one at every "<" would take long
    while at <= last and (match := TAG.search(html, at)):
        if match.start() > at:
            parts.append(html[at:match.start()])
            linked += (match.start() - at) * (link_depth > 0)
        at = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in SKIPPED:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
                at = end.start() if end else len(html)
        elif tag == "a":
            link_depth = 0 if closing else 1
        elif tag in BREAKS:
            parts.append(" ")
        elif tag in BLOCKS:
            finish()
            if closing:
                if tag in tags:
                    keep = len(tags) - 1 - tags[::-1].index(tag)
                    del tags[keep:], path[keep:]
                    link_depth = 0
                continue
            if tags and tags[-1] == "p":
                tags.pop(), path.pop()
            if tags and any(tag in group and tags[-1] in group for group in SIBLINGS):
                tags.pop(), path.pop()
            if tag != "hr":
                tags.append(tag)
                path.append(_element(tag, attributes) if attributes else tag)
    parts.append(html[at:].partition("<!--")[0])
    finish()
    return blocks
