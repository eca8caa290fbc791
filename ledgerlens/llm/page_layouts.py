"""Made-up web pages with known main text, for training the block labeller.

Layouts are drawn at random from the ways in which sites commonly mark up an article and what
surrounds it. The words are random, so the labeller learns from structure and order.
"""

from __future__ import annotations

import random

WRAPPERS = ["", "", "div", "div class=wrapper", "div id=page", "div class=container", "div class=site"]
ARTICLES = ["article", "article", "article", "main", "main|article", "div class=content", "div id=content",
            "div class=post", "div class=post-content", "div class=entry-content", "div class=article-body",
            "div class=story", "section class=article", "div class=text", "div role=main", "div",
            "main|div class=content", "div id=main|article class=post", "section",
            "div class=main-content|div class=article", "table|tr|td class=content",
            "", "", "", "", "", "div id=root", "div id=app", "div id=root|div", "div|div"]
SURROUNDINGS = {
    "top": ["nav", "nav", "nav class=menu", "header", "header", "header|nav", "div id=header", "div class=navbar",
            "div class=topbar", "div role=navigation", "div class=breadcrumbs", "div role=banner",
            "ul class=menu", "div class=site-header", "div class=masthead", "menu"],
    "notice": ["div class=cookie-notice", "div class=notice", "div role=alert", "div class=consent",
               "div class=banner", "div id=cookies", "div class=popup", "dialog", "div class=alert",
               "section class=notice", "div hidden", "div style=display:none", "p class=notice"],
    "advert": ["div class=ad", "div class=ad", "div class=ads", "div class=advert", "div class=advertisement",
               "div class=sponsored", "aside class=promo", "section class=ad", "p class=ad"],
    "side": ["aside", "aside", "aside class=sidebar", "div class=sidebar", "div id=sidebar", "div class=widget",
             "div class=related", "section class=related", "div class=recommended", "div class=popular",
             "div class=share", "div class=social", "div role=complementary", "div class=tags"],
    "form": ["form", "form", "form class=search", "div class=newsletter|form", "div class=subscribe",
             "div class=login|form", "div id=search|form"],
    "comments": ["section class=comments", "div id=comments", "div class=comments", "ol class=comment-list",
                 "div class=comment", "section id=comments|article class=comment", "div class=replies",
                 "div class=discussion", "section id=comments", "aside class=comments", "ul class=comments"],
    "bottom": ["footer", "footer", "footer", "div id=footer", "div class=footer", "div class=site-footer",
               "div role=contentinfo", "div class=copyright", "div class=pagination"],
}
PIECES = "an be de do el en er es in la le me no on ou ra re si ta te th ti un ve".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(PIECES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + rng.choice(["", ".", ".", "."])


def _wrapped(container: str, inner: str) -> str:
    for element in reversed([part for part in container.split("|") if part]):
        inner = f"<{element}>{inner}</{element.split()[0]}>"
    return inner


def _body(rng: random.Random, main: list[str], longest: int) -> str:
    """One element of an article, with texts of up to ``longest`` words that go to ``main``."""
    kind = rng.choices(["p", "h2", "ul", "blockquote", "pre", "table", "figure", "div"],
                       [30, 4, 3, 2, 1, 1, 1, 2])[0]
    texts = [_words(rng, *((2, 8) if kind == "h2" else (1, longest)))
             for _ in range(rng.randint(2, 6) if kind in ("ul", "table") else 1)]
    main += texts
    if kind in ("ul", "table"):
        inner = "li" if kind == "ul" else "tr|td"
        return _wrapped(kind, "".join(_wrapped(inner, text) for text in texts))
    if kind == "figure":
        return _wrapped("figure|figcaption", texts[0])
    return _wrapped(kind, f"<b>{texts[0]}</b>" if rng.random() < 0.1 else texts[0])


def _surrounding(rng: random.Random, kind: str) -> str:
    """A menu, notice, advert, sidebar, form, comment section or footer."""
    def item() -> str:
        text = _words(rng, 1, 4) if rng.random() < 0.6 else _words(rng, 4, 40)
        return f"<a href=/x>{text}</a>" if rng.random() < (0.7 if kind in ("top", "side") else 0.2) else text

    shape = rng.choice({"top": ["list", "list", "plain", "heading"], "form": ["label", "plain"],
                        "comments": ["paragraphs", "paragraphs", "list", "heading"]}.get(
                            kind, ["plain", "plain", "paragraphs", "list", "heading"]))
    items = [item() for _ in range(rng.randint(1, 8))]
    inner = {"plain": items[0], "paragraphs": "".join(f"<p>{text}</p>" for text in items),
             "list": "<ul>" + "".join(f"<li>{text}</li>" for text in items) + "</ul>",
             "label": "".join(f"<label>{text}</label>" for text in items) + "<button>Go</button>",
             "heading": f"<{rng.choice(['h1', 'h2', 'h3'])}>{items[0]}</h3>"
                        + "".join(f"<p>{text}</p>" for text in items[1:])}[shape]
    return _wrapped(rng.choice(SURROUNDINGS[kind]), inner)


def made_up_page(rng: random.Random) -> tuple[str, set[str]]:
    """The html of a page and the texts of its article."""
    main: list[str] = []
    longest = rng.choice([3, 12, 90, 90])
    body = [_body(rng, main, longest) for _ in range(rng.choice([1, 2, 4, 8, 16, 30]))]
    if rng.random() < 0.8:
        main.append(title := _words(rng, 2, 9))
        head = f"<h1>{title}</h1>"
        body.insert(0, f"<header>{head}</header>" if rng.random() < 0.1 else head)
    for kind in ("advert", "side", "form", "comments", "notice"):
        if rng.random() < 0.12:
            place = len(body) if kind == "comments" else rng.randint(1, len(body))
            body.insert(place, _surrounding(rng, kind))
    page = [_wrapped(rng.choice(ARTICLES), "".join(body))]
    for kind, share in (("advert", 0.4), ("notice", 0.3), ("top", 0.9), ("top", 0.3)):
        if rng.random() < share:
            page.insert(0, _surrounding(rng, kind))
    for kind, share in (("comments", 0.35), ("side", 0.5), ("form", 0.3), ("advert", 0.2),
                        ("bottom", 0.9), ("notice", 0.1)):
        if rng.random() < share:
            page.append(_surrounding(rng, kind))
    return f"<html><body>{_wrapped(rng.choice(WRAPPERS), ''.join(page))}</body></html>", set(main)
