"""Labelled web pages to train main-text extraction on.

All pages are made up. Each is built from an article and page furniture as sites of different kinds name
and nest them. Elements carry ``data-main="1"`` where main text begins and ``data-main="0"`` where
something else interrupts it; the label holds for all elements inside.
"""

from __future__ import annotations

import random

_WORDS = ("the river rose after days of rain and people in the lower town moved their boats to higher ground while "
          "engineers checked each bridge for damage that earlier floods had left behind").split()

# How sites mark up their main text; None stands for an element without attributes.
ARTICLES = [
    ("article", None), ("main", None), ("article", 'class="post"'), ("div", 'class="article-body"'), ("div", 'id="content"'),
    ("div", 'class="entry-content"'), ("section", 'class="story"'), ("div", 'class="post-content"'), ("div", None),
    ("td", None), ("div", 'itemprop="articleBody"'), ("div", 'role="main"'), ("div", 'class="main text"'),
]
# Names that sites add to any element, also around their main text, though they sound like something else.
MISLEADING = ["related-stories", "ad-slot", "sidebar-left", "share", "comments", "promo", "header-large", "footer-space", "widget", "popup-target",
              "social", "banner", "notice", "menu-open", "newsletter", "sponsored"]
# Page furniture: element, attributes, and what it holds.
FURNITURE = [
    ("nav", None, "links"), ("nav", 'class="menu"', "links"), ("header", None, "links"), ("div", 'class="header"', "short"),
    ("div", 'id="nav"', "links"), ("ul", 'class="navigation menu"', "items"), ("footer", None, "short"), ("footer", 'class="site-footer"', "links"),
    ("div", 'class="footer"', "short"), ("aside", None, "text"), ("aside", 'class="sidebar"', "links"), ("div", 'id="sidebar"', "text"),
    ("div", 'class="related"', "links"), ("div", 'class="ad"', "short"), ("div", 'class="advert"', "text"), ("div", 'class="ads banner"', "short"),
    ("div", 'class="sponsored promo"', "text"), ("div", 'class="cookie-notice"', "text"), ("div", 'class="notice consent"', "text"),
    ("div", 'role="alert"', "short"), ("form", None, "short"), ("form", 'class="newsletter subscribe"', "text"), ("div", 'class="login search"', "short"),
    ("div", 'class="share social"', "links"), ("div", 'class="breadcrumb"', "links"), ("section", 'id="comments"', "comments"),
    ("div", 'class="comments"', "comments"), ("div", 'class="comment-list"', "comments"), ("div", 'id="disqus_thread" class="replies"', "comments"),
    ("div", 'class="responses"', "comments"), ("section", 'class="discussion"', "comments"), ("div", 'class="reader-feedback reactions"', "comments"),
    ("div", 'class="popup modal"', "text"), ("div", 'class="copyright legal"', "short"), ("div", 'class="tags widget"', "links"),
]


def _sentence(r: random.Random, n: int) -> str:
    return " ".join(r.choice(_WORDS) for _ in range(n)).capitalize() + "."


def _element(tag: str, attributes: str | None, main: int, inside: str) -> str:
    return f'<{tag}{" " + attributes if attributes else ""} data-main="{main}">{inside}</{tag}>'


def _furniture(r: random.Random, kind: tuple[str, str | None, str]) -> str:
    tag, attributes, holds = kind
    links = [f'<a href="/{i}">{r.choice(_WORDS)}</a>' for i in range(r.randint(2, 7))]
    inside = {
        "links": "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>" if r.random() < 0.6 else " ".join(links),
        "items": "".join(f"<li>{x}</li>" for x in links),
        "short": _sentence(r, r.randint(2, 10)),
        "text": "".join(f"<p>{_sentence(r, r.randint(5, 40))}</p>" for _ in range(r.randint(1, 2))),
        "comments": "".join(f'<div class="comment"><p>{_sentence(r, r.randint(4, 60))}</p></div>' for _ in range(r.randint(1, 5))),
    }[holds]
    return _element(tag, attributes, 0, inside)


def _article(r: random.Random, kind: tuple[str, str | None]) -> str:
    parts = [f"<h1>{_sentence(r, r.randint(1, 8))}</h1>"]
    for _ in range(r.randint(1, 9)):
        parts.append(r.choices([
            f"<p>{_sentence(r, r.randint(1, 90))}</p>",
            f'<p>{_sentence(r, 20)} <a href="/x">{_sentence(r, 3)}</a> {_sentence(r, 9)}</p>',
            f'<p><a href="/x">{_sentence(r, r.randint(4, 30))}</a></p>',
            f"<h2>{_sentence(r, 4)}</h2>",
            "<ul>" + "".join(f"<li>{_sentence(r, r.randint(2, 15))}</li>" for _ in range(3)) + "</ul>",
            f"<blockquote>{_sentence(r, 25)}</blockquote>",
            f"<table><tr><td>{_sentence(r, 2)}</td><td>{_sentence(r, 3)}</td></tr></table>",
            _furniture(r, r.choice([f for f in FURNITURE if f[2] in ("short", "text", "links")])),
        ], [60, 8, 4, 8, 6, 4, 3, 8])[0])
    tag, attributes = kind
    if r.random() < 0.3:
        attributes = f'{attributes or ""} class="{" ".join(r.sample(MISLEADING, r.randint(1, 2)))}"'
    return _element(tag, attributes, 1, "".join(parts))


def _bare_page(r: random.Random) -> str:
    """An article without an element of its own: directly in the body, or in a page without one."""
    lines = r.choice(["<br>", "<br><br>\n", "\n"]).join(_sentence(r, r.randint(3, 90)) for _ in range(r.randint(1, 9)))
    before, after = ("".join(_furniture(r, f) for f in r.sample(FURNITURE, r.randint(0, 2))) for _ in range(2))
    heading = _element("h1", None, 1, _sentence(r, 5)) if r.random() < 0.5 else ""
    inside = f"{before}{heading}{lines}{after}"
    return r.choices([f'<html><body data-main="1">{inside}</body></html>', inside, lines], [3, 1, 1])[0]


def labelled_pages(n: int = 400, seed: int = 3) -> list[str]:
    """``n`` pages that cover all kinds of articles and furniture."""
    r = random.Random(seed)
    pages = []
    for i in range(n):
        if i % 9 == 8:
            pages.append(_bare_page(r))
            continue
        before, after = (r.sample(FURNITURE, r.randint(0, 4)) for _ in range(2))
        before.append(FURNITURE[i % len(FURNITURE)])
        inside = "".join(_furniture(r, f) for f in before) + _article(r, ARTICLES[i % len(ARTICLES)]) + "".join(_furniture(r, f) for f in after)
        wrapper = r.choice(["", "", "<div>", '<div class="wrapper">', '<div class="container"><div class="row">'])
        pages.append(f'<html><body data-main="0">{wrapper}{inside}{"</div>" * wrapper.count("<div")}</body></html>')
    return pages
