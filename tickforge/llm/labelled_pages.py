"""Labelled web pages to train the main-text extractor on.

No labelled corpus comes with the library, so pages are composed from the
layouts that sites commonly use. The words are made up, which keeps the model
from learning a language. Each page comes with the texts of its main blocks.
"""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ter un sha vor ne pil do gra en tis bu quel ar so fen ju wo".split()
ARTICLE = ["article", "main", 'div id="content"', 'div class="post-content"', 'div class="entry content"', 'section class="story"', 'div role="main"', 'div class="article-body"', "td", "div"]
MENUS = ["nav", 'div class="menu"', 'ul class="navigation"', 'div id="breadcrumb"', 'header', 'div role="navigation"']
SIDES = ["aside", 'div class="sidebar"', 'div class="related links"', 'div class="widget"', 'section class="recommended"']
NOTICES = ['div class="cookie notice"', 'div id="consent"', 'div class="banner alert"', 'div class="popup newsletter"', 'div role="alert"']
ADVERTS = ['div class="ad"', 'div class="ads sponsor"', 'aside class="advert"', 'div id="promo"', 'div class="advertisement"']
COMMENTS = ['div id="comments"', 'section class="comments"', 'ol class="comment list"', 'div class="replies comment"']
FOOTERS = ["footer", 'div id="footer"', 'div class="footer copyright"', 'div role="contentinfo"']


class _Page:
    def __init__(self, rng: random.Random):
        self.rng, self.main = rng, []

    def words(self, low: int, high: int) -> str:
        pick = lambda: "".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 3)))
        return " ".join(pick() for _ in range(self.rng.randint(low, high)))

    def prose(self, sentences: int) -> str:
        return " ".join(self.words(3, 16).capitalize() + "." for _ in range(sentences))

    def inside(self, holder: str, body: str) -> str:
        return f"<{holder}>{body}</{holder.split()[0]}>"

    def links(self) -> str:
        tag = self.rng.choice(["li", "span", "p", "div"])
        return "".join(f'<{tag}><a href="/x">{self.words(1, 4)}</a></{tag}>' for _ in range(self.rng.randint(2, 8)))

    def keep(self, text: str) -> str:
        self.main.append(text)
        return text

    def article(self) -> str:
        rng, body = self.rng, []
        if rng.random() < 0.9:
            body.append(f"<h1>{self.keep(self.words(3, 12).capitalize() + rng.choice(['', '', '.']))}</h1>")
        for _ in range(rng.choice([1, 1, 2, 3, 4, 6, 9])):
            kind, text = rng.random(), self.keep(self.prose(rng.choice([1, 1, 2, 3, 5, 8])))
            if kind < 0.75:
                body.append(rng.choice([f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>", f"<div>{text}</div>"]))
            elif kind < 0.85:
                body.append(f"<blockquote>{text}</blockquote>")
            else:
                items = [self.keep(self.words(2, 9)) for _ in range(rng.randint(2, 5))]
                body.append(f"<p>{text}</p><ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>")
            if rng.random() < 0.15:
                body.append(f"<h2>{self.keep(self.words(2, 7))}</h2>")
            if rng.random() < 0.06:
                body.append(self.inside(rng.choice(ADVERTS), self.prose(1)))
        return self.inside(rng.choice(ARTICLE), "".join(body))

    def html(self) -> str:
        rng, maybe = self.rng, lambda chance, part: part() if self.rng.random() < chance else ""
        parts = [
            maybe(0.85, lambda: self.inside(rng.choice(MENUS), self.links())),
            maybe(0.3, lambda: self.inside(rng.choice(NOTICES), f"<p>{self.prose(rng.randint(1, 3))}</p><button>{self.words(1, 2)}</button>")),
            maybe(0.5, lambda: self.inside(rng.choice(ADVERTS), self.prose(rng.randint(1, 2)))),
            self.article(),
            maybe(0.4, lambda: self.inside(rng.choice(SIDES), self.links() + maybe(0.4, lambda: f"<p>{self.prose(1)}</p>"))),
            maybe(0.25, lambda: f"<form><label>{self.words(1, 5)}</label><p>{self.prose(1)}</p></form>"),
            maybe(0.35, lambda: self.inside(rng.choice(COMMENTS), "".join(f"<div><p>{self.prose(rng.randint(1, 4))}</p></div>" for _ in range(rng.randint(1, 5))))),
            maybe(0.85, lambda: self.inside(rng.choice(FOOTERS), f"&copy; {self.words(1, 3)} &middot; {self.prose(rng.randint(1, 2))}")),
        ]
        return f"<html><head><title>{self.words(3, 8)}</title></head><body>{''.join(parts)}</body></html>"


def labelled_pages(n: int, seed: int = 11) -> list[tuple[str, set[str]]]:
    """``n`` pages as (html, texts of the blocks that belong to the main text)."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        page = _Page(rng)
        pages.append((page.html(), set(page.main)))
    return pages
