"""Labelled training pages: articles of made-up words in many kinds of layout.

Real pages carry no labels, so the extractor learns from pages that are built
from parts known to be article or not.  Each part comes in several usual forms,
with and without telling names, and parts appear in varying order and number.
Labelled elements have the attribute ``data-label`` (1: article, 0: not).
"""

from __future__ import annotations

import random

_PARTS = {
    "nav": [("nav", ""), ("div", "menu"), ("ul", "navbar"), ("div", "breadcrumbs"), ("div", "")],
    "header": [("header", ""), ("div", "header"), ("div", "masthead"), ("header", "topbar")],
    "footer": [("footer", ""), ("div", "footer"), ("div", "copyright"), ("footer", "colophon")],
    "aside": [("aside", ""), ("div", "sidebar"), ("div", "related-posts"), ("section", "widget")],
    "ad": [("div", "ad"), ("div", "advert banner"), ("aside", "sponsored"), ("p", "promo"), ("div", "ads")],
    "notice": [("div", "cookie-notice"), ("div", "consent"), ("p", "newsletter"), ("div", "alert")],
    "form": [("form", ""), ("form", "search"), ("div", "subscribe form")],
    "comments": [("section", "comments"), ("div", "comment-list"), ("ol", "comments"), ("div", "discussion")],
}
_MAIN = [("article", ""), ("main", ""), ("div", "content"), ("div", "post entry"), ("div", "article-body"), ("div", "")]


class LayoutWriter:
    """Writes one labelled page after another from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.random
        text = " ".join("".join(pick.choices("aeionrstlhdu", k=pick.randint(2, 9)))
                        + pick.choices(["", ",", "."], [10, 1, 1])[0] for _ in range(pick.randint(low, high)))
        return text.capitalize()

    def prose(self, low: int, high: int) -> str:
        """Words with the markup that running text has, now and then unclosed."""
        text = self.words(low, high)
        if self.random.random() < 0.35:
            mark = self.random.choice(["b", "i", "em", "strong", "span", 'a href="/x"'])
            end = "" if self.random.random() < 0.3 else f"</{mark.split()[0]}>"
            text = self.random.choice([f"<{mark}>{text}{end}", f"{self.words(1, 20)} <{mark}>{self.words(1, 4)}{end} {text}"])
        return text + ("<br>" if self.random.random() < 0.2 else "")

    def element(self, tag: str, name: str, label: int | None, inner: str) -> str:
        names = f' {self.random.choice(["class", "id"])}="{name}"' if name else ""
        mark = "" if label is None else f' data-label="{label}"'
        return f"<{tag}{names}{mark}>{inner}</{tag}>"

    def links(self) -> str:
        return "".join(f'<li data-label="0"><a href="/{i}">{self.words(1, 3)}</a></li>'
                       for i in range(self.random.randint(2, 9)))

    def aside(self, kind: str) -> str:
        tag, name = self.random.choice(_PARTS[kind])
        if kind == "nav" or kind in ("header", "aside") and self.random.random() < 0.5:
            inner = self.links() if tag in ("ul", "ol") else f'<ul data-label="0">{self.links()}</ul>'
        elif kind == "comments":
            part = "li" if tag == "ol" else "div"
            inner = "".join(f'<{part} data-label="0"><p data-label="0">{self.prose(3, 60)}</p></{part}>'
                            for _ in range(self.random.randint(1, 6)))
        elif tag == "p" or self.random.random() < 0.6:
            inner = self.prose(2, 40)
        else:
            inner = "".join(f'<p data-label="0">{self.prose(2, 25)}</p>' for _ in range(self.random.randint(1, 3)))
        return self.element(tag, name, 0, inner)

    def article(self) -> str:
        pick = self.random
        blocks = [f'<h{pick.randint(1, 2)} data-label="1">{self.words(1, 12)}</h1>'] if pick.random() < 0.9 else []
        for _ in range(pick.randint(1, 12)):
            kind = pick.random()
            if kind < 0.82:
                blocks.append(f'<p data-label="1">{self.prose(1, pick.choice([6, 30, 120, 400]))}</p>')
            elif kind < 0.88:
                items = "".join(f'<li data-label="1">{self.words(2, 20)}</li>' for _ in range(pick.randint(2, 6)))
                blocks.append(f'<ul data-label="1">{items}</ul>')
            elif kind < 0.92:
                blocks.append(f'<blockquote data-label="1">{self.words(5, 40)}</blockquote>')
            elif kind < 0.95:
                blocks.append(f'<h2 data-label="1">{self.words(1, 8)}</h2>')
            else:
                blocks.append(self.aside(pick.choice(["ad", "aside", "notice", "form"])))
        tag, name = pick.choice(_MAIN)
        pure = all('data-label="0"' not in block for block in blocks)
        return self.element(tag, name, 1 if pure else None, "".join(blocks))

    def page(self) -> str:
        """A whole page: an article amid other parts."""
        pick = self.random
        before = [self.aside(k) for k in pick.sample(["header", "nav", "ad", "notice", "aside", "form"], pick.randint(0, 4))]
        after = [self.aside(k) for k in pick.sample(["comments", "aside", "ad", "footer", "form", "nav"], pick.randint(0, 4))]
        inner = "".join([*before, self.article(), *after])
        for _ in range(pick.randint(0, 2)):
            inner = f"<div>{inner}</div>"
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{inner}</body></html>"
