"""Synthetic training data for main-text extraction: placeholder text in common page layouts.

Crawled pages only provide labels where they use ``<article>`` or ``<main>``. Synthetic pages cover
the cases those labels miss: layouts with only class names or no hints at all, boilerplate inside
the article, comments longer than the article, and misleading class names on wrappers.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from rollbook.llm.dom import CUES

# Placeholder words use MAIN_LETTER in the main text and OTHER_LETTER everywhere else.
MAIN_LETTER, OTHER_LETTER = "m", "o"

_SEMANTIC_TAGS = {
    "content": ("article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}
_IN_ARTICLE_BOILERPLATE = (
    "advert",
    "advert",
    "form",
    "notice",
    "sidebar",
    "menu",
    "footer",
)
_MISLEADING_CLASS_NAMES = (
    "has-sidebar",
    "comments-open",
    "nav-fixed",
    "form",
    "no-ads",
)


class _PageGenerator:
    """Generates a page whose sections are marked by semantic tags, class names or neither."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.style = self.one_of("elements", "elements", "classes", "classes", "bare")

    def one_of(self, *options):
        return self.random.choice(options)

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.random.random() < probability else ""

    def several(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def wrapped(self, probability: float, inner_html: str) -> str:
        return self.maybe(probability, f"<div>{inner_html}</div>") or inner_html

    def phrase(self, max_words: int, letter: str = OTHER_LETTER) -> str:
        num_words = self.random.randint(
            1, self.one_of(max_words, max_words, max(max_words // 8, 1))
        )
        return " ".join([letter * self.random.randint(3, 7)] * num_words)

    def paragraph(self, max_words: int, letter: str = OTHER_LETTER) -> str:
        link = self.maybe(0.2, f" <a href='#'>{self.phrase(4, letter)}</a>")
        return f"<p>{self.phrase(max_words, letter)}{link}{self.maybe(0.85, '.')}</p>"

    def heading(self, letter: str = OTHER_LETTER) -> str:
        return f"<h2>{self.phrase(7, letter)}</h2>"

    def links(self, max_words: int) -> str:
        template = self.one_of(
            "<li><a>{}</a></li>", "<li><a>{}</a></li>", "<a>{}</a> | "
        )
        links = self.several(1, 7, lambda: template.format(self.phrase(max_words)))
        return f"<ul>{links}</ul>" if template.startswith("<li>") else links

    def box(self, role: str, inner_html: str) -> str:
        if self.style == "elements" and role in _SEMANTIC_TAGS:
            tag = self.one_of(*_SEMANTIC_TAGS[role])
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = self.one_of(*CUES[role].split()) + self.maybe(0.15, "-content")
        return f"<div class='{'' if self.style == 'bare' else class_name}'>{inner_html}</div>"

    def blurb(self, role: str) -> str:
        text = self.one_of(self.phrase(50) + self.maybe(0.8, "."), self.paragraph(50))
        heading = self.maybe(0.2, self.heading())
        links = self.maybe(0.3, self.links(2))
        return self.box(role, heading + text + links)

    def masthead(self) -> str:
        menu = self.box("menu", self.links(2))
        template = self.one_of(
            "<div>{}</div>", "<p>{}</p>", "<h1><a>{}</a></h1>", "<h1>{}</h1>"
        )
        site_name = template.format(self.phrase(4))
        return self.one_of(menu, self.box("header", site_name + self.maybe(0.7, menu)))

    def sidebar(self) -> str:
        def generate_panel() -> str:
            teaser = self.maybe(0.4, self.paragraph(50))
            return self.wrapped(0.5, self.heading() + self.links(9) + teaser)

        return self.one_of(
            self.box("sidebar", self.several(1, 2, generate_panel)),
            self.blurb("sidebar"),
        )

    def comments(self) -> str:
        tag = self.one_of("div", "li", "article" if self.style == "elements" else "div")
        has_author = self.random.random() < 0.7

        def generate_comment() -> str:
            author = (
                f"<div><a>{self.phrase(2)}</a> {self.phrase(3)}</div>"
                if has_author
                else ""
            )
            return f"<{tag}>{author}{self.several(1, 2, lambda: self.paragraph(90))}</{tag}>"

        return self.box(
            "comments",
            self.maybe(0.7, self.heading()) + self.several(1, 5, generate_comment),
        )

    def clutter(self, probability: float) -> str:
        """Generate in-article boilerplate, except in bare layouts where it would look like text."""
        if self.style == "bare" or self.random.random() >= probability:
            return ""
        role = self.one_of(*_IN_ARTICLE_BOILERPLATE)
        inline = (
            f"<p><span class='{CUES[role].split()[0]}'>{self.phrase(20)}</span></p>"
        )
        links = self.box(role, self.links(8))
        return self.maybe(0.6, self.blurb(role)) or self.one_of(links, inline)

    def main_block(self) -> str:
        def repeat_tag(tag: str, max_words: int) -> str:
            return self.several(
                2, 4, lambda: f"<{tag}>{self.phrase(max_words, MAIN_LETTER)}</{tag}>"
            )

        return self.maybe(0.75, self.paragraph(140, MAIN_LETTER)) or self.one_of(
            self.heading(MAIN_LETTER),
            f"<ul>{repeat_tag('li', 20)}</ul>",
            f"<table><tr>{repeat_tag('td', 4)}</tr><tr>{repeat_tag('td', 4)}</tr></table>",
            f"<blockquote>{self.paragraph(50, MAIN_LETTER)}</blockquote>",
            f"<div>{self.phrase(90, MAIN_LETTER)}.</div>",
            f"<section>{self.heading(MAIN_LETTER)}{repeat_tag('p', 90)}</section>",
            f"{self.phrase(60, MAIN_LETTER)}.",
        )

    def article(self) -> str:
        has_cues = self.style != "bare"
        boilerplate_prob = self.one_of(0, 0, 0.25)
        min_blocks = 1 if has_cues else 3
        max_blocks = self.one_of(3, 8, 14)
        body = self.several(
            min_blocks,
            max_blocks,
            lambda: self.main_block() + self.clutter(boilerplate_prob),
        )
        title = f"<h1>{self.phrase(12, MAIN_LETTER)}{self.maybe(0.3, '.')}</h1>"
        title = self.maybe(0.9, self.maybe(0.25, self.box("header", title)) or title)
        inner_html = (
            title
            + self.wrapped(0.3, body)
            + self.maybe(0.15 * has_cues, self.comments())
        )
        return (
            self.maybe(0.85, self.box("content", inner_html))
            or f"<div>{inner_html}</div>"
        )

    def body(self) -> str:
        column = (
            self.article()
            + self.maybe(0.4, self.comments())
            + self.maybe(0.2, self.sidebar())
        )
        column = self.one_of(
            column, column, f"<div>{column}</div>", self.box("content", column)
        )
        content_area = (
            self.maybe(0.2, self.sidebar()) + column + self.maybe(0.3, self.sidebar())
        )
        parts = [
            self.maybe(0.3, self.blurb("notice")),
            self.masthead(),
            self.maybe(0.5, self.blurb("advert")),
            self.maybe(0.95, self.wrapped(0.4, content_area)),
            self.maybe(0.2, self.blurb("form")),
            self.maybe(0.9, self.blurb("footer")),
        ]
        return "".join(parts)

    def page(self) -> str:
        if self.random.random() < 0.08:
            body = self.one_of(self.article(), self.several(1, 4, self.main_block))
        else:
            body = self.body()
        class_name = self.maybe(0.12, self.one_of(*_MISLEADING_CLASS_NAMES))
        document = (
            f"<html><body class='{class_name}'>{self.wrapped(0.3, body)}</body></html>"
        )
        return self.maybe(0.85, document) or body


def generate_synthetic_page(seed: int) -> str:
    """Generate a page whose main text is exactly the blocks that start with ``MAIN_LETTER``."""
    return _PageGenerator(seed).page()
