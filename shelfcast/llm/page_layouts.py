"""Synthetic labelled pages for training the extractor, generated from common web layouts.

Crawled pages have no labels, whereas synthetic pages are labelled by construction. The model's
only lexical signal is a few boilerplate phrases, so the rest of the text is filler.
"""

import random
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from shelfcast.llm.dom import LABEL_ATTRIBUTE, WORD_CUES

# Wrapper class names that are uninformative or misleading about their content.
WRAPPER_NAMES = (
    "wrapper container row col page inner has-sidebar with-ads site-content main"
)


class _PageGenerator(random.Random):
    """Generator for one page, using semantic tags, descriptive class names, both or neither."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.semantic = self.choice([0, 0.6, 1, 1])
        self.named = self.choice([0, 0.7, 1, 1])
        # Without markup cues, only a long article can be distinguished from boilerplate.
        self.marked_up = bool(self.semantic or self.named)
        self.naming = max(0.95 * self.named, 0.5 * self.semantic)
        self.paragraph_words = self.choice(
            [3, 12, 40, 40, 90] if self.marked_up else [25, 70]
        )

    def maybe(self, probability: float) -> bool:
        return self.random() < probability

    def some(self, builder: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(builder() for _ in range(self.randint(min_count, max_count)))

    def any_of(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder()
            for builder in self.sample(builders, len(builders))
            if self.maybe(probability)
        )

    def words(self, mean_words: float) -> str:
        return "x" * (
            2 + int(6 * self.gammavariate(1.2, mean_words / 1.2))
        ) + self.stock_phrase(0.04)

    def stock_phrase(self, probability: float) -> str:
        return "©" * self.maybe(probability)

    def link(self, mean_words: float = 1.5) -> str:
        return f'<a href="/">{self.words(mean_words)}</a> '

    def links(self, mean_words: float = 1.5) -> str:
        if self.maybe(0.3):
            return self.some(partial(self.link, mean_words), 2, 7)
        return (
            f"<ul>{self.some(lambda: f'<li>{self.link(mean_words)}</li>', 2, 6)}</ul>"
        )

    def line(
        self, mean_words: float, tags: str = "p p div span", stock: float = 0
    ) -> str:
        tag = self.choice(tags.split())
        text = self.words(mean_words) + self.stock_phrase(stock)
        return f"<{tag}>{text} {self.link() * self.maybe(0.15)}</{tag}>"

    def lines(
        self, mean_words: float, max_lines: int, tags: str = "p p div span"
    ) -> str:
        return self.some(partial(self.line, mean_words, tags), 1, max_lines)

    def heading(self) -> str:
        return f"<h3>{self.words(3)}</h3>"

    def labelled(
        self, tag: str, inner_html: str, main: bool = False, attributes: str = ""
    ) -> str:
        return (
            f'<{tag} {attributes} {LABEL_ATTRIBUTE}="{int(main)}">{inner_html}</{tag}>'
        )

    def region(self, tag: str, cue: str, inner_html: str, main: bool = False) -> str:
        """Build a labelled page region, with a tag and class name in the site's markup style."""
        tag = tag if self.maybe(self.semantic) else "div"
        probability = self.naming if tag in ("div", "section") else self.named
        class_name = self.choice(WORD_CUES[cue].split()) * self.maybe(probability)
        if class_name and self.maybe(0.15):
            class_name = (
                f"{self.choice(WORD_CUES['content_word'].split())}-{class_name}"
            )
        return self.labelled(tag, inner_html, main, f'class="{class_name}"')

    def wrapped(self, html: str) -> str:
        while self.maybe(0.3):
            class_name = self.choice(WRAPPER_NAMES.split()) * self.maybe(self.named)
            html = f'<div class="{class_name}">{html}</div>'
        return html

    def menu(self) -> str:
        return self.region("nav", "menu_word", self.links())

    def header(self) -> str:
        site_title = self.line(2, "h1 div p") + self.line(6) * self.maybe(0.4)
        return self.region(
            "header", "header_word", site_title + self.any_of(0.4, self.menu, self.form)
        )

    def advert(self) -> str:
        inner_html = self.choice(
            [self.line(12, "span", 0.5), self.line(25, stock=0.5), self.link(6)]
        )
        return self.region(
            self.choice(["div", "div", "aside"]), "advert_word", inner_html
        )

    def notice(self) -> str:
        button = self.line(1, "button") * self.maybe(0.6)
        return self.region("div", "notice_word", self.line(20, stock=0.8) + button)

    def hidden(self) -> str:
        return self.labelled(
            self.choice(["div", "p"]), self.line(25, "span"), attributes="hidden"
        )

    def form(self) -> str:
        fields = [
            partial(self.line, *args)
            for args in ((12, "p"), (2, "label"), (1, "button"))
        ]
        return self.labelled("form", self.any_of(0.6, self.heading, *fields))

    def sidebar(self) -> str:
        widgets = self.any_of(
            0.7, self.heading, partial(self.links, 5), partial(self.lines, 30, 3)
        )
        return self.region("aside", "margin_word", widgets)

    def footer(self) -> str:
        inner_html = self.line(12, stock=0.8) + self.any_of(0.4, self.links)
        return self.region("footer", "margin_word", inner_html)

    def comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article", "span"])
        class_name = (
            self.choice(["comment", "comment-body", "text", ""]) * self.marked_up
        )
        author = self.choice(["", self.line(1), self.link()])
        reply_link = f'<a href="/">{self.stock_phrase(0.4)}</a>'

        def build_comment() -> str:
            return f'<{tag} class="{class_name}">{author}{self.lines(35, 2)}{reply_link}</{tag}>'

        thread = self.line(2, "h3", 0.9) * self.maybe(0.8) + self.some(
            build_comment, 1, 6
        )
        return self.region(
            "section", "comment_word", thread + self.any_of(0.3, self.form)
        )

    def passage(self, tags: str) -> str:
        """Build a paragraph or, occasionally, another content block or in-article boilerplate."""
        if self.maybe(0.78):
            return self.line(self.paragraph_words, tags) + "<br>"
        content = [
            self.heading(),
            self.heading(),
            f"<ul>{self.lines(8, 5, 'li')}</ul>",
            f"<blockquote>{self.line(25)}</blockquote>",
            f"<figure><img>{self.line(8, 'figcaption')}</figure>",
            f"<table>{self.some(lambda: '<tr>' + self.lines(2, 3, 'td'), 1, 3)}</table>",
        ]
        boilerplate = [self.form, self.hidden, self.menu]
        boilerplate += [
            self.advert,
            self.advert,
            self.sidebar,
            self.notice,
        ] * self.marked_up
        return (
            self.choice(content)
            if self.maybe(0.65)
            else self.set_apart(self.choice(boilerplate))
        )

    def set_apart(self, builder: Callable[[], str]) -> str:
        """Build in-article boilerplate, forcing class names on generic tags if the site is marked up."""
        saved_naming, self.naming = self.naming, self.marked_up
        html, self.naming = builder(), saved_naming
        return html

    def article(self) -> str:
        build_passage = partial(
            self.passage, self.choice(["p", "p", "p", "p", "div", "span"])
        )
        max_passages = self.choice([1, 4, 10, 25] if self.marked_up else [4, 16])
        body = self.some(build_passage, 1 + max_passages // 3, max_passages)
        if self.maybe(0.15):
            body += self.some(
                lambda: f"<section>{self.some(build_passage, 1, 4)}</section>", 1, 3
            )
        if self.maybe(0.3):
            body = self.region("div", "content_word", body, main=True)
        trailing_builders = [self.footer, self.sidebar, self.comments] * self.marked_up
        body += self.set_apart(
            partial(self.any_of, 0.12, self.menu, *trailing_builders)
        )
        title = self.labelled(
            self.choice(["h1"] * 5 + ["h2"]), self.words(7), main=True
        )
        tag = self.choice(["article", "article", "main"])
        if self.maybe(0.12):
            return self.labelled("span", title + body, main=True) + "<br>"
        if self.maybe(0.1):
            return title + self.region(tag, "content_word", body, main=True)
        if self.maybe(0.2):
            title = self.region("header", "header_word", title, main=True)
        return self.region(
            tag, "content_word", title * self.maybe(0.85) + body, main=True
        )

    def page(self) -> str:
        if self.maybe(0.05):
            return self.some(
                lambda: self.labelled("p", self.words(10), main=True), 1, 4
            )
        main_column = self.wrapped(self.article()) * self.maybe(0.96)
        main_column += self.any_of(
            0.3, self.comments, self.sidebar, self.advert, self.form
        )
        if self.maybe(0.4 * self.semantic):
            main_column = f"<main>{self.any_of(0.2, self.menu, self.advert, self.notice)}{main_column}</main>"
        columns = [
            self.wrapped(main_column),
            self.any_of(0.4, self.sidebar, self.advert),
        ]
        self.shuffle(columns)
        template = "<table><tr><td>{}<td>{}</table>" if self.maybe(0.08) else "{}{}"
        top = self.any_of(0.6, self.header, self.menu, self.advert, self.notice)
        bottom = self.any_of(0.85, self.footer) + self.any_of(
            0.15, self.notice, self.hidden
        )
        html = self.wrapped(top + self.wrapped(template.format(*columns)) + bottom)
        return f"<form>{html}</form>" if self.maybe(0.03) else html


def composed_pages(spark: SparkSession, num_pages: int, seed: int = 0) -> DataFrame:
    """Generate ``num_pages`` synthetic labelled pages in an ``html`` column."""

    def generate_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [_PageGenerator(page_seed).page() for page_seed in seeds.to_pylist()],
            pa.string(),
        )

    html = arrow_udf(generate_pages, "string")(xxhash64(lit(seed), "id"))
    return spark.range(num_pages).select(html.alias("html"))
