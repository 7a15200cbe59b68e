"""Synthetic pages with known main text, used to train the default block classifier.

Pages are assembled from typical article page components in four markup styles: semantic elements,
``div`` elements with class names, bare ``div`` elements, and no wrappers. The classifier does not
use the words themselves, so one placeholder word represents main text and another boilerplate.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from tocsin.llm.html_blocks import split_blocks
from tocsin.sources.records import local_table

_MAIN, _OTHER = "story", "other"
_MARKUP_STYLES = ("semantic", "named", "bare", "flat")


def generate_example_pages(
    spark: SparkSession, n_pages: int = 400, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages as rows of ``html`` and the expected ``main_text``."""
    rng = random.Random(seed)
    pages = [
        _PageGenerator(rng, _MARKUP_STYLES[i % len(_MARKUP_STYLES)]).html()
        for i in range(n_pages)
    ]
    rows = [
        (
            html,
            "\n".join(
                block.text for block in split_blocks(html) if _MAIN in block.text
            ),
        )
        for html in pages
    ]
    return local_table(spark, rows, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: random.Random, markup_style: str):
        self._chance = rng
        self._dialect = markup_style
        self._paragraph_tag = (
            "div" if markup_style != "flat" and rng.random() < 0.2 else "p"
        )

    def html(self) -> str:
        tag_and_class = self._chance.choice([("article", "post"), ("main", "content")])
        article = self._region(*tag_and_class, self._article())
        if self._chance.random() < 0.1:
            return article
        teaser = self._other("h3", 1, 3) + self._maybe(0.5, self._other("p", 8, 50))
        secondary_sections = [
            self._maybe(
                0.6, self._region("aside", "sidebar", teaser + self._links(2, 9))
            ),
            self._maybe(0.5, self._comments()),
        ]
        self._chance.shuffle(secondary_sections)
        body = article + "".join(secondary_sections)
        return "".join(
            [
                self._maybe(
                    0.3, self._region("dialog", "cookie-notice", self._notice())
                ),
                self._maybe(
                    0.6, self._region("header", "masthead", self._other("div", 1, 6))
                ),
                self._region("nav", "menu", self._links(1, 2)),
                self._maybe(0.5, self._advert()),
                self._maybe(0.3, self._other("div", 2, 14)),
                self._chance.choice([body, body, f"<main>{body}</main>"]),
                self._maybe(0.3, self._notice()),
                self._region(
                    "footer",
                    "footer",
                    self._maybe(0.5, self._links(1, 3)) + self._notice(),
                ),
            ]
        )

    def _article(self) -> str:
        has_role_hints = self._dialect in ("semantic", "named")
        parts = [
            self._maybe(0.85, f"<h1>{self._words(_MAIN, 1, 14)}</h1>"),
            self._paragraph(),
        ]
        for _ in range(self._chance.randint(0, 9)):
            items = "".join(f"<li>{self._words(_MAIN, 1, 20)}</li>" for _ in range(3))
            cells = "".join(f"<td>{self._words(_MAIN, 1, 4)}</td>" for _ in range(4))
            parts += [
                self._maybe(0.15, f"<h2>{self._words(_MAIN, 1, 8)}</h2>"),
                self._maybe(0.1, f"<ul>{items}</ul>"),
                self._maybe(0.04, f"<table><tr>{cells}</tr></table>"),
                self._maybe(0.08, f"<div>{self._words(_MAIN, 25, 120)}</div>"),
                self._maybe(0.08, self._advert()),
                self._maybe(
                    0.2 * has_role_hints,
                    self._region("form", "newsletter", self._notice()),
                ),
                self._paragraph(),
            ]
        parts += [
            self._maybe(0.3, self._links(2, 9)),
            self._maybe(0.3 * has_role_hints, self._comments()),
        ]
        return "".join(parts)

    def _paragraph(self) -> str:
        tag = self._paragraph_tag
        if self._chance.random() < 0.3:
            link = self._maybe(0.2, f" <a>{self._words(_MAIN, 1, 3)}</a>")
            return f"<{tag}>{self._words(_MAIN, 1, 12)}{link}</{tag}>"
        link = self._maybe(0.3, f" <a>{self._words(_MAIN, 1, 10)}</a>")
        return f"<{tag}>{self._words(_MAIN, 12, 150)}{link}</{tag}>"

    def _comments(self) -> str:
        byline = (
            f"<div><a>{self._words(_OTHER, 1, 2)}</a> {self._words(_OTHER, 0, 3)}</div>"
        )
        tag = "div" if self._dialect == "flat" else self._chance.choice(["div", "p"])
        n_comments = self._chance.randint(1, 4)
        comments = [
            f"<div>{byline}{self._other(tag, 2, 70)}</div>" for _ in range(n_comments)
        ]
        thread = self._other("h3", 1, 2) + "".join(comments)
        return self._region("section id=comments", "comments", thread)

    def _advert(self) -> str:
        slogan = self._words(_OTHER, 1, 16)
        return self._region(
            "aside", "ad", self._chance.choice([slogan, f"<a>{slogan}</a>"])
        )

    def _notice(self) -> str:
        link = self._maybe(0.6, f" <a>{self._words(_OTHER, 1, 4)}</a>")
        tag = self._chance.choice(["div", "div", "p"])
        return (
            f"<{tag}>{self._words(_OTHER, 3, 50 if tag == 'p' else 25)}{link}</{tag}>"
        )

    def _links(self, min_words: int, max_words: int) -> str:
        labels = (
            self._words(_OTHER, min_words, max_words)
            for _ in range(self._chance.randint(2, 7))
        )
        return (
            "<ul>" + "".join(f"<li><a>{label}</a></li>" for label in labels) + "</ul>"
        )

    def _region(self, semantic_tag: str, class_name: str, inner_html: str) -> str:
        start_tag = {
            "semantic": semantic_tag,
            "named": f"div class={class_name}",
            "bare": "div",
        }.get(self._dialect)
        return (
            f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
            if start_tag
            else f"<br>{inner_html}<br>"
        )

    def _other(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self._words(_OTHER, min_words, max_words)}</{tag}>"

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * self._chance.randint(min_words, max_words))

    def _maybe(self, probability: float, fragment: str) -> str:
        return fragment if self._chance.random() < probability else ""
