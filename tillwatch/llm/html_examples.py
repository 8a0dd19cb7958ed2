"""A small synthetic dataset for training the content extractor when no real labelled pages are available.

Pages are assembled from hand-labelled sections. Each section can be rendered as semantic markup, a ``div`` with
a class, or a plain ``div``, so the decision tree learns to use names where present and block statistics otherwise.
The features do not depend on word meaning, so the text is numbered filler.
"""

from __future__ import annotations

from itertools import count
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SEMANTIC, _NAMED, _ANONYMOUS = range(3)


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.style = seed % 3
        self.numbers = count()
        self.main_blocks: list[str] = []

    def filler(self, min_words: int, max_words: int, suffix: str = "") -> str:
        return (
            " ".join(
                [
                    f"block{next(self.numbers)}",
                    *["word"] * self.random.randint(min_words - 1, max_words - 1),
                ]
            )
            + suffix
        )

    def main(self, min_words: int, max_words: int, suffix: str = "") -> str:
        self.main_blocks.append(self.filler(min_words, max_words, suffix))
        return self.main_blocks[-1]

    def maybe(self, probability: float, fragment: str) -> str:
        return fragment if self.random.random() < probability else ""

    def part(self, tag: str, class_name: str, content: str) -> str:
        if self.style == _SEMANTIC and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        return (
            f"<div>{content}</div>"
            if self.style == _ANONYMOUS
            else f'<div class="{class_name}">{content}</div>'
        )

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.filler(1, max_words)}</a>'
            for _ in range(self.random.randint(2, 7))
        ]
        if self.random.random() < 0.3:
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def advert(self) -> str:
        text = self.filler(3, 25, self.maybe(0.5, "."))
        is_link = self.style == _ANONYMOUS or self.random.random() < 0.5
        return self.part(
            "div", "advert", f'<a href="/">{text}</a>' if is_link else text
        )

    def comments(self) -> str:
        comments = [
            f'<div><div><a href="/">{self.filler(1, 2)}</a> wrote</div><p>{self.filler(3, 45, ".")}</p></div>'
            for _ in range(self.random.randint(1, 4))
        ]
        return self.part(
            "div", "comments", f"<h3>{self.filler(1, 2)}</h3>" + "".join(comments)
        )

    def passage(self) -> str:
        draw = self.random.random()
        if draw < 0.5:
            return f"<p>{self.main(12, 160, self.maybe(0.9, '.'))}</p>"
        if draw < 0.7:
            return f"<p>{self.main(1, 12, self.maybe(0.8, '.'))}</p>"
        if draw < 0.8:
            return f"<h2>{self.main(1, 8)}</h2><p>{self.main(12, 90, '.')}</p>"
        if draw < 0.86:
            return (
                "<ul>"
                + "".join(
                    f"<li>{self.main(1, 14, self.maybe(0.3, '.'))}</li>"
                    for _ in range(3)
                )
                + "</ul>"
            )
        if draw < 0.9:
            return f"<blockquote><p>{self.main(5, 50, '.')}</p></blockquote>"
        if draw < 0.93 and self.style != _ANONYMOUS:
            return f'<p><a href="/">{self.main(1, 12)}</a></p>'
        return self.advert()

    def article(self) -> str:
        content = (
            f"<h1>{self.main(1, 14, self.maybe(0.2, '.'))}</h1>"
            if self.random.random() < 0.9
            else ""
        )
        headline = ""
        if self.random.random() < 0.15:
            headline, content = content, ""
        content += (
            f"<p>{self.main(50 if self.style == _ANONYMOUS else 1, 120, '.')}</p>"
        )
        content += "".join(self.passage() for _ in range(self.random.randint(0, 10)))
        if self.style != _ANONYMOUS:
            content += self.maybe(
                0.2, self.part("footer", "share", self.links(2))
            ) + self.maybe(0.2, self.comments())
        tag, class_name = (
            ("main", "content") if self.random.random() < 0.3 else ("article", "post")
        )
        return headline + self.part(tag, class_name, content)

    def html(self) -> str:
        article = self.article()
        if self.random.random() < 0.4:
            self.style = _ANONYMOUS
        top_sections = [
            self.maybe(
                0.4,
                self.part(
                    "div",
                    "cookie-notice",
                    f'{self.filler(8, 35, ".")} <a href="/">Accept</a>',
                ),
            ),
            self.maybe(
                0.6,
                self.part(
                    "header",
                    "header",
                    f"<h1>{self.filler(1, 3)}</h1><p>{self.filler(2, 9)}</p>",
                ),
            ),
            self.part("nav", "menu", self.links(2)),
            self.maybe(0.4, self.advert()),
        ]
        about = self.maybe(0.5, f"<p>{self.filler(8, 40, '.')}</p>")
        sidebar = self.maybe(
            0.6,
            self.part(
                "aside",
                "sidebar",
                f"<h3>{self.filler(1, 3)}</h3>{about}{self.links(9)}",
            ),
        )
        bottom_sections = [
            self.maybe(0.5, self.comments()),
            self.maybe(
                0.3,
                self.part("form", "newsletter", f"<p>{self.filler(3, 15)}</p><input>"),
            ),
            self.part(
                "footer",
                "footer",
                self.maybe(0.5, self.links(2))
                + self.filler(3, 25, self.maybe(0.5, ".")),
            ),
        ]
        middle_sections = self.random.sample([article, sidebar], 2)
        return (
            "<html><body>"
            + "".join([*top_sections, *middle_sections, *bottom_sections])
            + "</body></html>"
        )


def generate_example_pages(spark: SparkSession, seeds: range = range(600)) -> DataFrame:
    """Generate one page per seed, with its ``html`` and its main-content ``text`` (one line per block)."""
    generators = [_PageGenerator(seed) for seed in seeds]
    html_pages = [generator.html() for generator in generators]
    return spark.createDataFrame(
        pa.table(
            {
                "html": html_pages,
                "text": ["\n".join(generator.main_blocks) for generator in generators],
            }
        )
    )
