"""Generate labelled training pages from a crawl that has no manual labels.

Many pages have an ``article`` element that serves as a weak label. A model trained only on those would overfit to that
element, so the text of each sampled page is also rendered in synthetic layouts, with and without semantic tags and
class names. The article blocks of these layouts are known by construction.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Sequence
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame

from changefeed.llm.expressions import sanitize_text
from changefeed.llm.pages.blocks import extract_blocks
from changefeed.llm.pages.extraction import MAX_TRAINING_PAGE_BYTES, sample_pages
from changefeed.llm.workers import prepare_workers

# Maps each page part to its semantic tag, if any, and its common class names.
_PARTS = {
    "header": ("header", ["site-header", "masthead", "topbar"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs"]),
    "notice": (None, ["cookie-notice", "consent", "alert"]),
    "advert": (None, ["ad", "promo", "sponsored"]),
    "sidebar": ("aside", ["sidebar", "related", "widget"]),
    "form": ("form", ["newsletter", "search"]),
    "byline": (None, ["byline", "share", "post-meta"]),
    "comments": (None, ["comments", "discussion", "replies"]),
    "footer": ("footer", ["footer", "legal"]),
    "article": ("article", ["post", "entry-content", "story"]),
}
# A block is weakly labelled as article content if it has every feature in any one of these sets.
_ARTICLE_FEATURES = (
    {"zone:article"},
    {"in:article", "hint:header", "tag:h1"},
    {"outer_headline:True/beside_article"},
)
_HEADINGS = ["h2", "h3", "h4"]
_PARAGRAPHS = ["p"] * 7 + ["div", "div", "blockquote", "pre"]
# Page builders wrap each paragraph in its own containers.
_CELLS = ["{}"] * 6 + [
    '<div class="unit">{}</div>',
    '<div class="grid"><div class="cell">{}</div></div>',
]
_LABELLED_SCHEMA = pa.schema({"html": pa.string(), "main_text": pa.string()})


def generate_labelled_pages(
    pages: DataFrame, max_pages: int = 300, num_layouts: int = 3
) -> DataFrame:
    """Generate ``html`` and ``main_text`` rows from up to ``max_pages`` pages, with ``num_layouts`` variants each."""
    prepare_workers(pages.sparkSession)

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = (
                example
                for html in batch["html"]
                for example in _generate_examples(html.as_py(), num_layouts)
            )
            rows = [
                {"html": html, "main_text": "\n".join(lines)}
                for html, lines in examples
            ]
            yield pa.RecordBatch.from_pylist(rows, _LABELLED_SCHEMA)

    sample = sample_pages(
        pages.select("page_id", sanitize_text("html")),
        max_pages,
        MAX_TRAINING_PAGE_BYTES,
    )
    return sample.mapInArrow(label_batches, "html string, main_text string")


def _generate_examples(html: str, num_layouts: int) -> Iterator[tuple[str, list[str]]]:
    blocks = extract_blocks(html)
    article = [
        text
        for text, features in blocks
        if any(features >= required for required in _ARTICLE_FEATURES)
    ]
    if article:
        yield html, article
    paragraphs = article or [
        text for text, features in blocks if "furniture" not in features
    ]
    rng = random.Random(html)
    for _ in range(num_layouts if paragraphs else 0):
        layout = _Layout(paragraphs, rng)
        yield layout.page(), layout.main_blocks


class _Layout:
    """A random synthetic page built from a sample of the given paragraphs, with boilerplate drawn from their words."""

    def __init__(self, paragraphs: Sequence[str], rng: random.Random) -> None:
        self._rng = rng
        self._paragraphs = rng.sample(
            paragraphs, min(len(paragraphs), rng.randint(0, 12))
        )
        self._words = " ".join(paragraphs).split()
        self._style = rng.choice(["semantic", "named", "bare"])
        self._frame = rng.choice(
            ["div"] * 5 + ["section"] + ["td"] * (3 if self._style == "bare" else 1)
        )
        self._plain_name = rng.choice(["", "box"])
        self.main_blocks: list[str] = []

    def page(self) -> str:
        # On a sparse page, an isolated boilerplate block can't be identified from its neighbours.
        density = self._rng.choice([0.1, 0.5, 0.6])
        above = self._some(["notice", "header", "menu", "advert", "sidebar"], density)
        article = self._article()
        below = self._some(["byline", "comments", "sidebar", "form", "advert"], density)
        if article and self._style == "semantic" and self._rng.random() < 0.25:
            below = (
                _render_tag("div", _render_tag("article", self._furniture("sidebar")))
                + below
            )
        wrappers = {
            "semantic": ["main", "div"],
            "named": ["div", 'div id="content"'],
            "bare": ["div"],
        }[self._style]
        middle = _render_tag(self._rng.choice(wrappers), article + below)
        return _render_tag(
            "body", above + middle + self._some(["footer", "notice"], 0.6)
        )

    def _article(self) -> str:
        if not self._paragraphs:
            return ""
        choice = self._rng.choice
        is_hinted = self._style != "bare"
        headline = (
            self._main("h1", self._phrase(2, 12)) if self._rng.random() < 0.85 else ""
        )
        header = headline + self._some(["byline"], 0.3 * is_hinted, hinted=True)
        if is_hinted:
            header = choice(
                [
                    header,
                    _render_tag(
                        (
                            "header"
                            if self._style == "semantic"
                            else 'div class="post-header"'
                        ),
                        header,
                    ),
                ]
            )
        insert_parts = ["advert", "sidebar", "form", "notice", "menu"]
        cell_template = choice(_CELLS)
        insert_probability = choice([0.02, 0.02, 0.15]) * is_hinted
        body = "".join(
            cell_template.format(self._paragraph(text))
            + self._some(insert_parts, insert_probability, hinted=True)
            for text in self._paragraphs
        )
        footer = self._some(
            ["byline", "footer", "comments"], 0.2 * is_hinted, hinted=True
        )
        content = choice([body, body, f"<div>{body}</div>"]) + footer
        if (
            header == headline
            and self._style == "semantic"
            and self._rng.random() < 0.3
        ):
            return header + self._box("article", content)
        return self._box("article", header + content)

    def _paragraph(self, text: str) -> str:
        choice = self._rng.choice
        paragraph = self._main(choice(_PARAGRAPHS), text)
        kind = choice(["plain"] * 8 + ["section", "heading", "list", "table", "credit"])
        if kind == "credit":
            credit = choice(["", "© "]) + self._phrase(1, 8)
            self.main_blocks.append(credit)
            return paragraph + _render_tag(
                "p", _render_tag(choice(["a", "em"]), escape(credit))
            )
        if kind in ("section", "heading"):
            with_heading = self._main(choice(_HEADINGS), self._phrase(1, 7)) + paragraph
            return (
                f"<section>{with_heading}</section>"
                if kind == "section"
                else with_heading
            )
        if kind == "list":
            items = "".join(self._main("li", self._phrase(1, 14)) for _ in range(3))
            return paragraph + _render_tag(choice(["ul", "ol"]), items)
        if kind == "table":
            cells = "".join(self._main("td", self._phrase(1, 4)) for _ in range(3))
            return paragraph + _render_tag("table", _render_tag("tr", cells))
        return paragraph

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return self._styled(tag, text)

    def _styled(self, tag: str, text: str) -> str:
        """Render text with random inline markup. Both articles and boilerplate get it, so the model ignores it."""
        words = escape(text).split(" ")
        if len(words) > 3 and tag != "a" and self._rng.random() < 0.2:
            words[1] = _render_tag(self._rng.choice(["a", "em"]), words[1])
        content = " ".join(words)
        return _render_tag(
            tag,
            (
                _render_tag(self._rng.choice(["b", "span"]), content)
                if self._rng.random() < 0.1
                else content
            ),
        )

    def _some(
        self, parts: Sequence[str], probability: float, hinted: bool = False
    ) -> str:
        return "".join(
            self._box(part, self._furniture(part), hinted)
            for part in parts
            if self._rng.random() < probability
        )

    def _furniture(self, part: str) -> str:
        choice = self._rng.choice
        randint = self._rng.randint

        def render_text(tag: str, max_words: int, suffix: str = "") -> str:
            return self._styled(
                tag, self._phrase(1 + max_words // 8, max_words) + suffix
            )

        anchors = [render_text("a", choice([1, 2, 8])) for _ in range(randint(2, 6))]
        links = choice(
            [
                " | ".join(anchors),
                _render_tag(
                    choice(["ul", "ol"]),
                    "".join(_render_tag("li", anchor) for anchor in anchors),
                ),
            ]
        )
        heading = choice(["", render_text(choice(_HEADINGS), 4)])
        # Boilerplate is mostly sentences too. Without full stops here, the model would treat them as an article signal.
        sentence = self._phrase(2, choice([10, 30, 60])) + choice([".", ".", ""])
        prose = self._styled(choice(_PARAGRAPHS), sentence)
        if part == "comments":
            item_tag = choice(
                ["div", "li", "article" if self._style == "semantic" else "div"]
            )
            replies = (
                choice(["", render_text("div", 2)])
                + render_text(choice(_PARAGRAPHS), 90, ".")
                for _ in range(randint(1, 5))
            )
            return heading + _render_tag(
                "ol" if item_tag == "li" else "div",
                "".join(_render_tag(item_tag, reply) for reply in replies),
            )
        return {
            "header": choice(
                [
                    _render_tag("h1", render_text("a", 3)),
                    render_text("h1", 3),
                    render_text("div", 3),
                ]
            )
            + choice(["", links, render_text("p", 8)]),
            "menu": links,
            "notice": prose
            + choice(["", render_text("button", 2), render_text("a", 3)]),
            "advert": choice([prose, _render_tag("a", prose), escape(sentence)]),
            "sidebar": heading + choice([links, prose, prose + links]),
            "form": heading
            + choice(["", prose])
            + render_text("label", 8)
            + "<input>"
            + render_text("button", 2),
            "byline": choice([links, render_text("span", 5)]),
            "footer": choice(["", links]) + choice([prose, f"© {escape(sentence)}"]),
        }[part]

    def _box(self, part: str, content: str, hinted: bool = False) -> str:
        tag, class_names = _PARTS[part]
        # Even pages with descriptive markup have some boilerplate with uninformative class names.
        if self._style == "bare" or (
            part != "article" and not hinted and self._rng.random() < 0.15
        ):
            return self._framed(self._plain_name, content)
        if self._style == "semantic" and tag:
            return _render_tag(tag, content)
        return self._framed(self._rng.choice(class_names), content)

    def _framed(self, class_name: str, content: str) -> str:
        container = _render_tag(f'{self._frame} class="{class_name}"', content)
        return (
            _render_tag("table", _render_tag("tr", container))
            if self._frame == "td"
            else container
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._rng.choices(self._words, k=self._rng.randint(min_words, max_words))
        )


def _render_tag(opening_tag: str, content: str) -> str:
    name = opening_tag.split()[0]
    return f"<{opening_tag}>{content}</{name}>"
