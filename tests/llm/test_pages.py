"""Tests for main text extraction from HTML pages. All inline pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from changefeed.llm.pages.blocks import extract_blocks
from changefeed.llm.pages.crf import Crf, fit_crf, marginals
from changefeed.llm.pages.extraction import (
    extract_main_text,
    extract_page_text,
    train_extractor,
)
from changefeed.llm.pages.labelling import generate_labelled_pages
from changefeed.llm.tables import read_corpus_table
from tests.building import make_df
from tests.llm.corpora import generate_text

HEADLINE, FIRST, SECOND, OTHER = (
    generate_text(seed, words) for seed, words in enumerate((6, 70, 45, 30))
)
ARTICLE_HTML = f"<h1>{HEADLINE}</h1><p>{FIRST}.<p>Yes.<h2>More</h2><p>{SECOND}.</p>"
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><div role=dialog><p>{OTHER}.</div><main>
        <article>{ARTICLE_HTML}<aside><p>{OTHER}.</aside><section id=comments><h2>Replies</h2>
        <ol><li><article><p>{OTHER * 9}.</article></ol>
        </section></article><form><p>{OTHER}.<button>Send</button></form></main><footer><p>{OTHER}.</footer>""",
    "named": f"""<body class="has-sidebar"><div id=topNav>{LINKS}</div><div class=cookie-bar>{OTHER}.</div><div id=main>
        <div class="post tag-social">{ARTICLE_HTML}<div class=ad-slot>{OTHER}.</div></div><div class=comment-list><div><p>
        {OTHER * 9}.</div></div><div class=sidebar><h2>About</h2><p>{OTHER}.</div></div><div id=footer>© Site</div>""",
    "bare": f"<div>{LINKS}</div><div class=x1>{ARTICLE_HTML}</div><div class=x2><p>{OTHER}.</div><div>{LINKS}© Site</div>",
    "wrapped in a form": f"<form id=page><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div><footer>{OTHER}.</footer></form>",
    "unclosed menu": f"<nav>{LINKS}<article>{ARTICLE_HTML}</article><footer>{OTHER}.</footer>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td><p>{OTHER}.</p>{LINKS}<tr><td>© Site</table>",
    "table with a long footer": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td colspan=2>© {generate_text(9, 12)}.</table>",
    "misleading class names": f"""<nav>{LINKS}</nav><div class="layout sidebar-left"><div class="post comments-open">
        {ARTICLE_HTML}</div><div class=sidebar><p>{OTHER}.</div></div><footer>{OTHER}.</footer>""",
    "headline above the article": f"<nav>{LINKS}</nav>{ARTICLE_HTML.replace('</h1>', '</h1><article>')}</article><p>{OTHER}.",
    "advert between paragraphs": f"<div>{ARTICLE_HTML.replace('<h2>', f'<div class=ad-slot>{generate_text(9, 12)}.</div><h2>')}</div>",
    "page builder": f"""<div>{LINKS}</div><div><h1>{HEADLINE}</h1><div class=r><div class=c><p>{FIRST}.</div></div>
        <div class=r><div class=c><p>Yes.</div></div><div class=r><div class=c><h2>More</h2><p>{SECOND}.</div></div>
        </div><div><p>{OTHER}.</div>""",
}


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train_extractor(
        generate_labelled_pages(
            read_corpus_table(spark, str(data_root / "sf0.01"), "pages")
        )
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>c --><p hidden>h</p>",
            [],
        ),
        (
            "<P>a<b>b</B> \n c&nbsp;&lt;i&gt;&#233;&amp;amp;<br>d<p>e",
            ["ab c <i>é&amp;", "d", "e"],
        ),
        ("a < b</i></div><![odd]><p title='>'>c", ["a < b", "c"]),
        (f"x&#{'9' * 5000};", ["x\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 5000 + "deep<script>no</script>", ["deep"]),
    ],
    ids=["unseen", "inline", "broken", "overlong reference", "deep"],
)
def test_blocks_contain_exactly_the_visible_text(page, texts):
    assert [block.text for block in extract_blocks(page)] == texts


def test_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 8):
        emissions, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        labellings = np.array(list(product((0, 1), repeat=length)))
        scores = np.array(
            [
                emissions @ labels + sum(transitions[pair] for pair in pairwise(labels))
                for labels in labellings
            ]
        )
        crf = Crf(
            {str(i): emission for i, emission in enumerate(emissions.tolist())},
            transitions.tolist(),
        )
        assert crf.decode([[str(i), "unknown"] for i in range(length)]) == list(
            labellings[scores.argmax()]
        )
        probs, _ = marginals(
            np.tile(emissions, 2), transitions, np.tile(np.arange(length), 2)
        )
        assert probs == pytest.approx(
            np.tile(np.average(labellings, axis=0, weights=np.exp(scores)), 2)
        )


def test_block_with_uninformative_features_inherits_neighbour_label():
    crf = fit_crf(
        [[["yes"], ["?"], ["yes"], ["no"], ["?"], ["no"]]] * 20,
        [[True] * 3 + [False] * 3] * 20,
    )
    assert (
        crf.decode([["yes"], ["?"], ["?"], ["yes"], ["no"], ["?"], ["no"]])
        == [True] * 4 + [False] * 3
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert extract_page_text(LAYOUTS[layout], model).split("\n") == [
        HEADLINE,
        f"{FIRST}.",
        "Yes.",
        "More",
        f"{SECOND}.",
    ]


@pytest.mark.parametrize("boxes", [4, 40, 5000])
def test_extracts_article_nested_in_misleading_wrappers(model, boxes):
    page = f"<form><nav>{LINKS}</nav>{'<div class=widget>' * boxes}{ARTICLE_HTML}{'</div>' * boxes}<footer>{OTHER}.</footer>"
    expected = [HEADLINE, f"{FIRST}.", "Yes.", "More", f"{SECOND}."]
    assert [
        block.text
        for block in extract_blocks(page)
        if "zone:furniture" not in block.features
    ] == expected
    assert extract_page_text(page, model).split("\n") == expected


@pytest.mark.parametrize("opening", ["<div>", "<x-{}>"])
def test_markup_hints_and_hidden_attribute_apply_at_any_depth(model, opening):
    page = "".join(map(opening.format, range(5000))) + LAYOUTS["semantic"].replace(
        "<h2>", "<p hidden>Unseen.</p><h2>"
    )
    assert extract_page_text(page, model).split("\n") == [
        HEADLINE,
        f"{FIRST}.",
        "Yes.",
        "More",
        f"{SECOND}.",
    ]


def test_extracts_exact_article_text_from_unseen_sample_pages(spark, data_root, model):
    for page in extract_main_text(
        read_corpus_table(spark, str(data_root / "sf0.1"), "pages"), model
    ).collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("(?s).*<article>|</article>.*|</?b>", "", page.html),
        )
        assert page.text == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )


def test_handles_null_empty_boilerplate_and_long_pages(spark, model):
    long_page = f"<article>{f'<p>{FIRST}.' * 3000}"
    rows = [
        (None, page, "extra")
        for page in (
            None,
            "",
            f"<nav>{LINKS}</nav><footer>{OTHER}",
            long_page,
            long_page,
        )
    ]
    actual = extract_main_text(
        make_df(spark, "page_id bigint, html string, text string", rows), model
    ).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        *["\n".join([f"{FIRST}."] * 3000)] * 2,
    ]


def test_extractor_learns_main_text_from_hand_labelled_pages(spark):
    rows = [
        (f"<article>a{n}</article><footer>f{n}</footer>", f"f{n}") for n in range(9)
    ] + [(None, ""), ("<p>x", None)]
    footer_model = train_extractor(
        make_df(spark, "html string, main_text string", rows)
    )
    assert (
        extract_page_text(
            "<article>story</article><footer>imprint</footer>", footer_model
        )
        == "imprint"
    )
