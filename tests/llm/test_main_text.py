"""Tests for main-text extraction, using synthetic HTML pages."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.boosting import BoostedTrees
from rollbook.llm.corpus import read_table
from rollbook.llm.dom import Page
from rollbook.llm.dom_features import Forest
from rollbook.llm.main_text import MainTextExtractor
from rollbook.llm.page_layouts import MAIN_LETTER, generate_synthetic_page
from rollbook.operators.columns import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.odd_rows import LONG_TEXT, in_order, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, html string"

BLOCKS = [
    "Bridge to reopen in May",
    "The old river bridge will reopen in May after two years of repairs, the council said today.",
    "What changes",
    "Buses return to their former routes & cyclists get a lane of their own on the northern side.",
    "Tolls stay as they are.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(
    *map(html.escape, BLOCKS)
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
COMMENT_HTML = "<p>I drove over that bridge for thirty years and never saw anything wrong with it.</p>"
LAYOUTS = [
    f"<header><a href=/>The Post</a><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h3>Comments</h3>{f'<article>{COMMENT_HTML}</article>' * 12}</section></main>"
    f"<aside>{COMMENT_HTML}</aside><footer>© The Post. All rights reserved.</footer>",
    f"<div class=cookie-banner>We use cookies to improve your visit. <a>Accept</a></div>"
    f"<div id=topMenu>{NAV_LINKS_HTML}</div><div class='entry-content'>{ARTICLE_HTML}</div>"
    f"<div class=sidebar><h2>Most read</h2>{NAV_LINKS_HTML}</div><div class=comment>{COMMENT_HTML}</div>",
    f"<body class=has-sidebar><article>{ARTICLE_HTML.replace('<h2>', '<div class=ad>Buy now!</div><h2>')}"
    f"<form><label>Get our newsletter every week.</label><input><button>Go</button></form>"
    f"<div class=comments>{COMMENT_HTML * 3}</div></article><aside>{NAV_LINKS_HTML}</aside>",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><a>Imprint</a> | <a>Privacy</a></div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>© 2001 <a>The Post</a></table>",
    f"<form id=page><div class=nav>{NAV_LINKS_HTML}</div><div id=content>{ARTICLE_HTML}</div></form>",
    ARTICLE_HTML,
]


def extract_text_blocks(page_html: str) -> list[str]:
    return [text for text in Page(page_html).texts if text]


@pytest.fixture(scope="module")
def extract(spark):
    """Return an extraction function whose model is trained on synthetic pages only."""
    extractor = MainTextExtractor.fit(create_literal_df(spark, [], PAGES_SCHEMA))

    def extract_texts(html_pages: list[str | None]) -> list[str]:
        pages_df = with_conflicting_columns(
            create_literal_df(spark, enumerate(html_pages), PAGES_SCHEMA)
        ).coalesce(2)
        return in_order(
            extractor.extract(pages_df.selectExpr("*", "0 AS text")), "text", "page_id"
        )

    return extract_texts


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<P>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        (
            "x &amp;lt; &#233;&#xE9; &copy &nosuch; 1 < 2",
            ["x &lt; éé © &nosuch; 1 < 2"],
        ),
        (
            '<title>t<p></title><script>"</p><p>s"</script><!-- <p>c --><style>p{}</style>a',
            ["a"],
        ),
        ("<a title=\"x>y\">a</a><img alt='<p>'>b<hr>c</div></p>d", ["ab", "c", "d"]),
        (
            "a<svg><text>x</text></svg><span hidden>x</span><i style='display: none'>x</i>b",
            ["ab"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d</div><![bogus]>e<p class='cut",
            ["a", "b", "c", "d", "e"],
        ),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=range(7),
)
def test_splits_text_into_blocks(source, blocks):
    assert extract_text_blocks(source) == blocks


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 8, (6, 6000)).astype(np.float32)
    labels = (features[0] > 2) != (features[1] > 4)
    model = BoostedTrees.fit(features[:, :4000], labels[:4000], trees=20, depth=3)
    assert ((model.log_odds(features[:, 4000:]) > 0) == labels[4000:]).all()


def test_decode_finds_best_consistent_labelling():
    forest = Forest(
        [Page("<div><p>a</p><div>b<p>c</p></div></div>d"), Page("<p>e</p>")]
    )
    labellings = np.array(list(product([False, True], repeat=len(forest.parents))))
    labellings = labellings[(labellings <= labellings[:, forest.parents]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(50, len(forest.parents))):
        assert (
            forest.decode(log_odds).tolist()
            == labellings[(labellings @ log_odds).argmax()].tolist()
        )


def test_extracts_same_article_across_layouts(extract):
    assert extract(LAYOUTS) == ["\n".join(BLOCKS)] * len(LAYOUTS)


def test_exact_match_rate_on_held_out_layouts(extract):
    html_pages = [generate_synthetic_page(seed) for seed in range(10**6, 10**6 + 300)]
    expected = [
        "\n".join(b for b in extract_text_blocks(page) if b.startswith(MAIN_LETTER))
        for page in html_pages
    ]
    assert np.mean(np.equal(extract(html_pages), expected)) > 0.93


def test_handles_edge_case_pages_and_empty_input(extract):
    no_content_pages = [None, "", "  ", "<nav><a href=/>Home</a></nav>", "<a " * 50_000]
    nested_page = "<div>" * 5000 + f"<article>{ARTICLE_HTML}"
    long_page = f"<article><h1>Long</h1><p>{LONG_TEXT}"
    article = "\n".join(BLOCKS)
    assert extract([*no_content_pages, nested_page, nested_page, long_page]) == [
        ""
    ] * 5 + [article, article, f"Long\n{LONG_TEXT}"]
    assert extract([]) == []


def test_explicit_labels_override_markup(spark):
    def make_labelled_page(i: int) -> tuple:
        return f"<article>teaser {i}</article><aside>text {i}</aside>", f"text {i}"

    pages_df = create_literal_df(
        spark, map(make_labelled_page, range(40)), "html string, answer string"
    )
    extractor = MainTextExtractor.fit(
        pages_df, wanted="answer", layout_pages=0, sample_pages=30
    )
    assert extractor.extract(pages_df).where("text = answer").count() == 40


def test_query_returns_article_element_text(spark, larger_data):
    def get_article_text(page_html: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = collect_sorted_rows(read_table(spark, larger_data, "pages"))
    expected = [
        (page_id, url, get_article_text(page_html), len(get_article_text(page_html)))
        for page_id, url, page_html in pages
    ]
    assert collect_sorted_rows(queries.page_main_texts(spark, larger_data)) == expected
