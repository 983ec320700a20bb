"""Tests for main-text extraction. The pages, including their notices and reader comments, are synthetic test data."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpus import preserves_columns, with_conflicting_columns
from tollbook.llm.html.blocks import parse_blocks
from tollbook.llm.html.extraction import (
    extract_main_text,
    fit_labeller,
    extract_batch_texts,
)
from tollbook.llm.html.lstm import Labeller, train
from tollbook.sources.dataset import read_table

ARTICLE = [
    "Ferry timetable changes",
    "The harbour board met on Tuesday and agreed that the morning ferry will leave twenty minutes earlier from May.",
    "Why now",
    "Nobody objected.",
    "Fares stay as they are, and season tickets that were bought before the change remain valid until the autumn.",
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
FIRST_PARAGRAPH = f"<p>{ARTICLE[1]}</p>"
ARTICLE_REMAINDER = f"<h2>{ARTICLE[2]}</h2><p>{ARTICLE[3]}<p>{ARTICLE[4].replace('tickets', '<a href=/t>tickets</a>')}</p>"
NAV_LINKS = "<ul><li><a href=/>Start</a><li><a href=/n>Our news</a><li><a href=/s>Sport</a><li><a href=/w>Weather</a></ul>"
READER_COMMENT = "I have taken that boat for eleven years and it has not once left on time, so I doubt that this will matter."
HTML_FRAGMENTS = [
    " ",
    *"< </ > /> <! <![ &# x p a li td tr br div body html svg title class= hidden <p> <li> </p>".split(),
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Island Post</h1><nav>{NAV_LINKS}</nav></header><main><article><header>{TITLE}</header>
        {FIRST_PARAGRAPH}<aside><p>{READER_COMMENT}</p></aside>{ARTICLE_REMAINDER}</article><section id="comments"><h3>2 comments</h3>
        <article><p>{READER_COMMENT}</p></article></section></main><form><label>Your address</label><input></form>
        <footer><p>Printed and published on the quay.</p></footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieBanner">This site uses cookies.</div>
        <div id="top-menu">{NAV_LINKS}</div><div class="page with-sidebar"><div class="post">{TITLE}<div class="post-body">
        {FIRST_PARAGRAPH}<div class="ad-slot">Warm coats for cold crossings.</div>{ARTICLE_REMAINDER}</div></div><div class="comment-list">
        <div class="comment"><b>mo</b><p>{READER_COMMENT}</p></div></div><div class="sidebar"><h3>About us</h3>
        <p>{READER_COMMENT}</p></div></div><div class="site-footer">Printed and published on the quay.</div>""",
    "no hints": f"""<div class="x1">{NAV_LINKS}</div><div class="q7"><div class="zk">{TITLE}{FIRST_PARAGRAPH}{ARTICLE_REMAINDER}</div>
        <div class="vv"><h3>Comments</h3><div><div><a href=/u>mo</a> says:</div><p>{READER_COMMENT}</p></div>
        <div><div><a href=/u>jo</a> says:</div><p>Quite so.</p></div></div></div><div class="r2">{NAV_LINKS}</div>
        <div class="j">&copy; Island Post. All rights reserved</div>""",
    "no container": f"""<div class="banner">News from the island since 1921</div>{TITLE}{FIRST_PARAGRAPH}
        <p class="notice">{READER_COMMENT}</p>{ARTICLE_REMAINDER}<div class="promo"><p>{READER_COMMENT}</p></div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{TITLE}{FIRST_PARAGRAPH}{ARTICLE_REMAINDER}<tr><td>&copy; Post | <a href=/c>Contact</a></table>",
}


@pytest.fixture(scope="module")
def labeller(spark, small_data) -> Labeller:
    return fit_labeller(read_table(spark, small_data, "pages"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp; <b>b</b>c\n\t d&#233;&nbsp;</p>x", ["a & bc dé", "x"]),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- c --><p>a<noscript>n</noscript>",
            ["a"],
        ),
        ("<p><b>a<br>b<br> <br>c<p>d</b>e</i></div>f", ["a b", "c", "de", "f"]),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul><![odd]>", ["a", "b", "c", "d"]),
        (f"&#xD800; &#{'9' * 5000}; &unknown;", ["\ufffd \ufffd &unknown;"]),
    ],
    ids=[
        "references and space",
        "unseen text",
        "broken tags",
        "nested lists",
        "impossible references",
    ],
)
def test_parses_leaf_blocks(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = Labeller(
        *(
            rng.normal(0, 0.5, weights.shape)
            for weights in Labeller.untrained(5, width=3)
        )
    )
    vectors = rng.normal(size=(8, 5))
    lengths = np.array([2, 0, 5, 1])
    labels = rng.integers(2, size=8)

    def compute_loss(weights: Labeller) -> float:
        log_odds = weights.log_odds(weights.embed(vectors), lengths)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for name, gradient in model.gradient(vectors, lengths, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            model._replace(**{name: getattr(model, name) + sign * delta})
            for sign in (1, -1)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            np.sum(gradient * delta), rel=1e-4
        )


def test_learns_long_range_dependencies_in_both_directions():
    rng = np.random.default_rng(1)

    def generate_span_batch():
        start = rng.integers(0, 6, (16, 1))
        end = rng.integers(10, 16, (16, 1))
        markers = np.stack(
            [np.arange(16) == start, np.arange(16) == end], axis=2
        ).reshape(-1, 2)
        return (
            markers.astype("f4"),
            np.full(16, 16),
            ((np.arange(16) > start) & (np.arange(16) < end)).ravel(),
        )

    model = train(
        Labeller.untrained(2, width=8), iter(generate_span_batch, None), steps=300
    )
    vectors, lengths, labels = generate_span_batch()
    assert ((model.log_odds(model.embed(vectors), lengths) > 0) == labels).mean() > 0.99


def test_extracts_articles_from_unseen_pages(spark, medium_data, labeller):
    def get_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    rows = to_sorted_rows(
        extract_main_text(read_table(spark, medium_data, "pages"), labeller).select(
            "html", "text"
        )
    )
    assert rows and [text for _, text in rows] == [
        get_expected_text(page) for page, _ in rows
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts_and_vocabulary(labeller, layout):
    assert extract_batch_texts([LAYOUTS[layout]], labeller)[0].split("\n") == ARTICLE


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(labeller, fragments):
    assert len(extract_batch_texts(["".join(fragments)], labeller)) == 1


def test_handles_edge_case_rows(spark, labeller):
    paragraphs = [f"{ARTICLE[1]} {i}." for i in range(5000)]
    text_by_page = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS}</nav>": "",
        "<div>" * 5000 + f"<article>{FIRST_PARAGRAPH}": ARTICLE[1],
        f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Printed on the quay.": "\n".join(
            paragraphs
        ),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(page,) for page in text_by_page] * 2, "html string"),
        "text",
        "key",
    )
    result = extract_main_text(pages_df, labeller)
    assert_same_rows(result.select("html", "text"), [*text_by_page.items()] * 2)
    assert preserves_columns(result, "key")
    for df in (pages_df, pages_df.limit(0)):
        assert (
            extract_main_text(df, fit_labeller(df, layouts=20))
            .filter("text IS NOT NULL")
            .count()
            == df.count()
        )
