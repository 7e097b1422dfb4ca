"""Tests for HTML main text extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgauge.llm.dom import parse_html
from reelgauge.llm.extraction import (
    extract_main_text,
    fit_extractor,
    general_extractor,
    predict_main_texts,
)
from reelgauge.llm.sample_pages import sample_pages
from reelgauge.llm.tree_model import Forest, TreeModel

TITLE = "The ferry returns"
ARTICLE_PARAGRAPHS = [
    "After nine years in a shed, the old ferry crossed the sound again on Sunday, to loud cheers.",
    "It was late.",
    "Volunteers replaced most of the hull, and hope to keep a daily timetable through the summer.",
]
READER_COMMENT = "I remember taking it to school every day, and it was never on time in those days either. "
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS)
MENU_HTML = '<a href="/">Home</a> | <a href="/n">News</a> | <a href="/s">Sport</a>'
HTML_FRAGMENTS = "<p> </p> <li> <h1> </h2> <a <![ <!-- & &#0; <td> </b> x > '".split()
LAYOUTS = [
    f"<header><h1>Sound Post</h1><nav>{MENU_HTML}</nav></header><main><article><header><h1>{TITLE}</h1>"
    f"</header>{ARTICLE_HTML}<aside>Boats are half price this week.</aside><section id=comments>"
    f"<article><p>{READER_COMMENT * 9}</article></section></article></main><footer>All ours.</footer>",
    f'<div id="cookieBar">We use cookies to improve this site.</div><div class=topNav>{MENU_HTML}</div>'
    f'<div class="wrap with-sidebar"><div class=story><h2>{TITLE}</h2><p>{ARTICLE_PARAGRAPHS[0]}'
    f'<div class="inline-ad">Boats are half price this week.</div><p>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}</div>'
    f"<div class=sidebar><p>{READER_COMMENT * 3}</div></div>",
    f"<div class=q1>{MENU_HTML}</div><div class=q2><div class=q3><h1>{TITLE}</h1>{ARTICLE_HTML}</div>"
    f"<div class=q4><h3>Readers</h3>{f'<div class=q5><b>Kim</b><p>{READER_COMMENT}</p></div>' * 4}</div>"
    "</div><div class=q6>&copy; Sound Post</div>",
    f"<form><table><tr><td>{MENU_HTML}<td><h1>{TITLE}</h1>{'<br><br>'.join(ARTICLE_PARAGRAPHS)}"
    "<tr><td colspan=2>&copy; Sound Post</table></form>",
]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5])
    levels = [np.array(n) for n in ([0, 5], [1, 4], [2, 3])]
    forest = Forest(
        parents, levels, rng.integers(4, size=(2, 6)), rng.integers(4, size=6)
    )
    model = TreeModel(rng.normal(size=(2, 4, 3)), rng.normal(size=(4, 3, 3)))
    expected = np.zeros((6, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        node_scores = model.node_weights[[[0], [1]], forest.features, states]
        edge_scores = model.edge_weights[forest.edge_kinds, states[parents], states][
            1:5
        ]
        expected[range(6), states] += np.exp(node_scores.sum() + edge_scores.sum())
    assert np.allclose(model.marginals(forest)[0], expected / expected[0].sum())


def test_parser_decodes_blocks_and_skips_hidden_text():
    html = (
        "<title>T</title><script>'</p>'</script><p>a &amp;\n <b>b</b>c&#33;<br>d<p hidden>x<p>e"
        "<!-- x --><span style='display: none'>x</span><ul><li>f<li>g</ul>"
        "<noscript><p>x</noscript>h"
    )
    assert [n.text for n in parse_html(html).nodes if n.text] == ["a & bc!", *"defgh"]


@pytest.mark.parametrize("body", LAYOUTS, ids=["tags", "names", "unmarked", "table"])
def test_extracts_article_from_each_layout(body):
    html = f"<html><head><title>{TITLE} - Sound Post</title></head><body>{body}"
    assert predict_main_texts(general_extractor(), [html]) == [
        "\n".join([TITLE, *ARTICLE_PARAGRAPHS])
    ]


def test_exact_match_rate_on_unseen_layouts():
    htmls, texts = zip(*sample_pages(3000, seed=1))
    assert (
        np.mean(np.array(predict_main_texts(general_extractor(), htmls)) == texts) > 0.9
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert (
        len(
            predict_main_texts(
                general_extractor(), [" ".join(fragments), "".join(fragments)]
            )
        )
        == 2
    )


def test_extractor_learns_main_content_from_labelled_pages(frame):
    article = f"<article><p>{ARTICLE_PARAGRAPHS[0]}</article>"
    pages = [(f"{article}<aside><p>Note {n}</aside>", f"Note {n}") for n in "123"]
    model = fit_extractor(
        frame("html string, text string", [*pages[:2], (None, "x"), ("", "")])
    )
    assert predict_main_texts(model, [pages[2][0]]) == ["Note 3"]


def test_handles_edge_case_rows_and_column_collisions(frame):
    article_text = "\n".join(ARTICLE_PARAGRAPHS)
    expected = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (ARTICLE_PARAGRAPHS[0], ARTICLE_PARAGRAPHS[0]),
    ]
    expected += [(ARTICLE_HTML, article_text)] * 2 + [
        ("<div>" * 3000 + ARTICLE_HTML, article_text)
    ]
    expected.append(
        (f"<article>{ARTICLE_HTML * 5000}", "\n".join([article_text] * 5000))
    )
    pages = frame("html string, text int", [(html, 1) for html, _ in expected])
    assert [tuple(row) for row in extract_main_text(pages).collect()] == expected
    assert extract_main_text(pages.limit(0)).isEmpty()
