"""Test HTML parsing, message passing against brute-force enumeration, and text extraction from unseen layouts.

The pages and their comments are synthetic.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tests.llm.support import corpus, generate_text
from tests.support import assert_rows_equal, frame
from tierhouse.llm.pages.dom import parse
from tierhouse.llm.pages.extraction import extract_main_text, train_extractor
from tierhouse.llm.pages.layouts import generate_synthetic_pages
from tierhouse.llm.pages.tree_model import Forest, TreeModel

PAGE_SCHEMA = "page_id bigint, html string"
ARTICLE_LINES = [
    "Tides & harbours",
    f"{generate_text(1, 60)}.",
    "Yes.",
    "The second part",
    "one",
    "two",
    f"{generate_text(2, 40)}.",
]
ARTICLE_HTML = "<h1>Tides &amp; harbours</h1><p>{1}<p>{2}</p><h2>{3}</h2><ul><li>{4}<li>{5}</ul><p>{6}</p>".format(
    *ARTICLE_LINES
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/c>Contact us</a></ul>"
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(n, 90)}.</p><a href=#>Reply</a></div>"
    for n in range(4)
)
AD_HTML = f"<div class=ad-box>{generate_text(7, 15)}</div>"
LAYOUTS = [
    f"<header><h1>The Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>4 comments</h2>{COMMENTS_HTML}</section></main><aside><p>{generate_text(5)}</aside><footer>© Site",
    f"<div class=cookieBar>We use cookies. {generate_text(6, 20)}</div><div class='page has-sidebar'><div class=post-body>"
    f"{ARTICLE_HTML.replace('<h2>', AD_HTML + '<h2>')}<form><label>Mail</label><input></form></div>"
    f"<div class=sidebar>{generate_text(8, 30)}{NAV_LINKS_HTML}</div></div>",
    f"<div class=a1>{NAV_LINKS_HTML}</div><div class=b2><div class=c3>{ARTICLE_HTML}</div><div class=d4>{COMMENTS_HTML}</div></div>"
    f"<div class=e5>{generate_text(9, 12)}</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def extractor(spark):
    return train_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n <b>b</b><i>c</i>&nbsp;&lt;d&#x3E; <br>e<p>f<div>g</div>h",
            ["a bc <d>", "e", "f", "g", "h"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>c -->a<svg><text>s</text></svg>",
            ["a"],
        ),
        (
            "<p hidden>x<p>a<span style='display: none'>y</span></b></div><![odd]>b",
            ["ab"],
        ),
        (f"&#{'9' * 5000}; &#0000000065;", ["\ufffd A"]),
    ],
)
def test_parse_returns_visible_text_blocks(html, blocks):
    assert [node.text for node in parse(html).nodes if node.text] == blocks


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 1, 1, 0, -1]
    depths = [0, 1, 2, 2, 1, 0]
    model = TreeModel(rng.normal(size=(3, 6)), rng.normal(size=(3, 3)))
    nodes = np.arange(6)
    node_totals = np.zeros((3, 6))
    edge_totals = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edges = states[parents[1:5]], states[1:5]
        weight = np.exp(model.weights[states, nodes].sum() + model.ties[edges].sum())
        node_totals[states, nodes] += weight
        np.add.at(edge_totals, edges, weight)
    normalizer = node_totals[:, 0].sum()
    inferred = model.infer(Forest(np.array(parents), np.array(depths), nodes, nodes))
    assert all(
        map(
            np.allclose,
            inferred,
            (np.log(normalizer), node_totals / normalizer, edge_totals / normalizer),
        )
    )


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_article_regardless_of_layout(extractor, layout):
    assert (
        extractor.main_texts([parse(LAYOUTS[layout])])[0].split("\n") == ARTICLE_LINES
    )


def test_extraction_has_high_precision_and_recall_on_held_out_layouts(spark, extractor):
    rows = extract_main_text(
        generate_synthetic_pages(spark, 150, seed=1), extractor, ["main_text"]
    ).collect()
    matched_chars = sum(
        len(line)
        for row in rows
        for line in {*row.text.split("\n")} & {*row.main_text.split("\n")}
    )
    assert all(
        matched_chars > 0.96 * sum(len(row[column].replace("\n", "")) for row in rows)
        for column in ("text", "main_text")
    )


def test_extracts_edge_case_pages_without_truncation(spark, extractor):
    paragraphs = [f"{generate_text(n, 30)}." for n in range(6000)]
    nested_html = f"{'<div>' * 3000}<article>{ARTICLE_HTML}</article>"
    cases = [(1, None, ""), (2, "", ""), (3, f"<nav>{NAV_LINKS_HTML}", "")]
    cases += [(4, f"<article><p>{'<p>'.join(paragraphs)}", "\n".join(paragraphs))]
    cases += [(None, nested_html, "\n".join(ARTICLE_LINES))] * 2
    pages = corpus(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    assert_rows_equal(
        extract_main_text(pages, extractor, ["page_id"]), [case[::2] for case in cases]
    )
    assert extract_main_text(corpus(spark, [], PAGE_SCHEMA), extractor, []).isEmpty()


def test_extractor_returns_empty_text_without_labelled_pages(spark):
    untrained = train_extractor(
        frame(
            spark, "html string, main_text string", [(None, "a"), (ARTICLE_HTML, None)]
        )
    )
    assert untrained.main_texts([parse(ARTICLE_HTML)]) == [""]
