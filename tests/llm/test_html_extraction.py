"""Tests for HTML parsing, boosting, decoding and main-content extraction on hand-written synthetic pages."""

from itertools import product

import numpy as np
import pytest

from shelfcast.llm.boosted_trees import TreeSettings, fit_boosted_trees
from shelfcast.llm.dom import parse_pages
from shelfcast.llm.html_extraction import select_content_nodes, fit_extractor
from shelfcast.llm.page_layouts import composed_pages
from tests.llm.support import documents, prose
from tests.support import to_sorted_rows

ONE = prose(1, 60)
TWO = prose(2, 45)
THREE = prose(3, 70)
OTHER = prose(4, 40)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>Bread</a><li><a href='/b?x=>'>About us</a></ul>"
BODY_HTML = f"<p>{ONE}</p><p>Short one.</p><p>{TWO}</p>"
EXPECTED_BLOCKS = ["Rye is back", ONE, "Short one.", TWO]
PAGES = {
    "semantic": (
        f"<!DOCTYPE html><html><head><title>Rye</title><style>p{{}}</style></head><body>"
        f"<header><h1>The Bakery</h1><nav>{NAV_LINKS_HTML}</nav></header>"
        f'<div class="cookie-banner"><p>{OTHER}</p><button>Accept</button></div>'
        f"<main><article><header><h1>Rye is back</h1></header>{BODY_HTML}"
        f'<div class="ad-slot">{OTHER}</div><h2>How to bake it</h2><ul><li>Flour<li>Salt</ul>'
        f"<blockquote>{THREE}</blockquote><footer>Filed under bread</footer></article>"
        f'<section id="comments"><h2>Comments</h2><article><p>{OTHER} {OTHER}</p></article>'
        f"<form><p>Leave a reply</p><textarea>x</textarea></form></section></main>"
        f"<aside><h3>About</h3><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>",
        [*EXPECTED_BLOCKS, "How to bake it", "Flour", "Salt", THREE],
    ),
    "class names": (
        f'<div id="page" class="has-sidebar"><div id="topMenu">{NAV_LINKS_HTML}</div>'
        f'<div class="post-content"><h1>Rye is back</h1>{BODY_HTML}</div>'
        f'<div class="comment-list"><div class="comment"><p>{OTHER} {THREE}</p></div></div>'
        f'<div class="sidebar"><p>{OTHER}</p>{NAV_LINKS_HTML}</div><div id="footer">{OTHER}</div></div>',
        EXPECTED_BLOCKS,
    ),
    "bare": (
        f"<div>{NAV_LINKS_HTML}</div><div><h1>Rye is back</h1>{BODY_HTML}</div>"
        f"<div>&copy; 2020 <a href=/>Terms</a> <a href=/>Privacy</a></div>",
        EXPECTED_BLOCKS,
    ),
    "table": (
        f"<TABLE><TR><TD>{NAV_LINKS_HTML}<TD><H1>Rye is back</H1><P>{ONE}<P>Short one.<P>{TWO}</TABLE>",
        EXPECTED_BLOCKS,
    ),
    "broken": (
        f'<script>var t="</p><p>no";</script><nav>{NAV_LINKS_HTML}</nav><!-- <p>no</p> --><article>'
        f"<h1>R&amp;D &lt;b&gt; &#x1F35E;</h1><p><b>{ONE}<br><p>a\n\t<i>b</i>c&nbsp;1 < 2</span>"
        f'<p style="display: none">{OTHER}<p>{TWO}<a href="cut off',
        ["R&D <b> 🍞", ONE, "a bc 1 < 2", TWO],
    ),
    "short article": (
        f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>{OTHER}</div><article><h1>Closed</h1><p>Back soon.</p>"
        f"</article><footer>{THREE}</footer>",
        ["Closed", "Back soon."],
    ),
    "one paragraph": ("<p>Just this.</p>", ["Just this."]),
    "no markup": (ONE, [ONE]),
    "no article": (f"<nav>{NAV_LINKS_HTML}</nav><footer>{OTHER}</footer>", []),
    "very long": (f"<article>{f'<p>{ONE}</p>' * 5000}</article>", [ONE] * 5000),
    "very deep": (f"<article>{'<div>' * 5000}{BODY_HTML}", EXPECTED_BLOCKS[1:]),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(spark)


@pytest.fixture(scope="module")
def extracted(spark, extractor):
    rows = [(None, name, html) for name, (html, _) in PAGES.items()]
    pages_df = documents(spark, rows * 2, "html string")
    return to_sorted_rows(pages_df.select("text", extractor.main_text("html")))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_main_content(extracted, name):
    assert [text for page_name, text in extracted if page_name == name] == [
        "\n".join(PAGES[name][1])
    ] * 2


def test_empty_input_returns_no_rows(spark, extractor):
    assert (
        to_sorted_rows(documents(spark, []).select(extractor.main_text("text"))) == []
    )


def test_generalises_to_unseen_layouts(spark, extractor):
    pages_df = composed_pages(spark, 300, seed=1)
    mismatched_chars = total_chars = 0
    for html, text in pages_df.select("html", extractor.main_text("html")).collect():
        nodes = parse_pages([html])
        expected_blocks = {
            block for block, is_main in zip(nodes.text, nodes.labelled_main) if is_main
        }
        mismatched_chars += sum(map(len, expected_blocks ^ set(text.split("\n"))))
        total_chars += sum(map(len, expected_blocks))
    assert mismatched_chars / total_chars < 0.05


@pytest.mark.parametrize(
    "unseen",
    [
        "<!-->",
        "<!--->",
        "<!-- no --!>",
        "<script>no</script defer>",
        "<style>no</styles>no</style/>",
        "<video><source src=a>Cannot <b>play</b> this.</video>",
        "<object><object>no</object>no</object>",
        "<object data=a />",
    ],
)
def test_non_rendered_content_boundaries_match_browser_parsing(unseen):
    nodes = parse_pages([f"<p>one {unseen}two</br>three<canvas>no</p><p>four"])
    assert list(filter(None, nodes.text)) == ["one two", "three", "four"]


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (4, 4000)).astype(np.float32)
    labels = (features[0] > 3) ^ (features[1] > 6)
    model = fit_boosted_trees(
        features[:, :3000], labels[:3000], TreeSettings(trees=30, depth=2)
    )
    assert ((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]).all()


def test_decoding_finds_optimal_consistent_selection():
    nodes = parse_pages(["<div><p>a<p>b</div>c<div></div>"])
    children = [
        [child for child, parent in enumerate(nodes.parent) if parent == node]
        for node in range(8)
    ]

    def is_consistent(selected):
        elements = (node for node in range(8) if not nodes.text[node])
        return all(
            selected[node] == any(selected[child] for child in children[node])
            for node in elements
        )

    candidates = np.array(list(filter(is_consistent, product([False, True], repeat=8))))
    for log_odds in np.random.default_rng(0).normal(size=(200, 8)):
        assert (
            select_content_nodes(nodes, log_odds)
            == candidates[(candidates @ log_odds).argmax()].tolist()
        )
