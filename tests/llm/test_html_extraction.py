"""Tests for HTML block segmentation and for the block classifier on held-out pages. All pages are synthetic."""

import pytest

from leadmill.llm.html_blocks import extract_text_blocks
from leadmill.llm.html_examples import generate_synthetic_pages
from leadmill.llm.html_extraction import (
    extract_main_text,
    fit_block_tree,
    build_default_training_set,
)
from tests.llm.samples import get_executed_plan, table
from tests.support.tables import assert_same_rows, to_tuples

LONG_PARAGRAPH = " ".join(
    ["The river rose through the night and the town woke to water in its streets."] * 3
)
MENU = "<ul>" + "<li><a href='/'>Section</a>" * 5 + "</ul>"
STORY = f"<h1>Flood &amp; after</h1><p>{LONG_PARAGRAPH}<p>It  ended.<h2>Later</h2><p>See <a href=x>the map</a> for {LONG_PARAGRAPH}</p>"
STORY_TEXT = f"Flood & after\n\n{LONG_PARAGRAPH}\n\nIt ended.\n\nLater\n\nSee the map for {LONG_PARAGRAPH}"
LAYOUTS = [
    f"<header><h1>Daily</h1></header><nav>{MENU}</nav><main><article>{STORY}<div class=ad>Buy boots</div></article>"
    f"<section id=comments><article><p>{LONG_PARAGRAPH}</article></section></main><aside><p>{LONG_PARAGRAPH}</aside><footer>&copy; Daily",
    f"<body class='with-sidebar'><div class=cookieBanner>{LONG_PARAGRAPH}</div><div class='wrap has-sidebar'>"
    f"<div class=entry-content>{STORY}</div><div class=side-bar><p>{LONG_PARAGRAPH}</div></div><form><p>Sign up today</form>",
    f"<div>{MENU}</div><div>We use cookies to count our visitors.</div><div>{STORY}</div><div>{MENU}</div>"
    "<div><div><p>What a night that was for all of us here.</p></div></div><div>All rights reserved.</div>",
    f"<table><tr><td>{MENU}<td>{STORY}<td>Advertise here today</table>",
    f"<form><nav>{MENU}</nav><div class=sidebar-right><article>{STORY}</article><aside>{LONG_PARAGRAPH}</aside></div></form>",
    f"<a href=#text>Skip</a><div class=content-sidebar-wrap><article>{STORY}</article><aside>{LONG_PARAGRAPH}</aside></div>",
    f"<div class=masthead><h1>Daily</h1></div>Monday<div class=sidebar-right><div class=entry-content>{STORY}</div>"
    f"<div class=sidebar>{LONG_PARAGRAPH}</div></div>",
    f"<div>Welcome back</div><form><div class=nav>{MENU}</div><div id=content>{STORY}</div></form>",
    f"<header><a href=/>Daily</a><article class='post comments-open'>{STORY}</article><footer>{LONG_PARAGRAPH}",
    f"<main><div class=widget-container>{STORY}</div></main><footer>{LONG_PARAGRAPH}</footer>",
    f"<main><div>{STORY}</div></main><div>{'<article><a href=/>Dry again</a><p>The sun is back.</article>' * 3}</div>",
    f"<article>{STORY}</article><article><p>{LONG_PARAGRAPH}</article><div><h3>Readers say</h3><div><p>{LONG_PARAGRAPH * 3}</div></div>",
    f"<article>{STORY}<span class=advert>Buy boots</span><div>{MENU}</div><div class=commentlist>{LONG_PARAGRAPH}</div>",
    f"<div class=ad data-target=/boots/>{LONG_PARAGRAPH}</div><div>{STORY}</div>",
    f"<main>{STORY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</main>",
    f"<article>{STORY.replace('<h2>', '<section id=side-effects><h2 id=social-costs>')}</section></article>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(build_default_training_set(spark))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P title='a>b'>x<b>y</b> &lt;&#65;&nbsp;z<br>1 < 2<p>next",
            ["xy <A z 1 < 2", "next"],
        ),
        (
            "<title>t</title><script>'</p>'</script>a<!-- <p> --><style>p{}</STYLE >b<script>open",
            ["ab"],
        ),
        (
            "<div hidden><p>x</p></div><p style='display: none'>y<p>z<button>go</button><svg><text>s</text></svg>",
            ["z"],
        ),
        (
            f"<ul><li>one<li>two</ul></div>&#{'9' * 5_000};<a href='cut",
            ["one", "two", "\ufffd"],
        ),
    ],
    ids=["inline", "unseen", "hidden", "broken"],
)
def test_blocks_contain_only_visible_text(html, blocks):
    assert [block.text for block in extract_text_blocks(html)] == blocks


@pytest.mark.parametrize(
    "piece", ["<a ", "<a x='", "<!--", "<script>", "<div>", "</p>", "<b ==", "<script "]
)
def test_parses_repeated_unbalanced_markup_in_one_pass(piece):
    assert not list(extract_text_blocks(piece * 50_000))


def test_extracts_article_from_every_layout(spark, tree):
    cases = [(html, STORY_TEXT) for html in LAYOUTS] + [
        (None, ""),
        ("", ""),
        (MENU, ""),
        ("<article><p>😀", "😀"),
    ]
    cases += [
        ("<header><h1>Daily</h1>All the news</header>", ""),
        ("<article><h1>A</h1><p><a href=x>B", "A\n\nB"),
    ]
    cases.append(
        (
            f"<article>{f'<p>{LONG_PARAGRAPH}' * 5_000}</article>",
            "\n\n".join([LONG_PARAGRAPH] * 5_000),
        )
    )
    pages = table(
        spark,
        [(i or None, html, "old") for i, (html, _) in enumerate(cases)] * 2,
        "page_id",
        "html",
        "text",
    )
    extracted = extract_main_text(pages, tree).select("page_id", "text", "n_chars")
    assert get_executed_plan(extracted).count("ArrowEvalPython") == 1
    assert_same_rows(
        extracted,
        [(i or None, text, len(text)) for i, (_, text) in enumerate(cases)] * 2,
    )


def test_keeps_main_text_and_removes_boilerplate_on_held_out_pages(spark, tree):
    pages = table(
        spark,
        [(0, *page) for page in generate_synthetic_pages(200, seed=1)],
        "page_id",
        "html",
        "main_text",
    )
    actual, expected = map(
        " ".join,
        zip(*to_tuples(extract_main_text(pages, tree).select("text", "main_text"))),
    )
    assert actual.count("story") >= 0.99 * expected.count("story")
    assert actual.count("frame") <= 0.01 * actual.count("story")


def test_training_requires_labelled_text(spark):
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(
            table(
                spark, [(1, None, "x"), (2, "<p>", "")], "page_id", "html", "main_text"
            )
        )
