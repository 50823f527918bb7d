"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartlake.llm.corpus import read_corpus_table
from chartlake.llm.html_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from chartlake.llm.jobs import page_texts
from tests.llm.corpora import table, with_clashing_columns
from tests.support import collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = "word " * 40
UNTRAINED_WEIGHTS = TokenWeights({})

HTML_WITH_BOILERPLATE = f"""<html><head><title>Title</title><script>var t="</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><div id="cookieNotice"><p>{LONG_TEXT}</p></div>
<nav><ul><li><a href="/a>b">Home<li><a href=/b>News</a></ul></nav><!-- <p>hidden</p> -->
<div class="page with-sidebar"><article><a href="/teaser">Other story</a></article>
<article><h1>Caf&eacute; &amp;amp; tea</h1><p>One  <b>t</b>wo<br>three&nbsp;four, 1 < 2<p>Short.
<div class="inline-ad"><p>{LONG_TEXT}</p></div><ul><li>Item <a href="#">link</a><li>Last</ul>
<form><label>Mail</label><input></form><section id="comments"><article><p>{LONG_TEXT}</p></article></section></article>
<p>{LONG_TEXT}</p></div><aside>{LONG_TEXT}</aside><footer>&copy; nobody"""


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_has_largest_sum(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max_sum


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            HTML_WITH_BOILERPLATE,
            "Café &amp; tea\n\nOne two three four, 1 < 2\n\nShort.\n\nItem link\n\nLast",
        ),
        (
            "<form><MAIN><P>Upper case</P><p hidden>not this</p></MAIN></form>",
            "Upper case",
        ),
        ("no markup &#65;&#x42;&#" + "9" * 5000 + ";", "no markup AB�"),
        ("<p>cut off <a href='", "cut off"),
        ("<p>before<script>never closed", "before"),
        (
            "<nav><a href='/'>Home</a></nav><article></article><footer>Only furniture</footer>",
            "",
        ),
    ],
    ids=["furnished", "main", "references", "cut", "script", "empty"],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_page_text(page, UNTRAINED_WEIGHTS.weight) == text


@pytest.mark.parametrize(
    "frame", ["<form id=page>{}</form>", "<form><div class='layout sidebar-left'>{}"]
)
@pytest.mark.parametrize("element", ["article", "div"])
def test_page_wrapper_is_not_treated_as_boilerplate(frame, element):
    article = f"<{element}><h1>Title</h1><p>The story.</p><form><label>Mail</label></form></{element}>"
    body = f"<header><h1>Site name</h1></header><div class=sidebar><p>{LONG_TEXT}</p></div>{article}"
    assert (
        extract_page_text(frame.format(body), UNTRAINED_WEIGHTS.weight)
        == "Title\n\nThe story."
    )


@pytest.mark.parametrize(
    ("content", "text"), [("<article></article>", ""), ("<p>Short.</p>", "Short.")]
)
def test_sidebar_with_heading_is_treated_as_boilerplate(content, text):
    assert (
        extract_page_text(
            f"<div class=sidebar><h1>About us</h1><p>{LONG_TEXT}</p></div>{content}",
            UNTRAINED_WEIGHTS.weight,
        )
        == text
    )


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<article>",
                "</div>",
                "<nav>",
                "<",
                ">",
                "<!--",
                "='",
                "&#",
                "a b",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text("".join(fragments), UNTRAINED_WEIGHTS.weight)
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


def test_trained_weights_extract_content_without_article_tags(spark):
    layout = (
        "<section>"
        + LONG_TEXT
        + "</section>{}<h2>Title</h2><p>A few words.</p><p>End.</p>{}<section>More</section>"
    )
    labelled = table(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, None, layout.format("<article>", "</article>"))
            for page_id in range(200)
        ],
    )
    weights = fit_token_weights(labelled)
    assert all(
        (weights.weight(feature) < 0) == feature[2] for feature in weights.counts
    )
    assert extract_page_text(
        layout.format("", ""), UNTRAINED_WEIGHTS.weight
    ).startswith("word word")
    assert (
        extract_page_text(layout.format("", ""), weights.weight)
        == "Title\n\nA few words.\n\nEnd."
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<article><p>Read this next</p></article><main>{}{}</main>",
        "<div>{}{}</div><article><p>Read this next</p></article>",
        "<article><h1>Read this</h1><p>next</p></article><div>{}{}</div>",
        "<article>{}</article><article>{}</article>",
    ],
    ids=["main", "div", "titled teaser", "siblings"],
)
def test_sibling_article_does_not_exclude_main_content(spark, layout):
    paragraphs = [
        " ".join([word] * count) for word, count in (("first", 60), ("second", 40))
    ]
    page = layout.format(*(f"<p>{paragraph}</p>" for paragraph in paragraphs))
    trained_weights = fit_token_weights(
        table(spark, PAGE_SCHEMA, [(page_id, None, page) for page_id in range(200)])
    )
    for weights in (UNTRAINED_WEIGHTS, trained_weights):
        assert "\n\n".join(paragraphs) in extract_page_text(page, weights.weight)


def test_extracts_sample_articles_with_and_without_article_tags(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages")
    expected = []
    for page_id, url, page in sorted(pages.select("page_id", "url", "html").collect()):
        blocks = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected.append((page_id, url, "\n\n".join(filter(None, blocks))))
    assert collect_sorted_tuples(page_texts(spark, sample_dir)) == [
        (*row, len(row[2])) for row in expected
    ]

    unlabelled = pages.filter("page_id % 2 = 1").selectExpr(
        "page_id", "url", "replace(html, 'article>', 'div>') AS html"
    )
    result = extract_main_text(
        unlabelled, fit_token_weights(pages.filter("page_id % 2 = 0"))
    )
    assert collect_sorted_tuples(result) == [row for row in expected if row[0] % 2]


def test_handles_edge_case_rows(spark):
    nested_html = "<article>" + "<div><b>w" * 20_000
    rows = [
        (0, None, None),
        (1, "u", ""),
        (2, "u", "<p>a"),
        (2, "u", "<p>a"),
        (None, "u", "<p>b"),
        (3, "u", nested_html),
    ]
    pages = with_clashing_columns(table(spark, PAGE_SCHEMA, rows))
    assert collect_sorted_tuples(
        extract_main_text(pages, fit_token_weights(pages))
    ) == [
        (0, None, ""),
        (1, "u", ""),
        (2, "u", "a"),
        (2, "u", "a"),
        (3, "u", "\n\n".join("w" * 20_000)),
    ]


def test_empty_input_returns_no_rows(spark):
    pages = table(spark, PAGE_SCHEMA, [])
    assert extract_main_text(pages, fit_token_weights(pages)).collect() == []
