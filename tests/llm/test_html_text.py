"""Tests for main-text extraction on synthetic pages with known article text."""

from __future__ import annotations

import html
import re

import pytest

from tallymart.llm.html_text import extract_main_text, find_dense_regions
from tallymart.llm.queries import page_texts
from tests.llm.support import (
    collect_column,
    get_physical_plan,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df

BLOCKS = ["A title", random_text(1, 60), "Short.", random_text(2, 80), "End."]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = "\n\n".join(BLOCKS)
LINKS = "<ul>" + "<li><a href='/x'>Another page</a>" * 8 + "</ul>"
ASIDE = random_text(3, 25)

CASES = {
    "marked article": (
        f"<header>Site</header><nav>{LINKS}</nav><div>{ASIDE}</div><article>{BODY}</article>"
        f"<aside>{random_text(4, 900)}</aside><footer>{ASIDE}</footer>",
        ARTICLE,
    ),
    "nameless boxes": (
        f"<div>{LINKS}</div><div><p>{ASIDE}</p></div><div>{BODY}</div><div><p>{ASIDE}</div>",
        ARTICLE,
    ),
    "bare text beside the article's box": (
        f"<div class=siteHeader><p>{random_text(4, 900)}</div><div>{ASIDE}</div><div>{BODY}</div>",
        ARTICLE,
    ),
    "table layout": (f"<table><tr><td>{LINKS}<td>{BODY}<td>{ASIDE}</table>", ARTICLE),
    "teasers and notes in the main area": (
        f"<main><p>{ASIDE}<article>{BODY}</article><article>{ASIDE}</article></main>",
        ARTICLE,
    ),
    "article named by its class": (
        f"<div><p>{random_text(4, 900)}</div><div class=post-body>"
        + "".join(f"<div><p>{block}</div>" for block in BLOCKS),
        ARTICLE,
    ),
    "furniture inside the article": (
        "<article>"
        + BODY.replace(
            "<p>Short", f"<div class='ad-slot'><div>{ASIDE}</div>x</div><p>Short"
        )
        + f"<form><p>Sign up</p></form>{LINKS}<p hidden>x</p>"
        + f"<section id=comments><article>{random_text(5, 900)}</article></section></article>",
        ARTICLE,
    ),
    "article in a wrapper that is named after the sidebar": (
        f"<div class=content-sidebar-wrap><article>{BODY}</article><div>{ASIDE}</div></div>",
        ARTICLE,
    ),
    "article whose class mentions comments": (
        f"<p>Skip<article class='post comments-open'>{BODY}<div class=comments>{ASIDE}</div>",
        ARTICLE,
    ),
    "menu left open": (
        f"<nav>{LINKS}<article>{BODY}</article><footer>{ASIDE}",
        ARTICLE,
    ),
    "headlined teaser in a sidebar": (
        f"<aside><article><h1>Also read</h1><p>{ASIDE}</article></aside><div>{BODY}</div>",
        ARTICLE,
    ),
    "headlined comment that outgrows the article": (
        f"<article>{BODY}</article><div id=comments><article><h1>Re</h1><p>{random_text(4, 900)}",
        ARTICLE,
    ),
    "nothing but comments": (
        f"<div id=comments><article><p>{ASIDE}</article></div>",
        "",
    ),
    "page inside a form": (
        f"<form><div class='has-sidebar'>{BODY}</div></form>",
        ARTICLE,
    ),
    "one word": (f"<div class=ad>{ASIDE}</div><article><p>Yes.</article>", "Yes."),
    "scripts and comments": (
        "<title>x</title><script>a='</p><p>x'</script><STYLE>p{}</STYLE><!-- <p>x --><p>kept",
        "kept",
    ),
    "references and spacing": (
        "<p title='a>b'>\n 1 &lt; 2&amp;amp; <b>bo</b>ld&#x1F642;<br>a < b&nbsp;<a href=x>c</a>"
        "<br> <br>next&#0000000000065;",
        "1 < 2&amp; bold🙂 a < b c\n\nnextA",
    ),
    "cut off": (
        "<article><p><b>one<br><p>two</p><p>three <a href='",
        "one\n\ntwo\n\nthree",
    ),
    "null": (None, ""),
    "empty": ("", ""),
    "no text": (f"<html><body><nav>{LINKS}</nav> </body></html>", ""),
    "very long": (
        "<article>" + "<p><b>word " * 100_000,
        "\n\n".join(["word"] * 100_000),
    ),
    "hostile": (
        "<div>" * 50_000 + "</i>" * 50_000 + "&#" + "9" * 9000 + "<a b='" * 50_000,
        "\ufffd",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page) for name, (page, _) in CASES.items()] * 2
    pages_df = with_conflicting_columns(
        make_df(spark, "name string, html string", rows), ["text"]
    )
    return extract_main_text(pages_df).select("name", "text").collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_only_article_text(extracted, name):
    assert [row.text for row in extracted if row.name == name] == [CASES[name][1]] * 2


def test_dense_regions_split_at_gaps_and_require_minimum_density():
    lengths = [9, 0, 0, 0, 5, 70, 0, 0, 60, 70, 0, 0, 0, 40]
    assert [sum(lengths[region]) for region in find_dense_regions(lengths, 120)] == [
        205
    ]
    assert [sum(lengths[region]) for region in find_dense_regions(lengths, 40)] == [
        205,
        40,
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, "html string", [])).collect() == []


def test_report_extracts_sample_articles_without_shuffle(spark, sample_dir):
    expected = []
    for page in read_sample_table(sample_dir, "pages")["html"]:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        texts = (" ".join(html.unescape(block).split()) for block in blocks)
        expected.append("\n\n".join(filter(None, texts)))
    report_df = page_texts(spark, sample_dir)
    assert collect_column(report_df, "text", "page_id") == expected
    assert "Exchange" not in get_physical_plan(report_df)
