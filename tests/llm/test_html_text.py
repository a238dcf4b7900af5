"""Tests for HTML text extraction. All markup is synthetic, and much of it is intentionally malformed."""

import random
import re
import time
from html import unescape

import pytest

from shelfcast.llm import queries
from shelfcast.llm.html_text import extract_text, render_text
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, run_sql, table

LAYOUT_CASES = [
    (
        "<h1>Title</h1><p>one\n  two</p><div>a</div><div>b<br>c</div>",
        "Title\n\none two\n\na\nb\nc",
    ),
    ("in<b>line</b> <i> text </i>!", "inline text !"),
    ("<p>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    ("a<br><br>b</br>c", "a\n\nb\nc"),
    ("<pre>\n x  y\r\n\n\tz</pre>after", " x  y\n\n\tz\n\nafter"),
    ("<blockquote>said<p>twice</blockquote>", "  said\n\n  twice"),
    (
        "&lt;p&gt; &amp &copy; &#x41;&#66;&nbsp;&nosuch; 1 < 2",
        "<p> & © AB &nosuch; 1 < 2",
    ),
    (
        "<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>end",
        "* a\n* b\n  * c\n    d\n* e\n\nend",
    ),
    (
        "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=3>d</ol>",
        "9. a\n10. b\n    c\n3. d",
    ),
    ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    (
        "<ol type=a start=26><li>x<li>y<li type=A>z<li value=0>w</ol>",
        "z. x\naa. y\nAB. z\n0. w",
    ),
    (
        "<ol type=I start=3><li>x<li>y<li value=1994>z<li value=4000>w</ol>",
        "III. x\nIV. y\nMCMXCIV. z\n4000. w",
    ),
    ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
    ("<table><tr><th>name<th>n<tr><td>a<td>100</table>", "name  n\na     100"),
    (
        "<table><td colspan=2>wide cell<td>c<tr><td>a<td>b<td>d</table>",
        "wide cell  c\na  b       d",
    ),
    ("<table><td rowspan=2>aa<td>b<tr><td>c</table>", "aa  b\n    c"),
    (
        "<table><td rowspan=0>aa<td>b<tr><td>c<tr><td>d<tbody><td>e</table>",
        "aa  b\n    c\n    d\ne",
    ),
    ("<table><td>a<br>bbb<td>c<tr><td>漢字<td>d</table>", "a     c\nbbb\n漢字  d"),
    (
        "<table><tfoot><td>sum<tbody><td>1<caption>Cap</caption>stray</table>",
        "stray\nCap\n1\nsum",
    ),
    (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table>",
        "a  b  c  e\n   d",
    ),
    ("<td>no<td>table", "no table"),
]
VISIBILITY_CASES = [
    (
        "<!DOCTYPE html><head><title>t</title><meta x>text implies the body",
        "text implies the body",
    ),
    (
        '<script>if (a<b) x="</p>"</script >a<style>p{}</STYLE>b<!-- <p>c --><!-->d',
        "abd",
    ),
    ("<template><p>a</template><noscript>b</noscript><video>c</video>d", "d"),
    ("<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span>", "b"),
    ("<div style=visibility:hidden>a<b style=visibility:visible>b</b>c</div>", "b"),
    (
        "<style>.x, #y {display:none} @media print {p {display:none}}</style><p class='k x'>a<p id=y>b<p>c",
        "c",
    ),
    ("<style>.x{display:none}</style><b class=x style=display:block>a</b>b", "a\nb"),
    (
        "<style>p.x, b#y {display:none} .x {display:block}</style><p class=x>a</p><i class=x>b</i><b id=y>c</b>",
        "b",
    ),
    (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    ("<a hidden><div>a</a></div>b", "b"),
    ("<svg><title/><path hidden/><text>a</text></svg>b", "ab"),
    ("<a title='1 > 0'>a</a><img alt=b><p class=\"cut", "a"),
]


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES + VISIBILITY_CASES)
def test_rendering(html, text):
    assert render_text(html) == text


def test_malformed_html_preserves_all_words():
    rng = random.Random(0)
    tags = "a b p div h1 ul ol li dd pre table caption tbody thead tr td th col br select option body svg".split()
    for _ in range(1500):
        words = [f"w{i}w" for i in range(rng.choice([5, 30, 400]))]
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>{word}" for word in words
        )
        assert sorted(re.findall(r"w\d+w", render_text(html))) == sorted(words), html


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>x",
        "<ul><li>x",
        "<table><td>x",
        "<b><div>x</b>",
        "x</i>",
        "<td rowspan=999 colspan=9999>x",
        "x&#1",
    ],
)
def test_deep_and_long_markup_takes_linear_time(piece):
    start = time.process_time()
    assert render_text("<table><td>" + piece * 20_000 + "1" * 5000).count("x") == 20_000
    assert time.process_time() - start < 10


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>a", "old"),
        (3, "b", "old"),
        (3, "b", "old"),
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id bigint, html string, text string", rows)
    )
    assert extract_text(pages).columns == pages.columns
    assert_rows_equal(
        extract_text(pages).select("page_id", "text"),
        [(1, ""), (2, ""), (None, "a"), (3, "b"), (3, "b")],
    )
    assert extract_text(pages.limit(0)).collect() == []


def test_query_preserves_visible_characters_in_order(spark, medium_tables):
    text_by_page = {
        row.page_id: row.text
        for row in queries.page_texts(spark, medium_tables).collect()
    }
    for page_id, html in run_sql("SELECT page_id, html FROM pages", medium_tables)[1]:
        visible_text = unescape(
            re.sub(r"<head>.*</head>|<[^>]*>?", "", html, flags=re.DOTALL)
        )
        assert re.sub(r"[\s*]", "", text_by_page.pop(page_id)) == re.sub(
            r"[\s*]", "", visible_text
        )
    assert not text_by_page
