"""Test HTML-to-text rendering of synthetic pages against explicit expected output."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.html_text import extract_text, render
from tests.builders import rows_of

CASES = {
    "inline white space": (
        "a <b> b</b>\n<i>c</i>d&nbsp;&amp;&#233; 1 < 2",
        "a b cd &é 1 < 2",
    ),
    "blocks": (
        "x<div>a<div>b</div></div><h1>T</h1><p>c</p><p></p>d",
        "x\na\nb\n\nT\n\nc\n\nd",
    ),
    "breaks": ("<br>a<br> b<br><br>c<br><p>d</br>e<br>", "a\nb\n\nc\n\nd\ne"),
    "implied paragraph ends": ("<p><b>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "a head without an end": ("<head><title>a <p> b</title><meta x><p>seen", "seen"),
    "scripts and comments": (
        "a<script>'</p>'</script><style>p{}</style><!-- <p> -->b",
        "ab",
    ),
    "hidden": (
        "<p hidden>x<p>a<span style='color:red; DISPLAY: none'>y<br></span>b",
        "ab",
    ),
    "visible again": (
        "<i style=visibility:hidden>x<b style=visibility:visible>a</b></i>b",
        "ab",
    ),
    "display": (
        "a<span style='display:block'>b</span>c<div style=display:inline>d",
        "a\nb\ncd",
    ),
    "misnested": ("<b><p>a</b>b</p>c</div></td>", "ab\n\nc"),
    "preformatted": ("a<pre>\n  x  y\r\n\n\tz\n</pre>b", "a\n\n  x  y\n\n\tz\n\nb"),
    "nested lists": (
        "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=3>f</ol><li hidden>x<li>g</ul>h",
        "* a\n* b\n  9. c\n     d\n  10. e\n  3. f\n* g\n\nh",
    ),
    "a reversed list": ("<ol reversed><li>a<li><p>b</ol>", "2. a\n1. b"),
    "indents": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "a table with implied tags": (
        "<table><caption>T</caption><th>Name<th>n<tr><td>a<br>longer<td>12<tr><td><td>3</table>x",
        "T\nName    n\na       12\nlonger\n        3\n\nx",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide cell  z\n   b  c       y",
    ),
    "nested tables and stray text": (
        "<table>s<tbody><tr><td><table><td>a<td>b<tr><td>cc<td>d</table><td>e</table>",
        "s\na   b  e\ncc  d",
    ),
    "wide characters": (
        "<table><tr><td>漢字<td>a<tr><td>x<td>b</table>",
        "漢字  a\nx     b",
    ),
    "an unclosed button": ("<div hidden><button>a</div><p>rest", "rest"),
    "another heading's end": ("<h1>T</h2>text", "T\n\ntext"),
    "a text area": (
        "<textarea><b>x</b> &lt;</textarea><xmp><i>&lt;",
        "<b>x</b> <\n\n<i>&lt;",
    ),
    "details": (
        "<details>x<summary>S</summary><p>y</details><details open><summary>T</summary>z</details>",
        "S\nT\nz",
    ),
    "a hidden body": ("<body hidden>x", ""),
    "a slash": ("<div hidden/>x</div>y<svg><g/></svg><svg/>z<script/>x</script>", "yz"),
    "an unclosed drawing": ("<svg><g>x<p>a", "a"),
    "a sheet on visibility": (
        "<style>.h{visibility:hidden}</style><i class=h>x</i>a",
        "a",
    ),
    "a late sheet": ("<p class=h>x<p>a<style>.h{display:none}</style>", "a"),
    "misnested and hidden": (
        "<b><div hidden>x</b>x</div>a<i hidden><p>x</i>b</p>c",
        "a\n\nb\n\nc",
    ),
    "torn": ("\ufeffa<![odd]>b&#" + "9" * 5_000 + ";<a href='", "ab\ufffd"),
}

MARKUP = [
    *(
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "p b li ol table tr td pre dd a".split()
    ),
    *(
        "<caption>",
        "<tbody>",
        "<colgroup>",
        "<td colspan=99 rowspan=x>",
        "<br>",
        "<hr/>",
    ),
]


@pytest.mark.parametrize("case", CASES)
def test_layout(case):
    html, expected = CASES[case]
    assert render(html) == expected


@given(st.lists(st.sampled_from(MARKUP), max_size=25))
@settings(max_examples=1_000, deadline=None, derandomize=True)
def test_visible_text_appears_exactly_once_for_any_markup(tags):
    text = render("".join(f"{tag}[{n}]" for n, tag in enumerate(tags)))
    assert [text.count(f"[{n}]") for n in range(len(tags))] == [1] * len(tags)


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<table><td></td>"]
)
def test_deeply_nested_pages_preserve_text_and_omit_hidden_content(opening):
    text = render(f"{opening}x" * 3_000 + "<script>y</script><p hidden>y")
    assert (text.count("x"), text.count("y")) == (3_000, 0)


def test_one_long_cell_does_not_pad_every_row():
    text = render(f"<table><tr><td>{'x' * 100_000}<td>y" + "<tr><td>a<td>b" * 1_000)
    assert 100_000 < len(text) < 250_000


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "c " * 500_000),
    ]
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string")
    pages_df = pages_df.selectExpr("*", "0 AS text", "'mine' AS source")
    assert rows_of(extract_text(pages_df), "page_id", "text", "source") == [
        (None, "a", "mine"),
        (1, None, "mine"),
        (2, "", "mine"),
        (3, "b", "mine"),
        (3, "b", "mine"),
        (4, " ".join("c" * 500_000), "mine"),
    ]
    assert extract_text(pages_df.filter("page_id > 4")).collect() == []
