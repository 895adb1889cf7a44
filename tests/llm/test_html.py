from __future__ import annotations

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from epiweave.llm.html_text import extract_text, render
from tests.llm.corpus import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

# All pages are synthetic, and many are intentionally malformed.
LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<div>a</div><div>b</div>": "Title\n\nOne two\n\nThree\n\na\nb",
    "un<b>bro</b>ken <i> and </i> spaced<br>next<br><br>far": "unbroken and spaced\nnext\n\nfar",
    "<p><b>open<br><p>next</b> on</p>a</p>b": "open\n\nnext on\n\na\n\nb",
    "<b><p>one</b> two</p><h2>three</h3>four": "one two\n\nthree\n\nfour",
    "a &amp; b&nbsp;&lt;c&gt; &#233;&#x1F600; &copy 1 < 2": "a & b <c> é😀 © 1 < 2",
    "<pre>\n  x = 1\r\n\n  y</pre><blockquote><p>a<p>b</blockquote>": "  x = 1\n\n  y\n\n  a\n\n  b",
    "<ul><li>a<ul><li>b<li>c<br>d</ul><li>e</ul>f": "- a\n  - b\n  - c\n    d\n- e\n\nf",
    "<ol start=9><li>a<li hidden>b<li>c<br>d<li value='1'>e</ol>": "9. a\n10. c\n    d\n1. e",
    "<ol reversed><li>a<li>b</ol><dl><dt>term<dd>meaning<dt>other</dl>": "2. a\n1. b\n\nterm\n  meaning\nother",
    "<table><tr><th>Name<th>N<tr><td>x<td>100<tr><td>東京都<td>7</table>": "Name    N\nx       100\n東京都  7",
    "<table><td colspan=2>wide heading<td>z<tr><td>a<td>b<td>c</table>": "wide heading  z\na  b          c",
    "<table><tr><td rowspan=2>tall<td>a<br>b<tr><td>c</table>": "tall  a\n      b\n      c",
    "<table><caption>Top</caption><tr><td>a</td>stray<td hidden>no<td>b</table>": "Top\nstray\na  b",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a  b   c  f\n   dd  e",
    "<b style=display:table-cell>a</b> <b style=display:table-cell>b</b>c": "a  b\nc",
    "<style>p{display:table-row}i{display:table-cell}</style><p><i>a</i><i>b</i><p><i>ccc</i>d": "a    b\nccc  d",
    "<style>tr,td{display:block}</style><table><td>a<td>b<tr><td>c</table>": "a\nb\nc",
    "<ol type=a start=26><li>x<li>y<li type=I value=1994>z<li value=0>o</ol>": "z. x\naa. y\nMCMXCIV. z\n0. o",
    "<p style='white-space:pre-line'>a   b \n  c": "a b\nc",
}
VISIBILITY_CASES = {
    '<!DOCTYPE html><head><title>no</title><style>p{}</style><script>a="</p><p>no"</SCRIPT >yes': "yes",
    "<!-- <p>no --><a title='a > b' href=/x>yes</a><template><p>no</template><noscript>no</noscript>": "yes",
    '<p hidden>no<p>yes<div style="color:red; DISPLAY : none"><p>no</div><p data-x="hidden">too': "yes\n\ntoo",
    '<div style="visibility:hidden">no <b style="visibility:visible">yes</b></div>': "yes",
    "<details><summary>yes</summary>no</details><details open>too</details><dialog>no</dialog>": "yes\ntoo",
    "<svg><title/><desc>no</desc><text>yes</text></svg> <textarea><b>&amp;</textarea>": "yes <b>&",
    "<span style='display:block'>a</span>b<div style='display:inline'>c</div><a href='cut": "a\nbc",
    "yes<![if x]><?php ?><script>never closed": "yes",
    "<p><b hidden>no<p>no2</b>yes": "yes",
    "<b hidden><i><div><p>no</b>yes</p></div></i>too": "yes\n\ntoo",
    "<b><i hidden><div>no</b>no</div>no</i>yes": "yes",
    "<table><td><b hidden>no<td>yes</table><a hidden>no<a>too": "yes\n\ntoo",
}
STYLESHEET_CASES = {
    "<style>.a, #b, EM {display:none}</style><p class='x a'>no<p id=b>no<p class=A>yes<em>no</em>": "yes",
    "<p class=a>no</p>yes<style>.a{display:none}</style>": "yes",
    "<style>nav b,div>i{display:none}</style><nav><u><b>no</b></u></nav><div><i>no</i><u><i>yes": "yes",
    "<style>#a{display:block} p.b{display:none}</style><p id=a class=b>yes<p class=b>no": "yes",
    "<style>.a{display:none} .b{display:block}</style><p class='b a'>yes<p class=b hidden>too": "yes\n\ntoo",
    "<style>p{display:none} .a{display:none !important}</style><p style=display:block>yes"
    "<p class=a style=display:block>no": "yes",
    "<style>@import 'x';.a{display:none}@media print{p{display:none}}@media screen and (min-width:48em)"
    "{.a{display:block}}@media (max-width:600px){p{display:none}}</style><p class=a>yes": "yes",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>yes": "yes",
    "<style>p:hover,p[x],b+p,:is(a,p,b){display:none} /* p{display:none} */ p{content:'}p{display:none'}"
    "@keyframes p{p{display:none}}</style><p>yes": "yes",
    "<html class=js><style>body,.js .a,body.home>.b{display:none}</style><body class=home>"
    "<p class=a>no<p class=b>no<p>yes": "yes",
    "<style>li{display:inline} b{display:block} i{white-space:pre;display:var(--x)}</style>"
    "<ul><li>a <li>b</ul><b>c</b><i>d  e</i>f": "a b\n\nc\nd  ef",
    "<style>div{visibility:hidden} div b{visibility:visible}}}p{display:no</style><div>no <b>yes": "yes",
}


@pytest.mark.parametrize(
    ("page", "text"), (LAYOUT_CASES | VISIBILITY_CASES | STYLESHEET_CASES).items()
)
def test_rendering(page, text):
    assert render(page) == text


@pytest.mark.parametrize(
    "piece", ["{", "}", "@media all{", "div ", "(", "/*", "'", ";display:a", " ", "a"]
)
def test_large_malformed_stylesheets_do_not_hide_text(piece):
    stylesheet = f"{piece * 50_000} nav{{display:none}} b{{display:{piece * 50_000}?}}"
    assert (
        render(f"<style>{stylesheet}</style>" + "<div>word " * 300).count("word") == 300
    )


TAGS = "a b blockquote br caption dd div h1 li ol option p pre select table tbody td th tr ul".split()
TAG_TEMPLATES = ["<{}>", "</{}>", "<{} colspan=3 rowspan=2>"]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.sampled_from(TAG_TEMPLATES), st.sampled_from(TAGS), st.booleans())
    )
)
def test_any_visible_tag_sequence_renders_each_word_once(parts):
    page = "".join(
        template.format(tag) + f" w{i} " * has_word
        for i, (template, tag, has_word) in enumerate(parts)
    )
    assert sorted(re.findall(r"w\d+", render(page))) == sorted(
        re.findall(r"w\d+", page)
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "<td colspan=999999999>",
        "&#" + "9" * 50,
    ],
)
def test_deeply_nested_and_wide_pages_preserve_all_text(opening):
    assert (
        render("<table>" + f"{opening} word " * 3000 + "&#" + "1" * 9000).count("word")
        == 3000
    )


@pytest.mark.parametrize("depth", [10, 160, 10_000])
@pytest.mark.parametrize(
    "opening", ["<font>", "<div>", "<table><td>", "<b><div><span>"]
)
def test_nesting_depth_does_not_affect_visibility_or_cell_separation(opening, depth):
    content = '<div style="display:none"><b>no</b></div><table><td>a<td>b<tr><td>c<td>d</table>'
    assert render(opening * depth + content) == "a  b\nc  d"


def test_wide_table_columns_are_aligned():
    rows = [
        [f"{letter}{'x' * (column * step % 7)}" for column in range(500)]
        for letter, step in zip("ab", (2, 3))
    ]
    lines = render(
        "<table>" + "".join("<tr><td>" + "<td>".join(row) for row in rows)
    ).split("\n")
    assert [m.start() for m in re.finditer("a", lines[0])] == [
        m.start() for m in re.finditer("b", lines[1])
    ]
    for width, separator in ((80, "  "), (81, "\n" + " " * 82)):
        assert (
            render(f"<table><td>{'w' * width}<td>a<tr><td>b<td>c")
            == f"{'w' * width}{separator}a\n{'b':82}c"
        )


def test_exceeding_max_padding_preserves_lines_and_cells():
    page = "<table><td>long one<td>a<tr><td>b<td>c"
    assert [render(page, max_padding) for max_padding in (11, 10)] == [
        "long one  a\nb         c",
        "long one  a\nb  c",
    ]


@pytest.mark.parametrize(
    ("rule", "element", "ending"),
    [
        ("body .c{0}", "<p class=c{0}>x", ""),
        ("div > .btn.c{0}", "<div><i class='btn c{0}'>x</i>", ""),
        (".c{0} b", "<p class=c{0}><b>x</b>", ""),
        ("u", "<p><font color={0}>x", ""),
        ("u", "<b><span><div>", "</b></i></li>x"),
        ("u", "<ul><li>x", ""),
    ],
)
def test_render_time_scales_linearly_with_rules_and_elements(rule, element, ending):
    def time_render(size: int) -> float:
        stylesheet = "".join(rule.format(i) + "{display:block}" for i in range(size))
        page = f"<style>{stylesheet}</style>{''.join(map(element.format, range(size)))}"
        start = time.process_time()
        assert render(page + ending * size).count("x") == size
        return time.process_time() - start

    assert min(time_render(8000), time_render(8000)) < 25 * time_render(1000)


def test_extract_text_from_dataframe(spark):
    rows = [(1, "<p>a"), (1, "<p>a"), (2, None), (3, ""), (None, "<p>long " * 100_000)]
    pages = with_clashing_columns(
        create_df(spark, "page_id bigint, html string", rows)
    ).withColumn("TEXT", lit(0))
    expected = [
        (1, "a"),
        (1, "a"),
        (2, ""),
        (3, ""),
        (None, "\n\n".join(["long"] * 100_000)),
    ]
    assert collect_sorted_rows(extract_text(pages), "page_id", "text") == expected
    assert_clashing_columns_preserved(extract_text(pages.limit(4)))
    assert extract_text(pages.limit(0)).collect() == []
