"""Tests for HTML text extraction, using synthetic pages and their expected text."""

import re
import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table, with_conflicting_columns
from weekglass.llm.html import extract_text
from weekglass.llm.html.layout import render
from weekglass.llm.html.tree import parse
from weekglass.llm.queries import page_texts
from weekglass.llm.recipe import read_table

LAYOUT_CASES = {
    "<h1>Title</h1>  some\n text <b>in</b>line<div>own line</div><p>one<p>two": (
        "Title\n\nsome text inline\nown line\n\none\n\ntwo"
    ),
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<ul><li>a<ol start=9><li>b<li>c<br>d<li value='20'>e</ol><li>f</ul>": (
        "- a\n  9. b\n  10. c\n      d\n  20. e\n- f"
    ),
    "<ul><li><li><ul><li>deep</ul></ul>after": "- - deep\n\nafter",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>quoted</blockquote>": "term\n  meaning\nnext\n\n  quoted",
    "x<pre>\nif a &lt; b:\n\n    <i>go</i></pre>": "x\n\nif a < b:\n\n    go",
    "<table><caption>Stock<tr><th>Item<th>N<tr><td>Pineapple<td>12<tr><td><td>3</table>": (
        "Stock\nItem      | N\nPineapple | 12\n          | 3"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide heading<td>z<tr><td>b<td>c<br>d<td>y</table>": (
        "a | wide heading | z\n  | b | c        | y\n  |   | d        |"
    ),
    "<table><tr><td>日本<td>x<tr><td>abc<td>y</table>": "日本 | x\nabc  | y",
    "<table><tr><td>menu<td><table><tr><td>a<td>b</table></table>": "menu\n\na | b",
    "<ol><li><table><tr><td>a<td>b<tr><td>cc<td>d</table></ol>": "1. a  | b\n   cc | d",
    "<p hidden>no<p>yes<span style='color:red; DISPLAY : none'>no<b>no</b></span>!": "yes!",
    "<div style=visibility:hidden>no<i style='visibility:visible'>yes</i>no</div>": "yes",
    "<dialog>no</dialog><dialog open>yes</dialog><template><td><p>no</template><svg/>!<svg><text>no</svg>": "yes\n!",
    "<head><title>no</title><style>p{}</style><script>a='</p><!--'</script>yes<!-- <p>no --><?no?>": "yes",
    "<b hidden><p>no</b></p>yes": "yes",
    "<a title='a > b'>1 < 2&nbsp;&amp;&#x263A;&unknown;</a><p class=": "1 < 2 &☺&unknown;",
    "<td>stray</td></table> text": "stray text",
    "<details>no<summary>a</summary><p>no<summary>no</details><details open><summary>b</summary>c</details>": "a\nb\nc",
    "<b class='x gone'>no</b><b id=off>no</b><i>no</i><b class=GONE>yes</b><style>.gone, #off, I{display:none}": "yes",
    "<style>#a{display:flex} .x{display:none} .y{display:flex}</style><b id=a class=x>y</b><b class='y x'>es": "y\nes",
    "<style>b{display:none}i{display:none!important}</style><b style=display:flex>yes<i style=display:flex>no": "yes",
    "<style>p{visibility:hidden} i.x{visibility:visible}</style><p>no<b class=x>no</b><i class=x>yes": "yes",
    "<style>@import 'a;{';/* b{display:none} */i:after{content:'}'}i{display:none}</style><b>yes<i>no": "yes",
    "<style>@media print{b{display:none}} nav b, b:hover, b[x], b.x.y{display:none}</style><b class=x>yes": "yes",
    "<style>.open > .menu{display:block} .menu{display:none}</style><p class=open><b class=menu>yes": "yes",
    "<style media=print>b{display:none}</style><template><style>b{display:none}</style></template><b>yes": "yes",
    "<style>.row{display:block} nav a{display:block}</style><b class=row>a</b>b <a>c</a> d": "a\nb c d",
    "<div style='white-space:pre-wrap'>a\n  b <i style=white-space:normal>c\n d</i></div>e\n f": "a\n  b c d\ne f",
    "<style>.code{white-space:pre} td p{white-space:pre}</style><p class=code>a\nb<p>c\nd": "a\nb\n\nc d",
    "<ol reversed><li>a<li hidden>no<li>b</ol>": "2. a\n1. b",
    "<ol type=A start=26><li>a<li>b<li type=i>c<li value=0>d</ol>": "Z. a\nAA. b\nxxviii. c\n0. d",
    "<ol type=I start=3999><li>a<li>b<li value=-4>c</ol><li>stray": "MMMCMXCIX. a\n4000. b\n-4. c\n\n- stray",
}


class VisibleTextParser(HTMLParser):
    text = ""

    def handle_data(self, data):
        if not self.cdata_elem and self.lasttag != "title":
            self.text += data


def html_to_text(html: str) -> str:
    return render(parse(html).body)


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert html_to_text(html) == LAYOUT_CASES[html]


def test_long_cells_are_wrapped_only_in_tables_with_headers():
    sentence = " ".join(["word"] * 20)
    lines = html_to_text(
        f"<table><tr><th>Note<th>N<tr><td>{sentence}<td>7</table>"
    ).split("\n")
    assert [(line.count("word"), line.index("|")) for line in lines] == [
        (0, 80),
        (16, 80),
        (4, 80),
    ]
    assert (
        html_to_text(f"<table><tr><td>menu<td>{sentence}</table>")
        == f"menu\n{sentence}"
    )
    assert (
        html_to_text(f"<table><tr><th>Link<td>{'x' * 99}</table>")
        == f"Link\n{'x' * 99}"
    )


TAGS = "table tr td th tbody caption ul ol li dl dd p div pre b a h1 h2 br select option blockquote".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")),
    *["{}"] * 20,
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_malformed_html_never_drops_or_duplicates_words(fragments):
    html = "".join(fragment.format(f" w{i} ") for i, fragment in enumerate(fragments))
    assert sorted(re.findall(r"w\d+", html_to_text(html))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x",
        "<ul><li>x",
        "<table><td>x",
        "<b><p>x</b>",
        "<td colspan=999>x",
        "x</i>",
        "<ol reversed><li>x",
    ],
)
def test_pathological_nesting_takes_linear_time_and_space(unit):
    start_time, text = time.process_time(), html_to_text(
        "<table>" + unit * 20_000 + "&#" + "9" * 9000 + "<a b='" * 20_000
    )
    assert text.count("x") == 20_000 and len(text) < 1_000_000
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "rule", [".a.b%d{display:block}", "@media %d{", "(%d", "/*%d", "i%d,"]
)
def test_pathological_stylesheets_take_linear_time(rule):
    stylesheet = "".join(rule % i for i in range(20_000))
    start_time = time.process_time()
    text = html_to_text(
        f"<style>{stylesheet}i{{display:none}}</style>" + "<b class=a>x</b>" * 20_000
    )
    assert text == "x" * 20_000 and time.process_time() - start_time < 5


def test_preserves_visible_characters_of_sample_pages_in_order(spark, sample_dir):
    texts = dict(page_texts(spark, sample_dir).select("page_id", "text").collect())
    for page in read_table(spark, sample_dir, "pages").collect():
        reference_parser = VisibleTextParser()
        reference_parser.feed(page.html)
        reference_parser.close()
        assert re.sub(r"[\s-]", "", texts[page.page_id]) == re.sub(
            r"[\s-]", "", reference_parser.text
        )


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(3, "u", "<title> A\n&amp; B</title>c")] * 2,
    ]
    actual = extract_text(
        with_conflicting_columns(
            table(spark, "page_id bigint, url string, html string", rows)
        )
    ).collect()
    assert actual == [
        (1, None, None, ""),
        (None, "u", None, ""),
        *[(3, "u", "A & B", "c")] * 2,
    ]
