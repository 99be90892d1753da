"""Tests for text extraction from malformed HTML. All markup here is synthetic."""

import html

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from seedline.sources.html_text import BLOCK, CELL, FONT, LINK, page_texts
from tests.building import make_df

POWER_PAGE_TAG = '<div class="power-page">'
CASES = [
    (CELL, "<td>a<span>b</span>c<!-- <td>x</td> -->d</td>e", ["a", "c", "d"]),
    (
        CELL,
        "<TABLE><TR><TD>a<TD>b<th>h<tr>loose<td>c</TR>out<td>d</table>out",
        list("abcd"),
    ),
    (
        CELL,
        "<script>x = '<td>no</td>'</script><style><td>no</style><td>cut of",
        ["cut of"],
    ),
    (CELL, "<td>a<table><tr><td>in</table>b</td>", ["a", "in", "b"]),
    (CELL, "<td title='a>b'>3 < 4<br>x<i/>y</b>z</td>", ["3 < 4", "x", "y", "z"]),
    (CELL, "<td>&nbsp &amp;nbsp; &nbsp;</td>", ["&nbsp &nbsp; \xa0"]),
    (CELL, "<td>&#39;&#x41;&notit; A&M</td>", ["'A&notit; A&M"]),
    (CELL, "<td>a<!-- never closed <td>b", ["a"]),
    (CELL, "", []),
    (
        LINK,
        "<a>no</a><td><a href=/x/>a<b>no</b>b</a><span><a>no</a></span><td><A>c",
        list("abc"),
    ),
    (LINK, "<td><a>left open<td>no</td><th><a>no</a>", ["left open"]),
    (
        BLOCK,
        f"{POWER_PAGE_TAG}<pre>no</pre><pre>a<b><font>b</font></b></pre><pre>no</pre>",
        ["a", "b"],
    ),
    (BLOCK, f"{POWER_PAGE_TAG}<div><pre>no</pre></div><div><pre>no</pre><pre>a", ["a"]),
    (BLOCK, "<div class='power-page wide'><pre>no</pre><pre>no</pre></div>", []),
    (
        FONT,
        f"<font>no</font>{POWER_PAGE_TAG}<div></div><font>a<b>no</b></font></div><font>no",
        ["a"],
    ),
    (FONT, "<DIV id=list CLASS=power-page><font>a<font>b</font>c", list("abc")),
    (FONT, POWER_PAGE_TAG + "<font>x" * 3000, ["x"] * 3000),
]


def extract_texts(spark, cases):
    pages_df = make_df(spark, "selector string, html string", cases)
    texts_col = page_texts(col("html"), array("selector"))[0]
    return [row[0] for row in pages_df.select(texts_col).collect()]


def test_selectors_handle_malformed_html(spark):
    assert extract_texts(spark, [case[:2] for case in CASES]) == [
        case[2] for case in CASES
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(st.text(min_size=1)), min_size=20, max_size=20), st.booleans())
def test_rendered_cells_round_trip(spark, pages, close_cells):
    end_tag = "</td>" if close_cells else ""
    rendered = [
        "".join(f"<td>{html.escape(cell)}{end_tag}" for cell in cells)
        for cells in pages
    ]
    assert extract_texts(spark, [(CELL, page) for page in rendered]) == pages
