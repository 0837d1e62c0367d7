"""Tests for parsing listing rows from HTML. The malformed markup is synthetic test data."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingdesk.sources.markup import listing_rows
from tests.support.by_hand import SPACES

TABLE_OPEN_TAG = '<table class="styled-table-new">'
NINE_CELLS = "<td></td>" * 9


def cells(page):
    return [row.cells for row in listing_rows(page)]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", []),
        (
            f"{TABLE_OPEN_TAG}<tbody><tr><td>a</td><td>b</td></tr></tbody></table>",
            [["a", "b"]],
        ),
        (
            f"{TABLE_OPEN_TAG}<td>a<td>b<tr><td>c</table><tr><td>outside",
            [["a", "b"], ["c"]],
        ),
        (
            f"{TABLE_OPEN_TAG}<thead><tr><td>h</thead><tr><td>a<tfoot><tr><td>f</td></tr>",
            [["a"]],
        ),
        (
            f"{TABLE_OPEN_TAG}<caption>c</caption><col><tr><th>h</th><td>a</td></tr><tr></tr>",
            [["", "a"], []],
        ),
        ("<TABLE CLASS=styled-table-new><TR><TD NOWRAP>a</TD></TR></TABLE>", [["a"]]),
        ("<table id=x class='wide\tstyled-table-new b'><tr><td>a", [["a"]]),
        (
            '<table class="styled-table-newer" data-class="styled-table-new"><tr><td>a',
            [],
        ),
        ('<div class="styled-table-new"><table><tr><td>a</table></div>', []),
        (
            f"<table><tr><td>{TABLE_OPEN_TAG}<tr><td>a</table><td>{TABLE_OPEN_TAG}<tr><td>b</table>",
            [["a"], ["b"]],
        ),
        (
            f"{TABLE_OPEN_TAG}<tr><td>a<table><tr><td>b</td> <td>c</td></tr></table>d<td>e",
            [["ab cd", "e"]],
        ),
        (
            f"{TABLE_OPEN_TAG}<tr><td>a{TABLE_OPEN_TAG}<tr><td>b</table><td>c",
            [["ab", "c"], ["b"]],
        ),
        (f"{TABLE_OPEN_TAG}<tr><td>a<table><tr><td>c</td>b</table>", [["abc"]]),
        (f"{TABLE_OPEN_TAG}<tr><td>a</td></tr><table><tr><td>other</table>", [["a"]]),
        (f"{TABLE_OPEN_TAG}<tr>stray<td>a</th>b</div></td>stray</tr>", [["ab"]]),
        (
            f"<!-- {TABLE_OPEN_TAG}<tr><td>a --><script>'{TABLE_OPEN_TAG}<tr><td>b'</SCRIPT>{TABLE_OPEN_TAG}<tr><td>c",
            [["c"]],
        ),
        (
            f"{TABLE_OPEN_TAG}<tr><td>a<!-- </td><td> -->b<template><td>c</template>",
            [["ab"]],
        ),
        (
            f'{TABLE_OPEN_TAG}<tr><td><span title="a > b</td>">x</span><br>y</td></tr>',
            [["xy"]],
        ),
        (
            f"{TABLE_OPEN_TAG}<tr><td>&nbsp;A&amp;B &lt;&#246;&#x27;&amp;lt;\t</td></tr>",
            [["A&B <ö'&lt;"]],
        ),
        (
            f"{TABLE_OPEN_TAG}<tr><td>1 < 2 & &am<b></b>p; a\r\nb</td></tr>",
            [["1 < 2 & &amp; a\nb"]],
        ),
        (f'{TABLE_OPEN_TAG}<tr><td>a</td><td>b<td class="cut>short', [["a", "b"]]),
    ],
)
def test_extracts_cells_from_markup_variants(page, expected):
    assert cells(page) == expected


@pytest.mark.parametrize("row_end", ["</tr>", ""])
@pytest.mark.parametrize(
    ("tenth_cell", "expected"),
    [
        (
            '<td><a href=" /f?a=1&amp;b=2 ">t</a><a href="/second">t</a></td>',
            "/f?a=1&b=2",
        ),
        ("<td><A target=_blank HREF=/f>t</td>", "/f"),
        ('<td><a href="/f?a&copy=1&notify">t</a></td>', "/f?a&copy=1&notify"),
        ('<td><img src="i"><b>x</b><a href="/f">t</a></td>', "/f"),
        ('<td><span><a href="/wrapped">t</a></span></td>', ""),
        ('<td><span><a href="/wrapped">t</a></span><a href="/f">t</a></td>', "/f"),
        ('<td><a>t</a><a href="/second">t</a></td>', ""),
        ('<th><a href="/f">t</a></th>', ""),
        ('<td>t</td><td><a href="/eleventh">t</a></td>', ""),
    ],
)
def test_extracts_filing_link(tenth_cell, expected, row_end):
    (row,) = listing_rows(
        f"{TABLE_OPEN_TAG}<tr>{NINE_CELLS}{tenth_cell}{row_end}</table>"
    )
    assert row.href == expected


@settings(database=None, deadline=None)
@given(
    rows=st.lists(
        st.lists(st.text(st.characters(exclude_characters="\0\r")), max_size=12)
    ),
    cell=st.sampled_from(["<td>{}</td>", "<TD>{}", '\n<td class="c"><b>{}</b></td>']),
    row=st.sampled_from(["<tr>{}</tr>", "<tr>{}", "<TR id='r'>{}</TR>\n"]),
)
def test_rows_round_trip_through_html(rows, cell, row):
    body = (
        row.format("".join(cell.format(html.escape(text)) for text in r)) for r in rows
    )
    assert cells(TABLE_OPEN_TAG + "".join(body)) == [
        [text.strip(SPACES) for text in r] for r in rows
    ]


@pytest.mark.parametrize(
    "junk", ["<", "<a b='", "<tr><td>", "<!--", "&", "<table><td>"]
)
def test_handles_long_trailing_malformed_markup(junk):
    assert cells(f"{TABLE_OPEN_TAG}<tr><td>a</table>{junk * 5000}") == [["a"]]
