"""Tables laid out as they are seen, against grids drawn by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.sources.html_tables import extract_html_tables, html_table_grids, parse_tables, table_grids


def drawn(html):
    """Lines of the tables of ``html``, one text per line, empty cells as a dot."""
    tables = {}
    for number, i, line in table_grids(html):
        tables.setdefault(number, []).append(" ".join(t or "." for t in line))
        assert i == len(tables[number]) - 1
    return list(tables.values())


@pytest.mark.parametrize(
    "html, grid",
    [
        # one cell over three rows
        ("<tr><td rowspan=3>a<td>b<tr><td>c<tr><td>d", ["a b", "a c", "a d"]),
        # one over two rows and two columns, in the middle
        ("<tr><td>a<td rowspan=2 colspan=2>b<td>c<tr><td>d<td>e", ["a b b c", "d b b e"]),
        # spans that overlap: the own cell begins after both
        ("<tr><td rowspan=2>a<td rowspan=3>b<td>c<tr><td>d<tr><td>e<td>f", ["a b c", "a b d", "e b f"]),
        # a wide own cell runs over the column of one that reaches down, which follows it
        ("<tr><td>a<td>b<td rowspan=2>c<tr><td colspan=3>d", ["a b c", "d d d c"]),
        # too few own cells: what is left follows at the end without gaps
        ("<tr><td>a<td>b<td rowspan=2>c<tr><td>d", ["a b c", "d c"]),
        # longer than the table
        ("<tr><td rowspan=3>a<td>b", ["a b", "a", "a"]),
        # a row without cells of its own
        ("<tr><td rowspan=2>a<td>b<tr></tr><tr><td>c", ["a b", "a", "c"]),
        # spans that are no numbers, and empty cells
        ("<tr><td rowspan=x colspan=''>a<td rowspan=0>b<td colspan=-3><tr><td>c", ["a b .", "c"]),
        ("", []),
    ],
)
def test_grids_drawn_by_hand(html, grid):
    assert drawn(f"<table>{html}</table>") == ([grid] if grid else [])


def test_parts_are_in_order_and_closed():
    html = (
        "<table><thead><tr><th rowspan=2>h<th>i</thead><tfoot><tr><td>f</tfoot>"
        "<tbody><tr><td rowspan=9>a<td>b</tbody><tbody><tr><td>c</tbody></table>"
        "<table><tr><th rowspan=2>x<tr><th>y<tr><td>1<tr><th>z</table>"
    )
    head_and_body = ["h i", "h", "a b", "a c", *["a"] * 7, "f"]
    assert drawn(html) == [head_and_body, ["x", "x y", "1", "z"]]


def test_very_large_spans():
    wide = '<table><tr><td colspan="40000000">a<td colspan="{}">b</table>'.format("9" * 5000)
    assert parse_tables(wide) == [(None, [["a"] * 1000 + ["b"] * 1000])]
    lines = sum(1 for _ in table_grids('<table><tr><td rowspan="99999999">a</table>'))
    assert lines == 65_534


def test_without_row_spans_the_rows_are_those_of_the_plain_reader(spark, small):
    pages = spark.read.parquet(f"{small}/bank_pages.parquet")
    grids = html_table_grids(pages)
    assert grids.columns == ["page_id", "table_idx", "grid_row", "cells"]
    plain = extract_html_tables(pages).groupBy("page_id", "table_idx").agg(F.sort_array(F.collect_list(F.struct("row_pos", "cells")))["cells"].alias("plain"))
    laid = grids.groupBy("page_id", "table_idx").agg(F.sort_array(F.collect_list(F.struct("grid_row", "cells")))["cells"].alias("laid"))
    rows = plain.join(laid, ["page_id", "table_idx"]).collect()
    assert rows and all(r.laid[-len(r.plain) :] == r.plain for r in rows)


def test_pages_without_tables(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x"), (4, "<table></table>")], "page_id long, html string")
    assert html_table_grids(pages).count() == 0
