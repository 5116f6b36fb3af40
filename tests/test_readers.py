"""Readers: delimited lines, packed records, JSON response bodies and HTML tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.sources.delimited import line_verdicts, read_delimited
from sluice.sources.html_tables import bank_rows, extract_html_tables, parse_tables
from sluice.sources.responses import classify_responses, land_user_records

T = "\t"


def lines_df(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")


def test_line_verdicts_on_ragged_lines(spark):
    # Width 3 keeps the cases short; the order export uses 29.
    lines = [
        "a\tb\tc",
        "a\tb",
        "a\tb\tc\td",
        "a\tb\tc\t",
        'a\t"x\ty"\tc',
        "",
        "   ",
        "\t\t",
        'a\t"say ""hi"""\tc',
        "solo",
    ]
    got = {r.line_id: (r.n_fields, r.verdict) for r in line_verdicts(lines_df(spark, lines), width=3).collect()}
    assert got == {
        0: (3, "kept"),
        1: (2, "padded"),
        2: (4, "dropped"),
        3: (4, "dropped"),
        4: (3, "kept"),
        5: (1, "blank"),
        6: (1, "blank"),
        7: (3, "kept"),
        8: (3, "kept"),
        9: (1, "padded"),
    }


def test_read_delimited_fields(spark):
    lines = ["a\tNA\tc", "a\tb", 'x\t"p\tq"\t""', "", 'a\t"say ""hi"""\tNone', "w\tx\ty\tz"]
    rows = {r.line_id: (r.c0, r.c1, r.c2) for r in read_delimited(lines_df(spark, lines), width=3).collect()}
    assert rows == {
        0: ("a", None, "c"),
        1: ("a", "b", None),
        2: ("x", "p\tq", None),
        4: ("a", 'say "hi"', "None"),
    }


def test_read_delimited_keeps_text_untrimmed(spark):
    rows = read_delimited(lines_df(spark, [" France \t2\t"]), width=3).collect()
    assert (rows[0].c0, rows[0].c1, rows[0].c2) == (" France ", "2", None)


# Made-up API bodies for the tests; none comes from a real service.
GOOD = (
    '{"results": [{"user": {"email": "a@x.org", "gender": "female", "username": "u1", "phone": "1",'
    ' "registered": 100, "dob": -5, "name": {"last": "L\\u00e9"}, "location": {"city": "c", "state": "s"}}},'
    ' {"user": {"email": "b@y.org", "registered": "123", "dob": 1.5, "location": null}},'
    ' 7, {"user": null}, {"user": {}}], "info": {"seed": "x"}}'
)
BODIES = [
    (1, 200, GOOD),
    (2, 200, '{"results": []}'),
    (3, 503, '{"error": "busy"}'),
    (4, 200, '{"error": "busy"}'),
    (5, 502, "<html><body>502</body></html>"),
    (6, 200, '{"results": [{"user": {"email": "a"'),
    (7, None, None),
    (8, 200, '{"results": {"user": {}}}'),
    (9, 200, '{"results": [{"user": {}}]} trailing'),
    (10, 200, "[1, 2]"),
]


def responses_df(spark):
    return spark.createDataFrame(BODIES, "response_id long, status int, body string")


def test_classify_responses(spark):
    got = {r.response_id: (r.outcome, r.n_records) for r in classify_responses(responses_df(spark)).collect()}
    assert got == {
        1: ("ok", 5),
        2: ("empty", 0),
        3: ("error", 0),
        4: ("error", 0),
        5: ("invalid", 0),
        6: ("invalid", 0),
        7: ("missing", 0),
        8: ("error", 0),
        9: ("invalid", 0),
        10: ("error", 0),
    }


def test_land_user_records_per_element(spark):
    rows = sorted(land_user_records(responses_df(spark)).collect(), key=lambda r: (r.response_id, r.pos))
    assert [(r.response_id, r.pos) for r in rows] == [(1, 0), (1, 1), (1, 4)]
    first, second, empty = rows
    assert (first.email, first.gender, first.username, first.registered, first.dob) == ("a@x.org", "female", "u1", 100, -5)
    assert (first.city, first.state, first.last) == ("c", "s", "Lé")
    assert (second.email, second.registered, second.dob, second.city) == ("b@y.org", None, None, None)
    assert all(getattr(empty, c) is None for c in ("email", "gender", "username", "registered", "city"))


# A made-up list page: nested header spans, an entity, a link, an unclosed cell, a
# footnote spanning all columns and a second (pager) table.
PAGE = (
    "<html><body><h1>List</h1><table><thead><tr>"
    "<th><span>Bank Name</span><span>Bank</span></th><th><span>City</span><span>City</span></th>"
    "<th><span>State</span><span>St</span></th><th><span>Cert</span><span>Cert</span></th>"
    "<th><span>Closing Date</span><span>Closing</span></th></tr></thead><tbody>"
    "<tr><td>First &amp; Last</td><td>Lake  town</td><td> NE </td><td>11</td><td>May 2, 2020</td></tr>"
    '<tr><td><a href="/b/12">Second Bank</a><td>Ville<td>ks<td>12<td>June 1, 2019</tr>'
    "<tr><td></td><td>X</td><td>TX</td><td>13</td><td>n/a</td></tr>"
    '<tr><td colspan="5">Totals are provisional.</td></tr>'
    "</tbody></table><table><tr><th>Page</th></tr><tr><td>1</td></tr></table></body></html>"
)
REORDERED = (
    "<table><tr><th>StateSt</th><th>Bank NameBank</th><th>CertCert</th></tr>"
    "<tr><td>CA</td><td>Third</td><td>14</td></tr></table>"
)


def test_parse_tables():
    tables = parse_tables(PAGE)
    assert len(tables) == 2
    header, body = tables[0]
    assert header == ["Bank NameBank", "CityCity", "StateSt", "CertCert", "Closing DateClosing"]
    assert body[0] == ["First & Last", "Lake town", "NE", "11", "May 2, 2020"]
    assert body[1] == ["Second Bank", "Ville", "ks", "12", "June 1, 2019"]
    assert body[2][0] is None
    assert body[3] == ["Totals are provisional."] * 5
    assert tables[1] == (["Page"], [["1"]])
    assert parse_tables("<p>no table</p>") == []


def test_header_rules():
    # A made-up table whose first row uses td cells.
    html = "<table><tr><td>CertCert</td><td>StateSt</td></tr><tr><td>1</td><td>CA</td></tr></table>"
    assert parse_tables(html) == [(None, [["CertCert", "StateSt"], ["1", "CA"]])]
    assert parse_tables(html, "first_row") == [(["CertCert", "StateSt"], [["1", "CA"]])]


def test_extract_and_bank_rows(spark):
    pages = spark.createDataFrame(
        [(1, PAGE), (2, "<html><p>updating</p></html>"), (3, REORDERED), (4, None)], "page_id long, html string"
    )
    tables = extract_html_tables(pages)
    assert {(r.page_id, r.table_idx) for r in tables.collect()} == {(1, 0), (1, 1), (3, 0)}
    rows = {(r.page_id, r.row_pos): r for r in bank_rows(pages).collect()}
    assert len(rows) == 5
    assert rows[(1, 0)].bank_nm == "First & Last" and rows[(1, 0)].state == "NE" and rows[(1, 0)].cert == "11"
    assert rows[(1, 1)].city == "Ville" and rows[(1, 1)].close_dt == "June 1, 2019"
    assert rows[(1, 3)].cert == "Totals are provisional."
    third = rows[(3, 0)]
    assert (third.bank_nm, third.state, third.cert, third.city, third.close_dt) == ("Third", "CA", "14", None, None)


def test_bank_rows_on_pages_table(spark, small):
    pages = spark.read.parquet(f"{small}/bank_pages.parquet")
    rows = bank_rows(pages)
    assert rows.count() > 0
    assert rows.where(F.col("bank_nm").contains("&amp;")).count() == 0


def test_long_quoted_fields(spark):
    long = "x" * 50_000 + T + "y"
    lines = [f'a{T}"{long}"{T}c', f'a{T}"{"q" * 9_000}""{T}""r"{T}c', f'a{T}"{"z" * 50_000}{T}c']
    rows = {r.line_id: (r.c0, r.c1, r.c2) for r in read_delimited(lines_df(spark, lines), width=3).collect()}
    assert rows == {0: ("a", long, "c"), 1: ("a", "q" * 9_000 + f'"{T}"r', "c"), 2: ("a", '"' + "z" * 50_000, "c")}


def test_bodies_with_text_behind_their_value_are_invalid(spark):
    good = '{"results": [{"user": {"email": "a@b.c"}}]}'
    bodies = [good, good + "]", good + "] junk", good + ", 1", good[:-1], " " + good + " ", '"', good + ',"a":1']
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, status int, body string")
    got = {r.response_id: r.outcome for r in classify_responses(rows).collect()}
    assert got == {0: "ok", 1: "invalid", 2: "invalid", 3: "invalid", 4: "invalid", 5: "ok", 6: "invalid", 7: "invalid"}


def test_odd_markup_does_not_fail_a_page():
    page = "<![x[ <table><tr><th>a</th></tr><tr><td colspan=900>1</td></tr></table>"
    assert parse_tables("<p>" + page.replace("<![x[", "<![x[>"))[0][0] == ["a"]
    assert len(parse_tables(page.replace("<![x[", ""))[0][1][0]) == 900
    parse_tables(page)
