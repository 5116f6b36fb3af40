"""Reports on the sources themselves: date order per file, response fields, provider spellings."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from sluice.plans.file_dates import dates_in_file_order, file_date_order, publish_dates
from sluice.plans.provider_names import LONG, provider_spellings
from sluice.plans.response_fields import field_types, response_fields
from sluice.sources.fetch import http_fetcher


def order_line(departure, named, returned, route="A-B"):
    fields = [""] * 29
    fields[0], fields[6], fields[8], fields[23] = departure, named, route, returned
    return "\t".join(fields)


# Made-up exports: one writes the day first, one the month, one does not tell.
EXPORTS = {
    "day": [
        ("3/4/2015 0:00", "03Apr15", "17/4/15"),  # its copy tells; the return date can only be one
        ("5/4/2015", "", "6/4/2015"),  # both open
        ("25/12/2015", "25Dec15", ""),
        ("5/5/2015", "05May15", "2015-05-06"),  # one day either way
        ("1/2/2015", "09Sep15", "2/30/2015"),  # its copy tells neither; no date
    ],
    "month": [("4/3/2015", "03Apr15", "12/31/2015"), ("٤/٣/2015", "NULL", "")],
    "even": [("3/13/2015", "", "13/3/2015"), ("2/3/2015", "", "")],
    "none": [("2015-01-02", "02Jan15", "")],
}


def exports(spark):
    rows = [(f, order_line(*line)) for f, lines in EXPORTS.items() for line in lines]
    rows += [("none", order_line("13/1/2015", "", "", route="")), ("blank", "")]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, source_file string, line string")


def test_date_order_per_file(spark):
    got = {r.source_file: tuple(r)[1:] for r in file_date_order(exports(spark)).collect()}
    assert got == {"day": (0, 3, 3, "day first"), "month": (2, 0, 1, "month first"), "even": (1, 1, 1, "month first"), "none": (0, 0, 0, "month first")}


def test_dates_are_read_in_their_files_order(spark, tmp_path):
    lines = exports(spark)
    rows = {r.line_id: tuple(r)[1:] for r in dates_in_file_order(lines, file_date_order(lines)).collect()}
    assert rows[0] == ("2015-04-03", "2015-04-17") and rows[1] == ("2015-04-05", "2015-04-06")
    assert rows[3] == ("2015-05-05", None) and rows[4] == ("2015-02-01", None)
    assert rows[5] == ("2015-04-03", "2015-12-31") and rows[7] == ("2015-03-13", "2015-03-13")
    publish_dates(lines, str(tmp_path / "dates"))
    assert {r.line_id: (r.departure_date, r.return_date) for r in spark.read.parquet(str(tmp_path / "dates")).collect()} == rows


def test_field_types_of_a_body():
    # A made-up body with all types, a repeated name and arrays in arrays.
    body = '{"a":1,"a":"x","b":[{"c":1.0,"d":null},{"c":-3,"d":{}},[true,[]]],"e":1e5,"f.g":{"h":12}}'
    assert Counter(field_types(body)) == Counter(
        [("a", "string"), ("b", "array"), ("b[]", "object"), ("b[]", "object"), ("b[]", "array"), ("b[].c", "number"), ("b[].c", "integer"),
         ("b[].d", "null"), ("b[].d", "object"), ("b[][]", "boolean"), ("b[][]", "array"), ("e", "number"), ("f.g", "object"), ("f.g.h", "integer")]
    )
    for bad in (None, "", "[1]", "3", '{"a":1} x', '{"a":NaN}', '{"a":', "<html>", "[" * 500_000, '{"n":' + "9" * 9000 + "}x"):
        assert list(field_types(bad)) == []
    assert list(field_types('{"n":' + "9" * 9000 + "}")) == [("n", "integer")]


def test_fields_add_up_however_responses_are_dealt(spark):
    start = dt.datetime(2021, 3, 1)
    bodies = [json.dumps({"results": [{"user": {"dob": i if i % 3 else str(i)}}] * (i % 4)}) for i in range(30)] + ["no json"]
    rows = [(start + dt.timedelta(hours=7 * i % 31), b) for i, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, "fetched_at timestamp, body string")
    want = {}
    for at, body in rows:
        for key in field_types(body):
            n, first, last = want.get(key, (0, at, at))
            want[key] = n + 1, min(first, at), max(last, at)
    for parts in (1, 3, 50):
        assert {tuple(r)[:2]: tuple(r)[2:] for r in response_fields(table.repartition(parts)).collect()} == want
    assert response_fields(table.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_provider_spellings_equal_brute_force(spark):
    rng = random.Random(11)
    frequent = ["gmail.com", "mail.com", "ya.ru", "é.fr", "x", "long-" * 9 + "name.example.org", "q" * (LONG + 1)]

    def slip(name):
        name = list(name)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(name))
            name[at : at + rng.randint(0, 1)] = rng.choices("abc.", k=rng.randint(0, 1))
        return "".join(name)

    names = [n for n in frequent for _ in range(rng.choice([12, 30]))] + [slip(rng.choice(frequent)) for _ in range(150)]
    emails = [rng.choice(["a@{}", "b@c@ {} ", "A@{}"]).format(n.upper() if n.isascii() and i % 2 else n) for i, n in enumerate(names)] + ["none", "a@", "a@  ", None]
    count = Counter(n.strip(" ") for n in names if n.strip(" "))
    want = {}
    for name, n in count.items():
        near = [(e, -m, other) for other, m in count.items() if m >= 10 * n and 0 < (e := edits(name, other)) <= 2]
        want[name] = (n, min(near)[2], min(near)[0]) if near else (n, None, None)
    got = {r.provider: tuple(r)[1:] for r in provider_spellings(spark.createDataFrame([(e,) for e in emails], "email string")).collect()}
    assert got == want
    assert sum(v[1] is not None for v in want.values()) > 20


def test_long_answers_are_errors(tmp_path):
    path = tmp_path / "page"
    path.write_text("x" * 100)
    assert http_fetcher(most_bytes=100)(path.as_uri()).body == "x" * 100
    found = http_fetcher(most_bytes=99)(path.as_uri())
    assert found.body is None and "99" in found.error
