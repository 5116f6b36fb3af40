"""Bank reports against DuckDB statements over the same extracted rows.

HTML parsing is checked on hand-built pages in test_readers; here the extracted rows are
handed to DuckDB, which numbers, filters and counts them independently.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from comparing import as_multiset
from sluice.plans import banks
from sluice.sources.html_tables import bank_rows

AS_OF = "2021-03-11T03:14:39Z"


@pytest.fixture(scope="module")
def extracted(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "bank_pages.parquet"))
    rows = bank_rows(pages, keep=("page_id", "fetched_at")).cache()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("bank_rows_df", rows.toPandas())
    con.execute("CREATE TABLE bank_rows AS SELECT * FROM bank_rows_df")
    return rows, con


REPORT_SQL = """
SELECT (row_number() OVER (ORDER BY state ASC NULLS LAST, city DESC NULLS LAST, page_id, row_pos) - 1)::BIGINT AS row_idx,
  bank_nm, city, state, close_dt, TIMESTAMP '2021-03-11 11:14:39' AS current_tmstmp
FROM bank_rows WHERE state IS NULL OR state NOT IN ('NE', 'KS', 'FL')"""

SOURCE_ORDER_SQL = REPORT_SQL.replace("state ASC NULLS LAST, city DESC NULLS LAST, page_id, row_pos", "page_id, row_pos")

DISTINCT_SQL = """
SELECT cert, bank_nm, city, state, close_dt, pages, fetched_at AS last_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY cert ORDER BY fetched_at DESC, page_id DESC, row_pos DESC) AS rn,
    count(DISTINCT page_id) OVER (PARTITION BY cert) AS pages
  FROM bank_rows WHERE cert IS NOT NULL)
WHERE rn = 1"""

STATE_SQL = "SELECT state, count(DISTINCT cert) AS banks, count(*) AS listings FROM bank_rows GROUP BY state"

YEAR_SQL = """
SELECT CASE WHEN regexp_full_match(right(close_dt, 4), '[0-9]{4}') THEN CAST(right(close_dt, 4) AS INTEGER) END AS year,
  count(DISTINCT cert) AS banks
FROM bank_rows GROUP BY 1"""


def with_style(rows):
    return [(*r, "background-color:#ccc" if r[0] % 2 == 0 else "background-color:#fff") for r in rows]


def test_report_sorted_and_in_source_order(extracted):
    rows, con = extracted
    got = banks.bank_report(rows, AS_OF).collect()
    assert as_multiset(got) == as_multiset(with_style(con.execute(REPORT_SQL).fetchall()))
    got = banks.bank_report(rows, AS_OF, sort=False).collect()
    assert as_multiset(got) == as_multiset(with_style(con.execute(SOURCE_ORDER_SQL).fetchall()))


def test_report_pages_cover_every_row_once(extracted):
    rows, _ = extracted
    report = banks.bank_report(rows, AS_OF)
    n = report.count()
    pages = banks.bank_report_pages(report, page_size=7).collect()
    assert sum(p.n_rows for p in pages) == n
    assert sorted(p.page_no for p in pages) == list(range(len(pages)))
    for p in pages:
        assert p.first_row_idx == p.page_no * 7 and p.last_row_idx - p.first_row_idx + 1 == p.n_rows
        assert p.html.count("</td></tr>") == p.n_rows


STATE_YEAR_SQL = """
SELECT state, CASE WHEN regexp_full_match(right(close_dt, 4), '[0-9]{4}') THEN CAST(right(close_dt, 4) AS INTEGER) END AS year,
  count(DISTINCT cert) AS banks
FROM bank_rows GROUP BY 1, 2"""


def test_closures_by_state_and_year(extracted):
    rows, con = extracted
    got = banks.bank_closures_by_state_year(rows).collect()
    assert as_multiset(got) == as_multiset(con.execute(STATE_YEAR_SQL).fetchall())


def test_distinct_banks_and_counts(extracted):
    rows, con = extracted
    assert as_multiset(banks.distinct_failed_banks(rows).collect()) == as_multiset(con.execute(DISTINCT_SQL).fetchall())
    assert as_multiset(banks.bank_counts_by_state(rows).collect()) == as_multiset(con.execute(STATE_SQL).fetchall())
    assert as_multiset(banks.bank_closures_by_year(rows).collect()) == as_multiset(con.execute(YEAR_SQL).fetchall())


def test_custom_style_replaces_stripes(extracted):
    rows, _ = extracted
    report = banks.bank_report(rows, AS_OF, style=banks.unnamed_city_style())
    styles = {r.style for r in report.where(F.col("city").isNull()).collect()}
    assert styles <= {"background-color:#fd8"}
    html = "".join(p.html for p in banks.bank_report_pages(report).collect())
    assert ("background-color:#fd8" in html) == bool(styles)
