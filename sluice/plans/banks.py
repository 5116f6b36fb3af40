"""Failed-bank list pages: table extraction, the striped report and its HTML pages.

Pages are parsed in Python workers (one page at a time); everything after the
extraction is DataFrame work. The report's row numbers come from the distributed
gapless numbering, not from a single-task window, and pages are rendered by grouping
on ``row_idx div page_size``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.clock import stamp_now
from sluice.operators.columns import exclude_values
from sluice.operators.report import render_html_pages, stripes, with_style
from sluice.operators.row_index import with_row_index
from sluice.sinks import write_html_pages
from sluice.sources.html_tables import bank_rows, extract_html_tables, html_table_grids
from sluice.tables import read_table

# States left out of the report.
EXCLUDED_STATES = ("NE", "KS", "FL")

REPORT_COLUMNS = ("bank_nm", "city", "state", "close_dt", "current_tmstmp")



def sorted_order() -> list[Column]:
    """State ascending, city descending, nulls last, then page order."""
    return [
        F.col("state").asc_nulls_last(),
        F.col("city").desc_nulls_last(),
        F.col("page_id").asc(),
        F.col("row_pos").asc(),
    ]


def source_order() -> list[Column]:
    """The pages' own order: page id, then row position."""
    return [F.col("page_id").asc(), F.col("row_pos").asc()]


def bank_report(
    rows: DataFrame,
    as_of: dt.datetime | str | None = None,
    sort: bool = True,
    style: Column | None = None,
) -> DataFrame:
    """Report rows from ``bank_rows``: excluded states removed (exact match; null stays),
    numbered by state ascending and city descending (or in page order when ``sort`` is
    False), stamped with ``as_of`` as Kuala Lumpur wall-clock time and styled with
    stripes or a caller's ``style`` rule."""
    kept = exclude_values(rows, "state", EXCLUDED_STATES)
    order = sorted_order() if sort else source_order()
    numbered = with_row_index(kept.select("page_id", "row_pos", "bank_nm", "city", "state", "close_dt"), order)
    stamped = numbered.withColumn("current_tmstmp", stamp_now(as_of))
    rule = stripes(F.col("row_idx")) if style is None else style
    return with_style(stamped, rule).select("row_idx", "bank_nm", "city", "state", "close_dt", "current_tmstmp", "style")


def bank_report_pages(report: DataFrame, page_size: int = 50) -> DataFrame:
    return render_html_pages(report, REPORT_COLUMNS, page_size=page_size, title="Failed Bank List")


def publish_report_pages(pages: DataFrame, path: str) -> None:
    """One HTML file per report page, replacing ``path``."""
    write_html_pages(pages, path)


def distinct_failed_banks(rows: DataFrame) -> DataFrame:
    """One row per certificate number from its latest listing (``rows`` carry
    ``fetched_at``), with the number of distinct pages listing it."""
    certs = rows.where(F.col("cert").isNotNull())
    latest = F.max(F.struct("fetched_at", "page_id", "row_pos", "bank_nm", "city", "state", "close_dt"))
    agg = certs.groupBy("cert").agg(latest.alias("_l"), F.countDistinct("page_id").alias("pages"))
    return agg.select(
        "cert",
        *[F.col(f"_l.{c}").alias(c) for c in ("bank_nm", "city", "state", "close_dt")],
        "pages",
        F.col("_l.fetched_at").alias("last_seen"),
    )


def bank_counts_by_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("state").agg(F.countDistinct("cert").alias("banks"), F.count(F.lit(1)).alias("listings"))


def closing_year(close_dt: Column) -> Column:
    """The last four characters of the closing date when they are four ASCII digits."""
    tail = F.right(close_dt, F.lit(4))
    return F.when(tail.rlike(r"^[0-9]{4}\z"), tail.cast("int"))


def bank_closures_by_year(rows: DataFrame) -> DataFrame:
    return rows.groupBy(closing_year(F.col("close_dt")).alias("year")).agg(F.countDistinct("cert").alias("banks"))


def bank_closures_by_state_year(rows: DataFrame) -> DataFrame:
    """Distinct failed banks per state (as written) and closing year; null forms a group."""
    return rows.groupBy("state", closing_year(F.col("close_dt")).alias("year")).agg(
        F.countDistinct("cert").alias("banks")
    )


def unnamed_city_style() -> Column:
    """An example caller rule: highlight rows without a city, stripes elsewhere."""
    return F.when(F.col("city").isNull(), F.lit("background-color:#fd8")).otherwise(stripes(F.col("row_idx")))


# ---------------------------------------------------------------------------------------
# Jobs: read the input tables from a folder, return the result.


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_pages")


def _rows(spark: SparkSession, tables_dir: str, keep=("page_id",)) -> DataFrame:
    return bank_rows(_pages(spark, tables_dir), keep=keep)


def extract_html_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_html_tables(_pages(spark, tables_dir))


def html_table_grids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_table_grids(_pages(spark, tables_dir))


def bank_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows(spark, tables_dir)


def bank_report_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return bank_report(_rows(spark, tables_dir), as_of)


def bank_report_source_order_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return bank_report(_rows(spark, tables_dir), as_of, sort=False)


def bank_report_pages_job(spark: SparkSession, tables_dir: str, as_of=None, page_size: int = 50) -> DataFrame:
    return bank_report_pages(bank_report(_rows(spark, tables_dir), as_of), page_size)


def custom_row_style_job(spark: SparkSession, tables_dir: str, as_of=None, page_size: int = 50) -> DataFrame:
    report = bank_report(_rows(spark, tables_dir), as_of, style=unnamed_city_style())
    return bank_report_pages(report, page_size)


def distinct_failed_banks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_failed_banks(_rows(spark, tables_dir, keep=("page_id", "fetched_at")))


def bank_counts_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bank_counts_by_state(_rows(spark, tables_dir))


def bank_closures_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bank_closures_by_year(_rows(spark, tables_dir))


def bank_closures_by_state_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bank_closures_by_state_year(_rows(spark, tables_dir))


def run_bank_report(spark: SparkSession, tables_dir: str, out_dir: str, as_of=None, page_size: int = 50, sort: bool = True) -> None:
    """Build the report once (checkpointed numbering) and publish its HTML pages."""
    report = bank_report(_rows(spark, tables_dir), as_of, sort=sort)
    publish_report_pages(bank_report_pages(report, page_size), os.path.join(out_dir, "pages"))
