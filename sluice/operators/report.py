"""Striped, paginated HTML reports rendered by Spark.

Each row's HTML is built with column expressions (values escaped); pages are formed by
grouping on ``row_idx div page_size``, so a page holds at most ``page_size`` rows and
no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from sluice.functions.text import html_escape

GREY = "background-color:#ccc"
WHITE = "background-color:#fff"


def stripes(idx: Column, even: str = GREY, odd: str = WHITE) -> Column:
    """Alternating row style: ``even`` on rows 0, 2, 4 ... and ``odd`` on the others."""
    return F.when(idx % 2 != 0, F.lit(odd)).otherwise(F.lit(even))


def with_stripes(df: DataFrame, idx: str = "row_idx", name: str = "style") -> DataFrame:
    return df.withColumn(name, stripes(F.col(idx)))


def with_style(df: DataFrame, rule: Column, name: str = "style") -> DataFrame:
    """Style every row by a caller rule (any string expression over the row)."""
    return df.withColumn(name, rule.cast("string"))


def _cell_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return F.coalesce(html_escape(c.cast("string")), F.lit(""))


def row_html(df: DataFrame, columns: Sequence[str], idx: str = "row_idx", style: str = "style") -> Column:
    """``<tr>`` with the row number and the escaped cells, each cell styled by ``style``."""
    td_open = F.concat(F.lit('<td style="'), F.coalesce(html_escape(F.col(style)), F.lit("")), F.lit('">'))
    parts: list[Column] = [F.lit("<tr><th>"), F.col(idx).cast("string"), F.lit("</th>")]
    for name in columns:
        parts += [td_open, _cell_text(df, name), F.lit("</td>")]
    parts.append(F.lit("</tr>"))
    return F.concat(*parts)


def render_html_pages(
    report: DataFrame,
    columns: Sequence[str],
    page_size: int = 50,
    idx: str = "row_idx",
    style: str = "style",
    title: str = "Report",
) -> DataFrame:
    """One row per page: ``page_no``, ``first_row_idx``, ``last_row_idx``, ``n_rows``, ``html``."""
    if page_size < 1:
        raise ValueError("page_size must be positive")
    head = (
        "<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>"
        + title
        + "</title></head><body><table><thead><tr><th></th>"
        + "".join(f"<th>{c}</th>" for c in columns)
        + "</tr></thead><tbody>"
    )
    tail = "</tbody></table></body></html>"
    rows = report.select(
        F.floor(F.col(idx) / page_size).cast("bigint").alias("page_no"),
        F.col(idx).alias("_idx"),
        row_html(report, columns, idx, style).alias("_tr"),
    )
    pages = rows.groupBy("page_no").agg(
        F.min("_idx").alias("first_row_idx"),
        F.max("_idx").alias("last_row_idx"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_list(F.struct("_idx", "_tr"))).alias("_rows"),
    )
    body = F.array_join(F.transform("_rows", lambda r: r["_tr"]), "")
    return pages.select(
        "page_no",
        F.col("first_row_idx").cast("bigint").alias("first_row_idx"),
        F.col("last_row_idx").cast("bigint").alias("last_row_idx"),
        "n_rows",
        F.concat(F.lit(head), body, F.lit(tail)).alias("html"),
    )
