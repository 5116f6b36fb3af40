"""Writers for the published outputs. Every writer replaces its output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """CSV with a header row; text is written as is (no trimming); null is an empty
    field and the empty string is ``""``.

    ``single_file`` moves the rows to one task after all upstream work has run in
    parallel; use it for aggregated results, whose size is the number of groups.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def partition_key(column: str):
    """The value a partition folder stands for: empty text and null share the null folder."""
    c = F.col(column)
    return F.when(c != "", c)


def write_partitioned(
    df: DataFrame, path: str, keys: Sequence[str], one_file_per_partition: bool = True
) -> None:
    """Parquet partitioned by ``keys`` (in that folder order), replacing the whole output.

    With ``one_file_per_partition`` rows are hash-partitioned on the folder values, so
    each folder is written by exactly one task while folders are written in parallel.
    """
    out = df.repartition(*[partition_key(k) for k in keys]) if one_file_per_partition else df
    out.write.mode("overwrite").partitionBy(*keys).parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines, one object per row, keys in column order, null fields written out."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_html_pages(pages: DataFrame, path: str, page_col: str = "page_no", html_col: str = "html") -> None:
    """One HTML file per page, in a folder per page number."""
    pages.select(page_col, html_col).write.mode("overwrite").partitionBy(page_col).text(path)


__all__ = ["partition_key", "write_csv", "write_html_pages", "write_json_lines", "write_partitioned"]
