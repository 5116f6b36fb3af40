"""Whether an export writes the month or the day first, read from its own dates.

``3/4/2015`` can be two days. A date such as ``13/4/2015`` can only be one, and a departure
date is often repeated in a spelling with the month's name. Such dates are counted per file,
and the larger count decides how the file's other slash dates are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import DEFAULT_DATE_PATTERNS, date_text, parse_date_text, return_date_gate
from sluice.plans.orders import routed
from sluice.sources.delimited import field_name, read_delimited
from sluice.tables import checkpoint_dir, read_table

DEPARTURE, WRITTEN_OUT, RETURN = (field_name(i) for i in (0, 6, 23))
MONTH_FIRST, DAY_FIRST = "month first", "day first"
#: Orders of more files than this are joined by a shuffle, not sent to every task.
SENT_FILES = 500_000

_SLASHES = {order: [p for p in DEFAULT_DATE_PATTERNS if p.name.startswith(start)] for order, start in ((MONTH_FIRST, "M/D/"), (DAY_FIRST, "D/M/"))}
_NAMED = [p for p in DEFAULT_DATE_PATTERNS if p.month_names]


def _fields(lines: DataFrame) -> DataFrame:
    """The date fields of the bookings, with the part of each that is parsed."""
    rows = routed(read_delimited(lines, keep=("line_id", "source_file")))
    return rows.select("line_id", "source_file", RETURN, *[date_text(F.col(c)).alias(f"{c}_text") for c in (DEPARTURE, WRITTEN_OUT, RETURN)])


def file_date_order(lines: DataFrame) -> DataFrame:
    """Per ``source_file`` with bookings: ``month_first`` and ``day_first``, the slash dates
    that allow only that reading; ``open_dates``, those that allow two; and ``date_order``.

    A departure date that allows two counts for the one that its spelled-out copy confirms.
    Where neither side leads, the month is first.
    """
    texts = F.array(
        F.struct(F.col(f"{DEPARTURE}_text").alias("text"), F.col(f"{WRITTEN_OUT}_text").alias("copy")),
        F.struct(F.col(f"{RETURN}_text").alias("text"), F.lit(None).cast("string").alias("copy")),
    )
    # Dates repeat a lot, so each spelling is read once per file.
    each = _fields(lines).select("source_file", F.inline(texts)).groupBy("source_file", "text", "copy").agg(F.count(F.lit(1)).alias("n"))
    month, day = (parse_date_text(F.col("text"), _SLASHES[order]) for order in (MONTH_FIRST, DAY_FIRST))
    each = each.select("source_file", "n", month.alias("month"), day.alias("day"), parse_date_text(F.col("copy"), _NAMED).alias("named"))
    month, day, named = F.col("month"), F.col("day"), F.col("named")
    two = month != day
    verdict = (
        F.when(day.isNull(), F.when(month.isNotNull(), MONTH_FIRST))
        .when(month.isNull(), DAY_FIRST)
        .when(two & (named == month), MONTH_FIRST)
        .when(two & (named == day), DAY_FIRST)
        .when(two, "open")
    )
    found = each.select("source_file", "n", verdict.alias("v")).groupBy("source_file").agg(
        *[F.sum(F.when(F.col("v") == v, F.col("n")).otherwise(0)).alias(name) for v, name in ((MONTH_FIRST, "month_first"), (DAY_FIRST, "day_first"), ("open", "open_dates"))]
    )
    return found.withColumn("date_order", F.when(F.col("day_first") > F.col("month_first"), DAY_FIRST).otherwise(MONTH_FIRST))


def dates_in_file_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``line_id, departure_date, return_date`` of every booking, read in its file's order."""
    swapped = [*(p for p in DEFAULT_DATE_PATTERNS if p not in _SLASHES[MONTH_FIRST]), *_SLASHES[MONTH_FIRST]]
    other = orders.where(F.col("date_order") == DAY_FIRST).select("source_file", F.lit(True).alias("_swapped"))
    if other.count() <= SENT_FILES:
        other = F.broadcast(other)

    def read(c: str) -> Column:
        text = F.col(f"{c}_text")
        return F.when(F.col("_swapped"), parse_date_text(text, swapped)).otherwise(parse_date_text(text))

    return _fields(lines).join(other, "source_file", "left").select(
        "line_id", read(DEPARTURE).alias("departure_date"), F.when(return_date_gate(F.col(RETURN)), read(RETURN)).alias("return_date")
    )


def publish_dates(lines: DataFrame, path: str) -> None:
    """Write each booking's dates, read in its file's order, as Parquet, replacing ``path``."""
    checkpoint_dir(lines.sparkSession)
    orders = file_date_order(lines).checkpoint()
    dates_in_file_order(lines, orders).write.mode("overwrite").parquet(path)


def file_date_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_date_order(read_table(spark, tables_dir, "order_lines"))
