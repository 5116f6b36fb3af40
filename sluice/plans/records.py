"""Packed order records: one typed row per message id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.clock import to_wall_clock
from sluice.functions.dates import normalize_date, to_int
from sluice.sources.packed import PACKED_LAYOUT, distinct_messages, packed_tokens, parse_order_record
from sluice.tables import read_table


def parse_messages(packed: DataFrame) -> DataFrame:
    """Distinct messages with a record, split into named and typed fields.

    Redelivered copies are identical rows, so keeping any one copy per id is exact; the
    de-duplication is a hash aggregate that drops copies map-side before the shuffle.
    """
    return parse_order_record(distinct_messages(packed.select("record_id", "record")))


def parse_order_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_messages(read_table(spark, tables_dir, "packed_orders"))


def late_packed_messages(packed: DataFrame) -> DataFrame:
    """Per arrival day (UTC): distinct messages, those without a readable departure
    date, and those whose departure date lies before the day they arrived, a view of
    how stale the feed is."""
    messages = distinct_messages(packed.select("record_id", "received_at", "record"))
    tokens = packed_tokens(messages, keep=("record_id", "received_at"))
    rows = tokens.select(
        F.to_date(to_wall_clock(F.col("received_at"), "UTC")).alias("arrival"),
        F.to_date(normalize_date(F.col(f"t{PACKED_LAYOUT['departure_date']}"))).alias("departure"),
    )
    agg = rows.groupBy("arrival").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("departure").isNull(), 1)).alias("undated"),
        F.count(F.when(F.col("departure") < F.col("arrival"), 1)).alias("departed_before_arrival"),
    )
    return agg.select(F.date_format("arrival", "yyyy-MM-dd").alias("arrival_date"), "messages", "undated", "departed_before_arrival")


def late_packed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_packed_messages(read_table(spark, tables_dir, "packed_orders"))


def booking_curve(packed: DataFrame) -> DataFrame:
    """How bookings build up before departure.

    Per ``departure_month`` and ``days_before`` departure (negative after it): ``bookings``,
    ``passengers`` (null where none is known), and ``share_so_far``, the share of the month's
    bookings that had arrived by then. Days are those of UTC; undated messages are left out.
    """
    messages = distinct_messages(packed.select("record_id", "received_at", "record"))
    tokens = packed_tokens(messages, keep=("record_id", "received_at"))
    departure = normalize_date(F.col(f"t{PACKED_LAYOUT['departure_date']}"))
    rows = tokens.select(departure.alias("departure"), "received_at", to_int(F.col(f"t{PACKED_LAYOUT['no_pax']}")).alias("pax"))
    ahead = F.date_diff(F.to_date("departure"), F.to_date(to_wall_clock(F.col("received_at"), "UTC")))
    # The filter comes after the counts, or it would read every date twice.
    days = rows.groupBy(F.left("departure", F.lit(7)).alias("departure_month"), ahead.alias("days_before")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("pax").alias("passengers")
    ).where("departure_month is not null")
    month = Window.partitionBy("departure_month")
    so_far = F.sum("bookings").over(month.orderBy(F.desc("days_before")))
    return days.withColumn("share_so_far", so_far / F.sum("bookings").over(month))


def booking_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_curve(read_table(spark, tables_dir, "packed_orders"))
