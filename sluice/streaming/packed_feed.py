"""Continuous cleaning of the packed order feed with Structured Streaming.

Messages are de-duplicated on ``record_id`` alone. Files may come weeks late or out of
order, so no watermark ever forgets an id: the state holds one id per message, on disk
when the session uses the RocksDB state store, as the jobs here do.

Progress and state live in the checkpoint folder; the file sink commits each
micro-batch atomically, so a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.dates import normalize_date, normalize_return_date, normalize_time, to_int
from sluice.functions.rules import promo_flag, ticket_class_code, ticket_type_code, fill_ticket_type
from sluice.sources.packed import PACKED_LAYOUT, packed_tokens
from sluice.streaming.published import publish, read_published
from sluice.tables import staging_path, stream_path, stream_session

#: Files per micro-batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 100

STREAM_COLUMNS = (
    "record_id",
    "departure_date",
    "country_code",
    "lanaguage_code",
    "flight_code",
    "destination_route",
    "departure_loc_code",
    "origin_loc_code",
    "ticket_class",
    "no_pax",
    "ticket_type",
    "departure_time",
    "return_date",
    "has_promo",
)


def _t(name: str) -> Column:
    return F.col(f"t{PACKED_LAYOUT[name]}")


def distinct_feed(feed: DataFrame) -> DataFrame:
    """Messages with a record, each message id once (streaming or batch input)."""
    return feed.where(F.col("record").isNotNull()).dropDuplicates(["record_id"])


def clean_packed(messages: DataFrame) -> DataFrame:
    """Cleaned order columns of packed messages that carry a route."""
    t = packed_tokens(messages, keep=("record_id",))
    t = t.where(_t("destination_route").isNotNull())
    return t.select(
        "record_id",
        normalize_date(_t("departure_date")).alias("departure_date"),
        _t("country_code").alias("country_code"),
        _t("lanaguage_code").alias("lanaguage_code"),
        _t("flight_code").alias("flight_code"),
        _t("destination_route").alias("destination_route"),
        _t("departure_loc_code").alias("departure_loc_code"),
        _t("origin_loc_code").alias("origin_loc_code"),
        ticket_class_code(_t("ticket_class")).alias("ticket_class"),
        to_int(_t("no_pax")).alias("no_pax"),
        ticket_type_code(fill_ticket_type(_t("ticket_type"), _t("destination_route"))).alias("ticket_type"),
        normalize_time(_t("departure_time")).alias("departure_time"),
        normalize_return_date(_t("return_date")).alias("return_date"),
        promo_flag(_t("promo")).alias("has_promo"),
    )


def bookings_by_departure_date(messages: DataFrame) -> DataFrame:
    """Distinct messages and passengers per departure date (null date is a group)."""
    t = packed_tokens(messages, keep=("record_id",))
    rows = t.select(
        normalize_date(_t("departure_date")).alias("departure_date"), to_int(_t("no_pax")).alias("no_pax")
    )
    return rows.groupBy("departure_date").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("no_pax").cast("bigint").alias("passengers")
    )


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The packed feed as a stream of Parquet files (schema taken from the source)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source))


def start_clean_feed(
    feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start cleaning a streaming feed into a Parquet file sink (exactly once)."""
    out = clean_packed(distinct_feed(feed))
    writer = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def start_bookings_by_date(
    feed: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-date bookings current; each micro-batch publishes the full, updated result
    (one row per date, a bounded size), which ``read_published`` reads."""
    counts = bookings_by_departure_date(distinct_feed(feed))

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: publish(batch, table, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _source(tables_dir: str) -> str:
    return os.path.join(tables_dir, "packed_orders.parquet")


def stream_packed_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning stream over the whole feed and return what it published."""
    work = staging_path(spark, "packed-stream")
    sink = os.path.join(work, "out")
    session = stream_session(spark)
    q = start_clean_feed(feed_stream(session, _source(tables_dir)), sink, os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(sink).select(*STREAM_COLUMNS)


def stream_bookings_by_departure_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = staging_path(spark, "bookings-stream")
    table = os.path.join(work, "table")
    session = stream_session(spark)
    q = start_bookings_by_date(feed_stream(session, _source(tables_dir)), table, os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return read_published(spark, table).select("departure_date", "bookings", "passengers")
