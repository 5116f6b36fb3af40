"""User counts by gender and email provider, kept current as responses stream in.

Two streaming queries read the same response files, each with its own checkpoint: one
keeps the counts (a stateful aggregation whose state is one row per group) and
publishes the full, updated table after each micro-batch; the other appends unusable
responses to a quarantine file sink. Both are exactly once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.users import provider_counts
from sluice.sources.responses import UNUSABLE, decode_user_records, with_outcome
from sluice.streaming.published import publish, read_published
from sluice.tables import staging_path, stream_path, stream_session

#: Files per micro-batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 100


def response_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source))


def start_provider_counts(responses: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    records = decode_user_records(with_outcome(responses.select("response_id", "body")))
    counts = provider_counts(records)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: publish(batch, table, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_quarantine(responses: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    bad = with_outcome(responses).where(F.col("outcome").isin(*UNUSABLE)).drop("_results", "n_records")
    writer = bad.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def stream_provider_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both streams over all responses and return the published counts."""
    work = staging_path(spark, "provider-stream")
    source = os.path.join(tables_dir, "user_responses.parquet")
    table = os.path.join(work, "counts")
    session = stream_session(spark)
    counts = start_provider_counts(response_stream(session, source), table, os.path.join(work, "ck-counts"))
    quarantine = start_quarantine(
        response_stream(session, source), os.path.join(work, "quarantine"), os.path.join(work, "ck-quarantine")
    )
    counts.awaitTermination()
    quarantine.awaitTermination()
    return read_published(spark, table).select("gender", "email_provider", "count")
