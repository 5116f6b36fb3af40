"""Fetch URLs as they are requested, with retries and a limit of open requests per host.

Every attempt of a micro-batch is written as a folder of its own, failures included, and
the next attempt reads its targets from there. So the answers are also the queue: a run
that stops between two attempts goes on with the next one, and no answer is fetched twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.sources.fetch import Fetcher, fetch_urls
from sluice.streaming.responses import response_stream as target_stream  # any folder of Parquet files

#: Requests made for a target at most.
MOST_ATTEMPTS = 5
#: Requests open at one host at a time at most.
MOST_OPEN = 4
#: Seconds before the second attempt; twice as long before each further one.
PAUSE = 2.0

#: Requests (``target_id, source, url``) and the attempt's number to answers with ``body`` and ``error``.
Answer = Callable[[DataFrame, int], DataFrame]


def polite_fetch(fetcher: Fetcher | None = None, most_open: int = MOST_OPEN, tasks: int | None = None) -> Answer:
    """Fetch over the network with at most ``most_open`` requests open at a host.

    The targets of a host are dealt to that many lanes. A lane lies in one task, and a task
    makes one request at a time. With ``spark.speculation`` on, a task may run twice.
    """

    def fetch(targets: DataFrame, attempt: int) -> DataFrame:
        host = F.try_parse_url(F.lower(F.trim("url")), F.lit("HOST"))
        lane = F.pmod(F.xxhash64("target_id"), F.lit(most_open))
        dealt = targets.repartition(tasks or 4 * targets.sparkSession.sparkContext.defaultParallelism, host, lane)
        return fetch_urls(dealt, keep=("target_id", "source"), fetcher=fetcher, concurrency=1)

    return fetch


def _is_written(spark: SparkSession, folder: str) -> bool:
    """Whether the job that wrote ``folder`` has finished."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return mark.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(mark)


def fetch_batch(targets: DataFrame, folder: str, fetch: Answer, most_attempts: int = MOST_ATTEMPTS, pause: float = PAUSE) -> None:
    """Fetch ``targets`` until each is answered or has failed ``most_attempts`` times.

    Attempts that an earlier, stopped run has written below ``folder`` are not made again.
    """
    spark = targets.sparkSession
    pending = targets.select("target_id", "source", "url")
    for attempt in range(1, most_attempts + 1):
        path = f"{folder}/attempt={attempt}"
        if not _is_written(spark, path):
            if attempt > 1:
                time.sleep(pause * 2 ** (attempt - 2))
            answered = F.col("error").isNull() & F.col("body").isNotNull()
            answers = fetch(pending, attempt).select(
                "target_id", "source", "url", F.when(answered, F.col("body")).alias("body"), "error", (answered | F.lit(attempt == most_attempts)).alias("settled")
            )
            answers.write.mode("overwrite").parquet(path)
        pending = spark.read.parquet(path).where("not settled").select("target_id", "source", "url")
        if pending.isEmpty():
            break


def start_fetching(
    targets: DataFrame,
    table: str,
    checkpoint: str,
    fetch: Answer | None = None,
    most_attempts: int = MOST_ATTEMPTS,
    pause: float = PAUSE,
    available_now: bool = True,
) -> StreamingQuery:
    """Fetch the stream ``targets`` (``target_id, source, url``) into ``table``."""
    fetch = fetch or polite_fetch()

    def run(batch: DataFrame, batch_id: int) -> None:
        fetch_batch(batch, f"{table}/batch={batch_id}", fetch, most_attempts, pause)

    writer = targets.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_fetched(spark: SparkSession, table: str) -> DataFrame:
    """One row per target that is answered or given up: ``target_id, outcome, attempts, body``."""
    outcome = F.when(F.col("body").isNotNull(), "ok").otherwise("failed").alias("outcome")
    return spark.read.parquet(table).where("settled").select("target_id", outcome, F.col("attempt").cast("int").alias("attempts"), "body")
