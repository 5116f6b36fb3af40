"""Run-time fetching of the requested URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.fetch import Fetcher, fetch_urls
from sluice.tables import read_table


def fetch_targets(targets: DataFrame, fetcher: Fetcher | None = None, concurrency: int = 8, tasks_per_host: int = 4) -> DataFrame:
    """Status, body and error per requested URL; a bad fetch is a row, not a failure.

    ``concurrency`` bounds the requests in flight per task. The URLs of one host are dealt
    to at most ``tasks_per_host`` tasks, so a large cluster does not flood a site.
    """
    host = F.try_parse_url(F.lower(F.trim("url")), F.lit("HOST"))
    lane = F.pmod(F.xxhash64("target_id"), F.lit(tasks_per_host))
    dealt = targets.repartition(targets.sparkSession.sparkContext.defaultParallelism, host, lane)
    out = fetch_urls(dealt, keep=("target_id", "source"), fetcher=fetcher, concurrency=concurrency)
    return out.select("target_id", "source", "url", "status", "body", "error", "fetched_at")


def fetch_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = read_table(spark, tables_dir, "fetch_targets").select("target_id", "source", "url")
    return fetch_targets(targets)
