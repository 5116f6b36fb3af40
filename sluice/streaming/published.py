"""Small result tables that a stream replaces while others read them.

Every micro-batch adds a version, one file that appears as a whole, and readers take the
newest. So neither a reader nor a crash in between ever finds the table missing or half
written. Older versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(result: DataFrame, table: str, version: int) -> None:
    """Add ``result``, a table of bounded size, as ``version``; a repeated batch writes its version anew."""
    result.repartition(1).write.mode("overwrite").parquet(f"{table}/version={version}")


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a published table."""
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")
