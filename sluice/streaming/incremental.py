"""Order cleaning that resumes after a stop without losing or repeating rows.

A run cleans all export files that are not finished in one Spark job, which writes a
folder per file and replaces what an earlier, stopped run left there. Only after that has
committed are the files recorded as finished. A stop at any point leaves neither gaps nor
duplicates, and the number of jobs does not grow with the number of files.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from sluice.plans.orders import CLEAN_COLUMNS, clean_orders
from sluice.tables import read_table, staging_path

_INT_COLUMNS = {"ticket_class", "no_pax", "ticket_type", "has_promo"}

CLEAN_SCHEMA = StructType(
    [
        StructField(c, LongType() if c == "line_id" else IntegerType() if c in _INT_COLUMNS else StringType(), True)
        for c in CLEAN_COLUMNS
    ]
)

MANIFEST_SCHEMA = StructType([StructField("source_file", StringType()), StructField("finished_at", StringType())])


def finished_files(spark: SparkSession, out_dir: str) -> set[str]:
    """Files whose output has been committed."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", True).json(os.path.join(out_dir, "_manifest"))
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":  # nothing has finished yet
            return set()
        raise
    return {r.source_file for r in manifest.collect()}


def clean_files(lines: DataFrame, files: list[str], out_dir: str) -> None:
    """Clean the lines of ``files`` into a folder each, replacing those folders."""
    rows = lines.where(F.col("source_file").isin(files)).select("source_file", "line_id", "line")
    cleaned = clean_orders(rows, keep=("source_file", "line_id"))
    writer = cleaned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", False)
    writer.partitionBy("source_file").json(os.path.join(out_dir, "data"))


def record_finished(spark: SparkSession, files: list[str], out_dir: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    marks = spark.createDataFrame([(f, now) for f in files], MANIFEST_SCHEMA)
    marks.coalesce(1).write.json(os.path.join(out_dir, "_manifest", uuid.uuid4().hex))


def run_incremental(lines: DataFrame, out_dir: str, files: Iterable[str] | None = None) -> list[str]:
    """Process every file not yet finished, or those of ``files``; return the files processed."""
    spark = lines.sparkSession
    if files is None:
        files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    done = finished_files(spark, out_dir)
    todo = [f for f in dict.fromkeys(files) if f not in done]
    if todo:
        clean_files(lines, todo, out_dir)
        record_finished(spark, todo, out_dir)
    return todo


def published_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of every finished file, read with the declared cleaned schema.

    Output of a file whose run stopped before it was recorded is never seen.
    """
    finished = sorted(finished_files(spark, out_dir))
    if not finished:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    schema = StructType([*CLEAN_SCHEMA, StructField("source_file", StringType())])
    rows = spark.read.schema(schema).json(os.path.join(out_dir, "data"))
    return rows.where(F.col("source_file").isin(finished)).select(*CLEAN_COLUMNS)


def clean_orders_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = staging_path(spark, "orders-incremental")
    run_incremental(read_table(spark, tables_dir, "order_lines"), out_dir)
    return published_orders(spark, out_dir)
