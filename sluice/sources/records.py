"""Nested JSON records read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_records(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines records as a table. With ``schema`` nothing is inferred (no extra pass
    over the data) and fields of another type read as null; without one the schema is
    inferred from the files."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
