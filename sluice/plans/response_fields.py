"""Which fields the API responses hold, so that a changed format is noticed.

Every task reduces its responses to one entry per path and type; entries from different
tasks add up to the same summary, however the responses are dealt.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.tables import read_table, ship_package

#: Entries a task holds before it hands them on; paths made of ids or dates never pile up.
ENTRIES_AT_ONCE = 50_000

_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


class _Integer(str):
    """A number written without fraction or exponent; its value is never needed."""


class _Number(str):
    """Any other number."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def field_types(body: str | None) -> Iterator[tuple[str, str]]:
    """Path and type of every value inside a body that is one JSON object; nothing for others.

    Member names are joined by dots, and ``[]`` stands for the elements of an array. Of a
    repeated name the last value counts.
    """
    try:
        top = json.loads(body or "", parse_int=_Integer, parse_float=_Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return
    if not isinstance(top, dict):
        return
    left = [("", top)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inside = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inside = [(f"{path}[]", v) for v in value]
        for at, v in inside:
            yield at, "integer" if isinstance(v, _Integer) else "number" if isinstance(v, _Number) else _NAMES[type(v)]
            if isinstance(v, (dict, list)):
                left.append((at, v))


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[tuple[str, str], list] = {}

    def entries() -> pd.DataFrame:
        return pd.DataFrame([(*key, *values) for key, values in found.items()], columns=["path", "type", "values", "first", "last"])

    for batch in batches:
        for at, body in zip(batch["at"], batch["body"]):
            for key in field_types(body if isinstance(body, str) else None):
                entry = found.setdefault(key, [0, at, at])
                entry[0] += 1
                entry[1], entry[2] = min(entry[1], at), max(entry[2], at)
            if len(found) >= ENTRIES_AT_ONCE:
                yield entries()
                found.clear()
    yield entries()


def response_fields(responses: DataFrame) -> DataFrame:
    """One row per path and type: ``values``, how many stand there, ``first_seen`` and
    ``last_seen``. Bodies that are not exactly one JSON object are left out."""
    ship_package(responses.sparkSession)
    bodies = responses.select(F.unix_micros("fetched_at").alias("at"), "body").where("body is not null")
    entries = bodies.mapInPandas(_summed, "path string, type string, values long, first long, last long")
    return entries.groupBy("path", "type").agg(
        F.sum("values").alias("values"), F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen")
    )


def response_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_fields(read_table(spark, tables_dir, "user_responses"))
