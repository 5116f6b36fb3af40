"""Which fields of the order export only repeat what others say.

A field determines another if each of its values goes with one value of the other: then the
pairs of values are as many as the values themselves. Every task keeps the smallest distinct
hashes of both, whole columns at a time, and Spark unites them: few values are counted
exactly, and of many the largest hash kept tells how densely they lie. One pass over the
lines covers all pairs of fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import date_text, parse_date_text
from sluice.sources.delimited import ORDER_WIDTH, field_name, read_delimited
from sluice.tables import read_table, ship_package, stored

#: Fields that hold dates, whose spellings are made equal first.
DATES = (0, 6, 20, 23)
#: Logarithm of the number of hashes kept; the relative error of larger numbers is about 0.8 % for 14.
SKETCH = 14
COUNTED = ("a", "b", "ab")


def _smallest(hashes: list[np.ndarray], size: int) -> np.ndarray:
    return np.unique(np.concatenate(hashes))[:size]


def _hashes_of_pairs(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per pair of columns: rows that have both, and the smallest hashes of either and of both together."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[tuple[int, int], int] = {}
        kept: dict[tuple[int, int, str], list[np.ndarray]] = {}
        limits: dict[tuple[int, int, str], np.uint64] = {}
        for batch in batches:
            columns = {}
            for i, column in enumerate(batch.columns):
                if column.null_count < len(column):
                    present = column.is_valid().to_numpy(zero_copy_only=False)
                    columns[i] = present, column.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i, j in combinations(columns, 2):
                both = columns[i][0] & columns[j][0]
                a, b = columns[i][1][both], columns[j][1][both]
                if not len(a):
                    continue
                rows[i, j] = rows.get((i, j), 0) + len(a)
                # Fields are hashed independently, so the sum is a hash of the pair.
                for name, hashes in zip(COUNTED, (a, b, a + b)):
                    key = i, j, name
                    if key in limits:
                        hashes = hashes[hashes < limits[key]]
                    found = kept.setdefault(key, [])
                    found.append(hashes)
                    if sum(map(len, found)) > 3 * size:
                        kept[key] = [_smallest(found, size)]
                        if len(kept[key][0]) == size:
                            limits[key] = kept[key][0][-1]
        for (i, j), n in rows.items():
            told = {name: [_smallest(kept.pop((i, j, name)), size).tobytes()] for name in COUNTED}
            yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "j": pa.array([j], pa.int32()), "n": [n], **told})

    return run


def _distinct_values(size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The numbers of distinct values of one pair of columns, from the hashes that all tasks kept."""

    def count(parts: pd.Series) -> float:
        hashes = _smallest([np.frombuffer(part, np.uint64) for part in parts], size)
        return float(len(hashes)) if len(hashes) < size else (size - 1) / (float(hashes[-1]) / 2.0**64)

    def run(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": parts["i"].iloc[:1], "j": parts["j"].iloc[:1], "n": parts["n"].sum(), **{name: count(parts[name]) for name in COUNTED}})

    return run


def field_dependencies(lines: DataFrame, sketch: int = SKETCH) -> DataFrame:
    """One row per ordered pair of fields that are both present in some row.

    ``both_present`` counts such rows. ``strength`` is the number of distinct values of the
    ``determinant`` divided by that of distinct pairs, at most 1, exact where both are below
    ``2 ** sketch``.
    """
    ship_package(lines.sparkSession)
    fields = read_delimited(lines, keep=())
    names = [field_name(i) for i in range(ORDER_WIDTH)]
    # Text, date and hash are made one after the other, or each date would be read many times.
    for rule in (date_text, parse_date_text):
        fields = fields.select(*[rule(F.col(c)).alias(c) if i in DATES else F.col(c) for i, c in enumerate(names)])
    codes = [F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(i), c)).alias(c) for i, c in enumerate(names)]
    # Written once, as the few values of most fields take little room in columns.
    coded = stored(fields.select(*codes), "fields")
    parts = coded.mapInArrow(_hashes_of_pairs(2**sketch), "i int, j int, n long, a binary, b binary, ab binary")
    sums = parts.groupBy("i", "j").applyInPandas(_distinct_values(2**sketch), "i int, j int, n long, a double, b double, ab double")
    directions = [
        F.struct(F.col(x).alias("determinant"), F.col(y).alias("dependent"), F.col("n").alias("both_present"), F.least(F.lit(1.0), F.col(own) / F.col("ab")).alias("strength"))
        for x, y, own in (("i", "j", "a"), ("j", "i", "b"))
    ]
    return sums.select(F.inline(F.array(*directions)))


def field_dependencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_dependencies(read_table(spark, tables_dir, "order_lines", spread=True))
