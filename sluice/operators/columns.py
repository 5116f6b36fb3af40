"""Column shaping and row filters with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name; an unknown name is an error rather than silently ignored."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``; other names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def first_columns(df: DataFrame, n: int) -> DataFrame:
    return df.select(*df.columns[:n])


def select_positions(df: DataFrame, keep: Sequence[int]) -> DataFrame:
    """Keep columns by 0-based position, in the given order."""
    return df.select(*[df.columns[i] for i in keep])


def drop_positions(df: DataFrame, drop: Sequence[int]) -> DataFrame:
    """Drop columns by 0-based position, keeping the others in order."""
    gone = set(drop)
    return df.select(*[c for i, c in enumerate(df.columns) if i not in gone])


def flatten_fields(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Lift nested fields (``a.b.c``) to top-level columns named after their leaf."""
    return df.select(*[F.col(p).alias(p.split(".")[-1]) for p in paths])


def exclude_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Remove rows whose value is one of ``values`` (exact, case-sensitive); nulls stay."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(values)))


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.na.drop(subset=list(columns))


def drop_where_equal(df: DataFrame, column: str, value: str) -> DataFrame:
    """Remove rows whose value equals ``value`` exactly; nulls stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def null_unless_matches(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep a value only when ``pattern`` is found in it; the row always stays."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.rlike(pattern), c))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns into null, so JSON writers emit null, not "NaN"."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    return df.select(*[F.nanvl(F.col(c), F.lit(None)).alias(c) if c in floats else F.col(c) for c in df.columns])
