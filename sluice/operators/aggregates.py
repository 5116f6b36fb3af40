"""Grouped counts, value profiles and top-k lists.

All of them are hash aggregates with a map-side partial step, so a hot key is reduced
in every task before the shuffle. Rules that map a raw value to a cleaned value are
applied after grouping, once per distinct value instead of once per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per key combination; duplicates count and a null key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_profile(
    df: DataFrame,
    raw: str,
    rules: dict[str, Callable[[Column], Column]],
    lines: str = "lines",
) -> DataFrame:
    """One row per distinct non-null value of ``raw``: ``raw``, each rule's output and
    ``lines``, the number of rows carrying the value."""
    counts = df.where(F.col(raw).isNotNull()).groupBy(F.col(raw).alias("raw")).agg(F.count(F.lit(1)).alias(lines))
    return counts.select("raw", *[fn(F.col("raw")).alias(name) for name, fn in rules.items()], lines)


def positional_profile(
    df: DataFrame,
    positions: Sequence[int],
    rules: dict[str, Callable[[Column], Column]],
    field: Callable[[int], str],
    lines: str = "lines",
) -> DataFrame:
    """Like ``value_profile`` over several positional fields at once, keyed by position."""
    pairs = F.array(*[F.struct(F.lit(p).cast("int").alias("position"), F.col(field(p)).alias("raw")) for p in positions])
    exploded = df.select(F.inline(pairs)).where(F.col("raw").isNotNull())
    counts = exploded.groupBy("position", "raw").agg(F.count(F.lit(1)).alias(lines))
    return counts.select("position", "raw", *[fn(F.col("raw")).alias(name) for name, fn in rules.items()], lines)


def top_n(df: DataFrame, key: str, n: int, count_name: str, rank_name: str = "rank") -> DataFrame:
    """The ``n`` keys with the most rows, ties by key ascending (binary order).

    The sort-and-limit runs as a per-partition top-n merged at the end; numbering the
    at most ``n`` winners afterwards is a window over ``n`` rows.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias(rank_name), key, count_name)


def unpivot_sums(agg: DataFrame, groups: dict[str, dict[str, str]], label: str) -> DataFrame:
    """Turn one wide row of sums into one row per group.

    ``groups`` maps a group label to ``{output column: column of agg}``.
    """
    names = list(next(iter(groups.values())).keys())
    structs = [
        F.struct(F.lit(g).alias(label), *[F.col(src).alias(out) for out, src in cols.items()])
        for g, cols in groups.items()
    ]
    return agg.select(F.inline(F.array(*structs))).select(label, *names)
