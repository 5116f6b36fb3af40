"""Latest record per key, and an idempotent upsert built on it.

The latest row is found with ``max(struct(order..., values...))`` per key, an ordinary
aggregate that is combined map-side before the shuffle, so a key holding a large share
of the rows is reduced in every task instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``key``: ``values`` and ``order`` columns of the row with the greatest
    ``order`` tuple (compare order columns left to right; include a unique tie-breaker)."""
    cols = list(dict.fromkeys([*order, *values]))
    best = df.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in cols if c not in key])


def merge_latest(
    current: DataFrame, updates: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``current`` (both in the output shape of ``latest_by``).

    Keys absent from ``updates`` keep their row; a key present in both keeps the later
    row; merging the same updates again changes nothing.
    """
    cols = list(dict.fromkeys([*key, *order, *values]))
    both = current.select(*cols).unionByName(updates.select(*cols))
    return latest_by(both, key, order, values).select(*cols)
