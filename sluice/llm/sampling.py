"""Samples of about a given size, picked row by row so that no task gathers them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS = 1 << 40


def about(wanted: int, rows: int, key: str) -> Column:
    """Whether a row is in a sample of about ``wanted`` of ``rows`` rows, by the hash of its distinct ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(_STEPS)) < F.lit(int(min(1.0, wanted / max(rows, 1)) * _STEPS))
