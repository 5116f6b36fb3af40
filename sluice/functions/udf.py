"""Escape hatch: apply a caller's own Python function to each value of a column.

The function runs in Arrow batches (a pandas UDF), not row by row. Built-in rules in
``sluice.functions`` stay in the JVM and should be preferred where they fit.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from sluice.tables import ship_package


def map_values(
    c: Column,
    fn: Callable[[Any], Any],
    return_type: DataType | str = StringType(),
    skip_nulls: bool = True,
) -> Column:
    """``fn`` applied to every value of ``c``; nulls stay null unless ``skip_nulls`` is False.

    A value for which ``fn`` raises becomes null, so one bad value cannot fail a job.
    """

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)

    def safe(value: Any) -> Any:
        if skip_nulls and (value is None or (isinstance(value, float) and pd.isna(value))):
            return None
        try:
            return fn(value)
        except Exception:
            return None

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(safe).astype(object).where(lambda s: s.notna(), None)

    return apply(c)
