"""Compare the rows of a query with expected rows or with SQL over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

TABLES = ("order_lines", "packed_orders", "user_responses", "bank_pages", "fetch_targets")


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_views(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
