"""Every query with a fixed result equals its DuckDB twin, on the smallest tables and on
the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from comparing import as_multiset, duckdb_views
from sluice.plans import orders, records, users
from sluice.plans.orders_sql import ORDER_SQL
from sluice.plans.users_sql import USER_SQL
from sluice.streaming import incremental, packed_feed
from sluice.streaming import responses as response_streams

JOBS = {
    **{name: getattr(orders, f"{name}_job") for name in ORDER_SQL if hasattr(orders, f"{name}_job")},
    "fold_digits": orders.fold_digits_job,
    "clean_orders_incremental": incremental.clean_orders_incremental_job,
    "parse_order_record": records.parse_order_record_job,
    "late_packed_messages": records.late_packed_messages_job,
    "stream_packed_orders": packed_feed.stream_packed_orders_job,
    "stream_bookings_by_departure_date": packed_feed.stream_bookings_by_departure_date_job,
    "stream_provider_counts": response_streams.stream_provider_counts_job,
    **{name: getattr(users, f"{name}_job") for name in USER_SQL if hasattr(users, f"{name}_job")},
}
SQL = {**ORDER_SQL, **USER_SQL}

# Stop-and-restart behaviour of these is covered in test_incremental_and_streams.
SLOW = {"clean_orders_incremental", "stream_packed_orders", "stream_bookings_by_departure_date", "stream_provider_counts"}
# The odd copy of order_lines is the sf0.01 export; one full cleaning run covers it there.
ODD_ORDER_QUERIES = {"clean_orders"}


def test_every_twin_has_a_job():
    assert set(SQL) <= set(JOBS)


CASES = [(name, "sf0.001") for name in sorted(SQL)] + [
    (name, "odd")
    for name in sorted(SQL)
    if name not in SLOW and (name not in ORDER_SQL or name in ODD_ORDER_QUERIES)
]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_equals_twin(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    df = JOBS[name](spark, tables)
    cur = duckdb_views(tables).execute(SQL[name])
    assert [c[0] for c in cur.description] == df.columns
    assert as_multiset(df.collect()) == as_multiset(cur.fetchall())
