"""Instants shown as local wall-clock time, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

KUALA_LUMPUR = "Asia/Kuala_Lumpur"

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ, by microsecond arithmetic."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def to_wall_clock(instant: Column, tz: str = KUALA_LUMPUR) -> Column:
    """Show an instant (TIMESTAMP) as wall-clock time in ``tz`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(instant))


def instant(as_of: dt.datetime | str | None = None) -> Column:
    """A constant instant: ``as_of`` if given (naive values are UTC), else the time of this call."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = (as_of - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def stamp_now(as_of: dt.datetime | str | None = None, tz: str = KUALA_LUMPUR) -> Column:
    """One wall-clock stamp for every row of a query: ``as_of`` (or now) shown in ``tz``."""
    return to_wall_clock(instant(as_of), tz)
