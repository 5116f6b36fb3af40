"""Changes of user profiles, field by field, while responses stream in.

Each username keeps its records in a state store on disk, one per fetch instant. A new
record is compared with its neighbours in time, not with what arrived last, so a late
response changes what was reported for the record after it. Such a correction is a newer
row for the same username and instant; ``read_profile_changes`` takes the newest.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sluice.plans.users import PROFILE_VALUES
from sluice.sources.responses import land_user_records
from sluice.streaming.responses import response_stream
from sluice.tables import ship_package, staging_path, stream_session

#: A record in the state: when it was fetched (microseconds), its rank among records of that instant, its profile.
RECORD = "at long, response_id long, pos int, " + ", ".join(f"{name} string" for name in PROFILE_VALUES)
CHANGES = "username string, at long, changes array<struct<field: string, old_value: string, new_value: string>>"

Record = tuple  # as RECORD says; tuples of one username compare by instant, response and position


def changed_fields(old: Record, new: Record) -> list[tuple[str, str | None, str | None]]:
    return [(name, a, b) for name, a, b in zip(PROFILE_VALUES, old[3:], new[3:], strict=True) if a != b]


def compare_neighbours(stored: Iterable[Record], arrived: Iterable[Record]) -> tuple[list[Record], list[tuple[int, list]]]:
    """Records to store, and the changes at every instant that ``arrived`` has an effect on.

    Of records of one instant, the one with the largest response id and position counts.
    ``stored`` is read once and not held, so memory grows with ``arrived`` only. An instant
    without changes is listed if changes may have been reported for it before.
    """
    new: dict[int, Record] = {}
    for record in arrived:
        if record[0] not in new or record[:3] > new[record[0]][:3]:
            new[record[0]] = record
    times = sorted(new)
    known: dict[int, Record] = {}
    first: list[Record | None] = [None] * (len(times) + 1)  # of the stored records between two new instants
    last: list[Record | None] = [None] * (len(times) + 1)
    for record in stored:
        at = record[0]
        gap = bisect_left(times, at)
        if at in new:
            if at not in known or record[:3] > known[at][:3]:
                known[at] = record
            continue
        start, end = first[gap], last[gap]
        if start is None or at < start[0] or (at == start[0] and record[:3] > start[:3]):
            first[gap] = record
        if end is None or record[:3] > end[:3]:
            last[gap] = record

    kept, changes, before = [], [], last[0]
    for i, at in enumerate(times):
        old = known.get(at)
        if old is not None and old[:3] >= new[at][:3]:  # delivered again, or outranked
            before = last[i + 1] or old
            continue
        kept.append(new[at])
        fields = changed_fields(before, new[at]) if before else []
        if fields or old:
            changes.append((at, fields))
        after = first[i + 1]
        if after:
            changes.append((after[0], changed_fields(new[at], after)))
        elif i + 1 < len(times) and times[i + 1] in known and known[times[i + 1]][:3] >= new[times[i + 1]][:3]:
            changes.append((times[i + 1], changed_fields(new[at], known[times[i + 1]])))
        before = last[i + 1] or new[at]
    return kept, changes


class ProfileChanges(StatefulProcessor):
    """Keeps the records of each username and reports what new ones change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.records = handle.getListState("records", RECORD)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        kept, changes = compare_neighbours((tuple(r) for r in self.records.get()), (tuple(r)[1:] for r in rows))
        if kept:
            self.records.appendList(kept)
        for at, fields in changes:
            yield Row(username=key[0], at=at, changes=[Row(field=f, old_value=a, new_value=b) for f, a, b in fields])

    def close(self) -> None:
        pass


def start_profile_changes(responses: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Report the changes that ``responses`` (``response_id, fetched_at, body``) bring into ``table``.

    A micro-batch writes a folder of its own, anew if it is repeated after a stop.
    """
    ship_package(responses.sparkSession)
    records = land_user_records(responses, keep=("response_id", "fetched_at")).where("username is not null and fetched_at is not null")
    profile = [F.col(name).cast("string").alias(name) for name in PROFILE_VALUES]
    keyed = records.select("username", F.unix_micros("fetched_at").alias("at"), "response_id", "pos", *profile).groupBy("username")
    changes = keyed.transformWithState(ProfileChanges(), CHANGES, "Update", "None")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_profile_changes(spark: SparkSession, table: str) -> DataFrame:
    """``username, changed_at, field, old_value, new_value`` as known now, late responses included."""
    try:
        reported = spark.read.parquet(table)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no batch yet
            raise
        reported = spark.createDataFrame([], CHANGES + ", batch int")
    newest = reported.groupBy("username", "at").agg(F.max_by("changes", "batch").alias("changes"))
    return newest.select("username", F.timestamp_micros("at").alias("changed_at"), F.inline("changes"))


def profile_change_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over all user responses and return the changes."""
    work = staging_path(spark, "profile-changes")
    stream = response_stream(stream_session(spark), os.path.join(tables_dir, "user_responses.parquet"))
    table = os.path.join(work, "changes")
    start_profile_changes(stream, table, os.path.join(work, "checkpoint")).awaitTermination()
    return read_profile_changes(spark, table)
