"""Profile changes equal the differences of the profile history, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import itertools
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comparing import as_multiset
from sluice.plans.profiles import user_profile_history
from sluice.plans.users import PROFILE_VALUES
from sluice.sources.responses import land_user_records
from sluice.streaming.profile_changes import (
    changed_fields,
    compare_neighbours,
    profile_change_events_job,
    read_profile_changes,
    start_profile_changes,
)
from sluice.streaming.responses import response_stream
from sluice.tables import stream_session


def record(at, response, city):
    return (at, response, 0, None, None, city, *[None] * 5)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 9), st.sampled_from("ab")), unique_by=lambda r: r[:2]), st.lists(st.integers(1, 4)))
def test_any_arrival_gives_the_changes_between_neighbours(rows, cuts):
    arriving, stored, reported = iter([record(*r) for r in rows]), [], {}
    for size in [*cuts, len(rows)]:
        batch = list(itertools.islice(arriving, size))
        kept, changes = compare_neighbours(iter(stored), [*batch, *stored[:1]])  # one record is delivered again
        stored += kept
        reported |= dict(changes)
        assert len({at for at, _ in changes}) == len(changes)
    newest = {r[0]: r for r in sorted((record(*r) for r in rows), key=lambda r: r[:3])}
    ordered = [newest[at] for at in sorted(newest)]
    want = {b[0]: changed_fields(a, b) for a, b in itertools.pairwise(ordered)}
    assert {at: c for at, c in reported.items() if c} == {at: c for at, c in want.items() if c}


def test_late_responses_correct_changes_over_a_restart(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "changes", "checkpoint"))

    def arrive(response_id, day, **user):  # users made up for the test
        body = json.dumps({"results": [{"user": {"username": "ann", **user}}]})
        rows = [(response_id, dt.datetime(2021, 1, day), body)]
        spark.createDataFrame(rows, "response_id long, fetched_at timestamp, body string").write.mode("append").parquet(source)
        start_profile_changes(response_stream(stream_session(spark), source), table, checkpoint).awaitTermination()
        return sorted((r.changed_at.day, *r[2:]) for r in read_profile_changes(spark, table).collect())

    assert arrive(1, 1, email="a@x.org", dob=5) == []
    assert arrive(2, 9, email="b@x.org", dob=5) == [(9, "email", "a@x.org", "b@x.org")]
    late = arrive(3, 5, email="b@x.org", dob=-7)
    assert late == [(5, "dob", "5", "-7"), (5, "email", "a@x.org", "b@x.org"), (9, "dob", "-7", "5")]


def test_changes_equal_the_history_of_all_responses(spark, small):
    responses = spark.read.parquet(f"{small}/user_responses.parquet")
    history = user_profile_history(land_user_records(responses, keep=("response_id", "fetched_at")))
    versions = {}
    for r in history.select("username", "version", "valid_from", *[F.col(c).cast("string") for c in PROFILE_VALUES]).collect():
        versions[r.username, r.version] = r
    want = [
        (user, new.valid_from, name, old[name], new[name])
        for (user, version), new in versions.items()
        if (old := versions.get((user, version - 1)))
        for name in PROFILE_VALUES
        if old[name] != new[name]
    ]
    assert want
    assert as_multiset(profile_change_events_job(spark, small).collect()) == as_multiset(want)
