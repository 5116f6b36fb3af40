"""Differences between exports against counters in memory, and the booking curve by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from sluice.plans.export_changes import differing_ranges, export_differences
from sluice.plans.records import booking_curve

LINES = "source_file string, line string"


def test_differences_equal_counters(spark):
    rng = random.Random(12)
    files = {f"f{k}": [rng.choice(["a", "b", "A", "", "  ", "x\ty", f"l{rng.randint(0, 9)}"]) for _ in range(rng.randint(0, 40))] for k in range(5)}
    files["f5"] = files["f4"][::-1]
    files["g"] = ["hot"] * 500 + files["f4"]
    table = spark.createDataFrame([(f, line) for f, lines in files.items() for line in lines], LINES).repartition(5)
    want, names = set(), sorted(f for f in files if files[f])
    for earlier, later in zip(names, names[1:]):
        a, b = (Counter(x for x in files[f] if x.strip(" ")) for f in (earlier, later))
        want |= {(later, earlier, x, "added", n) for x, n in (b - a).items()} | {(later, earlier, x, "removed", n) for x, n in (a - b).items()}
    assert {tuple(r) for r in export_differences(table, ranges=8).collect()} == want
    assert not any(r[0] == "f5" for r in want)


def test_only_ranges_that_differ_are_compared(spark):
    rows = [(f, f"line {i}") for f in "ab" for i in range(2000)] + [("b", "one more")]
    pairs = spark.createDataFrame([("b", "a")], "source_file string, previous_file string")
    table = spark.createDataFrame(rows, LINES)
    assert differing_ranges(table, pairs).count() == 1
    assert [tuple(r) for r in export_differences(table, pairs).collect()] == [("b", "a", "one more", "added", 1)]


def test_texts_are_moved_only_to_be_counted(spark, capsys):
    export_differences(spark.createDataFrame([("a", "x"), ("b", "y")], LINES)).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan
    assert sum("Exchange hashpartitioning" in step for step in plan.splitlines()) == 2


def test_files_given_by_the_caller(spark):
    table = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "x"), ("c", "x")], LINES)
    pairs = spark.createDataFrame([("c", "a"), ("a", "b"), ("b", "missing")], "source_file string, previous_file string")
    assert {tuple(r) for r in export_differences(table, pairs).collect()} == {
        ("c", "a", "x", "added", 1), ("a", "b", "x", "added", 1), ("a", "b", "y", "removed", 1), ("b", "missing", "y", "added", 1),
    }
    assert export_differences(table.limit(0)).count() == 0


def test_booking_curve(spark):
    def record(date, pax):
        tokens = [""] * 25
        tokens[5], tokens[15] = date, pax
        return "|".join(tokens)

    # Made-up messages; the second arrives twice, the last ones have no date or no text.
    made = [("2015-05-01 23:30", "03May15", "2"), ("2015-05-02 00:10", "03May15", "x"), ("2015-05-02 10:00", "03May15", "-1"), ("2015-05-12 01:00", "10May15", ""), ("2015-05-02 10:00", "", "4")]
    rows = [(i, dt.datetime.fromisoformat(at + "+00:00"), record(date, pax)) for i, (at, date, pax) in enumerate(made)]
    table = spark.createDataFrame([*rows, rows[1], (9, rows[0][1], None)], "record_id long, received_at timestamp, record string")
    want = {("2015-05", 2, 1, 2, 0.25), ("2015-05", 1, 2, -1, 0.75), ("2015-05", -2, 1, None, 1.0)}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert {tuple(r) for r in booking_curve(table).collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
