"""Dependencies between fields against exact distinct counts."""

from __future__ import annotations

import random

import pytest

from sluice.plans.field_dependencies import field_dependencies


def test_strengths_equal_exact_counts(spark):
    # Made-up lines: field 6 repeats the date of field 0, field 1 depends on field 5, field 8 is free.
    rng = random.Random(13)
    rows = []
    for _ in range(4000):
        day, code = rng.randint(1, 28), rng.randint(0, 700)
        fields = [""] * 29
        fields[0], fields[6] = rng.choice([f"9/{day}/2015", f"2015-09-{day:02d}"]), f"{day:02d}Sep15" if rng.random() < 0.9 else "NULL"
        fields[5], fields[1], fields[8] = f"k{code}", f"c{code % 7}", str(rng.randint(0, 300))
        rows.append(fields)
    table = spark.createDataFrame([(i, "\t".join(r)) for i, r in enumerate(rows)] + [(9999, "")], "line_id long, line string")
    got = {(r.determinant, r.dependent): (r.both_present, r.strength) for r in field_dependencies(table).collect()}

    def value(r, i):
        return (r[0].split("/")[1].zfill(2) if "/" in r[0] else r[0][-2:]) if i == 0 else None if r[i] == "NULL" else r[i]

    used = (0, 1, 5, 6, 8)
    assert set(got) == {(a, b) for a in used for b in used if a != b}
    for (a, b), (n, strength) in got.items():
        both = [(value(r, a), value(r, b)) for r in rows if value(r, a) and value(r, b)]
        assert n == len(both)
        assert strength == pytest.approx(len({x for x, _ in both}) / len(set(both)), rel=0.05)
    assert got[0, 6][1] == got[6, 0][1] == 1.0 and got[5, 1][1] == pytest.approx(1.0, rel=0.02) and got[1, 5][1] < 0.05


def test_few_values_are_counted_exactly_and_many_closely(spark):
    # Made-up lines: 5000 values of field 5, each with one of 50 values of field 1.
    lines = spark.range(20_000).selectExpr("id as line_id", r"concat('\t', 'c', id % 50, '\t\t\t\t', 'k', id % 5000, repeat('\t', 23)) as line")
    got = {sketch: {(r.determinant, r.dependent): (r.both_present, r.strength) for r in field_dependencies(lines, sketch).collect()} for sketch in (14, 11)}
    assert got[14] == {(1, 5): (20_000, 0.01), (5, 1): (20_000, 1.0)}
    assert got[11][1, 5] == (20_000, pytest.approx(0.01, rel=0.1)) and got[11][5, 1] == (20_000, pytest.approx(1.0, rel=0.1))


def test_no_lines_no_dependencies(spark):
    assert field_dependencies(spark.createDataFrame([], "line_id long, line string")).count() == 0
