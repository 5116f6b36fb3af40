"""Records over several lines, against a reader that goes through each file character by character."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.sources.delimited import read_delimited
from sluice.sources.multiline import read_multiline

LINES = "source_file string, line_no int, line_id long, line string"


def in_order(rows):
    """One file after the other, one character after the other."""
    files = defaultdict(list)
    for file, number, line_id, line in rows:
        files[file].append((number, line_id, line))
    records = []
    for lines in files.values():
        ids, fields, field, quoted, closed = [], [], "", False, False
        for _, line_id, line in sorted(lines):
            if not quoted and not line.strip(" "):
                continue
            field += "\n" if quoted else ""
            ids.append(line_id)
            i, begins = 0, not quoted
            while i < len(line):
                c = line[i]
                if quoted and line[i : i + 2] == '""':
                    field += '"'
                    i += 1
                elif quoted and c == '"':
                    quoted = False
                elif quoted:
                    field += c
                elif c == "\t":
                    fields.append(field)
                    field, begins = "", True
                    i += 1
                    continue
                elif c == '"' and begins:
                    quoted = True
                else:
                    field += c
                begins = False
                i += 1
            if not quoted:
                records.append((ids[0], ids[-1], len(ids), [*fields, field], True))
                ids, fields, field = [], [], ""
        if quoted:
            records.append((ids[0], ids[-1], len(ids), [*fields, field], False))
    return sorted(records)


@pytest.fixture(scope="module")
def rows():
    """Made-up files: quotes in all places, blank lines, repeated line numbers, one file that ends open."""
    rng = random.Random(7)
    pieces = ['"', '""', "\t", '\t"', '"\t', "a", "b c", " ", "é"]
    made = [(f"f{rng.randint(0, 4)}", rng.randint(1, 60), i, "".join(rng.choices(pieces, k=rng.choice([0, 1, 3, 6])))) for i in range(400)]
    return made + [("long", i, 1000 + i, 'x\t"open' if i == 3 else f"y\t{i}") for i in range(1, 90)] + [("plain", 1, 5000, "a\tb"), ("plain", 2, 5001, "  ")]


@pytest.mark.parametrize("partitions, block, sent", [(1, 100_000, 1000), (3, 7, 1000), (50, 7, 0), (4, 1, 0)])
def test_equals_reading_in_order(spark, rows, partitions, block, sent):
    table = spark.createDataFrame(rows, LINES).repartition(partitions)
    got = sorted(map(tuple, read_multiline(table, block=block, sent_spans=sent).collect()))
    assert got == in_order(rows)


def test_worked_example(spark):
    # A made-up export: a note of two paragraphs, and a note that is never closed.
    lines = ['1\t"first', "", 'said ""yes"""\tend', "2\tb", '3\t"p"q\tr', '4\t"lost', "5\tc"]
    table = spark.createDataFrame([("f", i, i, line) for i, line in enumerate(lines)], LINES)
    assert sorted(map(tuple, read_multiline(table).collect())) == [
        (0, 2, 3, ["1", 'first\n\nsaid "yes"', "end"], True),
        (3, 3, 1, ["2", "b"], True),
        (4, 4, 1, ["3", "pq", "r"], True),
        (5, 6, 2, ["4", "lost\n5\tc"], False),
    ]


def test_single_lines_read_as_before(spark, small):
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    records = read_multiline(lines)
    assert records.where("lines > 1 or not complete").count() == 0
    padded = records.where(F.size("fields") <= 29).select("first_line_id", *[F.get("fields", F.lit(i)).alias(f"c{i}") for i in range(29)])
    plain = read_delimited(lines, tokens=["\0"])
    assert padded.exceptAll(plain).count() == 0 and padded.count() == plain.count()


def test_no_lines(spark):
    assert read_multiline(spark.createDataFrame([], LINES)).count() == 0
