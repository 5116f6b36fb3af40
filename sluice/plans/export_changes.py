"""Lines that one order export has and the one before it has not.

Both files are summed up by ranges of line hashes first. Where the sums of a range agree, its
lines do, so only the lines of ranges that differ are compared as text. Two exports that
differ in a few lines cost a few ranges, however long they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.row_index import with_row_index
from sluice.sources.delimited import is_blank
from sluice.tables import checkpoint_dir, read_table

#: Ranges that the lines of a file are dealt to.
RANGES = 4096


def neighbours(lines: DataFrame) -> DataFrame:
    """``source_file, previous_file``: each file with the one before it by name; the first has none."""
    numbered = with_row_index(lines.select("source_file").distinct(), [F.col("source_file")], name="at").checkpoint()
    earlier = numbered.select((F.col("at") + 1).alias("at"), F.col("source_file").alias("previous_file"))
    return numbered.join(earlier, "at").select("source_file", "previous_file")


def _range(ranges: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(ranges)).alias("range")


def _signed(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each row once per pair its file is in: with sign 1 in the later file, -1 in the earlier."""
    sides = pairs.select("source_file", "previous_file", F.inline(F.array(
        F.struct(F.col("source_file").alias("file"), F.lit(1).alias("sign")), F.struct(F.col("previous_file").alias("file"), F.lit(-1).alias("sign"))
    )))
    return rows.withColumnRenamed("source_file", "file").join(sides, "file").drop("file")


def differing_ranges(lines: DataFrame, pairs: DataFrame, ranges: int = RANGES) -> DataFrame:
    """``source_file, previous_file, range`` of the ranges whose lines or their copies differ."""
    # Sums of halves of two hashes cannot overflow, and sums of equal lines cancel out.
    codes = (F.xxhash64("line"), F.xxhash64(F.lit(1), "line"))
    halves = [half for c in codes for half in (c.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(c, 32))]
    sums = lines.groupBy("source_file", _range(ranges)).agg(F.count(F.lit(1)).alias("s0"), *[F.sum(h).alias(f"s{i}") for i, h in enumerate(halves, 1)])
    names = [f"s{i}" for i in range(len(halves) + 1)]
    left = _signed(sums, pairs).groupBy("source_file", "previous_file", "range").agg(*[F.sum(F.col(s) * F.col("sign")).alias(s) for s in names])
    return left.where(" or ".join(f"{s} <> 0" for s in names)).select("source_file", "previous_file", "range")


def _in_ranges(rows: DataFrame, listed: DataFrame, files: list[str], ranges: int) -> DataFrame:
    """Rows whose ``files`` and range are ``listed``. The rows stay where they are: the list is
    sent to them, with 64 ranges as the bits of one number."""
    bit = F.expr("shiftleft(1L, cast(range % 64 as int))")
    words = listed.groupBy(*files, F.expr("range div 64").alias("_word")).agg(F.bit_or(bit).alias("_bits")).checkpoint()
    placed = rows.withColumn("_range", _range(ranges)).withColumn("_word", F.expr("_range div 64"))
    return placed.join(F.broadcast(words), [*files, "_word"]).where(F.getbit("_bits", F.expr("cast(_range % 64 as int)")) == 1).select(*rows.columns)


def export_differences(lines: DataFrame, pairs: DataFrame | None = None, ranges: int = RANGES) -> DataFrame:
    """One row per pair of files and line whose copies differ: ``source_file, previous_file,
    line, change, copies``.

    ``change`` is ``added`` where the later file has more copies, else ``removed``. The order
    of lines does not matter, blank lines are left out. ``pairs`` names the files to compare
    (``source_file, previous_file``), by default every file with the one before it by name.
    """
    checkpoint_dir(lines.sparkSession)
    lines = lines.select("source_file", "line")
    pairs = (neighbours(lines) if pairs is None else pairs).checkpoint()
    lines = lines.where(~is_blank(F.col("line")))
    differing = differing_ranges(lines, pairs, ranges).checkpoint()
    touched = differing.select(F.explode(F.array("source_file", "previous_file")).alias("source_file"), "range")
    # Equal lines are counted within their file first, so a line repeated very often is one row per task.
    counted = _in_ranges(lines, touched, ["source_file"], ranges).groupBy("source_file", "line").agg(F.count(F.lit(1)).alias("n"))
    # From here on all copies of a text are in one place, and the rows of every pair are made there.
    told = _signed(counted.repartition("line"), F.broadcast(pairs))
    # A range of a file can differ from one neighbour and equal the other.
    told = _in_ranges(told, differing, ["source_file", "previous_file"], ranges)
    more = told.groupBy("source_file", "previous_file", "line").agg(F.sum(F.col("n") * F.col("sign")).alias("more")).where("more <> 0")
    return more.select("source_file", "previous_file", "line", F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"), F.abs("more").alias("copies"))


def export_differences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_differences(read_table(spark, tables_dir, "order_lines"))
