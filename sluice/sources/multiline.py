"""Delimited records whose quoted fields hold line breaks.

Whether a line begins a record depends on every line before it: one quote far above can
leave a field open. But a line only does one of a few things to that state. It leaves it as
it was, turns it around, or ends open or closed however it began. Such effects can be summed
up, first within blocks of lines, then over the blocks of a file, so no file has to be read
in order by one task. Only lines with a quote have an effect, and only their numbers are
shuffled for it.

The result is one span per record of several lines. Lines outside of all spans are records
of their own and never leave their task; the others are gathered per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.sources.delimited import ends_open, is_blank, split_fields
from sluice.tables import checkpoint_dir

#: Line numbers per block.
BLOCK = 100_000
#: Spans are sent to every task up to this number, and joined by a shuffle beyond it.
SENT_SPANS = 200_000

_AT = ["line_no", "line_id"]


def _effects(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``set_to`` and ``turned``: what all rows of the group up to this one do to a state.

    ``from_closed`` and ``from_open`` tell how a row ends. A row that ends alike from both
    sets the state; one that ends open from closed only turns it around.
    """
    so_far = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sets = F.col("from_closed") == F.col("from_open")
    turns = F.sum((F.col("from_closed") & ~F.col("from_open")).cast("int")).over(so_far)
    rows = rows.withColumn("_turns", turns)
    before = F.coalesce(F.last(F.when(sets, F.col("_turns")), ignorenulls=True).over(so_far), F.lit(0))
    return rows.withColumns(
        {"set_to": F.last(F.when(sets, F.col("from_open")), ignorenulls=True).over(so_far), "turned": (F.col("_turns") - before) % 2 == 1}
    ).drop("_turns")


def _after(start: Column) -> Column:
    """The state behind summed effects that began with ``start``; true is open."""
    return F.coalesce("set_to", start) != F.col("turned")


def record_spans(lines: DataFrame, sep: str = "\t", block: int = BLOCK) -> DataFrame:
    """``source_file, first, last`` of every record of several lines.

    ``first`` and ``last`` are structs of line number and id; ``last`` is null where the file
    ends inside a quoted field.
    """
    number = F.floor(F.col("line_no") / block).alias("block")
    quoted = lines.where(F.col("line").contains('"')).select(
        "source_file", *_AT, number,
        ends_open(F.col("line"), sep).alias("from_closed"),
        ends_open(F.concat(F.lit('"'), F.col("line")), sep).alias("from_open"),
    )
    here = ["source_file", "block"]
    rows = _effects(quoted, here, _AT).checkpoint()

    whole = rows.groupBy(*here).agg(F.max_by(F.struct("set_to", "turned"), F.struct(*_AT)).alias("all")).select(*here, "all.*")
    whole = whole.select(*here, _after(F.lit(False)).alias("from_closed"), _after(F.lit(True)).alias("from_open"))
    blocks = _effects(whole, ["source_file"], ["block"])
    in_file = Window.partitionBy("source_file").orderBy("block")
    begins = blocks.select(*here, F.lag(_after(F.lit(False)), 1, False).over(in_file).alias("begins_open"))

    in_block = Window.partitionBy(*here).orderBy(*_AT)
    states = rows.join(begins, here).withColumn("open", _after(F.col("begins_open")))
    states = states.withColumn("was_open", F.coalesce(F.lag("open").over(in_block), "begins_open"))
    # Lines where a record of several lines begins and ends take turns.
    turns = states.where("open <> was_open").select(*here, F.struct(*_AT).alias("at"), "open").checkpoint()
    first_end = turns.where("not open").groupBy(*here).agg(F.min("at").alias("end"))
    later = in_file.rowsBetween(1, Window.unboundedFollowing)
    next_end = turns.select(*here).distinct().join(first_end, here, "left").select(*here, F.first("end", ignorenulls=True).over(later).alias("later_end"))
    paired = turns.withColumn("next", F.lead("at").over(Window.partitionBy(*here).orderBy("at"))).where("open")
    return paired.join(next_end, here).select("source_file", F.col("at").alias("first"), F.coalesce("next", "later_end").alias("last"))


def read_multiline(lines: DataFrame, sep: str = "\t", block: int = BLOCK, sent_spans: int = SENT_SPANS) -> DataFrame:
    """Records of ``source_file, line_no, line_id, line``, each file by itself and in line order.

    Columns: ``first_line_id``, ``last_line_id`` and ``lines`` of the record; ``fields``, its
    texts as written, with a line feed where a field runs on; ``complete``, false where the
    file ends inside a quoted field. Blank lines are no records, but count inside a field. A
    record is one row, so it has to fit into one.
    """
    checkpoint_dir(lines.sparkSession)
    lines = lines.select("source_file", *_AT, "line")
    spans = record_spans(lines, sep, block).checkpoint()
    ends = lines.groupBy("source_file").agg(F.max("line_no").alias("end"))
    reach = spans.join(ends, "source_file", "left").withColumn("_to", F.coalesce("last.line_no", "end"))
    touched = reach.select(
        F.col("source_file").alias("_file"), "first", "last",
        F.explode(F.sequence(F.floor(F.col("first.line_no") / block), F.floor(F.col("_to") / block))).alias("_block"),
    ).checkpoint()
    if touched.count() <= sent_spans:
        touched = F.broadcast(touched)
    at = F.struct(*_AT)
    within = (
        (F.col("source_file") == F.col("_file"))
        & (F.floor(F.col("line_no") / block) == F.col("_block"))
        & (at >= F.col("first"))
        & (F.col("last").isNull() | (at <= F.col("last")))
    )
    alone = lines.join(touched, within, "left_anti").where(~is_blank(F.col("line")))
    single = alone.select(
        F.col("line_id").alias("first_line_id"), F.col("line_id").alias("last_line_id"), F.lit(1).cast("long").alias("lines"),
        split_fields(F.col("line"), sep).alias("fields"), F.lit(True).alias("complete"),
    )
    gathered = lines.join(touched, within).groupBy("source_file", "first").agg(
        F.sort_array(F.collect_list(F.struct(*_AT, "line"))).alias("all"), F.first("last").isNotNull().alias("complete")
    )
    text = F.array_join(F.col("all.line"), "\n")
    several = gathered.select(
        F.col("first.line_id").alias("first_line_id"), F.element_at("all", -1)["line_id"].alias("last_line_id"), F.size("all").cast("long").alias("lines"),
        # What the file leaves open is closed at its end.
        split_fields(F.when(F.col("complete"), text).otherwise(F.concat(text, F.lit('"'))), sep).alias("fields"), "complete",
    )
    return single.union(several)
