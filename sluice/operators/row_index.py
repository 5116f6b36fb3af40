"""Gapless 0-based row numbers in a global sort order, without a single-task window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` sorts every row in one task. Here
the rows are range-partitioned on the sort keys (sampled bounds split even a hot key
across partitions because the keys end in a unique column), sorted within partitions
and tagged with ``monotonically_increasing_id`` (partition number in the high bits,
position in the low bits). The tagged rows are checkpointed to the shared checkpoint
folder so the ids are frozen and survive lost executors; per-partition counts, a
prefix sum over that small table, and a broadcast join of the offsets finish the job.
The broadcast side has one row per range partition, a size fixed by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.tables import checkpoint_dir

_LOW_BITS = 33


def with_row_index(
    df: DataFrame, order: Sequence[Column], name: str = "row_idx", num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the row's 0-based position in ``order``.

    ``order`` must end in a unique key so the numbering does not depend on partitioning.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # The range exchange reads its input twice, first to sample the bounds.
    df = df.checkpoint()
    # Without an explicit count the range exchange follows the session's shuffle setting
    # and adaptive execution may merge small neighbouring ranges; merged ranges stay in
    # key order, so partition number and position still give the global order.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOW_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND((1 << _LOW_BITS) - 1)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint")).drop(
        "_mid", "_part", "_pos", "_offset"
    )
