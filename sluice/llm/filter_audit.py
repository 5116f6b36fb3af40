"""What each document filter removes in every order in which the filters could run.

A document is reduced to its mask: the set of filters it fails. Masks are counted per part
of the corpus, and everything after that works on these counts alone.

In one order of the filters, a document goes at the first filter of its mask. Orders are
numbered by their Lehmer rank, which is their place in the alphabet, so all orders that begin
alike have neighbouring ranks. A mask is therefore removed at a given step in a few intervals
of ranks: one per beginning that avoids the mask and ends in it. Its count is added where an
interval begins and taken off where it ends, and running sums over the ranks give the
documents removed by every order at every step.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.tables import checkpoint_dir

#: A word is a run of anything but ASCII white space.
GAPS = r"[\x20\x09-\x0D]+"

MIN_WORDS = 200
#: Least share of distinct words, and largest share of capitals A to Z, in percent.
MIN_DISTINCT, MAX_CAPITALS = 50, 3
SIGNS = "[#$%&*|]"

_COUNTS = ("documents", "good", "toxic")


def text_rules(text: Column) -> dict[str, Column]:
    """The filters that look at a text alone: true where it fails."""
    words = F.filter(F.split(text, GAPS), lambda w: w != "")
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITALS * F.length(text),
        "D": text.rlike(SIGNS),
    }


def failure_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, documents, good, toxic``: documents per language and set of failed filters.

    Bit ``i`` of ``mask`` is the ``i``-th of the filters A to E. E fails for a text that a
    smaller ``doc_id`` has too, anywhere in the table. Null texts and languages count as
    empty. A row without an id is a copy of any row with one; rows that repeat an id are no
    copies of each other. A document is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_rules(F.col("text")).values())), F.lit(0))
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    rows = rows.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = rows.join(known, "doc_id", "left")
    # Joined on both, so that a text with very many copies does not meet in one task.
    first = rows.groupBy(F.col("digest").alias("_digest")).agg(F.min("doc_id").alias("_first"))
    same = (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_first"))
    copy = F.when(F.col("_digest").isNull(), 1 << 4).otherwise(0)
    return (
        rows.join(first, same, "left")
        .groupBy("part", (F.col("mask") + copy).alias("mask"))
        .agg(F.count(F.lit(1)).alias("documents"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    )


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """``(mask, step, first rank, rank after the last)`` of all orders in which a mask goes at a step."""
    for step in range(1, filters + 1):
        width = factorial(filters - step)
        # Beginnings come in alphabetical order, and each has ``width`` orders.
        for place, begun in enumerate(permutations(range(filters), step)):
            free = [i for i in range(filters) if i not in begun]
            for chosen in range(1 << len(free)):
                mask = sum(1 << i for k, i in enumerate(free) if chosen >> k & 1) | 1 << begun[-1]
                yield mask, step, place * width, (place + 1) * width


def audit_orders(masks: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of ``filters`` and step, zeros included.

    ``masks`` is the output of ``failure_masks``; ``filters`` names the bits with one letter
    each, in alphabetical order. Columns: ``part, filter_order, step, kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley``. Without documents there are
    no parts and no rows.
    """
    spark = masks.sparkSession
    n = len(filters)
    checkpoint_dir(spark)
    masks = masks.checkpoint()
    intervals = F.broadcast(spark.createDataFrame(list(removal_intervals(n)), "mask int, step int, begin int, end int"))
    ends = [
        F.struct(F.col(at).alias("rank"), *[(F.col(c) * sign).alias(c) for c in _COUNTS]) for at, sign in (("begin", 1), ("end", -1))
    ]
    changes = masks.join(intervals, "mask").select("part", "step", F.inline(F.array(*ends)))
    every = masks.select("part").distinct().select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    every = every.select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in _COUNTS])
    changes = changes.where(F.col("rank") < factorial(n)).union(every).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    so_far = Window.partitionBy("part", "step").orderBy("rank")
    removed = changes.select("part", "step", "rank", *[F.sum(c).over(so_far).alias(c) for c in _COUNTS])

    orders = F.broadcast(spark.createDataFrame([(i, "".join(p)) for i, p in enumerate(permutations(filters))], "rank int, filter_order string"))
    removed = removed.join(orders, "rank").withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    bits = F.explode(F.array(*[F.struct(F.lit(name).alias("filter"), F.lit(1 << i).alias("bit")) for i, name in enumerate(filters)])).alias("f")
    fails = masks.select("part", "mask", "documents", bits).groupBy("part", "f.filter").agg(
        F.sum("documents").alias("total"),
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("f.bit")) != 0, F.col("documents")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("mask") == F.col("f.bit"), F.col("documents")).otherwise(0)).alias("unique_fails"),
    )
    gone = F.sum("documents").over(Window.partitionBy("part", "rank").orderBy("step"))
    return removed.join(fails, ["part", "filter"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - gone).alias("kept"),
        F.col("documents").alias("removed"),
        (F.col("fails") - F.col("documents")).alias("redundant"),
        "unique_fails",
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in all 120 orders."""
    documents, labels = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    return audit_orders(failure_masks(documents, labels), "ABCDE")
