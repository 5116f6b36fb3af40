"""A stored table dealt into shards of equal size with the fewest bytes moved.

The table's files form the old shards. From the shards' sizes and the new capacities a
minimum-cost flow says how many bytes go from each shard to each other; staying costs
nothing. Rows are numbered in file order, so every transfer is a run of neighbouring rows:
the whole plan is a short table of id ranges that is sent to all tasks. Only files with
rows that leave are written anew. Files whose rows all stay are left as they are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.tables import checkpoint_dir, ship_package, staging_path

SHARDS = 16
#: Ranges of ids, at about 200 bytes each, that are sent to all tasks at most; more are joined by a shuffle.
MOST_SENT = 200_000


def cheapest_transfers(sizes: Sequence[int], capacities: Sequence[int], costs: np.ndarray | None = None) -> np.ndarray:
    """Bytes from every old to every new shard, of least total cost.

    ``costs`` holds the cost of a byte for each pair; by default moving costs one and
    staying (the same number) nothing. ``capacities`` must hold all ``sizes``. Repeatedly
    sends as much as fits along the cheapest path, which may take back earlier transfers.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards cannot hold all rows")
    old, new = len(sizes), len(capacities)
    if costs is None:
        costs = 1 - np.eye(old, new)
    flow, supply, room = np.zeros((old, new), np.int64), np.array(sizes, np.int64), np.array(capacities, np.int64)
    while supply.any():
        # Cheapest way from any old shard with bytes left to each shard; new shards lead back along their inflow.
        to_old, to_new = np.where(supply > 0, 0.0, np.inf), np.full(new, np.inf)
        from_old, from_new = np.zeros(new, int), np.full(old, -1)
        for _ in range(old + new):
            reach = to_old[:, None] + costs
            shorter = reach.min(axis=0) < to_new - 1e-9  # only then, or equal ways could form a ring
            from_old[shorter], to_new[shorter] = reach.argmin(axis=0)[shorter], reach.min(axis=0)[shorter]
            back = np.where(flow > 0, to_new[None, :] - costs, np.inf)
            better = back.min(axis=1) < to_old - 1e-9
            if not better.any():
                break
            from_new[better], to_old[better] = back.argmin(axis=1)[better], back.min(axis=1)[better]
        target = int(np.where(room > 0, to_new, np.inf).argmin())
        path, at = [], target
        while True:
            source = int(from_old[at])
            path.append((source, at, 1))
            if from_new[source] < 0:
                break
            at = int(from_new[source])
            path.append((source, at, -1))
        amount = min(supply[source], room[target], *(flow[i, j] for i, j, sign in path if sign < 0))
        for i, j, sign in path:
            flow[i, j] += sign * amount
        supply[source] -= amount
        room[target] -= amount
    return flow


def _running(rows: DataFrame) -> DataFrame:
    """Add ``before``, the bytes, and ``row``, the rows that lie ahead in order of file and id."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, count, part = 0, 0, TaskContext.get().partitionId()
        for batch in batches:
            ends = size + batch["size"].cumsum()
            yield batch.assign(part=part, before=ends - batch["size"], row=count + np.arange(len(batch)))
            size, count = size + int(batch["size"].sum()), count + len(batch)

    order = ["shard_order", "file", "doc_id"]
    local = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        add, "doc_id long, size long, file long, old int, shard_order long, part int, before long, row long"
    ).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = local.groupBy("part").agg(F.sum("size").alias("b"), F.count("*").alias("r")).select(
        F.col("part").alias("_part"), F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("_b"), F.coalesce(F.sum("r").over(earlier), F.lit(0)).alias("_r")
    )
    joined = local.join(F.broadcast(totals), F.col("part") == F.col("_part"))
    return joined.withColumns({"before": F.col("before") + F.col("_b"), "row": F.col("row") + F.col("_r")}).drop("part", "_part", "_b", "_r")


def plan_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where every row of a stored table goes: ``doc_id, size, file, old, shard, slot``; checkpointed.

    ``documents`` must be read straight from files, which are dealt to the old shards by
    name. ``size`` is the text's UTF-8 length plus one; a null text has size one. ``slot``
    numbers a shard's rows from 0. Sizes differ by about one text. Rows need distinct ids;
    rows without one count as smaller than all others.
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    rows = documents.select(F.col("doc_id").cast("long"), size.alias("size"), F.col("_metadata.file_path").alias("path")).checkpoint()
    files = rows.select(F.col("path").alias("_path")).distinct()
    files = files.select("_path", (F.row_number().over(Window.orderBy("_path")) - 1).cast("long").alias("file"))
    rows = rows.join(files, F.col("path") == F.col("_path")).select(
        "doc_id", "size", "file", (F.col("file") % shards).cast("int").alias("old"), (F.col("file") % shards).alias("shard_order")
    )
    ordered = _running(rows)
    sizes = dict.fromkeys(range(shards), 0) | {r.old: r.b for r in rows.groupBy("old").agg(F.sum("size").alias("b")).collect()}
    total = sum(sizes.values())
    flow = cheapest_transfers([sizes[i] for i in range(shards)], [(k + 1) * total // shards - k * total // shards for k in range(shards)])
    moves, begin = [], 0
    for i in range(shards):  # what stays comes first, so that transfers leave from the last files
        for j in sorted(np.flatnonzero(flow[i]).tolist(), key=lambda j: (j != i, j)):
            moves.append((i, j, begin, begin + int(flow[i, j])))
            begin += int(flow[i, j])
    moves = spark.createDataFrame(moves or [(0, 0, 0, 0)], "_old int, shard int, _from long, _to long")
    middle = F.col("before") + F.col("size") / 2  # a text on a border goes where most of it lies
    placed = ordered.join(F.broadcast(moves), (F.col("old") == F.col("_old")) & (middle > F.col("_from")) & (middle <= F.col("_to")))
    placed = placed.select("doc_id", "size", "file", "old", "shard", "row").checkpoint()
    runs = placed.groupBy("old", "shard").agg(F.min("row").alias("_first"), F.count("*").alias("_rows"))
    ahead = Window.partitionBy("shard").orderBy("old").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("old").alias("_o"), F.col("shard").alias("_s"), "_first", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_ahead"))
    return placed.join(F.broadcast(runs), (F.col("old") == F.col("_o")) & (F.col("shard") == F.col("_s"))).select(
        "doc_id", "size", "file", "old", "shard", (F.col("row") - F.col("_first") + F.col("_ahead")).alias("slot")
    )


def rewrite_shards(documents: DataFrame, plan: DataFrame, path: str) -> DataFrame:
    """Write the files that rows leave anew below ``path``, one folder per shard; return the whole table as it then lies.

    The result has the columns of ``documents`` and ``shard``. It reads the new files and
    those old files that lost nothing.
    """
    ranges = plan.groupBy("file", "old", "shard").agg(F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high"))
    ranges = ranges.withColumn("_leaves", F.max(F.col("old") != F.col("shard")).over(Window.partitionBy("file"))).checkpoint()
    paths = documents.select(F.col("_metadata.file_path").alias("_path")).distinct()
    paths = paths.select("_path", (F.row_number().over(Window.orderBy("_path")) - 1).cast("long").alias("file"))
    small = ranges.count() <= MOST_SENT
    ranges = paths.join(ranges, "file").select("_path", "_low", "_high", "_leaves", F.col("shard").alias("_shard"))
    ranges = F.broadcast(ranges) if small else ranges
    fits = (F.col("_here") == F.col("_path")) & (F.coalesce(F.col("doc_id"), F.col("_low"), F.lit(0)) >= F.coalesce("_low", F.lit(0)))
    fits &= F.coalesce(F.col("doc_id"), F.col("_low"), F.lit(0)) <= F.coalesce("_high", F.lit(0))
    dealt = documents.select("*", F.col("_metadata.file_path").alias("_here")).join(ranges, fits)
    columns = [F.col(c) for c in documents.columns]
    dealt.where("_leaves").select(*columns, F.col("_shard").alias("shard")).write.partitionBy("shard").parquet(path)
    written = documents.sparkSession.read.schema(T.StructType([*documents.schema, T.StructField("shard", T.IntegerType())])).parquet(path)
    return written.union(dealt.where("not _leaves").select(*columns, F.col("_shard").alias("shard")))


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place after the table was dealt into sixteen shards of equal size."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    plan = plan_shards(documents)
    stored = rewrite_shards(documents, plan, staging_path(spark, "shards"))
    sums = stored.select(F.col("doc_id").alias("_id"), F.col("shard").alias("_shard"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return plan.join(sums, (F.col("doc_id") == F.col("_id")) & (F.col("shard") == F.col("_shard"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
