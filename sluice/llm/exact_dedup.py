"""Exact duplicates by progressive refinement, in DataFrame operations only.

Texts are equal when they match after lower-casing the letters A to Z. Most texts are
alone in their length and the hash of their first characters, and those are never hashed
in full: only texts that share both are looked up again, hashed whole and grouped. Groups
are counted with a partial step in every task, so a text copied into a third of all rows
costs one row per task. Rows of such a group never meet in one task: large groups, whose
number is bounded, are sent to the rows.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.naming import unused_name
from sluice.tables import checkpoint_dir

#: Characters at the start of a text that the first hash covers.
PREFIX = 64
#: A group is sent to all tasks if it holds at least this fraction of all rows. There can be no more than 10,000 such groups.
LARGE = 1 / 10_000


def normalized(text: Column) -> Column:
    """``text`` with A to Z in lower case; null is the empty text."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def full_hash(text: Column) -> Column:
    """SHA-256 of the normalized text, in lower-case hexadecimal digits."""
    return F.sha2(normalized(text), 256)


def _find_groups(rows: DataFrame, key: str, groups: DataFrame, size: str, total: int, elsewhere: Column) -> DataFrame:
    """``rows`` with a struct ``_group`` of the row of ``groups`` that has the same ``key``, or null.

    ``groups`` is stored and holds each key once. Rows of large groups find theirs without a
    shuffle; they are then dealt by ``elsewhere``, distinct values that are no keys.
    """
    found = groups.select(F.col(key).alias("_key"), F.struct(*groups.columns).alias("_found"), F.col(size).alias("_rows"))
    large = found.where(F.col("_rows") >= total * LARGE).select(F.col("_key").alias("_large_key"), F.col("_found").alias("_large"))
    marked = rows.join(F.broadcast(large), F.col(key) == F.col("_large_key"), "left")
    marked = marked.withColumn("_dealt", F.when(F.col("_large_key").isNull(), F.col(key)).otherwise(elsewhere))
    joined = marked.join(found, F.col("_dealt") == F.col("_key"), "left")
    return joined.select(*rows.columns, F.coalesce("_large", "_found").alias("_group"))


def repeated_texts(texts: DataFrame, prefix: int = PREFIX) -> DataFrame:
    """``doc_id, text_sha256`` of every row that may have a copy, hashed in full; checkpointed."""
    checkpoint_dir(texts.sparkSession)
    text = F.coalesce("text", F.lit(""))
    start = F.xxhash64(normalized(F.left(text, F.lit(prefix))))
    sized = texts.select(F.col("doc_id").alias("_id"), F.struct(F.octet_length(text).alias("size"), start.alias("start")).alias("_head"))
    shared = sized.groupBy("_head").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").checkpoint()
    elsewhere = F.struct(F.lit(-1).alias("size"), F.xxhash64("_id").alias("start"))
    surviving = _find_groups(sized, "_head", shared, "_n", texts.count(), elsewhere).where("_group is not null").select("_id")
    again = texts.select("doc_id", "text").join(surviving.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return again.select("doc_id", full_hash(F.col("text")).alias("text_sha256")).checkpoint()


def duplicate_groups(repeated: DataFrame) -> DataFrame:
    """``text_sha256, keep_id, group_size`` of the texts that occur more than once; checkpointed.

    The row with the largest ``doc_id`` stays; rows without an id never do unless the
    whole group lacks ids, in which case ``keep_id`` is null.
    """
    groups = repeated.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.where("group_size > 1").checkpoint()


def _with_group(hashed: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    elsewhere = F.concat(F.lit("row "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return _find_groups(hashed, "text_sha256", groups, "group_size", total, elsewhere)


def mark_duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows that repeat both the id and the text of the kept row are all marked as kept.
    """
    groups = duplicate_groups(repeated_texts(documents))
    hashed = documents.select("doc_id", full_hash(F.col("text")).alias("text_sha256"))
    alone, keep_id = F.col("_group").isNull(), F.col("_group.keep_id")
    return _with_group(hashed, groups, documents.count()).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(keep_id).alias("keep_id"),
        F.coalesce("_group.group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns kept.

    Where ids repeat, only the rows with the copied text go. Rows that repeat both the id and
    the text of the kept row stay, and so do rows without an id in a group that has none.
    """
    repeated = repeated_texts(documents)
    hash_, dropped_id = unused_name(documents, "hash"), unused_name(documents, "dropped")
    copies = _with_group(repeated, duplicate_groups(repeated), documents.count()).where("_group is not null and not doc_id <=> _group.keep_id")
    dropped = copies.select(F.col("doc_id").alias(dropped_id), F.col("text_sha256").alias(hash_))
    # Not an equality, which would make the hash a join key and have every text hashed.
    copied = full_hash(documents["text"]).startswith(F.col(hash_))
    return documents.join(dropped.hint("shuffle_hash"), documents["doc_id"].eqNullSafe(F.col(dropped_id)) & copied, "left_anti")


def duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    return mark_duplicates(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
