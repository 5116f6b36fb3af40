"""Cleans a corpus of documents and packs it for training, one stage after the other.

Toxic documents go first, then copies, near copies and documents that hold benchmark
items; what is left is packed into token sequences. Every stage is a function of the
session, the documents its predecessor kept, and the folder with the other tables. Its
result is written as Parquet and read again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.decontamination import drop_leaks
from sluice.llm.exact_dedup import drop_exact_duplicates
from sluice.llm.packing import packed_pieces
from sluice.llm.simhash import drop_near_duplicates
from sluice.llm.toxicity import drop_toxic
from sluice.tables import staging_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not take for toxic."""
    return drop_toxic(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaks(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of every remaining document lie in the training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = staging_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
