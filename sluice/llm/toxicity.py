"""Toxicity scores from logistic regression trained online with FTRL-proximal.

A text is the set of its hashed features: words, pairs of neighbouring words, pairs with
one word skipped, and word beginnings, which tie the inflected forms of one stem. The
learner keeps two sums per feature, which give each coordinate its own learning rate, and
its L1 term holds the weight of uninformative features at exactly zero. The few weights
that remain are sent to every task, and scoring is one narrow pass over the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import NOT_LETTERS, Words, mix, split_words
from sluice.tables import ship_package

#: Features are hashed to this many bits, which bounds the model at 2**20 weights.
FEATURE_BITS = 20
#: Labelled texts the model is fitted on, at most; those with the smallest hash of their id.
TRAINING_ROWS = 8_000
#: Bytes of a word's beginning that make a feature of their own.
STEMS = (4, 5, 6)


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of (text positions, feature numbers), one kind of feature at a time."""
    text, code = words.texts(), words.codes()
    shift = np.uint64(64 - FEATURE_BITS)
    yield text, (code >> shift).astype(np.int32)
    for size in STEMS:
        yield text, (mix(words.codes(size) + np.uint64(size)) >> shift).astype(np.int32)
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        pair = mix(code[:-gap] * np.uint64(2 * gap + 1) + code[gap:])
        yield text[gap:][same], (pair[same] >> shift).astype(np.int32)


def _encoded(texts: pd.Series) -> list[bytes]:
    return [t.lower().encode() if isinstance(t, str) else b"" for t in texts]


def _fit(batches: Iterator[pd.DataFrame], alpha: float, beta: float, l1: float, l2: float, passes: int) -> Iterator[pd.DataFrame]:
    """Learn from (text, label) rows; yield the weights that are not zero, the bias as -1."""
    rows: list[tuple[np.ndarray, float]] = []
    for batch in batches:
        for words in split_words(_encoded(batch["text"]), NOT_LETTERS):
            text, feature = (np.concatenate(x) for x in zip(*_features(words)))
            pairs = np.unique(text.astype(np.int64) << FEATURE_BITS | feature)
            bounds = np.searchsorted(pairs, np.arange(words.first, words.first + len(words.bounds)) << FEATURE_BITS)
            for i, label in enumerate(batch["label"].iloc[words.first : words.first + len(words.bounds) - 1]):
                rows.append(((pairs[bounds[i] : bounds[i + 1]] & ((1 << FEATURE_BITS) - 1)).astype(np.int32), float(label)))
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias, bias_n = 0.0, 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zi = z[at]
        return -np.sign(zi) * np.maximum(np.abs(zi) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for at, label in rows:
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
            bias_n += error * error
            bias -= alpha / (beta + np.sqrt(bias_n)) * error
    final = weights(slice(None))
    kept = np.flatnonzero(final)
    yield pd.DataFrame({"feature": np.append(kept, -1), "weight": np.append(final[kept], bias if rows else -35.0)})


def fit_toxicity(
    texts: DataFrame,
    labels: DataFrame,
    rows: int = TRAINING_ROWS,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.1,
    passes: int = 3,
) -> dict[int, float]:
    """Weights by feature number, fitted on at most ``rows`` labelled texts.

    ``texts`` holds ``doc_id`` and ``text``, ``labels`` holds ``doc_id`` and ``label`` (0 or
    1; null labels are skipped, a null text is an empty one). The sample is sent to the
    texts, so the texts are not shuffled. Without labelled texts every score is 0.
    """
    ship_package(texts.sparkSession)
    picked = (
        labels.select(F.col("doc_id").alias("_id"), F.col("label").cast("double").alias("label"))
        .where(F.col("_id").isNotNull() & F.col("label").isNotNull())
        .withColumn("_order", F.xxhash64("_id"))
        .orderBy("_order", "_id", "label")
        .limit(rows)
    )
    sample = texts.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
    model = (
        sample.select("_order", "_id", "text", "label")
        .repartition(1)
        .sortWithinPartitions("_order", "_id", "label")
        .mapInPandas(lambda batches: _fit(batches, alpha, beta, l1, l2, passes), "feature int, weight double")
    )
    return {r.feature: r.weight for r in model.collect()}


def toxicity_score(spark: SparkSession, model: dict[int, float], text: Column) -> Column:
    """A text's probability of being toxic; null and empty texts get the model's base rate."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        for feature, weight in shared.value.items():
            if feature >= 0:
                table[feature] = weight
        for texts in batches:
            total = np.full(len(texts), shared.value.get(-1, -35.0))
            for words in split_words(_encoded(texts), NOT_LETTERS):
                found = []
                for text, feature in _features(words):
                    hit = np.flatnonzero(table[feature])
                    found.append(text[hit] << FEATURE_BITS | feature[hit])
                pairs = np.unique(np.concatenate(found))
                total += np.bincount(pairs >> FEATURE_BITS, table[pairs & ((1 << FEATURE_BITS) - 1)], len(texts))
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return score(text)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    A fifth of the documents, chosen by a checksum of their id, is held out: their labels
    are never learned from. Repeated rows are scored alike, an empty table gives no rows.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = fit_toxicity(documents, labels.where(fold != 0).select("doc_id", F.col("toxic").alias("label")))
    scored = documents.select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), toxicity_score(documents.sparkSession, model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity_scores(
        spark.read.parquet(os.path.join(tables_dir, "documents.parquet")),
        spark.read.parquet(os.path.join(tables_dir, "labels.parquet")),
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under one half, with all their columns."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = fit_toxicity(documents, labels.where(fold != 0).select("doc_id", F.col("toxic").alias("label")))
    return documents.where(toxicity_score(documents.sparkSession, model, documents["text"]) < 0.5)
