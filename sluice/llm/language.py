"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are bound into
one vector: the first letter's vector rotated twice, times the second's rotated once,
times the third's. The vectors of all letter triples of a text are bundled (added), and so
are those of all training texts of a language; a text gets the language whose prototype
has the largest cosine with it.

Bundling is linear, so the product of a text's vector with a prototype is the sum of its
triples' products. A worker works those out once for each triple that it meets, which turns
scoring a text into one table lookup per letter and language. The
length of a text's vector follows from its triple counts, since the vectors of different
triples are nearly orthogonal; it scales the cosines and never changes their order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.tables import ship_package

#: Length of the vectors.
DIMENSIONS = 2048
#: Letter vectors in the codebook, a power of two. Latin letters have one each, others share the rest; 0 parts words.
LETTERS = 128
#: Characters worked on at once; a longer text is worked on alone.
CHUNK = 1 << 21

UNKNOWN = "und"

_codebook: np.ndarray | None = None


def _letter_numbers() -> np.ndarray:
    """Codebook entry per code point, 0 for all that is not a letter."""
    global _codebook
    if _codebook is None:
        numbers = np.zeros(0x110000, np.uint8)
        latin = [c for c in range(0x180) if chr(c).isalpha() and chr(c).islower()][: LETTERS * 3 // 4]
        numbers[latin] = np.arange(1, len(latin) + 1)
        shared = LETTERS - 1 - len(latin)
        for c in range(0x110000):
            if not numbers[c] and chr(c).isalpha():
                numbers[c] = len(latin) + 1 + c % shared
        _codebook = numbers
    return _codebook


def _triples(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of (first text, bounds, triple numbers); triples ``bounds[i]:bounds[i+1]`` are text ``first + i``'s."""
    lowered = [t.lower() if isinstance(t, str) else "" for t in texts]
    first = 0
    while first < len(lowered):
        last, size = first, 0
        while last < len(lowered) and (last == first or size + len(lowered[last]) < CHUNK):
            size += len(lowered[last]) + 2
            last += 1
        part = lowered[first:last]
        points = np.frombuffer(("\n".join(part) + "\n").join("\n\n").encode("utf-32-le"), np.uint32)
        letters = _letter_numbers()[points].astype(np.int32)
        kept = (letters[1:] != 0) | (letters[:-1] != 0)  # one gap between words
        starts = np.cumsum([0, *(len(t) + 1 for t in part)])
        bounds = np.append(0, np.cumsum(kept))[starts]
        letters = np.append(0, letters[1:][kept])
        before = np.append(0, letters[:-1])
        yield first, bounds, ((before[:-1] * LETTERS + letters[:-1]) * LETTERS + letters[1:]).astype(np.int32)
        first = last


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Triple counts per language of each batch of (lang, text) rows."""
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            total = np.zeros(LETTERS**3, np.int64)
            for _, _, triples in _triples(rows["text"]):
                total += np.bincount(triples, minlength=len(total))
            triples = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "triple": triples, "n": total[triples]})


def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))


def fit_profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """A prototype of unit length per language of ``texts`` (``text, lang``).

    Every labelled text is bundled, so a rare language is learned from all it has. What all languages
    share is taken off, so cosines compare what sets them apart. Rows with a null language are
    skipped.
    """
    ship_package(texts.sparkSession)
    counts = (
        texts.where(F.col("lang").isNotNull())
        .select("lang", "text")
        .mapInPandas(_counts, "lang string, triple int, n long")
        .groupBy("lang", "triple")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    letters = _letter_vectors()
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    bundles = {}
    for lang, rows_ in counts.groupby("lang"):
        total = np.zeros(DIMENSIONS)
        triples, n = rows_["triple"].to_numpy(), rows_["n"].to_numpy(float)
        for at in range(0, len(triples), 4096):
            a, b, c = triples[at : at + 4096] // LETTERS**2, triples[at : at + 4096] // LETTERS % LETTERS, triples[at : at + 4096] % LETTERS
            total += (n[at : at + 4096] / n.sum()) @ (first[a] * second[b] * letters[c])
        bundles[str(lang)] = total / np.linalg.norm(total)
    shared = np.mean(list(bundles.values()), axis=0) if len(bundles) > 1 else 0.0
    return {lang: (v - shared) / np.linalg.norm(v - shared) for lang, v in sorted(bundles.items())}


class _Products:
    """Products of prototypes with the bound vectors of triples, worked out when a triple is first met."""

    def __init__(self, prototypes: np.ndarray) -> None:
        self.prototypes = prototypes.astype(np.float32)
        letters = _letter_vectors()
        self.letters = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters
        self.row = np.full(LETTERS**3, -1, np.int32)
        self.table = np.empty((0, len(prototypes)), np.float32)

    def __call__(self, triples: np.ndarray) -> np.ndarray:
        """One row per triple and one column per prototype."""
        met = np.unique(triples[self.row[triples] < 0])
        if len(met):
            self.row[met] = len(self.table) + np.arange(len(met))
            first, second, third = self.letters
            parts = [self.table]
            for at in range(0, len(met), 4096):
                t = met[at : at + 4096]
                parts.append((first[t // LETTERS**2] * second[t // LETTERS % LETTERS] * third[t % LETTERS]) @ self.prototypes.T)
            self.table = np.concatenate(parts)
        return self.table[self.row[triples]]


def identify(spark: SparkSession, profiles: dict[str, np.ndarray]):
    """A column function: text to a struct of ``lang`` and ``score``.

    ``score`` is the cosine with the winning prototype, between 0 and 1. A null text, one
    without letters, or an empty set of profiles gives ``und`` and 0. Of equal cosines the
    first language in alphabetical order wins.
    """
    ship_package(spark)
    names = sorted(profiles)
    shared = spark.sparkContext.broadcast(np.stack([profiles[x] for x in names]) if names else None)

    @F.pandas_udf("lang string, score double")
    def answer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        products_of = _Products(shared.value) if names else None
        for texts in batches:
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for first, bounds, triples in _triples(texts) if names else ():
                products = products_of(triples)
                for i in range(len(bounds) - 1):
                    own = slice(bounds[i], bounds[i + 1])
                    if not triples[own].any():
                        continue
                    counts = np.diff(np.flatnonzero(np.diff(np.sort(triples[own]), prepend=-1, append=-1))).astype(float)
                    cosines = products[own].sum(axis=0, dtype=float) / np.sqrt(DIMENSIONS * (counts @ counts))
                    lang[first + i] = names[int(cosines.argmax())]
                    score[first + i] = min(1.0, max(0.0, cosines.max()))
            yield pd.DataFrame({"lang": lang, "score": score})

    return answer


def languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language: ``doc_id, held_out, lang_pred, score``.

    A quarter of the documents, chosen by a checksum of their id, is held out of training.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    profiles = fit_profiles(documents.where(fold != 2))
    found = identify(documents.sparkSession, profiles)(F.col("text"))
    return documents.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), found.alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")
    )


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that name theirs."""
    return languages(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
