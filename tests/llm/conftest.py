from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def words():
    """Made-up words of one to three syllables; the same ones in every run."""
    rng = random.Random(3)
    syllables = "ka lo mi ru ten sol var din pe gra".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(400)]


@pytest.fixture(scope="session")
def odd_texts(words):
    """Made-up texts: missing, empty, blank, repeated, very long, and ones that differ in case alone."""
    rng = random.Random(4)
    plain = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    return [None, "", "   ", "\n", "É", "é", "A b", "a B", "x" * 5000, " ".join(rng.choices(words, k=20_000)), *plain, *plain[:7], plain[3].upper()]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The odd texts with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 9 == 0 else "en", "s", 0, 1, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCUMENTS + ", shard int, score string")


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)
