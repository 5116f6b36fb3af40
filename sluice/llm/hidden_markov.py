"""Text probabilities from a hidden Markov model over words.

The hidden state drifts through a text and chooses its words, so the states come to stand
for languages, registers and parts of sentences. A state cannot hold a probability for
every word of a growing vocabulary; it holds one for each frequent word and for each
class of rare words (words that end alike). A rare word's probability is that of its
class times its share of the class, which comes from exact counts over the whole corpus:

    log P(text) = log P(symbols | hidden Markov model) + sum of log P(rare word | class)

The first part is the scaled forward recursion over the text from end to end. The second
needs every rare word's corpus count; (text, word) pairs are joined with the counts, so
neither texts nor the vocabulary are held in one place.

Baum-Welch first runs a few rounds on a small sample, which give a starting point, then over
all training texts until their probability settles: every task returns its expected counts
and Spark adds them up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.words import SPACES, split_words
from sluice.tables import checkpoint_dir, ship_package

STATES = 8
#: Words with a symbol of their own, at most: the most frequent ones.
FREQUENT_WORDS = 16_384
#: Classes of rare words, by a hash of the last bytes.
CLASSES = 2_048
CLASS_BYTES = 3
#: Texts of the first rounds, about; those only find a starting point.
STARTING_TEXTS = 1_000
STARTING_ROUNDS = 8
#: Rounds over all training texts end when one adds less than this share to their log probability.
SETTLED = 1e-3
#: Weight, in tokens, of the corpus-wide distribution in each state's.
SMOOTHING = 50.0
#: Tokens whose recursion runs at once.
CHUNK_TOKENS = 400_000

#: The code of a text's end, which counts as a token.
END = -1


def _codes(texts: pd.Series, classes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, bounds, word codes, word classes) with the end of each text as its last token."""
    encoded = [t.encode().lower() if isinstance(t, str) else b"" for t in texts]
    for words in split_words(encoded, SPACES):
        ends = words.bounds[1:]
        code = np.insert(words.codes().view(np.int64), ends, END)
        kind = np.insert((words.suffix_codes(CLASS_BYTES) % np.uint64(classes)).astype(np.int32), ends, 0)
        yield words.first, words.bounds + np.arange(len(words.bounds)), code, kind


def _word_counts(classes: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(_codes(batch["text"], classes))
            if found:
                word, at, n = np.unique(np.concatenate([x[2] for x in found]), return_index=True, return_counts=True)
                yield pd.DataFrame({"word": word, "kind": np.concatenate([x[3] for x in found])[at], "n": n})

    return count


@dataclass
class Model:
    """``words`` are the sorted codes of frequent words; their symbols come first, then the classes'."""

    words: np.ndarray
    counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    vocabulary: int
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def symbols(self, code: np.ndarray, kind: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, code), len(self.words) - 1)
        return np.where(self.words[at] == code, at, len(self.words) + kind)


def _groups(batches: Iterator[pd.DataFrame], model: Model) -> Iterator[tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]]:
    """(text positions, symbols per text, codes per text), long texts with long ones."""
    for batch in batches:
        texts = []
        for first, bounds, code, kind in _codes(batch["text"], len(model.class_tokens)):
            symbol = model.symbols(code, kind)
            texts += [(first + i, symbol[a:b]) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
        texts.sort(key=lambda t: -len(t[1]))
        while texts:
            size, last = 0, 0
            while last < len(texts) and (last == 0 or size + len(texts[last][1]) <= CHUNK_TOKENS):
                size += len(texts[last][1])
                last += 1
            yield batch, np.array([t[0] for t in texts[:last]]), [t[1] for t in texts[:last]]
            texts = texts[last:]


def _forward(model: Model, texts: list[np.ndarray]):
    """The scaled forward recursion over texts in descending order of length.

    Tokens are laid out position by position. Returns the layout's bounds, its symbols,
    the scaled forward values, the scales, and the log10 probability per text.
    """
    lengths = np.array([len(t) for t in texts])
    width = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than each position
    bounds = np.append(0, np.cumsum(width))
    position = np.concatenate([np.arange(n) for n in lengths])
    symbol = np.empty(len(position), np.int64)
    symbol[bounds[position] + np.repeat(np.arange(len(texts)), lengths)] = np.concatenate(texts)
    forward, scale = model.emits[symbol], np.empty(len(symbol))
    state = model.start
    for t in range(lengths[0]):
        here = slice(bounds[t], bounds[t + 1])
        value = forward[here]
        value *= state[: width[t]] @ model.moves if t else state
        total = value.sum(axis=1)
        value /= total[:, None]
        scale[here], state = total, value
    text = np.arange(len(symbol)) - np.repeat(bounds[:-1], width)
    return bounds, symbol, forward, scale, np.bincount(text, np.log10(scale), len(texts))


def _expected(shared):
    """Baum-Welch's expected counts of a task, one row per symbol, start (-1) and state left (-2 - state), and the texts' log10 probability."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model: Model = shared.value
        states = len(model.start)
        emits, moves, start, total = np.zeros_like(model.emits), np.zeros((states, states)), np.zeros(states), np.zeros(states)
        for _, _, texts in _groups(batches, model):
            bounds, symbol, forward, scale, scores = _forward(model, texts)
            total[0] += scores.sum()
            arriving = model.emits[symbol] / scale[:, None]  # becomes emission times backward value
            backward = np.ones_like(forward)
            width = np.diff(bounds)
            for t in range(len(width) - 1, 0, -1):
                here = slice(bounds[t], bounds[t + 1])
                arriving[here] *= backward[here]
                backward[bounds[t - 1] : bounds[t - 1] + width[t]] = arriving[here] @ model.moves.T
            before = np.arange(bounds[1], bounds[-1]) - np.repeat(width[:-1], width[1:])
            moves += model.moves * (forward[before].T @ arriving[bounds[1] :])
            seen = forward * backward
            start += seen[: width[0]].sum(axis=0)
            for k in range(states):
                emits[:, k] += np.bincount(symbol, seen[:, k], len(emits))
        used = np.flatnonzero(emits.any(axis=1))
        rows = np.vstack([emits[used], start[None], moves, total[None]])
        yield pd.DataFrame(rows, columns=[f"s{k}" for k in range(states)]).assign(symbol=[*used, -1, *(-2 - np.arange(states + 1))])

    return count


def _round(texts: DataFrame, model: Model) -> tuple[Model, float]:
    """One round of Baum-Welch over all ``texts``, and their log10 probability before it."""
    states = len(model.start)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    columns = [f"s{k}" for k in range(states)]
    found = (
        texts.select("text")
        .mapInPandas(_expected(shared), ", ".join(f"{c} double" for c in columns) + ", symbol long")
        .groupBy("symbol")
        .agg(*(F.sum(c).alias(c) for c in columns))
        .toPandas()
        .set_index("symbol")
    )
    emits = np.zeros_like(model.emits)
    emits[found.index[found.index >= 0]] = found[found.index >= 0]
    start = found.loc[-1].to_numpy() + 0.01
    moves = found.loc[[-2 - k for k in range(states)]].to_numpy() + 0.01
    emits += SMOOTHING * _overall(model)[:, None]
    better = Model(**{**vars(model), "start": start / start.sum(), "moves": moves / moves.sum(axis=1, keepdims=True), "emits": emits / emits.sum(axis=0)})
    return better, float(found.loc[-2 - states, "s0"])


def _overall(model: Model) -> np.ndarray:
    """Every symbol's share of the training tokens, none of them zero."""
    share = np.concatenate([model.counts, model.class_tokens]) + 0.5
    return share / share.sum()


def count_words(texts: DataFrame, classes: int = CLASSES) -> DataFrame:
    """``word`` (code), ``kind`` (class) and ``n`` for every distinct word of ``texts``, written to the checkpoint folder."""
    ship_package(texts.sparkSession)
    checkpoint_dir(texts.sparkSession)
    counted = texts.select("text").mapInPandas(_word_counts(classes), "word long, kind int, n long")
    return counted.groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n")).checkpoint()


def _frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The end of a text, and the words over the lowest frequency that no more than ``most`` words reach."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    words, lowest = 0, None
    for row in levels:
        words += row["count"]
        if words > most:
            break
        lowest = row["level"]
    return counts.where(F.coalesce(level >= F.lit(lowest), F.lit(False)) | (F.col("word") == END))


def fit(texts: DataFrame, counts: DataFrame, states: int = STATES, frequent: int = FREQUENT_WORDS, classes: int = CLASSES, settled: float = SETTLED) -> Model:
    """Train on the ``text`` column of ``texts``, whose words ``counts`` holds."""
    top = _frequent_words(counts, frequent).toPandas().sort_values("word")
    by_class = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas().set_index("kind")
    class_tokens, class_words = np.zeros(classes), np.zeros(classes)
    class_tokens[by_class.index], class_words[by_class.index] = by_class["n"], by_class["words"]
    tokens, vocabulary = int(class_tokens.sum()), int(class_words.sum())
    np.subtract.at(class_tokens, top["kind"], top["n"])
    np.subtract.at(class_words, top["kind"], 1)
    if not len(top):
        top = pd.DataFrame({"word": [END], "n": [0]})
    model = Model(top["word"].to_numpy(), top["n"].to_numpy(), class_tokens, class_words, tokens, vocabulary, np.full(states, 1 / states), np.full((states, states), 0.1 / states), np.empty(0))
    model.moves += 0.9 * np.eye(states)
    model.emits = _overall(model)[:, None] * np.random.default_rng(5).uniform(0.5, 1.5, (len(top) + classes, states))
    model.emits /= model.emits.sum(axis=0)
    if tokens:
        ends = counts.where(F.col("word") == END).first()["n"]  # one for each text
        sample = texts.select("text").sample(min(1.0, STARTING_TEXTS / ends), seed=5).repartition(8).checkpoint()
        if sample.isEmpty():
            sample = texts
        for _ in range(STARTING_ROUNDS):
            model, _ = _round(sample, model)
        before, now = -np.inf, -np.finfo(float).max
        while now - before > settled * abs(now):
            before = now
            model, now = _round(texts, model)
    return model


def _scores(shared):
    """Per text: its tokens and the parts of both scores that need no rare word's count."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model: Model = shared.value
        frequent = len(model.words)
        all_words = np.log10(model.tokens + 0.5 * (model.vocabulary + 1))
        base = np.append(np.log10(model.counts + 0.5), np.zeros(len(model.class_tokens))) - all_words
        within = np.append(np.zeros(frequent), -np.log10(model.class_tokens + 0.5 * (model.class_words + 1)))
        known = np.append(model.counts > 0, np.zeros(len(model.class_tokens), bool))
        for batch, at, texts in _groups(batches, model):
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[at].array,
                "n_tokens": [len(t) for t in texts],
                "n_known": [known[t].sum() for t in texts],
                "base_score": [base[t].sum() for t in texts],
                "score": _forward(model, texts)[-1] + [within[t].sum() for t in texts],
            })

    return score


def _rare_words(shared):
    """(doc_id, word, n) for the words of each text that have no symbol of their own."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model: Model = shared.value
        for batch in batches:
            for first, bounds, code, kind in _codes(batch["text"], len(model.class_tokens)):
                rare = np.flatnonzero(model.symbols(code, kind) >= len(model.words))
                text = np.searchsorted(bounds, rare, side="right") - 1
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first + text].array, "word": code[rare]})

    return find


def score_texts(texts: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``texts`` (``doc_id, text``).

    ``base_score`` is the text's log10 probability under smoothed word counts alone, and
    ``score`` that under the model. A null text is an empty one, whose only token is its
    end. Rows that repeat a ``doc_id`` are taken for copies of one text.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    texts = texts.select(F.col("doc_id").cast("long"), "text")
    narrow = texts.mapInPandas(_scores(shared), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    rare = (
        texts.mapInPandas(_rare_words(shared), "doc_id long, word long")
        .join(counts.select("word", "n"), "word", "left")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_rare"))
    )
    copies = F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    share = F.coalesce(F.col("_rare"), F.lit(0.0)) / copies
    return narrow.join(rare, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce(F.col("_known"), F.lit(0)) / copies).cast("long").alias("n_known"),
        (F.col("base_score") + share).alias("base_score"),
        (F.col("score") + share).alias("score"),
    )


def text_scores(documents: DataFrame) -> DataFrame:
    """Score every document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    A fifth of the documents, chosen by a checksum of their id, is held out of training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    training = documents.where(~held_out).select("text")
    counts = count_words(training)
    model = fit(training, counts)
    return score_texts(documents, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the others."""
    return text_scores(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
