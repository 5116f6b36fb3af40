"""Benchmark items found in training texts by BM25 search with block-max WAND.

The test items are the indexed side: an inverted index small enough to send to every task.
Every passage of every training text is a query against it. Scores are BM25 divided by the
item's score for itself, so one threshold fits short and long items.

A passage is first bounded: per item, the weights of the item's rarer words that the
passage has, plus all its common words' weights, is the most it can score. Passages that
could reach the threshold are searched with block-max WAND, and every item found must
still share the question's word shingles and, where it has an answer, the answer's words.
Numbers are words, so an exercise is not found in one with other numbers.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.naming import unused_name
from sluice.llm.words import NOT_LETTERS_OR_DIGITS, part_letters, shingles, split_words
from sluice.tables import checkpoint_dir, ship_package

#: The usual BM25 constants: saturation of repeated words and weight of an item's length.
K1, B = 1.2, 0.75
#: Share of an item's own score from which a passage is taken for a candidate.
MIN_SCORE = 0.6
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
#: Postings per block, each with its largest weight.
BLOCK = 64
#: Items indexed at once; a larger benchmark is searched in several passes.
ITEMS_AT_ONCE = 50_000
#: Words an item needs to have a document dropped for it; shorter ones are common phrases.
LEAST_WORDS = 8


def _encoded(texts: Iterable[str | None]) -> list[bytes]:
    return [part_letters(t.lower()).encode() if isinstance(t, str) else b"" for t in texts]


def _word_codes(texts: list[str | None]) -> list[np.ndarray]:
    return [c for w in split_words(_encoded(texts), NOT_LETTERS_OR_DIGITS) for c in np.split(w.codes(), w.bounds[1:-1])]


@dataclass
class Index:
    """Postings of term ``t`` are ``bounds[t]:bounds[t + 1]``, in order of ``items``."""

    item_ids: list
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    rare: np.ndarray
    common_share: np.ndarray
    longest: int

    def postings(self, term: int) -> tuple[list[int], list[float], list[float]]:
        """Items, weights and the largest weight of each block."""
        own = slice(self.bounds[term], self.bounds[term + 1])
        weights = self.weights[own]
        return self.items[own].tolist(), weights.tolist(), np.maximum.reduceat(weights, np.arange(0, len(weights), BLOCK)).tolist()


@dataclass
class Spread:
    """In how many items each word of a benchmark occurs, the number of items, and their mean and largest length."""

    terms: np.ndarray
    items: np.ndarray
    total: int
    mean_length: float
    longest: int


def _item_words(items: pd.DataFrame) -> list[np.ndarray]:
    return [np.concatenate(x) for x in zip(_word_codes(list(items["question"])), _word_codes(list(items["answer"])))]


def build_index(items: pd.DataFrame, min_score: float = MIN_SCORE, spread: Spread | None = None) -> Index | None:
    """Index ``item_id, question, answer`` rows; None if no item has a word.

    ``spread`` describes the whole benchmark where ``items`` are a part of it.
    """
    questions, answers = _word_codes(list(items["question"])), _word_codes(list(items["answer"]))
    kept = [i for i in range(len(items)) if len(questions[i]) or len(answers[i])]
    if not kept:
        return None
    questions, answers = [questions[i] for i in kept], [answers[i] for i in kept]
    words = [np.concatenate(x) for x in zip(questions, answers)]
    lengths = np.array([len(w) for w in words])
    terms, term = np.unique(np.concatenate(words), return_inverse=True)
    pairs, counts = np.unique(term.astype(np.int64) * len(words) + np.repeat(np.arange(len(words)), lengths), return_counts=True)
    term, item = pairs // len(words), pairs % len(words)
    own = np.bincount(term)
    if spread is None:
        spread = Spread(terms, own, len(words), lengths.mean(), int(lengths.max()))
    held = spread.items[np.searchsorted(spread.terms, terms)]
    rarity = np.log1p((spread.total - held + 0.5) / (held + 0.5))[term]
    weight = rarity * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[item] / spread.mean_length))
    weight /= np.bincount(item, weight)[item]
    # An item's most common words are left out of the bound while they weigh under half the threshold.
    order = np.lexsort((-held[term], item))
    running = np.cumsum(weight[order])
    starts = np.searchsorted(item[order], np.arange(len(words)))
    within = running - (running[starts] - weight[order][starts])[item[order]]
    rare = np.empty(len(pairs), bool)
    rare[order] = within >= min_score / 2
    return Index(
        [items["item_id"].iloc[i] for i in kept], questions, answers, terms, np.append(0, np.cumsum(own)), item, weight, rare,
        np.bincount(item, np.where(rare, 0.0, weight), len(words)), spread.longest,
    )


def search(index: Index, terms: np.ndarray, min_score: float = MIN_SCORE) -> list[tuple[int, float]]:
    """Block-max WAND: (item, score) of all items that score ``min_score`` or more for ``terms``."""
    lists = [(*index.postings(t), 0) for t in terms]
    cursors = [[items[0], items, weights, blocks, max(blocks), 0] for items, weights, blocks, _ in lists]
    found = []

    def forward(cursor: list, item: int) -> None:
        cursor[5] = bisect_left(cursor[1], item, cursor[5])
        cursor[0] = cursor[1][cursor[5]] if cursor[5] < len(cursor[1]) else len(index.item_ids)

    while True:
        cursors = sorted((c for c in cursors if c[0] < len(index.item_ids)), key=lambda c: c[0])
        bound, pivot = 0.0, None
        for at, cursor in enumerate(cursors):
            bound += cursor[4]
            if bound >= min_score - 1e-9:
                pivot = at
                break
        if pivot is None:
            return found
        item = cursors[pivot][0]
        while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
            pivot += 1
        ahead = cursors[: pivot + 1]
        bound, border = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(index.item_ids)
        for cursor in ahead:  # the blocks in which the pivot item would lie
            block = bisect_left(cursor[1], item, cursor[5]) // BLOCK
            if block < len(cursor[3]):
                bound += cursor[3][block]
                border = min(border, cursor[1][min((block + 1) * BLOCK, len(cursor[1])) - 1] + 1)
        if bound < min_score - 1e-9:
            for cursor in ahead:
                forward(cursor, max(border, item + 1))
            continue
        for cursor in ahead:
            forward(cursor, item)
        score = sum(c[2][c[5]] for c in ahead if c[0] == item)
        if score >= min_score - 1e-9:
            found.append((item, score))
        for cursor in ahead:
            forward(cursor, item + 1)


def _share(part: np.ndarray, whole: np.ndarray) -> float:
    return float(np.isin(part, whole).mean()) if len(part) else float("nan")


def _matches(index: Index, texts: pd.Series, min_score: float, min_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(text position, item, score, question overlap, answer overlap), the best passage of each."""
    step = index.longest
    for words in split_words(_encoded(texts), NOT_LETTERS_OR_DIGITS):
        codes = words.codes()
        at = np.minimum(np.searchsorted(index.terms, codes), len(index.terms) - 1)
        hits = np.flatnonzero(index.terms[at] == codes)
        text = np.searchsorted(words.bounds, hits, side="right") - 1
        # Passages are two steps long and start a step apart, so each word lies in two.
        first = words.bounds[:-1] // step + 2 * np.arange(len(words.bounds) - 1)  # apart for every text
        passage = first[text] + (hits - words.bounds[text]) // step + 1
        pairs = np.unique(np.concatenate([passage, passage - 1]) * len(index.terms) + np.tile(at[hits], 2))
        passage, term = pairs // len(index.terms), pairs % len(index.terms)
        sizes = np.diff(index.bounds)[term]
        posting = np.repeat(index.bounds[term] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        owner = np.repeat(passage, sizes)
        rare = index.rare[posting]
        keys, where = np.unique(owner[rare] * len(index.item_ids) + index.items[posting[rare]], return_inverse=True)
        bound = np.bincount(where, index.weights[posting[rare]], len(keys)) + index.common_share[keys % len(index.item_ids)]
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for p in np.unique(keys[bound >= min_score - 1e-9] // len(index.item_ids)):
            i = int(np.searchsorted(first, p, side="right")) - 1
            begin, end = words.bounds[i] + max(p - first[i] - 1, 0) * step, words.bounds[i] + (p - first[i] + 1) * step
            here = codes[begin : min(end, words.bounds[i + 1])]
            runs = shingles(here, SHINGLE_WORDS)
            for item, score in search(index, term[slice(*np.searchsorted(passage, [p, p + 1]))], min_score):
                question, answer = index.questions[item], index.answers[item]
                overlaps = _share(shingles(question, SHINGLE_WORDS), runs if len(question) >= SHINGLE_WORDS else shingles(here, len(question))), _share(answer, here)
                if not any(share < min_overlap for share in overlaps):
                    best[i, item] = max(best.get((i, item), (0.0, 0.0, 0.0)), (score, *overlaps))
        yield from ((words.first + i, item, *found) for (i, item), found in best.items())


def _spread(items: DataFrame) -> DataFrame:
    """``term, items, words, longest``: how many items have each word; the row without a term has the number, words and largest length of all."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [w for w in _item_words(batch) if len(w)]
            terms, held = np.unique(np.concatenate([np.unique(w) for w in words] or [np.empty(0, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"term": terms.view(np.int64), "items": held, "words": 0, "longest": 0})
            yield pd.DataFrame({"term": [None], "items": [len(words)], "words": [sum(map(len, words))], "longest": [max(map(len, words), default=0)]})

    counts = items.mapInPandas(count, "term long, items long, words long, longest long").groupBy("term")
    return counts.agg(F.sum("items").alias("items"), F.sum("words").alias("words"), F.max("longest").alias("longest"))


def _indexes(items: DataFrame, min_score: float, at_once: int) -> Iterator[Index | None]:
    """Indexes of at most about ``at_once`` items each; a word weighs the same in all of them."""
    items = items.select("item_id", "question", "answer")
    parts = max(1, -(-items.count() // at_once))
    if parts == 1:
        yield build_index(items.toPandas(), min_score)
        return
    checkpoint_dir(items.sparkSession)
    spread = _spread(items).checkpoint()
    total = spread.where("term is null").first()
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)) == k)
        own = _spread(part).where("term is not null").select("term")
        known = spread.join(own, "term").select("term", "items").toPandas()
        terms = known["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(terms)
        yield build_index(part.toPandas(), min_score, Spread(terms[order], known["items"].to_numpy()[order], total["items"], total["words"] / max(total["items"], 1), total["longest"]))


def find_leaks(documents: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` of benchmark items in texts.

    ``items`` holds ``item_id, question, answer``. Case and everything but letters and digits
    are ignored. A null part counts as empty; a part without words is not looked for, and its
    overlap is null. Items without any word are skipped. Null texts match nothing; repeated
    rows are reported each for itself.
    """
    spark = documents.sparkSession
    ship_package(spark)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, score double, question_overlap double, answer_overlap double"
    result = None
    for index in _indexes(items, min_score, at_once):
        shared = spark.sparkContext.broadcast(index)

        def leaks(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if shared.value is not None:
                    rows = [(batch["doc_id"].iloc[i], shared.value.item_ids[item], *found) for i, item, *found in _matches(shared.value, batch["text"], min_score, min_overlap)]
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = documents.select("doc_id", "text").mapInPandas(leaks, schema)
        result = found if result is None else result.union(found)
    return result


def as_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, question, answer`` from items with one ``text``: all of it is the question, and there is no answer to look for."""
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of ``least_words`` words or more, with all their columns.

    An id stands for one document: rows that repeat it stay or go together. Rows without an
    id stay.
    """
    ship_package(documents.sparkSession)

    @F.pandas_udf("long")
    def length(texts: pd.Series) -> pd.Series:
        return pd.Series([len(w) for w in _word_codes(list(texts))], dtype="int64")

    telling = benchmark.where(length("text") >= least_words)
    name = unused_name(documents, "leaked")
    leaked = find_leaks(documents, as_items(telling)).select(F.col("doc_id").alias(name)).distinct()
    return documents.join(leaked.hint("shuffle_hash"), documents["doc_id"] == F.col(name), "left_anti")


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage that a document repeats."""
    return find_leaks(
        spark.read.parquet(os.path.join(tables_dir, "documents.parquet")),
        as_items(spark.read.parquet(os.path.join(tables_dir, "benchmark.parquet"))),
    )
