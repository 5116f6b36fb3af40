"""Personal data in texts: addresses, card and phone numbers, found by pattern and by a tagger.

Four patterns with their checks find what is written by the book. A character tagger learns
from these spans, and from the same spans as people mistype them, to find what the patterns
miss: a phone number without its plus, an address with a blank in it, a card number with one
wrong digit.

Texts are read in windows that overlap by half. Each is decoded by itself, and the spans of
all windows of a text are reconciled at once: spans of one kind that overlap are one span,
and of what is left, those that do not overlap and gain the most together stay. Every added
span holds a digit or an at sign, so windows without either are not decoded.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.char_tagger import FILL, CharTagger, char_classes
from sluice.tables import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

WINDOW, STRIDE = 96, 48
WINDOWS_AT_ONCE = 1024
#: Windows that the tagger is trained on, at most: so many per kind, and as many without a span.
WINDOWS_PER_KIND = 300
#: Shares of each kind's windows that are narrowed down apart from each other.
SHARES = 64

# Runs are possessive and begin where no shorter match could, so long runs are read once.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNAL = re.compile("[0-9@]")


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def _octets(parts: list[str]) -> bool:
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _valid(kind: int, text: str) -> bool:
    """What a found span of a kind must hold, and that numbers hold no letters."""
    if kind and any(c.isalpha() for c in text):
        return False
    if kind == 0:
        name, at, host = text.partition("@")
        return bool(at) and any(c.isalnum() for c in name) and any(c.isalnum() for c in host)
    if kind == 1:
        return _octets(re.findall("[0-9]+", text))
    return 13 <= len(_digits(text)) <= 19 if kind == 2 else 9 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans found by pattern, by kind and start; each kind by itself, without overlaps."""
    if not _SIGNAL.search(text):
        return []
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if _octets(m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if _valid(2, m[0]) and passes_luhn(_digits(m[0]))]
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if _valid(3, m[0])]


def _mistyped(kind: int, text: str, rng: np.random.Generator) -> str:
    """The same thing as people also write it; most of these no pattern finds."""
    way = rng.integers(4)
    if kind == 0:
        return [text.replace("@", " @ "), text.replace("@", "@ "), text.replace("@", " @"), text.replace(".", " . ")][way]
    if kind == 1:
        return [text.replace(".", ". "), text.replace(".", " . "), text.replace(".", ","), text.replace(".", "-")][way]
    if kind == 3:
        plain = text.lstrip("+")
        return [plain, "00" + plain, text.replace("-", "–").replace(" ", "\xa0"), re.sub("[^0-9]+", "/", plain)][way]
    digits = list(_digits(text))
    at = rng.integers(len(digits))
    digits[at] = str((int(digits[at]) + rng.integers(1, 10)) % 10)
    return ["", " ", "-", "."][way].join("".join(digits[i : i + 4]) for i in range(0, len(digits), 4))


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One window per span, and per text one with neither, as ``kind, text, start, end``."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            spans = pattern_spans(text)
            # A number that only fails the card check may be a mistyped card: neither example nor counterexample.
            doubtful = [m.span() for m in _CARD.finditer(text) if _valid(2, m[0])]
            taken = sorted([span[1:] for span in spans] + doubtful)
            for kind, start, end in spans:
                if end - start <= STRIDE:
                    begin, stop = max(start - STRIDE // 2, 0), end + STRIDE // 2
                    if sum(s < stop and e > begin for s, e in taken if (s, e) != (start, end)) == 0:
                        rows.append((kind, text[begin:stop], start - begin, end - begin))
            signal = next((m.start() for m in _SIGNAL.finditer(text) if not any(s <= m.start() + STRIDE and e >= m.start() - STRIDE for s, e in taken)), None)
            begin = max((len(text) // 2 if signal is None else signal) - STRIDE, 0)
            if not any(s < begin + WINDOW and e > begin for s, e in taken):
                rows.append((-1 if signal is None else -2, text[begin : begin + WINDOW], 0, 0))
        yield pd.DataFrame(rows, columns=["kind", "text", "start", "end"])


def _train(batches: Iterator[pd.DataFrame], passes: int) -> Iterator[pd.DataFrame]:
    rng, windows, tags = np.random.default_rng(1), [], []

    def add(kind: int, before: str, span: str, after: str) -> None:
        room = WINDOW - len(span)
        if room < 0:
            return
        before = before[max(len(before) - int(rng.integers(0, room + 1)), 0) :]
        row, tag = np.full(WINDOW, FILL, np.uint8), np.zeros(WINDOW, np.int64)
        codes = char_classes(before + span + after)[:WINDOW]
        row[: len(codes)] = codes
        if span:
            tag[len(before) : len(before) + len(span)] = 2 * kind + 2
            tag[len(before)] = 2 * kind + 1
        windows.append(row)
        tags.append(tag)

    for batch in batches:
        for kind, text, start, end in batch[["kind", "text", "start", "end"]].itertuples(index=False, name=None):
            before, span, after = text[:start], text[start:end], text[end:]
            add(kind, before, span, after)
            if kind >= 0:
                for _ in range(2):
                    add(kind, before, _mistyped(kind, span, rng), after)
    if any(tag.any() for tag in tags):
        tagger = CharTagger.new(len(KINDS))
        tagger.fit(np.stack(windows), np.stack(tags), passes)
        yield pd.DataFrame({"weights": [pickle.dumps(tagger.weights)]})


def fit_tagger(texts: DataFrame, per_kind: int = WINDOWS_PER_KIND, passes: int = 6) -> dict[str, np.ndarray] | None:
    """Weights of a tagger trained on the spans that patterns find in ``text``; None without any.

    It sees at most ``per_kind`` windows of each kind, and twice as many without a span, those
    with the smallest hash. The rest of the work does not depend on this bound.
    """
    ship_package(texts.sparkSession)
    examples = texts.select("text").where("text is not null").mapInPandas(_examples, "kind int, text string, start int, end int")
    order = ["hash", "text", "start"]
    picked = examples.withColumn("hash", F.xxhash64("text", "start", "end"))
    # The first of every share, then the first of these: no task gets what all others picked.
    for groups in (["kind", F.pmod("hash", F.lit(SHARES))], ["kind"]):
        picked = picked.withColumn("n", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("n") <= per_kind)
    trained = picked.repartition(1).sortWithinPartitions("kind", "n").mapInPandas(lambda batches: _train(batches, passes), "weights binary").first()
    return pickle.loads(trained["weights"]) if trained else None


def reconcile(spans: Iterable[tuple[int, int, int, float]], taken: list[tuple[int, int]]) -> list[Span]:
    """Spans of the windows of one text as one set without overlaps, free of ``taken``.

    ``spans``: ``(kind, start, end, gain)``. Overlapping spans of one kind are joined; then
    the set with the largest sum of gains is chosen.
    """
    joined: list[list] = []
    for kind, start, end, gain in sorted(spans):
        if joined and joined[-1][0] == kind and start < joined[-1][2]:
            joined[-1][2:] = max(end, joined[-1][2]), max(gain, joined[-1][3])
        else:
            joined.append([kind, start, end, gain])
    taken = sorted(taken)
    starts, reach = [s for s, _ in taken], np.maximum.accumulate([0, *(e for _, e in taken)])
    free = sorted((x for x in joined if reach[bisect_right(starts, x[2] - 1)] <= x[1]), key=lambda x: x[2])
    ends, best, chosen = [x[2] for x in free], [0.0], []
    for i, (_, start, _, gain) in enumerate(free):
        before = bisect_right(ends, start, 0, i)
        chosen.append((best[before] + gain > best[i], before))
        best.append(max(best[i], best[before] + gain))
    kept, i = [], len(free)
    while i:
        taken_here, before = chosen[i - 1]
        if taken_here:
            kept.append(tuple(free[i - 1][:3]))
        i = before if taken_here else i - 1
    return kept[::-1]


def _windows(texts: list[str]) -> Iterator[tuple[list[tuple[int, int]], np.ndarray]]:
    """Windows with a digit or an at sign as ``(text position, start)``, at most so many at once."""
    places: list[tuple[int, int]] = []
    rows: list[np.ndarray] = []
    for i, text in enumerate(texts):
        if not _SIGNAL.search(text):
            continue
        codes = char_classes(text)
        signal = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64))
        codes = np.append(codes, np.full(WINDOW, FILL, np.uint8))
        numbers = np.unique(np.concatenate([signal // STRIDE, np.maximum(signal // STRIDE - 1, 0)]))
        for number in numbers.tolist():
            places.append((i, number * STRIDE))
            rows.append(codes[number * STRIDE : number * STRIDE + WINDOW])
            if len(rows) == WINDOWS_AT_ONCE:
                yield places, np.stack(rows)
                places, rows = [], []
    if rows:
        yield places, np.stack(rows)


def _whole_words(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The span widened to the ends of the words it cuts; None where one goes on for long."""
    first, last = start, end
    while first and text[first - 1].isalnum() and text[first].isalnum():
        first -= 1
        if first < start - STRIDE:
            return None
    while last < len(text) and text[last].isalnum() and text[last - 1].isalnum():
        last += 1
        if last > end + STRIDE:
            return None
    return first, last


def added_spans(tagger: CharTagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Per text, what the tagger finds outside of the ``known`` spans."""
    found: dict[int, list[tuple[int, int, int, float]]] = {}
    for places, windows in _windows(texts):
        for at, kind, start, end, gain in tagger.spans(windows):
            text, begin = places[at]
            whole = _whole_words(texts[text], begin + start, min(begin + end, len(texts[text]))) if begin + start < len(texts[text]) else None
            if whole:
                found.setdefault(text, []).append((kind, *whole, gain))
    result: list[list[Span]] = [[] for _ in texts]
    for i, spans in found.items():
        chosen = reconcile(spans, [span[1:] for span in known[i]])
        result[i] = [(kind, start, end) for kind, start, end in chosen if _valid(kind, texts[i][start:end])]
    return result


def _listed(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(documents: DataFrame, weights: dict[str, np.ndarray] | None) -> DataFrame:
    """Personal data of every row of ``doc_id, text``; null texts are empty.

    ``n_email, n_ip, n_card, n_phone`` count the spans found by pattern, and ``base_sha256``
    is the hash of their list. ``spans`` lists all spans, ``n_added`` of them from the
    tagger, as ``kind:start:end`` in code points. Without ``weights`` nothing is added.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights)
    counts = [f"n_{kind}" for kind in KINDS]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string, n_added long")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = CharTagger(shared.value) if shared.value else None
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch]
            known = [pattern_spans(t) for t in texts]
            added = added_spans(tagger, texts, known) if tagger else [[] for _ in texts]
            rows = [
                (*(sum(k == kind for k, *_ in base) for kind in range(len(KINDS))), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(sorted(base + more)), len(more))
                for base, more in zip(known, added)
            ]
            yield pd.DataFrame(rows, columns=[*counts, "base_sha256", "spans", "n_added"])

    return documents.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a tagger trained on the same documents."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return find_personal_data(documents, fit_tagger(documents))
