"""Personal data: patterns against plain regular expressions, the tagger on texts it never saw."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from sluice.llm.char_tagger import CharTagger, char_classes
from sluice.llm.personal_data import KINDS, WINDOW, find_personal_data, fit_tagger, passes_luhn, pattern_spans, reconcile

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plainly(text):
    def digits(m):
        return sum(c.isdigit() for c in m[0])

    checks = (
        (EMAIL, lambda m: True),
        (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (CARD, lambda m: 13 <= digits(m) <= 19 and passes_luhn(re.sub("[^0-9]", "", m[0]))),
        (PHONE, lambda m: 9 <= digits(m) <= 15),
    )
    return [(kind, *m.span()) for kind, (pattern, check) in enumerate(checks) for m in re.finditer(pattern, text) if check(m)]


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@x.y", ".", "-", "+", "+4", "12", "255", "7.", "1.2.3.4", " ", "(", "4111 1111-1111 1111", "9"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert pattern_spans(text) == plainly(text), text


def test_long_runs_are_read_once():
    for text in ("x" * 300_000 + "@", "1" * 300_000, "1." * 200_000, "+1" + " " * 300_000, "a@" * 200_000):
        pattern_spans(text)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_gradient_equals_differences():
    rng = np.random.default_rng(2)
    tagger = CharTagger.new(2, hidden=3)
    windows, tags = rng.integers(40, 45, (3, 6)), np.array([[0, 1, 2, 2, 0, 3], [3, 4, 0, 0, 0, 0], [0] * 6])
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    _, slope = tagger.step(windows, tags)
    for name, values in tagger.weights.items():
        at = np.unravel_index(np.abs(slope[name]).argmax(), values.shape)
        old, losses = values[at], []
        for step in (0.01, -0.01):
            values[at] = old + step
            losses.append(tagger.step(windows, tags)[0])
        values[at] = old
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope[name][at], rel=0.02), name


def test_decoding_finds_the_likeliest_tags():
    tagger = CharTagger.new(1, seed=4, hidden=4)
    tagger.weights["tag_bias"][:] = 0, 0.1, 0.1
    windows = np.random.default_rng(3).integers(60, 90, (20, 6))
    for i in range(len(windows)):
        one = windows[i : i + 1]
        losses = {tags: tagger.step(one, np.array([tags]))[0] for tags in itertools.product(range(3), repeat=6)}
        best = min(losses, key=losses.get)
        covered = {t for _, _, start, end, _ in tagger.spans(one) for t in range(start, end)}
        assert covered == {t for t, tag in enumerate(best) if tag}


def test_reconciling_picks_the_best_set():
    rng = random.Random(5)
    for _ in range(300):
        spans = [(k, s := rng.randint(0, 20), s + rng.randint(1, 6), rng.randint(1, 50) / 7) for k in range(4) for _ in range(1)]
        taken = [(s := rng.randint(0, 20), s + 2)] if rng.random() < 0.5 else []
        free = [x for x in spans if all(x[2] <= s or x[1] >= e for s, e in taken)]
        sets = [c for n in range(5) for c in itertools.combinations(free, n) if all(a[2] <= b[1] or b[2] <= a[1] for a, b in itertools.combinations(c, 2))]
        gain = {x[:3]: x[3] for x in spans}
        assert sum(gain[x] for x in reconcile(spans, taken)) == pytest.approx(max(sum(x[3] for x in c) for c in sets))
    assert reconcile([(0, 0, 9, 1.0), (0, 5, 12, 2.0), (1, 12, 14, 1.0)], []) == [(0, 0, 12), (1, 12, 14)]


@pytest.fixture(scope="module")
def letters(words):
    """Made-up letters; every third holds one made-up piece of personal data."""
    rng = random.Random(6)

    def piece():
        def number(n):
            return "".join(rng.choices("0123456789", k=n))

        card = number(15)
        return rng.choice([
            f"{rng.choice(words)}.{rng.choice(words)}@{rng.choice(words)}.example.com",
            ".".join(str(rng.randint(0, 255)) for _ in range(4)),
            next(card + d for d in "0123456789" if passes_luhn(card + d)),
            f"+1 ({number(3)}) 555-{number(4)}",
        ])

    def plain(n):
        return " ".join(w if rng.random() < 0.95 else str(rng.randint(0, 5000)) for w in rng.choices(words, k=n))

    return [f"{plain(20)} {piece()} {plain(20)}" if i % 3 == 0 else plain(40) for i in range(900)]


def test_tagger_adds_what_patterns_miss_and_keeps_the_rest(spark, letters):
    weights = fit_tagger(spark.createDataFrame([(t,) for t in letters], "text string"), per_kind=200)
    # Made-up slips: no plus, blanks in an address, a wrong last digit; and harmless numbers.
    slips = ["kalo (017) 555-7713 miru", "ten sol lomi.var @ dinpe.example.com gra", "sol 4539578763621487 ka"]
    harmless = ["miru ten 1250 sol 17 var", "ka 2015 lo 30 mi", "7" * 60, "sol a1b2c3d4e5f60718293a4b5c6d7e8f90 ten", letters[1], ""]
    texts = slips + harmless + letters[::3] + [None]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = sorted(find_personal_data(table, weights).collect())
    assert len(rows) == len(texts)
    for text, kind, row in zip(slips, ("phone", "email", "card"), rows):
        assert row.n_added == 1 and row.spans.startswith(kind), text
    assert [r.spans for r in rows[len(slips) : len(slips) + len(harmless)]] == [""] * len(harmless)
    for text, row in zip(texts, rows):
        base = ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in plainly(text or ""))
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(row.spans.split(","))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(plainly(text or ""))


def test_nothing_to_learn_from(spark, nothing, documents):
    assert fit_tagger(nothing) is None
    assert find_personal_data(nothing, None).count() == 0
    assert {r.spans for r in find_personal_data(documents, fit_tagger(documents)).collect()} == {""}


def test_classes_of_characters():
    assert char_classes("a1é\xa0–").tolist() == [97, 49, 128, 129, 130]
    assert WINDOW % 2 == 0
