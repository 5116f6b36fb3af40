"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from sluice.llm import exact_dedup, simhash
from sluice.llm.decontamination import drop_leaks
from sluice.operators.graph import linked_components


def lowered(text):
    return (text or "").encode().lower()


def test_exact_duplicates(documents, odd_texts):
    got = {r.doc_id: r for r in exact_dedup.mark_duplicates(documents).collect()}
    groups: dict[bytes, list[int]] = {}
    for i, t in enumerate(odd_texts):
        groups.setdefault(lowered(t), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}


def test_texts_that_share_length_and_beginning_are_told_apart(spark):
    start = "s" * 100
    rows = [(1, start + "a"), (2, start + "b"), (3, start + "A")]
    got = {r.doc_id: r.keep_id for r in exact_dedup.mark_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 3, 2: 2, 3: 3}


def test_rows_that_repeat_an_id_go_by_their_text(spark):
    rows = [(1, "a"), (1, "other"), (3, "A"), (None, "a"), (None, "alone"), (4, None), (5, "")]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "other"), (3, "A"), (None, "alone"), (5, "")}


def fingerprint(text):
    words = lowered(text).split()
    codes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def components(points, linked):
    """Smallest member reachable, by flooding."""
    label = dict.fromkeys(points)
    for p in sorted(points):
        stack = [p] if label[p] is None else []
        while stack:
            q = stack.pop()
            if label[q] is None:
                label[q] = p
                stack += [r for r in points if label[r] is None and linked(q, r)]
    return label


def test_near_duplicates(documents, odd_texts):
    prints = {i: fingerprint(t) for i, t in enumerate(odd_texts)}
    want = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(want.values())


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_trees_lose_no_link(spark, max_bits):
    # Made-up fingerprints: clouds of neighbours around a few centres, and scattered ones.
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {rng.getrandbits(64) for _ in range(200)}
    while len(prints) < 900:
        prints.add(rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    points = spark.createDataFrame(list(zip(signed, range(len(prints)))), "print long, node long")
    links = simhash.near_links(points, max_bits, shards=16)
    got = {r.node: r.component for r in linked_components(links).collect()}
    want = components(list(range(len(prints))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= max_bits)
    assert {i: got.get(i, i) for i in want} == want


def test_span_hashes_match_the_reference_hash():
    rng = random.Random(1)
    texts = [rng.randbytes(n) for n in [*range(1, 100), 1000]]
    ends = np.cumsum([len(t) for t in texts])
    got = simhash.hash_spans(np.frombuffer(b"".join(texts), np.uint8), ends - [len(t) for t in texts], ends)
    assert got.tolist() == [xxhash.xxh64_intdigest(t, 42) for t in texts]


def test_columns_named_like_those_of_the_joins_stay(spark):
    names = ["hash", "_hash", "dropped", "_dropped", "leaked", "_leaked", "text_sha256"]
    table = spark.createDataFrame([(i, text, *names) for i, text in enumerate(["a b c", "A b c", "d"])], ["doc_id", "text", *names])
    benchmark = spark.createDataFrame([(0, "nothing of all this is in any of the texts")], "item_id long, text string")
    for kept, want in ((exact_dedup.drop_exact_duplicates(table), {1, 2}), (simhash.drop_near_duplicates(table), {0, 2}), (drop_leaks(table, benchmark), {0, 1, 2})):
        rows = kept.collect()
        assert {r.doc_id for r in rows} == want and kept.columns == table.columns
        assert all(list(r)[2:] == names for r in rows)


def test_empty_tables(nothing):
    assert exact_dedup.mark_duplicates(nothing).count() == exact_dedup.drop_exact_duplicates(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == simhash.drop_near_duplicates(nothing).count() == 0
