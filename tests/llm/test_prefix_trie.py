"""The prefix trie equals one that is built from whole conversations in memory."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from sluice.llm.prefix_trie import prefix_trie

TURNS = "conv_id int, turn int, role string, text string"


def in_memory(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for n, m in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        for depth in range(len(n) + 1):
            leaves[n[:depth]] += n not in children
            saved[n[:depth]] += (len(m) - 1) * words
    return Counter(
        (
            min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest(),
        )
        for n, m in members.items()
    )


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats with shared beginnings, exact copies, one very long chat and two without turns."""
    rng = random.Random(5)
    made = {i: [("user", rng.choice(["yes", "no no", ""])) for _ in range(rng.randint(1, 40))] for i in range(0, 60, 2)}
    for i in range(1, 60, 2):
        made[i] = made[i - 1][: rng.randint(1, 40)] + [("bot", "é  ü")] * rng.randint(0, 3)
    return made | {i: made[4] for i in range(5000, 5030)} | {70: [("user", "on")] * 700, 71: [], -3: []}


@pytest.mark.parametrize("band", [2, 16])
def test_equals_a_trie_in_memory(spark, conversations, band):
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    random.Random(6).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id int")
    got = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids, band)
    assert Counter(map(tuple, got.collect())) == in_memory(conversations)


def test_odd_turns(spark):
    # Missing numbers come first, null texts are empty, repeated rows are repeated turns.
    rows = [(1, 2, "a", "x"), (1, None, None, None), (1, 2, "a", "x"), (2, 5, "", ""), (None, 1, "a", "lost"), (2, 9, "a", "x")]
    table = spark.createDataFrame([(*r, 0, "n") for r in rows], TURNS + ", depth int, words string")
    want = in_memory({1: [("", ""), ("a", "x"), ("a", "x")], 2: [("", ""), ("a", "x")]})
    assert Counter(map(tuple, prefix_trie(table).collect())) == want


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
