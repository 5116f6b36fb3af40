"""Packing, the token store and resharding: exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm import packing, resharding, token_store


def encoded(path, texts, end):
    tokenizer = Tokenizer.from_file(path)
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


TRICKY = ["a  b", " a", "a ", "It's the dog's, isn't it?", "tab\tand wide space", "x\x1cy", "ΣΑΣ Σ", "İI", "a.b,c", "<|endoftext|>", "1,000.5!", "é é"]


def test_packed_pieces_make_up_every_document(spark, odd_texts, tokenizer_dir):
    texts = odd_texts + TRICKY
    path = os.path.join(tokenizer_dir, packing.TOKENIZER)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = packing.pack(documents, path, length=256).collect()
    for i, ids in enumerate(encoded(path, texts, 1)):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == ids.tobytes(), texts[i]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sum(x.length for x in sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id].append(r)
    short = [s for s in sequences.values() if sum(r.length for r in s) < 256]
    assert len(short) <= 2 and max(sum(r.length for r in s) for s in sequences.values()) == 256


def test_token_store_round_trip(spark, odd_texts, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_BYTES", 2_000)
    texts = odd_texts + TRICKY
    path, store = os.path.join(tokenizer_dir, token_store.TOKENIZER), str(tmp_path / "store")
    documents = spark.createDataFrame([(3 * i - 50, t) for i, t in enumerate(texts)] + [(None, "x")], "doc_id long, text string")
    token_store.write_tokens(documents, store, path)
    got = {r.doc_id: r for r in token_store.read_tokens(spark, store).collect()}
    want, start = encoded(path, texts, 2), 0
    assert len(got) == len(texts)
    for i, ids in enumerate(want):
        row = got[3 * i - 50]
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes())), texts[i]
        start += len(ids)
    found = token_store.fetch(spark, store, [-50, 1, 2])  # 2 is not a key
    assert sorted(found) == [-50, 1] and found[1].tolist() == want[17].tolist()


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
def test_index_is_minimal_and_perfect(size):
    _, slots = token_store.build_index(np.random.default_rng(size).permutation(10 * size)[:size] - size)
    assert sorted(slots.tolist()) == list(range(size))


def test_transfers_keep_all_that_can_stay():
    rng = np.random.default_rng(1)
    for _ in range(100):
        sizes, room = rng.integers(0, 50, rng.integers(1, 6)), rng.integers(0, 50, rng.integers(1, 6))
        room[0] += max(0, sizes.sum() - room.sum())
        flow = resharding.cheapest_transfers(sizes, room)
        assert (flow.sum(axis=1) == sizes).all() and (flow.sum(axis=0) <= room).all() and flow.min() >= 0
        assert np.trace(flow) == sum(min(a, b) for a, b in zip(sizes, room))


def test_transfers_follow_given_costs():
    flow = resharding.cheapest_transfers([4, 4], [4, 4], np.array([[1.0, 2.0], [1.0, 5.0]]))
    assert flow.tolist() == [[0, 4], [4, 0]]


def test_resharded_table_is_whole_and_even(spark, odd_texts, tmp_path):
    path = str(tmp_path / "stored")
    texts = [t for t in odd_texts if len(t or "") < 2000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(3, "doc_id").write.parquet(path)
    stored = spark.read.parquet(path)
    plan = resharding.plan_shards(stored, shards=4)
    rows = plan.collect()
    sizes, largest = [0] * 4, max(r["size"] for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        sizes[shard] = sum(r["size"] for r in own)
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert max(sizes) - min(sizes) <= 2 * largest
    again = resharding.rewrite_shards(stored, plan, str(tmp_path / "new")).collect()
    assert sorted((r.doc_id, r.text, r.shard) for r in again if r.text is not None) == sorted((r.doc_id, texts[r.doc_id], r.shard) for r in rows if texts[r.doc_id] is not None)
    assert len(again) == len(texts)


def test_empty_tables(spark, nothing, tokenizer_dir, tmp_path):
    assert packing.pack(nothing, os.path.join(tokenizer_dir, packing.TOKENIZER)).count() == 0
    token_store.write_tokens(nothing, str(tmp_path / "none"), os.path.join(tokenizer_dir, token_store.TOKENIZER))
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0
    nothing.write.parquet(str(tmp_path / "empty"))
    assert resharding.plan_shards(spark.read.parquet(str(tmp_path / "empty"))).count() == 0
