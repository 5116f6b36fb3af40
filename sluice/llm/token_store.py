"""Token ids in binary shards, found by document key through a minimal perfect hash.

A shard is one row of a Parquet table: the ids of neighbouring documents end to end, and
an index over their keys. The index is a minimal perfect hash: keys fall into small
buckets, and each bucket stores the first pilot number under which all its keys land on
free slots, so n keys fill exactly n slots. A slot holds where its document's ids start,
how many there are, and a fingerprint that tells a stored key from a foreign one. Looking
a key up takes two hashes and one comparison, however large the shard is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.encoding import encode_all
from sluice.llm.words import mix
from sluice.tables import ship_package, staging_path

TOKENIZER = "byte_bpe_50k.json"
END_TOKEN = 2
#: Bytes of ids after which a shard is closed. A longer document has a shard of its own.
SHARD_BYTES = 4 << 20
BUCKET_KEYS = 4

SCHEMA = (
    "part int, shard int, before long, first_key long, last_key long, tokens long, width int, ids binary, "
    "keys binary, pilots binary, fingerprints binary, starts binary, lengths binary"
)


def _slots(codes: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    return (mix(codes ^ mix(pilots.astype(np.uint64) + np.uint64(1))) % np.uint64(size)).astype(np.int64)


def _codes(keys: np.ndarray) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _buckets(codes: np.ndarray, size: int) -> np.ndarray:
    return (mix(codes) % np.uint64(-(-size // BUCKET_KEYS))).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pilots per bucket, slot per key) for distinct ``keys``; the slots are 0 to n - 1."""
    codes, size = _codes(keys), len(keys)
    bucket = _buckets(codes, size)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=-(-size // BUCKET_KEYS))
    bounds = np.append(0, np.cumsum(counts))
    pilots, slot, taken = np.zeros(len(counts), np.uint32), np.empty(size, np.int64), np.zeros(size, bool)
    for b in np.argsort(-counts, kind="stable"):
        own = order[bounds[b] : bounds[b + 1]]
        first, tries = 0, 64
        while len(own):
            spots = _slots(codes[own][None, :], np.arange(first, first + tries)[:, None], size)
            good = ~taken[spots].any(axis=1)
            if len(own) > 1:
                good &= (np.diff(np.sort(spots, axis=1), axis=1) > 0).all(axis=1)
            if good.any():
                at = int(good.argmax())
                pilots[b], slot[own] = first + at, spots[at]
                taken[spots[at]] = True
                break
            first, tries = first + tries, min(4 * tries, 1 << 16)
    return pilots, slot


def find(shard, keys: np.ndarray) -> np.ndarray:
    """The slots of ``keys`` in a shard (a row of the table), -1 where the key is not stored."""
    marks = np.frombuffer(shard.fingerprints, "<u4")
    codes = _codes(keys)
    slots = _slots(codes, np.frombuffer(shard.pilots, "<u4")[_buckets(codes, len(marks))], len(marks))
    return np.where(marks[slots] == (codes >> np.uint64(32)).astype(np.uint32), slots, -1)


def ids_at(shard, slot: int) -> np.ndarray:
    """The ids that a slot points to."""
    start, length = (int(np.frombuffer(x, "<u8", 1, 8 * slot)[0]) for x in (shard.starts, shard.lengths))
    return np.frombuffer(shard.ids, f"<u{shard.width}", length, shard.width * start)


def _shard(keys: list[int], texts: list[bytes]) -> dict:
    """One shard's ids and index; of rows that repeat a key, the first is indexed."""
    lengths = np.array([len(t) // 4 for t in texts], np.uint64)
    starts = np.cumsum(lengths) - lengths
    ids = np.frombuffer(b"".join(texts), "<u4")
    width = 2 if ids.max() < 1 << 16 else 4
    every = np.array(keys, np.int64)
    distinct, first = np.unique(every, return_index=True)
    pilots, slot = build_index(distinct)
    at = np.empty(len(distinct), np.int64)
    at[slot] = first
    return {
        "first_key": every[0], "last_key": every[-1], "tokens": len(ids), "width": width, "ids": ids.astype(f"<u{width}").tobytes(),
        "keys": every.tobytes(), "pilots": pilots.tobytes(), "fingerprints": (_codes(every[at]) >> np.uint64(32)).astype("<u4").tobytes(),
        "starts": starts[at].tobytes(), "lengths": lengths[at].tobytes(),
    }


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end: int = END_TOKEN) -> None:
    """Encode ``documents`` (``doc_id, text``) and write them to ``path`` in ascending order of ``doc_id``.

    A null text is an empty one and has the end token alone. Rows without an id are left
    out, as no key leads to them.
    """
    ship_package(documents.sparkSession)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        keys: list[int] = []
        texts: list[bytes] = []
        size = 0

        def close() -> pd.DataFrame:
            nonlocal number, before, size
            row = {"part": part, "shard": number, "before": before, **_shard(keys, texts)}
            number, before, size = number + 1, before + row["tokens"], 0
            keys.clear()
            texts.clear()
            return pd.DataFrame([row])

        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.iloc[at : at + 200]
                for key, ids in zip(some["doc_id"], encode_all(tokenizer, True, some["text"], end)):
                    if size >= 2 * SHARD_BYTES and key != keys[-1]:
                        yield close()
                    keys.append(key)
                    texts.append(ids)
                    size += len(ids)
        if keys:
            yield close()

    rows = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(shards, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document, found through the index: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, ``ids`` has four bytes an id.
    """
    ship_package(spark)
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("tokens").alias("_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("part").alias("_part"), F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                keys = np.frombuffer(shard.keys, np.int64)
                slots = find(shard, keys)
                ids = [ids_at(shard, s).astype("<u4").tobytes() for s in slots]
                starts = np.frombuffer(shard.starts, "<u8").astype(np.int64)[slots]
                yield pd.DataFrame({"part": shard.part, "doc_id": keys, "start": shard.before + starts, "n_tokens": [len(i) // 4 for i in ids], "ids": ids})

    found = table.mapInPandas(documents, "part int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(parts), F.col("part") == F.col("_part")).select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids"
    )


def fetch(spark: SparkSession, path: str, keys: Sequence[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents by key. Only shards whose key range holds one are read."""
    wanted = np.array(sorted(set(keys)), np.int64)
    ranges = [(F.col("first_key") <= int(k)) & (F.col("last_key") >= int(k)) for k in wanted]
    found: dict[int, np.ndarray] = {}
    for within in ranges:
        for shard in spark.read.parquet(path).where(within).toLocalIterator():
            for key, slot in zip(wanted, find(shard, wanted)):
                if slot >= 0 and shard.first_key <= key <= shard.last_key:
                    found[int(key)] = ids_at(shard, slot)
    return found


def token_store_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to binary shards and report what the shards hold."""
    path = staging_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_tokens(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), path, tokenizer)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
