"""Near duplicates by SimHash, found exactly with vantage-point trees.

A text's fingerprint holds, for each of 64 bits, whether most of its word shingles' hashes
have the bit set. Two texts are linked when their fingerprints differ in few bits.

Two fingerprints that differ in at most three bits differ in at most one bit of their
upper or of their lower half. So each half gets a vantage-point tree: a node splits the
fingerprints by the Hamming distance of that half to a vantage point, and by the triangle
inequality a partner within one bit can lie beyond the border only for fingerprints within
one bit of it. The top of the tree, built from a small sample, is sent to all tasks and
deals fingerprints into shards; one that lies at a border also visits the shard beyond.
Each shard grows its own tree below and compares whole fingerprints in the leaves.

Equal fingerprints are one point. A leaf reports how its points hang together rather than
every pair, so a large group of near copies costs one link per member.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.naming import unused_name
from sluice.llm.sampling import about
from sluice.llm.words import SPACES, split_words
from sluice.operators.graph import linked_components
from sluice.tables import checkpoint_dir, ship_package

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints link at up to this many differing bits; the two half trees cover no more than three.
MAX_BITS = 3
#: Shards that the top of a tree deals into, at least, and fingerprints that call for another one.
SHARDS = 256
SHARD_POINTS = 250_000
#: Fingerprints per shard that the top of a tree is built from, about.
SAMPLE = 32
#: Points in a leaf that are compared with every visitor.
LEAF = 48

HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))

#: The five constants of the XXH64 hash.
XXH64_PRIMES = (
    np.uint64(0x9E3779B185EBCA87),
    np.uint64(0xC2B2AE3D27D4EB4F),
    np.uint64(0x165667B19E3779F9),
    np.uint64(0x85EBCA77C2B2AE63),
    np.uint64(0x27D4EB2F165667C5),
)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_spans(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = HASH_SEED) -> np.ndarray:
    """XXH64 of ``buffer[starts[i]:ends[i]]`` for all i at once."""
    p1, p2, p3, p4, p5 = XXH64_PRIMES
    padded = np.append(buffer, np.zeros(8, np.uint8))
    eights = np.ndarray(len(buffer) + 1, "<u8", padded, strides=(1,))
    fours = np.ndarray(len(buffer) + 1, "<u4", padded, strides=(1,))
    size, at = (ends - starts).astype(np.uint64), starts.copy()
    seed = np.uint64(seed)
    code = np.full(len(starts), seed + p5)
    long = np.flatnonzero(size >= 32)
    if len(long):
        lanes = [np.full(len(long), x) for x in (seed + p1 + p2, seed + p2, seed, seed - p1)]
        open_ = np.arange(len(long))
        while len(open_):
            rows = long[open_]
            for k in range(4):
                lanes[k][open_] = _turn(lanes[k][open_] + eights[at[rows] + 8 * k] * p2, 31) * p1
            at[rows] += 32
            open_ = open_[ends[rows] - at[rows] >= 32]
        total = sum(_turn(v, r) for v, r in zip(lanes, (1, 7, 12, 18)))
        for v in lanes:
            total = (total ^ _turn(v * p2, 31) * p1) * p1 + p4
        code[long] = total
    code += size
    for _ in range(3):
        rows = np.flatnonzero(ends - at >= 8)
        code[rows] = _turn(code[rows] ^ _turn(eights[at[rows]] * p2, 31) * p1, 27) * p1 + p4
        at[rows] += 8
    rows = np.flatnonzero(ends - at >= 4)
    code[rows] = _turn(code[rows] ^ fours[at[rows]].astype(np.uint64) * p1, 23) * p2 + p3
    at[rows] += 4
    for _ in range(3):
        rows = np.flatnonzero(ends > at)
        code[rows] = _turn(code[rows] ^ buffer[at[rows]].astype(np.uint64) * p5, 11) * p1
        at[rows] += 1
    code = (code ^ (code >> np.uint64(33))) * p2
    code = (code ^ (code >> np.uint64(29))) * p3
    return code ^ (code >> np.uint64(32))


def fingerprints_of(texts: pd.Series, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of every text; that of a text without words is zero."""
    spaced = [b" ".join(t.encode().lower().split()) if isinstance(t, str) else b"" for t in texts]
    result = np.zeros(len(spaced), np.uint64)
    for words in split_words(spaced, SPACES):
        counts = np.diff(words.bounds)
        shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
        owner = np.repeat(np.arange(len(counts)), shingles)
        first = words.bounds[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
        last = np.minimum(first + shingle, words.bounds[owner + 1]) - 1
        codes = hash_spans(words.buffer, words.starts[first], words.ends[last])
        bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = np.flatnonzero(shingles)
        if len(full):
            at = (np.cumsum(shingles) - shingles)[full]
            ones = np.add.reduceat(bits, at, axis=0, dtype=np.int32)
            result[words.first + full] = np.packbits(2 * ones > shingles[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's bits as a signed integer) for every row."""
    ship_package(documents.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series(fingerprints_of(text, shingle).view(np.int64))

    return documents.select("doc_id", fingerprint("text").alias("print"))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def build_top(sample: np.ndarray, half: np.uint64, shards: int = SHARDS) -> list[tuple[np.uint64, int]]:
    """The top of a half's tree as a heap of (vantage point, border): node i has children 2i+1 and 2i+2."""
    nodes: list[tuple[np.uint64, int]] = []
    level = [sample]
    while len(nodes) < shards - 1:
        below = []
        for points in level:
            vantage = points[len(points) // 2] if len(points) else np.uint64(0)
            far = distance(points & half, vantage & half)
            border = int(np.median(far)) if len(far) else 16
            if len(far) and border == far.max() and border > 0:
                border -= 1
            nodes.append((vantage, border))
            below += [points[far <= border], points[far > border]]
        level = below
    return nodes


def deal(points: np.ndarray, half: np.uint64, nodes: list[tuple[np.uint64, int]], radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, positions, whether it is their own) for the shards that a point's surroundings reach."""
    stack = [(0, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, at, own = stack.pop()
        if not len(at):
            continue
        if node >= len(nodes):
            yield node - len(nodes), at, own
            continue
        vantage, border = nodes[node]
        far = distance(points[at] & half, vantage & half).astype(int)
        near, beyond = far - radius <= border, far + radius > border
        stack.append((2 * node + 1, at[near], own[near] & (far[near] <= border)))
        stack.append((2 * node + 2, at[beyond], own[beyond] & (far[beyond] > border)))


def _leaf_links(homes: np.ndarray, visitors: np.ndarray, points: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect what lies within ``max_bits`` between a few homes and many visitors."""
    found = []
    for at in range(0, len(homes), LEAF):
        some = homes[at : at + LEAF]
        near = distance(points[some][:, None], points[visitors][None, :]) <= max_bits
        near &= some[:, None] != visitors[None, :]
        met = np.flatnonzero(near.any(axis=0))
        if len(met):
            near = near[:, met]
            joined = (near.astype(np.float32) @ near.T.astype(np.float32) > 0) | np.eye(len(some), dtype=bool)
            for _ in range(6):  # paths of up to 64 steps between at most 48 homes
                joined = joined.astype(np.float32) @ joined.astype(np.float32) > 0
            roots = joined.argmax(axis=1)
            found.append(np.stack([visitors[met], some[roots[near.argmax(axis=0)]]]))
            found.append(np.stack([some, some[roots]]))
    return np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)


def shard_links(points: np.ndarray, own: np.ndarray, half: np.uint64, max_bits: int = MAX_BITS) -> np.ndarray:
    """Positions of linked points, as few as connect all that lie within ``max_bits``.

    ``own`` marks the shard's own points; the others only visit.
    """
    found = []
    everything = np.uint64(0xFFFFFFFFFFFFFFFF)
    stack = [(np.flatnonzero(own), np.arange(len(points)), half)]
    while stack:
        homes, visitors, seen = stack.pop()
        if len(homes) <= LEAF or not len(visitors):
            found.append(_leaf_links(homes, visitors, points, max_bits))
            continue
        vantage = points[homes[len(homes) // 2]] & seen
        far = distance(points[homes] & seen, vantage).astype(int)
        border = int(np.median(far))
        border -= border == far.max()
        if border < 0:  # equal in this half, so the rest of the bits decides
            if seen == everything:
                found.append(_leaf_links(homes, visitors, points, max_bits))
            else:
                stack.append((homes, visitors, everything))
            continue
        radius = max_bits if seen == everything else max_bits // 2
        away = distance(points[visitors] & seen, vantage).astype(int)
        stack.append((homes[far <= border], visitors[away - radius <= border], seen))
        stack.append((homes[far > border], visitors[away + radius > border], seen))
    links = np.concatenate(found, axis=1)
    return np.unique(links[:, links[0] != links[1]], axis=1)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, shards: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per fingerprint: ``print`` and ``node``, the number that stands
    for it in the links. ``shards`` is a power of two; by default it grows with the number
    of fingerprints, so that a task's share does not.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the half trees find partners within three bits at most")
    spark = prints.sparkSession
    ship_package(spark)
    total = prints.count()
    shards = shards or max(SHARDS, 1 << (total // SHARD_POINTS).bit_length())
    sample = prints.select("print").where(about(SAMPLE * shards, total, "print")).toPandas()["print"].to_numpy(np.int64).view(np.uint64)
    tops = [build_top(sample, half, shards) for half in HALVES]

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["print"].to_numpy(np.int64).view(np.uint64)
            for k, half in enumerate(HALVES):
                for shard, at, own in deal(points, half, tops[k], max_bits // 2):
                    yield batch.iloc[at].assign(shard=k * shards + shard, own=own)

    def links(group: pd.DataFrame) -> pd.DataFrame:
        half = HALVES[int(group["shard"].iloc[0]) // shards]
        a, b = shard_links(group["print"].to_numpy(np.int64).view(np.uint64), group["own"].to_numpy(bool), half, max_bits)
        node = group["node"].to_numpy()
        return pd.DataFrame({"a": node[a], "b": node[b]})

    dealt = prints.select("print", "node").mapInPandas(visits, "print long, node long, shard int, own boolean")
    return dealt.groupBy("shard").applyInPandas(links, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without words
    share the fingerprint zero. Rows without an id join components but never name one; a
    fingerprint that only such rows have gets a null component.
    """
    checkpoint_dir(documents.sparkSession)
    printed = fingerprints(documents, shingle).checkpoint()
    points = printed.groupBy("print").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    components = linked_components(near_links(points, max_bits))
    named = points.join(components.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id")
    )
    return printed.join(named, F.col("print") == F.col("_print"), "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with the row of the smallest id of each component, all columns kept.

    An id stands for one document: rows that repeat it stay or go together. Rows without an
    id stay.
    """
    found = near_duplicates(documents, shingle, max_bits)
    name = unused_name(documents, "dropped")
    dropped = found.where("doc_id > component_id").select(F.col("doc_id").alias(name))
    return documents.join(dropped.hint("shuffle_hash"), documents["doc_id"] == F.col(name), "left_anti")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the near-duplicate group it belongs to."""
    return near_duplicates(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
