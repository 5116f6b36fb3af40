"""Prefix trie of conversations: which of them begin alike, and what sharing would save.

A node is a distinct beginning of ``depth`` turns. It is known by running sums of its turns'
hashes, each taken with the turn's place, so nodes come from one sum over every conversation
in order, and a very long conversation can lie in many tasks.

Totals over subtrees are rolled up in bands of ``BAND`` depths. Every node adds its values to
its ancestors within its band only. The tops of all bands form a smaller trie, which is
rolled up in the same way, and the finished total of each top is then added to its ancestors
in the band above. So a node makes at most ``BAND`` rows a level, and the levels grow with
the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.tables import checkpoint_dir, ship_package

BAND = 16
#: Conversation ids whose list is made in one piece, before pieces are hashed in order.
IDS_PER_PIECE = 4096
#: Characters of a text that order turns of the same number; a hash orders those alike so far.
ORDERING_CHARS = 64

_LOW_BITS = 33
_NODE = ["depth", "a", "b"]
_VALUES = ["n_leaves", "saved_tokens"]


def _running(rows: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Replace each column of ``sums`` by its running sum within the conversation.

    ``rows`` are dealt by ranges of conversations, with part and place in ``_at``. Only the
    first and last conversation of a part can lie in others too; what earlier parts hold of
    these is a table of two rows a part.
    """
    part = F.shiftright("_at", _LOW_BITS)
    rows = rows.withColumn("_part", part)
    edges = rows.groupBy("_part").agg(F.min("conv_id").alias("lo"), F.max("conv_id").alias("hi"))
    edges = edges.select(F.explode(F.array("lo", "hi")).alias("conv_id")).distinct()
    held = rows.join(F.broadcast(edges), "conv_id").groupBy("conv_id", "_part").agg(*[F.sum(c).alias(c) for c in sums])
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("conv_id", "_part", *[F.sum(c).over(earlier).alias(f"_{c}") for c in sums])
    here = Window.partitionBy("_part", "conv_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumns({c: F.sum(c).over(here) for c in sums})
    joined = local.join(F.broadcast(held), ["_part", "conv_id"], "left")
    return joined.withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in sums}).drop("_part", *[f"_{c}" for c in sums])


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, parent_a, parent_b, words``: the node of every turn of every conversation."""
    checkpoint_dir(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(ORDERING_CHARS)).alias("start"),
        F.xxhash64(role, text).alias("code"),
        F.xxhash64(F.lit(1), text, role).alias("code2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        F.monotonically_increasing_id().alias("_row"),
    )
    order = ["conv_id", "turn", "role", "start", "code", "_row"]
    dealt = rows.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.select("conv_id", "code", "code2", "words", F.monotonically_increasing_id().alias("_at"), F.lit(1).cast("long").alias("depth")).checkpoint()
    placed = _running(dealt, ["depth"])
    # Sums of halves of the hashes cannot overflow.
    halves = {}
    for i, code in enumerate(("code", "code2")):
        turn = F.xxhash64(code, "depth")
        halves |= {f"s{2 * i}": turn.bitwiseAND(0xFFFFFFFF), f"s{2 * i + 1}": F.shiftrightunsigned(turn, 32)}
    own = placed.select("conv_id", "depth", "words", "_at", *[c.alias(name) for name, c in halves.items()], *[c.alias(f"own_{name}") for name, c in halves.items()]).checkpoint()
    summed = _running(own, list(halves))

    def node(sums: Sequence[Column], name: str) -> list[Column]:
        return [F.xxhash64(*sums).alias(f"{name}a"), F.xxhash64(F.lit(1), *sums).alias(f"{name}b")]

    here = [F.col(s) for s in halves]
    return summed.select("conv_id", "depth", *node(here, ""), *node([F.col(s) - F.col(f"own_{s}") for s in halves], "parent_"), "words")


def _lifted(values: DataFrame, places: DataFrame, depths: Column) -> DataFrame:
    """Sum values over the nodes at ``depths`` on the way from each of their nodes to the root.

    A node's ancestors are the places of any conversation that goes through it.
    """
    rows = values.select("conv_id", F.explode(depths).alias("depth"), *_VALUES).join(places, ["conv_id", "depth"])
    return rows.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _VALUES])


def subtree_totals(nodes: DataFrame, places: DataFrame, band: int = BAND) -> DataFrame:
    """Sums of ``n_leaves`` and ``saved_tokens`` over every node's subtree, itself included.

    ``nodes``: one row per node with one of its conversations; ``places``: the node of each
    conversation at each depth.
    """
    depth = F.col("depth")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    step, bands, values = 1, [], nodes
    while True:
        top = depth - depth % (step * band)
        total = _lifted(values, places, F.sequence(top, depth, F.lit(step).cast("long"))).checkpoint()
        if deepest < step * band:
            break
        bands.append((step, total))
        step *= band
        values = total.where(depth % step == 0)
    for step, own in reversed(bands):
        above = F.sequence(depth - step * band, depth - step, F.lit(step).cast("long"))
        below = _lifted(total.where(depth >= step * band), places, above)
        total = own.unionByName(below).groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _VALUES]).checkpoint()
    return total


def _hash_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's id list, whose pieces come in order; one list is never held whole."""
    node, state = None, None
    for batch in batches:
        done = []
        for *at, ids in batch[[*_NODE, "ids"]].itertuples(index=False, name=None):
            if at == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = at, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=[*_NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` holds ``conv_id`` (an integer), ``turn, role, text``. Turns are ordered by
    ``turn``, missing numbers first, then by role and text. A null role or text is an empty
    one, repeated rows are repeated turns, and rows without a ``conv_id`` are left out.
    ``conversations`` may list ids (``conv_id``) that have no turn; they end at the root.
    Without any conversation there are no nodes.

    ``conv_id``: the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``, the
    conversations that begin so; ``n_children``; over the subtree with its top ``n_leaves``
    and ``saved_tokens``, the words of last turns that need not be stored again for further
    members; ``ends_sha256``, of the ids of the conversations that end here.
    """
    ship_package(turns.sparkSession)
    places = beginnings(turns)
    if conversations is None:
        conversations = turns
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    root = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "parent_a", "parent_b")]
    # The parent of a first turn is the node without turns.
    first = F.col("depth") == 1
    places = places.withColumns({c: F.when(first, 0).otherwise(F.col(c)) for c in ("parent_a", "parent_b")})
    places = places.unionByName(ids.select("conv_id", *root, F.lit(0).alias("words"))).checkpoint()

    nodes = places.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("parent_a", "parent_b", "words")]
    ).checkpoint()
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
    nodes = nodes.join(children.agg(F.count(F.lit(1)).alias("n_children")), _NODE, "left").fillna(0, "n_children").checkpoint()
    own = nodes.select(*_NODE, "conv_id", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(own, places.select("conv_id", *_NODE), band).drop("conv_id")

    ends = places.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("n")).select("conv_id", "n.*")
    pieces = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select(*_NODE, "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    hashed = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").mapInPandas(_hash_lists, "depth long, a long, b long, ends_sha256 string")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, _NODE)
        .join(hashed, _NODE, "left")
        .join(parents, ["depth", "parent_a", "parent_b"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
