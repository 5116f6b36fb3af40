"""Connected components of large graphs with alternating star operations.

Links between numbered nodes are rewritten until every component is a star around its
smallest node. Two rewrites alternate: each node first hands its larger neighbours to its
smallest neighbour, then its smaller neighbours and itself. Both keep components as they
are and never add links, and long chains shorten by a constant factor each time.

The smallest neighbours are written to the shared checkpoint folder before they are joined
back to the links, so both sides of the join are plain tables and adaptive execution can
split a node that a large share of all links meets in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.row_index import with_row_index
from sluice.tables import checkpoint_dir


def linked_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (``a``, ``b``: integers).

    ``component`` is the smallest node reachable. A link from a node to itself or with a
    null end is ignored, so a node that has no other link is not in the result.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.min("a")).alias("m")).checkpoint()
        larger = both.join(smallest, F.col("a") == F.col("n")).where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = larger.distinct().checkpoint()
        smallest = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).checkpoint()
        smaller = links.join(smallest, F.col("a") == F.col("n")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.union(smallest).distinct().checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)`` for every node of ``nodes``; ``edges`` holds ``(node, key)``.

    Nodes that share a key are connected. ``component`` is the smallest node (in the
    column's sort order) of the node's component; a node without keys is its own. A key
    shared by many nodes costs one link per node rather than one per pair. Nodes are
    numbered in sort order first, so the rounds work on integers.
    """
    checkpoint_dir(nodes.sparkSession)
    numbered = with_row_index(nodes.select(F.col(node).alias("v")).where("v is not null").distinct(), [F.col("v")], name="i").checkpoint()
    keyed = edges.select(F.col(node).alias("v"), F.col(key).alias("k")).where("k is not null").distinct().join(numbered, "v").select("i", "k").checkpoint()
    first = keyed.groupBy("k").agg(F.min("i").alias("first")).checkpoint()
    components = linked_components(keyed.join(first, "k").select(F.col("i").alias("a"), F.col("first").alias("b")))
    named = numbered.join(components, F.col("i") == F.col("node"), "left").select("v", F.coalesce("component", "i").alias("c"))
    names = numbered.select(F.col("i").alias("c"), F.col("v").alias("component"))
    return named.join(names, "c").select(F.col("v").alias(node), "component")
