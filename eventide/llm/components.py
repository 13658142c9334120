"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved


def _to_least(links: DataFrame) -> DataFrame:
    """Point every node at the least node among itself and its neighbours.

    ``links`` has rows (node, other).  The least neighbour is a combining
    aggregate and comes back by a join, so a node with very many neighbours is
    never gathered in one task."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return links.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_to_least(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")))


def _small_star(edges: DataFrame) -> DataFrame:
    near = _to_least(edges)
    return (near.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(near.select("node", F.col("least").alias("other"))))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) for every node with a link to another node;
    ``component`` is the least node reachable.  Nodes are numbers or strings.

    Alternates large-star and small-star steps, which turn each component into a
    star around its least node in a number of rounds that grows with the
    logarithm of the component's size.  Each round is written to the shared
    folder.  Self links and null ends are ignored; no links give no rows."""
    # Filtered first: the links' own columns may be called "node" or "other" too.
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    before = None
    while True:
        edges = saved(edges, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")),
                        F.sum(F.xxhash64("node", "other") % 1_000_003)).first()
        if now == before or not now[0]:
            return edges.select("node", F.col("other").alias("component"))
        before = now
        edges = _small_star(_large_star(edges)).where("node > other").distinct()
