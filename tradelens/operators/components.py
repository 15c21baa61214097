"""Connected components of an undirected graph held as a table of edges.

Alternating large-star / small-star contraction (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): every round points each node's
neighbours at the least node it can see, so components collapse into stars
around their least node in a logarithmic number of rounds, and the edge set
never grows.

Each node's least neighbour comes from an aggregate with partial aggregation
and is checkpointed before it is joined back to the edges. Spark can then split
the join at a node of very high degree, such as the centre of a large star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.session import checkpointed


def both_ways(edges: DataFrame) -> DataFrame:
    """Undirected edges (a < b) as directed (u, v) pairs in both directions."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def undirected(pairs: DataFrame) -> DataFrame:
    """Distinct undirected edges (a < b) from directed (u, v) pairs, self-loops dropped."""
    return pairs.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the least node of u's closed neighbourhood."""
    pairs = both_ways(edges)
    least = checkpointed(pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return undirected(pairs.where(F.col("v") > F.col("u")).join(least, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    pairs = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    least = checkpointed(pairs.groupBy("u").agg(F.min("v").alias("m")))
    return undirected(pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        least.select("u", F.col("m").alias("v"))))


def _digest(edges: DataFrame) -> tuple:
    """Row count and order-free hash of the edges, to see whether a round changed them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node with an edge; label is the least node of its component.

    ``edges`` holds distinct pairs a < b of any orderable type. Rounds repeat
    until one changes nothing.
    """
    current = checkpointed(edges)
    before, after = None, _digest(current)
    while before != after:
        current = checkpointed(_small_star(checkpointed(_large_star(current))))
        before, after = after, _digest(current)
    # Settled components are stars: every edge joins the centre a to a member b.
    members = current.select(F.col("b").alias("node"), F.col("a").alias("label"))
    centres = current.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    return members.unionByName(centres)
