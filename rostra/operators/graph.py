"""Connected components of a graph given as a table of edges.

Rounds of the alternating star algorithm: each node hooks its larger neighbours,
then its smaller ones, to the smallest node it knows.  Paths shorten by a constant
factor a round, so the rounds grow with the logarithm of a component's size, and the
edges never outnumber those given.  The loop ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_nodes(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node with an edge to another; ``root`` is the
    smallest node of its component.  Edges with a null end connect nothing.
    Lineage is cut with ``checkpoint()`` every round."""
    stars = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint())
    before, now = None, _fingerprint(stars)
    while now != before:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct().checkpoint())
        before, now = now, _fingerprint(stars)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """``(node, group_id)`` of a bipartite graph of distinct (node, via) edges, such as
    (course, instructor); ``group_id`` is the smallest node of the component.

    Each ``via`` value is replaced by an edge from each of its nodes to the smallest
    of them, so no pairs of nodes are formed however many share one value."""
    e = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    hubs = e.groupBy("v").agg(F.min("n").alias("hub"))
    found = connected_nodes(e.join(hubs, "v").select("n", "hub"), "n", "hub")
    return (e.select("n").distinct().join(found, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("root", "n").alias("group_id")))
