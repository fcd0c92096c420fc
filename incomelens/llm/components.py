"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the node's lowest neighbour."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    lowest = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root"))
    return (both.join(lowest, "hi").where("lo > hi")
            .select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct())


def _to_root(edges: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    lowest = edges.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = (edges.join(lowest, "hi").where("lo > root")
             .select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
    return moved.unionByName(lowest.select("hi", F.col("root").alias("lo"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The distributed union-find: ``node, component`` for every node with an edge.

    ``component`` is the smallest node that the edges reach.  Two steps
    alternate until nothing changes: all higher neighbours of a node move to
    its lowest one, then every node moves to its lowest neighbour.  The rows
    stay as many as the edges, the rounds grow with the logarithm of the
    longest path, and each round is checkpointed in the shared folder.  Edges
    with a null end and loops are ignored; no edges give an empty table.
    """
    current = (edges.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
               .distinct().checkpoint())
    before = _summary(current)
    while before[0]:
        current = _to_root(_to_lowest(current)).checkpoint()
        after = _summary(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
