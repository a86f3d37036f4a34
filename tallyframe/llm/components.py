"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes of the edges ``a``, ``b``.

    In each round every node joins its smallest neighbour, chains of such steps are shortened,
    and the graph shrinks to the nodes that others joined.  Neighbours are reduced to their
    minimum before the shuffle, so a node with very many edges is no burden.
    """
    edges = checkpointed(edges.select(F.col("a").cast("long"), F.col("b").cast("long")))
    found = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(F.least("a", F.min("b")).alias("b")).toDF("node", "component")
        joined = checkpointed(joined)
        for _ in range(2):
            joined = follow(joined, joined)
        joined = checkpointed(joined)
        found = joined if found is None else follow(found, joined)
        ends = edges.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
        edges = checkpointed(ends.where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
        if edges.isEmpty():
            return found
        found = checkpointed(found)


def follow(labels: DataFrame, steps: DataFrame) -> DataFrame:
    """Replace each component by the one that ``steps`` leads to from it."""
    further = steps.toDF("component", "next")
    return labels.join(further, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
