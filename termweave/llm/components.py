"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.materialize import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the edges (a, b); a component is named by its smallest node.

    Every round first links all larger neighbours of a node to its smallest one, then all smaller
    ones; what is left are stars around the smallest nodes.  Each round is checkpointed.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = checkpointed(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked_to_smallest(both).where("n > a").select(F.col("n").alias("a"), F.col("m").alias("b")).distinct()
        small = _linked_to_smallest(large)
        new = small.where("n != m").select(F.col("n").alias("a"), F.col("m").alias("b"))
        new = new.unionByName(small.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        new = checkpointed(new)
        if _digest(new) == _digest(edges):
            break
        edges = new
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge as (a, its neighbour n, the smallest m among a and all its neighbours)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.withColumnRenamed("b", "n").join(smallest, "a")
    return joined.select("a", "n", F.least("a", "m").alias("m"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
