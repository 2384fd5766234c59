"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcweave.llm.scratch import checkpointed


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at its least neighbour.

    The least neighbour comes from an aggregation, combined before the shuffle,
    so a node with very many neighbours is no burden to one task.
    """
    ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ways = ways if larger else ways.where("a > b")
    least = ways.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = ways.join(least, "a")
    moved = joined.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge to another one.

    ``edges`` has two long columns ``a`` and ``b``; repeated, reversed and null
    edges and loops do no harm. The component is its smallest node. Alternating
    star steps shrink every component to a star within a few rounds, whatever
    its shape.
    """
    current = checkpointed(edges.select("a", "b").where("a <> b").distinct())
    mark = None
    while True:
        current = checkpointed(_star(_star(current, larger=True), larger=False))
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = now
