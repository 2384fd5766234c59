"""Groups of connected nodes, by steps that shrink every group to a star.

In one step each node sends its larger neighbours to the least node it knows,
in the next its smaller ones. A chain so loses a good part of its length in
every pair of steps, and a node with very many neighbours costs only a map-side
minimum. Each pair of steps is cut off by a checkpoint in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcweave.session import checkpoint_root


def _known_least(links: DataFrame) -> DataFrame:
    """Each node ``a`` of the links with the least of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_known_least(both), "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Takes links whose ``a`` is the larger node, and returns such links."""
    least = _known_least(links)
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node linked to another one; a group is named by its least node.

    ``links`` has two columns ``a`` and ``b`` of one type. Direction, repeats,
    loops and nulls do not matter.
    """
    checkpoint_root(links.sparkSession)
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        current = _smaller_to_least(_larger_to_least(current)).checkpoint()
        # A star's links stay the same, so equal sums mean that all groups are stars.
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    members = current.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return members.unionByName(members.select(F.col("group").alias("node"), "group").distinct())
