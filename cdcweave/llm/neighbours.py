"""The next row of each document in doc_id order, without one global sort of the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcweave.llm.scratch import checkpointed


def next_ids(docs: DataFrame) -> DataFrame:
    """``doc_id, next_id``: each id's successor in ascending order; the last one's is the first.

    Only ids are sorted, range by range. The ends of the ranges are joined over
    a table with one row per range.
    """
    ordered = docs.select("doc_id").where(F.col("doc_id").isNotNull()).distinct().orderBy("doc_id")
    ranged = checkpointed(ordered.select("doc_id", F.shiftright(F.monotonically_increasing_id(), 33).alias("range")))
    starts = ranged.groupBy("range").agg(F.min("doc_id").alias("start"))
    by_range = Window.orderBy("range")
    after = starts.select("range", F.coalesce(
        F.lead("start").over(by_range),
        F.min("start").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"))
    inside = Window.partitionBy("range").orderBy("doc_id")
    return (ranged.withColumn("lead", F.lead("doc_id").over(inside)).join(after, "range")
            .select("doc_id", F.coalesce("lead", "after").alias("next_id")))
