"""Change history: delivery de-duplication, commit order and latest versions.

A change is identified by its log position ``POS``.  Copies of one change
(exact repeats or redeliveries with a later send time) collapse to the first
delivery.  A record's changes are ordered by numeric SCN, then commit time
(null first), then POS.  The latest change per record is an aggregation, not
a window, so Spark combines partial results before the shuffle and a hot
record never gathers in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcweave.functions.convert import commit_scn, envelope_time


def delivery_order(current_ts: str = "CURRENT_TS") -> Column:
    """Earliest send time first (as a time; unreadable text last, then as text)."""
    ts = envelope_time(F.col(current_ts))
    return F.struct(ts.isNull().alias("bad"), ts.alias("ts"), F.col(current_ts).alias("text"))


def dedupe_deliveries(df: DataFrame, key: str = "POS", current_ts: str = "CURRENT_TS") -> DataFrame:
    """One row per change: the delivery with the earliest send time, unchanged."""
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.min_by(row, delivery_order(current_ts)).alias("__row"))
              .select(*[F.col("__row")[c].alias(c) for c in cols]))


def with_order_columns(df: DataFrame, scn: str = "SCN", op_ts: str = "OP_TS") -> DataFrame:
    """Add COMMIT_SCN (numeric) and COMMIT_TS (parsed) for ordering."""
    return df.withColumn("COMMIT_SCN", commit_scn(F.col(scn))) \
             .withColumn("COMMIT_TS", envelope_time(F.col(op_ts)))


def change_order() -> Column:
    """Commit order of a record's changes: SCN, commit time, POS (nulls first)."""
    return F.struct(F.col("COMMIT_SCN"), F.col("COMMIT_TS"), F.col("POS"))


CHANGE_ORDER_COLUMNS = ("COMMIT_SCN", "COMMIT_TS", "POS")


def latest_per_key(df: DataFrame, key: Sequence[str], order: Column | None = None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The last row per key in ``order`` (commit order by default)."""
    order = order if order is not None else change_order()
    cols = list(columns or df.columns)
    row = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*key).agg(F.max_by(row, order).alias("__row"))
              .select(*[F.col("__row")[c].alias(c) for c in cols]))
