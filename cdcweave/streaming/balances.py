"""Running balance totals that are corrected whenever an account's row is replaced.

Spark's state store holds the winning change of each account and banking date.
When a newer change wins, its balance is added to its group and the replaced one
taken from the group that it was in. A micro-batch stores the sum of these
deltas, at most one row per group, under its own id; the totals are the sums
over all micro-batches. A replayed one writes the same deltas again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import replace

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cdcweave.operators.fields import output_column_name
from cdcweave.operators.warehouse import table_exists
from cdcweave.plans import jobs
from cdcweave.plans.flows import single_sink
from cdcweave.plans.tables import Tables
from cdcweave.session import work_dir
from cdcweave.sources.changes import stream_changes
from cdcweave.sources.sinks import overwrite_partitions
from cdcweave.streaming.jobs import BATCH, StreamFolders, run_stream

# Tasks carry this module's code with them, so executors need not have it installed.
register_pickle_by_value(sys.modules[__name__])

GROUP = ("CO_CODE", "CURRENCY", "BANKING_DATE")
# Newer changes compare larger, column by column; nulls are lowest.
ORDER = ("BY_SCN", "BY_TIME", "BY_POSITION", "BY_EARLIER_SENDING")
# Amounts travel as whole cents, so that sums stay exact.
BALANCE = ("LIVE", "CO_CODE", "CURRENCY", "HAS_BALANCE", "CENTS")
STATE = ("BY_SCN long, BY_TIME long, BY_POSITION string, BY_EARLIER_SENDING long, "
         "LIVE boolean, CO_CODE string, CURRENCY string, HAS_BALANCE long, CENTS long")
DELTAS = "CO_CODE string, CURRENCY string, BANKING_DATE date, ACCOUNTS long, WITH_BALANCE long, CENTS long"
LOWEST = -(1 << 63)


def _comparable(rows: DataFrame) -> DataFrame:
    """Account rows with their place in the winner order and their balance in cents."""
    def micros(column: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(column))

    cents = (F.col("WORKING_BALANCE") * 100).cast("long")
    return rows.select(
        "RECID", "BANKING_DATE", F.coalesce("COMMIT_SCN", F.lit(LOWEST)).alias("BY_SCN"),
        F.coalesce(micros("COMMIT_TS"), F.lit(LOWEST)).alias("BY_TIME"), F.coalesce("POS", F.lit("")).alias("BY_POSITION"),
        F.coalesce(-micros("REPLICAT_TS"), F.lit(LOWEST)).alias("BY_EARLIER_SENDING"),
        (~F.col("COMMIT_ACTION").eqNullSafe("D")).alias("LIVE"), "CO_CODE", "CURRENCY",
        cents.isNotNull().cast("long").alias("HAS_BALANCE"), F.coalesce(cents, F.lit(0)).alias("CENTS"))


def replace_winner(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the newest change of an account and date; yield what that takes from and adds to groups."""
    old = state.get if state.exists else None
    new = old
    for part in parts:
        for row in part[[*ORDER, *BALANCE]].itertuples(index=False, name=None):
            row = tuple(None if value is None or value != value else value for value in row)
            if new is None or row[:len(ORDER)] > tuple(new[:len(ORDER)]):
                new = row
    if new is old:
        return
    state.update(new)
    found = []
    for sign, winner in ((-1, old), (1, new)):
        if winner is not None:
            live, company, currency, known, cents = winner[len(ORDER):]
            if live:
                found.append((company, currency, key[1], sign, sign * known, sign * cents))
    if found:
        yield pd.DataFrame(found, columns=[*GROUP, "ACCOUNTS", "WITH_BALANCE", "CENTS"])


def _balance_rows(t: Tables, changes: DataFrame) -> DataFrame:
    """Sink rows of request ACCOUNT with only the fields that totals need, so that no others are decoded."""
    req = t.request("ACCOUNT")
    fields = [s for s in req.fields if output_column_name(s) in ("CO_CODE", "CURRENCY", "WORKING_BALANCE")]
    return single_sink(changes, t.calendar(), replace(req, fields=type(req.fields)(fields)), t.dictionary(req.schema_name))


def start_balance_stream(spark: SparkSession, base_dir: str, folders: StreamFolders, source: str | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the totals current from arriving account changes, dated by the calendar as it stands."""
    t = Tables(spark, base_dir)
    changes = stream_changes(spark, source or t.path(jobs.ACCOUNT), False, max_files_per_trigger)
    rows = _comparable(_balance_rows(t, changes))
    deltas = rows.groupBy("RECID", "BANKING_DATE").applyInPandasWithState(
        replace_winner, DELTAS, STATE, "update", GroupStateTimeout.NoTimeout)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("ACCOUNTS", "WITH_BALANCE", "CENTS")])
        overwrite_partitions(summed.withColumn(BATCH, F.lit(batch_id)), folders.output, BATCH)

    return run_stream(deltas.writeStream.outputMode("update").foreachBatch(per_batch), folders.checkpoint, available_now)


def balance_totals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The totals after the last micro-batch; groups without accounts have no row."""
    deltas = (spark.read.schema(DELTAS).parquet(folders.output) if table_exists(spark, folders.output)
              else spark.createDataFrame([], DELTAS))
    amount = (F.sum("CENTS").cast("decimal(30,0)") / 100).cast("decimal(28,2)")
    return (deltas.groupBy(*GROUP).agg(F.sum("ACCOUNTS").alias("ACCOUNTS"), F.when(F.sum("WITH_BALANCE") > 0, amount)
                                       .alias("TOTAL_WORKING_BALANCE")).where("ACCOUNTS > 0"))


def balance_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Working balance per company, currency and banking date, kept from the change stream."""
    folders = StreamFolders(work_dir(spark, "stream-balances"))
    start_balance_stream(spark, base_dir, folders)
    return balance_totals(spark, folders)
