"""Replay of changes that the calendar join dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.operators import decode as dec
from cdcweave.operators import warehouse as wh
from cdcweave.operators.calendar import unmatched_changes
from cdcweave.plans import jobs
from cdcweave.plans.flows import REC, decode_record
from cdcweave.plans.tables import Tables
from cdcweave.session import work_dir
from cdcweave.sources.catalog import Dictionary

COMPANY = "COMPANY"


def with_company(changes: DataFrame, calendar: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add the company that a change without a calendar row belongs to, or null.

    That is its lookup key without surrounding spaces and in upper case, or else
    the CO_CODE of its own payload, provided that the calendar has the company.
    """
    decoded = decode_record(changes, dictionary.restrict(["CO_CODE"]), False)
    tidy = F.upper(F.trim("LOOKUP_KEY"))
    found = decoded.select(*changes.columns, tidy.alias("__tidy"), dec.first_cell(F.col(REC)["CO_CODE"]).alias("__own"))
    for name in ("__tidy", "__own"):
        known = calendar.select(F.col("RECID").alias(f"{name}_known")).distinct()
        found = found.join(known, F.col(name) == F.col(f"{name}_known"), "left")
    return found.select(*changes.columns, F.coalesce("__tidy_known", "__own_known").alias(COMPANY))


def replay(t: Tables, quarantine: DataFrame, table_path: str, folder: str) -> DataFrame:
    """Merge quarantined account changes that have a company into the warehouse table.

    The others are written to ``<folder>/quarantine``. A change carries its log
    position, so replaying it again leaves the table as it is. ``folder`` is a
    fresh one for each replay.
    """
    with_company(quarantine, t.calendar(), t.table_dictionary(jobs.ACCOUNT)).write.parquet(f"{folder}/examined")
    examined = t.spark.read.parquet(f"{folder}/examined")
    examined.where(F.col(COMPANY).isNull()).drop(COMPANY).write.parquet(f"{folder}/quarantine")
    recovered = examined.where(F.col(COMPANY).isNotNull()).withColumn("LOOKUP_KEY", F.col(COMPANY)).drop(COMPANY)
    rows = jobs.warehouse_rows_on(t, "ACCOUNT", recovered, t.calendar())
    return wh.merge_into_table(rows, table_path, f"{folder}/staging", wh.SINGLE_KEY)


def quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account warehouse table after the changes that found no calendar row were replayed into it."""
    t = Tables(spark, base_dir)
    root = work_dir(spark, "quarantine-replay")
    jobs.load_request(spark, base_dir, "ACCOUNT", table_path=f"{root}/table")
    dropped = unmatched_changes(t.changes(jobs.ACCOUNT), t.calendar())
    return replay(t, dropped, f"{root}/table", f"{root}/replay").drop(wh.POSITION)
