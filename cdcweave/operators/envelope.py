"""Envelope projections: mapped-stage names, audit columns and the job clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcweave.functions.convert import ENVELOPE_TS_FORMAT, commit_scn, envelope_time

# Mapped-stage envelope, in order.  REP_TS is the source's send time.
MAPPED_COLUMNS = ("ROWKEY", "LOOKUP_KEY", "RECID", "OP_TS", "REP_TS", "TABLE_NAME",
                  "COMMIT_SCN", "COMMIT_ACTION")
# Envelope of a sink row, before the field columns.
SINK_ENVELOPE = ("ROWKEY", "LOOKUP_KEY", "RECID", "OP_TS", "REP_TS", "CURRENT_TS",
                 "COMMIT_TS", "REPLICAT_TS", "STREAM_TS", "TABLE_NAME", "COMMIT_SCN",
                 "COMMIT_ACTION", "POS")


def normalize_envelope(df: DataFrame, keep: tuple[str, ...] = ("XMLRECORD",)) -> DataFrame:
    """Rename envelope columns to the mapped-stage names; drop POS and XID
    unless asked to keep them.  Nothing is trimmed, re-cased or parsed."""
    cols = [F.col("ROWKEY"), F.col("LOOKUP_KEY"), F.col("RECID"), F.col("OP_TS"),
            F.col("CURRENT_TS").alias("REP_TS"), F.col("TABLE").alias("TABLE_NAME"),
            F.col("SCN").alias("COMMIT_SCN"), F.col("OP_TYPE").alias("COMMIT_ACTION")]
    return df.select(*cols, *[F.col(k) for k in keep])


def clock_column(clock: dt.datetime | Column | None = None) -> Column:
    """The job clock: a fixed instant when given, else the query's current time.

    ``current_timestamp()`` is fixed per query (per micro-batch in streams),
    so every row of one batch carries the same clock.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock
    return F.lit(clock.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def clock_text(clock: Column) -> Column:
    return F.date_format(clock, ENVELOPE_TS_FORMAT)


def clock_ntz(clock: Column) -> Column:
    return clock.cast("timestamp_ntz")


def audit_columns(rep_ts: Column, op_ts: Column, scn: Column) -> dict[str, Column]:
    """Commit time, replication time and numeric commit sequence number."""
    return {
        "COMMIT_TS": envelope_time(op_ts),
        "REPLICAT_TS": envelope_time(rep_ts),
        "COMMIT_SCN": commit_scn(scn),
    }


def with_sink_envelope(df: DataFrame, clock: Column) -> DataFrame:
    """From raw envelope columns, add the sink envelope (keeping the raw ones).

    Expects ROWKEY, LOOKUP_KEY, RECID, TABLE, SCN, OP_TYPE, OP_TS, CURRENT_TS
    and POS; adds REP_TS, the stage clock CURRENT_TS, COMMIT_TS, REPLICAT_TS,
    STREAM_TS, TABLE_NAME, COMMIT_SCN and COMMIT_ACTION.
    """
    audit = audit_columns(F.col("CURRENT_TS"), F.col("OP_TS"), F.col("SCN"))
    return (df.withColumn("REP_TS", F.col("CURRENT_TS"))
              .withColumn("COMMIT_TS", audit["COMMIT_TS"])
              .withColumn("REPLICAT_TS", audit["REPLICAT_TS"])
              .withColumn("COMMIT_SCN", audit["COMMIT_SCN"])
              .withColumn("TABLE_NAME", F.col("TABLE"))
              .withColumn("COMMIT_ACTION", F.col("OP_TYPE"))
              .withColumn("CURRENT_TS", clock_text(clock))
              .withColumn("STREAM_TS", clock_ntz(clock)))
