"""Warehouse tables: row shapes, key rules, upserts and partition-scoped merges.

A warehouse table is keyed by ``(RECID, BANKING_DATE)``, plus ``(V_M, V_S)``
for exploded requests, and stored as parquet partitioned by ``BANKING_DATE``.
The winner per key is the highest commit SCN, then the latest commit time,
then the highest log position, then the earliest replication time.  It is a
``max_by`` aggregation: commutative and idempotent, so input order and
replays do not change the result, and Spark pre-aggregates on the map side
so a hot key is reduced before the shuffle.

Merging a batch into an existing table reads only the banking-date
partitions the batch touches, computes their winners, stages them under the
work folder and overwrites just those partitions.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from cdcweave.operators.envelope import clock_ntz
from cdcweave.sources.sinks import overwrite_partitions

SINGLE_KEY = ("RECID", "BANKING_DATE")
MULTI_KEY = ("RECID", "BANKING_DATE", "V_M", "V_S")
AUDIT_TAIL = ("COMMIT_SCN", "COMMIT_ACTION", "COMMIT_TS", "REPLICAT_TS", "STREAM_TS",
              "TIME_UPDATE", "BANKING_DATE")
MULTI_AUDIT_TAIL = ("COMMIT_SCN", "COMMIT_ACTION", "FLAG_STATUS", "COMMIT_TS", "REPLICAT_TS",
                    "STREAM_TS", "TIME_UPDATE", "BANKING_DATE")
# Log position of the winning change, stored beside the table's columns so
# that later merges can apply the same tie-break.
POSITION = "LOAD_POS"
# A fixed instant after any replication time, for the earliest-replication tie-break.
_LATEST = "9999-12-31 00:00:00"
# Column length limits of the warehouse table.
RECID_MAX_LENGTH = 200
TEXT_MAX_LENGTH = 255


def warehouse_single(sink: DataFrame, field_names: Sequence[str], load_clock: Column) -> DataFrame:
    """Single-value table shape: RECID, fields, audit columns, BANKING_DATE."""
    cols = ["RECID", *field_names]
    return sink.withColumn("TIME_UPDATE", clock_ntz(load_clock)) \
               .select(*cols, *AUDIT_TAIL, F.col("POS").alias(POSITION))


def warehouse_multi(sink: DataFrame, field_names: Sequence[str], load_clock: Column) -> DataFrame:
    """Multi-value table shape: RECID, V_M, V_S, fields, audit columns with status."""
    cols = ["RECID", "V_M", "V_S", *field_names]
    return sink.withColumn("TIME_UPDATE", clock_ntz(load_clock)) \
               .select(*cols, *MULTI_AUDIT_TAIL, F.col("POS").alias(POSITION))


def winner_order(position: str = POSITION) -> Column:
    """Larger is newer: SCN, commit time, position, then earlier replication time."""
    # Microseconds from the replication time to a fixed instant: larger means earlier.
    earlier = F.timestamp_diff("MICROSECOND", F.col("REPLICAT_TS"), F.lit(_LATEST).cast("timestamp_ntz"))
    return F.struct(F.col("COMMIT_SCN"), F.col("COMMIT_TS"), F.col(position),
                    earlier.alias("__earlier_replication"))


def keyed_upsert(rows: DataFrame, key: Sequence[str], position: str = POSITION) -> DataFrame:
    """One row per key: the newest change by the winner order."""
    cols = rows.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (rows.groupBy(*[F.col(k) for k in key])
                .agg(F.max_by(packed, winner_order(position)).alias("__row"))
                .select(*[F.col("__row")[c].alias(c) for c in cols]))


def constraint_violations(rows: DataFrame, key: Sequence[str] = MULTI_KEY) -> DataFrame:
    """Rows the table would refuse, one row per key value and reason.

    Reasons: NULL_KEY, RECID_TOO_LONG, ACTION_TOO_LONG, FLAG_TOO_LONG and
    DUPLICATE_KEY; ROW_COUNT is the number of input rows concerned.
    """
    has_flag = "FLAG_STATUS" in rows.columns
    null_key = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum(null_key.cast("long")).alias("null_key"),
            F.sum((F.length("RECID") > RECID_MAX_LENGTH).cast("long")).alias("recid_long"),
            F.sum((F.length("COMMIT_ACTION") > TEXT_MAX_LENGTH).cast("long")).alias("action_long")]
    if has_flag:
        aggs.append(F.sum((F.length("FLAG_STATUS") > TEXT_MAX_LENGTH).cast("long")).alias("flag_long"))
    grouped = rows.groupBy(*key).agg(*aggs)
    reasons = [F.struct(F.lit("NULL_KEY").alias("REASON"), F.col("null_key").alias("ROW_COUNT")),
               F.struct(F.lit("RECID_TOO_LONG").alias("REASON"), F.col("recid_long").alias("ROW_COUNT")),
               F.struct(F.lit("ACTION_TOO_LONG").alias("REASON"), F.col("action_long").alias("ROW_COUNT")),
               F.struct(F.lit("DUPLICATE_KEY").alias("REASON"),
                        F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0)).alias("ROW_COUNT"))]
    if has_flag:
        reasons.insert(3, F.struct(F.lit("FLAG_TOO_LONG").alias("REASON"),
                                   F.col("flag_long").alias("ROW_COUNT")))
    out = grouped.select(*key, F.inline(F.array(*reasons)))
    return out.filter(F.col("ROW_COUNT") > 0).select(*key, "REASON", F.col("ROW_COUNT").cast("bigint"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def completed(spark: SparkSession, path: str) -> bool:
    """Whether a whole write to ``path`` ended and left its success marker."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def completed_parts(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` that whole writes have left."""
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "*/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    return [file.getPath().getParent().getName() for file in found or []]


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a warehouse table back with its own column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def merge_into_table(rows: DataFrame, path: str, staging: str, key: Sequence[str],
                     partition: str = "BANKING_DATE") -> DataFrame:
    """Upsert ``rows`` into the parquet table at ``path``.

    Only the partitions holding a key of ``rows`` are read, recomputed and
    rewritten; other partitions keep their files.  Winners are staged under
    ``staging`` first, so the table is never read and overwritten by one job,
    and a merge interrupted while rewriting the table is finished from the
    staged winners when it runs again with the same staging folder.  Running
    the same merge again leaves the table as it is.
    """
    spark = rows.sparkSession
    schema = rows.schema
    # No repartition by date before writing: one date can hold most rows, so
    # every task writes its own files for the dates it holds.
    if not table_exists(spark, path):
        overwrite_partitions(keyed_upsert(rows, key), path, partition)
        return read_table(spark, path, schema)
    # Winners that an interrupted attempt of this merge staged completely are
    # used again; the rerun only finishes rewriting the table from them.
    if not completed(spark, staging):
        # A batch touches few dates; named in the filter, they prune the table's partitions.
        dates = [r[0] for r in rows.select(partition).distinct().collect()]
        touched = F.col(partition).isin([d for d in dates if d is not None])
        if None in dates:
            touched = touched | F.col(partition).isNull()
        existing = read_table(spark, path, schema).filter(touched)
        keyed_upsert(existing.unionByName(rows), key).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy(partition).parquet(staging)
    staged = read_table(spark, staging, schema)
    overwrite_partitions(staged, path, partition)
    return read_table(spark, path, schema)
