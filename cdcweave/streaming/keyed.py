"""Keyed publishing: a request's rows under their ROWKEY, with an offset that orders each key.

The published folder plays the part of a keyed topic. Offsets of a key rise with
the micro-batch, and within one in commit order, so a later job can put a key's
rows in order however its own micro-batches cut them. A replayed micro-batch
gives the same offsets again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cdcweave.operators.ordered import DEFAULT_SPLIT, HotKeySplit, with_neighbours
from cdcweave.plans import jobs
from cdcweave.plans.tables import Tables
from cdcweave.sources.changes import stream_changes
from cdcweave.sources.sinks import overwrite_partitions
from cdcweave.streaming.jobs import BATCH, StreamFolders, calendar_snapshot, run_stream

OFFSET = "KEY_OFFSET"
PARTITION = "KEY_PARTITION"
# Partitions of a published stream; a key always has the same one.
PARTITIONS = 3
# Offsets that one micro-batch can give to a key.
BATCH_OFFSETS = 1 << 40


def key_partition(key: Column, partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def with_offsets(rows: DataFrame, batch_id: int, split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Add ``KEY_OFFSET``; a very hot key is put in order by many tasks."""
    placed = with_neighbours(rows, ["ROWKEY"], ["COMMIT_SCN", "COMMIT_TS", "POS", "REPLICAT_TS"], "COMMIT_SCN", [], split)
    return placed.select(*rows.columns, (F.col("__seq") + F.lit(batch_id * BATCH_OFFSETS)).cast("long").alias(OFFSET))


def start_keyed_stream(spark: SparkSession, base_dir: str, proc_name: str, folders: StreamFolders, source: str | None = None,
                       partitions: int = PARTITIONS, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Publish the sink rows of a request for every arriving change, keyed by ROWKEY."""
    t = Tables(spark, base_dir)
    table = t.request(proc_name).source_table
    stream = stream_changes(spark, source or t.path(table), t.is_binary(table), max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = jobs.request_sink_on(t, proc_name, batch, calendar_snapshot(spark, base_dir, folders, batch_id))
        keyed = with_offsets(rows, batch_id).withColumn(PARTITION, key_partition(F.col("ROWKEY"), partitions))
        overwrite_partitions(keyed.withColumn(BATCH, F.lit(batch_id)), folders.output, PARTITION, BATCH)

    return run_stream(stream.writeStream.foreachBatch(per_batch), folders.checkpoint, available_now)


def published_schema(row_schema: StructType) -> StructType:
    return StructType([*row_schema.fields, StructField(OFFSET, LongType())])


def stream_published(spark: SparkSession, folders: StreamFolders, row_schema: StructType,
                     partition: int | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Published rows as a stream for a later job: of all keys, or of one partition's."""
    schema = published_schema(row_schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = folders.output if partition is None else f"{folders.output}/{PARTITION}={partition}"
    return reader.parquet(path).select(*schema.fieldNames())
