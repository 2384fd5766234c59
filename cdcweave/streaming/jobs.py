"""Structured Streaming jobs over change tables read as file streams.

Every job checkpoints its progress, so a stop and restart neither loses nor
repeats input.  Jobs whose output is more than an append of stateless rows
use ``foreachBatch`` and write each micro-batch under its batch id; a batch
replayed after a failure rewrites the same folder and leaves the result as
it was.  The calendar is re-read for every micro-batch and the snapshot used
is kept under the batch id, so a replay sees the same calendar.

The functions with a ``(spark, base_dir)`` signature run their stream to the
end of the available input (``availableNow``) and return the output read
back; the ``start_*`` functions take explicit folders and options.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cdcweave.functions.convert import commit_scn
from cdcweave.operators.calendar import with_banking_date
from cdcweave.operators.history import dedupe_deliveries, with_order_columns
from cdcweave.operators.tombstones import POSITIONS, tombstone_positions, with_positions
from cdcweave.operators import warehouse as wh
from cdcweave.plans import jobs
from cdcweave.plans.flows import blob_separator, REC, decode_record, exploded_field_names
from cdcweave.plans.tables import CHANGE_TABLES, Tables
from cdcweave.session import work_dir
from cdcweave.sources.catalog import CALENDAR_SCHEMA, read_calendar
from cdcweave.sources.changes import envelope_schema, spread, stream_changes
from cdcweave.sources.sinks import overwrite_partition, overwrite_partitions
from cdcweave.spec import Request

BATCH = "batch_id"
BUCKET = "bucket"
# Buckets of records in the state of a stream with tombstones.
STATE_BUCKETS = 16
# Micro-batches after which a streamed table is compacted.
COMPACT_EVERY = 50


@dataclass(frozen=True)
class StreamFolders:
    """Where a stream job keeps its checkpoint, its output and its batch state."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def calendars(self) -> str:
        return f"{self.root}/calendars"


def run_stream(writer, checkpoint: str, available_now: bool = True):
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def calendar_snapshot(spark: SparkSession, base_dir: str, folders: StreamFolders, batch_id: int) -> DataFrame:
    """The calendar used by one micro-batch, saved on first use and reused on replay."""
    path = f"{folders.calendars}/{BATCH}={batch_id}"
    if not wh.completed(spark, path):
        read_calendar(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.schema(CALENDAR_SCHEMA).parquet(path)


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Output written per batch id, without the batch column."""
    if not wh.table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# ---------------------------------------------------------------- append jobs

def start_source_stream(spark: SparkSession, source: str, folders: StreamFolders, binary: bool = False,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Copy change events, unchanged, from a file stream into a parquet folder.

    The file sink's own log makes every row land exactly once, also across
    a stop and restart from the checkpoint.
    """
    stream = stream_changes(spark, source, binary, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", folders.output).outputMode("append")
    return run_stream(writer, folders.checkpoint, available_now)


def start_sink_stream(spark: SparkSession, base_dir: str, source: str, proc_name: str,
                      folders: StreamFolders, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Append the sink rows of a request for every arriving change."""
    t = Tables(spark, base_dir)
    binary = t.is_binary(t.request(proc_name).source_table)
    stream = stream_changes(spark, source, binary, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        calendar = calendar_snapshot(spark, base_dir, folders, batch_id)
        rows = jobs.request_sink_on(t, proc_name, spread(batch), calendar)
        overwrite_partition(rows, folders.output, BATCH, batch_id)

    return run_stream(stream.writeStream.foreachBatch(per_batch), folders.checkpoint, available_now)


def continuous_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, dated account rows appended as changes arrive (request ACCOUNT)."""
    folders = StreamFolders(work_dir(spark, "continuous-account"))
    t = Tables(spark, base_dir)
    start_sink_stream(spark, base_dir, t.path(jobs.ACCOUNT), "ACCOUNT", folders)
    schema = jobs.account_single_sink(spark, base_dir).schema
    return _read_batches(spark, folders.output, schema)


def collateral_split_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated collateral segment rows appended from the binary change stream."""
    folders = StreamFolders(work_dir(spark, "continuous-collateral-split"))
    t = Tables(spark, base_dir)
    start_sink_stream(spark, base_dir, t.path(jobs.COLLATERAL), "COLLATERAL_SEGMENTS", folders)
    schema = jobs.collateral_split_sink(spark, base_dir).schema
    return _read_batches(spark, folders.output, schema)


def start_stage_stream(spark: SparkSession, base_dir: str, source: str, folders: StreamFolders,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Publish the decoded mapped stage of account changes as a parquet stream."""
    t = Tables(spark, base_dir)
    dictionary = t.table_dictionary(jobs.ACCOUNT)
    stream = stream_changes(spark, source, False, max_files_per_trigger)
    staged = jobs.mapped_stage(stream, dictionary, False)
    writer = staged.writeStream.format("parquet").option("path", folders.output).outputMode("append")
    return run_stream(writer, folders.checkpoint, available_now)


def stage_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mapped stage written as a named folder stream, read back."""
    folders = StreamFolders(work_dir(spark, "stage-account-mapped"))
    t = Tables(spark, base_dir)
    start_stage_stream(spark, base_dir, t.path(jobs.ACCOUNT), folders)
    return spark.read.parquet(folders.output)


# ---------------------------------------------------------------- de-duplication

def start_dedupe_stream(spark: SparkSession, source: str, folders: StreamFolders,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the first delivery of each change across micro-batches.

    Spark's state store remembers the earliest delivery of every position, so a
    micro-batch never reads what earlier ones wrote. It adds the deliveries of
    the positions it touches; ``read_first_deliveries`` picks the earliest. For
    a long history let the session keep its state in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    stream = stream_changes(spark, source, False, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn(BATCH, F.lit(batch_id)), folders.output, BATCH)

    return run_stream(dedupe_deliveries(stream).writeStream.outputMode("update").foreachBatch(per_batch),
                folders.checkpoint, available_now)


def read_first_deliveries(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """One row per change that ``start_dedupe_stream`` has seen: its earliest delivery, unchanged."""
    return dedupe_deliveries(_read_batches(spark, folders.output, envelope_schema(False)))


def stream_dedupe_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivery of every account change, kept from the change stream."""
    folders = StreamFolders(work_dir(spark, "stream-dedupe"))
    start_dedupe_stream(spark, Tables(spark, base_dir).path(jobs.ACCOUNT), folders)
    return read_first_deliveries(spark, folders)


# ---------------------------------------------------------------- running counts

def start_count_stream(spark: SparkSession, base_dir: str, folders: StreamFolders,
                       sources: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Count each micro-batch's rows per table, banking date and action.

    Rows are dated by the calendar of their own micro-batch. The counts are
    stored under the batch id, so a replayed batch replaces its own.
    """
    t = Tables(spark, base_dir)
    sources = sources or {name: t.path(name) for name in CHANGE_TABLES}
    streams = []
    for name, path in sources.items():
        s = stream_changes(spark, path, t.is_binary(name), max_files_per_trigger)
        streams.append(s.select("TABLE", "LOOKUP_KEY", "SCN", "OP_TYPE"))
    changes = streams[0]
    for s in streams[1:]:
        changes = changes.unionByName(s)
    changes = changes.withColumn("COMMIT_SCN", commit_scn(F.col("SCN")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        dated = with_banking_date(batch, calendar_snapshot(spark, base_dir, folders, batch_id))
        counts = (dated.groupBy(F.col("TABLE").alias("TABLE_NAME"), "BANKING_DATE",
                                F.col("OP_TYPE").alias("COMMIT_ACTION"))
                       .agg(F.count(F.lit(1)).alias("ROW_COUNT")))
        overwrite_partitions(counts.withColumn(BATCH, F.lit(batch_id)), folders.output, BATCH)

    return run_stream(changes.writeStream.foreachBatch(per_batch), folders.checkpoint, available_now)


def running_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The counts of all micro-batches so far, added up."""
    schema = "TABLE_NAME string, BANKING_DATE date, COMMIT_ACTION string, ROW_COUNT bigint"
    return (spark.read.schema(schema).parquet(folders.output)
            .groupBy("TABLE_NAME", "BANKING_DATE", "COMMIT_ACTION").agg(F.sum("ROW_COUNT").alias("ROW_COUNT")))


def stream_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of delivered changes per table, banking date and action, from the streams."""
    folders = StreamFolders(work_dir(spark, "stream-counts"))
    start_count_stream(spark, base_dir, folders)
    return running_counts(spark, folders)


# ---------------------------------------------------------------- warehouse upserts

def start_warehouse_stream(spark: SparkSession, base_dir: str, proc_name: str, table_path: str,
                           folders: StreamFolders, source: str | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           tombstones: bool = False, compact_every: int = COMPACT_EVERY,
                           state_buckets: int = STATE_BUCKETS):
    """Bring a request's warehouse table up to date with every micro-batch.

    A micro-batch adds files under its own batch id and rewrites none of the
    others; ``read_stream_table`` picks the rows that hold. Without tombstones
    it adds the winning row of each key it touches. With them it adds all
    rows of each record it touches, worked out anew from the record's whole
    history, so that late changes correct the tombstones after them. After every
    ``compact_every`` micro-batches the table is compacted.
    """
    t = Tables(spark, base_dir)
    req = t.request(proc_name)
    binary = t.is_binary(req.source_table)
    stream = stream_changes(spark, source or t.path(req.source_table), binary, max_files_per_trigger)
    key = jobs.warehouse_key(t, proc_name)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        calendar = calendar_snapshot(spark, base_dir, folders, batch_id)
        batch = spread(batch)
        rows = jobs.warehouse_rows_on(t, proc_name, batch, calendar)
        if tombstones:
            rows = _rebuilt_records(t, req, batch, rows, folders, batch_id, state_buckets)
        winners = wh.keyed_upsert(rows, key).withColumn(BATCH, F.lit(batch_id))
        overwrite_partitions(winners, table_path, "BANKING_DATE", BATCH)
        if (batch_id + 1) % compact_every == 0:
            compact_stream_table(spark, table_path, rows.schema, key, batch_id, tombstones)

    return run_stream(stream.writeStream.foreachBatch(per_batch), folders.checkpoint, available_now)


def _valid_rows(spark: SparkSession, path: str, schema: StructType, key: Sequence[str], tombstones: bool,
                last_batch: int | None = None) -> DataFrame:
    """The rows that hold after ``last_batch``, with the micro-batch that each comes from.

    They are those of the newest whole snapshot and of the micro-batches behind it.
    """
    stored = StructType([*schema.fields, StructField(BATCH, LongType())])
    snapshots = [int(name) for name in wh.completed_parts(spark, f"{path}-snapshots")]
    newest = max((s for s in snapshots if last_batch is None or s <= last_batch), default=None)
    rows = spark.read.schema(stored).parquet(path)
    if last_batch is not None:
        rows = rows.filter(F.col(BATCH) <= last_batch)
    if newest is not None:
        whole = spark.read.schema(stored).parquet(f"{path}-snapshots/{newest}")
        rows = rows.filter(F.col(BATCH) > newest).unionByName(whole)
    if tombstones:
        last = rows.groupBy("RECID").agg(F.max(BATCH).alias(BATCH))
        return rows.join(last, ["RECID", BATCH], "left_semi").select(*stored.fieldNames())
    return wh.keyed_upsert(rows, key)


def read_stream_table(spark: SparkSession, path: str, schema: StructType, key: Sequence[str],
                      tombstones: bool = False) -> DataFrame:
    """The current rows of a table that ``start_warehouse_stream`` keeps.

    With tombstones, a record's rows are those of the last micro-batch that
    touched it; otherwise each key has its winning row among all micro-batches.
    """
    return _valid_rows(spark, path, schema, key, tombstones).select(*schema.fieldNames())


def compact_stream_table(spark: SparkSession, path: str, schema: StructType, key: Sequence[str], last_batch: int,
                         tombstones: bool = False) -> None:
    """Write the rows that hold after a micro-batch as a snapshot, from which readers go on.

    A snapshot counts once it is whole, and nothing else changes, so a crash at
    any step leaves readers with the one before it. The files that it replaces
    are no longer read and may be removed by whoever looks after the storage.
    """
    folder = f"{path}-snapshots/{last_batch}"
    if not wh.completed(spark, folder):
        rows = _valid_rows(spark, path, schema, key, tombstones, last_batch)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("BANKING_DATE").parquet(folder)


def _rebuilt_records(t: Tables, req: Request, batch: DataFrame, rows: DataFrame, folders: StreamFolders,
                     batch_id: int, buckets: int) -> DataFrame:
    """All rows, tombstones included, of the records that a micro-batch touches.

    The state holds the live rows and the positions of every change, in buckets
    of records and under the batch id of its delivery. A batch reads the buckets
    of its own records only. A replayed one writes its own part again and reads
    no later one. Live rows keep the banking date of their own batch.
    """
    bucket = F.pmod(F.xxhash64("RECID"), F.lit(buckets)).cast("int")
    dictionary = t.dictionary(req.schema_name)
    vm, vs = exploded_field_names(req, dictionary)
    decoded = decode_record(with_order_columns(batch), dictionary.restrict(vm + vs), t.is_binary(req.source_table),
                            field_sep=blob_separator(req))
    versions = with_positions(decoded, REC, vm, vs).select(
        "RECID", "POS", "CURRENT_TS", "COMMIT_SCN", "COMMIT_TS", POSITIONS)
    touched = batch.select("RECID").distinct()
    here = [row[0] for row in touched.select(bucket).distinct().collect()]

    def remembered(part: DataFrame, name: str) -> DataFrame:
        path = f"{folders.state}/{name}"
        overwrite_partitions(part.withColumn(BUCKET, bucket).withColumn(BATCH, F.lit(batch_id)), path, BUCKET, BATCH)
        schema = StructType([*part.schema.fields, StructField(BUCKET, IntegerType()), StructField(BATCH, LongType())])
        log = t.spark.read.schema(schema).parquet(path).filter(F.col(BUCKET).isin(here) & (F.col(BATCH) <= batch_id))
        return log.drop(BUCKET, BATCH).join(touched, "RECID", "left_semi")

    live = remembered(rows, "rows")
    dropped = tombstone_positions(dedupe_deliveries(remembered(versions, "versions")))
    return live.unionByName(jobs.retraction_rows(live, dropped, req))


def _stream_warehouse(spark: SparkSession, base_dir: str, proc_name: str, tombstones: bool) -> DataFrame:
    folders = StreamFolders(work_dir(spark, f"stream-warehouse-{proc_name.lower()}"))
    table = f"{folders.root}/table"
    start_warehouse_stream(spark, base_dir, proc_name, table, folders, tombstones=tombstones)
    t = Tables(spark, base_dir)
    schema = jobs.warehouse_rows(t, proc_name).schema
    return read_stream_table(spark, table, schema, jobs.warehouse_key(t, proc_name), tombstones).drop(wh.POSITION)


def account_stream_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account warehouse table kept current from the change stream."""
    return _stream_warehouse(spark, base_dir, "ACCOUNT", tombstones=False)


def credit_interest_stream_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit-interest warehouse table from the stream, tombstones across batches."""
    return _stream_warehouse(spark, base_dir, "ACCOUNT_CREDIT_INT", tombstones=True)
