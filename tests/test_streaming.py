"""Streams equal their batch jobs for any cut into micro-batches and across a restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cdcweave.plans import jobs, reports
from cdcweave.streaming import balances, keyed
from cdcweave.streaming import jobs as streams
from cdcweave.operators import warehouse as wh

CLOCKS = ("CURRENT_TS", "STREAM_TS", "TIME_UPDATE")


def _cut(source: str, folder: str, pieces: int, first: int | None = None) -> None:
    """Copy a table into ``pieces`` files in arrival order; write only the
    first ``first`` of them now."""
    table = pq.read_table(source)
    size = -(-table.num_rows // pieces)
    os.makedirs(folder, exist_ok=True)
    for i in range(pieces if first is None else first):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def _rows(df, drop=CLOCKS):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_continuous_query_equals_batch_across_restart(spark, sf001, scratch):
    src = f"{scratch}/src"
    table = os.path.join(sf001, "account_changes.parquet")
    _cut(table, src, 5, first=2)
    folders = streams.StreamFolders(f"{scratch}/job")
    streams.start_sink_stream(spark, sf001, src, "ACCOUNT", folders, max_files_per_trigger=1)
    _cut(table, src, 5)
    streams.start_sink_stream(spark, sf001, src, "ACCOUNT", folders, max_files_per_trigger=1)
    batch = jobs.account_single_sink(spark, sf001)
    stream = streams._read_batches(spark, folders.output, batch.schema)
    assert _rows(stream) == _rows(batch)


def _reversed_cut(source: str, folder: str, pieces: int) -> None:
    """Cut a table so that its last rows are read first."""
    table = pq.read_table(source)
    size = -(-table.num_rows // pieces)
    os.makedirs(folder, exist_ok=True)
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice((pieces - 1 - i) * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_dedupe_equals_batch_for_any_order_of_files(spark, sf001, scratch):
    source = os.path.join(sf001, "account_changes.parquet")
    want = _rows(reports.dedupe_deliveries_job(spark, sf001), ())
    for name, cut in (("forward", _cut), ("backward", _reversed_cut)):
        cut(source, f"{scratch}/{name}/src", 3)
        folders = streams.StreamFolders(f"{scratch}/{name}/job")
        streams.start_dedupe_stream(spark, f"{scratch}/{name}/src", folders, max_files_per_trigger=1)
        assert _rows(streams.read_first_deliveries(spark, folders), ()) == want


def test_balance_totals_follow_the_stream(spark, sf001, scratch):
    """After each part of the stream, across restarts, the totals are those of the rows read so far."""
    src, folders = f"{scratch}/src", streams.StreamFolders(f"{scratch}/job")
    t = jobs.Tables(spark, sf001)
    table = os.path.join(sf001, "account_changes.parquet")
    _reversed_cut(table, f"{scratch}/all", 3)
    os.makedirs(src)
    for part in sorted(os.listdir(f"{scratch}/all")):
        shutil.copy2(f"{scratch}/all/{part}", src)
        balances.start_balance_stream(spark, sf001, folders, src, max_files_per_trigger=1)
        rows = jobs.warehouse_rows_on(t, "ACCOUNT", spark.read.schema(t.changes(jobs.ACCOUNT).schema).parquet(src), t.calendar())
        want = reports.balance_totals(wh.keyed_upsert(rows, wh.SINGLE_KEY))
        assert _rows(balances.balance_totals(spark, folders)) == _rows(want)


def test_stream_counts_equal_batch(spark, sf001, scratch):
    sources = {}
    for name in ("account_changes", "credit_interest_changes", "collateral_changes"):
        sources[name] = f"{scratch}/{name}"
        _cut(os.path.join(sf001, f"{name}.parquet"), sources[name], 3)
    folders = streams.StreamFolders(f"{scratch}/job")
    streams.start_count_stream(spark, sf001, folders, sources=sources, max_files_per_trigger=1)
    got = streams.running_counts(spark, folders)
    t = jobs.Tables(spark, sf001)
    want = (reports._dated_changes(t, deduped=False)
            .groupBy(F.col("TABLE").alias("TABLE_NAME"), "BANKING_DATE", F.col("OP_TYPE").alias("COMMIT_ACTION"))
            .count())
    assert _rows(got, ()) == _rows(want, ())


@pytest.mark.parametrize("proc_name,tombstones", [("ACCOUNT", False), ("ACCOUNT_CREDIT_INT", True)])
def test_stream_warehouse_equals_batch_load_through_compactions(spark, sf001, scratch, proc_name, tombstones):
    t = jobs.Tables(spark, sf001)
    req = t.request(proc_name)
    src = f"{scratch}/src"
    table_file = os.path.join(sf001, f"{req.source_table}.parquet")
    _cut(table_file, src, 4, first=2)
    folders = streams.StreamFolders(f"{scratch}/job")
    path = f"{scratch}/table"
    streams.start_warehouse_stream(spark, sf001, proc_name, path, folders, source=src,
                                   max_files_per_trigger=1, tombstones=tombstones, compact_every=2)
    _cut(table_file, src, 4)
    streams.start_warehouse_stream(spark, sf001, proc_name, path, folders, source=src,
                                   max_files_per_trigger=1, tombstones=tombstones, compact_every=2)
    schema = jobs.warehouse_rows(t, proc_name).schema
    key = jobs.warehouse_key(t, proc_name)
    got = streams.read_stream_table(spark, path, schema, key, tombstones).drop(wh.POSITION)
    want = _rows(jobs.load_request(spark, sf001, proc_name, tombstones=tombstones))
    assert _rows(got) == want
    # Both snapshots are whole; the newest one has one row per key and is all that is read.
    assert sorted(wh.completed_parts(spark, f"{path}-snapshots")) == ["1", "3"]
    snapshot = spark.read.parquet(f"{path}-snapshots/3")
    assert snapshot.count() == snapshot.select(*key).distinct().count() == len(want)
    # A snapshot that a crash left unfinished is not read.
    shutil.copytree(f"{path}-snapshots/1", f"{path}-snapshots/9", ignore=shutil.ignore_patterns("_SUCCESS"))

    # The first file arrives once more: redeliveries change nothing.
    shutil.copy(f"{src}/part-000.parquet", f"{src}/part-900.parquet")
    streams.start_warehouse_stream(spark, sf001, proc_name, path, folders, source=src,
                                   max_files_per_trigger=1, tombstones=tombstones, compact_every=2)
    again = streams.read_stream_table(spark, path, schema, key, tombstones).drop(wh.POSITION)
    assert _rows(again) == want


@pytest.mark.parametrize("table,binary", [("account_changes", False), ("collateral_changes", True)])
def test_source_stream_copies_every_row_once(spark, sf001, scratch, table, binary):
    src = f"{scratch}/src"
    _cut(os.path.join(sf001, f"{table}.parquet"), src, 3, first=1)
    folders = streams.StreamFolders(f"{scratch}/job")
    streams.start_source_stream(spark, src, folders, binary, max_files_per_trigger=1)
    _cut(os.path.join(sf001, f"{table}.parquet"), src, 3)
    streams.start_source_stream(spark, src, folders, binary, max_files_per_trigger=1)
    got = spark.read.parquet(folders.output)
    want = jobs.Tables(spark, sf001).changes(table)
    assert _rows(got, ()) == _rows(want, ())


def test_calendar_is_reread_per_micro_batch(spark, sf001, scratch):
    import pyarrow as pa
    base = f"{scratch}/tables"
    os.makedirs(base)
    for name in ("schema_fields", "proc_requests", "cob_calendar"):
        pq.write_table(pq.read_table(os.path.join(sf001, f"{name}.parquet")), os.path.join(base, f"{name}.parquet"))
    src = f"{scratch}/src"
    table = os.path.join(sf001, "account_changes.parquet")
    _cut(table, src, 2, first=1)
    folders, counted = streams.StreamFolders(f"{scratch}/job"), streams.StreamFolders(f"{scratch}/counts")
    streams.start_sink_stream(spark, base, src, "ACCOUNT", folders, max_files_per_trigger=1)
    streams.start_count_stream(spark, base, counted, sources={"account_changes": src}, max_files_per_trigger=1)
    # Move every company's business day forward before the second micro-batch.
    cal = pq.read_table(os.path.join(base, "cob_calendar.parquet")).to_pydict()
    cal["TODAY"] = ["20261107"] * len(cal["TODAY"])
    cal["LAST_WORKING_DAY"] = ["20261106"] * len(cal["LAST_WORKING_DAY"])
    pq.write_table(pa.table(cal, schema=pq.read_schema(os.path.join(base, "cob_calendar.parquet"))),
                   os.path.join(base, "cob_calendar.parquet"))
    _cut(table, src, 2)
    streams.start_sink_stream(spark, base, src, "ACCOUNT", folders, max_files_per_trigger=1)
    streams.start_count_stream(spark, base, counted, sources={"account_changes": src}, max_files_per_trigger=1)
    out = spark.read.parquet(folders.output)
    dates = {(r.batch_id, str(r.BANKING_DATE)) for r in out.select("batch_id", "BANKING_DATE").distinct().collect()}
    first = {d for b, d in dates if b == 0}
    second = {d for b, d in dates if b == 1}
    assert first <= {"2026-11-05", "2026-11-06", "2026-11-04"}
    assert second and second <= {"2026-11-06", "2026-11-07"}
    counts = streams.running_counts(spark, counted)
    by_date = out.groupBy("BANKING_DATE", "COMMIT_ACTION").count()
    assert _rows(counts.drop("TABLE_NAME")) == _rows(by_date)


def test_stage_is_readable_as_a_stream_by_a_later_job(spark, sf001, scratch):
    src = f"{scratch}/src"
    _cut(os.path.join(sf001, "account_changes.parquet"), src, 3)
    folders = streams.StreamFolders(f"{scratch}/stage")
    streams.start_stage_stream(spark, sf001, src, folders, max_files_per_trigger=1)
    stage = spark.read.parquet(folders.output)
    reader = streams.StreamFolders(f"{scratch}/reader")
    q = (spark.readStream.schema(stage.schema).parquet(folders.output)
              .writeStream.format("parquet").option("path", reader.output)
              .option("checkpointLocation", reader.checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(reader.output)
    assert got.count() == stage.count() == jobs.Tables(spark, sf001).changes(jobs.ACCOUNT).count()
    assert got.select("POS", "REP_TS").distinct().count() == stage.select("POS", "REP_TS").distinct().count()


def test_a_later_stream_reads_each_key_in_commit_order(spark, sf0001, scratch):
    """Also after both streams were stopped and started again in between."""
    src, folders = f"{scratch}/src", streams.StreamFolders(f"{scratch}/published")
    later = streams.StreamFolders(f"{scratch}/later")
    table = os.path.join(sf0001, "account_changes.parquet")
    sink = jobs.account_single_sink(spark, sf0001)
    for ready in (1, 3):
        _cut(table, src, 3, first=ready)
        keyed.start_keyed_stream(spark, sf0001, "ACCOUNT", folders, src, max_files_per_trigger=1)
        copied = keyed.stream_published(spark, folders, sink.schema).writeStream.format("parquet").option("path", later.output)
        streams.run_stream(copied, later.checkpoint)
    rows = spark.read.parquet(later.output)
    assert _rows(rows.drop(keyed.OFFSET)) == _rows(sink)
    by_key = {}
    for r in rows.orderBy("ROWKEY", keyed.OFFSET).collect():
        by_key.setdefault(r.ROWKEY, []).append(r)
    for found in by_key.values():
        offsets = [r.KEY_OFFSET for r in found]
        assert len(set(offsets)) == len(offsets)
        for a, b in zip(found, found[1:]):
            same_batch = a.KEY_OFFSET // keyed.BATCH_OFFSETS == b.KEY_OFFSET // keyed.BATCH_OFFSETS
            assert not same_batch or a.COMMIT_SCN <= b.COMMIT_SCN
    places = spark.read.parquet(folders.output).select("ROWKEY", keyed.PARTITION).distinct()
    assert places.count() == len(by_key) and places.select(keyed.PARTITION).distinct().count() == keyed.PARTITIONS
