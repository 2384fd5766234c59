"""Calendar dating, upserts, tombstone loads and partition-scoped merges."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cdcweave.operators import warehouse as wh
from cdcweave.operators.calendar import with_banking_date
from cdcweave.operators.history import with_order_columns
from cdcweave.operators.tombstones import tombstone_positions, with_positions
from cdcweave.plans import jobs
from cdcweave.plans.flows import decode_record, multivalue_sink
from cdcweave.sources.catalog import CALENDAR_SCHEMA, dictionary_from_rows
from cdcweave.sources.changes import envelope_schema
from cdcweave.spec import FieldSpec, make_request

D1, D2 = dt.date(2024, 1, 31), dt.date(2024, 2, 1)


def _calendar(spark):
    rows = [("L1", "L1", True, 100, "20240201", "20240131"), ("L2", "L2", False, 100, "20240201", "20240131"),
            ("L3", "L3", None, 100, "20240201", "20240131")]
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def _change(recid, lookup, scn, op, payload, pos, sent="2026-11-05 00:00:00.000000"):
    return (recid, lookup, recid, "T", str(scn), op, "2026-11-05 00:00:00.000000", sent, pos, "x", payload)


def test_banking_date_fixture(spark):
    rows = [_change("A1", "L1", 100, "I", None, "1"), _change("A1", "L1", 101, "U", None, "2"),
            _change("A1", "L1", 102, "D", None, "3"), _change("A2", "L2", 1000, "I", None, "4"),
            _change("A3", "L3", 1001, "I", None, "5"), _change("A4", "L1", 99, "I", None, "6"),
            _change("A5", "L9", 103, "I", None, "7")]
    df = spark.createDataFrame(rows, envelope_schema()).withColumn("COMMIT_SCN", F.col("SCN").cast("long"))
    got = {r.POS: r.BANKING_DATE for r in with_banking_date(df, _calendar(spark)).collect()}
    assert got == {"1": D1, "2": D2, "3": D2, "4": D1, "5": D1, "6": D1}


def test_upsert_is_order_independent_and_idempotent(spark):
    rows = [("R", D1, 5, "U", None, None, "p1"), ("R", D1, 7, "U", None, None, "p0"),
            ("R", D1, 7, "D", None, None, "p2"), ("S", D2, None, "I", None, None, "p3"),
            ("S", D2, 1, "I", None, None, "p4")]
    schema = ("RECID string, BANKING_DATE date, COMMIT_SCN long, COMMIT_ACTION string, "
              "COMMIT_TS timestamp_ntz, REPLICAT_TS timestamp_ntz, POS string")
    df = spark.createDataFrame(rows, schema)
    once = sorted(tuple(r) for r in wh.keyed_upsert(df, wh.SINGLE_KEY, "POS").collect())
    again = sorted(tuple(r) for r in wh.keyed_upsert(df.unionByName(df.orderBy(F.desc("POS"))),
                                                     wh.SINGLE_KEY, "POS").collect())
    assert once == again
    assert [r[-1] for r in once] == ["p2", "p4"]


# Made-up credit payloads for the test: tiers 1 and 3, limit sub-values at (1, 2) and (2, 1).
FULL = ('<row><c1>1.5</c1><c1 m="3">3.5</c1><c2>100</c2><c2 m="1" s="2">200</c2>'
        '<c2 m="2">300</c2></row>')
SHORT = "<row><c1>1.6</c1><c2>100</c2></row>"


def test_tombstone_load_fixture(spark, scratch):
    dictionary = dictionary_from_rows("T", [(1, "c1", "CR_BASIC_RATE"), (2, "c2", "CR_LIMIT_AMT")])
    req = make_request("R", "T", "t", "XML", [FieldSpec("CR_BASIC_RATE", "", "string", vm=True),
                                              FieldSpec("CR_LIMIT_AMT", "", "string", vs=True)])
    rows = [_change("A1", "L1", 100, "I", FULL, "1"), _change("A1", "L1", 101, "U", SHORT, "2"),
            _change("A1", "L1", 102, "D", None, "3")]
    changes = spark.createDataFrame(rows, envelope_schema())
    decoded = decode_record(with_order_columns(changes), dictionary, False)
    tomb = tombstone_positions(with_positions(decoded, "REC", ["CR_BASIC_RATE"], ["CR_LIMIT_AMT"]))
    sink = multivalue_sink(changes, _calendar(spark), req, dictionary, tombstones=tomb)
    shaped = wh.warehouse_multi(sink, ["CR_BASIC_RATE", "CR_LIMIT_AMT"], F.current_timestamp())
    table = wh.merge_into_table(shaped, f"{scratch}/table", f"{scratch}/staging", wh.MULTI_KEY)
    got = sorted((r.BANKING_DATE, r.V_M, r.V_S, r.FLAG_STATUS, r.COMMIT_SCN, r.CR_BASIC_RATE, r.CR_LIMIT_AMT)
                 for r in table.collect())
    assert got == [(D1, 1, 1, "LIVE", 100, "1.5", "100"), (D1, 1, 2, "LIVE", 100, "1.5", "200"),
                   (D1, 2, 1, "LIVE", 100, None, "300"), (D1, 3, 1, "LIVE", 100, "3.5", None),
                   (D2, 1, 1, "D", 102, None, None), (D2, 1, 2, "D", 101, None, None),
                   (D2, 2, 1, "D", 101, None, None), (D2, 3, 1, "D", 101, None, None)]


def test_merge_rewrites_only_touched_dates(spark, scratch):
    schema = "RECID string, COMMIT_SCN long, COMMIT_TS timestamp_ntz, REPLICAT_TS timestamp_ntz, LOAD_POS string, BANKING_DATE date"
    first = spark.createDataFrame([("R", 1, None, None, "a", D1), ("S", 1, None, None, "b", D2)], schema)
    path = f"{scratch}/t"
    wh.merge_into_table(first, path, f"{scratch}/s1", wh.SINGLE_KEY)
    d1_dir = os.path.join(path, "BANKING_DATE=2024-01-31")
    before = {f: os.path.getmtime(os.path.join(d1_dir, f)) for f in os.listdir(d1_dir)}
    second = spark.createDataFrame([("S", 2, None, None, "c", D2)], schema)
    table = wh.merge_into_table(second, path, f"{scratch}/s2", wh.SINGLE_KEY)
    assert sorted((r.RECID, r.COMMIT_SCN) for r in table.collect()) == [("R", 1), ("S", 2)]
    assert {f: os.path.getmtime(os.path.join(d1_dir, f)) for f in os.listdir(d1_dir)} == before
    again = wh.merge_into_table(second, path, f"{scratch}/s3", wh.SINGLE_KEY)
    assert sorted((r.RECID, r.COMMIT_SCN) for r in again.collect()) == [("R", 1), ("S", 2)]


def test_constraint_violations_reasons(spark):
    rows = [("R", D1, 1, 1, "U", "LIVE"), ("R", D1, 1, 1, "U", "LIVE"), ("X" * 201, D1, 1, 1, "U", "LIVE"),
            ("N", None, 1, 1, "U", "LIVE"), ("A", D1, 1, 1, "U" * 256, "LIVE")]
    df = spark.createDataFrame(rows, "RECID string, BANKING_DATE date, V_M int, V_S int, "
                                     "COMMIT_ACTION string, FLAG_STATUS string")
    got = sorted((r.RECID[:2], r.REASON, r.ROW_COUNT) for r in wh.constraint_violations(df).collect())
    assert got == [("A", "ACTION_TOO_LONG", 1), ("N", "NULL_KEY", 1), ("R", "DUPLICATE_KEY", 2),
                   ("XX", "RECID_TOO_LONG", 1)]


def test_merge_keeps_other_dates_in_a_static_overwrite_session(spark, scratch):
    schema = "RECID string, COMMIT_SCN long, COMMIT_TS timestamp_ntz, REPLICAT_TS timestamp_ntz, LOAD_POS string, BANKING_DATE date"
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        path = f"{scratch}/t"
        wh.merge_into_table(spark.createDataFrame([("R", 1, None, None, "a", D1)], schema), path,
                            f"{scratch}/s1", wh.SINGLE_KEY)
        table = wh.merge_into_table(spark.createDataFrame([("S", 1, None, None, "b", D2)], schema), path,
                                    f"{scratch}/s2", wh.SINGLE_KEY)
        assert sorted(r.RECID for r in table.collect()) == ["R", "S"]
    finally:
        spark.conf.set(key, before)


def test_interrupted_merge_finishes_from_staging(spark, scratch):
    schema = "RECID string, COMMIT_SCN long, COMMIT_TS timestamp_ntz, REPLICAT_TS timestamp_ntz, LOAD_POS string, BANKING_DATE date"
    path, staging = f"{scratch}/t", f"{scratch}/s"
    wh.merge_into_table(spark.createDataFrame([("R", 1, None, None, "a", D1), ("S", 1, None, None, "b", D1)],
                                              schema), path, f"{scratch}/s0", wh.SINGLE_KEY)
    rows = spark.createDataFrame([("S", 2, None, None, "c", D1)], schema)
    wh.merge_into_table(rows, path, staging, wh.SINGLE_KEY)
    # Made-up damage for the test: the rewrite of the date stopped half way.
    from cdcweave.sources.sinks import overwrite_partitions
    overwrite_partitions(spark.createDataFrame([("R", 1, None, None, "a", D1)], schema), path, "BANKING_DATE")
    again = wh.merge_into_table(rows, path, staging, wh.SINGLE_KEY)
    assert sorted((r.RECID, r.COMMIT_SCN) for r in again.collect()) == [("R", 1), ("S", 2)]


def test_retraction_rows_equal_tombstones_in_the_flow(spark, sf001):
    t = jobs.Tables(spark, sf001)
    req = t.request("ACCOUNT_CREDIT_INT")
    tomb = jobs.request_tombstones(t, req)
    in_flow = jobs.warehouse_rows(t, req.proc_name, tombstones=True)
    live = jobs.warehouse_rows(t, req.proc_name)
    derived = live.unionByName(jobs.retraction_rows(live, tomb, req))
    clocks = ("STREAM_TS", "TIME_UPDATE")
    key = lambda r: tuple(str(x) for x in r)
    rows = lambda df: sorted((tuple(r) for r in df.drop(*clocks).collect()), key=key)
    assert rows(in_flow) == rows(derived)


def test_incremental_merge_equals_one_load_and_rerun_changes_nothing(spark, sf001, scratch):
    clocks = ("STREAM_TS", "TIME_UPDATE")
    key = lambda r: tuple(str(x) for x in r)
    rows = lambda df: sorted((tuple(r) for r in df.drop(*clocks).collect()), key=key)
    merged = jobs.incremental_warehouse_merge(spark, sf001)
    whole = jobs.account_warehouse_load(spark, sf001)
    assert rows(merged) == rows(whole)
    t = jobs.Tables(spark, sf001)
    path = f"{scratch}/table"
    first = jobs.warehouse_rows_on(t, "ACCOUNT", t.changes(jobs.ACCOUNT), t.calendar())
    once = wh.merge_into_table(first, path, f"{scratch}/s1", wh.SINGLE_KEY)
    before = rows(once.drop(wh.POSITION))
    again = wh.merge_into_table(first, path, f"{scratch}/s2", wh.SINGLE_KEY)
    assert rows(again.drop(wh.POSITION)) == before


def test_request_runner_writes_one_table_per_request(spark, sf0001):
    summary = {r.PROC_NAME: r for r in jobs.proc_request_runner(spark, sf0001).collect()}
    assert set(summary) == {r.proc_name for r in jobs.Tables(spark, sf0001).requests}
    assert summary["ACCOUNT"].ROWS == jobs.account_warehouse_load(spark, sf0001).count()
    assert summary["COLLATERAL_SEGMENTS"].FLOW == "BLOB_SPLIT"
    assert summary["ACCOUNT_CREDIT_INT"].ROWS == jobs.credit_interest_warehouse_load(spark, sf0001).count()


def test_requests_share_one_decode_and_load_the_same_tables(spark, sf0001, scratch):
    t = jobs.Tables(spark, sf0001)
    sources = jobs.decoded_sources(t, t.requests, f"{scratch}/decoded")
    assert len(os.listdir(f"{scratch}/decoded")) == len({r.source_table for r in t.requests})
    for req in t.requests:
        multi = req.is_multivalue
        shared = jobs.load_request(spark, sf0001, req.proc_name, tombstones=multi, source=sources[req.proc_name])
        assert "from_xml" not in jobs.warehouse_rows_on(t, req.proc_name, sources[req.proc_name], t.calendar())._jdf.queryExecution().toString()
        alone = jobs.load_request(spark, sf0001, req.proc_name, tombstones=multi)
        clocks = ("STREAM_TS", "TIME_UPDATE")
        assert sorted(map(str, shared.drop(*clocks).collect())) == sorted(map(str, alone.drop(*clocks).collect()))
