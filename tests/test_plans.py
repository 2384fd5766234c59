"""Physical plans: broadcast calendar join, one decode per payload, no Python on the data path."""

from __future__ import annotations

import pytest

from cdcweave.plans import jobs, reports
from cdcweave.sources.changes import INPUT_PARTITIONS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.account_single_sink, jobs.credit_interest_multivalue_sink,
                                 jobs.account_joint_multivalue_sink])
def test_sink_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("from_xml(") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_times_and_calendar_dates_are_not_parsed_by_format_for_each_change(spark, sf001):
    """Casts read the two times of a change; the calendar's dates are parsed before the join, once per company."""
    above, below = _plan(jobs.account_single_sink(spark, sf001)).split("BroadcastHashJoin")
    changes, calendar = below.split("BroadcastExchange")
    assert "gettimestamp" not in changes and "gettimestamp" in calendar
    assert "gettimestamp(TODAY" not in above


def test_blob_sink_plan_has_no_python(spark, sf001):
    plan = _plan(jobs.collateral_blob_sink(spark, sf001))
    assert "BroadcastHashJoin" in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = reports.hot_records_top_k(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "XMLRECORD" not in plan


def test_latest_version_is_an_aggregation_not_a_window(spark, sf001):
    plan = _plan(reports.current_account_state(spark, sf001))
    assert "max_by" in plan and "Window" not in plan


@pytest.mark.parametrize("job,tables", [(reports.field_fill_rates, 1), (reports.inputter_activity, 2),
                                        (reports.unknown_payload_fields, 2),
                                        (reports.current_account_state, 1)])
def test_reports_parse_each_payload_once(spark, sf001, job, tables):
    assert _plan(job(spark, sf001)).count("from_xml(") == tables


def test_quarantined_payloads_are_parsed_once(spark, sf001):
    t = jobs.Tables(spark, sf001)
    assert _plan(reports.bad_payloads(t, jobs.ACCOUNT)).count("from_xml(") == 1


def test_rows_are_dealt_out_only_on_request(spark, sf001):
    before = spark.conf.get(INPUT_PARTITIONS)
    try:
        spark.conf.set(INPUT_PARTITIONS, "3")
        assert "RoundRobinPartitioning(3)" in _plan(jobs.account_single_sink(spark, sf001))
        spark.conf.unset(INPUT_PARTITIONS)
        assert "RoundRobinPartitioning" not in _plan(jobs.account_single_sink(spark, sf001))
    finally:
        spark.conf.set(INPUT_PARTITIONS, before)


@pytest.mark.parametrize("job", [reports.account_history_versions, reports.account_scd2_history, reports.inputter_activity,
                                 jobs.tombstone_rows])
def test_payloads_are_not_shuffled_to_drop_copies(spark, sf001, job):
    """Above the first aggregation only decoded columns are left."""
    for line in _plan(job(spark, sf001)).splitlines():
        if "min_by(" in line:
            assert "XMLRECORD" not in line


@pytest.mark.parametrize("job", [jobs.delimited_part, jobs.mv_tokens, jobs.typed_cast, reports.account_history_versions])
def test_only_fields_that_are_read_are_parsed(spark, sf001, job):
    assert "StructField(c1," not in _plan(job(spark, sf001))
