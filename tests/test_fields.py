"""Field specs: spelling classification, output names and every transform."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cdcweave.operators import decode as dec
from cdcweave.operators.fields import apply_fields
from cdcweave.plans.flows import record_inputs
from cdcweave.sources.catalog import dictionary_from_rows
from cdcweave.spec import FieldSpec, classify, output_name

DICT = dictionary_from_rows("T", [(1, "c1", "NAME"), (2, "c2", "INPUTTER"), (3, "c3", "DAYS"),
                                  (4, "c4", "LOCALREF_SEGMENT"), (5, "c5", "AMOUNT")])


def test_classify_spellings():
    assert classify("X", "").kind == "lookup"
    assert classify("INPUTTER_HIS", "anything").kind == "inputter_history"
    assert classify("X", "string-join").delimiter == " "
    assert classify("X", "string-join()").delimiter == ""
    assert classify("X", "string-join('*')").delimiter == "*"
    assert classify("X", "parse_date").builtin == "parse_date"
    assert classify("X", "field_part").builtin == "field_part"
    assert classify("X", "[2]").n == 2
    t = classify("X", "upper(trim($)) SEGMENT")
    assert (t.kind, t.template, t.alias) == ("function", "upper(trim($))", "SEGMENT")
    t = classify("X", "parse_timestamp([1]) LAST_CHANGED")
    assert (t.kind, t.builtin, t.n, t.alias) == ("function_on_nth", "parse_timestamp", 1, "LAST_CHANGED")
    t = classify("X", "lower([2]) LOW")
    assert (t.kind, t.function, t.n) == ("function_on_nth", "lower", 2)
    assert classify("X", "concat(RECID, '-x') AS TAG").kind == "raw"


def test_output_names():
    assert output_name("LOCALREF_BRANCH", "") == "BRANCH"
    assert output_name("DATE_TIME", "parse_timestamp([1]) LAST_CHANGED") == "LAST_CHANGED"
    assert output_name("CO_CODE", "") == "CO_CODE"
    assert output_name("INPUTTER_HIS", "") == "INPUTTER_HIS"
    assert output_name("LOCALREF_SEGMENT", "upper(trim($)) segment") == "SEGMENT"


def _apply(spark, payload, specs, recid="AB123"):
    df = spark.createDataFrame([(recid, payload)], "RECID string, XMLRECORD string")
    decoded = dec.decode_xml_record(df, DICT)
    return apply_fields(decoded, specs, record_inputs(DICT), keep=["RECID"]).collect()[0]


# Made-up record for the test.
PAYLOAD = ('<row><c1>' + "x" * 40 + '</c1><c2>1:11_ANN_X</c2><c2 m="2">12_BOB_Y</c2>'
           '<c3>20240131</c3><c3 m="2">20240201</c3><c4> retail </c4><c5>10.5</c5></row>')


def test_transform_fixtures(spark):
    row = _apply(spark, PAYLOAD, [
        FieldSpec("NAME", "substring", sv=True),
        FieldSpec("INPUTTER_HIS", "", sv=True),
        FieldSpec("DAYS", "parse_date([2]) SECOND_DAY", "date", sv=True),
        FieldSpec("LOCALREF_SEGMENT", "upper(trim($)) SEGMENT", sv=True),
        FieldSpec("RECID", "substring($, 1, 2) PREFIX", sv=True),
        FieldSpec("AMOUNT", "", "double", sv=True),
        FieldSpec("MISSING_FIELD", "", "double", nested="coalesce($, '0')", sv=True),
        FieldSpec("X", "concat(RECID, '-x') AS TAG", sv=True),
        FieldSpec("DAYS", "[1]", sv=True),
    ])
    assert row["NAME"] == "x" * 35
    assert row["INPUTTER_HIS"] == "ANN BOB"
    assert row["SECOND_DAY"] == dt.date(2024, 2, 1)
    assert row["SEGMENT"] == "RETAIL"
    assert row["PREFIX"] == "AB"
    assert row["AMOUNT"] == 10.5
    assert row["MISSING_FIELD"] == 0.0
    assert row["TAG"] == "AB123-x"
    assert row["DAYS"] == "20240131"


def test_nested_without_dollar_leaves_value(spark):
    row = _apply(spark, PAYLOAD, [FieldSpec("AMOUNT", "", "string", nested="upper(x)", sv=True)])
    assert row["AMOUNT"] == "10.5"
