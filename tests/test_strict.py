"""Odd payloads, numbers and spellings, merges that were cut off, and many hot records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdcweave.functions.convert import commit_scn, typed_cast
from cdcweave.operators.decode import decode_xml_record
from cdcweave.operators.fields import FieldInputs, apply_fields
from cdcweave.operators.ordered import HotKeySplit, with_neighbours
from cdcweave.operators.warehouse import POSITION, merge_into_table
from cdcweave.sources.catalog import dictionary_from_rows
from cdcweave.spec import FieldSpec

FIELDS = dictionary_from_rows("T", [(1, "c1", "A"), (2, "c2", "B")])


@pytest.mark.parametrize("payload,value", [
    ("<row><c1>  </c1><c2>x</c2></row>", "  "),
    ("<row><c1 m=\"1\"> \n </c1></row>\n", " \n "),
    ("<row> <c1>a b </c1> </row> <!-- end -->", "a b "),
    ("<row><c1></c1></row>", None),
])
def test_blank_values_survive(spark, payload, value):
    df = spark.createDataFrame([(payload,)], "XMLRECORD string")
    row = decode_xml_record(df, FIELDS, error="E").first()
    assert row.E is None and [c.v for c in row.REC.A] == ([] if value is None else [value])


@pytest.mark.parametrize("payload", ["<row><c1>a</c1></row>junk", "<row><c1>a</c1></row><row><c1>b</c1></row>",
                                     "<row><c1>a</c1>", "junk"])
def test_text_beside_the_root_is_malformed(spark, payload):
    row = decode_xml_record(spark.createDataFrame([(payload,)], "XMLRECORD string"), FIELDS, error="E").first()
    assert row.REC is None and row.E == "MALFORMED"


def test_numbers_with_a_newline_or_beyond_the_type_are_null(spark):
    df = spark.createDataFrame([("12\n",), ("9" * 400,), ("12",)], "t string")
    rows = df.select(typed_cast(F.col("t"), "double"), typed_cast(F.col("t"), "int"),
                     typed_cast(F.col("t"), "decimal(10,2)").cast("string"), commit_scn(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(None,) * 4, (None,) * 4, (12.0, 12, "12.00", 12)]


@pytest.mark.parametrize("spelling,value,want", [
    ("parse_date($, 'yyyy-MM-dd') D", "2026-11-05", dt.date(2026, 11, 5)),
    ("parse_date([1], 'yyyy-MM-dd') D", "2026-11-05", dt.date(2026, 11, 5)),
    ("PARSE_DATE([1]) D", "20261105", dt.date(2026, 11, 5)),
    ("field_part([1], '-', 3) D", "a-b-c", "c"),
    ("field_part($, '-', 4) D", "a-b-c", None),
    ("field_part($, '_', 2) D", "a__b", ""),
    ("field_part($, '.', 2) D", "a.b", "b"),
])
def test_named_transforms_take_arguments(spark, spelling, value, want):
    inputs = FieldInputs(scalar=F.col, marker=F.col)
    out = apply_fields(spark.createDataFrame([(value,)], "F string"), [FieldSpec("F", spelling)], inputs, keep=[])
    assert out.columns == ["D"] and out.first().D == want


def test_a_merge_cut_off_while_staging_loses_nothing(spark, tmp_path):
    schema = (f"RECID string, COMMIT_SCN long, COMMIT_TS timestamp_ntz, REPLICAT_TS timestamp_ntz, "
              f"{POSITION} string, BANKING_DATE date")
    at, days = dt.datetime(2026, 11, 5), [dt.date(2026, 11, 5), dt.date(2026, 11, 6), None]
    rows = lambda scn: spark.createDataFrame([(f"r{i}", scn, at, at, "1", day) for i, day in enumerate(days)], schema)
    table, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    merge_into_table(rows(1), table, staging, ["RECID", "BANKING_DATE"])
    # What a crash leaves: one of the dates, and no success marker.
    (rows(2).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy("BANKING_DATE").parquet(staging))
    merged = merge_into_table(rows(2), table, staging, ["RECID", "BANKING_DATE"])
    assert sorted((r.RECID, r.COMMIT_SCN) for r in merged.collect()) == [("r0", 2), ("r1", 2), ("r2", 2)]


def test_every_hot_record_is_split(spark):
    rows = spark.range(300 * 24).select((F.col("id") % 300).alias("k"), F.col("id").alias("scn"))
    split = with_neighbours(rows, ["k"], ["scn"], "scn", ["scn"], HotKeySplit(min_hot_rows=10, rows_per_range=6))
    plain = with_neighbours(rows, ["k"], ["scn"], "scn", ["scn"])
    columns = sorted(plain.columns)
    assert split.select(columns).exceptAll(plain.select(columns)).count() == 0 and split.count() == 7200


def test_rows_that_take_long_to_compute_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count_and_return(value):
        computed.add(1)
        return value

    slow = F.udf(count_and_return, "long").asNondeterministic()
    source = spark.range(400).select((F.col("id") % 4).alias("k"), F.col("id").alias("scn"))
    for least in (1_000, 10):
        computed.value = 0
        rows = source.withColumn("v", slow("scn")).where("v >= 0")
        found = with_neighbours(rows, ["k"], ["scn"], "scn", ["v"], HotKeySplit(min_hot_rows=least, rows_per_range=20), source)
        assert sorted((r.scn, r["__prev_v"], r["__seq"]) for r in found.collect()) == [
            (i, i - 4 if i > 3 else None, i // 4 + 1) for i in range(400)]
        assert computed.value == 400
