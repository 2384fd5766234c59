"""Token transforms on marker text, and strict conversions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cdcweave.functions import convert, tokens


def _one(spark, values, fn, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_mv_tokens_fixtures(spark):
    cases = {
        "1:a#2:b#s2:c": ["a", "b", "c"],
        "1:a#3:c": ["a", "c"],
        "1:a#2:#3:c": ["a", "c"],
        "a#b": ["a", "b"],
        "10:30": ["30"],
        "1:10:30#2:11:45": ["10:30", "11:45"],
        "1:a#:b": ["a", ":b"],
        "": [],
    }
    got = _one(spark, list(cases), tokens.mv_tokens)
    assert got == list(cases.values())
    assert _one(spark, [None], tokens.mv_tokens) == [None]


def test_inputter_history_fixtures(spark):
    cases = {
        "1:11_ANN_X#2:12_BOB_Y": "ANN BOB",
        "1:BAD#2:12_BOB_Y": "BOB",
        "1:11_ANN_X#2:BAD": "ANN null",
        "1:11_Anull_X#2:12_BOB": "ABOB",
    }
    assert _one(spark, list(cases), tokens.inputter_history) == list(cases.values())
    assert _one(spark, [None], tokens.inputter_history) == [None]


def test_inputter_history_is_cut_at_4000_characters(spark):
    long = "#".join(f"{i}:1_{'U' * 50}_X" for i in range(1, 200))
    (value,) = _one(spark, [long], tokens.inputter_history)
    assert len(value) == 4000


def test_string_join_and_nth(spark):
    assert _one(spark, ["1:a#2:b#s2:c"], lambda c: tokens.string_join(c, "*")) == ["a*b*c"]
    assert _one(spark, ["1:a#2:b#s2:c"], lambda c: tokens.string_join(c)) == ["a b c"]
    assert _one(spark, ["1:a#2:b"], lambda c: tokens.string_join(c, "")) == ["ab"]
    assert _one(spark, ["1:#2:"], lambda c: tokens.string_join(c)) == [""]
    assert _one(spark, ["1:a#3:c"], lambda c: tokens.nth_token(c, 2)) == ["c"]
    assert _one(spark, ["1:a#3:c"], lambda c: tokens.nth_token(c, 3)) == [None]


def test_delimited_part(spark):
    got = _one(spark, ["11_ANN_X", "BAD", "a_", "a_b", None], lambda c: tokens.delimited_part(c))
    assert got == ["ANN", None, "", "b", None]


def test_parse_date_is_strict(spark):
    got = _one(spark, ["20240131", "20250230", "2024-03-01", "", " 20240131", None], convert.parse_date)
    assert got == [dt.date(2024, 1, 31), None, None, None, None, None]


def test_parse_timestamp_years_2000_to_2099(spark):
    got = _one(spark, ["2401310930", "9912312359", "24013109301", "x"], convert.parse_timestamp)
    assert got == [dt.datetime(2024, 1, 31, 9, 30), dt.datetime(2099, 12, 31, 23, 59), None, None]


def test_envelope_time_needs_six_fraction_digits(spark):
    got = _one(spark, ["2026-11-05 00:08:48.427340", "2026-11-05 00:08:48",
                       "2026-11-05T00:08:48.427340", "2026-11-05 00:08:48.4273"], convert.envelope_time)
    assert got == [dt.datetime(2026, 11, 5, 0, 8, 48, 427340), None, None, None]


def test_envelope_time_is_a_real_time(spark):
    got = _one(spark, ["2024-02-29 23:59:59.999999", "2023-02-29 00:00:00.000000", "0000-01-01 00:00:00.000000",
                       "2024-01-01 24:00:00.000000", "2024-01-01 00:00:60.000000"], convert.envelope_time)
    assert got == [dt.datetime(2024, 2, 29, 23, 59, 59, 999999), None, None, None, None]


def test_commit_scn_compares_as_numbers(spark):
    got = _one(spark, ["9797041200", "10000000000", "12a", None], convert.commit_scn)
    assert got == [9797041200, 10000000000, None, None]
    assert got[0] < got[1]


def test_typed_cast_rejects_junk(spark):
    values = ["10.5", "", "N/A", "1,234.50", "ABC", " 12", "1e5", "-3", "99999999999999999999", None]
    dbl = _one(spark, values, lambda c: convert.typed_cast(c, "double"))
    assert dbl == [10.5, None, None, None, None, None, None, -3.0, 1e20, None]
    ints = _one(spark, values, lambda c: convert.typed_cast(c, "int"))
    assert ints == [None, None, None, None, None, None, None, -3, None, None]
    dec = _one(spark, ["10.5", "1.234", "12345678901234567890"], lambda c: convert.typed_cast(c, "decimal(18,2)"))
    assert dec == [Decimal("10.50"), Decimal("1.23"), None]
    assert _one(spark, ["x"], lambda c: convert.typed_cast(c, "string")) == ["x"]


def test_time_parsing_does_not_depend_on_the_session_zone(spark):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "America/New_York")
    try:
        df = spark.createDataFrame([("2603080230", "2026-03-08 02:30:00.000000")], "f string, e string")
        row = df.select(F.unix_seconds(convert.parse_timestamp(F.col("f"))).alias("u"),
                        convert.envelope_time(F.col("e")).cast("string").alias("w")).collect()[0]
        assert row.u == int(dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp())
        assert row.w == "2026-03-08 02:30:00"
    finally:
        spark.conf.set(key, before)
