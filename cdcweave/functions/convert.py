"""Strict parsing and typed casts that never fail a job.

Every conversion returns null for text that does not have exactly the
expected shape.  Spark's own parsers are lenient in places (fewer fraction
digits, surrounding spaces, exponents), so each parse is guarded by a pattern
that states the accepted shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope time text: date, space, time with exactly six fraction digits.
ENVELOPE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ENVELOPE_TS_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"
# Business dates: eight digits, yyyyMMdd.
DATE_FORMAT = "yyyyMMdd"
DATE_SHAPE = r"^[0-9]{8}\z"
# Field timestamps: ten digits, yyMMddHHmm, years 2000-2099.
FIELD_TS_FORMAT = "yyMMddHHmm"
FIELD_TS_SHAPE = r"^[0-9]{10}\z"
# Decimal integer text (commit sequence numbers).
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
# Numeric text: optional sign, digits, optional decimal point.
NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def envelope_time(text: Column) -> Column:
    """Envelope time text as a zone-less timestamp; null for any other shape.

    The wall-clock value is kept as written, whatever the session time zone.
    A cast reads text of this shape several times as fast as a format does.
    """
    return F.when(text.rlike(ENVELOPE_TS_SHAPE), text.try_cast("timestamp_ntz"))


def commit_scn(text: Column) -> Column:
    """Commit sequence number text as a 64-bit integer; null if not an integer."""
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """yyyyMMdd text as a date; null unless eight digits forming a real date."""
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, DATE_FORMAT))


def parse_timestamp(text: Column) -> Column:
    """yyMMddHHmm text as the UTC instant it names, whatever the session zone."""
    utc = F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(FIELD_TS_FORMAT + "Z"))
    return F.when(text.rlike(FIELD_TS_SHAPE), utc)


def first_chars(text: Column, length: int = 35) -> Column:
    """The first ``length`` characters (code points) of text."""
    return F.substring(text, 1, length)


# Spark SQL type names that take the numeric-text guard.
NUMERIC_TYPE_NAMES = ("tinyint", "byte", "smallint", "short", "int", "integer", "bigint",
                      "long", "float", "real", "double", "decimal", "dec", "numeric")


def is_numeric_type(target: str) -> bool:
    base = target.strip().lower().split("(")[0].strip()
    return base in NUMERIC_TYPE_NAMES


def typed_cast(value: Column, target: str) -> Column:
    """Cast to the spec's target type; bad text gives null, never an error.

    ``string`` means no cast.  Numeric targets accept only plain decimal text
    (optional sign, digits, optional point); out-of-range values give null.
    """
    target = (target or "string").strip()
    if target.lower() == "string":
        return value
    if is_numeric_type(target):
        text = value.cast("string")
        number = text.try_cast(target)
        # Only float types can overflow to infinity; the comparison is false for a null.
        fits = F.abs(number.cast("double")) < F.lit(float("inf"))
        return F.when(text.rlike(NUMBER_SHAPE) & fits, number).otherwise(F.lit(None).cast(target))
    return value.try_cast(target)
