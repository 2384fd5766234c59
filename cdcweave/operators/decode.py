"""Payload decoding: XML text and delimited blobs into one record shape.

Both decoders produce the same column, a struct with one member per
dictionary field.  Each member is the field's cells as an array of
``struct<m int, s int, v string>`` sorted by value position ``m`` and
sub-value position ``s``; a field without cells has an empty array.  The
struct is null when the payload is null, empty or cannot be decoded.

From that struct the rest of the library reads:

* the cell at (1, 1), which is what a plain field lookup returns;
* marker text (``1:1.5#3:3.5``) for token transforms;
* cells at any (m, s) for explodes, without re-parsing text, so values that
  contain ``#`` stay whole.

``record_map`` renders the struct as the string map of the mapped stage:
key ``F`` for the (1, 1) cell and ``F_multivalue`` for the marker text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcweave.sources.catalog import Dictionary

CELL_TYPE = T.StructType([
    T.StructField("m", T.IntegerType()),
    T.StructField("s", T.IntegerType()),
    T.StructField("v", T.StringType()),
])
CELLS_TYPE = T.ArrayType(CELL_TYPE)
MULTIVALUE_SUFFIX = "_multivalue"

# XML layout options: the element of one record, and the attributes holding
# the value and sub-value positions.
XML_ROW_TAG = "row"
XML_POSITION_ATTR = "m"
XML_SUBVALUE_ATTR = "s"
_CORRUPT = "_corrupt_record"
# Comments, CDATA sections and instructions, which may hold anything that looks like a tag.
_NO_TAGS = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
# Stands before blank text while it is parsed; a private-use character.
_BLANK = "\ue000"

# Blob layout: separator bytes for fields, values and sub-values.
FIELD_SEPARATOR = "FE"
VALUE_SEPARATOR = "FD"
SUBVALUE_SEPARATOR = "FC"

# Reasons a payload cannot be decoded.
MISSING = "MISSING"
EMPTY = "EMPTY"
MALFORMED = "MALFORMED"
INVALID_UTF8 = "INVALID_UTF8"


def empty_cells() -> Column:
    return F.array().cast(CELLS_TYPE)


def _byte_char(hex_byte: str) -> str:
    """The ISO-8859-1 character that stands for one byte."""
    return bytes.fromhex(hex_byte).decode("latin-1")


def latin1_text(payload: Column) -> Column:
    """Bytes as text, one character per byte, so any byte can be split on."""
    return F.decode(payload, "ISO-8859-1")


def utf8_piece(latin_piece: Column) -> Column:
    """A piece of ``latin1_text`` turned back into bytes and read as UTF-8.

    Every byte that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    return F.make_valid_utf8(F.encode(latin_piece, "ISO-8859-1").cast("string"))


# ---------------------------------------------------------------- XML

def _xml_schema(dictionary: Dictionary, position_attr: str, subvalue_attr: str) -> T.StructType:
    element = T.ArrayType(T.StructType([
        T.StructField("_VALUE", T.StringType()),
        T.StructField("_" + position_attr, T.StringType()),
        T.StructField("_" + subvalue_attr, T.StringType()),
    ]))
    return T.StructType([T.StructField(tag, element) for tag in dictionary.tags]
                        + [T.StructField(_CORRUPT, T.StringType())])


def xml_tags_only(payload: Column) -> Column:
    """The payload without comments, CDATA sections and instructions."""
    return F.when(payload.contains("<!") | payload.contains("<?"), F.regexp_replace(payload, _NO_TAGS, "")).otherwise(payload)


def _unmarked(value: Column) -> Column:
    """Text as it was; only the mark before wholly blank text goes, never a character of the source."""
    return F.when(value.startswith(_BLANK) & value.rlike(rf"^{_BLANK}\s+\z"), F.substring(value, 2, 2**31 - 1)).otherwise(value)


def _xml_cells(elements: Column, position_attr: str, subvalue_attr: str) -> Column:
    present = F.filter(elements, lambda e: e["_VALUE"].isNotNull())
    cells = F.transform(present, lambda e: F.struct(
        F.coalesce(e["_" + position_attr].try_cast("int"), F.lit(1)).alias("m"),
        F.coalesce(e["_" + subvalue_attr].try_cast("int"), F.lit(1)).alias("s"),
        _unmarked(e["_VALUE"]).alias("v")))
    # Most fields have one value and no positions. Built without lambda functions, which
    # Spark interprets for each element, its cell takes a small part of the time.
    only = F.get(elements, F.lit(0))
    plain = (F.size(elements) == 1) & only["_" + position_attr].isNull() & only["_" + subvalue_attr].isNull()
    one = F.array(F.struct(F.lit(1).alias("m"), F.lit(1).alias("s"), _unmarked(only["_VALUE"]).alias("v")))
    return (F.when(elements.isNull(), empty_cells())
             .when(plain & only["_VALUE"].isNotNull(), one)
             .otherwise(F.sort_array(cells)))


def decode_xml_record(df: DataFrame, dictionary: Dictionary, payload: str = "XMLRECORD",
                      out: str = "REC", error: str | None = None,
                      row_tag: str = XML_ROW_TAG, position_attr: str = XML_POSITION_ATTR,
                      subvalue_attr: str = XML_SUBVALUE_ATTR) -> DataFrame:
    """Add the decoded record struct ``out`` (and optionally an error reason).

    Tags outside the dictionary are ignored.  Entities are unescaped; text is
    kept exactly, surrounding spaces included; an empty element is absent.
    A payload that is not well-formed gives a null record.
    """
    options = {
        "rowTag": row_tag,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT,
        "ignoreSurroundingSpaces": "false",
        "attributePrefix": "_",
        "valueTag": "_VALUE",
    }
    schema = _xml_schema(dictionary, position_attr, subvalue_attr)
    tmp = "__xml"
    text = F.col(payload)
    # The parser drops blank text, so a mark keeps it; it also stops after the
    # first root, so what follows is checked here, by patterns without nested
    # repeats, which would recurse once per character.
    # Both patterns are slow, so payloads that a plain search settles are spared them.
    marked = F.when(text.rlike(r">\s+</"), F.regexp_replace(text, r"(<[^<>/!?][^<>]*)>(\s+)</", f"$1>{_BLANK}$2</")).otherwise(text)
    tags = xml_tags_only(text)
    ends_once = F.concat(F.substring_index(text, f"</{row_tag}", 1), F.lit(f"</{row_tag}>")) == text
    one_root = F.when(ends_once, F.lit(True)).otherwise(
        tags.rlike(rf"(?:</{row_tag}\s*>|/>)\s*\z") & (F.regexp_count(tags, F.lit(rf"</{row_tag}\s*>")) <= 1))
    parsed = F.when((text != "") & one_root,
                    F.from_xml(marked, schema, options))
    staged = df.withColumn(tmp, parsed)
    ok = F.col(tmp).isNotNull() & F.col(tmp)[_CORRUPT].isNull()
    record = F.when(ok, F.struct(*[
        _xml_cells(F.col(tmp)[tag], position_attr, subvalue_attr).alias(name)
        for _, tag, name in dictionary.entries]))
    staged = staged.withColumn(out, record)
    if error:
        staged = staged.withColumn(error, F.when(text.isNull(), F.lit(MISSING))
                                   .when(F.length(text) == 0, F.lit(EMPTY))
                                   .when(~ok, F.lit(MALFORMED)))
    return staged.drop(tmp)


# ---------------------------------------------------------------- blob

def _blob_cells(field_piece: Column, value_sep: str, sub_sep: str) -> Column:
    values = F.split(field_piece, re.escape(value_sep))
    nested = F.transform(values, lambda val, i: F.transform(
        F.split(val, re.escape(sub_sep)),
        lambda sub, j: F.struct((i + 1).alias("m"), (j + 1).alias("s"), sub.alias("raw"))))
    present = F.filter(F.flatten(nested), lambda c: c["raw"] != F.lit(""))
    cells = F.transform(present, lambda c: F.struct(
        c["m"].alias("m"), c["s"].alias("s"), utf8_piece(c["raw"]).alias("v")))
    return F.coalesce(cells, empty_cells())


def decode_blob_record(df: DataFrame, dictionary: Dictionary, payload: str = "XMLRECORD",
                       out: str = "REC", error: str | None = None,
                       field_sep: str = FIELD_SEPARATOR, value_sep: str = VALUE_SEPARATOR,
                       subvalue_sep: str = SUBVALUE_SEPARATOR) -> DataFrame:
    """Add the decoded record struct for delimited binary payloads.

    Fields are split at ``field_sep`` and matched to dictionary positions
    (pieces past the dictionary are ignored), values at ``value_sep`` and
    sub-values at ``subvalue_sep``.  Each piece is read as UTF-8 with invalid
    bytes replaced; an empty piece is absent.  Null or empty payloads give a
    null record.
    """
    fs, vs, ss = _byte_char(field_sep), _byte_char(value_sep), _byte_char(subvalue_sep)
    tmp = "__pieces"
    blob = F.col(payload)
    usable = blob.isNotNull() & (F.length(blob) > 0)
    staged = df.withColumn(tmp, F.when(usable, F.split(latin1_text(blob), re.escape(fs))))
    record = F.when(F.col(tmp).isNotNull(), F.struct(*[
        _blob_cells(F.try_element_at(F.col(tmp), F.lit(position)), vs, ss).alias(name)
        for position, _, name in dictionary.entries]))
    staged = staged.withColumn(out, record)
    if error:
        staged = staged.withColumn(error, F.when(blob.isNull(), F.lit(MISSING))
                                   .when(F.length(blob) == 0, F.lit(EMPTY))
                                   .when(~blob_is_valid_utf8(blob, fs, vs, ss), F.lit(INVALID_UTF8)))
    return staged.drop(tmp)


def blob_is_valid_utf8(blob: Column, field_sep: str = _byte_char(FIELD_SEPARATOR),
                       value_sep: str = _byte_char(VALUE_SEPARATOR),
                       subvalue_sep: str = _byte_char(SUBVALUE_SEPARATOR)) -> Column:
    """Whether every piece between separator bytes is valid UTF-8.

    Replacing each separator byte with an ASCII byte keeps a valid piece valid
    and an invalid one invalid, so the whole blob can be checked at once.
    """
    seps = field_sep + value_sep + subvalue_sep
    neutral = F.translate(latin1_text(blob), seps, "," * len(seps))
    return F.is_valid_utf8(F.encode(neutral, "ISO-8859-1").cast("string"))


def split_blob(df: DataFrame, payload: str = "XMLRECORD", field_sep: str = FIELD_SEPARATOR,
               index: str = "IDX", value: str = "VALUE") -> DataFrame:
    """One row per segment between field separators, with no dictionary.

    ``IDX`` is the 1-based segment number as text; empty segments are kept.
    A null or empty payload gives one row with ``IDX = '0'`` and a null value.
    """
    fs = _byte_char(field_sep)
    blob = F.col(payload)
    segments = F.transform(F.split(latin1_text(blob), re.escape(fs)), lambda seg, i: F.struct(
        (i + 1).cast("string").alias(index), utf8_piece(seg).alias(value)))
    deleted = F.array(F.struct(F.lit("0").alias(index), F.lit(None).cast("string").alias(value)))
    rows = F.when(blob.isNull() | (F.length(blob) == 0), deleted).otherwise(segments)
    others = [c for c in df.columns if c != payload]
    return df.select(*others, F.inline(rows))


# ---------------------------------------------------------------- cell access

def cell_at(cells: Column, m, s) -> Column:
    """Value of the cell at (m, s); null in a gap."""
    m = m if isinstance(m, Column) else F.lit(m)
    s = s if isinstance(s, Column) else F.lit(s)
    hit = F.filter(cells, lambda c: (c["m"] == m) & (c["s"] == s))
    return F.try_element_at(hit, F.lit(1))["v"]


def first_cell(cells: Column) -> Column:
    """Value of the cell at (1, 1), which a plain field lookup returns.

    Cells are sorted by (m, s), so that cell can only be the first one.
    """
    head = F.try_element_at(cells, F.lit(1))
    return F.when((head["m"] == 1) & (head["s"] == 1), head["v"])


def _marker(c: Column) -> Column:
    return F.when(c["s"] == 1, F.concat(c["m"].cast("string"), F.lit(":"), c["v"])) \
        .otherwise(F.concat(F.lit("s"), c["s"].cast("string"), F.lit(":"), c["v"]))


def marker_text(cells: Column) -> Column:
    """All cells as marker text, in (m, s) order; null without cells."""
    return (F.when(F.size(cells) == 1, _marker(F.get(cells, F.lit(0))))
             .when(F.size(cells) > 1, F.array_join(F.transform(cells, _marker), "#")))


def marker_text_at(cells: Column, m: Column) -> Column:
    """Marker text of the cells of value position ``m`` only."""
    return marker_text(F.filter(cells, lambda c: c["m"] == m))


def max_position(cells: Column) -> Column:
    return F.array_max(F.transform(cells, lambda c: c["m"]))


def record_map(record: Column, dictionary: Dictionary) -> Column:
    """The decoded record as ``map<string,string>`` with F and F_multivalue keys."""
    entries = []
    for name in dictionary.names:
        cells = record[name]
        entries.append(F.struct(F.lit(name).alias("key"), first_cell(cells).alias("value")))
        entries.append(F.struct(F.lit(name + MULTIVALUE_SUFFIX).alias("key"),
                                marker_text(cells).alias("value")))
    present = F.filter(F.array(*entries), lambda e: e["value"].isNotNull())
    return F.when(record.isNotNull(), F.map_from_entries(present))
