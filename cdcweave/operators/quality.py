"""Data-quality side outputs: bad payloads, unknown tags, fill rates, failed casts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcweave.operators import decode as dec
from cdcweave.operators.fields import FieldInputs, output_column_name, source_text_columns
from cdcweave.sources.catalog import Dictionary
from cdcweave.spec import FieldSpec

# Start tag names of an XML payload (closing tags, comments and declarations excluded).
XML_START_TAG = r"<([^\s/>!?]+)"


def payload_problem(payload: Column, action: Column, decode_error: Column) -> Column:
    """Why a payload is unusable, or null.  A null payload is fine for a delete."""
    return (F.when(payload.isNull(), F.when(action != F.lit("D"), F.lit(dec.MISSING)))
             .otherwise(decode_error))


def unknown_xml_tags(payload: Column, dictionary: Dictionary,
                     row_tag: str = dec.XML_ROW_TAG) -> Column:
    """Distinct element names of a payload that the dictionary does not know."""
    known = F.array(*[F.lit(t) for t in (row_tag, *dictionary.tags)])
    return F.array_except(F.array_distinct(F.regexp_extract_all(dec.xml_tags_only(payload), F.lit(XML_START_TAG), 1)), known)


def unknown_blob_fields(payload: Column, dictionary: Dictionary,
                        field_sep: str = dec.FIELD_SEPARATOR) -> Column:
    """``c<position>`` of each non-empty field past the dictionary."""
    import re
    pieces = F.split(dec.latin1_text(payload), re.escape(dec._byte_char(field_sep)))
    limit = dictionary.max_position
    tagged = F.transform(pieces, lambda p, i: F.when((i + 1 > F.lit(limit)) & (p != F.lit("")),
                                                     F.concat(F.lit("c"), (i + 1).cast("string"))))
    return F.array_distinct(F.filter(tagged, lambda t: t.isNotNull()))


def field_fill_rates(decoded: DataFrame, dictionary: Dictionary, record: str = "REC") -> DataFrame:
    """Per dictionary field: rows with a record, rows where the field has a
    cell, and their ratio.  One aggregation over all fields at once."""
    # Conditional sums instead of a filter on the record: a filter on a
    # decoded value would be pushed below the decode and parse it twice.
    rec = F.col(record)
    filled = [F.sum(F.when(rec.isNotNull() & (F.size(rec[name]) > 0), F.lit(1)).otherwise(F.lit(0)))
              .alias(f"f{pos}") for pos, _, name in dictionary.entries]
    totals = decoded.agg(F.sum(F.when(rec.isNotNull(), F.lit(1)).otherwise(F.lit(0))).alias("ROW_COUNT"),
                         *filled)
    rows = F.array(*[F.struct(F.lit(name).alias("FIELD_NAME"), F.lit(pos).alias("FIELD_POSITION"),
                              F.coalesce(F.col(f"f{pos}"), F.lit(0)).alias("FILLED"))
                     for pos, _, name in dictionary.entries])
    out = totals.select(F.col("ROW_COUNT").cast("bigint").alias("ROW_COUNT"), F.inline(rows))
    return out.select("FIELD_NAME", F.col("FIELD_POSITION").cast("int"), "ROW_COUNT",
                      F.col("FILLED").cast("bigint"),
                      F.when(F.col("ROW_COUNT") > 0, F.col("FILLED") / F.col("ROW_COUNT"))
                       .cast("double").alias("FILL_RATE"))


def cast_failures(decoded_text: DataFrame, specs: Sequence[FieldSpec]) -> DataFrame:
    """Per typed output column: rows with source text, and rows among them
    whose converted value is null.  ``decoded_text`` holds ``__src_<name>``
    (source text) and the converted output columns side by side."""
    typed = [s for s in specs if (s.target_type or "string").lower() != "string"
             and s.transform.kind != "raw"]
    aggs = []
    for s in typed:
        name = output_column_name(s)
        src = F.col(f"__src_{name}")
        with_text = src.isNotNull() & (src != F.lit(""))
        aggs += [F.sum(with_text.cast("long")).alias(f"w_{name}"),
                 F.sum((with_text & F.col(name).isNull()).cast("long")).alias(f"x_{name}")]
    totals = decoded_text.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(output_column_name(s)).alias("FIELD"),
                              F.coalesce(F.col(f"w_{output_column_name(s)}"), F.lit(0)).alias("WITH_TEXT"),
                              F.coalesce(F.col(f"x_{output_column_name(s)}"), F.lit(0)).alias("FAILURES"))
                     for s in typed])
    return totals.select(F.inline(rows)).select("FIELD", F.col("WITH_TEXT").cast("bigint"),
                                                F.col("FAILURES").cast("bigint"))


def source_text_projection(specs: Sequence[FieldSpec], inputs: FieldInputs) -> list[Column]:
    return [col.alias(f"__src_{output_column_name(s)}") for s, col in source_text_columns(specs, inputs)]
