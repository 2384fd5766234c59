"""End-to-end flows from change events to typed, dated sink rows.

Three flows cover every request:

* **single** (no VM or VS spec): one row per change;
* **multi-value** (some VM or VS spec): one row per change and position,
  with ``V_M``, ``V_S`` and ``FLAG_STATUS``;
* **blob split** (no field specs): one row per payload segment.

Each is one Spark query.  The calendar is broadcast (after a size check)
and joined before decoding, so changes without a calendar row are never
decoded; the payload is decoded once per change in its own projection;
single values are transformed once per change, before the explode.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcweave.operators import decode as dec
from cdcweave.operators.calendar import with_banking_date
from cdcweave.operators.envelope import SINK_ENVELOPE, clock_column, with_sink_envelope
from cdcweave.operators.explode import (DELETED, blob_position_status, cell_column,
                                        explode_record, flag_status, marker_column)
from cdcweave.operators.fields import FieldInputs, apply_fields, output_column_name
from cdcweave.sources.catalog import Dictionary
from cdcweave.spec import FieldSpec, Request

REC = "REC"


def decode_record(df: DataFrame, dictionary: Dictionary, binary: bool, payload: str = "XMLRECORD",
                  out: str = REC, error: str | None = None,
                  field_sep: str = dec.FIELD_SEPARATOR) -> DataFrame:
    """Decode the payload into the record struct with the matching decoder.

    Changes that have the record already, as those of a decoded source, stay as they are.
    """
    if out in df.columns and error is None:
        return df
    if binary:
        return dec.decode_blob_record(df, dictionary, payload, out, error, field_sep=field_sep)
    return dec.decode_xml_record(df, dictionary, payload, out, error)


def record_inputs(dictionary: Dictionary, record: str = REC) -> FieldInputs:
    """Field inputs of a decoded, unexploded change."""
    rec = F.col(record)

    def scalar(name: str) -> Column:
        return dec.first_cell(rec[name]) if dictionary.has(name) else F.lit(None).cast("string")

    def marker(name: str) -> Column:
        return dec.marker_text(rec[name]) if dictionary.has(name) else F.lit(None).cast("string")

    return FieldInputs(scalar, marker)


def exploded_inputs() -> FieldInputs:
    """Field inputs of an exploded row (cells at the row's position)."""
    return FieldInputs(lambda n: F.col(cell_column(n)), lambda n: F.col(marker_column(n)))


def blob_separator(request: Request | None) -> str:
    if request is not None and request.blob_delim:
        return request.blob_delim
    return dec.FIELD_SEPARATOR


def sink_base(changes: DataFrame, calendar: DataFrame, clock: dt.datetime | Column | None = None,
              calendar_key: str = "RECID") -> DataFrame:
    """Envelope columns of a sink plus BANKING_DATE, calendar-matched rows only.

    ``calendar_key`` names the calendar column that holds the changes' lookup keys.
    """
    enveloped = with_sink_envelope(changes, clock_column(clock))
    return with_banking_date(enveloped, calendar, key=calendar_key)


def fields_dictionary(fields: Sequence[FieldSpec], dictionary: Dictionary) -> Dictionary:
    """The dictionary entries that field specs read, so that no others are decoded.

    Specs that read no payload field keep the whole dictionary, so the
    decoded record still tells a usable payload from a broken one.
    """
    restricted = dictionary.restrict(s.source_field for s in fields)
    return restricted if restricted.entries else dictionary


def request_dictionary(request: Request, dictionary: Dictionary) -> Dictionary:
    """The dictionary entries a request reads (its specs' source fields)."""
    return fields_dictionary(request.fields, dictionary)


def single_sink(changes: DataFrame, calendar: DataFrame, request: Request, dictionary: Dictionary,
                clock: dt.datetime | Column | None = None, calendar_key: str = "RECID") -> DataFrame:
    """Single-value flow: one typed, dated row per calendar-matched change."""
    dictionary = request_dictionary(request, dictionary)
    base = sink_base(changes, calendar, clock, calendar_key)
    decoded = decode_record(base, dictionary, request.is_binary, field_sep=blob_separator(request))
    return apply_fields(decoded, request.selected(), record_inputs(dictionary),
                        keep=list(SINK_ENVELOPE), tail=["BANKING_DATE"])


def _sv_with_record(decoded: DataFrame, request: Request, dictionary: Dictionary,
                    keep: Sequence[str]) -> DataFrame:
    """Transform single values once per change, keeping the record for the explode."""
    return apply_fields(decoded, request.sv_fields, record_inputs(dictionary),
                        keep=list(keep), tail=[REC])


def _token_readers(specs: Sequence[FieldSpec]) -> list[str]:
    return list(dict.fromkeys(s.source_field for s in specs if s.transform.reads_tokens))


def exploded_field_names(request: Request, dictionary: Dictionary) -> tuple[list[str], list[str]]:
    """Dictionary names of the request's VM and VS fields."""
    vm = [s.source_field for s in request.vm_fields if dictionary.has(s.source_field)]
    vs = [s.source_field for s in request.vs_fields if dictionary.has(s.source_field)]
    return vm, vs


def multivalue_sink(changes: DataFrame, calendar: DataFrame, request: Request, dictionary: Dictionary,
                    clock: dt.datetime | Column | None = None,
                    tombstones: DataFrame | None = None, calendar_key: str = "RECID") -> DataFrame:
    """Multi-value flow: one typed, dated row per change and position.

    ``tombstones`` (POS, V_M, V_S) adds, for each delivery of those changes,
    a ``'D'`` row per retracted position with null exploded fields and the
    change's envelope, single values and banking date.
    """
    dictionary = request_dictionary(request, dictionary)
    base = sink_base(changes, calendar, clock, calendar_key)
    decoded = decode_record(base, dictionary, request.is_binary, field_sep=blob_separator(request))
    envelope = list(SINK_ENVELOPE)
    sv_names = [output_column_name(s) for s in request.sv_fields]
    with_sv = _sv_with_record(decoded, request, dictionary, envelope + ["BANKING_DATE"])
    vm, vs = exploded_field_names(request, dictionary)
    multi_specs = request.vm_fields + request.vs_fields
    carried = envelope + sv_names + ["BANKING_DATE"]
    markers = [n for n in _token_readers(multi_specs) if dictionary.has(n)]
    exploded = explode_record(with_sv, REC, vm, vs, keep=carried, marker_names=markers)
    exploded = _fill_missing_cells(exploded, multi_specs, dictionary)
    flagged = exploded.withColumn("FLAG_STATUS", flag_status(F.col("COMMIT_ACTION")))
    if tombstones is not None:
        retracted = with_sv.drop(REC).join(tombstones.select("POS", "V_M", "V_S"), "POS")
        for column in flagged.columns:
            if column not in retracted.columns and column != "FLAG_STATUS":
                retracted = retracted.withColumn(column, F.lit(None).cast("string"))
        retracted = retracted.withColumn("FLAG_STATUS", F.lit(DELETED))
        flagged = flagged.unionByName(retracted.select(*flagged.columns))
    return apply_fields(flagged, multi_specs, exploded_inputs(), keep=envelope + sv_names,
                        tail=["V_M", "V_S", "FLAG_STATUS", "BANKING_DATE"])


def _fill_missing_cells(df: DataFrame, specs: Sequence[FieldSpec], dictionary: Dictionary) -> DataFrame:
    """Null inputs for exploded specs whose field is not in the dictionary."""
    for spec in specs:
        name = spec.source_field
        if not dictionary.has(name):
            df = df.withColumn(cell_column(name), F.lit(None).cast("string"))
            df = df.withColumn(marker_column(name), F.lit(None).cast("string"))
    return df


def split_sink(changes: DataFrame, calendar: DataFrame, clock: dt.datetime | Column | None = None,
               field_sep: str = dec.FIELD_SEPARATOR, calendar_key: str = "RECID") -> DataFrame:
    """Blob-split flow: one dated row per payload segment, with status."""
    base = sink_base(changes, calendar, clock, calendar_key)
    segments = dec.split_blob(base, "XMLRECORD", field_sep)
    status = blob_position_status(segments)
    return status.select(*SINK_ENVELOPE, "VALUE", "V_M", "V_S", "FLAG_STATUS", "BANKING_DATE")
