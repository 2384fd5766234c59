"""Explode multi-value (VM) and sub-value (VS) fields into aligned rows.

Positions come from the decoded cells, not from re-splitting marker text,
so a gap stays a gap and a value containing ``#`` stays one value:

* ``V_M`` runs from 1 to the highest value position among the cells of all
  exploded fields;
* for each ``V_M``, ``V_S`` runs from 1 to the highest sub-value position of
  the VS fields' cells at that ``V_M``, at least 1;
* a change with no cells (nothing to explode, a delete, a bad payload) gives
  one row at (1, 1).

A change is exploded once, with one generator whose rows already carry every
field's cell at the row's position; fields are never exploded one by one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcweave.operators.decode import cell_at, marker_text_at, max_position

LIVE = "LIVE"
DELETED = "D"


def cell_column(name: str) -> str:
    return f"__cell_{name}"


def marker_column(name: str) -> str:
    return f"__mvat_{name}"


def positions(record: Column, vm_names: Sequence[str], vs_names: Sequence[str]) -> Column:
    """``array<struct<V_M int, V_S int>>`` of a change's positions."""
    names = list(dict.fromkeys(list(vm_names) + list(vs_names)))
    top_m = F.greatest(F.lit(1), *[max_position(record[n]) for n in names]) if names else F.lit(1)

    def top_s(m: Column) -> Column:
        subs = [F.array_max(F.transform(F.filter(record[n], lambda c: c["m"] == m),
                                        lambda c: c["s"])) for n in vs_names]
        return F.greatest(F.lit(1), *subs) if subs else F.lit(1)

    return F.flatten(F.transform(
        F.sequence(F.lit(1), top_m),
        lambda m: F.transform(F.sequence(F.lit(1), top_s(m)),
                              lambda s: F.struct(m.alias("V_M"), s.alias("V_S")))))


def explode_record(df: DataFrame, record: str, vm_names: Sequence[str], vs_names: Sequence[str],
                   keep: Sequence[str], marker_names: Sequence[str] = (),
                   extra_names: Sequence[str] = ()) -> DataFrame:
    """One row per position with each field's cell at that position.

    Adds ``V_M``, ``V_S``, ``__cell_<F>`` for every VM field (cell at
    (V_M, 1)) and VS field (cell at (V_M, V_S)), and ``__mvat_<F>`` (marker
    text of all cells at V_M) for the names in ``marker_names``.  Fields in
    ``extra_names`` get their (V_M, 1) cell without adding positions.
    """
    rec = F.col(record)

    def row(p: Column) -> Column:
        members = [p["V_M"].alias("V_M"), p["V_S"].alias("V_S")]
        members += [cell_at(rec[n], p["V_M"], 1).alias(cell_column(n)) for n in vm_names]
        members += [cell_at(rec[n], p["V_M"], p["V_S"]).alias(cell_column(n))
                    for n in vs_names if n not in vm_names]
        members += [cell_at(rec[n], p["V_M"], 1).alias(cell_column(n))
                    for n in extra_names if n not in vm_names and n not in vs_names]
        members += [marker_text_at(rec[n], p["V_M"]).alias(marker_column(n)) for n in marker_names]
        return F.struct(*members)

    rows = F.transform(positions(rec, vm_names, vs_names), row)
    return df.select(*keep, F.inline(rows))


def flag_status(action: Column) -> Column:
    """``'D'`` for an action of exactly ``'D'``, otherwise ``'LIVE'``."""
    return F.when(action == F.lit(DELETED), F.lit(DELETED)).otherwise(F.lit(LIVE))


def blob_position_status(df: DataFrame, index: str = "IDX", action: str = "COMMIT_ACTION") -> DataFrame:
    """V_M from the segment number (no default), V_S = 1, and the status:
    ``'D'`` for segment ``'0'`` (null or empty payload) or a delete."""
    deleted = (F.col(index) == F.lit("0")) | (F.col(action) == F.lit(DELETED))
    return (df.withColumn("V_M", F.col(index).try_cast("int"))
              .withColumn("V_S", F.lit(1))
              .withColumn("FLAG_STATUS", F.when(deleted, F.lit(DELETED)).otherwise(F.lit(LIVE))))
