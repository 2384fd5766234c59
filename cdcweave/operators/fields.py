"""Field specs compiled into columns.

Each requested field goes through the same three steps in every context
(a single-value row, an exploded row, or a single value carried beside
exploded rows):

1. **input**: the field's scalar cell, its marker text or its n-th token;
2. **transform**: lookup, token join, date or time parse, substring, part,
   inputter history, a Spark function on the field or a free select item;
3. **finish**: the ``nested`` wrapper (in place of ``$``), the typed cast and
   the output name.

The steps are three projections that Catalyst collapses; templates that name
Spark functions are parsed by Spark itself over the step's temporary column.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcweave.functions import convert, tokens
from cdcweave.spec import ENVELOPE_RECID, FieldSpec

_RAW_ALIAS = re.compile(r"\s+AS\s+`?([A-Za-z_][A-Za-z0-9_]*)`?\s*$", re.I)

BUILTIN_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "parse_date": convert.parse_date,
    "parse_timestamp": convert.parse_timestamp,
    "substring": convert.first_chars,
    "field_part": lambda c: tokens.delimited_part(c, "_", 2),
}
# The same transforms with arguments of their own, as Spark expressions over the input {0}.
WITH_ARGUMENTS = {
    "parse_date": "CAST(try_to_timestamp({0}, {1}) AS DATE)",
    "parse_timestamp": "try_to_timestamp({0}, {1})",
    "substring": "substring({0}, {1})",
    # Split at the literal delimiter {2}; part {3} may be empty, and is null only where there is none.
    "field_part": r"try_element_at(split({0}, concat('\\Q', {2}, '\\E')), {3})",
}


def _builtin(name: str, arguments: str | None, column: str) -> Column:
    if arguments:
        first, _, last = arguments.rpartition(",")
        return F.expr(WITH_ARGUMENTS[name].format(f"`{column}`", arguments, first, last))
    return BUILTIN_FUNCTIONS[name](F.col(column))


@dataclass(frozen=True)
class FieldInputs:
    """Where a context finds a field's scalar value and its marker text."""

    scalar: Callable[[str], Column]
    marker: Callable[[str], Column]
    recid: Column | None = None

    def recid_column(self) -> Column:
        return self.recid if self.recid is not None else F.col(ENVELOPE_RECID)


def output_column_name(spec: FieldSpec) -> str:
    t = spec.transform
    if t.kind == "raw":
        m = _RAW_ALIAS.search(t.expression or "")
        return m.group(1) if m else spec.name
    return spec.output_name


def _in(i: int) -> str:
    return f"__in{i}"


def _mv(i: int) -> str:
    return f"__mv{i}"


def _val(i: int) -> str:
    return f"__f{i}"


def input_columns(spec: FieldSpec, i: int, inputs: FieldInputs) -> list[Column]:
    """Step 1: the inputs the spec's transform reads."""
    t = spec.transform
    reads_recid = spec.name == ENVELOPE_RECID and t.kind in ("function", "function_on_nth")
    if t.kind == "raw":
        return [F.expr(t.expression).alias(_in(i))]
    if t.kind in ("inputter_history", "join", "nth"):
        return [inputs.marker(spec.source_field).alias(_mv(i))]
    if t.kind == "function_on_nth":
        marker = inputs.recid_column() if reads_recid else inputs.marker(spec.source_field)
        return [tokens.nth_token(marker, t.n).alias(_in(i))]
    scalar = inputs.recid_column() if reads_recid else inputs.scalar(spec.source_field)
    return [scalar.alias(_in(i))]


def transform_column(spec: FieldSpec, i: int) -> Column:
    """Step 2: the transform over the step-1 columns."""
    t = spec.transform
    if t.kind in ("lookup", "raw"):
        return F.col(_in(i))
    if t.kind == "inputter_history":
        return tokens.inputter_history(F.col(_mv(i)))
    if t.kind == "join":
        return tokens.string_join(F.col(_mv(i)), t.delimiter)
    if t.kind == "nth":
        return tokens.nth_token(F.col(_mv(i)), t.n)
    if t.kind == "builtin":
        return BUILTIN_FUNCTIONS[t.builtin](F.col(_in(i)))
    if t.kind == "function":
        if t.builtin:
            return _builtin(t.builtin, t.arguments, _in(i))
        return F.expr(t.template.replace("$", f"`{_in(i)}`", 1))
    if t.kind == "function_on_nth":
        if t.builtin:
            return _builtin(t.builtin, t.arguments, _in(i))
        args = f", {t.arguments}" if t.arguments else ""
        return F.expr(f"{t.function}(`{_in(i)}`{args})")
    raise ValueError(f"unknown transform kind {t.kind}")


def finish_column(spec: FieldSpec, i: int) -> Column:
    """Step 3: nested wrapper, typed cast and output name."""
    t = spec.transform
    value = F.col(_val(i))
    if t.kind == "raw":
        return value.alias(output_column_name(spec))
    nested = (spec.nested or "").strip()
    if "$" in nested:
        value = F.expr(nested.replace("$", f"`{_val(i)}`", 1))
    return convert.typed_cast(value, spec.target_type).alias(output_column_name(spec))


def apply_fields(df: DataFrame, specs: Sequence[FieldSpec], inputs: FieldInputs,
                 keep: Sequence[str], tail: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` columns, then the compiled fields, then ``tail`` columns."""
    carried = list(keep) + [c for c in tail if c not in keep]
    step1 = df.select(*carried, *[c for i, s in enumerate(specs) for c in input_columns(s, i, inputs)])
    step2 = step1.select(*carried, *[transform_column(s, i).alias(_val(i)) for i, s in enumerate(specs)])
    return step2.select(*keep, *[finish_column(s, i) for i, s in enumerate(specs)], *tail)


def source_text_columns(specs: Sequence[FieldSpec], inputs: FieldInputs) -> list[tuple[FieldSpec, Column]]:
    """The text each spec converts, before any wrapper: the scalar cell, or the
    token for token-indexed transforms.  Used to profile failed conversions."""
    out = []
    for spec in specs:
        t = spec.transform
        if t.kind == "function_on_nth" or t.kind == "nth":
            out.append((spec, tokens.nth_token(inputs.marker(spec.source_field), t.n)))
        elif t.kind in ("inputter_history", "join"):
            out.append((spec, inputs.marker(spec.source_field)))
        elif t.kind == "raw":
            continue
        else:
            out.append((spec, inputs.scalar(spec.source_field)))
    return out
