"""Field specs and flattening requests.

A request names a source table, a payload dictionary (position -> field name)
and an ordered list of field specs.  Each spec says which field to read, how
to transform it, what type to cast it to and whether it is a single value
(SV), a multi-value exploded into rows (VM) or a sub-value exploded inside a
multi-value (VS).

Transformations arrive as short spellings.  ``classify`` maps each spelling to
one structured ``Transform``; anything that is not one of the known spellings
is handed to Spark's own SQL parser as a free select item.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Iterable

# Spellings of the four built-in transforms that take no argument besides the
# field, and may also be applied to the n-th token of a multi-value.
BUILTIN_TRANSFORMS = ("parse_date", "parse_timestamp", "substring", "field_part")
# Field name whose spec builds the inputter history from the INPUTTER field.
INPUTTER_HISTORY = "INPUTTER_HIS"
INPUTTER_FIELD = "INPUTTER"
# Prefix of local-reference fields, dropped from output names.
LOCAL_PREFIX = "LOCALREF_"
# Envelope column read when a spec names the record id.
ENVELOPE_RECID = "RECID"

_IDENT = r"[A-Za-z_][A-Za-z0-9_]*"
_JOIN_RE = re.compile(r"^string-join\s*(?:\((.*)\))?(?:\s+(" + _IDENT + r"))?$", re.S)
_NTH_RE = re.compile(r"^\[\s*(\d+)\s*\]$")
_CALL_ALIAS_RE = re.compile(r"^(.*\))\s+(" + _IDENT + r")\s*$", re.S)
_CALL_RE = re.compile(r"^(" + _IDENT + r")\s*\((.*)\)$", re.S)
_NTH_CALL_RE = re.compile(r"^(" + _IDENT + r")\s*\(\s*\[\s*(\d+)\s*\]\s*(?:,(.*))?\)$", re.S)
_FIELD_CALL_RE = re.compile(r"^(" + _IDENT + r")\s*\(\s*\$\s*(?:,(.*))?\)$", re.S)
_QUOTED_RE = re.compile(r"^'((?:[^']|'')*)'$", re.S)


@dataclass(frozen=True)
class Transform:
    """A structured transformation.

    kind is one of: ``lookup``, ``inputter_history``, ``join``, ``builtin``,
    ``nth``, ``function``, ``function_on_nth``, ``raw``.
    """

    kind: str
    delimiter: str | None = None      # join
    builtin: str | None = None        # builtin, function_on_nth with a built-in
    n: int | None = None              # nth, function_on_nth (1-based token)
    template: str | None = None       # function: SQL text with one '$'
    function: str | None = None       # function_on_nth: SQL function name
    arguments: str | None = None      # function_on_nth: extra SQL arguments
    alias: str | None = None          # trailing alias, when given
    expression: str | None = None     # raw select item

    @property
    def reads_tokens(self) -> bool:
        """Whether the transform reads all values of the field."""
        return self.kind in ("inputter_history", "join", "nth", "function_on_nth")


@dataclass(frozen=True)
class FieldSpec:
    """One requested field."""

    name: str
    transformation: str = ""
    target_type: str = "string"
    nested: str = ""
    sv: bool = False
    vm: bool = False
    vs: bool = False

    @property
    def transform(self) -> Transform:
        return classify(self.name, self.transformation)

    @property
    def output_name(self) -> str:
        return output_name(self.name, self.transformation)

    @property
    def source_field(self) -> str:
        """The payload field the spec reads (``INPUTTER`` for the history)."""
        return INPUTTER_FIELD if self.name == INPUTTER_HISTORY else self.name

    @property
    def role(self) -> str:
        return "VS" if self.vs else ("VM" if self.vm else "SV")


@dataclass(frozen=True)
class Request:
    """A flattening request: one warehouse table built from one change table."""

    proc_name: str
    schema_name: str
    source_table: str
    proc_type: str
    blob_delim: str | None
    fields: tuple[FieldSpec, ...] = field(default_factory=tuple)

    @property
    def sv_fields(self) -> tuple[FieldSpec, ...]:
        return tuple(f for f in self.fields if f.sv)

    @property
    def vm_fields(self) -> tuple[FieldSpec, ...]:
        return tuple(f for f in self.fields if f.vm)

    @property
    def vs_fields(self) -> tuple[FieldSpec, ...]:
        return tuple(f for f in self.fields if f.vs)

    @property
    def is_multivalue(self) -> bool:
        return bool(self.vm_fields or self.vs_fields)

    @property
    def is_binary(self) -> bool:
        return self.proc_type.upper().startswith("BLOB")

    def selected(self) -> tuple[FieldSpec, ...]:
        """Flagged fields in output order: single values, multi-values, sub-values."""
        return self.sv_fields + self.vm_fields + self.vs_fields

    def validate(self) -> None:
        names = [f.output_name for f in self.selected()]
        dupes = sorted({n for n in names if names.count(n) > 1})
        if dupes:
            raise ValueError(f"request {self.proc_name}: duplicate output columns {dupes}")
        for spec in self.fields:
            t = spec.transform
            if t.n is not None and t.n < 1:
                raise ValueError(f"field {spec.name}: token index must be 1 or more")


def _unquote(text: str) -> str:
    m = _QUOTED_RE.match(text.strip())
    return m.group(1).replace("''", "'") if m else text.strip()


def classify(name: str, transformation: str | None) -> Transform:
    """Map a spec's transformation spelling to a structured ``Transform``."""
    text = (transformation or "").strip()
    if name == INPUTTER_HISTORY:
        return Transform("inputter_history")
    if text == "":
        return Transform("lookup")
    m = _JOIN_RE.match(text)
    if m:
        inner = m.group(1)
        delimiter = " " if inner is None else _unquote(inner)
        return Transform("join", delimiter=delimiter, alias=m.group(2))
    if text.lower() in BUILTIN_TRANSFORMS:
        return Transform("builtin", builtin=text.lower())
    m = _NTH_RE.match(text)
    if m:
        return Transform("nth", n=int(m.group(1)))
    alias = None
    body = text
    m = _CALL_ALIAS_RE.match(text)
    if m:
        body, alias = m.group(1).strip(), m.group(2)
    m = _NTH_CALL_RE.match(body)
    if m:
        fn = m.group(1)
        args = (m.group(3) or "").strip() or None
        builtin = fn.lower() if fn.lower() in BUILTIN_TRANSFORMS else None
        return Transform("function_on_nth", builtin=builtin, function=None if builtin else fn,
                         n=int(m.group(2)), arguments=args, alias=alias)
    m = _FIELD_CALL_RE.match(body)
    if m and m.group(1).lower() in BUILTIN_TRANSFORMS:
        args = (m.group(2) or "").strip() or None
        return Transform("function", builtin=m.group(1).lower(), arguments=args, alias=alias)
    if _CALL_RE.match(body) and "$" in body:
        return Transform("function", template=body, alias=alias)
    return Transform("raw", expression=text)


def output_name(name: str, transformation: str | None) -> str:
    """Output column name of a spec.

    The trailing alias of a call wins; otherwise the field name with one
    leading ``LOCALREF_`` removed.  The result is upper-cased.  The inputter
    history keeps its name.
    """
    if name == INPUTTER_HISTORY:
        return name
    text = (transformation or "").strip()
    m = _CALL_ALIAS_RE.match(text)
    if m:
        return m.group(2).upper()
    base = name[len(LOCAL_PREFIX):] if name.startswith(LOCAL_PREFIX) else name
    return base.upper()


def spec_from_row(row) -> FieldSpec:
    """Build a spec from a ``proc_data`` element (a Row or a dict).

    The type list is a nullable union such as ``["null", "int"]``; its second
    item is the target Spark type.
    """
    get = row.get if isinstance(row, dict) else (lambda k: row[k])
    types = list(get("type") or [])
    target = types[1] if len(types) > 1 else (types[0] if types else "string")
    return FieldSpec(
        name=get("name"),
        transformation=get("transformation") or "",
        target_type=(target or "string").strip(),
        nested=get("nested") or "",
        sv=bool(get("should_parse_sv")),
        vm=bool(get("should_parse_vm")),
        vs=bool(get("should_parse_vs")),
    )


def request_from_row(row) -> Request:
    get = row.get if isinstance(row, dict) else (lambda k: row[k])
    fields = tuple(spec_from_row(f) for f in (get("proc_data") or []))
    req = Request(
        proc_name=get("proc_name"),
        schema_name=get("schema_name"),
        source_table=get("source_table"),
        proc_type=get("proc_type"),
        blob_delim=get("blob_delim"),
        fields=fields,
    )
    req.validate()
    return req


def make_request(proc_name: str, schema_name: str, source_table: str, proc_type: str,
                 fields: Iterable[FieldSpec], blob_delim: str | None = None) -> Request:
    req = Request(proc_name, schema_name, source_table, proc_type, blob_delim, tuple(fields))
    req.validate()
    return req
