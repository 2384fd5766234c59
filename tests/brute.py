"""Brute-force Python decoders, used only as test oracles."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import defaultdict


def xml_cells(text, dictionary):
    """Field name -> sorted (m, s, v) cells of an XML payload; None if unusable."""
    if text is None or text == "":
        return None
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    names = {tag: name for _, tag, name in dictionary.entries}
    cells = defaultdict(list)
    for el in root:
        if el.tag in names and el.text:
            cells[names[el.tag]].append((int(el.get("m", 1)), int(el.get("s", 1)), el.text))
    return {k: sorted(v) for k, v in cells.items()}


def blob_cells(blob, dictionary):
    """Field name -> sorted (m, s, v) cells of a delimited blob; None if unusable."""
    if blob is None or len(blob) == 0:
        return None
    fields = bytes(blob).split(b"\xfe")
    cells = defaultdict(list)
    for pos, _, name in dictionary.entries:
        if pos - 1 >= len(fields):
            continue
        for m, value in enumerate(fields[pos - 1].split(b"\xfd"), 1):
            for s, sub in enumerate(value.split(b"\xfc"), 1):
                if sub:
                    cells[name].append((m, s, sub.decode("utf-8", "replace")))
    return {k: sorted(v) for k, v in cells.items()}


def as_map(cells):
    """The F / F_multivalue map of decoded cells."""
    if cells is None:
        return None
    out = {}
    for name, cs in cells.items():
        out[name + "_multivalue"] = "#".join(f"{m}:{v}" if s == 1 else f"s{s}:{v}" for m, s, v in cs)
        for m, s, v in cs:
            if (m, s) == (1, 1):
                out[name] = v
                break
    return out


def positions(cells, vm, vs):
    """(V_M, V_S) pairs of a change."""
    cells = cells or {}
    top = max([m for n in vm + vs for (m, s, v) in cells.get(n, [])] + [1])
    out = []
    for m in range(1, top + 1):
        subs = max([s for n in vs for (mm, s, v) in cells.get(n, []) if mm == m] + [1])
        out += [(m, s) for s in range(1, subs + 1)]
    return out
