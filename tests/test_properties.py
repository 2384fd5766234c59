"""Properties over many generated records: both payload forms decode alike,
and tokens follow the marker rules."""

from __future__ import annotations

import random
import re
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from cdcweave.functions import tokens
from cdcweave.operators import decode as dec
from cdcweave.sources.catalog import dictionary_from_rows

DICT = dictionary_from_rows("T", [(1, "c1", "A"), (2, "c2", "B"), (3, "c3", "C"), (4, "c4", "D")])
# Made-up value characters for the test, including markup, separators of the
# marker text and non-ASCII letters.
ALPHABET = list("ab Z9.#:&<>_") + ["é", "ộ", "確", "Ω"]


def _record(rnd):
    cells = {}
    for _, _, name in DICT.entries:
        chosen = {(m, s) for m in range(1, 4) for s in range(1, 3) if rnd.random() < 0.3}
        values = {}
        for pos in chosen:
            text = "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 6)))
            if text.strip() == "":
                text = "x" + text
            values[pos] = text
        cells[name] = values
    return cells


def _xml(cells):
    parts = ["<row>"]
    for pos, tag, name in DICT.entries:
        for (m, s), v in sorted(cells[name].items()):
            attrs = "" if (m, s) == (1, 1) else f' m="{m}"' + ("" if s == 1 else f' s="{s}"')
            parts.append(f"<{tag}{attrs}>{escape(v)}</{tag}>")
    return "".join(parts + ["</row>"])


def _blob(cells):
    fields = []
    for _, _, name in DICT.entries:
        top = max([m for m, _ in cells[name]] + [0])
        values = []
        for m in range(1, top + 1):
            subs = max([s for mm, s in cells[name] if mm == m] + [0])
            values.append(b"\xfc".join(cells[name].get((m, s), "").encode() for s in range(1, subs + 1)))
        fields.append(b"\xfd".join(values))
    return b"\xfe".join(fields)


def test_xml_and_blob_forms_decode_alike(spark):
    rnd = random.Random(11)
    records = [_record(rnd) for _ in range(400)]
    rows = [(i, _xml(c), bytearray(_blob(c))) for i, c in enumerate(records)]
    df = spark.createDataFrame(rows, "i int, x string, b binary")
    xml = dec.decode_xml_record(df, DICT, payload="x", out="RX")
    both = dec.decode_blob_record(xml, DICT, payload="b", out="RB")
    out = both.select("i", dec.record_map(F.col("RX"), DICT).alias("mx"),
                      dec.record_map(F.col("RB"), DICT).alias("mb")).collect()
    assert len(out) == 400
    assert all(r.mx == r.mb for r in out), next(r for r in out if r.mx != r.mb)


def _py_tokens(text):
    body = re.sub(r"^s?[0-9]+:", "", text)
    return [t for t in re.split(r"#(?:s?[0-9]+:)?", body) if t]


def test_tokens_follow_marker_rules(spark):
    rnd = random.Random(5)
    pieces = ["1:", "2:", "10:", "s2:", "s:", "#", ":", "a", "b", "1", "s"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 8))) for _ in range(1000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(tokens.mv_tokens(F.col("t")).alias("k")).collect()]
    assert got == [_py_tokens(t) for t in texts]


def _py_history(text):
    body = re.sub(r"^s?[0-9]+:", "", text, count=1)
    users = [p.split("_")[1] if "_" in p else None for p in re.split(r"#(?:s?[0-9]*:)?", body)]
    return " ".join("null" if u is None else u for u in users).replace("null ", "")[:4000]


def test_inputter_history_follows_its_rules(spark):
    rnd = random.Random(9)
    pieces = ["1:", "2:", "s2:", "#", "#:", "_", "U1", "null", "x", "_ab_"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 10))) for _ in range(1000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.h for r in df.select(tokens.inputter_history(F.col("t")).alias("h")).collect()]
    assert got == [_py_history(t) for t in texts]


def test_explode_matches_brute_force_on_random_records(spark):
    import brute
    from cdcweave.operators.explode import explode_record
    rnd = random.Random(3)
    records = [_record(rnd) for _ in range(300)]
    df = spark.createDataFrame([(i, _xml(c)) for i, c in enumerate(records)], "i int, XMLRECORD string")
    decoded = dec.decode_xml_record(df, DICT)
    out = explode_record(decoded, "REC", ["A", "B"], ["C"], keep=["i"]).collect()
    got = sorted((r["i"], r["V_M"], r["V_S"], r["__cell_A"], r["__cell_B"], r["__cell_C"]) for r in out)
    want = []
    for i, c in enumerate(records):
        cells = {n: [(m, s, v) for (m, s), v in c[n].items()] for n in c}
        for m, s in brute.positions(cells, ["A", "B"], ["C"]):
            want.append((i, m, s, c["A"].get((m, 1)), c["B"].get((m, 1)), c["C"].get((m, s))))
    assert got == sorted(want)
