"""Explode positions, alignment, tombstones and the skew-safe ordered scan."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from cdcweave.operators import decode as dec
from cdcweave.operators.explode import explode_record
from cdcweave.operators.ordered import HotKeySplit, with_min_of_greater, with_neighbours
from cdcweave.operators.tombstones import tombstone_positions, with_positions
from cdcweave.plans import jobs
from cdcweave.sources.catalog import dictionary_from_rows

DICT = dictionary_from_rows("T", [(1, "c1", "RATE"), (2, "c2", "LIMIT")])
# Made-up payloads for the test: rates 1:1.5 and 3:3.5; limits (1,1), (1,2), (2,1).
FULL = ('<row><c1>1.5</c1><c1 m="3">3.5</c1><c2>100</c2><c2 m="1" s="2">200</c2>'
        '<c2 m="2">300</c2></row>')
SHORT = "<row><c1>1.6</c1><c2>100</c2></row>"


def _exploded(spark, rows):
    df = spark.createDataFrame(rows, "POS string, XMLRECORD string")
    decoded = dec.decode_xml_record(df, DICT)
    out = explode_record(decoded, "REC", ["RATE"], ["LIMIT"], keep=["POS"])
    return [(r["POS"], r["V_M"], r["V_S"], r["__cell_RATE"], r["__cell_LIMIT"])
            for r in out.orderBy("POS", "V_M", "V_S").collect()]


def test_explode_fixture_keeps_gaps_aligned(spark):
    got = _exploded(spark, [("a", FULL), ("b", None), ("c", "<row><c9>x</c9></row>")])
    assert got == [("a", 1, 1, "1.5", "100"), ("a", 1, 2, "1.5", "200"), ("a", 2, 1, None, "300"),
                   ("a", 3, 1, "3.5", None), ("b", 1, 1, None, None), ("c", 1, 1, None, None)]


def test_tombstone_fixture(spark):
    df = spark.createDataFrame([("A1", "p1", 100, FULL), ("A1", "p2", 101, SHORT), ("A1", "p3", 102, None)],
                               "RECID string, POS string, COMMIT_SCN long, XMLRECORD string")
    df = df.withColumn("COMMIT_TS", F.lit(None).cast("timestamp_ntz"))
    decoded = dec.decode_xml_record(df, DICT)
    tomb = tombstone_positions(with_positions(decoded, "REC", ["RATE"], ["LIMIT"]))
    got = sorted((r.POS, r.COMMIT_SCN, r.V_M, r.V_S) for r in tomb.collect())
    assert got == [("p2", 101, 1, 2), ("p2", 101, 2, 1), ("p2", 101, 3, 1)]


def _brute_positions(cells, vm, vs):
    top = max([m for n in vm + vs for (m, s, v) in cells.get(n, [])] + [1])
    out = []
    for m in range(1, top + 1):
        subs = max([s for n in vs for (mm, s, v) in cells.get(n, []) if mm == m] + [1])
        out += [(m, s) for s in range(1, subs + 1)]
    return out


def test_explode_subvalues_matches_brute_force(spark, sf001):
    t = jobs.Tables(spark, sf001)
    dictionary = t.table_dictionary(jobs.CREDIT)
    decoded = jobs.decode_record(t.changes(jobs.CREDIT), dictionary, False)
    names = jobs.CREDIT_TIERS + ["CR_LIMIT_AMT"]
    recs = decoded.select("POS", "CURRENT_TS", *[F.col("REC")[n].alias(n) for n in names]).collect()
    want = []
    for r in recs:
        cells = {n: [(c.m, c.s, c.v) for c in (r[n] or [])] for n in names}
        for m, s in _brute_positions(cells, jobs.CREDIT_TIERS, ["CR_LIMIT_AMT"]):
            row = [r.POS, r.CURRENT_TS, m, s]
            for n in jobs.CREDIT_TIERS:
                row.append(next((v for mm, ss, v in cells[n] if (mm, ss) == (m, 1)), None))
            row.append(next((v for mm, ss, v in cells["CR_LIMIT_AMT"] if (mm, ss) == (m, s)), None))
            want.append(tuple(row))
    got = [tuple(r) for r in jobs.explode_subvalues(spark, sf001).drop("RECID").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _hot_split():
    return HotKeySplit(min_hot_rows=5, rows_per_range=40)


def test_neighbours_with_hot_key_split_equal_plain_window(spark):
    rows = [("hot", i // 3, f"p{i:04d}", i) for i in range(200)]
    rows += [("cold", i, f"q{i:02d}", i) for i in range(3)] + [("hot", None, "p9999", -1)]
    df = spark.createDataFrame(rows, "k string, scn long, pos string, val long")
    split = with_neighbours(df, ["k"], ["scn", "pos"], "scn", ["val"], _hot_split())
    w = Window.partitionBy("k").orderBy("scn", "pos")
    plain = (df.withColumn("seq", F.row_number().over(w))
               .withColumn("prev", F.lag("val").over(w)).withColumn("next", F.lead("val").over(w)))
    got = sorted((r["k"], r["pos"], r["__seq"], r["__prev_val"], r["__next_val"], r["__has_next"])
                 for r in split.collect())
    want = sorted((r.k, r.pos, r.seq, r.prev, r.next, r.next is not None) for r in plain.collect())
    assert got == want


def test_min_of_greater_with_hot_key_split_equals_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(1, 40), rnd.randint(0, 1000)) for _ in range(300)]
    rows += [("cold", rnd.randint(1, 5), rnd.randint(0, 1000)) for _ in range(5)] + [("hot", None, 3)]
    df = spark.createDataFrame(rows, "k string, scn long, v long")
    got = sorted((r.k, r.scn, r.v, r.best) for r in
                 with_min_of_greater(df, ["k"], "scn", "v", "best", _hot_split()).collect())
    want = []
    for k, scn, v in rows:
        if scn is None:
            continue
        later = [vv for kk, ss, vv in rows if kk == k and ss is not None and ss > scn]
        want.append((k, scn, v, min(later) if later else None))
    assert got == sorted(want)


def test_tombstone_rows_match_brute_force(spark, sf001):
    import brute
    t = jobs.Tables(spark, sf001)
    req = t.request("ACCOUNT_CREDIT_INT")
    dictionary = t.table_dictionary(jobs.CREDIT)
    vm, vs = jobs.exploded_field_names(req, dictionary)
    rows = t.changes(jobs.CREDIT).collect()
    first = {}
    for r in rows:
        if r.POS not in first or r.CURRENT_TS < first[r.POS].CURRENT_TS:
            first[r.POS] = r
    history = defaultdict(list)
    for r in first.values():
        scn = int(r.SCN) if r.SCN and r.SCN.lstrip("+-").isdigit() else None
        ts = r.OP_TS if len(r.OP_TS or "") == 26 and r.OP_TS[10] == " " else None
        history[r.RECID].append(((scn is not None, scn or 0), (ts is not None, ts or ""), r.POS, scn,
                                 brute.positions(brute.xml_cells(r.XMLRECORD, dictionary), vm, vs)))
    want = []
    for recid, changes in history.items():
        changes.sort(key=lambda c: c[:3])
        for prev, cur in zip(changes, changes[1:]):
            for m, s in sorted(set(prev[4]) - set(cur[4])):
                want.append((recid, cur[2], cur[3], m, s))
    got = [tuple(r) for r in jobs.tombstone_rows(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len(want) > 0


def test_positions_are_unique_per_change(spark, sf001, odd):
    from cdcweave.operators.explode import positions
    for base in (sf001, odd):
        for table, proc in ((jobs.CREDIT, "ACCOUNT_CREDIT_INT"), (jobs.ACCOUNT, "ACCOUNT_JOINT"),
                            (jobs.COLLATERAL, "COLLATERAL_ADDRESS")):
            t = jobs.Tables(spark, base)
            dictionary = t.table_dictionary(table)
            vm, vs = jobs.exploded_field_names(t.request(proc), dictionary)
            decoded = jobs.decode_record(t.changes(table), dictionary, t.is_binary(table))
            p = positions(F.col("REC"), vm, vs)
            bad = decoded.filter((F.size(p) != F.size(F.array_distinct(p))) | (F.size(p) < 1)).count()
            assert bad == 0
