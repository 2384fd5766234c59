"""Jobs that compare versions and dates, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import brute
import pytest
from cdcweave.operators.ordered import HotKeySplit, with_last_known
from cdcweave.plans import  jobs, reports

FORCED = HotKeySplit(min_hot_rows=20, rows_per_range=10)
LOWEST = dt.datetime.min


def sent(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f") if len(text) == 26 else None
    except ValueError:
        return None


def first_deliveries(spark, base, table):
    """One row per position in commit order, with its decoded cells (None if undecodable)."""
    t = jobs.Tables(spark, base)
    dictionary, decode = t.table_dictionary(table), brute.blob_cells if t.is_binary(table) else brute.xml_cells
    best = {}
    for r in t.changes(table).collect():
        rank = (sent(r.CURRENT_TS) is None, sent(r.CURRENT_TS) or LOWEST, r.CURRENT_TS)
        if r.POS not in best or rank < best[r.POS][0]:
            best[r.POS] = rank, r
    rows = [(r, decode(r.XMLRECORD, dictionary)) for _, r in best.values()]
    return sorted(rows, key=lambda x: (int(x[0].SCN), sent(x[0].OP_TS) or LOWEST, x[0].POS))


def first(cells, name):
    return next((v for m, s, v in (cells or {}).get(name, []) if (m, s) == (1, 1)), None)


def balance(cells):
    text = first(cells, "WORKING_BALANCE")
    try:
        return Decimal("0.00") if text is None else Decimal(text) if set(text) <= set("0123456789.-+") else None
    except ArithmeticError:
        return None


def brute_alignment(old, new):
    """The best of all sets of pairs that never cross."""
    def every(i, j):
        yield ()
        for a, b in itertools.product(range(i, len(old)), range(j, len(new))):
            for rest in every(a + 1, b + 1):
                yield ((a, b), *rest)

    def cost(pairs):
        equal = sum(old[a] == new[b] for a, b in pairs)
        return len(old) + len(new) - len(pairs) - equal, -equal, pairs

    pairs = min(every(0, 0), key=cost)
    paired = {a for a, _ in pairs}, {b for _, b in pairs}
    return Counter([(a + 1, b + 1) for a, b in pairs if old[a] != new[b]] + [(a + 1, None) for a in range(len(old)) if a not in paired[0]]
                   + [(None, b + 1) for b in range(len(new)) if b not in paired[1]])


def test_last_known_value_of_a_hot_key(spark):
    pick = random.Random(9)
    rows = [("hot" if i % 3 else f"k{i % 5}", i // 4, i, pick.choice([None, None, str(i)])) for i in range(400)]
    table = spark.createDataFrame(rows, "k string, a int, b int, v string")
    last, want = {}, {}
    for k, _, b, v in rows:
        last[k] = v or last.get(k)
        want[b] = last[k]
    for split in (FORCED, HotKeySplit()):
        found = with_last_known(table, ["k"], ["a", "b"], "a", "v", "held", split).collect()
        assert {r.b: r.held for r in found} == want and len(found) == len(rows)


def calendar_closes(spark, base):
    return spark.read.parquet(jobs.Tables(spark, base).path("cob_calendar_history")).collect()


def brute_followers(versions):
    """``(name, follower, from, to)`` by looking at what is known at each moment of arrival."""
    spans, moments = [], sorted({known for _, known in versions})
    held = {}
    for moment in [*moments, None]:
        now = [name for name, known in versions if moment is not None and known <= moment]
        pairs = dict(zip(now, [*now[1:], None]))
        for name, (follower, since) in list(held.items()):
            if moment is None or pairs[name] != follower:
                spans.append((name, follower, since, moment))
                del held[name]
        for name, follower in pairs.items():
            held.setdefault(name, (follower, moment))
    return spans


def latest_live(spark, base, table):
    """Each record's last change with its cells, unless that change deletes it."""
    last = {r.RECID: (r, cells) for r, cells in first_deliveries(spark, base, table)}
    return {recid: x for recid, x in last.items() if x[0].OP_TYPE != "D"}


def whole(text):
    return int(text) if text and text.lstrip("+-").isdigit() else None


def test_current_accounts_and_their_holders(spark, sf0001):
    live = latest_live(spark, sf0001, jobs.ACCOUNT)
    rows = reports.current_account_state(spark, sf0001).collect()
    assert len(rows) == len(live)
    assert {r.RECID: (r.COMMIT_SCN, r.LOOKUP_KEY, r.CUSTOMER, r.CURRENCY, r.CO_CODE, r.WORKING_BALANCE, r.CURR_NO) for r in rows} == {
        recid: (int(r.SCN), r.LOOKUP_KEY, first(c, "CUSTOMER"), first(c, "CURRENCY"), first(c, "CO_CODE"), balance(c), whole(first(c, "CURR_NO")))
        for recid, (r, c) in live.items()}
    want = Counter()
    for recid, (_, cells) in live.items():
        relations = {m: v for m, s, v in (cells or {}).get("RELATION_CODE", []) if s == 1}
        want.update((recid, m, v, whole(relations.get(m))) for m, s, v in (cells or {}).get("JOINT_HOLDER", []) if s == 1)
    assert Counter(map(tuple, reports.joint_holder_links(spark, sf0001).collect())) == want and want


def test_last_images_of_deleted_accounts(spark, sf0001):
    history = defaultdict(list)
    for r, cells in first_deliveries(spark, sf0001, jobs.ACCOUNT):
        history[r.RECID].append((r, cells))
    want = {}
    for recid, changes in history.items():
        if changes[-1][0].OP_TYPE == "D":
            images = [(int(r.SCN), first(c, "CUSTOMER"), first(c, "CURRENCY"), balance(c) if first(c, "WORKING_BALANCE") else None)
                      for r, c in changes[:-1] if r.OP_TYPE in ("I", "U") and c is not None]
            want[recid] = (changes[-1][0].POS, int(changes[-1][0].SCN), *(images[-1] if images else (None,) * 4))
    rows = reports.deleted_records_last_image(spark, sf0001).collect()
    assert {r.RECID: tuple(r)[1:] for r in rows} == want and len(rows) == len(want) > 0


def test_activity_of_users(spark, sf0001):
    found = defaultdict(list)
    for table in (jobs.ACCOUNT, jobs.CREDIT):
        for r, cells in first_deliveries(spark, sf0001, table):
            parts = (first(cells, "INPUTTER") or "").split("_")
            if len(parts) > 1:
                found[r.TABLE, parts[1]].append((r.RECID, int(r.SCN)))
    want = {name: (len(x), len({recid for recid, _ in x}), min(scn for _, scn in x), max(scn for _, scn in x)) for name, x in found.items()}
    rows = reports.inputter_activity(spark, sf0001).collect()
    assert {(r.TABLE_NAME, r.INPUTTER_USER): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_collateral_values(spark, sf0001):
    want = defaultdict(lambda: [0, None])
    for _, cells in latest_live(spark, sf0001, jobs.COLLATERAL).values():
        total, text = want[first(cells, "COLLATERAL_TYPE"), first(cells, "CURRENCY")], first(cells, "NOMINAL_VALUE")
        value = balance({"WORKING_BALANCE": [(1, 1, text)]}) if text is not None else None
        total[0] += 1
        if value is not None:
            total[1] = (total[1] or 0) + value
    rows = reports.collateral_value_by_type(spark, sf0001).collect()
    assert {(r.COLLATERAL_TYPE, r.CURRENCY): [r.RECORDS, r.TOTAL_NOMINAL] for r in rows} == dict(want) and len(rows) == len(want)
