"""Groups of connected customers, their exposure, and the replay of quarantined changes."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from cdcweave.operators.calendar import unmatched_changes
from cdcweave.operators.groups import connected_groups
from cdcweave.plans import exposure, jobs, recovery, reports
from cdcweave.session import work_dir

ACCOUNTS = "CUSTOMER string, CURRENCY string, WORKING_BALANCE decimal(18,2), HOLDERS array<string>"
COLLATERAL = "CUSTOMER string, CURRENCY string, NOMINAL_VALUE decimal(18,2)"


def brute_groups(pairs):
    """Customer -> least customer of its group, by repeated merging."""
    group = {}
    for pair in pairs:
        merged = set().union(*(group.get(c, {c}) for c in pair))
        group.update(dict.fromkeys(merged, merged))
    return {c: min(members) for c, members in group.items()}


def test_groups_of_chains_stars_and_random_links(spark):
    pick = random.Random(5)
    chain = [f"c{i:03d}" for i in range(120)]
    pick.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [("hub", f"s{i}") for i in range(300)]
    pairs += [(f"r{pick.randrange(90)}", f"r{pick.randrange(90)}") for _ in range(60)]
    links = spark.createDataFrame([*pairs, *pairs[:5], (None, "x")], "a string, b string")
    found = {r.node: r.group for r in connected_groups(links).collect()}
    assert found == brute_groups([p for p in pairs if p[0] != p[1]])
    assert connected_groups(links.limit(0)).count() == 0


def test_exposure_matches_brute_force(spark):
    pick = random.Random(6)
    names = [None, *(f"{i}" for i in range(40))]
    accounts = [(pick.choice(names), pick.choice(["EUR", None]), pick.choice([None, Decimal("1.25"), Decimal("-3.10")]),
                 pick.choice([None, [], [pick.choice(names), pick.choice(names)]])) for _ in range(60)]
    accounts += [("hot", "EUR", Decimal("0.01"), None)] * 2000
    pledged = [(pick.choice([*names, "alone"]), "USD", pick.choice([None, Decimal("9.99")])) for _ in range(25)]
    members = [{c, *(h or [])} - {None} for c, _, _, h in accounts]
    group = brute_groups([*members, *({c} for c, _, _ in pledged if c)])
    want = defaultdict(lambda: [0, None, 0, None])
    for at, rows in ((0, accounts), (2, pledged)):
        for customer, currency, amount, *_ in rows:
            if customer is not None:
                totals = want[group[customer], currency]
                totals[at] += 1
                if amount is not None:
                    totals[at + 1] = (totals[at + 1] or 0) + amount
    sizes = defaultdict(int)
    for name in group.values():
        sizes[name] += 1
    got = exposure.client_exposure(spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(pledged, COLLATERAL))
    assert {(r.GROUP_ID, r.CURRENCY): (r.CUSTOMERS, [*r[3:]]) for r in got.collect()} == {
        key: (sizes[key[0]], totals) for key, totals in want.items()}


def test_exposure_counts_every_account_of_the_tables(spark, sf0001):
    rows = exposure.connected_client_exposure(spark, sf0001)
    accounts = reports.current_account_state(spark, sf0001).where("CUSTOMER is not null")
    got = rows.agg(F.sum("ACCOUNTS"), F.sum("TOTAL_BALANCE")).first()
    assert tuple(got) == tuple(accounts.agg(F.count("*"), F.sum("WORKING_BALANCE")).first()) and got[0]


def _keyed(table):
    clocks = ("STREAM_TS", "TIME_UPDATE")
    return {(r.RECID, r.BANKING_DATE): tuple(r) for r in table.drop(*clocks).collect()}


def test_replayed_changes_win_as_if_never_dropped(spark, sf001):
    """A replay equals one load of all changes under the companies found, and a second one changes nothing."""
    t = jobs.Tables(spark, sf001)
    calendar = {r.RECID for r in t.calendar().collect()}
    changes = t.changes(jobs.ACCOUNT)
    decoded = {(r.POS, r.REP_TS): (r.XMLRECORD or {}).get("CO_CODE") for r in jobs.mapped_stage(
        changes, t.table_dictionary(jobs.ACCOUNT), False).select("POS", "REP_TS", "XMLRECORD").collect()}

    def company(row):
        tidy = (row.LOOKUP_KEY or "").strip(" ").upper()
        own = decoded[row.POS, row.CURRENT_TS]
        return row.LOOKUP_KEY if row.LOOKUP_KEY in calendar else tidy if tidy in calendar else own if own in calendar else None

    rows = changes.collect()
    found = spark.createDataFrame([{**r.asDict(), "LOOKUP_KEY": company(r)} for r in rows], changes.schema)
    want = _keyed(jobs.wh.keyed_upsert(jobs.warehouse_rows_on(t, "ACCOUNT", found, t.calendar()), jobs.wh.SINGLE_KEY).drop("LOAD_POS"))
    root = work_dir(spark, "replay-test")
    jobs.load_request(spark, sf001, "ACCOUNT", table_path=f"{root}/table")
    before = _keyed(spark.read.parquet(f"{root}/table"))
    dropped = unmatched_changes(changes, t.calendar())
    for run in ("first", "second"):
        assert _keyed(recovery.replay(t, dropped, f"{root}/table", f"{root}/{run}").drop("LOAD_POS")) == want
    assert len(before) < len(want)
    left = spark.read.parquet(f"{root}/first/quarantine")
    assert left.count() == sum(company(r) is None for r in rows) and left.columns == changes.columns
