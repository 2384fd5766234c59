"""Typed sinks and their warehouse tables against a plain-Python rebuild of every field, row by row."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation
from urllib.parse import unquote, urlparse

import brute
import pyarrow.parquet as pq
import pytest

from cdcweave.operators.ordered import HotKeySplit
from cdcweave.plans import jobs

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
TOKEN_SPLIT = re.compile(r"^s?[0-9]+:|#(?:s?[0-9]+:)?")


def _tokens(text):
    if text is None:
        return None
    return [t for t in TOKEN_SPLIT.split(text) if t]


def _ts(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}", text):
        return None
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")


def _date(text):
    if text is None or not re.fullmatch(r"\d{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def _stamp(text):
    if text is None or not re.fullmatch(r"\d{10}", text):
        return None
    try:
        return dt.datetime.strptime("20" + text, "%Y%m%d%H%M")
    except ValueError:
        return None


def _int(text):
    if text is None or not NUMBER.match(text) or "." in text:
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def _double(text):
    return float(text) if text is not None and NUMBER.match(text) else None


def _dec(text):
    if text is None or not NUMBER.match(text):
        return None
    try:
        v = Decimal(text).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def _part(text):
    if text is None or "_" not in text:
        return None
    return text.split("_")[1]


def _history(marker):
    if marker is None:
        return None
    body = re.sub(r"^s?[0-9]+:", "", marker, count=1)
    users = [p.split("_")[1] if "_" in p else None for p in re.split(r"#(?:s?[0-9]*:)?", body)]
    return " ".join("null" if u is None else u for u in users).replace("null ", "")[:4000]


def _expected(change, cal, dictionary):
    cells = brute.xml_cells(change.XMLRECORD, dictionary)
    m = brute.as_map(cells) or {}
    scn = int(change.SCN) if re.fullmatch(r"[+-]?[0-9]+", change.SCN or "") else None
    done, cutoff, today, last = cal
    banking = _date(today) if (done is True and scn is not None and scn > cutoff) else _date(last)
    tokens = lambda name: _tokens(m.get(name + "_multivalue"))
    seg = m.get("LOCALREF_SEGMENT")
    alt = tokens("ALT_ACCT_TYPE")
    last_changed = tokens("DATE_TIME")
    return (change.ROWKEY, change.LOOKUP_KEY, change.RECID, change.OP_TS, change.CURRENT_TS,
            _ts(change.OP_TS), _ts(change.CURRENT_TS), change.TABLE, scn, change.OP_TYPE, change.POS,
            m.get("CUSTOMER"), _int(m.get("CATEGORY")),
            None if m.get("ACCOUNT_TITLE_1") is None else m["ACCOUNT_TITLE_1"][:35],
            m.get("CURRENCY"), m.get("LOCALREF_BRANCH"), _date(m.get("OPENING_DATE")),
            _dec(m.get("WORKING_BALANCE", "0")), _double(m.get("ONLINE_ACTUAL_BAL")),
            None if tokens("POSTING_RESTRICT") is None else " ".join(tokens("POSTING_RESTRICT")),
            None if tokens("JOINT_HOLDER") is None else "*".join(tokens("JOINT_HOLDER")),
            _history(m.get("INPUTTER_multivalue")),
            _stamp(last_changed[0]) if last_changed else None,
            _part(m.get("AUTHORISER")),
            None if seg is None else seg.strip(" ").upper(),
            alt[1] if alt is not None and len(alt) > 1 else None,
            change.RECID[:3], m.get("CO_CODE"), _int(m.get("CURR_NO")), banking)


def test_account_sink_matches_python_rebuild(spark, sf001):
    t = jobs.Tables(spark, sf001)
    dictionary = t.table_dictionary(jobs.ACCOUNT)
    calendar = {r.RECID: (r.IS_COB_COMPLETED, r.COMMIT_SCN, r.TODAY, r.LAST_WORKING_DAY)
                for r in t.calendar().collect()}
    want = [_expected(c, calendar[c.LOOKUP_KEY], dictionary)
            for c in t.changes(jobs.ACCOUNT).collect() if c.LOOKUP_KEY in calendar]
    sink = jobs.account_single_sink(spark, sf001).drop("CURRENT_TS", "STREAM_TS")
    got = [tuple(r) for r in sink.collect()]
    assert len(got) == len(want)
    key = lambda r: tuple(str(x) for x in r)
    got, want = sorted(got, key=key), sorted(want, key=key)
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:2]


def _cell(cells, name, m=1, s=1):
    return next((v for vm, vs, v in (cells or {}).get(name, []) if (vm, vs) == (m, s)), None)


def _joined(m, name, delimiter):
    tokens = _tokens(m.get(name + "_multivalue"))
    return None if tokens is None else delimiter.join(tokens)


def _nth(m, name, n):
    tokens = _tokens(m.get(name + "_multivalue"))
    return tokens[n - 1] if tokens and len(tokens) >= n else None


def _joint(m, cells):
    return {"CUSTOMER": m.get("CUSTOMER"), "CO_CODE": m.get("CO_CODE"), "CURRENCY": m.get("CURRENCY")}, lambda v, s: {
        "JOINT_HOLDER": _cell(cells, "JOINT_HOLDER", v), "RELATION_CODE": _int(_cell(cells, "RELATION_CODE", v)),
        "ALT_ACCT_TYPE": _cell(cells, "ALT_ACCT_TYPE", v), "ALT_ACCT_ID": _cell(cells, "ALT_ACCT_ID", v, s)}


def _credit(m, cells):
    return {"CR_MINIMUM_BAL": _double(m.get("CR_MINIMUM_BAL")), "CR_OFFSET_ONLY": _double(m.get("CR_OFFSET_ONLY")),
            "INPUTTER_HIS": _history(m.get("INPUTTER_multivalue")), "LAST_CHANGED": _stamp(_nth(m, "DATE_TIME", 1)),
            "CO_CODE": m.get("CO_CODE"), "CURR_NO": _int(m.get("CURR_NO"))}, lambda v, s: {
        "CR_BASIC_RATE": _cell(cells, "CR_BASIC_RATE", v), "CR_MARGIN_OPER": _cell(cells, "CR_MARGIN_OPER", v),
        "CR_MARGIN_RATE": _double(_cell(cells, "CR_MARGIN_RATE", v)), "CR_MAX_RATE": _double(_cell(cells, "CR_MAX_RATE", v)),
        "CR_MIN_RATE": _double(_cell(cells, "CR_MIN_RATE", v)), "CR_LIMIT_AMT": _dec(_cell(cells, "CR_LIMIT_AMT", v, s))}


def _address(m, cells):
    return {"COLLATERAL_TYPE": m.get("COLLATERAL_TYPE"), "COMPANY": m.get("COMPANY")}, lambda v, s: {
        "APPLICATION_ID": _cell(cells, "APPLICATION_ID", v), "ADDRESS": _cell(cells, "ADDRESS", v, s)}


def _collateral(m, cells):
    plain = {name: m.get(name) for name in ("COLLATERAL_CODE", "COLLATERAL_TYPE", "CURRENCY", "COUNTRY", "CUSTOMER", "COMPANY")}
    return plain | {
        "NOMINAL_VALUE": _dec(m.get("NOMINAL_VALUE")), "EXECUTION_VALUE": _double(m.get("EXECUTION_VALUE")),
        "VALUE_DATE": _date(m.get("VALUE_DATE")), "EXPIRY_DATE": _date(m.get("EXPIRY_DATE")),
        "APPLICATION_ID": _joined(m, "APPLICATION_ID", " "), "DESCRIPTION": _joined(m, "DESCRIPTION", ""),
        "ADDRESS": _nth(m, "ADDRESS", 1), "INPUTTER_HIS": _history(m.get("INPUTTER_multivalue")),
        "LAST_CHANGED": _stamp(_nth(m, "DATE_TIME", 1)), "CURR_NO": _int(m.get("CURR_NO"))}, None


# Per request: source table, fields by value and by sub-value position, and how to rebuild a change's fields.
REQUESTS = {
    "ACCOUNT_JOINT": (jobs.ACCOUNT, ["JOINT_HOLDER", "RELATION_CODE", "ALT_ACCT_TYPE"], ["ALT_ACCT_ID"], _joint),
    "ACCOUNT_CREDIT_INT": (jobs.CREDIT, jobs.CREDIT_TIERS, ["CR_LIMIT_AMT"], _credit),
    "COLLATERAL_ADDRESS": (jobs.COLLATERAL, ["APPLICATION_ID"], ["ADDRESS"], _address),
    "COLLATERAL": (jobs.COLLATERAL, [], [], _collateral),
    "COLLATERAL_SEGMENTS": (jobs.COLLATERAL, [], [], None),
}


def _segments(payload):
    if not payload:
        return [(0, None)]
    return [(i, part.decode("utf-8", "replace")) for i, part in enumerate(bytes(payload).split(b"\xfe"), 1)]


def _change_order(change):
    scn = int(change.SCN) if re.fullmatch(r"[+-]?[0-9]+", change.SCN) else None
    return (scn is not None, scn or 0), _ts(change.OP_TS) or dt.datetime.min, change.POS


def _rebuilt(spark, base, proc):
    """Sink rows of a request, and the rows that retract positions which a newer version lacks."""
    t = jobs.Tables(spark, base)
    table, vm, vs, fields = REQUESTS[proc]
    dictionary, decode = t.table_dictionary(table), brute.blob_cells if t.is_binary(table) else brute.xml_cells
    calendar = {r.RECID: r for r in t.calendar().collect()}
    changes = [(c, decode(c.XMLRECORD, dictionary)) for c in t.changes(table).collect()]
    records, dropped = defaultdict(dict), defaultdict(set)
    for c, cells in changes:
        records[c.RECID][c.POS] = _change_order(c), set(brute.positions(cells, vm, vs))
    for versions in records.values():
        ordered = sorted(versions.values(), key=lambda x: x[0])
        for (_, before), (order, after) in zip(ordered, ordered[1:]):
            dropped[order[-1]] = before - after
    live, retracted = [], []
    for c, cells in changes:
        day = calendar.get(c.LOOKUP_KEY)
        if day is None:
            continue
        (readable, scn), _, _ = _change_order(c)
        after = day.IS_COB_COMPLETED is True and readable and scn > day.COMMIT_SCN
        row = {"ROWKEY": c.ROWKEY, "LOOKUP_KEY": c.LOOKUP_KEY, "RECID": c.RECID, "OP_TS": c.OP_TS, "REP_TS": c.CURRENT_TS,
               "COMMIT_TS": _ts(c.OP_TS), "REPLICAT_TS": _ts(c.CURRENT_TS), "TABLE_NAME": c.TABLE,
               "COMMIT_SCN": scn if readable else None, "COMMIT_ACTION": c.OP_TYPE, "POS": c.POS,
               "BANKING_DATE": _date(day.TODAY if after else day.LAST_WORKING_DAY)}
        status = "D" if c.OP_TYPE == "D" else "LIVE"
        if fields is None:
            live += [row | {"VALUE": value, "V_M": i, "V_S": 1, "FLAG_STATUS": status if i else "D"}
                     for i, value in _segments(c.XMLRECORD)]
            continue
        single, at = fields(brute.as_map(cells) or {}, cells)
        if at is None:
            live.append(row | single)
            continue
        live += [row | single | at(m, s) | {"V_M": m, "V_S": s, "FLAG_STATUS": status} for m, s in brute.positions(cells, vm, vs)]
        retracted += [row | single | dict.fromkeys(at(1, 1)) | {"V_M": m, "V_S": s, "FLAG_STATUS": "D"} for m, s in dropped[c.POS]]
    return live, retracted


def _bag(rows, columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("proc, job", [
    ("ACCOUNT_JOINT", jobs.account_joint_multivalue_sink), ("ACCOUNT_CREDIT_INT", jobs.credit_interest_multivalue_sink),
    ("COLLATERAL_ADDRESS", jobs.collateral_address_multivalue_sink), ("COLLATERAL", jobs.collateral_blob_sink),
    ("COLLATERAL_SEGMENTS", jobs.collateral_split_sink)])
def test_sink_matches_python_rebuild(spark, data_root, folder, proc, job):
    base = os.path.join(data_root, folder)
    want, _ = _rebuilt(spark, base, proc)
    sink = job(spark, base).drop("CURRENT_TS", "STREAM_TS")
    assert set(sink.columns) == set(want[0])
    got = _bag(sink.collect(), sink.columns)
    assert got == _bag(want, sink.columns), list((got - _bag(want, sink.columns)).items())[:2]


@pytest.mark.parametrize("proc, job", [
    ("ACCOUNT_JOINT", jobs.account_joint_warehouse_load), ("ACCOUNT_CREDIT_INT", jobs.credit_interest_warehouse_load),
    ("COLLATERAL_ADDRESS", jobs.collateral_address_warehouse_load), ("COLLATERAL", jobs.collateral_warehouse_load),
    ("COLLATERAL_SEGMENTS", jobs.collateral_split_warehouse_load)])
def test_warehouse_table_holds_the_newest_rebuilt_rows(spark, sf0001, proc, job):
    live, retracted = _rebuilt(spark, sf0001, proc)
    key = ["RECID", "BANKING_DATE"] + (["V_M", "V_S"] if "V_M" in live[0] else [])
    order = lambda r: ((r["COMMIT_SCN"] is not None, r["COMMIT_SCN"] or 0), r["COMMIT_TS"] or dt.datetime.min, r["POS"],
                       -(r["REPLICAT_TS"] or dt.datetime.max).timestamp())
    newest = {}
    for r in live + retracted:
        name = tuple(r[k] for k in key)
        if name not in newest or order(r) > order(newest[name]):
            newest[name] = r
    table = job(spark, sf0001).drop("STREAM_TS", "TIME_UPDATE")
    texts = {"ROWKEY", "LOOKUP_KEY", "OP_TS", "REP_TS", "TABLE_NAME", "POS"}
    assert set(table.columns) == set(live[0]) - texts
    got = _bag(table.collect(), table.columns)
    assert got == _bag(newest.values(), table.columns)


def test_selected_and_carried_fields(spark, sf0001):
    t = jobs.Tables(spark, sf0001)
    dictionary, names = t.table_dictionary(jobs.ACCOUNT), [
        "CUSTOMER", "CO_CODE", "CURRENCY", "JOINT_HOLDER", "RELATION_CODE", "ALT_ACCT_TYPE", "ALT_ACCT_ID"]
    want = Counter()
    for c in t.changes(jobs.ACCOUNT).collect():
        cells = brute.xml_cells(c.XMLRECORD, dictionary)
        want[c.POS, c.RECID, c.CURRENT_TS, *[_cell(cells, n) for n in names]] += 1
    selected = jobs.select_fields(spark, sf0001)
    assert selected.columns == ["POS", "RECID", "REP_TS", *names]
    assert Counter(map(tuple, selected.collect())) == want

    dictionary, want = t.table_dictionary(jobs.CREDIT), Counter()
    for c in t.changes(jobs.CREDIT).collect():
        cells = brute.xml_cells(c.XMLRECORD, dictionary)
        m = brute.as_map(cells) or {}
        for v, s in brute.positions(cells, jobs.CREDIT_TIERS, ["CR_LIMIT_AMT"]):
            want[c.POS, c.RECID, c.CURRENT_TS, v, s, m.get("CR_MINIMUM_BAL"), m.get("CR_OFFSET_ONLY"), m.get("DATE_TIME_multivalue"),
                 m.get("INPUTTER_multivalue"), m.get("CO_CODE"), m.get("CURR_NO")] += 1
    assert Counter(map(tuple, jobs.carry_single_values(spark, sf0001).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segment_positions(spark, data_root, folder):
    base, want = os.path.join(data_root, folder), Counter()
    for c in jobs.Tables(spark, base).changes(jobs.COLLATERAL).collect():
        for i, _ in _segments(c.XMLRECORD):
            want[c.POS, c.RECID, c.CURRENT_TS, str(i), i, 1, "D" if i == 0 or c.OP_TYPE == "D" else "LIVE"] += 1
    assert Counter(map(tuple, jobs.blob_position_status(spark, base).collect())) == want


def test_output_names_are_those_of_the_sinks(spark, sf0001):
    names = defaultdict(set)
    for r in jobs.output_naming(spark, sf0001).collect():
        names[r.proc_name].add(r.OUTPUT_NAME)
    for proc, job in (("ACCOUNT", jobs.account_single_sink), ("ACCOUNT_CREDIT_INT", jobs.credit_interest_multivalue_sink),
                      ("COLLATERAL", jobs.collateral_blob_sink)):
        columns = job(spark, sf0001).columns
        fields = set(columns[columns.index("POS") + 1:]) - {"V_M", "V_S", "FLAG_STATUS", "BANKING_DATE"}
        assert fields <= names[proc]


@pytest.mark.parametrize("split", [HotKeySplit(), HotKeySplit(min_hot_rows=100, rows_per_range=700)])
def test_rekeyed_rows_are_in_commit_order_and_in_files_of_bounded_size(spark, sf001, split):
    found = jobs.rekey(spark, sf001, 3, split)
    sink = jobs.account_single_sink(spark, sf001)
    columns = ["ROWKEY", "COMMIT_SCN", "COMMIT_TS", "POS"]
    assert found.columns == sink.columns
    assert found.select(columns).exceptAll(sink.select(columns)).count() == 0 and found.count() == sink.count()
    last, homes = {}, {}
    files = sorted(found.inputFiles())
    for file in files:
        table = pq.ParquetFile(unquote(urlparse(file).path)).read(columns)
        assert len(files) == 3 or len(table) < sink.count() / 3
        for key, *order in zip(*(table[c].to_pylist() for c in columns)):
            order = [(value is not None, value) for value in order]
            assert homes.setdefault(key, os.path.dirname(file)) == os.path.dirname(file)
            assert last.get(key, order) <= order
            last[key] = order
    assert len(set(homes.values())) == 3 and (len(files) == 3 or split != HotKeySplit())
