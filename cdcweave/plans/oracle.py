"""Expected-result SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes one job's expected rows from the source tables,
registered as views under their table names.  Tests compare the Spark job
with it; the SQL shares no code with the library.
"""

# Envelope time text with exactly six fraction digits, parsed; else null.
_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
       "\\.[0-9]{{6}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S.%f') END")
# Decimal integer text as BIGINT; else null.
_SCN = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
# yyyyMMdd text as a date; else null.
_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END"


def _ts(c: str) -> str:
    return _TS.format(c=c)


def _scn(c: str) -> str:
    return _SCN.format(c=c)


def _date(c: str) -> str:
    return _DATE.format(c=c)


_ENVELOPE = 'ROWKEY, LOOKUP_KEY, RECID, "TABLE", SCN, OP_TYPE, OP_TS, CURRENT_TS, POS, XID'

# First delivery of each change of one table (earliest send time).
_FIRST_DELIVERY = f"""
    SELECT {_ENVELOPE} FROM (
        SELECT *, row_number() OVER (PARTITION BY POS ORDER BY {_ts('CURRENT_TS')} ASC NULLS LAST,
                                     CURRENT_TS) AS rn
        FROM __table__) WHERE rn = 1"""

_ALL_FIRST = " UNION ALL ".join(
    _FIRST_DELIVERY.replace("__table__", t)
    for t in ("account_changes", "credit_interest_changes", "collateral_changes"))

_ALL_ROWS = " UNION ALL ".join(
    f"SELECT {_ENVELOPE} FROM {t}"
    for t in ("account_changes", "credit_interest_changes", "collateral_changes"))

CDC_SOURCE_TEXT = "SELECT * FROM account_changes"

NORMALIZE_ENVELOPE = """
SELECT ROWKEY, LOOKUP_KEY, RECID, OP_TS, CURRENT_TS AS REP_TS, "TABLE" AS TABLE_NAME,
       SCN AS COMMIT_SCN, OP_TYPE AS COMMIT_ACTION, XMLRECORD
FROM account_changes"""

AUDIT_COLUMNS = f"""
SELECT POS, RECID, CURRENT_TS AS REP_TS, {_ts('OP_TS')} AS COMMIT_TS,
       {_ts('CURRENT_TS')} AS REPLICAT_TS, {_scn('SCN')} AS COMMIT_SCN
FROM account_changes"""

RAW_EXPRESSION = """
SELECT POS, CURRENT_TS AS REP_TS, RECID || '@' || LOOKUP_KEY AS TAG FROM account_changes"""

CALENDAR_JOIN = """
SELECT c.POS, c.RECID, c.CURRENT_TS AS REP_TS, c.LOOKUP_KEY, k.IS_COB_COMPLETED,
       k.COMMIT_SCN AS CAL_COMMIT_SCN, k.TODAY, k.LAST_WORKING_DAY
FROM account_changes c JOIN cob_calendar k ON c.LOOKUP_KEY = k.RECID"""

_BANKING_DATE = (f"CASE WHEN k.IS_COB_COMPLETED AND {_scn('c.SCN')} > k.COMMIT_SCN "
                 f"THEN {_date('k.TODAY')} ELSE {_date('k.LAST_WORKING_DAY')} END")

BANKING_DATE = f"""
SELECT c.POS, c.RECID, c.CURRENT_TS AS REP_TS, {_scn('c.SCN')} AS COMMIT_SCN,
       {_BANKING_DATE} AS BANKING_DATE
FROM account_changes c JOIN cob_calendar k ON c.LOOKUP_KEY = k.RECID"""

KEYED_UPSERT = f"""
SELECT RECID, BANKING_DATE, COMMIT_SCN, COMMIT_ACTION, COMMIT_TS, REPLICAT_TS, POS FROM (
    SELECT *, row_number() OVER (PARTITION BY RECID, BANKING_DATE
        ORDER BY COMMIT_SCN DESC NULLS LAST, COMMIT_TS DESC NULLS LAST, POS DESC,
                 REPLICAT_TS ASC NULLS LAST) AS rn
    FROM (SELECT c.RECID, {_BANKING_DATE} AS BANKING_DATE, {_scn('c.SCN')} AS COMMIT_SCN,
                 c.OP_TYPE AS COMMIT_ACTION, {_ts('c.OP_TS')} AS COMMIT_TS,
                 {_ts('c.CURRENT_TS')} AS REPLICAT_TS, c.POS
          FROM account_changes c JOIN cob_calendar k ON c.LOOKUP_KEY = k.RECID))
WHERE rn = 1"""

DEDUPE_DELIVERIES = f"""
SELECT ROWKEY, LOOKUP_KEY, RECID, "TABLE", SCN, OP_TYPE, OP_TS, CURRENT_TS, POS, XID, XMLRECORD FROM (
    SELECT *, row_number() OVER (PARTITION BY POS ORDER BY {_ts('CURRENT_TS')} ASC NULLS LAST,
                                 CURRENT_TS) AS rn
    FROM account_changes) WHERE rn = 1"""

UNMATCHED_CALENDAR_CHANGES = f"""
SELECT "TABLE" AS TABLE_NAME, POS, CURRENT_TS AS REP_TS, RECID, LOOKUP_KEY
FROM ({_ALL_ROWS}) c
WHERE c.LOOKUP_KEY IS NULL OR c.LOOKUP_KEY NOT IN (SELECT RECID FROM cob_calendar)"""

HOT_RECORDS_TOP_K = f"""
SELECT TABLE_NAME, CAST(RANK AS INTEGER) AS RANK, RECID, CHANGES FROM (
    SELECT TABLE_NAME, RECID, CHANGES,
           row_number() OVER (PARTITION BY TABLE_NAME ORDER BY CHANGES DESC, RECID ASC) AS RANK
    FROM (SELECT "TABLE" AS TABLE_NAME, RECID, count(*) AS CHANGES
          FROM ({_ALL_FIRST}) GROUP BY 1, 2))
WHERE RANK <= 20"""

CHANGE_COUNTS_BY_COMPANY_DATE = f"""
SELECT c."TABLE" AS TABLE_NAME, c.LOOKUP_KEY, {_BANKING_DATE} AS BANKING_DATE,
       c.OP_TYPE AS COMMIT_ACTION, count(*) AS CHANGES, count(DISTINCT c.RECID) AS RECORDS
FROM ({_ALL_FIRST}) c JOIN cob_calendar k ON c.LOOKUP_KEY = k.RECID
GROUP BY 1, 2, 3, 4"""

TRANSACTION_SUMMARY = f"""
SELECT "TABLE" AS TABLE_NAME, XID, min({_scn('SCN')}) AS COMMIT_SCN, count(*) AS CHANGES,
       count(DISTINCT RECID) AS RECORDS, sum(CASE WHEN OP_TYPE = 'D' THEN 1 ELSE 0 END) AS DELETES,
       min({_ts('OP_TS')}) AS FIRST_OP_TS, max({_ts('OP_TS')}) AS LAST_OP_TS
FROM ({_ALL_FIRST}) GROUP BY 1, 2"""

LATE_CHANGES = f"""
WITH c AS (SELECT "TABLE" AS TABLE_NAME, POS, RECID, {_scn('SCN')} AS COMMIT_SCN,
                  CURRENT_TS, {_ts('CURRENT_TS')} AS sent, {_ts('OP_TS')} AS op
           FROM ({_ALL_FIRST}))
SELECT a.TABLE_NAME, a.POS, a.RECID, a.COMMIT_SCN, a.CURRENT_TS AS REP_TS,
       CAST(epoch_us(a.sent) - epoch_us(a.op) AS DOUBLE) / 1000000.0 AS LAG_SECONDS
FROM c a
WHERE EXISTS (SELECT 1 FROM c b WHERE b.TABLE_NAME = a.TABLE_NAME AND b.RECID = a.RECID
                                  AND b.COMMIT_SCN > a.COMMIT_SCN AND b.sent < a.sent)"""

CDC_SOURCE_BINARY = "SELECT * FROM collateral_changes"

PROCESSING_TIME = """
SELECT POS, RECID, CURRENT_TS AS REP_TS, '2026-11-07 00:00:00.000000' AS CURRENT_TS,
       TIMESTAMP '2026-11-07 00:00:00' AS STREAM_TS
FROM account_changes"""

WAREHOUSE_RECONCILIATION = f"""
SELECT coalesce(w.RECID, f.RECID), coalesce(w.BANKING_DATE, f.BANKING_DATE),
       CASE WHEN w.RECID IS NULL THEN 'MISSING' WHEN f.RECID IS NULL THEN 'EXTRA' ELSE 'DIFFERENT' END,
       w.COMMIT_SCN, w.COMMIT_TS, w.COMMIT_ACTION, f.COMMIT_SCN, f.COMMIT_TS, f.COMMIT_ACTION
FROM account_warehouse w FULL JOIN ({KEYED_UPSERT}) f
  ON w.RECID = f.RECID AND coalesce(w.BANKING_DATE, DATE '0001-01-01') = coalesce(f.BANKING_DATE, DATE '0001-01-01')
WHERE w.RECID IS NULL OR f.RECID IS NULL
   OR (w.COMMIT_SCN, w.COMMIT_TS, w.COMMIT_ACTION) IS DISTINCT FROM (f.COMMIT_SCN, f.COMMIT_TS, f.COMMIT_ACTION)"""

CALENDAR_ROLLOVER_IMPACT = f"""
WITH replayed AS (
    SELECT c.*, {_BANKING_DATE} AS REPLAY_DATE FROM ({_ALL_FIRST}) c JOIN cob_calendar k ON c.LOOKUP_KEY = k.RECID),
arrived AS (
    SELECT c.*, {_BANKING_DATE} AS ARRIVAL_DATE
    FROM replayed c JOIN cob_calendar_history k ON c.LOOKUP_KEY = k.RECID AND k.EFFECTIVE_TS = (
        SELECT max(h.EFFECTIVE_TS) FROM cob_calendar_history h
        WHERE h.RECID = c.LOOKUP_KEY AND h.EFFECTIVE_TS <= {_ts('c.CURRENT_TS')}))
SELECT LOOKUP_KEY, ARRIVAL_DATE, REPLAY_DATE, count(*), count(DISTINCT ("TABLE", RECID)),
       min({_scn('SCN')}), max({_scn('SCN')})
FROM arrived WHERE ARRIVAL_DATE IS DISTINCT FROM REPLAY_DATE GROUP BY 1, 2, 3"""
