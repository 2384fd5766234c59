"""History, data-quality and analytics jobs over the change tables.

All of them are aggregations or skew-safe ordered scans: per-record latest
versions use ``max_by`` (combined map-side), per-group distinct counts use
Spark's two-level distinct aggregation, and top-k uses a per-bucket cut
before the per-table ranking, so no job gathers a hot record, company or
table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcweave.functions.convert import commit_scn, envelope_time, typed_cast
from cdcweave.operators import decode as dec
from cdcweave.operators.calendar import unmatched_changes, with_banking_date
from cdcweave.operators.explode import explode_record
from cdcweave.operators.fields import apply_fields, output_column_name
from cdcweave.operators.history import change_order, dedupe_deliveries, latest_per_key, with_order_columns
from cdcweave.operators.ordered import DEFAULT_SPLIT, HotKeySplit, with_min_of_greater, with_neighbours
from cdcweave.operators.quality import (cast_failures, field_fill_rates as fill_rates, payload_problem,
                                        source_text_projection, unknown_blob_fields, unknown_xml_tags)
from cdcweave.plans import jobs
from cdcweave.plans.flows import REC, decode_record, record_inputs
from cdcweave.plans.tables import CHANGE_TABLES, Tables
from cdcweave.session import work_dir
from cdcweave.spec import FieldSpec

ACCOUNT, CREDIT, COLLATERAL = jobs.ACCOUNT, jobs.CREDIT, jobs.COLLATERAL
# Records per table in the hot-records report.
TOP_K = 20
# Buckets of the first top-k cut; each keeps its own top k.
TOP_K_BUCKETS = 64
# Relative standard deviation of the approximate distinct count.
DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles (relative rank error 1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def _envelope(df: DataFrame) -> DataFrame:
    return df.select("TABLE", "RECID", "LOOKUP_KEY", "SCN", "OP_TYPE", "OP_TS", "CURRENT_TS",
                     "POS", "XID")


def _all_changes(t: Tables) -> DataFrame:
    """Envelope columns of the three change tables together."""
    frames = [_envelope(t.changes(name)) for name in CHANGE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def first_deliveries(t: Tables) -> DataFrame:
    """Envelope columns of every change of the three tables, once each."""
    frames = [_envelope(dedupe_deliveries(_envelope(t.changes(name)))) for name in CHANGE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- deliveries and versions

def dedupe_deliveries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per change (POS): its first delivery, unchanged."""
    return dedupe_deliveries(Tables(spark, base_dir).changes(ACCOUNT))


def latest_live(t: Tables, table: str) -> DataFrame:
    """Per record, the latest change, left out when it is a delete.

    Copies of a change are equal in order and content, so any of them will do.
    """
    changes = with_order_columns(t.changes(table))
    latest = latest_per_key(changes, ["RECID"])
    return latest.filter(F.col("OP_TYPE") != F.lit("D"))


def current_account_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every live account's latest change, decoded from its own payload."""
    t = Tables(spark, base_dir)
    dictionary = t.table_dictionary(ACCOUNT).restrict(["CUSTOMER", "CURRENCY", "CO_CODE", "WORKING_BALANCE", "CURR_NO"])
    decoded = decode_record(latest_live(t, ACCOUNT), dictionary, False)
    return apply_fields(decoded, [
        FieldSpec("CUSTOMER", sv=True), FieldSpec("CURRENCY", sv=True), FieldSpec("CO_CODE", sv=True),
        FieldSpec("WORKING_BALANCE", "", "decimal(18,2)", nested="coalesce($, '0')", sv=True),
        FieldSpec("CURR_NO", "", "int", sv=True)],
        record_inputs(dictionary), keep=["RECID", "COMMIT_SCN", "COMMIT_TS", "LOOKUP_KEY"])


def account_history_versions(spark: SparkSession, base_dir: str,
                             split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Every account change numbered in commit order, with its successor's SCN."""
    t = Tables(spark, base_dir)
    dictionary = t.table_dictionary(ACCOUNT).restrict(["WORKING_BALANCE", "CURR_NO"])
    decoded = decode_record(with_order_columns(t.changes(ACCOUNT)), dictionary, False)
    # Copies go after decoding, so that no payload is shuffled.
    typed = dedupe_deliveries(apply_fields(decoded, [
        FieldSpec("WORKING_BALANCE", "", "decimal(18,2)", nested="coalesce($, '0')", sv=True),
        FieldSpec("CURR_NO", "", "int", sv=True)],
        record_inputs(dictionary), keep=["RECID", "POS", "CURRENT_TS", "COMMIT_SCN", "COMMIT_TS", "OP_TYPE"]))
    scanned = with_neighbours(typed, ["RECID"], ["COMMIT_SCN", "COMMIT_TS", "POS"], "COMMIT_SCN",
                              ["COMMIT_SCN"], split, t.changes(ACCOUNT))
    return scanned.select("RECID", F.col("__seq").cast("int").alias("VERSION"), "POS", "COMMIT_SCN",
                          F.col("__next_COMMIT_SCN").alias("NEXT_SCN"),
                          F.col("OP_TYPE").alias("COMMIT_ACTION"),
                          (~F.col("__has_next")).alias("IS_CURRENT"), "WORKING_BALANCE", "CURR_NO")


def deleted_records_last_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """For accounts whose latest change is a delete, the last live image."""
    t = Tables(spark, base_dir)
    dictionary = t.table_dictionary(ACCOUNT).restrict(["CUSTOMER", "CURRENCY", "WORKING_BALANCE"])
    changes = with_order_columns(t.changes(ACCOUNT))
    decoded = decode_record(changes, dictionary, False)
    typed = apply_fields(decoded, [
        FieldSpec("CUSTOMER", sv=True), FieldSpec("CURRENCY", sv=True),
        FieldSpec("WORKING_BALANCE", "", "decimal(18,2)", nested="coalesce($, '0')", sv=True)],
        record_inputs(dictionary), keep=["RECID", "POS", "COMMIT_SCN", "COMMIT_TS", "OP_TYPE"],
        tail=[REC])
    live = F.col("OP_TYPE").isin("I", "U") & F.col(REC).isNotNull()
    image = F.struct("COMMIT_SCN", "CUSTOMER", "CURRENCY", "WORKING_BALANCE")
    per_record = typed.groupBy("RECID").agg(
        F.max_by(F.struct("OP_TYPE", "POS", "COMMIT_SCN"), change_order()).alias("last"),
        F.max_by(F.when(live, image), F.when(live, change_order())).alias("image"))
    return (per_record.filter(F.col("last.OP_TYPE") == F.lit("D"))
            .select("RECID", F.col("last.POS").alias("DELETE_POS"),
                    F.col("last.COMMIT_SCN").alias("DELETE_SCN"),
                    F.col("image.COMMIT_SCN").alias("LAST_LIVE_SCN"),
                    F.col("image.CUSTOMER").alias("CUSTOMER"),
                    F.col("image.CURRENCY").alias("CURRENCY"),
                    F.col("image.WORKING_BALANCE").alias("WORKING_BALANCE")))


def late_changes(spark: SparkSession, base_dir: str, split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Changes that arrived after a newer change (greater SCN) of the same record."""
    t = Tables(spark, base_dir)
    changes = first_deliveries(t).select(
        F.col("TABLE").alias("TABLE_NAME"), "POS", "RECID", "CURRENT_TS", "OP_TS",
        commit_scn(F.col("SCN")).alias("COMMIT_SCN"),
        envelope_time(F.col("CURRENT_TS")).alias("__sent"))
    scanned = with_min_of_greater(changes, ["TABLE_NAME", "RECID"], "COMMIT_SCN", "__sent",
                                  "__newer_sent", split)
    lag = F.timestamp_diff("MICROSECOND", envelope_time(F.col("OP_TS")), F.col("__sent")) / F.lit(1_000_000.0)
    return (scanned.filter(F.col("__newer_sent") < F.col("__sent"))
            .select("TABLE_NAME", "POS", "RECID", "COMMIT_SCN", F.col("CURRENT_TS").alias("REP_TS"),
                    lag.cast("double").alias("LAG_SECONDS")))


# ---------------------------------------------------------------- quarantines

def unmatched_calendar_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes the calendar join would drop, written as a side output."""
    t = Tables(spark, base_dir)
    rows = unmatched_changes(_all_changes(t), t.calendar()).select(
        F.col("TABLE").alias("TABLE_NAME"), "POS", F.col("CURRENT_TS").alias("REP_TS"),
        "RECID", "LOOKUP_KEY")
    out = f"{work_dir(spark, 'unmatched-calendar')}/rows"
    rows.write.mode("overwrite").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def bad_payloads(t: Tables, table: str) -> DataFrame:
    """Rows of one change table whose payload cannot be used, with the reason."""
    dictionary = t.table_dictionary(table)
    decoded = decode_record(t.changes(table), dictionary, t.is_binary(table), error="__error")
    reason = payload_problem(F.col("XMLRECORD"), F.col("OP_TYPE"), F.col("__error"))
    # Exploding the reasons there are, rather than filtering on them, keeps the payload parsed once.
    return decoded.select(F.col("TABLE").alias("TABLE_NAME"), "POS", F.col("CURRENT_TS").alias("REP_TS"), "RECID",
                          F.col("OP_TYPE").alias("COMMIT_ACTION"), F.explode(F.array_compact(F.array(reason))).alias("REASON"))


def bad_payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable payloads of the three tables, written as a side output."""
    t = Tables(spark, base_dir)
    frames = [bad_payloads(t, name) for name in CHANGE_TABLES]
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    out = f"{work_dir(spark, 'bad-payloads')}/rows"
    rows.write.mode("overwrite").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def type_cast_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per typed column of request ACCOUNT: rows with text and failed conversions."""
    t = Tables(spark, base_dir)
    req = t.request("ACCOUNT")
    dictionary = t.table_dictionary(ACCOUNT)
    decoded = decode_record(t.changes(ACCOUNT), dictionary, False)
    inputs = record_inputs(dictionary)
    with_src = decoded.select("*", *source_text_projection(req.selected(), inputs))
    src_cols = [c for c in with_src.columns if c.startswith("__src_")]
    typed = apply_fields(with_src, req.selected(), inputs, keep=src_cols)
    return cast_failures(typed, req.selected())


def unknown_payload_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload tags the dictionary does not know, with the rows holding them."""
    t = Tables(spark, base_dir)
    frames = []
    for req_table in dict.fromkeys(r.source_table for r in t.requests):
        dictionary = t.table_dictionary(req_table)
        binary = t.is_binary(req_table)
        decoded = decode_record(t.changes(req_table), dictionary, binary)
        tags = (unknown_blob_fields(F.col("XMLRECORD"), dictionary) if binary
                else unknown_xml_tags(F.col("XMLRECORD"), dictionary))
        # Only decodable payloads are inspected; guarding the tags instead of
        # filtering on the record keeps the payload parsed once.
        inspected = F.when(F.col(REC).isNotNull(), tags)
        frames.append(decoded.select(F.col("TABLE").alias("TABLE_NAME"), F.explode(inspected).alias("TAG")))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.groupBy("TABLE_NAME", "TAG").agg(F.count(F.lit(1)).alias("ROW_COUNT"))


def field_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each ACCOUNT dictionary field carries a value."""
    t = Tables(spark, base_dir)
    dictionary = t.table_dictionary(ACCOUNT)
    return fill_rates(decode_record(t.changes(ACCOUNT), dictionary, False), dictionary)


# ---------------------------------------------------------------- analytics

def replication_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate replication-lag percentiles per source table and hour."""
    t = Tables(spark, base_dir)
    changes = _all_changes(t).select(F.col("TABLE").alias("TABLE_NAME"),
                                     envelope_time(F.col("OP_TS")).alias("op"),
                                     envelope_time(F.col("CURRENT_TS")).alias("sent"))
    lag = F.timestamp_diff("MICROSECOND", F.col("op"), F.col("sent")) / F.lit(1_000_000.0)
    rows = changes.filter(F.col("op").isNotNull()).select(
        "TABLE_NAME", F.date_trunc("hour", F.col("op")).cast("timestamp_ntz").alias("OP_HOUR"),
        lag.cast("double").alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (rows.groupBy("TABLE_NAME", "OP_HOUR")
                .agg(F.count(F.lit(1)).alias("ROW_COUNT"), q.alias("q"), F.max("lag").alias("MAX_LAG"))
                .select("TABLE_NAME", "OP_HOUR", "ROW_COUNT", F.col("q")[0].alias("P50"),
                        F.col("q")[1].alias("P95"), F.col("q")[2].alias("P99"), "MAX_LAG"))


def _dated_changes(t: Tables, deduped: bool) -> DataFrame:
    changes = first_deliveries(t) if deduped else _all_changes(t)
    changes = changes.withColumn("COMMIT_SCN", commit_scn(F.col("SCN")))
    return with_banking_date(changes, t.calendar())


def approx_distinct_records_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact change counts and approximate distinct records per table and date."""
    dated = _dated_changes(Tables(spark, base_dir), deduped=False)
    return (dated.groupBy(F.col("TABLE").alias("TABLE_NAME"), "BANKING_DATE")
                 .agg(F.count(F.lit(1)).alias("CHANGES"),
                      F.approx_count_distinct("RECID", DISTINCT_RSD).alias("RECORDS")))


def change_counts_by_company_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes and distinct records per table, company, banking date and action."""
    dated = _dated_changes(Tables(spark, base_dir), deduped=True)
    return (dated.groupBy(F.col("TABLE").alias("TABLE_NAME"), "LOOKUP_KEY", "BANKING_DATE",
                          F.col("OP_TYPE").alias("COMMIT_ACTION"))
                 .agg(F.count(F.lit(1)).alias("CHANGES"), F.countDistinct("RECID").alias("RECORDS")))


def hot_records_top_k(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most changed records per table (ties to the smaller RECID).

    Counts are combined map-side; each of ``TOP_K_BUCKETS`` hash buckets per
    table keeps only its own top k before the per-table ranking.
    """
    counts = (first_deliveries(Tables(spark, base_dir))
              .groupBy(F.col("TABLE").alias("TABLE_NAME"), "RECID")
              .agg(F.count(F.lit(1)).alias("CHANGES")))
    rank_order = [F.col("CHANGES").desc(), F.col("RECID").asc()]
    bucket = F.pmod(F.xxhash64("RECID"), F.lit(TOP_K_BUCKETS))
    local = (counts.withColumn("__b", bucket)
                   .withColumn("__r", F.row_number().over(
                       Window.partitionBy("TABLE_NAME", "__b").orderBy(*rank_order)))
                   .filter(F.col("__r") <= k))
    ranked = local.withColumn("RANK", F.row_number().over(
        Window.partitionBy("TABLE_NAME").orderBy(*rank_order)))
    return ranked.filter(F.col("RANK") <= k).select("TABLE_NAME", F.col("RANK").cast("int"),
                                                    "RECID", F.col("CHANGES").cast("bigint"))


def transaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, records, deletes and time range of each source transaction."""
    changes = first_deliveries(Tables(spark, base_dir))
    return (changes.groupBy(F.col("TABLE").alias("TABLE_NAME"), "XID")
                   .agg(F.min(commit_scn(F.col("SCN"))).alias("COMMIT_SCN"),
                        F.count(F.lit(1)).alias("CHANGES"),
                        F.countDistinct("RECID").alias("RECORDS"),
                        F.sum((F.col("OP_TYPE") == F.lit("D")).cast("long")).alias("DELETES"),
                        F.min(envelope_time(F.col("OP_TS"))).alias("FIRST_OP_TS"),
                        F.max(envelope_time(F.col("OP_TS"))).alias("LAST_OP_TS")))


def balance_totals(table: DataFrame) -> DataFrame:
    """Working balance totals per company, currency and date of an account table's live rows."""
    return (table.filter(F.col("COMMIT_ACTION") != F.lit("D"))
                 .groupBy("CO_CODE", "CURRENCY", "BANKING_DATE")
                 .agg(F.count(F.lit(1)).alias("ACCOUNTS"),
                      F.sum("WORKING_BALANCE").cast("decimal(28,2)").alias("TOTAL_WORKING_BALANCE")))


def balance_totals_by_company_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Working balance totals per company, currency and date of the account table."""
    return balance_totals(jobs.account_warehouse_load(spark, base_dir))


def joint_holder_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live account's joint holders with their relation codes."""
    t = Tables(spark, base_dir)
    dictionary = t.table_dictionary(ACCOUNT)
    decoded = decode_record(latest_live(t, ACCOUNT), dictionary, False)
    exploded = explode_record(decoded, REC, ["JOINT_HOLDER"], [], keep=["RECID"],
                              extra_names=["RELATION_CODE"])
    return (exploded.filter(F.col("__cell_JOINT_HOLDER").isNotNull())
                    .select("RECID", "V_M", F.col("__cell_JOINT_HOLDER").alias("JOINT_HOLDER"),
                            typed_cast(F.col("__cell_RELATION_CODE"), "int").alias("RELATION_CODE")))


def credit_rate_tiers_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rate tiers of every live credit-interest record."""
    t = Tables(spark, base_dir)
    dictionary = t.table_dictionary(CREDIT)
    decoded = decode_record(latest_live(t, CREDIT), dictionary, False)
    exploded = explode_record(decoded, REC, jobs.CREDIT_TIERS, [], keep=["RECID"],
                              extra_names=["CR_LIMIT_AMT"])
    return exploded.select(
        "RECID", "V_M",
        typed_cast(F.col("__cell_CR_BASIC_RATE"), "double").alias("CR_BASIC_RATE"),
        F.col("__cell_CR_MARGIN_OPER").alias("CR_MARGIN_OPER"),
        typed_cast(F.col("__cell_CR_MARGIN_RATE"), "double").alias("CR_MARGIN_RATE"),
        typed_cast(F.col("__cell_CR_MAX_RATE"), "double").alias("CR_MAX_RATE"),
        typed_cast(F.col("__cell_CR_LIMIT_AMT"), "decimal(18,2)").alias("FIRST_LIMIT_AMT"))


def typed_collateral(t: Tables, columns: Sequence[str], keep: Sequence[str] = ("RECID",)) -> DataFrame:
    """Columns of request COLLATERAL for every live record, from its latest change."""
    dictionary = t.table_dictionary(COLLATERAL)
    decoded = decode_record(latest_live(t, COLLATERAL), dictionary, True)
    specs = [s for s in t.request("COLLATERAL").selected() if output_column_name(s) in columns]
    return apply_fields(decoded, specs, record_inputs(dictionary), keep=list(keep))


def collateral_value_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total value of live collateral per type and currency."""
    typed = typed_collateral(Tables(spark, base_dir), ("COLLATERAL_TYPE", "CURRENCY", "NOMINAL_VALUE", "EXECUTION_VALUE"))
    return (typed.groupBy("COLLATERAL_TYPE", "CURRENCY")
                 .agg(F.count(F.lit(1)).alias("RECORDS"),
                      F.sum("NOMINAL_VALUE").cast("decimal(28,2)").alias("TOTAL_NOMINAL"),
                      F.sum(F.col("EXECUTION_VALUE").cast("double")).alias("TOTAL_EXECUTION")))


def inputter_user(record: Column) -> Column:
    """The user named by a decoded record's first INPUTTER value."""
    return F.try_element_at(F.split(dec.first_cell(record["INPUTTER"]), "_"), F.lit(2))


def inputter_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes entered per user in account and credit-interest records."""
    t = Tables(spark, base_dir)
    frames = []
    for table in (ACCOUNT, CREDIT):
        dictionary = t.table_dictionary(table)
        decoded = decode_record(t.changes(table), dictionary, False)
        # Changes without a user yield no row; exploding the non-null users,
        # rather than filtering on them, keeps the payload parsed once.
        frames.append(dedupe_deliveries(decoded.select(
            F.col("TABLE").alias("TABLE_NAME"), "RECID", "POS", "CURRENT_TS", commit_scn(F.col("SCN")).alias("COMMIT_SCN"),
            F.explode(F.array_compact(F.array(inputter_user(F.col(REC))))).alias("INPUTTER_USER"))))
    rows = frames[0].unionByName(frames[1])
    return (rows.groupBy("TABLE_NAME", "INPUTTER_USER")
                .agg(F.count(F.lit(1)).alias("CHANGES"), F.countDistinct("RECID").alias("RECORDS"),
                     F.min("COMMIT_SCN").alias("FIRST_SCN"), F.max("COMMIT_SCN").alias("LAST_SCN")))


def account_scd2_history(spark: SparkSession, base_dir: str, split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Slowly changing history of accounts: one row per version with its
    validity range in commit time and SCN, and the typed fields of request
    ACCOUNT as of that version.  A version is valid from its own commit (from
    its send time where the commit time is unreadable) until the next version
    starts; the last version is open (null end)."""
    t = Tables(spark, base_dir)
    req = t.request("ACCOUNT")
    dictionary = t.table_dictionary(ACCOUNT)
    changes = with_order_columns(t.changes(ACCOUNT)).withColumn(
        "VALID_FROM", F.coalesce("COMMIT_TS", envelope_time(F.col("CURRENT_TS"))))
    decoded = decode_record(changes, dictionary.restrict(s.source_field for s in req.fields), False)
    typed = dedupe_deliveries(apply_fields(
        decoded, [s for s in req.selected() if output_column_name(s) != "RECID"], record_inputs(dictionary),
        keep=["RECID", "POS", "CURRENT_TS", "COMMIT_SCN", "COMMIT_TS", "OP_TYPE", "VALID_FROM"]))
    scanned = with_neighbours(typed, ["RECID"], ["COMMIT_SCN", "COMMIT_TS", "POS"], "COMMIT_SCN",
                              ["COMMIT_SCN", "VALID_FROM"], split, t.changes(ACCOUNT))
    fields = [output_column_name(s) for s in req.selected() if output_column_name(s) != "RECID"]
    return scanned.select(
        "RECID", F.col("__seq").cast("int").alias("VERSION"), "POS",
        "VALID_FROM", F.col("__next_VALID_FROM").alias("VALID_TO"),
        F.col("COMMIT_SCN").alias("VALID_FROM_SCN"), F.col("__next_COMMIT_SCN").alias("VALID_TO_SCN"),
        (~F.col("__has_next")).alias("IS_CURRENT"), (F.col("OP_TYPE") == F.lit("D")).alias("IS_DELETED"),
        *fields)
