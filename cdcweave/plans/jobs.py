"""Named batch jobs over one folder of source tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Jobs that publish data (warehouse tables, side outputs) write it
under a fresh folder below ``spark.checkpoint.dir`` and return it read back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.functions import tokens
from cdcweave.functions.convert import commit_scn, envelope_time
from cdcweave.operators import decode as dec
from cdcweave.operators.calendar import banking_date as banking_date_of
from cdcweave.operators.calendar import calendar_join as join_calendar
from cdcweave.operators.calendar import with_banking_date
from cdcweave.operators.envelope import clock_column, clock_ntz, clock_text, normalize_envelope as rename_envelope
from cdcweave.operators.explode import explode_record, flag_status as status_of
from cdcweave.operators.explode import blob_position_status as segment_status
from cdcweave.operators.fields import apply_fields, output_column_name
from cdcweave.operators.history import dedupe_deliveries as first_deliveries
from cdcweave.operators.history import with_order_columns
from cdcweave.operators.ordered import BUCKET, DEFAULT_SPLIT, HotKeySplit, assign_ranges
from cdcweave.operators.tombstones import POSITIONS, tombstone_positions, with_positions
from cdcweave.operators import warehouse as wh
from cdcweave.plans.flows import (blob_separator, REC, decode_record, exploded_field_names, fields_dictionary, multivalue_sink,
                                  record_inputs, single_sink, split_sink)
from cdcweave.plans.tables import Tables
from cdcweave.session import work_dir
from cdcweave.spec import FieldSpec, Request

ACCOUNT = "account_changes"
CREDIT = "credit_interest_changes"
COLLATERAL = "collateral_changes"
# Fixed clock of the processing-time job, so its output can be compared.
PROCESSING_CLOCK = dt.datetime(2026, 11, 7, 0, 0, 0)
# Select item evaluated over the change row by the raw-expression job.
RAW_TAG_EXPRESSION = "concat(RECID, '@', LOOKUP_KEY) AS TAG"
# Partitions of re-keyed output.
REKEY_PARTITIONS = 3
# Folder name of a partition of re-keyed output.
KEY_PARTITION = "KEY_PARTITION"


# ---------------------------------------------------------------- sources and envelope

def cdc_source_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text-payload change events under the declared envelope schema."""
    return Tables(spark, base_dir).changes(ACCOUNT)


def cdc_source_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary-payload change events; payload bytes are returned exactly."""
    return Tables(spark, base_dir).changes(COLLATERAL)


def normalize_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope renamed to the mapped-stage shape; POS and XID dropped."""
    return rename_envelope(Tables(spark, base_dir).changes(ACCOUNT))


def audit_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commit time, replication time and numeric SCN of each change."""
    df = Tables(spark, base_dir).changes(ACCOUNT)
    return df.select("POS", "RECID", F.col("CURRENT_TS").alias("REP_TS"),
                     envelope_time(F.col("OP_TS")).alias("COMMIT_TS"),
                     envelope_time(F.col("CURRENT_TS")).alias("REPLICAT_TS"),
                     commit_scn(F.col("SCN")).alias("COMMIT_SCN"))


def processing_time(spark: SparkSession, base_dir: str, clock: dt.datetime | None = PROCESSING_CLOCK) -> DataFrame:
    """Each row stamped with the job clock as text and as a timestamp."""
    df = Tables(spark, base_dir).changes(ACCOUNT)
    c = clock_column(clock)
    return df.select("POS", "RECID", F.col("CURRENT_TS").alias("REP_TS"),
                     clock_text(c).alias("CURRENT_TS"), clock_ntz(c).alias("STREAM_TS"))


# ---------------------------------------------------------------- decoding

def _mapped(t: Tables, table: str) -> DataFrame:
    dictionary = t.table_dictionary(table)
    decoded = decode_record(t.changes(table), dictionary, t.is_binary(table))
    renamed = rename_envelope(decoded, keep=(REC,))
    return renamed.select(*[c for c in renamed.columns if c != REC],
                          dec.record_map(F.col(REC), dictionary).alias("XMLRECORD"))


def mapped_stage(changes: DataFrame, dictionary, binary: bool, clock=None) -> DataFrame:
    """The published mapped stage: renamed envelope, stage clock, POS and the field map."""
    decoded = decode_record(changes, dictionary, binary)
    return decoded.select(
        "ROWKEY", "LOOKUP_KEY", "RECID", "OP_TS", F.col("CURRENT_TS").alias("REP_TS"),
        clock_text(clock_column(clock)).alias("CURRENT_TS"), F.col("TABLE").alias("TABLE_NAME"),
        F.col("SCN").alias("COMMIT_SCN"), F.col("OP_TYPE").alias("COMMIT_ACTION"), "POS",
        dec.record_map(F.col(REC), dictionary).alias("XMLRECORD"))


def decode_xml(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account XML payloads decoded into the map of F and F_multivalue keys."""
    return _mapped(Tables(spark, base_dir), ACCOUNT)


def decode_blob(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collateral blobs decoded into the same map as the XML decoder."""
    return _mapped(Tables(spark, base_dir), COLLATERAL)


def split_blob(spark: SparkSession, base_dir: str) -> DataFrame:
    """One indexed row per blob segment, with no dictionary."""
    df = Tables(spark, base_dir).changes(COLLATERAL).select(
        "POS", "RECID", F.col("CURRENT_TS").alias("REP_TS"),
        F.col("OP_TYPE").alias("COMMIT_ACTION"), "XMLRECORD")
    return dec.split_blob(df)


def blob_position_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split segments with V_M, V_S and deleted-or-live status."""
    df = Tables(spark, base_dir).changes(COLLATERAL).select(
        "POS", "RECID", F.col("CURRENT_TS").alias("REP_TS"),
        F.col("OP_TYPE").alias("COMMIT_ACTION"), "XMLRECORD")
    return segment_status(dec.split_blob(df)).select("POS", "RECID", "REP_TS", "IDX", "V_M", "V_S",
                                                     "FLAG_STATUS")


# ---------------------------------------------------------------- field transforms

def _account_fields(spark: SparkSession, base_dir: str, specs: list[FieldSpec]) -> DataFrame:
    t = Tables(spark, base_dir)
    dictionary = fields_dictionary(specs, t.table_dictionary(ACCOUNT))
    decoded = decode_record(t.changes(ACCOUNT), dictionary, False)
    decoded = decoded.withColumn("REP_TS", F.col("CURRENT_TS"))
    return apply_fields(decoded, specs, record_inputs(dictionary), keep=["POS", "RECID", "REP_TS"])


def mv_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty tokens of POSTING_RESTRICT's marker text."""
    t = Tables(spark, base_dir)
    dictionary = t.table_dictionary(ACCOUNT).restrict(["POSTING_RESTRICT"])
    decoded = decode_record(t.changes(ACCOUNT), dictionary, False)
    return decoded.select("POS", "RECID", F.col("CURRENT_TS").alias("REP_TS"),
                          tokens.mv_tokens(dec.marker_text(F.col(REC)["POSTING_RESTRICT"])).alias("TOKENS"))


def inputter_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History of inputting users from every INPUTTER value of each account change."""
    return _account_fields(spark, base_dir, [FieldSpec("INPUTTER_HIS", sv=True)])


def field_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """CUSTOMER, the decoded (1, 1) cell as is; null when absent."""
    return _account_fields(spark, base_dir, [FieldSpec("CUSTOMER", sv=True)])


def string_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """JOINT_HOLDER tokens joined with '*' and POSTING_RESTRICT tokens joined with a space."""
    return _account_fields(spark, base_dir, [FieldSpec("JOINT_HOLDER", "string-join('*')", sv=True),
                                             FieldSpec("POSTING_RESTRICT", "string-join", sv=True)])


def parse_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """OPENING_DATE read strictly as yyyyMMdd."""
    return _account_fields(spark, base_dir, [FieldSpec("OPENING_DATE", "parse_date", "date", sv=True)])


def parse_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """DATE_TIME read as yyMMddHHmm, a UTC instant in 2000-2099."""
    return _account_fields(spark, base_dir, [FieldSpec("DATE_TIME", "parse_timestamp", "timestamp", sv=True)])


def substring(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 35 characters of ACCOUNT_TITLE_1."""
    return _account_fields(spark, base_dir, [FieldSpec("ACCOUNT_TITLE_1", "substring", sv=True)])


def delimited_part(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second underscore-separated part of AUTHORISER."""
    return _account_fields(spark, base_dir, [FieldSpec("AUTHORISER", "field_part", sv=True)])


def nth_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second non-empty token of ALT_ACCT_TYPE."""
    return _account_fields(spark, base_dir, [FieldSpec("ALT_ACCT_TYPE", "[2]", sv=True)])


def function_on_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spark functions applied to a field (SEGMENT) and to the envelope RECID (RECID_PREFIX)."""
    return _account_fields(spark, base_dir, [
        FieldSpec("LOCALREF_SEGMENT", "upper(trim($)) SEGMENT", sv=True),
        FieldSpec("RECID", "substring($, 1, 3) RECID_PREFIX", sv=True)])


def function_on_nth(spark: SparkSession, base_dir: str) -> DataFrame:
    """LAST_CHANGED: the time parse applied to the first DATE_TIME token."""
    return _account_fields(spark, base_dir, [
        FieldSpec("DATE_TIME", "parse_timestamp([1]) LAST_CHANGED", "timestamp", sv=True)])


def raw_expression(spark: SparkSession, base_dir: str, expression: str = RAW_TAG_EXPRESSION) -> DataFrame:
    """A caller-written select item evaluated over the change row as it is."""
    df = Tables(spark, base_dir).changes(ACCOUNT)
    return df.select("POS", F.col("CURRENT_TS").alias("REP_TS"), F.expr(expression))


def nested_wrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """WORKING_BALANCE text wrapped in coalesce($, '0')."""
    out = _account_fields(spark, base_dir, [
        FieldSpec("WORKING_BALANCE", "", "string", nested="coalesce($, '0')", sv=True)])
    return out.withColumnRenamed("WORKING_BALANCE", "WORKING_BALANCE_TEXT")


def typed_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field text cast to decimal, int and double; bad text gives null."""
    return _account_fields(spark, base_dir, [
        FieldSpec("WORKING_BALANCE", "", "decimal(18,2)", nested="coalesce($, '0')", sv=True),
        FieldSpec("CATEGORY", "", "int", sv=True),
        FieldSpec("CURR_NO", "", "int", sv=True),
        FieldSpec("ONLINE_ACTUAL_BAL", "", "double", sv=True)])


def output_naming(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output column name of every field spec of every request.

    Computed with Spark expressions over the request table, by the same rule
    as ``cdcweave.spec.output_name``.
    """
    t = Tables(spark, base_dir)
    specs = (spark.read.parquet(t.path("proc_requests"))
                  .select("proc_name", F.explode("proc_data").alias("spec"))
                  .select("proc_name", F.col("spec.name").alias("name"),
                          F.trim(F.coalesce(F.col("spec.transformation"), F.lit(""))).alias("t")))
    alias = F.regexp_extract(F.col("t"), r"^.*\)\s+([A-Za-z_][A-Za-z0-9_]*)\s*$", 1)
    stripped = F.regexp_replace(F.col("name"), r"^LOCALREF_", "")
    name = (F.when(F.col("name") == F.lit("INPUTTER_HIS"), F.col("name"))
             .when(alias != F.lit(""), F.upper(alias))
             .otherwise(F.upper(stripped)))
    return specs.select("proc_name", "name", name.alias("OUTPUT_NAME"))


def select_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged fields of ACCOUNT_JOINT, untransformed, SV then VM then VS."""
    req = Tables(spark, base_dir).request("ACCOUNT_JOINT")
    plain = [dataclasses.replace(s, transformation="", nested="", target_type="string")
             for s in req.selected()]
    return _account_fields(spark, base_dir, plain)


# ---------------------------------------------------------------- explode

def _exploded(t: Tables, table: str, vm: list[str], vs: list[str], extra=()) -> DataFrame:
    dictionary = t.table_dictionary(table).restrict(vm + vs)
    decoded = decode_record(t.changes(table), dictionary, t.is_binary(table))
    decoded = decoded.withColumn("REP_TS", F.col("CURRENT_TS"))
    keep = ["POS", "RECID", "REP_TS", *extra]
    out = explode_record(decoded, REC, vm, vs, keep=keep)
    renames = {f"__cell_{n}": n for n in vm + vs}
    return out.select(*keep, "V_M", "V_S", *[F.col(k).alias(v) for k, v in renames.items()])


CREDIT_TIERS = ["CR_BASIC_RATE", "CR_MARGIN_OPER", "CR_MARGIN_RATE", "CR_MAX_RATE", "CR_MIN_RATE"]


def explode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per rate-tier position, fields aligned by position."""
    out = _exploded(Tables(spark, base_dir), CREDIT, CREDIT_TIERS, [])
    return out.drop("V_S")


def explode_subvalues(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per rate tier and limit sub-value position."""
    return _exploded(Tables(spark, base_dir), CREDIT, CREDIT_TIERS, ["CR_LIMIT_AMT"])


def position_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """V_M and V_S of every exploded row of request ACCOUNT_JOINT."""
    t = Tables(spark, base_dir)
    vm, vs = exploded_field_names(t.request("ACCOUNT_JOINT"), t.table_dictionary(ACCOUNT))
    return _exploded(t, ACCOUNT, vm, vs).select("POS", "RECID", "REP_TS", "V_M", "V_S")


def flag_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deleted-or-live status of every exploded credit-interest row."""
    t = Tables(spark, base_dir)
    out = _exploded(t, CREDIT, CREDIT_TIERS, ["CR_LIMIT_AMT"], extra=["OP_TYPE"])
    return out.select("POS", "RECID", "REP_TS", "V_M", "V_S",
                      status_of(F.col("OP_TYPE")).alias("FLAG_STATUS"))


def carry_single_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single values of ACCOUNT_CREDIT_INT, untransformed, on every exploded row.

    A spec whose transform reads tokens carries the field's marker text;
    the inputter history carries INPUTTER's marker text as INPUTTER.
    """
    t = Tables(spark, base_dir)
    req = t.request("ACCOUNT_CREDIT_INT")
    dictionary = fields_dictionary(req.fields, t.table_dictionary(CREDIT))
    inputs = record_inputs(dictionary)
    carried = []
    for spec in req.sv_fields:
        name = spec.source_field
        value = inputs.marker(name) if spec.transform.reads_tokens else inputs.scalar(name)
        carried.append(value.alias(name))
    decoded = decode_record(t.changes(CREDIT), dictionary, False)
    decoded = decoded.select("POS", "RECID", F.col("CURRENT_TS").alias("REP_TS"), *carried, REC)
    vm, vs = exploded_field_names(req, dictionary)
    keep = ["POS", "RECID", "REP_TS", *[s.source_field for s in req.sv_fields]]
    out = explode_record(decoded, REC, vm, vs, keep=keep)
    return out.select("POS", "RECID", "REP_TS", "V_M", "V_S", "CR_MINIMUM_BAL", "CR_OFFSET_ONLY",
                      "DATE_TIME", "INPUTTER", "CO_CODE", "CURR_NO")


def request_tombstones(t: Tables, req: Request, split: HotKeySplit = DEFAULT_SPLIT,
                       source: DataFrame | None = None) -> DataFrame:
    """Tombstone positions of a multi-value request's source changes."""
    dictionary = t.dictionary(req.schema_name)
    vm, vs = exploded_field_names(req, dictionary)
    dictionary = dictionary.restrict(vm + vs)
    changes = with_order_columns(source if source is not None else t.changes(req.source_table))
    decoded = decode_record(changes, dictionary, t.is_binary(req.source_table), field_sep=blob_separator(req))
    versions = with_positions(decoded, REC, vm, vs).select("RECID", "POS", "CURRENT_TS", "COMMIT_SCN", "COMMIT_TS", POSITIONS)
    return tombstone_positions(first_deliveries(versions), split=split, counted=changes)


def tombstone_rows(spark: SparkSession, base_dir: str, split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Positions a record's newer version no longer has, one row each."""
    t = Tables(spark, base_dir)
    return request_tombstones(t, t.request("ACCOUNT_CREDIT_INT"), split)


# ---------------------------------------------------------------- calendar

def calendar_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account changes joined to their company's calendar row on the exact lookup key."""
    t = Tables(spark, base_dir)
    joined = join_calendar(t.changes(ACCOUNT), t.calendar())
    return joined.select("POS", "RECID", F.col("CURRENT_TS").alias("REP_TS"), "LOOKUP_KEY",
                         "IS_COB_COMPLETED", "CAL_COMMIT_SCN", "TODAY", "LAST_WORKING_DAY")


def banking_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The banking date of each calendar-matched account change."""
    t = Tables(spark, base_dir)
    changes = t.changes(ACCOUNT).withColumn("COMMIT_SCN", commit_scn(F.col("SCN")))
    joined = join_calendar(changes, t.calendar())
    return joined.select("POS", "RECID", F.col("CURRENT_TS").alias("REP_TS"), "COMMIT_SCN",
                         banking_date_of(F.col("COMMIT_SCN")).alias("BANKING_DATE"))


# ---------------------------------------------------------------- sinks

def request_sink_on(t: Tables, proc_name: str, changes: DataFrame, calendar: DataFrame,
                    clock=None, tombstones: DataFrame | None = None) -> DataFrame:
    """Sink rows of one request over the given changes and calendar."""
    req = t.request(proc_name)
    if req.proc_type.upper() == "BLOB_SPLIT":
        return split_sink(changes, calendar, clock, req.blob_delim or dec.FIELD_SEPARATOR)
    dictionary = t.dictionary(req.schema_name)
    if req.is_multivalue:
        return multivalue_sink(changes, calendar, req, dictionary, clock, tombstones)
    return single_sink(changes, calendar, req, dictionary, clock)


def request_sink(t: Tables, proc_name: str, clock=None, tombstones: bool = False) -> DataFrame:
    """Sink rows of one request over its whole source table, by its flow."""
    req = t.request(proc_name)
    tomb = request_tombstones(t, req) if tombstones and req.is_multivalue else None
    return request_sink_on(t, proc_name, t.changes(req.source_table), t.calendar(), clock, tomb)


def account_single_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, dated rows of request ACCOUNT: one per calendar-matched account change."""
    return request_sink(Tables(spark, base_dir), "ACCOUNT")


def account_joint_multivalue_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of request ACCOUNT_JOINT: one per account change and joint-holder position."""
    return request_sink(Tables(spark, base_dir), "ACCOUNT_JOINT")


def credit_interest_multivalue_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of request ACCOUNT_CREDIT_INT: one per change, rate tier and limit sub-value."""
    return request_sink(Tables(spark, base_dir), "ACCOUNT_CREDIT_INT")


def collateral_blob_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, dated rows of request COLLATERAL, decoded from binary payloads."""
    return request_sink(Tables(spark, base_dir), "COLLATERAL")


def collateral_address_multivalue_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of request COLLATERAL_ADDRESS: one per change and address position."""
    return request_sink(Tables(spark, base_dir), "COLLATERAL_ADDRESS")


def collateral_split_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated rows of request COLLATERAL_SEGMENTS: one per payload segment, with status."""
    return request_sink(Tables(spark, base_dir), "COLLATERAL_SEGMENTS")


# ---------------------------------------------------------------- warehouse

def field_columns(req: Request) -> list[str]:
    """Output column names of a request's flagged fields, in output order."""
    return [output_column_name(s) for s in req.selected()]


def shape_warehouse_rows(req: Request, sink: DataFrame, load_clock=None) -> DataFrame:
    """Sink rows in the warehouse table's shape (plus LOAD_POS)."""
    clock = clock_column(load_clock)
    if req.proc_type.upper() == "BLOB_SPLIT":
        return wh.warehouse_multi(sink, ["VALUE"], clock)
    if req.is_multivalue:
        return wh.warehouse_multi(sink, field_columns(req), clock)
    return wh.warehouse_single(sink, field_columns(req), clock)


def warehouse_rows(t: Tables, proc_name: str, load_clock=None, tombstones: bool = False) -> DataFrame:
    """Warehouse-shaped rows of a request over its whole source table."""
    sink = request_sink(t, proc_name, tombstones=tombstones)
    return shape_warehouse_rows(t.request(proc_name), sink, load_clock)


def warehouse_rows_on(t: Tables, proc_name: str, changes: DataFrame, calendar: DataFrame,
                      load_clock=None, tombstones: DataFrame | None = None) -> DataFrame:
    """Warehouse-shaped rows of a request over the given changes and calendar."""
    sink = request_sink_on(t, proc_name, changes, calendar, tombstones=tombstones)
    return shape_warehouse_rows(t.request(proc_name), sink, load_clock)


def warehouse_key(t: Tables, proc_name: str) -> tuple[str, ...]:
    """The table key of a request: RECID and BANKING_DATE, plus V_M and V_S when exploded."""
    req = t.request(proc_name)
    multi = req.is_multivalue or req.proc_type.upper() == "BLOB_SPLIT"
    return wh.MULTI_KEY if multi else wh.SINGLE_KEY


def warehouse_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account sink rows shaped as the single-value table, no de-duplication."""
    return warehouse_rows(Tables(spark, base_dir), "ACCOUNT").drop(wh.POSITION)


def warehouse_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit-interest sink rows shaped as the multi-value table."""
    return warehouse_rows(Tables(spark, base_dir), "ACCOUNT_CREDIT_INT").drop(wh.POSITION)


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the multi-value table would refuse, by key and reason."""
    rows = warehouse_rows(Tables(spark, base_dir), "ACCOUNT_CREDIT_INT")
    return wh.constraint_violations(rows, wh.MULTI_KEY)


def keyed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One winning change per (RECID, BANKING_DATE)."""
    t = Tables(spark, base_dir)
    changes = t.changes(ACCOUNT).select(
        "RECID", "LOOKUP_KEY", "POS", F.col("OP_TYPE").alias("COMMIT_ACTION"),
        commit_scn(F.col("SCN")).alias("COMMIT_SCN"),
        envelope_time(F.col("OP_TS")).alias("COMMIT_TS"),
        envelope_time(F.col("CURRENT_TS")).alias("REPLICAT_TS"))
    dated = with_banking_date(changes, t.calendar())
    rows = dated.select("RECID", "BANKING_DATE", "COMMIT_SCN", "COMMIT_ACTION", "COMMIT_TS",
                        "REPLICAT_TS", "POS")
    return wh.keyed_upsert(rows, wh.SINGLE_KEY, position="POS")


def load_request(spark: SparkSession, base_dir: str, proc_name: str, table_path: str | None = None,
                 tombstones: bool = False, source: DataFrame | None = None) -> DataFrame:
    """Upsert a request's rows into its warehouse table and report violations.

    The table is written partitioned by BANKING_DATE; constraint violations
    are written beside it.  Returns the table (without LOAD_POS). ``source``
    replaces the request's change table, for example by its decoded changes.
    """
    t = Tables(spark, base_dir)
    req = t.request(proc_name)
    root = work_dir(spark, f"warehouse-{proc_name.lower()}")
    path = table_path or f"{root}/table"
    changes = source if source is not None else t.changes(req.source_table)
    shaped = warehouse_rows_on(t, proc_name, changes, t.calendar())
    # Written once to the shared work folder: tombstone rows, the violation
    # report and the merge all read it, so the payloads are decoded only once.
    shaped.write.mode("overwrite").parquet(f"{root}/rows")
    rows = spark.read.schema(shaped.schema).parquet(f"{root}/rows")
    if tombstones and req.is_multivalue:
        retractions = retraction_rows(rows, request_tombstones(t, req, source=changes), req)
        retractions.write.mode("overwrite").parquet(f"{root}/retractions")
        rows = rows.unionByName(spark.read.schema(shaped.schema).parquet(f"{root}/retractions"))
    key = warehouse_key(t, proc_name)
    wh.constraint_violations(rows, key).write.mode("overwrite").parquet(f"{root}/violations")
    table = wh.merge_into_table(rows, path, f"{root}/staging", key)
    return table.drop(wh.POSITION)


def retraction_rows(live: DataFrame, tombstones: DataFrame, req: Request) -> DataFrame:
    """Warehouse rows that retract positions, built from already shaped live rows.

    Every change has a live row at position (1, 1), which carries its
    envelope, single values and banking date; each of the change's tombstone
    positions becomes a copy of that row with status 'D' and null exploded
    fields.
    """
    exploded = {output_column_name(s) for s in req.vm_fields + req.vs_fields}
    heads = live.filter((F.col("V_M") == 1) & (F.col("V_S") == 1)).drop("V_M", "V_S")
    positions = tombstones.select(F.col("POS").alias(wh.POSITION), "V_M", "V_S")
    joined = heads.join(positions, wh.POSITION)
    cols = []
    for field in live.schema.fields:
        if field.name in exploded:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name == "FLAG_STATUS":
            cols.append(F.lit("D").alias("FLAG_STATUS"))
        else:
            cols.append(F.col(field.name))
    return joined.select(*cols)


def account_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account changes loaded into their keyed single-value table."""
    return load_request(spark, base_dir, "ACCOUNT")


def credit_interest_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit-interest changes, with tombstones, loaded into their keyed multi-value table."""
    return load_request(spark, base_dir, "ACCOUNT_CREDIT_INT", tombstones=True)


def collateral_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collateral changes loaded into their keyed single-value table."""
    return load_request(spark, base_dir, "COLLATERAL")


def collateral_split_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collateral payload segments loaded into their keyed multi-value table."""
    return load_request(spark, base_dir, "COLLATERAL_SEGMENTS")


def rekey(spark: SparkSession, base_dir: str, partitions: int = REKEY_PARTITIONS,
          split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Account sink rows written as ``partitions`` partitions keyed by ROWKEY, each
    key's rows in commit order; returned as read back.

    A partition is a folder of one file, or of more where the table is large, so
    that no task sorts more than a share of it. A key's rows lie in one file.
    Those of a very hot key go on from file to file, in the order of their names.
    """
    changes = Tables(spark, base_dir).changes(ACCOUNT).withColumn("COMMIT_SCN", commit_scn(F.col("SCN")))
    # As many files as the hottest key can have ranges.
    files = 1 << max(0, math.ceil(changes.count() / split.rows_per_range) - 1).bit_length()
    sink = account_single_sink(spark, base_dir)
    rows, hot_keys = assign_ranges(sink, ["ROWKEY"], "COMMIT_SCN", split, changes)
    file = F.pmod(F.xxhash64(F.lit("file"), "ROWKEY"), F.lit(files)).cast("int")
    if hot_keys is not None:
        rows = rows.join(F.broadcast(hot_keys.withColumn("HOT", F.lit(True))), "ROWKEY", "left")
        file = F.when(F.col("HOT"), F.least(BUCKET, F.lit(files - 1))).otherwise(file)
    placed = rows.select(*sink.columns, F.pmod(F.xxhash64("ROWKEY"), F.lit(partitions)).cast("int").alias(KEY_PARTITION),
                         file.alias("FILE"))
    out = f"{work_dir(spark, 'rekey')}/rows"
    (placed.repartitionById(partitions * files, F.col(KEY_PARTITION) * files + F.col("FILE")).drop("FILE")
           .sortWithinPartitions(KEY_PARTITION, "ROWKEY", "COMMIT_SCN", "COMMIT_TS", "POS")
           .write.mode("overwrite").partitionBy(KEY_PARTITION).parquet(out))
    return spark.read.schema(sink.schema).parquet(out).select(*sink.columns)


def decoded_sources(t: Tables, requests: list[Request], folder: str) -> dict[str, DataFrame]:
    """Per request, its changes with their decoded record, from one scan and decode for all requests alike.

    Requests share a source where table, dictionary and separator are the same.
    The record holds the fields that any of them reads, and each reads only its
    own from the written files. The payload is kept for requests that split it.
    """
    shared: dict[tuple, list[Request]] = {}
    for req in requests:
        shared.setdefault((req.source_table, req.schema_name, blob_separator(req)), []).append(req)
    sources = {}
    for place, ((table, schema_name, separator), alike) in enumerate(shared.items()):
        changes = t.changes(table)
        reading = [req for req in alike if req.proc_type.upper() != "BLOB_SPLIT"]
        if reading:
            dictionary = t.dictionary(schema_name)
            wanted = dictionary.restrict(s.source_field for req in reading for s in req.fields)
            decoded = decode_record(changes, wanted if wanted.entries else dictionary, t.is_binary(table), field_sep=separator)
            decoded = decoded if len(reading) < len(alike) else decoded.withColumn("XMLRECORD", F.lit(None).cast(changes.schema["XMLRECORD"].dataType))
            decoded.write.parquet(f"{folder}/{place}")
            changes = t.spark.read.schema(decoded.schema).parquet(f"{folder}/{place}")
        sources.update({req.proc_name: changes for req in alike})
    return sources


def proc_request_runner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every request through its flow into its own warehouse table.

    Each source table is scanned and decoded once for all its requests. Returns
    one row per request: name, flow, table folder and row count.
    """
    t = Tables(spark, base_dir)
    root = work_dir(spark, "requests")
    sources = decoded_sources(t, t.requests, f"{root}/decoded")
    summaries = []
    for req in t.requests:
        flow = ("BLOB_SPLIT" if req.proc_type.upper() == "BLOB_SPLIT"
                else "MULTIVALUE" if req.is_multivalue else "SINGLE")
        path = f"{root}/{req.proc_name.lower()}"
        table = load_request(spark, base_dir, req.proc_name, table_path=path,
                             tombstones=flow == "MULTIVALUE", source=sources[req.proc_name])
        summaries.append(table.agg(F.count(F.lit(1)).alias("ROWS")).select(
            F.lit(req.proc_name).alias("PROC_NAME"), F.lit(flow).alias("FLOW"),
            F.lit(path).alias("TABLE_PATH"), F.col("ROWS")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


# Send time that splits the incremental merge into its two runs.
MERGE_SPLIT_TIME = "2026-11-06 00:00:00"


def incremental_warehouse_merge(spark: SparkSession, base_dir: str,
                                split_time: str = MERGE_SPLIT_TIME) -> DataFrame:
    """Load changes sent before ``split_time``, then merge the rest into that
    table, rewriting only the banking dates the second run touches."""
    t = Tables(spark, base_dir)
    root = work_dir(spark, "incremental-account")
    path = f"{root}/table"
    req = t.request("ACCOUNT")
    changes = t.changes(ACCOUNT)
    sent = envelope_time(F.col("CURRENT_TS"))
    cut = F.lit(split_time).cast("timestamp_ntz")
    first = changes.filter(sent < cut)
    second = changes.filter(~(sent < cut) | sent.isNull())
    for run, part in (("run1", first), ("run2", second)):
        rows = warehouse_rows_on(t, req.proc_name, part, t.calendar())
        wh.merge_into_table(rows, path, f"{root}/staging-{run}", wh.SINGLE_KEY)
    return wh.read_table(spark, path, warehouse_rows(t, req.proc_name).schema).drop(wh.POSITION)


def account_joint_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joint holders and alternate ids (request ACCOUNT_JOINT) loaded into their
    keyed multi-value table, with tombstones for positions a newer version lacks."""
    return load_request(spark, base_dir, "ACCOUNT_JOINT", tombstones=True)


def collateral_address_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collateral application ids and address lines (request COLLATERAL_ADDRESS)
    loaded into their keyed multi-value table, with tombstones."""
    return load_request(spark, base_dir, "COLLATERAL_ADDRESS", tombstones=True)
