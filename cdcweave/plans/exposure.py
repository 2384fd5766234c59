"""Exposure of connected clients: balances and collateral of customers that share accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.operators.fields import apply_fields
from cdcweave.operators.groups import connected_groups
from cdcweave.plans import jobs, reports
from cdcweave.plans.flows import REC, decode_record, record_inputs
from cdcweave.plans.tables import Tables
from cdcweave.spec import FieldSpec

HOLDERS = "HOLDERS"


def live_accounts(t: Tables) -> DataFrame:
    """CUSTOMER, CURRENCY, WORKING_BALANCE and all joint holders of each live account."""
    dictionary = t.table_dictionary(jobs.ACCOUNT)
    decoded = decode_record(reports.latest_live(t, jobs.ACCOUNT), dictionary.restrict(
        ["CUSTOMER", "CURRENCY", "WORKING_BALANCE", "JOINT_HOLDER"]), False)
    holders = F.transform(F.filter(F.col(REC)["JOINT_HOLDER"], lambda c: c["s"] == 1), lambda c: c["v"])
    return apply_fields(decoded.withColumn(HOLDERS, holders), [
        FieldSpec("CUSTOMER", sv=True), FieldSpec("CURRENCY", sv=True),
        FieldSpec("WORKING_BALANCE", "", "decimal(18,2)", nested="coalesce($, '0')", sv=True)],
        record_inputs(dictionary), keep=[HOLDERS])


def live_collateral(t: Tables) -> DataFrame:
    """CUSTOMER, CURRENCY and NOMINAL_VALUE of each live collateral record."""
    return reports.typed_collateral(t, ("CUSTOMER", "CURRENCY", "NOMINAL_VALUE"))


def client_exposure(accounts: DataFrame, collateral: DataFrame) -> DataFrame:
    """Totals per group of connected customers and currency.

    Customers of one account are connected, and so are those connected to a
    common one. A customer without such a link is a group of its own. An account
    counts once, for its CUSTOMER; without one it only connects its holders.
    Amounts are summed per customer before groups meet, so a customer with very
    many accounts is reduced in the tasks that read them.
    """
    members = accounts.select(F.array_distinct(F.array_compact(F.concat(F.array("CUSTOMER"), F.coalesce(
        HOLDERS, F.array().cast("array<string>"))))).alias("all")).where(F.size("all") > 0)
    links = members.select(F.explode("all").alias("a"), F.array_min("all").alias("b"))
    customers = (links.select(F.col("a").alias("CUSTOMER"))
                 .unionByName(collateral.select("CUSTOMER").where("CUSTOMER is not null")).distinct())
    grouped = (customers.join(connected_groups(links), F.col("CUSTOMER") == F.col("node"), "left")
               .select("CUSTOMER", F.coalesce("group", "CUSTOMER").alias("GROUP_ID")))
    sizes = grouped.groupBy("GROUP_ID").agg(F.count("*").alias("CUSTOMERS"))
    none = F.lit(None).cast("decimal(28,2)")
    held = accounts.groupBy("CUSTOMER", "CURRENCY").agg(
        F.count("*").alias("ACCOUNTS"), F.sum("WORKING_BALANCE").cast("decimal(28,2)").alias("BALANCE"),
        F.lit(0).cast("long").alias("COLLATERALS"), none.alias("NOMINAL"))
    pledged = collateral.groupBy("CUSTOMER", "CURRENCY").agg(
        F.lit(0).cast("long").alias("ACCOUNTS"), none.alias("BALANCE"),
        F.count("*").alias("COLLATERALS"), F.sum("NOMINAL_VALUE").cast("decimal(28,2)").alias("NOMINAL"))
    totals = (held.unionByName(pledged).join(grouped, "CUSTOMER").groupBy("GROUP_ID", "CURRENCY").agg(
        F.sum("ACCOUNTS").alias("ACCOUNTS"), F.sum("BALANCE").cast("decimal(28,2)").alias("TOTAL_BALANCE"),
        F.sum("COLLATERALS").alias("COLLATERALS"), F.sum("NOMINAL").cast("decimal(28,2)").alias("TOTAL_NOMINAL")))
    return totals.join(sizes, "GROUP_ID").select(
        "GROUP_ID", "CURRENCY", "CUSTOMERS", "ACCOUNTS", "TOTAL_BALANCE", "COLLATERALS", "TOTAL_NOMINAL")


def connected_client_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balances and collateral per group of customers connected through joint accounts."""
    t = Tables(spark, base_dir)
    return client_exposure(live_accounts(t), live_collateral(t))
