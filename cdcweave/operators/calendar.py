"""Close-of-business calendar join and the banking date of each change.

The calendar has one row per company, so Spark broadcasts it to the changes by
its size.  A calendar too large for that is joined by a shuffle, which adaptive
execution splits where one company holds a large share of all changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcweave.functions.convert import parse_date

CALENDAR_COLUMNS = ("IS_COB_COMPLETED", "CAL_COMMIT_SCN", "TODAY", "LAST_WORKING_DAY")
# The calendar's two dates, parsed once per company and not once per change.
_TODAY, _LAST_WORKING_DAY = "__cal_today", "__cal_last_working_day"


def calendar_side(calendar: DataFrame, key: str = "RECID") -> DataFrame:
    return calendar.select(F.col(key).alias("__cal_key"),
                           F.col("IS_COB_COMPLETED"),
                           F.col("COMMIT_SCN").cast("bigint").alias("CAL_COMMIT_SCN"),
                           F.col("TODAY"), F.col("LAST_WORKING_DAY"),
                           parse_date(F.col("TODAY")).alias(_TODAY),
                           parse_date(F.col("LAST_WORKING_DAY")).alias(_LAST_WORKING_DAY))


def _with_calendar(changes: DataFrame, calendar: DataFrame, key: str, lookup: str, how: str = "inner") -> DataFrame:
    side = calendar_side(calendar, key)
    return changes.join(side, F.col(lookup) == F.col("__cal_key"), how).drop("__cal_key")


def calendar_join(changes: DataFrame, calendar: DataFrame, key: str = "RECID",
                  lookup: str = "LOOKUP_KEY", how: str = "inner") -> DataFrame:
    """Join each change to its company's calendar row on the exact lookup key.

    Inner by default: changes whose key is null or matches no calendar row are
    dropped (see ``unmatched_changes`` for the rows this drops).  Adds
    IS_COB_COMPLETED, CAL_COMMIT_SCN, TODAY and LAST_WORKING_DAY.
    """
    return _with_calendar(changes, calendar, key, lookup, how).drop(_TODAY, _LAST_WORKING_DAY)


def unmatched_changes(changes: DataFrame, calendar: DataFrame, key: str = "RECID",
                      lookup: str = "LOOKUP_KEY") -> DataFrame:
    """Changes the inner calendar join drops: null or unknown lookup keys."""
    side = calendar_side(calendar, key).select("__cal_key")
    return changes.join(side, F.col(lookup) == F.col("__cal_key"), "left_anti")


def banking_date(commit_scn: Column, is_cob_completed: str = "IS_COB_COMPLETED",
                 cutoff_scn: str = "CAL_COMMIT_SCN", today: str = "TODAY",
                 last_working_day: str = "LAST_WORKING_DAY") -> Column:
    """TODAY when close of business is complete and the change's SCN is
    strictly after the cutoff; otherwise (nulls included) LAST_WORKING_DAY."""
    return _date_by_cutoff(commit_scn, F.col(is_cob_completed), F.col(cutoff_scn),
                           parse_date(F.col(today)), parse_date(F.col(last_working_day)))


def _date_by_cutoff(commit_scn: Column, is_cob_completed: Column, cutoff_scn: Column,
                    today: Column, last_working_day: Column) -> Column:
    return F.when(is_cob_completed & (commit_scn > cutoff_scn), today).otherwise(last_working_day)


def with_banking_date(changes: DataFrame, calendar: DataFrame, scn: str = "COMMIT_SCN",
                      key: str = "RECID", lookup: str = "LOOKUP_KEY",
                      keep_calendar: bool = False) -> DataFrame:
    """Inner calendar join plus BANKING_DATE."""
    joined = _with_calendar(changes, calendar, key, lookup)
    date = _date_by_cutoff(F.col(scn), F.col("IS_COB_COMPLETED"), F.col("CAL_COMMIT_SCN"),
                           F.col(_TODAY), F.col(_LAST_WORKING_DAY))
    dated = joined.withColumn("BANKING_DATE", date).drop(_TODAY, _LAST_WORKING_DAY)
    return dated if keep_calendar else dated.drop(*CALENDAR_COLUMNS)
