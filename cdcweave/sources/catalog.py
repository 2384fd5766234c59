"""Lookup tables that drive a flattening job: dictionary, requests, calendar.

The dictionary and the requests are configuration: a few rows that decide the
shape of the plan (which tags to decode, which columns to emit).  They are
read on the driver before any change data is touched.
The calendar stays a DataFrame and is joined on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcweave.sources.changes import table_path
from cdcweave.spec import Request, request_from_row

CALENDAR_SCHEMA = T.StructType([
    T.StructField("RECID", T.StringType()),
    T.StructField("ROWKEY", T.StringType()),
    T.StructField("IS_COB_COMPLETED", T.BooleanType()),
    T.StructField("COMMIT_SCN", T.LongType()),
    T.StructField("TODAY", T.StringType()),
    T.StructField("LAST_WORKING_DAY", T.StringType()),
])


@dataclass(frozen=True)
class Dictionary:
    """Position -> field name for one payload schema."""

    schema_name: str
    entries: tuple[tuple[int, str, str], ...]   # (position, tag, field_name)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(e[2] for e in self.entries)

    @property
    def tags(self) -> tuple[str, ...]:
        return tuple(e[1] for e in self.entries)

    @property
    def max_position(self) -> int:
        return max((e[0] for e in self.entries), default=0)

    def has(self, name: str) -> bool:
        return name in self.names

    def restrict(self, names) -> "Dictionary":
        """The entries of the given field names only, so a decoder builds no
        cells for fields nobody reads."""
        wanted = set(names)
        return Dictionary(self.schema_name, tuple(e for e in self.entries if e[2] in wanted))


def dictionary_from_rows(schema_name: str, rows) -> Dictionary:
    seen = {}
    for position, tag, name in rows:
        seen[int(position)] = (int(position), tag, name)
    entries = tuple(seen[p] for p in sorted(seen))
    names = [e[2] for e in entries]
    if len(set(names)) != len(names):
        raise ValueError(f"dictionary {schema_name}: a field name is used twice")
    return Dictionary(schema_name, entries)


def load_dictionary(spark: SparkSession, base_dir: str, schema_name: str) -> Dictionary:
    df = (spark.read.parquet(table_path(base_dir, "schema_fields"))
          .filter(F.col("schema_name") == schema_name)
          .select("position", "tag", "field_name").distinct())
    rows = df.collect()
    if not rows:
        raise ValueError(f"dictionary {schema_name} has no entries")
    return dictionary_from_rows(schema_name, [(r.position, r.tag, r.field_name) for r in rows])


def load_requests(spark: SparkSession, base_dir: str) -> list[Request]:
    rows = spark.read.parquet(table_path(base_dir, "proc_requests")).collect()
    return [request_from_row(r.asDict(recursive=True)) for r in rows]


def load_request(spark: SparkSession, base_dir: str, proc_name: str) -> Request:
    rows = (spark.read.parquet(table_path(base_dir, "proc_requests"))
            .filter(F.col("proc_name") == proc_name).limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"request {proc_name}: expected one row, found {len(rows)}")
    return request_from_row(rows[0].asDict(recursive=True))


def read_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(CALENDAR_SCHEMA).parquet(table_path(base_dir, "cob_calendar"))
