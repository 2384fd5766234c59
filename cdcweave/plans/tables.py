"""Access to one folder of source tables, with the layout of each change table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cdcweave.sources import catalog
from cdcweave.sources.changes import read_source, table_path
from cdcweave.spec import Request

# Change tables: (table, payload schema, payload is binary).
CHANGE_TABLES = {
    "account_changes": ("ACCOUNT", False),
    "credit_interest_changes": ("ACCOUNT_CREDIT_INT", False),
    "collateral_changes": ("COLLATERAL", True),
}


@dataclass
class Tables:
    """The tables of one folder: change tables, calendar, dictionary, requests."""

    spark: SparkSession
    base_dir: str

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def changes(self, table: str) -> DataFrame:
        _, binary = CHANGE_TABLES[table]
        return read_source(self.spark, self.base_dir, table, binary)

    def is_binary(self, table: str) -> bool:
        return CHANGE_TABLES[table][1]

    def calendar(self) -> DataFrame:
        return catalog.read_calendar(self.spark, self.base_dir)

    def dictionary(self, schema_name: str) -> catalog.Dictionary:
        if schema_name not in self._dictionaries:
            self._dictionaries[schema_name] = catalog.load_dictionary(self.spark, self.base_dir, schema_name)
        return self._dictionaries[schema_name]

    def table_dictionary(self, table: str) -> catalog.Dictionary:
        return self.dictionary(CHANGE_TABLES[table][0])

    def request(self, proc_name: str) -> Request:
        for req in self.requests:
            if req.proc_name == proc_name:
                return req
        raise KeyError(f"no request named {proc_name}")

    @cached_property
    def requests(self) -> list[Request]:
        return catalog.load_requests(self.spark, self.base_dir)

    @cached_property
    def _dictionaries(self) -> dict:
        return {}
