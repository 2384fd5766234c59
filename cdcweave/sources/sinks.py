"""Partitioned parquet writes that replace only the partitions they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write ``df`` partitioned by ``partition_columns``, replacing only the
    partitions present in ``df``; other partitions keep their files.

    The dynamic mode is set on the write itself, so the result does not
    depend on the session's ``partitionOverwriteMode``.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_columns).parquet(path))


def overwrite_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Write ``df`` as the one partition ``column=value``, replacing what it held.

    All rows go to the same folder, so none is sorted or routed by its partition.
    """
    df.write.mode("overwrite").parquet(f"{path}/{column}={value}")
