"""Change-event sources with the fixed envelope schema.

Change events are read with a declared schema, never an inferred one, so a
file with a missing or extra column cannot silently change the envelope.
The same schema serves batch reads and file streams.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The ten envelope columns, in source order; all are text.
ENVELOPE_COLUMNS = ("ROWKEY", "LOOKUP_KEY", "RECID", "TABLE", "SCN", "OP_TYPE",
                    "OP_TS", "CURRENT_TS", "POS", "XID")
PAYLOAD = "XMLRECORD"
# Session setting, unset by default: over how many tasks to deal out the rows of a source.
INPUT_PARTITIONS = "spark.cdcweave.inputPartitions"


def envelope_schema(binary: bool = False) -> T.StructType:
    """Envelope plus the packed payload, as text or as bytes."""
    payload_type = T.BinaryType() if binary else T.StringType()
    return T.StructType([T.StructField(c, T.StringType()) for c in ENVELOPE_COLUMNS]
                        + [T.StructField(PAYLOAD, payload_type)])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_changes(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Batch read of change events under the declared envelope schema."""
    return spark.read.schema(envelope_schema(binary)).parquet(path)


def stream_changes(spark: SparkSession, path: str, binary: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """File-stream read of change events under the declared envelope schema.

    ``path`` is a folder of parquet files, or one parquet file, in which case
    its folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(envelope_schema(binary))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.replace("file:", "")
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out over as many tasks as ``INPUT_PARTITIONS`` says, if it is set.

    Files of one row group are decoded by one task each. That is no matter
    where there are many files; with a few, dealing out the rows uses all cores.
    """
    tasks = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(tasks)) if tasks else df


def read_source(spark: SparkSession, base_dir: str, table: str, binary: bool = False) -> DataFrame:
    return spread(read_changes(spark, table_path(base_dir, table), binary))
