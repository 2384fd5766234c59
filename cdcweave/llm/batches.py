"""Helpers for tasks that work through Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_texts(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def column_chunks(batches: Iterable[pa.RecordBatch], max_bytes: int = 4_000_000,
                  max_rows: int = 2_000) -> Iterator[list[list]]:
    """Columns of consecutive rows as Python lists, a few megabytes at a time.

    A worker so holds one small piece of an Arrow batch as Python objects,
    however long the texts of the batch are.
    """
    for batch in batches:
        rows = batch.num_rows
        step = max(1, min(max_rows, rows * max_bytes // max(1, batch.nbytes)))
        for start in range(0, rows, step):
            yield [column.to_pylist() for column in batch.slice(start, step).columns]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length, as one row each."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def draw_by_value(rows: DataFrame, column: str, sample_rows: int, seed: int) -> DataFrame:
    """About ``sample_rows`` of the rows, as evenly over the column's values as their numbers allow.

    Rare values are taken whole, and the others share what is left. Rows are
    picked by a hash of doc_id.
    """
    counts = sorted((row["count"], row[column]) for row in rows.groupBy(column).count().collect())
    left, rates = sample_rows, []
    for place, (count, value) in enumerate(counts):
        taken = min(count, left / (len(counts) - place))
        left -= taken
        rates.append((value, taken / count))
    if not rates:
        return rows
    wanted = rows.sparkSession.createDataFrame(rates, f"drawn_value {rows.schema[column].dataType.simpleString()}, rate double")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return rows.join(F.broadcast(wanted), (rows[column] == wanted["drawn_value"]) & (draw < wanted["rate"]), "left_semi")
