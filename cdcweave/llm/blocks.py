"""Documents in blocks of consecutive doc_ids, and hashes compared between blocks.

A block is a few megabytes of text that one task holds whole. Blocks tell each
other about repeated hashes through buckets of the hash range: each block sends
its distinct hashes, sorted and packed, and gets back one bit for each. A hash
that occurs in very many documents so counts once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcweave.llm.batches import doc_texts

BLOCK_BYTES = 8_000_000
BUCKET_HASHES = 400_000

SENT = "bucket int, block int, hashes binary"
ANSWERED = "block int, bucket int, seen binary"


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``doc_id, text, block`` with blocks in doc_id order, and the bytes of all texts.

    Rows without a doc_id have no place in the order and are left out.
    """
    rows = doc_texts(docs).where(F.col("doc_id").isNotNull())
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / block_bytes))
    inner = rows.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.2 / count) if count > 1 else []
    if not inner:
        return rows.withColumn("block", F.lit(0)), size
    edges = [-math.inf, *sorted(set(inner)), math.inf]
    ranged = Bucketizer(splits=edges, inputCol="place", outputCol="range").transform(
        rows.withColumn("place", F.col("doc_id").cast("double")))
    return ranged.select("doc_id", "text", F.col("range").cast("int").alias("block")), size


def bucket_bits(hashes: int) -> int:
    """How many leading bits of a hash name its bucket, for so many hashes in all."""
    return max(0, math.ceil(math.log2(max(1, hashes) / BUCKET_HASHES)))


def sent(block: int, distinct: np.ndarray, bits: int) -> pa.Table:
    """A block's sorted distinct hashes, one row for each bucket that has any."""
    bounds = _bounds(distinct, bits)
    filled = np.flatnonzero(np.diff(bounds))
    return pa.table({
        "bucket": pa.array(filled, pa.int32()), "block": pa.array([block] * len(filled), pa.int32()),
        "hashes": pa.array([distinct[bounds[b]:bounds[b + 1]].tobytes() for b in filled], pa.binary())})


def _bounds(distinct: np.ndarray, bits: int) -> np.ndarray:
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.empty(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(distinct, starts), [len(distinct)]])


def _answer(earlier_only: bool, table: pa.Table) -> pa.Table:
    table = table.sort_by("block")
    parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    every = np.concatenate(parts)
    _, first, inverse, count = np.unique(every, return_index=True, return_inverse=True, return_counts=True)
    seen = first[inverse] < np.arange(len(every)) if earlier_only else count[inverse] > 1
    ends = np.cumsum([len(x) for x in parts])
    return pa.table({
        "block": table["block"], "bucket": table["bucket"],
        "seen": pa.array([np.packbits(x).tobytes() for x in np.split(seen, ends[:-1])], pa.binary())})


def seen_elsewhere(sent_rows: DataFrame, earlier_only: bool) -> DataFrame:
    """For each hash that a block sent, whether an earlier block (or any other) sent it too."""
    return sent_rows.groupBy("bucket").applyInArrow(lambda table: _answer(earlier_only, table), ANSWERED)


def answers(distinct: np.ndarray, bits: int, table: pa.Table) -> np.ndarray:
    """The bits that came back, in the order of the block's distinct hashes."""
    seen = np.zeros(len(distinct), bool)
    bounds = _bounds(distinct, bits)
    for bucket, packed in zip(table["bucket"].to_pylist(), table["seen"].to_pylist()):
        start, end = bounds[bucket], bounds[bucket + 1]
        seen[start:end] = np.unpackbits(np.frombuffer(packed, np.uint8), count=end - start)
    return seen


def row_slices(lengths: list[int]) -> Iterator[slice]:
    """Where each row lies in the arrays of a block."""
    start = 0
    for length in lengths:
        yield slice(start, start + length)
        start += length
