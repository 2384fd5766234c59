"""Removal of long byte strings that occur earlier in the corpus.

A string of 100 bytes always holds an anchor: a short stretch with the least
hash among its neighbours. Equal strings have equal anchors, so anchors and the
bytes around them tell which strings can recur. Where the surroundings of an
anchor recur whole, so does every string over it. Only where they differ, at
the edges of copied text, are the strings themselves compared: a block sorts
them in suffix order, where the nearest smaller position before each one gives
its previous factor, and compares the distinct ones with earlier blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import read_table
from cdcweave.llm.blocks import SENT, answers, bucket_bits, in_blocks, seen_elsewhere, sent
from cdcweave.llm.scratch import checkpointed

FACTOR = 100                     # bytes of the strings that are compared
ANCHOR = 32                      # bytes of an anchor
REACH = FACTOR - ANCHOR          # how far a string can begin before its anchor
AROUND = REACH + FACTOR          # bytes of all strings over an anchor together
BLOCK_BYTES = 1_000_000
STEP, TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
CODES = np.random.default_rng(100).integers(1, 1 << 63, 257, dtype=np.uint64)  # by byte; the last is the gap's

CONTEXTS_SENT = "bucket int, block int, anchors binary, contexts binary"
CONTEXTS_ANSWERED = "block int, bucket int, seen binary, varied binary"
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> TURN)) * STEP + right
    return (mixed ^ (mixed >> TURN)) * STEP


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``width`` consecutive values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


class ByteBlock:
    """The bytes of a block's documents in doc_id order, with gaps no string can cross."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("doc_id")
        self.doc_ids = table["doc_id"].to_numpy()
        texts = [np.frombuffer(t.as_buffer(), np.uint8) if t.as_py() else np.empty(0, np.uint8) for t in table["text"]]
        lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = AROUND + np.concatenate([[0], np.cumsum(lengths + AROUND)[:-1]]).astype(np.int64)
        self.ends = self.starts + lengths
        self.data = np.zeros(int(lengths.sum()) + AROUND * (len(texts) + 2), np.uint8)
        inside = np.zeros(len(self.data), bool)
        for text, start, end in zip(texts, self.starts, self.ends):
            self.data[start:end] = text
            inside[start:end] = True
        hashes = {1: np.where(inside, CODES[self.data], CODES[256])}
        for size in (1, 2, 4, 8, 16, 32, 64):
            hashes[2 * size] = _joined(hashes[size][:-size], hashes[size][size:])
            if size not in (32, 64):
                del hashes[size]
        self._half = hashes[64]
        grams = hashes[32]
        least = _extreme(grams, REACH + 1, np.minimum)
        chosen = np.flatnonzero(_extreme(least, REACH + 1, np.maximum) == grams[REACH:len(least)]) + REACH
        row = np.searchsorted(self.starts, chosen, "right") - 1
        low = np.maximum(chosen - REACH, self.starts[row])
        high = np.minimum(chosen, self.ends[row] - FACTOR)
        valid = (row >= 0) & (low <= high) & (chosen + ANCHOR <= self.ends[row])
        # First and last string over each anchor, by where they start.
        self.low, self.high, chosen = low[valid], high[valid], chosen[valid]
        contexts = _joined(hashes[128][chosen - REACH], hashes[128][chosen - REACH + AROUND - 128])
        # Anchors are least hashes, so their leading bits are alike; mixed again, they fill all buckets evenly.
        anchors = _joined(grams[chosen], np.uint64(0))
        order = np.lexsort((chosen, contexts, anchors))
        anchors, contexts = anchors[order], contexts[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (contexts[1:] != contexts[:-1]) | (anchors[1:] != anchors[:-1])
        self.anchors, self.contexts = anchors[fresh], contexts[fresh]
        self.first = order[fresh]
        self.repeated = order[~fresh]

    def strings(self, undecided: np.ndarray) -> np.ndarray:
        """Starts of all strings over the given anchors."""
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, self.low[undecided], 1)
        np.add.at(change, self.high[undecided] + 1, -1)
        return np.flatnonzero(np.cumsum(change) > 0)

    def string_hashes(self, at: np.ndarray) -> np.ndarray:
        return _joined(self._half[at], self._half[at + FACTOR - 64])

    def previous_factor(self, at: np.ndarray) -> np.ndarray:
        """For each start, the nearest earlier one in suffix order with the same string, or -1.

        Equal strings stand together in suffix order with ascending positions,
        so the nearest smaller position is the entry before.
        """
        offsets = [*range(0, FACTOR - 7, 8), FACTOR - 8]
        words = [sum(self.data[at + o + k].astype(np.uint64) << np.uint64(56 - 8 * k) for k in range(8)) for o in offsets]
        order = np.lexsort((at, *reversed(words)))
        same = np.ones(max(0, len(at) - 1), bool)
        for word in words:
            ranked = word[order]
            same &= ranked[1:] == ranked[:-1]
        previous = np.full(len(at), -1)
        previous[order[1:][same]] = at[order[:-1][same]]
        return previous


def _send_contexts(block: int, data: ByteBlock, bits: int) -> pa.Table:
    buckets = (data.anchors >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(data.anchors), np.int64)
    filled, starts = np.unique(buckets, return_index=True)
    ends = [*starts[1:], len(buckets)]
    # Within a bucket 32 bits tell anchors apart; two that share them only cost a closer comparison.
    short = ((data.anchors << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    return pa.table({
        "bucket": pa.array(filled, pa.int32()), "block": pa.array([block] * len(filled), pa.int32()),
        "anchors": pa.array([short[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        "contexts": pa.array([data.contexts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})


def _compare_contexts(table: pa.Table) -> pa.Table:
    """Whether an earlier block has the same surroundings, and whether the anchor has others anywhere."""
    table = table.sort_by("block")
    parts = [np.frombuffer(x, np.uint64) for x in table["contexts"].to_pylist()]
    contexts, anchors = np.concatenate(parts), np.frombuffer(b"".join(table["anchors"].to_pylist()), np.uint32)
    _, first, which = np.unique(contexts, return_index=True, return_inverse=True)
    seen = first[which] < np.arange(len(contexts))
    _, kind = np.unique(anchors, return_inverse=True)
    varied = np.bincount(kind, weights=~seen)[kind] > 1
    cuts = np.cumsum([len(x) for x in parts])[:-1]
    return pa.table({
        "block": table["block"], "bucket": table["bucket"],
        "seen": pa.array([np.packbits(x).tobytes() for x in np.split(seen, cuts)], pa.binary()),
        "varied": pa.array([np.packbits(x).tobytes() for x in np.split(varied, cuts)], pa.binary())})


def _decided(data: ByteBlock, bits: int, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Anchors whose strings all occur earlier, and starts of the strings still to be compared."""
    seen = answers(data.anchors, bits, table)
    varied = answers(data.anchors, bits, table.drop_columns(["seen"]).rename_columns(
        ["seen" if name == "varied" else name for name in table.column_names if name != "seen"]))
    return np.concatenate([data.repeated, data.first[seen]]), data.strings(data.first[varied & ~seen])


def _remove(data: ByteBlock, whole: np.ndarray, later: np.ndarray) -> pa.Table:
    change = np.zeros(len(data.data) + 1, np.int32)
    np.add.at(change, data.low[whole], 1)
    np.add.at(change, data.high[whole] + FACTOR, -1)
    np.add.at(change, later, 1)
    np.add.at(change, later + FACTOR, -1)
    gone = np.cumsum(change[:-1]) > 0
    begins = np.concatenate([[0], np.cumsum(gone[1:] & ~gone[:-1])])
    lost = np.concatenate([[0], np.cumsum(gone)])
    return pa.table({
        "doc_id": pa.array(data.doc_ids, pa.int64()), "n_bytes": pa.array(data.ends - data.starts, pa.int64()),
        "n_removed": pa.array(lost[data.ends] - lost[data.starts], pa.int64()),
        # Gaps are never removed, so each removed run begins after a kept position.
        "n_spans": pa.array(begins[data.ends] - begins[data.starts - 1], pa.int64()),
        "kept": pa.array([data.data[a:b][~gone[a:b]].tobytes() for a, b in zip(data.starts, data.ends)], pa.binary())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: texts without 100-byte strings that start earlier.

    Earlier means a smaller doc_id, or the same document and an earlier start.
    Texts are compared as UTF-8 bytes, so ``kept`` may cut a character. Null,
    empty and short texts lose nothing. Rows with the same doc_id count as
    earlier in the order in which they are read; rows without one are left out.
    """
    blocks, size = in_blocks(docs, BLOCK_BYTES)
    bits = bucket_bits(size // 30)
    string_bits = bucket_bits(size // 10)
    grouped = blocks.groupBy("block")
    compared = checkpointed(
        grouped.applyInArrow(lambda key, table: _send_contexts(key[0].as_py(), ByteBlock(table), bits), CONTEXTS_SENT)
        .groupBy("bucket").applyInArrow(_compare_contexts, CONTEXTS_ANSWERED))

    def send_strings(key: tuple, table: pa.Table, answered: pa.Table) -> pa.Table:
        data = ByteBlock(table)
        _, at = _decided(data, bits, answered)
        return sent(key[0].as_py(), np.unique(data.string_hashes(at)), string_bits)

    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        data = ByteBlock(table)
        first_round = answered.filter(pa.compute.is_valid(answered["varied"]))
        second_round = answered.filter(pa.compute.is_null(answered["varied"]))
        whole, at = _decided(data, bits, first_round)
        distinct, which = np.unique(data.string_hashes(at), return_inverse=True)
        earlier = answers(distinct, string_bits, second_round)[which]
        return _remove(data, whole, at[earlier | (data.previous_factor(at) >= 0)])

    strings = seen_elsewhere(grouped.cogroup(compared.groupBy("block")).applyInArrow(send_strings, SENT), earlier_only=True)
    every = compared.unionByName(strings.withColumn("varied", F.lit(None).cast("binary")))
    return grouped.cogroup(every.groupBy("block")).applyInArrow(remove, KEPT)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document keeps once passages that occur earlier are removed."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
