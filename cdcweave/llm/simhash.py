"""Near-duplicate documents by SimHash.

Each distinct fingerprint is sent to several groups, one for each choice of
bit blocks that must agree for two fingerprints to be close. Within a group a
binary trie is joined with itself: pairs of nodes go down together, add up
their differing bits, and stop once these exceed the limit.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import column_chunks, doc_texts, read_table
from cdcweave.llm.components import connected_components
from cdcweave.llm.scratch import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
BITS = 64


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the text's shingle hashes; 0 without words.

    Letters A-Z count as lower case, and words end at ASCII white space.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [b" ".join(words)]
    counts, total = np.zeros(BITS, np.int64), 0
    digests = [xxhash.xxh64_digest(shingle, SEED) for shingle in shingles]
    for start in range(0, len(digests), 60_000):
        part = np.frombuffer(b"".join(digests[start:start + 60_000]), np.uint8)
        counts += np.unpackbits(part).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        total += len(part) // 8
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def trie_pairs(values: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Pairs of distinct values with at most ``max_distance`` differing bits.

    A node of the trie is a stretch of the sorted values that share their
    leading bits.
    """
    ordered = sorted(set(values))
    pairs = []
    # Two stretches, the bit to split them at, and the differing bits so far.
    stack = [(0, len(ordered), 0, len(ordered), BITS - 1, 0)]
    while stack:
        a, a_end, b, b_end, bit, differing = stack.pop()
        if a == b and a_end - a < 2:
            continue
        if a != b and (a_end - a) * (b_end - b) == 1:
            if (ordered[a] ^ ordered[b]).bit_count() <= max_distance:
                pairs.append((ordered[a], ordered[b]))
            continue
        a_one = _split(ordered, a, a_end, bit)
        b_one = a_one if a == b else _split(ordered, b, b_end, bit)
        zero, one = (a, a_one), (a_one, a_end)
        others = (b, b_one), (b_one, b_end)
        steps = [(zero, others[0], 0), (one, others[1], 0), (zero, others[1], 1)]
        if a != b:
            steps.append((one, others[0], 1))
        for left, right, more in steps:
            if left[0] < left[1] and right[0] < right[1] and differing + more <= max_distance:
                stack.append((*left, *right, bit - 1, differing + more))
    return pairs


def _split(ordered: list[int], start: int, end: int, bit: int) -> int:
    """Where, in a stretch that agrees above ``bit``, the values with that bit set begin."""
    return bisect_left(ordered, ((ordered[start] >> bit) | 1) << bit, start, end)


def _agreement_masks(max_distance: int) -> list[int]:
    """Bit masks of which any two close fingerprints agree on at least one.

    With ``max_distance + 3`` blocks, at least three hold no differing bit.
    """
    blocks = max_distance + 3
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, 3)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _fingerprint_task(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in column_chunks(batches):
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "fingerprint": pa.array([_signed(simhash(text, shingle_words)) for text in texts], pa.int64()),
            })
    return run


def _pairs_task(max_distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (groups,) in column_chunks(batches):
            pairs = [(_signed(x), _signed(y)) for group in groups
                     for x, y in trie_pairs([v % (1 << BITS) for v in group], max_distance)]
            yield pa.record_batch({
                "left": pa.array([x for x, _ in pairs], pa.int64()),
                "right": pa.array([y for _, y in pairs], pa.int64()),
            })
    return run


def close_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``left, right``: pairs of distinct fingerprints with few differing bits; pairs may repeat.

    A group holds distinct fingerprints that agree on three blocks of bits, so
    copies of a document add nothing to it.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(_signed(m)).alias("bits"))
                      for i, m in enumerate(_agreement_masks(max_distance))])
    groups = (fingerprints.select("fingerprint").distinct()
              .select("fingerprint", F.explode(masks).alias("mask"))
              .groupBy(F.col("mask.choice").alias("choice"),
                       F.col("fingerprint").bitwiseAND(F.col("mask.bits")).alias("shared"))
              .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
    return groups.select("members").mapInArrow(_pairs_task(max_distance), "left long, right long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per input row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; the component is the smallest doc_id that links lead to. Null and
    empty texts have fingerprint zero and are linked like any other. A row
    without a doc_id has a fingerprint and the component of the documents it
    is linked to, if any.
    """
    prints = checkpointed(doc_texts(docs).mapInArrow(_fingerprint_task(shingle_words), "doc_id long, fingerprint long"))
    first = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = (close_fingerprints(first, max_distance)
             .join(first.select(F.col("fingerprint").alias("left"), F.col("first_id").alias("a")), "left")
             .join(first.select(F.col("fingerprint").alias("right"), F.col("first_id").alias("b")), "right"))
    components = connected_components(links)
    classes = (first.join(components, F.col("first_id") == F.col("node"), "left")
               .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
