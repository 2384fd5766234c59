"""Byte-level BPE encoding and decoding of whole texts.

A word is held as a short contiguous array of token ids beside an array with
the merge rank of each adjacent pair. The lowest rank is looked for again and
again; its boundary is deleted and the ranks of its two neighbours refreshed.
Words repeat, so each task keeps the ids of words it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import column_chunks, doc_texts, read_table

# Splits a text into words: contractions, letters, digits, other signs, white space.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
NO_MERGE = 1 << 40
SHORT = 200  # parts up to which scanning the array beats a heap
KEPT_WORDS = 500_000  # words whose ids a task remembers before it starts afresh

ENCODED = "doc_id long, token_ids array<int>, decoded string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in ascending order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes texts with a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: dict) -> None:
        model = vocabulary["model"]
        ids = model["vocab"]
        symbols = byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        self._byte_ids = [ids[s] for s in symbols]
        self._ranks: dict[tuple[int, int], int] = {}
        self._merged: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[ids[left], ids[right]] = rank
            self._merged.append(ids[left + right])
        self._special = {t["content"]: t["id"] for t in vocabulary.get("added_tokens", [])}
        self._bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in ids.items()
                       if token not in self._special}
        self._bytes |= {i: token.encode() for token, i in self._special.items()}
        self._words = regex.compile(WORDS)
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = (regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
                          if self._special else None)
        self._seen: dict[str, list[int]] = {}

    @classmethod
    def read(cls, path: str) -> BytePairCodec:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def encode(self, text: str) -> list[int]:
        """Token ids of the text; special tokens written out in it count as themselves."""
        if self._specials is None:
            return self._encode_plain(text)
        ids: list[int] = []
        for piece in self._specials.split(text):
            if piece in self._special:
                ids.append(self._special[piece])
            elif piece:
                ids += self._encode_plain(piece)
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _encode_plain(self, text: str) -> list[int]:
        words = self._words.findall(text)
        seen = self._seen
        if len(seen) > KEPT_WORDS:
            seen.clear()
        for word in set(words).difference(seen):
            seen[word] = self._encode_word(word)
        return list(chain.from_iterable(map(seen.__getitem__, words)))

    def _encode_word(self, word: str) -> list[int]:
        ids = list(map(self._byte_ids.__getitem__, word.encode()))
        return self._merge_short(ids) if len(ids) <= SHORT else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        rank_of = self._ranks.get
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            at = ranks.index(lowest)
            ids[at:at + 2] = [self._merged[lowest]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for a very long word, with a heap instead of repeated scans."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(rank, at) for at, pair in enumerate(zip(ids, ids[1:]))
                if (rank := self._ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if ids[at] < 0 or right < 0 or self._ranks.get((ids[at], ids[right])) != rank:
                continue
            ids[at], ids[right] = self._merged[rank], -1
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0:
                    fresh = self._ranks.get((ids[left], ids[after[left]]))
                    if fresh is not None:
                        heapq.heappush(heap, (fresh, left))
        return [i for i in ids if i >= 0]


def _encoding_task(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(json.loads(vocabulary))
        for doc_ids, texts in column_chunks(batches):
            encoded = [codec.encode(text) for text in texts]
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "token_ids": pa.array(encoded, pa.list_(pa.int32())),
                "decoded": pa.array([codec.decode(ids) for ids in encoded], pa.string()),
            })
    return run


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token ids of every whole text and the text decoded from them again.

    Returns ``doc_id, token_ids, decoded``, one row per input row. A null text
    counts as empty and has no tokens; other columns are ignored. The
    vocabulary file is read once, by the driver, and sent with the task.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    return doc_texts(docs).mapInArrow(_encoding_task(vocabulary), ENCODED)


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Length and digests of each document's token ids and of the text decoded from them."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(read_table(spark, folder, "documents"), path)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
