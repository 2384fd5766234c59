"""Removal of phrases that earlier documents have already.

Windows of words that recur are confirmed first, by their hashes. The documents
are then taken in blocks: the recurring phrases of a block are compiled into
Aho-Corasick automata, each of bounded size, and all of the block's documents
stream through them, which finds every occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import read_table
from cdcweave.llm.blocks import SENT, answers, bucket_bits, in_blocks, row_slices, seen_elsewhere, sent

WINDOW_WORDS = 13
PHRASES = 50_000  # phrases in one automaton
STEP = np.uint64(0x9E3779B97F4A7C15)
OTHER = 1         # symbol for words outside the phrases, and between documents

KEPT = "doc_id long, n_words long, n_removed long, kept string"


class WordBlock:
    """The words of a block's documents, in doc_id order, with their windows."""

    def __init__(self, table: pa.Table, window: int) -> None:
        table = table.sort_by("doc_id")
        self.doc_ids = table["doc_id"].to_numpy()
        self.words: list[bytes] = []
        self.lengths: list[int] = []
        for text in table["text"]:
            words = text.as_buffer().to_pybytes().split()
            self.words += words
            self.lengths.append(len(words))
        self.codes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        self.word_docs = np.repeat(self.doc_ids, self.lengths)
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        count = max(0, len(self.words) - window + 1)
        hashes = np.zeros(count, np.uint64)
        for k in range(window):
            hashes = (hashes ^ self.codes[k:k + count]) * STEP
            hashes ^= hashes >> np.uint64(29)
        self.starts = np.flatnonzero(rows[:count] == rows[window - 1:]) if count else np.empty(0, np.int64)
        self.distinct, self.first, self.which = np.unique(hashes[self.starts], return_index=True, return_inverse=True)


def _digits(numbers: np.ndarray, base: int) -> np.ndarray:
    """Two symbols for each word number, from two alphabets of ``base`` code points.

    Small alphabets keep the branches of an automaton's nodes few, and apart,
    so that no match begins inside a word.
    """
    return np.stack([2 + numbers // base, 2 + base + numbers % base], axis=-1).astype(np.uint32)


def _covered(block: WordBlock, seen: np.ndarray, window: int) -> np.ndarray:
    """For each word, whether a phrase that a smaller doc_id has lies over it."""
    start_docs = block.word_docs[block.starts]
    first_docs = start_docs[block.first] if len(block.first) else start_docs
    last_docs = np.full(len(block.distinct), np.iinfo(np.int64).min)
    np.maximum.at(last_docs, block.which, start_docs)
    recurring = np.flatnonzero(seen | (last_docs > first_docs))
    change = np.zeros(len(block.words) + 1, np.int64)
    row_of = np.repeat(np.arange(len(block.lengths)), block.lengths)
    for at in range(0, len(recurring), PHRASES):
        phrases = recurring[at:at + PHRASES]
        places = block.starts[block.first[phrases]][:, None] + np.arange(window)
        vocabulary = np.unique(block.codes[places])
        numbers = np.searchsorted(vocabulary, block.codes[places])
        base = int(np.ceil(np.sqrt(len(vocabulary))))
        keys = _digits(numbers, base).reshape(len(phrases), 2 * window).view(f"<U{2 * window}")[:, 0].tolist()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, key in enumerate(keys):
            automaton.add_word(key, number)
        automaton.make_automaton()
        # A word of the phrases is two symbols in the stream; any other, and each document's end, are one pair of its own.
        found = np.minimum(np.searchsorted(vocabulary, block.codes), len(vocabulary) - 1)
        stream = np.full((len(found) + len(block.lengths), 2), OTHER, np.uint32)
        at_word = np.arange(len(found)) + row_of
        known = vocabulary[found] == block.codes
        stream[at_word[known]] = _digits(found[known], base)
        hits = np.fromiter(automaton.iter(stream.tobytes().decode("utf-32-le")), np.dtype((np.int64, 2)))
        if not len(hits):
            continue
        ends = np.searchsorted(at_word, hits[:, 0] // 2)
        phrase = phrases[hits[:, 1]]
        later = seen[phrase] | (block.word_docs[ends] > first_docs[phrase])
        np.add.at(change, ends[later] - window + 1, 1)
        np.add.at(change, ends[later] + 1, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_phrases(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: texts without the words of phrases that smaller doc_ids have.

    A phrase is ``window`` consecutive words of one document; words end at
    ASCII white space and are compared as they are. The kept words are joined
    by one space. Null, empty and short texts lose nothing. Rows with the same
    doc_id don't count as earlier than each other; rows without one are left out.
    """
    blocks, size = in_blocks(docs)
    bits = bucket_bits(size // 6)

    def send(key: tuple, table: pa.Table) -> pa.Table:
        return sent(key[0].as_py(), WordBlock(table, window).distinct, bits)

    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        block = WordBlock(table, window)
        gone = _covered(block, answers(block.distinct, bits, answered), window)
        kept, removed = [], []
        for part in row_slices(block.lengths):
            lost = gone[part]
            removed.append(int(lost.sum()))
            kept.append(b" ".join([w for w, x in zip(block.words[part], lost.tolist()) if not x]).decode())
        return pa.table({"doc_id": pa.array(block.doc_ids, pa.int64()), "n_words": pa.array(block.lengths, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    seen = seen_elsewhere(blocks.groupBy("block").applyInArrow(send, SENT), earlier_only=True)
    return blocks.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(remove, KEPT)


def phrase_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document keeps once phrases of earlier documents are removed."""
    return remove_repeated_phrases(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
