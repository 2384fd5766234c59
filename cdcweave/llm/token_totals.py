"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes adds the counts of new documents, takes away those of
deleted ones, and does both for revised ones. It is summed and stored under its
name, so that committing it again replaces it instead of counting it twice. The
totals are the sums over all committed batches.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import column_chunks, read_table
from cdcweave.llm.bpe import WORDS
from cdcweave.session import checkpoint_root

LONG_RUN = 100_000      # the tokenizer library cannot split texts with blank runs of some times this length
KEYS = ("source", "lang", "tokenizer")
COUNTED = "doc_id long, source string, lang string, tokenizer string, n_tokens long"


def token_count(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a whole text, whatever runs of blanks it has."""
    if len(text) > LONG_RUN and re.search(r"\s{%d}" % LONG_RUN, text):
        # Split here, so that the library only has to merge the pieces.
        return sum(len(encoding._encode_single_piece(piece)) for piece in regex.findall(WORDS, text))
    return len(encoding.encode_ordinary(text))


def _counting_task(name: str, ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(name, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        for doc_ids, sources, langs, texts in column_chunks(batches):
            counts = [token_count(encoding, text) for text in texts]
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()), "source": pa.array(sources, pa.string()),
                "lang": pa.array(langs, pa.string()), "tokenizer": pa.array([name] * len(counts), pa.string()),
                "n_tokens": pa.array(counts, pa.int64())})
    return run


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokens of every whole text: ``doc_id, source, lang, tokenizer, n_tokens``.

    The tokenizer is named after its file of ranks. A null text has no tokens.
    """
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    name = os.path.splitext(os.path.basename(ranks_path))[0]
    texts = docs.select(F.col("doc_id").cast("long"), "source", "lang", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_counting_task(name, ranks), COUNTED)


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The counted documents of ``after`` with sign 1 and those of ``before`` with sign -1.

    For deleted documents pass an empty ``after``, for new ones an empty
    ``before``; revised documents are in both.
    """
    return (after.select(*KEYS, "n_tokens", F.lit(1).alias("sign"))
            .unionByName(before.select(*KEYS, "n_tokens", F.lit(-1).alias("sign"))))


class TokenTotals:
    """Totals in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Store a batch of signed changes; under a name used before it replaces that batch."""
        signed: Callable[[Column | int], Column] = lambda value: F.sum(F.col("sign") * value)
        (changes.groupBy(*KEYS).agg(signed(1).alias("n_docs"), signed(F.col("n_tokens")).alias("n_tokens"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self._folder}/{batch}"))

    def committed(self) -> list[str]:
        """Folders of the batches whose commit was completed."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/*/_SUCCESS")
        files = path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(file.getPath().getParent().toString() for file in files or [])

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, n_docs, n_tokens``; groups whose documents are all gone are left out."""
        batches = self.committed()
        schema = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
        rows = self._spark.read.schema(schema).parquet(*batches) if batches else self._spark.createDataFrame([], schema)
        return (rows.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
                .where((F.col("n_docs") != 0) | (F.col("n_tokens") != 0)))


def token_totals(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token totals of the documents, loaded as a first batch of inserts."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = count_tokens(read_table(spark, folder, "documents"), path)
    store = TokenTotals(spark, f"{checkpoint_root(spark)}/token-totals-{uuid.uuid4().hex[:12]}")
    store.commit("documents", signed_changes(counted.limit(0), counted))
    return store.totals()
