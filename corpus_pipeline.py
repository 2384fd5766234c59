"""From raw documents to training tokens.

Each stage takes the documents that its predecessor kept. ``run`` writes what a
stage returns as Parquet and reads it again for the next one, so a lost
executor never costs more than the current stage.

Documents whose text is null, empty or without letters have no language and go
in the first stage. Repeated rows of a document are treated alike in all stages.
Further columns pass through all stages but the last, whatever their names. An
empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import read_table
from cdcweave.llm.bpe import encode_documents
from cdcweave.llm.contamination import find_leaks
from cdcweave.llm.language import fit_languages, keep_recognised
from cdcweave.llm.secrets import redact_secrets
from cdcweave.llm.simhash import near_duplicates
from cdcweave.session import work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised."""
    return keep_recognised(docs, fit_languages(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("language", recognised_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_items", without_benchmark_items),
    ("secrets", without_secrets),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
