"""The best documents for each query text, by exact lexical score.

A term's share in a document's score, without the term's weight, is its impact.
Each document's impacts fold into a short sketch: terms are hashed to its places,
and a place keeps the largest impact. Looking up a query's terms there and
weighting them bounds its score from above. Documents are scored exactly in
falling order of their bounds, until no bound reaches the last of the best ones
so far. All queries look up a whole batch of documents at once.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcweave.llm.batches import column_chunks, read_table

BEST = 10
PLACES = 2_048              # of a sketch; a power of two
BATCH_DOCS = 512            # whose sketches are held at once
QUERY_BYTES = 4_000_000     # of query texts that are looked up together; more take further passes
MERGE_GROUPS = 64           # in which the tasks' best documents are ranked before they meet

# Everything in ASCII but letters and digits separates terms, and A-Z counts as a-z.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_norm(length: int, documents: int, all_terms: int) -> int:
    """100 for a document of average length, less for shorter ones and more for longer ones."""
    return 10 + 90 * length * documents // all_terms


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where(
        "doc_id is not null and text is not null")


def _count_task(wanted: frozenset[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents that hold each wanted term; the empty term stands for all documents, with their terms' number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = Counter(), 0, 0
        for _, texts in column_chunks(batches):
            for text in texts:
                found = terms(text)
                documents += bool(found)
                length += len(found)
                holding.update(wanted.intersection(found))
        names = [b"", *holding]
        yield pa.record_batch({"term": pa.array(names, pa.binary()), "documents": [documents, *holding.values()],
                               "length": [length] + [0] * len(holding)})
    return run


class Ranker:
    """Keeps the best documents of one task for every query."""

    def __init__(self, queries: dict[int, list[bytes]], weights: dict[bytes, int], documents: int, all_terms: int, best: int) -> None:
        self._queries = {query: [(t, weights[t]) for t in found] for query, found in queries.items()}
        self._documents, self._all_terms, self._best = documents, all_terms, best
        lookups = [(hash(t) & (PLACES - 1), w) for found in self._queries.values() for t, w in found]
        self._places = np.array([place for place, _ in lookups])
        self._weights = np.array([w for _, w in lookups], np.float64)[:, None]
        self._starts = np.cumsum([0, *(len(found) for found in self._queries.values())])[:-1]
        self.heaps: dict[int, list[tuple[int, int]]] = {query: [] for query in queries}

    def add(self, ids: list[int], texts: list[bytes]) -> None:
        """Score a batch of documents; each query scores only those whose bound is high enough."""
        counted = [(i, Counter(found)) for i, text in zip(ids, texts) if (found := terms(text))]
        if not counted:
            return
        norms = [8 * length_norm(count.total(), self._documents, self._all_terms) for _, count in counted]
        sketches = np.zeros((PLACES, len(counted)))
        for column, ((_, count), norm) in enumerate(zip(counted, norms)):
            often = np.fromiter(count.values(), np.int64, len(count))
            places = np.fromiter(map(hash, count), np.int64, len(count)) & (PLACES - 1)
            np.maximum.at(sketches[:, column], places, 1_000_000_000 * often // (1000 * often + norm))
        # Whole numbers far below 2**53, so these bounds are exact.
        bounds = np.add.reduceat(sketches[self._places] * self._weights, self._starts, axis=0)
        for (query, found), bound in zip(self._queries.items(), bounds):
            heap = self.heaps[query]
            least = heap[0][0] if len(heap) == self._best else 1
            likely = np.flatnonzero(bound >= least)
            for at in likely[np.argsort(-bound[likely], kind="stable")].tolist():
                if len(heap) == self._best and bound[at] < heap[0][0]:
                    break
                doc_id, count = counted[at]
                score = sum(w * (1_000_000_000 * count[t] // (1000 * count[t] + norms[at])) for t, w in found if t in count)
                if score > 0:
                    (heapq.heappush if len(heap) < self._best else heapq.heappushpop)(heap, (score, -doc_id))


def _rank_task(*about) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker = Ranker(*about)
        for ids, texts in column_chunks(batches, max_rows=BATCH_DOCS):
            ranker.add(ids, texts)
        rows = [(query, -doc, score) for query, heap in ranker.heaps.items() for score, doc in heap]
        if rows:
            query, doc, score = zip(*rows)
            yield pa.record_batch({"item_id": pa.array(query, pa.int64()), "doc_id": pa.array(doc, pa.int64()),
                                   "score": pa.array(score, pa.int64())})
    return run


def _ranked(texts: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """The best documents that each task found for these queries, whose texts fit into memory."""
    queries: dict[int, dict[bytes, None]] = {}
    for row in items.orderBy("item_id", "text").toArrow().to_pylist():
        queries.setdefault(row["item_id"], {}).update(dict.fromkeys(terms(row["text"])))
    queries = {query: list(found) for query, found in queries.items() if found}
    wanted = frozenset(t for found in queries.values() for t in found)
    counts = (texts.mapInArrow(_count_task(wanted), "term binary, documents long, length long")
              .groupBy("term").agg(F.sum("documents"), F.sum("length")).toArrow())
    holding = dict(zip(counts.column(0).to_pylist(), counts.column(1).to_pylist()))
    documents, all_terms = holding.get(b"", 0), sum(counts.column(2).to_pylist())
    if not documents or not queries:
        return texts.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    weights = {t: term_weight(documents, holding.get(t, 0)) for t in wanted}
    return texts.mapInArrow(_rank_task(queries, weights, documents, all_terms, best), "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """Each query's best documents: ``item_id, rank, doc_id, score``.

    Scores are whole numbers above 0, and equal ones are ranked by doc_id. A
    query with several rows has the terms of all of them, once each; queries and
    documents without terms or without an id match nothing. Repeated rows of a
    document are ranked as often as they occur.
    """
    texts = _texts(docs)
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).where(
        "item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / QUERY_BYTES))
    found = None
    for k in range(passes):
        part = _ranked(texts, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k), best)
        found = part if found is None else found.unionByName(part)
    order = F.desc("score"), F.col("doc_id")
    group = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))
    local = (found.withColumn("merged", group)
             .withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "merged").orderBy(*order))).where(F.col("rank") <= best))
    return (local.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
