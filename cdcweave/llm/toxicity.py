"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the words and word beginnings that tell the
labels apart, plus one background term that every text has. The labelled
examples lie in an inverted index whose posting lists are cut into blocks,
each with its highest weight. A search visits blocks by their highest possible
cosine and stops when none can hold a nearer example, so its cosines are
exact. The neighbours' labels, weighted by closeness, give the score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import column_chunks, doc_texts, read_table

SAMPLE_ROWS = 6_000     # labelled texts in the index, about
TERMS = 400             # terms of the vectors
BACKGROUND = 3.0        # weight of the background term
NEIGHBOURS = 15
SHARPNESS = 4           # a neighbour votes with this power of its cosine
PRIOR_VOTES = 0.5       # votes of the examples' average label
BLOCK = 64              # examples in a block of the index
KEPT = 400_000          # words and vectors a task remembers before it starts afresh
BEGINNINGS = (5, 6, 7, 8)
LETTERS = re.compile(r"[^\W\d_]+")

SCORED = "doc_id long, score double, evidence array<long>"


def word_terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def term_counts(text: str, terms: dict[str, int] | None = None) -> Counter:
    """How often each term occurs; with ``terms``, only those."""
    counts: Counter = Counter()
    for word, n in Counter(LETTERS.findall(text.lower())).items():
        for term in word_terms(word):
            if terms is None or term in terms:
                counts[term] += n
    return counts


@dataclass(frozen=True)
class LabelledExample:
    doc_id: int
    toxic: int
    counts: dict[str, int]


class ExampleIndex:
    """Block-max inverted index of labelled TF-IDF vectors."""

    def __init__(self, rarity: dict[str, float], examples: list[LabelledExample]) -> None:
        self.terms = {term: i for i, term in enumerate(sorted(rarity))}
        self._idf = np.array([rarity[t] for t in sorted(rarity)] + [1.0])
        vectors = [self.vector({self.terms[t]: n for t, n in e.counts.items() if t in self.terms}) for e in examples]
        # Like vectors side by side make the highest weights of the blocks tight.
        order = sorted(range(len(examples)), key=lambda i: (vectors[i], examples[i].doc_id))
        self._doc_ids = np.array([examples[i].doc_id for i in order], np.int64)
        self._labels = np.array([examples[i].toxic for i in order], np.float64)
        self._prior = float(self._labels.mean()) if examples else 0.0
        self._blocks = -(-len(examples) // BLOCK)
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for place, i in enumerate(order):
            for term, weight in vectors[i]:
                postings[term].append((place, weight))
        self._postings: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self._highest: dict[int, np.ndarray] = {}
        for term, entries in postings.items():
            places, weights = (np.array(column) for column in zip(*entries))
            highest = np.zeros(self._blocks)
            np.maximum.at(highest, places // BLOCK, weights)
            bounds = np.searchsorted(places, np.arange(self._blocks + 1) * BLOCK)
            self._postings[term] = places, weights, bounds
            self._highest[term] = highest

    def vector(self, counts: dict[int, int]) -> tuple[tuple[int, float], ...]:
        """Unit TF-IDF vector as (term, weight) pairs; the last term is the background."""
        weights = {t: (1 + np.log(n)) * self._idf[t] for t, n in sorted(counts.items())}
        weights[len(self.terms)] = BACKGROUND
        length = np.sqrt(sum(w * w for w in weights.values()))
        return tuple((t, float(w / length)) for t, w in weights.items())

    def nearest(self, vector: tuple[tuple[int, float], ...], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples; ties go to the earlier place."""
        terms = [(t, w) for t, w in vector if t in self._postings]
        bound = np.zeros(self._blocks)
        for term, weight in terms:
            bound += weight * self._highest[term]
        places, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bound, kind="stable"):
            if len(cosines) >= k and bound[block] < cosines[k - 1] - 1e-9:
                break
            scores = np.zeros(min(BLOCK, len(self._labels) - block * BLOCK))
            for term, weight in terms:
                at, weights, bounds = self._postings[term]
                part = slice(bounds[block], bounds[block + 1])
                scores[at[part] - block * BLOCK] += weight * weights[part]
            places = np.concatenate([places, block * BLOCK + np.arange(len(scores))])
            cosines = np.concatenate([cosines, scores])
            best = np.lexsort((places, -cosines.round(9)))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def score(self, vector: tuple[tuple[int, float], ...]) -> tuple[float, list[int]]:
        """Weighted share of toxic neighbours, and the neighbours' documents, nearest first."""
        places, cosines = self.nearest(vector)
        votes = cosines ** SHARPNESS
        share = (votes @ self._labels[places] + PRIOR_VOTES * self._prior) / (votes.sum() + PRIOR_VOTES)
        return float(share), self._doc_ids[places].tolist()


def _spread_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples with each term, by label, summed over a few hundred texts at a time."""
    for labels, texts in column_chunks(batches):
        found = {0: Counter({"": labels.count(0)}), 1: Counter({"": labels.count(1)})}
        for label, text in zip(labels, texts):
            found[label].update(term_counts(text).keys())
        terms = sorted(found[0].keys() | found[1].keys())
        yield pa.record_batch({
            "term": pa.array(terms, pa.string()),
            "clean": pa.array([found[0][t] for t in terms], pa.int64()),
            "toxic": pa.array([found[1][t] for t in terms], pa.int64()),
        })


def _example_task(terms: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, labels, texts in column_chunks(batches):
            counts = [list(term_counts(text, terms).items()) for text in texts]
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "toxic": pa.array(labels, pa.int32()),
                "counts": pa.array(counts, pa.map_(pa.string(), pa.int32())),
            })
    return run


def fit_examples(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                 terms: int = TERMS) -> ExampleIndex:
    """Index about ``sample_rows`` of the documents that ``labels`` marks as toxic (1) or not (0).

    Spark counts the terms of the sample. Those that toxic examples have most
    beyond chance (by the chi-square statistic) are kept, and only their counts
    reach the driver, so its share doesn't grow with the table. Rows are picked
    by a hash of doc_id; null labels and texts are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(max(1, known.count())))
    # The sample's size bounds what is broadcast here.
    sample = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
              .join(F.broadcast(known.where(draw < sample_rows)), "doc_id"))
    spread = (sample.select("toxic", "text").mapInArrow(_spread_task, "term string, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    # The empty term stands once in each text and so counts the examples.
    clean, toxic, has = F.col("clean"), F.col("toxic"), F.col("clean") + F.col("toxic")
    every = F.col("every")
    total = spread.where(F.col("term") == "").select(F.struct("clean", "toxic").alias("every"))
    ahead = toxic * every["clean"] - clean * every["toxic"]
    size = every["clean"] + every["toxic"]
    best = (spread.where((F.col("term") != "") & (has > 1)).join(F.broadcast(total)).where(ahead > 0)
            .select("term", (ahead / (has * (size - has) + 1e-9) * ahead).alias("chance"),
                    F.log(size / has).alias("rarity"))
            .orderBy(F.desc("chance"), "term").limit(terms).collect())
    rarity = {row.term: row.rarity for row in best}
    examples = sample.select("doc_id", "toxic", "text").mapInArrow(
        _example_task(dict.fromkeys(rarity, 1)), "doc_id long, toxic int, counts map<string,int>").collect()
    return ExampleIndex(rarity, [LabelledExample(row.doc_id, row.toxic, row.counts) for row in examples])


class Scorer:
    """Scores texts, keeping the terms of words and the scores of vectors it has met."""

    def __init__(self, index: ExampleIndex) -> None:
        self._index = index
        self._terms_of: dict[str, list[int]] = {}
        self._scores: dict[tuple, tuple[float, list[int]]] = {}

    def score(self, text: str) -> tuple[float, list[int]]:
        words = Counter(LETTERS.findall(text.lower()))
        known, terms = self._terms_of, self._index.terms
        if len(known) > KEPT:
            known.clear()
        for word in set(words).difference(known):
            known[word] = [terms[t] for t in word_terms(word) if t in terms]
        counts: Counter = Counter()
        for word, n in words.items():
            for term in known[word]:
                counts[term] += n
        vector = self._index.vector(counts)
        if len(self._scores) > KEPT // 10:
            self._scores.clear()
        if vector not in self._scores:
            self._scores[vector] = self._index.score(vector)
        return self._scores[vector]


def _scoring_task(index: ExampleIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(index)
        for doc_ids, texts in column_chunks(batches):
            found = [scorer.score(text) for text in texts]
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "score": pa.array([score for score, _ in found], pa.float64()),
                "evidence": pa.array([near for _, near in found], pa.list_(pa.int64())),
            })
    return run


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id, score, evidence`` of every whole text, one row per input row.

    ``evidence`` lists the nearest examples' doc_ids. A null or empty text is
    compared like any other: nearest to it are examples without any of the
    terms. Without examples every score is 0.
    """
    return doc_texts(docs).mapInArrow(_scoring_task(index), SCORED)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0)) == 0
    index = fit_examples(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
