"""Language identification: known words first, shorter and shorter letter groups after.

A word of the training texts scores by its log frequency in each language. An
unseen word backs off to its letter groups: the longest size of which the
model knows any group decides, at a discount for each step down.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import column_chunks, doc_texts, draw_by_value, read_table

SAMPLE_ROWS = 6_000       # labelled texts that the model is fitted on, about
GROUP_SIZES = (5, 4, 3, 2, 1)
STEP_DOWN = 0.4           # factor on the frequency for each shorter group size
KEPT_WORDS = 400_000      # words whose scores a task remembers before it starts afresh
UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")

PREDICTED = "doc_id long, lang_pred string, score double"


class BackoffModel:
    """Per-language log frequencies of words and letter groups.

    Words are found by their hashes in one sorted array, so that a model of all
    words of the training texts takes a few megabytes in each task.
    """

    def __init__(self, counts: dict[str, dict[str, int]]) -> None:
        self.languages = sorted(counts)
        words, scores = self._log_frequencies([counts[lang] for lang in self.languages])
        hashes = self._hashes(words)
        order = np.argsort(hashes)
        self._hashed, self._scores = hashes[order], scores[order]
        self._groups = []
        for size in GROUP_SIZES:
            tables = []
            for lang in self.languages:
                table: dict[str, int] = defaultdict(int)
                for word, count in counts[lang].items():
                    for group in self._split(word, size):
                        table[group] += count
                tables.append(table)
            groups, scores = self._log_frequencies(tables)
            self._groups.append(({group: place for place, group in enumerate(groups)}, scores))

    @staticmethod
    def _hashes(words: list[str]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))

    @staticmethod
    def _split(word: str, size: int) -> list[str]:
        marked = f"<{word}>" if size > 1 else word
        return [marked[i:i + size] for i in range(len(marked) - size + 1)]

    @staticmethod
    def _log_frequencies(tables: list[dict[str, int]]) -> tuple[list[str], np.ndarray]:
        """Add-half estimates: an entry that a language lacks still has some weight, the same in all of them.

        A floor by the language's own size would favour those with few words.
        """
        entries = list(set().union(*tables))
        counts = np.array([[t.get(e, 0) for e in entries] for t in tables], np.float32).reshape(len(tables), len(entries)).T
        totals = np.array([sum(t.values()) + 0.5 * len(entries) for t in tables])
        return entries, np.log(np.where(counts > 0, (counts + 0.5) / totals, 0.5 / totals.max(initial=1))).astype(np.float32)

    def scores_of(self, words: list[str]) -> np.ndarray:
        """A row for each word: its own scores if it is known, else those of its letter groups."""
        hashes = self._hashes(words)
        at = np.minimum(np.searchsorted(self._hashed, hashes), max(0, len(self._hashed) - 1))
        known = self._hashed[at] == hashes if len(self._hashed) else np.zeros(len(words), bool)
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        scores[known] = self._scores[at[known]]
        for place in np.flatnonzero(~known).tolist():
            scores[place] = self._back_off(words[place])
        return scores

    def _back_off(self, word: str) -> np.ndarray | float:
        for step, (size, (places, scores)) in enumerate(zip(GROUP_SIZES, self._groups), 1):
            found = [places[group] for group in self._split(word, size) if group in places]
            if found:
                return scores[found].mean(axis=0) + step * np.log(STEP_DOWN)
        return 0.0


class Predictor:
    """Scores texts, keeping the scores of words it has met."""

    def __init__(self, model: BackoffModel) -> None:
        self._model = model
        self._at: dict[str, int] = {}
        self._scores = np.empty((KEPT_WORDS, len(model.languages)), np.float32)

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its share of the probability; ties go to the first by name."""
        words = LETTERS.findall(text.lower())
        if not self._model.languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self._model.languages))
        for start in range(0, len(words), 50_000):
            total += self._sum(words[start:start + 50_000])
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self._model.languages[best], float(odds[best] / odds.sum())

    def _sum(self, words: list[str]) -> np.ndarray:
        if len(self._at) + len(words) > KEPT_WORDS:
            self._at.clear()
        new = list(set(words).difference(self._at))
        if new:
            start = len(self._at)
            self._scores[start:start + len(new)] = self._model.scores_of(new)
            self._at.update(zip(new, range(start, start + len(new))))
        return self._scores[list(map(self._at.__getitem__, words))].sum(axis=0, dtype=np.float64)


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BackoffModel:
    """Fit on about ``sample_rows`` of the rows that have ``text`` and ``lang``.

    Spark counts the words of the sample, so what the driver holds doesn't grow
    with the table. Rare
    languages are taken whole, so they are learned from large tables too.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    words = (draw_by_value(known, "lang", sample_rows, seed=7)
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, word, n in zip(*(column.to_pylist() for column in words.toArrow().columns)):
        counts[lang][word] = n
    return BackoffModel(counts)


def _prediction_task(model: BackoffModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(model)
        for doc_ids, texts in column_chunks(batches):
            found = [predictor.predict(text) for text in texts]
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                "score": pa.array([score for _, score in found], pa.float64()),
            })
    return run


def predict_languages(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text, one row per input row.

    A text that is null, empty or without a letter is ``und`` with score 0, and
    so is every text if the model saw no labelled row.
    """
    return doc_texts(docs).mapInArrow(_prediction_task(model), PREDICTED)


def keep_recognised(docs: DataFrame, model: BackoffModel, min_score: float = 0.5) -> DataFrame:
    """The documents whose language is recognised with at least that score, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(model)
        for batch in batches:
            kept = [lang != UNDETERMINED and score >= min_score
                    for (texts,) in column_chunks([batch.select([at])])
                    for lang, score in (predictor.predict(text or "") for text in texts)]
            yield batch.filter(pa.array(kept, pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def fold(parts: int) -> Column:
    """The part, of ``parts``, that a document belongs to by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(F.coalesce(fold(4), F.lit(2)) != 2))
    return predict_languages(docs, model).select(
        "doc_id", (F.coalesce(fold(4), F.lit(2)) == 2).alias("held_out"), "lang_pred", "score")
