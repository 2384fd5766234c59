"""Document fingerprints as threshold-scaled sketches.

A sketch keeps every shingle hash below a fixed share of the hash range, so it
grows with the text, sketches of parts merge into that of the whole, and texts
of very different length can be compared by containment. It keeps at least the
64 smallest hashes, so short texts have full fingerprints. Sketches are compared
up to the hash that both are complete to. Only Spark's own functions run over
the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import doc_texts, read_table
from cdcweave.llm.neighbours import next_ids

SHINGLE_WORDS = 5
KEPT_SHARE = 8  # one hash in so many is kept
LEAST_KEPT = 64  # smallest hashes that are kept in any case


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, even if a lambda reads it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _highest(kept_share: int) -> int:
    """The last hash within the share."""
    return (1 << 64) // kept_share - (1 << 63) - 1


def _kept(hashes: Column, kept_share: int) -> Column:
    return _once(F.array_distinct(hashes), lambda each: _once(
        F.filter(each, lambda h: h <= _highest(kept_share)), lambda low: F.when(
            F.size(low) >= LEAST_KEPT, F.sort_array(low)).otherwise(F.slice(F.sort_array(each), 1, LEAST_KEPT))))


def _complete_to(kept: Column, kept_share: int) -> Column:
    """The hash up to which the sketch has all of its text's hashes."""
    return F.when(F.size(kept) < LEAST_KEPT, F.lit((1 << 63) - 1)).otherwise(
        F.greatest(F.array_max(kept), F.lit(_highest(kept_share))))


def _comparable(left: Column, right: Column, kept_share: int, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of both sketches, each up to the hash that both are complete to."""
    def cut(limit: Column) -> Column:
        both = F.struct(F.filter(left, lambda h: h <= limit).alias("left"), F.filter(right, lambda h: h <= limit).alias("right"))
        return _once(both, lambda b: use(b["left"], b["right"]))

    return _once(F.least(_complete_to(left, kept_share), _complete_to(right, kept_share)), cut)


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, kept_share: int = KEPT_SHARE) -> Column:
    """Sorted array of the kept hashes; empty for a text without words.

    Words are lower case and end at white space; a text of fewer words than a
    shingle is one shingle.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(each: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(each) - shingle_words, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(each, i + k) for k in range(shingle_words)]))

    return _once(hashes, lambda each: F.when(F.size(each) == 0, F.array().cast("array<bigint>")).otherwise(
        _once(shingles(each), lambda all_hashes: _kept(all_hashes, kept_share))))


def merged(left: Column, right: Column, kept_share: int = KEPT_SHARE) -> Column:
    """Sketch of two texts' shingles taken together."""
    return _comparable(left, right, kept_share, lambda a, b: _kept(F.array_union(a, b), kept_share))


def likeness(left: Column, right: Column, kept_share: int = KEPT_SHARE) -> Column:
    """Shared part of the hashes of either; 1 if both texts have no words."""
    def shared(a: Column, b: Column) -> Column:
        union = F.size(F.array_union(a, b))
        return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(union, F.lit(1)))

    return _comparable(left, right, kept_share, shared)


def containment(part: Column, whole: Column, kept_share: int = KEPT_SHARE) -> Column:
    """Share of the first text's hashes that the second has; 1 if the first has no words.

    Null if none of a short first text's hashes can be looked up in the sketch
    of a long second one.
    """
    return F.when(F.size(part) == 0, 1.0).otherwise(_comparable(part, whole, kept_share, lambda a, b: F.when(
        F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1)))))


def digits(kept: Column) -> Column:
    """The sketch as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(kept, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def edit_comparison(docs: DataFrame) -> DataFrame:
    """Sketches of each text, of an edited copy, and of the next document.

    The edited copy ends in the beginning of the next document, by doc_id,
    instead of its own last quarter; the last document is followed by the
    first. Returns ``doc_id, text, edited, kept, edited_kept, next_kept``. A
    null text counts as empty. Rows without a doc_id have no place in the order
    and are left out; repeated rows each have their own result.
    """
    own = (doc_texts(docs).where(F.col("doc_id").isNotNull())
           .select("doc_id", "text", sketch(F.col("text")).alias("kept")))
    quarter = F.floor(F.length(F.coalesce(F.col("text"), F.lit(""))) / 4).cast("int")
    asked = (docs.select("doc_id", quarter.alias("quarter")).groupBy("doc_id").agg(F.max("quarter").alias("quarter"))
             .join(next_ids(docs), "doc_id").withColumnRenamed("doc_id", "for_id"))
    lent = (own.join(asked, F.col("doc_id") == F.col("next_id"))
            .select(F.col("for_id").alias("doc_id"), F.expr("substring(text, 1, quarter)").alias("head"),
                    F.col("kept").alias("next_kept"))
            .dropDuplicates(["doc_id"]))
    text = F.col("text")
    edited = F.concat(F.expr("substring(text, 1, length(text) - floor(length(text) / 4))"), F.col("head"))
    return (own.join(lent, "doc_id").select("doc_id", text, edited.alias("edited"), "kept", "next_kept")
            .withColumn("edited_kept", F.when(F.col("edited") == text, F.col("kept")).otherwise(sketch(F.col("edited")))))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and its edited copy, and their likeness to each other and the next document."""
    return edit_comparison(read_table(spark, folder, "documents")).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        digits(F.col("kept")).alias("fingerprint"), digits(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
        containment(F.col("kept"), F.col("edited_kept")).alias("kept_in_edited"))
