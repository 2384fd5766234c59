"""Nearest embeddings by largest inner product, with multiprobe p-stable hashing.

Each vector gets one more coordinate that brings all to the same length, so the
largest inner product is the smallest distance. Gaussian (2-stable) projections
cut into cells name a vector's bucket in each table. A query visits buckets in
the order of their estimated success: the chance that a neighbour as near as its
neighbours are likely to be lies in them. There is no fixed number of probes. It
stops at the total chance that found enough true neighbours within a sample. All
vectors of the visited buckets are compared exactly.

Spark deals the buckets out in shards of bounded size and sends each query to
the shards that it visits. Copies of a vector are searched and compared once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcweave.llm.batches import matrix, read_table
from cdcweave.llm.scratch import checkpointed

NEIGHBOURS = 20
TABLES = 2
FUNCTIONS = 8           # projections per table
CELLS = 3               # per projection; the outer ones are open, so no table has over 3**8 buckets
RECALL = 0.96           # share of the sample's true neighbours that its own queries must meet
SAMPLE_ROWS = 4_096     # distinct vectors from which hash functions and neighbours' distances are estimated
TRIAL_QUERIES = 512     # of the sample, on which the probing is measured
SHARD_ROWS = 16_384     # vectors that one task compares, about
QUERY_ROWS = 16_384     # queries that one task answers, about
CHUNK_ROWS = 256        # queries compared at once
QUERY_STEP = 20         # rows whose id this divides are the queries of the search


def _normal_share(x: np.ndarray) -> np.ndarray:
    """Share of the normal distribution below x."""
    return np.array([(1 + math.erf(v / math.sqrt(2))) / 2 for v in x.ravel()]).reshape(x.shape)


@dataclass(frozen=True)
class Index:
    """Hash functions, the fill of every bucket, and what the sample says of distances."""

    length: float               # that of all vectors with the added coordinate
    spread: float               # their usual distance from their mean
    projections: np.ndarray     # table, coordinate, function
    centres: np.ndarray         # table, function
    widths: np.ndarray          # table, function
    sample: np.ndarray
    place: int                  # of a query's last neighbour among the sample, from 1
    buckets: list[np.ndarray]   # by table: codes that occur, rising
    ends: list[np.ndarray]      # by table: vectors up to and with each of these buckets
    enough: float = 1.0         # total chance of the buckets before it, up to which a bucket is visited

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        added = np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        whole = np.column_stack([vectors, added])
        found = []
        for projection, centre, width in zip(self.projections, self.centres, self.widths):
            cells = np.floor((whole @ projection - centre) / width + CELLS / 2).clip(0, CELLS - 1)
            found.append(cells.astype(np.int64) @ CELLS ** np.arange(cells.shape[1]))
        return np.array(found)

    def shards(self, table: int, bucket: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Where the vector lies that has this share of its bucket's vectors before it."""
        ends = self.ends[table]
        starts = np.concatenate([[0], ends[:-1]])
        first = sum(-(-int(e[-1]) // SHARD_ROWS) for e in self.ends[:table])
        place = starts[bucket] + (share * (ends - starts)[bucket]).astype(np.int64)
        return first + np.minimum(place, ends[bucket] - 1) // SHARD_ROWS

    def chance_before(self, queries: np.ndarray, table: int) -> np.ndarray:
        """For each query and bucket of the table, the chance of a neighbour in more promising buckets.

        From the mean of all vectors, a neighbour lies as far along the query as
        its inner product says, and the rest of the way in a random direction
        across it. That gives the chance of each cell.
        """
        place = min(self.place, len(self.sample))
        nearest = -np.partition(-(queries @ self.sample.T), place - 1, axis=1)[:, place - 1]
        square = (queries ** 2).sum(axis=1)
        along = (nearest - queries @ self.sample.mean(axis=0)) / square
        across = np.sqrt(np.maximum(self.spread ** 2 - along ** 2 * square, 1e-6 * self.length ** 2))
        middle = (queries @ self.projections[table][:-1]) * along[:, None]
        edges = (np.arange(1, CELLS) - CELLS / 2)[:, None] * self.widths[table]
        below = _normal_share((edges - middle[:, None]) / across[:, None, None])
        one = np.ones((len(queries), 1, below.shape[2]))
        chances = np.diff(np.concatenate([0 * one, below, one], axis=1), axis=1)
        success = np.ones((len(queries), len(self.buckets[table])))
        for k in range(below.shape[2]):
            success *= chances[:, self.buckets[table] // CELLS ** k % CELLS, k]
        order = np.argsort(-success, axis=1, kind="stable")
        met = np.cumsum(np.take_along_axis(success, order, axis=1), axis=1)
        found = np.empty_like(success)
        total = np.maximum(met[:, -1:], 1e-300)
        np.put_along_axis(found, order, np.column_stack([np.zeros(len(met)), met[:, :-1]]) / total, axis=1)
        return found

    def measured(self) -> float:
        """The least total chance at which queries from the sample meet enough of their neighbours in it."""
        queries = self.sample[:TRIAL_QUERIES]
        scores = queries @ self.sample.T
        np.fill_diagonal(scores, -np.inf)
        neighbours = np.argsort(-scores, axis=1)[:, :min(self.place, len(self.sample) - 1)]
        needed = np.ones(neighbours.shape)
        for table, codes in enumerate(self.codes(self.sample)):
            at = np.searchsorted(self.buckets[table], codes[neighbours])
            needed = np.minimum(needed, np.take_along_axis(self.chance_before(queries, table), at, axis=1))
        return float(np.quantile(needed, RECALL, method="higher")) if needed.size else 1.0


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return matrix(column).astype(np.float64)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, vector, a, b`` of the rows that can be compared; a and b name equal vectors.

    Left out are rows without an id and vectors that are null, empty or zero, or
    hold a null or non-finite entry. Where lengths differ, only vectors of the
    most frequent length (of those equally frequent, the longest) take part.
    """
    vector = F.col("embedding")
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf")))) & F.exists(vector, lambda c: c != 0)
    kept = rows.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long"), vector.alias("vector"))
    size = kept.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return kept.where(F.size("vector") == (size["size"] if size else 0)).select(
        "*", F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))


def _distinct(vectors: DataFrame, copies: int) -> DataFrame:
    """Each distinct vector with its smallest ids, as many as a result can name."""
    by_id = Window.partitionBy("a", "b").orderBy("vec_id")
    return (vectors.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= copies)
            .groupBy("a", "b").agg(F.min_by("vector", "vec_id").alias("vector"), F.min("vec_id").alias("first"),
                                   F.array_sort(F.collect_list("vec_id")).alias("ids")))


def _count_task(index: Index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((TABLES, CELLS ** FUNCTIONS), np.int64)
        for batch in batches:
            if batch.num_rows:
                for table, codes in enumerate(index.codes(_vectors(batch.column(0)))):
                    counts[table] += np.bincount(codes, minlength=counts.shape[1])
        table, code = np.nonzero(counts)
        yield pa.record_batch({"tab": table.astype(np.int32), "code": code, "n": counts[table, code]})
    return run


def fit_index(distinct: DataFrame, neighbours: int) -> Index | None:
    """Choose hash functions by a sample of at most ``SAMPLE_ROWS`` vectors and count all buckets."""
    square = F.aggregate("vector", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double"))
    about = distinct.agg(F.count("*").alias("n"), F.max(square).alias("square")).first()
    if not about["n"]:
        return None
    sample = _vectors(distinct.select("vector", "a", "b").orderBy("a", "b").limit(SAMPLE_ROWS).toArrow()["vector"])
    length = math.sqrt(about["square"])
    draw = np.random.default_rng(7)
    projections = draw.standard_normal((TABLES, sample.shape[1] + 1, FUNCTIONS))
    added = np.sqrt(np.maximum(length ** 2 - (sample ** 2).sum(axis=1), 0))
    whole = np.column_stack([sample, added])
    spread = math.sqrt(whole.var(axis=0).sum())
    projected = whole @ projections
    # One place more than the sample's share of neighbours, as a query may be in the sample itself.
    place = math.ceil(neighbours * len(sample) / about["n"]) + 1
    index = Index(length, spread, projections, projected.mean(axis=1), np.maximum(projected.std(axis=1), 1e-9 * length), sample, place, [], [])
    counts = (distinct.select("vector").mapInArrow(_count_task(index), "tab int, code long, n long")
              .groupBy("tab", "code").agg(F.sum("n").alias("n")).orderBy("tab", "code").toArrow())
    tables, codes, filled = (counts[name].to_numpy() for name in ("tab", "code", "n"))
    for table in range(TABLES):
        index.buckets.append(codes[tables == table])
        index.ends.append(np.cumsum(filled[tables == table]))
    return replace(index, enough=index.measured())


def _shard_task(index: Index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector in its shard of every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            share = (batch.column(2).to_numpy().view(np.uint64) >> np.uint64(11)) / 2.0 ** 53
            for table, codes in enumerate(index.codes(_vectors(batch.column(1)))):
                bucket = np.searchsorted(index.buckets[table], codes)
                yield pa.record_batch({
                    "shard": index.shards(table, bucket, share).astype(np.int32), "bucket": bucket.astype(np.int32),
                    "first": batch.column(0), "vector": batch.column(1)})
    return run


def _probe_task(index: Index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each query once for every shard that it visits, with a bit for each bucket of the table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                queries = _vectors(part.column(2))
                for table, buckets in enumerate(index.buckets):
                    visited = index.chance_before(queries, table) <= index.enough
                    every = np.arange(len(buckets))
                    low, high = (index.shards(table, every, np.full(len(every), share)) for share in (0.0, 1.0))
                    bits = [row.tobytes() for row in np.packbits(visited, axis=1)]
                    for shard in range(low[0], high[-1] + 1):
                        at = np.flatnonzero(visited[:, (low <= shard) & (shard <= high)].any(axis=1))
                        if len(at):
                            rows = part.take(pa.array(at))
                            yield pa.record_batch({
                                "shard": np.full(len(at), shard, np.int32), "a": rows.column(0), "b": rows.column(1),
                                "vector": rows.column(2), "visited": pa.array([bits[i] for i in at], pa.binary())})
    return run


def _compare_task(neighbours: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best vectors of a shard for each query, among those in buckets that it visits."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("score", pa.float64())])

    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not shard.num_rows or not queries.num_rows:
            return schema.empty_table()
        shard = shard.sort_by("bucket")
        vectors, first = _vectors(shard["vector"]), shard["first"].to_numpy()
        buckets, starts = np.unique(shard["bucket"].to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(first))
        found = []
        for start in range(0, queries.num_rows, CHUNK_ROWS):
            part = queries.slice(start, CHUNK_ROWS)
            wanted = _vectors(part["vector"])
            bits = np.array([np.frombuffer(x, np.uint8) for x in part["visited"].to_pylist()])
            visited = np.unpackbits(bits, axis=1)[:, buckets].astype(bool)
            scores = np.full((len(wanted), len(first)), -np.inf)
            for k in np.flatnonzero(visited.any(axis=0)):
                at = np.flatnonzero(visited[:, k])
                scores[at, starts[k]:ends[k]] = wanted[at] @ vectors[starts[k]:ends[k]].T
            last = max(0, len(first) - neighbours)
            least = np.partition(scores, last, axis=1)[:, last]
            rows, places = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            order = np.lexsort((first[places], -scores[rows, places], rows))
            rows, places = rows[order], places[order]
            kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < neighbours
            rows, places = rows[kept], places[kept]
            found.append(pa.table({"a": part["a"].take(pa.array(rows)), "b": part["b"].take(pa.array(rows)),
                                   "first": first[places], "score": scores[rows, places]}, schema=schema))
        return pa.concat_tables(found).combine_chunks()
    return run


def nearest(rows: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Each query row's nearest other rows: ``query_id, rank, vec_id, score``.

    ``score`` is the inner product, taken in double precision; equal scores are
    ranked by vec_id. A row is never its own neighbour, but its copies are.
    ``usable_vectors`` says which rows take no part, neither as queries nor as
    neighbours. Queries have fewer neighbours where there are fewer other rows.
    """
    vectors = usable_vectors(rows)
    distinct = checkpointed(_distinct(vectors, neighbours + 1))
    index = fit_index(distinct, neighbours)
    if index is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = vectors.where(is_query)
    queries = checkpointed(asked.groupBy("a", "b").agg(F.min_by("vector", "vec_id").alias("vector")))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    sharded = (distinct.select("first", "vector", "a")
               .mapInArrow(_shard_task(index), f"shard int, bucket int, first long, vector {dict(distinct.dtypes)['vector']}")
               .select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    probes = (queries.mapInArrow(_probe_task(index), f"shard int, a long, b long, vector {dict(distinct.dtypes)['vector']}, visited binary")
              .withColumn("block", F.pmod("b", F.lit(blocks)).cast("int")))
    # Copies of a query's own vector and the query itself share a row here, so one more is kept.
    best = (sharded.groupBy("shard", "block").cogroup(probes.groupBy("shard", "block"))
            .applyInArrow(_compare_task(neighbours + 1), "a long, b long, first long, score double")
            .groupBy("a", "b", "first").agg(F.max("score").alias("score")))
    by_score = Window.partitionBy("a", "b").orderBy(F.desc("score"), "first")
    named = (best.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= neighbours + 1)
             .join(distinct.select("first", "ids"), "first")
             .select("a", "b", F.explode(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("down"), i.alias("id")))).alias("hit")))
    hits = named.groupBy("a", "b").agg(F.slice(F.array_sort(F.collect_list("hit")), 1, neighbours + 1).alias("hits"))
    others = F.slice(F.filter("hits", lambda h: h["id"] != F.col("query_id")), 1, neighbours)
    return (asked.select(F.col("vec_id").alias("query_id"), "a", "b").join(hits, ["a", "b"])
            .select("query_id", F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.id").alias("vec_id"),
                    (0 - F.col("hit.down")).alias("score")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings to every twentieth one, by id."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
