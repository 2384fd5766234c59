"""Whitened embeddings: uncorrelated components of unit variance.

Entries become integers on a fixed grid, so that equal vectors are equal
exactly and sums do not depend on the order of rows. Mean and covariance count
each distinct vector once; a vector with very many copies so has no more weight
than another one. Spark gathers the distinct vectors and adds up the partial
covariances; only one small square matrix comes to the driver, and the
components go to all tasks from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import matrix, read_table
from cdcweave.llm.scratch import checkpointed
from cdcweave.llm.spectral import leading_eigenvectors

GRID = 64                   # steps per unit; an offset to all entries would change no result, so there is none
COMPONENTS = 16
LEAST_VARIANCE = 1e-12      # of the largest component's, for one to count

WHITENED = "id long, component int, deviation long, whitened double"


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors say: their number, sums and leading components."""

    vectors: int
    sums: np.ndarray            # per dimension, without the offset
    components: np.ndarray      # one column each
    variances: np.ndarray
    total_variance: float
    identity_error: float       # of the whitened vectors' covariance, at its largest entry

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return (grid - self.sums / self.vectors) @ self.components / np.sqrt(self.variances)


def on_grid(vector: Column) -> Column:
    """Grid values without the offset; null unless every entry is a finite number.

    An empty vector has no entries to place and gives null too.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    grid = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long"))
    return F.when((F.size(vector) > 0) & usable, grid)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, grid`` of the rows that can be whitened.

    Where lengths differ, only vectors of the most frequent length (of those
    equally frequent, the longest) can be, as others lack dimensions.
    """
    placed = rows.select("vec_id", on_grid(F.col("embedding")).alias("grid")).where("grid is not null")
    sizes = placed.groupBy(F.size("grid").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1)
    size = sizes.first()
    return placed.where(F.size("grid") == (size["size"] if size else 0))


def _products(move: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of products of moved vectors, one row for each pair of dimensions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                moved = move(matrix(batch.column(0)))
                total = total + moved.T @ moved
        if not np.isscalar(total):
            first, second = np.triu_indices(len(total))
            yield pa.record_batch({"i": first.astype(np.int32), "j": second.astype(np.int32), "sum": total[first, second]})
    return run


def _covariance(fit: DataFrame, vectors: int, move: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Of vectors that ``move`` centres; partial sums of all tasks are added by Spark."""
    sums = fit.mapInArrow(_products(move), "i int, j int, sum double").groupBy("i", "j").agg(F.sum("sum").alias("sum")).toArrow()
    found = np.zeros((size, size))
    i, j, value = (sums[name].to_numpy() for name in ("i", "j", "sum"))
    found[i, j] = found[j, i] = value / vectors
    return found


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the leading components from ``grid`` vectors, each distinct one counted once.

    Components without variance are left out: fewer are learned where vectors
    vary in fewer directions. None without vectors that differ.
    """
    fit = checkpointed(vectors.select("grid").distinct())
    sums = (fit.select(F.posexplode("grid").alias("i", "x")).groupBy("i")
            .agg(F.count("*").alias("n"), F.sum("x").alias("sum")).orderBy("i").toArrow())
    if not sums.num_rows or sums["n"][0].as_py() < 2:
        return None
    count, totals = sums["n"][0].as_py(), sums["sum"].to_numpy()
    mean = totals / count
    covariance = _covariance(fit, count, lambda grid: grid - mean, len(mean))
    values, basis = leading_eigenvectors(covariance, min(components, len(mean)))
    kept = values > LEAST_VARIANCE * values[0]
    values, basis = values[kept], basis[:, kept]
    learned = Whitening(count, totals, basis, values, float(np.trace(covariance)), 0.0)
    # The error is measured on the vectors as they come out, centred again.
    out = _covariance(fit, count, learned.apply, len(values))
    return Whitening(count, totals, basis, values, learned.total_variance, float(np.abs(out - np.eye(len(values))).max()))


def _deviations(grid: np.ndarray, learned: Whitening) -> pa.Array:
    """Exact squared distance from the mean, times the squared number of vectors; null beyond 64 bits."""
    largest = learned.vectors * int(np.abs(grid).max()) + int(np.abs(learned.sums).max())
    if largest ** 2 * grid.shape[1] < 2 ** 63:
        apart = learned.vectors * grid - learned.sums
        return pa.array((apart * apart).sum(axis=1))
    sums = learned.sums.tolist()
    exact = [sum((learned.vectors * x - s) ** 2 for x, s in zip(row, sums)) for row in grid.tolist()]
    return pa.array([x if x < 2 ** 63 else None for x in exact], pa.int64())


def _whiten(learned: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(learned.variances)
        for batch in batches:
            if batch.num_rows:
                grid = matrix(batch.column(1))
                at = np.repeat(np.arange(len(grid)), count)
                yield pa.record_batch({
                    "id": batch.column(0).take(pa.array(at)),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(grid)),
                    "deviation": _deviations(grid, learned).take(pa.array(at)),
                    "whitened": learned.apply(grid).ravel()})
    return run


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable embedding in whitened components, with how well they describe all vectors.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``: a row for each embedding and component. ``n`` is the
    number of distinct vectors and ``explained`` the component's share of
    their variance. Rows without a vector, or with a null or non-finite entry,
    are dropped; repeated rows are returned as often as they occur. The result
    is empty where no two vectors differ.
    """
    vectors = usable_vectors(rows)
    learned = fit_whitening(vectors, components)
    if learned is None:
        return rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                                     "explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / learned.total_variance)) for v in learned.variances])
    return (vectors.select(F.col("vec_id").cast("long"), "grid").mapInArrow(_whiten(learned), WHITENED)
            .select(F.col("id").alias("vec_id"), "component", F.lit(learned.vectors).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("component") - 1).alias("explained"),
                    F.lit(learned.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of the folder, whitened."""
    return whiten(read_table(spark, folder, "embeddings"))
