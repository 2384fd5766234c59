"""Per-key ordered scans that stay balanced when one key is very hot.

Versions, tombstones and late arrivals all look along one record's changes
in commit order.  A plain window partitioned by the record id puts every
change of a record in one task, and one internal account can hold a large
share of all changes.  Here a hot key's rows are cut into ranges of its
leading order value (the commit sequence number) at approximate quantiles,
the window runs per (key, range), and the few values that cross range
boundaries come from a small per-range summary that is joined back.

Every key of ``min_hot_rows`` rows or more is split, into ranges of about
``rows_per_range`` rows however many that takes.  Where no key is that large,
the window runs alone.  Rows to split are written to the work folder first, so
that cutting and scanning them doesn't compute them anew each time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcweave.session import work_dir


@dataclass(frozen=True)
class HotKeySplit:
    """From how many rows a key is split, and how many rows a range gets, about.

    A key gets a power of two of ranges, so that the largest key's quantiles
    serve all others.
    """

    min_hot_rows: int = 1_000_000
    rows_per_range: int = 1_000_000
    accuracy: int = 10_000    # least accuracy of the approximate quantiles


DEFAULT_SPLIT = HotKeySplit()
BUCKET = "__range"


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _ranges_for(count: Column, split: HotKeySplit) -> Column:
    """Power-of-two number of ranges for a key of ``count`` rows."""
    wanted = F.greatest(F.ceil(count / F.lit(split.rows_per_range)), F.lit(1))
    return F.pow(F.lit(2), F.ceil(F.log2(wanted))).cast("int")


def _written_once(df: DataFrame) -> DataFrame:
    path = f"{work_dir(df.sparkSession, 'ordered')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def assign_ranges(df: DataFrame, key: Sequence[str], lead_value: str,
                  split: HotKeySplit = DEFAULT_SPLIT,
                  counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Add ``__range``: 0 for ordinary keys, the quantile range of
    ``lead_value`` for hot keys.  Returns the frame and the hot-key table,
    which is None when no key is hot.

    Rows with equal ``lead_value`` always share a range, and ranges grow with
    ``lead_value``, so a row's earlier rows lie in its range or lower ones.
    ``counted`` has at least as many rows for each key and is counted instead of
    ``df``, for one that takes long to compute.
    """
    counts = (df if counted is None else counted).groupBy(*key).count()
    hot = counts.filter(F.col("count") >= split.min_hot_rows)
    most = hot.agg(F.max(_ranges_for(F.col("count"), split))).first()[0]
    if most is None:
        return df.withColumn(BUCKET, F.lit(0)), None
    df = _written_once(df)
    fractions = [i / most for i in range(1, most)] or [1.0]
    quantiles = (df.join(hot.select(*key), list(key), "left_semi")
                   .groupBy(*key)
                   .agg(F.percentile_approx(F.col(lead_value), fractions,
                                            max(split.accuracy, 10 * most)).alias("__q")))
    # Keep every step-th quantile, so a key gets its own number of ranges.
    step = F.lit(most) / _ranges_for(F.col("count"), split)
    cuts = quantiles.join(hot, list(key)).select(
        *key, F.filter(F.col("__q"), lambda q, i: (i + 1) % step.cast("int") == 0).alias("__cuts"))
    ranged = df.join(cuts, list(key), "left")
    bucket = F.coalesce(F.size(F.filter(F.col("__cuts"), lambda c: c < F.col(lead_value))), F.lit(0))
    ranged = ranged.withColumn(BUCKET, F.when(F.col("__cuts").isNull(), F.lit(0)).otherwise(bucket))
    return ranged.drop("__cuts"), cuts.select(*key)


def with_neighbours(df: DataFrame, key: Sequence[str], order: Sequence[Column | str],
                    lead_value: str, values: Sequence[str],
                    split: HotKeySplit = DEFAULT_SPLIT, counted: DataFrame | None = None) -> DataFrame:
    """Add ``__seq`` (1-based position in key order), ``__has_prev``,
    ``__has_next`` and, for each of ``values``, ``__prev_<v>`` and ``__next_<v>``.

    ``counted`` is as in ``assign_ranges``.
    """
    ranged, hot_keys = assign_ranges(df, key, lead_value, split, counted)
    order_cols = _order_columns(order)
    w = Window.partitionBy(*key, BUCKET).orderBy(*order_cols)
    w_all = Window.partitionBy(*key, BUCKET)
    local = ranged.withColumn("__lrn", F.row_number().over(w)) \
                  .withColumn("__lcount", F.count(F.lit(1)).over(w_all))
    for v in values:
        local = local.withColumn(f"__lprev_{v}", F.lag(F.col(v)).over(w)) \
                     .withColumn(f"__lnext_{v}", F.lead(F.col(v)).over(w))

    if hot_keys is None:
        alone = (local.withColumn("__seq", F.col("__lrn"))
                      .withColumn("__has_prev", F.col("__lrn") > 1)
                      .withColumn("__has_next", F.col("__lrn") < F.col("__lcount")))
        for v in values:
            alone = alone.withColumnsRenamed({f"__lprev_{v}": f"__prev_{v}", f"__lnext_{v}": f"__next_{v}"})
        return alone.drop("__lrn", "__lcount", BUCKET)

    # Per-range summary of hot keys only: size, first and last row values.
    packed = F.struct(*[F.col(v).alias(v) for v in values]) if values else F.struct(F.lit(1).alias("_"))
    ordering = F.struct(*order_cols)
    summary = (ranged.join(hot_keys, list(key), "left_semi")
                     .groupBy(*key, BUCKET)
                     .agg(F.count(F.lit(1)).alias("__n"),
                          F.min_by(packed, ordering).alias("__first"),
                          F.max_by(packed, ordering).alias("__last")))
    ws = Window.partitionBy(*key).orderBy(BUCKET)
    summary = summary.select(
        *key, BUCKET,
        F.coalesce(F.sum("__n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         .alias("__offset"),
        F.lag("__last").over(ws).alias("__prev_range_last"),
        F.lead("__first").over(ws).alias("__next_range_first"))
    joined = local.join(summary, list(key) + [BUCKET], "left")
    first_in_range = F.col("__lrn") == 1
    last_in_range = F.col("__lrn") == F.col("__lcount")
    out = joined.withColumn("__seq", F.col("__lrn") + F.coalesce(F.col("__offset"), F.lit(0))) \
        .withColumn("__has_prev", ~first_in_range | F.col("__prev_range_last").isNotNull()) \
        .withColumn("__has_next", ~last_in_range | F.col("__next_range_first").isNotNull())
    for v in values:
        out = out.withColumn(f"__prev_{v}", F.when(first_in_range, F.col("__prev_range_last")[v])
                             .otherwise(F.col(f"__lprev_{v}")))
        out = out.withColumn(f"__next_{v}", F.when(last_in_range, F.col("__next_range_first")[v])
                             .otherwise(F.col(f"__lnext_{v}")))
    helper = ["__lrn", "__lcount", "__offset", "__prev_range_last", "__next_range_first", BUCKET]
    helper += [f"__lprev_{v}" for v in values] + [f"__lnext_{v}" for v in values]
    return out.drop(*helper)


def with_min_of_greater(df: DataFrame, key: Sequence[str], lead_value: str, value: str,
                        out: str, split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Add ``out``: the smallest ``value`` among rows of the same key whose
    ``lead_value`` is strictly greater (null when there is none).  Rows with a
    null ``lead_value`` neither receive nor contribute a value."""
    ranged, hot_keys = assign_ranges(df.filter(F.col(lead_value).isNotNull()), key, lead_value, split)
    w = (Window.partitionBy(*key, BUCKET).orderBy(F.col(lead_value).desc())
               .rangeBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("__local_min", F.min(F.col(value)).over(w))
    if hot_keys is None:
        return local.withColumnRenamed("__local_min", out).drop(BUCKET)
    summary = (ranged.join(hot_keys, list(key), "left_semi")
                     .groupBy(*key, BUCKET).agg(F.min(F.col(value)).alias("__range_min")))
    ws = Window.partitionBy(*key).orderBy(F.col(BUCKET).desc()) \
               .rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*key, BUCKET, F.min("__range_min").over(ws).alias("__higher_min"))
    joined = local.join(summary, list(key) + [BUCKET], "left")
    best = F.least(F.col("__local_min"), F.col("__higher_min"))
    return joined.withColumn(out, best).drop("__local_min", "__higher_min", BUCKET)


def with_last_known(df: DataFrame, key: Sequence[str], order: Sequence[Column | str], lead_value: str, value: str,
                    out: str, split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the key, up to and with the row, in key order.

    ``order`` starts with ``lead_value``. Rows without one come first.
    """
    ranged, hot_keys = assign_ranges(df, key, lead_value, split)
    order_cols = _order_columns(order)
    w = Window.partitionBy(*key, BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn(out, F.last(value, ignorenulls=True).over(w))
    if hot_keys is None:
        return local.drop(BUCKET)
    ordering = F.when(F.col(value).isNotNull(), F.struct(*order_cols))
    summary = (ranged.join(hot_keys, list(key), "left_semi").groupBy(*key, BUCKET)
                     .agg(F.max_by(F.col(value), ordering).alias("__range_last")))
    ws = Window.partitionBy(*key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*key, BUCKET, F.last("__range_last", ignorenulls=True).over(ws).alias("__earlier"))
    return (local.join(summary, list(key) + [BUCKET], "left").withColumn(out, F.coalesce(out, "__earlier"))
                 .drop("__earlier", BUCKET))
