"""Tombstones: retract value positions that a record's newer version lacks.

For every change but a record's first (in commit order, one row per change),
emit one row per position the previous change had and this one does not.
The previous change comes from a skew-safe ordered scan, so a hot record's
history is still processed by many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcweave.operators.explode import positions
from cdcweave.operators.history import CHANGE_ORDER_COLUMNS
from cdcweave.operators.ordered import DEFAULT_SPLIT, HotKeySplit, with_neighbours

POSITIONS = "POSITIONS"


def with_positions(decoded: DataFrame, record: str, vm_names: Sequence[str],
                   vs_names: Sequence[str]) -> DataFrame:
    """Add the change's positions; a change without cells has only (1, 1)."""
    return decoded.withColumn(POSITIONS, positions(F.col(record), vm_names, vs_names))


def tombstone_positions(changes: DataFrame, key: str = "RECID",
                        split: HotKeySplit = DEFAULT_SPLIT, counted: DataFrame | None = None) -> DataFrame:
    """RECID, POS, COMMIT_SCN of the newer change and each retracted V_M, V_S.

    ``changes`` holds one row per change with RECID, POS, COMMIT_SCN,
    COMMIT_TS and POSITIONS.  ``counted`` is as in ``assign_ranges``.
    """
    base = changes.select(key, "POS", "COMMIT_SCN", "COMMIT_TS", POSITIONS)
    scanned = with_neighbours(base, [key], list(CHANGE_ORDER_COLUMNS), "COMMIT_SCN",
                              [POSITIONS], split, counted)
    dropped = F.array_except(F.col(f"__prev_{POSITIONS}"), F.col(POSITIONS))
    return (scanned.filter(F.col("__has_prev"))
                   .select(key, "POS", "COMMIT_SCN", F.inline(dropped)))
