"""Cuts lineage through the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, written to the folder that ``spark.checkpoint.dir`` names and read from there.

    Lost executors so cost no recomputation. A local session without that
    setting gets a temporary folder; a cluster must name a shared one.
    """
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return rows.checkpoint()
