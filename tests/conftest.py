"""Shared fixtures: one local session and the folder of source tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from cdcweave.session import build_session
from cdcweave.sources.changes import INPUT_PARTITIONS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[4]", app_name="cdcweave-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch,
                                   INPUT_PARTITIONS: "4",       # the test tables are one row group each
                                   "spark.sql.adaptive.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's checkpoint root."""
    from cdcweave.session import work_dir
    return work_dir(spark, "test")
