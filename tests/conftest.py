"""Shared fixtures: one local Spark session, the data folders and small written tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerloom.session import build_session
from ledgerloom.sources.schemas import ALL_TABLES, SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerloom-tests", master="local[8]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write small tables (lists of tuples in declared column order) to a fresh folder.

    Tables not given are written empty, so every job finds all its inputs.
    """
    def build(tables: dict[str, list[tuple]], empty_missing: bool = True) -> str:
        folder = str(tmp_path / f"tables-{len(os.listdir(tmp_path))}")
        names = ALL_TABLES if empty_missing else tables.keys()
        for name in names:
            rows = tables.get(name, [])
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
                os.path.join(folder, f"{name}.parquet"))
        return folder
    return build
