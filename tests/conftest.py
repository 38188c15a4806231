"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from missionlake.operators import joins, keyed
from missionlake.runtime.session import get_session
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose time-zone-dependent results.

    Failed tasks are retried, as they would be on a cluster.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark):
    return write_tables(tmp_path_factory.mktemp("empty"))


def force_large_table_paths(monkeypatch):
    """Lower thresholds so a few dozen rows exercise the hot-key and large-table code paths."""
    monkeypatch.setattr(joins, "ROWS_PER_PART", 20)
    monkeypatch.setattr(keyed, "SMALL_TABLE_BYTES", 0)


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch):
    if request.param == "large":
        force_large_table_paths(monkeypatch)
