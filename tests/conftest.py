"""Shared fixtures for the Spark session and input datasets."""

import os
from contextlib import redirect_stdout
from io import StringIO

import pyarrow.parquet as pq
import pytest

from classreel.operators import skew
from classreel.session import build_session
from classreel.sources import workspace
from classreel.sources.workspace import scratch_scope
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "classreel tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.crossJoin.enabled": "false",
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(autouse=True)
def tidy_scratch(spark):
    """Clean up intermediate tables after each test."""
    with scratch_scope(spark):
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def scratch_rows(configure, tmp_path):
    """Set an isolated checkpoint directory and return a function that reports the row count of each table in it."""
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path / "scratch")})

    def get_row_counts() -> dict[str, int]:
        table_dirs = (tmp_path / "scratch/classreel").iterdir()
        return {
            path.name: sum(
                pq.read_metadata(file).num_rows for file in path.rglob("*.parquet")
            )
            for path in table_dirs
        }

    return get_row_counts


@pytest.fixture
def working_tables(monkeypatch):
    """Record the physical plan and row count of every intermediate table materialized during a test."""
    recorded_tables = []
    original_store = workspace._store

    def store_and_record(rows, path):
        with redirect_stdout(StringIO()) as plan:
            rows.explain()
        table = original_store(rows, path)
        recorded_tables.append((plan.getvalue(), table.count()))
        return table

    monkeypatch.setattr(workspace, "_store", store_and_record)
    return recorded_tables


@pytest.fixture
def split_hot_keys(monkeypatch):
    """Remove the minimum row count for hot keys so that small tables exercise skew handling."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)


@pytest.fixture
def large_table_plans(configure, split_hot_keys):
    """Force large-table query plans by disabling automatic broadcast joins and splitting hot keys."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def samples():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "set TEST_DATA_DIR to the folder with the sample tables"
    )


@pytest.fixture(scope="session")
def small_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
