"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss, and gives the optimizer accurate sizes for join planning.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from classreel.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_shuffle_cleanup_lock = threading.Lock()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder with a name of its own under ``spark.checkpoint.dir``."""
    folder = (
        f"{checkpoint_root(spark).rstrip('/')}/classreel/{label}-{uuid.uuid4().hex}"
    )
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this block.

    A job's result may depend on these directories, so it must be written or consumed within the block.
    """
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            FileSystem(spark, folder).remove_folder(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _store(rows, scratch_folder(rows.sparkSession, label))


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``step`` and delete any intermediate scratch directories it creates."""
    path = scratch_folder(spark, label)
    with scratch_scope(spark):
        return _store(step(), path)


def materialize_and_measure(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return aggregate metrics collected in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_columns), label),
        observation.get,
    )


def release(*tables: DataFrame | None) -> None:
    """Delete tables returned by ``materialize``, which must not be read afterwards. Other arguments are ignored."""
    for table in tables:
        if table is not None and (folder := _materialized_folders.pop(table, None)):
            FileSystem(table.sparkSession, folder).remove_folder(folder)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, falling back to a directory in its warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    warehouse_dir = spark.conf.get(WAREHOUSE_SETTING, "file:spark-warehouse")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/checkpoints"


def _store(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[table] = path
    return table


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    with _shuffle_cleanup_lock:
        was_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        if was_unset:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
