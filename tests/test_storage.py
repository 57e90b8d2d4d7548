"""Tests that stored tables stay consistent across failures, reruns and replayed batches."""

import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from classreel.plans.outputs import ConcurrentWriteError, RequestBatch
from classreel.session import run_concurrently
from classreel.sources import bucketed, workspace
from classreel.sources.keyed import KeyedTable
from classreel.sources.versioned import VersionedTable
from tests.support import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"))


def test_new_version_supersedes_its_source_version(spark, table):
    table.write(spark.range(2))
    table.write(table.read().selectExpr("id + 10 AS id"), properties={"last_seq": 7})
    assert_same_rows(table.read(), [(10,), (11,)])
    assert_same_rows(table.read(0), [(0,), (1,)])
    assert table.latest().properties == {"last_seq": 7}


def test_failed_write_keeps_previous_version_current(spark, table):
    table.write(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(table.read(), [(0,)])


def test_rewriting_a_version_number_overwrites_its_rows(spark, table):
    for version, start in [(0, 0), (1, 5), (1, 7)]:
        table.write(spark.range(start, start + 1), number=version)
    assert_same_rows(table.read_all(), [(0,), (7,)])


def test_read_raises_when_table_has_no_versions(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upsert_keeps_latest_row_per_key_across_snapshots_and_replays(spark, table):
    keyed_table = KeyedTable(
        table, ["id"], spark.range(4).withColumn("batch", lit(-1)), snapshot_every=3
    )
    expected = dict.fromkeys(range(4), -1)
    for batch_id in [0, 1, 1, 2, 2, 3, 4]:
        keyed_table.upsert(
            spark.range(batch_id + 1, batch_id + 3).withColumn("batch", lit(batch_id)),
            batch_id,
        )
        expected |= {batch_id + 1: batch_id, batch_id + 2: batch_id}
        assert_same_rows(keyed_table.read(), list(expected.items()))
    assert_same_rows(keyed_table.read(before=1), [(0, -1), (1, 0), (2, 0), (3, -1)])
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 3


def test_deleted_key_stays_deleted_until_reinserted(spark, table):
    def make_ids_df(*bounds):
        return spark.range(*bounds).select("id")

    keyed_table = KeyedTable(table, ["id"], snapshot_every=4)
    keyed_table.replace(make_ids_df(4), 0)
    keyed_table.upsert(make_ids_df(4, 6), 1, removed=make_ids_df(2))
    keyed_table.upsert(make_ids_df(1), 2, removed=make_ids_df(5, 6))
    assert_same_rows(keyed_table.read(), [(0,), (2,), (3,), (4,)])
    assert_same_rows(
        keyed_table.upsert(make_ids_df(0), 3, removed=make_ids_df(3)), [(3,), (4,)]
    )


def test_key_lookup_prunes_buckets_and_reads_few_segments(spark, table, monkeypatch):
    monkeypatch.setattr(bucketed, "BUCKET_ROWS", 50)
    monkeypatch.setattr(bucketed, "MAX_PIECES", 2)
    log = bucketed.BucketedLog(table, "id")
    for batch_id, size in [(0, 1_000), (1, 10), (2, 10), (2, 10), (3, 10)]:
        log.append(spark.range(size).withColumn("batch", lit(batch_id)), batch_id)
    buckets_df = log.buckets_of(spark.range(7, 8))
    assert_same_rows(
        buckets_df.filter("id = 7"), [(7, batch_id) for batch_id in range(4)]
    )
    assert (
        buckets_df.count() < 100
        and len({Path(file).parent for file in buckets_df.inputFiles()}) == 2
    )


def test_batch_commit_fails_after_concurrent_write(spark, table):
    requests_df = spark.createDataFrame([(1, "a"), (2, "b")], ["seq", "route"])
    stale_batch = RequestBatch(table, requests_df, ["a"])
    concurrent_batch = RequestBatch(table, requests_df, ["b"])
    concurrent_batch.commit(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_batch.commit(spark.range(2))
    assert table.latest().properties["last_seq"] == {"b": 2}


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(
            urlparse(workspace.materialize(spark.range(1), "test").inputFiles()[0]).path
        )

    outer_file = create_scratch_file()
    with pytest.raises(ZeroDivisionError), workspace.scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
        run_concurrently(spark, lambda: 1 / 0)
    assert outer_file.exists()
    assert not any(file.parent.exists() for file in scoped_files)


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = threading.Barrier(2, timeout=30)

    def append_to_label(suffix):
        sc.setLocalProperty("test.label", sc.getLocalProperty("test.label") + suffix)
        write_barrier.wait()
        return sc.getLocalProperty("test.label")

    sc.setLocalProperty("test.label", "job")
    assert run_concurrently(
        spark, lambda: append_to_label(" a"), lambda: append_to_label(" b")
    ) == ["job a", "job b"]


def test_release_deletes_only_materialized_scratch_tables(spark, table, scratch_rows):
    stored_df = table.write(spark.range(2))
    scratch_df = workspace.materialize(spark.range(3), "numbers")
    workspace.release(stored_df, scratch_df.select("id"), None)
    assert stored_df.count() == 2 and list(scratch_rows().values()) == [3]
    workspace.release(scratch_df)
    assert not scratch_rows()


def make_stub_session(master, checkpoint_dir, warehouse="file:/warehouse"):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {
        workspace.CHECKPOINT_SETTING: checkpoint_dir,
        workspace.WAREHOUSE_SETTING: warehouse,
    }
    return SimpleNamespace(sparkContext=sc, conf=conf)


@pytest.mark.parametrize(
    ("master", "warehouse"),
    [("yarn", "hdfs:///warehouse"), ("local[2]", "file:/warehouse")],
)
def test_checkpoint_root_defaults_to_warehouse(master, warehouse):
    assert (
        workspace.checkpoint_root(make_stub_session(master, None, warehouse))
        == f"{warehouse}/checkpoints"
    )


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    assert (
        workspace.checkpoint_root(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert workspace.scratch_folder(spark, "x").startswith(
        workspace.checkpoint_root(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.scratch_folder(make_stub_session(master, None), "x")


def test_materialize_step_cleans_up_intermediate_tables(spark, scratch_rows):
    def run_step():
        return workspace.materialize(spark.range(5), "working-table").filter("id < 2")

    assert_same_rows(
        workspace.materialize_step(spark, run_step, "result"), [(0,), (1,)]
    )
    assert list(scratch_rows().values()) == [2]


def test_column_names_can_contain_dots_and_backticks(spark, table):
    stored_df = table.write(spark.createDataFrame([(1, 2)], ["meta.url", "a`b"]))
    assert stored_df.first().asDict() == {"meta.url": 1, "a`b": 2}
