"""Tests for physical plan properties that affect performance on large tables."""

import re
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from classreel.jobs import JOBS
from classreel.operators.catalog import build_catalog
from classreel.plans import catalog
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs, RequestBatch
from classreel.plans.recommendations import rank_watch_next
from tests.support import executed_plan


@pytest.fixture
def final_plan(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return lambda df: executed_plan(df).partition("== Initial Plan ==")[0]


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("latest_assignments", 0),
        ("assigned_talk_counts", 0),
        ("assignment_models_reconcile", 0),
        ("rating_summary", 1),
        ("running_log_rating", 1),
        ("student_voting_sessions", 1),
    ],
)
def test_simple_reports_shuffle_at_most_once(
    spark, small_dir, final_plan, name, expected
):
    assert count_shuffles(final_plan(JOBS[name](spark, small_dir))) == expected


@pytest.mark.parametrize(
    "name", ["watch_next_requests", "vote_receipts", "talk_document_lookup"]
)
def test_no_forced_broadcasts_cartesian_joins_or_python_udfs(
    spark, small_dir, final_plan, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow|Pandas",
        final_plan(JOBS[name](spark, small_dir)),
    )


def test_scan_pushes_down_route_filter_and_prunes_columns(spark, small_dir, final_plan):
    plan = final_plan(JOBS["rating_summary"](spark, small_dir))
    assert "EqualTo(route,rating_summary)" in plan
    assert "ReadSchema: struct<talk_id:string,rating:double>" in plan


def test_stored_catalog_read_avoids_shuffle_and_prunes_text_columns(
    spark, small_dir, tmp_path, final_plan
):
    catalog.catalog_build(spark, small_dir, str(tmp_path))
    inputs = Inputs(spark, small_dir, store_dir=str(tmp_path))
    subjects_plan = final_plan(inputs.subjects)
    candidates_plan = final_plan(inputs.candidates)
    assert count_shuffles(subjects_plan) == count_shuffles(candidates_plan) == 0
    assert "ReadSchema: struct<_id:string,subjects:array<string>>" in subjects_plan
    assert (
        "ReadSchema: struct<_id:string,related_videos_data:array<struct<id:string>>>"
        in candidates_plan
    )


def test_incremental_batch_skips_processed_requests_with_pushdown(
    spark, small_dir, tmp_path, final_plan
):
    table = Outputs(spark, str(tmp_path))["state"]
    requests_df = Inputs(spark, small_dir)["write_requests"]
    RequestBatch(table, requests_df, ["log_vote"]).commit(spark.range(1))
    last_seq = table.latest().properties["last_seq"]["log_vote"]
    plan = final_plan(RequestBatch(table, requests_df, ["log_vote"]).requests)
    assert f"EqualTo(route,log_vote), GreaterThan(seq,{last_seq})" in plan


def test_catalog_and_ranking_scan_each_large_export_once(spark, small_dir, final_plan):
    inputs = Inputs(spark, small_dir)
    catalog_plan = final_plan(build_catalog(inputs.exports, inputs.taxonomy))
    ranking_plan = final_plan(rank_watch_next(inputs))
    assert count_shuffles(catalog_plan) <= 13 and count_shuffles(ranking_plan) <= 9
    assert [
        catalog_plan.count(f"/{name}.parquet")
        for name in ("talk_tags", "related_videos", "talks")
    ] == [1, 1, 2]
    assert ranking_plan.count("/talks.parquet") == 1 and "title" not in ranking_plan


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("catalog_build", "catalog", "_id"),
        ("watch_next", "watch_next", "source_id"),
        ("class_home_feed", "class_home_feed", "class_id"),
    ],
)
def test_lookup_table_files_are_range_partitioned_by_key(
    spark, small_dir, tmp_path, configure, job, table, key
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    JOBS[job](spark, small_dir, str(tmp_path))
    files = Path(Outputs(spark, str(tmp_path))[table].latest().path).glob("*.parquet")
    keys_per_file = sorted(pq.read_table(file)[key].to_pylist() for file in files)
    assert len(keys_per_file) > 3 and all(
        max(lower) <= min(upper) for lower, upper in pairwise(keys_per_file)
    )
