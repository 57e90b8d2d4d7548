"""Tests for state shared by streaming and batch jobs, and for point-in-time lookups against it."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from classreel.plans import (
    app_state,
    classrooms,
    lookups,
    ratings,
    recommendations,
    teaching,
    votes,
)
from classreel.plans.inputs import Inputs
from classreel.sources.keyed import KeyedTable
from classreel.streaming import classrooms as live_classrooms
from classreel.streaming import ratings as live_ratings
from classreel.streaming.app_state import stream_app_state
from classreel.streaming.feed import Feed
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    copy_with_first_half,
    read_tables,
    write_tables,
)
from tests.test_classrooms import replay_class_requests
from tests.test_streaming import run_stream_and_fail_before_commit

TALKS = [(talk_id, talk_id, None, None, None) for talk_id in "123"]
MAY = datetime(2026, 5, 1, tzinfo=UTC)


def make_rating_request(seq, talk_id, rating):
    return seq, None, "submit_rating", None, f'{{"id":{talk_id},"rating":{rating}}}'


def write_final_state(tables, base_dir):
    """Apply the write requests in ``tables``, write the resulting tables and return their directory."""
    before_dir = write_tables(base_dir / "before", **tables)
    appended_votes = [
        (-1, *row[1:4], None)
        for row in run_sql_definition(before_dir, "log_vote_append")
        if row[4] == 200
    ]
    updated_tables = {
        "talk_ratings": [
            row[:3] for row in run_sql_definition(before_dir, "submit_ratings")
        ],
        "vote_log": tables["vote_log"] + appended_votes,
        "classrooms": [row[:-1] for row in replay_class_requests(tables)],
    }
    return write_tables(base_dir / "after", **tables | updated_tables)


def expected_recommendation_ids(data_dir):
    ids_by_source = defaultdict(list)
    for source_id, _, talk_id, *_ in run_sql_definition(data_dir, "watch_next"):
        ids_by_source[source_id].append(talk_id)
    return ids_by_source


def test_stream_resumes_from_batch_state_and_recovers_from_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    partial_dir = copy_with_first_half(awkward_dir, "write_requests", tmp_path / "half")
    for job in (
        ratings.submit_ratings,
        votes.log_vote_append,
        classrooms.classroom_request_replay,
    ):
        job(spark, partial_dir, output_dir)
    run_stream_and_fail_before_commit(
        monkeypatch,
        "vote_totals",
        lambda: stream_app_state(spark, awkward_dir, output_dir),
    )
    result = stream_app_state(spark, awkward_dir, output_dir, Feed(batches=1))

    final_dir = write_final_state(read_tables(awkward_dir), tmp_path)
    recommended_ids = expected_recommendation_ids(final_dir)
    summaries = {
        row[0]: row[1:] for row in run_sql_definition(final_dir, "rating_summary")
    }
    talks = {
        key: (mean or 0.0, count or 0, recommended_ids[key])
        for key, mean, count in read_tables(final_dir)["talk_ratings"]
    }
    assignments = run_sql_definition(final_dir, "latest_assignments")
    assert_same_rows(
        result,
        [
            (*row, *talks.get(row[1], [None] * 3), *summaries.get(row[1], (0.0, 0)))
            for row in assignments
        ],
    )
    stored = Inputs(spark, awkward_dir, store_dir=output_dir).classrooms.select(
        "class_id", "assigned_talks"
    )
    assert_same_rows(
        stored, [(row[0], row[4]) for row in read_tables(final_dir)["classrooms"]]
    )


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_streamed_vote_updates_stored_rating_once_and_is_visible_to_readers(
    spark, tmp_path, monkeypatch, snapshot_every
):
    monkeypatch.setattr(
        app_state, "KeyedTable", partial(KeyedTable, snapshot_every=snapshot_every)
    )
    tables = {"talks": TALKS, "related_videos": [("3", "1"), ("3", "2")]}
    tables["talk_ratings"] = [("1", 5.0, 1), ("2", 7.0, 1)]
    requests = [
        make_rating_request(1, 1, 10),
        make_rating_request(2, 1, 10),
        make_rating_request(3, 1, 1),
    ]
    data_dir = write_tables(tmp_path / "store", **tables, write_requests=requests[:2])
    ratings.submit_ratings(spark, data_dir, data_dir)

    write_tables(tmp_path / "store", **tables, write_requests=requests)
    (tmp_path / "arrivals").mkdir()
    pq.write_table(
        pq.read_table(f"{data_dir}/write_requests.parquet")[1:],
        tmp_path / "arrivals/votes.parquet",
    )
    result = live_ratings.stream_submit_ratings(
        spark, data_dir, data_dir, Feed(arrivals_dir=str(tmp_path / "arrivals"))
    )
    assert_same_rows(result, [("1", 6.5, 4, 3)])
    assert_same_rows(
        recommendations.watch_next(spark, data_dir).select("rank", "id"),
        [(1, "2"), (2, "1")],
    )
    assert_same_rows(
        ratings.submit_ratings(spark, data_dir, data_dir).filter("talk_id = '1'"),
        [("1", 6.5, 4, 0)],
    )


def test_out_of_order_request_is_applied_on_arrival(spark, tmp_path):
    requests = [
        make_rating_request(5, 1, 6),
        make_rating_request(1, 1, 1),
        make_rating_request(3, 1, 1),
        make_rating_request(9, 1, 1),
    ]
    output_dir = str(tmp_path / "out")
    jobs = [
        ratings.submit_ratings,
        live_ratings.stream_submit_ratings,
        ratings.submit_ratings,
    ]
    for job, count, expected in zip(jobs, [1, 2, 4], [(6.0, 1), (3.5, 2), (2.3, 4)]):
        data_dir = write_tables(
            tmp_path / str(count), talks=TALKS[:1], write_requests=requests[:count]
        )
        assert_same_rows(
            job(spark, data_dir, output_dir).select("avg_rating", "num_votes"),
            [expected],
        )


def test_streamed_assignments_are_visible_in_class_and_not_reapplied(spark, tmp_path):
    bodies = [
        f'{{"class_name":"3A","prof_email":"p","video_id":{video_id}}}'
        for video_id in (7, 8)
    ]
    data_dir = write_tables(
        tmp_path,
        classrooms=[
            ("c1", "3A", None, None, None, None),
            ("c2", "4B", None, None, None, None),
        ],
        write_requests=[
            (seq, None, "assign_video", None, body) for seq, body in enumerate(bodies)
        ],
    )
    live_classrooms.stream_assign_videos(spark, data_dir, data_dir)
    assert_same_rows(
        teaching.latest_assignments(spark, data_dir).select("video_id", "list_pos"),
        [("7", 1), ("8", 2)],
    )
    rerun = classrooms.assign_videos(spark, data_dir, data_dir)
    assert_same_rows(
        rerun.select("assignments.video_id", "appended"), [(["7", "8"], 0), (None, 0)]
    )


def expected_responses(data_dir):
    """Return the expected (status, mean, count, ids, size) for each lookup in ``data_dir``, keyed by seq."""
    responses = {}
    summaries = {
        row[0]: row[1:] for row in run_sql_definition(data_dir, "rating_summary")
    }
    for seq, _, route, arg in read_tables(data_dir)["read_requests"]:
        if route in ("rating_summary", "talk_stats"):
            response = (
                (200, *summaries.get(arg, (0.0, 0)))
                if route == "rating_summary"
                else (404, None, None)
            )
            responses[seq] = (*response, None, None)
    responses |= {
        seq: (200, mean, count, None, None)
        for seq, _, count, mean in run_sql_definition(data_dir, "talk_stats_lookup")
    }
    for seq, _, status, _, cards in run_sql_definition(data_dir, "watch_next_requests"):
        responses[seq] = (
            status,
            None,
            None,
            cards and [card[0] for card in cards],
            None,
        )
    for seq, _, status, *_, items in run_sql_definition(
        data_dir, "class_video_ids"
    ) + run_sql_definition(data_dir, "class_assigned_talks"):
        responses[seq] = (
            status,
            None,
            None,
            None,
            None if items is None else len(items),
        )
    return responses


def test_replayed_lookups_return_point_in_time_state(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    tables = read_tables(awkward_dir)
    writes = [
        (row[0], MAY + timedelta(minutes=n), *row[2:])
        for n, row in enumerate(tables["write_requests"])
    ]
    for n, received_at in [(3, None), (5, MAY), (len(writes) - 2, MAY)]:
        writes[n] = (writes[n][0], received_at, *writes[n][2:])
    distinct_requests = {row[2:] for row in tables["read_requests"]}
    distinct_requests |= {
        (route, row[3]) for row in writes for route in ("class_videos", "class_talks")
    }
    read_times = {
        count: MAY + timedelta(minutes=count - 1)
        for count in (0, len(writes) // 3, 2 * len(writes) // 3)
    }

    reads, expected = [], []
    for count, read_time in (read_times | {len(writes): None}).items():
        snapshot_reads = [
            (len(reads) + n, read_time, *request)
            for n, request in enumerate(distinct_requests)
        ]
        snapshot = tables | {
            "write_requests": writes[:count],
            "read_requests": snapshot_reads,
        }
        responses = expected_responses(
            write_final_state(snapshot, tmp_path / str(count))
        )
        last_write = writes[count - 1][0] if count else None
        expected += [
            (seq, route, last_write, *responses[seq])
            for seq, _, route, _ in snapshot_reads
            if seq in responses
        ]
        reads += snapshot_reads
    data_dir = write_tables(
        tmp_path / "all", **tables | {"write_requests": writes, "read_requests": reads}
    )
    assert_same_rows(lookups.traffic_replay(spark, data_dir), expected)
