"""Streams end in the state of their batch forms, wherever batches are cut and whenever they are stopped."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from classreel.sources.versioned import VersionedTable
from classreel.streaming import catalog, classrooms, ratings, votes
from classreel.streaming.feed import Feed
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_csv_exports,
    copy_with_first_half,
    read_tables,
    write_tables,
)

# Each stream with the table that it reads and one that it writes in every batch.
STREAMS = [
    (ratings.stream_submit_ratings, "write_requests", "talk_ratings"),
    (ratings.stream_watch_next_refresh, "write_requests", "live_watch_next"),
    (votes.stream_rating_summary, "vote_log", "rating_summary"),
    (votes.stream_subject_daily_votes, "vote_log", "subject_daily_votes"),
    (classrooms.stream_assign_videos, "write_requests", "assignment_log"),
    (classrooms.stream_assign_if_absent, "write_requests", "new_assigned_talks"),
]


def run_stream_and_fail_before_commit(monkeypatch, table_name, run):
    """Run a stream until it has stored a batch's result, and stop it before it can note the batch as done."""
    write = VersionedTable.write

    def write_then_stop(table, *arguments, **options):
        stored = write(table, *arguments, **options)
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped for the test")
        return stored

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(VersionedTable, "write", write_then_stop)
        run()


@pytest.mark.parametrize(("job", "source", "target"), STREAMS)
def test_a_stopped_stream_loses_and_repeats_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job, source, target
):
    output = str(tmp_path / "out")
    job(
        spark,
        copy_with_first_half(awkward_dir, source, tmp_path / "half"),
        output,
        Feed(batches=1),
    )
    run_stream_and_fail_before_commit(
        monkeypatch, target, lambda: job(spark, awkward_dir, output, Feed(batches=4))
    )
    for _ in range(2):
        assert_same_rows(
            job(spark, awkward_dir, output, Feed(batches=1)),
            run_sql_definition(awkward_dir, job.__name__),
        )
    assert (
        len(
            list(
                (tmp_path / "out" / job.__name__ / "checkpoint/commits").glob("[0-9]*")
            )
        )
        == 3
    )


@pytest.mark.parametrize(("job", "source"), [stream[:2] for stream in STREAMS[2:]])
def test_rows_that_turn_up_behind_higher_numbers_are_taken_in(
    spark, awkward_dir, tmp_path, job, source
):
    output = tmp_path / "out"
    job(
        spark,
        write_downsampled_tables(awkward_dir, source, tmp_path / "some"),
        str(output),
        Feed(batches=1),
    )
    assert_same_rows(
        job(spark, awkward_dir, str(output), Feed(batches=1)),
        run_sql_definition(awkward_dir, job.__name__),
    )
    assert not list((output / job.__name__).glob("*box*/*"))


@pytest.mark.parametrize(
    "job", [votes.stream_rating_summary, votes.stream_subject_daily_votes]
)
def test_a_backlog_of_votes_takes_one_query_with_several_batches(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    queries, start = [], DataStreamWriter.start

    def start_and_note(writer):
        queries.append(start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_note)
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path), Feed(batches=3)),
        run_sql_definition(awkward_dir, job.__name__),
    )
    assert [query.lastProgress.batchId for query in queries] == [2]


def write_downsampled_tables(folder, name, target):
    tables = read_tables(folder)
    return write_tables(target, **tables | {name: tables[name][::-2]})


def test_a_restarted_stream_of_lists_follows_a_changed_catalog(spark, tmp_path):
    talks = [(talk_id, talk_id, None, None, None) for talk_id in "123"]
    sent = [(seq, None, "submit_rating", None, '{"id":1,"rating":9}') for seq in (1, 2)]
    for count, links in [(1, [("1", "2"), ("1", "3")]), (2, [("1", "3"), ("2", "3")])]:
        folder = write_tables(
            tmp_path / str(count),
            talks=talks,
            related_videos=links,
            write_requests=sent[:count],
        )
        lists = ratings.stream_watch_next_refresh(spark, folder, str(tmp_path / "out"))
        assert_same_rows(lists.select("source_id", "id"), links)


def test_files_are_streamed_where_they_arrive(spark, awkward_dir, empty_dir, tmp_path):
    log = pq.read_table(f"{awkward_dir}/vote_log.parquet")
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    for days_old, part in [(0, log[:300]), (30, log[300:])]:
        pq.write_table(part, arrivals / f"{days_old}.parquet")
        os.utime(
            arrivals / f"{days_old}.parquet", (time.time() - days_old * 86_400,) * 2
        )
        summary = votes.stream_rating_summary(
            spark, empty_dir, str(tmp_path / "out"), Feed(arrivals_dir=str(arrivals))
        )
    assert_same_rows(summary, run_sql_definition(awkward_dir, "stream_rating_summary"))


def test_a_stream_with_an_interval_runs_until_it_is_stopped(
    spark, awkward_dir, empty_dir, tmp_path
):
    arrivals = tmp_path / "arrivals"
    output = str(tmp_path / "out")
    arrivals.mkdir()
    pq.write_table(
        pq.read_table(f"{awkward_dir}/vote_log.parquet"), tmp_path / "votes.parquet"
    )
    feed = Feed(arrivals_dir=str(arrivals), interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        job = pool.submit(votes.stream_rating_summary, spark, empty_dir, output, feed)
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        for stream in spark.streams.active:
            stream.processAllAvailable()
            (tmp_path / "votes.parquet").rename(arrivals / "votes.parquet")
            # The first wait may end with a look into the folder that began before the file was there.
            stream.processAllAvailable()
            stream.processAllAvailable()
            stream.stop()
    assert_same_rows(
        job.result(), run_sql_definition(awkward_dir, "stream_rating_summary")
    )


def build_expected_catalog_from_files(folder, scratch):
    return run_sql_definition(
        write_tables(scratch, **read_csv_exports(folder)), "catalog_build"
    )
