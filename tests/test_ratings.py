"""Tests for the two rating models and the jobs that persist them."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from classreel.operators import running_mean, skew, vote_reports
from classreel.plans import ratings, votes
from classreel.plans.app_state import AppState
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs, RequestBatch
from classreel.sources import schemas
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    copy_with_first_half,
    read_tables,
    to_sorted_tuples,
    write_tables,
)

NOON = datetime(2026, 5, 1, 12, tzinfo=UTC)


def make_ratings_and_votes_dfs(spark, rating_rows, vote_rows):
    rows = [
        (seq, talk_id, float(rating)) for seq, (talk_id, rating) in enumerate(vote_rows)
    ]
    return (
        spark.createDataFrame(rating_rows, schemas.TABLES["talk_ratings"]),
        spark.createDataFrame(rows[::-1], "seq bigint, talk_id string, rating double"),
    )


def test_running_mean_is_order_dependent_and_can_freeze(spark):
    votes_by_talk = {
        "up": [1, 1, 1, 6],
        "down": [6, 1, 1, 1],
        "unvoted": [4],
        "frozen": [10] * 1000,
    }
    vote_rows = [
        (talk_id, rating)
        for talk_id, values in votes_by_talk.items()
        for rating in values
    ]
    result_df = running_mean.apply_votes(
        *make_ratings_and_votes_dfs(
            spark, [("unvoted", 9.3, 0), ("frozen", 5.0, 100)], vote_rows
        )
    )
    assert_same_rows(
        result_df.select("talk_id", "avg_rating", "num_votes"),
        [("up", 2.2, 4), ("down", 2.3, 4), ("unvoted", 4.0, 1), ("frozen", 5.0, 1100)],
    )


@pytest.mark.parametrize("means", [[None, 1.0, 5.55, 10.0], [-400.0, 5.0, 3000.0]])
def test_counting_votes_after_mean_freezes_matches_sequential_updates(
    spark, split_hot_keys, monkeypatch, means
):
    """Each series votes at one extreme while the rounded mean can still change, then switches to the other."""
    monkeypatch.setattr(running_mean, "STRETCHES_PER_PASS", 8)
    rng, rating_rows, vote_rows = random.Random(0), [], []
    for mean in means:
        for count in [0, 30, 175]:
            for early_rating, late_rating in [
                (1, 10),
                (10, 1),
                (rng.randint(10, 100) / 10, 5.5),
            ]:
                rating_rows.append((str(len(rating_rows)), mean, count))
                vote_rows += [
                    (rating_rows[-1][0], rating)
                    for rating in [early_rating] * max(0, 172 - count)
                    + [late_rating] * 300
                ]
    vote_rows += [
        (rating_rows[-1][0], rng.randint(1, 10)) for _ in range(len(vote_rows) // 2)
    ]

    state = {talk_id: (mean or 0.0, count) for talk_id, mean, count in rating_rows}
    expected_receipts = []
    for seq, (talk_id, rating) in enumerate(vote_rows):
        mean, count = state[talk_id]
        state[talk_id] = (round((mean * count + rating) / (count + 1), 1), count + 1)
        expected_receipts.append((seq, talk_id, mean, *state[talk_id]))

    input_dfs = make_ratings_and_votes_dfs(spark, rating_rows, vote_rows)
    assert to_sorted_tuples(running_mean.vote_receipts(*input_dfs)) == expected_receipts
    assert {
        row[0]: row[1:3]
        for row in to_sorted_tuples(running_mean.apply_votes(*input_dfs))
    } == state
    count_at_last_change = {
        talk_id: total
        for _, talk_id, old_mean, new_mean, total in expected_receipts
        if old_mean != new_mean
    }
    expected_frozen_votes = [
        (talk_id, state[talk_id][1] - count_at_last_change.get(talk_id, count))
        for talk_id, _, count in rating_rows
    ]
    assert_same_rows(
        running_mean.compute_rating_drift(*input_dfs).select("talk_id", "frozen_votes"),
        expected_frozen_votes,
    )


def test_out_of_range_mean_does_not_materialize_votes_for_other_talks(
    spark, scratch_rows
):
    input_dfs = make_ratings_and_votes_dfs(
        spark, [("orphan", 1e9, 3), ("hot", 5.0, 100)], [("hot", 10)] * 5_000
    )
    assert_same_rows(
        running_mean.apply_votes(*input_dfs), [("hot", 5.0, 5_100, 5_000, 4_999)]
    )
    assert sum(scratch_rows().values()) == 1


def test_ratings_resume_from_stored_version_and_apply_votes_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    outputs = Outputs(spark, str(tmp_path / "out"))
    ratings.submit_ratings(
        spark,
        copy_with_first_half(awkward_dir, "write_requests", tmp_path / "half"),
        outputs.folder,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RequestBatch, "commit", lambda *_: 1 / 0)
        ratings.submit_ratings(spark, awkward_dir, outputs.folder)
    for _ in range(2):
        result_df = ratings.submit_ratings(spark, awkward_dir, outputs.folder)
        assert_same_rows(
            result_df.drop("votes_applied"),
            [row[:3] for row in run_sql_definition(awkward_dir, "submit_ratings")],
        )

    request_dfs = [
        version.read(spark) for version in outputs["rating_requests"].history()
    ]
    assert_same_rows(
        request_dfs[0]
        .union(request_dfs[1])
        .filter("outcome = 'rejected'")
        .select("seq", "talk_id", "rating", "status", "error"),
        [
            row
            for row in run_sql_definition(awkward_dir, "vote_request_validation")
            if row[3] != 200
        ],
    )


def test_retry_impact_matches_submitting_deduplicated_requests(
    spark, tables_dir, tmp_path
):
    tables = read_tables(tables_dir)
    seen = set()
    deduplicated_requests = []
    accepted = {
        row[0]: row[1:3]
        for row in run_sql_definition(tables_dir, "vote_request_validation")
        if row[3] == 200
    }
    for seq, received_at, *rest in tables["write_requests"]:
        if seq in accepted and (
            received_at is None or (received_at, accepted[seq]) not in seen
        ):
            seen.add((received_at, accepted[seq]))
            deduplicated_requests.append((seq, received_at, *rest))
    baseline_ratings = run_sql_definition(
        write_tables(tmp_path, **tables | {"write_requests": deduplicated_requests}),
        "submit_ratings",
    )
    expected = [
        (talk_id, applied_count, applied_count - baseline_count, mean, baseline_mean)
        for (talk_id, mean, _, applied_count), (
            _,
            baseline_mean,
            _,
            baseline_count,
        ) in zip(run_sql_definition(tables_dir, "submit_ratings"), baseline_ratings)
        if applied_count > baseline_count
    ]
    assert expected
    assert_same_rows(ratings.rating_retry_impact(spark, tables_dir), expected)


@pytest.mark.parametrize(
    "job", [votes.running_log_rating, votes.log_vote_append, ratings.vote_receipts]
)
def test_hot_key_splitting_preserves_running_aggregates(
    spark, awkward_dir, split_hot_keys, job
):
    assert_same_rows(
        job(spark, awkward_dir), run_sql_definition(awkward_dir, job.__name__)
    )


def test_vote_log_appends_each_accepted_vote_exactly_once(spark, tmp_path):
    log_rows = [(50, "1", "a", 7.0, NOON)]
    output_dir = str(tmp_path / "out")
    bodies = [
        (NOON, '{"talk_id":"1","rating":7.5}'),
        (NOON, '{"talk_id":"1"}'),
        (None, '{"talk_id":1,"rating":10}'),
    ]
    request_rows = [
        (seq, received_at, "log_vote", None, body)
        for seq, (received_at, body) in enumerate(bodies)
    ]
    started_at = datetime.now(UTC)
    for run, count in enumerate([2, 2, 3, 3]):
        input_dir = write_tables(
            tmp_path / str(run), vote_log=log_rows, write_requests=request_rows[:count]
        )
        responses_df = votes.log_vote_append(spark, input_dir, output_dir).select(
            "status", "avg_rating", "total_votes"
        )
        assert_same_rows(
            responses_df,
            [(200, 7.3, 2), (400, None, None)] if count == 2 else [(200, 8.2, 3)],
        )
    *earlier_rows, last_row = to_sorted_tuples(
        Inputs(spark, input_dir, store_dir=output_dir).vote_log
    )
    assert earlier_rows == [*log_rows, (51, "1", None, 7.5, NOON)]
    assert last_row[:4] == (52, "1", None, 10.0) and last_row[4] >= started_at


def test_incremental_vote_batch_avoids_full_log_scan(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, vote_log=[(50, "1", "a", 7.0, NOON), (60, None, "a", 7.0, NOON)]
    )
    state = AppState(Inputs(spark, data_dir), Outputs(spark, data_dir))
    for seq, expected in [(1, (8.0, 2)), (2, (8.3, 3)), (3, (8.5, 4))]:
        request_rows = [(seq, NOON, "log_vote", None, '{"talk_id":1,"rating":9}')]
        state.log_votes(
            spark.createDataFrame(request_rows, schemas.TABLES["write_requests"])
        )
        responses_df = Outputs(spark, data_dir)["log_vote_answers"].read()
        assert_same_rows(responses_df.select("avg_rating", "total_votes"), [expected])
        monkeypatch.setattr(
            Inputs, "log_with", lambda *_: pytest.fail("the whole log was opened")
        )
    assert_same_rows(
        Outputs(spark, data_dir)["vote_log"].read_all().select("seq"),
        [(61,), (62,), (63,)],
    )


def test_sessionization_is_consistent_for_regular_and_hot_keys(
    spark, awkward_dir, monkeypatch
):
    vote_counts = sorted(
        Counter(
            row[2]
            for row in run_sql_definition(awkward_dir, "valid_votes")
            if row[2] and row[4]
        ).values()
    )
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", vote_counts[len(vote_counts) // 2])
    assert_same_rows(
        votes.student_voting_sessions(spark, awkward_dir),
        run_sql_definition(awkward_dir, "student_voting_sessions"),
    )


def test_archive_day_partition_can_be_read_directly(spark, tmp_path):
    vote = ("1", None, 7.0, NOON)
    log_rows = [
        (1, *vote),
        (2, *vote),
        (3, "1", "a", 7.0, NOON + timedelta(days=1)),
        (4, "1", "a", 0.0, NOON),
    ]
    input_dir = write_tables(tmp_path / "in", vote_log=log_rows)
    outputs = Outputs(spark, str(tmp_path / "out"))
    for _ in range(2):
        votes.vote_log_archive(spark, input_dir, outputs.folder)
    assert_same_rows(
        spark.read.parquet(
            f"{outputs['vote_archive'].latest().path}/vote_day=2026-05-01"
        ),
        [log_rows[0]],
    )
    assert_same_rows(
        votes.vote_archive(outputs).read(),
        [(*log_rows[0], "2026-05-01"), (*log_rows[2], "2026-05-02")],
    )
    assert_same_rows(
        outputs["votes_set_aside"].read().select("seq", "reason"),
        [(2, "double"), (4, "invalid")],
    )


def test_incremental_archive_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    day1_vote, day2_vote, day3_vote = (
        ("1", "a", 7.0, NOON + timedelta(days=days)) for days in range(3)
    )
    vote_rows = [
        day1_vote,
        day2_vote,
        day2_vote,
        ("1", "a", 7.0, None),
        day3_vote,
        day1_vote,
        ("2", "b", 5.0, NOON),
    ]
    outputs = Outputs(spark, str(tmp_path / "out"))
    for count in (4, 7):
        input_dir = write_tables(
            tmp_path / str(count),
            vote_log=[(seq, *row) for seq, row in enumerate(vote_rows[:count])],
        )
        assert_same_rows(
            votes.vote_log_archive(spark, input_dir, outputs.folder),
            run_sql_definition(input_dir, "vote_log_archive"),
        )
    assert_same_rows(outputs["vote_archive"].read().select("seq"), [(0,), (4,), (6,)])
    assert_same_rows(
        votes.vote_archive(outputs).read().select("seq"), [(0,), (1,), (4,), (6,)]
    )
    assert_same_rows(
        outputs["votes_set_aside"].read().select("seq"), [(2,), (3,), (5,)]
    )


def test_small_audiences_are_counted_exactly(spark, tables_dir):
    subjects_by_talk = {
        row[0]: row[1] for row in run_sql_definition(tables_dir, "talk_subjects")
    }
    students_by_group = defaultdict(list)
    for _, talk_id, student_id, _, _, day in run_sql_definition(
        tables_dir, "valid_votes"
    ):
        for subject in subjects_by_talk.get(talk_id, []) if student_id and day else []:
            students_by_group[subject, "(all)"].append(student_id)
            students_by_group[subject, f"{day:%Y-%m}"].append(student_id)
    expected = [
        (*key, len(students), len(set(students)))
        for key, students in students_by_group.items()
    ]
    assert_same_rows(votes.approx_subject_audience(spark, tables_dir), expected)


def test_large_audience_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    columns = [
        "string(id % 2) AS talk_id",
        "string(id) AS student_id",
        "timestamp_seconds(0) AS voted_at",
    ]
    votes_df = spark.range(200_000).selectExpr(columns)
    subjects_df = spark.createDataFrame(
        [("0", ["maths"]), ("1", ["maths"])], ["talk_id", "subjects"]
    )
    estimates = {
        row.students
        for df in (votes_df.coalesce(1), votes_df.union(votes_df).repartition(5))
        for row in vote_reports.estimate_subject_audience(df, subjects_df).collect()
    }
    assert list(estimates) == [pytest.approx(200_000, rel=0.03)]


def test_suspicious_voters_flags_only_injected_abuse(spark, tmp_path):
    rng, hour = random.Random(0), timedelta(hours=1)
    vote_rows = [
        (str(i), f"s{n}", rng.randint(4, 7), NOON + i * hour)
        for n in range(60)
        for i in range(6)
    ]
    vote_rows += [
        (str(i), "fast", 4 + i % 3, NOON + timedelta(seconds=i)) for i in range(9)
    ]
    vote_rows += [(str(i), "shared", 4 + i % 3, NOON + i * hour) for i in range(90)]
    vote_rows += [(str(i), "monotone", 5, None) for i in range(25)]
    vote_rows += [
        (*biased_vote, NOON + i * hour)
        for biased_vote in [("1", "fan", 10), ("2", "foe", 1)]
        for i in range(8)
    ]
    vote_rows += [("3", "retrying", 10, NOON)] * 30 + [
        ("4", "agreeing", 5 + i % 2, NOON + i * hour) for i in range(8)
    ]
    input_dir = write_tables(
        tmp_path,
        vote_log=[(seq, *vote) for seq, vote in enumerate(vote_rows)],
        classrooms=[("c1", "3A", ["fan", "s1"], None, None, None)],
    )
    assert_same_rows(
        votes.suspicious_voters(spark, input_dir).select(
            "student_id", "reasons", "pushed_talk_id", "is_enrolled"
        ),
        [
            ("fast", ["burst"], None, False),
            ("shared", ["volume"], None, False),
            ("monotone", ["same_rating"], None, False),
            ("fan", ["pushing"], "1", True),
            ("foe", ["pushing"], "2", False),
        ],
    )
