"""Test report jobs against hand-calculated expected rows for a small synthetic school dataset."""

from datetime import UTC, date, datetime

import pytest

from classreel.jobs import JOBS
from tests.support import assert_same_rows, write_tables

ART = "arte"
HISTORY = "storia"
MIXED = "Interdisciplinare"
FIRST_WEEK = date(2026, 1, 5)
SECOND_WEEK = date(2026, 1, 12)


def make_january_timestamp(day, hour=12):
    return datetime(2026, 1, day, hour, tzinfo=UTC)


SCHOOL = {
    "talks": [
        ("1", "a", "Ada", "One", "u1"),
        ("2", "b", "Ada", None, "u2"),
        ("3", "c", "Bo", "Three", "u3"),
        ("4", "c", None, "Four", "u4"),
        (None, "n", "Cy", "Nobody", None),
    ],
    "talk_details": [
        ("1", " x\n\t y ", "1800", "p"),
        ("2", None, "2400", None),
        ("9", "orphan", "60", None),
    ],
    "talk_images": [("1", "i1"), ("1", "i2")],
    "talk_tags": [
        ("1", "paint"),
        ("1", "rome"),
        ("2", "paint"),
        ("2", "paint"),
        ("3", " Rome"),
        ("9", "rome"),
    ],
    "related_videos": [
        ("1", "b"),
        ("1", "b"),
        ("1", "c"),
        ("2", "a"),
        ("2", "b"),
        ("3", "A"),
        ("9", "b"),
    ],
    "taxonomy": [(0, HISTORY, "rome"), (1, ART, "paint")],
    "talk_ratings": [("1", 5.0, 100), ("2", 4.0, 1), ("4", 9.0, 1)],
    "classrooms": [
        (
            "c1",
            "3A",
            ["ann", "bob", "ann", None, ""],
            [
                ("T@x ", ART, "1", "2026-01-06"),
                ("t@x", HISTORY, "2", "2026-01-11"),
                (None, None, "1", "2026-01-13"),
                ("t@x", ART, "9", "2026-02-30"),
                None,
            ],
            ["3", "2", None, "3"],
            None,
        ),
        ("c2", None, ["bob", "cat"], None, None, None),
    ],
    "vote_log": [
        (1, "1", "ann", 4.0, make_january_timestamp(5)),
        (2, "1", "ann", 10.0, make_january_timestamp(6, hour=0)),
        (3, "1", "ann", 1.0, None),
        (4, "1", "BOB ", 8.0, make_january_timestamp(12)),
        (5, "1", "", 7.0, make_january_timestamp(11, hour=23)),
        (6, "2", "bob", 6.0, make_january_timestamp(12)),
        (7, "2", "zed", 9.0, make_january_timestamp(13)),
        (8, "2", "ann", 11.0, make_january_timestamp(13)),
    ],
    "write_requests": [
        (1, make_january_timestamp(5), "submit_rating", None, '{"id":1,"rating":10}'),
        (2, make_january_timestamp(5), "submit_rating", None, '{"id":"2","rating":5}'),
        (3, make_january_timestamp(5), "submit_rating", None, '{"id":"9","rating":5}'),
        (
            4,
            make_january_timestamp(5),
            "submit_rating",
            None,
            '{"id":"2","rating":4.5}',
        ),
        (5, None, "assign_video", None, "{"),
        (6, make_january_timestamp(5), "log_vote", None, "{}"),
    ],
    "read_requests": [
        (1, make_january_timestamp(6), "watch_next", "1"),
        (2, make_january_timestamp(6), "watch_next", "1"),
        (3, make_january_timestamp(6), "watch_next", ""),
        (4, make_january_timestamp(6), "watch_next", "2"),
        (5, None, "talk_stats", "9"),
        (6, None, "class_videos", "c1"),
        (7, None, "class_videos", "c2"),
        (8, None, "class_videos", "c1 "),
        (9, None, "class_talks", "c1"),
        (10, None, "class_talks", "c2"),
        (11, None, "class_talks", None),
    ],
}

# Talk 1 recommends 2, 4 and 3 in that order. Talk 2 recommends 1 and then itself.
EXPECTED_OUTPUTS = {
    "talks_with_details_and_images": [
        *(
            ("1", "a", "Ada", "One", "u1", "x y", "1800", "p", image, 2)
            for image in ("i1", "i2")
        ),
        ("2", "b", "Ada", None, "u2", None, "2400", None, None, 1),
        ("3", "c", "Bo", "Three", "u3", None, None, None, None, 1),
        ("4", "c", None, "Four", "u4", None, None, None, None, 1),
        (None, "n", "Cy", "Nobody", None, None, None, None, None, 1),
    ],
    "broken_related_links": [
        ("1", "b", 2, 1, "repeated"),
        ("1", "c", 1, 2, "ambiguous_slug"),
        ("2", "b", 1, 1, "self_link"),
        ("3", "A", 1, 0, "unknown_slug"),
        ("9", "b", 1, 1, "unknown_source"),
    ],
    "related_cards": [
        *((source, "2", None, "b", "u2", "Ada", None) for source in "1129"),
        ("1", "3", "Three", "c", "u3", "Bo", None),
        ("1", "4", "Four", "c", "u4", None, None),
        *(("2", "1", "One", "a", "u1", "Ada", image) for image in ("i1", "i2")),
    ],
    "speaker_profile": [("Ada", 2, 1, 7, 45 / 7), ("Bo", 1, 0, 0, None)],
    "tag_vocabulary": [
        ("paint", 2, [ART], "paint", 1, False),
        ("rome", 2, [HISTORY], "rome", 2, False),
        (" Rome", 1, [], "rome", 2, True),
    ],
    "recommendation_exposure": [
        ("1", 1, 1, 1, 1),
        ("2", 2, 2, 1, 3),
        ("3", 1, 1, 0, 2),
        ("4", 1, 1, 0, 2),
    ],
    "search_by_subject": [
        (HISTORY, "1", "One", 1),
        (ART, "1", "One", 2),
        (ART, "2", "Sconosciuto", 2),
        (MIXED, "3", "Three", 2),
        (MIXED, "4", "Four", 2),
    ],
    "class_video_ids": [
        (6, "c1", 200, "3A", list("1219")),
        (7, "c2", 200, None, []),
        (8, "c1 ", 404, None, None),
    ],
    "class_assigned_talks": [
        (9, "c1", 200, ["3", "2", None, "3"]),
        (10, "c2", 200, []),
        (11, None, 404, None),
    ],
    "request_outcomes_daily": [
        ("2026-01-05", "submit_rating", 200, 3, 0.75),
        ("2026-01-05", "submit_rating", 404, 1, 0.25),
        ("unknown", "assign_video", 500, 1, 1.0),
        ("2026-01-06", "watch_next", 200, 3, 0.75),
        ("2026-01-06", "watch_next", 400, 1, 0.25),
    ],
    "approx_hot_talks": [("1", 2, 4), ("2", 1, 4), ("9", 1, 4)],
    "rating_model_drift": [
        ("1", 1, 5.0, 510 / 101, 505 / 510, 1),
        ("2", 2, 4.5, 4.5, 1.0, 1),
    ],
    "subject_top_talks": [(ART, 1, "1", 5, 6.0), (HISTORY, 1, "1", 5, 6.0)],
    "one_vote_per_student": [("1", 5, 6.0, 2, 9.0), ("2", 2, 7.5, 2, 7.5)],
    "weekly_trending_talks": [
        (FIRST_WEEK, 1, "1", 3, 0, 3),
        (SECOND_WEEK, 1, "2", 2, 0, 2),
    ],
    "assigned_talk_counts": [("c1", "3A", 4, 3), ("c2", None, 0, 0)],
    "class_participation": [
        ("c1", "1", 2, 1, 3, 5.0, 0.5),
        ("c1", "2", 2, 1, 1, 6.0, 0.5),
        ("c1", "9", 2, 0, 0, None, 0.0),
    ],
    "student_pending_talks": [
        ("ann", 3, 1, ["2", "9"]),
        ("bob", 3, 1, ["1", "9"]),
        ("cat", 0, 0, []),
    ],
    "class_subject_coverage": [
        ("c1", ART, 2, 1.0),
        ("c1", HISTORY, 1, 0.5),
        ("c1", MIXED, 0, 0.0),
        *(("c2", subject, 0, None) for subject in (ART, HISTORY, MIXED)),
    ],
    "class_watch_next": [("c1", 1, "4", 1, 2)],
    "assignment_audit": [
        ("c1", 2, "2", False, False, True, False, False),
        ("c1", 3, "1", False, False, False, True, True),
        ("c1", 4, "9", True, True, False, False, False),
        ("c1", 5, None, True, False, False, False, True),
    ],
    "assignment_models_reconcile": [
        ("c1", 1, 2, 1, ["3", "2", "1", "9"]),
        ("c2", 0, 0, 0, []),
    ],
    "teacher_monthly_activity": [
        ("t@x", "2026-01", 2, 1, 2),
        ("t@x", "unknown", 1, 1, 1),
        ("Sconosciuto", "2026-01", 1, 1, 1),
    ],
    "class_weekly_workload": [
        ("c1", FIRST_WEEK, 2, 2, 70.0, True),
        ("c1", SECOND_WEEK, 1, 1, 30.0, False),
    ],
    "unmatched_voters": [("BOB ", 1, "bob", 2), ("zed", 1, None, 0)],
    "rating_at_assignment": [
        ("c1", 1, "1", date(2026, 1, 6), 1, 4.0),
        ("c1", 2, "2", date(2026, 1, 11), 0, None),
        ("c1", 3, "1", date(2026, 1, 13), 4, 7.25),
    ],
}


@pytest.fixture(scope="module")
def school_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("school"), **SCHOOL)


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_report_returns_expected_rows(spark, school_dir, name):
    assert_same_rows(JOBS[name](spark, school_dir), EXPECTED_OUTPUTS[name])
