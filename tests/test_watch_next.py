"""Tests for the watch-next ranking rules, using a dataset small enough to verify by hand."""

import pytest

from classreel.operators.watch_next import compute_overlap_scores
from classreel.plans.inputs import Inputs
from classreel.plans.recommendations import watch_next
from tests.support import assert_same_rows, write_tables

# Talk ID -> (tags, rating, related talk IDs)
TALKS = {
    "1": ("math ai history misc", 6.0, "2 2 3 4 5 6 7 8 9 ghost"),
    "2": ("math ai", 5.0, "2 1"),
    "3": ("statistics", 9.0, "ghost"),
    "4": ("math misc", 7.0, ""),
    "5": ("statistics", 7.0, ""),
    "6": ("logic logic", 7.0, ""),
    "7": ("misc AI", 10.0, "8 9"),
    "8": ("music", 9.9, ""),
    "9": ("", None, ""),
}
SUBJECTS = {
    "storia": "history",
    "tecnologia": "ai",
    "matematica": "math statistics logic",
    "musica": "music",
}


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path,
        talks=[(talk_id, f"t{talk_id}", None, None, None) for talk_id in TALKS],
        talk_tags=[
            (talk_id, tag)
            for talk_id, (tags, _, _) in TALKS.items()
            for tag in tags.split()
        ],
        talk_ratings=[
            (talk_id, rating, 1) for talk_id, (_, rating, _) in TALKS.items()
        ],
        related_videos=[
            (talk_id, f"t{related_id}")
            for talk_id, (_, _, links) in TALKS.items()
            for related_id in links.split()
        ],
        taxonomy=[
            (position, subject, tag)
            for position, (subject, tags) in enumerate(SUBJECTS.items())
            for tag in tags.split()
        ],
    )


def test_ranks_by_subject_match_then_rating_then_tag_match(spark, folder):
    reason_prefix = "Scelto perché affine a "
    community_reason = "Consigliato dalla community"
    assert_same_rows(
        watch_next(spark, folder).select(
            "source_id", "rank", "id", "subject_match", "rating", "tag_match", "reason"
        ),
        [
            ("1", 1, "2", 2, 5.0, 2, reason_prefix + "tecnologia"),
            ("1", 2, "3", 1, 9.0, 0, reason_prefix + "matematica"),
            ("1", 3, "4", 1, 7.0, 2, reason_prefix + "matematica"),
            ("1", 4, "5", 1, 7.0, 0, reason_prefix + "matematica"),
            ("1", 5, "6", 1, 7.0, 0, reason_prefix + "matematica"),
            ("1", 6, "7", 0, 10.0, 1, community_reason),
            ("2", 1, "1", 2, 6.0, 2, reason_prefix + "tecnologia"),
            ("2", 2, "2", 2, 5.0, 2, reason_prefix + "tecnologia"),
            ("7", 1, "9", 1, 0.0, 0, reason_prefix + "Interdisciplinare"),
            ("7", 2, "8", 0, 9.9, 0, community_reason),
        ],
    )


def test_list_length_is_configurable(spark, folder):
    top_ranked_df = watch_next(spark, folder, list_length=1)
    assert_same_rows(
        top_ranked_df.select("source_id", "id"), [("1", "2"), ("2", "1"), ("7", "9")]
    )


def test_overlap_scores_are_unchanged_for_talks_over_tag_limit(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    input_dfs = (inputs.candidates, inputs.subjects, inputs.tags)
    assert_same_rows(
        compute_overlap_scores(*input_dfs, max_carried_tags=3),
        compute_overlap_scores(*input_dfs),
    )
