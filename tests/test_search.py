"""Tests for suggestions on zero-result searches. The typos are synthetic."""

from collections import Counter
from functools import cache

from classreel.plans import lookups
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_tables,
    write_tables,
)

FULL_WIDTH_DIGITS_TO_ASCII = {0xFF10 + digit: str(digit) for digit in range(10)}


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b[1:]) + (a[0] != b[0]), edits(a[1:], b) + 1, edits(a, b[1:]) + 1
    )


def test_suggests_correction_for_each_query_error_type(spark, tmp_path):
    expected = {
        "007": ("7", "digits", 1),
        "\N{FULLWIDTH DIGIT EIGHT}": ("8", "digits", 1),
        "09": (None, None, None),
        "HISTORY": ("history", "case", 2),
        "Rome": ("history", "tag", 2),
        "hitsory": ("history", "spelling", 2),
        "arts": ("history", "tag", 2),
        "ar": ("art", "spelling", 1),
        "a": (None, None, None),
        "Maths": (None, None, None),
    }
    input_dir = write_tables(
        tmp_path,
        talks=[(talk_id, None, None, None, None) for talk_id in "78"],
        talk_tags=[("7", "rome"), ("8", "rome"), ("8", "paint")],
        taxonomy=[
            (0, "history", "rome"),
            (0, "history", "arts"),
            (1, "art", "paint"),
            (2, "maths", "logic"),
        ],
        read_requests=[
            (seq, None, "search", query)
            for seq, query in enumerate([*expected, "7", "art", " ", None])
        ],
    )
    assert_same_rows(
        lookups.search_suggestions(spark, input_dir),
        [(query, 1, *rest) for query, rest in expected.items()],
    )


def test_suggestions_match_brute_force_over_ids_subjects_and_tags(spark, tables_dir):
    subjects_by_talk = {
        talk_id: subjects
        for talk_id, subjects, _ in run_sql_definition(tables_dir, "talk_subjects")
    }
    hit_counts = Counter(
        subject for subjects in subjects_by_talk.values() for subject in subjects
    )
    taxonomy = read_tables(tables_dir)["taxonomy"]

    def get_expected_suggestion(query):
        digits = query.translate(FULL_WIDTH_DIGITS_TO_ASCII)
        distances = sorted(
            (edits(query.casefold(), name.casefold()), name) for name in hit_counts
        )
        candidates = (
            [(str(int(digits)), "digits", 1)]
            if digits.isdigit() and str(int(digits)) in subjects_by_talk
            else []
        )
        candidates += [
            (name, "case", hit_counts[name])
            for distance, name in distances
            if distance == 0
        ]
        candidates += sorted(
            (name, "tag", hit_counts[name])
            for _, name, tag in taxonomy
            if tag == query.lower() and hit_counts[name]
        )
        candidates += [
            (name, "spelling", hit_counts[name])
            for distance, name in distances
            if distance <= min(2, len(name) / 3)
        ]
        return candidates[0] if candidates else (None, None, None)

    zero_hit_queries = [
        (query, search_count)
        for query, _, search_count, hits in run_sql_definition(
            tables_dir, "search_hit_counts"
        )
        if not hits
    ]
    expected = [
        (query, search_count, *get_expected_suggestion(query))
        for query, search_count in zero_hit_queries
    ]
    assert_same_rows(lookups.search_suggestions(spark, tables_dir), expected)
