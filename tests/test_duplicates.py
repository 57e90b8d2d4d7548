"""Tests for duplicate talk detection, compared with a brute-force pairwise reference."""

from collections import defaultdict

from classreel.plans import exports
from tests.support import assert_same_rows, read_tables, bfs_levels, write_tables


def normalize_text(text):
    return " ".join(filter(None, (text or "").upper().lower().split(" ")))


def test_duplicates_are_grouped_transitively(spark, tmp_path):
    talks = [
        ("10", "a", "Ada", "On  Maps", None),
        ("9", "b", "ADA ", "on maps", "u"),
        ("8", "c", None, "On Maps", "u"),
        ("7", "", None, "On Maps", None),
        ("6", "", "Ada", "", None),
        ("5", "d", None, None, None),
        ("5", "d", None, "twice", None),
        (None, "d", None, None, None),
    ]
    assert_same_rows(
        exports.duplicate_talks(spark, write_tables(tmp_path, talks=talks)),
        [
            ("10", "10", 3, ["headline"]),
            ("9", "10", 3, ["headline", "url"]),
            ("8", "10", 3, ["url"]),
        ],
    )


def test_duplicate_groups_match_pairwise_comparison(spark, tables_dir):
    match_keys = defaultdict(set)
    for talk_id, slug, speakers, title, url in read_tables(tables_dir)["talks"]:
        if talk_id is not None:
            row_keys = [
                ("slug", slug),
                ("url", url),
                ("headline", normalize_text(title), normalize_text(speakers)),
            ]
            match_keys[talk_id] |= set(filter(all, row_keys))
    duplicates = {
        talk: {
            other
            for other in match_keys
            if other != talk and match_keys[talk] & match_keys[other]
        }
        for talk in match_keys
    }

    expected = []
    for talk_id in filter(duplicates.get, duplicates):
        group = set().union(*bfs_levels(talk_id, duplicates))
        matched_fields = {
            key[0]
            for other in duplicates[talk_id]
            for key in match_keys[talk_id] & match_keys[other]
        }
        expected.append((talk_id, min(group), len(group), sorted(matched_fields)))
    assert expected
    assert_same_rows(exports.duplicate_talks(spark, tables_dir), expected)
