"""Tests for license scanning. All license notices here are synthetic."""

import re

import pytest

from classreel.llm import queries
from classreel.llm.license_rules import BASE_RULES, RULES, Evidence, Rule
from classreel.llm.licenses import MAX_MATCH_WORDS, scan_licenses
from tests.llm.corpora import tokenize_alphanumeric, create_documents_df, read_rows
from tests.support import assert_same_rows, executed_plan, to_sorted_tuples

NOTICES = [
    ("Released under the MIT License.", ["mit"]),
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
    ("see https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
    ("the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
    ("the GNU Affero General Public License", ["agpl"]),
    (
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        ["gpl-3.0"],
    ),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
    ("SPDX-License-Identifier: Made-Up", ["other"]),
    ("Distributed under the Imaginary Friends Licence", ["other"]),
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ["mit"],
    ),
    (
        "Copyright (c) 2021. Tous droits réservés. GPLv2 or MPL 2.0",
        ["copyright", "reserved", "gpl-2.0", "mpl-2.0"],
    ),
    ("This is not licensed under the MIT License.", []),
    ("Wir fahren mit dem Zug, submit license fees, apache helicopters, cc byte", []),
]


def expected_base_columns(doc_id, text):
    words = tokenize_alphanumeric(text)
    phrases = [(rule.pattern.split(), rule.label) for rule in BASE_RULES]
    matches = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def test_base_phrases_match_brute_force_and_are_included_in_labels(spark, corpus):
    scanned = queries.license_scan(spark, corpus).toArrow()
    expected = [
        expected_base_columns(*row)
        for row in read_rows(corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(scanned.drop_columns(["labels", "score"]), expected)
    for *_, base_labels, labels, score in to_sorted_tuples(scanned):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_most_specific_rule_labels_each_notice(spark):
    scanned = scan_licenses(create_documents_df(spark, [text for text, _ in NOTICES]))
    assert [
        labels
        for _, labels in to_sorted_tuples(scanned.select("doc_id", "detections.label"))
    ] == [x for _, x in NOTICES]


def test_suppressed_base_phrase_is_still_counted(spark):
    scanned = scan_licenses(
        create_documents_df(spark, ["x CC BY-NC, cc cc by"])
    ).first()
    assert [(match.label, match.start, match.end) for match in scanned.detections] == [
        ("cc-by-nc", 1, 4),
        ("cc-by", 5, 7),
    ]
    assert [match.start for match in scanned.base_matches] == [1, 5]
    assert (scanned.labels, scanned.score) == (["cc-by", "cc-by-nc"], 0.7)


def test_resolves_overlaps_by_strength_then_containment_then_rule_order(spark):
    rules = [
        Rule("first", Evidence.NAME, "a b"),
        Rule("same words", Evidence.NAME, "a [b]"),
        Rule("inside", Evidence.NAME, "b"),
        Rule("overlapping", Evidence.NAME, "b c"),
        Rule("weaker", Evidence.HINT, "c d e"),
        Rule("apart", Evidence.HINT, "f"),
    ]
    scanned = scan_licenses(
        create_documents_df(spark, ["a b c d e f " * 2_000]), rules, base_rules=[]
    )
    assert (
        scanned.select("detections.label").first()[0]
        == ["first", "overlapping", "apart"] * 2_000
    )


def test_rule_set_has_hundreds_of_unique_patterns_within_max_match_words():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule in RULES:
        max_repeats = sum(
            int(upper_bound) for upper_bound in re.findall(r"\{1,(\d+)\}", rule.pattern)
        )
        assert (
            re.compile(rule.pattern)
            and rule.pattern.count(" ") + max_repeats < MAX_MATCH_WORDS
        ), rule


def test_rule_must_start_with_keyword(spark):
    with pytest.raises(ValueError, match="plain lower-case word"):
        scan_licenses(
            create_documents_df(spark, []), [Rule("x", Evidence.NAME, "(a|b) c")]
        )


def test_scan_uses_no_shuffle_or_python_udf(spark, small_dir):
    assert not re.search(
        "Exchange|Python|Arrow", executed_plan(queries.license_scan(spark, small_dir))
    )
