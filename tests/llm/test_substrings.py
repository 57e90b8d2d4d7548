"""Tests for substring deduplication."""

import random
from collections import Counter

import pytest

from classreel.llm import queries, tallies
from classreel.llm.substrings import passage_report, remove_repeated_passages
from tests.llm.corpora import (
    tokenize_whitespace,
    create_documents_df,
    generate_text,
    run_sql_definition,
)
from tests.support import assert_same_rows, executed_plan, to_sorted_tuples


def brute_force(texts, window_size):
    tokenized = [text.split() for text in texts]
    windows = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_id, (words, doc_windows) in enumerate(zip(tokenized, windows)):
        removed = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(window_size)
        }
        yield doc_id, len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def test_substring_dedup_matches_sql(spark, corpus):
    assert_same_rows(
        queries.substring_dedup(spark, corpus),
        run_sql_definition(corpus, "substring_dedup"),
    )


def test_removes_all_occurrences_and_windows_do_not_span_documents(spark):
    texts = ["x a b c y", "a  b\nc", "q r q r q z", "A b c", "y a", None]
    cleaned = passage_report(create_documents_df(spark, texts), window_words=3).drop(
        "n_suspects"
    )
    assert_same_rows(
        cleaned,
        [(0, 5, 3, [(1, 4)], "x y"), (1, 3, 3, [(0, 3)], ""), (2, 6, 5, [(0, 5)], "z")]
        + [(3, 3, 0, [], "A b c"), (4, 2, 0, [], "y a"), (5, 0, 0, [], "")],
    )


def test_cleaned_documents_preserve_line_breaks_and_indentation(spark):
    texts = [
        " x\n\na b c\n  y\tz\n",
        "a  b\nc",
        "p\nq a b c r\ns a b c",
        "left  as\r\nit is ",
        None,
    ]
    cleaned = remove_repeated_passages(
        create_documents_df(spark, texts), window_words=3
    )
    expected = [
        (0, " x\n\ny\tz\n", 8),
        (1, "", 0),
        (2, "p\nq r\ns ", 8),
        (3, texts[3], 16),
        (4, None, None),
    ]
    assert_same_rows(cleaned.select("doc_id", "text", "n_chars"), expected)


def test_cleaned_documents_preserve_columns_and_match_report_tokens(spark, corpus):
    def normalize_texts(result):
        return [
            (doc_id, " ".join(tokenize_whitespace(text)))
            for doc_id, text in to_sorted_tuples(result.select(["doc_id", "text"]))
        ]

    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    cleaned = remove_repeated_passages(docs).toArrow()
    assert_same_rows(
        cleaned.drop_columns(["text", "n_chars"]), docs.drop("text", "n_chars")
    )
    assert Counter(normalize_texts(cleaned)) == Counter(
        normalize_texts(passage_report(docs))
    )


@pytest.mark.parametrize(("width_bits", "fan"), [(3, 512), (12, 3)])
def test_sketch_collisions_and_low_fan_out_do_not_change_results(
    spark, monkeypatch, width_bits, fan
):
    monkeypatch.setattr(tallies, "MAX_FAN", fan)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(60))) for _ in range(80)]
    cleaned = passage_report(create_documents_df(spark, texts), 5, width_bits)
    assert_same_rows(
        cleaned.select("doc_id", "n_removed", "text"), list(brute_force(texts, 5))
    )


def test_sketch_prunes_most_unique_windows_and_text_is_shuffled_once(spark, small_dir):
    report = passage_report(
        create_documents_df(spark, [generate_text(n, 500) for n in range(40)]),
        chunk_bytes=8_000,
    )
    assert (
        sum(count for (count,) in to_sorted_tuples(report.select("n_suspects")))
        < 0.05 * 40 * 466
    )
    plan = executed_plan(queries.substring_dedup(spark, small_dir)).partition(
        "== Initial Plan =="
    )[0]
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan
