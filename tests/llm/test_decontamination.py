"""Tests for benchmark decontamination."""

import random

import pytest

from classreel.llm import decontamination, queries
from classreel.llm.decontamination import find_contamination, drop_contaminated
from tests.llm.corpora import create_documents_df, run_sql_definition
from tests.support import assert_same_rows, to_sorted_tuples


def items(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def brute_force(texts, item_texts, window_words):
    for doc_id, words in enumerate(map(str.split, texts)):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item_words in enumerate(map(str.split, item_texts)):
            width = min(len(item_words), window_words)
            windows = [
                item_words[start : start + width]
                for start in range(len(item_words) - width + 1)
            ]
            for start in range(len(words)):
                if words[start : start + width] in windows:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids.add(item_id)
        yield doc_id, len(matched_positions), sorted(matched_item_ids)


def test_benchmark_overlap_matches_sql(spark, corpus):
    assert_same_rows(
        queries.benchmark_overlap(spark, corpus),
        run_sql_definition(corpus, "benchmark_overlap"),
    )


def test_extends_matches_to_full_spans_and_ignores_partial_windows(spark):
    docs = create_documents_df(
        spark, ["x B-c d, e! y y hi there", "b c x d e", "there hi", None]
    )
    result = find_contamination(
        docs,
        items(spark, ["a b c d e f", "Hi there", ""]),
        window_words=3,
        gram_words=2,
    )
    clean_rows = [(1, 5, 0, [], []), (2, 2, 0, [], []), (3, 0, 0, [], [])]
    assert_same_rows(result, [(0, 9, 6, [(1, 5), (7, 9)], [0, 1]), *clean_rows])


@pytest.mark.parametrize(("gram_words", "sieve_bits"), [(2, 6), (4, 27)])
def test_winnowing_finds_all_windows_in_repetitive_text(
    spark, monkeypatch, large_table_plans, gram_words, sieve_bits
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(gram_words)
    texts = [" ".join(rng.choices("aaabc", k=rng.randrange(70))) for _ in range(60)]
    item_texts = [
        " ".join(rng.choices("aabcd", k=length))
        for length in [3, 4, 5, 6, 7, 8, 20, 30, 40]
    ] + ["a " * 9]
    result = find_contamination(
        create_documents_df(spark, texts), items(spark, item_texts), 7, gram_words
    )
    assert_same_rows(
        result.select("doc_id", "n_hit", "item_ids"),
        list(brute_force(texts, item_texts, 7)),
    )


def test_repeated_shared_preamble_does_not_cause_join_explosion(
    spark, large_table_plans
):
    preamble = "read the question below and then choose the best answer"
    n_copies = 20_000
    result = find_contamination(
        create_documents_df(spark, [f"{preamble} " * n_copies, "clean"]),
        items(spark, [preamble] * n_copies),
    )
    assert_same_rows(
        result.select("doc_id", "n_hit", "item_ids"),
        [(0, 10 * n_copies, list(range(n_copies))), (1, 0, [])],
    )


def test_only_contaminated_rows_are_dropped(spark, odd_corpus, odd_docs):
    decontaminated = drop_contaminated(
        odd_docs, spark.read.parquet(f"{odd_corpus}/benchmark.parquet")
    )
    expected_ids = [
        row[:1]
        for row in to_sorted_tuples(run_sql_definition(odd_corpus, "benchmark_overlap"))
        if not row[-1]
    ]
    assert set(to_sorted_tuples(decontaminated)) < set(to_sorted_tuples(odd_docs))
    assert_same_rows(decontaminated.select("doc_id"), expected_ids)
    assert_same_rows(drop_contaminated(odd_docs, items(spark, [])), odd_docs)
