"""Tests for exact deduplication."""

from hashlib import sha256

from pyspark.sql.functions import length

from classreel.llm import exact, queries
from tests.llm.corpora import create_documents_df, run_sql_definition
from tests.support import assert_same_rows, executed_plan, to_sorted_tuples


def test_duplicate_groups_match_sql(spark, corpus):
    assert_same_rows(
        queries.exact_dedup(spark, corpus), run_sql_definition(corpus, "exact_dedup")
    )


def test_keeps_longest_variant_and_ignores_only_ascii_whitespace(spark):
    result = exact.find_exact_duplicates(
        create_documents_df(spark, ["ab", "a b", "a\nb", "a b", "AB", None, " "])
    )
    assert_same_rows(
        result.drop("digest"),
        [
            (0, 1, 3, False),
            (1, 1, 3, True),
            (2, 1, 3, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
        ]
        + [(5, 6, 2, False), (6, 6, 2, True)],
    )
    assert result.filter("doc_id = 2").first().digest == sha256(b"ab").hexdigest()


def test_hash_collisions_do_not_merge_distinct_texts(spark, large_table_plans):
    docs = create_documents_df(spark, ["ab", "cd", "c d", "ef"] + ["hot"] * 40)
    result = exact.find_exact_duplicates(docs, salts=2, digest=length).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(
        result,
        [
            (0, 0, 1),
            (1, 2, 2),
            (2, 2, 2),
            (3, 3, 1),
            *((n, 4, 40) for n in range(4, 44)),
        ],
    )


def test_dedup_keeps_one_full_row_per_text_and_shuffles_it_once(
    odd_corpus, odd_docs, large_table_plans
):
    deduplicated = exact.drop_exact_duplicates(odd_docs)
    assert (
        executed_plan(deduplicated)
        .partition("== Initial Plan ==")[0]
        .count("- Exchange ")
        == 2
    )
    assert deduplicated.columns == odd_docs.columns
    assert set(to_sorted_tuples(deduplicated)) < set(to_sorted_tuples(odd_docs))
    expected_ids = [
        row[:1]
        for row in to_sorted_tuples(run_sql_definition(odd_corpus, "exact_dedup"))
        if row[3]
    ]
    assert_same_rows(deduplicated.select("doc_id"), expected_ids)
