"""Tests for Stupid Backoff scoring and the underlying n-gram count table."""

from math import log10

from pyspark.sql.functions import col, lit

from classreel.llm import queries, tallies
from classreel.llm.backoff import backoff_scores
from tests.llm.corpora import create_documents_df, generate_text, run_sql_definition
from tests.support import assert_same_rows, to_sorted_tuples


def test_scores_match_sql(spark, corpus):
    assert_same_rows(
        queries.language_model_scores(spark, corpus),
        run_sql_definition(corpus, "language_model_scores"),
    )


def test_model_trained_on_subset_backs_off_through_each_ngram_order(spark):
    docs = create_documents_df(
        spark, ["a b c", "a b d", "b c a", "A b, c a a x", "x x x"]
    )
    scores = backoff_scores(docs, counted=col("doc_id") < 3).filter("doc_id = 3")
    word_scores = [3 / 9, 2 / 3, 1 / 2, 1 / 2, 0.4**2 * 3 / 9, 0.4**3 / 10]
    log_score = sum(map(log10, word_scores))
    assert_same_rows(scores, [(3, 6, log_score, 10 ** (-log_score / 6), [1, 2, 1, 2])])


def test_scores_are_independent_of_count_table_layout(odd_docs, monkeypatch):
    single_hop_scores = backoff_scores(odd_docs, order=4).toArrow()
    monkeypatch.setattr(tallies, "MAX_FAN", 3)
    assert_same_rows(
        backoff_scores(odd_docs, order=4, chunk_bytes=10_000), single_hop_scores
    )


def test_duplicate_rows_are_distributed_across_chunks(spark):
    docs = spark.range(900).select(
        lit(7).alias("doc_id"), lit(generate_text(1, 20)).alias("text")
    )
    chunks, table = tallies.assign_chunks(docs, chunk_bytes=8_000)
    sizes = [count for _, count in to_sorted_tuples(chunks.groupBy("part").count())]
    assert sum(sizes) == 900 and max(sizes) < 2 * 900 / table.n_parts
