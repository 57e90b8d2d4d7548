"""Tests for the quality ranker, evaluated on held-out labels."""

import zlib

import numpy as np
import pytest

from classreel.llm import quality, queries
from classreel.llm.corpus import text_or_empty
from classreel.llm.logistic import fit_logistic, sigmoid
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    edge_case_labels,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, records, to_sorted_tuples


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_every_row_has_score_and_consistent_prediction(spark, corpus):
    ranked = queries.quality_ranking(spark, corpus).toArrow()
    expected = [
        (doc_id, is_held_out(doc_id))
        for (doc_id,) in read_rows(corpus, "documents", "doc_id")
    ]
    assert_same_rows(ranked.select(["doc_id", "held_out"]), expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in to_sorted_tuples(ranked)
    )


def test_held_out_recall_meets_minimum_for_each_class(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out_rows = [
        row
        for row in records(queries.quality_ranking(spark, sample_dir))
        if row["held_out"]
    ]
    for label, min_recall in [(1, 0.98), (0, 0.9)]:
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out_rows
                    if labels.get(row["doc_id"]) == label
                ]
            )
            >= min_recall
        )


def test_held_out_labels_and_other_columns_have_no_effect(spark, odd_corpus, tmp_path):
    assert any(is_held_out(doc_id) for doc_id, _ in edge_case_labels())
    flipped_labels = [
        (doc_id, int(not label) if is_held_out(doc_id) else label)
        for doc_id, label in edge_case_labels()
    ]
    modified_corpus = write_corpus(
        tmp_path, [row[:2] for row in reversed(edge_case_documents())], flipped_labels
    )
    assert_same_rows(
        queries.quality_ranking(spark, modified_corpus),
        queries.quality_ranking(spark, odd_corpus),
    )


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_rejects_configured_fraction_of_corpus(spark, small_dir, share):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    filtered = quality.drop_low_quality(
        docs, labels, quality.TrainingConfig(max_labelled=60, reject_share=share)
    )
    assert filtered.columns == docs.columns
    assert filtered.count() / docs.count() == pytest.approx(1 - share, abs=0.02)


def test_keeps_all_documents_when_there_are_no_negative_labels(spark):
    docs = create_documents_df(spark, [generate_text(1, 30), "!!! ???", None])
    labels = docs.selectExpr("doc_id", "1 AS quality")
    assert_same_rows(quality.drop_low_quality(docs, labels), docs)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_filter_extracts_features_once_and_keeps_rows_meeting_threshold(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("classreel.llm.corpus.BROADCAST_ROWS", broadcast_rows)
    rows = [row[:2] for row in edge_case_documents()]
    rows += [(doc_id, text) for _, text in rows for doc_id in (None, 999)]
    corpus_dir = write_corpus(tmp_path, rows, edge_case_labels())
    docs, labels = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(quality._extract_features(docs), labels)
    expected = docs.filter(
        model.score(quality.text_features(text_or_empty())) >= quality.QUALITY_THRESHOLD
    ).toArrow()
    assert 0 < len(expected) < len(rows)

    text_features, calls = quality.text_features, []
    monkeypatch.setattr(
        quality, "text_features", lambda text: calls.append(text) or text_features(text)
    )
    assert_same_rows(quality.drop_low_quality(docs, labels), expected)
    assert len(calls) == 1


def create_judgments_df(spark, pairs):
    return spark.createDataFrame(pairs, "winner_id long, loser_id long")


def test_pairwise_judgments_generalize_to_unlabeled_documents(spark):
    texts = [generate_text(n, 80) for n in range(15)] + [
        generate_text(n, 80).upper().replace(" ", "!! ") for n in range(15, 20)
    ]
    pairs = [
        (winner_id, loser_id) for winner_id in range(10) for loser_id in (15, 16, 17)
    ]
    pairs += [(0, 15)] * 8 + [(15, 0), (1, 1), (None, 2), (3, None), (99, 4)]
    filtered = quality.drop_low_quality(
        create_documents_df(spark, texts),
        create_judgments_df(spark, pairs),
        quality.TrainingConfig(reject_share=0.25),
    )
    assert_same_rows(filtered.select("doc_id"), [(n,) for n in range(15)])


@pytest.mark.parametrize("pairs", [[], [(100, 200), (200, 100)]])
def test_keeps_all_documents_when_judgments_are_uninformative(spark, odd_docs, pairs):
    filtered = quality.drop_low_quality(
        odd_docs,
        create_judgments_df(spark, pairs),
        quality.TrainingConfig(reject_share=0.9),
    )
    assert_same_rows(filtered, odd_docs)


def test_pairwise_judgments_require_reject_share(spark, odd_docs):
    with pytest.raises(ValueError, match="reject_share"):
        quality.quality_scores(odd_docs, create_judgments_df(spark, [(100, 200)]))


def test_fit_logistic_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ weights)
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    assert np.allclose(
        fit_logistic(winner_minus_loser, np.ones(len(differences)), 1e-6),
        weights,
        atol=0.1,
    )
