"""Machine learning jobs based on votes, tags and descriptions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from classreel.functions.dates import utc_date
from classreel.operators.learning import (
    effects,
    similar_descriptions,
    similar_tags,
    student_picks,
    subject_model,
    topics,
    vote_model,
)
from classreel.operators.skew import spread
from classreel.operators.vote_log import valid_votes
from classreel.operators.watch_next import LIST_LENGTH
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.sources.workspace import materialize

__all__ = [
    "bias_adjusted_ratings",
    "vote_prediction",
    "student_recommendations",
    "similar_talks_by_tags",
    "similar_talks_by_description",
    "subject_classifier",
    "talk_topic_clusters",
]

log = logging.getLogger(__name__)


def bias_adjusted_ratings(
    spark: SparkSession, input_dir: str, penalty: float = effects.L2_PENALTY
) -> DataFrame:
    """Compute talk ratings adjusted for rater bias, shrinking estimates with few votes towards the mean.

    The L2 ``penalty`` acts like adding that many average votes to every talk and every student.
    """
    return effects.adjusted_ratings(
        valid_votes(Inputs(spark, input_dir).vote_log, signed=True), penalty
    )


def vote_prediction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_from: str = "2026-04-01",
) -> DataFrame:
    """Train a rating model on votes before the UTC date ``test_from`` and predict the held-out votes.

    Writes ``vote_model``, which ``predict_ratings`` can use to score other pairs, and ``vote_model_errors``.
    """
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir)
    votes_df = valid_votes(inputs.vote_log, dated=True, signed=True)
    is_held_out = utc_date(col("voted_at")) >= lit(test_from).cast("date")
    model_df = vote_model.fit_vote_model(votes_df.filter(~is_held_out), inputs.subjects)
    model_df = outputs["vote_model"].write(model_df, partition_by=["term"])
    test_df = votes_df.filter(is_held_out).select(
        "seq", "student_id", "talk_id", "rating"
    )
    predictions_df = outputs["predicted_votes"].write(
        vote_model.predict_ratings(model_df, test_df)
    )
    errors_df = outputs["vote_model_errors"].write(
        vote_model.evaluate_rating_predictions(model_df, predictions_df)
    )
    log.info("errors on held-out votes: %s", errors_df.first().asDict())
    return predictions_df


def student_recommendations(
    spark: SparkSession, input_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend talks each student has not rated, based on ratings from classmates and all other students.

    ``score`` estimates the probability that the student watches and likes the talk. ``reason`` is ``classmates``,
    ``same_favourite`` (students with the same top-rated talk) or ``popular``.
    """
    inputs = Inputs(spark, input_dir)
    votes_df = valid_votes(inputs.vote_log, signed=True)
    return student_picks.recommend_to_students(
        votes_df, inputs.talk_ids, inputs.classrooms, list_length
    )


def similar_talks_by_tags(
    spark: SparkSession,
    input_dir: str,
    list_length: int = LIST_LENGTH,
    min_similarity: float = similar_tags.MIN_SIMILARITY,
) -> DataFrame:
    """Find additional talks with similar tags, to fill watch-next lists that have too few candidates.

    ``similarity`` is the Jaccard similarity of the two talks' tag sets.
    """
    inputs = Inputs(spark, input_dir)
    return similar_tags.similar_by_tags(
        inputs.talk_ids, inputs.tags, inputs.candidates, list_length, min_similarity
    )


def similar_talks_by_description(
    spark: SparkSession,
    input_dir: str,
    list_length: int = LIST_LENGTH,
    quality: float = 1.0,
) -> DataFrame:
    """Recommend talks by description similarity for talks that have no related videos.

    ``similarity`` is the exact cosine similarity of the TF-IDF vectors and is optimal at every rank. The result
    therefore satisfies any ``quality``, the minimum acceptable fraction of the best similarity.
    """
    inputs = Inputs(spark, input_dir)
    linked_df = inputs.candidates.selectExpr("source_id AS talk_id").distinct()
    unlinked_df = inputs.talk_ids.join(linked_df, "talk_id", "anti")
    return similar_descriptions.similar_by_description(
        inputs.descriptions, unlinked_df, list_length, quality
    )


def subject_classifier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on descriptions to predict school subjects for talks whose tags map to no subject.

    Writes ``subject_model``, which ``predict_subjects`` can use to classify new talks, and
    ``subject_model_accuracy``, its accuracy on held-out talks.
    """
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir)
    descriptions_df = inputs.talks("description", "subjects", "is_fallback").filter(
        "description != ''"
    )
    talks_df = descriptions_df.selectExpr(
        "talk_id", "description", "if(is_fallback, NULL, subjects) AS labels"
    )
    talks_df = materialize(spread(talks_df, "talk_id"), "labelled-talks")
    model_df = outputs["subject_model"].write(subject_model.fit_subject_model(talks_df))
    predictions_df = talks_df.selectExpr(
        "talk_id", "labels IS NOT NULL AS is_labelled"
    ).join(subject_model.predict_subjects(model_df, talks_df), "talk_id")
    predictions_df = outputs["predicted_subjects"].write(predictions_df)
    accuracy_df = outputs["subject_model_accuracy"].write(
        subject_model.evaluate_subject_predictions(predictions_df, talks_df, model_df)
    )
    log.info("accuracy on unseen talks: %s", accuracy_df.first().asDict())
    return predictions_df


def talk_topic_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    topic_count: int = topics.TOPICS,
    seed: int = topics.SEED,
) -> DataFrame:
    """Cluster talks into topics using only their descriptions, to cross-check the manually curated taxonomy.

    Writes each topic's representative terms and most common subject to ``topic_report``.
    """
    inputs = Inputs(spark, input_dir, check_columns=True)
    descriptions_df = materialize(inputs.descriptions, "descriptions")
    clusters_df = topics.cluster_topics(descriptions_df, topic_count, seed)
    Outputs(spark, output_dir)["topic_report"].write(
        topics.describe_topics(clusters_df, descriptions_df, inputs.subjects)
    )
    return clusters_df
