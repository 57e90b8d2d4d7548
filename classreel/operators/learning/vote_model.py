"""Predict how a student will rate a talk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    when,
)

from classreel.operators.learning.effects import fit_effects
from classreel.operators.skew import lookup
from classreel.operators.vote_log import MAX_RATING, MIN_RATING
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize

EFFECT_PENALTY = 1.5
PREFERENCE_PENALTY = 8.0
# Convergence tolerance, set well below the noise in a single vote.
EFFECT_TOLERANCE = 0.05


def fit_vote_model(votes: DataFrame, subjects: DataFrame) -> DataFrame:
    """Fit an additive model: global mean + talk effect + student effect + the student's subject preference.

    The model is a single table of ``value`` by ``term``, so it can be saved in one write. ``talk`` rows also hold
    the talk's ``subjects``, and ``student`` rows hold ``tastes``, a map from subject to preference.
    """
    effects = fit_effects(votes, EFFECT_PENALTY, EFFECT_TOLERANCE)
    mean = (MIN_RATING + MAX_RATING) / 2 if effects.mean is None else effects.mean
    talks = effects.talks.join(subjects, "talk_id", "full").selectExpr(
        "talk_id", "talk_effect AS value", "subjects"
    )
    talks = materialize(talks, "talk-terms")

    preference = (col("excess") - col("votes") * col("student_effect")) / (
        col("votes") + PREFERENCE_PENALTY
    )
    preferences = collect_list(
        when(col("subject").isNotNull(), struct("subject", preference))
    )
    students = (
        lookup(effects.cells, talks, "talk_id")
        .withColumn("subject", explode_outer("subjects"))
        .groupBy("student", "subject")
        .agg(F.sum("n").alias("votes"), expr("sum(excess - n * value)").alias("excess"))
        .join(effects.students, "student")
        .groupBy("student", "student_id", col("student_effect").alias("value"))
        .agg(map_from_entries(preferences).alias("tastes"))
        .drop("student")
    )
    terms = {
        "mean": votes.sparkSession.range(1).select(lit(mean).alias("value")),
        "talk": talks,
        "student": students,
    }
    return union_all(df.withColumn("term", lit(term)) for term, df in terms.items())


def predict_ratings(model: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``predicted_rating`` to each (``student_id``, ``talk_id``) row. Terms unseen in training default to 0."""
    talks = model.filter("term = 'talk'").selectExpr(
        "talk_id", "value AS _talk", "subjects AS _subjects"
    )
    students = model.filter("term = 'student'").selectExpr(
        "student_id", "value AS _student", "tastes AS _tastes"
    )
    preference = "aggregate(_subjects, 0D, (total, subject) -> total + coalesce(_tastes[subject], 0)) / size(_subjects)"
    raw_rating = _global_mean(model) + expr(
        f"coalesce(_talk, 0) + coalesce(_student, 0) + coalesce({preference}, 0)"
    )
    # Round off floating-point noise that depends on task completion order.
    prediction = F.round(
        least(greatest(raw_rating, lit(MIN_RATING)), lit(MAX_RATING)), 6
    )
    joined = lookup(
        lookup(pairs, talks, "talk_id", "left"), students, "student_id", "left"
    )
    return joined.select(*pairs.columns, prediction.alias("predicted_rating"))


def evaluate_rating_predictions(model: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the vote count, the RMSE of the predictions and the RMSE of a global-mean baseline."""
    return predictions.withColumn("mean", _global_mean(model)).selectExpr(
        "count(*) AS votes",
        "sqrt(avg(pow(predicted_rating - rating, 2))) AS rmse",
        "sqrt(avg(pow(mean - rating, 2))) AS baseline_rmse",
    )


def _global_mean(model: DataFrame) -> Column:
    return model.filter("term = 'mean'").select("value").scalar()
