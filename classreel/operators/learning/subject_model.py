"""Classify talk descriptions into school subjects with multinomial naive Bayes.

The model consists only of counts, so a talk's own contribution can be subtracted at prediction time. This gives
leave-one-out predictions for every labelled talk at the cost of a single fit.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    size,
    try_divide,
    when,
)

from classreel.functions.arrays import array_or_empty
from classreel.functions.text import distinct_words
from classreel.operators.skew import lookup
from classreel.sources.workspace import materialize_and_measure

SMOOTHING = 0.3


def fit_subject_model(examples: DataFrame) -> DataFrame:
    """Count the ``talks`` per ``subject`` and ``word``; the row with a null word holds the subject's total talk count.

    ``examples`` has ``description`` and ``labels``. A word counts once per talk, so that a long description does
    not outweigh many short ones.
    """
    words = array_append(distinct_words(col("description")), None)
    return (
        examples.filter(size("labels") > 0)
        .select("labels", explode(words).alias("word"))
        .select("word", explode("labels").alias("subject"))
        .groupBy("word", "subject")
        .agg(count("*").alias("talks"))
    )


def predict_subjects(model: DataFrame, talks: DataFrame) -> DataFrame:
    """Return ``predicted_subject`` and ``confidence`` per ``talk_id``, both null if no subject can be scored.

    ``talks`` has ``talk_id`` and ``description``. If it also has ``labels``, labelled talks are assumed to be in the
    training set and get leave-one-out predictions.
    """
    if "labels" not in talks.columns:
        talks = talks.withColumn("labels", lit(None).cast("array<string>"))
    talks = talks.withColumn("labels", array_or_empty("labels"))

    # The taxonomy limits the number of subjects, so it is safe to pivot them into columns.
    subjects = sorted(_aggregate_subject_counts(model).collect())
    names = [row.subject for row in subjects]
    weights, metrics = materialize_and_measure(
        _word_weights(model, names), "word-weights", vocabulary=count("*")
    )

    words = talks.select(
        "talk_id",
        size("labels").alias("own_uses"),
        explode_outer(distinct_words(talks.description)).alias("word"),
    )
    word_stats = (
        lookup(words, weights, "word", "left")
        .groupBy("talk_id")
        .agg(
            count("word").alias("words"),
            count_if(col("uses") > col("own_uses")).alias("known_words"),
            *(F.sum(name).alias(name) for name in weights.drop("word", "uses").columns),
        )
    )
    scores = [
        _log_likelihood(index, subject, metrics["vocabulary"])
        for index, subject in enumerate(subjects)
    ]
    prediction = get(
        lit(names).cast("array<string>"),
        array_position("scores", col("best")).cast("int") - 1,
    )
    sum_exp = aggregate(
        array_compact("scores"),
        lit(0.0),
        lambda acc, score: acc + exp(score - col("best")),
    )
    return (
        word_stats.join(talks.select("talk_id", "labels"), "talk_id")
        .withColumn("scores", array(*scores).cast("array<double>"))
        .withColumn("best", array_max("scores"))
        .select(
            "talk_id",
            prediction.alias("predicted_subject"),
            F.round(try_divide(lit(1), sum_exp), 6).alias("confidence"),
        )
    )


def evaluate_subject_predictions(
    predictions: DataFrame, examples: DataFrame, model: DataFrame
) -> DataFrame:
    """Return a single row with the accuracy on labelled talks and the majority-class baseline accuracy."""
    majority_count = model.filter("word IS NULL").agg(F.max("talks")).scalar()
    return (
        predictions.join(examples.filter("labels IS NOT NULL"), "talk_id")
        .selectExpr(
            "count(*) AS labelled_talks",
            "try_divide(count_if(array_contains(labels, predicted_subject)), count(*)) AS accuracy",
        )
        .withColumn("baseline_accuracy", try_divide(majority_count, "labelled_talks"))
    )


def _aggregate_subject_counts(model: DataFrame) -> DataFrame:
    return model.groupBy("subject").agg(
        expr("sum(if(word IS NULL, talks, 0))").alias("talks"),
        expr("sum(if(word IS NULL, 0, talks))").alias("words"),
    )


def _word_weights(model: DataFrame, subjects: list[str]) -> DataFrame:
    """Compute each word's log weight for subject i: ``full_i`` from all talks and ``reduced_i`` with one left out."""
    weights = []
    for index, subject in enumerate(subjects):
        talk_count = F.sum(when(col("subject") == subject, col("talks")).otherwise(0))
        weights.append(log1p(talk_count / SMOOTHING).alias(f"full_{index}"))
        weights.append(
            log1p(greatest(talk_count - 1, lit(0)) / SMOOTHING).alias(
                f"reduced_{index}"
            )
        )
    return (
        model.filter("word IS NOT NULL")
        .groupBy("word")
        .agg(F.sum("talks").alias("uses"), *weights)
    )


def _log_likelihood(index: int, subject: Row, vocab_size: int) -> Column:
    """Return a talk's leave-one-out log score for one subject, or null if no other talk has that subject."""
    has_label = array_contains("labels", subject.subject)
    held_out = has_label.cast("int")
    # Words that occur only in this talk drop out of the vocabulary when it is held out.
    exclusive_words = when(
        size("labels") > 0, col("words") - col("known_words")
    ).otherwise(0)
    smoothed_total = (subject.words - held_out * col("words")) / SMOOTHING + (
        vocab_size - exclusive_words + 1
    )
    weight_sum = when(has_label, col(f"reduced_{index}")).otherwise(
        col(f"full_{index}")
    )
    score = (
        log(subject.talks - held_out)
        + coalesce(weight_sum, lit(0.0))
        - col("known_words") * log(smoothed_total)
    )
    # Round to remove floating-point noise that depends on task completion order.
    return F.round(score, 8)
