"""Detect accounts with abusive or automated voting patterns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    size,
    when,
)

from classreel.functions.dates import time_bucket
from classreel.operators.classroom_views import class_members
from classreel.operators.skew import lookup, top_k
from classreel.operators.vote_log import exact_mean, vote_totals
from classreel.sources.workspace import materialize


@dataclass(frozen=True)
class AbuseThresholds:
    """Inclusive thresholds for flagging an account."""

    votes_per_minute: int = 6
    times_typical_volume: float = 10.0
    same_rating_votes: int = 20
    repeat_votes: int = 5
    points_from_others: float = 2.0
    mean_shift: float = 0.25


def flag_suspicious_accounts(
    votes: DataFrame,
    classrooms: DataFrame,
    thresholds: AbuseThresholds = AbuseThresholds(),
) -> DataFrame:
    """Return one row per flagged account, with its ``reasons`` and supporting metrics.

    * ``burst``: too many votes within one clock minute.
    * ``volume``: a vote count far above the 90th percentile of all accounts.
    * ``same_rating``: many votes, all with the same rating.
    * ``pushing``: repeated votes on one talk that deviate from other voters' ratings and shift its mean.

    Submissions are deduplicated first so that client retries do not cause false positives. ``is_enrolled`` reports
    whether the account belongs to a class and does not affect flagging.
    """
    submissions = materialize(
        votes.select("student_id", "talk_id", "rating", "voted_at").distinct(),
        "submissions",
    )
    accounts = (
        submissions.groupBy(
            "student_id", time_bucket(col("voted_at"), 60).alias("minute")
        )
        .agg(
            count("*").alias("votes"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
        )
        .groupBy("student_id")
        .agg(
            F.sum("votes").alias("total_votes"),
            expr("max(if(minute IS NULL, 0, votes))").alias("peak_votes_per_minute"),
            (F.max("highest") - F.min("lowest")).alias("rating_range"),
        )
    )
    accounts = materialize(accounts, "accounts")
    p90_volume = accounts.agg(percentile_approx("total_votes", 0.9)).scalar()
    rules = {
        "burst": col("peak_votes_per_minute") >= thresholds.votes_per_minute,
        "volume": col("total_votes") >= thresholds.times_typical_volume * p90_volume,
        "same_rating": (col("total_votes") >= thresholds.same_rating_votes)
        & (col("rating_range") == 0),
        "pushing": col("pushed_talk_id").isNotNull(),
    }
    enrolled = (
        class_members(classrooms)
        .select("student_id", lit(True).alias("is_enrolled"))
        .distinct()
    )
    return (
        accounts.join(
            _find_largest_rating_shift(submissions, thresholds), "student_id", "left"
        )
        .withColumn(
            "reasons",
            array_compact(
                array(*(when(condition, name) for name, condition in rules.items()))
            ),
        )
        .filter(size("reasons") > 0)
        .join(enrolled, "student_id", "left")
        .fillna({"is_enrolled": False})
    )


def _find_largest_rating_shift(
    submissions: DataFrame, thresholds: AbuseThresholds
) -> DataFrame:
    """Return the talk whose mean each account's repeated votes shifted most, among those meeting the thresholds."""
    student_totals = vote_totals(submissions, "student_id", "talk_id").filter(
        col("total_votes") >= thresholds.repeat_votes
    )
    talk_totals = vote_totals(submissions, "talk_id").toDF(
        "talk_id", "all_votes", "all_points"
    )
    others_mean = expr("try_divide(all_points - rating_sum, all_votes - total_votes)")
    shifts = (
        lookup(student_totals, talk_totals, "talk_id")
        .withColumn("mean_shift", col("all_points") / col("all_votes") - others_mean)
        .filter(F.abs(exact_mean() - others_mean) >= thresholds.points_from_others)
        .filter(F.abs("mean_shift") >= thresholds.mean_shift)
    )
    return top_k(
        shifts, "student_id", [F.abs("mean_shift").desc(), "talk_id"], 1
    ).selectExpr(
        "student_id",
        "talk_id AS pushed_talk_id",
        "total_votes AS pushed_votes",
        "mean_shift",
    )
