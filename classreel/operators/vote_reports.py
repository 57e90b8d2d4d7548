"""Skew-resistant vote reports. No single task receives all votes for a hot talk or account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    lag,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    unix_micros,
    when,
)

from classreel.functions.dates import month_label, time_bucket, utc_date
from classreel.functions.text import is_filled
from classreel.operators.catalog_reports import ALL
from classreel.operators.skew import find_hot_keys, lookup, spread, top_k
from classreel.operators.taxonomy import explode_subjects
from classreel.operators.vote_log import exact_mean, vote_totals

# Distinct students are counted exactly up to 2 ** 14 and with a standard error of 0.8% beyond.
_SKETCH_SIZE_LOG2 = 14
# Each task builds one sketch per subject and month. These are merged into this many buckets before the final merge.
_MERGE_PARTS = 256


def subject_top_talks(
    votes: DataFrame, subjects: DataFrame, top_n: int = 10, min_votes: int = 5
) -> DataFrame:
    """Return the top-rated talks per subject among those with at least ``min_votes`` votes."""
    eligible = vote_totals(votes, "talk_id").filter(col("total_votes") >= min_votes)
    rated = eligible.withColumn("mean_rating", exact_mean())
    order = [desc("mean_rating"), desc("total_votes"), "talk_id"]
    top_talks = top_k(
        explode_subjects(subjects).join(rated, "talk_id"), "subject", order, top_n
    )
    return top_talks.select("subject", "rank", "talk_id", "total_votes", "mean_rating")


def one_vote_per_student(votes: DataFrame) -> DataFrame:
    """Compare each talk's mean over all votes with its mean over each student's latest vote."""
    student_votes = votes.filter(is_filled(col("student_id")))
    latest = top_k(
        student_votes,
        ["talk_id", "student_id"],
        [desc_nulls_last("voted_at"), desc("seq")],
        1,
    )
    voter_stats = latest.groupBy("talk_id").agg(
        count("*").alias("voters"), avg("rating").alias("voter_mean")
    )
    overall_stats = vote_totals(votes, "talk_id").select(
        "talk_id", "total_votes", exact_mean().alias("plain_mean")
    )
    return overall_stats.join(voter_stats, "talk_id", "left").fillna({"voters": 0})


def rank_weekly_trending(votes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the talks with the largest week-over-week increase in votes for each UTC week."""
    window = Window.partitionBy("talk_id").orderBy("week_start")
    is_consecutive_week = datediff("week_start", lag("week_start").over(window)) == 7
    trending = (
        vote_totals(
            votes,
            trunc(utc_date(col("voted_at")), "week").alias("week_start"),
            "talk_id",
        )
        .withColumn(
            "previous_votes",
            when(is_consecutive_week, lag("total_votes").over(window)).otherwise(0),
        )
        .withColumn("rise", col("total_votes") - col("previous_votes"))
        .filter("rise > 0")
    )
    top_talks = top_k(trending, "week_start", [desc("rise"), "talk_id"], top_n)
    return top_talks.select(
        "week_start", "rank", "talk_id", "total_votes", "previous_votes", "rise"
    )


def sessionize_votes(votes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each student's votes into sessions separated by at least ``gap_minutes`` of inactivity.

    Most accounts use a window over individual votes. Hot accounts are pre-aggregated into time buckets as wide as the
    gap, so a bucket never spans two sessions. Only the buckets are sorted, and the time range bounds their number.
    """
    if gap_minutes < 1:
        raise ValueError(
            f"the gap between sittings is at least one minute, not {gap_minutes}"
        )
    voted_at = col("voted_at")
    spans = votes.withColumns(
        {
            "first_at": voted_at,
            "last_at": voted_at,
            "total_votes": lit(1),
            "rating_sum": col("rating"),
        }
    )
    hot_keys = find_hot_keys(votes, "student_id")
    is_hot_key = col("student_id").isin(list(hot_keys))
    regular_spans = spread(
        spans.filter(~is_hot_key) if hot_keys else spans,
        "student_id",
        n_rows=votes.count(),
    )
    sessions = _aggregate_sessions(_with_session_start(regular_spans, gap_minutes))
    if not hot_keys:
        return sessions

    bucket = time_bucket(col("first_at"), gap_minutes * 60).alias("slot")
    talk_spans = _merge_spans(spans.filter(is_hot_key), "student_id", bucket, "talk_id")
    session_starts = _with_session_start(
        _merge_spans(talk_spans, "student_id", "slot"), gap_minutes
    )
    hot_spans = lookup(
        talk_spans,
        session_starts.select("student_id", "slot", "started_at"),
        ["student_id", "slot"],
    )
    return sessions.union(_aggregate_sessions(hot_spans))


def estimate_subject_audience(votes: DataFrame, subjects: DataFrame) -> DataFrame:
    """Count votes and estimate distinct students per subject and month, merging monthly sketches for the totals."""
    monthly_votes = votes.select(
        "talk_id", "student_id", month_label(utc_date(col("voted_at"))).alias("month")
    )
    return (
        lookup(monthly_votes, explode_subjects(subjects), "talk_id")
        .withColumn("part", spark_partition_id() % _MERGE_PARTS)
        .groupBy("subject", "month", "part")
        .agg(
            count("*").alias("votes"),
            theta_sketch_agg("student_id", _SKETCH_SIZE_LOG2).alias("sketch"),
        )
        .withColumn("vote_month", explode(array("month", lit(ALL))))
        .groupBy("subject", "vote_month")
        .agg(
            F.sum("votes").alias("total_votes"),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_SIZE_LOG2)).alias(
                "students"
            ),
        )
    )


def _merge_spans(spans: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge vote spans into one per key, combining their time ranges and summing their totals."""
    return spans.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("total_votes").alias("total_votes"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def _with_session_start(spans: DataFrame, gap_minutes: int) -> DataFrame:
    window = Window.partitionBy("student_id").orderBy("first_at")
    gap_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    session_start = when(gap_micros < gap_minutes * 60_000_000, None).otherwise(
        col("first_at")
    )
    return spans.withColumn("opening", session_start).withColumn(
        "started_at", F.max("opening").over(window)
    )


def _aggregate_sessions(spans: DataFrame) -> DataFrame:
    return spans.groupBy("student_id", "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("total_votes").alias("total_votes"),
        count_distinct("talk_id").alias("talk_count"),
        (F.sum("rating_sum") / F.sum("total_votes")).alias("mean_rating"),
    )
