"""Ratings as a plain mean over an append-only log of students' votes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from classreel.functions.dates import UNKNOWN_PERIOD, day_label, utc_date
from classreel.functions.rounding import round_half_up
from classreel.functions.text import is_filled
from classreel.operators.skew import lookup, running_totals
from classreel.sources.tables import union_all

MIN_RATING, MAX_RATING = 1, 10


def is_valid_rating(rating: Column) -> Column:
    """True for a rating from 1 to 10 inclusive; never null."""
    return rating.isNotNull() & rating.between(MIN_RATING, MAX_RATING)


def valid_votes(
    log: DataFrame, *, dated: bool = False, signed: bool = False
) -> DataFrame:
    """The rows that name a talk and rate it on the scale; on request only those with a time or with a student."""
    votes = log.filter(col("talk_id").isNotNull() & is_valid_rating(col("rating")))
    if dated:
        votes = votes.filter("voted_at IS NOT NULL")
    return votes.filter(is_filled(col("student_id"))) if signed else votes


def vote_totals(votes: DataFrame, *keys: Column | str) -> DataFrame:
    """``total_votes`` and ``rating_sum`` per key. Unlike means, these can be added up further."""
    return votes.groupBy(*keys).agg(
        count("*").alias("total_votes"), F.sum("rating").alias("rating_sum")
    )


def aggregate_vote_log(log: DataFrame) -> DataFrame:
    """The ``vote_totals`` of every ``talk_id`` in the log, the null id included, and the ``last_seq`` of its rows."""
    rating = when(is_valid_rating(col("rating")), col("rating"))
    return log.groupBy("talk_id").agg(
        count(rating).alias("total_votes"),
        F.sum(rating).alias("rating_sum"),
        F.max("seq").alias("last_seq"),
    )


def merge_vote_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Add up rows of ``vote_totals`` by other keys."""
    return totals.groupBy(*keys).agg(
        F.sum("total_votes").alias("total_votes"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def exact_mean() -> Column:
    """The mean of a row of ``vote_totals``; null without votes."""
    return try_divide("rating_sum", "total_votes")


def published_mean() -> Column:
    """The mean of a row of ``vote_totals`` as the app shows it, ``avg_rating``: rounded once, ties up."""
    return round_half_up(exact_mean()).alias("avg_rating")


def rating_summary(log: DataFrame, requested: DataFrame) -> DataFrame:
    """Mean and count for every ``talk_id`` in the log or among the ``requested``; both 0 without votes."""
    rated = log.select(
        "talk_id", when(is_valid_rating(col("rating")), col("rating")).alias("rating")
    )
    return (
        union_all([rated, requested.select("talk_id")])
        .filter("talk_id IS NOT NULL")
        .groupBy("talk_id")
        .agg(count("rating").alias("total_votes"), F.sum("rating").alias("rating_sum"))
        .select("talk_id", published_mean(), "total_votes")
        .fillna({"avg_rating": 0.0})
    )


def running_log_rating(
    votes: DataFrame, earlier_totals: DataFrame | None = None
) -> DataFrame:
    """Add the talk's ``avg_rating`` and ``total_votes`` after each vote, counting on from ``earlier_totals``."""
    running = running_totals(
        votes, "talk_id", "seq", total_votes=lit(1), rating_sum=col("rating")
    )
    if earlier_totals is not None:
        earlier = earlier_totals.select(
            "talk_id", struct("total_votes", "rating_sum").alias("earlier")
        )
        running = lookup(running, earlier, "talk_id", "left").withColumns(
            {
                name: expr(f"coalesce(earlier.{name}, 0) + {name}")
                for name in ("total_votes", "rating_sum")
            }
        )
    return running.select(*votes.columns, published_mean(), "total_votes")


def answer_log_votes(earlier_totals: DataFrame, requests: DataFrame) -> DataFrame:
    """Add to each validated request the talk's mean and count after its vote; null if the vote counts nowhere."""
    counted = running_log_rating(valid_votes(requests), earlier_totals)
    return union_all(
        [
            counted,
            requests.filter(col("talk_id").isNull() | ~is_valid_rating(col("rating"))),
        ]
    )


def append_vote_log(
    log_end: int | None, votes: DataFrame, now: Column
) -> tuple[DataFrame, int | None]:
    """The rows that accepted requests add to a log whose last ``seq`` is ``log_end``, and the log's new end.

    Votes are stamped with their arrival or else ``now``. Requests are numbered apart from the log, so their ``seq`` is
    moved behind its end where necessary.
    """
    first, last = votes.agg(F.min("seq"), F.max("seq")).first()
    shift = 0 if first is None or log_end is None else max(log_end - first + 1, 0)
    seq = (col("seq") + shift).alias("seq")
    voted_at = coalesce("received_at", now).alias("voted_at")
    return votes.select(seq, "talk_id", "student_id", "rating", voted_at), (
        log_end if last is None else last + shift
    )


def deduplicate_votes(log: DataFrame) -> DataFrame:
    """The dated votes with their ``vote_day``. Of rows that are equal in all but ``seq``, only the first is kept."""
    content = [name for name in log.columns if name != "seq"]
    firsts = (
        valid_votes(log, dated=True).groupBy(content).agg(F.min("seq").alias("seq"))
    )
    return firsts.select(*log.columns, _vote_day())


def find_unarchived_rows(log: DataFrame, archived: DataFrame) -> DataFrame:
    """The rows that ``first_submissions`` left out, with ``vote_day`` and a ``reason``: ``double`` or ``invalid``."""
    is_vote = (
        col("talk_id").isNotNull()
        & col("voted_at").isNotNull()
        & is_valid_rating(col("rating"))
    )
    reason = when(is_vote, "double").otherwise("invalid").alias("reason")
    return log.join(archived, "seq", "anti").select("*", _vote_day(), reason)


def summarize_archive(archived: DataFrame, set_aside: DataFrame) -> DataFrame:
    """Account for every row of the log by day."""
    return (
        union_all([archived, set_aside])
        .groupBy("vote_day")
        .agg(
            count("*").alias("log_rows"),
            expr("count_if(reason IS NULL)").alias("archived_rows"),
            expr("count_if(reason = 'double')").alias("double_rows"),
            expr("count_if(reason = 'invalid')").alias("invalid_rows"),
            expr("max(seq) FILTER (WHERE reason IS NULL)").alias("last_seq"),
        )
    )


def find_days_with_new_rows(log: DataFrame, summary: DataFrame) -> list[str]:
    """The days, which the calendar bounds, with more rows than an earlier ``archive_summary`` accounts for."""
    counts = log.groupBy(_vote_day()).count().join(summary, "vote_day", "left")
    return sorted(
        row.vote_day for row in counts.filter("count > coalesce(log_rows, 0)").collect()
    )


def filter_by_days(log: DataFrame, days: list[str]) -> DataFrame:
    """The rows of the log whose ``vote_day`` would be one of ``days``."""
    if UNKNOWN_PERIOD not in days:
        # A plain bound on the time lets Parquet skip the older files.
        midnights = lit([f"{day} 00:00:00Z" for day in days]).cast("array<timestamp>")
        log = log.filter(col("voted_at") >= array_min(midnights))
    return log.filter(_vote_day().isin(days))


def _vote_day() -> Column:
    return day_label(utc_date(col("voted_at"))).alias("vote_day")
