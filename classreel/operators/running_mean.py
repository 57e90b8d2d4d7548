"""Maintain ratings as a running mean that is rounded to one decimal after every vote.

Rounding makes the result order-dependent, so partial aggregates cannot be merged. It also bounds the sequential
work: the n-th vote changes the mean by at most 10/n, so after about 200 votes the mean always rounds back to its
previous value. Only a talk's earliest votes are therefore applied sequentially. The rest are just counted, which is
exact and order-independent however many votes a talk receives. A stored mean far outside the rating range takes
longer to converge. Such talks get extra passes until they do, without affecting the plan for other talks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from classreel.functions.arrays import collect_in_order
from classreel.functions.rounding import round_half_even
from classreel.operators.skew import lookup, running_totals, top_k
from classreel.operators.vote_log import MAX_RATING, MIN_RATING
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize, materialize_and_measure

_HALF_TENTH = 0.05
# Number of votes applied per chunk. A mean within the rating range converges after one chunk.
VOTE_CHUNK_SIZE = 202
# Maximum number of additional chunks per pass for a mean that has not converged.
STRETCHES_PER_PASS = 256


def apply_votes(stored_ratings: DataFrame, votes: DataFrame) -> DataFrame:
    """Apply ``votes`` to ``stored_ratings`` in ``seq`` order.

    Returns, for each talk with votes, its new ``avg_rating`` and ``num_votes``, ``votes_applied`` and ``last_seq``.
    """
    last_chunks, _ = _build_vote_chunks(stored_ratings, votes)
    return last_chunks.join(_aggregate_votes(votes), "talk_id", "left").select(
        "talk_id",
        _final_mean().alias("avg_rating"),
        expr("stored_votes + votes_applied AS num_votes"),
        "votes_applied",
        "last_seq",
    )


def update_ratings(stored_ratings: DataFrame, folded: DataFrame) -> DataFrame:
    """Merge the ratings, ``votes_applied`` and ``last_seq`` from ``folded`` into existing rows, without inserts."""
    updates = folded.select(
        "talk_id",
        struct("avg_rating", "num_votes", "votes_applied", "last_seq").alias("new"),
    )
    updated_cols = {
        "avg_rating": coalesce("new.avg_rating", "avg_rating"),
        "num_votes": coalesce("new.num_votes", "num_votes"),
        "votes_applied": coalesce("new.votes_applied", lit(0)),
        "last_seq": coalesce(
            "new.last_seq",
            "last_seq" if "last_seq" in stored_ratings.columns else lit(None),
        ),
    }
    return (
        stored_ratings.join(updates, "talk_id", "left")
        .withColumns(updated_cols)
        .drop("new")
    )


def vote_receipts(stored_ratings: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the talk's mean before (``old_avg``) and after (``new_avg``) each vote, with the new vote count."""
    last_chunks, earlier_chunks = _build_vote_chunks(stored_ratings, votes)
    numbered = running_totals(
        votes.select("seq", "talk_id"), "talk_id", "seq", position=lit(1)
    )
    joined = lookup(numbered, _with_mean_history(last_chunks), "talk_id").filter(
        "position > skipped"
    )
    if earlier_chunks is not None:
        numbered = numbered.withColumn(
            "skipped", expr(f"(position - 1) DIV {VOTE_CHUNK_SIZE} * {VOTE_CHUNK_SIZE}")
        )
        joined = joined.unionByName(
            numbered.join(_with_mean_history(earlier_chunks), ["talk_id", "skipped"])
        )
    # Votes after the last chunk cannot change the mean, so clamp the index to the final value.
    return joined.selectExpr(
        "seq",
        "talk_id",
        "means[least(position - skipped - 1, size(means) - 1)] AS old_avg",
        "means[least(position - skipped, size(means) - 1)] AS new_avg",
        "stored_votes + position AS total_votes",
    )


def compute_rating_drift(stored_ratings: DataFrame, votes: DataFrame) -> DataFrame:
    """Compare each voted talk's running and true means, and count the votes since the running mean last changed."""
    last_change = "array_max(transform(means, (mean, i) -> if(mean != get(means, i - 1), skipped + i, 0)))"
    return (
        _with_mean_history(
            union_all(
                df for df in _build_vote_chunks(stored_ratings, votes) if df is not None
            )
        )
        .groupBy("talk_id", "stored_mean", "stored_votes")
        .agg(
            expr("max_by(element_at(means, -1), skipped) AS running_avg"),
            expr(f"max({last_change}) AS last_move"),
        )
        .join(_aggregate_votes(votes), "talk_id", "left")
        .selectExpr(
            "*",
            "(stored_mean * stored_votes + rating_sum) / (stored_votes + votes_applied) AS true_avg",
        )
        .selectExpr(
            "talk_id",
            "votes_applied",
            "running_avg",
            "true_avg",
            "try_divide(running_avg, true_avg) AS drift_ratio",
            "votes_applied - last_move AS frozen_votes",
        )
    )


def compute_retry_impact(stored_ratings: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute the mean before and after deduplication for each talk whose votes include ``retries``.

    A retry has the same talk, rating and exact ``received_at`` as an earlier vote. Requests have no idempotency key,
    so the running mean counts it again. Votes without a timestamp are never treated as retries.
    """
    undated_seq = when(col("received_at").isNull(), col("seq"))
    deduplicated = votes.groupBy("talk_id", "rating", "received_at", undated_seq).agg(
        F.min("seq").alias("seq")
    )
    ratings_without_retries = apply_votes(stored_ratings, deduplicated).selectExpr(
        "talk_id", "votes_applied AS originals", "avg_rating AS avg_without_retries"
    )
    return (
        apply_votes(stored_ratings, votes)
        .join(ratings_without_retries, "talk_id")
        .withColumn("retries", col("votes_applied") - col("originals"))
        .filter("retries > 0")
        .select(
            "talk_id", "votes_applied", "retries", "avg_rating", "avg_without_retries"
        )
    )


def _can_mean_change(mean: Column, count: Column) -> Column:
    """Check whether a valid rating could still change the rounded mean of ``count`` votes."""
    max_distance = when(
        F.abs(mean) < math.inf, greatest(mean - MIN_RATING, MAX_RATING - mean)
    )
    return (max_distance + _HALF_TENTH) / _HALF_TENTH > count


def _mean_after_vote(mean: Column, count: Column, rating: Column) -> Column:
    return round_half_even((mean * count + rating) / (count + 1))


def _mean_after_votes(mean: Column, count: Column, ratings: Column) -> Column:
    def apply_vote(state: Column, rating: Column) -> Column:
        new_mean = _mean_after_vote(state["mean"], state["count"], rating)
        return struct(new_mean.alias("mean"), (state["count"] + 1).alias("count"))

    return aggregate(
        ratings,
        struct(mean, count).cast("struct<mean: double, count: bigint>"),
        apply_vote,
    )["mean"]


def _prior_vote_count() -> Column:
    return col("stored_votes") + col("skipped")


def _final_mean() -> Column:
    return _mean_after_votes(col("mean"), _prior_vote_count(), col("ratings"))


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    return votes.groupBy("talk_id").agg(
        F.count("*").alias("votes_applied"),
        F.sum("rating").alias("rating_sum"),
        F.max("seq").alias("last_seq"),
    )


def _with_mean_history(chunks: DataFrame) -> DataFrame:
    """Compute ``means`` for each chunk: the starting mean followed by the mean after each vote."""

    def apply_vote(means: Column, rating: Column) -> Column:
        new_mean = _mean_after_vote(
            element_at(means, -1), _prior_vote_count() + size(means) - 1, rating
        )
        return concat(means, array(new_mean))

    means = aggregate("ratings", array("mean").cast("array<double>"), apply_vote)
    return chunks.select(
        "talk_id", "stored_mean", "stored_votes", "skipped", means.alias("means")
    )


def _build_vote_chunks(
    stored_ratings: DataFrame, votes: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return each talk's last chunk of votes that can change its mean, and all earlier chunks (or None).

    Each chunk holds its ordered ``ratings``, its offset into the new votes (``skipped``) and its starting ``mean``.
    """
    votes = votes.select("talk_id", "seq", "rating")
    stored_mean = coalesce("avg_rating", lit(0.0))
    stored_votes = greatest("num_votes", lit(0))
    first_chunks = (
        _collect_earliest_ratings(votes, VOTE_CHUNK_SIZE)
        .join(
            stored_ratings.select("talk_id", "avg_rating", "num_votes"),
            "talk_id",
            "left",
        )
        .select(
            "talk_id",
            "ratings",
            "until",
            stored_mean.alias("stored_mean"),
            stored_votes.alias("stored_votes"),
        )
        .withColumns({"skipped": lit(0).cast("bigint"), "mean": col("stored_mean")})
    )
    if stored_ratings.filter(
        _can_mean_change(stored_mean, stored_votes + VOTE_CHUNK_SIZE)
    ).isEmpty():
        return first_chunks, None

    passes = [materialize(first_chunks, "vote-stretches")]
    while (next_chunks := _build_next_chunks(passes[-1], votes)) is not None:
        passes.append(next_chunks)
    if len(passes) == 1:
        return passes[0], None
    last_offsets = (
        union_all(passes[1:]).groupBy("talk_id").agg(F.max("skipped").alias("end"))
    )
    chunks = lookup(union_all(passes), last_offsets, "talk_id", "left")
    return chunks.filter("end IS NULL OR skipped = end"), chunks.filter("skipped < end")


def _collect_earliest_ratings(votes: DataFrame, limit: int) -> DataFrame:
    """Collect each talk's first ``limit`` ratings in order, with the last included ``seq`` as ``until``."""
    ratings = collect_in_order(col("rating"), "seq").alias("ratings")
    return (
        top_k(votes, "talk_id", ["seq"], limit)
        .groupBy("talk_id")
        .agg(ratings, F.max("seq").alias("until"))
    )


def _build_next_chunks(
    previous_chunks: DataFrame, votes: DataFrame
) -> DataFrame | None:
    """Build the next chunks for talks whose mean has not converged, or return None if there are none."""
    states = previous_chunks.filter(
        f"until IS NOT NULL AND size(ratings) = {VOTE_CHUNK_SIZE}"
    )
    states = states.withColumns(
        {"mean": _final_mean(), "skipped": col("skipped") + VOTE_CHUNK_SIZE}
    ).drop("ratings")
    unconverged = states.filter(_can_mean_change(col("mean"), _prior_vote_count()))
    pending = (
        lookup(votes, unconverged.select("talk_id", "until"), "talk_id")
        .filter("seq > until")
        .drop("until")
    )
    batches = unconverged.drop("until").join(
        _collect_earliest_ratings(pending, VOTE_CHUNK_SIZE * STRETCHES_PER_PASS),
        "talk_id",
    )

    def slice_ratings(index: Column) -> Column:
        return F.slice("ratings", index * VOTE_CHUNK_SIZE + 1, VOTE_CHUNK_SIZE)

    def apply_chunk(means: Column, index: Column) -> Column:
        new_mean = _mean_after_votes(
            element_at(means, -1),
            _prior_vote_count() + index * VOTE_CHUNK_SIZE,
            slice_ratings(index),
        )
        return concat(means, array(new_mean))

    def build_chunk(mean: Column, index: Column) -> Column:
        return struct(
            mean.alias("mean"),
            (col("skipped") + index * VOTE_CHUNK_SIZE).alias("skipped"),
            slice_ratings(index).alias("ratings"),
            when(index == STRETCHES_PER_PASS - 1, col("until")).alias("until"),
        )

    chunk_indices = sequence(lit(0), lit(STRETCHES_PER_PASS - 1))
    means = aggregate(chunk_indices, array("mean").cast("array<double>"), apply_chunk)
    chunks = batches.select(
        "talk_id", "stored_mean", "stored_votes", inline(transform(means, build_chunk))
    )
    chunks, metrics = materialize_and_measure(
        chunks.filter("size(ratings) > 0"), "vote-stretches", n=F.count("*")
    )
    return chunks if metrics["n"] else None
