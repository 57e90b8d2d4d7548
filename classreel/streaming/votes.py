"""Streaming aggregations over the vote log. No watermark is set, so late votes are always counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from classreel.functions.dates import utc_date
from classreel.operators.skew import lookup
from classreel.operators.taxonomy import explode_subjects
from classreel.operators.vote_log import (
    merge_vote_totals,
    exact_mean,
    published_mean,
    valid_votes,
    vote_totals,
)
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.sources.keyed import KeyedTable
from classreel.sources.workspace import materialize
from classreel.streaming.feed import Feed, for_each_batch

__all__ = ["stream_rating_summary", "stream_subject_daily_votes"]


def stream_rating_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Incrementally update each talk's arithmetic mean rating and vote count from the vote log."""
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir).section("stream_rating_summary")
    feed.run(
        inputs,
        "vote_log",
        outputs,
        lambda votes: build_rating_summary_writer(votes, outputs),
        in_order=False,
    )
    return rating_summary_table(outputs).read()


def stream_subject_daily_votes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Update daily vote counts and mean ratings per school subject, restating earlier days when votes arrive late."""
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir).section("stream_subject_daily_votes")
    feed.run(
        inputs,
        "vote_log",
        outputs,
        lambda votes: build_subject_daily_votes_writer(votes, inputs.subjects, outputs),
        in_order=False,
    )
    return outputs["subject_daily_votes"].read().drop("rating_sum")


def build_rating_summary_writer(votes: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Return a writer that tracks a sum and count per talk in streaming state and upserts each batch's changed talks."""
    summary = vote_totals(valid_votes(votes), "talk_id").select(
        "talk_id", published_mean(), "total_votes"
    )
    return for_each_batch(
        summary, outputs, rating_summary_table(outputs).upsert
    ).outputMode("update")


def rating_summary_table(outputs: Outputs) -> KeyedTable:
    """Return the table maintained by ``build_rating_summary_writer``."""
    return KeyedTable(outputs["rating_summary"], ["talk_id"])


def build_subject_daily_votes_writer(
    votes: DataFrame, subjects: DataFrame, outputs: Outputs
) -> DataStreamWriter:
    """Return a writer that merges each micro-batch into ``subject_daily_votes``.

    The table has only one row per day and subject, so it is rewritten in full. Votes are pre-aggregated by talk and
    day before joining to subjects, so popular talks do not skew the join.
    """
    talk_subjects = materialize(explode_subjects(subjects), "subject-members")
    table = outputs["subject_daily_votes"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_totals = vote_totals(
            batch_df, "talk_id", utc_date(col("voted_at")).alias("vote_date")
        )
        totals = lookup(daily_totals, talk_subjects, "talk_id").drop("talk_id")
        if batch_id:
            totals = totals.unionByName(table.read(batch_id - 1).drop("mean_rating"))
        table.write(
            merge_vote_totals(totals, "vote_date", "subject").withColumn(
                "mean_rating", exact_mean()
            ),
            number=batch_id,
        )

    return for_each_batch(valid_votes(votes, dated=True), outputs, process_batch)
