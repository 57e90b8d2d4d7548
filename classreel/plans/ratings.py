"""Jobs that maintain and audit each talk's stored running mean rating, which is rounded after every vote."""

from pyspark.sql import DataFrame, SparkSession

from classreel.operators import requests, running_mean
from classreel.plans.app_state import AppState
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.sources.workspace import materialize

__all__ = [
    "vote_request_validation",
    "submit_ratings",
    "vote_receipts",
    "rating_model_drift",
    "rating_retry_impact",
]


def vote_request_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw rating requests into typed votes, each with its validation status and error.

    Checks run in order: a body that is not a JSON object returns 500, a missing id or rating 400, a non-numeric rating
    500, an out-of-range rating 400, and an unknown talk 404.
    """
    inputs = Inputs(spark, input_dir)
    validated_df = requests.validate_votes(inputs["write_requests"], inputs.talk_ids)
    return validated_df.select("seq", "talk_id", "rating", "status", "error")


def submit_ratings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new rating requests to each talk's running mean and write a new version of ``talk_ratings``.

    The first run starts from the input table and later runs from the stored version. All requests are logged to
    ``rating_requests``, with a status and error for rejected ones.
    """
    return store_ratings(
        Inputs(spark, input_dir, check_columns=True), Outputs(spark, output_dir)
    )


def vote_receipts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a receipt for each accepted rating request: the talk's previous mean, new mean and new vote count."""
    inputs = Inputs(spark, input_dir)
    return running_mean.vote_receipts(
        inputs.starting_ratings, accepted_votes(inputs, inputs["write_requests"])
    )


def rating_model_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the drift between each talk's running mean and its exact mean caused by rounding after every vote.

    ``frozen_votes`` counts a talk's most recent consecutive votes that left its mean unchanged.
    """
    inputs = Inputs(spark, input_dir)
    return running_mean.compute_rating_drift(
        inputs.starting_ratings, accepted_votes(inputs, inputs["write_requests"])
    )


def rating_retry_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the talks whose votes include client retries and measure the impact on their mean rating."""
    inputs = Inputs(spark, input_dir)
    return running_mean.compute_retry_impact(
        inputs.starting_ratings, accepted_votes(inputs, inputs["write_requests"])
    )


def accepted_votes(inputs: Inputs, write_requests: DataFrame) -> DataFrame:
    """Return the accepted rating requests in ``write_requests``, materialized so they are parsed only once."""
    accepted_df = requests.accepted(
        requests.validate_votes(write_requests, inputs.talk_ids)
    )
    return materialize(
        accepted_df.select("seq", "received_at", "talk_id", "rating"), "accepted-votes"
    )


def store_ratings(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Apply pending requests to the ``talk_ratings`` table and return the rows for known talks."""
    state = AppState(inputs, outputs)
    state.submit_ratings(inputs["write_requests"], inputs.talk_ids)
    return (
        state.ratings.read()
        .filter("is_talk")
        .select("talk_id", "avg_rating", "num_votes", "votes_applied")
    )
