"""Streaming jobs that validate assignments and apply them to the stored classrooms."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from classreel.plans.app_state import AppState
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.streaming.feed import Feed, for_each_batch

__all__ = ["stream_assign_videos", "stream_assign_if_absent"]


def stream_assign_videos(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Validate incoming assignment requests and append the accepted ones to their class and ``assignment_log``."""
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir)
    state = AppState(inputs, outputs, changes_only=True)
    job_outputs = outputs.section("stream_assign_videos")
    feed.run(
        inputs,
        "write_requests",
        job_outputs,
        partial(keep_assignment_log, state=state, progress=job_outputs),
        ["assign_video"],
    )
    return state.assignment_log()


def stream_assign_if_absent(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Add each newly assigned talk to its class's set, and the (class, talk) pair to ``new_assigned_talks``, exactly once."""
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir)
    state = AppState(inputs, outputs, changes_only=True)
    job_outputs = outputs.section("stream_assign_if_absent")
    feed.run(
        inputs,
        "write_requests",
        job_outputs,
        partial(keep_new_talks, state=state, progress=job_outputs),
        ["assign_talk"],
    )
    return state.new_assigned_talks()


def keep_assignment_log(
    write_requests: DataFrame, state: AppState, progress: Outputs
) -> DataStreamWriter:
    """Record each micro-batch in ``classroom_requests``, append one log segment and upsert the changed classes."""
    return for_each_batch(
        write_requests, progress, lambda batch_df, _: state.assign_videos(batch_df)
    )


def keep_new_talks(
    write_requests: DataFrame, state: AppState, progress: Outputs
) -> DataStreamWriter:
    """Deduplicate each micro-batch's (class, talk) pairs and check them against only the classes in that batch.

    Previous assignments are tracked only in the stored classes, so no streaming state accumulates.
    """
    return for_each_batch(
        write_requests, progress, lambda batch_df, _: state.assign_talks(batch_df)
    )
