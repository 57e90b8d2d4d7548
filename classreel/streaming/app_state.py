"""Apply all write requests, as a single stream, to the store that serves lookups and recommendations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from classreel.operators import classroom_views, vote_log, watch_next
from classreel.operators.skew import lookup
from classreel.plans.app_state import AppState
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import REQUEST_LOGS, Outputs
from classreel.plans.recommendations import rank_watch_next
from classreel.session import run_concurrently
from classreel.sources.workspace import materialize
from classreel.streaming.feed import Feed, for_each_batch

__all__ = ["stream_app_state"]


def stream_app_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Incrementally update the ratings, vote log and classrooms from requests on all five routes.

    Return each class's videos with their running mean, vote count, recommendations and vote log statistics.
    The first three are null for a video that does not match a talk.
    """
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir)
    state = AppState(inputs, outputs, changes_only=True)
    job_outputs = outputs.section("stream_app_state")
    writer_factory = partial(
        keep_app_state, talk_ids=inputs.talk_ids, state=state, progress=job_outputs
    )
    feed.run(inputs, "write_requests", job_outputs, writer_factory, list(REQUEST_LOGS))

    stored_inputs = Inputs(spark, input_dir, store_dir=outputs.folder)
    talks = inputs.talk_ids.join(stored_inputs.ratings, "talk_id", "left").selectExpr(
        "talk_id",
        "coalesce(avg_rating, 0) AS avg_rating",
        "coalesce(num_votes, 0) AS num_votes",
    )
    talks = watch_next.with_recommended_ids(
        talks, rank_watch_next(inputs, ratings=stored_inputs.ratings), "next_ids"
    )
    vote_stats = vote_log.vote_totals(
        vote_log.valid_votes(stored_inputs.vote_log), "talk_id"
    )
    vote_stats = vote_stats.select("talk_id", vote_log.published_mean(), "total_votes")
    videos = talks.join(
        vote_stats.toDF("talk_id", "log_rating", "log_votes"), "talk_id", "full"
    )
    videos = videos.withColumnRenamed("talk_id", "video_id")
    class_videos = lookup(
        classroom_views.latest_assignments(stored_inputs.classrooms),
        videos,
        "video_id",
        "left",
    )
    return class_videos.fillna(0, ["log_rating", "log_votes"])


def keep_app_state(
    write_requests: DataFrame, talk_ids: DataFrame, state: AppState, progress: Outputs
) -> DataStreamWriter:
    """Apply each micro-batch to the three tables. Each tracks its processed requests, so they can commit independently."""
    talk_ids = materialize(talk_ids, "talk-ids")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df, "requests")
        run_concurrently(
            progress.spark,
            lambda: state.submit_ratings(batch_df, talk_ids),
            lambda: state.log_votes(batch_df),
            lambda: state.replay_class_requests(batch_df),
        )

    return for_each_batch(write_requests, progress, process_batch)
