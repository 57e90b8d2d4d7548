"""Streaming jobs that update running mean ratings, and the recommendations based on them, from rating requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

from classreel.operators import watch_next
from classreel.operators.skew import lookup
from classreel.plans.app_state import AppState
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.sources.keyed import KeyedTable, is_delta
from classreel.sources.workspace import materialize
from classreel.streaming.feed import Feed, for_each_batch

__all__ = ["stream_submit_ratings", "stream_watch_next_refresh"]

_LIST_COLUMNS = ["source_id", "rank", "id", "subject_match", "rating", "tag_match"]


def stream_submit_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Update the running means in ``talk_ratings`` as rating requests arrive, and return the talks that received votes."""
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir)
    state = AppState(inputs, outputs, changes_only=True)
    job_outputs = outputs.section("stream_submit_ratings")
    writer_factory = partial(
        keep_ratings, talk_ids=inputs.talk_ids, state=state, progress=job_outputs
    )
    feed.run(inputs, "write_requests", job_outputs, writer_factory, ["submit_rating"])
    return (
        state.ratings.read()
        .filter("last_seq IS NOT NULL")
        .select("talk_id", "avg_rating", "num_votes", "last_seq")
    )


def stream_watch_next_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Update ``talk_ratings`` and every talk's recommendations as rating requests arrive."""
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir)
    state = AppState(inputs, outputs, changes_only=True)
    job_outputs = outputs.section("stream_watch_next_refresh")
    recommendations = LiveRecommendations(
        watch_next.compute_overlap_scores(
            inputs.candidates, inputs.subjects, inputs.tags
        ),
        state.ratings,
        job_outputs,
    )
    writer_factory = partial(
        keep_ratings,
        talk_ids=inputs.talk_ids,
        state=state,
        progress=job_outputs,
        lists=recommendations,
    )
    feed.run(inputs, "write_requests", job_outputs, writer_factory, ["submit_rating"])
    recommendations.refresh()
    return recommendations.table.read()


class LiveRecommendations:
    """Keeps the ``live_watch_next`` table in sync with the stored ``ratings``.

    Votes do not affect overlap scores, so ``scored_candidates`` is materialized once. Nor do they change the length
    of a recommendation list, so upserting by rank replaces the entire list.
    """

    def __init__(
        self, scored_candidates: DataFrame, ratings: KeyedTable, outputs: Outputs
    ):
        self._scored = materialize(
            scored_candidates.select("source_id", "id", "subject_match", "tag_match"),
            "scored-candidates",
        )
        self._ratings = ratings
        self._ranked_under: int | None = None
        self.table = KeyedTable(outputs["live_watch_next"], ["source_id", "rank"])

    def refresh(self) -> None:
        """Re-rank the lists that have a candidate whose rating was updated in the last batch.

        The first call ranks all lists, since the candidates may have changed since a previous run.
        """
        ratings_version = self._ratings.versions.version()
        next_version_number = self.table.versions.next_number()
        if self._ranked_under == ratings_version.number - 1 and is_delta(
            ratings_version
        ):
            affected_sources = watch_next.find_sources_with_candidates(
                self._scored, ratings_version.read(self._scored.sparkSession)
            )
            candidates = lookup(
                self._scored, affected_sources.toDF("source_id"), "source_id", "semi"
            )
            self.table.upsert(self._ranked(candidates), next_version_number)
        elif self._ranked_under != ratings_version.number:
            self.table.replace(self._ranked(self._scored), next_version_number)
        self._ranked_under = ratings_version.number

    def _ranked(self, candidates: DataFrame) -> DataFrame:
        avg_ratings = self._ratings.read().selectExpr("talk_id AS id", "avg_rating")
        rated_candidates = lookup(candidates, avg_ratings, "id", "left").withColumn(
            "rating", coalesce("avg_rating", lit(0.0))
        )
        return watch_next.rank_candidates(rated_candidates).select(_LIST_COLUMNS)


def keep_ratings(
    write_requests: DataFrame,
    talk_ids: DataFrame,
    state: AppState,
    progress: Outputs,
    lists: LiveRecommendations | None = None,
) -> DataStreamWriter:
    """Apply rating requests in ``seq`` order within a micro-batch and in arrival order across micro-batches.

    State is stored in a table rather than as per-key streaming state, so each micro-batch uses the same fold as the
    batch job and avoids sending all votes for a popular talk to a single task.
    """
    talk_ids = materialize(talk_ids, "talk-ids")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        state.submit_ratings(batch_df, talk_ids)
        if lists:
            lists.refresh()

    return for_each_batch(write_requests, progress, process_batch)
