"""Jobs that rank, serve and monitor watch-next recommendations."""

from pyspark.sql import DataFrame, SparkSession

from classreel.operators import running_mean
from classreel.operators import watch_next as ranking
from classreel.operators.skew import lookup
from classreel.operators.watch_next import LIST_LENGTH, DISPLAY_FIELDS
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs, RequestBatch
from classreel.plans.ratings import accepted_votes
from classreel.sources.workspace import materialize

__all__ = [
    "watch_next",
    "watch_next_requests",
    "recommendation_exposure",
    "watch_next_changes",
]


def watch_next(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Rank each talk's related talks by shared subjects, rating and shared tags, and write the top N with a reason.

    Results are written to the ``watch_next`` table, sorted by ``source_id``. A talk without related talks has no rows,
    and unrated talks are ranked with a rating of 0.
    """
    return store_recommendations(
        Inputs(spark, input_dir, check_columns=True),
        Outputs(spark, output_dir),
        list_length,
    )


def watch_next_requests(
    spark: SparkSession, input_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return a status and the recommendation cards to display for each watch-next request.

    A missing id returns 400 and an unknown id 404. Candidates are ranked only for the requested talks.
    """
    inputs = Inputs(spark, input_dir)
    requested_ids_df = (
        inputs.asked("watch_next", "talk_id").select("talk_id").distinct()
    )
    ranked_df = rank_watch_next(inputs, list_length, requested_ids_df)
    recommendations_df = ranking.explain_recommendations(
        ranked_df, inputs.talks(*DISPLAY_FIELDS)
    )
    return ranking.answer_watch_requests(
        inputs["read_requests"], inputs.talk_ids, recommendations_df
    )


def recommendation_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how often each talk is recommended, to identify talks that are overexposed or never shown.

    ``impressions`` counts the watch-next requests whose response included the talk.
    """
    inputs = Inputs(spark, input_dir)
    requests_df = inputs.asked("watch_next", "talk_id")
    return ranking.compute_exposure(
        inputs.talk_ids, inputs.candidates, rank_watch_next(inputs), requests_df
    )


def watch_next_changes(
    spark: SparkSession, input_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Preview the rank changes caused by pending rating requests, so only the affected lists need republishing.

    ``movement`` is ``entered``, ``dropped``, ``up`` or ``down``. Ratings are not persisted; use ``submit_ratings`` for
    that.
    """
    inputs = Inputs(spark, input_dir)
    pending_df = RequestBatch(
        inputs.stored("talk_ratings"), inputs["write_requests"], ["submit_rating"]
    ).requests
    updated_ratings_df = running_mean.apply_votes(
        inputs.ratings, accepted_votes(inputs, pending_df)
    )
    talks_df = (
        ranking.with_ratings(inputs.subjects, inputs.ratings)
        .join(updated_ratings_df, "talk_id", "left")
        .selectExpr(
            "talk_id",
            "subjects",
            "rating AS old_rating",
            "coalesce(avg_rating, rating) AS new_rating",
        )
    )
    talks_df = materialize(talks_df, "rerated-talks")
    affected_df = ranking.find_sources_with_candidates(
        inputs.candidates, talks_df.filter("old_rating != new_rating")
    )
    scored_df = ranking.compute_overlap_scores(
        _get_source_candidates(inputs, affected_df), talks_df, inputs.tags
    )
    return ranking.find_rank_changes(scored_df, list_length)


def rank_watch_next(
    inputs: Inputs,
    list_length: int = LIST_LENGTH,
    source_ids_df: DataFrame | None = None,
    ratings: DataFrame | None = None,
) -> DataFrame:
    """Return the top candidates for every talk, or only for the distinct ids in ``source_ids_df``.

    Uses the current ratings unless ``ratings`` is given.
    """
    candidates_df = (
        inputs.candidates
        if source_ids_df is None
        else _get_source_candidates(inputs, source_ids_df)
    )
    talks_df = ranking.with_ratings(
        inputs.subjects, inputs.ratings if ratings is None else ratings
    )
    return ranking.rank_candidates(
        ranking.compute_overlap_scores(candidates_df, talks_df, inputs.tags),
        list_length,
    )


def store_recommendations(
    inputs: Inputs, outputs: Outputs, list_length: int
) -> DataFrame:
    """Write the ``watch_next`` table, range-partitioned and sorted by ``source_id`` so that lookups can skip files."""
    recommendations_df = ranking.explain_recommendations(
        rank_watch_next(inputs, list_length), inputs.talks(*DISPLAY_FIELDS)
    )
    sorted_df = recommendations_df.repartitionByRange("source_id").sortWithinPartitions(
        "source_id", "rank"
    )
    return outputs["watch_next"].write(sorted_df)


def _get_source_candidates(inputs: Inputs, source_ids_df: DataFrame) -> DataFrame:
    return lookup(
        inputs.candidates, source_ids_df.toDF("source_id"), "source_id", "semi"
    )
