"""Jobs that serve the app's read requests in batch and monitor its traffic."""

from pyspark.sql import DataFrame, SparkSession

from classreel.operators import (
    catalog,
    classroom_views,
    history,
    requests,
    search,
    traffic,
    watch_next,
)
from classreel.operators.search_suggestions import MAX_EDITS, suggest_searches
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.plans.ratings import accepted_votes
from classreel.session import run_concurrently
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize

__all__ = [
    "talk_detail_lookup",
    "talk_document_lookup",
    "talk_stats_lookup",
    "search_talks",
    "search_by_subject",
    "search_hit_counts",
    "search_suggestions",
    "class_video_ids",
    "class_assigned_talks",
    "request_outcomes_daily",
    "approx_hot_talks",
    "traffic_replay",
]


def talk_detail_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the detail page for each talk detail request, with placeholders for missing values."""
    inputs = Inputs(spark, input_dir)
    pages_df = search.talk_detail_view(inputs.talks(*search.PAGE_FIELDS))
    return search.lookup_talks(inputs.asked("talk_detail", "talk_id"), pages_df)


def talk_document_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full document and current rating for each talk detail request, preserving nulls.

    Without a stored catalog, only the requested documents are built.
    """
    inputs = Inputs(spark, input_dir)
    requests_df = inputs.asked("talk_detail", "talk_id")
    documents_df = inputs.catalog
    if documents_df is None:
        requested_ids_df = catalog.distinct_ids(
            requests_df.withColumnRenamed("talk_id", "id")
        )
        documents_df = catalog.build_catalog(
            inputs.exports, inputs.taxonomy, requested_ids_df
        )
    rated_df = catalog.attach_ratings(
        documents_df.select("_id", *catalog.DOCUMENT_FIELDS), inputs.ratings
    )
    return search.lookup_talks(
        requests_df, rated_df.withColumnRenamed("_id", "talk_id")
    )


def talk_stats_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the stored running mean and vote count for each stats request that matches a known talk."""
    inputs = Inputs(spark, input_dir)
    return search.talk_stats(
        inputs.asked("talk_stats", "talk_id"), inputs.talk_ids, inputs.ratings
    )


def search_talks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Route teachers' search queries to an id lookup or a subject search and return the matching talks.

    A query that contains only digits after trimming is treated as an id. ``outcome`` is ``hit`` on a match, otherwise
    ``not_found`` for an id and ``empty`` for a subject.
    """
    inputs = Inputs(spark, input_dir)
    return search.search_talks(
        inputs.asked("search", "search_text"), inputs.talks("subjects", "title")
    )


def search_by_subject(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the talks for each school subject to ``subject_lists``, partitioned by subject."""
    inputs = Inputs(spark, input_dir, check_columns=True)
    subject_lists_df = search.search_by_subject(inputs.talks("subjects", "title"))
    stored_df = Outputs(spark, output_dir)["subject_lists"].write(
        subject_lists_df, partition_by=["subject"]
    )
    # Empty-string partition values are read back as null. Subjects are never null, so restoring them is safe.
    return stored_df.fillna({"subject": ""})


def search_hit_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the requests and matching talks per search query, to identify zero-result searches."""
    inputs = Inputs(spark, input_dir)
    return search.count_search_hits(
        inputs.asked("search", "search_text"), inputs.subjects
    )


def search_suggestions(
    spark: SparkSession, input_dir: str, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest corrections that the app can offer for teachers' zero-result search queries."""
    inputs = Inputs(spark, input_dir)
    return suggest_searches(
        inputs.asked("search", "search_text"),
        inputs.subjects,
        inputs.taxonomy,
        max_edits,
    )


def class_video_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the class's list of assigned videos for each ``class_videos`` request.

    Order and duplicates are preserved. An unknown class returns 404.
    """
    inputs = Inputs(spark, input_dir)
    return classroom_views.class_video_ids(
        inputs.asked("class_videos", "class_id"), inputs.classrooms
    )


def class_assigned_talks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the class's set of assigned talks for each ``class_talks`` request.

    The set is returned as stored. An unknown class returns 404.
    """
    inputs = Inputs(spark, input_dir)
    return classroom_views.class_assigned_talks(
        inputs.asked("class_talks", "class_id"), inputs.classrooms
    )


def request_outcomes_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rating, assignment and watch-next requests by day and status."""
    inputs = Inputs(spark, input_dir)
    return traffic.count_daily_outcomes(
        submit_rating=requests.validate_votes(
            inputs["write_requests"], inputs.talk_ids
        ),
        assign_video=requests.validate_assignments(
            inputs["write_requests"], inputs.classrooms
        ),
        watch_next=requests.validate_watch_requests(
            inputs["read_requests"], inputs.talk_ids
        ),
    )


def approx_hot_talks(
    spark: SparkSession, input_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the talks that account for a large share of all lookups, as candidates for caching.

    Every id with at least ``min_share`` of the lookups is listed, whether or not it is a known talk.
    """
    return traffic.find_hot_talks(Inputs(spark, input_dir)["read_requests"], min_share)


def traffic_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct each lookup's point-in-time response by replaying votes and assignments over the input tables.

    A lookup sees all writes preceding the first write received after it; ``last_write`` is the last visible write.
    Depending on the route, the result populates ``avg_rating`` and ``total_votes``, ``next_ids`` or ``list_size``.
    """
    inputs = Inputs(spark, input_dir)
    writes_df = inputs["write_requests"]
    reads_df, scored_df, *event_dfs = run_concurrently(
        spark,
        lambda: materialize(
            history.with_write_visibility(inputs["read_requests"], writes_df), "lookups"
        ),
        lambda: materialize(
            watch_next.compute_overlap_scores(
                inputs.candidates, inputs.subjects, inputs.tags
            ),
            "candidates",
        ),
        lambda: history.rating_events(
            inputs.talk_ids, inputs.starting_ratings, accepted_votes(inputs, writes_df)
        ),
        lambda: history.log_events(inputs["vote_log"], writes_df),
        lambda: history.class_events(inputs["classrooms"], writes_df),
    )
    return history.replay_lookups(
        reads_df, materialize(union_all(event_dfs), "events"), scored_df
    )
