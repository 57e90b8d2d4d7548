"""Point-in-time reconstruction of lookup responses as votes and assignments update the store.

Requests are replayed with an as-of join rather than sequentially. Each write becomes an event with the new state of
a talk or class, each lookup becomes a probe, and one sorted scan matches each probe to the latest preceding event.
The scan is range-partitioned, so the events and probes of a hot key are distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    isnull,
    lit,
    size,
    struct,
    when,
)

from classreel.functions.arrays import collect_in_order, array_or_empty
from classreel.functions.text import is_filled
from classreel.operators import (
    classroom_updates,
    requests,
    running_mean,
    vote_log,
    watch_next,
)
from classreel.operators.classroom_views import video_ids
from classreel.operators.skew import (
    lookup,
    running_max,
    running_totals,
    top_k,
    with_next,
)
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize

ROUTES = ("talk_stats", "rating_summary", "watch_next", "class_videos", "class_talks")
_METRIC_COLUMNS = ("avg_rating", "total_votes", "list_size")


def with_write_visibility(
    read_requests: DataFrame, write_requests: DataFrame
) -> DataFrame:
    """Annotate each lookup with its visibility cutoff (``before``) and latest visible write (``last_write``).

    ``before`` is the lowest ``seq`` among writes received after the lookup. Writes with a lower ``seq`` are visible;
    if ``before`` is null, all writes are visible.
    """
    writes = write_requests.filter("received_at IS NOT NULL").selectExpr(
        "received_at", "seq AS write_seq"
    )
    timeline = union_all([read_requests.filter(col("route").isin(*ROUTES)), writes])
    reverse_order = [
        desc_nulls_first("received_at"),
        asc_nulls_first("write_seq"),
        "seq",
    ]
    reads = running_max(
        timeline, reverse_order, bitwise_not("write_seq"), "before"
    ).filter("write_seq IS NULL")
    reads = reads.selectExpr("seq", "route", "arg", "~before AS before", "0 AS key")
    return as_of_join(
        reads, write_requests.selectExpr("0 AS key", "seq AS at", "seq AS last_write")
    ).drop("key")


def as_of_join(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Left join each probe to the value columns of the latest event with the same ``key`` and ``at < before``.

    Within a key, events with a null ``at`` sort first and probes with a null ``before`` sort last.
    """
    value_cols = [name for name in events.columns if name not in ("key", "at")]
    is_probe = isnull("event")
    timeline = union_all(
        [probes, events.select("key", struct("key", "at", *value_cols).alias("event"))]
    )
    # The hash acts as a salt, so probes with the same key and cutoff can be split across range partitions.
    order = [
        "key",
        is_probe & isnull("before"),
        coalesce("before", "event.at"),
        ~is_probe,
        F.hash(*probes.columns),
    ]
    forward_filled = running_max(timeline, order, col("event"), "latest").filter(
        is_probe
    )
    latest = when(col("latest.key") == col("key"), col("latest"))
    return forward_filled.select(
        *probes.columns, *(latest[name].alias(name) for name in value_cols)
    )


def rating_events(
    talk_ids: DataFrame, stored_ratings: DataFrame, votes: DataFrame
) -> DataFrame:
    """Build events with each talk's running mean and vote count, initially and after each accepted vote."""
    initial = talk_ids.join(stored_ratings, "talk_id", "left").selectExpr(
        "talk_id",
        "coalesce(avg_rating, 0) AS avg_rating",
        "coalesce(num_votes, 0) AS total_votes",
    )
    updates = running_mean.vote_receipts(stored_ratings, votes).withColumnRenamed(
        "new_avg", "avg_rating"
    )
    return _states_to_events("talk_stats", "talk_id", initial, updates)


def log_events(logged_votes: DataFrame, write_requests: DataFrame) -> DataFrame:
    """Build events with each rated talk's mean and count from the vote log, initially and after each accepted vote."""
    initial = materialize(
        vote_log.vote_totals(vote_log.valid_votes(logged_votes), "talk_id"),
        "log-totals",
    )
    votes = vote_log.valid_votes(requests.validate_log_votes(write_requests)).select(
        "seq", "talk_id", "rating"
    )
    updates = vote_log.running_log_rating(materialize(votes, "logged-votes"), initial)
    return _states_to_events(
        "rating_summary",
        "talk_id",
        initial.select("*", vote_log.published_mean()),
        updates,
    )


def class_events(classrooms: DataFrame, write_requests: DataFrame) -> DataFrame:
    """Build events with each class's video and talk list sizes, initially and after each change.

    Deleting a class emits tombstone events with a null size.
    """
    validated = classroom_updates.validate_in_order(
        write_requests, classrooms, classrooms
    )
    accepted = materialize(requests.accepted(validated).drop("body"), "class-requests")
    classes = union_all([classrooms, accepted.filter("route = 'replace_class'")])

    # A class is deleted by the next roster with the same name. Videos go to the minimum active class id for a name.
    rosters = accepted.filter("route = 'replace_class'").select(
        "class_id", "class_name", "seq"
    )
    first_rosters = rosters.groupBy("class_name").agg(F.min("seq").alias("end"))
    intervals = union_all(
        [
            lookup(classrooms, first_rosters, "class_name"),
            with_next(rosters, "class_name", "seq", "end"),
        ]
    )
    deletions = intervals.filter("end IS NOT NULL").selectExpr("class_id", "end AS seq")
    target_classes = (
        classes.groupBy("class_name", "seq")
        .agg(F.min("class_id"))
        .toDF("key", "at", "class_id")
    )
    videos = accepted.filter("route = 'assign_video'").selectExpr(
        "class_name AS key", "seq AS before", "seq"
    )
    videos = materialize(as_of_join(videos, target_classes), "placed-videos")

    initial_videos = classes.select(
        "class_id", "seq", size(video_ids()).alias("list_size")
    )
    video_updates = running_totals(videos, "class_id", "seq", added=lit(1))
    video_updates = lookup(video_updates, initial_videos.drop("seq"), "class_id")
    video_updates = video_updates.withColumn(
        "list_size", col("list_size") + col("added")
    )
    initial_talks = classes.select(
        "class_id", "seq", size(array_or_empty("assigned_talks")).alias("list_size")
    )
    additions = accepted.filter("route = 'assign_talk'").select(
        "seq", "class_id", "talk_id"
    )
    talk_updates = classroom_updates.build_addition_results(
        classes.drop("seq", "talk_id"), additions
    )
    video_events = _states_to_events(
        "class_videos", "class_id", initial_videos, video_updates, deletions
    )
    return video_events.unionByName(
        _states_to_events(
            "class_talks", "class_id", initial_talks, talk_updates, deletions
        )
    )


def replay_lookups(reads: DataFrame, events: DataFrame, scored: DataFrame) -> DataFrame:
    """Reconstruct responses from ``events`` for the lookups returned by ``with_write_visibility``.

    ``scored`` contains all recommendation candidates with their subject and tag overlap scores.
    """
    route = col("route")
    is_watch_next = col("route") == "watch_next"
    responses = as_of_join(
        reads.withColumn(
            "key", _key(when(is_watch_next, "talk_stats").otherwise(route), "arg")
        ),
        events,
    )
    is_summary = route == "rating_summary"
    status = (
        when(is_watch_next & ~is_filled(col("arg")), requests.BAD_REQUEST)
        .when(
            is_summary | coalesce("total_votes", "list_size").isNotNull(), requests.OK
        )
        .otherwise(requests.NOT_FOUND)
    )

    def get_metric(name: str) -> Column:
        return when(~is_watch_next, coalesce(name, when(is_summary, 0))).alias(name)

    recommendations = _recommendations_as_of(
        reads.filter(is_watch_next), events.filter("key.route = 'talk_stats'"), scored
    )
    responses = responses.withColumn(
        "moment", when(is_watch_next, struct("arg", "before"))
    )
    return lookup(responses, recommendations, "moment", "left").select(
        *(
            "seq",
            "route",
            "last_write",
            status.alias("status"),
            get_metric("avg_rating"),
            get_metric("total_votes"),
        ),
        when(is_watch_next & (status == requests.OK), array_or_empty("next_ids")).alias(
            "next_ids"
        ),
        "list_size",
    )


def _recommendations_as_of(
    reads: DataFrame, ratings: DataFrame, scored: DataFrame
) -> DataFrame:
    """Compute ``next_ids`` for each distinct ``moment`` (requested talk id and write visibility cutoff)."""
    limit = watch_next.LIST_LENGTH
    # Ratings only break ties on subject_match, so candidates below the lowest top-k score can be pruned.
    thresholds = (
        top_k(scored, "source_id", [desc("subject_match")], limit)
        .groupBy("source_id")
        .min("subject_match")
    )
    eligible = lookup(
        scored, thresholds.toDF("source_id", "least"), "source_id"
    ).filter("subject_match >= least")
    queries = reads.selectExpr(
        "arg AS source_id", "before", "struct(arg, before) AS moment"
    ).distinct()
    candidates = lookup(
        queries,
        eligible.select("source_id", "id", "subject_match", "tag_match"),
        "source_id",
    )
    rated = as_of_join(
        candidates.withColumn("key", _key(lit("talk_stats"), "id")), ratings
    )
    ranked = watch_next.rank_candidates(
        rated.withColumn("source_id", col("moment")), limit, "avg_rating"
    )
    return (
        ranked.groupBy("source_id")
        .agg(collect_in_order(col("id"), "rank"))
        .toDF("moment", "next_ids")
    )


def _states_to_events(route: str, id_column: str, *states: DataFrame) -> DataFrame:
    all_states = union_all(states)
    metric_cols = [name for name in _METRIC_COLUMNS if name in all_states.columns]
    return all_states.select(
        _key(lit(route), id_column).alias("key"), col("seq").alias("at"), *metric_cols
    )


def _key(route: Column, id_column: str) -> Column:
    return struct(route.alias("route"), col(id_column).alias("id"))
