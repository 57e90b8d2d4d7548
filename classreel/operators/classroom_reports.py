"""Teacher-facing reports on class assignments and student engagement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    nullif,
    posexplode,
    size,
    struct,
    trim,
    trunc,
    try_divide,
    try_element_at,
)

from classreel.functions.dates import calendar_date, month_label, utc_date
from classreel.functions.text import duration_seconds, is_filled
from classreel.operators.baskets import top_cooccurring_items, shared_items
from classreel.operators.classroom_views import (
    UNKNOWN_TEACHER,
    assignment_entries,
    class_members,
    class_videos,
    dated_entries,
    reconcile_assignments,
    student_ids,
    video_ids,
)
from classreel.operators.skew import lookup, spread, top_k
from classreel.operators.taxonomy import FALLBACK_SUBJECT
from classreel.operators.vote_log import exact_mean, vote_totals
from classreel.operators.watch_next import LIST_LENGTH
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize


def class_participation(classrooms: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute the students' participation rate and mean rating for each class and assigned video."""
    student_votes = materialize(
        vote_totals(votes, "student_id", col("talk_id").alias("video_id")),
        "student-votes",
    )
    class_votes = (
        shared_items(
            class_members(classrooms),
            class_videos(classrooms),
            student_votes,
            "video_id",
        )
        .groupBy("class_id", "video_id")
        .agg(
            count("*").alias("voters"),
            F.sum("total_votes").alias("total_votes"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    assigned = classrooms.withColumn(
        "class_size", size(student_ids()).cast("bigint")
    ).select(
        "class_id", explode(array_distinct(video_ids())).alias("video_id"), "class_size"
    )
    return (
        assigned.join(class_votes, ["class_id", "video_id"], "left")
        .fillna({"voters": 0, "total_votes": 0})
        .withColumns(
            {
                "mean_rating": exact_mean(),
                "participation": try_divide("voters", "class_size"),
            }
        )
        .drop("rating_sum")
    )


def pending_talks(classrooms: DataFrame, votes: DataFrame) -> DataFrame:
    """Count each student's ``assigned`` and ``rated`` videos across classes and list those still ``pending``."""
    # Repartition students before the join and explode so that large classes do not cause skew.
    members = spread(class_members(classrooms), "class_id", "student_id")
    video_lists = classrooms.select(
        "class_id", array_distinct(video_ids()).alias("videos")
    )
    assigned = lookup(members, video_lists, "class_id").selectExpr(
        "student_id", "explode_outer(videos) AS video_id"
    )
    rated = votes.selectExpr("student_id", "talk_id AS video_id", "true AS is_rated")
    return (
        union_all([assigned.withColumn("is_due", lit(True)), rated])
        .groupBy("student_id", "video_id")
        .agg(F.max("is_due").alias("is_due"), F.max("is_rated").alias("is_rated"))
        .filter("is_due")
        .groupBy("student_id")
        .agg(
            count("video_id").alias("assigned"),
            count("is_rated").alias("rated"),
            expr(
                "sort_array(collect_list(video_id) FILTER (WHERE is_rated IS NULL))"
            ).alias("pending"),
        )
    )


def subject_coverage(
    classrooms: DataFrame,
    subjects: DataFrame,
    taxonomy: DataFrame,
    fallback: str = FALLBACK_SUBJECT,
) -> DataFrame:
    """Compute the count and share of each class's talks per subject, including subjects with no talks."""
    talks = lookup(
        class_videos(classrooms),
        subjects.selectExpr("talk_id AS video_id", "subjects"),
        "video_id",
    )
    coverage = (
        talks.select("class_id", posexplode("subjects").alias("index", "subject"))
        .groupBy("class_id", "subject")
        .agg(count("*").alias("talks"), count_if(col("index") == 0).alias("talks_led"))
        .groupBy("class_id")
        .agg(
            map_from_entries(collect_list(struct("subject", "talks"))).alias(
                "by_subject"
            ),
            F.sum("talks_led").alias("class_talks"),
        )
    )
    all_subjects = taxonomy.agg(
        array_union(collect_set("subject"), array(lit(fallback)))
    ).scalar()
    return (
        classrooms.select("class_id")
        .join(coverage, "class_id", "left")
        .withColumn("subject", explode(all_subjects))
        .withColumn(
            "talk_count", coalesce(try_element_at("by_subject", "subject"), lit(0))
        )
        .select(
            "class_id",
            "subject",
            "talk_count",
            try_divide("talk_count", "class_talks").alias("share"),
        )
    )


def class_suggestions(
    classrooms: DataFrame, recommendations: DataFrame, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return the top unassigned talks per class, ranked by how many of its assigned talks recommend them."""
    assigned = reconcile_assignments(classrooms).select(
        "class_id", explode("merged_talks").alias("source_id")
    )
    candidates = (
        lookup(assigned, recommendations.select("source_id", "id", "rank"), "source_id")
        .groupBy("class_id", col("id").alias("talk_id"))
        .agg(count("*").alias("sources"), F.min("rank").alias("best_rank"))
        .join(assigned.toDF("class_id", "talk_id"), ["class_id", "talk_id"], "anti")
    )
    top_candidates = top_k(
        candidates, "class_id", [desc("sources"), "best_rank", "talk_id"], list_length
    )
    return top_candidates.select("class_id", "rank", "talk_id", "sources", "best_rank")


def co_assigned(
    classrooms: DataFrame, list_length: int = LIST_LENGTH, min_classes: int = 2
) -> DataFrame:
    """Return the videos most often co-assigned with each video, requiring at least ``min_classes`` shared classes."""
    videos = class_videos(classrooms)
    return (
        top_cooccurring_items(videos.toDF("basket", "item"), list_length, min_classes)
        .selectExpr(
            "item AS video_id", "rank", "other AS other_id", "baskets AS shared_classes"
        )
        .join(
            videos.groupBy("video_id").agg(count("*").alias("video_classes")),
            "video_id",
        )
    )


def audit_assignments(classrooms: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return the stored assignments that fail at least one data quality check, with a flag per check."""
    entries = assignment_entries(classrooms)
    duplicates = (
        entries.filter(is_filled(col("video_id")))
        .groupBy("class_id", "video_id")
        .agg(F.min("entry_pos").alias("first_pos"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_known = col("subjects").isNotNull()
    flags = {
        "unknown_video": ~is_known,
        "bad_date": is_filled(col("date_text"))
        & calendar_date(col("date_text")).isNull(),
        "subject_mismatch": is_known
        & is_filled(col("subject"))
        & ~array_contains("subjects", col("subject")),
        "is_repeat": expr("(entry_pos > first_pos) IS TRUE"),
        "no_teacher": ~is_filled(col("prof_email")),
    }
    enriched = lookup(entries, duplicates, ["class_id", "video_id"], "left")
    return (
        lookup(
            enriched,
            subjects.selectExpr("talk_id AS video_id", "subjects"),
            "video_id",
            "left",
        )
        .withColumns(flags)
        .filter(" OR ".join(flags))
        .select("class_id", "entry_pos", "video_id", *flags)
    )


def teacher_activity(classrooms: DataFrame) -> DataFrame:
    """Count assignments, classes and videos per teacher and month. Emails are trimmed and lowercased."""
    teacher = coalesce(nullif(lower(trim("prof_email")), lit("")), lit(UNKNOWN_TEACHER))
    return (
        assignment_entries(classrooms)
        .filter(is_filled(col("video_id")))
        .groupBy(
            teacher.alias("teacher"),
            month_label(calendar_date(col("date_text"))).alias("assigned_month"),
        )
        .agg(
            count("*").alias("entries"),
            count_distinct("class_id").alias("class_count"),
            count_distinct("video_id").alias("video_count"),
        )
    )


def weekly_workload(
    classrooms: DataFrame, talks: DataFrame, max_minutes: float
) -> DataFrame:
    """Count distinct videos and sum known durations per class and week, flagging weeks over ``max_minutes``.

    ``talks`` has ``talk_id`` and ``duration``. Weeks start on Monday; assignments without a valid date are excluded.
    """
    week_start = trunc("assigned_on", "week").alias("week_start")
    assigned = (
        dated_entries(classrooms).select("class_id", week_start, "video_id").distinct()
    )
    durations = talks.select(
        col("talk_id").alias("video_id"),
        duration_seconds(col("duration")).alias("seconds"),
    )
    return (
        lookup(assigned, durations, "video_id", "left")
        .groupBy("class_id", "week_start")
        .agg(
            count("*").alias("videos"),
            count("seconds").alias("timed_videos"),
            expr("coalesce(sum(seconds), 0) / 60").alias("minutes"),
        )
        .withColumn("is_overloaded", col("minutes") > max_minutes)
    )


def unmatched_voters(classrooms: DataFrame, votes: DataFrame) -> DataFrame:
    """Return voters who are not on any roster, with their ``total_votes``. These votes count towards no class.

    ``listed_as`` is the minimum roster email that matches after trimming and lowercasing, and ``class_count`` is
    the number of classes with such a match.
    """
    members = class_members(classrooms)
    normalized_email = lower(trim("student_id")).alias("address")
    roster_emails = members.groupBy(normalized_email).agg(
        F.min("student_id").alias("listed_as"),
        count_distinct("class_id").alias("class_count"),
    )
    unmatched = vote_totals(votes, "student_id").join(
        members.select("student_id").distinct(), "student_id", "anti"
    )
    enriched = lookup(
        unmatched.select("student_id", "total_votes", normalized_email),
        roster_emails,
        "address",
        "left",
    )
    return enriched.drop("address").fillna({"class_count": 0})


def rating_at_assignment(classrooms: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each dated assignment with its video's vote count and mean rating as of the start of that day.

    This as-of join unions daily vote totals and assignment dates into one timeline per video, so window partition
    size is bounded by the number of days rather than the number of votes.
    """
    entries = dated_entries(classrooms)
    join_keys = ["video_id", "assigned_on"]
    daily_votes = vote_totals(
        votes,
        col("talk_id").alias("video_id"),
        utc_date(col("voted_at")).alias("assigned_on"),
    )
    assignment_dates = entries.select(
        *join_keys, lit(True).alias("is_asked")
    ).distinct()
    cumulative_window = Window.partitionBy("video_id").orderBy(
        "assigned_on", asc_nulls_last("is_asked")
    )
    prior_ratings = (
        union_all([assignment_dates, daily_votes])
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("total_votes", "rating_sum")
            }
        )
        .filter("is_asked")
        .select(
            *join_keys,
            coalesce("total_votes", lit(0)).alias("votes_before"),
            exact_mean().alias("mean_before")
        )
    )
    return lookup(entries, prior_ratings, join_keys)
