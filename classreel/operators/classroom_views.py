"""App-facing classroom views. Each class stores its lists as array columns, so most views need no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

from classreel.functions.arrays import array_or_empty
from classreel.functions.dates import calendar_date
from classreel.functions.text import is_filled
from classreel.operators.requests import NOT_FOUND, OK
from classreel.operators.skew import lookup
from classreel.sources import schemas

# Placeholder shown when a teacher's email is missing.
UNKNOWN_TEACHER = "Sconosciuto"


def video_ids() -> Column:
    """Return a classroom's non-empty assigned video ids, preserving order and duplicates. Never null."""
    return F.filter(array_or_empty("assignments.video_id"), is_filled)


def student_ids() -> Column:
    """Return a classroom's distinct non-empty student ids. Never null."""
    return array_distinct(F.filter(array_or_empty("students"), is_filled))


def class_videos(classrooms: DataFrame) -> DataFrame:
    """Return distinct pairs of ``class_id`` and assigned ``video_id``."""
    return classrooms.select(
        "class_id", explode(array_distinct(video_ids())).alias("video_id")
    )


def class_members(classrooms: DataFrame) -> DataFrame:
    """Return distinct pairs of ``class_id`` and ``student_id``."""
    return classrooms.select("class_id", explode(student_ids()).alias("student_id"))


def assignment_entries(classrooms: DataFrame) -> DataFrame:
    """Explode assignments into one row each, with ``class_id`` and the 1-based position ``entry_pos``."""
    entries = classrooms.select(
        "class_id", posexplode("assignments").alias("index", "entry")
    )
    return entries.selectExpr("class_id", "index + 1 AS entry_pos", "entry.*")


def dated_entries(classrooms: DataFrame) -> DataFrame:
    """Return the assignments that have a video id and a valid date.

    The output columns are ``class_id``, ``entry_pos``, ``video_id`` and ``assigned_on``.
    """
    assigned_on = calendar_date(col("date_text")).alias("assigned_on")
    entries = assignment_entries(classrooms).select(
        "class_id", "entry_pos", "video_id", assigned_on
    )
    return entries.filter(is_filled(col("video_id")) & col("assigned_on").isNotNull())


def class_video_ids(requests: DataFrame, classrooms: DataFrame) -> DataFrame:
    """Look up the class name and ``video_ids`` for each request by ``class_id``."""
    return _build_responses(
        requests, classrooms, col("class_name"), video_ids().alias("video_ids")
    )


def class_assigned_talks(requests: DataFrame, classrooms: DataFrame) -> DataFrame:
    """Look up the stored ``assigned_talks`` for each request by ``class_id``."""
    return _build_responses(
        requests, classrooms, array_or_empty("assigned_talks").alias("assigned_talks")
    )


def assigned_talk_count(classrooms: DataFrame) -> DataFrame:
    """Count the ``entries`` with a video id and the distinct ``videos`` for each class."""
    return classrooms.select(
        "class_id", "class_name", video_ids().alias("ids")
    ).selectExpr(
        "class_id",
        "class_name",
        "bigint(size(ids)) AS entries",
        "bigint(size(array_distinct(ids))) AS videos",
    )


def latest_assignments(classrooms: DataFrame) -> DataFrame:
    """Deduplicate each class's videos in first-occurrence order, keeping the teacher and date of the last entry."""

    def with_index(entry: Column, index: Column) -> Column:
        return struct(
            entry["video_id"].alias("video_id"),
            index.alias("index"),
            entry.alias("entry"),
        )

    def get_run_boundaries(offset: int) -> Column:
        return F.filter(
            "runs",
            lambda item, i: ~item["video_id"].eqNullSafe(
                get("runs", i + offset)["video_id"]
            ),
        )

    # Sorting by video id and index puts each video in a contiguous run bounded by its first and last entries.
    runs = sort_array(
        F.filter(
            transform("assignments", with_index),
            lambda item: is_filled(item["video_id"]),
        )
    )
    videos = zip_with(
        get_run_boundaries(-1),
        get_run_boundaries(1),
        lambda first, last: struct(first["index"], last["entry"].alias("entry")),
    )
    return (
        classrooms.select("class_id", runs.alias("runs"))
        .select(
            "class_id", posexplode(sort_array(videos)["entry"]).alias("index", "entry")
        )
        .select(
            "class_id",
            "entry.video_id",
            (col("index") + 1).alias("list_pos"),
            coalesce("entry.prof_email", lit(UNKNOWN_TEACHER)).alias("prof_email"),
            coalesce("entry.date_text", lit("")).alias("date_text"),
        )
    )


def reconcile_assignments(classrooms: DataFrame) -> DataFrame:
    """Compare each class's ``assignments`` with its ``assigned_talks`` and union their ids into ``merged_talks``."""
    return classrooms.select(
        "class_id",
        array_distinct(video_ids()).alias("in_list"),
        array_distinct(F.filter(array_or_empty("assigned_talks"), is_filled)).alias(
            "in_set"
        ),
    ).selectExpr(
        "class_id",
        "bigint(size(array_intersect(in_list, in_set))) AS in_both",
        "bigint(size(array_except(in_list, in_set))) AS list_only",
        "bigint(size(array_except(in_set, in_list))) AS set_only",
        "array_union(in_set, in_list) AS merged_talks",
    )


def to_documents(classrooms: DataFrame) -> DataFrame:
    """Convert classrooms to the app's document schema."""
    field_pairs = zip(schemas.TABLES["classrooms"], schemas.CLASSROOM_DOCUMENT)
    return classrooms.select(
        *(col(src.name).cast(dst.dataType).alias(dst.name) for src, dst in field_pairs)
    )


def from_documents(documents: DataFrame) -> DataFrame:
    """Invert ``to_documents``, treating null arrays as empty to match the app's behavior."""
    field_pairs = zip(schemas.TABLES["classrooms"], schemas.CLASSROOM_DOCUMENT)
    classrooms = documents.select(
        *(col(src.name).cast(dst.dataType).alias(dst.name) for dst, src in field_pairs)
    )
    return classrooms.withColumns(
        {
            name: array_or_empty(name)
            for name in ("students", "assignments", "assigned_talks")
        }
    )


def _build_responses(
    requests: DataFrame, classrooms: DataFrame, *response_cols: Column
) -> DataFrame:
    responses = classrooms.select("class_id", lit(OK).alias("status"), *response_cols)
    return lookup(requests, responses, "class_id", "left").fillna({"status": NOT_FOUND})
