"""Classroom updates that apply accepted requests to a snapshot to produce the next snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    desc,
    every,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

from classreel.functions.arrays import collect_in_order, array_or_empty
from classreel.operators import requests as rules
from classreel.operators.skew import lookup, running_totals, top_k, with_next
from classreel.sources import schemas
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize


def append_assignments(classrooms: DataFrame, assignments: DataFrame) -> DataFrame:
    """Append ``assignments`` in ``seq`` order to the classroom with the matching ``class_id``."""
    entries = collect_in_order(struct(*schemas.ASSIGNMENT.names), "seq")
    incoming = assignments.groupBy("class_id").agg(entries.alias("incoming"))
    merged = coalesce(concat(array_or_empty("assignments"), "incoming"), "assignments")
    return (
        classrooms.join(incoming, "class_id", "left")
        .withColumn("assignments", merged)
        .drop("incoming")
    )


def assign_if_absent(classrooms: DataFrame, additions: DataFrame) -> DataFrame:
    """Add each requested ``talk_id`` to the class's ``assigned_talks`` if not already present.

    New ids are appended in order of first request. Existing elements are preserved, including duplicates and nulls.
    """
    requested = (
        additions.groupBy("class_id", "talk_id")
        .agg(F.min("seq").alias("seq"))
        .groupBy("class_id")
        .agg(collect_in_order(col("talk_id"), "seq").alias("incoming"))
    )
    existing = array_or_empty("assigned_talks")
    merged = concat(existing, array_except(array_or_empty("incoming"), existing))
    return (
        classrooms.join(requested, "class_id", "left")
        .withColumn("assigned_talks", merged)
        .drop("incoming")
    )


def find_new_assignments(classrooms: DataFrame, additions: DataFrame) -> DataFrame:
    """Return the (``class_id``, ``talk_id``) pairs that ``assign_if_absent`` adds, each with its earliest ``seq``."""
    requested = additions.groupBy("class_id", "talk_id").agg(F.min("seq").alias("seq"))
    target_classes = classrooms.join(
        requested.select("class_id").distinct(), "class_id", "semi"
    )
    existing = target_classes.select(
        "class_id", explode(array_distinct("assigned_talks")).alias("talk_id")
    )
    return requested.join(existing, ["class_id", "talk_id"], "anti")


def build_addition_results(classrooms: DataFrame, additions: DataFrame) -> DataFrame:
    """Annotate each accepted request with a ``was_added`` flag and the resulting ``list_size`` of its class."""
    inserts = find_new_assignments(classrooms, additions).selectExpr(
        "seq", "true AS was_added"
    )
    flagged = materialize(
        additions.join(inserts, "seq", "left").fillna({"was_added": False}),
        "talk-additions",
    )
    totals = running_totals(
        flagged, "class_id", "seq", list_size=col("was_added").cast("bigint")
    )
    sizes = classrooms.select(
        "class_id", size(array_or_empty("assigned_talks")).alias("stored")
    )
    return (
        lookup(totals, sizes, "class_id")
        .withColumn("list_size", expr("list_size + stored"))
        .drop("stored")
    )


def replace_classrooms(classrooms: DataFrame, rosters: DataFrame) -> DataFrame:
    """Replace all classes that match a roster's name with the latest roster for that name.

    ``is_new`` flags classes created from a roster. Existing flags are preserved if ``classrooms`` has that column.
    """
    latest = top_k(rosters, "class_name", [desc("seq")], 1)
    unchanged = lookup(
        classrooms, rosters.select("class_name").distinct(), "class_name", "anti"
    )
    inserted = latest.selectExpr(
        "class_id", "class_name", "students", "assignments", "true AS is_new"
    )
    return union_all([unchanged, inserted]).fillna({"is_new": False})


def validate_in_order(
    write_requests: DataFrame, classrooms: DataFrame, retired_ids: DataFrame
) -> DataFrame:
    """Validate each roster and assignment request against the classes that exist as of its ``seq``.

    Sequential processing is unnecessary: rosters alone determine when each class is inserted and deleted, and an
    assignment only has to fall within that validity interval. A roster may not reuse an id from a stored class,
    an earlier roster request or ``retired_ids``.
    """
    rosters = materialize(
        _validate_roster_ids(write_requests, classrooms, retired_ids), "rosters"
    )
    inserted = rules.accepted(rosters).selectExpr(
        "class_id", "class_name", "seq AS inserted_at"
    )
    first_rosters = inserted.groupBy("class_name").agg(
        F.min("inserted_at").alias("first_roster")
    )

    # Replacing a class preserves its name, so a name stays valid from its first appearance.
    stored_names = (
        classrooms.select("class_name").distinct().withColumn("is_stored", lit(True))
    )
    known_names = stored_names.join(first_rosters, "class_name", "full")
    by_name = lookup(
        rules.parse_assignments(write_requests), known_names, "class_name", "left"
    )
    name_is_unknown = expr("(is_stored OR first_roster < seq) IS NOT TRUE")
    by_name = rules.reject(
        by_name, name_is_unknown, rules.NOT_FOUND, rules.UNKNOWN_CLASS
    )

    stored = lookup(
        classrooms.select("class_id", "class_name"), first_rosters, "class_name", "left"
    )
    new_intervals = with_next(inserted, "class_name", "inserted_at", "deleted_at")
    intervals = union_all(
        [stored.withColumnRenamed("first_roster", "deleted_at"), new_intervals]
    ).drop("class_name")
    by_id = rules.parse_talk_additions(write_requests)
    by_id = rules.flag_unknown_keys(by_id, intervals, "class_id", rules.UNKNOWN_CLASS)
    by_id = rules.reject(
        by_id,
        expr("seq < inserted_at OR seq > deleted_at"),
        rules.NOT_FOUND,
        rules.UNKNOWN_CLASS,
    )

    return union_all(
        [
            rosters,
            by_name.drop("is_stored", "first_roster"),
            by_id.drop("inserted_at", "deleted_at"),
        ]
    )


def replay_requests(classrooms: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the ``requests`` accepted by ``validate_in_order`` and return the resulting classroom snapshot."""
    rosters, by_name, by_id = (
        requests.filter(col("route") == route)
        for route in ("replace_class", "assign_video", "assign_talk")
    )
    active_classes = replace_classrooms(classrooms, rosters)
    targets = (
        active_classes.groupBy("class_name")
        .agg(F.min("class_id").alias("class_id"))
        .join(
            rosters.groupBy("class_name").agg(F.max("seq").alias("last_roster")),
            "class_name",
            "left",
        )
    )
    active_assignments = lookup(by_name.drop("class_id"), targets, "class_name").filter(
        "last_roster IS NULL OR last_roster < seq"
    )
    replayed = assign_if_absent(
        append_assignments(active_classes, active_assignments), by_id
    )
    return replayed.withColumn("assignments", array_or_empty("assignments"))


def _validate_roster_ids(
    write_requests: DataFrame, classrooms: DataFrame, retired_ids: DataFrame
) -> DataFrame:
    requested_ids = write_requests.filter(col("route") == "replace_class").select(
        "class_id", "seq"
    )
    id_availability = (
        union_all(
            [
                requested_ids,
                classrooms.select("class_id"),
                retired_ids.select("class_id"),
            ]
        )
        .groupBy("class_id")
        .agg(when(every(col("seq").isNotNull()), F.min("seq")).alias("free_for"))
    )
    rosters = lookup(
        rules.validate_rosters(write_requests), id_availability, "class_id", "left"
    )
    is_taken = expr("seq IS DISTINCT FROM free_for")
    return rules.reject(rosters, is_taken, rules.CONFLICT, rules.CLASS_ID_TAKEN).drop(
        "free_for"
    )
