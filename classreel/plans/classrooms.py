"""Jobs that update the stored classrooms.

The jobs can share an output directory: each resumes from the latest ``classrooms`` version there, or from the input
table if there is none, and applies only unprocessed requests. All requests are logged in
``classroom_requests``, with a status and error for rejected ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from classreel.functions.arrays import array_or_empty
from classreel.operators import classroom_updates, classroom_views, requests
from classreel.plans.app_state import LAST_SEGMENT, AppState
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.sources import schemas
from classreel.sources.documents import scan_documents, write_documents
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize

__all__ = [
    "assignment_request_validation",
    "assign_videos",
    "assign_talks_if_absent",
    "assign_talk_receipts",
    "replace_classrooms",
    "classroom_request_replay",
    "classroom_documents_reload",
]


def assignment_request_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse and validate raw assignment requests, returning typed rows with status, error and target class.

    Class name, video and teacher are required; the video need not be a known talk. If several classes share the name,
    the one with the lowest id is the target.
    """
    inputs = Inputs(spark, input_dir)
    validated = requests.validate_assignments(
        inputs["write_requests"], inputs.classrooms
    )
    return validated.select(
        "seq", "class_name", *schemas.ASSIGNMENT.names, "status", "error", "class_id"
    )


def assign_videos(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append teachers' assignment requests to the target class's list in arrival order.

    Duplicates are kept. ``appended`` counts the entries added by this run.
    """
    state, raw_requests = _open(spark, input_dir, output_dir)
    state.assign_videos(raw_requests)
    classes = state.classrooms.read().select("class_id", "class_name", "assignments")
    return _with_count(classes, state.assignment_log(LAST_SEGMENT), "appended")


def assign_talks_if_absent(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add requested talks to each class's set of assigned talks, skipping those already present.

    New talks are appended in order of first request. ``added`` counts the talks added by this run.
    """
    state, raw_requests = _open(spark, input_dir, output_dir)
    state.assign_talks(raw_requests)
    classes = state.classrooms.read().select(
        "class_id", array_or_empty("assigned_talks").alias("assigned_talks")
    )
    return _with_count(classes, state.new_assigned_talks(LAST_SEGMENT), "added")


def assign_talk_receipts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a response per talk assignment request: its status, whether the talk was added, and the set's size.

    Like ``vote_receipts``, this evaluates all requests starting from the input state and writes no output tables.
    """
    inputs = Inputs(spark, input_dir)
    validated = requests.validate_talk_additions(
        inputs["write_requests"], inputs["classrooms"]
    )
    validated = materialize(
        validated.select("seq", "class_id", "talk_id", "status"), "talk-requests"
    )
    receipts = classroom_updates.build_addition_results(
        inputs["classrooms"], requests.accepted(validated)
    )
    status = col("status")
    message = when(status == requests.OK, requests.TALK_ASSIGNED)
    message = message.when(status == requests.NOT_FOUND, requests.UNKNOWN_CLASS)
    responses = union_all([receipts, validated.filter(status != requests.OK)]).fillna(
        {"was_added": False}
    )
    return responses.select(
        *validated.columns, message.alias("message"), "was_added", "list_size"
    )


def replace_classrooms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load class rosters, replacing all existing classes with the same name.

    The latest roster per name is kept, and ``is_new`` marks classes created from a roster.
    """
    state, raw_requests = _open(spark, input_dir, output_dir)
    state.replace_classes(raw_requests)
    return state.classrooms.read()


def classroom_request_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover the classrooms by replaying all roster and assignment requests together over the last snapshot.

    Each request is applied to the state as of its arrival, so a roster discards the assignments of the class it
    replaces. Requests applied by the three single-route jobs since the last replay are also reapplied in that order.
    """
    state, raw_requests = _open(spark, input_dir, output_dir)
    state.replay_class_requests(raw_requests)
    return state.classrooms.read().withColumns(
        {name: array_or_empty(name) for name in ("assignments", "assigned_talks")}
    )


def classroom_documents_reload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the classrooms as JSON Lines to ``classroom_documents`` and load them back as the app does."""
    collection = Outputs(spark, output_dir)["classroom_documents"]
    classrooms = Inputs(spark, input_dir, check_columns=True).classrooms
    write_documents(classroom_views.to_documents(classrooms), collection, "json")
    return classroom_views.from_documents(
        scan_documents(collection, schemas.CLASSROOM_DOCUMENT)
    )


def _open(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> tuple[AppState, DataFrame]:
    inputs = Inputs(spark, input_dir, check_columns=True)
    return AppState(inputs, Outputs(spark, output_dir)), inputs["write_requests"]


def _with_count(classes: DataFrame, changes: DataFrame, name: str) -> DataFrame:
    counts = changes.groupBy("class_id").agg(count("*").alias(name))
    return classes.join(counts, "class_id", "left").fillna({name: 0})
