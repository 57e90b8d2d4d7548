"""Jobs that report on class assignments, student participation and teacher activity."""

from pyspark.sql import DataFrame, SparkSession

from classreel.operators import classroom_reports, classroom_views, search
from classreel.operators.vote_log import valid_votes
from classreel.operators.watch_next import LIST_LENGTH
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.plans.recommendations import rank_watch_next

__all__ = [
    "latest_assignments",
    "assigned_talk_counts",
    "class_home_feed",
    "class_participation",
    "student_pending_talks",
    "class_subject_coverage",
    "class_watch_next",
    "co_assigned_talks",
    "assignment_audit",
    "assignment_models_reconcile",
    "teacher_monthly_activity",
    "class_weekly_workload",
    "unmatched_voters",
    "rating_at_assignment",
]


def latest_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per class and assigned video, with the teacher and date of the latest assignment.

    Videos are listed in order of first assignment.
    """
    return classroom_views.latest_assignments(Inputs(spark, input_dir).classrooms)


def assigned_talk_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count assignments and distinct assigned videos per class, matching the class home screen."""
    return classroom_views.assigned_talk_count(Inputs(spark, input_dir).classrooms)


def class_home_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each class's home feed of assigned videos enriched with talk details, sorted for lookup by class."""
    inputs = Inputs(spark, input_dir, check_columns=True)
    assignments = classroom_views.latest_assignments(inputs.classrooms).drop(
        "date_text"
    )
    talk_details = search.talk_detail_view(
        inputs.talks(*search.PAGE_FIELDS), search.CLASS_HOME
    ).drop("url")
    feed = search.lookup_talks(
        assignments, talk_details, "video_id"
    ).repartitionByRange("class_id", "list_pos")
    return Outputs(spark, output_dir)["class_home_feed"].write(
        feed.sortWithinPartitions("class_id", "list_pos")
    )


def class_participation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report student participation and ratings per class and assigned video.

    ``participation`` is the fraction of the class's students who voted on the video at least once, at any time.
    """
    inputs = Inputs(spark, input_dir)
    return classroom_reports.class_participation(
        inputs.classrooms, valid_votes(inputs.vote_log, signed=True)
    )


def student_pending_talks(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the assigned videos that each student has not rated yet.

    For students enrolled in multiple classes, assignments from all of their classes are included.
    """
    inputs = Inputs(spark, input_dir)
    return classroom_reports.pending_talks(
        inputs.classrooms, valid_votes(inputs.vote_log, signed=True)
    )


def class_subject_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which school subjects are and are not covered by each class's assigned talks.

    Returns one row for every class and subject. Subjects come from the talks' classification, not teacher input.
    """
    inputs = Inputs(spark, input_dir)
    return classroom_reports.subject_coverage(
        inputs.classrooms, inputs.subjects, inputs.taxonomy
    )


def class_watch_next(
    spark: SparkSession, input_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend talks for each class based on the watch-next lists of its assigned talks.

    Candidates are ranked by the number of lists they appear in (``sources``), then by their best rank in those lists.
    """
    inputs = Inputs(spark, input_dir)
    return classroom_reports.class_suggestions(
        inputs.classrooms, rank_watch_next(inputs), list_length
    )


def co_assigned_talks(
    spark: SparkSession, input_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """For each video, list the videos most often assigned to the same classes.

    A pair of videos must have at least two classes in common.
    """
    return classroom_reports.co_assigned(
        Inputs(spark, input_dir).classrooms, list_length
    )


def assignment_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit stored assignments for unknown videos, unparseable dates, wrong subjects, duplicates and missing teachers.

    Requests are not validated for these issues, so they accumulate in the stored lists. Valid entries are omitted.
    """
    inputs = Inputs(spark, input_dir)
    return classroom_reports.audit_assignments(inputs.classrooms, inputs.subjects)


def assignment_models_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each class's assignment list with its separate set of assigned talks, merging them into one set."""
    return classroom_views.reconcile_assignments(Inputs(spark, input_dir).classrooms)


def teacher_monthly_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each teacher's assignments per month, with the classes and videos involved.

    Teachers are identified by email address, ignoring case and surrounding spaces.
    """
    return classroom_reports.teacher_activity(Inputs(spark, input_dir).classrooms)


def class_weekly_workload(
    spark: SparkSession, input_dir: str, max_minutes: float = 60.0
) -> DataFrame:
    """Sum assigned video minutes per class and week across all teachers, and flag weeks over ``max_minutes``."""
    inputs = Inputs(spark, input_dir)
    return classroom_reports.weekly_workload(
        inputs.classrooms, inputs.talks("duration"), max_minutes
    )


def unmatched_voters(spark: SparkSession, input_dir: str) -> DataFrame:
    """List voters who get no credit because they are not on any roster, with the closest matching roster address."""
    inputs = Inputs(spark, input_dir)
    return classroom_reports.unmatched_voters(
        inputs.classrooms, valid_votes(inputs.vote_log, signed=True)
    )


def rating_at_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each talk's student rating as of the date it was assigned.

    Only votes cast before the assignment date are counted. Assignments without a valid date are excluded.
    """
    inputs = Inputs(spark, input_dir)
    return classroom_reports.rating_at_assignment(
        inputs.classrooms, valid_votes(inputs.vote_log, dated=True)
    )
