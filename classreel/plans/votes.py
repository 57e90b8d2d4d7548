"""Jobs that maintain and analyze the student vote log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classreel.operators import vote_abuse, vote_log, vote_reports
from classreel.operators.vote_abuse import AbuseThresholds
from classreel.operators.vote_log import valid_votes
from classreel.plans.app_state import AppState
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.sources.partitioned import PartitionedTable

__all__ = [
    "log_vote_append",
    "rating_summary",
    "running_log_rating",
    "vote_log_archive",
    "subject_top_talks",
    "one_vote_per_student",
    "weekly_trending_talks",
    "student_voting_sessions",
    "approx_subject_audience",
    "suspicious_voters",
]


def log_vote_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new votes to the vote log and return the talk's updated mean rating and vote count for each request.

    Existing rows are never rewritten or copied: each run appends one segment to ``vote_log`` in the output directory,
    which ``Inputs.vote_log`` reads together with the input table. All requests are recorded in ``log_vote_requests``,
    including the body for rejected ones. Responses are written to ``log_vote_answers``.
    """
    outputs = Outputs(spark, output_dir)
    inputs = Inputs(spark, input_dir, check_columns=True)
    AppState(inputs, outputs).log_votes(inputs["write_requests"])
    return outputs["log_vote_answers"].read(outputs["vote_log"].version().number)


def rating_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the vote count and unweighted mean rating, to one decimal, for each talk with votes or a summary request.

    All votes are counted, including repeat votes by the same student. Both values are 0 for a talk without votes.
    """
    inputs = Inputs(spark, input_dir)
    return vote_log.rating_summary(
        inputs.vote_log, inputs.asked("rating_summary", "talk_id")
    )


def running_log_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each talk's running unweighted mean rating and vote count after every vote, in arrival order."""
    votes = valid_votes(Inputs(spark, input_dir).vote_log).select(
        "seq", "talk_id", "rating"
    )
    return vote_log.running_log_rating(votes).drop("rating")


def vote_log_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the vote log to ``vote_archive``, partitioned by day, and return a daily row count reconciliation.

    Invalid rows and duplicate submissions are quarantined in ``votes_set_aside`` with a reason. Subsequent runs
    replace only the partitions that have new rows, no matter how late those rows arrived.
    """
    votes = Inputs(spark, input_dir, check_columns=True).vote_log
    outputs = Outputs(spark, output_dir)
    quarantine_table = outputs["votes_set_aside"]
    summary_table = outputs["vote_archive_summary"]
    if summary_table.latest() is None:
        archived = vote_archive(outputs).replace(vote_log.deduplicate_votes(votes))
        quarantined = quarantine_table.write(
            vote_log.find_unarchived_rows(votes, archived)
        )
        return summary_table.write(vote_log.summarize_archive(archived, quarantined))

    changed_days = vote_log.find_days_with_new_rows(votes, summary_table.read())
    if not changed_days:
        return summary_table.read()
    votes = vote_log.filter_by_days(votes, changed_days)
    is_changed_day = col("vote_day").isin(changed_days)
    archived = vote_archive(outputs).replace(
        vote_log.deduplicate_votes(votes), changed_days
    )
    quarantined = quarantine_table.write(
        quarantine_table.read()
        .filter(~is_changed_day)
        .union(vote_log.find_unarchived_rows(votes, archived))
    )
    summary = vote_log.summarize_archive(archived, quarantined.filter(is_changed_day))
    return summary_table.write(
        summary_table.read().filter(~is_changed_day).union(summary)
    )


def subject_top_talks(
    spark: SparkSession, input_dir: str, list_length: int = 10, min_votes: int = 5
) -> DataFrame:
    """List the top-rated talks in each school subject.

    A talk needs at least ``min_votes`` votes to qualify. Ties in mean rating are broken by vote count, then by id.
    """
    inputs = Inputs(spark, input_dir)
    return vote_reports.subject_top_talks(
        valid_votes(inputs.vote_log), inputs.subjects, list_length, min_votes
    )


def one_vote_per_student(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rate each talk using only the latest vote per student, alongside the raw mean, which repeat votes can bias."""
    return vote_reports.one_vote_per_student(
        valid_votes(Inputs(spark, input_dir).vote_log)
    )


def weekly_trending_talks(
    spark: SparkSession, input_dir: str, list_length: int = 10
) -> DataFrame:
    """For each week, find the talks with the largest week-over-week increase in votes.

    Weeks start on Monday. Votes are assigned to weeks by event time, regardless of when they arrived.
    """
    return vote_reports.rank_weekly_trending(
        valid_votes(Inputs(spark, input_dir).vote_log, dated=True), list_length
    )


def student_voting_sessions(
    spark: SparkSession, input_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each student's votes to measure session duration and votes per session.

    A session ends after an inactivity gap of at least ``gap_minutes``.
    """
    votes = valid_votes(Inputs(spark, input_dir).vote_log, dated=True, signed=True)
    return vote_reports.sessionize_votes(votes, gap_minutes)


def approx_subject_audience(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct students who rate talks in each subject, per month and overall.

    Counts are exact up to 16,384 students; larger counts have a standard error of 0.8%.
    """
    inputs = Inputs(spark, input_dir)
    return vote_reports.estimate_subject_audience(
        valid_votes(inputs.vote_log, dated=True, signed=True), inputs.subjects
    )


def suspicious_voters(
    spark: SparkSession, input_dir: str, limits: AbuseThresholds = AbuseThresholds()
) -> DataFrame:
    """Flag accounts suspected of automated voting or rating manipulation, with evidence for moderator review.

    The ``reasons`` are ``burst`` (too many votes in a minute), ``volume`` (far more votes than an active student),
    ``same_rating`` (many votes with identical ratings) and ``pushing`` (repeat votes that shifted one talk's mean).
    """
    inputs = Inputs(spark, input_dir)
    return vote_abuse.flag_suspicious_accounts(
        valid_votes(inputs.vote_log, signed=True), inputs.classrooms, limits
    )


def vote_archive(outputs: Outputs) -> PartitionedTable:
    """Return the partitioned archive table maintained by ``vote_log_archive``."""
    return PartitionedTable(outputs["vote_archive"], "vote_day")
