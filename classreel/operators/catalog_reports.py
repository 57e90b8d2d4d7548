"""Data quality checks for the exports and summary reports on the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    md5,
    percentile_approx,
    when,
)

from classreel.functions.dates import UNKNOWN_PERIOD
from classreel.functions.text import duration_seconds, publication_year
from classreel.operators.catalog import distinct_ids, join_details, join_main_image
from classreel.operators.skew import lookup
from classreel.sources.tables import Exports, union_all

# Label for rollup totals in a report's grouping columns.
ALL = "(all)"
# Accuracy for percentile_approx; the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def check_export_integrity(exports: Exports) -> DataFrame:
    """Count null ids, duplicate rows, orphan rows, conflicting ids and missing talks for each export."""
    talk_ids = distinct_ids(exports.talks).withColumn("is_talk", lit(True))
    # Descriptions are only compared for equality, so hash them to avoid shuffling the full text.
    exports = exports._replace(
        talk_details=exports.talk_details.withColumn("description", md5("description"))
    )
    counts_by_id = union_all(
        df.groupBy(df.columns)
        .count()
        .groupBy("id")
        .agg(
            lit(name).alias("dataset"),
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
        )
        for name, df in exports.items()
    )
    # Add a placeholder row per dataset so that empty exports still appear in the report.
    datasets = exports.talks.sparkSession.range(1).select(
        explode(lit(list(Exports._fields))).alias("dataset")
    )
    return (
        union_all([counts_by_id.join(talk_ids, "id", "left"), datasets])
        .groupBy("dataset")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(copies) FILTER (WHERE id IS NULL)").alias("null_id_rows"),
            expr("sum(copies - versions)").alias("repeated_rows"),
            expr("sum(copies) FILTER (WHERE id IS NOT NULL AND is_talk IS NULL)").alias(
                "orphan_rows"
            ),
            expr("count_if(id IS NOT NULL AND versions > 1)").alias("multi_row_ids"),
            count("is_talk").alias("talks_present"),
        )
        .withColumn(
            "talks_missing", talk_ids.agg(count("*")).scalar() - col("talks_present")
        )
        .drop("talks_present")
        .fillna(0)
    )


def talk_combinations(
    talks: DataFrame, details: DataFrame, images: DataFrame
) -> DataFrame:
    """Return every combination of talk, detail and image rows per id, with the id's row count in ``copies``.

    Any of the three exports may be skewed on id, and Spark only splits skewed partitions on the right side of
    inner joins. Ids without details or images are therefore padded with a null row to avoid an outer join.
    """
    counts = (
        talks.groupBy("id")
        .agg(count("*").alias("talks"))
        .join(details.groupBy("id").agg(count("*").alias("details")), "id", "left")
        .join(images.groupBy("id").agg(count("*").alias("images")), "id", "left")
    )
    fanout = counts.selectExpr(
        "id", "talks * coalesce(details, 1) * coalesce(images, 1) AS copies"
    )
    joined = (
        lookup(talks, fanout, "id")
        .transform(
            join_details,
            union_all([details, counts.filter("details IS NULL").select("id")]),
            "inner",
        )
        .transform(
            join_main_image,
            union_all([images, counts.filter("images IS NULL").select("id")]),
            "inner",
        )
    )
    null_id_talks = talks.filter("id IS NULL").withColumn("copies", lit(1))
    return union_all(
        [joined.select(*joined.drop("copies").columns, "copies"), null_id_talks]
    )


def find_broken_links(related: DataFrame, talks: DataFrame) -> DataFrame:
    """Return the distinct dangling, ambiguous, self-referencing or duplicated links, labeled by ``problem``."""
    links = related.groupBy(col("id").alias("source_id"), "slug").agg(
        count("*").alias("copies")
    )
    targets = talks.groupBy("slug").agg(
        count_distinct("id").alias("targets"), F.min("id").alias("target_id")
    )
    sources = distinct_ids(talks).selectExpr("id AS source_id", "true AS is_talk")
    problem = (
        when(col("is_talk").isNull(), "unknown_source")
        .when(col("targets") == 0, "unknown_slug")
        .when(col("targets") > 1, "ambiguous_slug")
        .when(col("target_id") == col("source_id"), "self_link")
        .when(col("copies") > 1, "repeated")
    )
    return (
        lookup(lookup(links, targets, "slug", "left"), sources, "source_id", "left")
        .fillna({"targets": 0})
        .select("source_id", "slug", "copies", "targets", problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )


def subject_year_profile(talks: DataFrame) -> DataFrame:
    """Aggregate talk counts and minutes by subject and publication year, with totals that count each talk once.

    ``talks`` has one row per talk with ``subjects``, ``duration`` and ``published_at``.
    """
    year = coalesce(publication_year(col("published_at")), lit(UNKNOWN_PERIOD))
    return (
        talks.select(
            "subjects",
            year.alias("year"),
            duration_seconds(col("duration")).alias("seconds"),
        )
        .withColumn("subject", explode(array_append("subjects", ALL)))
        .withColumn("published_year", explode(array("year", lit(ALL))))
        .groupBy("subject", "published_year")
        .agg(
            count("*").alias("talk_count"),
            count("seconds").alias("timed_talks"),
            (coalesce(F.sum("seconds"), lit(0)) / 60).alias("total_minutes"),
        )
    )


def duration_quantiles(talks: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 talk durations per subject, using bounded-size mergeable sketches."""
    quantiles = percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        talks.select(
            explode("subjects").alias("subject"),
            duration_seconds(col("duration")).alias("seconds"),
        )
        .filter("seconds IS NOT NULL")
        .groupBy("subject")
        .agg(count("*").alias("timed_talks"), quantiles.alias("at"))
        .selectExpr(
            "subject", "timed_talks", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def speaker_profile(
    talks: DataFrame, vote_totals: DataFrame, classrooms: DataFrame
) -> DataFrame:
    """Aggregate talk, assigned class and vote counts and the mean rating for each ``speakers`` value.

    ``talks`` has one row per ``talk_id``; ``vote_totals`` has ``total_votes`` and ``rating_sum`` per talk.
    """
    speakers = talks.filter("speakers IS NOT NULL").select("talk_id", "speakers")
    assigned = classrooms.selectExpr(
        "class_id", "explode(array_distinct(assignments.video_id)) AS talk_id"
    )
    usage = (
        lookup(assigned, speakers, "talk_id")
        .groupBy("speakers")
        .agg(count_distinct("class_id").alias("used"))
    )
    return (
        speakers.join(vote_totals, "talk_id", "left")
        .groupBy("speakers")
        .agg(
            count("*").alias("talk_count"),
            F.sum("total_votes").alias("votes"),
            F.sum("rating_sum").alias("points"),
        )
        .join(usage, "speakers", "left")
        .selectExpr(
            "speakers",
            "talk_count",
            "coalesce(used, 0) AS class_count",
            "coalesce(votes, 0) AS total_votes",
            "points / votes AS mean_rating",
        )
    )
