"""Classify talks into school subjects by tag and report on taxonomy coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from classreel.functions.arrays import array_or_empty
from classreel.operators.baskets import frequent_pairs
from classreel.operators.skew import lookup, top_k, with_group_size
from classreel.sources.workspace import materialize

# Subject assigned to talks with no mapped tags.
FALLBACK_SUBJECT = "Interdisciplinare"
# Maximum number of tag rows per talk that may be passed through joins as an array.
MAX_INLINE_TAGS = 500


def tag_sets(tags: DataFrame) -> DataFrame:
    """Return the distinct, non-null pairs of ``talk_id`` and ``tag``."""
    return (
        tags.filter("id IS NOT NULL AND tag IS NOT NULL")
        .selectExpr("id AS talk_id", "tag")
        .distinct()
    )


def find_heavily_tagged_ids(
    tags: DataFrame, max_rows: int = MAX_INLINE_TAGS
) -> DataFrame | None:
    """Return each ``id`` with more than ``max_rows`` tag rows, or None if there are none (the usual case)."""
    hot_ids = (
        tags.groupBy("id")
        .count()
        .filter(col("id").isNotNull() & (col("count") > max_rows))
        .select("id")
    )
    return None if hot_ids.isEmpty() else materialize(hot_ids, "heavily-tagged")


def map_tags_to_subjects(taxonomy: DataFrame) -> DataFrame:
    """Pair each ``tag`` with each of its subjects, wrapped in an ``owner`` struct that sorts in taxonomy order."""
    subject_order = F.min("subject_ord").over(Window.partitionBy("subject"))
    return taxonomy.select(
        "tag", struct(subject_order.alias("place"), "subject").alias("owner")
    )


def classify_subjects(tags: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the ``subjects``, in taxonomy order, for each ``id`` with at least one mapped tag."""
    return (
        lookup(tags.filter("id IS NOT NULL"), map_tags_to_subjects(taxonomy), "tag")
        .groupBy("id")
        .agg(sort_array(collect_set("owner"))["subject"].alias("subjects"))
    )


def reclassify(documents: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Recompute each catalog document's ``subjects`` from its tags and ``taxonomy``. Other columns are unchanged."""
    subjects = classify_subjects(
        documents.selectExpr("_id AS id", "explode(tags) AS tag"), taxonomy
    ).toDF("_id", "found")
    return (
        documents.join(subjects, "_id", "left")
        .withColumn("subjects", default_subject(col("found")))
        .drop("found")
    )


def fingerprint_taxonomy(taxonomy: DataFrame) -> str:
    """Return an order-independent checksum of the taxonomy rows."""
    return str(
        taxonomy.agg(
            F.sum(xxhash64("subject_ord", "subject", "tag").cast("decimal(38)"))
        ).first()[0]
    )


def default_subject(subjects: Column, fallback: str = FALLBACK_SUBJECT) -> Column:
    """Return ``subjects``, or ``[fallback]`` if it is null or empty."""
    return when(size(subjects) > 0, subjects).otherwise(array(lit(fallback)))


def has_only_fallback(fallback: str = FALLBACK_SUBJECT) -> Column:
    """Check whether a stored document has only the fallback subject, meaning none of its tags were mapped."""
    return col("subjects") == array(lit(fallback))


def attach_subjects(
    talks: DataFrame,
    tags: DataFrame,
    taxonomy: DataFrame,
    fallback: str = FALLBACK_SUBJECT,
) -> DataFrame:
    """Add a non-empty ``subjects`` array and an ``is_fallback`` flag to ``talks``, which has one row per ``id``."""
    subjects = col("subjects")
    classified = talks.join(classify_subjects(tags, taxonomy), "id", "left")
    return classified.withColumns(
        {
            "subjects": default_subject(subjects, fallback),
            "is_fallback": subjects.isNull(),
        }
    )


def explode_subjects(subjects: DataFrame) -> DataFrame:
    """Return one row per ``talk_id`` and ``subject``."""
    return subjects.select("talk_id", explode("subjects").alias("subject"))


def count_tag_usage(tags: DataFrame) -> DataFrame:
    """Count the rows per ``tag`` as ``uses``, including the null tag."""
    return tags.groupBy("tag").agg(count("*").alias("uses"))


def count_unmapped_tags(tags: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return a single row with ``unmapped_total``, the number of distinct tags missing from the taxonomy."""
    return (
        count_tag_usage(tags)
        .join(taxonomy, "tag", "anti")
        .agg(count("*").alias("unmapped_total"))
    )


def unmapped_tags(tags: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the tags missing from the taxonomy, each with its ``uses`` and the overall ``unmapped_total``."""
    total = count_unmapped_tags(tags, taxonomy).scalar()
    return (
        count_tag_usage(tags)
        .join(taxonomy, "tag", "anti")
        .withColumn("unmapped_total", total)
    )


def tag_vocabulary(tags: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return each tag's talk count and subjects, flagging tags unmapped only due to case or surrounding spaces."""
    tag_subjects = taxonomy.groupBy("tag").agg(
        sort_array(collect_set("subject")).alias("subjects")
    )
    vocabulary = (
        tags.filter("tag IS NOT NULL")
        .groupBy("tag")
        .agg(count_distinct("id").alias("talk_count"))
        .withColumn("plain_tag", lower(trim("tag")))
    )
    tag_stats = with_group_size(vocabulary, "plain_tag", "spellings").join(
        tag_subjects, "tag", "left"
    )
    return lookup(
        tag_stats,
        tag_subjects.selectExpr("tag AS plain_tag", "true AS is_owned"),
        "plain_tag",
        "left",
    ).select(
        "tag",
        "talk_count",
        array_or_empty("subjects").alias("subjects"),
        "plain_tag",
        "spellings",
        expr("subjects IS NULL AND is_owned IS NOT NULL").alias("is_near_miss"),
    )


def tag_cooccurrence(
    talk_ids: DataFrame, tags: DataFrame, min_talks: int = 5
) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_talks`` talks, with their lift."""
    talk_tags = lookup(tag_sets(tags), talk_ids, "talk_id", "semi")
    n_tagged_talks = talk_tags.agg(count_distinct("talk_id")).scalar()
    counts = talk_tags.groupBy("tag").count()
    pairs = frequent_pairs(talk_tags.toDF("basket", "item"), min_talks).toDF(
        "tag_a", "tag_b", "talks_both"
    )
    pairs = lookup(
        lookup(pairs, counts.toDF("tag_a", "talks_a"), "tag_a"),
        counts.toDF("tag_b", "talks_b"),
        "tag_b",
    )
    numerator = col("talks_both").cast("double") * n_tagged_talks
    return pairs.withColumn(
        "lift", numerator / (col("talks_a").cast("double") * col("talks_b"))
    )


def suggest_subjects(
    subjects: DataFrame, tags: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Suggest the most common subject among each unmapped tag's classified talks, and count its fallback talks."""
    tagged_talks = lookup(
        lookup(tag_sets(tags), taxonomy.select("tag"), "tag", "anti"),
        subjects,
        "talk_id",
    )
    talk_counts = tagged_talks.groupBy("tag").agg(
        count_if("is_fallback").alias("fallback_talks"),
        count_if(~col("is_fallback")).alias("classified_talks"),
    )
    tag_subjects = tagged_talks.filter("NOT is_fallback").select(
        "tag", explode("subjects").alias("subject")
    )
    top_subjects = top_k(
        tag_subjects.groupBy("tag", "subject").count(),
        "tag",
        [desc("count"), "subject"],
        1,
    )
    return talk_counts.join(top_subjects, "tag", "left").selectExpr(
        "tag",
        "fallback_talks",
        "classified_talks",
        "subject",
        "coalesce(count, 0) AS supporting_talks",
        "try_divide(count, classified_talks) AS share",
    )


def extend_taxonomy(
    taxonomy: DataFrame, suggestions: DataFrame, min_talks: int, min_share: float
) -> DataFrame:
    """Append the ``suggest_subjects`` mappings that meet both support thresholds, flagged with ``is_added``."""
    supported = suggestions.filter(
        (col("supporting_talks") >= min_talks) & (col("share") >= min_share)
    )
    new_mappings = supported.join(
        taxonomy.groupBy("subject").agg(F.min("subject_ord").alias("subject_ord")),
        "subject",
    )
    new_mappings = new_mappings.select(*taxonomy.columns, lit(True).alias("is_added"))
    return taxonomy.withColumn("is_added", lit(False)).unionByName(new_mappings)
