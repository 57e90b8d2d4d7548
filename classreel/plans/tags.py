"""Jobs for tag-based talk classification and taxonomy maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from classreel.operators import taxonomy, watch_next
from classreel.plans.catalog_store import CatalogStore
from classreel.plans.inputs import Inputs, reclassify_if_stale
from classreel.plans.outputs import Outputs

__all__ = [
    "talk_subjects",
    "unmapped_tags",
    "tag_vocabulary",
    "tag_cooccurrence",
    "tag_subject_suggestions",
    "taxonomy_rollout",
]


def talk_subjects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each talk into school subjects by its tags, using the fallback subject if no tag is mapped."""
    return Inputs(spark, input_dir).subjects


def unmapped_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """List unmapped tags with their usage counts and the total number of such tags, to help extend the taxonomy."""
    inputs = Inputs(spark, input_dir)
    return taxonomy.unmapped_tags(inputs["talk_tags"], inputs.taxonomy)


def tag_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each tag with its talks and subjects, identifying variants that differ only in case or surrounding spaces.

    ``is_near_miss`` flags an unmapped tag whose normalized form (``plain_tag``) is mapped, meaning that normalizing
    it would classify its talks.
    """
    inputs = Inputs(spark, input_dir)
    return taxonomy.tag_vocabulary(inputs["talk_tags"], inputs.taxonomy)


def tag_cooccurrence(
    spark: SparkSession, input_dir: str, min_talks: int = 5
) -> DataFrame:
    """Find pairs of tags that co-occur on talks and compute their lift.

    Only pairs that appear on at least ``min_talks`` talks are included. A ``lift`` of 1 indicates independence.
    """
    inputs = Inputs(spark, input_dir)
    return taxonomy.tag_cooccurrence(inputs.talk_ids, inputs.tags, min_talks)


def tag_subject_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a subject for each unmapped tag based on its talks, and count the talks the mapping would classify."""
    inputs = Inputs(spark, input_dir)
    return taxonomy.suggest_subjects(inputs.subjects, inputs.tags, inputs.taxonomy)


def taxonomy_rollout(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_talks: int = 5,
    min_share: float = 0.8,
) -> DataFrame:
    """Extend the taxonomy with qualifying unmapped tags, write the reclassified catalog, and report the changes.

    A tag is mapped to its suggested subject if at least ``min_talks`` and ``min_share`` of its classified talks have
    that subject. Suggestions are always based on the input taxonomy, so reruns do not build on earlier additions.
    The output ``taxonomy`` table flags additions with ``is_added``. A talk's ``change_kind`` is ``same``,
    ``extended``, or ``rescued`` (previously had only the fallback subject).
    """
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir)
    store = CatalogStore(inputs, outputs)
    base_taxonomy = inputs["taxonomy"]
    old_catalog = reclassify_if_stale(store.current(), base_taxonomy)
    tags = old_catalog.selectExpr("_id AS id", "explode(tags) AS tag")
    subjects = old_catalog.select(
        col("_id").alias("talk_id"),
        "subjects",
        taxonomy.has_only_fallback().alias("is_fallback"),
    )
    suggestions = taxonomy.suggest_subjects(subjects, tags, base_taxonomy)
    outputs["taxonomy"].write(
        taxonomy.extend_taxonomy(base_taxonomy, suggestions, min_talks, min_share)
    )

    def build_recommendations(catalog: DataFrame, prefix: str) -> DataFrame:
        talks = catalog.selectExpr("_id AS talk_id", "subjects")
        rated = watch_next.with_ratings(talks, inputs.ratings)
        ranked = watch_next.rank_candidates(
            watch_next.compute_overlap_scores(
                watch_next.candidates_from_catalog(old_catalog), rated, tags
            )
        )
        return watch_next.with_recommended_ids(
            talks.withColumnRenamed("subjects", f"{prefix}_subjects"),
            ranked,
            f"{prefix}_next",
        )

    comparison = build_recommendations(old_catalog, "old").join(
        build_recommendations(store.reclassify(), "new"), "talk_id"
    )
    change_kind = when(col("old_subjects") == col("new_subjects"), "same")
    change_kind = change_kind.when(
        col("old_subjects") == lit([taxonomy.FALLBACK_SUBJECT]), "rescued"
    )
    comparison = comparison.withColumn("change_kind", change_kind.otherwise("extended"))
    return comparison.select(
        "talk_id", "old_subjects", "new_subjects", "change_kind", "old_next", "new_next"
    )
