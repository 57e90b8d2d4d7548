"""Watch-next recommendations: related talks ranked by shared subjects, then rating, then shared tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    size,
    struct,
    when,
)

from classreel.functions.arrays import collect_in_order, array_or_empty
from classreel.operators.baskets import shared_items
from classreel.operators.requests import OK, validate_watch_requests
from classreel.operators.skew import lookup, top_k
from classreel.operators.taxonomy import (
    MAX_INLINE_TAGS,
    find_heavily_tagged_ids,
    tag_sets,
)
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize

LIST_LENGTH = 6
# Document fields that the app displays for a recommended talk.
DISPLAY_FIELDS = ("title", "speakers", "main_image_url")

# Explanations that the app displays under a recommendation.
SHARED_SUBJECT_REASON = "Scelto perché affine a "
COMMUNITY_REASON = "Consigliato dalla community"


def candidates_from_catalog(catalog: DataFrame) -> DataFrame:
    """Return distinct pairs of document id (``source_id``) and related card ``id``, including self-references."""
    card_ids = array_distinct(array_compact("related_videos_data.id"))
    return catalog.select(col("_id").alias("source_id"), explode(card_ids).alias("id"))


def candidates_from_exports(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Build the ``candidates_from_catalog`` pairs directly from the exports. Sources with no matching talk are kept."""
    slug_ids = talks.filter("id IS NOT NULL").select("slug", "id").distinct()
    links = related.filter("id IS NOT NULL").selectExpr("id AS source_id", "slug")
    return lookup(links, slug_ids, "slug").select("source_id", "id").distinct()


def compute_overlap_scores(
    candidates: DataFrame,
    talks: DataFrame,
    tags: DataFrame,
    max_carried_tags: int = MAX_INLINE_TAGS,
) -> DataFrame:
    """Add ``subject_match``, ``tag_match``, the first ``shared_subject`` and the target's columns to each pair.

    ``talks`` has one row per ``talk_id`` with its ``subjects``; pairs with other ids are dropped. Tag overlap uses
    array intersection, falling back to a join when a talk's tag array is too large to replicate to each of its pairs.
    """
    heavily_tagged = find_heavily_tagged_ids(tags, max_carried_tags)
    if heavily_tagged is None:
        return _compare_talk_profiles(candidates, talks, tags)

    pair_keys = ["source_id", "id"]
    heavy_pairs = union_all(
        lookup(candidates, heavily_tagged.toDF(key), key, "semi") for key in pair_keys
    ).distinct()
    talk_tags = tag_sets(tags)
    shared_tags = shared_items(
        heavy_pairs,
        talk_tags.toDF("source_id", "tag"),
        talk_tags.toDF("id", "tag"),
        "tag",
    )
    return (
        _compare_talk_profiles(
            candidates, talks, lookup(tags, heavily_tagged, "id", "anti")
        )
        .join(
            materialize(shared_tags.groupBy(pair_keys).count(), "shared-tags"),
            pair_keys,
            "left",
        )
        .withColumn("tag_match", coalesce(col("count").cast("int"), "tag_match"))
        .drop("count")
    )


def with_ratings(talks: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the ``rating`` used for ranking, defaulting to 0. Expects one row per ``talk_id``."""
    rated = talks.join(
        ratings.selectExpr("talk_id", "avg_rating AS rating"), "talk_id", "left"
    )
    return rated.withColumn("rating", coalesce("rating", lit(0.0)))


def rank_candidates(
    scored: DataFrame, top_n: int = LIST_LENGTH, rating_col: str = "rating"
) -> DataFrame:
    """Return the top candidates per source with their ``rank``. Ties are broken by lowest id."""
    order = [desc("subject_match"), desc(rating_col), desc("tag_match"), "id"]
    return top_k(scored, "source_id", order, top_n)


def explain_recommendations(ranked: DataFrame, talk_details: DataFrame) -> DataFrame:
    """Convert ranked candidates into the app's recommendations, each with a ``reason``.

    ``talk_details`` holds each talk's ``DISPLAY_FIELDS``. They are joined last to keep them out of the ranking shuffles.
    """
    reason = coalesce(
        concat(lit(SHARED_SUBJECT_REASON), "shared_subject"), lit(COMMUNITY_REASON)
    )
    return lookup(ranked, talk_details.withColumnRenamed("talk_id", "id"), "id").select(
        "source_id",
        "rank",
        "id",
        "title",
        col("speakers").alias("speaker"),
        col("main_image_url").alias("image"),
        "subjects",
        "rating",
        "subject_match",
        "tag_match",
        reason.alias("reason"),
    )


def build_recommendation_cards(recommendations: DataFrame) -> DataFrame:
    """Return one row per source ``talk_id``, with its recommendations as ``cards`` in rank order."""
    card = struct("id", coalesce("title", lit("")).alias("title"), "image", "subjects")
    cards = collect_in_order(card, "rank").alias("cards")
    return recommendations.groupBy(col("source_id").alias("talk_id")).agg(cards)


def with_recommended_ids(
    talks: DataFrame, ranked: DataFrame, output_col: str
) -> DataFrame:
    """Add a possibly empty array of recommended ids in rank order. Expects one row per ``talk_id``."""
    id_lists = ranked.groupBy(col("source_id").alias("talk_id")).agg(
        collect_in_order(col("id"), "rank").alias(output_col)
    )
    return talks.join(id_lists, "talk_id", "left").withColumn(
        output_col, array_or_empty(output_col)
    )


def answer_watch_requests(
    read_requests: DataFrame, talk_ids: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return each watch-next request with its status and, for a known talk, a possibly empty array of cards."""
    talk_cards = talk_ids.join(
        build_recommendation_cards(recommendations), "talk_id", "left"
    )
    cards = when(col("status") == OK, array_or_empty("cards")).alias("cards")
    return validate_watch_requests(read_requests, talk_cards).select(
        "seq", "talk_id", "status", "error", cards
    )


def compute_exposure(
    talk_ids: DataFrame, candidates: DataFrame, ranked: DataFrame, requested: DataFrame
) -> DataFrame:
    """Count how often each talk is a candidate, recommended, ranked first, and shown for the ``requested`` talk ids."""
    request_counts = requested.groupBy(col("talk_id").alias("source_id")).agg(
        count("*").alias("requests")
    )
    recommendation_counts = (
        ranked.join(request_counts, "source_id", "left")
        .groupBy(col("id").alias("talk_id"))
        .agg(
            count("*").alias("listed_by"),
            count_if(col("rank") == 1).alias("first_for"),
            F.sum("requests").alias("impressions"),
        )
    )
    candidate_counts = (
        lookup(candidates, talk_ids.toDF("source_id"), "source_id", "semi")
        .groupBy(col("id").alias("talk_id"))
        .agg(count("*").alias("candidate_of"))
    )
    return (
        talk_ids.join(candidate_counts, "talk_id", "left")
        .join(recommendation_counts, "talk_id", "left")
        .fillna(0)
    )


def find_sources_with_candidates(candidates: DataFrame, talks: DataFrame) -> DataFrame:
    """Return the ``talk_id`` of each source with at least one candidate in ``talks``."""
    matched = lookup(candidates, talks.selectExpr("talk_id AS id"), "id", "semi")
    return matched.selectExpr("source_id AS talk_id").distinct()


def find_rank_changes(scored: DataFrame, top_n: int = LIST_LENGTH) -> DataFrame:
    """Return the candidates whose rank changes when ``new_rating`` replaces ``old_rating``."""
    rankings = (
        rank_candidates(scored, top_n, f"{prefix}_rating").withColumnRenamed(
            "rank", f"{prefix}_rank"
        )
        for prefix in ("old", "new")
    )
    movement = (
        when(col("old_rank").isNull(), "entered")
        .when(col("new_rank").isNull(), "dropped")
        .when(col("new_rank") < col("old_rank"), "up")
        .otherwise("down")
    )
    return (
        union_all(rankings)
        .groupBy("source_id", "id", "old_rating", "new_rating")
        .agg(F.min("old_rank").alias("old_rank"), F.min("new_rank").alias("new_rank"))
        .filter("old_rank IS DISTINCT FROM new_rank")
        .select(
            "source_id",
            "id",
            "old_rank",
            "new_rank",
            movement.alias("movement"),
            "old_rating",
            "new_rating",
        )
    )


def _compare_talk_profiles(
    candidates: DataFrame, talks: DataFrame, tags: DataFrame
) -> DataFrame:
    """Compute subject and tag overlap by joining both sides of each pair to the same materialized talk profiles."""
    tag_lists = (
        tags.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(collect_set("tag").alias("tags"))
    )
    profiles = talks.withColumnRenamed("talk_id", "id").join(tag_lists, "id", "left")
    profiles = materialize(
        profiles.withColumn("tags", array_or_empty("tags")), "talk-profiles"
    )
    source_profiles = profiles.selectExpr(
        "id AS source_id", "subjects AS source_subjects", "tags AS source_tags"
    )
    shared_subjects = array_intersect("subjects", "source_subjects")
    overlaps = {
        "subject_match": size(shared_subjects),
        "tag_match": size(array_intersect("tags", "source_tags")),
        "shared_subject": get(shared_subjects, 0),
    }
    pairs = lookup(lookup(candidates, source_profiles, "source_id"), profiles, "id")
    return pairs.withColumns(overlaps).drop("tags", "source_subjects", "source_tags")
