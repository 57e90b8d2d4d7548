"""Denormalize five flat exports into one nested document per talk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    floor,
    lit,
    sort_array,
    struct,
)

from classreel.functions.hashing import uniform_hash
from classreel.functions.text import tidy_whitespace
from classreel.operators import skew
from classreel.operators.skew import lookup, top_k
from classreel.operators.taxonomy import (
    FALLBACK_SUBJECT,
    default_subject,
    map_tags_to_subjects,
)
from classreel.sources.tables import Exports
from classreel.sources.workspace import materialize

DEFAULT_SEED = 42
MAX_INITIAL_VOTES = 50

# Exports that contribute a single row per document, and the fields that each provides.
FIELDS_BY_EXPORT = {
    "talks": ("slug", "speakers", "title", "url"),
    "talk_details": ("description", "duration", "published_at"),
    "talk_images": ("main_image_url",),
}
# Document fields derived from the talk's own records, in schema order.
OWN_FIELDS = (
    *(name for names in FIELDS_BY_EXPORT.values() for name in names),
    "tags",
    "subjects",
)
DOCUMENT_FIELDS = (*OWN_FIELDS, "related_videos_data")
RATING_FIELDS = ("avg_rating", "num_votes")


def clean_description(details: DataFrame) -> DataFrame:
    """Normalize whitespace in the details export so that each description is a single line."""
    return details.withColumn("description", tidy_whitespace(col("description")))


def distinct_ids(export: DataFrame) -> DataFrame:
    """Return the distinct non-null ``id`` values. The ids in the talks export define which talks exist."""
    return export.select("id").filter("id IS NOT NULL").distinct()


def deduplicate_by_id(export: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Keep the first row per non-null id, sorting by the other columns (ascending, nulls last) for determinism."""
    order_by = [asc_nulls_last(name) for name in export.columns if name not in keys]
    return top_k(export.filter("id IS NOT NULL"), keys, order_by, 1).drop("rank")


def join_details(talks: DataFrame, details: DataFrame, how: str = "left") -> DataFrame:
    """Add description, duration and publication time. Multiple detail rows for an id produce multiple rows."""
    return talks.join(clean_description(details), "id", how)


def join_main_image(
    talks: DataFrame, images: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``main_image_url``. Multiple images for an id produce multiple rows."""
    return lookup(talks, images.withColumnRenamed("url", "main_image_url"), "id", how)


def collect_tags(tags: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Collect each id's sorted non-null ``tags``, keeping duplicates, and their ``subjects`` in the same shuffle."""
    subjects_by_tag = (
        map_tags_to_subjects(taxonomy)
        .groupBy("tag")
        .agg(collect_list("owner").alias("owners"))
    )
    subjects = sort_array(array_distinct(flatten(collect_set("owners"))))["subject"]
    return (
        lookup(tags.filter("id IS NOT NULL"), subjects_by_tag, "tag", "left")
        .groupBy("id")
        .agg(sort_array(collect_list("tag")).alias("tags"), subjects.alias("subjects"))
    )


def build_talk_cards(talks: DataFrame, images: DataFrame) -> DataFrame:
    """Build the summary ``card`` embedded in other talks' documents, keyed by ``slug``: one per talk row and image."""
    card_expr = "struct(id, title, slug, url, speakers AS speaker, main_image_url AS image_url) AS card"
    return join_main_image(talks, images).selectExpr("slug", card_expr)


def resolve_related(related: DataFrame, cards: DataFrame) -> DataFrame:
    """Pair each link's source ``id`` with every ``card`` for its target slug. Links to unknown slugs are dropped."""
    return lookup(related, cards, "slug").select("id", "card")


def collect_related(resolved: DataFrame) -> DataFrame:
    """Collect each id's cards into ``related_videos_data`` in ascending order, keeping duplicates."""
    cards = sort_array(collect_list("card")).alias("related_videos_data")
    return resolved.filter("id IS NOT NULL").groupBy("id").agg(cards)


def attach_details(talks: DataFrame, details: DataFrame) -> DataFrame:
    """Add description, duration and publication time from the deduplicated details, keeping one row per ``id``."""
    return talks.join(deduplicate_by_id(clean_description(details)), "id", "left")


def attach_main_image(talks: DataFrame, images: DataFrame) -> DataFrame:
    """Add the first image URL in sort order as ``main_image_url``, keeping one row per ``id``."""
    return talks.join(
        images.groupBy("id").agg(F.min("url").alias("main_image_url")), "id", "left"
    )


def attach_tags(
    talks: DataFrame,
    tags: DataFrame,
    taxonomy: DataFrame,
    fallback: str = FALLBACK_SUBJECT,
) -> DataFrame:
    """Add ``tags`` (null rather than empty for talks with no tag rows) and ``subjects`` (never empty)."""
    tagged = talks.join(collect_tags(tags, taxonomy), "id", "left")
    return tagged.withColumn("subjects", default_subject(col("subjects"), fallback))


def attach_related(talks: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add ``related_videos_data``, which is null for talks with no resolved links."""
    return talks.join(collect_related(resolved), "id", "left")


def attach_ratings(documents: DataFrame, ratings: DataFrame) -> DataFrame:
    """Overwrite each document's rating fields from ``ratings``, or with nulls if absent. Other fields are unchanged."""
    current_ratings = ratings.select(col("talk_id").alias("_id"), *RATING_FIELDS)
    return documents.drop(*RATING_FIELDS).join(current_ratings, "_id", "left")


def filter_exports_by_ids(exports: Exports, ids: DataFrame) -> Exports:
    """Filter every export to the given ``ids``, which must be distinct."""
    return exports.map(lambda df: lookup(df, ids, "id", "semi"))


def drop_placeholder_records(exports: Exports) -> Exports:
    """Drop orphaned tag and related-video rows to avoid collecting huge arrays for an id such as a placeholder.

    Filtering costs an extra shuffle of the two largest exports, so it runs only if some id is a hot key.
    """
    referenced_ids = (
        exports.talk_tags.select("id")
        .union(exports.related_videos.select("id"))
        .filter("id IS NOT NULL")
    )
    if (
        referenced_ids.groupBy("id")
        .count()
        .filter(col("count") > skew.MIN_HOT_ROWS)
        .isEmpty()
    ):
        return exports
    filtered = filter_exports_by_ids(exports, distinct_ids(exports.talks))
    return exports._replace(
        talk_tags=filtered.talk_tags, related_videos=filtered.related_videos
    )


def assemble_documents(
    records: Exports,
    cards: DataFrame,
    taxonomy: DataFrame,
    fallback: str = FALLBACK_SUBJECT,
) -> DataFrame:
    """Build one document per talk in ``records``, keyed by ``_id``. Links are resolved against ``cards``.

    Every export is reduced to one row per id before it is joined, so the joins share one partitioning and duplicate
    ids cannot cause skew.
    """
    return (
        deduplicate_by_id(records.talks)
        .transform(attach_details, records.talk_details)
        .transform(attach_main_image, records.talk_images)
        .transform(attach_tags, records.talk_tags, taxonomy, fallback)
        .transform(attach_related, resolve_related(records.related_videos, cards))
        .select(col("id").alias("_id"), *DOCUMENT_FIELDS)
    )


def build_catalog(
    exports: Exports,
    taxonomy: DataFrame,
    ids: DataFrame | None = None,
    fallback: str = FALLBACK_SUBJECT,
) -> DataFrame:
    """Build documents for all talks, or only for those in ``ids``, which must be distinct."""
    if ids is None:
        records = drop_placeholder_records(exports)
    else:
        records = filter_exports_by_ids(
            exports, distinct_ids(exports.talks).join(ids, "id", "semi")
        )
    return assemble_documents(
        records,
        build_talk_cards(exports.talks, exports.talk_images),
        taxonomy,
        fallback,
    )


def seed_ratings(catalog: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add independent, uniformly distributed initial values: ``avg_rating`` (1.0 to 10.0) and ``num_votes`` (0 to 50).

    Values are derived by hashing the seed and the id, so they are deterministic across reruns and task retries.
    """

    def sample_uniform(salt: str) -> Column:
        return uniform_hash(lit(f"{seed}:{salt}"), "_id")

    return catalog.withColumns(
        {
            "avg_rating": F.round(1 + 9 * sample_uniform("mean"), 1),
            "num_votes": floor((MAX_INITIAL_VOTES + 1) * sample_uniform("count")),
        }
    )


def build_rated_catalog(
    exports: Exports, taxonomy: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the catalog with seeded ratings, for a launch with no real votes yet."""
    return seed_ratings(build_catalog(exports, taxonomy), seed)


def find_rejected_rows(exports: Exports) -> DataFrame:
    """Return the distinct export rows excluded from the catalog, with a ``reason`` and the number of ``copies``.

    The reason is ``null_id``, or ``losing_version`` if deduplication kept a row with different values for that id.
    """
    keys, records = ("dataset", "id"), exports.stack()
    single_row_exports = records.filter(col("dataset").isin(*FIELDS_BY_EXPORT))
    duplicate_keys = materialize(
        single_row_exports.groupBy(*keys).count().filter("count > 1"), "contested-ids"
    )
    duplicates = clean_description(
        lookup(single_row_exports, duplicate_keys, keys, "semi")
    )

    record = struct(*records.columns)
    retained = deduplicate_by_id(duplicates, keys).select(*keys, record.alias("winner"))
    rejected = (
        lookup(duplicates, retained, keys)
        .filter(record != col("winner"))
        .drop("winner")
    )
    return (
        rejected.unionByName(records.filter("id IS NULL"))
        .groupBy(
            *records.columns,
            expr("if(id IS NULL, 'null_id', 'losing_version')").alias("reason"),
        )
        .agg(count("*").alias("copies"))
    )
