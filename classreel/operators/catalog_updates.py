"""Bringing a stored catalog up to date without rebuilding all of it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from classreel.operators.catalog import (
    DOCUMENT_FIELDS,
    OWN_FIELDS,
    RATING_FIELDS,
    assemble_documents,
    distinct_ids,
    filter_exports_by_ids,
    build_talk_cards,
)
from classreel.operators.skew import lookup
from classreel.sources.tables import Exports
from classreel.sources.workspace import materialize


def upsert_documents(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge by ``_id``: an incoming document replaces the stored one whole, and nothing is deleted.

    Stored ratings, if there are any, stay. ``action`` is ``inserted``, ``kept``, ``unchanged`` or ``replaced``.
    """
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(_fields_equal(DOCUMENT_FIELDS), "unchanged")
        .otherwise("replaced")
    )
    return _merge(stored, incoming, action.alias("action"))


def refresh_documents(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Merge like ``upsert_documents``, telling in ``change_kind`` what changed.

    The kinds are ``new``, ``same``, ``cards`` (only the embedded cards differ) and ``updated``.
    """
    change_kind = (
        when(col("old").isNull(), "new")
        .when(col("new").isNull() | _fields_equal(DOCUMENT_FIELDS), "same")
        .when(_fields_equal(OWN_FIELDS), "cards")
        .otherwise("updated")
    )
    return _merge(stored, rebuilt, change_kind.alias("change_kind"))


def replace_talks(exports: Exports, later: Exports) -> Exports:
    """Give every talk of a later export the records it has there, in all five tables, even if those are none."""
    replaced = distinct_ids(later.talks)
    return exports.map(lambda rows: lookup(rows, replaced, "id", "anti")).union(
        filter_exports_by_ids(later, replaced)
    )


def documents_to_exports(documents: DataFrame) -> Exports:
    """Export records from which the given documents can be built, for a catalog that came without its own."""
    talks = documents.withColumnRenamed("_id", "id")
    return Exports(
        talks.select("id", "slug", "speakers", "title", "url"),
        talks.select("id", "description", "duration", "published_at"),
        talks.filter("main_image_url IS NOT NULL").selectExpr(
            "id", "main_image_url AS url"
        ),
        talks.selectExpr("id", "explode(tags) AS tag"),
        talks.selectExpr(
            "id", "explode(array_distinct(related_videos_data.slug)) AS slug"
        ),
    )


def find_linking_ids(talks: DataFrame, related: DataFrame) -> DataFrame:
    """The ids that link to a slug of the given ``talks`` rows, and whose documents therefore embed their cards."""
    return distinct_ids(
        lookup(related, talks.select("slug").distinct(), "slug", "semi")
    )


def rebuild_affected_documents(
    stored: DataFrame, before: Exports, later: Exports, taxonomy: DataFrame
) -> DataFrame:
    """The new documents of the talks in a ``later`` export, and of those that show their cards or link to them."""
    replaced = distinct_ids(later.talks)
    showing = lookup(
        stored.selectExpr("_id", "explode(related_videos_data.id) AS id"),
        replaced,
        "id",
        "semi",
    )
    linking = (
        find_linking_ids(later.talks, before.related_videos)
        .union(showing.select("_id"))
        .distinct()
    )
    linking = linking.join(distinct_ids(before.talks), "id", "semi").join(
        replaced, "id", "anti"
    )
    # With its size known, a short list of ids picks its records without shuffling the others.
    records = filter_exports_by_ids(
        before, materialize(linking, "linking-talks")
    ).union(filter_exports_by_ids(later, replaced))
    after = replace_talks(before, later)
    return assemble_documents(
        records, build_talk_cards(after.talks, after.talk_images), taxonomy
    )


def _fields_equal(fields: Sequence[str]) -> Column:
    return expr(" AND ".join(f"old.{name} <=> new.{name}" for name in fields))


def _merge(stored: DataFrame, incoming: DataFrame, verdict: Column) -> DataFrame:
    """Only ``stored`` is shuffled, as built documents lie by id already. A newcomer keeps any ratings it brings."""
    ratings = [name for name in RATING_FIELDS if name in stored.columns]
    brought = [name for name in ratings if name in incoming.columns]
    old = stored.select("_id", struct(*DOCUMENT_FIELDS, *ratings).alias("old"))
    new = incoming.select("_id", struct(*DOCUMENT_FIELDS, *brought).alias("new"))
    fields = [
        f"if(new IS NULL, old.{name}, new.{name}) AS {name}" for name in DOCUMENT_FIELDS
    ]
    for name in ratings:
        fields.append(
            f"if(old IS NULL, new.{name}, old.{name}) AS {name}"
            if name in brought
            else f"old.{name}"
        )
    return old.join(new, "_id", "full").select("_id", *map(expr, fields), verdict)
