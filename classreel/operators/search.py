"""Batch search for talks by id or subject."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    replace,
    when,
)

from classreel.functions.text import is_digits, strip_blanks
from classreel.operators.skew import lookup, with_group_size
from classreel.sources.tables import union_all

# Document fields shown on the detail page.
PAGE_FIELDS = ("title", "description", "duration", "subjects", "url")


@dataclass(frozen=True)
class DisplayDefaults:
    """Display values for null fields. ``{id}`` in the title is replaced with the talk id."""

    title: str
    description: str = ""
    duration: str = ""
    url: str = ""


# Placeholder text for the app's three screens.
DETAIL_PAGE = DisplayDefaults(title="Talk Sconosciuto")
CLASS_HOME = DisplayDefaults(
    title="Talk #{id}",
    description="Descrizione non disponibile",
    duration="Sconosciuta",
)
RESULT_LIST = DisplayDefaults(title="Sconosciuto")


def talk_detail_view(
    talks: DataFrame, defaults: DisplayDefaults = DETAIL_PAGE
) -> DataFrame:
    """Select ``talk_id`` and the detail page fields, filling nulls from ``defaults``."""
    return talks.select(
        "talk_id",
        coalesce("title", replace(lit(defaults.title), lit("{id}"), "talk_id")).alias(
            "title"
        ),
        coalesce("description", lit(defaults.description)).alias("description"),
        coalesce("duration", lit(defaults.duration)).alias("duration"),
        "subjects",
        coalesce("url", lit(defaults.url)).alias("url"),
    )


def lookup_talks(
    requests: DataFrame, talks: DataFrame, key: str = "talk_id"
) -> DataFrame:
    """Left join requests to ``talks`` on the talk id in ``key`` and add an ``is_found`` flag."""
    talk_lookup = talks.select(
        col("talk_id").alias(key),
        lit(True).alias("is_found"),
        *talks.drop("talk_id").columns
    )
    return lookup(requests, talk_lookup, key, "left").fillna({"is_found": False})


def talk_stats(
    requests: DataFrame, talk_ids: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return requests for known talks with the stored ``num_votes`` and ``avg_rating``, each defaulting to 0."""
    stats = talk_ids.join(ratings, "talk_id", "left").selectExpr(
        "talk_id",
        "coalesce(num_votes, 0) AS num_votes",
        "coalesce(avg_rating, 0) AS avg_rating",
    )
    return lookup(requests, stats, "talk_id")


def search_by_subject(talks: DataFrame) -> DataFrame:
    """Return one row per subject and talk, with the title and the subject's talk count in ``subject_talks``."""
    title = coalesce("title", lit(RESULT_LIST.title)).alias("title")
    exploded = talks.select(explode("subjects").alias("subject"), "talk_id", title)
    return with_group_size(exploded, "subject", "subject_talks")


def aggregate_search_texts(searches: DataFrame) -> DataFrame:
    """Count ``searches`` per trimmed, non-blank ``search_text`` and add its ``kind``.

    The kind is ``id`` for all-digit terms and ``subject`` otherwise.
    """
    term = col("search_text")
    return (
        searches.groupBy(strip_blanks(term).alias("search_text"))
        .agg(count("*").alias("searches"))
        .filter(term != "")
        .select(term, _search_kind(term).alias("kind"), "searches")
    )


def search_talks(searches: DataFrame, talks: DataFrame) -> DataFrame:
    """Return the talks matching each distinct search term. Unmatched terms get one ``not_found`` or ``empty`` row."""
    terms = aggregate_search_texts(searches).drop("searches")
    join_keys = ["search_text", "kind"]
    is_id_search = col("kind") == "id"
    title = coalesce(
        "title", when(is_id_search, DETAIL_PAGE.title).otherwise(RESULT_LIST.title)
    )
    # Popular subjects have many talks, so the index is the skewed side of the join.
    hits = lookup(_build_search_index(talks), terms, join_keys, "semi")
    misses = terms.join(count_hits_by_term(talks), join_keys, "anti")
    return union_all(
        [
            hits.select(
                *join_keys, lit("hit").alias("outcome"), "talk_id", title.alias("title")
            ),
            misses.withColumn(
                "outcome", when(is_id_search, "not_found").otherwise("empty")
            ),
        ]
    )


def count_hits_by_term(subjects: DataFrame) -> DataFrame:
    """Return every ``search_text`` that matches a talk, with its ``kind`` and number of ``hits``."""
    hits = (
        _build_search_index(subjects)
        .groupBy("search_text", "kind")
        .agg(count("*").alias("hits"))
    )
    return hits.filter(col("kind") == _search_kind(col("search_text")))


def count_search_hits(searches: DataFrame, subjects: DataFrame) -> DataFrame:
    """Count the ``searches`` and matching talks (``hits``) for each distinct search term."""
    return (
        aggregate_search_texts(searches)
        .join(count_hits_by_term(subjects), ["search_text", "kind"], "left")
        .fillna({"hits": 0})
    )


def _search_kind(term: Column) -> Column:
    return when(is_digits(term), "id").otherwise("subject")


def _build_search_index(talks: DataFrame) -> DataFrame:
    """Explode each talk into one row per ``search_text`` (its id and each subject), with the search ``kind``."""
    terms = posexplode(array_prepend("subjects", col("talk_id"))).alias(
        "index", "search_text"
    )
    return (
        talks.select("*", terms)
        .withColumn("kind", expr("if(index = 0, 'id', 'subject')"))
        .drop("index")
    )
