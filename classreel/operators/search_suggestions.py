"""Suggest corrections for search terms that return no results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    levenshtein,
    lit,
    struct,
    transform,
    when,
)

from classreel.functions.text import fold_case, normalize_digits
from classreel.operators.search import count_hits_by_term, aggregate_search_texts
from classreel.operators.skew import lookup
from classreel.sources.workspace import materialize

MAX_EDITS = 2


def suggest_searches(
    searches: DataFrame,
    subjects: DataFrame,
    taxonomy: DataFrame,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Return each unmatched ``search_text`` with a ``suggestion``, ``reason`` and ``hits``, or nulls if none applies.

    The first matching rule provides the suggestion:

    * ``digits``: the term matches a talk id after normalizing full-width digits and leading zeros;
    * ``case``: it matches a subject case-insensitively;
    * ``tag``: it matches a mapped tag case-insensitively;
    * ``spelling``: it is within ``max_edits`` edits of a subject, with at most one per three letters of the subject.

    Only subjects that have talks are suggested. The closest match is chosen, with ties broken by ascending name.
    """
    indexed_terms = materialize(count_hits_by_term(subjects), "findable-texts")
    id_terms, subject_terms = (
        indexed_terms.filter(col("kind") == kind).drop("kind")
        for kind in ("id", "subject")
    )
    term, hits = col("search_text"), col("hits")
    id_suggestions = id_terms.select(
        term.alias("digits"),
        _suggestion_struct(term, "digits", hits).alias("by_digits"),
    )
    tag_suggestions = (
        subject_terms.join(taxonomy, term == col("subject"))
        .groupBy(fold_case(col("tag")).alias("folded"))
        .agg(F.min(_suggestion_struct(term, "tag", hits)).alias("by_tag"))
    )

    # The taxonomy bounds the number of subjects, so they fit in one array to compare against each term.
    candidates = subject_terms.agg(collect_list(struct(term, hits))).scalar()
    unmatched = (
        aggregate_search_texts(searches)
        .join(indexed_terms, ["search_text", "kind"], "anti")
        .withColumns(
            {
                "folded": fold_case(term),
                "digits": normalize_digits(term),
                "names": candidates,
            }
        )
        .withColumn("closest", _closest_subject(col("folded"), col("names"), max_edits))
    )
    best_match = coalesce(
        "by_digits",
        expr("if(closest.edits = 0, closest.offer, NULL)"),
        "by_tag",
        "closest.offer",
    )
    joined = lookup(
        lookup(unmatched, id_suggestions, "digits", "left"),
        tag_suggestions,
        "folded",
        "left",
    )
    return joined.withColumn("best", best_match).select(
        "search_text", "searches", "best.*"
    )


def _suggestion_struct(
    suggestion: Column, reason: Column | str, hits: Column
) -> Column:
    return struct(
        suggestion.alias("suggestion"), lit(reason).alias("reason"), hits.alias("hits")
    )


def _closest_subject(
    normalized_term: Column, candidates: Column, max_edits: int
) -> Column:
    """Return the closest subject's edit distance (``edits``) and suggestion (``offer``), or null if none qualifies."""

    def score_candidate(candidate: Column) -> Column:
        edits = levenshtein(
            normalized_term, fold_case(candidate["search_text"]), max_edits
        )
        suggestion = _suggestion_struct(
            candidate["search_text"],
            when(edits == 0, "case").otherwise("spelling"),
            candidate["hits"],
        )
        is_within_threshold = edits.between(0, length(candidate["search_text"]) / 3)
        return when(
            is_within_threshold, struct(edits.alias("edits"), suggestion.alias("offer"))
        )

    return array_min(transform(candidates, score_candidate))
