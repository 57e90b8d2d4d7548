"""Personalised recommendations based on what similar students watched and what all students liked.

Each student belongs to three kinds of cohort (the ``circle`` column): their classes, students with the same favourite
talk, and the global cohort. Talks are ranked per cohort, and each student is recommended the top unrated talks across
their cohorts. A student in n classes has weight 1/n in each, so a shared account cannot bias them all. No pairwise
comparison of students or talks is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from classreel.functions.hashing import uniform_hash
from classreel.operators.classroom_views import class_members, class_videos
from classreel.operators.skew import lookup, running_totals, spread, top_k
from classreel.operators.watch_next import LIST_LENGTH
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize, materialize_and_measure

REASONS = ("classmates", "same_favourite", "popular")
# Number of neutral pseudo-observations used to smooth the rates and means of small groups.
PRIOR = 5
# A teacher's assignment counts as this many student votes when predicting what a class will watch.
ASSIGNMENT_VOTES = 2
# Talks per page of a ranking, and the maximum number of pages that one task requests for one student.
PAGE_TALKS = 4
BLOCK_PAGES = 4_096
# Pages of the global ranking are salted so that each replica joins to at most about this many students.
PAGE_READERS = 100_000
# Votes of members below this weight are looked up where needed instead of replicated to every cohort.
LIGHT_MEMBER = 1 / 4


def recommend_to_students(
    votes: DataFrame,
    talk_ids: DataFrame,
    classrooms: DataFrame,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend to each student who voted or is in a class the unrated talks they are most likely to watch and like.

    ``score`` estimates that probability: the fractions of the cohort and of all students who rated the talk, times the
    fraction of its voters who gave it at least their usual rating. ``reason`` is the cohort type. The global ranking
    covers the whole catalog, so a list is short only if the student has rated nearly everything.
    """
    ratings = (
        spread(
            lookup(votes, talk_ids, "talk_id", "semi"),
            "student_id",
            "talk_id",
            n_rows=votes.count(),
        )
        .groupBy("student_id", "talk_id")
        .agg(avg("rating").alias("rating"), F.max("seq").alias("seq"))
    )
    ratings, metrics = materialize_and_measure(ratings, "opinions", mean=avg("rating"))
    students = _build_student_profiles(
        ratings, votes, classrooms, metrics["mean"] or 0.0
    )
    students, metrics = materialize_and_measure(
        students, "students", students=count("*")
    )
    members = materialize(
        _build_cohort_memberships(students, classrooms), "memberships"
    )
    rankings = _rank_talks_by_cohort(
        ratings, students, members, talk_ids, classrooms, metrics["students"]
    )

    scores = [
        F.max(when(col("kind") == kind, col("score"))).alias(name)
        for kind, name in enumerate(REASONS)
    ]
    n_rows = sum(
        _estimate_ranking_rows_read(df, list_length) for df in (students, members)
    )
    candidates = (
        spread(
            _select_student_candidates(students, members, rankings, list_length),
            "student_id",
            "talk_id",
            n_rows=n_rows,
        )
        .groupBy("student_id", "talk_id")
        .agg(F.max("score").alias("score"), *scores)
        .join(ratings, ["student_id", "talk_id"], "anti")
    )
    reason = coalesce(*(when(col(name) == col("score"), name) for name in REASONS))
    candidates = candidates.select(
        "student_id", "talk_id", "score", reason.alias("reason")
    )
    recommendations = top_k(
        candidates, "student_id", [desc("score"), "talk_id"], list_length
    )
    return recommendations.select("student_id", "rank", "talk_id", "score", "reason")


def _cohort_key(reason: str, key: Column) -> Column:
    """Build a struct of the cohort's ``kind`` and hashed id (``circle``), or null if ``key`` is null."""
    kind = lit(REASONS.index(reason))
    return when(
        key.isNotNull(), struct(kind.alias("kind"), xxhash64(kind, key).alias("circle"))
    )


def _estimate_ranking_rows_read(members: DataFrame, list_length: int) -> int:
    """Estimate the ranking rows read for ``members``, scaling rated-talk counts by membership weight if present."""
    weight = col("weight") if "weight" in members.columns else lit(1)
    return int(members.agg(F.sum(col("rated") * weight + list_length)).first()[0] or 0)


def _build_student_profiles(
    ratings: DataFrame, votes: DataFrame, classrooms: DataFrame, mean: float
) -> DataFrame:
    """Compute per student the ``rated`` and ``classes`` counts, smoothed mean rating (``usual``) and ``favourite``."""
    return (
        union_all(
            [ratings, votes.select("student_id").distinct(), class_members(classrooms)]
        )
        .groupBy("student_id")
        .agg(
            count("rating").alias("rated"),
            ((F.sum("rating") + PRIOR * mean) / (count("rating") + PRIOR)).alias(
                "usual"
            ),
            max_by("talk_id", struct("rating", "seq")).alias("favourite"),
            count("class_id").alias("classes"),
        )
    )


def _build_cohort_memberships(students: DataFrame, classrooms: DataFrame) -> DataFrame:
    """Return each student's cohorts and membership ``weight``, excluding the global cohort."""

    def assign_cohort(
        df: DataFrame, reason: str, key: str, weight: Column
    ) -> DataFrame:
        cohort = inline(array(_cohort_key(reason, col(key))))
        return df.select("student_id", "rated", cohort, weight.alias("weight"))

    enrolments = lookup(class_members(classrooms), students, "student_id")
    by_class = assign_cohort(enrolments, "classmates", "class_id", 1 / col("classes"))
    return by_class.union(
        assign_cohort(
            students.filter("favourite IS NOT NULL"),
            "same_favourite",
            "favourite",
            lit(1.0),
        )
    )


def _aggregate_cohort_votes(
    ratings: DataFrame, members: DataFrame, classrooms: DataFrame
) -> DataFrame:
    """Sum the weighted ``votes`` per cohort and talk, subtracting one because a single vote may be noise.

    Low-weight members whose combined weight is at most one can only affect talks that already have other votes.
    """
    is_low_weight = col("weight") < LIGHT_MEMBER
    group_cols = ["kind", "circle", "talk_id"]
    low_weight_totals = (
        members.filter(is_low_weight)
        .groupBy("circle")
        .agg(F.sum("weight").alias("light_total"))
    )
    members = lookup(members, low_weight_totals, "circle", "left")
    is_deferred = is_low_weight & (col("light_total") <= 1)

    watched = lookup(ratings, members.filter(~is_deferred), "student_id").select(
        *group_cols, "weight"
    )
    assigned = class_videos(classrooms).select(
        inline(array(_cohort_key("classmates", col("class_id")))),
        "video_id",
        lit(float(ASSIGNMENT_VOTES)),
    )
    base_votes = spread(
        watched.union(assigned), *group_cols, n_rows=2 * ratings.count()
    )
    base_votes = materialize(
        base_votes.groupBy(group_cols).agg(F.sum("weight").alias("weight")), "interest"
    )
    deferred_votes = lookup(
        base_votes.drop("kind", "weight"), members.filter(is_deferred), "circle"
    )
    deferred_votes = lookup(
        deferred_votes, ratings, ["student_id", "talk_id"], "semi"
    ).select(*group_cols, "weight")
    weights = spread(
        base_votes.union(deferred_votes), *group_cols, n_rows=base_votes.count()
    )
    return (
        weights.groupBy(group_cols)
        .agg((F.sum("weight") - 1).alias("votes"))
        .filter("votes > 1e-9")
    )


def _rank_talks_by_cohort(
    ratings: DataFrame,
    students: DataFrame,
    members: DataFrame,
    talk_ids: DataFrame,
    classrooms: DataFrame,
    student_count: int,
) -> DataFrame:
    """Return each cohort's talks with their ``score`` and 1-based rank (``place``)."""
    enriched = lookup(ratings, students, "student_id")
    stats = enriched.groupBy("talk_id").agg(
        count("*").alias("voters"), expr("count_if(rating >= usual) AS fans")
    )
    talks = (
        talk_ids.join(stats, "talk_id", "left")
        .fillna(0)
        .withColumn("reach", (col("voters") + 1) / (student_count + PRIOR))
        .withColumn("appeal", (col("fans") + PRIOR / 2) / (col("voters") + PRIOR))
    )

    cohort_sizes = members.groupBy("circle").agg(F.sum("weight").alias("size"))
    vote_shares = lookup(
        _aggregate_cohort_votes(ratings, members, classrooms), cohort_sizes, "circle"
    ).select(
        "kind",
        "circle",
        "talk_id",
        (col("votes") / (col("size") + PRIOR)).alias("share"),
    )

    entries = union_all(
        [
            lookup(vote_shares, talks, "talk_id"),
            talks.select("*", inline(array(_global_cohort()))),
        ]
    )
    # A tiny deterministic jitter breaks ties, so that a long ranking can be split into blocks at any point.
    score = expr("(coalesce(share, 0) + reach) * appeal") * (
        1 + 1e-9 * uniform_hash("talk_id")
    )
    entries = materialize(
        entries.select("kind", "circle", "talk_id", score.alias("score")),
        "chart-entries",
    )
    ranked = running_totals(
        entries.withColumn("order", -col("score")), "circle", "order", place=lit(1)
    )
    return materialize(ranked.drop("order"), "charts")


def _select_student_candidates(
    students: DataFrame, members: DataFrame, rankings: DataFrame, list_length: int
) -> DataFrame:
    """Select enough top rows from each of a student's rankings to cover its best ``list_length`` unrated talks."""
    global_id = _global_cohort()["circle"]
    is_global = col("circle") == global_id
    memberships = lookup(
        members.select("student_id", "rated", "circle"),
        rankings.groupBy("circle").count(),
        "circle",
    )
    blocks = (
        memberships.union(
            students.select(
                "student_id",
                "rated",
                global_id,
                lit(rankings.filter(is_global).count()),
            )
        )
        .selectExpr(
            "student_id",
            "circle",
            f"(least(rated + {list_length}, count) - 1) div {PAGE_TALKS} AS last_page",
        )
        .selectExpr(
            "*", f"explode(sequence(0, last_page, {BLOCK_PAGES})) AS first_page"
        )
    )
    page_expr = f"explode(sequence(first_page, least(first_page + {BLOCK_PAGES - 1}, last_page))) AS page"
    page_requests = spread(blocks, "student_id", "first_page").selectExpr(
        "student_id", "circle", page_expr
    )
    # Reading a page implies reading all earlier pages, so the n-th page gets at most 1/n of all reads.
    total_reads = (
        _estimate_ranking_rows_read(students, list_length + PAGE_TALKS) / PAGE_TALKS + 1
    )
    n_replicas = when(
        is_global, ceil(total_reads / PAGE_READERS / (col("page") + 1))
    ).otherwise(1)
    ranking_pages = rankings.withColumn("page", expr(f"(place - 1) div {PAGE_TALKS}"))
    ranking_pages = ranking_pages.withColumn(
        "copy", explode(sequence(lit(0), n_replicas - 1))
    )
    page_requests = page_requests.withColumn(
        "copy", pmod(xxhash64("student_id"), n_replicas)
    )
    return lookup(page_requests, ranking_pages, ["circle", "page", "copy"])


def _global_cohort() -> Column:
    return _cohort_key("popular", lit(""))
