"""Decompose ratings into a global mean, a talk effect (quality) and a student effect (rater bias)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from classreel.operators.skew import Placed, find_hot_keys
from classreel.operators.vote_log import vote_totals
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize, materialize_and_measure, release

L2_PENALTY = 5.0


@dataclass(frozen=True)
class Effects:
    """A fitted model of ratings as ``mean + talk_effect + student_effect``. ``talks`` also has ``total_votes``.

    ``cells`` holds the training data: per talk and student, the vote count ``n`` and total ``excess`` over the mean.
    It uses the numeric surrogate key ``student``, which is cheaper to shuffle; ``students`` maps it to ``student_id``.
    """

    mean: float | None
    talks: DataFrame
    students: DataFrame | None
    cells: DataFrame


def fit_effects(
    votes: DataFrame,
    penalty: float = L2_PENALTY,
    tolerance: float = 0.004,
    *,
    list_students: bool = True,
) -> Effects:
    """Fit talk and student effects by ridge regression, with L2 regularisation strength ``penalty``.

    Given the talk effects, the student effects have a closed form. Substituting it leaves one linear system over the
    talks, which is solved by preconditioned conjugate gradients; alternating least squares would converge slowly when
    one account votes on one talk many times. The system is diagonally dominant, so its residual divided by its row sums
    bounds the error of every effect, and iteration stops when that bound is below ``tolerance`` rating points.

    Student effects are always part of the fit, but are returned only if ``list_students``, which costs an extra pass.
    """
    if penalty <= 0:
        raise ValueError(
            f"the effects are unique only under a positive penalty, not {penalty}"
        )
    voters, metrics = materialize_and_measure(
        _aggregate_votes_by_student(votes),
        "voters",
        mean=F.sum("rating_sum") / F.sum("n"),
    )
    excess = col("rating_sum") - col("n") * (metrics["mean"] or 0.0)
    weight = (col("n") + penalty).alias("weight")
    students = voters.filter("n IS NOT NULL").select(
        "student_id", "student", weight, excess.alias("student_excess")
    )
    cells = voters.select("student", inline("cells")).withColumn("excess", excess)

    counts = cells.select("talk_id", "student", "n")
    with Placed(counts, "talk_id") as by_talk, Placed(
        cells.drop("rating_sum"), "student"
    ) as by_student:
        talks = _solve_talk_effects(by_talk, by_student, students, penalty, tolerance)
        if not list_students:
            return Effects(metrics["mean"], talks, None, cells)
        explained = (
            by_talk.lookup(talks)
            .groupBy("student")
            .agg(expr("sum(n * talk_effect) AS explained"))
        )
        effect_expr = "(student_excess - explained) / weight AS student_effect"
        students = students.join(explained, "student").selectExpr(
            "student_id", "student", effect_expr
        )
        return Effects(
            metrics["mean"], talks, materialize(students, "student-effects"), cells
        )


def _aggregate_votes_by_student(votes: DataFrame) -> DataFrame:
    """Aggregate ``n`` and ``rating_sum`` per ``student_id``, with a surrogate key ``student`` and per-talk ``cells``.

    The long ids are shuffled only once. To avoid skew, hot keys are not collected in a single task: they get negative
    surrogate keys, and each of their cells is emitted as a separate row without totals.
    """
    hot_keys = sorted(find_hot_keys(votes, "student_id"))
    is_hot = col("student_id").isin(hot_keys)
    cell = struct("talk_id", col("total_votes").alias("n"), "rating_sum")
    totals = F.sum("total_votes").alias("n"), F.sum("rating_sum").alias("rating_sum")
    cells = vote_totals(
        votes.filter(~is_hot).repartition("student_id"), "student_id", "talk_id"
    )
    voters = cells.groupBy("student_id").agg(*totals, collect_list(cell).alias("cells"))
    voters = voters.withColumn("student", monotonically_increasing_id())
    if not hot_keys:
        return voters
    cells = vote_totals(votes.filter(is_hot), "student_id", "talk_id")
    hot_dfs = cells.groupBy("student_id").agg(*totals), cells.select(
        "student_id", array(cell).alias("cells")
    )
    surrogate_key = -array_position(lit(hot_keys), col("student_id"))
    return union_all(
        [voters, *(df.withColumn("student", surrogate_key) for df in hot_dfs)]
    )


def _solve_talk_effects(
    by_talk: Placed,
    by_student: Placed,
    students: DataFrame,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve for the talk effects by conjugate gradients. Each iteration shuffles only aggregates, not the cells."""
    talks = (
        by_student.lookup(students)
        .groupBy("talk_id")
        .agg(
            F.sum("n").alias("total_votes"),
            (penalty + expr("sum(n - n / weight * n)")).alias("diagonal"),
            (penalty * expr("1 + sum(n / weight)")).alias("row_sum"),
            expr("sum(excess - n / weight * student_excess)").alias("residual"),
        )
    )
    checkpoint = materialize(talks, "talk-effects")
    talks = checkpoint.withColumns({"talk_effect": lit(0.0), "direction": lit(0.0)})

    previous_rho = None
    while True:
        rho, error = talks.selectExpr(
            "sum(residual * residual / diagonal)", "max(abs(residual) / row_sum)"
        ).first()
        if error is None or error <= tolerance:
            break
        beta = rho / previous_rho if previous_rho else 0.0
        talks = talks.withColumn(
            "direction", col("residual") / col("diagonal") + beta * col("direction")
        )
        direction_sums = (
            by_talk.lookup(talks)
            .groupBy("student")
            .agg(expr("sum(n * direction) AS pull"))
        )
        student_deltas = direction_sums.join(students, "student").selectExpr(
            "student", "pull / weight AS shift"
        )
        corrections = (
            by_student.lookup(student_deltas)
            .groupBy("talk_id")
            .agg(expr("sum(n * shift) AS absorbed"))
        )
        matvec = (col("total_votes") + penalty) * col("direction") - col("absorbed")
        talks, metrics = materialize_and_measure(
            talks.join(corrections, "talk_id")
            .withColumn("response", matvec)
            .drop("absorbed"),
            "talk-effects",
            curvature=expr("sum(direction * response)"),
        )
        release(checkpoint)
        checkpoint = talks
        step_size = rho / metrics["curvature"]
        previous_rho = rho
        talks = talks.withColumns(
            {
                "talk_effect": col("talk_effect") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("response"),
            }
        )

    return talks.select("talk_id", "total_votes", "talk_effect")


def adjusted_ratings(votes: DataFrame, penalty: float = L2_PENALTY) -> DataFrame:
    """Return each talk's rating adjusted for rater bias, shrunk towards the global mean if it has few votes."""
    effects = fit_effects(votes, penalty, list_students=False)
    adjusted = col("talk_effect") + (effects.mean or 0.0)
    return effects.talks.select(
        "talk_id", "total_votes", adjusted.alias("adjusted_rating")
    )
