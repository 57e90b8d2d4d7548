"""Follow top recommendations to a cycle or dead end using pointer doubling: n steps take about log n iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from classreel.operators.skew import lookup
from classreel.sources.workspace import materialize_and_measure, release


def find_walk_endpoints(talk_ids: DataFrame, top_recs: DataFrame) -> DataFrame:
    """Return, for each talk, the number of talks its walk visits and the dead end or cycle where it terminates.

    A dead end is treated as a self-loop until the result is labelled.
    """
    successors = talk_ids.join(
        top_recs.selectExpr("source_id AS talk_id", "id"), "talk_id", "left"
    ).selectExpr(
        "talk_id", "coalesce(id, talk_id) AS ahead", "id IS NULL AS is_dead_end"
    )
    successors, stats = materialize_and_measure(
        successors, "successors", talks=count("*")
    )
    cycle_nodes = _find_cycle_nodes(successors.drop("is_dead_end"), stats["talks"])
    walks = _resolve_walks(
        successors.join(
            cycle_nodes.selectExpr("talk_id", "talk_id AS end_id"), "talk_id", "left"
        )
    )
    endpoints = (
        walks.filter("lead_in = 0")
        .groupBy("end_id")
        .count()
        .join(successors.selectExpr("talk_id AS end_id", "is_dead_end"), "end_id")
    )
    return lookup(walks, endpoints, "end_id").selectExpr(
        "talk_id",
        "lead_in + count AS talks_seen",
        "if(is_dead_end, 'dead_end', 'loop') AS ending",
        "end_id",
        "if(is_dead_end, 0, count) AS loop_size",
    )


def _find_cycle_nodes(pointers: DataFrame, num_nodes: int) -> DataFrame:
    """Find the nodes on cycles by repeatedly dropping nodes with no incoming pointer and doubling the pointers."""
    while True:
        referenced = pointers.join(
            pointers.selectExpr("ahead AS talk_id").distinct(), "talk_id", "semi"
        )
        doubled = lookup(
            referenced, pointers.toDF("ahead", "further"), "ahead"
        ).selectExpr("talk_id", "further AS ahead")
        previous, (pointers, stats) = pointers, materialize_and_measure(
            doubled, "jumps", talks=count("*")
        )
        release(previous)
        if stats["talks"] == num_nodes:
            return pointers
        num_nodes = stats["talks"]


def _resolve_walks(successors: DataFrame) -> DataFrame:
    """Compute each talk's ``lead_in`` (distance to its cycle) and ``end_id`` (minimum talk id on that cycle).

    Each row aggregates the path segment from its talk to ``ahead``. Segments are concatenated until the aggregates
    stop changing.
    """
    walks = successors.selectExpr(
        "talk_id", "ahead", "bigint(end_id IS NULL) AS lead_in", "end_id"
    )
    checkpoint = None
    while True:
        doubled = lookup(
            walks,
            walks.toDF("ahead", "further", "later_lead_in", "later_end_id"),
            "ahead",
        ).selectExpr(
            "talk_id",
            "further AS ahead",
            "lead_in + later_lead_in AS lead_in",
            "least(end_id, later_end_id) AS end_id",
            "later_lead_in > 0 OR later_end_id < end_id OR end_id IS NULL AS has_changed",
        )
        previous, (checkpoint, stats) = checkpoint, materialize_and_measure(
            doubled, "walks", changed=count_if("has_changed")
        )
        release(previous)
        walks = checkpoint.drop("has_changed")
        if not stats["changed"]:
            return walks
