"""Connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from classreel.operators.network.links import (
    is_small_graph,
    symmetrize_links,
    coalesce_if_small,
    broadcast_if_small,
)
from classreel.operators.skew import lookup
from classreel.sources.workspace import materialize, materialize_and_measure, release


def connected_components(talk_ids: DataFrame, links: DataFrame) -> DataFrame:
    """Return each talk's ``component_id`` (the minimum talk id) and ``component_size``, ignoring link direction."""
    components = components_from_links(links).toDF("talk_id", "component", "size")
    return talk_ids.join(components, "talk_id", "left").selectExpr(
        "talk_id",
        "coalesce(component, talk_id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def components_from_links(links: DataFrame) -> DataFrame:
    """Return each ``node`` in ``links`` with its ``component`` (the minimum node id) and the component's ``size``.

    Node ids can be of any orderable type. Each iteration merges every node into the neighbour with the lowest hash
    and drops the links between merged nodes. The graph shrinks by a constant factor, so even a long chain takes a
    logarithmic number of iterations.
    """
    merges = _contract_graph(links)
    if not merges:
        return links.selectExpr(
            "source AS node", "source AS component", "0L AS size"
        ).limit(0)

    # Compose the merges in reverse order so that all joins but one are small.
    labels, is_small = None, False
    for leaders, is_small_level in reversed(merges):
        if labels is not None:
            leaders = lookup(
                leaders,
                broadcast_if_small(labels, is_small).toDF("leader", "final"),
                "leader",
                "left",
            )
            leaders = leaders.selectExpr("node", "coalesce(final, leader) AS leader")
        labels, is_small = leaders, is_small_level
    labels = materialize(labels, "components")
    release(*(leaders for leaders, _ in merges))
    components = (
        coalesce_if_small(labels, is_small)
        .groupBy("leader")
        .agg(F.min("node").alias("component"), count("*").alias("size"))
    )
    return lookup(labels, broadcast_if_small(components, is_small), "leader").select(
        "node", "component", "size"
    )


def _contract_graph(links: DataFrame) -> list[tuple[DataFrame, bool]]:
    """Contract the graph, returning each iteration's ``node``-to-``leader`` mapping and whether its graph was small."""
    merges, edges, is_small = [], None, False
    while True:
        previous = edges
        edges, stats = materialize_and_measure(
            symmetrize_links(coalesce_if_small(links, is_small)),
            "contracted",
            links=count("*"),
        )
        release(previous)
        if not stats["links"]:
            release(edges)
            return merges
        is_small = is_small_graph(stats["links"])
        # Use each seed twice: a hub first takes its lowest-hash neighbour's id, then its other neighbours merge in.
        leaders = materialize(
            _select_leaders(coalesce_if_small(edges, is_small), seed=len(merges) // 2),
            "merges",
        )
        merges.append((leaders, is_small))
        links = lookup(
            edges.filter("source < target"),
            broadcast_if_small(leaders, is_small).toDF("source", "a"),
            "source",
        )
        links = lookup(
            links, broadcast_if_small(leaders, is_small).toDF("target", "b"), "target"
        )
        links = links.filter("a != b").selectExpr("a AS source", "b AS target")


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("draw"), col(col_name).alias("node")
        )

    min_neighbours = links.groupBy("source").agg(
        F.min(build_sort_key("target")).alias("neighbour")
    )
    return min_neighbours.select(
        col("source").alias("node"),
        least("neighbour", build_sort_key("source"))["node"].alias("leader"),
    )
