"""Community detection on the talk graph using Louvain modularity optimisation (Blondel et al., 2008).

In each sweep, many nodes move in parallel to the community with the highest modularity gain. Once modularity
converges, communities are contracted into the nodes of the next level, until further levels bring no improvement.
Assignments are then refined at the talk level, since many talks only moved as part of their initial community.
Finally, each community is split into its connected components, which can only increase modularity.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, rint, struct, when, xxhash64

from classreel.functions.hashing import uniform_hash
from classreel.operators.network.components import components_from_links
from classreel.operators.network.links import (
    is_small_graph,
    symmetrize_links,
    coalesce_if_small,
    broadcast_if_small,
)
from classreel.operators.skew import Placed, lookup
from classreel.sources.workspace import materialize, materialize_and_measure, release

# Sweeps and levels continue while the modularity gain exceeds this threshold.
TOLERANCE = 0.002
# Only a fraction of the nodes may move in a sweep; otherwise two neighbours could swap communities indefinitely.
TALK_MOVE_FRACTION = 0.9
GROUP_MOVE_FRACTION = 0.5
# Parallel moves can cancel out, so allow this many sweeps without improvement while a potential gain remains.
PATIENCE = 3

log = logging.getLogger(__name__)


def find_communities(
    talk_ids: DataFrame,
    links: DataFrame,
    resolution: float = 1.0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each talk's community id (the minimum talk id), community size, ``links`` and ``inner_links``.

    Links are treated as undirected, and a higher ``resolution`` gives smaller communities. Every community is
    connected, and an isolated talk forms a singleton. ``inner_links`` counts a talk's intra-community links and can
    be used to order a playlist by centrality.
    """
    if tolerance <= 0:
        raise ValueError(
            f"the search ends only under a positive tolerance, not {tolerance}"
        )
    edges = _with_degrees(
        symmetrize_links(links).withColumn("weight", lit(1).cast("bigint"))
    )
    edges, stats = materialize_and_measure(edges, "edges", total=F.count("*"))
    graph = _GraphLevel(
        edges,
        is_small_graph(stats["total"]),
        stats["total"],
        resolution,
        tolerance,
        count(),
    )
    members = _optimise_modularity(graph) if stats["total"] else graph.singletons()

    inner_links = (
        graph.labelled(members)
        .filter("community = other_community")
        .select("source", "target")
    )
    inner_links = materialize(inner_links, "inner-links")
    return (
        talk_ids.join(
            members.selectExpr("node AS talk_id", "degree"), "talk_id", "left"
        )
        .join(
            inner_links.groupBy(col("source").alias("talk_id")).count(),
            "talk_id",
            "left",
        )
        .join(
            components_from_links(inner_links).withColumnRenamed("node", "talk_id"),
            "talk_id",
            "left",
        )
        .selectExpr(
            "talk_id",
            "coalesce(component, talk_id) AS community_id",
            "coalesce(size, 1) AS community_size",
            "coalesce(degree, 0) AS links",
            "coalesce(count, 0) AS inner_links",
        )
    )


@dataclass(frozen=True)
class _GraphLevel:
    """One level of the Louvain hierarchy, whose nodes are talks or contracted communities.

    ``edges`` holds weighted edges in both directions, each with the ``degree`` of its source. ``few`` is true if the
    graph is small enough to process without shuffles.
    """

    edges: DataFrame
    few: bool
    total_weight: int
    resolution: float
    tolerance: float
    seeds: Iterator[int]

    def singletons(self) -> DataFrame:
        """Return each ``node`` with its ``degree``, assigned to a singleton ``community``."""
        nodes = (
            coalesce_if_small(self.edges, self.few)
            .selectExpr("source AS node", "degree")
            .distinct()
        )
        return nodes.withColumn("community", col("node"))

    def labelled(self, members: DataFrame) -> DataFrame:
        """Label each edge with the communities of its source (``community``) and target (``other_community``)."""
        labels = broadcast_if_small(members.select("node", "community"), self.few)
        source_labelled = lookup(
            self.edges, labels.toDF("source", "community"), "source"
        )
        return lookup(
            source_labelled, labels.toDF("target", "other_community"), "target"
        )

    def contracted(self, members: DataFrame) -> Self:
        """Build the next level by contracting each community into a single node."""
        group_edges = self.labelled(members).selectExpr(
            "community AS source", "other_community AS target", "weight"
        )
        edges = _with_degrees(
            group_edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        edges, stats = materialize_and_measure(edges, "group-edges", edges=F.count("*"))
        return _GraphLevel(
            edges,
            is_small_graph(stats["edges"]),
            self.total_weight,
            self.resolution,
            self.tolerance,
            self.seeds,
        )

    def settle(
        self, members: DataFrame, move_fraction: float, in_whole_links: bool = False
    ) -> tuple[DataFrame, float]:
        """Run sweeps until modularity converges, and return the best community assignment and its modularity."""
        best, best_modularity, stalled_sweeps = members, -math.inf, 0
        with nullcontext() if self.few else Placed(self.edges, "target") as partitioned:
            while True:
                updated, modularity, potential_gain = self._sweep(
                    partitioned, members, move_fraction, in_whole_links
                )
                stalled_sweeps = (
                    0
                    if modularity > best_modularity + self.tolerance
                    else stalled_sweeps + 1
                )
                previous, (best, best_modularity) = best, (
                    (members, modularity)
                    if modularity > best_modularity
                    else (best, best_modularity)
                )
                release(*(df for df in (previous, members) if df is not best))
                if potential_gain <= self.tolerance or stalled_sweeps >= (
                    1 if in_whole_links else PATIENCE
                ):
                    release(updated)
                    return best, best_modularity
                members = updated

    def _options(self, partitioned: Placed | None, members: DataFrame) -> DataFrame:
        """Return each node's edge ``weight`` to each candidate ``community``, with that community's ``volume``.

        ``loop``, the self-loop weight, is null except for the node's current community. Volumes are joined to the
        nodes rather than the edges, so the edges are shuffled only once.
        """
        members = coalesce_if_small(members, self.few)
        is_self_loop = col("source") == col("target")
        volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
        members = lookup(
            members.select("node", "degree", "community"),
            broadcast_if_small(volumes, self.few),
            "community",
        )
        targets = members.selectExpr("node AS target", "community", "volume")
        neighbours = (
            partitioned.lookup(targets)
            if partitioned
            else lookup(self.edges, broadcast_if_small(targets, self.few), "target")
        )
        weights = when(~is_self_loop, col("weight")), when(is_self_loop, col("weight"))
        current = members.selectExpr(
            "node", "degree", "community", "volume", "0L AS weight", "0L AS loop"
        )
        candidates = current.union(
            neighbours.select("source", "degree", "community", "volume", *weights)
        )
        candidates = (
            partitioned.deal(candidates, "node", "community")
            if partitioned
            else coalesce_if_small(candidates, self.few)
        )
        totals = F.sum("weight").alias("weight"), F.sum("loop").alias("loop")
        return candidates.groupBy(candidates.drop("weight", "loop").columns).agg(
            *totals
        )

    def _sweep(
        self,
        partitioned: Placed | None,
        members: DataFrame,
        move_fraction: float,
        in_whole_links: bool,
    ) -> tuple[DataFrame, float, float]:
        """Move a random ``move_fraction`` of the nodes to their best community.

        Returns the new assignment, the modularity of the old one, and the sum of the gains each node could achieve
        by moving alone. With ``in_whole_links``, gains are rounded to integers and ties are broken by a fixed
        community order. Exact gains would favour the smallest community in every early tie, slowing community growth.
        """
        is_current = isnotnull("loop")
        expected_rate = self.resolution / self.total_weight * col("degree")
        gain = col("weight") - expected_rate * (
            col("volume") - when(is_current, col("degree")).otherwise(0)
        )
        sort_keys = [rint(gain)] if in_whole_links else [gain, is_current]
        may_move = uniform_hash(lit(next(self.seeds)), "node") < move_fraction
        candidates = self._options(partitioned, members)
        updated = candidates.groupBy("node", "degree").agg(
            F.max(
                when(
                    may_move | is_current,
                    struct(*sort_keys, xxhash64("community"), "community"),
                )
            ).alias("best"),
            F.sum(col("weight") + col("loop") - expected_rate * col("volume")).alias(
                "excess"
            ),
            (F.max(gain) - F.max(when(is_current, gain))).alias("on_offer"),
        )
        updated = updated.select(
            "node", "degree", "best.community", "excess", "on_offer"
        )
        updated, stats = materialize_and_measure(
            updated, "communities", excess=F.sum("excess"), gain=F.sum("on_offer")
        )
        return (
            updated,
            stats["excess"] / self.total_weight,
            2 * stats["gain"] / self.total_weight,
        )


def _optimise_modularity(graph: _GraphLevel) -> DataFrame:
    """Run multilevel Louvain and return the ``node``, ``degree`` and ``community`` of every linked talk."""
    members, modularity = graph.settle(
        graph.singletons(), TALK_MOVE_FRACTION, in_whole_links=True
    )
    level = graph.contracted(members)
    while True:
        level_members, level_modularity = level.settle(
            level.singletons(), GROUP_MOVE_FRACTION
        )
        log.info("modularity is %.3f after another level", level_modularity)
        if level_modularity <= modularity + graph.tolerance:
            release(level_members, level.edges)
            return graph.settle(members, TALK_MOVE_FRACTION)[0]
        merged = lookup(
            members,
            level_members.selectExpr("node AS community", "community AS merged"),
            "community",
        )
        stale_dfs = [members, level_members, level.edges]
        members = materialize(
            merged.selectExpr("node", "degree", "merged AS community"), "communities"
        )
        level = level.contracted(level_members)
        modularity = level_modularity
        release(*stale_dfs)


def _with_degrees(edges: DataFrame) -> DataFrame:
    return lookup(
        edges, edges.groupBy("source").agg(F.sum("weight").alias("degree")), "source"
    )
