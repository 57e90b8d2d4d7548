"""Multi-source breadth-first search (BFS) over the talk graph."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, desc, explode, struct

from classreel.functions.hashing import set_fingerprint
from classreel.operators.network.links import symmetrize_links
from classreel.operators.skew import lookup, top_k
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize, materialize_and_measure

# Number of single-hop iterations before the search attempts path doubling.
SINGLE_HOPS = 8
# Path doubling runs only if its join yields at most this many rows or twice the link count, whichever is larger.
MIN_JUMP_BUDGET = 1_000_000
# A gateway adjacent to more than this many classified talks is treated as a hub.
HUB_CONTACTS = 2_000
# Maximum number of gateways propagated per talk. Excess gateways are merged into one, preserving all their contacts.
MAX_GATEWAYS = 16


def find_nearest_origins(
    talk_ids: DataFrame,
    origins: DataFrame,
    links: DataFrame,
    least_only: bool,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``talk_id``, ``hops`` and ``origin`` for each nearest origin, or only the lowest id if ``least_only``.

    An unreachable talk gets one row with null ``hops`` and ``origin``. Each iteration resolves the next BFS level and
    continues with the unvisited talks; there is no iteration limit. ``links`` is read in every iteration, so it
    should be materialized. The optional ``condense`` callback can merge a level's origins before they are propagated.

    The tail of a long search is sparse and mostly chains, so the search switches to path doubling: each iteration
    joins the links into jumps of twice the length, and a chain of n talks takes about log n iterations.
    """
    unvisited = talk_ids
    reached = origins.selectExpr("talk_id", "0 AS hops", "talk_id AS origin")
    jumps = links.select("source", "target")
    stride = 1
    depth = 0
    levels: dict[int, DataFrame] = {}
    while True:
        level, stats = materialize_and_measure(
            unvisited.join(reached, "talk_id", "left"),
            "search-ring",
            talks=count("*"),
            reached=count("origin"),
        )
        levels[depth], unvisited = level.filter("origin IS NOT NULL"), level.filter(
            "origin IS NULL"
        ).select("talk_id")
        if condense and depth and stats["reached"]:
            levels[depth] = condense(levels[depth])
        if stats["reached"] in (0, stats["talks"]):
            return union_all([*levels.values(), unvisited])
        if depth >= SINGLE_HOPS:
            doubled = _double_jumps(
                jumps, unvisited, budget=max(2 * links.count(), MIN_JUMP_BUDGET)
            )
            jumps, stride = (
                (jumps, stride) if doubled is None else (doubled, 2 * stride)
            )

        # The shortest path to a talk in the next level goes through a visited talk exactly one stride before it.
        cutoff = depth - stride
        frontier = union_all(
            level for level_depth, level in levels.items() if level_depth > cutoff
        ).filter(col("hops") > cutoff)
        candidates = lookup(
            jumps, frontier.withColumnRenamed("talk_id", "source"), "source"
        )
        reached = _filter_min_hops(
            candidates.selectExpr(
                "target AS talk_id", f"hops + {stride} AS hops", "origin"
            ),
            least_only,
        )
        depth += stride


def find_reachable_talks(
    talk_ids: DataFrame, assigned_talks: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return each talk's nearest assigned talk (``entry_id``) and its distance from it in recommendation ``hops``."""
    links = materialize(
        recommendations.selectExpr("source_id AS source", "id AS target"), "watch-steps"
    )
    nearest_origins = find_nearest_origins(
        talk_ids, assigned_talks.distinct(), links, least_only=True
    )
    return nearest_origins.selectExpr("talk_id", "hops", "origin AS entry_id")


def propagate_subjects(subjects: DataFrame, links: DataFrame) -> DataFrame:
    """Label each unclassified talk with the most common subject among its nearest classified talks.

    The search covers unclassified talks only and starts from the gateways: unclassified talks with at least one
    classified neighbour, called a contact. It propagates gateways rather than contacts, because a hub can have a very
    large number of contacts.
    """
    subjects = materialize(subjects, "subjects")
    unclassified = subjects.filter("is_fallback").select("talk_id")
    in_links = lookup(
        symmetrize_links(links), unclassified.toDF("target"), "target", "semi"
    )
    in_links = materialize(
        lookup(in_links, subjects.withColumnRenamed("talk_id", "source"), "source"),
        "inward-links",
    )
    contacts = in_links.filter("NOT is_fallback").selectExpr(
        "target AS origin", "source AS contact", "subjects"
    )
    origins = contacts.selectExpr("origin AS talk_id").distinct()
    gateways = _GatewayContacts(contacts)
    paths = find_nearest_origins(
        unclassified, origins, in_links.filter("is_fallback"), False, gateways.condense
    )

    support = materialize(
        _count_contacts(paths.drop("hops"), gateways.contacts), "subject-support"
    )
    top_subjects = top_k(
        support.filter("subject IS NOT NULL"), "talk_id", [desc("talks"), "subject"], 1
    )
    return (
        paths.groupBy("talk_id")
        .agg((F.min("hops") + 1).alias("hops"))
        .join(
            support.filter("subject IS NULL").selectExpr(
                "talk_id", "talks AS nearest_talks"
            ),
            "talk_id",
            "left",
        )
        .join(
            top_subjects.selectExpr("talk_id", "subject", "talks AS supporting_talks"),
            "talk_id",
            "left",
        )
        .fillna({"nearest_talks": 0, "supporting_talks": 0})
    )


class _GatewayContacts:
    """Tracks the ``contacts`` (classified neighbours) of every gateway, including merged gateway sets."""

    def __init__(self, contacts: DataFrame):
        self.contacts = contacts

    def condense(self, level: DataFrame) -> DataFrame:
        """Keep each talk's largest gateways and merge the rest, storing each set's contacts once under its hash."""
        over_limit = (
            level.groupBy("talk_id")
            .count()
            .filter(col("count") > MAX_GATEWAYS)
            .select("talk_id")
        )
        if over_limit.isEmpty():
            return level
        gateway_sizes = lookup(
            lookup(level, over_limit, "talk_id", "semi"),
            self.contacts.groupBy("origin").count(),
            "origin",
        )
        largest = top_k(
            gateway_sizes, "talk_id", [desc("count"), "origin"], MAX_GATEWAYS - 1
        )
        overflow = materialize(
            gateway_sizes.join(largest, ["talk_id", "origin"], "anti"),
            "lesser-gateways",
        )
        merged_ids = overflow.groupBy("talk_id", "hops").agg(
            set_fingerprint("origin").cast("string").alias("fused")
        )
        id_mapping = (
            lookup(overflow, merged_ids.drop("hops"), "talk_id")
            .select("fused", "origin")
            .distinct()
        )
        id_mapping = lookup(
            id_mapping,
            self.contacts.selectExpr("origin AS fused").distinct(),
            "fused",
            "anti",
        )
        merged_contacts = (
            lookup(self.contacts, id_mapping, "origin")
            .selectExpr("fused AS origin", "contact", "subjects")
            .distinct()
        )
        self.contacts = self.contacts.union(
            materialize(merged_contacts, "fused-contacts")
        )
        unmerged = level.join(overflow, ["talk_id", "origin"], "anti")
        return materialize(
            unmerged.unionByName(merged_ids.withColumnRenamed("fused", "origin")),
            "search-ring",
        )


def _double_jumps(
    jumps: DataFrame, unvisited: DataFrame, budget: int
) -> DataFrame | None:
    """Return the double-length jumps to ``unvisited`` talks, or None if the self-join would exceed ``budget`` rows."""
    first_halves = jumps.toDF("source", "middle")
    second_halves = lookup(
        jumps.toDF("middle", "target"), unvisited.toDF("target"), "target", "semi"
    )
    in_degrees, out_degrees = (
        halves.groupBy("middle").count() for halves in (first_halves, second_halves)
    )
    join_size = (
        in_degrees.join(out_degrees.toDF("middle", "onward"), "middle")
        .selectExpr("sum(double(count) * onward)")
        .first()
    )
    if (join_size[0] or 0) > budget:
        return None
    joined = lookup(first_halves, second_halves, "middle").filter("source != target")
    return materialize(joined.select("source", "target").distinct(), "search-jumps")


def _filter_min_hops(candidates: DataFrame, least_only: bool) -> DataFrame:
    """Keep each talk's candidates with the fewest ``hops``, breaking ties by lowest ``origin`` if ``least_only``."""
    if least_only:
        return (
            candidates.groupBy("talk_id")
            .agg(F.min(struct("hops", "origin")).alias("way"))
            .select("talk_id", "way.*")
        )
    min_hops = candidates.groupBy("talk_id").agg(F.min("hops").alias("hops"))
    return lookup(candidates.distinct(), min_hops, ["talk_id", "hops"], "semi")


def _count_contacts(routes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Count the distinct contacts of each talk's gateways as ``talks`` per subject; a null subject holds the total.

    A talk's ``core`` is its largest gateway plus any other hubs. Each core is aggregated once, and each talk adds
    only the contacts outside its core, so a hub's contacts are never replicated to downstream talks.
    """

    def count_by_subject(df: DataFrame, group_key: str) -> DataFrame:
        exploded = df.select(
            group_key, explode(array_append("subjects", None)).alias("subject")
        )
        return exploded.groupBy(group_key, "subject").agg(count("*").alias("talks"))

    gateway_sizes = lookup(routes, contacts.groupBy("origin").count(), "origin")
    largest = top_k(gateway_sizes, "talk_id", [desc("count"), "origin"], 1).drop("rank")
    core_routes = materialize(
        largest.union(gateway_sizes.filter(col("count") > HUB_CONTACTS)).distinct(),
        "core-gateways",
    )
    cores = core_routes.groupBy("talk_id").agg(set_fingerprint("origin").alias("core"))
    core_gateways = (
        lookup(core_routes, cores, "talk_id").select("core", "origin").distinct()
    )
    core_contacts = lookup(contacts, core_gateways, "origin").drop("origin").distinct()

    non_core_routes = lookup(
        routes.join(core_routes, ["talk_id", "origin"], "anti"), cores, "talk_id"
    )
    non_core_contacts = lookup(
        lookup(non_core_routes, contacts, "origin"),
        core_contacts,
        ["core", "contact"],
        "anti",
    )
    core_counts = lookup(cores, count_by_subject(core_contacts, "core"), "core")
    non_core_counts = count_by_subject(
        non_core_contacts.select("talk_id", "contact", "subjects").distinct(), "talk_id"
    )
    return (
        union_all([core_counts, non_core_counts])
        .groupBy("talk_id", "subject")
        .agg(F.sum("talks").alias("talks"))
    )
