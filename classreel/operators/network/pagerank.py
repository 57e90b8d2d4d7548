"""PageRank centrality of talks in the related-video graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from classreel.operators import skew
from classreel.operators.skew import lookup
from classreel.sources.workspace import materialize, materialize_and_measure, release

DAMPING = 0.85
# Number of power-iteration steps chained into one query plan before materializing.
STEPS_PER_PASS = 6
# Adjacency lists are split into chunks of roughly this many targets.
LIST_TARGETS = 1_000


def pagerank(
    talk_ids: DataFrame,
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 0.003,
) -> DataFrame:
    """Return each talk's ``in_links``, ``out_links`` and PageRank ``score``, normalised to a mean of 1.

    Dangling nodes (talks with no outgoing links) distribute their score uniformly across all talks. Each pass scales
    the error by at most ``damping ** STEPS_PER_PASS``, so its maximum relative change determines when every score is
    within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            f"the damping is a share from 0 up to but not including 1, not {damping}"
        )
    links = materialize(links, "links")
    talks, stats = materialize_and_measure(
        _assign_node_ids(talk_ids, links), "nodes", widest=F.max("out_links")
    )
    adjacency_lists = materialize(_build_adjacency_lists(talks, links), "target-lists")
    # A plain join saves one shuffle per step, but cannot split the skewed partition of a high out-degree talk.
    join_fn = lookup if (stats["widest"] or 0) > skew.MIN_HOT_ROWS else DataFrame.join

    stat_exprs = {
        "mean": avg("score"),
        "stranded": expr("avg(if(out_links = 0, score, 0))"),
        "change": expr("max(abs(previous / score - 1))"),
    }
    error_decay = damping**STEPS_PER_PASS
    nodes = talks.selectExpr("node", "out_links", "0D AS previous", "1D AS score")
    checkpoint = None
    while True:
        previous, (checkpoint, stats) = checkpoint, materialize_and_measure(
            nodes, "pagerank", **stat_exprs
        )
        release(previous)
        nodes = checkpoint.drop("previous").withColumn(
            "score", col("score") / (stats["mean"] or 1)
        )
        scores = nodes.select("node", "score")
        if (
            not stats["change"]
            or stats["change"] * error_decay / (1 - error_decay) <= tolerance
        ):
            return talks.join(scores, "node").drop("node")
        base_scores = scores.withColumn(
            "score", lit(1 - damping + damping * stats["stranded"] / stats["mean"])
        )
        for _ in range(STEPS_PER_PASS):
            score_per_link = damping * col("score") / col("out_links")
            contributions = join_fn(adjacency_lists, scores, "node").select(
                explode("targets"), score_per_link
            )
            scores = (
                base_scores.union(contributions)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        nodes = nodes.withColumnRenamed("score", "previous").join(scores, "node")


def _assign_node_ids(talk_ids: DataFrame, links: DataFrame) -> DataFrame:
    """Add each talk's link counts and a numeric ``node`` id, which is much cheaper to shuffle than the talk id."""
    in_degrees = links.groupBy(col("target").alias("talk_id")).agg(
        count("*").alias("in_links")
    )
    out_degrees = links.groupBy(col("source").alias("talk_id")).agg(
        count("*").alias("out_links")
    )
    talks = (
        talk_ids.join(in_degrees, "talk_id", "left")
        .join(out_degrees, "talk_id", "left")
        .fillna(0)
    )
    return talks.withColumn("node", monotonically_increasing_id())


def _build_adjacency_lists(talks: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``out_links`` and adjacency list, split into one or more ``targets`` arrays."""
    source_links = lookup(
        links, talks.selectExpr("talk_id AS source", "node", "out_links"), "source"
    )
    return (
        lookup(
            source_links,
            talks.selectExpr("talk_id AS target", "node AS target_node"),
            "target",
        )
        .groupBy(
            "node",
            "out_links",
            pmod(xxhash64("target_node"), ceil(col("out_links") / LIST_TARGETS)),
        )
        .agg(collect_list("target_node").alias("targets"))
        .select("node", "out_links", "targets")
    )
