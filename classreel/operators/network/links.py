"""Edge table helpers for the links between talks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from classreel.operators.skew import lookup

# For graphs with at most this many links, shuffle overhead outweighs the benefit of parallelism.
SMALL_GRAPH_MAX_LINKS = 50_000


def build_talk_links(candidates: DataFrame, talk_ids: DataFrame) -> DataFrame:
    """Return the distinct ``source``-to-``target`` links between talks, excluding self-loops."""
    links = candidates.filter("source_id != id").selectExpr(
        "source_id AS source", "id AS target"
    )
    return lookup(links, talk_ids.toDF("source"), "source", "semi")


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return every link exactly once in each direction."""
    return links.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    ).distinct()


def is_small_graph(num_links: int) -> bool:
    """Return whether a graph with ``num_links`` links is small enough to process without shuffles."""
    return num_links <= SMALL_GRAPH_MAX_LINKS


def coalesce_if_small(df: DataFrame, is_small: bool) -> DataFrame:
    """Coalesce ``df`` to one partition if the graph is small; otherwise return it unchanged."""
    return df.coalesce(1) if is_small else df


def broadcast_if_small(df: DataFrame, is_small: bool) -> DataFrame:
    """Add a broadcast hint to ``df`` if the graph is small; otherwise return it unchanged."""
    return broadcast(df) if is_small else df
