"""Graph analysis jobs for related-video links and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from classreel.operators.classroom_views import class_videos
from classreel.operators.network import communities, components, loops, pagerank, reach
from classreel.operators.network.links import build_talk_links
from classreel.plans.inputs import Inputs
from classreel.plans.recommendations import rank_watch_next

__all__ = [
    "related_pagerank",
    "related_components",
    "related_communities",
    "student_reachable_talks",
    "subject_propagation",
    "watch_next_loops",
]


def related_pagerank(
    spark: SparkSession, input_dir: str, damping: float = pagerank.DAMPING
) -> DataFrame:
    """Compute each talk's PageRank in the related-video graph, a popularity signal that is independent of votes.

    Scores average 1 and are within about 0.3% of the exact PageRank.
    """
    inputs = Inputs(spark, input_dir)
    return pagerank.pagerank(
        inputs.talk_ids, build_talk_links(inputs.candidates, inputs.talk_ids), damping
    )


def related_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of the related-video graph. No recommendation path crosses between components.

    Edges are treated as undirected, and each component is identified by its minimum talk id.
    """
    inputs = Inputs(spark, input_dir)
    return components.connected_components(
        inputs.talk_ids, build_talk_links(inputs.candidates, inputs.talk_ids)
    )


def related_communities(
    spark: SparkSession,
    input_dir: str,
    resolution: float = 1.0,
    tolerance: float = communities.TOLERANCE,
) -> DataFrame:
    """Detect connected, densely linked communities in the related-video graph that teachers can use as playlists.

    A higher ``resolution`` gives smaller communities. Iteration continues while the modularity gain exceeds
    ``tolerance``. Talks with the most ``inner_links`` are the most central in their community.
    """
    inputs = Inputs(spark, input_dir)
    edges_df = build_talk_links(inputs.candidates, inputs.talk_ids)
    return communities.find_communities(
        inputs.talk_ids, edges_df, resolution, tolerance
    )


def student_reachable_talks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the watch-next hops to each talk from the assigned talks, the students' only catalog entry points.

    ``entry_id`` is the nearest assigned talk. Both ``entry_id`` and ``hops`` are null for unreachable talks.
    """
    inputs = Inputs(spark, input_dir)
    assigned_df = class_videos(inputs.classrooms).selectExpr("video_id AS talk_id")
    return reach.find_reachable_talks(
        inputs.talk_ids, assigned_df, rank_watch_next(inputs)
    )


def subject_propagation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a subject for each unclassified talk from the nearest classified talks in the graph.

    Of the ``nearest_talks``, all at distance ``hops``, ``supporting_talks`` have the suggested subject.
    """
    inputs = Inputs(spark, input_dir)
    return reach.propagate_subjects(
        inputs.subjects, build_talk_links(inputs.candidates, inputs.talk_ids)
    )


def watch_next_loops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the dead end or cycle that a viewer reaches by always following the top recommendation.

    ``end_id`` is the talk with no recommendations, or the minimum id in the cycle.
    """
    inputs = Inputs(spark, input_dir)
    return loops.find_walk_endpoints(
        inputs.talk_ids, rank_watch_next(inputs, list_length=1)
    )
