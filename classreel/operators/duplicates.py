"""Duplicate detection for talks exported under multiple ids, which causes split votes and self-recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, count, sort_array, when

from classreel.functions.text import fold_case, is_filled, tidy_whitespace
from classreel.operators.network.components import connected_components
from classreel.operators.skew import lookup
from classreel.sources.workspace import materialize


def find_duplicate_groups(talks: DataFrame) -> DataFrame:
    """Transitively group ids that match on slug, url, or both title and speakers.

    Each row has the group's minimum id (``group_id``), the ``group_size`` and the matched key types (``shares``).
    Titles and speakers are normalized for case and whitespace. Each id is linked only to the minimum id with the
    same match key, so the edge count stays linear even for hot keys.
    """
    title, speakers = (
        fold_case(tidy_whitespace(col(name))) for name in ("title", "speakers")
    )
    title_speakers_key = when(
        is_filled(title) & is_filled(speakers), concat_ws("\n", title, speakers)
    )
    match_keys = (
        talks.filter("id IS NOT NULL")
        .withColumn("headline", title_speakers_key)
        .unpivot("id", ["slug", "url", "headline"], "kind", "value")
        .filter(is_filled(col("value")))
        .distinct()
    )
    key_stats = match_keys.groupBy("kind", "value").agg(
        F.min("id").alias("least"), count("*").alias("ids")
    )
    matches = materialize(
        lookup(match_keys, key_stats.filter("ids > 1"), ["kind", "value"]).drop(
            "value"
        ),
        "shared-values",
    )

    vertices = matches.groupBy(col("id").alias("talk_id")).agg(
        sort_array(collect_set("kind")).alias("shares")
    )
    edges = matches.filter("id != least").selectExpr("id AS source", "least AS target")
    groups = connected_components(vertices.select("talk_id"), edges).toDF(
        "talk_id", "group_id", "group_size"
    )
    return groups.join(vertices, "talk_id")
