"""Metrics for monitoring the app's request traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from classreel.functions.dates import day_label, utc_date
from classreel.functions.text import is_filled
from classreel.sources.tables import union_all

TALK_LOOKUP_ROUTES = ("watch_next", "talk_detail", "talk_stats", "rating_summary")


def count_daily_outcomes(**validated: DataFrame) -> DataFrame:
    """Count requests per UTC day, route and status, with their share of the route's daily total.

    Each keyword argument maps a route name to its validated requests.
    """
    day = day_label(utc_date(col("received_at"))).alias("request_day")
    outcomes = union_all(
        df.select(day, lit(route).alias("route"), "status")
        for route, df in validated.items()
    )
    return (
        outcomes.groupBy("request_day", "route", "status")
        .agg(count("*").alias("requests"))
        .withColumn(
            "share",
            col("requests")
            / F.sum("requests").over(Window.partitionBy("request_day", "route")),
        )
    )


def find_hot_talks(read_requests: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the talk ids that account for at least ``min_share`` of all talk lookups.

    Counts are exact: partial aggregation already combines frequent ids before the shuffle, whereas a
    frequent-items sketch would have to merge the sketches of all input partitions in a single task.
    """
    lookups = read_requests.filter(
        col("route").isin(*TALK_LOOKUP_ROUTES) & is_filled(col("arg"))
    )
    counts = lookups.groupBy(col("arg").alias("talk_id")).agg(
        count("*").alias("lookups")
    )
    counts = counts.withColumn("all_lookups", counts.agg(F.sum("lookups")).scalar())
    return counts.filter(col("lookups") / col("all_lookups") >= min_share)
