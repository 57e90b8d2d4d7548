"""Joins, rankings and running totals that stay parallel under key skew."""

import math
from collections.abc import Sequence
from typing import Any, Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from classreel.sources.workspace import materialize

# A key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS = 25_000
# Number of rows that one task can comfortably sort or group in memory.
TASK_ROWS = 500_000
# Largest k for which Spark applies the window group limit before the shuffle.
_GROUP_LIMIT = 1_000
_SAMPLES_PER_BLOCK = 100
# Enough hash bins per task that only a very frequent key makes a bin hot.
_BINS_PER_TASK = 16


def parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(rows: DataFrame, *keys: Column | str, n_rows: int = 0) -> DataFrame:
    """Repartition by ``keys`` ahead of work that is far more expensive than the input size suggests.

    Pass an estimated row count as ``n_rows`` so that larger inputs get more partitions instead of larger ones.
    """
    return rows.repartition(
        max(parallelism(rows.sparkSession), math.ceil(n_rows / TASK_ROWS)), *keys
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table``. Null keys never match.

    Spark broadcasts the table if its runtime size allows. Otherwise adaptive query execution splits the skewed
    partition, but only when both sides come directly from a shuffle, which is not true of a table just grouped by
    the join key. Joining on ``<=>`` gives the join its own shuffle keys, so the skew join optimization still applies.

    Consecutive lookups on the same key would share that partitioning and lose the optimization, so join their
    tables first.
    """
    aliases = {key: f"_lookup_{key}" for key in _as_list(on)}
    lookup_table = table.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in aliases)
    ).withColumnsRenamed(aliases)
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup_table, join_condition, how).drop(*aliases.values())


class Placed:
    """Context manager that partitions rows once and caches them for repeated joins in a loop.

    Hot keys, which must not be null, are salted across all partitions. Only their lookup rows are replicated.
    """

    def __init__(self, rows: DataFrame, key: str):
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self._key = key
        self._hot = list(find_hot_keys(rows, key))
        self._tasks = cores * math.ceil(max(rows.count(), 1) / (cores * TASK_ROWS))
        self._rows = self.deal(rows, key, *rows.columns).sortWithinPartitions(
            key, "piece"
        )

    def __enter__(self) -> Self:
        self._rows.persist()
        return self

    def __exit__(self, *error: Any) -> None:
        self._rows.unpersist()

    def lookup(self, table: DataFrame) -> DataFrame:
        """Join the cached rows to ``table``, replicating its hot-key rows once per salt value."""
        replicated = table.withColumn(
            "piece", explode(sequence(lit(0), self._pieces(self._key) - 1))
        )
        return self._rows.join(replicated.hint("merge"), [self._key, "piece"]).drop(
            "piece"
        )

    def deal(self, rows: DataFrame, key: str, *salt_cols: str) -> DataFrame:
        """Repartition by ``key`` and a salt (``piece``), hashed from ``salt_cols`` for this instance's hot keys."""
        salt = pmod(xxhash64(*salt_cols), self._pieces(key)).cast("int")
        return rows.withColumn("piece", salt).repartition(self._tasks, key, "piece")

    def _pieces(self, key: str) -> Column:
        return when(F.col(key).isin(self._hot), self._tasks).otherwise(1)


def with_group_size(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add the row count per key (null for a null key) without moving a whole group to one partition."""
    return lookup(rows, rows.groupBy(key).agg(count("*").alias(name)), key, "left")


def top_k(
    rows: DataFrame,
    group_by: str | Sequence[str],
    order: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and add a 1-based ``rank``.

    A partial top-k runs before the final ranking, so no single task receives all of a large group.
    """
    if k < 1:
        raise ValueError(f"a list must have room for at least one row, not {k}")

    def rank_and_limit(df: DataFrame, keys: list[Column | str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("rank", rank).filter(f"rank <= {k}")

    if k > _GROUP_LIMIT:
        salt = pmod(xxhash64(*rows.columns), lit(parallelism(rows.sparkSession)))
        rows = rank_and_limit(rows, [*_as_list(group_by), salt])
    return rank_and_limit(rows, _as_list(group_by))


def running_totals(
    rows: DataFrame, key: str, order: str, **amounts: Column
) -> DataFrame:
    """Add a cumulative sum per key, including the current row, for each of ``amounts``.

    ``key`` and the amounts must not be null; ``order`` must be numeric and unique within a key. Hot keys are split
    into blocks of consecutive rows that are summed in parallel, then offset by the totals of the preceding blocks.
    """
    bucketed = _split_hot_keys(rows, key, order)
    window = Window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if bucketed is None:
        return rows.withColumns(
            {
                name: F.sum(col).over(window.partitionBy(key))
                for name, col in amounts.items()
            }
        )

    preceding = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        bucketed.filter("_block >= 0")
        .groupBy(key, "_block")
        .agg(*(F.sum(col).alias(name) for name, col in amounts.items()))
        .select(
            key,
            "_block",
            struct(
                *(F.sum(name).over(preceding).alias(name) for name in amounts)
            ).alias("_carry"),
        )
    )
    totals = {
        name: coalesce(F.col("_carry")[name], lit(0))
        + F.sum(col).over(window.partitionBy(key, "_block"))
        for name, col in amounts.items()
    }
    return (
        bucketed.join(block_offsets, [key, "_block"], "left")
        .withColumns(totals)
        .drop("_block", "_carry")
    )


def running_max(
    rows: DataFrame, order: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add the cumulative maximum of ``value`` by ``order``, including the current row and ignoring nulls.

    Range partitions are scanned in parallel, then each is combined with the maximum of the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    preceding_max = partitioned.groupBy("_range").agg(
        F.max(F.max(value)).over(preceding).alias("_carry")
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_max = greatest(F.max(value).over(window), "_carry")
    return (
        partitioned.join(preceding_max, "_range")
        .withColumn(name, cumulative_max)
        .drop("_range", "_carry")
    )


def with_next(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add the next ``order`` value within each key, or null for its last row. Hot keys are split into blocks."""
    bucketed = _split_hot_keys(rows, key, order)
    if bucketed is None:
        return rows.withColumn(
            name, lead(order).over(Window.partitionBy(key).orderBy(order))
        )

    next_blocks = (
        bucketed.filter("_block >= 0")
        .groupBy(key, "_block")
        .agg(F.min(order).alias("_start"))
        .withColumn(
            "_start", lead("_start").over(Window.partitionBy(key).orderBy("_block"))
        )
    )
    next_value = coalesce(
        lead(order).over(Window.partitionBy(key, "_block").orderBy(order)), "_start"
    )
    return (
        bucketed.join(next_blocks, [key, "_block"], "left")
        .withColumn(name, next_value)
        .drop("_block", "_start")
    )


def with_range_number(
    rows: DataFrame, column: str, boundaries: Sequence[float], name: str
) -> DataFrame:
    """Add a bucket index by binary search: the number of distinct ``boundaries`` at or below a numeric ``column``."""
    splits = [
        -math.inf,
        *sorted({float(boundary) for boundary in boundaries}),
        math.inf,
    ]
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol=name).transform(
        rows
    )
    return bucketed.withColumn(name, F.col(name).cast("int"))


def find_hot_keys(rows: DataFrame, key: str) -> dict[Any, int]:
    """Return the row count of each ``key`` value that is too frequent for one task. Keys must not be null.

    A key is hot if it has more than half a task's share of all rows, so there are fewer than two per task. Rows are
    first counted in a fixed number of hash bins, and only the keys in hot bins are shuffled.
    """
    n_tasks = parallelism(rows.sparkSession)
    hash_bin = pmod(xxhash64(key), lit(_BINS_PER_TASK * n_tasks))
    bin_counts = dict(rows.groupBy(hash_bin).count().collect())
    threshold = max(sum(bin_counts.values()) / (2 * n_tasks), MIN_HOT_ROWS)
    hot_bins = [bin_id for bin_id, n_rows in bin_counts.items() if n_rows > threshold]
    if not hot_bins:
        return {}
    return dict(
        rows.filter(hash_bin.isin(hot_bins))
        .groupBy(key)
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    )


def _split_hot_keys(rows: DataFrame, key: str, order: str) -> DataFrame | None:
    """Add ``_block``: the quantile bucket of ``order`` for hot keys, -1 otherwise. Return None if no key is hot."""
    hot_keys = find_hot_keys(rows, key)
    n_blocks = 2 * parallelism(rows.sparkSession)
    if not hot_keys:
        return None
    is_hot = F.col(key).isin(list(hot_keys))
    # Sampling only affects block boundaries, as in Spark's range partitioning.
    sample = (
        rows.filter(is_hot)
        .select(order)
        .sample(
            min(_SAMPLES_PER_BLOCK * n_blocks / sum(hot_keys.values()), 1.0), seed=0
        )
    )
    boundaries = sample.approxQuantile(
        order, [i / n_blocks for i in range(n_blocks)], 0.25 / n_blocks
    )
    bucketed = with_range_number(rows, order, boundaries, "_block")
    return bucketed.withColumn("_block", when(is_hot, F.col("_block")).otherwise(-1))


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
