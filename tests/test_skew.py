"""Tests that skew-handling operators match naive implementations while keeping work distributed."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, row_number, when, xxhash64

from classreel.operators import baskets
from classreel.operators.skew import (
    lookup,
    running_max,
    running_totals,
    top_k,
    with_next,
)
from tests.support import assert_same_rows, executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, a sixth on another, and very large gaps in ``seq``."""
    return spark.range(0, 6000, numPartitions=12).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 4 = 1 THEN 'warm' ELSE string(id % 97) END AS key",
        "id + (id div 2500) * 4000000000000000000 - 100 AS seq",
        "id % 7 / 4 AS amount",
    )


def test_lookup_does_not_match_null_join_keys(spark):
    df = spark.createDataFrame([("a",), (None,), ("",)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert_same_rows(
        lookup(df, lookup_df, "key", "left"), [("a", 1), (None, None), ("", None)]
    )
    assert_same_rows(lookup(df, lookup_df, "key", "anti"), [(None,), ("",)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(
    skewed, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    # Omit one key; otherwise the anti join would be empty and optimized out of the plan.
    lookup_df = skewed.filter("key != 'warm'").groupBy("key").count()
    aggregated_df = lookup(skewed, lookup_df, "key", how).groupBy("key").max()
    assert "skew=true" in executed_plan(aggregated_df)


def test_top_k_limits_groups_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in executed_plan(top_k(skewed, "key", ["seq"], 3))


@pytest.mark.parametrize("k", [1, 1200])
def test_top_k_matches_naive_window(skewed, k):
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(desc("seq")))
    )
    assert_same_rows(
        top_k(skewed, "key", [desc("seq")], k), ranked_df.filter(col("rank") <= k)
    )


def test_blockwise_running_totals_match_naive_window(skewed, split_hot_keys):
    running_window = Window.partitionBy("key").orderBy("seq")
    totals_df = running_totals(skewed, "key", "seq", n=lit(1), total=col("amount"))
    assert "_block" in executed_plan(totals_df)
    expected_df = skewed.withColumns(
        {
            "n": F.count("*").over(running_window),
            "total": F.sum("amount").over(running_window),
        }
    )
    assert_same_rows(totals_df, expected_df)


def test_blockwise_with_next_matches_lead_window(skewed, split_hot_keys):
    expected_df = skewed.withColumn(
        "next", lead("seq").over(Window.partitionBy("key").orderBy("seq"))
    )
    assert_same_rows(with_next(skewed, "key", "seq", "next"), expected_df)


def test_range_partitioned_running_max_matches_naive_window(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    value_col = when(col("seq") % 500 == 0, xxhash64("seq"))
    expected_df = skewed.withColumn(
        "most", F.max(value_col).over(Window.orderBy("key", "seq"))
    )
    assert_same_rows(
        running_max(skewed, ["key", "seq"], value_col, "most"), expected_df
    )


def generate_random_baskets(spark, seed):
    """Return a DataFrame of baskets of varying sizes, including duplicates, and each item pair's co-occurrence count."""
    rng = random.Random(seed)
    itemsets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 38, 30, 30, 22, 15, 9, 5, 5, 4, 4, 3, 2, 1]
    ]
    itemsets += [itemsets[2]] + [itemsets[5]] * 7 + [itemsets[9]] * 3 + [[40, 41]] * 2
    rows = [(basket, item) for basket, items in enumerate(itemsets) for item in items]
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    return spark.createDataFrame(rows, ["basket", "item"]), pair_counts


@pytest.mark.parametrize("min_baskets", [1, 2, 5])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets):
    basket_items_df, pair_counts = generate_random_baskets(spark, min_baskets)
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_same_rows(
        baskets.frequent_pairs(basket_items_df, min_baskets, chunk_items=4), expected
    )


@pytest.mark.parametrize("giant_items", [10, 25])
def test_top_cooccurring_items_match_brute_force_ranking(spark, giant_items):
    basket_items_df, pair_counts = generate_random_baskets(spark, giant_items)
    expected = []
    for item in range(42):
        ranking = sorted(
            (-count, a + b - item)
            for (a, b), count in pair_counts.items()
            if item in (a, b) and count >= 2
        )
        expected += [
            (item, other, -count, rank)
            for rank, (count, other) in enumerate(ranking[:3], 1)
        ]
    assert_same_rows(
        baskets.top_cooccurring_items(
            basket_items_df, 3, min_baskets=2, giant_items=giant_items
        ),
        expected,
    )


def test_top_cooccurring_items_avoid_pair_explosion_for_two_oversized_baskets(spark):
    """Enumerating all five billion frequent pairs would be too slow for this test to finish."""
    basket_items_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    top_items_df = baskets.top_cooccurring_items(basket_items_df, 1, min_baskets=2)
    assert_same_rows(
        top_items_df.groupBy("other", "baskets").count(), [(0, 2, 99_999), (1, 2, 1)]
    )


@pytest.mark.parametrize("size", [200, 2_000])
def test_items_with_identical_baskets_avoid_pair_explosion_at_any_size(
    spark, scratch_rows, size
):
    basket_items_df = spark.range(2 * size).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    assert (
        baskets.top_cooccurring_items(basket_items_df, 6, min_baskets=2).count()
        == 6 * size
    )
    assert max(scratch_rows().values()) <= size


def test_frequent_pairs_avoid_pair_explosion_for_oversized_basket(spark):
    """Enumerating the basket's five billion pairs would be too slow for this test to finish."""
    oversized_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(100_000).selectExpr(
        "id div 2 AS basket", "id AS item"
    )
    pairs_df = baskets.frequent_pairs(
        oversized_basket_df.union(two_item_baskets_df), min_baskets=2
    )
    assert_same_rows(
        pairs_df.groupBy(col("item_b") - col("item_a"), "baskets").count(),
        [(1, 2, 50_000)],
    )


def test_shared_items_match_set_intersections(spark):
    rng, itemsets = random.Random(0), defaultdict(set)
    for key in range(12):
        itemsets[key] = set(rng.sample(range(20), rng.choice([0, 2, 2, 19])))
    rows = [(key, item) for key, items in itemsets.items() for item in items]
    pairs = [(a, b) for a in range(13) for b in range(13)]
    shared_df = baskets.shared_items(
        spark.createDataFrame(pairs, ["a", "b"]),
        spark.createDataFrame(rows, ["a", "item"]),
        spark.createDataFrame(rows, ["b", "item"]),
        "item",
    )
    assert_same_rows(
        shared_df,
        [(a, b, item) for a, b in pairs for item in itemsets[a] & itemsets[b]],
    )
