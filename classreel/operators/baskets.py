"""Exact overlap counts between sets (a talk's tags, a class's videos) when some sets are huge or heavily duplicated.

Item pairs are generated only within baskets that contain both items, skipping the most expensive baskets. Candidate
pairs come from smaller baskets, and the large baskets are only probed for those candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    pmod,
    sequence,
    when,
    xxhash64,
)

from classreel.functions.hashing import set_fingerprint
from classreel.operators.skew import lookup, spread, top_k, with_group_size
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize

# Baskets are split into chunks of about this many items for pair generation.
CHUNK_ITEMS = 64
# The top-k co-occurrence search does not enumerate item pairs in baskets above this size.
LARGE_BASKET_ITEMS = 256


def shared_items(
    pairs: DataFrame, left: DataFrame, right: DataFrame, item_col: str
) -> DataFrame:
    """Return one row per item in the intersection of each pair of sets.

    ``pairs`` has two key columns. ``left`` lists the distinct items for the first key and ``right`` those for the
    second; their other columns are preserved. Each pair scans its smaller set and probes the larger, so a huge set
    adds no cost per pair.
    """
    left_key, right_key = pairs.columns
    with_sizes = lookup(
        pairs, left.groupBy(left_key).agg(count("*").alias("left_size")), left_key
    )
    with_sizes = lookup(
        with_sizes,
        right.groupBy(right_key).agg(count("*").alias("right_size")),
        right_key,
    )
    left_items = lookup(
        with_sizes.filter("left_size <= right_size").select(pairs.columns),
        left,
        left_key,
    )
    # Use a plain join, because the preceding lookup has the same join key.
    right_items = (
        with_sizes.filter("left_size > right_size")
        .select(pairs.columns)
        .join(right, right_key)
    )
    return lookup(left_items, right, [right_key, item_col]).unionByName(
        lookup(right_items, left, [left_key, item_col])
    )


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, chunk_items: int = CHUNK_ITEMS
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that share at least ``min_baskets`` baskets, with the exact count ``baskets``.

    ``basket_items`` holds distinct (``basket``, ``item``) rows. Infrequent items are dropped first, and duplicate
    baskets are weighted instead of paired again. Each item is then excluded from its ``min_baskets - 1`` largest
    oversized baskets (prefix filtering). A frequent pair is still found in the smallest basket it shares, so a single
    huge basket generates no candidates. The excluded baskets are probed afterwards, for the candidate pairs only.
    """
    frequent = (
        with_group_size(basket_items, "item", "support")
        .filter(col("support") >= min_baskets)
        .drop("support")
    )
    frequent = materialize(frequent, "frequent-members")
    basket_items = materialize(
        lookup(frequent, _weighted_baskets(frequent, min_baskets), "basket"),
        "basket-members",
    )

    oversized = basket_items.filter(col("size") > chunk_items)
    largest_baskets = top_k(oversized, "item", [desc("size"), "basket"], min_baskets)
    excluded = largest_baskets.filter(col("rank") < min_baskets).select(
        "basket", "item"
    )
    candidates = _count_pairs(
        basket_items.join(excluded, ["basket", "item"], "anti"), chunk_items
    )

    probes = lookup(_symmetrize_pairs(candidates), excluded, "item")
    probe_counts = (
        lookup(
            probes,
            oversized.selectExpr("basket", "item AS other"),
            ["basket", "other"],
            "semi",
        )
        .groupBy("item_a", "item_b")
        .agg(count_distinct("basket").alias("probed"))
    )
    return (
        candidates.join(probe_counts, ["item_a", "item_b"], "left")
        .selectExpr("item_a", "item_b", "baskets + coalesce(probed, 0) AS baskets")
        .filter(col("baskets") >= min_baskets)
    )


def top_cooccurring_items(
    basket_items: DataFrame,
    k: int,
    min_baskets: int,
    giant_items: int = LARGE_BASKET_ITEMS,
) -> DataFrame:
    """Return the top ``k`` ``other`` items for each ``item`` by number of shared ``baskets``, with their ``rank``.

    Pairs must share at least ``min_baskets``; ties go to the smallest item. Items in exactly the same baskets form an
    equivalence class, represented by its ``k + 1`` smallest items. The remaining items reuse the results of the last
    representative, which never appears in their own top ``k``.
    """
    item_classes = materialize(_group_equivalent_items(basket_items), "item-kinds")
    representatives = materialize(
        top_k(item_classes, "kind", ["item"], k + 1), "stand-ins"
    )
    basket_items = materialize(
        lookup(basket_items, representatives, "item", "semi"), "stand-in-members"
    )
    large_baskets = (
        basket_items.groupBy("basket")
        .count()
        .filter(col("count") > giant_items)
        .select("basket")
    )
    if large_baskets.count() < min_baskets:
        pairs = _symmetrize_pairs(frequent_pairs(basket_items, min_baskets))
    else:
        pairs = _count_pairs_with_large_baskets(
            basket_items, materialize(large_baskets, "giant-baskets"), k, min_baskets
        )
    pairs = pairs.select("item", "other", "baskets").filter(
        col("baskets") >= min_baskets
    )
    top_pairs = materialize(
        top_k(pairs, "item", [desc("baskets"), "other"], k), "partner-lists"
    )

    top_by_class = top_pairs.join(
        representatives.filter(col("rank") > k).drop("rank"), "item"
    ).drop("item")
    return top_pairs.unionByName(
        lookup(
            item_classes.join(representatives, "item", "anti"), top_by_class, "kind"
        ).drop("kind")
    )


def _group_equivalent_items(basket_items: DataFrame) -> DataFrame:
    """Assign each ``item`` an equivalence class (``kind``), shared by items in exactly the same baskets."""
    return basket_items.groupBy("item").agg(set_fingerprint("basket").alias("kind"))


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, k: int, min_baskets: int
) -> DataFrame:
    """Return exact counts for pairs found in regular baskets and for each item's top ``k`` by large baskets alone.

    Within the large baskets, items with the same membership are interchangeable. Pairs are therefore generated between
    equivalence classes, each represented by its smallest items. A pair can qualify with fewer than ``min_baskets``
    regular baskets only if both its items are in a large basket.
    """
    in_large, in_regular = (
        lookup(basket_items, large_baskets, "basket", how) for how in ("semi", "anti")
    )
    item_classes = materialize(_group_equivalent_items(in_large), "giant-kinds")
    basket_classes = materialize(
        lookup(in_large, item_classes, "item").select("basket", "kind").distinct(),
        "kind-members",
    )
    inter_class = _symmetrize_pairs(
        frequent_pairs(basket_classes.toDF("basket", "item"), min_baskets)
    )
    intra_class = (
        basket_classes.groupBy("kind")
        .count()
        .selectExpr("kind AS item", "kind AS other", "count AS baskets")
    )
    overlaps = union_all([inter_class, intra_class]).selectExpr(
        "item AS kind", "other AS other_kind", "baskets"
    )

    # Take k + 1 to allow for the self-pair, which is filtered out below.
    representatives = top_k(item_classes, "kind", ["item"], k + 1).selectExpr(
        "kind AS other_kind", "item AS other"
    )
    top_by_class = top_k(
        lookup(overlaps, representatives, "other_kind"),
        "kind",
        [desc("baskets"), "other"],
        k + 1,
    )
    large_basket_pairs = lookup(item_classes, top_by_class, "kind").filter(
        "item != other"
    )

    candidates = frequent_pairs(lookup(in_regular, item_classes, "item", "semi"), 1)
    join_sides = [
        in_large.withColumnRenamed("item", name) for name in ("item_a", "item_b")
    ]
    large_basket_matches = shared_items(
        candidates.drop("baskets"), *join_sides, "basket"
    ).selectExpr("item_a", "item_b", "1L")
    combined_counts = (
        candidates.union(large_basket_matches)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    regular_basket_pairs = _symmetrize_pairs(
        combined_counts.union(frequent_pairs(in_regular, min_baskets))
    )
    return (
        union_all([large_basket_pairs, regular_basket_pairs])
        .groupBy("item", "other")
        .agg(F.max("baskets").alias("baskets"))
    )


def _weighted_baskets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the baskets that have at least two items, with their ``size`` and ``weight``.

    At most ``min_baskets`` copies of a basket are kept. The last of those is never excluded by prefix filtering, so it
    carries the weight of the dropped duplicates.
    """
    baskets = basket_items.groupBy("basket").agg(
        count("*").alias("size"), set_fingerprint("item").alias("content")
    )
    with_copy_counts = with_group_size(baskets.filter("size > 1"), "content", "copies")
    weight = when(
        col("rank") == min_baskets, col("copies") - min_baskets + 1
    ).otherwise(1)
    return top_k(with_copy_counts, "content", ["basket"], min_baskets).select(
        "basket", "size", weight.alias("weight")
    )


def _count_pairs(basket_items: DataFrame, chunk_items: int) -> DataFrame:
    """Count co-occurrences per pair of chunks, so a large basket is distributed across tasks."""
    chunks = (
        basket_items.withColumn("chunks", ceil(col("size") / chunk_items))
        .groupBy(
            "basket",
            "weight",
            "chunks",
            pmod(xxhash64("item"), "chunks").alias("chunk"),
        )
        .agg(collect_list("item").alias("items"))
    )
    chunk_pairs = (
        chunks.withColumn("partner", explode(sequence("chunk", col("chunks") - 1)))
        .join(
            chunks.selectExpr("basket", "chunk AS partner", "items AS others"),
            ["basket", "partner"],
        )
        .transform(spread, "basket", "chunk", "partner")
    )
    pair_counts = (
        chunk_pairs.selectExpr(
            "weight",
            "chunk = partner AS is_diagonal",
            "explode(items) AS item",
            "others",
        )
        .selectExpr("weight", "is_diagonal", "item", "explode(others) AS other")
        .filter("NOT is_diagonal OR item < other")
        .groupBy(
            least("item", "other").alias("item_a"),
            greatest("item", "other").alias("item_b"),
        )
        .agg(F.sum("weight").alias("baskets"))
    )
    return materialize(pair_counts, "basket-pairs")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "*", "stack(2, item_a, item_b, item_b, item_a) AS (item, other)"
    )
