"""Top-k Jaccard similarity join on tag sets, without comparing every pair of talks that shares a tag.

Tags are sorted by ascending frequency. Two similar talks must share one of their first few tags (prefix filtering,
Bayardo et al., 2007), so queries (``searchers``) are joined to potential matches (``members``) in one bucket per prefix
tag. A bucket with few queries is compared exhaustively. A hot bucket is split recursively by the next shared tag.

Three pruning rules end the splitting early, even with many near-duplicates:

* Among members with the same suffix after a bucket's tags, smaller sets are more similar to any query, so only the
  smallest few are kept as representatives. The same applies to members that share nothing beyond the bucket's tags.
* A query is dropped from a bucket once the bucket cannot improve its current top k.
* A member is dropped from a bucket once it has skipped more tags than any query's threshold there allows.

A large set can skip tags in very many ways, so its top k is seeded with near-duplicates found by MinHash
(Broder, 1997). A query falls back to comparing its initial buckets exhaustively when that is cheaper than further
splitting. In both cases the result remains exact.

Most pairs in a bucket have little other overlap. A 64-bit signature of each set prunes them in place (bitmap filter,
Sandes et al., 2020), so only pairs that could enter the top k are shuffled for verification.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from classreel.functions.arrays import array_or_empty
from classreel.operators.skew import lookup, top_k, with_group_size
from classreel.operators.taxonomy import find_heavily_tagged_ids, tag_sets
from classreel.operators.watch_next import LIST_LENGTH
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize, materialize_and_measure, release

MIN_SIMILARITY = 0.5
# Buckets with more queries than this are split.
MAX_BUCKET_QUERIES = 24
# Sets with at least this many tags are seeded with near-duplicates, found using MinHash keys of these lengths.
PRIMED_TAGS = 12
KEY_LENGTHS = (3, 4, 6, 8, 11, 15, 20, 28) * 3
# Approximate cost of expanding a query into one bucket, measured in comparisons.
BUCKET_COST = 16
_EPSILON = 1e-9


def similar_by_tags(
    talk_ids: DataFrame,
    tags: DataFrame,
    candidates: DataFrame,
    list_length: int = LIST_LENGTH,
    min_similarity: float = MIN_SIMILARITY,
    max_searchers: int = MAX_BUCKET_QUERIES,
) -> DataFrame:
    """Return the top other talks by Jaccard ``similarity`` for each talk with fewer than ``list_length`` candidates.

    The similarity at each rank is exact. Ties at the last rank may be broken arbitrarily.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the least similarity is a share above 0 and up to 1, not {min_similarity}"
        )
    linked = (
        top_k(candidates, "source_id", ["id"], list_length)
        .groupBy("source_id")
        .agg(collect_list("id"))
    )
    talks = (
        _build_ordered_tag_sets(tags, min_similarity)
        .join(talk_ids.toDF("id"), "id", "semi")
        .join(linked.toDF("id", "linked"), "id", "left")
        .withColumn("linked", array_or_empty("linked"))
    )
    talks = materialize(talks.withColumn("signature", _signature()), "tag-sets")
    tag_sets = talks.drop("linked")
    sources = talks.filter(size("linked") < list_length)

    # Keep enough representatives to fill a list after excluding the talk itself and its existing candidates.
    max_representatives = 2 * list_length
    top_matches = _TopMatches(sources, tag_sets, list_length, min_similarity)
    top_matches.consider(_find_near_duplicate_pairs(sources, tag_sets, list_length))

    initial = {"bucket": lit(0).cast("bigint"), "skipped": lit(0)}
    searchers = top_matches.needs().withColumns(initial)
    members = tag_sets.withColumns(initial | {"allowance": size("tags")})
    member_skip_limit = least("allowance", _skip_limit(lit(min_similarity - _EPSILON)))
    for depth in count(1):
        searchers = materialize(
            _extend_prefixes(searchers, depth, _skip_limit(col("floor")), "floor"),
            "tag-searchers",
        )
        buckets = materialize(
            _compute_bucket_stats(searchers, max_searchers), "tag-buckets"
        )
        hot_searchers = materialize(
            lookup(searchers, buckets.filter("is_crowded"), "bucket", "semi"),
            "crowding-searchers",
        )
        members = lookup(
            _extend_prefixes(members, depth, member_skip_limit), buckets, "bucket"
        ).filter("skipped < allowance")
        members = top_k(
            members, ["bucket", "rest"], ["size", "id"], max_representatives
        ).drop("rank")
        members, metrics = materialize_and_measure(
            members, "tag-members", crowded=count_if("is_crowded")
        )
        top_matches.consider(
            _generate_candidate_pairs(
                searchers, hot_searchers, members, depth, max_representatives
            )
        )
        if not metrics["crowded"]:
            return top_matches.best.select("source_id", "id", "rank", "similarity")
        hot_searchers = hot_searchers.drop("floor")
        members = members.filter("is_crowded")
        if depth == 1:
            initial_buckets = _InitialBuckets(hot_searchers, members)
        searchers = initial_buckets.finish_costly(
            lookup(hot_searchers.drop("signature"), top_matches.needs(), "id"),
            top_matches,
        )
        members = lookup(members.drop("signature"), tag_sets, "id")


class _TopMatches:
    """Tracks the running top-k matches for each source in ``best``."""

    def __init__(
        self,
        sources: DataFrame,
        tag_sets: DataFrame,
        list_length: int,
        min_similarity: float,
    ):
        self._sources = sources
        self._sets = tag_sets
        self._length = list_length
        self._min_similarity = min_similarity
        self.best: DataFrame | None = None

    def consider(self, pairs: DataFrame) -> None:
        """Score candidate (``source_id``, ``id``) pairs and merge them into the current top k."""
        sources = self._sources.selectExpr(
            "id AS source_id", "tags AS source_tags", "linked"
        )
        pairs = pairs.filter("source_id != id").select("source_id", "id").distinct()
        # Once the row count is known, a small set of pairs can be joined to its tags without shuffling all tag sets.
        pairs, metrics = materialize_and_measure(pairs, "tag-pairs", pairs=F.count("*"))
        if not metrics["pairs"] and self.best is not None:
            return release(pairs)
        enriched_pairs = lookup(pairs, sources, "source_id")
        matches = (
            lookup(
                enriched_pairs.filter("NOT array_contains(linked, id)"),
                self._sets,
                "id",
            )
            .withColumn("shared", size(array_intersect("source_tags", "tags")))
            .selectExpr(
                "source_id",
                "id",
                "shared / (size(source_tags) + size(tags) - shared) AS similarity",
            )
            .filter(col("similarity") >= self._min_similarity)
        )
        if self.best is not None:
            matches = matches.union(self.best.drop("rank")).distinct()
        self.best = materialize(
            top_k(matches, "source_id", [desc("similarity"), "id"], self._length),
            "tag-matches",
        )
        release(pairs)

    def needs(self) -> DataFrame:
        """Return each source's ``id``, ``tags``, ``signature`` and the threshold (``floor``) a new match must exceed."""
        kth_matches = self.best.filter(col("rank") == self._length).selectExpr(
            "source_id AS id", "similarity"
        )
        threshold = coalesce(
            col("similarity") + _EPSILON, lit(self._min_similarity - _EPSILON)
        )
        return self._sources.join(kth_matches, "id", "left").select(
            "id", "tags", "signature", threshold.alias("floor")
        )


class _InitialBuckets:
    """Holds the ``searchers`` and ``members`` of the hot buckets before any split, for the exhaustive fallback."""

    def __init__(self, searchers: DataFrame, members: DataFrame):
        self._searchers = searchers
        self._members = members
        pair_counts = lookup(searchers, members.groupBy("bucket").count(), "bucket")
        self._costs = materialize(
            pair_counts.groupBy("id").agg(F.sum("count").alias("comparisons")),
            "tag-costs",
        )

    def finish_costly(self, searchers: DataFrame, lists: _TopMatches) -> DataFrame:
        """Compare exhaustively where that is cheaper than another split, and return the remaining ``searchers``."""
        fan_out = greatest(ceil(_skip_limit(col("floor"))) - col("skipped"), lit(0))
        split_costs = searchers.groupBy("id", "floor").agg(
            (F.sum(fan_out) * BUCKET_COST).alias("load")
        )
        costly = (
            split_costs.join(self._costs, "id")
            .filter("load > comparisons")
            .select("id", "floor")
        )
        costly, metrics = materialize_and_measure(
            costly, "costly-searchers", searchers=F.count("*")
        )
        if not metrics["searchers"]:
            return searchers
        entries = lookup(self._searchers, costly, "id").withColumnRenamed(
            "id", "source_id"
        )
        lists.consider(
            lookup(
                _with_other_prefix(self._members).drop("rest"), entries, "bucket"
            ).filter(_can_enter_top_k())
        )
        return lookup(searchers, costly, "id", "anti")


def _build_ordered_tag_sets(tags: DataFrame, min_similarity: float) -> DataFrame:
    """Return each ``id`` with the 64-bit hashes of its ``tags``, sorted by ascending frequency."""
    if find_heavily_tagged_ids(tags) is not None:
        tags = lookup(tags, _comparable_ids(tags, min_similarity), "id", "semi")
    hashed = tags.filter("id IS NOT NULL AND tag IS NOT NULL").select(
        "id", xxhash64("tag").alias("tag")
    )
    return (
        with_group_size(hashed, "tag", "uses")
        .groupBy("id")
        .agg(sort_array(collect_set(struct("uses", "tag")))["tag"].alias("tags"))
    )


def _comparable_ids(tags: DataFrame, min_similarity: float) -> DataFrame:
    """Return ids whose tag count is close enough to another's to match, so a single huge set is never collected."""
    magnitude = floor(log(1 / min_similarity + _EPSILON, "count")).alias("magnitude")
    sizes = (
        tag_sets(tags)
        .groupBy(col("talk_id").alias("id"))
        .count()
        .select("id", magnitude)
    )
    adjacent = sizes.selectExpr(
        "explode(sequence(magnitude - 1, magnitude + 1)) AS magnitude"
    )
    return lookup(
        sizes,
        adjacent.groupBy("magnitude").count().filter("count > 1"),
        "magnitude",
        "semi",
    ).select("id")


def _find_near_duplicate_pairs(
    sources: DataFrame, tag_sets: DataFrame, max_per_key: int
) -> DataFrame:
    """Find pairs of large sets that share a MinHash key: the same prefix under one of several tag permutations."""

    def minhash_key(length: Column, seed: Column) -> Column:
        sorted_hashes = sort_array(transform("tags", lambda tag: xxhash64(seed, tag)))
        return xxhash64(F.slice(sorted_hashes, 1, length))

    def explode_keys(talks: DataFrame) -> DataFrame:
        keys = transform(lit(list(KEY_LENGTHS)), minhash_key)
        return talks.filter(size("tags") >= PRIMED_TAGS).select(
            "id", explode(keys).alias("key")
        )

    sampled_members = top_k(
        explode_keys(tag_sets), "key", [xxhash64("key", "id")], max_per_key
    )
    return lookup(
        explode_keys(sources).toDF("source_id", "key"), sampled_members, "key"
    )


def _signature() -> Column:
    """Hash ``tags`` into a 64-bit bitmap. Each bit that differs between two bitmaps implies a tag one set lacks."""
    return expr(
        "aggregate(tags, 0L, (bits, tag) -> bits | shiftleft(1L, int(tag & 63)))"
    )


def _skip_limit(threshold: Column) -> Column:
    """Return the number of unmatched tags at which a talk's similarity can no longer exceed ``threshold``."""
    return size("tags") * (1 - threshold)


def _extend_prefixes(
    entries: DataFrame, depth: int, skip_limit: Column, *extra_cols: str
) -> DataFrame:
    """Explode each entry into one bucket per tag that could be its ``depth``-th shared tag with a match.

    ``skipped`` counts the skipped tags, which a match in that bucket lacks, and stays below ``skip_limit``.
    ``rest`` is a hash of the remaining suffix.
    """
    start = col("skipped") + depth
    next_tags = F.slice(
        "tags", start, greatest(ceil(skip_limit) - col("skipped"), lit(0))
    )
    return entries.select("*", posexplode(next_tags).alias("passed", "tag")).select(
        "id",
        "signature",
        size("tags").alias("size"),
        xxhash64("bucket", "tag").alias("bucket"),
        xxhash64(F.slice("tags", start + col("passed") + 1, size("tags"))).alias(
            "rest"
        ),
        (col("skipped") + col("passed")).alias("skipped"),
        *extra_cols,
    )


def _compute_bucket_stats(searchers: DataFrame, max_searchers: int) -> DataFrame:
    """Compute per bucket ``is_crowded`` and ``allowance``, the skip count at which a member can exceed no threshold."""
    return searchers.groupBy("bucket").agg(
        (F.count("*") > max_searchers).alias("is_crowded"),
        expr("max((size - skipped) / floor - size)").alias("allowance"),
    )


def _generate_candidate_pairs(
    searchers: DataFrame,
    hot_searchers: DataFrame,
    members: DataFrame,
    depth: int,
    max_representatives: int,
) -> DataFrame:
    """Generate the pairs to verify. Join fan-out is bounded by a fixed number of queries or representatives.

    ``hot_searchers`` holds the queries in hot buckets.
    """
    searchers, hot_searchers = (
        df.withColumnRenamed("id", "source_id") for df in (searchers, hot_searchers)
    )
    members = _with_other_prefix(members)
    hot_members = members.filter("is_crowded")
    representatives = top_k(
        hot_members, "bucket", ["other_size", "id"], max_representatives
    )
    joined = lookup(
        union_all([members.filter("NOT is_crowded"), representatives]).drop("rest"),
        searchers,
        "bucket",
    )
    pairs = union_all(
        [
            joined.filter(
                f"NOT is_crowded OR {depth} / (size + other_size - {depth}) > floor"
            ),
            # Further splitting would also find these same-suffix pairs, but finding them now raises the thresholds.
            lookup(hot_searchers, hot_members, ["bucket", "rest"]),
        ]
    )
    return pairs.filter(_can_enter_top_k())


def _with_other_prefix(members: DataFrame) -> DataFrame:
    return members.withColumnsRenamed(
        {name: f"other_{name}" for name in ("size", "skipped", "signature")}
    )


def _can_enter_top_k() -> Column:
    """Check whether a pair would exceed the query's threshold if it shared every tag that neither side has skipped.

    The upper bound from the signatures must also allow at least a tie with the current k-th match.
    """
    total_size = col("size") + col("other_size")
    threshold = col("floor")
    max_overlap = least(
        col("size") - col("skipped"), col("other_size") - col("other_skipped")
    )
    bitmap_bound = floor(
        (total_size - bit_count(col("signature").bitwiseXOR(col("other_signature"))))
        / 2
    )
    return (max_overlap / (total_size - max_overlap) > threshold) & (
        bitmap_bound / (total_size - bitmap_bound) > threshold - 2 * _EPSILON
    )
