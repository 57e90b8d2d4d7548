"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index of fingerprint bytes.

Texts are split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set in more than half of
the XXH64 hashes of the text's shingles. A text shorter than a shingle is treated as one shingle, and a text without
words has fingerprint zero. Fingerprints within Hamming distance ``max_distance`` are clustered transitively.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from classreel.llm.corpus import select_one_per_key, keyed_texts
from classreel.llm.words import LOWER_CASE_TABLE, Words, pieces
from classreel.operators.network.components import components_from_links
from classreel.operators.skew import lookup
from classreel.sources.workspace import materialize, release

HASH_SEED = 42
FINGERPRINT_BYTES = 8
# Only posting lists up to this length are self-joined. Longer lists are linked without enumerating all pairs.
SHORT_POSTING_LIST_SIZE = 8


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns.

    Exact duplicate rows are reduced to one row, as are all texts without words.
    """
    members = _members(docs, shingle_words, max_distance)
    return select_one_per_key(
        docs, members.groupBy("component").agg(F.min("doc").alias("doc"))
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row.

    The component id is its smallest ``doc_id``, null only if all are null. Duplicate rows each count toward the size.
    """
    members = _members(docs, shingle_words, max_distance)
    component_stats = members.groupBy("component").agg(
        F.min("doc.doc_id").alias("component_id"), count("*").alias("component_size")
    )
    return lookup(members, component_stats, "component").select(
        "doc.doc_id", "fingerprint", "component_id", "component_size"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the key (``doc``) and signed 64-bit ``fingerprint`` of every row."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    texts = keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    schema = StructType([texts.schema["doc"]]).add("fingerprint", LongType())
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def link_close_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return edges (``source``, ``target``) connecting all ``fingerprints`` within ``max_distance`` of each other.

    The input must be deduplicated.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(
            f"eight bytes can index distances from 0 to 3 bits, not {max_distance}"
        )
    postings = _build_postings(fingerprints, max_distance)
    list_lengths = (
        postings.groupBy("list").agg(count("*").alias("length")).filter("length > 1")
    )
    shared_postings = materialize(
        lookup(postings, list_lengths, "list"), "shared-postings"
    )
    hot_fingerprints = (
        shared_postings.filter(col("length") > SHORT_POSTING_LIST_SIZE)
        .select("fingerprint")
        .distinct()
    )
    candidates = _find_pairs_by_shared_bytes(
        shared_postings.filter(col("length") <= SHORT_POSTING_LIST_SIZE), max_distance
    )
    candidates = candidates.union(
        _find_pairs_by_midpoint(hot_fingerprints, max_distance)
    )
    links = materialize(
        candidates.filter(f"bit_count(source ^ target) <= {max_distance}"),
        "fingerprint-links",
    )
    release(shared_postings)
    return links


def _members(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``component``. Fingerprints are deduplicated for the search."""
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    links = link_close_fingerprints(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    components = components_from_links(links).selectExpr(
        "node AS fingerprint", "component"
    )
    with_components = lookup(fingerprints, components, "fingerprint", "left")
    members = materialize(
        with_components.withColumn("component", coalesce("component", "fingerprint")),
        "near-copies",
    )
    release(fingerprints, links)
    return members


def _build_postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build an inverted index that adds each distinct ``fingerprint`` to a posting ``list`` per (position, byte).

    On its own, that would give only 2,048 lists, each growing with the corpus. Positions are therefore split
    round-robin into ``max_distance + 2`` groups, so near duplicates match on at least two. Each pair of groups is an
    ``anchor``, and each anchor value has a separate index over the remaining positions.
    """
    n_groups = max_distance + 2
    groups = [
        set(range(offset, FINGERPRINT_BYTES, n_groups)) for offset in range(n_groups)
    ]

    def build_posting(
        anchor_id: int, anchor_positions: set[int], position: int
    ) -> Column:
        byte_values = [
            shiftright("fingerprint", 8 * pos).bitwiseAND(0xFF)
            for pos in (*sorted(anchor_positions), position)
        ]
        key = xxhash64(lit(anchor_id), lit(position), *byte_values)
        return struct(
            key.alias("list"),
            lit(anchor_id).alias("anchor"),
            lit(len(anchor_positions)).alias("anchor_bytes"),
        )

    anchors = (
        [left | right for left, right in combinations(groups, 2)]
        if max_distance
        else [set(range(FINGERPRINT_BYTES - 1))]
    )
    postings = [
        build_posting(i, anchor, pos)
        for i, anchor in enumerate(anchors)
        for pos in range(FINGERPRINT_BYTES)
        if pos not in anchor
    ]
    return fingerprints.select("fingerprint", inline(array(*postings)))


def _find_pairs_by_shared_bytes(postings: DataFrame, max_distance: int) -> DataFrame:
    """Find candidate pairs that differ in at most ``max_distance`` bytes, as each differing bit affects one byte."""
    targets = postings.selectExpr("list", "fingerprint AS target")
    pairs = (
        postings.withColumnRenamed("fingerprint", "source")
        .join(targets, "list")
        .filter("source < target")
    )
    match_counts = pairs.groupBy("source", "target", "anchor", "anchor_bytes").count()
    return match_counts.filter(
        col("anchor_bytes") + col("count") >= FINGERPRINT_BYTES - max_distance
    ).select("source", "target")


def _find_pairs_by_midpoint(
    hot_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Connect all near duplicates in long posting lists, using a bounded number of pairs per fingerprint.

    Two near duplicates have a midpoint within half the distance of both. The fingerprint nearest to that midpoint,
    its hub, is then close to both, so linking each to the hubs of its neighboring points preserves connectivity.
    """
    radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(64), n)
    ]
    neighbors = hot_fingerprints.withColumn(
        "flip", explode(lit(np.array(flip_masks, np.uint64).view(np.int64)))
    )
    neighbors = neighbors.selectExpr(
        "fingerprint", "fingerprint ^ flip AS point", "bit_count(flip) AS radius"
    )
    nearest = F.min(struct("radius", "fingerprint"))["fingerprint"]
    hubs = (
        neighbors.groupBy("point")
        .agg(nearest.alias("hub"), count("*").alias("visitors"))
        .filter("visitors > 1")
    )
    hub_links = lookup(neighbors, hubs, "point").filter("fingerprint != hub")
    return hub_links.selectExpr("fingerprint AS source", "hub AS target")


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = Words.of(batch["text"], LOWER_CASE_TABLE)
        word_counts = words.counts()
        text_indices = words.owners()
        short_text_starts = words.firsts[:-1][
            (word_counts > 0) & (word_counts < shingle_words)
        ]
        starts = np.concatenate([words.window_starts(shingle_words), short_text_starts])
        shingles = words.spans(
            starts,
            starts + np.minimum(word_counts, shingle_words)[text_indices[starts]],
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "fingerprint": _bitwise_majority(
                    hashes, text_indices[starts], len(word_counts)
                ),
            }
        )


def _bitwise_majority(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using a value histogram per byte position."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets, bit_counts = text_indices * 256, []
    for byte_values in hashes.view(np.uint8).reshape(-1, FINGERPRINT_BYTES).T:
        bit_counts.append(
            np.bincount(bin_offsets + byte_values, minlength=n_texts * 256).reshape(
                n_texts, 256
            )
            @ byte_to_bits
        )
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=n_texts)[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
