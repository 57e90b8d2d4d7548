"""Tests for SimHash near-duplicate detection against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from classreel.llm import queries, simhash
from tests.llm.corpora import (
    bitwise_majority,
    tokenize_whitespace,
    reference_components,
    read_rows,
)
from tests.support import assert_same_rows, to_sorted_tuples


def reference_simhash(text):
    words = tokenize_whitespace(text, lower=True)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    return bitwise_majority(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def group_by_hamming_distance(fingerprints, max_distance):
    return reference_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def brute_force(corpus_dir):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    components = group_by_hamming_distance({fingerprint for _, fingerprint in rows}, 2)
    for doc_id, fingerprint in rows:
        member_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def collect_links(spark, fingerprints, max_distance):
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    edges = simhash.link_close_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})), max_distance
    )
    return [
        (source % 2**64, target % 2**64) for source, target in to_sorted_tuples(edges)
    ]


def flip_bits(fingerprint, positions):
    return fingerprint ^ sum(1 << position for position in positions)


def test_fingerprints_and_components_match_brute_force(spark, corpus):
    assert_same_rows(queries.simhash_dedup(spark, corpus), list(brute_force(corpus)))


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_index_preserves_components_for_short_and_long_posting_lists(
    spark, max_distance
):
    rng = random.Random(max_distance)
    centers = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        flip_bits(center, rng.sample(range(64), n_flips))
        for center in centers
        for n_flips in range(5)
    }
    fingerprints |= {
        flip_bits(centers[0], rng.sample(range(30, 64), rng.randint(1, 5)))
        for _ in range(150)
    }
    assert reference_components(
        fingerprints, collect_links(spark, fingerprints, max_distance)
    ) == group_by_hamming_distance(fingerprints, max_distance)


def test_dense_cluster_is_connected_by_sparse_edge_set(spark):
    fingerprints = {
        flip_bits(2**63, (4 * bit for bit in range(11) if mask >> bit & 1))
        for mask in range(2**11)
    }
    edges = collect_links(spark, fingerprints, 2)
    assert reference_components(fingerprints, edges)[2**63] == fingerprints
    assert len(set(edges)) < 12 * len(fingerprints)


def test_dedup_keeps_one_full_row_per_component(odd_corpus, odd_docs):
    deduplicated = simhash.drop_near_duplicates(odd_docs)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component in brute_force(odd_corpus)
        if doc_id == component
    }
    assert set(to_sorted_tuples(deduplicated)) < set(to_sorted_tuples(odd_docs))
    assert_same_rows(
        deduplicated.select("doc_id"), [(doc_id,) for doc_id, _ in representatives]
    )
