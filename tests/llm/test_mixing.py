"""Tests for weighted source mixing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from classreel.llm import mixing, queries
from tests.llm.corpora import tokenize_whitespace, documents_table, read_rows
from tests.support import assert_same_rows, records, to_sorted_tuples


def reference_targets(sizes):
    weights = {
        source: n % 3 + 1
        for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets = {}
    while True:
        remaining_budget, uncapped = (
            sum(sizes.values()) - sum(targets.values()),
            sizes.keys() - targets.keys(),
        )
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if allocations[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets |= capped


@pytest.fixture
def numbered_docs(spark):
    """Create documents skewed toward one source, where each word encodes its document ID and position."""
    sources = ["hot"] * 60 + ["small"] * 12 + ["tiny", "unwanted"]
    rows = [
        (n, " ".join(f"{n}:{position}" for position in range(n * 7 % 90 + 3)), source)
        for n, source in enumerate(sources)
    ]
    return spark.createDataFrame(documents_table(rows))


@pytest.fixture
def weights(spark):
    return spark.sql(
        "VALUES ('hot', 1.0), ('small', 1.0), ('tiny', 5.0), ('absent', 9.0) AS t(source, weight)"
    )


def test_each_source_meets_capped_target_word_count(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text", "source")
    sizes = Counter()
    sampled_counts = Counter()
    usage = queries.source_mix(spark, corpus).toArrow()
    for _, text, source in rows:
        sizes[source] += len(tokenize_whitespace(text))
    targets = reference_targets(sizes)
    expected = [
        (doc_id, len(tokenize_whitespace(text)), sizes[name], targets[name], name)
        for doc_id, text, name in rows
    ]
    assert_same_rows(usage.drop_columns("taken"), expected)
    for row in records(usage):
        epochs = row["target"] // max(row["source_size"], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
        sampled_counts[row["source"]] += row["taken"]
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_blocks_contain_sampled_words_and_fill_shards_proportionally(
    numbered_docs, weights
):
    mix = mixing.Mix(
        numbered_docs,
        weights,
        mixing.MixConfig(share=0.8, block_words=8, shard_blocks=100),
    )
    blocks = records(mix.blocks())
    words_by_doc = defaultdict(list)
    assert sorted(100 * block["shard"] + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    for block in blocks:
        assert len(block["text"].split()) == block["n_words"] <= 8
        for doc_id, line in zip(
            block["doc_ids"], block["text"].split("\n"), strict=True
        ):
            start = int(line.split()[0].partition(":")[2])
            assert line.split() == [
                f"{doc_id}:{start + offset}" for offset in range(len(line.split()))
            ]
            words_by_doc[doc_id] += [(word, block["epoch"]) for word in line.split()]
    assert all(len(set(words)) == len(words) for words in words_by_doc.values())
    assert_same_rows(
        mix.usage().select("doc_id", "taken"),
        [(doc_id, len(words_by_doc[doc_id])) for doc_id in range(74)],
    )
    assert not words_by_doc[73]

    partial_block_counts = Counter(
        (block["source"], block["epoch"]) for block in blocks if block["n_words"] < 8
    )
    assert max(partial_block_counts.values()) == 1
    hot_block_counts = Counter(
        block["shard"] for block in blocks if block["source"] == "hot"
    )
    counts = [hot_block_counts[shard] for shard in range(len(blocks) // 100)]
    assert len(set(counts)) > 1 and all(
        abs(count - 100 * hot_block_counts.total() / len(blocks)) < 18
        for count in counts
    )


def test_mix_depends_on_seed_but_not_partitioning(numbered_docs, weights, configure):
    def collect_blocks(docs, seed):
        return to_sorted_tuples(
            mixing.Mix(
                docs, weights, mixing.MixConfig(block_words=32, seed=seed)
            ).blocks()
        )

    baseline = collect_blocks(numbered_docs, 1)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    assert (
        baseline
        == collect_blocks(numbered_docs.repartition(4, "text"), 1)
        != collect_blocks(numbered_docs, 2)
    )


def test_permute_index_is_bijective_for_any_size(spark):
    indices = spark.sql(
        "SELECT size, explode(sequence(0, size - 1)) AS index FROM VALUES 1, 2, 7, 1000 AS t(size)"
    )
    permuted = to_sorted_tuples(
        indices.withColumn(
            "place", mixing.permute_index(col("index"), col("size"), lit(5))
        )
    )
    assert sorted((size, new_index) for size, _, new_index in permuted) == [
        (size, index) for size, index, _ in permuted
    ]
    assert (
        200
        < sum(
            index < 500 <= new_index
            for size, index, new_index in permuted
            if size == 1000
        )
        < 300
    )
