"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007) trained on the corpus itself.

The model is never collected in one place. Each chunk of documents is exploded into n-grams, which are aggregated in a
hash-partitioned count table. The counts are joined back to the n-grams, and word scores are summed per document.
N-grams are identified by 64-bit hashes and are never pruned.
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, try_divide

from classreel.llm.corpus import text_or_empty
from classreel.llm.tallies import BLOCKS_SCHEMA, CHUNK_BYTES, KeyCounts, assign_chunks
from classreel.llm.words import LOWER_ALPHANUMERIC_TABLE, Words


def backoff_scores(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.4,
    counted: Column | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Score each row against the n-grams of all other rows, or only those where ``counted`` is true.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word's score is the count
    of the longest n-gram that ends in it and occurs in other rows, divided by the count of that n-gram's context and
    multiplied by ``discount`` per backoff step. For unigrams, the denominator is the total word count. An
    out-of-vocabulary word scores 1 / (total words + 1) with one more discount. Counts are leave-one-out, because
    including a row's own n-grams would make every text look fluent.

    Return ``doc_id``, ``n_words``, ``log10_score`` (summed over words), ``perplexity`` and ``matches`` for each row.
    ``matches`` counts the words that were out of vocabulary, scored by a 1-gram, by a 2-gram and so on. Null or empty
    text has no words, a score of 0 and null perplexity. Duplicates, including identical rows, inflate each other's
    scores, so deduplicate first.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be at least 1, and discount above 0 and at most 1")
    is_counted = lit(True) if counted is None else coalesce(counted, lit(False))
    texts = docs.select(
        "doc_id",
        text_or_empty().cast("binary").alias("text"),
        is_counted.alias("is_counted"),
    )
    texts, count_table = assign_chunks(texts, chunk_bytes)
    # The texts stay in shuffle files for as long as the counts do, so apply extra compression to save disk space.
    chunks = texts.withColumn(
        "text", arrow_udf(_compress_texts, "binary")("text")
    ).groupBy("part")

    def count_ngrams(key: tuple, chunk: pa.Table) -> pa.Table:
        return count_table.blocks(key[0].as_py(), _Ngrams(chunk, order).tally)

    def score_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        ngrams = _Ngrams(chunk, order)
        scores, match_orders = _word_scores(
            ngrams.words, ngrams.counts_elsewhere(totals), discount
        )
        matches = np.bincount(
            ngrams.owners * (order + 1) + match_orders,
            minlength=chunk.num_rows * (order + 1),
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_words": ngrams.words.counts(),
                "log10_score": np.bincount(
                    ngrams.owners, scores, chunk.num_rows
                ).astype(float),
                "matches": pa.FixedSizeListArray.from_arrays(matches, order + 1).cast(
                    pa.list_(pa.int64())
                ),
            }
        )

    counts = count_table.totals(chunks.applyInArrow(count_ngrams, BLOCKS_SCHEMA))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, log10_score double, matches array<long>"
    scored = chunks.cogroup(counts.groupBy("part")).applyInArrow(score_chunk, schema)
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words"))
    return scored.select(
        "doc_id", "n_words", "log10_score", perplexity.alias("perplexity"), "matches"
    )


class _Ngrams:
    """The exploded n-grams of a chunk. The empty n-gram is counted once per word to get the corpus word count."""

    def __init__(self, chunk: pa.Table, order: int):
        texts = map(zstandard.ZstdDecompressor().decompress, chunk["text"].to_pylist())
        self.words = Words.of(
            pa.array(texts, pa.large_binary()), LOWER_ALPHANUMERIC_TABLE
        )
        self.owners = self.words.owners()
        self.is_counted = chunk["is_counted"].to_numpy()
        self.starts = [
            self.words.window_starts(n + 1).astype(np.int32) for n in range(order)
        ]
        hashes = [
            gram_hashes[starts]
            for gram_hashes, starts in zip(self.words.gram_hashes(order), self.starts)
        ]
        hashes = np.concatenate([np.zeros(chunk.num_rows, np.uint64), *hashes])
        weights = [self.is_counted[self.owners[starts]] for starts in self.starts]
        weights = np.concatenate(
            [self.words.counts() * self.is_counted, *weights], dtype=np.int32
        )
        self.tally = KeyCounts.of(hashes[None], weights)

    def counts_elsewhere(self, totals: pa.Table) -> list[np.ndarray]:
        """Return how often the n-gram ending at each word occurs in other documents, for n from 0 to the order."""
        split_indices = np.cumsum([len(self.is_counted), *map(len, self.starts)])[:-1]
        total_words, *corpus_counts = np.split(self.tally.joined(totals), split_indices)
        counts = [(total_words - self.words.counts() * self.is_counted)[self.owners]]
        for starts, total, key_idx in zip(
            self.starts, corpus_counts, np.split(self.tally.places, split_indices)[1:]
        ):
            doc_idx = self.owners[starts]
            doc_counts = KeyCounts.of(
                (doc_idx << 32 | key_idx).view(np.uint64)[None],
                self.is_counted[doc_idx],
            )
            leave_one_out_counts = np.zeros(len(self.words), np.int64)
            leave_one_out_counts[starts + len(counts) - 1] = (
                total - doc_counts.counts[doc_counts.places]
            )
            counts.append(leave_one_out_counts)
        return counts


def _compress_texts(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor()
    return pa.array((compressor.compress(text.as_py()) for text in texts), pa.binary())


def _word_scores(
    words: Words, counts: list[np.ndarray], discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log10 score and the order of the n-gram used to score it."""
    relative_freqs = 1 / (counts[0] + 1)
    match_orders = np.zeros(len(words), np.int64)
    for n in range(1, len(counts)):
        context_counts = counts[0] if n == 1 else np.roll(counts[n - 1], 1)
        is_seen = (counts[n] > 0) & (context_counts > 0)
        np.divide(counts[n], context_counts, out=relative_freqs, where=is_seen)
        match_orders[is_seen] = n
    max_orders = np.minimum(
        np.arange(len(words)) - np.repeat(words.firsts[:-1], words.counts()) + 1,
        len(counts) - 1,
    )
    return (
        np.log10(relative_freqs) + (max_orders - match_orders) * np.log10(discount),
        match_orders,
    )
