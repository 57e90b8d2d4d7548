"""Exact top-k cosine similarity search over sparse unit vectors, using tiled matrix multiplication.

Queries and texts are hash-partitioned into blocks of bounded size, and each task multiplies one query block by one text
block. A task emits only the top k matches per query, so runtime grows with the number of pairs, but the full score
matrix is never stored or shuffled.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, size

from classreel.operators.skew import top_k

# Target number of nonzero entries per block.
BLOCK_WORDS = 3_000_000
# A word shared by more than this fraction of a tile's pairs is cheaper to multiply as a dense row.
_DENSE_SHARE = 0.01
# Maximum number of elements in any dense matrix within a task.
_DENSE_CELLS = 4_000_000
# Round scores to remove floating-point noise that depends on summation order.
_DIGITS = 12

# Pickle this module by value, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def top_k_cosine_similarities(
    queries: DataFrame, texts: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` texts with the highest positive ``similarity`` per ``query``, breaking ties by lowest ``text``.

    Both inputs have a binary key ``text``, its distinct ``words`` as numeric ids, and their positive ``weights``.
    """

    def count_blocks(vectors: DataFrame) -> int:
        return math.ceil(
            (vectors.agg(F.sum(size("words"))).first()[0] or 1) / BLOCK_WORDS
        )

    def block_id(n_blocks: int) -> str:
        return f"int(pmod(xxhash64(text), {n_blocks}))"

    n_cols = count_blocks(texts)
    n_rows = max(
        count_blocks(queries),
        texts.sparkSession.sparkContext.defaultParallelism // n_cols,
    )
    row_tiles = f"sequence({block_id(n_rows)} * {n_cols}, {block_id(n_rows)} * {n_cols} + {n_cols - 1})"
    col_tiles = f"sequence({block_id(n_cols)}, {n_rows * n_cols - 1}, {n_cols})"
    replicated = queries.selectExpr(
        "text", "words", "weights", "true AS is_query", f"explode({row_tiles}) AS tile"
    )
    replicated = replicated.union(
        texts.selectExpr("text", "words", "weights", "false", f"explode({col_tiles})")
    )
    tiles = replicated.repartitionById(n_rows * n_cols, "tile").groupBy("tile")
    scored = tiles.applyInArrow(
        lambda tile: _top_k_in_tile(tile, k),
        "query binary, text binary, similarity double",
    )
    return top_k(scored, "query", [desc("similarity"), "text"], k).drop("rank")


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    is_query = tile["is_query"].to_numpy()
    queries = tile.filter(is_query)
    texts = tile.filter(~is_query).sort_by("text")
    top_indices = np.zeros((len(queries), k), np.int64)
    top_scores = np.zeros((len(queries), k))
    for query_idx, scores in enumerate(
        _iter_dot_products(queries, texts) if len(queries) and len(texts) else ()
    ):
        # The k-th largest chunk maximum is a lower bound on the top k scores, and far cheaper than a full sort.
        chunk_maxima = np.maximum.reduceat(
            scores, np.arange(0, len(scores), max(len(scores) // (8 * k), 1))
        )
        candidates = np.flatnonzero(
            scores > max(np.sort(chunk_maxima)[-k:][0] - 10.0**-_DIGITS, 0)
        )
        rounded = scores[candidates].round(_DIGITS)
        best = np.argsort(-rounded, kind="stable")[:k]
        top_indices[query_idx, : len(best)], top_scores[query_idx, : len(best)] = (
            candidates[best],
            rounded[best],
        )
    is_match = top_scores > 0
    keys = {
        "query": queries["text"].take(is_match.nonzero()[0]),
        "text": texts["text"].take(top_indices[is_match]),
    }
    return pa.table(keys | {"similarity": top_scores[is_match]})


def _iter_dot_products(queries: pa.Table, texts: pa.Table):
    """Yield each query's dot products with all texts."""
    (query_rows, query_words, query_weights), (text_rows, text_words, text_weights) = (
        _entries(queries),
        _entries(texts),
    )
    word_order = np.argsort(text_words, kind="stable")
    text_rows = text_rows[word_order]
    text_words = text_words[word_order]
    text_weights = text_weights[word_order]
    vocab, vocab_indices, query_counts = np.unique(
        query_words, return_inverse=True, return_counts=True
    )
    starts = np.searchsorted(text_words, vocab, "left")
    ends = np.searchsorted(text_words, vocab, "right")

    pair_fractions = query_counts * (ends - starts) / (len(queries) * len(texts))
    max_dense_dim = max(_DENSE_CELLS // max(len(queries), len(texts)), 1)
    dense_words = np.argsort(-pair_fractions)[
        : min(max_dense_dim, np.count_nonzero(pair_fractions > _DENSE_SHARE))
    ]
    query_matrix = np.zeros((len(queries), len(dense_words)))
    text_matrix = np.zeros((len(dense_words), len(texts)))
    vocab_to_dense = np.full(len(vocab), -1)
    for dense_idx, word in enumerate(dense_words):
        vocab_to_dense[word] = dense_idx
        text_matrix[dense_idx, text_rows[starts[word] : ends[word]]] = text_weights[
            starts[word] : ends[word]
        ]
    is_dense = vocab_to_dense[vocab_indices] >= 0
    query_matrix[query_rows[is_dense], vocab_to_dense[vocab_indices[is_dense]]] = (
        query_weights[is_dense]
    )

    is_sparse = ~is_dense & (pair_fractions[vocab_indices] > 0)
    sparse_terms = (
        starts[vocab_indices[is_sparse]],
        ends[vocab_indices[is_sparse]],
        query_weights[is_sparse],
    )
    offsets = np.searchsorted(query_rows[is_sparse], np.arange(len(queries) + 1))
    buffer = np.empty((min(max_dense_dim, len(queries)), len(texts)))
    for batch_start in range(0, len(queries), max_dense_dim):
        batch = query_matrix[batch_start : batch_start + max_dense_dim]
        for row, scores in enumerate(
            np.matmul(batch, text_matrix, out=buffer[: len(batch)]), batch_start
        ):
            for start, end, weight in zip(
                *(
                    array[offsets[row] : offsets[row + 1]].tolist()
                    for array in sparse_terms
                )
            ):
                np.add.at(
                    scores, text_rows[start:end], weight * text_weights[start:end]
                )
            yield scores


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors in coordinate (COO) format: row indices, word ids and weights."""
    words = vectors["words"].combine_chunks()
    weights = vectors["weights"].combine_chunks()
    rows = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
    return rows, words.flatten().to_numpy(), weights.flatten().to_numpy()
