"""Topic modelling of talk descriptions, using latent semantic analysis (LSA) followed by k-means.

Short descriptions on the same topic share few words, so clustering on raw terms does little better than chance.
They are first projected onto a low-dimensional space that captures word co-occurrence across the corpus.
Word vectors are stored one per row and joined to the texts, so the vocabulary size is unbounded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    min_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from classreel.functions.arrays import collect_in_order, array_or_empty
from classreel.functions.hashing import uniform_hash
from classreel.functions.text import distinct_words
from classreel.operators.skew import lookup, spread, top_k, with_group_size
from classreel.sources.workspace import materialize, materialize_and_measure, release

TOPICS = 20
SEED = 42
DIMENSIONS = 24
# Convergence threshold for both the SVD (relative gain in explained variance per iteration) and k-means (maximum
# centroid movement). There is no separate iteration limit.
TOLERANCE = 0.02
# Added to each word's document frequency so that very rare words do not dominate.
IDF_SMOOTHING = 5


def cluster_topics(
    descriptions: DataFrame,
    num_topics: int = TOPICS,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Assign each described talk a ``topic`` from 0 to ``num_topics - 1``, along with its ``topic_size``.

    The topic depends only on the case-insensitive set of words. Word sets are deduplicated before training, so
    repeated boilerplate cannot dominate the clusters.
    """
    if tolerance <= 0:
        raise ValueError(
            f"the search ends only under a positive tolerance, not {tolerance}"
        )
    word_hashes = sort_array(
        transform(distinct_words(col("description")), lambda word: xxhash64(word))
    )
    talks = spread(descriptions, "talk_id").select(
        "talk_id", word_hashes.alias("words")
    )
    talks, stats = materialize_and_measure(
        talks.withColumn("text", xxhash64("words")), "talks", talks=count("*")
    )
    if not stats["talks"]:
        return talks.selectExpr("talk_id", "0 AS topic", "0L AS topic_size").limit(0)

    texts = top_k(talks, "text", ["talk_id"], 1)
    vectors = texts.select("text").join(
        _compute_svd_embeddings(_build_tfidf_matrix(texts), seed, tolerance),
        "text",
        "left",
    )
    vectors = vectors.select(
        "text",
        _l2_normalize(coalesce("vector", lit([0.0] * DIMENSIONS))).alias("vector"),
    )
    features = materialize(
        spread(vectors, "text").sortWithinPartitions("text"), "text-positions"
    )
    features = features.select("text", array_to_vector("vector").alias("features"))
    # Spark's block solver fails if there are fewer distinct feature vectors than clusters.
    k_means = KMeans(
        k=num_topics,
        maxIter=2**31 - 1,
        tol=tolerance,
        seed=seed,
        solver="row",
        predictionCol="topic",
    )
    assignments = lookup(
        talks, k_means.fit(features).transform(features).drop("features"), "text"
    )
    return with_group_size(
        materialize(assignments.select("talk_id", "topic"), "topics"),
        "topic",
        "topic_size",
    )


def describe_topics(
    assignments: DataFrame,
    descriptions: DataFrame,
    subjects: DataFrame,
    num_words: int = 10,
) -> DataFrame:
    """Summarise each topic with its size, ``typical_words``, ``commonest_subject`` and ``purity``.

    Purity is the fraction of the topic's classified talks that have its most common subject. Typical words are
    frequent within the topic and rare outside it.
    """
    word_counts = (
        assignments.join(descriptions, "talk_id")
        .select(
            "topic",
            "topic_size",
            explode(distinct_words(col("description"))).alias("word"),
        )
        .groupBy("topic", "topic_size", "word")
        .agg(count("*").alias("here"))
    )
    word_counts = materialize(word_counts, "topic-words")
    word_counts = lookup(
        word_counts,
        word_counts.groupBy("word").agg(F.sum("here").alias("anywhere")),
        "word",
    )
    lift = (
        col("here")
        / col("topic_size")
        * assignments.agg(count("*")).scalar()
        / col("anywhere")
    )
    top_words = (
        top_k(
            word_counts.withColumn("merit", col("here") * log(lift)),
            "topic",
            [desc("merit"), "word"],
            num_words,
        )
        .groupBy("topic")
        .agg(collect_in_order(col("word"), "rank").alias("typical_words"))
    )
    top_subjects = (
        assignments.join(subjects.filter("NOT is_fallback"), "talk_id")
        .select("topic", posexplode("subjects").alias("index", "subject"))
        .groupBy("topic", "subject")
        .agg(count("*").alias("talks"), count_if(col("index") == 0).alias("talks_led"))
        .groupBy("topic")
        .agg(
            min_by("subject", struct(-col("talks"), "subject")).alias(
                "commonest_subject"
            ),
            (F.max("talks") / F.sum("talks_led")).alias("purity"),
        )
    )
    return (
        assignments.select("topic", "topic_size")
        .distinct()
        .join(top_words, "topic", "left")
        .join(top_subjects, "topic", "left")
        .withColumn("typical_words", array_or_empty("typical_words"))
    )


def _build_tfidf_matrix(texts: DataFrame) -> DataFrame:
    """Build a sparse TF-IDF matrix of (``text``, ``word``, ``value``) entries with L2-normalised rows."""
    entries = with_group_size(
        texts.select("text", explode("words").alias("word")), "word", "texts"
    )
    idf = (col("texts") + IDF_SMOOTHING) ** -0.5
    value = idf / sqrt(F.sum(idf**2).over(Window.partitionBy("text")))
    # Drop words that occur in only one text, since they contribute nothing to similarity between texts.
    shared_words = spread(entries.filter("texts > 1"), "text")
    return materialize(
        shared_words.select("text", "word", value.alias("value")), "text-words"
    )


def _compute_svd_embeddings(
    matrix: DataFrame, seed: int, tolerance: float
) -> DataFrame:
    """Compute a truncated SVD ``vector`` for each ``text`` using subspace iteration (Halko et al., 2011)."""
    random_vector = array(
        *(uniform_hash(lit(seed), lit(dim), "text") - 0.5 for dim in range(DIMENSIONS))
    )
    text_vectors = matrix.select("text").distinct().withColumn("vector", random_vector)
    explained_variance = 0.0
    while True:
        word_vectors = materialize(
            _multiply(matrix, text_vectors, "text", "word"), "word-vectors"
        )
        previous = text_vectors
        projected = _multiply(matrix, _orthonormalize(word_vectors), "word", "text")
        text_vectors, stats = materialize_and_measure(
            projected, "text-vectors", explained=F.sum(_squared_norm(col("vector")))
        )
        release(previous, word_vectors)
        if (stats["explained"] or 0.0) <= explained_variance * (1 + tolerance):
            return text_vectors
        explained_variance = stats["explained"]


def _multiply(
    matrix: DataFrame, vectors: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    sum_exprs = ", ".join(f"sum(value * vector[{dim}])" for dim in range(DIMENSIONS))
    return (
        lookup(matrix, vectors, join_key)
        .groupBy(group_key)
        .agg(expr(f"array({sum_exprs})").alias("vector"))
    )


def _orthonormalize(word_vectors: DataFrame) -> DataFrame:
    """Orthonormalise the columns of the word-vector matrix. Dimensions with negligible eigenvalues are set to 0."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, DIMENSIONS)
            yield pa.record_batch(
                {
                    "cell": np.arange(DIMENSIONS**2),
                    "product": (vectors.T @ vectors).ravel(),
                }
            )

    gram = np.zeros(DIMENSIONS**2)
    partial_grams = word_vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    for cell, product in partial_grams.groupBy("cell").sum("product").collect():
        gram[cell] = product
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(DIMENSIONS, DIMENSIONS))
    whitening_matrix = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues[-1], eigenvalues, np.inf)
    )

    @arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().reshape(-1, DIMENSIONS) @ whitening_matrix
        return pa.FixedSizeListArray.from_arrays(values.ravel(), DIMENSIONS).cast(
            pa.list_(pa.float64())
        )

    return word_vectors.withColumn("vector", whiten("vector"))


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def _l2_normalize(vector: Column) -> Column:
    norms = array_repeat(greatest(sqrt(_squared_norm(vector)), lit(1e-12)), DIMENSIONS)
    return zip_with(vector, norms, lambda x, norm: x / norm)
