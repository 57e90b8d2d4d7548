"""Find talks with similar descriptions by the cosine similarity of their TF-IDF vectors.

Nearly every pair of descriptions shares a word, and a talk's best matches often score too low for bounds to prune the
other candidates. Every source is therefore scored against every distinct text, using the bounded tiles of ``cosines``.

Words are represented by 64-bit hashes throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    lower,
    md5,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from classreel.functions.text import extract_words
from classreel.operators.learning.cosines import top_k_cosine_similarities
from classreel.operators.skew import lookup, spread, top_k
from classreel.operators.watch_next import LIST_LENGTH
from classreel.sources.workspace import materialize, materialize_and_measure


def similar_by_description(
    descriptions: DataFrame,
    source_ids: DataFrame,
    list_length: int = LIST_LENGTH,
    quality: float = 1.0,
) -> DataFrame:
    """Return the most similar other talks for each of ``source_ids``, with ``rank`` and exact, positive ``similarity``.

    ``quality`` is the minimum acceptable ratio of returned to optimal similarity at each rank. The search is exact, so
    it is always met. Ties at the last rank may be broken arbitrarily.
    """
    if not 0 < quality <= 1:
        raise ValueError(f"the quality is a share above 0 and up to 1, not {quality}")
    # Deduplicate by content hash, so identical descriptions are queried and matched only once.
    talks = spread(
        descriptions.filter(col("description").rlike(r"\p{L}")), "talk_id"
    ).select(
        "talk_id",
        unhex(md5("description")).alias("text"),
        transform(
            extract_words(col("description")), lambda word: xxhash64(lower(word))
        ).alias("words"),
    )
    talks = talks.join(source_ids.withColumn("is_source", lit(True)), "talk_id", "left")
    talks, metrics = materialize_and_measure(talks, "described-talks", talks=count("*"))
    sources = talks.filter("is_source").selectExpr(
        "talk_id AS source_id", "text AS query"
    )
    vectors = materialize(_unit_vectors(talks, metrics["talks"]), "text-vectors")
    query_vectors = materialize(
        vectors.join(sources.selectExpr("query AS text"), "text", "semi"),
        "asked-vectors",
    )
    # A query also matches its own text, which is needed to find talks with duplicate descriptions.
    text_scores = materialize(
        top_k_cosine_similarities(query_vectors, vectors, list_length + 1),
        "text-scores",
    )
    return _rank_similar_talks(sources, text_scores, talks, list_length)


def _unit_vectors(talks: DataFrame, talk_count: int) -> DataFrame:
    """Build an L2-normalised TF-IDF vector (``words``, ``weights``) per ``text``, omitting zero-weight words."""
    idf = (
        talks.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(log(talk_count / count("*")).alias("rarity"))
        .filter("rarity > 0")
    )
    words = top_k(talks, "text", ["talk_id"], 1).select(
        "text", explode("words").alias("word")
    )
    term_counts = lookup(
        words.groupBy("text", "word").count(), materialize(idf, "word-rarities"), "word"
    )
    entries = sort_array(collect_list(struct("word", "weight"))).alias("entries")
    weights = term_counts.selectExpr(
        "text", "word", "count * rarity AS weight"
    ).repartition("text")
    vectors = weights.groupBy("text").agg(
        entries, expr("sqrt(sum(weight * weight)) AS length")
    )
    return vectors.selectExpr(
        "text",
        "entries.word AS words",
        "transform(entries, e -> e.weight / length) AS weights",
    )


def _rank_similar_talks(
    sources: DataFrame, text_scores: DataFrame, talks: DataFrame, k: int
) -> DataFrame:
    """Expand text similarities into the top ``k`` talks per source. One extra candidate allows for the self-match."""
    order = [desc("similarity"), "id"]
    talks_by_text = top_k(
        talks.selectExpr("text", "talk_id AS id"), "text", ["id"], k + 1
    ).drop("rank")
    best = (
        top_k(lookup(text_scores, talks_by_text, "text"), "query", order, k + 1)
        .filter("similarity > 0")
        .drop("rank")
    )
    matches = lookup(sources, best, "query").filter("source_id != id")
    return top_k(matches, "source_id", order, k).select(
        "source_id", "id", "rank", "similarity"
    )
