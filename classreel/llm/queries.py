"""Run each operator on a directory's ``documents`` table with production settings, giving one compact row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from classreel.llm import (
    backoff,
    decontamination,
    exact,
    licenses,
    lines,
    mixing,
    pii,
    quality,
    simhash,
    substrings,
)
from classreel.llm.corpus import read_corpus_table
from classreel.llm.pii_patterns import CERTAIN_KINDS

NUM_FOLDS = 5


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licenses each document mentions, and the count and positions of matches of the three base phrases."""
    scanned_df = licenses.scan_licenses(_read_documents(spark, input_dir))
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base_matches").cast("long").alias("n_base"),
        array_min("base_matches.start").cast("long").alias("first_word"),
        array_max("base_matches.start").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("base_matches.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate passages of 35 words or more, and hash the rest."""
    report_df = substrings.passage_report(
        _read_documents(spark, input_dir), window_words=35
    )
    return report_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with ``benchmark``, and hash the ids of the matched items."""
    benchmark_df = read_corpus_table(spark, input_dir, "benchmark")
    contamination_df = decontamination.find_contamination(
        _read_documents(spark, input_dir), benchmark_df, window_words=10
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles, and its connected component at Hamming distance 2 or less."""
    components_df = simhash.find_near_duplicates(
        _read_documents(spark, input_dir), shingle_words=3, max_distance=2
    )
    return components_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of those that are certain from their format alone."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii.find_personal_data(_read_documents(spark, input_dir)).select(
        "doc_id",
        *map(count_spans, CERTAIN_KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix from ``build_standard_mix``."""
    return build_standard_mix(_read_documents(spark, input_dir)).usage()


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return exact.find_exact_duplicates(
        _read_documents(spark, input_dir)
    ).withColumnRenamed("digest", "text_sha256")


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    scores_df = backoff.backoff_scores(
        _read_documents(spark, input_dir), order=3, discount=0.4
    )
    count_cols = ["n_unknown", "n_unigram", "n_bigram", "n_trigram"]
    return scores_df.withColumns(
        {name: col("matches")[n] for n, name in enumerate(count_cols)}
    ).drop("matches")


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text without the lines that are exact or near duplicates of an earlier corpus line."""
    report_df = lines.line_report(_read_documents(spark, input_dir), min_similarity=0.8)
    return report_df.select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def quality_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    scores_df = quality.quality_scores(
        _read_documents(spark, input_dir), read_training_labels(spark, input_dir)
    )
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def build_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix with as many words as ``docs``, source weights cycling through 1, 2, 3, and at most three epochs."""
    return mixing.Mix(
        docs,
        mixing.assign_cyclic_weights(docs, (1, 2, 3)),
        mixing.MixConfig(share=1.0, max_epochs=3),
    )


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the fifth of all ids that is held out for evaluation."""
    return read_corpus_table(spark, input_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents")
