"""Helpers for reading a corpus, building document keys and joining operator results back to the input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from classreel.operators.skew import top_k
from classreel.sources.tables import require_columns
from classreel.sources.workspace import materialize

REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text"],
    "labels": ["doc_id", "quality"],
    "benchmark": ["item_id", "text"],
}
# Maximum row count for broadcasting a table of short keys. Larger tables use a shuffle join.
BROADCAST_ROWS = 1_000_000


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<input_dir>/<name>.parquet`` and check that the required ones are present."""
    path = f"{input_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    require_columns(df, REQUIRED_COLUMNS[name], path)
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a composite key from the id and text hash. Keys sort by id, nulls last, and are never null.

    The key depends only on the row's values, so it is stable across task retries.
    """
    is_id_null = col("doc_id").isNull().alias("unnamed")
    return struct(
        is_id_null,
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key, as ``doc``, and the ``text``."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def align_key_type(df: DataFrame, other: DataFrame) -> DataFrame:
    """Cast the ``doc`` key of ``df`` to its exact type in ``other``. In a materialized table, all fields are nullable.

    Otherwise Spark would cast the join key and reshuffle rows that are already partitioned by it.
    """
    return df.withColumn("doc", col("doc").cast(other.schema["doc"].dataType))


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc`` in ``keys``, breaking ties deterministically."""
    keys = materialize(keys.select("doc"), "kept-documents")
    deduplicated = top_k(
        align_key_type(keyed_rows(docs), keys),
        "doc",
        [xxhash64(col("row").cast("string"))],
        1,
    )
    return deduplicated.join(keys, "doc", "semi").select("row.*")


def with_text(docs: DataFrame, text: Column) -> Column:
    """Return the ``row`` struct of ``keyed_rows(docs)`` with its text replaced and ``n_chars`` updated if present."""
    row = col("row").withField("text", text)
    if "n_chars" not in docs.columns:
        return row
    updated_row = row.withField(
        "n_chars", length(text).try_cast(docs.schema["n_chars"].dataType)
    )
    return when(text.eqNullSafe(col("row.text")), col("row")).otherwise(updated_row)


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a table of short keys if ``row_count`` is at most ``BROADCAST_ROWS``."""
    return broadcast(keys) if row_count <= BROADCAST_ROWS else keys


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]
