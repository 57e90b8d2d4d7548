"""Skew-resistant exact deduplication that stays parallel when one text dominates the corpus. Runs entirely in the JVM.

Texts are duplicates if they are identical after removing all ASCII whitespace. Each group keeps the row with the most
code points, breaking ties by the lowest ``doc_id``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    spark_partition_id,
    struct,
)

from classreel.llm.corpus import select_one_per_key, keyed_texts
from classreel.operators.skew import lookup
from classreel.sources.workspace import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
NUM_SALTS = 256


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(content, 256)


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Keep one row of ``docs`` per distinct normalized text, preserving all columns."""
    return select_one_per_key(
        docs,
        _group_duplicates(_normalize_contents(docs, sha256), salts).select(
            "winner.doc"
        ),
    )


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (its group's retained id), ``group_size``, ``kept`` and ``digest``.

    Null, empty and whitespace-only texts form one group. Exactly one row per group is kept, even among identical rows.
    Collisions in ``digest`` never merge different texts.
    """
    normalized = _normalize_contents(docs, digest)
    join_keys = ["digest"]
    groups = materialize(
        _group_duplicates(normalized, salts).drop("content"), "text-groups"
    )
    # Check the groups for hash collisions. The full texts only need to be reshuffled if there is one.
    if not groups.groupBy("digest").count().filter("count > 1").isEmpty():
        join_keys = ["digest", "content"]
        groups = materialize(_group_duplicates(normalized, salts), "text-groups")

    rows = materialize(
        normalized.select(
            *join_keys, "claim", monotonically_increasing_id().alias("row_no")
        ),
        "text-rows",
    )
    members = lookup(rows, groups, join_keys)
    retained_rows = (
        members.filter("claim = winner")
        .groupBy("winner")
        .agg(F.min("row_no").alias("row_no"))
    )
    return members.join(
        retained_rows.select("row_no", lit(True).alias("kept")), "row_no", "left"
    ).select(
        col("claim.doc.doc_id").alias("doc_id"),
        col("winner.doc.doc_id").alias("keep_id"),
        "group_size",
        col("kept").isNotNull().alias("kept"),
        "digest",
    )


def _normalize_contents(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return each row's whitespace-free ``content``, its ``digest`` and the sort key ``claim`` (the lowest is kept)."""
    content = col("text")
    for char in WHITESPACE:
        content = replace(content, lit(char))
    sort_key = struct((-length("text")).alias("shortness"), "doc")
    normalized = keyed_texts(docs).select(
        sort_key.alias("claim"), content.alias("content")
    )
    return normalized.withColumn("digest", digest(col("content")))


def _group_duplicates(normalized: DataFrame, salts: int) -> DataFrame:
    """Compute ``winner`` and ``group_size`` per distinct content. Every stage includes the content in its grouping key.

    All rows in a partition share a salt, so partial aggregation emits one row per text and partition. These are
    merged per salt, so at most ``salts`` rows per text reach the final aggregation.
    """
    if salts < 1:
        raise ValueError(f"there must be at least one salt, not {salts}")
    salted = normalized.withColumn("salt", spark_partition_id() % salts)
    salted = salted.groupBy("digest", "salt", "content").agg(
        F.min("claim").alias("claim"), count("*").alias("rows")
    )
    return salted.groupBy("digest", "content").agg(
        F.min("claim").alias("winner"), F.sum("rows").alias("group_size")
    )
