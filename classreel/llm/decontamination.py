"""Benchmark contamination detection in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is its minimum k-gram hash. Consecutive windows usually share a fingerprint, so each text has
few, while identical windows always share one, so no overlap of at least a window's length is missed. Documents and
benchmark items are joined on fingerprint, then each candidate is expanded into its windows and verified word for word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from classreel.llm.corpus import keyed_rows, keyed_texts, let, text_or_empty
from classreel.llm.words import (
    LOWER_ALPHANUMERIC_TABLE,
    Words,
    group_into_lists,
    pieces,
)
from classreel.operators.skew import lookup
from classreel.sources.workspace import materialize, materialize_and_measure, release

# A bitmap of benchmark fingerprints filters out most non-matches before the join. It is capped at 2 ** 27 bits (16 MB).
# If a benchmark saturates it, more false positives reach the join, but the result is unchanged.
MAX_SIEVE_BITS = 27
_BITMAP_EXTRA_BITS = 10

_FINGERPRINTS_SCHEMA = "n_words long, marks array<struct<width: long, fingerprint: long, start: long, passage: binary>>"


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns. Documents without words are kept."""
    doc_fingerprints, item_windows = _fingerprint_inputs(
        docs, benchmark, window_words, gram_words
    )
    contaminated = materialize(
        _find_window_matches(doc_fingerprints, item_windows).select("doc").distinct(),
        "contaminated",
    )
    release(doc_fingerprints, item_windows)
    return keyed_rows(docs).join(contaminated, "doc", "anti").select("row.*")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Report where windows of the ``benchmark`` items (``item_id``, ``text``) occur in each row of ``docs``.

    A window is ``window_words`` consecutive words of an item. A shorter item is one window, and an item without words
    has none. Each output row has ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), the matched ``spans``
    (zero-based, end exclusive) and sorted ``item_ids``. Null text has no words, and duplicate rows get the same result.
    An id shared by several items is listed once. Items with a null id still match but are not listed.
    ``gram_words`` affects only performance.
    """
    doc_fingerprints, item_windows = _fingerprint_inputs(
        docs, benchmark, window_words, gram_words
    )
    hits = materialize(
        _find_window_matches(doc_fingerprints, item_windows), "benchmark-hits"
    )
    windows = collect_set(sequence("start", col("start") + col("width") - 1))
    positions_by_doc = hits.groupBy("doc").agg(
        sort_array(array_distinct(flatten(windows))).alias("words")
    )
    hits_by_doc = positions_by_doc.join(
        _collect_matched_items(hits, item_windows), "doc", "left"
    )
    joined = lookup(
        doc_fingerprints.select("doc", "n_words"), hits_by_doc, "doc", "left"
    )
    hit_positions = coalesce("words", array())
    return joined.select(
        "doc.doc_id",
        "n_words",
        size(hit_positions).cast("long").alias("n_hit"),
        let(hit_positions, _consecutive_spans).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def _fingerprint_inputs(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return document fingerprints (``doc``, ``n_words``, ``marks``) and each item's fingerprinted windows."""
    if window_words < 1 or gram_words < 1:
        raise ValueError("windows and k-grams need at least one word")
    items = _fingerprint_texts(
        benchmark.select("item_id", text_or_empty()),
        partial(_fingerprint_items, window_words, gram_words),
    )
    items, metrics = materialize_and_measure(
        items.select("item_id", inline("marks")),
        "item-marks",
        marks=count("*"),
        widths=collect_set("width"),
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(items, metrics["marks"])
    )
    doc_fingerprints = _fingerprint_texts(
        keyed_texts(docs),
        partial(_fingerprint_documents, sorted(metrics["widths"]), gram_words, bitmap),
    )
    item_windows = materialize(
        _explode_windows(items).drop("start").distinct(), "item-windows"
    )
    release(items)
    return materialize(doc_fingerprints, "document-marks"), item_windows


def _find_window_matches(
    doc_fingerprints: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return ``doc``, ``start`` and ``width`` once per matching ``window`` occurrence, even if items share it."""
    candidates = doc_fingerprints.select("doc", inline("marks")).join(
        item_windows, ["width", "fingerprint"], "semi"
    )
    return (
        _explode_windows(candidates)
        .join(item_windows, ["fingerprint", "window"], "semi")
        .drop("fingerprint")
    )


def _collect_matched_items(hits: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect sorted ``item_ids`` per ``doc``. Windows are deduplicated per document first to limit join fan-out."""
    matched_items = lookup(
        hits.select("doc", "window").distinct(),
        item_windows.select("window", "item_id"),
        "window",
    )
    return matched_items.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _fingerprint_texts(texts: DataFrame, fingerprint_fn: partial) -> DataFrame:
    """Apply ``fingerprint_fn`` to the Arrow batches of a (key, text) DataFrame."""
    key = texts.schema[0]
    binary_texts = texts.toDF(key.name, "text").withColumn(
        "text", col("text").cast("binary")
    )
    return binary_texts.mapInArrow(
        fingerprint_fn,
        f"{key.name} {key.dataType.simpleString()}, {_FINGERPRINTS_SCHEMA}",
    )


def _explode_windows(marks: DataFrame) -> DataFrame:
    """Explode each fingerprinted passage into one row per ``window``, with that window's ``start`` offset."""
    width = col("width").cast("int")

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - width + 1)
        return transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )

    exploded = posexplode(
        let(split(col("passage").cast("string"), " "), build_windows)
    ).alias("step", "window")
    return (
        marks.select("*", exploded)
        .withColumn("start", col("start") + col("step"))
        .drop("passage", "step")
    )


def _consecutive_spans(numbers: Column) -> Column:
    """Collapse ascending, distinct integers into end-exclusive spans of consecutive values."""
    starts = F.filter(numbers, lambda x, i: ~get(numbers, i - 1).eqNullSafe(x - 1))
    inclusive_ends = F.filter(
        numbers, lambda x, i: ~get(numbers, i + 1).eqNullSafe(x + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )


def _build_bitmap_filter(marks: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a bitmap of 64-bit blocks, setting the bit indexed by the low bits of each ``fingerprint``."""
    n_blocks = 1 << (
        min(n_fingerprints.bit_length() + _BITMAP_EXTRA_BITS, MAX_SIEVE_BITS) - 6
    )
    block_idx = shiftright("fingerprint", 6).bitwiseAND(n_blocks - 1).alias("cell")
    blocks = (
        marks.groupBy(block_idx)
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_blocks, np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap


def _fingerprint_items(
    window_words: int, gram_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = Words.of(batch["text"], LOWER_ALPHANUMERIC_TABLE)
        widths = np.minimum(words.counts(), window_words)[words.owners()]
        windows = {width: words.window_starts(width) for width in np.unique(widths)}
        yield _winnow(
            batch,
            words,
            {w: starts[widths[starts] == w] for w, starts in windows.items()},
            gram_words,
        )


def _fingerprint_documents(
    widths: list[int],
    gram_words: int,
    sieve: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = Words.of(batch["text"], LOWER_ALPHANUMERIC_TABLE)
        yield _winnow(
            batch,
            words,
            {width: words.window_starts(width) for width in widths},
            gram_words,
            sieve.value,
        )


def _winnow(
    batch: pa.RecordBatch,
    words: Words,
    starts_by_width: dict[int, np.ndarray],
    gram_words: int,
    sieve: np.ndarray | None = None,
) -> pa.RecordBatch:
    """For each text, emit one record per run of consecutive windows with the same fingerprint."""
    gram_hashes = words.gram_hashes(gram_words)
    doc_idx = words.owners()
    runs = [np.empty((4, 0), np.int64)]
    for width, starts in starts_by_width.items():
        k = min(gram_words, width)
        hashes = gram_hashes[k - 1].view(np.int64)
        min_hashes = hashes.copy()
        for step in range(1, width - k + 1):
            np.minimum(min_hashes[:-step], hashes[step:], out=min_hashes[:-step])
        min_hashes = min_hashes[starts]
        if sieve is not None:
            is_candidate = (
                sieve[(min_hashes >> 6) & (len(sieve) - 1)] >> (min_hashes & 63)
            ) & 1 == 1
            starts = starts[is_candidate]
            min_hashes = min_hashes[is_candidate]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (
            (min_hashes[1:] != min_hashes[:-1])
            | (np.diff(starts) > 1)
            | (np.diff(doc_idx[starts]) > 0)
        )
        first_starts = starts[is_boundary[:-1]]
        last_starts = starts[is_boundary[1:]]
        runs.append(
            np.stack(
                [
                    first_starts,
                    last_starts + width,
                    np.full_like(first_starts, width),
                    min_hashes[is_boundary[:-1]],
                ]
            )
        )

    runs = np.hstack(runs)
    starts, ends, widths, fingerprints = np.ascontiguousarray(
        runs[:, np.argsort(runs[0])]
    )
    passages = pa.array(words.spans(starts, ends), pa.binary())
    fields = [widths, fingerprints, starts - words.firsts[doc_idx[starts]], passages]
    structs = pa.StructArray.from_arrays(
        fields, ["width", "fingerprint", "start", "passage"]
    )
    columns = [
        batch[0],
        words.counts(),
        group_into_lists(structs, doc_idx[starts], batch.num_rows),
    ]
    return pa.record_batch(columns, [batch.schema.names[0], "n_words", "marks"])
