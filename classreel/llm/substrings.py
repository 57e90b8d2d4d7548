"""Exact substring deduplication with a count-min sketch prefilter (Cormode and Muthukrishnan, 2005).

1. Count the sliding word windows of each corpus chunk in a sketch, then merge the sketches.
2. The merged sketch never underestimates, so a window with an estimate of one is unique. Group the remaining
   candidates by their 128-bit hashes and count them exactly.
3. Remove every word covered by a duplicate window.

The sketch width scales with the corpus to avoid saturation. The sketch stays partitioned by counter, so it never has
to fit on a single node.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    flatten,
    inline,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from classreel.llm.corpus import keyed_rows, keyed_texts, let, text_or_empty, with_text
from classreel.llm.tallies import BLOCKS_SCHEMA, CHUNK_BYTES, KeyCounts, assign_chunks
from classreel.llm.words import IDENTITY_TABLE, Words, group_into_lists, rehash
from classreel.sources.workspace import materialize

SKETCH_DEPTH = 2
_ROW_BITS = (SKETCH_DEPTH - 1).bit_length()
_REMOVALS_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary, n_suspects long"
_WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class CountMinSketch:
    """A sparse sketch with ``SKETCH_DEPTH`` rows of ``2 ** width_bits`` counters. Only nonzero counters are stored."""

    width_bits: int

    def count(self, hashes: np.ndarray) -> KeyCounts:
        """Build a sketch from window hashes. Each row uses a different hash function to select the counter."""
        shift = np.uint64(64 - self.width_bits)
        row_hashes = [rehash(hashes)]
        while len(row_hashes) < SKETCH_DEPTH:
            row_hashes.append(rehash(row_hashes[-1]))
        row_indices = np.arange(SKETCH_DEPTH, dtype=np.uint64)[:, None]
        counter_keys = (np.array(row_hashes) >> shift << shift) | (
            row_indices << (shift - np.uint64(_ROW_BITS))
        )
        return KeyCounts.of(counter_keys.reshape(1, -1))

    def estimates(self, hashes: np.ndarray, merged_sketch: pa.Table) -> np.ndarray:
        """Return each window's minimum counter in ``merged_sketch``, an upper bound on its true count."""
        return (
            self.count(hashes)
            .joined(merged_sketch)
            .reshape(SKETCH_DEPTH, -1)
            .min(axis=0)
        )


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove the words that ``passage_report`` flags as duplicated from ``docs``, with their trailing whitespace.

    Other whitespace is preserved, so null texts and texts without duplicate passages are unchanged. All rows and
    columns are kept, even if no words remain. If ``n_chars`` is present, it is updated for modified texts.
    """
    report = passage_report(
        keyed_texts(docs).withColumnRenamed("doc", "doc_id"), window_words
    )
    removals = (
        report.filter("n_removed > 0").selectExpr("doc_id AS doc", "removed").distinct()
    )
    rows = keyed_rows(docs).join(
        materialize(removals, "removed-passages"), "doc", "left"
    )
    text = col("row.text")
    rows = rows.withColumn(
        "text",
        when(isnull("removed"), text).otherwise(_remove_spans(text, col("removed"))),
    )
    return rows.select(inline(array(with_text(docs, col("text")))))


def passage_report(
    docs: DataFrame,
    window_words: int = 35,
    width_bits: int | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every window of ``window_words`` words that occurs more than once in the input, and report the result.

    Words are split on ASCII whitespace and compared without normalization. Each input row yields ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` word spans (zero-based, end exclusive), the remaining words joined by
    spaces as ``text``, and ``n_suspects``, the number of candidate windows that the sketch could not rule out.

    All occurrences are removed, so no tie-breaking is needed and exact duplicate rows are all emptied. A text shorter
    than a window keeps all its words; null becomes empty. By default each sketch row has one counter per corpus byte.
    A smaller ``width_bits`` requires more exact counting but does not change what is removed.
    """
    if window_words < 1 or not (width_bits is None or 1 <= width_bits <= 63):
        raise ValueError(
            "a window needs at least one word, and width_bits must lie between 1 and 63"
        )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    texts, count_table = assign_chunks(texts, chunk_bytes)
    chunks = texts.groupBy("part")
    sketch = CountMinSketch(
        width_bits or (count_table.n_parts * chunk_bytes).bit_length()
    )

    def find_candidates(
        words: Words, merged_sketch: pa.Table
    ) -> tuple[np.ndarray, KeyCounts]:
        """Return the start positions of candidate duplicate windows and their exact counts in this chunk."""
        starts = words.window_starts(window_words)[
            sketch.estimates(words.window_hashes(window_words), merged_sketch) > 1
        ]
        digests = np.fromiter(
            map(xxhash.xxh3_128_digest, words.spans(starts, starts + window_words)),
            "S16",
        )
        return starts, KeyCounts.of(
            np.ascontiguousarray(digests.view("<u8").reshape(-1, 2).T)
        )

    def build_chunk_sketch(key: tuple, chunk: pa.Table) -> pa.Table:
        hashes = Words.of(chunk["text"], IDENTITY_TABLE).window_hashes(window_words)
        return count_table.blocks(key[0].as_py(), sketch.count(hashes))

    def count_candidates(
        key: tuple, chunk: pa.Table, merged_sketch: pa.Table
    ) -> pa.Table:
        _, candidate_counts = find_candidates(
            Words.of(chunk["text"], IDENTITY_TABLE), merged_sketch
        )
        return count_table.blocks(key[0].as_py(), candidate_counts)

    def deduplicate_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        words = Words.of(chunk["text"], IDENTITY_TABLE)
        is_exact = totals["is_exact"].to_numpy()
        starts, candidate_counts = find_candidates(words, totals.filter(~is_exact))
        report_columns = _remove_windows(
            words,
            starts[candidate_counts.joined(totals.filter(is_exact)) > 1],
            window_words,
        )
        n_candidates = np.diff(np.searchsorted(starts, words.firsts))
        return pa.table(
            {"doc_id": chunk["doc_id"], **report_columns, "n_suspects": n_candidates}
        )

    merged_sketch = count_table.totals(
        chunks.applyInArrow(build_chunk_sketch, BLOCKS_SCHEMA)
    )
    exact_counts = count_table.totals(
        chunks.cogroup(merged_sketch.groupBy("part")).applyInArrow(
            count_candidates, BLOCKS_SCHEMA
        )
    )
    totals = merged_sketch.withColumn("is_exact", lit(False)).union(
        exact_counts.withColumn("is_exact", lit(True))
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_REMOVALS_SCHEMA)])
    cleaned = chunks.cogroup(totals.groupBy("part")).applyInArrow(
        deduplicate_chunk, schema
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove word ``spans`` from ``text``. The spans must be sorted in ascending order."""

    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(segments), "")

    words_with_whitespace = regexp_extract_all(
        text, lit(f"[^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]*"), 0
    )
    return concat(
        regexp_extract(text, rf"\A[{_WHITESPACE_CHARS}]*", 0),
        let(words_with_whitespace, join_remaining_words),
    )


def _remove_windows(
    words: Words, starts: np.ndarray, width: int
) -> dict[str, np.ndarray | pa.Array]:
    """Remove the windows at the sorted ``starts`` and return each text's word counts, removed spans and remainder."""
    text_indices = words.owners()[starts]
    n_texts = len(words.firsts) - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > width) | (np.diff(text_indices) > 0)
    span_starts = starts[is_boundary[:-1]]
    span_ends = starts[is_boundary[1:]] + width
    text_indices = text_indices[is_boundary[:-1]]

    # A kept segment runs from the start of a text or the end of a removed span to the next span or the end of the text.
    kept_starts = np.sort(np.concatenate([words.firsts[:-1], span_ends]))
    kept_ends = np.sort(np.concatenate([span_starts, words.firsts[1:]]))
    kept_text_indices = np.sort(np.concatenate([np.arange(n_texts), text_indices]))
    is_nonempty = kept_starts < kept_ends
    segments_by_text = [[] for _ in range(n_texts)]
    for text_index, segment in zip(
        kept_text_indices[is_nonempty],
        words.spans(kept_starts[is_nonempty], kept_ends[is_nonempty]),
    ):
        segments_by_text[text_index].append(segment)

    text_offsets = words.firsts[text_indices]
    spans = pa.StructArray.from_arrays(
        [span_starts - text_offsets, span_ends - text_offsets], ["start", "end"]
    )
    return {
        "n_words": words.counts(),
        "n_removed": np.bincount(text_indices, span_ends - span_starts, n_texts).astype(
            np.int64
        ),
        "removed": group_into_lists(spans, text_indices, n_texts),
        "text": pa.array(
            [b" ".join(segments) for segments in segments_by_text], pa.binary()
        ),
    }
