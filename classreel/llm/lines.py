"""Exact and near-duplicate line removal. Runs entirely in the JVM.

Lines are split on line feeds. A line's normalized form is its words (runs of letters and digits), lowercased and joined
by spaces, with digits replaced by zeros if there are only a few. Two forms share an edge if they are compared and their
edit similarity, 1 - Levenshtein distance / length of the longer form, is at least ``min_similarity``. Each connected
component keeps its first occurrence in the corpus, ordered by ``doc_id`` and then by position.

Similar forms are always compared if both are short, or if their SimHash fingerprints differ in at most ``max_distance``
bits. All other candidates come from the character-level sketches described in ``line_sketches``. That search is
probabilistic: it can miss a near-duplicate with many edits spread over the whole line.

Lines are normalized once, and each distinct form is sketched once. Buckets are searched using half of each sketch, and
text is joined back only for candidate lines. Pairs are verified within the join, so the full set of candidate pairs is
never shuffled or stored. Large steps run in batches, each freeing its disk space before the next. Runtime is still
quadratic for a large set of lines that are candidates but not similar: each pair is rejected individually, usually by
its prefix or suffix alone.
"""

import math
from collections.abc import Callable
from functools import partial, reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    arrays_overlap,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from classreel.llm import line_sketches
from classreel.llm.corpus import (
    broadcast_if_small,
    keyed_rows,
    keyed_texts,
    let,
    with_text,
)
from classreel.llm.line_sketches import allowed_edits, unequal_bytes, unequal_halves
from classreel.operators.network.components import components_from_links
from classreel.operators.skew import TASK_ROWS, lookup
from classreel.sources.workspace import (
    materialize,
    materialize_and_measure,
    materialize_step,
    release,
)

WORD = r"[\p{L}\p{M}\p{N}]+"
# Matches runs of words with their trailing spaces, which is much faster than matching each word separately.
_PHRASE_PATTERN = r"[\p{L}\p{M}\p{N}](?:[a-z ]+|[\p{L}\p{M}\p{N}])*+"
# Larger buckets are split into chunks of about this many lines to distribute text comparisons across tasks.
PIECE_LINES = 256
# Buckets with roughly this many lines or more are hot: they are never sent to a single task, even without their text.
CROWD_LINES = 50_000
# Search a few bands per pass to limit disk usage, or more if their postings stay within this limit.
PASS_BANDS, PASS_POSTINGS = 4, 2_000_000
# The batch size is half the total characters of the distinct lines, with this as the minimum.
SLICE_CHARS = 150_000_000
# Approximate shuffle size of a line's profile and buckets, in characters.
_PROFILE_CHARS = 300
# Bucket key bits beyond those needed to number the distinct lines, so that random collisions are rare.
_EXTRA_KEY_BITS = 4
# Up to this length, computing the edit distance directly is cheaper than the bounds that could avoid it.
_DIRECT_CHARS = 160
# Up to this length, comparing prefixes and suffixes is cheaper than comparing section by section.
_ENDS_FIRST_CHARS = 2_048
# Characters of unrelated text that need more than one edit: in typical prose, and in prose with a small vocabulary.
_SHORT_END, _LONG_END = 1.5, 2.0
# A prefix or suffix that matches for this many characters will likely keep matching, so its separate check is skipped.
_ALIKE_CHARS = 16
# Long lines are first compared in sections of about this many words, starting with the shortest sections.
_SECTION_WORDS = (32, 256, 2_048, 16_384)
# Number of hashes that sixteen 4-bit counters packed into a long can count without reaching the sign bit.
_RUN = 7
_HALVES = 1 << 32 | 1
_PROFILE_FIELDS = ["fingerprint", "length", *line_sketches.SKETCH_FIELDS]

# A profile is either a struct column or a mapping from field name to column.
_Profile = Column | dict[str, Column]
_PairPredicate = Callable[[_Profile, _Profile], Column]
_SliceFilter = Callable[[Column | str], Column]


def remove_repeated_lines(
    docs: DataFrame, max_distance: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Remove duplicate lines from ``docs`` and drop documents that lose every line containing a word.

    All columns are preserved, and ``n_chars``, if present, is updated when the text changes. See ``line_report`` for
    edge cases.
    """
    cleaned = _clean_documents(docs, max_distance, min_similarity)
    has_words = (size("removed_lines") == 0) | col("text").rlike(WORD)
    # Unlike a row filter, inlining a conditional array rebuilds each text only once.
    return cleaned.select(inline(when(has_words, array(with_text(docs, col("text"))))))


def line_report(
    docs: DataFrame, max_distance: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, the zero-based ``removed_lines`` and the remaining ``text`` for each row.

    Lines without words are never removed. Null and empty texts are returned unchanged, with a line count of zero.
    Duplicates within a document are removed like any others. Rows with the same ID and text are treated as a single
    document, and each receives that document's result.
    """
    n_lines = when(col("row.text") != "", size(split("row.text", "\n"))).otherwise(0)
    cleaned = _clean_documents(docs, max_distance, min_similarity)
    return cleaned.select(
        "row.doc_id", n_lines.cast("long").alias("n_lines"), "removed_lines", "text"
    )


def find_repeated_lines(
    docs: DataFrame, max_distance: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Return each duplicate ``line`` and its canonical line (``keeper``), both structs of ``doc`` and ``line_no``."""
    if not 0 <= max_distance <= 8 or not 0 <= min_similarity <= 1:
        raise ValueError(
            "max_distance must lie between 0 and 8, and min_similarity between 0 and 1"
        )
    occurrences = materialize(
        _extract_normalized_lines(docs, min_similarity), "lines"
    ).filter("form IS NOT NULL")
    forms = occurrences.groupBy("form", "check").agg(
        F.min("line").alias("line"), F.count("*").alias("copies")
    )
    forms, metrics = materialize_and_measure(forms, "line-forms", forms=F.count("*"))

    profiles, profile_metrics = _build_profiles(occurrences, min_similarity)
    bucket_batches = _find_candidate_buckets(
        profiles, metrics["forms"], profile_metrics, max_distance, min_similarity
    )
    lines = _bucketed_lines(occurrences, profiles, _union_all(bucket_batches))
    release(profiles, *bucket_batches)
    is_candidate = partial(
        _is_candidate_pair, max_distance=max_distance, min_similarity=min_similarity
    )
    groups = _cluster_lines(
        lines,
        is_candidate,
        min_similarity,
        max(SLICE_CHARS, (profile_metrics["chars"] or 0) // 2),
    )
    release(lines)
    # Spark sorts by a numeric key much faster than by a struct.
    forms, groups = (
        df.withColumn("line_hash", xxhash64("line")) for df in (forms, groups)
    )
    duplicate_forms = forms.join(groups, ["line_hash", "line"], "left").filter(
        "copies > 1 OR keeper IS NOT NULL"
    )
    canonical_lines = duplicate_forms.select(
        "form", "check", coalesce("keeper", "line").alias("keeper")
    )
    return (
        lookup(occurrences, canonical_lines, ["form", "check"])
        .filter("line != keeper")
        .select("line", "keeper")
    )


def block_masks(n_forms: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within Hamming distance ``max_distance`` match under at least one.

    If the bits are split into ``b`` blocks, at most ``max_distance`` blocks differ, so each combination of
    ``b - max_distance`` blocks forms a mask (Manku, Jain and Das Sarma, 2007). Larger inputs use more blocks and
    therefore longer keys; the resulting edges are the same.
    """
    key_bits = min(math.log2(n_forms + 1) + _EXTRA_KEY_BITS, 48)
    n_blocks = max(max_distance + 1, math.ceil(64 * max_distance / (64 - key_bits)))
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [
        _to_signed_int64(sum(subset))
        for subset in combinations(blocks, n_blocks - max_distance)
    ]


def line_words(line: Column, min_similarity: float) -> Column:
    """Tokenize a line into normalized words.

    A changed date or counter flips too many bits in a short line's fingerprint. The digits 0-9 are therefore mapped to
    0 if changing all of them would keep the line within the similarity threshold. Digit-heavy lines keep their digits.
    """

    def tokenize(text: Column) -> Column:
        return array_remove(split(_normalize_line(text), " "), "")

    max_edits = allowed_edits(length(array_join(tokenize(line), " ")), min_similarity)
    has_few_digits = line.rlike("[1-9]") & (
        regexp_count(line, lit("[0-9]")) <= max_edits
    )
    return tokenize(
        when(has_few_digits, regexp_replace(line, "[1-9]", "0")).otherwise(line)
    )


def compute_simhashes(lines: DataFrame) -> DataFrame:
    """Replace ``words`` with a SimHash ``fingerprint``: the bits set in more than half of the distinct word hashes.

    Counting each word once prevents frequent words from biasing all long lines towards the same fingerprint. The other
    columns must uniquely identify a line; exact duplicate rows may be collapsed into one.

    Bits are counted with an aggregation, which supports Spark code generation, unlike a fold over the array. Counters
    are packed into longs: sixteen per long for a run of hashes, and two for a whole line. Only one row per line is
    shuffled.
    """
    keys = lines.drop("words").columns
    hashes = array_distinct(transform("words", lambda word: xxhash64(word)))
    # Duplicate rows are summed per partition, so that even billions of them do not overflow a counter.
    runs = lines.select(*keys, hashes.alias("hashes")).withColumn(
        "task", spark_partition_id()
    )
    runs = runs.selectExpr("*", f"explode(sequence(0, size(hashes), {_RUN})) AS at")
    runs = runs.selectExpr(
        "*", *(f"coalesce(get(hashes, at + {n}), 0L) AS hash{n}" for n in range(_RUN))
    )

    def count_run_bits(first_bit: int) -> str:
        masked_hashes = (
            f"(shiftright(hash{n}, {first_bit}) & {int('1' * 16, 16)}L)"
            for n in range(_RUN)
        )
        return f"{' + '.join(masked_hashes)} AS run{first_bit}"

    def count_line_bits(bit: int) -> Column:
        return expr(
            f"sum(shiftright(run{bit % 4}, {bit - bit % 4}) & {15 * _HALVES}L) AS total{bit}"
        )

    def extract_majority_bits(bit: int) -> str:
        return f"shiftleft(shiftright(total{bit} + lift, 30) & {_HALVES}L, {bit})"

    # This bias sets a counter's bit 30 only for a majority. Comparing all 64 counters is too much code for the JIT.
    bias = expr(
        f"({2**30 - 1} - sum(least(size(hashes) - at, {_RUN})) DIV 2) * {_HALVES}L AS lift"
    )
    totals = (
        runs.selectExpr("*", *map(count_run_bits, range(4)))
        .groupBy(*keys, "task")
        .agg(bias, *map(count_line_bits, range(32)))
    )
    return totals.selectExpr(
        *keys, f"{' | '.join(map(extract_majority_bits, range(32)))} AS fingerprint"
    )


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two word arrays, joined by spaces, have an edit similarity of at least ``min_similarity``.

    Levenshtein distance is quadratic in the length, so two linear-time upper bounds are tried first: word-by-word
    substitution, and per-section edit distance, which also tolerates inserted words. The full distance, from the first
    to the last differing word, is computed only if both bounds are too high and neither the prefix nor the suffix
    rules the pair out.
    """
    max_length = greatest(length(array_join(left, " ")), length(array_join(right, " ")))
    max_edits = allowed_edits(max_length, min_similarity)

    def substitution_cost(one: Column, other: Column) -> Column:
        return when(one == other, 0).otherwise(greatest(length(one), length(other)) + 1)

    def common_prefix_length(one: Column, other: Column) -> Column:
        matches = zip_with(one, other, lambda a, b: a.eqNullSafe(b))
        return (array_position(array_append(matches, False), False) - 1).cast("int")

    def trimmed_within_edits(n_prefix: Column) -> Column:
        n_suffix = least(
            common_prefix_length(reverse(left), reverse(right)),
            size(left) - n_prefix,
            size(right) - n_prefix,
        )
        trimmed = array(
            *(
                F.slice(words, n_prefix + 1, size(words) - n_prefix - n_suffix)
                for words in (left, right)
            )
        )
        return let(
            max_edits,
            lambda edits: let(
                trimmed, lambda pair: _within_edits(pair[0], pair[1], edits)
            ),
        )

    costs = array_remove(zip_with(left, right, substitution_cost), 0)
    upper_bound = aggregate(costs, lit(0), lambda total, cost: total + cost)
    return when(upper_bound <= max_edits, True).otherwise(
        let(common_prefix_length(left, right), trimmed_within_edits)
    )


def _are_forms_similar(one: Column, other: Column, min_similarity: float) -> Column:
    """Check whether two normalized forms have an edit similarity of at least ``min_similarity``."""
    max_length = greatest(length(one), length(other))
    max_edits = allowed_edits(max_length, min_similarity)
    is_pruned = (max_length <= _ENDS_FIRST_CHARS) & _ends_differ(
        one, other, max_edits, _SHORT_END
    )
    direct_match = _whole_within_edits(one, other, max_edits)
    word_match = let(
        array(split(one, " "), split(other, " ")),
        lambda pair: are_similar(pair[0], pair[1], min_similarity),
    )
    return (
        when(is_pruned, False)
        .when(max_length <= _DIRECT_CHARS, direct_match)
        .otherwise(word_match)
    )


def _ends_differ(
    one: Column, other: Column, max_edits: Column, chars_per_edit: float
) -> Column:
    """Check whether the prefixes or suffixes of two texts prove that their edit distance exceeds ``max_edits``.

    Trimming the same number of characters from the same side of both texts never increases their distance (Ukkonen,
    1985), so no similar pair is rejected. Most lines that only share a passage are rejected, at a fraction of the cost
    of the full distance.
    """
    affix_length = (chars_per_edit * max_edits).cast("int") + 4
    trim_length = greatest(length(one), length(other)) - affix_length

    def affix_differs(get_affix: Callable[[Column, Column], Column]) -> Column:
        has_mismatch = get_affix(one, lit(_ALIKE_CHARS)) != get_affix(
            other, lit(_ALIKE_CHARS)
        )
        return has_mismatch & (
            levenshtein(
                *(get_affix(text, length(text) - trim_length) for text in (one, other))
            )
            > max_edits
        )

    return (trim_length >= affix_length) & (
        affix_differs(F.left) | affix_differs(F.right)
    )


def _whole_within_edits(one: Column, other: Column, max_edits: Column) -> Column:
    return call_function("levenshtein", one, other, max_edits) >= 0


def _within_edits(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two word arrays are within ``max_edits`` character edits of each other.

    Both are split into the same number of sections. The sum of the per-section distances is an upper bound on the full
    distance.
    """

    def join_words(words: Column) -> Column:
        return array_join(array_append(words, ""), " ")

    def sections_within_edits(n_sections: Column) -> Column:
        def get_section(words: Column, section_no: Column) -> Column:
            start, end = (
                floor(i * size(words) / n_sections).cast("int")
                for i in (section_no - 1, section_no)
            )
            return join_words(F.slice(words, start + 1, end - start))

        def subtract_edits(remaining: Column, section_no: Column) -> Column:
            edits = levenshtein(
                get_section(left, section_no), get_section(right, section_no)
            )
            return when(remaining < 0, remaining).otherwise(remaining - edits)

        return aggregate(sequence(lit(1), n_sections), max_edits, subtract_edits) >= 0

    def full_text_within_edits(pair: Column) -> Column:
        return ~_ends_differ(
            pair[0], pair[1], max_edits, _LONG_END
        ) & _whole_within_edits(pair[0], pair[1], max_edits)

    max_words = greatest(size(left), size(right))
    section_counts = F.filter(
        array(*(floor(max_words / n_words) for n_words in _SECTION_WORDS)),
        lambda count: count > 3,
    )
    full_text_match = let(
        array(join_words(left), join_words(right)), full_text_within_edits
    )
    return when(exists(section_counts, sections_within_edits), True).otherwise(
        full_text_match
    )


def _clean_documents(
    docs: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return each input ``row`` with its ``removed_lines`` and the remaining ``text``."""

    def find_removed_lines() -> DataFrame:
        removed = find_repeated_lines(docs, max_distance, min_similarity).select(
            "line.*"
        )
        return removed.groupBy("doc").agg(
            sort_array(collect_set("line_no")).alias("removed_lines")
        )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    text = when(isnull("removed_lines"), col("row.text")).otherwise(
        let(split("row.text", "\n"), join_remaining_lines)
    )
    rows = keyed_rows(docs).join(
        materialize_step(docs.sparkSession, find_removed_lines, "removed-lines"),
        "doc",
        "left",
    )
    return rows.select(
        "row",
        coalesce("removed_lines", array()).alias("removed_lines"),
        text.alias("text"),
    )


def _normalize_line(line: Column) -> Column:
    """Return the lowercased words of a line, separated by one or more spaces."""
    return rtrim(
        array_join(regexp_extract_all(lower(line), lit(_PHRASE_PATTERN), 0), " ")
    )


def _extract_normalized_lines(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return each ``line`` with its normalized ``text`` and two hashes of it. ``form`` is null if it has no words."""
    lines = keyed_texts(docs).select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    lines = lines.withColumn("phrases", _normalize_line(col("text")))
    # For most lines, ``phrases`` is already the normalized form, so only the rest are tokenized.
    needs_tokenizing = reduce(or_, map(col("phrases").contains, ["  ", *"123456789"]))
    text = when(
        needs_tokenizing, array_join(line_words(col("text"), min_similarity), " ")
    ).otherwise(col("phrases"))
    lines = lines.select(struct("doc", "line_no").alias("line"), text.alias("text"))
    form_hash = when(col("text") != "", xxhash64("text"))
    return lines.withColumns({"form": form_hash, "check": xxhash64(lit(1), "text")})


def _build_profiles(
    occurrences: DataFrame, min_similarity: float
) -> tuple[DataFrame, dict[str, int]]:
    """Return the sketches of each ``form`` joined to its ``fingerprint``, along with size metrics."""
    texts = occurrences.select("form", "text").dropDuplicates(["form"])
    fingerprints = compute_simhashes(
        texts.select("form", split("text", " ").alias("words"))
    )
    return materialize_and_measure(
        line_sketches.compute_sketches(texts, min_similarity).join(
            fingerprints, "form"
        ),
        "line-profiles",
        profiles=F.count("*"),
        short=F.count("short"),
        chars=F.sum(when(_has_own_width(), col("length"))),
    )


def _has_own_width() -> Column:
    return col("width") == line_sketches.shingle_width(col("length"))


def _are_lengths_compatible(
    one: _Profile, other: _Profile, min_similarity: float
) -> Column:
    max_length = greatest(one["length"], other["length"])
    return F.abs(one["length"] - other["length"]) <= allowed_edits(
        max_length, min_similarity
    )


def _is_candidate_pair(
    one: _Profile,
    other: _Profile,
    max_distance: int,
    min_similarity: float,
    unequal: _PairPredicate = unequal_bytes,
) -> Column:
    """Check whether two profiles in the same bucket are candidates for text comparison."""
    return _are_lengths_compatible(one, other, min_similarity) & (
        (greatest(one["length"], other["length"]) <= line_sketches.SHORT_LINE_CHARS)
        | (
            bit_count(one["fingerprint"].bitwiseXOR(other["fingerprint"]))
            <= max_distance
        )
        | (unequal(one, other) <= line_sketches.MAX_MINHASH_MISMATCHES)
    )


def _find_candidate_buckets(
    profiles: DataFrame,
    n_forms: int,
    metrics: dict[str, int],
    max_distance: int,
    min_similarity: float,
) -> list[DataFrame]:
    """Return batches of (``bucket``, ``entry``) rows for the profiles that may have a match in that bucket."""
    sides = _join_side_columns(["length", "fingerprint", *line_sketches.NIBBLE_FIELDS])
    candidate_filter = _is_candidate_pair(
        *sides, max_distance, min_similarity, unequal_halves
    )
    # Short lines and close fingerprints have their own buckets, so the band passes do not need the fingerprint.
    band_filter = (
        unequal_halves(*sides) <= line_sketches.MAX_MINHASH_MISMATCHES
    ) & _are_lengths_compatible(*sides, min_similarity)

    masks = block_masks(n_forms, max_distance)
    block_keys = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    batch_size = max(PASS_POSTINGS, PASS_BANDS * metrics["profiles"])
    bands_per_pass = batch_size // max(metrics["profiles"], 1)
    band_groups = [
        line_sketches.BANDS[i : i + bands_per_pass]
        for i in range(0, len(line_sketches.BANDS), bands_per_pass)
    ]
    deletion_keys = line_sketches.deletion_keys(col("short"), min_similarity)
    # A shuffled hash join avoids two sorts but cannot spill, so use it only when postings per task are known to be few.
    n_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_hint = "shuffle_hash" if batch_size <= n_partitions * TASK_ROWS else "merge"
    passes = [
        (
            when(_has_own_width(), block_keys),
            len(masks) * n_forms,
            candidate_filter,
            join_hint,
        ),
        (
            deletion_keys,
            math.comb(line_sketches.SHORT_LINE_CHARS, 2) * metrics["short"],
            candidate_filter,
            "merge",
        ),
        *(
            (
                line_sketches.band_keys(bands),
                len(bands) * metrics["profiles"],
                band_filter,
                join_hint,
            )
            for bands in band_groups
        ),
    ]
    hot_buckets = (
        _find_hot_buckets(profiles, [keys for keys, *_ in passes])
        if n_forms > CROWD_LINES
        else None
    )
    posting_columns = [
        _entry_id(),
        "length",
        "fingerprint",
        *line_sketches.pack_nibbles(),
    ]

    def build_batch_postings(keys: Column, in_batch: _SliceFilter) -> DataFrame:
        return profiles.select(*posting_columns, explode(keys).alias("bucket")).filter(
            in_batch("bucket")
        )

    return [
        _members(
            build_batch_postings(keys, in_batch), hot_buckets, pair_filter, join_hint
        )
        for keys, n_postings, pair_filter, join_hint in passes
        for in_batch in _slices("bucket", n_postings, batch_size)
    ]


def _join_side_columns(names: list[str]) -> list[dict[str, Column]]:
    """Map ``names`` to qualified columns for each of the join aliases ``one`` and ``other``."""
    return [
        {name: col(f"{side}.{name}") for name in names} for side in ("one", "other")
    ]


def _entry_id() -> Column:
    """Return a numeric ID for a form at a given shingle width."""
    return col("form").bitwiseXOR(col("width")).alias("entry")


def _find_hot_buckets(profiles: DataFrame, keys: list[Column]) -> DataFrame | None:
    """Return the buckets estimated to hold at least ``CROWD_LINES`` lines, or None if there are none.

    Sampling only affects which search strategy a bucket gets.
    """
    sample_interval = max(CROWD_LINES // 50, 1)
    sample = profiles.filter(pmod("form", lit(sample_interval)) == 0).select(
        explode(array(*keys)).alias("keys")
    )
    counts = sample.select(explode("keys").alias("bucket")).groupBy("bucket").count()
    hot_buckets = counts.filter(col("count") * sample_interval >= CROWD_LINES).select(
        "bucket"
    )
    hot_buckets, metrics = materialize_and_measure(
        hot_buckets, "crowded-buckets", buckets=F.count("*")
    )
    return (
        broadcast_if_small(hot_buckets, metrics["buckets"])
        if metrics["buckets"]
        else None
    )


def _members(
    postings: DataFrame, crowded: DataFrame | None, pair_filter: Column, join_hint: str
) -> DataFrame:
    """Keep ``postings`` that match another in their bucket on ``pair_filter``, and all in hot (``crowded``) buckets.

    Most lines share a bucket by random collision. The semi join stops at the first match, so near-duplicates are cheap.
    They share dozens of buckets, so filtered buckets are rekeyed by a hash of their members to merge identical ones.
    """
    regular_postings = (
        postings if crowded is None else lookup(postings, crowded, "bucket", "anti")
    )
    join_condition = (
        expr("one.bucket = other.bucket AND one.entry != other.entry") & pair_filter
    )
    members = regular_postings.alias("one").join(
        regular_postings.alias("other").hint(join_hint), join_condition, "semi"
    )
    members = members.select(
        bit_xor(xxhash64("entry")).over(Window.partitionBy("bucket")).alias("bucket"),
        "entry",
    )
    if crowded is not None:
        members = members.union(
            lookup(postings, crowded, "bucket", "semi").select("bucket", "entry")
        )
    return materialize(members, "line-buckets")


def _bucketed_lines(
    occurrences: DataFrame, profiles: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the first ``line``, the ``text`` and the number of ``copies`` for each form in ``members``.

    Each form's ``entries`` are sorted by ``width`` and hold the corresponding ``profile`` and ``buckets``.
    """
    buckets = (
        members.repartition("entry")
        .groupBy("entry")
        .agg(collect_set("bucket").alias("buckets"))
    )
    profile = struct(*_PROFILE_FIELDS).alias("profile")
    entries = (
        profiles.select("form", "width", _entry_id(), profile)
        .join(buckets, "entry")
        .groupBy("form")
    )
    entries = entries.agg(
        sort_array(collect_list(struct("width", "profile", "buckets"))).alias("entries")
    )
    entries, metrics = materialize_and_measure(
        entries, "line-entries", forms=F.count("*")
    )
    candidates = occurrences.join(
        broadcast_if_small(entries.select("form"), metrics["forms"]), "form", "semi"
    )
    texts = candidates.groupBy("form", "text").agg(
        F.min("line").alias("line"), F.count("*").alias("copies")
    )
    lines = materialize(texts.join(entries, "form"), "bucketed-lines")
    release(entries)
    return lines


def _slices(salt: str, load: int | None, room: int) -> list[_SliceFilter]:
    """Return filters that hash-partition a total size of ``load`` into batches averaging at most ``room``."""
    n_batches = math.ceil((load or 1) / room)

    def in_batch(batch_no: int, value: Column | str) -> Column:
        return pmod(xxhash64(value, xxhash64(lit(salt))), n_batches) == batch_no

    return [partial(in_batch, batch_no) for batch_no in range(n_batches)]


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _cluster_lines(
    lines: DataFrame, is_candidate: _PairPredicate, min_similarity: float, room: int
) -> DataFrame:
    """Return the first ``line`` of each matched form with the canonical line (``keeper``) of its connected component.

    A small subset of a component's edges is enough to connect it. A linear number of neighbor pairs connects nearly all
    of it, and then all candidate pairs across groups are compared. The result equals the components of the full graph.
    """

    def find_components(edges: DataFrame) -> DataFrame:
        return materialize(
            components_from_links(edges).selectExpr(
                "node AS line", "component AS keeper"
            ),
            "line-groups",
        )

    def entries_match(one: Column, other: Column) -> Column:
        return is_candidate(one["profile"], other["profile"]) & arrays_overlap(
            one["buckets"], other["buckets"]
        )

    is_similar = _are_forms_similar(col("one.text"), col("other.text"), min_similarity)
    should_compare = exists(
        "one.entries",
        lambda one: exists("other.entries", lambda other: entries_match(one, other)),
    )
    pairs = materialize(
        _neighbours(_build_postings(lines, "copies"), lines), "line-pairs"
    )
    shuffle_chars = lines.agg(
        2 * F.sum(col("entries")[0]["profile"]["length"] + _PROFILE_CHARS)
    ).first()[0]
    texts, edges = lines.select("line", struct("text", "entries")), []
    for in_batch in _slices("source", shuffle_chars, room):
        joined = pairs.join(texts.toDF("source", "one"), "source").filter(
            in_batch("source")
        )
        joined = joined.join(texts.toDF("target", "other"), "target")
        edges.append(
            materialize(
                joined.filter(when(should_compare, is_similar)).select(
                    "source", "target"
                ),
                "line-links",
            )
        )
    groups = find_components(_union_all(edges))
    release(pairs, *edges)

    unresolved, shuffle_chars = _find_unresolved_lines(lines, groups)
    edges = [
        _find_cross_group_edges(unresolved, in_batch, is_candidate, is_similar)
        for in_batch in _slices("tile", shuffle_chars, room)
    ]
    if not _union_all(edges).isEmpty():
        previous_groups = groups
        groups = find_components(
            _union_all(edges).union(groups.filter("line != keeper"))
        )
        release(previous_groups)
    release(unresolved, *edges)
    return groups


def _build_postings(lines: DataFrame, *columns: str) -> DataFrame:
    """Explode ``lines`` into one row per entry and ``bucket``, with the ``form`` and the entry index (``place``)."""
    entries = lines.select(
        "form", *columns, posexplode("entries.buckets").alias("place", "buckets")
    )
    return entries.select("form", *columns, "place", explode("buckets").alias("bucket"))


def _neighbours(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair each line (``source``) with at most two ``target`` lines from its buckets.

    Each bucket yields two candidates: its hub, the most frequent line and the likely original of the others, and one
    line sampled by hash. A line is paired with the most common hub across its buckets and with one of the sampled
    lines, also chosen by hash.
    """
    sample_key = xxhash64("bucket", "form")
    weight = col("copies") + col("form") / 2.0**64
    hubs = members.groupBy("bucket").agg(
        max_by("form", weight).alias("hub"), min_by("form", sample_key).alias("drawn")
    )
    hub, sampled = (nullif(col(name), col("form")) for name in ("hub", "drawn"))
    sample_key = when(sampled.isNotNull(), sample_key)
    votes = lookup(members, hubs, "bucket").groupBy("form", hub.alias("hub"))
    votes = votes.agg(
        F.count(hub).alias("offers"),
        min_by("drawn", sample_key).alias("drawn"),
        F.min(sample_key).alias("draw"),
    )
    targets = array(max_by("hub", "offers"), min_by("drawn", "draw"))
    selected = (
        votes.groupBy("form")
        .agg(targets.alias("partners"))
        .join(lines.select("form", "line"), "form")
    )
    pairs = selected.select(
        col("line").alias("source"), explode(array_compact("partners")).alias("form")
    )
    pairs = lookup(pairs, lines.selectExpr("form", "line AS target"), "form")
    pair_key = array(least("source", "target"), greatest("source", "target"))
    return (
        pairs.withColumn("pair", pair_key)
        .dropDuplicates(["pair"])
        .select("source", "target")
    )


def _find_unresolved_lines(
    lines: DataFrame, groups: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return the ``lines`` that share a bucket with another group, and the total size of their tiles in characters.

    Each line has its ``keeper``, a numeric ``group`` ID, and its memberships (``seats``) in those buckets. A membership
    holds the bucket's ``largest`` group and the number of chunks for the lines outside that group (``n_rows``) and for
    all of the bucket's lines (``n_columns``).
    """
    canonical_lines = lines.select("form", "line").join(groups, "line", "left")
    canonical_lines = canonical_lines.select(
        "form", coalesce("keeper", "line").alias("keeper")
    )
    canonical_lines = materialize(
        canonical_lines.withColumn("group", xxhash64("keeper")), "line-keepers"
    )
    lines = lines.join(canonical_lines, "form")
    members = _build_postings(lines, "group")
    buckets = members.groupBy("bucket", "group").count().groupBy("bucket")
    buckets = buckets.agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / PIECE_LINES).alias("n_rows"),
        ceil(F.sum("count") / PIECE_LINES).alias("n_columns"),
    )
    memberships = lookup(members, buckets.filter("n_rows > 0"), "bucket").groupBy(
        "form", "place"
    )
    memberships = memberships.agg(
        sort_array(collect_list(struct(*buckets.columns))).alias("seats")
    )
    entry_exprs = [
        "entries[place].profile AS profile",
        "get(entries, place + 1) AS wider",
    ]
    unresolved = lines.join(memberships, "form").selectExpr(
        "form", "keeper", "group", "text", "seats", *entry_exprs
    )
    n_tiles = expr(
        "aggregate(seats, 0L, (n, seat) -> n + seat.n_rows + if(seat.largest = group, 0, seat.n_columns))"
    )
    unresolved = unresolved.withColumn(
        "load", n_tiles * (col("profile.length") + _PROFILE_CHARS)
    )
    unresolved, metrics = materialize_and_measure(
        unresolved, "unsettled-lines", load=F.sum("load")
    )
    release(canonical_lines)
    return unresolved, metrics["load"]


def _find_cross_group_edges(
    unresolved: DataFrame,
    in_batch: _SliceFilter,
    is_candidate: _PairPredicate,
    is_similar: Column,
) -> DataFrame:
    """Return edges (``source``, ``target``) between the canonical lines of groups that match in this batch's tiles.

    A ``tile`` pairs a chunk of the lines outside a bucket's largest group with a chunk of all the bucket's lines. The
    largest group appears only on the right side of the join, so the cost of a bucket full of near-duplicates scales
    with the few lines outside that group. If both lines are outside it, the lower group ID must be on the left. Each
    pair is compared once: at its largest shingle width, in its lowest shared bucket.
    """
    earlier_buckets = expr(
        "slice(buckets, 1, int(array_position(buckets, bucket)) - 1) AS earlier"
    )
    tile_columns = [
        "keeper",
        "group",
        "largest",
        "text",
        "profile.*",
        "wider",
        earlier_buckets,
    ]

    def replicate_to_tiles(
        memberships: Column, chunk_count_col: str, row: Column, column: Column
    ) -> DataFrame:
        batch_memberships = F.filter(
            memberships, lambda m: (m["n_columns"] > 1) | in_batch(m["bucket"])
        )
        exploded = unresolved.withColumn("buckets", col("seats.bucket")).select(
            "*", inline(batch_memberships)
        )
        replicated = exploded.withColumn(
            "piece", explode(sequence(lit(0), col(chunk_count_col) - 1))
        )
        tile = col("bucket").bitwiseXOR(row * col("n_columns") + column)
        return replicated.filter(in_batch(tile)).select(
            tile.alias("tile"), *tile_columns
        )

    minority_memberships = F.filter("seats", lambda m: m["largest"] != col("group"))
    minority_lines = replicate_to_tiles(
        minority_memberships,
        "n_columns",
        pmod(xxhash64("form"), "n_rows"),
        col("piece"),
    )
    all_lines = replicate_to_tiles(
        col("seats"), "n_rows", col("piece"), pmod("form", "n_columns")
    )
    pairs = minority_lines.alias("one").join(
        all_lines.alias("other").hint("merge"), "tile"
    )
    is_ordered_pair = expr("other.group = one.largest OR one.group < other.group")
    paired_at_next_width = is_candidate(
        col("one.wider.profile"), col("other.wider.profile")
    )
    paired_at_next_width &= arrays_overlap("one.wider.buckets", "other.wider.buckets")
    paired_elsewhere = arrays_overlap("one.earlier", "other.earlier") | coalesce(
        paired_at_next_width, lit(False)
    )
    should_compare = (
        is_ordered_pair
        & is_candidate(*_join_side_columns(_PROFILE_FIELDS))
        & ~paired_elsewhere
    )
    edges = pairs.filter(when(should_compare, is_similar)).selectExpr(
        "one.keeper AS source", "other.keeper AS target"
    )
    return materialize(edges.distinct(), "group-links")


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
