"""Bucket keys for finding near-duplicate lines, regardless of the distance between their word-level SimHashes.

A sketch stores one byte from each of 64 MinHashes (Broder, 1997) of a line's shingles (character n-grams). An edit
only changes the shingles that overlap it, so similar lines match in many bytes, and very likely in all four bytes of
at least one LSH band. Bands and shingle widths are tuned for an edit similarity of at least 0.8. Short lines have too
few shingles for LSH and use deletion neighborhoods, which guarantee that similar lines share a key.
"""

import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    bit_count,
    col,
    concat,
    encode,
    explode,
    expr,
    flatten,
    floor,
    lit,
    overlay,
    repeat,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

SHORT_LINE_CHARS = 14
NUM_MINHASHES = 64
# Sketches that differ in more bytes than this only collide in a band by chance.
MAX_MINHASH_MISMATCHES = 44
# Each band takes one byte from each quarter of the sketch, and any two bands share at most one byte.
BANDS = [
    [16 * n + (offset + n * step) % 16 for n in range(4)]
    for step in range(4)
    for offset in range(16)
]

# Shingle width starts at 2 and grows by 1 at each of these line lengths, so unrelated lines share few shingles.
_SHINGLE_WIDTH_THRESHOLDS = (20, 40, 80, 200, 800, 3_200, 12_800, 51_200, 204_800)
# A MinHash occupies the high bits of a long, starting at this bit.
_LOWEST_BIT = 36
# Each MinHash orders the shingles by its own bit range of their hashes, XORed with its own mask.
_XOR_MASKS = [random.Random(seed).getrandbits(28) for seed in range(NUM_MINHASHES)]
# Shingles per aggregation input row. A much larger batch would make the generated code too large to JIT-compile.
_RUN = 24
_LOW_NIBBLE_MASK = int("0f" * 8, 16)
# Each long packs eight sketch bytes.
SKETCH_FIELDS = [f"bytes{offset}" for offset in range(0, NUM_MINHASHES, 8)]
# Each long packs the low nibbles of sixteen sketch bytes.
NIBBLE_FIELDS = [f"halves{offset}" for offset in range(0, NUM_MINHASHES, 16)]


def allowed_edits(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between two similar lines, given the ``length`` of the longer one."""
    return floor(length * (1 - min_similarity) + 1e-9).cast("int")


def compute_sketches(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Compute MinHash sketches of the ``text`` of each ``form``.

    Returns ``form``, ``length``, ``width``, ``short`` (the text of a short line, otherwise null) and ``SKETCH_FIELDS``.
    Two lines are compared at the shingle width of the shorter one, so each form gets one row per width that a similar
    line of equal or shorter length can have.
    """
    length = col("length")
    widths = sequence(
        shingle_width(length - allowed_edits(length, min_similarity)),
        shingle_width(length),
    )
    padding = repeat(lit(" "), col("width") - 1)
    batches_df = texts.withColumn("length", F.length("text")).withColumn(
        "width", explode(widths)
    )
    # UTF-32 is fixed-width, so a shingle can be sliced by byte offset without scanning the preceding characters.
    batches_df = batches_df.withColumn(
        "coded", encode(concat(padding, "text", padding), "UTF-32")
    )
    batches_df = batches_df.selectExpr(
        "*", f"explode(sequence(0, int(length(coded) DIV 4) - width, {_RUN})) AS at"
    )

    def build_shingle_hash(n: int) -> str:
        start = f"4 * least(at + {n}, length + width - 2) + 1"
        return f"xxhash64(substring(coded, {start}, 4 * width)) AS hash{n}"

    def build_minhash(index: int) -> Column:
        # XOR before shifting so MinHashes share no subexpression: Spark's subexpression elimination would cost more
        # than it saves. The top bit is flipped again because it becomes the sign bit.
        xor_mask = f"shiftleft({_XOR_MASKS[index] ^ 1 << 27}L, {index % 37})"
        permuted_hashes = (
            f"shiftleft(hash{n} ^ {xor_mask}, {_LOWEST_BIT - index % 37})"
            for n in range(_RUN)
        )
        return expr(f"min(least({', '.join(permuted_hashes)})) AS min{index}")

    def pack_byte(index: int) -> str:
        bit_offset = 8 * (index % 8)
        shift_fn = "shiftleft" if bit_offset > _LOWEST_BIT else "shiftright"
        return f"({shift_fn}(min{index}, {abs(bit_offset - _LOWEST_BIT)}) & shiftleft(255L, {bit_offset}))"

    group_keys = ["form", "length", "width"]
    short_expr = f"if(length <= {SHORT_LINE_CHARS}, text, NULL) AS short"
    batches_df = batches_df.selectExpr(
        *group_keys, short_expr, *map(build_shingle_hash, range(_RUN))
    )
    minhashes_df = batches_df.groupBy(*group_keys, "short").agg(
        *map(build_minhash, range(NUM_MINHASHES))
    )
    field_exprs = (
        f"{' | '.join(map(pack_byte, range(8 * n, 8 * n + 8)))} AS {name}"
        for n, name in enumerate(SKETCH_FIELDS)
    )
    # Codegen gives a generator that reads every column its own method, keeping the aggregation small enough for the JIT.
    packed_expr = f"inline(array(struct(form AS key, length, width, short, {', '.join(field_exprs)})))"
    return minhashes_df.selectExpr("form", packed_expr).drop("key")


def pack_nibbles() -> list[Column]:
    """Pack the low nibbles of a ``compute_sketches`` row into ``NIBBLE_FIELDS`` columns."""
    field_groups = zip(NIBBLE_FIELDS, SKETCH_FIELDS[::2], SKETCH_FIELDS[1::2])
    return [
        expr(
            f"({even_field} & {_LOW_NIBBLE_MASK}L) | shiftleft({odd_field} & {_LOW_NIBBLE_MASK}L, 4) AS {name}"
        )
        for name, even_field, odd_field in field_groups
    ]


def shingle_width(length: Column) -> Column:
    """Return the shingle width, in characters, for a line of the given ``length``."""
    return sum(
        ((length >= threshold).cast("int") for threshold in _SHINGLE_WIDTH_THRESHOLDS),
        lit(2),
    )


def band_keys(bands: list[list[int]]) -> Column:
    """Return one LSH bucket key per band for a ``compute_sketches`` row."""

    def build_band_key(band: list[int]) -> str:
        band_bytes = (
            f"{SKETCH_FIELDS[index // 8]} & shiftleft(255L, {8 * (index % 8)})"
            for index in band
        )
        return f"xxhash64({BANDS.index(band)}, width, {', '.join(band_bytes)})"

    return expr(f"array({', '.join(map(build_band_key, bands))})")


def deletion_keys(text: Column, min_similarity: float) -> Column:
    """Hash every variant of ``text`` with up to ``allowed_edits`` deletions. Similar texts share at least one hash."""

    def delete_one_char(variant: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(variant) + 1),
            lambda pos: overlay(variant, lit(""), pos, 1),
        )

    def expand_variants(variants: Column, _: Column) -> Column:
        return array_distinct(flatten(transform(variants, delete_one_char)))

    edit_steps = array_repeat(lit(0), allowed_edits(F.length(text), min_similarity))
    return transform(
        aggregate(edit_steps, array(text), expand_variants),
        lambda variant: xxhash64(variant),
    )


def unequal_bytes(
    one: Column | dict[str, Column], other: Column | dict[str, Column]
) -> Column:
    """Count the bytes that differ between two sets of ``SKETCH_FIELDS``."""

    def count_nonzero_bytes(bits: Column) -> Column:
        # OR each byte's high nibble into its low nibble. Adding 15 then sets a single carry bit if it is nonzero.
        folded = bits.bitwiseOR(shiftright(bits, 4)).bitwiseAND(_LOW_NIBBLE_MASK)
        return bit_count((folded + _LOW_NIBBLE_MASK).bitwiseAND(~_LOW_NIBBLE_MASK))

    return sum(
        (
            count_nonzero_bytes(one[name].bitwiseXOR(other[name]))
            for name in SKETCH_FIELDS
        ),
        lit(0),
    )


def unequal_halves(one: dict[str, Column], other: dict[str, Column]) -> Column:
    """Count the nibbles that differ between two sets of ``NIBBLE_FIELDS``, a lower bound on ``unequal_bytes``."""

    def count_nonzero_nibbles(bits: Column) -> Column:
        folded = reduce(
            lambda acc, shift: acc.bitwiseOR(shiftright(bits, shift)), (1, 2, 3), bits
        )
        return bit_count(folded.bitwiseAND(int("1" * 16, 16)))

    return sum(
        (
            count_nonzero_nibbles(one[name].bitwiseXOR(other[name]))
            for name in NIBBLE_FIELDS
        ),
        lit(0),
    )
