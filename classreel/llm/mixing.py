"""Mix corpus sources by target weight into shards of fixed-length blocks. Runs entirely in the JVM.

1. The documents of each source are concatenated in a seeded order and split into blocks of words.
2. Each shard's slots are randomly allocated to sources. The allocation is multinomial conditioned on the source totals
   (sampling without replacement), so individual shards vary while the overall mix meets every target word count.
3. A source's n-th slot gets the n-th block in its pseudorandom permutation, with a new permutation per epoch.
   No block repeats until all have been used.
4. Slots are joined to blocks by index.

Words are delimited by ASCII whitespace. Only the last step shuffles text, and no step sends a whole source to one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from classreel.llm.corpus import (
    document_key,
    align_key_type,
    keyed_texts,
    let,
    text_or_empty,
)
from classreel.operators.skew import lookup, spread
from classreel.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_ROUNDS = 32
_TICKETS_PER_ROW = 1024


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: the ``share`` of all words to sample, the ``max_epochs`` per source, and block and shard sizes."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "share must not be negative, and epochs, blocks and shards must be at least 1"
            )


class Mix:
    """A weighted mix of ``docs`` by ``source``, where ``weights`` is a table of ``source`` and ``weight``.

    A source's target is its weighted share of the word budget. Targets are capped at ``max_epochs`` times the source's
    size, and the excess is redistributed to the other sources by weight. A null source is treated like any other.
    Sources without a positive weight contribute nothing, and multiple weights for one source are summed. Null and empty
    texts have no words, and duplicate rows count as separate documents. The mix is deterministic for the same rows and
    seed.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
    ):
        self._docs, self._recipe = docs, config
        word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
        rows = docs.select(
            document_key().alias("doc"),
            _source_key().alias("source"),
            word_count.alias("size"),
        )
        rows = materialize(
            rows.withColumn("row_no", monotonically_increasing_id()), "document-sizes"
        )
        order_by = ["source", xxhash64(lit(config.seed), "doc"), "row_no"]
        rows = materialize(
            with_offsets(rows, order_by, col("size"), "offset")[0], "packed-documents"
        )

        sources = rows.groupBy("source").agg(
            F.min("offset").alias("origin"), F.sum("size").alias("source_size")
        )
        weights = weights.groupBy(_source_key().alias("source")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = sources.join(weights, "source", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
        self._sources = _with_targets(materialize(sources, "sources"), config)
        self._rows = lookup(rows, self._sources, "source").withColumn(
            "offset", col("offset") - col("origin")
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words sampled (``taken``) and ``source`` per row."""
        sampled_counts = (
            self.placements().groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        )
        rows = self._rows.join(sampled_counts, "row_no", "left").fillna({"taken": 0})
        return rows.select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            col("source.name").alias("source"),
        )

    def placements(self) -> DataFrame:
        """Map document spans (``doc``, ``first_word``, ``n_words``) to a ``slot`` and a word offset in it (``at``)."""
        block_size = self._recipe.block_words
        block_index = expr(
            f"explode(sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size}))"
        )
        spans = (
            self._rows.filter("size > 0")
            .withColumn("block", block_index)
            .join(self.slots(), ["source", "block"])
        )
        block_start = col("block") * block_size
        start = greatest("offset", block_start)
        end = least(col("offset") + col("size"), block_start + col("block_words"))
        return spans.filter(start < end).select(
            *("shard", "slot", "source", "epoch", "doc", "row_no"),
            (start - col("offset")).cast("int").alias("first_word"),
            (end - start).cast("int").alias("n_words"),
            (start - block_start).alias("at"),
        )

    def slots(self) -> DataFrame:
        """Return each ``slot`` of each ``shard`` with its ``source``, ``epoch``, ``block`` and ``block_words``.

        Only a source's last block, which ends each epoch, and the block that reaches its target can be partial.
        """
        block_size = self._recipe.block_words
        seed = lit(self._recipe.seed)
        sources = self._sources.filter("goal > 0").selectExpr(
            "source",
            "source_size",
            "goal",
            f"(source_size + {block_size - 1}) DIV {block_size} AS n_blocks",
        )
        n_slots = expr(
            f"goal DIV source_size * n_blocks + (goal % source_size + {block_size - 1}) DIV {block_size}"
        )
        assignments = lookup(
            _assign_shard_slots(
                sources.select("source", n_slots.alias("n_slots")), self._recipe
            ),
            sources,
            "source",
        )
        assignments = assignments.selectExpr(
            "*", "draw DIV n_blocks AS epoch", "draw % n_blocks AS turn"
        )

        position = col("turn")
        n_full_blocks = expr(f"source_size DIV {block_size}")
        permuted_index = permute_index(
            position, n_full_blocks, xxhash64(seed, "source", "epoch")
        )
        remaining_words = (
            least("source_size", col("goal") - col("epoch") * col("source_size"))
            - position * block_size
        )
        return assignments.select(
            *("shard", "slot", "source", "epoch"),
            when(position < n_full_blocks, permuted_index)
            .otherwise(position)
            .alias("block"),
            least(remaining_words, lit(block_size)).alias("block_words"),
        )

    def blocks(self) -> DataFrame:
        """Return the mixed blocks: ``shard``, ``slot``, ``source``, ``epoch``, ``n_words``, ``doc_ids`` and ``text``.

        ``text`` has one line for each of ``doc_ids``, with that document's words in the block joined by spaces.
        """
        span_struct = struct("shard", "slot", "epoch", "at", "first_word", "n_words")
        doc_spans = (
            self.placements()
            .groupBy("doc", "row_no", "source")
            .agg(collect_list(span_struct).alias("cuts"))
        )

        def extract_passages(words: Column) -> Column:
            def with_passage(span: Column) -> Column:
                span_words = F.slice(words, span["first_word"] + 1, span["n_words"])
                return span.withField("passage", array_join(span_words, " "))

            return transform("cuts", with_passage)

        doc_spans = materialize(doc_spans, "cuts")
        texts = (
            align_key_type(keyed_texts(self._docs), doc_spans)
            .dropDuplicates(["doc"])
            .join(doc_spans, "doc")
        )
        words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
        passages = texts.select(
            "doc.doc_id",
            col("source.name").alias("source"),
            inline(let(words, extract_passages)),
        )
        sorted_passages = sort_array(collect_list(struct("at", "doc_id", "passage")))
        # A block's passages are scattered across the corpus, so map-side aggregation would not reduce the shuffle.
        return (
            passages.repartition("shard", "slot")
            .groupBy("shard", "slot", "source", "epoch")
            .agg(
                F.sum("n_words").alias("n_words"),
                sorted_passages["doc_id"].alias("doc_ids"),
                array_join(sorted_passages["passage"], "\n").alias("text"),
            )
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, with sources sorted by code point, nulls last."""
    sources = materialize(
        docs.select(_source_key().alias("source")).distinct(), "source-names"
    )
    ranked, _ = with_offsets(sources, ["source"], lit(1), "rank")
    weight = lit([float(value) for value in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select(col("source.name").alias("source"), weight.alias("weight"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size and needs no lookup table.
    """

    def apply_round(position: Column, round_key: Column) -> Column:
        def maybe_swap(partner: Column) -> Column:
            return when(
                xxhash64(round_key, greatest(position, partner)) < 0, partner
            ).otherwise(position)

        return let(pmod(pmod(round_key, size) - position, size), maybe_swap)

    round_keys = let(
        key,
        lambda bound_key: transform(
            lit(list(range(_SHUFFLE_ROUNDS))), lambda n: xxhash64(bound_key, n)
        ),
    )
    return aggregate(round_keys, index.cast("long"), apply_round)


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of ``amount``, ordered by ``order_by``, and return the result with the grand total.

    Each range partition is summed independently and offset by the total of the preceding partitions, so only one value
    per partition is collected.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id()),
        "ranges",
    )
    sums = dict(partitioned.groupBy("range_no").agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (sums.get(range_no, 0) for range_no in range(max(sums, default=0) + 1)),
            initial=0,
        )
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    base_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    return (
        partitioned.withColumn(
            output_col, base_offset + F.sum(amount).over(window) - amount
        ).drop("range_no"),
        offsets[-1],
    )


def _source_key() -> Column:
    """Return a non-null key for the source that sorts the null source last."""
    return struct(
        isnull("source").alias("unnamed"), col("source").cast("string").alias("name")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count and its rounded value, ``goal``.

    Uses water-filling: the words per unit of weight increase as sources reach their cap, until no more are capped.
    """
    cap = col("source_size") * config.max_epochs
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        prev_n_capped = n_capped
        words_per_weight = (total_words * config.share - capped_words) / uncapped_weight
    target = least(col("weight") * words_per_weight, cap.cast("double"))
    return sources.withColumns({"target": target, "goal": F.round(target).cast("long")})


def _assign_shard_slots(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Distribute each source's ``n_slots`` across shards.

    Returns ``source``, ``shard``, ``slot`` and the slot's zero-based index within its source (``draw``).
    """
    quotas, n_slots = with_offsets(quotas, ["source"], col("n_slots"), "first")
    chunks = quotas.selectExpr(
        "*", f"explode(sequence(0L, n_slots - 1, {_TICKETS_PER_ROW})) AS run"
    )
    slot_id = expr(
        f"explode(sequence(first + run, first + least(run + {_TICKETS_PER_ROW}, n_slots) - 1))"
    )
    slot_ids = spread(chunks, "source", "run").select(
        "source", "first", slot_id.alias("ticket")
    )
    permuted = slot_ids.withColumn(
        "place", permute_index(col("ticket"), lit(max(n_slots, 1)), lit(config.seed))
    )

    shard = expr(f"place DIV {config.shard_blocks} AS shard")
    slots = sort_array(collect_list(col("place") % config.shard_blocks))
    shard_slots = materialize(
        permuted.groupBy("source", "first", shard).agg(slots.alias("slots")),
        "shard-counts",
    )
    shard_slots, _ = with_offsets(
        shard_slots, ["source", "shard"], F.size("slots"), "before"
    )
    exploded = shard_slots.select("*", posexplode("slots").alias("nth", "slot"))
    return exploded.selectExpr(
        "source", "shard", "slot", "before - first + nth AS draw"
    )
