"""Corpus-wide counts of hashed keys, joined back to their source texts.

With one row per key, operators that count at every word would shuffle several times the size of the corpus. Instead,
texts are partitioned into chunks of bounded size and each chunk pre-aggregates its keys. The counts are shuffled as
sorted, compressed columns to the count table partition for their hash range, and totals are returned in the same
order. No position or document id is shuffled, nothing is broadcast, and even a hot key takes one entry per chunk.

Chunk assignment depends on row contents and keys are sorted, so task retries are deterministic.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from classreel.sources.workspace import materialize

CHUNK_BYTES = 5 << 20
# Maximum fan-in and fan-out per task. With more chunks than this, counts are aggregated over several hops.
MAX_FAN = 512

BLOCKS_SCHEMA = "part long, sender long, keys binary, counts binary"
TOTALS_SCHEMA = "part long, sender long, totals binary"


@dataclass(frozen=True)
class KeyCounts:
    """Sorted distinct ``keys``, their ``counts``, and the index of each input key in ``keys`` (``places``).

    Keys are uniformly distributed hashes, stored as a uint64 array with one row per 64 bits and one column per key.
    """

    keys: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray | None = None) -> Self:
        """Count occurrences of ``keys``, optionally weighted by ``weights``."""
        order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
        sorted_keys = keys.take(order, axis=1)
        is_new = np.ones(len(order), bool)
        is_new[1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
        inverse_indices = np.empty(len(order), np.int32)
        inverse_indices[order] = np.cumsum(is_new, dtype=np.int32) - 1
        return cls(
            sorted_keys.compress(is_new, axis=1),
            np.bincount(inverse_indices, weights).astype(np.int64),
            inverse_indices,
        )

    def joined(self, totals: pa.Table) -> np.ndarray:
        """Look up each input key's corpus-wide count in the ``totals`` returned for this instance's blocks."""
        block_totals = [
            _unpack(block) for block in totals.sort_by("sender")["totals"].to_pylist()
        ]
        key_totals = np.concatenate([np.empty(0, np.uint64), *block_totals]).view(
            np.int64
        )
        if len(key_totals) != len(self.counts):
            raise RuntimeError(
                "the documents changed between two passes; store them before counting"
            )
        return key_totals[self.places]


@dataclass(frozen=True)
class CountTable:
    """The layout of a count table with ``fan ** hops`` hash partitions and the same number of input chunks.

    Chunk and partition ids have ``hops`` digits in base ``fan``. Each hop sets one digit of a block's destination from
    its keys and merges blocks with the same destination, so blocks stay large regardless of the number of chunks.
    """

    fan: int
    hops: int

    @classmethod
    def with_at_least(cls, min_partitions: int) -> Self:
        hops = 1
        while MAX_FAN**hops < min_partitions:
            hops += 1
        return cls(math.ceil(min_partitions ** (1 / hops)), hops)

    @property
    def n_parts(self) -> int:
        return self.fan**self.hops

    def blocks(self, sender: int, key_counts: KeyCounts, hop: int = 1) -> pa.Table:
        """Partition ``key_counts`` by hash range into ``BLOCKS_SCHEMA`` rows."""
        stride = self.fan ** (self.hops - hop)
        shift = np.uint64(32)
        partition_ids = (
            (key_counts.keys[0] >> shift) * np.uint64(self.n_parts) >> shift
        ).view(np.int64)
        first_partition = sender - sender % (stride * self.fan)
        split_points = np.searchsorted(
            partition_ids, first_partition + stride * np.arange(self.fan + 1)
        )
        nonempty_ranges = [
            (digit, slice(*bounds))
            for digit, bounds in enumerate(pairwise(split_points))
            if bounds[0] < bounds[1]
        ]
        return _build_block_table(
            [
                first_partition + digit * stride + sender % stride
                for digit, _ in nonempty_ranges
            ],
            sender,
            keys=[
                _pack(np.diff(key_counts.keys[:, key_range], prepend=np.uint64(0)))
                for _, key_range in nonempty_ranges
            ],
            counts=[
                _pack(key_counts.counts[key_range]) for _, key_range in nonempty_ranges
            ],
        )

    def totals(self, blocks: DataFrame, hop: int = 1) -> DataFrame:
        """Sum ``blocks`` across chunks and return one ``TOTALS_SCHEMA`` row per block, with its chunk as ``part``."""

        def merge_and_forward(key: tuple, incoming: pa.Table) -> pa.Table:
            return self.blocks(key[0].as_py(), _merge_blocks(incoming)[0], hop + 1)

        def compute_totals(
            key: tuple, incoming: pa.Table, next_hop_totals: pa.Table | None
        ) -> pa.Table:
            key_counts, lengths = _merge_blocks(incoming)
            totals = (
                key_counts.counts[key_counts.places]
                if next_hop_totals is None
                else key_counts.joined(next_hop_totals)
            )
            packed_totals = [
                _pack(block_totals)
                for block_totals in np.split(totals, np.cumsum(lengths)[:-1])
            ]
            return _build_block_table(
                incoming["sender"].to_pylist(), key[0].as_py(), totals=packed_totals
            )

        partitions = blocks.groupBy("part")
        if hop == self.hops:
            return partitions.applyInArrow(
                lambda key, incoming: compute_totals(key, incoming, None), TOTALS_SCHEMA
            )
        next_hop_totals = self.totals(
            partitions.applyInArrow(merge_and_forward, BLOCKS_SCHEMA), hop + 1
        )
        return partitions.cogroup(next_hop_totals.groupBy("part")).applyInArrow(
            compute_totals, TOTALS_SCHEMA
        )


def assign_chunks(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, CountTable]:
    """Assign (``doc_id``, ``text``) rows to chunks (``part``) of about ``chunk_bytes`` and size a count table."""
    hash_groups = texts.groupBy(xxhash64("doc_id", "text")).agg(
        F.sum(octet_length("text") + 64).alias("bytes"), count("*").alias("rows")
    )
    total_bytes, max_duplicate_bytes = hash_groups.agg(
        F.sum("bytes"), F.max(when(col("rows") > 1, col("bytes")))
    ).first()
    partition_hash = xxhash64("doc_id", "text")
    if (max_duplicate_bytes or 0) > chunk_bytes:
        # A content hash cannot separate exact duplicates. Use row ids, materialized to keep them stable across passes.
        texts = materialize(
            texts.withColumn("row_no", monotonically_increasing_id()), "numbered-texts"
        )
        partition_hash = xxhash64("row_no")
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    count_table = CountTable.with_at_least(
        max(math.ceil((total_bytes or 0) / chunk_bytes), parallelism)
    )
    return (
        texts.withColumn("part", pmod(partition_hash, lit(count_table.n_parts))),
        count_table,
    )


def _merge_blocks(blocks: pa.Table) -> tuple[KeyCounts, list[int]]:
    """Return the merged key counts of ``blocks`` and the number of keys in each block."""
    counts = [_unpack(block) for block in blocks["counts"].to_pylist()]
    lengths = [len(block_counts) for block_counts in counts]
    keys = [
        _unpack(block).reshape(-1, n).cumsum(axis=1)
        for block, n in zip(blocks["keys"].to_pylist(), lengths)
    ]
    return KeyCounts.of(np.hstack(keys), np.concatenate(counts)), lengths


def _build_block_table(
    partition_ids: list[int], sender: int, **columns: list[bytes]
) -> pa.Table:
    routing_columns = {
        "part": pa.array(partition_ids, pa.int64()),
        "sender": pa.array([sender] * len(partition_ids), pa.int64()),
    }
    return pa.table(
        routing_columns
        | {name: pa.array(blocks, pa.binary()) for name, blocks in columns.items()}
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers. Each byte plane is encoded separately, so leading zeros take almost no space."""
    byte_planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(byte_planes.size)
    compressed = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join([*compressed, stream.flush()])


def _unpack(block: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(block), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.uint64)
        .ravel()
    )
