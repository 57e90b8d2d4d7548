"""Stream sources, backlog replay and micro-batch handling."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lpad, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from classreel.operators.skew import with_range_number
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.sources import schemas
from classreel.sources.filesystem import FileSystem
from classreel.sources.tables import union_all
from classreel.sources.workspace import scratch_scope

MAX_BATCH_ROWS = 1_000_000_000
MAX_BATCH_BYTES = 100 << 30
# Number of arrival-order quantiles from which a backlog's batch boundaries are chosen.
_QUANTILES = 1_000

WriterFactory = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class Feed:
    """The input source of a streaming job.

    If ``arrivals_dir`` is set, Parquet files landing there are read in place, oldest first: every ``interval``
    (e.g. ``1 minute``) until the job is stopped, or, without an interval, until all available files are processed.
    Otherwise the input table is replayed as a backlog in about ``batches`` micro-batches, or more if it is very large.
    """

    batches: int = 3
    arrivals_dir: str | None = None
    interval: str | None = None

    def __post_init__(self) -> None:
        if self.batches < 1:
            raise ValueError(f"a backlog needs at least one batch, not {self.batches}")
        if self.interval and not self.arrivals_dir:
            raise ValueError(
                "a stream can keep running only on a folder of arriving files"
            )

    def run(
        self,
        inputs: Inputs,
        table_name: str,
        outputs: Outputs,
        writer_factory: WriterFactory,
        routes: Sequence[str] = (),
        in_order: bool = True,
    ) -> None:
        """Run the query built by ``writer_factory`` over ``table_name``, optionally filtered to the given ``routes``.

        Disable ``in_order`` for a faster backlog replay when the query does not depend on arrival order.
        """

        def filter_routes(rows: DataFrame) -> DataFrame:
            return rows.filter(col("route").isin(*routes)) if routes else rows

        if self.arrivals_dir:
            stream_df = _file_stream(
                outputs.spark,
                self.arrivals_dir,
                schemas.TABLES[table_name],
                MAX_BATCH_BYTES,
            )
            trigger = (
                {"processingTime": self.interval}
                if self.interval
                else {"availableNow": True}
            )
            writer_factory(filter_routes(stream_df)).trigger(
                **trigger
            ).start().awaitTermination()
        else:
            backlog = (
                inputs.vote_log if table_name == "vote_log" else inputs[table_name]
            )
            replay(
                filter_routes(backlog),
                schemas.ARRIVAL_ORDER[table_name],
                outputs,
                writer_factory,
                self.batches,
                in_order,
            )


def for_each_batch(
    stream_df: DataFrame, outputs: Outputs, handler: Callable[[DataFrame, int], Any]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to ``handler`` and checkpoints under ``outputs``.

    After a restart, the last batch may be replayed with the same ID. Scratch tables are deleted after each batch.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(outputs.spark):
            handler(rows, batch_id)

    return stream_df.writeStream.option(
        "checkpointLocation", f"{outputs.folder}/checkpoint"
    ).foreachBatch(process_batch)


def replay(
    rows: DataFrame,
    order: str,
    outputs: Outputs,
    writer_factory: WriterFactory,
    batches: int,
    in_order: bool = True,
) -> None:
    """Run the query built by ``writer_factory`` over unprocessed ``rows``, identified by the sequence column ``order``.

    A file source orders batches, but not files that arrive together. With ``in_order``, each chunk moved to the
    ``inbox`` is therefore fully processed before the next is moved. Otherwise a single query reads one chunk in
    equally sized batches. Afterwards only the sequence numbers are retained, in ``delivered``. They are matched
    individually rather than against a high-water mark, so late rows with lower numbers are still processed.
    """
    spark = outputs.spark
    inbox_dir = f"{outputs.folder}/inbox"
    staging_dir = f"{outputs.folder}/outbox-{uuid4().hex}"
    fs = FileSystem(spark, inbox_dir)
    delivered_table = outputs["delivered"]
    fs.make_folder(inbox_dir)

    @cache
    def get_writer(batch_bytes: int | None) -> DataStreamWriter:
        return writer_factory(
            _file_stream(spark, inbox_dir, rows.schema, batch_bytes)
        ).trigger(availableNow=True)

    def process_available_files(folder: str) -> None:
        batch_bytes = (
            None
            if in_order
            else min(math.ceil(fs.size(folder) / batches), MAX_BATCH_BYTES)
        )
        get_writer(batch_bytes).start().awaitTermination()

    def read_sequence_numbers(folders: list[str]) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(*folders).select(order)

    processed_keys = [delivered_table.read_all()] if delivered_table.latest() else []
    if leftover_dirs := [f"{inbox_dir}/{name}" for name in fs.names_in(inbox_dir)]:
        process_available_files(inbox_dir)
        processed_keys.append(read_sequence_numbers(leftover_dirs))
    if processed_keys:
        rows = rows.join(union_all(processed_keys), order, "anti")
    try:
        delivered_dirs, chunk_dirs = [], (
            _write_range_partitions if in_order else _write_unordered_files
        )(rows, order, f"{staging_dir}/rows", batches)
        if not chunk_dirs and not processed_keys:
            # Send one empty batch so that a new stream creates its tables.
            chunk_dirs = [f"{staging_dir}/empty"]
            rows.limit(0).write.parquet(chunk_dirs[0])
        for chunk_dir in chunk_dirs:
            delivered_dirs.append(f"{inbox_dir}/{uuid4().hex}")
            fs.rename(chunk_dir, delivered_dirs[-1])
            process_available_files(delivered_dirs[-1])
    finally:
        fs.remove_folder(staging_dir)
    if delivered_dirs:
        delivered_table.write(read_sequence_numbers(delivered_dirs))
    for folder in delivered_dirs:
        fs.remove_folder(folder)


def _file_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    # By default Spark ignores files over a week older than the newest one, such as files restored from an archive.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
    )
    return reader.schema(schema).parquet(folder)


def _write_unordered_files(
    rows: DataFrame, order: str, folder: str, batches: int
) -> list[str]:
    """Write ``rows`` without a shuffle as one chunk with enough files for all batches. Return ``[]`` for empty input."""
    return (
        [folder]
        if _write_partitions(
            rows.withColumn("part", pmod(xxhash64(order), lit(batches))), folder
        )
        else []
    )


def _write_range_partitions(
    rows: DataFrame, order: str, folder: str, batches: int
) -> list[str]:
    """Write ``rows`` in one pass as similarly sized range partitions of ``order`` and return their directories."""
    percentages = ", ".join(str(i / _QUANTILES) for i in range(_QUANTILES))
    row_count, quantiles = rows.selectExpr(
        "count(*)", f"percentile_approx({order}, array({percentages}))"
    ).first()
    if row_count == 0:
        return []
    batches = max(batches, math.ceil(row_count / MAX_BATCH_ROWS))
    boundaries = [quantiles[_QUANTILES * i // batches] for i in range(batches)]
    partitioned_df = with_range_number(rows, order, boundaries, "part").withColumn(
        "part", lpad("part", 10, "0")
    )
    return _write_partitions(partitioned_df, folder)


def _write_partitions(rows: DataFrame, folder: str) -> list[str]:
    rows.write.partitionBy("part").parquet(folder)
    names = FileSystem(rows.sparkSession, folder).names_in(folder)
    return [f"{folder}/{name}" for name in names if name.startswith("part=")]
