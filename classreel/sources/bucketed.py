"""An append-only, hash-bucketed table that supports key lookups without a full scan."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from classreel.sources.filesystem import FileSystem
from classreel.sources.tables import union_all
from classreel.sources.versioned import Version, VersionedTable, scan_files

BUCKET_ROWS = 200_000
MAX_BUCKETS = 1 << 16
# Once this many segments exist, recent ones are compacted into the new segment unless they are much larger than it.
MAX_PIECES = 8


class BucketedLog:
    """A log with one segment per batch, partitioned by hash bucket of ``key``. Larger segments have more buckets."""

    def __init__(self, table: VersionedTable, key: str):
        self._versions = table
        self.key = key

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, evaluating ``rows`` twice. Retrying a batch supersedes its previous write."""
        segments = self._pieces(before=batch_id)
        n_rows = rows.count()
        first_batch_id = batch_id
        for segment in segments if len(segments) >= MAX_PIECES else []:
            if segment.properties["rows"] > 2 * n_rows:
                break
            rows = union_all([rows, segment.read(self._versions.spark).drop("bucket")])
            n_rows = n_rows + segment.properties["rows"]
            first_batch_id = segment.properties["first"]

        n_buckets = min(
            1 << math.ceil(math.log2(max(n_rows / BUCKET_ROWS, 1))), MAX_BUCKETS
        )
        rows = rows.withColumn("bucket", self._bucket(n_buckets))
        if n_buckets > 1:
            rows = rows.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", rows.columns[0], self.key
            )
        properties = {"rows": n_rows, "first": first_batch_id, "buckets": n_buckets}
        self._versions.write(
            rows, number=batch_id, partition_by=["bucket"], properties=properties
        )

    def buckets_of(self, lookup_keys: DataFrame) -> DataFrame:
        """Read all rows from buckets that may contain a key in ``lookup_keys``. All other buckets are pruned."""
        spark = self._versions.spark
        segments = self._pieces()
        max_bucket_count = max(segment.properties["buckets"] for segment in segments)
        bucket_paths = []
        bucket_ids = (
            [
                row[0]
                for row in lookup_keys.select(self._bucket(max_bucket_count))
                .distinct()
                .collect()
            ]
            if max_bucket_count > 1
            else [0]
        )
        for segment in segments:
            candidate_dirs = {
                f"bucket={bucket_id % segment.properties['buckets']}"
                for bucket_id in bucket_ids
            }
            existing_dirs = candidate_dirs.intersection(
                FileSystem(spark, segment.path).names_in(segment.path)
            )
            bucket_paths += [f"{segment.path}/{name}" for name in sorted(existing_dirs)]
        return scan_files(spark, bucket_paths, segments[0].schema[:-1], "parquet")

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(n_buckets))

    def _pieces(self, before: int | None = None) -> list[Version]:
        """Return the segments that have not been compacted into a later one, newest first."""
        segments = []
        while segment := next(self._versions.history(before), None):
            segments.append(segment)
            before = segment.properties["first"]
        return segments
