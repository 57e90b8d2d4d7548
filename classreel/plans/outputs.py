"""Job output tables and checkpointing for exactly-once request processing."""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from classreel.operators.requests import OK
from classreel.sources.versioned import VersionedTable
from classreel.sources.workspace import materialize, scratch_folder

# Request log table for each route.
REQUEST_LOGS = {
    "submit_rating": "rating_requests",
    "log_vote": "log_vote_requests",
    "replace_class": "classroom_requests",
    "assign_video": "classroom_requests",
    "assign_talk": "classroom_requests",
}


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed a new version of a table since this job read it."""


class Outputs:
    """Access by name to the versioned tables in an output directory. Defaults to a new temporary directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.folder = output_dir or scratch_folder(spark, "output")

    def __getitem__(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def section(self, name: str) -> "Outputs":
        """Return an ``Outputs`` for the named subdirectory."""
        return Outputs(self.spark, f"{self.folder}/{name}")


def committed_log(
    table: VersionedTable,
    name: str,
    schema: StructType | str,
    pieces: slice = slice(None),
) -> DataFrame:
    """Read the segments of log ``name`` committed by batches of ``table``, optionally sliced by ``pieces``."""
    latest = table.latest()
    segment_count = latest.properties.get("pieces", {}).get(name, 0) if latest else 0
    return table.sibling(name).read_pieces(range(segment_count)[pieces], schema)


class RequestBatch:
    """The ``requests`` on the given routes not yet applied to a stored table, from either a batch job or a stream.

    Each table version has a checkpoint of its processed requests and the committed segments of its sibling logs. The
    checkpoint is committed atomically with the data, so an interrupted run is safe to retry. A late request (one that
    arrives after a higher ``seq`` was applied) is applied on arrival. A batch with ``is_streaming`` set is a
    micro-batch and is never treated as a job's complete result.
    """

    def __init__(
        self,
        table: VersionedTable,
        write_requests: DataFrame,
        routes: Sequence[str],
        is_streaming: bool = False,
    ):
        self._table = table
        self._streamed = is_streaming
        self._routes = list(routes)
        self._log = REQUEST_LOGS.get(routes[0], "requests")
        self._sent = write_requests.filter(col("route").isin(self._routes))
        self.previous = table.latest()
        self.number = self.previous.number + 1 if self.previous else 0
        self.noted: dict[str, Any] = self.previous.properties if self.previous else {}
        self.pieces: dict[str, int] = dict(self.noted.get("pieces", {}))

    @property
    def requests(self) -> DataFrame:
        return self._waiting[0] if self.previous else self._sent

    @property
    def is_idle(self) -> bool:
        """Whether the table exists and no requests are pending."""
        return self.previous is not None and not self._waiting[1]

    @property
    def is_rerun(self) -> bool:
        """Whether the latest version is the complete result of this same job and no requests have arrived since."""
        return self.noted.get("routes") == self._routes and self.is_idle

    def file(self, validated_df: DataFrame, keep_bodies: bool = False) -> DataFrame:
        """Log validated requests, partitioned by ``outcome`` (accepted or rejected), and return the stored rows.

        Rejected requests always keep their body for debugging. Downstream steps read the stored rows, so each body is
        parsed only once.
        """
        is_accepted = col("status") == OK
        log_df = validated_df.withColumn(
            "outcome", when(is_accepted, "accepted").otherwise("rejected")
        )
        if not keep_bodies:
            log_df = log_df.withColumn("body", when(~is_accepted, col("body")))
        return self.append(self._log, log_df, partition_by=["outcome"])

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append a segment to a sibling log and return the stored rows. The segment is committed with the batch."""
        segment_number = self.pieces.get(name, 0)
        self.pieces[name] = segment_number + 1
        return self._table.sibling(name).write(
            df, number=segment_number, partition_by=partition_by
        )

    def commit(
        self,
        df: DataFrame,
        write_fn: Callable[..., DataFrame] | None = None,
        **properties: Any,
    ) -> DataFrame:
        """Write the batch's result as the table's next version, raising ``ConcurrentWriteError`` on a conflict."""

        def require_unchanged(_: DataFrame) -> None:
            if self._table.next_number() != self.number:
                raise ConcurrentWriteError(
                    f"{self._table.path} has changed since this job read it; run the job again"
                )

        last_seq = dict(self.noted.get("last_seq", {}))
        processed = dict(self.noted.get("taken", {}))
        for stats in self._waiting[1]:
            request_count, checksum = processed.get(stats.route, (0, 0))
            processed[stats.route] = [
                request_count + stats.requests,
                checksum ^ stats.checksum,
            ]
            last_seq[stats.route] = max(
                stats.last, last_seq.get(stats.route, stats.last)
            )
        routes = None if self._streamed else self._routes
        properties |= {
            "last_seq": last_seq,
            "taken": processed,
            "pieces": self.pieces,
            "routes": routes,
        }
        write_fn = write_fn or self._table.write
        return write_fn(
            df,
            number=self.number,
            properties=self.noted | properties,
            verify=require_unchanged,
        )

    @cached_property
    def _waiting(self) -> tuple[DataFrame, list[Row]]:
        """The pending requests and their per-route statistics.

        Requests above a route's ``seq`` high-water mark are pending. The rest are checked against the log only if
        their count and checksum do not match the checkpoint, so normally only their ``seq`` and route are read.
        """
        is_new = reduce(
            or_,
            (
                (col("route") == route) & self._is_beyond_mark(route)
                for route in self._routes
            ),
        )
        route_stats = _collect_route_stats(self._sent, is_new)
        processed = self.noted.get("taken", {})
        pending_df = self._sent.filter(is_new)
        new_stats = [row for row in route_stats if row.is_new]
        old_stats = [row for row in route_stats if not row.is_new]
        if all(
            [row.requests, row.checksum] == processed.get(row.route)
            for row in old_stats
        ):
            return pending_df, new_stats
        log_df = committed_log(self._table, self._log, "seq bigint").filter(
            col("seq") >= min(row.first for row in old_stats)
        )
        late_df = materialize(
            self._sent.filter(~is_new).join(log_df, "seq", "anti"), "late-requests"
        )
        return pending_df.unionByName(late_df), new_stats + _collect_route_stats(
            late_df, lit(False)
        )

    def _is_beyond_mark(self, route: str) -> Column:
        high_water_marks = self.noted.get("last_seq", {})
        return (
            col("seq") > high_water_marks[route]
            if route in high_water_marks
            else lit(True)
        )


def _collect_route_stats(requests_df: DataFrame, is_new: Column) -> list[Row]:
    agg_exprs = [
        "count(*) AS requests",
        "bit_xor(xxhash64(seq)) AS checksum",
        "min(seq) AS first",
        "max(seq) AS last",
    ]
    return (
        requests_df.groupBy("route", is_new.alias("is_new"))
        .agg(*map(expr, agg_exprs))
        .collect()
    )
