"""A versioned table that supports batch upserts and deletes by key."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from classreel.sources.tables import union_all
from classreel.sources.versioned import Version, VersionedTable

SNAPSHOT_INTERVAL = 16


def is_delta(version: Version) -> bool:
    """Return whether a version is a delta (changed rows only) rather than a full snapshot."""
    return version.properties.get("is_change", False)


class KeyedTable:
    """A merge-on-read table that stores a delta per batch, with periodic full snapshots to limit read amplification.

    ``initial`` provides the table's contents before the first batch. Keys must not be null.
    """

    def __init__(
        self,
        table: VersionedTable,
        keys: Sequence[str],
        initial: DataFrame | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.versions = table
        self._keys = list(keys)
        self._initial = initial
        self._snapshot_every = snapshot_every

    def read(self, before: int | None = None) -> DataFrame | None:
        """Return the latest row per key, optionally prior to batch ``before``, or None if there is no data yet."""
        snapshot, deltas = self._initial, []
        for version in self.versions.history(before):
            df = version.read(self.versions.spark)
            if not is_delta(version):
                snapshot = df
                break
            deltas.append(df.withColumn("_batch", lit(version.number)))
        if not deltas:
            return snapshot
        changes = union_all(deltas)
        if len(deltas) > 1:
            latest_row = max_by(struct(changes.columns), "_batch").alias("row")
            changes = changes.groupBy(self._keys).agg(latest_row).select("row.*")
        return self._overlay(snapshot, changes.drop("_batch"))

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        removed: DataFrame | None = None,
        properties: dict[str, Any] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Upsert ``df`` and delete the keys in ``removed``. Retrying a batch supersedes its previous write."""
        if removed is not None:
            df = union_all(
                [df, removed.select(*self._keys, lit(True).alias("_is_removed"))]
            )
        if (batch_id + 1) % self._snapshot_every == 0:
            return self.replace(
                self._overlay(self.read(before=batch_id), df),
                batch_id,
                properties,
                verify,
            )
        properties = (properties or {}) | {"is_change": True}
        return self.versions.write(
            df, number=batch_id, properties=properties, verify=verify
        )

    def replace(
        self,
        df: DataFrame,
        batch_id: int,
        properties: dict[str, Any] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Like ``upsert``, but write ``df`` as a full snapshot that replaces the table's contents as of this batch."""
        properties = (properties or {}) | {"is_change": False}
        return self.versions.write(
            df, number=batch_id, properties=properties, verify=verify
        )

    def _overlay(self, snapshot: DataFrame | None, changes: DataFrame) -> DataFrame:
        upserts = changes
        if "_is_removed" in changes.columns:
            upserts = changes.filter("_is_removed IS NULL").drop("_is_removed")
        if snapshot is None:
            return upserts
        return union_all(
            [
                snapshot.join(changes, self._keys, "anti").select(snapshot.columns),
                upserts,
            ]
        )
