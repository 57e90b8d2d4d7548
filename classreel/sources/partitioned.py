"""A versioned table, partitioned by a single column, that supports replacing individual partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from classreel.sources.tables import union_all
from classreel.sources.versioned import VersionedTable


class PartitionedTable:
    """A table whose versions record the partitions they replace. Partition values are non-empty strings, e.g. dates."""

    def __init__(self, table: VersionedTable, partition_column: str):
        self._versions = table
        self._column = partition_column

    def replace(
        self, df: DataFrame, partition_values: Sequence[str] | None = None
    ) -> DataFrame:
        """Replace the given partitions (all by default) with ``df`` and return the written rows."""
        # Rebalance so that small partitions are written as one file and large ones are split across several.
        rebalanced = df.hint("rebalance", self._column)
        return self._versions.write(
            rebalanced,
            partition_by=[self._column],
            properties={"replaces": partition_values},
        )

    def read(self) -> DataFrame:
        """Read the latest version of every partition. Filters on the partition column enable partition pruning."""
        dfs, superseded = [], set()
        for version in self._versions.history():
            partition_values = version.properties["replaces"]
            if partition_values is None or not superseded.issuperset(partition_values):
                dfs.append(
                    version.read(self._versions.spark).filter(
                        ~col(self._column).isin(superseded)
                    )
                )
            if partition_values is None:
                return union_all(dfs)
            superseded.update(partition_values)
        raise FileNotFoundError(
            f"{self._versions.path} holds no version with all partitions"
        )
