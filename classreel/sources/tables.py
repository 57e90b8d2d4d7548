"""Helpers for Parquet input tables and a container for the five exports."""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from classreel.sources import schemas


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Fail fast with ``MissingColumnsError`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required columns: {', '.join(missing)}"
        )


def read_table(
    spark: SparkSession, input_dir: str, name: str, check_columns: bool = False
) -> DataFrame:
    """Read the file or directory ``<input_dir>/<name>.parquet`` with its declared schema.

    With an explicit schema, Spark reads missing columns as null. Jobs that write output guard against this with
    ``check_columns``, at the cost of reading a file footer first.
    """
    path = f"{input_dir}/{name}.parquet"
    schema = schemas.TABLES[name]
    if check_columns:
        inferred_df = spark.read.parquet(path)
        if inferred_df.schema == schema:
            return inferred_df
        require_columns(inferred_df, schema.names, path)
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class Exports(NamedTuple):
    """The five exports used to build the catalog. Each has an ``id`` column, but none has a unique key."""

    talks: DataFrame
    talk_details: DataFrame
    talk_images: DataFrame
    talk_tags: DataFrame
    related_videos: DataFrame

    def items(self) -> Iterable[tuple[str, DataFrame]]:
        """Return a (name, DataFrame) pair for each export."""
        return self._asdict().items()

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``transform`` to every export."""
        return self._make(transform(df) for df in self)

    def union(self, other: Self) -> Self:
        """Union each export with the corresponding export in ``other``."""
        return self._make(left.unionByName(right) for left, right in zip(self, other))

    def stack(self) -> DataFrame:
        """Union all exports for storage in a single write, recording each export's name in a ``dataset`` column."""
        return union_all(
            df.select(lit(name).alias("dataset"), "*") for name, df in self.items()
        )

    @classmethod
    def unstack(cls, df: DataFrame) -> Self:
        """Split a DataFrame produced by ``stack`` back into individual exports."""
        return cls._make(
            df.filter(col("dataset") == name).select(schemas.EXPORTS[name].names)
            for name in cls._fields
        )
