"""Versioned output tables with atomic replace and append, backed by plain files.

Each write goes to a new subdirectory, ``v<number>-<attempt>``, and is committed by creating a small manifest of the
same name next to it. A failed job leaves earlier versions readable, and a job can read the table it is about to
replace. Each table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classreel.sources.filesystem import FileSystem

_ENTRY = re.compile(r"(?P<folder>v(?P<number>\d{10})-(?P<attempt>\d{4}))(?P<suffix>.*)")
_MANIFEST = ".json"
_FORMAT_OPTIONS = {"json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX"}}


def scan_files(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    file_format: str,
    **options: Any,
) -> DataFrame:
    """Read files with an explicit schema. Missing fields are read as null; malformed records raise an error."""
    options |= _FORMAT_OPTIONS.get(file_format, {})
    return spark.read.load(
        paths, format=file_format, schema=schema, mode="FAILFAST", **options
    )


@dataclass(frozen=True)
class Version:
    """A committed table version. ``properties`` holds job-defined metadata, such as the last request applied."""

    number: int
    path: str
    file_format: str
    schema: StructType
    properties: dict[str, Any]

    def read(self, spark: SparkSession) -> DataFrame:
        quoted_columns = [
            "`" + name.replace("`", "``") + "`" for name in self.schema.names
        ]
        return scan_files(spark, self.path, self.schema, self.file_format).select(
            quoted_columns
        )


class VersionedTable:
    """A directory of numbered versions, read as snapshots with ``read`` or as log segments with ``read_all``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def history(self, before: int | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first."""
        for number, version_dir in reversed(self._finished().items()):
            if before is None or number < before:
                manifest = json.loads(self._files.read_text(version_dir + _MANIFEST))
                schema = StructType.fromJson(manifest["schema"])
                yield Version(
                    number,
                    version_dir,
                    manifest["format"],
                    schema,
                    manifest["properties"],
                )

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def next_number(self) -> int:
        return max(self._finished(), default=-1) + 1

    def version(self, number: int | None = None) -> Version:
        """Return the latest version, optionally as of ``number``. Raise ``FileNotFoundError`` if there is none."""
        version = next(self.history(None if number is None else number + 1), None)
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        return version

    def read(self, number: int | None = None) -> DataFrame:
        """Read the latest version, or the latest at or before ``number`` if given."""
        return self.version(number).read(self.spark)

    def read_all(self) -> DataFrame:
        """Read all versions as one DataFrame. Intended for unpartitioned tables where each write appends a segment."""
        latest = self.version()
        return scan_files(
            self.spark,
            list(self._finished().values()),
            latest.schema,
            latest.file_format,
        )

    def read_pieces(self, version_range: range, schema: StructType | str) -> DataFrame:
        """Read the Parquet versions in ``version_range``, if any, as one DataFrame without partition columns."""
        version_dirs = [
            version_dir
            for number, version_dir in self._finished().items()
            if number in version_range
        ]
        return scan_files(
            self.spark, version_dirs, schema, "parquet", recursiveFileLookup=True
        )

    def sibling(self, name: str) -> "VersionedTable":
        """Return the table called ``name`` in the same parent directory."""
        return VersionedTable(self.spark, f"{self.path.rpartition('/')[0]}/{name}")

    def write(
        self,
        rows: DataFrame,
        *,
        number: int | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        properties: dict[str, Any] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        options: dict[str, str] | None = None,
    ) -> DataFrame:
        """Write ``rows`` as a new version with the given writer ``options`` and return the written rows.

        Reusing a version ``number`` supersedes the earlier write, which makes batch retries idempotent.
        ``verify`` is called on the written rows before the commit and can abort it by raising an exception.
        """
        number = self.next_number() if number is None else number
        attempts = [
            int(entry["attempt"])
            for entry in self._entries()
            if int(entry["number"]) == number
        ]
        version_dir = f"{self.path}/v{number:010d}-{max(attempts, default=-1) + 1:04d}"
        options = _FORMAT_OPTIONS.get(file_format, {}) | (options or {})
        rows.write.save(
            version_dir,
            format=file_format,
            partitionBy=list(partition_by) or None,
            **options,
        )

        version = Version(
            number, version_dir, file_format, rows.schema, properties or {}
        )
        written_df = version.read(self.spark)
        if verify:
            verify(written_df)
        manifest = {
            "format": file_format,
            "properties": version.properties,
            "schema": rows.schema.jsonValue(),
        }
        self._files.publish_text(version_dir + _MANIFEST, json.dumps(manifest))
        return written_df

    def _entries(self) -> list[re.Match]:
        return [
            entry
            for name in self._files.names_in(self.path)
            if (entry := _ENTRY.fullmatch(name))
        ]

    def _finished(self) -> dict[int, str]:
        """Map each version number to the directory of its latest committed attempt, in ascending order."""
        manifests = (entry for entry in self._entries() if entry["suffix"] == _MANIFEST)
        return {
            int(entry["number"]): f"{self.path}/{entry['folder']}"
            for entry in manifests
        }
