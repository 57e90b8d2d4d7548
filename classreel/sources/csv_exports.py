"""Readers for the five CSV exports and their three dialects."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from classreel.sources import schemas
from classreel.sources.tables import Exports, require_columns, union_all

# CSV header names for each export, in schema column order.
HEADERS = {
    "talks": ["id", "slug", "speakers", "title", "url"],
    "talk_details": ["id", "description", "duration", "publishedAt"],
    "talk_images": ["id", "url"],
    "talk_tags": ["id", "tag"],
    "related_videos": ["id", "slug"],
}
# Tables that can be supplied as CSV: the exports and the manually maintained taxonomy.
CSV_TABLES = (*HEADERS, "taxonomy")

# Spark fails on records with more fields than this, so set the limit well above what a malformed line would have.
_MAX_FIELDS = 1 << 20


def scan_csv(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Read CSV files with backslash-escaped quotes. All columns are strings, with names taken from the header.

    Mismatched headers raise an error, because Spark would otherwise silently misalign columns across files.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        recursiveFileLookup=True,
        maxColumns=_MAX_FIELDS,
    )
    return reader.csv(path, **options)


def scan_csv_quoted(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Read CSV files that escape quotes inside quoted fields by doubling them."""
    return scan_csv(spark, path, escape='"', charToEscapeQuoteEscaping='"', **options)


def scan_csv_multiline(
    spark: SparkSession, path: str | list[str], **options
) -> DataFrame:
    """Read CSV files with doubled quotes and multiline fields. Files are not splittable, so one task reads each."""
    return scan_csv_quoted(spark, path, multiLine=True, **options)


SCANNERS = {
    "talks": scan_csv_quoted,
    "talk_details": scan_csv_multiline,
    "talk_images": scan_csv,
    "talk_tags": scan_csv,
    "related_videos": scan_csv,
}


def read_export(
    spark: SparkSession, path: str | list[str], dataset: str, **options
) -> DataFrame:
    """Read an export from a file or directory using its CSV dialect, selecting columns by header name."""
    df = SCANNERS[dataset](spark, path, **options)
    require_columns(df, HEADERS[dataset], path if isinstance(path, str) else path[0])
    return df.select(HEADERS[dataset]).toDF(*schemas.EXPORTS[dataset].names)


def read_csv_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one of ``CSV_TABLES`` from the file or directory ``<input_dir>/<name>.csv``. Headers may vary by file."""
    path = f"{input_dir}/{name}.csv"
    schema = schemas.TABLES[name]

    def read_files(files: list[str]) -> DataFrame:
        if name in HEADERS:
            return read_export(spark, files, name)
        df = scan_csv_quoted(spark, files)
        require_columns(df, schema.names, files[0])
        return df.select(*(df[field.name].cast(field.dataType) for field in schema))

    return union_all(map(read_files, _files_by_header(spark, path)))


def read_csv_folder(spark: SparkSession, input_dir: str) -> Exports:
    """Read the five exports from their CSV files in ``input_dir``."""
    return Exports._make(
        read_csv_table(spark, input_dir, name) for name in Exports._fields
    )


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the files under ``path`` by header (the first non-blank line)."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    if len(lines.inputFiles()) < 2:
        return [[path]]
    first_block_lines = lines.filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    first_block_lines = first_block_lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("line_no")
    )
    headers = first_block_lines.groupBy("file_path").agg(
        min_by(xxhash64("value"), "line_no").alias("header")
    )
    file_groups = [
        row[1]
        for row in headers.groupBy("header").agg(collect_list("file_path")).collect()
    ]
    if len(file_groups) < 2:
        return [[path]]
    return [
        [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files]
        for files in file_groups
    ]
