"""Jobs that read and validate the CSV exports before a catalog is built."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from classreel.operators import catalog, catalog_reports, duplicates
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.session import run_concurrently
from classreel.sources.csv_landing import land_files, read_landed, unusable_files
from classreel.sources.tables import Exports, union_all
from classreel.sources.workspace import scratch_folder

__all__ = [
    "csv_scan_talks",
    "csv_scan_details",
    "csv_scan_lists",
    "export_integrity_report",
    "talks_with_details_and_images",
    "broken_related_links",
    "duplicate_talks",
]


def csv_scan_talks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the talks export from CSV files that escape quotes by doubling them.

    Like the other scans, this stages the CSV content as temporary files, selects columns by header name and records
    files with missing columns in ``rejected_files``. Empty fields are read as null; values are not trimmed.
    """
    return scan_export_files(
        Inputs(spark, input_dir)["export_files"], Outputs(spark, output_dir), ["talks"]
    )["talks"]


def csv_scan_details(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the details export from CSV files and normalize whitespace in its multiline descriptions."""
    exports = scan_export_files(
        Inputs(spark, input_dir)["export_files"],
        Outputs(spark, output_dir),
        ["talk_details"],
    )
    return catalog.clean_description(exports["talk_details"])


def csv_scan_lists(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the image, tag and link exports, which escape quotes with a backslash, as ``dataset``, ``id``, ``item``."""
    datasets = ["talk_images", "talk_tags", "related_videos"]
    exports = scan_export_files(
        Inputs(spark, input_dir)["export_files"], Outputs(spark, output_dir), datasets
    )
    return union_all(
        df.select(lit(name), "*").toDF("dataset", "id", "item")
        for name, df in exports.items()
    )


def export_integrity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each export's null ids, duplicate rows, orphans, conflicting ids and missing talks.

    An orphan is a row whose id matches no talk. Run this before a build to see how much data the catalog will exclude.
    """
    return catalog_reports.check_export_integrity(
        Inputs(spark, input_dir, check_columns=True).exports
    )


def talks_with_details_and_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join talks, details and images without deduplicating, to show which ids fan out to multiple documents."""
    inputs = Inputs(spark, input_dir)
    return catalog_reports.talk_combinations(
        inputs["talks"], inputs["talk_details"], inputs["talk_images"]
    )


def broken_related_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the related-video links that are dropped, duplicated or self-referencing in the catalog.

    ``problem`` is the first match among ``unknown_source``, ``unknown_slug``, ``ambiguous_slug``,
    ``self_link`` and ``repeated``.
    """
    inputs = Inputs(spark, input_dir)
    return catalog_reports.find_broken_links(inputs["related_videos"], inputs["talks"])


def duplicate_talks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the ids of likely duplicate talks, matched on slug, url, or title and speakers."""
    return duplicates.find_duplicate_groups(Inputs(spark, input_dir)["talks"])


def scan_export_files(
    files_df: DataFrame,
    outputs: Outputs,
    datasets: Sequence[str] = Exports._fields,
    number: int | None = None,
) -> dict[str, DataFrame]:
    """Stage CSV content as temporary files and read each dataset. Invalid files are recorded in ``rejected_files``."""
    landing_dir = scratch_folder(outputs.spark, "landed")
    run_concurrently(
        outputs.spark,
        lambda: land_files(files_df, landing_dir, datasets),
        lambda: outputs["rejected_files"].write(
            unusable_files(files_df, datasets), number=number
        ),
    )
    return {name: read_landed(outputs.spark, landing_dir, name) for name in datasets}
