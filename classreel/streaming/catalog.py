"""Incremental catalog ingestion from export files that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from classreel.operators.catalog import (
    assemble_documents,
    build_catalog,
    build_talk_cards,
    drop_placeholder_records,
)
from classreel.operators.skew import lookup
from classreel.plans.exports import scan_export_files
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.session import run_concurrently
from classreel.sources.bucketed import BucketedLog
from classreel.sources.keyed import KeyedTable
from classreel.sources.tables import Exports
from classreel.sources.workspace import materialize
from classreel.streaming.feed import Feed, for_each_batch

__all__ = ["stream_catalog_ingest"]


def stream_catalog_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Keep the nested catalog in sync with the CSV files received so far, regardless of arrival order."""
    inputs = Inputs(spark, input_dir, check_columns=True)
    outputs = Outputs(spark, output_dir).section("stream_catalog_ingest")
    feed.run(
        inputs,
        "export_files",
        outputs,
        lambda files: build_catalog_writer(files, inputs.taxonomy, outputs),
    )
    return live_catalog(outputs).read()


def build_catalog_writer(
    files: DataFrame, taxonomy: DataFrame, outputs: Outputs
) -> DataStreamWriter:
    """Return a writer that appends each micro-batch to ``export_records`` and rebuilds only the affected documents.

    Records are retained indefinitely, so a record that arrives before its talk, or a link that arrives before its
    target, takes effect once that talk arrives.
    """
    record_store = ReceivedRecords(outputs)
    catalog_table = live_catalog(outputs)

    def process_batch(batch_files: DataFrame, batch_id: int) -> None:
        new_records = materialize(
            Exports(**scan_export_files(batch_files, outputs, number=batch_id)).stack(),
            "records",
        )
        record_store.add(new_records, batch_id)
        updated_docs = (
            record_store.rebuild(new_records, taxonomy)
            if batch_id
            else build_catalog(Exports.unstack(new_records), taxonomy)
        )
        catalog_table.upsert(updated_docs, batch_id)

    return for_each_batch(files, outputs, process_batch)


class ReceivedRecords:
    """Ingested records bucketed by id, with talks and links also bucketed by slug, so each batch can prune its reads."""

    def __init__(self, outputs: Outputs):
        self._spark = outputs.spark
        self._by_id = BucketedLog(outputs["export_records"], "id")
        self._by_slug = BucketedLog(outputs["records_by_slug"], "slug")

    def add(self, new_records: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of stacked records."""
        run_concurrently(
            self._spark,
            lambda: self._by_id.append(new_records, batch_id),
            lambda: self._by_slug.append(
                new_records.filter("slug IS NOT NULL"), batch_id
            ),
        )

    def rebuild(self, new_records: DataFrame, taxonomy: DataFrame) -> DataFrame:
        """Rebuild the documents for talks that have new records or link to a changed card."""
        new_exports = Exports.unstack(new_records)
        changed_talks = new_exports.talks.union(
            Exports.unstack(
                _read_matching_records(self._by_id, new_exports.talk_images)
            ).talks
        )
        inbound_links = Exports.unstack(
            _read_matching_records(self._by_slug, changed_talks)
        ).related_videos
        affected_records = _read_matching_records(
            self._by_id, new_records.select("id").union(inbound_links.select("id"))
        )
        exports = Exports.unstack(materialize(affected_records, "affected-records"))
        link_targets = materialize(
            Exports.unstack(
                _read_matching_records(self._by_slug, exports.related_videos)
            ).talks,
            "link-targets",
        )
        cards = build_talk_cards(
            link_targets,
            Exports.unstack(
                _read_matching_records(self._by_id, link_targets)
            ).talk_images,
        )
        return assemble_documents(drop_placeholder_records(exports), cards, taxonomy)


def live_catalog(outputs: Outputs) -> KeyedTable:
    """Return the document table maintained by ``build_catalog_writer``."""
    return KeyedTable(outputs["live_catalog"], ["_id"])


def _read_matching_records(log: BucketedLog, keys_df: DataFrame) -> DataFrame:
    distinct_keys = keys_df.select(log.key).distinct()
    return lookup(log.buckets_of(distinct_keys), distinct_keys, log.key, "semi")
