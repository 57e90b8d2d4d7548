"""Jobs that build, update and profile the stored catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classreel.operators import catalog, catalog_reports, catalog_updates, vote_log
from classreel.plans.catalog_store import CatalogStore
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.sources.workspace import materialize

__all__ = [
    "catalog_build",
    "rated_catalog_build",
    "catalog_from_csv",
    "catalog_upsert",
    "catalog_refresh",
    "related_cards",
    "subject_year_profile",
    "approx_duration_quantiles",
    "speaker_profile",
]


def catalog_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Build and store one nested document per talk from the five loaded exports.

    Writes ``catalog``, the rejected rows (``set_aside``) and ``unmapped_tags`` to the output directory.
    """
    inputs = Inputs(spark, input_dir, check_columns=True)
    store = CatalogStore(inputs, Outputs(spark, output_dir))
    return store.replace(
        catalog.build_catalog(inputs.exports, store.taxonomy), file_format
    )


def rated_catalog_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = catalog.DEFAULT_SEED,
    csv_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Build and store the catalog with pseudorandom initial ratings determined only by the seed and talk id.

    Reads the CSV files in ``csv_dir`` if given, otherwise the loaded exports.
    """
    inputs = Inputs(spark, input_dir, check_columns=True)
    store = CatalogStore(inputs, Outputs(spark, output_dir))
    base = store.load_csv(csv_dir) if csv_dir else None
    documents = catalog.build_rated_catalog(store.records(base), store.taxonomy, seed)
    return store.replace(documents, file_format, base, seed=seed)


def catalog_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Build and store the catalog directly from the CSV files in ``csv_dir``, defaulting to ``export_files``."""
    inputs = Inputs(spark, input_dir, check_columns=True)
    store = CatalogStore(inputs, Outputs(spark, output_dir))
    base = store.load_csv(csv_dir)
    return store.replace(
        catalog.build_catalog(store.records(base), store.taxonomy), file_format, base
    )


def catalog_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Build documents from an incremental CSV export and upsert them by id into a new catalog version.

    An incoming document overwrites all stored fields except ratings; ``action`` records the outcome per document.
    Cards embedded in other documents remain stale until the next ``catalog_refresh``.
    """
    store = CatalogStore(
        Inputs(spark, input_dir, check_columns=True), Outputs(spark, output_dir)
    )
    update = store.begin_update(csv_dir)
    merged = catalog_updates.upsert_documents(
        update.stored, catalog.build_catalog(update.later, store.taxonomy)
    )
    merged = materialize(merged, "merged-documents")
    store.finish_update(update, merged.drop("action"), has_stale_cards=True)
    return merged.drop(*catalog.RATING_FIELDS)


def catalog_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Apply an incremental export to the stored catalog, refreshing embedded cards and preserving accumulated ratings.

    Only the exported talks and the talks that link to them are rebuilt; ``change_kind`` records what changed.
    """
    inputs = Inputs(spark, input_dir, check_columns=True)
    store = CatalogStore(inputs, Outputs(spark, output_dir))
    update = store.begin_update(csv_dir)
    rebuilt = catalog_updates.rebuild_affected_documents(
        update.stored, update.before, update.unsettled, store.taxonomy
    )
    stored, rebuilt = (
        catalog.attach_ratings(documents, inputs.ratings)
        for documents in (update.stored, rebuilt)
    )
    refreshed = materialize(
        catalog_updates.refresh_documents(stored, rebuilt), "refreshed-documents"
    )
    columns = ["_id", *catalog.DOCUMENT_FIELDS, *catalog.RATING_FIELDS]
    store.finish_update(update, refreshed.select(columns), has_stale_cards=False)
    return refreshed.select(*columns, "change_kind")


def related_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each related-video link to the display cards of all talk rows with the same slug.

    These are the cards embedded in the catalog. Duplicate links, slugs and images each fan out into additional rows.
    """
    inputs = Inputs(spark, input_dir)
    cards = catalog.build_talk_cards(inputs["talks"], inputs["talk_images"])
    return catalog.resolve_related(inputs["related_videos"], cards).select(
        col("id").alias("source_id"), "card.*"
    )


def subject_year_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report talk counts and total minutes per subject and publication year.

    Totals are labelled ``(all)`` and count each talk once. Only durations given as a number of seconds are summed.
    """
    return catalog_reports.subject_year_profile(
        Inputs(spark, input_dir).talks("subjects", "duration", "published_at")
    )


def approx_duration_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate talk duration quantiles per subject, for lesson planning.

    Each quantile is an observed duration in seconds, with a relative rank error of at most 1/2,000.
    """
    return catalog_reports.duration_quantiles(
        Inputs(spark, input_dir).talks("subjects", "duration")
    )


def speaker_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each speaker's talks, classroom usage and student ratings."""
    inputs = Inputs(spark, input_dir)
    totals = vote_log.vote_totals(vote_log.valid_votes(inputs.vote_log), "talk_id")
    return catalog_reports.speaker_profile(
        inputs.talks("speakers"), totals, inputs.classrooms
    )
