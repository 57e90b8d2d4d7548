"""Jobs that refresh the stored catalog and ratings, then publish the datasets the app reads."""

from pyspark.sql import DataFrame, SparkSession

from classreel.operators import catalog
from classreel.operators.watch_next import LIST_LENGTH
from classreel.plans.catalog_store import CatalogStore
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs
from classreel.plans.ratings import store_ratings
from classreel.plans.recommendations import store_recommendations
from classreel.sources.documents import Sink, write_documents

__all__ = ["catalog_documents_export", "watch_next_from_catalog"]


def catalog_documents_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sink: Sink = Sink(),
) -> DataFrame:
    """Apply pending rating requests and export the catalog with its current ratings for a document database.

    ``catalog_documents`` is written as JSON Lines with the app's field names, omitting null fields. After the write
    and key validation, the documents are also sent to ``sink``.
    """
    outputs = Outputs(spark, output_dir)
    inputs = _refresh_inputs(input_dir, outputs)
    documents_df = catalog.attach_ratings(
        inputs.catalog.select("_id", *catalog.DOCUMENT_FIELDS), inputs.ratings
    )
    documents_df = documents_df.withColumnRenamed("published_at", "publishedAt")
    stored_df = write_documents(documents_df, outputs["catalog_documents"], "json")
    sink.send(stored_df)
    return stored_df


def watch_next_from_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Apply pending rating requests and rank each stored document's related talks using the updated ratings."""
    outputs = Outputs(spark, output_dir)
    return store_recommendations(
        _refresh_inputs(input_dir, outputs), outputs, list_length
    )


def _refresh_inputs(input_dir: str, outputs: Outputs) -> Inputs:
    """Ensure ``outputs`` has a catalog and ratings with all requests applied, and return ``Inputs`` backed by them."""
    inputs = Inputs(
        outputs.spark, input_dir, check_columns=True, store_dir=outputs.folder
    )
    CatalogStore(inputs, outputs).current()
    store_ratings(inputs, outputs)
    return inputs
