"""Job input tables and the derived views shared across jobs."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classreel.operators import catalog, requests, taxonomy, watch_next
from classreel.session import run_concurrently
from classreel.sources import schemas
from classreel.sources.csv_exports import CSV_TABLES, read_csv_table
from classreel.sources.filesystem import FileSystem
from classreel.sources.keyed import KeyedTable
from classreel.sources.tables import Exports, read_table
from classreel.sources.versioned import Version, VersionedTable


class Inputs:
    """Read access to the tables in an input directory.

    ``inputs[name]`` returns a raw input table. The other views also include the state that jobs have written to
    ``store_dir`` (the input directory by default): the catalog, new ratings, appended votes and updated classrooms.
    Tables are opened lazily, so a job requires only the ones it reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        check_columns: bool = False,
        store_dir: str | None = None,
    ):
        self._spark = spark
        self._folder = input_dir
        self._files = FileSystem(spark, input_dir)
        self._check_columns = check_columns
        self._store_dir = store_dir or input_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def has(self, name: str) -> bool:
        """Return whether the named table exists in the input directory."""
        return (
            self._has_file(f"{name}.parquet")
            or name in CSV_TABLES
            and self._has_file(f"{name}.csv")
        )

    def signature(self, name: str) -> list[int]:
        """Return a fingerprint of a Parquet input table's files, for change detection."""
        return self._files.signature(f"{self._folder}/{name}.parquet")

    def stored(self, name: str) -> VersionedTable:
        """Return the named versioned table in ``store_dir``."""
        return VersionedTable(self._spark, f"{self._store_dir}/{name}")

    @cached_property
    def exports(self) -> Exports:
        """The five raw export tables."""
        return Exports._make(
            run_concurrently(
                self._spark,
                *(partial(self.__getitem__, name) for name in Exports._fields),
            )
        )

    @cached_property
    def taxonomy(self) -> DataFrame:
        """The input taxonomy plus any tags added by a rollout."""
        return with_stored_additions(self["taxonomy"], self.stored("taxonomy"))

    @cached_property
    def catalog(self) -> DataFrame | None:
        """The stored catalog with subjects from the current taxonomy, or ``None`` if no catalog has been built."""
        version = self.stored("catalog").latest()
        if version is None:
            return None
        return (
            reclassify_if_stale(version, self.taxonomy)
            if self.has("taxonomy")
            else version.read(self._spark)
        )

    def talks(self, *fields: str) -> DataFrame:
        """Return one row per talk with ``talk_id`` and the given ``fields`` (document fields or ``is_fallback``).

        Scans the stored catalog if there is one. Otherwise, derives only the requested fields from the exports.
        """
        if self.catalog is not None:
            documents_df = self.catalog.withColumn(
                "is_fallback", taxonomy.has_only_fallback()
            )
            return documents_df.select(col("_id").alias("talk_id"), *fields)

        def needs_export(export: str) -> bool:
            return any(name in fields for name in catalog.FIELDS_BY_EXPORT[export])

        df = (
            catalog.deduplicate_by_id(self["talks"])
            if needs_export("talks")
            else catalog.distinct_ids(self["talks"])
        )
        if needs_export("talk_details"):
            df = catalog.attach_details(df, self["talk_details"])
        if needs_export("talk_images"):
            df = catalog.attach_main_image(df, self["talk_images"])
        if "subjects" in fields or "is_fallback" in fields:
            df = taxonomy.attach_subjects(df, self["talk_tags"], self.taxonomy)
        return df.select(col("id").alias("talk_id"), *fields)

    @cached_property
    def talk_ids(self) -> DataFrame:
        """The ``talk_id`` of every talk."""
        return self.talks()

    @cached_property
    def subjects(self) -> DataFrame:
        """``talk_id``, ``subjects`` and ``is_fallback`` of every talk."""
        return self.talks("subjects", "is_fallback")

    @cached_property
    def descriptions(self) -> DataFrame:
        """``talk_id`` and ``description`` of talks with a non-empty description."""
        return self.talks("description").filter("description != ''")

    @cached_property
    def tags(self) -> DataFrame:
        """``id`` and ``tag`` pairs, which may include duplicates, nulls and orphaned ids."""
        if self.catalog is None:
            return self["talk_tags"]
        return self.catalog.selectExpr("_id AS id", "explode(tags) AS tag")

    @cached_property
    def candidates(self) -> DataFrame:
        """Distinct pairs of ``source_id`` and linked talk ``id``. The source is not necessarily a known talk."""
        if self.catalog is None:
            return watch_next.candidates_from_exports(
                self["talks"], self["related_videos"]
            )
        return watch_next.candidates_from_catalog(self.catalog)

    @cached_property
    def starting_ratings(self) -> DataFrame:
        """Ratings before any request, from the input table or, if absent, the latest rated or imported catalog."""
        if not self._has_file("talk_ratings.parquet"):
            for version in self.stored("catalog").history():
                if "seed" in version.properties or "is_imported" in version.properties:
                    return version.read(self._spark).selectExpr(
                        "_id AS talk_id", "avg_rating", "num_votes"
                    )
        return self["talk_ratings"]

    @cached_property
    def ratings(self) -> DataFrame:
        """Each talk's current running mean and vote count."""
        snapshot_df = self._snapshot("talk_ratings")
        return self.starting_ratings if snapshot_df is None else snapshot_df

    @cached_property
    def classrooms(self) -> DataFrame:
        """The latest classroom snapshot, falling back to the input table."""
        snapshot_df = self._snapshot("classrooms")
        return self["classrooms"] if snapshot_df is None else snapshot_df

    @cached_property
    def vote_log(self) -> DataFrame:
        """The input vote log plus all appended segments."""
        return self.log_with(self.stored("vote_log"))

    def log_with(self, segments: VersionedTable) -> DataFrame:
        """Union the input vote log with the appended ``segments``. An imported segment supersedes all earlier data."""
        latest = segments.latest()
        if latest is None:
            return self["vote_log"]
        imported_segment = latest.properties.get("imported_piece")
        appended_df = segments.read_pieces(
            range(imported_segment or 0, latest.number + 1), schemas.TABLES["vote_log"]
        )
        return (
            self["vote_log"].unionByName(appended_df)
            if imported_segment is None
            else appended_df
        )

    def asked(self, route: str, name: str) -> DataFrame:
        """Return ``seq`` and the request argument, aliased to ``name``, for each read request on ``route``."""
        return requests.read_arguments(self["read_requests"], route, name).drop(
            "received_at"
        )

    def _open(self, name: str) -> DataFrame:
        if (
            name in CSV_TABLES
            and not self._has_file(f"{name}.parquet")
            and self._has_file(f"{name}.csv")
        ):
            return read_csv_table(self._spark, self._folder, name)
        return read_table(self._spark, self._folder, name, self._check_columns)

    def _has_file(self, name: str) -> bool:
        return self._files.exists(f"{self._folder}/{name}")

    def _snapshot(self, name: str) -> DataFrame | None:
        columns = schemas.TABLES[name].names
        snapshot_df = KeyedTable(self.stored(name), columns[:1]).read()
        return None if snapshot_df is None else snapshot_df.select(columns)


def with_stored_additions(
    base_df: DataFrame, stored_table: VersionedTable
) -> DataFrame:
    """Extend a taxonomy with the tags added in the latest stored version. Mappings in ``base_df`` take precedence."""
    if stored_table.latest() is None:
        return base_df
    return base_df.unionByName(
        stored_table.read()
        .filter("is_added")
        .drop("is_added")
        .join(base_df, "tag", "anti")
    )


def reclassify_if_stale(catalog_version: Version, taxonomy_df: DataFrame) -> DataFrame:
    """Read a catalog version, reclassifying it with ``taxonomy_df`` if it was built with a different taxonomy."""
    catalog_df = catalog_version.read(taxonomy_df.sparkSession)
    is_current = catalog_version.properties.get(
        "taxonomy"
    ) == taxonomy.fingerprint_taxonomy(taxonomy_df)
    return catalog_df if is_current else taxonomy.reclassify(catalog_df, taxonomy_df)
