"""Landing and loading queries that run against a feed directory.

Files are written to `raw_dir` and tables to `warehouse_dir`. Both default to new directories under the shared
working directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.ingest import csv_profile, landing, loading
from touchline.sources.feeds import Feeds
from touchline.sources.match_documents import describe_documents
from touchline.sources.raw_zone import RawZone
from touchline.sources.schemas import (
    ALL_FILE_TYPES,
    CSV_FILE_TYPES,
    DOCUMENT_FILES,
    EVENT_FILES,
    PHASE_FILES,
    FileType,
)
from touchline.sources.warehouse import Warehouse


def _read_index_and_listing(
    spark: SparkSession, feed_dir: str
) -> tuple[DataFrame, DataFrame]:
    feeds = Feeds(spark, feed_dir)
    return feeds.read("match_index"), feeds.read("landed_files")


def _land(
    spark: SparkSession, feed_dir: str, raw_dir: str | None, force: bool
) -> DataFrame:
    provider_files = Feeds(spark, feed_dir).read("provider_files")
    return landing.land_files(
        *_read_index_and_listing(spark, feed_dir),
        provider_files,
        RawZone(spark, raw_dir),
        force=force,
    )


def _stage(
    feeds: Feeds, file_type: FileType, warehouse: Warehouse, strict: bool
) -> DataFrame:
    staged = loading.load_csv_files(
        feeds.required_files(file_type), file_type, warehouse, strict
    )
    return staged.selectExpr(*file_type.columns, "_source_file")


def ingest_pending_files(
    spark: SparkSession, feed_dir: str, force: bool = False
) -> DataFrame:
    """Return the document, event and phase files that still need to be fetched."""
    return landing.pending_files(
        *_read_index_and_listing(spark, feed_dir), ALL_FILE_TYPES, force
    )


def ingest_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the fully landed and pending matches in the index."""
    return landing.ingest_status(*_read_index_and_listing(spark, feed_dir))


def ingest_changed_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the matches that are new or have changed since they were fetched."""
    return landing.changed_matches(*_read_index_and_listing(spark, feed_dir))


def ingest_land_files(
    spark: SparkSession, feed_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Land missing files from the provider and report the action taken for each expected file."""
    return _land(spark, feed_dir, raw_dir, force=False).drop("old_size_bytes")


def ingest_force_refresh(
    spark: SparkSession, feed_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Refetch every indexed file and report the action taken for each."""
    return _land(spark, feed_dir, raw_dir, force=True)


def stg_dynamic_events(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the provider's event files and return the staging table's declared columns."""
    return _stage(
        Feeds(spark, feed_dir), EVENT_FILES, Warehouse(spark, warehouse_dir), strict
    )


def stg_phases_of_play(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the provider's phase files and return the staging table's declared columns."""
    return _stage(
        Feeds(spark, feed_dir), PHASE_FILES, Warehouse(spark, warehouse_dir), strict
    )


def stg_events_inferred_schema(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read all columns of the provider's event files with an inferred schema."""
    files = Feeds(spark, feed_dir).required_files(EVENT_FILES)
    return loading.read_with_inferred_types(files, EVENT_FILES).drop("_loaded_at")


def read_match_documents(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the provider's match documents and report the load result for each file."""
    files = Feeds(spark, feed_dir).required_files(DOCUMENT_FILES)
    return describe_documents(
        loading.load_documents(files, Warehouse(spark, warehouse_dir))
    )


def infer_csv_column_types(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Infer the type of every column in the provider's CSV files."""
    return csv_profile.infer_column_types(
        Feeds(spark, feed_dir).offered_files(*CSV_FILE_TYPES)
    )


def csv_header_drift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report which provider files added, dropped or reordered columns."""
    return csv_profile.header_drift(Feeds(spark, feed_dir).read("provider_files"))


def csv_cast_failures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report the values and records in the provider's files that a strict load would reject."""
    return csv_profile.cast_failures(
        Feeds(spark, feed_dir).offered_files(*CSV_FILE_TYPES)
    )
