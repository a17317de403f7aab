"""Ingest newly published provider files, then rebuild from the existing and new rows.

The feed tables hold the rows of the files in the landed-file listing. Only files missing from that listing are
fetched and parsed. Runs are idempotent: repeating or restarting one produces the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.ingest.landing import fetch_pending
from touchline.ingest.loading import load_documents, staged_columns
from touchline.models import staging
from touchline.models.catalog import CORE_MODELS, PHASE_MODELS, Model
from touchline.plans.build import BuildReport, build
from touchline.quality import reconcile
from touchline.sources.csv_files import read_columns
from touchline.sources.feeds import Feeds
from touchline.sources.raw_zone import RawZone
from touchline.sources.schemas import (
    CORE_FILE_TYPES,
    DOCUMENT_FILES,
    EVENT_FILES,
    PHASE_FILES,
    FileType,
)
from touchline.sources.warehouse import Warehouse
from touchline.threads import run_concurrently


class ReconciliationError(RuntimeError):
    """Raised when rows are lost or duplicated between two layers."""


def ingest_and_merge_sources(
    feeds: Feeds, raw_zone: RawZone, warehouse: Warehouse, wide: bool = False
) -> dict[str, DataFrame]:
    """Land the missing document and event files, and return the existing and new rows as build sources.

    Documents are upserted by id, and events are append-only. With `wide`, every additional column in
    the new event files is loaded as a typed column, which is null for previously loaded rows.
    """
    new_files = _land_missing_files(feeds, raw_zone, CORE_FILE_TYPES)
    new_documents, new_events = run_concurrently(
        feeds.spark,
        lambda: load_documents(raw_zone.read(DOCUMENT_FILES, new_files), warehouse),
        lambda: _read_new_records(raw_zone, new_files, EVENT_FILES, wide),
    )
    return {
        "documents": _union_with_existing(
            feeds.documents().join(new_documents, "id", "left_anti"), new_documents
        ),
        "events": _union_with_existing(feeds.events(), new_events),
    }


def update_warehouse(
    feeds: Feeds,
    raw_zone: RawZone,
    warehouse: Warehouse,
    models: Sequence[Model] = CORE_MODELS,
    wide: bool = False,
) -> BuildReport:
    """Land the missing files, then fully rebuild and validate the models."""
    return build(
        ingest_and_merge_sources(feeds, raw_zone, warehouse, wide), warehouse, models
    )


def add_phases(feeds: Feeds, raw_zone: RawZone, warehouse: Warehouse) -> BuildReport:
    """Land only the missing phase files, build and validate the three phase models, and reconcile their counts."""
    new_phases = _read_new_records(
        raw_zone, _land_missing_files(feeds, raw_zone, [PHASE_FILES]), PHASE_FILES
    )
    sources = {
        "phases": _union_with_existing(feeds.phases(), new_phases),
        "stg_matches": staging.matches(feeds.documents()),
    }
    report = build(sources, warehouse, PHASE_MODELS)

    counts = reconcile.compare_phase_counts(
        *(warehouse.read(model.layer, model.name) for model in PHASE_MODELS)
    ).first()
    if len(set(counts)) > 1:
        raise ReconciliationError(
            f"The layers hold different numbers of phases: {counts.asDict()}"
        )
    return report


def _land_missing_files(
    feeds: Feeds, raw_zone: RawZone, file_types: Sequence[FileType]
) -> DataFrame:
    match_index = feeds.read("match_index")
    landed_files = feeds.read("landed_files")
    return fetch_pending(
        match_index, landed_files, feeds.read("provider_files"), raw_zone, file_types
    )


def _read_new_records(
    raw_zone: RawZone, new_files: DataFrame, file_type: FileType, wide: bool = False
) -> DataFrame:
    files = raw_zone.read(file_type, new_files)
    return read_columns(files, staged_columns(files, file_type, wide))


def _union_with_existing(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return new_df.unionByName(existing_df.drop("landed_at"), allowMissingColumns=True)
