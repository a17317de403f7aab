"""End-to-end jobs that run on a feed directory.

Files land in `raw_dir` and tables go to `warehouse_dir`. Both default to new directories in the shared working directory.
A job whose checks fail still returns its result after calling `on_failure`, which logs a warning by default.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.text import is_in
from touchline.ingest.landing import expected_files, fetch_pending
from touchline.ingest.queries import ingest_changed_items
from touchline.models import marts
from touchline.models.catalog import ALL_MODELS, CORE_MODELS
from touchline.models.intermediate import appearances
from touchline.models.queries import stg_matches, team_match_summary
from touchline.operators.diff import diff_tables
from touchline.plans import build, cross_provider, incremental, inventory, update
from touchline.quality import reconcile
from touchline.sources.feeds import Feeds
from touchline.sources.raw_zone import RawZone
from touchline.sources.schemas import ALL_FILE_TYPES, EVENT_FILES
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse
from touchline.streaming.queries import stream_ingest_event_files
from touchline.threads import run_concurrently

DEFAULT_CUT_OFF = datetime(2026, 1, 1)

FailureHandler = Callable[[str], object]
_DEFAULT_FAILURE_HANDLER = logging.getLogger(__name__).warning


def _handle_build_failures(
    report: build.BuildReport, on_failure: FailureHandler
) -> build.BuildReport:
    if not report.ok:
        reasons = [
            f"{o.model.name} {o.status}"
            for o in report.outcomes
            if o.status != "passed"
        ]
        on_failure(
            ", ".join(
                [
                    *reasons,
                    *(
                        f"{count} x {problem}"
                        for problem, count in report.file_problems.items()
                    ),
                ]
            )
        )
    return report


def _read_build_log(report: build.BuildReport, warehouse: Warehouse) -> DataFrame:
    return warehouse.read("audit", "build_log").filter(
        is_in("model", (o.model.name for o in report.outcomes))
    )


def _store_from_events(
    documents: DataFrame, events: DataFrame, warehouse: Warehouse
) -> None:
    """Write every core model except `stg_dynamic_events`, using `events` in its place."""
    other_models = [
        model for model in CORE_MODELS if model.name != "stg_dynamic_events"
    ]
    build.store_models(
        {"documents": documents, "stg_dynamic_events": events}, warehouse, other_models
    )


def build_warehouse(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
    on_failure: FailureHandler = _DEFAULT_FAILURE_HANDLER,
) -> DataFrame:
    """Build and validate all ten models from the provider's raw files, and list the tables written."""
    warehouse = Warehouse(spark, warehouse_dir)
    report = _handle_build_failures(
        build.build_from_files(
            Feeds(spark, feed_dir).required_files, warehouse, wide=wide
        ),
        on_failure,
    )
    return _read_build_log(report, warehouse).selectExpr(
        "layer", "model", "row_count", "checks", "failed_checks"
    )


def build_gated_by_checks(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
    on_failure: FailureHandler = _DEFAULT_FAILURE_HANDLER,
) -> DataFrame:
    """Build from the provider's raw files, skipping every model downstream of a failed one."""
    get_files = Feeds(spark, feed_dir).required_files
    warehouse = Warehouse(spark, warehouse_dir)
    report = _handle_build_failures(
        build.build_from_files(get_files, warehouse, gated=True, wide=wide), on_failure
    )
    return _read_build_log(report, warehouse).selectExpr(
        "model", "status", "row_count", "failed_checks"
    )


def check_warehouse(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    on_failure: FailureHandler = _DEFAULT_FAILURE_HANDLER,
) -> DataFrame:
    """Run all checks on the stored models without modifying them. A missing model raises an error.

    If `warehouse_dir` is omitted, a new warehouse is first built from the loaded feeds.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    external_tables = {}
    if not warehouse_dir:
        # The event feed is already a stored staging table, and by far the largest, so it is not copied.
        feeds = Feeds(spark, feed_dir)
        external_tables["stg_dynamic_events"] = feeds.events()
        _store_from_events(feeds.documents(), feeds.events(), warehouse)
    return _handle_build_failures(
        build.check_warehouse(warehouse, elsewhere=external_tables), on_failure
    ).checks(spark)


def audit_warehouse(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF,
    on_failure: FailureHandler = _DEFAULT_FAILURE_HANDLER,
) -> DataFrame:
    """Reconcile each match's event counts across the stored layers to find which layer lost rows or is stale.

    If `warehouse_dir` is omitted, a new warehouse is first built with current staging data and downstream layers
    as of the cut-off. The audit then shows what a rebuild would have to backfill.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse_dir:
        feeds = Feeds(spark, feed_dir)
        before_cut_off = f"landed_at < TIMESTAMP_NTZ '{cut_off}'"
        run_concurrently(
            spark,
            lambda: warehouse.store("staging", "stg_dynamic_events", feeds.events()),
            lambda: _store_from_events(
                feeds.documents().filter(before_cut_off),
                feeds.events().filter(before_cut_off),
                warehouse,
            ),
        )
    audit_results = materialize(reconcile.compare_events_across_layers(warehouse))
    if mismatch_count := audit_results.filter(
        "status = 'intermediate_differs'"
    ).count():
        on_failure(
            f"{mismatch_count} event counts differ between staging and the intermediate layer"
        )
    return audit_results


def catalog_warehouse(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a catalog of the models' columns, types, non-null counts, checks and lineage to the working directory.

    If `warehouse_dir` is omitted, a new warehouse is first built from the provider's files, with all their columns.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse_dir:
        build.build_from_files(
            Feeds(spark, feed_dir).required_files, warehouse, wide=True
        )
    return Warehouse(spark).store("docs", "catalogue", inventory.catalogue(warehouse))


def clean_warehouse(
    spark: SparkSession,
    feed_dir: str,
    raw_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Drop every stored table, including streaming tables, and list the storage that can then be reclaimed.

    If `warehouse_dir` is omitted, the provider's files are first batch-loaded and streamed into a new warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse_dir:
        build.build_from_files(Feeds(spark, feed_dir).required_files, warehouse)
        stream_ingest_event_files(spark, feed_dir, warehouse.root)
    warehouse.clean()
    return inventory.find_reclaimable_storage(warehouse, RawZone(spark, raw_dir))


def bootstrap_warehouse(
    spark: SparkSession,
    feed_dir: str,
    raw_dir: str | None = None,
    warehouse_dir: str | None = None,
    wide: bool = False,
    on_failure: FailureHandler = _DEFAULT_FAILURE_HANDLER,
) -> DataFrame:
    """Run the initial load: land every available indexed file, build all models, and return the build log."""
    feeds = Feeds(spark, feed_dir)
    raw_zone = RawZone(spark, raw_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    landed_files = raw_zone.look_up(
        expected_files(feeds.read("match_index"), ALL_FILE_TYPES)
    )
    fetch_pending(
        feeds.read("match_index"),
        landed_files,
        feeds.read("provider_files"),
        raw_zone,
        ALL_FILE_TYPES,
    )
    return _read_build_log(
        _handle_build_failures(
            build.build_from_folder(raw_zone, warehouse, ALL_MODELS, wide=wide),
            on_failure,
        ),
        warehouse,
    )


def update_warehouse(
    spark: SparkSession,
    feed_dir: str,
    raw_dir: str | None = None,
    warehouse_dir: str | None = None,
    wide: bool = False,
    on_failure: FailureHandler = _DEFAULT_FAILURE_HANDLER,
) -> DataFrame:
    """Ingest newly published matches, run a full rebuild, and return the season mart."""
    feeds = Feeds(spark, feed_dir)
    raw_zone = RawZone(spark, raw_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _handle_build_failures(
        update.update_warehouse(feeds, raw_zone, warehouse, wide=wide), on_failure
    )
    return warehouse.read("marts", "team_season_summary")


def diff_mart_builds(
    spark: SparkSession,
    feed_dir: str,
    raw_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Snapshot the team mart before and after an update, and return the row-level diff."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def write_mart_snapshot(
        table_name: str, sources: dict[str, DataFrame]
    ) -> DataFrame:
        mart = marts.team_match_summary(
            appearances(sources["documents"]), sources["events"]
        )
        return warehouse.store("audit", table_name, mart)

    old_mart, new_mart = run_concurrently(
        spark,
        lambda: write_mart_snapshot("team_mart_before", feeds.sources()),
        lambda: write_mart_snapshot(
            "team_mart_after",
            update.ingest_and_merge_sources(feeds, RawZone(spark, raw_dir), warehouse),
        ),
    )
    run_count_exprs = "old.off_ball_runs AS old_runs", "new.off_ball_runs AS new_runs"
    return diff_tables(old_mart, new_mart, marts.TEAM_MATCH_KEY).selectExpr(
        "* EXCEPT (old, new)", *run_count_exprs
    )


def build_phases_source(
    spark: SparkSession,
    feed_dir: str,
    raw_dir: str | None = None,
    warehouse_dir: str | None = None,
    on_failure: FailureHandler = _DEFAULT_FAILURE_HANDLER,
) -> DataFrame:
    """Ingest the phases-of-play files, build and validate their models, and return the phase mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    _handle_build_failures(
        update.add_phases(Feeds(spark, feed_dir), RawZone(spark, raw_dir), warehouse),
        on_failure,
    )
    return warehouse.read("marts", "team_phase_summary")


def build_cross_provider_mart(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the second provider's shots to the primary provider's team metrics."""
    feeds = Feeds(spark, feed_dir)
    return cross_provider.build_cross_provider_mart(
        feeds.read("partner_matches"),
        feeds.read("partner_lineups"),
        stg_matches(spark, feed_dir),
        team_match_summary(spark, feed_dir),
        Warehouse(spark, warehouse_dir),
    )


def upsert_republished_events(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert new and republished matches into the events table, and return the merge action for each match.

    On the first run, the table is initialized from the loaded events.
    """
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    events_table = warehouse.table("current", "current_events")
    versions_table = warehouse.table("current", "match_stamps")
    if not events_table.exists():
        events_table.replace(feeds.events())
    events_before = events_table.read()
    changed_matches = ingest_changed_items(spark, feed_dir)
    refreshed_ids = incremental.merge_republished_events(
        events_table, versions_table, changed_matches, feeds.offered_files(EVENT_FILES)
    )
    return incremental.describe_merge(events_before, events_table.read(), refreshed_ids)


def refresh_team_mart_incrementally(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Merge data that landed at or after the cut-off into the stored team mart, and return the mart.

    On the first run, the mart is initialized from data that landed before the cut-off.
    """
    feeds = Feeds(spark, feed_dir)
    mart = Warehouse(spark, warehouse_dir).table("current", "current_team_matches")
    documents = feeds.read("match_info")
    events = feeds.read("dynamic_events")
    if not mart.exists():
        incremental.build_team_mart(mart, documents, events, before=cut_off)
    incremental.refresh_team_mart(mart, documents, events, since=cut_off)
    return mart.read()
