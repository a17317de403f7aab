"""Checks, reconciliations and profiles that run directly on a feed directory. A passing check returns no rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.text import literal
from touchline.models import catalog, marts, staging
from touchline.models.queries import load_mart_inputs
from touchline.operators.relational import row_counts, union_all
from touchline.quality import (
    invariants,
    profiling,
    quarantine,
    reconcile,
    rules,
    versions,
)
from touchline.sources.feeds import Feeds
from touchline.sources.schemas import EVENT_FILES
from touchline.sources.warehouse import Warehouse


def _models(
    spark: SparkSession, feed_dir: str, model_names: Iterable[str]
) -> dict[str, DataFrame]:
    return catalog.derive(
        Feeds(spark, feed_dir).sources(), catalog.with_upstream(model_names)
    )


def _find_violations_by_kind(
    spark: SparkSession, feed_dir: str, kind: str
) -> DataFrame:
    """Return the violations of all rules of the given kind on the match and phase models."""
    rules_by_model = {
        model.name: matching_rules
        for model in (*catalog.CORE_MODELS, *catalog.PHASE_MODELS)
        if (matching_rules := [rule for rule in model.rules if rule.name == kind])
    }
    return rules.find_violations(
        *catalog.derive_for_checks(Feeds(spark, feed_dir).sources(), rules_by_model)
    )


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count nulls in the required columns of every layer, by match."""
    violations = _find_violations_by_kind(spark, feed_dir, "not_null")
    return violations.selectExpr(
        "model", "column_name", "match_id", "n AS failing_rows"
    )


def check_unique_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find duplicate key values in each model."""
    return _find_violations_by_kind(spark, feed_dir, "unique").selectExpr(
        "model", "value AS key_value", "n"
    )


def check_accepted_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find values outside the accepted set, such as categories the provider added or misspelled."""
    return _find_violations_by_kind(spark, feed_dir, "accepted_values").selectExpr(
        "model", "column_name", "value", "n"
    )


def check_match_relationships(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check referential integrity by finding matches that have events or phases but no document."""
    return _find_violations_by_kind(spark, feed_dir, "relationships").selectExpr(
        "model", "match_id", "n AS orphan_rows"
    )


def check_event_grain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find duplicate (match_id, event_id) keys in the events."""
    return _find_violations_by_kind(spark, feed_dir, "grain").selectExpr(
        "match_id", "value AS event_id", "n"
    )


def check_two_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find matches in the team mart that do not have exactly two teams."""
    return _find_violations_by_kind(spark, feed_dir, "two_teams").selectExpr(
        "match_id", "n AS teams"
    )


def check_row_invariants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the violations of each row-level invariant."""
    return invariants.summarize_invariants(
        _models(spark, feed_dir, invariants.ROW_INVARIANTS)
    )


def quarantine_bad_matches(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid matches to separate partitions, and return the verdict for each match."""
    feeds = Feeds(spark, feed_dir)
    documents = feeds.read("match_info")
    events = feeds.read("dynamic_events")
    return quarantine.screen_matches(documents, events, Warehouse(spark, warehouse_dir))


def reconcile_event_counts(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each event type's staging and intermediate counts, using stored tables if `warehouse_dir` is given."""
    if warehouse_dir:
        return reconcile.compare_event_counts(
            *reconcile.read_event_tables(Warehouse(spark, warehouse_dir))
        )
    model_names_by_type = {
        event_type: f"int_{measure}"
        for event_type, measure in reconcile.MEASURE_BY_EVENT_TYPE.items()
    }
    tables = _models(spark, feed_dir, model_names_by_type.values())
    tables_by_type = {
        event_type: tables[name] for event_type, name in model_names_by_type.items()
    }
    return reconcile.compare_event_counts(tables["stg_dynamic_events"], tables_by_type)


def compare_staging_with_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find loaded events that differ from the provider's current source file, and list the changed columns."""
    feeds = Feeds(spark, feed_dir)
    return reconcile.compare_events_to_files(
        feeds.events(), feeds.offered_files(EVENT_FILES)
    )


def reconcile_phase_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the number of phases in the staging, intermediate and mart layers."""
    tables = _models(spark, feed_dir, ["team_phase_summary"])
    return reconcile.compare_phase_counts(
        *(tables[model.name] for model in catalog.PHASE_MODELS)
    )


def reconcile_landed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report the load status of each file in the raw zone, and any loaded files that are no longer there."""
    feeds = Feeds(spark, feed_dir)
    return reconcile.landed_files(feeds.read("landed_files"), feeds.sources().values())


def reconcile_team_player_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find matches in which a team's event count differs from the sum over its players."""
    inputs = load_mart_inputs(spark, feed_dir)
    player_metrics = marts.player_match_metrics(*inputs, carry=["team_id"])
    return reconcile.compare_team_player_totals(
        marts.team_match_summary(*inputs), player_metrics
    )


def check_event_rosters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find players who have events in a match but are not on its roster, did not play, or are listed for another team."""
    feeds = Feeds(spark, feed_dir)
    return reconcile.find_roster_mismatches(
        feeds.read("dynamic_events"), staging.stage_match_players(feeds.documents())
    )


def layer_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the row count of every model in each layer. The event tables are counted in a single scan."""
    tables = _models(spark, feed_dir, [model.name for model in catalog.ALL_MODELS])
    event_count_exprs, other_tables = [], {}
    for model in catalog.ALL_MODELS:
        if model.selection or model.name == "stg_dynamic_events":
            condition = model.selection.condition if model.selection else "true"
            event_count_exprs.append(
                f"{literal(model.layer)}, {literal(model.name)}, count_if({condition})"
            )
        else:
            other_tables[model.layer, model.name] = tables[model.name]
    stack_expr = f"stack({len(event_count_exprs)}, {', '.join(event_count_exprs)}) AS (layer, model, row_count)"
    counts = (
        tables["stg_dynamic_events"]
        .selectExpr(stack_expr)
        .union(row_counts(spark, other_tables))
    )
    # There is only one row per model, so a single partition is safe.
    return counts.repartition(1).sortWithinPartitions("layer", "model")


def profile_candidate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report whether each source's id is globally unique or only unique within a match."""
    feeds = Feeds(spark, feed_dir)
    candidates = [
        (feeds.read("dynamic_events"), "dynamic_events", "event_id", "match_id"),
        (feeds.read("phases_of_play"), "phases_of_play", "index", "match_id"),
        (
            staging.stage_match_players(feeds.documents()),
            "stg_match_players",
            "player_id",
            "match_id",
        ),
        (
            feeds.read("partner_lineups"),
            "partner_lineups",
            "partner_player_id",
            "partner_match_id",
        ),
    ]
    return union_all(
        profiling.profile_candidate_key(*candidate) for candidate in candidates
    )


def profile_event_columns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the non-null values in each column of the sparse event table, by event type."""
    return profiling.count_non_nulls(
        Feeds(spark, feed_dir).read("dynamic_events"), by="event_type"
    )


def latest_event_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the latest version of each event, with only the columns used to select it."""
    return versions.get_latest_versions(Feeds(spark, feed_dir).read("dynamic_events"))
