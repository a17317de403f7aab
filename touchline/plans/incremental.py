"""Incrementally update stored tables by merging only the matches affected by new data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions.exact import sum_or_zero
from touchline.models import intermediate, marts
from touchline.operators.relational import aggregate, filter_by_ids
from touchline.sources.csv_files import read_columns
from touchline.sources.schemas import EVENT_COLUMNS
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Table


def merge_republished_events(
    events_table: Table,
    versions_table: Table,
    changed_matches: DataFrame,
    source_files: DataFrame,
) -> DataFrame:
    """Replace all events of each match in `changed_matches` (match_id, last_modified) that has rows in `source_files`.

    Returns the ids of those matches. `versions_table` tracks the stored version of each match, so the same
    version is not applied twice. Versions are written after the events: if the job fails in between, the next
    run replaces the matches with the same rows again.
    """
    if versions_table.exists():
        applied_versions = versions_table.read().toDF("applied_id", "applied_stamp")
        same_version = expr("match_id = applied_id AND last_modified <=> applied_stamp")
        changed_matches = changed_matches.join(
            applied_versions, same_version, "left_anti"
        )
    pending_matches = materialize(
        changed_matches.selectExpr("match_id", "last_modified")
    )

    # Rows are selected by their match id, regardless of which file holds them, so every source file is parsed.
    parsed_events = read_columns(source_files, EVENT_COLUMNS).selectExpr(
        "*", "_loaded_at AS landed_at"
    )
    updates = parsed_events.join(pending_matches, "match_id", "left_semi")
    merged_events = events_table.merge(
        updates.to(events_table.read().schema) if events_table.exists() else updates,
        ["match_id"],
    )
    refreshed = pending_matches.join(
        merged_events.select("match_id").distinct(), "match_id", "left_semi"
    )
    return versions_table.merge(refreshed, ["match_id"]).select("match_id")


def describe_merge(
    before: DataFrame, after: DataFrame, refreshed: DataFrame
) -> DataFrame:
    """Summarize an event merge per match: the action (kept, replaced or inserted) and row counts before and after."""
    tagged_rows = (
        after.selectExpr("match_id", "'after' AS side", "distance_covered")
        .union(before.selectExpr("match_id", "'before'", "NULL"))
        .union(refreshed.selectExpr("match_id", "'refreshed'", "NULL"))
    )
    match_stats = aggregate(
        tagged_rows,
        ["match_id"],
        "bool_or(side = 'refreshed') AS refreshed",
        "count_if(side = 'before') AS rows_before",
        "count_if(side = 'after') AS rows_after",
        f"{sum_or_zero('distance_covered')} AS distance_m",
    )
    action_expr = "CASE WHEN NOT refreshed THEN 'kept' WHEN rows_before > 0 THEN 'replaced' ELSE 'inserted' END"
    return match_stats.selectExpr(
        "match_id",
        f"{action_expr} AS action",
        "rows_before",
        "rows_after",
        "distance_m",
    )


def build_team_mart(
    mart: Table, documents: DataFrame, events: DataFrame, before: datetime
) -> None:
    """Overwrite the team match mart using the feed rows that landed `before` the cut-off."""
    before_cut_off = f"landed_at < TIMESTAMP_NTZ '{before}'"
    mart.replace(
        _team_mart(
            documents.filter(before_cut_off),
            events.filter(before_cut_off),
            refreshed=False,
        )
    )


def refresh_team_mart(
    mart: Table, documents: DataFrame, events: DataFrame, since: datetime
) -> None:
    """Fully recompute every match with rows that landed `since` the cut-off.

    Other matches are neither recomputed nor rewritten, and the refresh is idempotent.
    """
    is_new = f"landed_at >= TIMESTAMP_NTZ '{since}'"
    incoming_ids = (
        events.filter(is_new)
        .select("match_id")
        .union(documents.filter(is_new).select("id"))
    )
    affected_ids = materialize(incoming_ids.dropna().distinct())
    updates = _team_mart(
        filter_by_ids(documents, "id", affected_ids),
        filter_by_ids(events, "match_id", affected_ids),
        refreshed=True,
    )
    mart.merge(updates, ["match_id"], also_remove=affected_ids)


def _team_mart(documents: DataFrame, events: DataFrame, refreshed: bool) -> DataFrame:
    summary = marts.team_match_summary(intermediate.appearances(documents), events)
    return summary.selectExpr("*", f"{refreshed} AS refreshed")
