"""Reconcile counts across layers to detect dropped rows, which single-table rules cannot catch."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from touchline.functions.text import is_in
from touchline.models.marts import PLAYER_MATCH_KEY, TEAM_MATCH_KEY
from touchline.models.vocabulary import ENGAGEMENT, IS_COUNTED, OPTION, RUN
from touchline.operators.relational import aggregate, combine_counts, union_all
from touchline.quality.versions import EVENT_KEY
from touchline.sources.csv_files import read_columns
from touchline.sources.schemas import (
    ALL_FILE_TYPES,
    EVENT_COLUMNS,
    matches_any_file_type,
)
from touchline.sources.warehouse import Warehouse

# Maps each counted event type to its measure name in the marts. Its intermediate table is `int_<measure>`.
MEASURE_BY_EVENT_TYPE = {
    RUN: "off_ball_runs",
    OPTION: "passing_options",
    ENGAGEMENT: "on_ball_engagements",
}


def compare_event_counts(
    staged_events: DataFrame, tables_by_type: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each event type's row count in staging and in its intermediate table from `tables_by_type`."""
    staging_counts = aggregate(
        staged_events.filter(is_in("event_type", tables_by_type)),
        ["'staging (filtered)' AS layer", "event_type"],
        "count(*) AS events",
    )
    intermediate_counts = (
        table.selectExpr(
            "'intermediate' AS layer",
            f"'{event_type}' AS event_type",
            "count(*) AS events",
        )
        for event_type, table in tables_by_type.items()
    )
    return union_all([staging_counts, *intermediate_counts])


def read_event_tables(warehouse: Warehouse) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read the staging and intermediate event tables that `compare_event_counts` takes as arguments."""
    tables_by_type = {
        event_type: warehouse.read("intermediate", f"int_{measure}")
        for event_type, measure in MEASURE_BY_EVENT_TYPE.items()
    }
    return warehouse.read("staging", "stg_dynamic_events"), tables_by_type


def compare_events_across_layers(warehouse: Warehouse) -> DataFrame:
    """Count events per match and event type in each stored layer, and report the first layer that differs.

    This is read-only, and a missing table raises an error.
    """
    staged_events, tables_by_type = read_event_tables(warehouse)
    stack_args = ", ".join(
        f"'{event_type}', {measure}"
        for event_type, measure in MEASURE_BY_EVENT_TYPE.items()
    )
    unpivot_exprs = (
        "match_id",
        f"stack({len(MEASURE_BY_EVENT_TYPE)}, {stack_args}) AS (event_type, n)",
    )
    layers = {
        "staging_rows": staged_events.filter(IS_COUNTED).selectExpr(
            "match_id", "event_type", "1L AS n"
        ),
        "intermediate_rows": union_all(
            table.selectExpr("match_id", f"'{event_type}' AS event_type", "1L AS n")
            for event_type, table in tables_by_type.items()
        ),
        "team_mart_events": warehouse.read("marts", "team_match_summary").selectExpr(
            *unpivot_exprs
        ),
        "player_mart_events": warehouse.read(
            "marts", "player_match_metrics"
        ).selectExpr(*unpivot_exprs),
    }
    layer_counts = union_all(
        df.selectExpr("*", f"'{layer}' AS layer") for layer, df in layers.items()
    ).filter("n > 0")
    total_exprs = (f"sum(if(layer = '{layer}', n, 0)) AS {layer}" for layer in layers)
    status_expr = """CASE
        WHEN intermediate_rows <> staging_rows THEN 'intermediate_differs'
        WHEN team_mart_events <> intermediate_rows OR player_mart_events <> intermediate_rows THEN 'marts_differ'
        ELSE 'reconciled'
    END"""
    return aggregate(layer_counts, ["match_id", "event_type"], *total_exprs).selectExpr(
        "*", f"{status_expr} AS status"
    )


def compare_events_to_files(staged_events: DataFrame, files: DataFrame) -> DataFrame:
    """Find events whose staged rows differ from the rows in their (path, content) source file.

    Only files present on both sides are compared. Identical rows are counted first, so duplicates cause no fan-out.
    """
    file_events = read_columns(files, EVENT_COLUMNS)
    value_columns = sorted(EVENT_COLUMNS.keys() - set(EVENT_KEY))
    key_columns = ["path", *EVENT_KEY]

    def tag_and_filter(df: DataFrame, paths: DataFrame, is_staged: bool) -> DataFrame:
        tagged_rows = df.selectExpr(
            "_source_file AS path", *EVENT_COLUMNS, f"{is_staged} AS is_staged"
        )
        return tagged_rows.join(paths.toDF("path").distinct(), "path", "left_semi")

    combined_events = tag_and_filter(staged_events, files.select("path"), True).union(
        tag_and_filter(file_events, staged_events.select("_source_file"), False)
    )
    version_counts = aggregate(
        combined_events,
        [*key_columns, *value_columns],
        "count_if(is_staged) AS staged",
        "count_if(NOT is_staged) AS filed",
    )
    comparison = aggregate(
        version_counts,
        key_columns,
        "sum(staged) AS staged_rows",
        "sum(filed) AS file_rows",
        "bool_or(staged <> filed) AS differs",
        f"max(if(staged > filed, struct({', '.join(value_columns)}), NULL)) AS ours",
        f"max(if(filed > staged, struct({', '.join(value_columns)}), NULL)) AS theirs",
    )
    difference_expr = """CASE
        WHEN file_rows = 0 THEN 'only_staged'
        WHEN staged_rows = 0 THEN 'only_in_file'
        WHEN staged_rows = 1 AND file_rows = 1 THEN 'changed'
        ELSE 'repeated'
    END"""
    changed_column_exprs = ", ".join(
        f"if(ours.{name} <=> theirs.{name}, NULL, '{name}')" for name in value_columns
    )
    return comparison.filter("differs").selectExpr(
        *key_columns,
        f"{difference_expr} AS difference",
        "staged_rows",
        "file_rows",
        f"if(difference = 'changed', concat_ws(',', {changed_column_exprs}), NULL) AS changed_columns",
    )


def compare_phase_counts(
    staging_df: DataFrame, intermediate_df: DataFrame, mart_df: DataFrame
) -> DataFrame:
    """Return one row with each layer's phase count. Phases are never filtered, so all three must be equal."""
    return combine_counts(
        staging_rows=staging_df.selectExpr("count(*)"),
        intermediate_rows=intermediate_df.selectExpr("count(*)"),
        mart_phases=mart_df.selectExpr("sum(phases)"),
    )


def landed_files(
    file_listing: DataFrame, staged_tables: Iterable[DataFrame]
) -> DataFrame:
    """Reconcile staged rows with the raw zone to find files that produced no rows and rows with no source file."""
    staged_paths = (
        table.selectExpr(
            "_source_file AS path", "bigint(NULL) AS size_bytes", "1 AS staged"
        )
        for table in staged_tables
    )
    file_stats = aggregate(
        union_all(
            [
                file_listing.selectExpr("path", "size_bytes", "0 AS staged"),
                *staged_paths,
            ]
        ),
        ["path"],
        "max(size_bytes) AS size_bytes",
        "sum(staged) AS staged_rows",
    )
    status_expr = f"""CASE
        WHEN size_bytes IS NULL THEN 'not_listed'
        WHEN staged_rows > 0 THEN 'loaded'
        WHEN NOT {matches_any_file_type(ALL_FILE_TYPES, "path")} THEN 'ignored'
        WHEN size_bytes = 0 THEN 'empty'
        ELSE 'not_loaded'
    END"""
    return file_stats.selectExpr("*", f"{status_expr} AS status")


def compare_team_player_totals(
    team_matches: DataFrame, player_matches: DataFrame
) -> DataFrame:
    """Find teams whose event count in a match differs from their players' total. `player_matches` must include team_id.

    Events by a player who did not play increase the difference; events with no team decrease it.
    """
    total_events_expr = "off_ball_runs + passing_options + on_ball_engagements"
    combined_counts = team_matches.selectExpr(
        *TEAM_MATCH_KEY, f"{total_events_expr} AS of_team", "0L AS of_players"
    ).union(player_matches.selectExpr(*TEAM_MATCH_KEY, "0L", total_events_expr))
    totals = aggregate(
        combined_counts,
        TEAM_MATCH_KEY,
        "sum(of_team) AS team_events",
        "sum(of_players) AS player_events",
    )
    return totals.selectExpr("*", "team_events - player_events AS difference").filter(
        "difference <> 0"
    )


def find_roster_mismatches(events: DataFrame, match_players: DataFrame) -> DataFrame:
    """Find players whose events conflict with the match roster, to explain `compare_team_player_totals` differences.

    The `problem` is 'not_listed', 'did_not_play' or 'other_team'. Matches without a roster are covered by the
    relationship checks, and events without a player or team by the not-null checks.
    """
    player_event_counts = aggregate(
        events.filter("player_id IS NOT NULL"),
        [*PLAYER_MATCH_KEY, "team_id"],
        "count(*) AS events",
    )
    roster_players = aggregate(
        match_players,
        PLAYER_MATCH_KEY,
        "count_if(minutes_played > 0) > 0 AS played",
        "collect_set(team_id) AS teams",
    )
    problem_expr = """CASE
        WHEN played IS NULL THEN 'not_listed'
        WHEN NOT played THEN 'did_not_play'
        WHEN NOT array_contains(teams, team_id) THEN 'other_team'
    END"""
    return (
        player_event_counts.join(roster_players, list(PLAYER_MATCH_KEY), "left")
        .selectExpr(
            *PLAYER_MATCH_KEY, "team_id", f"{problem_expr} AS problem", "events"
        )
        .filter("problem IS NOT NULL")
        .join(match_players.select("match_id").distinct(), "match_id", "left_semi")
    )
