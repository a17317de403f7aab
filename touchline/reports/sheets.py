"""Match sheets, tables and leaderboards.

Each report takes a mart, materialised or not. Distributed results have no guaranteed row order, so the
order is returned in a `position` column, with ties broken deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.functions.exact import exact_sum, ratio, rounded_mean
from touchline.operators.ranking import (
    with_group_row_number,
    get_top_n,
    with_global_row_number,
)
from touchline.operators.relational import aggregate, combine_counts

SHEET_ROWS = 12


def _filter_by_match(df: DataFrame, match_id: int | None) -> DataFrame:
    return df.filter(
        "match_id IS NOT NULL" if match_id is None else f"match_id = {match_id:d}"
    )


def match_player_sheet(
    player_matches: DataFrame, match_id: int | None = None, limit: int = SHEET_ROWS
) -> DataFrame:
    """Return player minutes and event counts for one or all matches, ranked by team, then most minutes played."""
    columns = [
        "player_id",
        "player_name",
        "team_name",
        "position_acronym",
        "minutes_played",
        "minutes_tip",
        "off_ball_runs",
        "passing_options",
        "on_ball_engagements",
    ]
    players_df = _filter_by_match(player_matches, match_id).selectExpr(
        "match_id", *columns
    )
    return with_group_row_number(
        players_df, ["match_id"], ["team_name", "-minutes_played", *columns], limit
    )


def match_top_run_rates(
    player_matches: DataFrame,
    match_id: int | None = None,
    over_minutes: float = 45,
    limit: int = SHEET_ROWS,
) -> DataFrame:
    """Return the top players by run rate per match, among those who played more than `over_minutes`."""
    columns = [
        "player_id",
        "player_name",
        "position_acronym",
        "minutes_tip",
        "off_ball_runs",
        "off_ball_runs_per_30_tip",
        "minutes_otip",
        "on_ball_engagements",
        "engagements_per_30_otip",
    ]
    eligible_df = _filter_by_match(player_matches, match_id).filter(
        f"minutes_played > {over_minutes:f}"
    )
    order_by = ["-off_ball_runs_per_30_tip", *columns]
    return with_group_row_number(
        eligible_df.selectExpr("match_id", *columns), ["match_id"], order_by, limit
    )


def match_phase_profile(
    team_phases: DataFrame, match_id: int | None = None
) -> DataFrame:
    """Rank each team's phases of play by descending share of possession, for one or all matches."""
    profile_df = _filter_by_match(team_phases, match_id).selectExpr(
        "match_id",
        "team_id",
        "team_name",
        "in_possession_phase",
        "phases",
        "pct_of_possession_time",
    )
    order_by = [
        "team_name",
        "-pct_of_possession_time",
        "in_possession_phase",
        "team_id",
    ]
    return with_group_row_number(profile_df, ["match_id"], order_by)


def fixture_team_sheet(team_matches: DataFrame) -> DataFrame:
    """Return event counts for both teams in every match, numbered in date order."""
    report_df = team_matches.selectExpr(
        "match_date",
        "match_id",
        "team_id",
        "fixture",
        "team_name",
        "off_ball_runs",
        "passing_options",
        "dangerous_options",
        "on_ball_engagements",
        "counter_press_engagements",
    )
    return with_global_row_number(
        report_df, ["match_date", "fixture", "team_name", "match_id", "team_id"]
    ).drop("match_date")


def season_team_table(team_seasons: DataFrame) -> DataFrame:
    """Return team totals and rates, ranked by descending match count."""
    report_df = team_seasons.selectExpr(
        "team_id",
        "team_name",
        "matches_in_sample",
        "minutes_tip",
        "off_ball_runs",
        "off_ball_runs_per_30_tip",
        "passing_options",
        "dangerous_options",
        "on_ball_engagements",
        "engagements_per_30_otip",
    )
    return with_global_row_number(
        report_df, ["-matches_in_sample", "team_name", "team_id"]
    )


def team_rate_ranking(team_seasons: DataFrame) -> DataFrame:
    """Rank all teams by off-ball run rate, and include their pressing rate and sample size."""
    report_df = team_seasons.selectExpr(
        "team_id",
        "team_name",
        "matches_in_sample",
        "off_ball_runs_per_30_tip",
        "engagements_per_30_otip",
    )
    return with_global_row_number(
        report_df, ["-off_ball_runs_per_30_tip", "team_name", "team_id"]
    )


def run_type_distribution(runs: DataFrame) -> DataFrame:
    """Return the count, reception rate, average distance and average speed for each run type."""
    run_stats_df = aggregate(
        runs,
        ["run_type"],
        "count(*) AS runs",
        "round(100 * count_if(was_received) / count(*), 1) AS pct_received",
        f"{rounded_mean('distance_covered_m', 1)} AS avg_distance_m",
        f"{rounded_mean('speed_avg_kmh', 1)} AS avg_speed_kmh",
    )
    return with_global_row_number(run_stats_df, ["-runs", "run_type"])


def top_runners(
    player_matches: DataFrame, min_minutes_tip: float = 45, limit: int = SHEET_ROWS
) -> DataFrame:
    """Return the top players by run rate across all matches. `min_minutes_tip` excludes small-sample outliers.

    Players are grouped by player name and team name, matching how readers identify them in the report.
    """
    totals_df = aggregate(
        player_matches,
        ["player_name", "team_name"],
        "count(*) AS matches",
        f"{exact_sum('minutes_tip')} AS minutes_tip",
        "sum(off_ball_runs) AS off_ball_runs",
    )
    rates_df = totals_df.filter(f"minutes_tip >= {min_minutes_tip:f}").selectExpr(
        "*", f"{ratio('off_ball_runs', 'minutes_tip', 30)} AS runs_per_30_tip"
    )
    return get_top_n(rates_df, ["-runs_per_30_tip", "player_name", "team_name"], limit)


def dataset_coverage(
    player_matches: DataFrame, team_matches: DataFrame, team_seasons: DataFrame
) -> DataFrame:
    """Return a single row with the number of teams, matches and players in the marts."""
    return combine_counts(
        teams=team_seasons.selectExpr("count(*)"),
        matches=team_matches.selectExpr("count(DISTINCT match_id)"),
        players=player_matches.selectExpr("count(DISTINCT player_id)"),
    )


def team_player_rows(
    player_matches: DataFrame, team_name: str | None = None
) -> DataFrame:
    """Filter player rows by `team_name`, defaulting to the name with the most rows."""
    if team_name is None:
        team_counts_df = aggregate(
            player_matches.filter("team_name IS NOT NULL"),
            ["team_name"],
            "count(*) AS n",
        )
        top_team = get_top_n(team_counts_df, ["-n", "team_name"], 1).first()
        team_name = top_team["team_name"] if top_team else None
    return player_matches.filter(col("team_name") == lit(team_name))
