"""Report queries computed directly from a feed directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.models import marts
from touchline.models import queries as models
from touchline.operators.relational import filter_by_ids
from touchline.reports import sheets


def match_player_sheet(
    spark: SparkSession, feed_dir: str, match_id: int | None = None
) -> DataFrame:
    """Return player minutes and event counts, limited to 12 rows per match."""
    return sheets.match_player_sheet(
        models.player_match_metrics(spark, feed_dir), match_id
    )


def match_top_run_rates(
    spark: SparkSession, feed_dir: str, match_id: int | None = None
) -> DataFrame:
    """Return the top 12 players in each match by runs per 30 minutes of possession."""
    return sheets.match_top_run_rates(
        models.player_match_metrics(spark, feed_dir), match_id
    )


def match_phase_profile(
    spark: SparkSession, feed_dir: str, match_id: int | None = None
) -> DataFrame:
    """Return each team's phases of play per match, ranked by share of possession."""
    return sheets.match_phase_profile(
        models.team_phase_summary(spark, feed_dir), match_id
    )


def fixture_team_sheet(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return event counts for both teams in every match, numbered in date order."""
    return sheets.fixture_team_sheet(models.team_match_summary(spark, feed_dir))


def season_team_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return team totals and rates, ranked by match count."""
    return sheets.season_team_table(models.team_season_summary(spark, feed_dir))


def team_rate_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank all teams by off-ball run rate."""
    return sheets.team_rate_ranking(models.team_season_summary(spark, feed_dir))


def run_type_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank off-ball run types by descending frequency."""
    return sheets.run_type_distribution(models.int_off_ball_runs(spark, feed_dir))


def top_runners(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top 12 players by run rate among those with at least 45 minutes in possession."""
    return sheets.top_runners(models.player_match_metrics(spark, feed_dir))


def dataset_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the teams, matches and players in the marts."""
    inputs = models.load_mart_inputs(spark, feed_dir)
    team_matches = marts.team_match_summary(*inputs)
    return sheets.dataset_coverage(
        marts.player_match_metrics(*inputs),
        team_matches,
        marts.team_season_summary(team_matches),
    )


def team_player_rows(
    spark: SparkSession, feed_dir: str, team_name: str | None = None
) -> DataFrame:
    """Compute player match metrics for one team, using only the events from its matches."""
    appearances_df, events_df = models.load_mart_inputs(spark, feed_dir)
    players_df = sheets.team_player_rows(appearances_df, team_name)
    return marts.player_match_metrics(
        players_df,
        filter_by_ids(events_df, "match_id", players_df.select("match_id").distinct()),
    )
