"""Queries that compute each model directly from a feed directory, without persisting anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.models import intermediate, marts, staging
from touchline.sources.feeds import Feeds


def load_mart_inputs(spark: SparkSession, feed_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the appearances and events used to build the player and team marts."""
    feeds = Feeds(spark, feed_dir)
    return intermediate.appearances(feeds.read("match_info")), feeds.read(
        "dynamic_events"
    )


def stg_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return one flattened, typed row per match document."""
    return staging.matches(Feeds(spark, feed_dir).documents()).drop("_loaded_at")


def stg_match_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the roster for each match, including unused substitutes."""
    return staging.stage_match_players(Feeds(spark, feed_dir).documents()).drop(
        "_loaded_at"
    )


def int_player_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the player appearances in each match, with team name and minutes."""
    appearances = intermediate.appearances(Feeds(spark, feed_dir).read("match_info"))
    return appearances.drop("match_date", "fixture", "competition_name", "season_name")


def int_off_ball_runs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return off-ball runs as a keyed table."""
    return intermediate.off_ball_runs(Feeds(spark, feed_dir).read("dynamic_events"))


def int_passing_options(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return passing options as a keyed table."""
    return intermediate.passing_options(Feeds(spark, feed_dir).read("dynamic_events"))


def int_on_ball_engagements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return defensive engagements as a keyed table."""
    return intermediate.on_ball_engagements(
        Feeds(spark, feed_dir).read("dynamic_events")
    )


def int_player_possessions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return player possessions as a keyed table."""
    return intermediate.select_player_possessions(
        Feeds(spark, feed_dir).read("dynamic_events")
    )


def int_phases_of_play(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return phases of play as a keyed table."""
    return intermediate.phases_of_play(Feeds(spark, feed_dir).read("phases_of_play"))


def player_match_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the main mart: counts and possession-adjusted rates per player and match."""
    return marts.player_match_metrics(*load_mart_inputs(spark, feed_dir))


def team_match_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return counts and possession-adjusted rates per team and match."""
    return marts.team_match_summary(*load_mart_inputs(spark, feed_dir))


def team_season_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's totals and pooled rates over all loaded matches."""
    return marts.team_season_summary(team_match_summary(spark, feed_dir))


def team_competition_season_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's totals and pooled rates per competition and season."""
    return marts.team_competition_season_summary(*load_mart_inputs(spark, feed_dir))


def player_season_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's totals and pooled rates per season."""
    return marts.player_season_summary(*load_mart_inputs(spark, feed_dir))


def team_phase_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return possession time per match, team and phase of play."""
    return marts.team_phase_summary(int_phases_of_play(spark, feed_dir))


def player_possession_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's time on the ball, shots and possession losses."""
    return marts.player_possession_summary(int_player_possessions(spark, feed_dir))


def team_pressing_by_third(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return pressing intensity and outcomes per team and third of the pitch."""
    appearances, events = load_mart_inputs(spark, feed_dir)
    return marts.team_pressing_by_third(
        marts.estimate_team_minutes(appearances),
        intermediate.on_ball_engagements(events),
    )
