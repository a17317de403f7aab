"""Entry points that run each analysis directly on a feed directory.

Trained models and sketches are stored under `warehouse_dir`, by default in the shared working directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import players, reception, sketches, styles, tactics, teams
from touchline.models import marts
from touchline.models.queries import (
    load_mart_inputs,
    player_match_metrics,
    stg_matches,
    team_match_summary,
)
from touchline.sources.feeds import Feeds
from touchline.sources.warehouse import Warehouse

HELD_OUT_FROM = datetime(2026, 1, 1)


def _read_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Feeds(spark, feed_dir).read("dynamic_events")


def team_rolling_form(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each team's running and pressing rates after every match, over a rolling five-match window."""
    return teams.rolling_form(team_match_summary(spark, feed_dir))


def opponent_adjusted_run_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each team's run rate, adjusted for opponents faced and number of matches played."""
    team_matches_df = marts.team_match_summary(
        *load_mart_inputs(spark, feed_dir), carry=["competition_name"]
    )
    return teams.opponent_adjusted_run_rates(team_matches_df)


def passing_network(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build each team's network of passing options between players."""
    return tactics.passing_network(_read_events(spark, feed_dir))


def passing_network_centrality(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute player centrality in each team's network of completed passes."""
    return tactics.passing_centrality(_read_events(spark, feed_dir))


def events_by_phase(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate each team's events by the phase of play in which they began."""
    return tactics.events_by_phase(
        _read_events(spark, feed_dir), Feeds(spark, feed_dir).read("phases_of_play")
    )


def pressing_chains(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return every pressing sequence with its size and outcome."""
    return tactics.pressing_chains(_read_events(spark, feed_dir))


def run_zone_heatmap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bin the end locations of each team's off-ball runs into a 6x4 grid of zones."""
    return tactics.run_zone_heatmap(
        _read_events(spark, feed_dir), stg_matches(spark, feed_dir)
    )


def player_position_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each player's rate percentiles within their position group."""
    return players.position_percentiles(player_match_metrics(spark, feed_dir))


def similar_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by off-ball profile."""
    return players.similar_players(player_match_metrics(spark, feed_dir))


def player_style_clusters(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster players into six playing styles and return each player's assignment."""
    profiles_df = players.build_profiles(player_match_metrics(spark, feed_dir))
    return styles.fit_styles(profiles_df, Warehouse(spark, warehouse_dir))


def pass_reception_model(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    held_out_from: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Train a model and predict the reception probability of each attempted pass."""
    return reception.train_and_score(
        _read_events(spark, feed_dir), Warehouse(spark, warehouse_dir), held_out_from
    )


def approx_event_cardinalities(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct event, match and player counts per arrival month and overall, using stored sketches."""
    monthly_sketches_df = sketches.monthly_sketches(_read_events(spark, feed_dir))
    return sketches.cardinalities(
        Warehouse(spark, warehouse_dir).store(
            "marts", "monthly_event_sketches", monthly_sketches_df
        )
    )


def approx_speed_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute approximate speed quantiles for each type of run and engagement."""
    return sketches.speed_quantiles(_read_events(spark, feed_dir))
