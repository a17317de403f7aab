"""Player and team marts with event counts and possession-adjusted rates.

Events are always aggregated to the mart's grain before any join, so joins cannot fan out and skewed
match or team keys are partially aggregated within each task. Coarser marts sum counts and minutes
before dividing; averaging match rates would weight a short appearance the same as a full match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.exact import exact_sum, per_30, ratio, rounded_sum, sum_or_zero
from touchline.functions.text import surrogate_key
from touchline.models.measures import (
    MEASURES,
    join_event_totals,
    aggregate_events,
    build_rate_exprs,
    build_sum_exprs,
)
from touchline.operators.relational import aggregate

PLAYER_MATCH_KEY = ("match_id", "player_id")
TEAM_MATCH_KEY = ("match_id", "team_id")

TEAM_MEASURES = (
    "off_ball_runs",
    "runs_in_behind",
    "runs_received",
    "run_distance_m",
    "passing_options",
    "dangerous_options",
    "options_breaking_last_line",
    "on_ball_engagements",
    "counter_press_engagements",
    "forced_backward_passes",
)
TEAM_MATCH_RATES = build_rate_exprs(
    "off_ball_runs_per_30_tip",
    "dangerous_options_per_30_tip",
    "engagements_per_30_otip",
    clock="team_minutes",
)


def player_match_metrics(
    appearances: DataFrame, events: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and rates per player and match, appending the appearance columns listed in `carry`."""
    totals = aggregate_events(events, PLAYER_MATCH_KEY, MEASURES)
    return join_event_totals(appearances, totals, PLAYER_MATCH_KEY).selectExpr(
        "player_match_id",
        "match_id",
        "match_date",
        "fixture",
        "player_id",
        "player_name",
        "team_name",
        "position_acronym",
        "position_group",
        "minutes_played",
        "minutes_tip",
        "minutes_otip",
        "off_ball_runs",
        "runs_in_behind",
        "dangerous_runs",
        "runs_received",
        "run_distance_m",
        "avg_run_speed_kmh",
        "passing_options",
        "dangerous_options",
        "options_received",
        "options_breaking_last_line",
        "option_xthreat",
        *build_rate_exprs(
            "off_ball_runs_per_30_tip",
            "runs_in_behind_per_30_tip",
            "dangerous_runs_per_30_tip",
            "passing_options_per_30_tip",
            "dangerous_options_per_30_tip",
        ),
        "on_ball_engagements",
        "pressing_engagements",
        "counter_press_engagements",
        "recovery_press_engagements",
        "times_beaten",
        "forced_backward_passes",
        "danger_stopped",
        *build_rate_exprs("engagements_per_30_otip", "counter_press_per_30_otip"),
        *carry,
    )


def estimate_team_minutes(appearances: DataFrame) -> DataFrame:
    """Return the name, possession minutes and match metadata for each team with an appearance in a match.

    The feed has no team-level minutes, so they are estimated as the maximum over the team's players.
    This is exact whenever at least one player played the whole match.
    """
    return aggregate(
        appearances,
        TEAM_MATCH_KEY,
        *(
            f"max({name}) AS {name}"
            for name in ("match_date", "fixture", "competition_name", "season_name")
        ),
        "max(team_name) AS team_name",
        "round(max(minutes_tip), 1) AS team_minutes_tip",
        "round(max(minutes_otip), 1) AS team_minutes_otip",
    )


def team_match_summary(
    appearances: DataFrame, events: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and rates per team and match, appending the match columns listed in `carry`.

    Counts are aggregated from events rather than player rows, so they include players missing from the roster.
    """
    totals = aggregate_events(events, TEAM_MATCH_KEY, TEAM_MEASURES)
    return join_event_totals(
        estimate_team_minutes(appearances), totals, TEAM_MATCH_KEY
    ).selectExpr(
        f"{surrogate_key(*TEAM_MATCH_KEY)} AS team_match_id",
        "match_id",
        "match_date",
        "fixture",
        "team_id",
        "team_name",
        "team_minutes_tip",
        "team_minutes_otip",
        *TEAM_MEASURES,
        *TEAM_MATCH_RATES,
        *carry,
    )


def team_season_summary(team_matches: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute each team's totals and pooled rates across matches, also grouping by any columns in `per`."""
    totals = aggregate(
        team_matches,
        [*per, "team_id"],
        "max(team_name) AS team_name",
        "count(*) AS matches_in_sample",
        "min(match_date) AS first_match_date",
        "max(match_date) AS last_match_date",
        f"{rounded_sum('team_minutes_tip', 1)} AS minutes_tip",
        f"{rounded_sum('team_minutes_otip', 1)} AS minutes_otip",
        *(
            f"{rounded_sum(name, 1) if name == 'run_distance_m' else f'sum({name})'} AS {name}"
            for name in TEAM_MEASURES
        ),
    )
    return totals.selectExpr(
        "*",
        *build_rate_exprs(
            "off_ball_runs_per_30_tip",
            "runs_in_behind_per_30_tip",
            "passing_options_per_30_tip",
            "dangerous_options_per_30_tip",
            "engagements_per_30_otip",
            "counter_press_per_30_otip",
        ),
    )


def team_competition_season_summary(
    appearances: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute each team's totals and pooled rates per competition and season."""
    season_keys = ("competition_name", "season_name")
    return team_season_summary(
        team_match_summary(appearances, events, carry=season_keys), per=season_keys
    )


def player_season_summary(appearances: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each player's totals and pooled rates per season, across teams and competitions."""
    player_matches = player_match_metrics(appearances, events, carry=["season_name"])
    totals = aggregate(
        player_matches.filter("player_id IS NOT NULL"),
        ["player_id", "season_name"],
        "max(player_name) AS player_name",
        "count(*) AS appearances",
        *(
            f"{exact_sum(name)} AS {name}"
            for name in ("minutes_played", "minutes_tip", "minutes_otip")
        ),
        *build_sum_exprs(
            "off_ball_runs",
            "passing_options",
            "dangerous_options",
            "on_ball_engagements",
        ),
    )
    return totals.selectExpr(
        "*",
        *build_rate_exprs(
            "off_ball_runs_per_30_tip",
            "passing_options_per_30_tip",
            "dangerous_options_per_30_tip",
            "engagements_per_30_otip",
        ),
    )


def team_phase_summary(phases: DataFrame) -> DataFrame:
    """Aggregate the intermediate phases into possession time per match, team and phase of play.

    Percentages use the rounded seconds, so they can be reproduced from the output values.
    """
    totals = aggregate(
        phases,
        [
            "match_id",
            "team_in_possession_id AS team_id",
            "team_in_possession_name AS team_name",
            "in_possession_phase",
        ],
        "count(*) AS phases",
        f"{rounded_sum('duration_seconds', 1)} AS seconds",
        "count_if(led_to_shot) AS phases_leading_to_shot",
    )
    team_seconds_expr = (
        "sum(rint(seconds * 10)) OVER (PARTITION BY match_id, team_id) / 10"
    )
    return totals.selectExpr("*", f"{team_seconds_expr} AS team_seconds").selectExpr(
        f"{surrogate_key(*TEAM_MATCH_KEY, 'in_possession_phase')} AS team_phase_id",
        "* EXCEPT (team_seconds)",
        f"round({ratio('seconds', 'team_seconds', 100)}, 1) AS pct_of_possession_time",
    )


def player_possession_summary(possessions: DataFrame) -> DataFrame:
    """Aggregate each player's time on the ball, shots and losses, with the provider's expected values."""
    # Grouping by player_name allows a hash aggregate over the events; max(player_name) would force a sort.
    per_match = aggregate(
        possessions.filter("player_id IS NOT NULL"),
        ["player_id", "player_name", "match_id"],
        "count(*) AS possessions",
        "count(duration_seconds) AS timed",
        *(
            f"{exact_sum(name)} AS {name}"
            for name in ("duration_seconds", "xshot", "xloss")
        ),
        "count_if(end_type = 'shot') AS shots",
        "count_if(end_type = 'possession_loss') AS losses",
    )
    return aggregate(
        per_match,
        ["player_id"],
        "max(player_name) AS player_name",
        "count(DISTINCT match_id) AS matches",
        "sum(possessions) AS possessions",
        f"{sum_or_zero('duration_seconds')} AS seconds_on_ball",
        f"try_divide({exact_sum('duration_seconds')}, sum(timed)) AS avg_seconds",
        f"{sum_or_zero('xshot')} AS xshot",
        f"{sum_or_zero('xloss')} AS xloss",
        *build_sum_exprs("shots", "losses"),
    )


def team_pressing_by_third(
    team_matches: DataFrame, engagements: DataFrame
) -> DataFrame:
    """Compute pressing intensity and outcomes per team and third of the pitch.

    `team_matches` is the output of `estimate_team_minutes` or `team_match_summary`. Engagements are
    filtered to its matches so that the rate's numerator and denominator cover the same games.
    """
    per_match = aggregate(
        engagements,
        [*TEAM_MATCH_KEY, "third_start"],
        "count(*) AS engagements",
        "count_if(engagement_type = 'counter_press') AS counter_presses",
        "count_if(was_beaten_by_ball OR was_beaten_by_movement) AS times_beaten",
        "count_if(forced_backward_pass) AS forced_backward_passes",
        f"{exact_sum('closest_distance_m')} AS distance",
        "count(closest_distance_m) AS measured",
    )
    per_third = aggregate(
        per_match.join(
            team_matches.select(*TEAM_MATCH_KEY), list(TEAM_MATCH_KEY), "left_semi"
        ),
        ["team_id", "third_start"],
        *build_sum_exprs(
            "engagements", "counter_presses", "times_beaten", "forced_backward_passes"
        ),
        f"try_divide({exact_sum('distance')}, sum(measured)) AS avg_closest_distance_m",
    )
    teams = aggregate(
        team_matches,
        ["team_id"],
        "max(team_name) AS team_name",
        f"{rounded_sum('team_minutes_otip', 1)} AS minutes_otip",
    )
    return per_third.join(teams, "team_id").selectExpr(
        "team_id",
        "third_start",
        "team_name",
        "minutes_otip",
        "engagements",
        "counter_presses",
        "times_beaten",
        "forced_backward_passes",
        "avg_closest_distance_m",
        f"{per_30('engagements', 'minutes_otip')} AS engagements_per_30_otip",
    )
