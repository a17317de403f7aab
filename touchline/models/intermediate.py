"""Intermediate layer: one keyed table per entity, with boolean columns named as predicates.

Event ids and phase indexes restart in every match, so each surrogate key starts with the match id. Duplicate
rows are kept so that the data quality checks can detect them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.text import fixture_label, surrogate_key
from touchline.models import staging
from touchline.models.vocabulary import IS_ENGAGEMENT, IS_OPTION, IS_POSSESSION, IS_RUN

_APPEARANCE_COLUMNS = (
    f"{surrogate_key('match_id', 'player_id')} AS player_match_id",
    "match_id",
    "player_id",
    "team_id",
    "team_name",
    "player_short_name AS player_name",
    "position_acronym",
    "position_group",
    "shirt_number",
    "minutes_played",
    "minutes_tip",
    "minutes_otip",
    "goals",
    "yellow_cards",
    "red_cards",
)

_MATCH_CONTEXT_COLUMNS = (
    "match_date",
    f"{fixture_label('home_team_name', 'away_team_name')} AS fixture",
    "competition_name",
    "season_name",
)


def _select_players_with_minutes(rosters: DataFrame) -> DataFrame:
    """Filter to players with minutes played and add `team_name`. A team listed as home and away keeps both names."""
    team_names_expr = """CASE
        WHEN team_id = home_team_id AND team_id = away_team_id
            THEN array_distinct(array(home_team_name, away_team_name))
        WHEN team_id = home_team_id THEN array(home_team_name)
        WHEN team_id = away_team_id THEN array(away_team_name)
    END"""
    return rosters.filter("minutes_played > 0").selectExpr(
        "*", f"explode_outer({team_names_expr}) AS team_name"
    )


def player_matches(matches: DataFrame, match_players: DataFrame) -> DataFrame:
    """Return the players who played in each match, with the three minutes columns used as rate denominators.

    `minutes_tip` is time on the pitch with the team in possession, `minutes_otip` with the opponent in possession.
    """
    return _select_players_with_minutes(
        match_players.join(matches, "match_id", "left")
    ).selectExpr(*_APPEARANCE_COLUMNS)


def with_match_context(player_appearances: DataFrame, matches: DataFrame) -> DataFrame:
    """Join the match date, fixture, competition and season onto `player_matches` rows, as input for the marts."""
    return player_appearances.join(
        matches.selectExpr("match_id", *_MATCH_CONTEXT_COLUMNS), "match_id"
    )


def appearances(documents: DataFrame) -> DataFrame:
    """Build the same rows as `with_match_context` directly from the documents, in one pass without a shuffle."""
    return _select_players_with_minutes(staging.stage_rosters(documents)).selectExpr(
        *_APPEARANCE_COLUMNS, *_MATCH_CONTEXT_COLUMNS
    )


@dataclass(frozen=True)
class EventSelection:
    """A table defined by a filter and a projection over events, both given as SQL expressions."""

    condition: str
    columns: tuple[str, ...]

    def of(self, events: DataFrame) -> DataFrame:
        return events.filter(self.condition).selectExpr(*self.columns)


def _make_event_selection(
    condition: str, key_col: str, *columns: str
) -> EventSelection:
    common_columns = (
        f"{surrogate_key('match_id', 'event_id')} AS {key_col}",
        "event_id",
        "match_id",
        "period",
        "minute_start",
        "duration AS duration_seconds",
        "player_id",
        "player_name",
        "team_id",
        "team_shortname AS team_name",
        "player_position AS position_acronym",
    )
    return EventSelection(condition, common_columns + columns)


RUNS = _make_event_selection(
    IS_RUN,
    "run_id",
    "event_subtype AS run_type",
    "x_start",
    "y_start",
    "x_end",
    "y_end",
    "third_start",
    "third_end",
    "distance_covered AS distance_covered_m",
    "speed_avg AS speed_avg_kmh",
    "dangerous AS is_dangerous",
    "targeted AS was_targeted",
    "received AS was_received",
    "intended_run_behind AS is_run_in_behind",
    "break_defensive_line AS breaks_defensive_line",
    "xthreat",
    "lead_to_shot AS led_to_shot",
    "lead_to_goal AS led_to_goal",
)


def off_ball_runs(events: DataFrame) -> DataFrame:
    """Select off-ball runs: runs made while a team-mate has the ball."""
    return RUNS.of(events)


PASSING_OPTIONS_SPEC = _make_event_selection(
    IS_OPTION,
    "passing_option_id",
    "player_in_possession_id",
    "player_in_possession_name",
    "x_start",
    "y_start",
    "third_start",
    "xthreat",
    "dangerous AS is_dangerous",
    "difficult_pass_target AS is_difficult_target",
    "targeted AS was_targeted",
    "received AS was_received",
    "received_in_space AS was_received_in_space",
    "first_line_break AS breaks_first_line",
    "last_line_break AS breaks_last_line",
)


def passing_options(events: DataFrame) -> DataFrame:
    """Select passing options: events where a player is available to receive a pass."""
    return PASSING_OPTIONS_SPEC.of(events)


ENGAGEMENTS_SPEC = _make_event_selection(
    IS_ENGAGEMENT,
    "engagement_id",
    "event_subtype AS engagement_type",
    "player_in_possession_id",
    "player_in_possession_name",
    "x_start",
    "y_start",
    "third_start",
    "distance_covered AS distance_covered_m",
    "speed_avg AS speed_avg_kmh",
    "interplayer_distance_min AS closest_distance_m",
    "beaten_by_possession AS was_beaten_by_ball",
    "beaten_by_movement AS was_beaten_by_movement",
    "stop_possession_danger AS stopped_danger",
    "reduce_possession_danger AS reduced_danger",
    "force_backward AS forced_backward_pass",
    "pressing_chain AS part_of_pressing_chain",
)


def on_ball_engagements(events: DataFrame) -> DataFrame:
    """Select on-ball engagements: events where a defender presses or contains the player on the ball."""
    return ENGAGEMENTS_SPEC.of(events)


POSSESSIONS_SPEC = _make_event_selection(
    IS_POSSESSION, "possession_id", "xshot", "xloss", "end_type"
)


def select_player_possessions(events: DataFrame) -> DataFrame:
    """Select player possessions, with their shot and loss probabilities and how each one ended."""
    return POSSESSIONS_SPEC.of(events)


def phases_of_play(phases: DataFrame) -> DataFrame:
    """Select phases of play: intervals in which one team has the ball and the other holds one defensive shape."""
    return phases.selectExpr(
        f"{surrogate_key('match_id', 'index')} AS phase_id",
        "index AS phase_index",
        "match_id",
        "period",
        "minute_start",
        "duration AS duration_seconds",
        "team_in_possession_id",
        "team_in_possession_shortname AS team_in_possession_name",
        "team_in_possession_phase_type AS in_possession_phase",
        "team_out_of_possession_phase_type AS out_of_possession_phase",
        "third_start",
        "third_end",
        "team_possession_loss_in_phase AS lost_possession",
        "team_possession_lead_to_shot AS led_to_shot",
        "team_possession_lead_to_goal AS led_to_goal",
    )
