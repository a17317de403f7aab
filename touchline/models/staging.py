"""Staging models that flatten match documents without dropping rows or changing values."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from touchline.functions.conversions import parse_timestamp_ntz

PROVENANCE_COLUMNS = ("_source_file", "_loaded_at")

_MATCH_COLUMN_EXPRS = (
    "competition_edition.competition.name AS competition_name",
    "competition_edition.season.name AS season_name",
    "home_team.id AS home_team_id",
    "home_team.short_name AS home_team_name",
    "away_team.id AS away_team_id",
    "away_team.short_name AS away_team_name",
    "home_team_score",
    "away_team_score",
    "stadium.name AS stadium_name",
    "pitch_length",
    "pitch_width",
)

# Maps each roster column to its field path within an element of `players`.
_PLAYER_FIELD_MAP = {
    "player_id": "id",
    "team_id": "team_id",
    "player_short_name": "short_name",
    "player_first_name": "first_name",
    "player_last_name": "last_name",
    "birthday": "birthday",
    "shirt_number": "number",
    "position_acronym": "player_role.acronym",
    "position_group": "player_role.position_group",
    "start_time": "start_time",
    "end_time": "end_time",
    "goals": "goal",
    "own_goals": "own_goal",
    "yellow_cards": "yellow_card",
    "red_cards": "red_card",
    "minutes_played": "playing_time.total.minutes_played",
    "minutes_tip": "playing_time.total.minutes_tip",
    "minutes_otip": "playing_time.total.minutes_otip",
}
_UNUSED_DOWNSTREAM = {
    "player_first_name",
    "player_last_name",
    "birthday",
    "start_time",
    "end_time",
    "own_goals",
}


def _build_player_array_exprs(columns: Collection[str]) -> list[str]:
    """Build one array expression per roster column. Exploding `players` would prevent nested schema pruning."""
    return [f"players.{_PLAYER_FIELD_MAP[name]} AS {name}" for name in columns]


def _explode_players(df: DataFrame, columns: Collection[str]) -> DataFrame:
    return df.selectExpr(
        f"* EXCEPT ({', '.join(columns)})", f"inline(arrays_zip({', '.join(columns)}))"
    )


def _flatten_documents(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    flattened = documents.selectExpr(
        "id",
        f"{parse_timestamp_ntz('date_time')} AS kick_off",
        *_MATCH_COLUMN_EXPRS,
        *extra_exprs,
    )
    return flattened.selectExpr(
        "id AS match_id",
        "kick_off AS kicked_off_at",
        "date(kick_off) AS match_date",
        "* EXCEPT (id, kick_off)",
    )


def matches(documents: DataFrame) -> DataFrame:
    """Return one typed row per match. Kick-off keeps the source's local time and is null if unparseable."""
    return _flatten_documents(documents, *PROVENANCE_COLUMNS)


def stage_match_players(documents: DataFrame) -> DataFrame:
    """Return one row per roster entry, including unused substitutes and duplicates."""
    player_arrays = documents.selectExpr(
        "id AS match_id",
        *_build_player_array_exprs(_PLAYER_FIELD_MAP),
        *PROVENANCE_COLUMNS,
    )
    return _explode_players(player_arrays, _PLAYER_FIELD_MAP).selectExpr(
        "match_id", *_PLAYER_FIELD_MAP, *PROVENANCE_COLUMNS
    )


def stage_rosters(documents: DataFrame) -> DataFrame:
    """Return the player and match columns used downstream. Both come from one document, so no join is needed."""
    required_cols = [
        name for name in _PLAYER_FIELD_MAP if name not in _UNUSED_DOWNSTREAM
    ]
    return _explode_players(
        _flatten_documents(documents, *_build_player_array_exprs(required_cols)),
        required_cols,
    )
