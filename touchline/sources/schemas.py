"""Schemas and file types for all provider data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

# The event file's modelled columns. Four event types share this schema, so most columns are null in any given row.
EVENT_COLUMNS = {
    "match_id": "bigint",
    "event_id": "string",
    "event_type": "string",
    "event_subtype": "string",
    "period": "bigint",
    "minute_start": "bigint",
    "frame_start": "bigint",
    "duration": "double",
    "player_id": "bigint",
    "player_name": "string",
    "player_position": "string",
    "team_id": "bigint",
    "team_shortname": "string",
    "player_in_possession_id": "bigint",
    "player_in_possession_name": "string",
    "x_start": "double",
    "y_start": "double",
    "x_end": "double",
    "y_end": "double",
    "third_start": "string",
    "third_end": "string",
    "distance_covered": "double",
    "speed_avg": "double",
    "interplayer_distance_min": "double",
    "xthreat": "double",
    "xshot": "double",
    "xloss": "double",
    "end_type": "string",
    "dangerous": "boolean",
    "targeted": "boolean",
    "received": "boolean",
    "intended_run_behind": "boolean",
    "break_defensive_line": "boolean",
    "lead_to_shot": "boolean",
    "lead_to_goal": "boolean",
    "difficult_pass_target": "boolean",
    "received_in_space": "boolean",
    "first_line_break": "boolean",
    "last_line_break": "boolean",
    "beaten_by_possession": "boolean",
    "beaten_by_movement": "boolean",
    "stop_possession_danger": "boolean",
    "reduce_possession_danger": "boolean",
    "force_backward": "boolean",
    "pressing_chain": "boolean",
}

PHASE_COLUMNS = {
    "match_id": "bigint",
    "index": "bigint",
    "period": "bigint",
    "minute_start": "bigint",
    "frame_start": "bigint",
    "frame_end": "bigint",
    "duration": "double",
    "team_in_possession_id": "bigint",
    "team_in_possession_shortname": "string",
    "team_in_possession_phase_type": "string",
    "team_out_of_possession_phase_type": "string",
    "third_start": "string",
    "third_end": "string",
    "team_possession_loss_in_phase": "boolean",
    "team_possession_lead_to_shot": "boolean",
    "team_possession_lead_to_goal": "boolean",
}

DOCUMENT_COLUMNS = {
    "id": "bigint",
    "date_time": "string",
    "competition_edition": "struct<competition: struct<name: string>, season: struct<name: string>>",
    "home_team": "struct<id: bigint, short_name: string>",
    "away_team": "struct<id: bigint, short_name: string>",
    "home_team_score": "bigint",
    "away_team_score": "bigint",
    "stadium": "struct<name: string>",
    "pitch_length": "double",
    "pitch_width": "double",
    "players": """array<struct<
        id: bigint, team_id: bigint, number: bigint,
        short_name: string, first_name: string, last_name: string, birthday: string,
        player_role: struct<acronym: string, position_group: string>,
        start_time: string, end_time: string,
        goal: bigint, own_goal: bigint, yellow_card: bigint, red_card: bigint,
        playing_time: struct<total: struct<minutes_played: double, minutes_tip: double, minutes_otip: double>>
    >>""",
}

_ARRIVAL_COLUMNS = {"filename": "string", "landed_at": "timestamp_ntz"}

# Schemas of the Parquet tables in a feed folder.
FEED_COLUMNS = {
    "match_info": DOCUMENT_COLUMNS | _ARRIVAL_COLUMNS,
    "dynamic_events": EVENT_COLUMNS | _ARRIVAL_COLUMNS,
    "phases_of_play": PHASE_COLUMNS | _ARRIVAL_COLUMNS,
    "match_index": {
        "id": "bigint",
        "date_time": "string",
        "home_team_name": "string",
        "away_team_name": "string",
        "last_modified": "timestamp_ntz",
    },
    "landed_files": {
        "path": "string",
        "size_bytes": "bigint",
        "landed_at": "timestamp_ntz",
        "source_modified_at": "timestamp_ntz",
    },
    "provider_files": {
        "path": "string",
        "published_at": "timestamp_ntz",
        "content": "string",
    },
    "partner_matches": {
        "partner_match_id": "bigint",
        "provider_match_id": "bigint",
        "match_date": "date",
        "home_team_id": "bigint",
        "home_team_name": "string",
        "home_score": "bigint",
        "away_team_id": "bigint",
        "away_team_name": "string",
        "away_score": "bigint",
    },
    "partner_lineups": {
        "partner_match_id": "bigint",
        "partner_team_id": "bigint",
        "partner_player_id": "bigint",
        "player_name": "string",
        "shirt_number": "bigint",
        "shots": "bigint",
        "xg": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {type_name}" for name, type_name in columns.items())


@dataclass(frozen=True)
class FileType:
    """A type of per-match file, stored at `<folder>/<match id>_<label>.<extension>`."""

    folder: str
    label: str
    extension: str
    columns: Mapping[str, str]

    def matches(self, path: str) -> str:
        """Return a SQL predicate checking that `path` is directly in this type's folder and has its extension."""
        return (
            f"(startswith({path}, '{self.folder}/') AND endswith({path}, '.{self.extension}')"
            f" AND locate('/', {path}, {len(self.folder) + 2}) = 0)"
        )

    def path_of(self, match_id: str) -> str:
        """Return a SQL expression for the path of a match's file of this type."""
        return f"concat('{self.folder}/', string({match_id}), '_{self.label}.{self.extension}')"

    def match_id_of(self, path: str) -> str:
        """Return a SQL expression for the match id in `path`; null for amendments, leftover files and other types."""
        pattern = (
            rf"^{self.folder}/([1-9][0-9]{{0,17}})_{self.label}\.{self.extension}\z"
        )
        return f"bigint(nullif(regexp_extract({path}, r'{pattern}', 1), ''))"


def matches_any_file_type(file_types: Iterable[FileType], path: str) -> str:
    """Return a SQL predicate checking that `path` matches any of the file types."""
    return "(" + " OR ".join(file_type.matches(path) for file_type in file_types) + ")"


DOCUMENT_FILES = FileType("match_info", "match", "json", DOCUMENT_COLUMNS)
EVENT_FILES = FileType("dynamic_events", "dynamic_events", "csv", EVENT_COLUMNS)
PHASE_FILES = FileType("phases_of_play", "phases_of_play", "csv", PHASE_COLUMNS)

# A match is complete once these have landed. Phases are an optional third type.
CORE_FILE_TYPES = (DOCUMENT_FILES, EVENT_FILES)
ALL_FILE_TYPES = (*CORE_FILE_TYPES, PHASE_FILES)
CSV_FILE_TYPES = (EVENT_FILES, PHASE_FILES)


class NoFilesError(FileNotFoundError):
    """Raised when a file type has no files, which usually means a wrong folder or a skipped ingestion step."""

    def __init__(self, file_type: FileType):
        super().__init__(f"No file matches {file_type.folder}/*.{file_type.extension}")
