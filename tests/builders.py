"""Builders for test feed rows and files. All teams, players and matches in the tests are fictional."""

import csv
import io
import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.sources.schemas import EVENT_COLUMNS, FEED_COLUMNS, PHASE_COLUMNS, to_ddl

LANDED_AT = datetime(2025, 3, 1, 12)
NORTH = {"id": 10, "short_name": "North"}
SOUTH = {"id": 20, "short_name": "South"}


def player(player_id, team_id, played=90.0, tip=30.0, otip=30.0, **fields):
    return {
        "id": player_id,
        "team_id": team_id,
        "short_name": f"Player {player_id}",
        "player_role": {"acronym": "CM", "position_group": "Midfield"},
        "playing_time": {
            "total": {
                "minutes_played": played,
                "minutes_tip": tip,
                "minutes_otip": otip,
            }
        },
        **fields,
    }


def document(match_id, players, **fields):
    return {
        "id": match_id,
        "date_time": "2024-11-01T18:00:00Z",
        "home_team": NORTH,
        "away_team": SOUTH,
        "players": players,
        "filename": f"match_info/{match_id}_match.json",
        "landed_at": LANDED_AT,
        **fields,
    }


def event(match_id, event_id, player_id, team_id, event_type="off_ball_run", **fields):
    return {
        "match_id": match_id,
        "event_id": None if event_id is None else str(event_id),
        "event_type": event_type,
        "event_subtype": {
            "off_ball_run": "support",
            "on_ball_engagement": "pressing",
        }.get(event_type),
        "player_id": player_id,
        "team_id": team_id,
        "filename": f"dynamic_events/{match_id}_dynamic_events.csv",
        "landed_at": LANDED_AT,
        **fields,
    }


def phase(match_id, index, team_id, **fields):
    return {
        "match_id": match_id,
        "index": index,
        "duration": 10.0,
        "team_in_possession_id": team_id,
        "team_in_possession_phase_type": "create",
        "filename": f"phases_of_play/{match_id}_phases_of_play.csv",
        "landed_at": LANDED_AT,
        **fields,
    }


def make_two_matches():
    """Return match documents and events for a home-and-away pair of matches that pass all data quality checks."""
    first_roster = [
        player(101, 10, tip=30.04, otip=25.0),
        player(102, 10, played=12.0, tip=0.0, otip=4.0),
        player(103, 10, played=None, tip=None, otip=None),
        player(201, 20, tip=25.0, otip=30.04),
    ]
    second_roster = [
        player(101, 10, tip=15.0, otip=40.0),
        player(201, 20, tip=40.0, otip=15.0),
    ]
    documents = [
        document(1, first_roster),
        document(
            2, second_roster, date_time="2024-11-08", home_team=SOUTH, away_team=NORTH
        ),
    ]
    events = [
        event(1, 1, 101, 10, distance_covered=10.0, speed_avg=18.0, received=True),
        event(1, 2, 101, 10, distance_covered=20.5, speed_avg=21.0),
        event(1, 3, 102, 10, received=False),
        event(1, 4, 103, 10, distance_covered=5.0, speed_avg=16.0, received=False),
        event(
            1,
            5,
            201,
            20,
            "on_ball_engagement",
            event_subtype="counter_press",
            beaten_by_movement=True,
        ),
        event(1, 6, 101, 10, "passing_option", dangerous=True, xthreat=0.0125),
        event(1, 7, 101, 10, "player_possession"),
        event(2, 1, 101, 10, distance_covered=8.0, speed_avg=17.0, received=True),
    ]
    return documents, events


def to_csv_text(rows, columns, line_terminator="\n"):
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(columns), extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_raw_files(documents=(), events=(), phases=()):
    """Serialize rows to JSON or CSV, grouped by `filename`, and return a mapping of path to file content."""
    files = {
        row["filename"]: json.dumps(
            {key: row[key] for key in row if key not in ("filename", "landed_at")}
        )
        for row in documents
    }
    for rows, columns in ((events, EVENT_COLUMNS), (phases, PHASE_COLUMNS)):
        for path in sorted({row["filename"] for row in rows}):
            files[path] = to_csv_text(
                [row for row in rows if row["filename"] == path], columns
            )
    return files


def make_provider_rows(files):
    return [
        {"path": path, "published_at": LANDED_AT, "content": content}
        for path, content in files.items()
    ]


def write_files(output_dir, files):
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content.encode())


def make_arrow_feed(name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(FEED_COLUMNS[name])))
    )


def make_feed_df(spark, name, rows):
    return spark.createDataFrame(
        make_arrow_feed(name, rows), to_ddl(FEED_COLUMNS[name])
    )


def write_feeds(output_dir, **tables):
    """Write every feed table to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in FEED_COLUMNS:
        pq.write_table(
            make_arrow_feed(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
