"""Small synthetic feeds covering edge cases: nulls, duplicates, ties and corrupted files."""

import random
from datetime import date, datetime, timedelta

from tests.builders import (
    to_csv_text,
    document,
    event,
    make_provider_rows,
    phase,
    player,
    make_raw_files,
)
from touchline.models import vocabulary
from touchline.sources.schemas import EVENT_COLUMNS

LARGE_ID = 2**53 + 1
MATCH_IDS = [*range(1, 16), LARGE_ID]
TEAM_NAMES = {
    1: "Åby Town",
    2: 'Зенит, "B"',
    3: " padded ",
    4: "Åby Town",
    5: "\U0001f981 Lions",
    LARGE_ID: "Ａjax",
}

# Values whose sums, means and rates often fall exactly on a rounding tie or a zone boundary.
DOUBLE_VALUES = [
    0.05,
    0.15,
    0.25,
    0.35,
    1.005,
    2.675,
    0.00005,
    0.7,
    15.0,
    17.5,
    -17.5,
    17.0,
    -0.05,
    0.0,
    140.0,
]
POSSESSION_MINUTES = [16.0, 48.0, 9.6, 22.5, 30.05, 44.95, 3.2, 0.04, 0.0, -1.0]
VALUES_BY_TYPE = {
    "double": DOUBLE_VALUES,
    "boolean": [True, True, False],
    "string": ["", "shot", 'a, "b"'],
    "bigint": [1, 2],
}
KICK_OFFS = [
    "2025-03-06T02:30:00Z",
    "2025-03-06 02:30:00",
    " 2025-03-07T23:30:00-05:00 ",
    "2025-03-07T00:15+10:00",
    "2025-03-08T10:00:00.25Z",
    "2025-03-09T02:30:00",
    "2025-03-09",
    "2025-02-30",
    "to be confirmed",
]
# The first timestamp falls in a daylight saving gap in the test session's time zone, 72 hours after a kick-off.
INGESTION_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 0, 0, 500000),
    datetime(2026, 1, 1),
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)

    def inject_nulls(row, non_nullable=(), null_rate=0.06):
        protected_columns = (*non_nullable, "filename", "landed_at")
        return {
            key: value if key in protected_columns or rng.random() > null_rate else None
            for key, value in row.items()
        }

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    def make_player_id(team_id, shirt_number):
        return team_id + 1000 * shirt_number

    teams_by_match = {
        match_id: (rng.choice(list(TEAM_NAMES)), rng.choice(list(TEAM_NAMES)))
        for match_id in [*MATCH_IDS, 50, 51, 99]
    }

    def make_roster_entry(team_id, shirt_number):
        role = {
            "acronym": "CM",
            "position_group": rng.choice(["Midfield", "Other", "midfield", None]),
        }
        minutes = inject_nulls(
            {
                "played": rng.choice([90.0, 45.0, 45.5, 0.0]),
                "tip": rng.choice(POSSESSION_MINUTES),
            }
        )
        id_offset = 500 * (rng.random() < 0.15)
        row = player(
            make_player_id(team_id, shirt_number) + id_offset,
            team_id,
            **minutes,
            otip=rng.choice(POSSESSION_MINUTES),
            player_role=role,
        )
        return inject_nulls(
            {
                **row,
                "number": shirt_number,
                "short_name": rng.choice(["A. Ó", "a. o", "Z"]),
            },
            null_rate=0.03,
        )

    def make_match_document(match_id):
        roster = [
            make_roster_entry(team_id, shirt_number)
            for team_id in teams_by_match[match_id]
            for shirt_number in range(1, 10)
        ]
        home, away = (
            inject_nulls(
                {"id": team_id, "short_name": TEAM_NAMES[team_id] + rng.choice("   x")}
            )
            for team_id in teams_by_match[match_id]
        )
        row = document(
            match_id,
            (
                []
                if match_id == 3
                else [*add_duplicates(roster), *([None] if match_id == 4 else [])]
            ),
            date_time=rng.choice(KICK_OFFS),
            home_team=home,
            away_team=away,
            competition_edition=inject_nulls(
                {"competition": {"name": "Cup"}, "season": {"name": rng.choice("12")}}
            ),
            pitch_length=rng.choice([105.0, 102.0, 0.0]),
            pitch_width=68.0,
        )
        return inject_nulls(row, non_nullable=["id"], null_rate=0.04)

    def make_match_event(match_id):
        team_id = rng.choice(teams_by_match[match_id])
        row = {
            name: rng.choice(VALUES_BY_TYPE[data_type])
            for name, data_type in EVENT_COLUMNS.items()
        }
        event_type = rng.choice([*vocabulary.EVENT_TYPES * 5, "Off_Ball_Run", ""])
        row |= event(
            match_id,
            rng.randrange(150),
            make_player_id(team_id, rng.randrange(1, 11)),
            team_id,
            event_type,
        )
        row |= {
            "event_subtype": rng.choice(
                ["behind", "pressing", "counter_press", "recovery_press", "behind "]
            ),
            "player_in_possession_id": make_player_id(team_id, rng.randrange(1, 5)),
            "frame_start": rng.choice([40, 41]) * rng.randrange(-2, 30),
            "landed_at": rng.choice(INGESTION_TIMES[: 2 + match_id % 2]),
        }
        return inject_nulls(row)

    def make_match_phase(match_id):
        start = 40 * rng.randrange(-2, 30)
        team_id = rng.choice(teams_by_match[match_id])
        row = phase(
            match_id,
            rng.randrange(40),
            team_id,
            frame_start=start,
            duration=rng.choice(DOUBLE_VALUES),
        )
        row |= {
            "frame_end": rng.choice(
                [
                    start - 1,
                    start,
                    start + 1,
                    start + 40,
                    start + 123,
                    start + 700,
                    2**62,
                ]
            ),
            "team_in_possession_shortname": rng.choice(
                [TEAM_NAMES[team_id], TEAM_NAMES[team_id].upper()]
            ),
            "team_in_possession_phase_type": rng.choice(["create", "finish", "Finish"]),
            "team_possession_lead_to_shot": rng.random() < 0.5,
        }
        return inject_nulls(row)

    documents = [make_match_document(match_id) for match_id in MATCH_IDS]
    events = add_duplicates(
        [
            make_match_event(match_id)
            for match_id in [*MATCH_IDS[1:], 99]
            for _ in range(120)
        ]
    )
    phases = add_duplicates(
        [
            make_match_phase(match_id)
            for match_id in [*MATCH_IDS[2:], 99]
            for _ in range(12)
        ]
    )

    republished_ids = [1, 2, 5, 50, 51]
    files = make_raw_files(
        [make_match_document(match_id) for match_id in republished_ids],
        phases=[
            make_match_phase(match_id) for match_id in republished_ids for _ in range(8)
        ],
    )
    for match_id in republished_ids:
        columns = [
            *rng.sample(list(EVENT_COLUMNS)[3:], 38),
            "weather",
            "event_type",
            "event_id",
            "match_id",
        ]
        rows = [
            {**make_match_event(match_id), "weather": rng.choice(["1", "2.5", ""])}
            for _ in range(40)
        ]
        rows[0] |= {"received": "maybe", "period": "1.0", "duration": "NaN"}
        files[f"dynamic_events/{match_id}_dynamic_events.csv"] = to_csv_text(
            rows, columns, rng.choice(["\n", "\r\n"])
        )
    files["dynamic_events/50_dynamic_events.csv"] = (
        "\ufeff" + files["dynamic_events/50_dynamic_events.csv"][:-30]
    )
    files["match_info/51_match.json"] = files["match_info/51_match.json"][:-1]
    files |= {
        "dynamic_events/52_dynamic_events.csv": "",
        "dynamic_events/old/1.csv": "match_id\n1\n",
    }

    modified_times = [None, *INGESTION_TIMES[:2]]
    loaded_paths = sorted(
        {row["filename"] for row in [*documents, *events, *phases]}
        - {"match_info/2_match.json"}
    )
    orphan_paths = [
        "match_info/077_match.json",
        "match_info/78_match.json",
        "dynamic_events/1_dynamic_events.csv.tmp",
    ]
    landed_files = [
        {
            "path": path,
            "size_bytes": rng.choice([0, 10]),
            "landed_at": rng.choice(INGESTION_TIMES),
            "source_modified_at": rng.choice(modified_times),
        }
        for path in [*loaded_paths, *orphan_paths]
    ]
    match_index = [
        {"id": match_id, "last_modified": rng.choice(modified_times)}
        for match_id in [*MATCH_IDS, 1, 2, 50, 51, 52, 53, None]
    ]

    partner_matches, lineups = [], []
    for partner_match_id, match_id in enumerate(
        [*MATCH_IDS, 99, *rng.choices(MATCH_IDS, k=14)], start=1
    ):
        names = [
            rng.choice([str.upper, str.strip, lambda name: name[1:]])(
                TEAM_NAMES[team_id]
            )
            for team_id in teams_by_match[match_id]
        ]
        row = {
            "partner_match_id": partner_match_id,
            "provider_match_id": (
                match_id
                if partner_match_id <= len(MATCH_IDS) + 1 and rng.random() < 0.7
                else None
            ),
            "match_date": date(2025, 3, 6) + timedelta(rng.randrange(4)),
            "home_team_id": teams_by_match[match_id][0] + 70,
            "away_team_id": teams_by_match[match_id][1] + 70,
            **dict(
                zip(
                    ["home_team_name", "away_team_name"],
                    rng.choice([names, names, names[::-1]]),
                )
            ),
        }
        partner_matches.append(inject_nulls(row, non_nullable=["partner_match_id"]))
        for team_id, shirt_number in [
            (team_id, shirt_number)
            for team_id in teams_by_match[match_id]
            for shirt_number in range(1, 10)
        ]:
            row = {
                "partner_match_id": partner_match_id,
                "partner_team_id": team_id + 70,
                "partner_player_id": make_player_id(team_id, shirt_number)
                + 700 * (rng.random() < 0.2),
                "shirt_number": shirt_number + (rng.random() < 0.15),
                "shots": rng.randrange(3),
                "xg": rng.choice(DOUBLE_VALUES),
            }
            lineups.append(inject_nulls(row, non_nullable=["partner_match_id"]))

    return {
        "match_info": documents,
        "dynamic_events": events,
        "phases_of_play": phases,
        "match_index": match_index,
        "landed_files": landed_files,
        "provider_files": make_provider_rows(files),
        "partner_matches": partner_matches,
        "partner_lineups": add_duplicates(lineups),
    }
