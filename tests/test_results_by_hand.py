"""Query tests on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.builders import (
    LANDED_AT,
    document,
    event,
    make_provider_rows,
    player,
    make_raw_files,
    make_two_matches,
    write_feeds,
)
from tests.support import QUERIES, assert_rows

MATCH_DATES = {match: date(2024, 11, match) for match in range(1, 10)}


def fixture(
    partner_match_id, match_date, reference=None, home=(1, "North"), away=(2, "South")
):
    team_fields = dict(
        zip(
            ("home_team_id", "home_team_name", "away_team_id", "away_team_name"),
            (*home, *away),
        )
    )
    return {
        "partner_match_id": partner_match_id,
        "provider_match_id": reference,
        "match_date": match_date,
        **team_fields,
    }


@pytest.fixture(scope="module")
def partner_feeds(spark, tmp_path_factory):
    """Write feeds where North's number 9 gets a second provider ID in match 3 and South's number 4 has two partner IDs."""

    def make_match(match_id, day, striker=101):
        return document(
            match_id,
            [player(striker, 10, number=9), player(201, 20, number=4)],
            date_time=str(MATCH_DATES[day]),
        )

    documents = [
        make_match(1, 1),
        make_match(2, 2),
        make_match(3, 3, striker=111),
        make_match(4, 6),
        make_match(5, 6),
        make_match(6, 9, striker=121),
    ]
    fixtures = [
        fixture(71, None, reference=1),
        fixture(72, MATCH_DATES[2], reference=999, home=(1, " NORTH ")),
        fixture(73, MATCH_DATES[3], away=(None, "South")),
        fixture(74, MATCH_DATES[6]),
        fixture(75, MATCH_DATES[9]),
        fixture(76, None, reference=6),
        fixture(77, MATCH_DATES[8], home=(3, "Souht"), away=(1, "North FC")),
    ]
    lineup_rows = [
        (71, 1, 9, 501),
        (71, 1, 9, 501),
        (72, 1, 9, 501),
        (73, 1, 9, 501),
        (71, 2, 4, 601),
        (72, 2, 4, 602),
    ]
    lineup_rows += [(75, 1, 9, 502), (71, 1, 77, 503), (71, None, 9, 504)]
    columns = (
        "partner_match_id",
        "partner_team_id",
        "shirt_number",
        "partner_player_id",
    )
    lineups = [dict(zip(columns, row)) for row in lineup_rows]
    feed_dir = tmp_path_factory.mktemp("partner")
    return write_feeds(
        feed_dir,
        match_info=documents,
        partner_matches=fixtures,
        partner_lineups=lineups,
    )


PARTNER_RESULTS = {
    "map_partner_matches": [
        (71, 1, "reference", "mapped", 1),
        (72, 2, "date_and_names", "mapped", 1),
        (73, 3, "date_and_names", "mapped", 1),
        (74, None, "date_and_names", "ambiguous", 2),
        (75, 6, "date_and_names", "contested", 1),
        (76, 6, "reference", "contested", 1),
        (77, None, None, "unmapped", 0),
    ],
    "partner_review_candidates": [
        (74, 1, 4, 0, 0, False),
        (74, 2, 5, 0, 0, False),
        (77, 1, 6, 5, 1, True),
    ],
    "map_partner_teams": [(1, 10, 3, 3), (2, 20, 2, 2), (3, None, 0, 0)],
    "map_partner_players": [
        (501, 101, 2, 2),
        (601, 201, 1, 1),
        (602, 201, 1, 1),
        *((unmapped_id, None, 0, 0) for unmapped_id in (502, 503, 504)),
    ],
    "player_identity_groups": [
        (101, 101, 2, 1),
        (111, 101, 2, 1),
        (121, 121, 1, 0),
        (201, 201, 1, 2),
    ],
}


@pytest.mark.parametrize("name", PARTNER_RESULTS)
def test_partner_mappings(spark, partner_feeds, name):
    assert_rows(QUERIES[name](spark, partner_feeds), PARTNER_RESULTS[name])


def test_flags_events_inconsistent_with_roster(spark, tmp_path):
    documents, events = make_two_matches()
    events += [event(1, 8, 999, 10), event(1, 9, 999, 10), event(2, 2, 201, 10)]
    events += [event(3, 1, 101, 10), event(1, 10, None, 10)]
    result_df = QUERIES["check_event_rosters"](
        spark, write_feeds(tmp_path, match_info=documents, dynamic_events=events)
    )
    assert_rows(
        result_df,
        [
            (1, 103, 10, "did_not_play", 1),
            (1, 999, 10, "not_listed", 2),
            (2, 201, 10, "other_team", 1),
        ],
    )


def test_pressing_by_third_normalises_by_season_minutes(spark, tmp_path):
    documents, events = make_two_matches()
    high_press = {"event_type": "on_ball_engagement", "third_start": "attacking_third"}
    events += [
        event(
            1,
            8,
            201,
            20,
            **high_press,
            interplayer_distance_min=1.0,
            force_backward=True
        ),
        event(
            2,
            2,
            201,
            20,
            **high_press,
            interplayer_distance_min=2.5,
            beaten_by_possession=True
        ),
        event(2, 3, 201, 20, **high_press),
        event(3, 1, 201, 20, **high_press),
    ]
    result_df = QUERIES["team_pressing_by_third"](
        spark, write_feeds(tmp_path, match_info=documents, dynamic_events=events)
    )
    assert_rows(
        result_df,
        [
            (20, "attacking_third", "South", 45.0, 3, 0, 1, 1, 1.75, 2.0),
            (20, None, "South", 45.0, 1, 1, 1, 0, None, 0.67),
        ],
    )


def test_percentiles_rank_ties_equally_and_exclude_players_below_min_minutes(
    spark, tmp_path
):
    squad = [player(n, 10, tip=60.0) for n in (1, 2, 3)] + [
        player(4, 10, tip=45.0),
        player(5, 10, tip=44.9),
    ]
    events = [
        event(1, n, player_id, 10)
        for n, player_id in enumerate([1, 1, 2, 2, 4, 4, 4, 5])
    ]
    events.append(event(1, 9, 3, 10, "on_ball_engagement"))
    feeds = write_feeds(
        tmp_path, match_info=[document(1, squad)], dynamic_events=events
    )
    assert_rows(
        QUERIES["player_position_percentiles"](spark, feeds).drop(
            "position_group", "minutes_tip", "minutes_otip"
        ),
        [
            (1, 1.0, 0.0, 4, 75, 75),
            (2, 1.0, 0.0, 4, 75, 75),
            (3, 0.0, 1.0, 4, 25, 100),
            (4, 2.0, 0.0, 4, 100, 75),
        ],
    )


def test_change_detection_flags_newer_and_older_timestamps(spark, tmp_path):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    index = [
        (1, early),
        (1, late),
        (2, early),
        (3, None),
        (4, None),
        (5, late),
        (None, late),
    ]
    modified_at_by_path = {
        "match_info/1_match.json": late,
        "dynamic_events/1_dynamic_events.csv": early,
        "match_info/2_match.json": late,
        "dynamic_events/2_dynamic_events.csv": None,
        "match_info/3_match.json": None,
        "match_info/4_match.json": early,
        "dynamic_events/5_amended.csv": late,
    }
    feeds = write_feeds(
        tmp_path,
        match_index=[
            {"id": match_id, "last_modified": modified_at}
            for match_id, modified_at in index
        ],
        landed_files=[
            {
                "path": path,
                "size_bytes": 0,
                "landed_at": LANDED_AT,
                "source_modified_at": modified_at,
            }
            for path, modified_at in modified_at_by_path.items()
        ],
    )
    assert_rows(
        QUERIES["ingest_changed_items"](spark, feeds),
        [
            (1, "changed", late, 1),
            (2, "changed", early, 2),
            (4, "changed", None, 1),
            (5, "new", late, 0),
        ],
    )


def test_reconciles_staged_events_with_source_files(spark, tmp_path):
    unchanged = [event(1, 1, 101, 10, duration=2.0)] * 2 + [event(1, None, 101, 10)]
    staged = [
        *unchanged,
        event(1, 2, 101, 10, x_end=1.0),
        event(1, 3, 101, 10),
        event(1, 5, 101, 10),
        event(2, 1, 101, 10),
    ]
    source = [
        *unchanged,
        event(1, 2, 102, 10),
        event(1, 4, 101, 10),
        *[event(1, 5, 101, 10)] * 2,
        event(3, 1, 101, 10),
    ]
    files = {
        path: text.replace("2.0", "2e0")
        for path, text in make_raw_files(events=source).items()
    }
    feeds = write_feeds(
        tmp_path, dynamic_events=staged, provider_files=make_provider_rows(files)
    )
    assert_rows(
        QUERIES["compare_staging_with_files"](spark, feeds).drop("path", "match_id"),
        [
            ("2", "changed", 1, 1, "player_id,x_end"),
            ("3", "only_staged", 1, 0, None),
            ("4", "only_in_file", 0, 1, None),
            ("5", "repeated", 1, 2, None),
        ],
    )
