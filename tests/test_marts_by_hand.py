"""Test marts against hand-calculated results to catch logic errors shared by the code and its SQL spec."""

from datetime import date

import pytest

from tests.builders import phase, make_two_matches, write_feeds
from tests.support import assert_rows, collect_rows
from touchline.models import queries as models
from touchline.reports import queries as reports


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    documents, events = make_two_matches()
    phases = [
        phase(1, 0, 10, duration=0.14),
        phase(1, 1, 10, duration=0.25, team_in_possession_phase_type="finish"),
        phase(1, 2, 20, duration=0.0),
        phase(2, 0, 10),
    ]
    feed_dir = tmp_path_factory.mktemp("by_hand")
    return write_feeds(
        feed_dir, match_info=documents, dynamic_events=events, phases_of_play=phases
    )


def test_player_match_metrics(spark, feeds):
    mart_df = models.player_match_metrics(spark, feeds).filter("match_id = 1")
    assert_rows(
        mart_df.select(
            "player_match_id",
            "off_ball_runs",
            "runs_received",
            "run_distance_m",
            "avg_run_speed_kmh",
        ),
        [
            ("1-101", 2, 1, 30.5, 19.5),
            ("1-102", 1, 0, 0.0, None),
            ("1-201", 0, 0, 0.0, None),
        ],
    )
    rate_columns = ["off_ball_runs_per_30_tip", "engagements_per_30_otip"]
    assert_rows(
        mart_df.select("player_id", "option_xthreat", "times_beaten", *rate_columns),
        [(101, 0.0125, 0, 2.0, 0.0), (102, 0.0, 0, None, 0.0), (201, 0.0, 1, 0.0, 1.0)],
    )


def test_team_summary_includes_unused_substitute_runs_and_uses_rounded_minutes(
    spark, feeds
):
    north_df = models.team_match_summary(spark, feeds).filter("team_id = 10")
    assert_rows(
        north_df.select(
            "fixture",
            "team_minutes_tip",
            "off_ball_runs",
            "run_distance_m",
            "off_ball_runs_per_30_tip",
        ),
        [("North v South", 30.0, 4, 35.5, 4.0), ("South v North", 15.0, 1, 8.0, 2.0)],
    )


def test_season_rate_uses_totals_not_mean_of_match_rates(spark, feeds):
    north_df = models.team_season_summary(spark, feeds).filter("team_id = 10")
    assert_rows(
        north_df.select(
            "last_match_date",
            "minutes_tip",
            "off_ball_runs",
            "run_distance_m",
            "off_ball_runs_per_30_tip",
        ),
        [(date(2024, 11, 8), 45.0, 5, 43.5, 3.33)],
    )


def test_top_runners_requires_minimum_minutes_and_returns_unrounded_rate(spark, feeds):
    assert_rows(
        reports.top_runners(spark, feeds).select(
            "position", "player_name", "runs_per_30_tip"
        ),
        [(1, "Player 101", 90 / 45.04), (2, "Player 201", 0.0)],
    )


def test_phase_percentages_use_rounded_seconds_and_are_null_for_zero_total(
    spark, feeds
):
    profile_df = reports.match_phase_profile(spark, feeds, match_id=1)
    assert_rows(
        profile_df.select(
            "position", "team_id", "in_possession_phase", "pct_of_possession_time"
        ),
        [(1, 10, "finish", 75.0), (2, 10, "create", 25.0), (3, 20, "create", None)],
    )


@pytest.mark.parametrize(
    ("typed_table", "condition", "measure"),
    [
        (models.int_off_ball_runs, "is_run_in_behind", "runs_in_behind"),
        (models.int_passing_options, "breaks_last_line", "options_breaking_last_line"),
        (
            models.int_on_ball_engagements,
            "engagement_type = 'counter_press'",
            "counter_press_engagements",
        ),
    ],
)
def test_single_scan_mart_counts_match_intermediate_tables(
    spark, awkward_feeds, typed_table, condition, measure
):
    join_keys = ["match_id", "team_id"]
    mart_df = models.team_match_summary(spark, awkward_feeds)
    expected_df = (
        typed_table(spark, awkward_feeds)
        .filter(condition)
        .groupBy(join_keys)
        .count()
        .join(mart_df, join_keys, "left_semi")
    )
    assert_rows(
        mart_df.filter(f"{measure} > 0").select(*join_keys, measure),
        collect_rows(expected_df),
    )


def test_reports_filter_by_match_or_team(spark, feeds):
    for report in (reports.match_player_sheet, reports.match_top_run_rates):
        filtered_df = report(spark, feeds, match_id=2)
        assert_rows(
            filtered_df.select("match_id", "position", "player_id"),
            [(2, 1, 101), (2, 2, 201)],
        )
    assert_rows(
        reports.team_player_rows(spark, feeds, "South").select("player_match_id"),
        [("1-201",), ("2-201",)],
    )
    assert reports.team_player_rows(spark, feeds, "south").isEmpty()
