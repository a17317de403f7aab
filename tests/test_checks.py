"""Tests that clean data passes every data quality rule and each injected defect fails exactly the expected rules."""

from collections import Counter

import pytest

from tests.builders import event, make_feed_df, player, make_two_matches
from tests.support import assert_rows, collect_rows
from touchline.models.catalog import CORE_MODELS, derive, with_upstream
from touchline.quality import quarantine
from touchline.quality.invariants import find_violating_rows
from touchline.quality.rules import check_results
from touchline.sources.feeds import Feeds, with_provenance

RULES_BY_MODEL = {model.name: model.rules for model in CORE_MODELS}


def derive_core_tables(documents_df, events_df):
    accepted_df = with_provenance(documents_df).selectExpr("*", "true AS accepted")
    return derive(
        {"documents": accepted_df, "events": with_provenance(events_df)}, CORE_MODELS
    )


def make_small_tables(spark, extra_player=None, extra_event=None):
    documents, events = make_two_matches()
    documents[0]["players"] += [extra_player] if extra_player else []
    events += [extra_event] if extra_event else []
    return derive_core_tables(
        make_feed_df(spark, "match_info", documents),
        make_feed_df(spark, "dynamic_events", events),
    )


def failed(tables, rules=RULES_BY_MODEL):
    return check_results(tables, rules).filter("NOT passed").drop("passed")


def test_core_models_declare_54_rules():
    rule_counts = Counter(
        rule.name for rules in RULES_BY_MODEL.values() for rule in rules
    )
    assert rule_counts.total() == 54
    assert [
        rule_counts[name]
        for name in ("not_null", "unique", "accepted_values", "relationships")
    ] == [35, 8, 4, 4]


@pytest.mark.parametrize(
    ("defect", "expected"),
    [
        pytest.param({}, [], id="clean"),
        pytest.param(
            {"extra_player": player(301, 30)},
            [
                ("int_player_matches", "not_null", "team_name", 1),
                ("team_match_summary", "not_null", "team_name", 1),
                ("team_match_summary", "two_teams", None, 1),
                ("team_season_summary", "not_null", "team_name", 1),
            ],
            id="player of a third team",
        ),
        pytest.param(
            {"extra_event": event(1, 1, 101, 10, event_subtype="decoy")},
            [
                ("stg_dynamic_events", "grain", None, 1),
                ("int_off_ball_runs", "unique", "run_id", 1),
                ("int_off_ball_runs", "accepted_values", "run_type", 1),
            ],
            id="repeated run of an unknown type",
        ),
        pytest.param(
            {"extra_event": event(3, 1, 101, 10, event_subtype=None)},
            [
                ("int_off_ball_runs", "not_null", "run_type", 1),
                ("int_off_ball_runs", "relationships", "match_id", 1),
            ],
            id="untyped run of an unknown match",
        ),
    ],
)
def test_injected_defect_fails_expected_rules(spark, defect, expected):
    assert_rows(failed(make_small_tables(spark, **defect)), expected)


def test_received_within_made_rule_fails_and_reports_violating_rows(spark):
    tables = make_small_tables(spark)
    mart_df = tables["player_match_metrics"]
    tables["player_match_metrics"] = mart_df.selectExpr(
        "* EXCEPT (runs_received)", "1L AS runs_received"
    )
    mart_rules = {"player_match_metrics": RULES_BY_MODEL["player_match_metrics"]}
    assert_rows(
        failed(tables, mart_rules),
        [("player_match_metrics", "received_within_made", None, 2)],
    )
    assert_rows(
        find_violating_rows(tables)["received_within_made"].select("player_match_id"),
        [("1-201",), ("2-201",)],
    )


def test_model_selection_includes_upstream_and_rule_dependencies():
    selected_names = [model.name for model in with_upstream(["int_off_ball_runs"])]
    assert selected_names == ["stg_matches", "stg_dynamic_events", "int_off_ball_runs"]
    with pytest.raises(ValueError, match="no model named goals"):
        with_upstream(["goals"])


def test_quarantine_loses_no_rows_and_valid_rows_pass_all_checks(
    spark, sample_feeds, warehouse
):
    feeds = Feeds(spark, sample_feeds)
    inputs = {
        "documents": feeds.read("match_info"),
        "events": feeds.read("dynamic_events"),
    }
    quarantine.screen_matches(*inputs.values(), warehouse)

    for name, input_df in inputs.items():
        valid_df = quarantine.passed(warehouse, name)
        quarantined_df = quarantine.quarantined(warehouse, name)
        assert (
            not valid_df.isEmpty()
            and quarantined_df.filter("coalesce(quarantine_reasons, '') = ''").isEmpty()
        )
        combined_df = valid_df.union(quarantined_df.drop("quarantine_reasons"))
        assert_rows(
            combined_df.selectExpr("to_json(struct(*))"),
            collect_rows(input_df.selectExpr("to_json(struct(*))")),
        )
    assert_rows(
        failed(
            derive_core_tables(*(quarantine.passed(warehouse, name) for name in inputs))
        ),
        [],
    )
