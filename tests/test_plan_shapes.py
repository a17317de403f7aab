"""Test physical plan properties that have no visible effect on small inputs but matter at scale."""

import re

import pytest

from tests.builders import write_files
from tests.support import QUERIES
from touchline.models.catalog import with_upstream
from touchline.models.vocabulary import EVENT_TYPES
from touchline.plans.build import store_models
from touchline.sources.csv_files import read_columns
from touchline.sources.feeds import Feeds
from touchline.sources.schemas import EVENT_FILES
from touchline.sources.scratch import CheckpointManager


@pytest.fixture
def plan_of(spark, awkward_feeds, capsys, monkeypatch):
    """Yield a function that returns the physical plans of a query and its checkpoints, with auto-broadcast disabled."""
    original_store = CheckpointManager.store

    def explain_and_store(checkpoints, df, *superseded):
        df.explain("formatted")
        return original_store(checkpoints, df, *superseded)

    def explain_query(name, **parameters):
        capsys.readouterr()
        QUERIES[name](spark, awkward_feeds, **parameters).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(CheckpointManager, "store", explain_and_store)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain_query
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_player_mart_uses_one_pruned_event_scan_and_one_shuffle_per_side(plan_of):
    plan = plan_of("player_match_metrics")
    assert plan.count("dynamic_events.parquet") == 1
    assert plan.count("hashpartitioning") == 2
    assert re.search(r"PushedFilters: .*In\(event_type", plan)
    assert not re.search("ReadSchema: .*(x_start|birthday|stadium)", plan)


@pytest.mark.parametrize(
    ("name", "mart_scans"),
    [
        ("check_unique_keys", 0),
        ("check_accepted_values", 0),
        ("check_match_relationships", 0),
        ("check_not_null", 1),
        ("layer_row_counts", 1),
    ],
)
def test_all_event_tables_are_checked_in_one_pruned_scan(plan_of, name, mart_scans):
    plan = plan_of(name)
    assert plan.count("dynamic_events.parquet") == 1 + mart_scans
    assert not re.search("ReadSchema: .*x_start", plan)


def test_match_filter_is_pushed_down_to_both_scans(plan_of):
    plan = plan_of("match_player_sheet", match_id=2)
    assert "EqualTo(match_id,2)" in plan and "EqualTo(id,2)" in plan


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 12, Partial", plan_of("match_top_run_rates"))


def test_leaderboard_uses_top_k_instead_of_global_sort(plan_of):
    plan = plan_of("top_runners")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_raw_files_are_read_and_parsed_once_when_filtered(raw_zone, tmp_path, capsys):
    write_files(tmp_path / "raw", {"dynamic_events/1.csv": "match_id\n1\n"})
    read_columns(raw_zone.read(EVENT_FILES), EVENT_FILES.columns).filter(
        "match_id = 1"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == plan.count("split(line") == 1


@pytest.mark.parametrize(
    "name",
    ["csv_cast_failures", "infer_csv_column_types", "compare_staging_with_files"],
)
def test_provider_file_content_is_scanned_once(plan_of, name):
    assert len(re.findall("ReadSchema: .*content", plan_of(name))) == 1


def test_intermediate_model_prunes_staging_partitions(
    spark, awkward_feeds, warehouse, capsys
):
    staging_model, runs_model = with_upstream(["int_off_ball_runs"])[-2:]
    store_models(Feeds(spark, awkward_feeds).sources(), warehouse, [staging_model])
    staged_df = warehouse.read(staging_model.layer, staging_model.name)
    assert {
        re.search(r"_event_group=(\w+)", file)[1] for file in staged_df.inputFiles()
    } == {*EVENT_TYPES, "other"}
    runs_model.build(staged_df).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*_event_group#\d+ = off_ball_run", capsys.readouterr().out
    )


def test_fixture_team_sheet_sort_uses_range_partitioning(plan_of):
    assert "rangepartitioning" in plan_of("fixture_team_sheet")


def test_team_player_rows_pushes_down_match_id_filter(plan_of):
    assert re.search(r"PushedFilters: .*In\(match_id", plan_of("team_player_rows"))


@pytest.mark.parametrize(
    "name",
    [
        "csv_cast_failures",
        "events_by_phase",
        "fixture_team_sheet",
        "latest_event_versions",
        "partner_review_candidates",
        "player_position_percentiles",
        "pressing_chains",
        "team_rolling_form",
    ],
)
def test_plan_avoids_cross_joins_single_partition_shuffles_and_python_udfs(
    plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow", plan_of(name)
    )
