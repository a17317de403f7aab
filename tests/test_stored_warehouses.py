"""Tests for jobs on an existing warehouse: failures stay in the audit log, and read-only jobs write nothing."""

from pathlib import Path

import pytest

from tests.builders import (
    event,
    make_provider_rows,
    phase,
    make_raw_files,
    make_two_matches,
    write_feeds,
    write_files,
)
from tests.support import QUERIES, assert_rows, collect_rows
from touchline.cli import main
from touchline.models.catalog import CORE_MODELS, with_upstream
from touchline.plans import queries
from touchline.plans.build import build_from_files
from touchline.sources.feeds import Feeds
from touchline.sources.schemas import EVENT_COLUMNS
from touchline.sources.warehouse import MissingTableError


def write_delivery(feed_dir, more_events=(), more_files=()):
    documents, events = make_two_matches()
    events += more_events
    files = make_provider_rows(make_raw_files(documents, events) | dict(more_files))
    feed_rows = {
        "match_info": documents,
        "dynamic_events": events,
        "phases_of_play": [phase(1, 0, 10)],
    }
    return write_feeds(feed_dir, provider_files=files, **feed_rows)


def list_warehouse_paths(warehouse):
    return set(Path(warehouse.root).rglob("*"))


def summarise_log(warehouse):
    log_df = warehouse.read("audit", "build_log")
    (build_ok_row,) = set(collect_rows(log_df.select("build_ok")))
    return dict(collect_rows(log_df.groupBy("status").count())), *build_ok_row


def test_build_failure_persists_until_successful_rebuild(spark, warehouse, tmp_path):
    invalid_feeds = write_delivery(
        tmp_path / "bad", [event(2, 2, 101, 10, event_subtype="decoy")]
    )

    def run_job(job, feeds=invalid_feeds):
        return main(
            ["run", job, f"--feeds={feeds}", f"--warehouse-dir={warehouse.root}"]
        )

    assert run_job("build_gated_by_checks") == 1
    paths_before = list_warehouse_paths(warehouse)
    check_results = collect_rows(warehouse.read("audit", "check_results"))
    with pytest.raises(MissingTableError, match="player_match_metrics"):
        queries.check_warehouse(spark, invalid_feeds, warehouse.root)
    assert list_warehouse_paths(warehouse) == paths_before

    assert run_job("build_phases_source") == 0
    build_from_files(
        Feeds(spark, invalid_feeds).required_files,
        warehouse,
        with_upstream(["stg_matches"]),
    )
    assert summarise_log(warehouse) == ({"passed": 9, "failed": 1, "skipped": 3}, False)
    assert_rows(
        warehouse.read("audit", "check_results").filter("model NOT LIKE '%phase%'"),
        check_results,
    )
    assert main(["run", "check_warehouse", f"--feeds={invalid_feeds}"]) == 1

    assert run_job("build_gated_by_checks", write_delivery(tmp_path / "good")) == 0
    assert summarise_log(warehouse) == ({"passed": 13}, True)
    paths_before = list_warehouse_paths(warehouse)
    assert (
        run_job("check_warehouse") == 0
        and list_warehouse_paths(warehouse) == paths_before
    )


def test_partial_build_retains_other_file_problems_and_flags_unchecked_tables(
    spark, warehouse, tmp_path
):
    # The synthetic JSON document is deliberately truncated.
    get_files = Feeds(
        spark,
        write_delivery(tmp_path / "feeds", more_files={"match_info/3_match.json": "{"}),
    ).required_files
    assert not build_from_files(get_files, warehouse, with_upstream(["stg_matches"])).ok
    assert build_from_files(
        get_files, warehouse, with_upstream(["stg_dynamic_events"])
    ).ok
    assert_rows(
        warehouse.read("audit", "file_problems").select("problem"),
        [("rejected_document",)],
    )
    assert summarise_log(warehouse) == ({"passed": 2}, False)

    for table in ("build_log", "file_problems"):
        warehouse.table("audit", table).drop()
    build_from_files(get_files, warehouse, with_upstream(["stg_dynamic_events"]))
    assert summarise_log(warehouse) == ({"passed": 1, "unchecked": 1}, False)


def test_layer_reconciliation_detects_missing_off_ball_run(spark, warehouse, tmp_path):
    feeds = write_delivery(tmp_path / "feeds")
    with pytest.raises(MissingTableError):
        queries.audit_warehouse(spark, feeds, warehouse.root)
    queries.build_warehouse(spark, feeds, warehouse.root)
    assert main(["audit", f"--warehouse={warehouse.root}"]) == 0

    runs_table = warehouse.table("intermediate", "int_off_ball_runs")
    runs_table.replace(runs_table.read().filter("run_id <> '2-1'"))
    paths_before = list_warehouse_paths(warehouse)
    failures = []
    counts_df = QUERIES["reconcile_event_counts"](spark, feeds, warehouse.root).filter(
        "event_type = 'off_ball_run'"
    )
    assert_rows(
        counts_df.drop("event_type"), [("staging (filtered)", 5), ("intermediate", 4)]
    )
    audit_df = queries.audit_warehouse(
        spark, feeds, warehouse.root, on_failure=failures.append
    )
    assert_rows(
        audit_df.filter("status <> 'reconciled'"),
        [
            (1, "off_ball_run", 4, 4, 4, 3, "marts_differ"),
            (2, "off_ball_run", 1, 0, 1, 1, "intermediate_differs"),
        ],
    )
    assert (
        failures
        and main(["audit", f"--warehouse={warehouse.root}"]) == 1
        and list_warehouse_paths(warehouse) == paths_before
    )


def test_catalogue_lists_all_columns_by_source_name(spark, tmp_path):
    extra_files = {
        "dynamic_events/more.csv": "match_id,Period,,it's `odd`\n1,2.5,x,yes\n1,,x,no\n",
        "dynamic_events/bare.csv": "new",
    }
    feeds = write_delivery(tmp_path, more_files=extra_files)
    catalogue = {
        row[1:3]: (row[0], *row[3:])
        for row in collect_rows(queries.catalog_warehouse(spark, feeds))
    }

    extra_columns = {
        "Period": ("double", 10, 1),
        "it's `odd`": ("boolean", 10, 2),
        "new": ("string", 10, 0),
    }
    for model in CORE_MODELS:
        is_wide = model.name == "stg_dynamic_events"
        expected = (
            [*EVENT_COLUMNS, "_source_file", *extra_columns]
            if is_wide
            else QUERIES[model.name](spark, feeds).columns
        )
        assert {column for name, column in catalogue if name == model.name} == set(
            expected
        )
    assert all(
        catalogue["stg_dynamic_events", name] == ("staging", *metadata, 0, None)
        for name, metadata in extra_columns.items()
    )
    assert catalogue["int_off_ball_runs", "match_id"] == (
        "intermediate",
        "bigint",
        5,
        5,
        2,
        "stg_dynamic_events",
    )
    dependencies = "int_off_ball_runs,int_on_ball_engagements,int_passing_options,int_player_matches,stg_matches"
    assert catalogue["team_match_summary", "match_date"] == (
        "marts",
        "date",
        4,
        4,
        0,
        dependencies,
    )
    assert sum(metadata[4] for metadata in catalogue.values()) == 54 - 3


@pytest.mark.usefixtures("own_scratch")
def test_clean_lists_all_stored_data_and_excludes_raw_files(spark, warehouse, tmp_path):
    feeds = write_delivery(tmp_path / "feeds", [event(1, None, 101, 10)])
    raw_dir = tmp_path / "raw"
    write_files(raw_dir, {"match_info/1_match.json": "{}", "_incoming/left": "{"})
    for job in (
        "stream_ingest_event_files",
        "stream_distinct_events",
        "read_match_documents",
        "read_match_documents",
    ):
        QUERIES[job](spark, feeds, warehouse_dir=warehouse.root)
    table_names = {name for _, name in warehouse.tables()}
    assert table_names == {
        "arrived_events",
        "keyless_events",
        "latest_events",
        "match_documents",
    }
    QUERIES["csv_header_drift"](spark, feeds)

    cleanup_report = collect_rows(
        queries.clean_warehouse(spark, feeds, str(raw_dir), warehouse.root)
    )
    paths = {Path(path.removeprefix("file:")) for _, path, _, _ in cleanup_report}
    assert not warehouse.tables() and all(path.exists() for path in paths)
    assert {kind for kind, *_ in cleanup_report} == {
        "old_version",
        "stream_progress",
        "draft",
        "scratch_step",
    }
    assert all(
        paths & set(file.parents)
        for file in list_warehouse_paths(warehouse)
        if file.suffix == ".parquet"
    )
    assert [path.name for path in paths if raw_dir in path.parents] == ["left"]

    QUERIES["stream_ingest_event_files"](spark, feeds, warehouse.root)
    assert warehouse.read("live", "arrived_events").count() == 9
