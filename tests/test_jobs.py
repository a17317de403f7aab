"""Integration tests for job outputs, failure handling and idempotency."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from tests.builders import (
    LANDED_AT,
    event,
    make_feed_df,
    make_provider_rows,
    make_raw_files,
    make_two_matches,
    write_files,
)
from tests.support import assert_rows, connect_duckdb, collect_rows, run_sql_spec
from touchline import specs
from touchline.models.catalog import CORE_MODELS, with_upstream
from touchline.operators.relational import create_literal_df
from touchline.partner.mapping import MappingError, require_one_to_one
from touchline.plans import incremental, queries
from touchline.plans.build import build_from_files, build_from_folder
from touchline.plans.update import update_warehouse
from touchline.sources.csv_files import get_file_headers, with_extra_fields
from touchline.sources.feeds import Feeds, with_provenance
from touchline.sources.raw_zone import RawZone
from touchline.sources.schemas import NoFilesError
from touchline.sources.warehouse import Table

PARSED_FEED_SQL = {
    "match_info": f"({specs.statement('offered_documents')})",
    "dynamic_events": f"(SELECT * RENAME (_source_file AS filename) FROM ({specs.statement('stg_dynamic_events')}))",
    "phases_of_play": f"(SELECT * RENAME (_source_file AS filename) FROM ({specs.statement('stg_phases_of_play')}))",
}


def connect_with_provider_rows(
    feed_dir, paths_sql="SELECT path FROM provider_files", keep_loaded=False
):
    """Return a DuckDB connection with the selected provider files loaded, optionally merged with existing rows."""
    connection, tables = connect_duckdb(feed_dir), {}
    for name, parsed_sql in PARSED_FEED_SQL.items():
        new_rows_sql = f"SELECT *, NULL::TIMESTAMP AS landed_at FROM {parsed_sql} WHERE filename IN ({paths_sql})"
        keep_condition = (
            f"{keep_loaded} AND id NOT IN (SELECT id FROM ({new_rows_sql}))"
            if name == "match_info"
            else keep_loaded
        )
        tables[name] = pa.table(
            connection.sql(
                f"SELECT * FROM {name} WHERE {keep_condition} UNION ALL {new_rows_sql}"
            )
        )
    return connect_duckdb(feed_dir, **tables)


@pytest.fixture(scope="module")
def updated(awkward_feeds):
    return connect_with_provider_rows(
        awkward_feeds, specs.statement("new_files"), keep_loaded=True
    )


def build(spark, files, warehouse, **options):
    raw_dir = Path(warehouse.root).with_name("raw")
    write_files(raw_dir, files)
    return build_from_folder(RawZone(spark, str(raw_dir)), warehouse, **options)


def get_non_passing_statuses(report):
    return {
        outcome.model.name: outcome.status
        for outcome in report.outcomes
        if outcome.status != "passed"
    }


def fail_next_write(monkeypatch, method_name, table_name):
    """Make the next write to a table fail, simulating a job interrupted just before the write."""
    original_method = getattr(Table, method_name)

    def fail_once(table, *args, **kwargs):
        if table.location.endswith(table_name):
            monkeypatch.setattr(Table, method_name, original_method)
            raise InterruptedError
        return original_method(table, *args, **kwargs)

    monkeypatch.setattr(Table, method_name, fail_once)


def test_build_from_files_matches_sql_specs(spark, awkward_feeds, warehouse):
    report = build_from_files(Feeds(spark, awkward_feeds).required_files, warehouse)

    reference_db = connect_with_provider_rows(awkward_feeds)
    for model in CORE_MODELS:
        expected = run_sql_spec(reference_db, model.name)
        assert_rows(
            warehouse.read(model.layer, model.name).select(expected.columns),
            expected.fetchall(),
        )
    assert_rows(
        warehouse.read("audit", "check_results"),
        run_sql_spec(reference_db, "check_warehouse").fetchall(),
    )
    rejected_document = (
        "match_info/51_match.json",
        None,
        "rejected_document",
        None,
        None,
    )
    cast_failures = run_sql_spec(reference_db, "csv_cast_failures").fetchall()
    assert_rows(
        warehouse.read("audit", "file_problems"), [rejected_document, *cast_failures]
    )
    assert not report.ok


def test_build_summary_reports_row_and_check_counts(spark, sample_feeds):
    expected = connect_with_provider_rows(sample_feeds).sql(
        f"""SELECT layer, model, row_count, count(*), count(*) FILTER (WHERE NOT passed)
        FROM ({specs.statement("layer_row_counts")}) JOIN ({specs.statement("check_warehouse")}) USING (model)
        GROUP BY ALL"""
    )
    assert_rows(queries.build_warehouse(spark, sample_feeds), expected.fetchall())


def test_bootstrap_builds_all_models_from_landed_files(spark, awkward_feeds):
    reference_db = connect_with_provider_rows(
        awkward_feeds, f"SELECT path FROM ({specs.statement('expected_files')})"
    )
    build_log_df = queries.bootstrap_warehouse(spark, awkward_feeds)
    assert_rows(
        build_log_df.select("layer", "model", "row_count"),
        run_sql_spec(reference_db, "layer_row_counts").fetchall(),
    )


def test_quality_gate_blocks_bad_data_and_rebuild_needs_no_cleanup(spark, warehouse):
    documents, events = make_two_matches()
    assert build(spark, make_raw_files(documents, events), warehouse, gated=True).ok
    season_rows_before = collect_rows(warehouse.read("marts", "team_season_summary"))

    new_events = [
        event(2, 2, 101, 10, event_subtype="decoy"),
        event(2, 3, 101, 10, "passing_option"),
    ]
    report = build(
        spark, make_raw_files(documents, events + new_events), warehouse, gated=True
    )
    mart_names = [model.name for model in CORE_MODELS if model.layer == "marts"]
    assert get_non_passing_statuses(report) == {
        "int_off_ball_runs": "failed",
        **dict.fromkeys(mart_names, "skipped"),
    }
    assert not report.ok
    assert warehouse.read("intermediate", "int_passing_options").count() == 2
    assert_rows(warehouse.read("marts", "team_season_summary"), season_rows_before)
    skipped_df = warehouse.read("audit", "build_log").filter("status = 'skipped'")
    assert_rows(skipped_df.select("row_count", "failed_checks"), [(None, None)] * 3)

    new_events[0]["event_subtype"] = "overlap"
    assert build(
        spark, make_raw_files(documents, events + new_events), warehouse, gated=True
    ).ok
    assert_rows(
        warehouse.read("marts", "team_season_summary").select(
            "team_id", "off_ball_runs"
        ),
        [(10, 6), (20, 0)],
    )


# Synthetic files that are intentionally malformed.
@pytest.mark.parametrize(
    "defect",
    [
        {"match_info/3_match.json": '{"id": 3'},
        {
            "dynamic_events/more.csv": "match_id,event_id,event_type,duration\n1,99,player_possession,long\n"
        },
    ],
)
def test_malformed_file_fails_build_even_when_checks_pass(spark, warehouse, defect):
    staging_models = with_upstream(["stg_matches", "stg_dynamic_events"])
    report = build(
        spark,
        make_raw_files(*make_two_matches()) | defect,
        warehouse,
        models=staging_models,
    )
    assert not get_non_passing_statuses(report) and not report.ok
    assert_rows(
        warehouse.read("audit", "file_problems").select("path"), [tuple(defect)]
    )


@pytest.mark.parametrize(
    ("wide", "column", "value"),
    [(False, "_further['pace']", "2.5"), (True, "pace", 2.5)],
)
def test_staging_preserves_undeclared_columns(spark, warehouse, wide, column, value):
    files = {
        "dynamic_events/1.csv": "pace,match_id,event_id,event_type\n2.5,1,07,player_possession\n"
    }
    assert build(
        spark, files, warehouse, models=with_upstream(["stg_dynamic_events"]), wide=wide
    ).ok
    staged_df = warehouse.read("staging", "stg_dynamic_events")
    assert_rows(
        with_extra_fields(staged_df, get_file_headers(staged_df)).selectExpr(
            "event_id", column
        ),
        [("07", value)],
    )


def test_missing_file_type_fails_build_before_any_write(spark, warehouse):
    with pytest.raises(NoFilesError):
        build(spark, make_raw_files(make_two_matches()[0]), warehouse)
    assert not warehouse.tables()


def test_interrupted_update_recovers_on_retry(
    spark, awkward_feeds, updated, raw_zone, warehouse, monkeypatch
):
    warehouse.store(
        "audit",
        "build_log",
        spark.sql("SELECT 'stg_matches' AS model, true AS build_ok"),
    )
    fail_next_write(monkeypatch, "replace", "team_match_summary")
    with pytest.raises(InterruptedError):
        update_warehouse(Feeds(spark, awkward_feeds), raw_zone, warehouse)
    assert not warehouse.table("audit", "build_log").exists()

    update_warehouse(Feeds(spark, awkward_feeds), raw_zone, warehouse)
    assert_rows(
        warehouse.read("marts", "team_season_summary"),
        run_sql_spec(updated, "team_season_summary").fetchall(),
    )
    assert_rows(
        warehouse.read("audit", "check_results"),
        run_sql_spec(updated, "check_warehouse").fetchall(),
    )


def test_mart_diff_reports_changes_from_update(spark, awkward_feeds, updated):
    old, new = (
        {
            (row["match_id"], row["team_id"]): row
            for row in pa.table(
                run_sql_spec(connection, "team_match_summary")
            ).to_pylist()
        }
        for connection in (connect_duckdb(awkward_feeds), updated)
    )
    expected = [
        (*key, "removed", None, old[key]["off_ball_runs"], None)
        for key in old.keys() - new.keys()
    ]
    expected += [
        (*key, "added", None, None, new[key]["off_ball_runs"])
        for key in new.keys() - old.keys()
    ]
    for key in old.keys() & new.keys():
        changed_columns = (
            ",".join(
                sorted(
                    column
                    for column in old[key]
                    if old[key][column] != new[key][column]
                )
            )
            or None
        )
        run_counts = old[key]["off_ball_runs"], new[key]["off_ball_runs"]
        expected.append(
            (
                *key,
                "changed" if changed_columns else "same",
                changed_columns,
                *run_counts,
            )
        )
    assert {"added", "changed", "same"} <= {row[2] for row in expected}
    assert_rows(queries.diff_mart_builds(spark, awkward_feeds), expected)


def test_newly_landed_phases_propagate_to_mart(spark, awkward_feeds, updated):
    assert_rows(
        queries.build_phases_source(spark, awkward_feeds),
        run_sql_spec(updated, "team_phase_summary").fetchall(),
    )


def test_republished_events_are_merged_exactly_once_after_interruption(
    spark, warehouse, monkeypatch
):
    events_table = warehouse.table("staging", "events")
    watermarks_table = warehouse.table("audit", "stamps")
    events_table.replace(
        with_provenance(
            make_feed_df(
                spark,
                "dynamic_events",
                [*make_two_matches()[1], event(None, 1, 101, 10)],
            )
        )
    )
    republished_files = make_raw_files(
        events=[event(match_id, "new", 101, 10) for match_id in (1, 1, 2, 3)]
    )
    last_modified_rows = [(1, LANDED_AT), (3, None), (4, LANDED_AT)]
    changed_df = create_literal_df(
        spark, last_modified_rows, "match_id bigint, last_modified timestamp_ntz"
    )

    def run_merge():
        files_df = make_feed_df(
            spark, "provider_files", make_provider_rows(republished_files)
        )
        return incremental.merge_republished_events(
            events_table, watermarks_table, changed_df, files_df
        )

    fail_next_write(monkeypatch, "merge", "stamps")
    with pytest.raises(InterruptedError):
        run_merge()
    assert_rows(run_merge(), [(1,), (3,)])
    assert_rows(run_merge(), [])
    stored_df = events_table.read().select("match_id", "event_id")
    assert_rows(stored_df, [(1, "new"), (1, "new"), (2, "1"), (3, "new"), (None, "1")])
    assert_rows(watermarks_table.read(), [(1, LANDED_AT), (3, None)])


@pytest.mark.parametrize(
    "cut_off", [datetime(2000, 1, 1), datetime(2025, 3, 9, 2, 45), datetime(2100, 1, 1)]
)
def test_incremental_refresh_matches_full_build_for_any_cut_off(
    spark, awkward_feeds, cut_off
):
    refreshed_df = queries.refresh_team_mart_incrementally(
        spark, awkward_feeds, cut_off=cut_off
    )
    assert_rows(
        refreshed_df.drop("refreshed"),
        run_sql_spec(connect_duckdb(awkward_feeds), "team_match_summary").fetchall(),
    )


def test_incremental_refresh_deletes_stale_rows_and_is_idempotent(spark, warehouse):
    documents, events = make_two_matches()
    events = make_feed_df(spark, "dynamic_events", events)
    mart_table = warehouse.table("marts", "teams")
    cut_off = datetime(2026, 1, 1)
    incremental.build_team_mart(
        mart_table, make_feed_df(spark, "match_info", documents), events, cut_off
    )
    documents[0] |= {"players": [], "landed_at": cut_off}
    for _ in range(2):
        incremental.refresh_team_mart(
            mart_table, make_feed_df(spark, "match_info", documents), events, cut_off
        )
        assert_rows(
            mart_table.read().select("team_match_id", "refreshed"),
            [("2-10", False), ("2-20", False)],
        )


def test_rejects_provider_mapping_that_is_not_one_to_one(spark):
    mapping_rows = [(1, 7, "mapped"), (2, 7, "mapped")]
    with pytest.raises(MappingError, match="match_id 7 is mapped 2 times"):
        require_one_to_one(
            create_literal_df(
                spark,
                mapping_rows,
                "partner_match_id bigint, match_id bigint, status string",
            )
        )
