"""End-to-end tests for the command-line interface."""

import json

import pytest

from tests.builders import event, phase, make_raw_files, make_two_matches, write_files
from tests.support import assert_rows
from touchline.cli import main


def test_cli_end_to_end_from_ingestion_to_cleanup(spark, tmp_path, capsys):
    documents, events = make_two_matches()
    files = make_raw_files(documents, events, [phase(1, 0, 10)])
    write_files(
        tmp_path / "provider",
        {**files, "matches.json": json.dumps([{"id": 1}, {"id": 2}])},
    )
    provider_arg, raw_arg, warehouse_arg = (
        f"--{name}={tmp_path / name}" for name in ("provider", "raw", "warehouse")
    )

    def run_cli(*args, exit_code=0):
        assert main(args) == exit_code
        return capsys.readouterr().out

    assert "phases_of_play/2_phases_of_play.csv" in run_cli(
        "update", provider_arg, raw_arg, warehouse_arg, "--all"
    )
    assert "team_phase_summary" in run_cli("tables", warehouse_arg)
    assert "Player 101" in run_cli(
        "report", "match_top_run_rates", warehouse_arg, "--match-id=2"
    )
    run_cli(
        "sql",
        "SELECT team_name, off_ball_runs FROM team_season_summary",
        warehouse_arg,
        f"--output={tmp_path / 'answer'}",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "answer")), [("North", 5), ("South", 0)]
    )

    paths_before = set((tmp_path / "warehouse").rglob("*"))
    assert run_cli("test", warehouse_arg, "--all").endswith("OK\n")
    assert set((tmp_path / "warehouse").rglob("*")) == paths_before

    write_files(
        tmp_path / "raw",
        make_raw_files(
            events=[event(1, 1, 101, 10, filename="dynamic_events/1_amended.csv")]
        ),
    )
    assert "9 rows" in run_cli(
        "stage", "dynamic_events", raw_arg, warehouse_arg, "--strict"
    )
    assert "grain(): 1 failures" in run_cli(
        "test", warehouse_arg, "--select", "stg_dynamic_events", exit_code=1
    )

    run_cli("clean", warehouse_arg)
    with pytest.raises(SystemExit, match="1"):
        main(["test", warehouse_arg])
    assert all((tmp_path / "raw" / path).exists() for path in files)


def test_models_command_shows_lineage_and_checks(capsys):
    assert main(["models"]) == 0
    output = capsys.readouterr().out
    assert (
        "marts.team_season_summary\n  one row per: team\n  built from:  team_match_summary\n"
        in output
    )
    assert "accepted_values(run_type)" in output


def test_listed_job_runs_on_feeds_and_persists_state_between_runs(
    spark, awkward_feeds, tmp_path, capsys
):
    assert main(["jobs"]) == 0
    assert "\nupsert_republished_events " in capsys.readouterr().out

    command = [
        "run",
        "upsert_republished_events",
        f"--feeds={awkward_feeds}",
        f"--warehouse-dir={tmp_path / 'tables'}",
    ]
    for attempt, expected_actions in enumerate(
        [{"kept", "replaced", "inserted"}, {"kept"}]
    ):
        assert main([*command, f"--output={tmp_path / str(attempt)}"]) == 0
        assert {
            row["action"]
            for row in spark.read.parquet(str(tmp_path / str(attempt))).collect()
        } == expected_actions
