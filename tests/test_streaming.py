"""Tests that streaming jobs match batch results regardless of arrival order, micro-batching and restarts."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import make_edge_case_tables
from tests.builders import make_arrow_feed, event, make_two_matches, write_feeds
from tests.support import assert_rows, connect_duckdb, run_sql_spec
from touchline.models.queries import stg_matches
from touchline.sources import warehouse as storage
from touchline.sources.feeds import Feeds
from touchline.sources.warehouse import Table
from touchline.streaming import jobs
from touchline.streaming.queries import (
    stream_distinct_events,
    stream_team_match_summary,
)


class CrashingTable(Table):
    """Table that fails the stream right after its second write, before Spark commits the batch to the checkpoint."""

    writes = 0

    def _publish(self, state):
        super()._publish(state)
        self.writes += 1
        if self.writes == 2:
            raise InterruptedError("stopped")


@pytest.fixture
def table(spark, tmp_path):
    return CrashingTable(spark, str(tmp_path / "table"))


@pytest.fixture
def deliveries(spark, tmp_path):
    """Return a helper that randomly splits a feed into three files and yields a stream after the second and third."""

    def generate_streams(feed_name):
        rows = make_edge_case_tables()[feed_name]
        source_dir = tmp_path / "feeds" / f"{feed_name}.parquet"
        random.Random(5).shuffle(rows)
        source_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                make_arrow_feed(feed_name, rows[part::3]),
                source_dir / f"{part}.parquet",
            )
            if part > 0:
                yield Feeds(spark, str(tmp_path / "feeds")).stream(
                    feed_name, files_per_batch=1
                )

    return generate_streams


def run_with_restart(streams, start_query):
    with pytest.raises(StreamingQueryException, match="stopped"):
        start_query(next(streams)).awaitTermination()
    start_query(next(streams)).awaitTermination()


def test_event_files_are_loaded_exactly_once(
    spark, awkward_feeds, deliveries, warehouse
):
    events_table = warehouse.table("live", "events")
    for files_df in deliveries("provider_files"):
        for _ in range(2):
            jobs.ingest_files(files_df, events_table).awaitTermination()
    expected = run_sql_spec(connect_duckdb(awkward_feeds), "stg_dynamic_events")
    stored_df = events_table.read().filter("_loaded_at IS NOT NULL")
    assert_rows(stored_df.select(expected.columns), expected.fetchall())


def test_late_arriving_stale_version_does_not_overwrite_newer_version(
    awkward_feeds, deliveries, table
):
    run_with_restart(
        deliveries("dynamic_events"),
        lambda events_df: jobs.upsert_latest_events(events_df, table),
    )
    expected = run_sql_spec(
        connect_duckdb(awkward_feeds), "latest_event_versions"
    ).select("* EXCLUDE (versions)")
    assert_rows(table.read().select(expected.columns), expected.fetchall())


def test_upsert_reads_and_rewrites_only_affected_range_partition(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MERGES_BEFORE_REWRITE", 1)
    latest_table = warehouse.table("live", "latest")
    source_dir = tmp_path / "dynamic_events.parquet"
    source_dir.mkdir()

    def upsert_batch(name, rows):
        pq.write_table(
            make_arrow_feed("dynamic_events", rows), source_dir / f"{name}.parquet"
        )
        jobs.upsert_latest_events(
            Feeds(spark, str(tmp_path)).stream("dynamic_events"), latest_table
        ).awaitTermination()
        return set(Path(latest_table.location).rglob("*.parquet"))

    match_ids = [n * jobs.MATCHES_PER_RANGE for n in range(4)]
    initial_files = upsert_batch(
        "all", [event(match_id, 1, 101, 10, duration=0.0) for match_id in match_ids]
    )
    # Temporarily corrupt the other range partitions so that any batch that reads them fails.
    other_files = {
        file: file.read_bytes()
        for file in initial_files
        if file.parent.name != "_range=2"
    }
    for file in other_files:
        file.write_bytes(b"unreadable")
    for version in (1.0, 2.0, 3.0):
        files = upsert_batch(
            version, [event(match_ids[2], 1, 101, 10, duration=version)]
        )
    for file, content in other_files.items():
        file.write_bytes(content)

    assert len(other_files) == 3 and {
        file.parent.name for file in files - initial_files
    } == {"_range=2"}
    assert_rows(
        latest_table.read().select("match_id", "duration"),
        zip(match_ids, [0.0, 0.0, 3.0, 0.0]),
    )
    assert [Path(path).name for path in latest_table.unused_paths()] == [
        "_range=2",
        "_version=2",
        "_version=3",
    ]


def test_upsert_plan_has_one_shuffle_and_one_sort(
    spark, awkward_feeds, warehouse, capsys, monkeypatch
):
    original_write = Table._write

    def explain_and_write(table, writer, version):
        writer._df.explain("formatted")
        return original_write(table, writer, version)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    events_df = Feeds(spark, awkward_feeds).stream("dynamic_events")
    jobs.upsert_latest_events(
        events_df, warehouse.table("live", "latest")
    ).awaitTermination()
    assert re.findall(
        r"^\(\d+\) (Exchange|Sort)\b", capsys.readouterr().out, re.MULTILINE
    ) == ["Exchange", "Sort"]


def test_large_match_is_split_across_tasks_with_event_versions_colocated(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_ROWS_PER_TASK", 50)
    latest_table = warehouse.table("live", "latest")
    source_dir = tmp_path / "dynamic_events.parquet"
    source_dir.mkdir()
    for duration in (2.0, 1.0):
        rows = [
            event(1, event_id, 101, 10, duration=duration) for event_id in range(90)
        ]
        pq.write_table(
            make_arrow_feed("dynamic_events", rows), source_dir / f"{duration}.parquet"
        )
        jobs.upsert_latest_events(
            Feeds(spark, str(tmp_path)).stream("dynamic_events"), latest_table
        ).awaitTermination()

    stored_df = latest_table.read()
    assert (
        len(stored_df.inputFiles()) == 4
        and stored_df.columns == make_arrow_feed("dynamic_events", rows).column_names
    )
    assert_rows(
        stored_df.select("event_id", "duration"),
        [(row["event_id"], 2.0) for row in rows],
    )


def test_null_key_events_are_quarantined_exactly_once(spark, awkward_feeds, warehouse):
    for _ in range(2):
        stream_distinct_events(spark, awkward_feeds, warehouse.root)
    expected = connect_duckdb(awkward_feeds).sql(
        "SELECT * FROM dynamic_events WHERE match_id IS NULL OR event_id IS NULL"
    )
    assert_rows(warehouse.read("live", "keyless_events"), expected.fetchall())


def test_team_summary_is_idempotent_on_batch_replay(
    spark, awkward_feeds, deliveries, table
):
    documents_df = Feeds(spark, awkward_feeds).read("match_info")
    run_with_restart(
        deliveries("dynamic_events"),
        lambda events_df: jobs.maintain_team_summary(events_df, documents_df, table),
    )
    expected = run_sql_spec(
        connect_duckdb(awkward_feeds), "stream_team_match_summary"
    ).fetchall()
    assert_rows(table.read().filter("fielded").drop("fielded"), expected)


def test_team_summary_includes_late_document_and_rebuilds_after_clean(
    spark, warehouse, tmp_path
):
    documents, events = make_two_matches()

    def run_summary(landed_documents):
        feeds = write_feeds(
            tmp_path / "feeds", match_info=landed_documents, dynamic_events=events
        )
        summary_df = stream_team_match_summary(spark, feeds, warehouse.root).filter(
            "team_id = 10"
        )
        return summary_df.select(
            "match_id", "off_ball_runs", "off_ball_runs_per_30_tip"
        )

    assert_rows(run_summary(documents[:1]), [(1, 4, 4.0)])
    assert_rows(run_summary(documents), [(1, 4, 4.0), (2, 1, 2.0)])
    warehouse.clean()
    assert_rows(run_summary(documents), [(1, 4, 4.0), (2, 1, 2.0)])


def test_match_readiness_retains_partially_landed_matches_across_restart(
    awkward_feeds, deliveries, table
):
    run_with_restart(
        deliveries("landed_files"),
        lambda listing_df: jobs.watch_match_readiness(listing_df, table),
    )
    assert_rows(
        table.read(),
        run_sql_spec(
            connect_duckdb(awkward_feeds), "stream_match_readiness"
        ).fetchall(),
    )


def test_quality_monitor_is_idempotent_on_batch_replay(
    spark, awkward_feeds, deliveries, table
):
    matches_df = stg_matches(spark, awkward_feeds)
    run_with_restart(
        deliveries("dynamic_events"),
        lambda events_df: jobs.monitor_quality(events_df, matches_df, table),
    )
    assert_rows(
        table.read(),
        run_sql_spec(
            connect_duckdb(awkward_feeds), "stream_quality_monitor"
        ).fetchall(),
    )
