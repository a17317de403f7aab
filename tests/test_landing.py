"""Test that landing is byte-exact, idempotent and limited to indexed matches. File contents are synthetic."""

import hashlib
import json

import pytest
from pyarrow.fs import LocalFileSystem

from tests.builders import write_files
from tests.support import assert_rows, collect_rows
from touchline.ingest.landing import land_files, land_from_folder, pending_files
from touchline.operators.relational import create_literal_df
from touchline.sources import raw_zone as raw_files
from touchline.sources.csv_files import read_columns
from touchline.sources.raw_zone import RawZone
from touchline.sources.schemas import ALL_FILE_TYPES, CORE_FILE_TYPES, EVENT_FILES

DOCUMENT = "match_info/1_match.json"
EVENTS = "dynamic_events/1_dynamic_events.csv"
PHASES = "phases_of_play/1_phases_of_play.csv"
LATER = "match_info/2_match.json"
FILE_CONTENTS = {
    DOCUMENT: "",
    EVENTS: "\ufeffname\r\nЗенит\x00\n",
    PHASES: "index\n0",
    LATER: "{}",
}


@pytest.fixture
def provider(spark, tmp_path):
    write_files(
        tmp_path / "the provider",
        {**FILE_CONTENTS, "matches.json": json.dumps([{"id": 1}, {"id": 1}, {}])},
    )
    return RawZone(spark, (tmp_path / "the provider").as_posix())


def list_files_on_disk(folder):
    return {
        file.relative_to(folder).as_posix(): file
        for file in folder.rglob("*")
        if file.is_file()
    }


def get_actions_by_path(report_df):
    return dict(collect_rows(report_df.select("path", "action")))


def test_landing_is_byte_exact_idempotent_and_incremental(provider, raw_zone, tmp_path):
    report_df = land_from_folder(provider, raw_zone)
    expected = {path: FILE_CONTENTS[path].encode() for path in (DOCUMENT, EVENTS)}
    landed_files = list_files_on_disk(tmp_path / "raw")
    assert (
        landed_files.pop("matches.json").read_bytes()
        == (tmp_path / "the provider" / "matches.json").read_bytes()
    )
    assert {path: file.read_bytes() for path, file in landed_files.items()} == expected
    assert_rows(
        report_df,
        [
            (path, 1, "landed", None, len(data), hashlib.sha256(data).hexdigest())
            for path, data in expected.items()
        ],
    )

    mtimes_before = [file.stat().st_mtime_ns for file in landed_files.values()]
    assert get_actions_by_path(land_from_folder(provider, raw_zone)) == {
        DOCUMENT: "kept",
        EVENTS: "kept",
    }

    write_files(
        tmp_path / "the provider", {"matches.json": json.dumps([{"id": 1}, {"id": 2}])}
    )
    incremental_actions = get_actions_by_path(
        land_from_folder(provider, raw_zone, ALL_FILE_TYPES)
    )
    assert {
        path for path, action in incremental_actions.items() if action == "landed"
    } == {PHASES, LATER}
    assert incremental_actions["dynamic_events/2_dynamic_events.csv"] == "unavailable"
    assert [file.stat().st_mtime_ns for file in landed_files.values()] == mtimes_before


def test_landing_avoids_directory_listing_and_keeps_existing_empty_file(
    provider, raw_zone, tmp_path, monkeypatch
):
    monkeypatch.delattr(RawZone, "listing")
    write_files(tmp_path / "raw", {EVENTS: ""})
    assert get_actions_by_path(land_from_folder(provider, raw_zone)) == {
        DOCUMENT: "landed",
        EVENTS: "kept",
    }


def test_directory_listing_is_paginated(raw_zone, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_files, "ENTRIES_PER_PAGE", 4)
    file_sizes = {f"dynamic_events/{n}.csv": n for n in range(10)}
    write_files(
        tmp_path / "raw",
        {
            "dynamic_events/inner/1.csv": "",
            **{path: "x" * n for path, n in file_sizes.items()},
        },
    )
    assert [
        len(page)
        for page in raw_files._iter_listing_pages(
            LocalFileSystem(), f"{tmp_path}/raw/dynamic_events"
        )
    ] == [4, 4, 3]
    assert_rows(raw_zone.listing(CORE_FILE_TYPES).drop("landed_at"), file_sizes.items())


def test_non_utf8_file_lands_unchanged_and_is_readable(provider, raw_zone, tmp_path):
    content = "player_name,period\nRené,2\n".encode("latin-1")
    (tmp_path / "the provider" / EVENTS).write_bytes(content)
    land_from_folder(provider, raw_zone)
    assert (tmp_path / "raw" / EVENTS).read_bytes() == content
    events_df = read_columns(raw_zone.read(EVENT_FILES), EVENT_FILES.columns)
    assert_rows(events_df.select("player_name", "period"), [("Ren\ufffd", 2)])


def test_force_overwrites_only_files_available_from_provider(spark, raw_zone, tmp_path):
    write_files(tmp_path / "raw", {DOCUMENT: "old document", EVENTS: "old events"})
    index_df = create_literal_df(spark, [(1,)], "id bigint")
    listing_df = raw_zone.listing(CORE_FILE_TYPES)
    provider_files_df = create_literal_df(
        spark, [(EVENTS, "new")], "path string, content string"
    )

    assert (
        pending_files(index_df, listing_df).isEmpty()
        and pending_files(index_df, listing_df, force=True).count() == 2
    )
    report_df = land_files(
        index_df, listing_df, provider_files_df, raw_zone, force=True
    )
    assert_rows(
        report_df.drop("match_id", "sha256"),
        [(DOCUMENT, "kept", 12, None), (EVENTS, "replaced", 10, 3)],
    )
    contents = {
        path: file.read_text()
        for path, file in list_files_on_disk(tmp_path / "raw").items()
    }
    assert contents == {DOCUMENT: "old document", EVENTS: "new"}


def test_retry_lands_remaining_files_and_reports_same_as_uninterrupted_run(
    spark, raw_zone, tmp_path
):
    index_df = create_literal_df(spark, [(1,)], "id bigint")
    listing_df = raw_zone.listing(CORE_FILE_TYPES)
    provider_files_df = create_literal_df(
        spark, [(DOCUMENT, "whole"), (EVENTS, "whole")], "path string, content string"
    )
    # Simulate a run that was interrupted while writing its second file.
    write_files(tmp_path / "raw", {DOCUMENT: "whole", "_incoming/draft": "wh"})
    mtime_before = (tmp_path / "raw" / DOCUMENT).stat().st_mtime_ns

    assert get_actions_by_path(
        land_files(index_df, listing_df, provider_files_df, raw_zone)
    ) == {DOCUMENT: "landed", EVENTS: "landed"}
    assert (tmp_path / "raw" / DOCUMENT).stat().st_mtime_ns == mtime_before
    assert_rows(
        raw_zone.listing(CORE_FILE_TYPES).drop("landed_at"),
        [(DOCUMENT, 5), (EVENTS, 5)],
    )
