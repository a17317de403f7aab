"""Compare the provider's index with the raw zone and land the missing files.

`index` is the provider's current list of matches (id, last_modified). `landed` is a listing of the raw
zone with unique paths. Files are checked only for existence by exact path: an empty file counts as landed,
while an amendment or a leftover file with a longer name does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.operators.relational import aggregate, create_literal_df, union_all
from touchline.sources.raw_zone import RawZone
from touchline.sources.schemas import CORE_FILE_TYPES, FileType

INDEX_FILE = "matches.json"


def _aggregate_index(index: DataFrame, *agg_exprs: str) -> DataFrame:
    return aggregate(index, ["id AS match_id"], "count(*) AS entries", *agg_exprs)


def _with_paths(matches: DataFrame, file_types: Sequence[FileType]) -> DataFrame:
    file_structs = ", ".join(
        f"({file_type.path_of('match_id')} AS path, '{file_type.folder}' AS file_type)"
        for file_type in file_types
    )
    return matches.selectExpr("*", f"inline(array({file_structs}))")


def expected_files(
    index: DataFrame, file_types: Sequence[FileType] = CORE_FILE_TYPES
) -> DataFrame:
    """Return the distinct (path, match_id, file_type) of every file expected from the index."""
    matches = index.filter("id IS NOT NULL").selectExpr("id AS match_id").distinct()
    return _with_paths(matches, file_types).selectExpr("path", "match_id", "file_type")


def pending_files(
    index: DataFrame,
    landed: DataFrame,
    file_types: Sequence[FileType] = CORE_FILE_TYPES,
    force: bool = False,
) -> DataFrame:
    """Return the expected files that have not landed, or all expected files with `force`.

    The check is per file, so adding a file type backfills only that type.
    """
    expected = expected_files(index, file_types)
    return expected if force else expected.join(landed, "path", "left_anti")


def ingest_status(
    index: DataFrame,
    landed: DataFrame,
    file_types: Sequence[FileType] = CORE_FILE_TYPES,
) -> DataFrame:
    """Return one row with the counts of total, complete (all files landed) and pending index entries."""
    expected = _with_paths(_aggregate_index(index), file_types)
    file_status = expected.join(
        landed.selectExpr("path", "true AS present"), "path", "left"
    )
    match_status = aggregate(
        file_status, ["match_id", "entries"], "bool_and(present IS NOT NULL) AS whole"
    )
    return match_status.selectExpr(
        "coalesce(sum(entries), 0) AS in_index",
        "coalesce(sum(entries) FILTER (WHERE whole), 0) AS complete",
        "coalesce(sum(entries) FILTER (WHERE NOT whole), 0) AS pending",
    )


def changed_matches(
    index: DataFrame,
    landed: DataFrame,
    file_types: Sequence[FileType] = CORE_FILE_TYPES,
) -> DataFrame:
    """Return matches with no landed files, or whose `last_modified` is earlier or later than when one was fetched."""
    expected = _with_paths(
        _aggregate_index(index, "max(last_modified) AS last_modified"), file_types
    )
    fetched = landed.selectExpr("path", "source_modified_at", "true AS present")
    match_status = aggregate(
        expected.filter("match_id IS NOT NULL").join(fetched, "path", "left"),
        ["match_id", "last_modified"],
        "count(present) AS files",
        "count_if(present AND source_modified_at IS DISTINCT FROM last_modified) AS stale_files",
    )
    return match_status.filter("files = 0 OR stale_files > 0").selectExpr(
        "match_id",
        "if(files = 0, 'new', 'changed') AS reason",
        "last_modified",
        "stale_files",
    )


def fetch_pending(
    index: DataFrame,
    landed: DataFrame,
    provider_files: DataFrame,
    raw_zone: RawZone,
    file_types: Sequence[FileType] = CORE_FILE_TYPES,
    force: bool = False,
) -> DataFrame:
    """Copy the pending files in `provider_files` (path, content) to the raw zone, byte for byte.

    Returns their path, size_bytes and sha256. Without `force`, a file already written by an interrupted
    run is returned but not rewritten. Files are never deleted.
    """
    files_to_fetch = provider_files.join(
        pending_files(index, landed, file_types, force), "path", "left_semi"
    )
    return raw_zone.write(files_to_fetch, overwrite=force)


def land_files(
    index: DataFrame,
    landed: DataFrame,
    provider_files: DataFrame,
    raw_zone: RawZone,
    file_types: Sequence[FileType] = CORE_FILE_TYPES,
    force: bool = False,
) -> DataFrame:
    """Run `fetch_pending` and return a report with one row per expected file.

    The `action` column is relative to the `landed` listing: 'landed', 'replaced' (only with `force`), 'kept' or
    'unavailable'.
    """
    write_results = fetch_pending(
        index, landed, provider_files, raw_zone, file_types, force
    )
    action_expr = """CASE
        WHEN sha256 IS NULL THEN if(old_size_bytes IS NULL, 'unavailable', 'kept')
        ELSE if(old_size_bytes IS NULL, 'landed', 'replaced')
    END"""
    return (
        expected_files(index, file_types)
        .join(landed.selectExpr("path", "size_bytes AS old_size_bytes"), "path", "left")
        .join(write_results, "path", "left")
        .selectExpr(
            "path",
            "match_id",
            f"{action_expr} AS action",
            "old_size_bytes",
            "size_bytes",
            "sha256",
        )
    )


def land_from_folder(
    provider: RawZone,
    raw_zone: RawZone,
    file_types: Sequence[FileType] = CORE_FILE_TYPES,
    force: bool = False,
) -> DataFrame:
    """`land_files` for a provider that publishes a folder, with its index as a JSON array in `matches.json`.

    No folder is listed: the expected paths are looked up afresh on every call, and only the pending files are
    opened. The index is landed as well, in place of any earlier one.
    """
    index = provider.spark.read.json(
        f"{provider.uri}/{INDEX_FILE}", "id bigint", multiLine=True, mode="FAILFAST"
    )
    landed = raw_zone.look_up(expected_files(index, file_types))
    files_to_fetch = provider.look_up(pending_files(index, landed, file_types, force))
    provider_files = union_all(
        provider.read(file_type, files_to_fetch).select("path", "content")
        for file_type in file_types
    )
    report = land_files(index, landed, provider_files, raw_zone, file_types, force)
    raw_zone.write(
        provider.contents(
            create_literal_df(provider.spark, [(INDEX_FILE,)], "path string")
        ),
        overwrite=True,
    )
    return report
