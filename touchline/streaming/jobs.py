"""Streaming jobs whose results do not depend on arrival order, batch boundaries or restarts.

Corrections can arrive years late, so no job sets a watermark or drops late data. Checkpoints are stored in
the target table's folder so the two stay in sync. Each function returns the started query. By default it
processes the available data and stops; with `trigger_interval` (such as '5 minutes') it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.functions.text import is_in
from touchline.models.intermediate import appearances
from touchline.models.marts import (
    TEAM_MATCH_KEY,
    TEAM_MATCH_RATES,
    TEAM_MEASURES,
    estimate_team_minutes,
)
from touchline.models.measures import (
    join_event_totals,
    aggregate_events,
    build_sum_exprs,
)
from touchline.models.vocabulary import EVENT_TYPES
from touchline.operators.relational import aggregate, filter_by_ids
from touchline.quality.versions import EVENT_KEY, HAS_EVENT_KEY, latest_rows
from touchline.sources import csv_files
from touchline.sources.schemas import DOCUMENT_FILES, EVENT_FILES, FileType
from touchline.sources.warehouse import Table

LATE_AFTER_HOURS = 72
# Limits a range partition to a few million events, or one Parquet file, even where match ids are dense.
MATCHES_PER_RANGE = 1024

BatchFunction = Callable[[DataFrame, int], object]


def ingest_files(
    files_df: DataFrame,
    table: Table,
    file_type: FileType = EVENT_FILES,
    trigger_interval: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Parse each incoming (path, content) file and append its typed rows to `table`, exactly once.

    A new table uses `columns`, by default the file type's declared schema, and keeps it across restarts. Extra
    fields are preserved as strings for `csv_files.with_extra_fields`.
    """
    columns = (
        csv_files.get_column_types(table.read())
        if table.exists()
        else columns or file_type.columns
    )
    return _start_append_stream(
        csv_files.read_columns(files_df.filter(file_type.matches("path")), columns),
        table,
        trigger_interval,
    )


def quarantine_keyless_events(
    events_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the events that lack a match or event id to `table`, exactly once."""
    return _start_append_stream(
        events_df.filter(f"NOT ({HAS_EVENT_KEY})"), table, trigger_interval
    )


def upsert_latest_events(
    events_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each event that has a key into `table`.

    Existing and incoming versions are deduplicated together, so a late-arriving old version never overwrites a
    newer one and batch replays are idempotent. Each batch reads and rewrites only the affected match id ranges.
    """

    def upsert(batch_df: DataFrame, _: int) -> None:
        table.rewrite_ranges(
            batch_df.filter(HAS_EVENT_KEY),
            f"match_id div {MATCHES_PER_RANGE}",
            EVENT_KEY,
            latest_rows,
        )

    return _start_foreach_batch_stream(events_df, upsert, table, trigger_interval)


def maintain_team_summary(
    events_df: DataFrame,
    documents_df: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts and rates per team and match in `table`, using the match documents as a static table.

    Spark's state store holds the running totals. Each batch writes only the changed rows, as totals
    rather than increments, so a replayed batch cannot double count.

    Only rows marked `fielded` are valid results. The rest are totals for teams that no document shows playing
    in that match; since documents can land long after events, these rows are re-evaluated on every start.
    """

    def upsert(batch_df: DataFrame) -> None:
        with _cached(batch_df) as totals_df:
            affected_documents_df = filter_by_ids(
                documents_df, "id", totals_df.select("match_id").distinct()
            )
            teams_df = estimate_team_minutes(
                appearances(affected_documents_df)
            ).selectExpr("*", "true AS fielded")
            summary_df = join_event_totals(teams_df, totals_df, TEAM_MATCH_KEY, "right")
            columns = (
                *TEAM_MATCH_KEY,
                "team_name",
                *TEAM_MEASURES,
                *TEAM_MATCH_RATES,
                "last_landed_at",
            )
            table.merge(
                summary_df.selectExpr(*columns, "fielded IS TRUE AS fielded"),
                TEAM_MATCH_KEY,
            )

    if table.exists():
        upsert(
            table.read()
            .filter("NOT fielded")
            .selectExpr(*TEAM_MATCH_KEY, *TEAM_MEASURES, "last_landed_at")
        )
    running_totals_df = aggregate_events(
        events_df, TEAM_MATCH_KEY, TEAM_MEASURES, "max(landed_at) AS last_landed_at"
    )
    return _start_foreach_batch_stream(
        running_totals_df, lambda batch_df, _: upsert(batch_df), table, trigger_interval
    )


def watch_match_readiness(
    listing_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track in `table` when each match's document and events landed, and whether both are available."""
    files_df = listing_df.selectExpr(
        "landed_at",
        f"{DOCUMENT_FILES.match_id_of('path')} AS document_of",
        f"{EVENT_FILES.match_id_of('path')} AS events_of",
    )
    arrivals_df = aggregate(
        files_df.filter("document_of IS NOT NULL OR events_of IS NOT NULL"),
        ["coalesce(document_of, events_of) AS match_id"],
        "max(if(document_of IS NOT NULL, landed_at, NULL)) AS document_at",
        "max(if(events_of IS NOT NULL, landed_at, NULL)) AS events_at",
    )
    is_ready = "document_at IS NOT NULL AND events_at IS NOT NULL"
    status_df = arrivals_df.selectExpr(
        "*",
        f"{is_ready} AS ready",
        f"if({is_ready}, greatest(document_at, events_at), NULL) AS ready_at",
        "bigint(CAST(abs(events_at - document_at) AS INTERVAL SECOND)) AS wait_seconds",
    )
    return _start_foreach_batch_stream(
        status_df,
        lambda batch_df, _: table.merge(batch_df, ["match_id"]),
        table,
        trigger_interval,
    )


def monitor_quality(
    events_df: DataFrame,
    matches_df: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Accumulate defect counts per arrival date in `table`, checking each batch against the staged matches.

    The batch id is committed together with the counts, so a replayed batch is detected and skipped.
    """

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch_id() == batch_id:
            return
        counts_df = _count_defects(batch_df, matches_df)
        if table.exists():
            counts_df = counts_df.unionByName(table.read())
        table.replace(
            aggregate(
                counts_df, ["landed_on"], *build_sum_exprs(*counts_df.columns[1:])
            ),
            batch_id=batch_id,
        )

    # Spark cannot push column pruning through foreachBatch, so select the required columns up front.
    return _start_foreach_batch_stream(
        events_df.select(*EVENT_KEY, "event_type", "landed_at"),
        update_counts,
        table,
        trigger_interval,
    )


def _count_defects(events_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Count defects per match and delivery, pre-aggregating the events before joining them to matches."""
    deliveries_df = aggregate(
        events_df,
        ["match_id", "landed_at"],
        "count(*) AS events",
        f"count_if(NOT ({HAS_EVENT_KEY})) AS null_keys",
        f"count_if(({is_in('event_type', EVENT_TYPES)}) IS NOT TRUE) AS bad_types",
    )
    kick_offs_df = matches_df.selectExpr("match_id", "kicked_off_at", "true AS known")
    return deliveries_df.join(kick_offs_df, "match_id", "left").selectExpr(
        "date(landed_at) AS landed_on",
        "events",
        "null_keys",
        "bad_types",
        "if(match_id IS NOT NULL AND known IS NULL, events, 0) AS orphans",
        f"if(landed_at > kicked_off_at + INTERVAL {LATE_AFTER_HOURS} HOURS, events, 0) AS late_events",
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a batch and unpersist on exit, so cached data does not accumulate."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _start_append_stream(
    rows: DataFrame, table: Table, trigger_interval: str | None
) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option(
        "path", table.append_folder(rows.schema)
    )
    return _start(writer, table.progress_folder(), trigger_interval)


def _start_foreach_batch_stream(
    rows: DataFrame, batch_fn: BatchFunction, table: Table, trigger_interval: str | None
) -> StreamingQuery:
    return _start(
        rows.writeStream.outputMode("update").foreachBatch(batch_fn),
        table.progress_folder(),
        trigger_interval,
    )


def _start(
    writer: DataStreamWriter, checkpoint_location: str, trigger_interval: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_location).start()
