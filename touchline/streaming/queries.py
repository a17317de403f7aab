"""Run each streaming job on the available data in a feed folder and read the result from its output table.

Given the same `warehouse_dir` again, a stream resumes from its checkpoint. Without one it starts from the
beginning, in the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.exact import sum_or_zero
from touchline.ingest.loading import staged_columns
from touchline.models.queries import stg_matches
from touchline.operators.relational import aggregate
from touchline.sources.feeds import Feeds
from touchline.sources.schemas import EVENT_FILES
from touchline.sources.warehouse import Warehouse
from touchline.streaming import jobs

LAYER = "live"


def stream_ingest_event_files(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Ingest event files as they arrive, and summarise the stored rows by file, match and event type.

    With `wide`, a new table gets a typed column for every field in the files available when the stream starts.
    """
    feeds = Feeds(spark, feed_dir)
    table = Warehouse(spark, warehouse_dir).table(LAYER, "arrived_events")
    columns = staged_columns(
        feeds.offered_files(EVENT_FILES), EVENT_FILES, wide and not table.exists()
    )
    jobs.ingest_files(
        feeds.offered_files(EVENT_FILES, streaming=True), table, columns=columns
    ).awaitTermination()
    return aggregate(
        table.read(),
        ["_source_file", "match_id", "event_type"],
        "count(*) AS events",
        "count_if(received) AS received_events",
        "count(DISTINCT player_id) AS players",
        f"{sum_or_zero('distance_covered')} AS distance_m",
    )


def stream_distinct_events(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate events to their latest version, quarantine those missing a key, and summarise by match and type."""
    events_df = Feeds(spark, feed_dir).stream("dynamic_events")
    warehouse = Warehouse(spark, warehouse_dir)
    latest_table = warehouse.table(LAYER, "latest_events")
    queries = [
        jobs.upsert_latest_events(events_df, latest_table),
        jobs.quarantine_keyless_events(
            events_df, warehouse.table(LAYER, "keyless_events")
        ),
    ]
    for query in queries:
        query.awaitTermination()
    return aggregate(
        latest_table.read(),
        ["match_id", "event_type"],
        "count(*) AS events",
        f"{sum_or_zero('duration')} AS seconds",
        f"{sum_or_zero('distance_covered')} AS distance_m",
        "max(landed_at) AS last_landed_at",
    )


def stream_team_match_summary(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return counts and rates per team and match, updated incrementally as events arrive."""
    feeds = Feeds(spark, feed_dir)
    table = Warehouse(spark, warehouse_dir).table(LAYER, "live_team_matches")
    jobs.maintain_team_summary(
        feeds.stream("dynamic_events"), feeds.read("match_info"), table
    ).awaitTermination()
    return table.read().filter("fielded").drop("fielded")


def stream_match_readiness(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return whether and when both the document and the events of each match became available."""
    table = Warehouse(spark, warehouse_dir).table(LAYER, "match_readiness")
    jobs.watch_match_readiness(
        Feeds(spark, feed_dir).stream("landed_files"), table
    ).awaitTermination()
    return table.read()


def stream_quality_monitor(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return counts of invalid and late events per arrival date."""
    table = Warehouse(spark, warehouse_dir).table(LAYER, "daily_quality")
    events_df = Feeds(spark, feed_dir).stream("dynamic_events")
    jobs.monitor_quality(
        events_df, stg_matches(spark, feed_dir), table
    ).awaitTermination()
    return table.read()
