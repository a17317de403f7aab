"""A Spark session tuned for these jobs. The jobs produce the same results on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Event tables compress about 10x. Estimates based on file size alone would cause oversized broadcasts.
    "spark.sql.sources.fileCompressionFactor": "10",
    # A task falls back to sorting its remaining rows once it has this many files open. Staged events need five.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # A single build compiles more classes than the default limit of 100 and would evict its own cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM takes about 20 seconds to optimise a whole-stage codegen method over all event columns, and the
    # stage is slow until then. Above this many fields Spark generates small methods instead.
    "spark.sql.codegen.maxFields": "40",
    # With per-session class loaders, compiling generated code makes a network request for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls for every Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
