"""Read a directory of Parquet feed tables holding loaded data and currently available provider files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.csv_files import repartition_for_parsing
from touchline.sources.schemas import (
    FEED_COLUMNS,
    FileType,
    NoFilesError,
    to_ddl,
    matches_any_file_type,
)


def with_provenance(df: DataFrame) -> DataFrame:
    """Add `_source_file` and `_loaded_at` to feed rows, matching rows read from raw files."""
    return df.selectExpr(
        "* EXCEPT (filename)",
        "filename AS _source_file",
        "localtimestamp() AS _loaded_at",
    )


@dataclass(frozen=True)
class Feeds:
    """Reader for the `<folder>/<name>.parquet` tables (files or directories), using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(FEED_COLUMNS[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a stream that also picks up newly added Parquet files, regardless of their age."""
        reader = self.spark.readStream.schema(to_ddl(FEED_COLUMNS[name]))
        reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="10000d")
        # A streaming source needs a directory or a glob; the braces form a glob that also matches a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def documents(self) -> DataFrame:
        """Return the loaded documents with the same columns as documents read from raw files."""
        return with_provenance(self.read("match_info")).selectExpr(
            "*", "true AS accepted"
        )

    def events(self) -> DataFrame:
        return with_provenance(self.read("dynamic_events"))

    def phases(self) -> DataFrame:
        return with_provenance(self.read("phases_of_play"))

    def sources(self) -> dict[str, DataFrame]:
        """Return the loaded tables, keyed by the source names that models reference."""
        return {
            "documents": self.documents(),
            "events": self.events(),
            "phases": self.phases(),
        }

    def offered_files(
        self, *file_types: FileType, streaming: bool = False
    ) -> DataFrame:
        """Return provider files of the given types as (path, content) rows, ready for parsing."""
        batch_df = self.read("provider_files")
        files_df = self.stream("provider_files") if streaming else batch_df
        filtered_df = files_df.filter(matches_any_file_type(file_types, "path"))
        if all(file_type.extension == "csv" for file_type in file_types):
            return repartition_for_parsing(filtered_df, batch_df.rdd.getNumPartitions())
        return filtered_df

    def required_files(self, file_type: FileType) -> DataFrame:
        """Return `offered_files` for one type, raising `NoFilesError` if there are none."""
        if self.read("provider_files").filter(file_type.matches("path")).isEmpty():
            raise NoFilesError(file_type)
        return self.offered_files(file_type)
