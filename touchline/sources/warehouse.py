"""Versioned Parquet tables with atomic commits, organised by layer.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and Spark cannot overwrite
a path it is reading. Each write therefore goes to a new `_version=<n>` folder and is then committed by a
`_published-<n>.json` manifest listing the table's current folders. This module never deletes files:
`unused_paths` lists what a retention policy may remove.

A table supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from touchline.operators.relational import aggregate, row_counts
from touchline.sources.folder import Folder
from touchline.sources.scratch import new_scratch_path

# Each merge slows down reads, so after this many the table is compacted into one folder.
MERGES_BEFORE_REWRITE = 32

# Keep range rewrite tasks small until all cores are used, then grow them up to what can be sorted in memory.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000

# Takes a DataFrame and grouping columns, and reduces each group while preserving those columns.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


class MissingTableError(LookupError):
    """Raised when a table was never created or has been dropped."""


@dataclass(frozen=True)
class _TableManifest:
    """A table's folders: the last full write plus one per later merge, or one per range. A dropped table has none."""

    number: int = 0
    drops: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    merge_key: list[str] | None = None
    batch_id: int | None = None
    ranged_by: str | None = None

    def followed_by(self, **fields) -> _TableManifest:
        return _TableManifest(self.number + 1, self.drops, **fields)


class Table:
    """A versioned Parquet table. `read` returns a snapshot as of the time of the call."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._folder = Folder(spark, location)

    def exists(self) -> bool:
        return bool(self._current().folders)

    def last_batch_id(self) -> int | None:
        """Return the last committed micro-batch id, which a restarted stream uses to detect a replay."""
        return self._current().batch_id

    def progress_folder(self) -> str:
        """Return the checkpoint location for a stream writing to this table. A drop switches to a new, empty one."""
        return f"{self.location}/_progress-{self._current().drops}"

    def append_folder(self, schema: StructType) -> str:
        """Return the folder a streaming file sink should append to, creating the table if it does not exist."""
        manifest = self._current()
        if not manifest.folders:
            folder = _new_version_path(manifest.number + 1)
            Folder(self.spark, f"{self.location}/{folder}").add_text("_appended", "")
            self._publish(
                manifest := manifest.followed_by(
                    folders=[folder], schema=schema.jsonValue()
                )
            )
        return f"{self.location}/{manifest.folders[0]}"

    def read(self) -> DataFrame:
        manifest = self._current()
        if not manifest.folders:
            raise MissingTableError(f"There is no table at {self.location}")
        schema = StructType.fromJson(manifest.schema)
        if not manifest.merge_key:
            return self._read_folders(schema, manifest.folders)

        base_df = self._read_folders(schema, manifest.folders[:1])
        merge_folders = manifest.folders[1:]
        changes_df = self._read_merges(schema, merge_folders)
        latest_versions_df = aggregate(
            changes_df, manifest.merge_key, "max(_version) AS _version"
        )
        if len(merge_folders) > 1:
            changes_df = changes_df.join(
                latest_versions_df, latest_versions_df.columns, "left_semi"
            )
        unchanged_df = base_df.join(latest_versions_df, manifest.merge_key, "left_anti")
        return unchanged_df.unionByName(_drop_tombstones(changes_df)).to(base_df.schema)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the table with `rows`."""
        manifest = self._current()
        folder = self._write(rows.write.partitionBy(*partition_by), manifest.number + 1)
        self._publish(
            manifest.followed_by(
                folders=[folder], schema=rows.schema.jsonValue(), batch_id=batch_id
            )
        )

    def merge(
        self, rows: DataFrame, key: Sequence[str], also_remove: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows`, replacing all existing rows with a matching `key` and writing only the changes.

        `rows` must have the table's columns and no null keys, and is returned as stored. `also_remove`
        holds additional keys to delete, even if `rows` has no replacement for them.
        """
        manifest = self._current()
        if not manifest.folders:
            self.replace(rows)
            return self.read()
        schema = StructType.fromJson(manifest.schema)
        if dict(rows.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"The rows to merge do not have the columns of {self.location}"
            )
        layout_changed = manifest.ranged_by or manifest.merge_key not in (
            None,
            list(key),
        )
        if layout_changed or len(manifest.folders) > MERGES_BEFORE_REWRITE:
            self.replace(self.read())
            manifest = self._current()

        if also_remove is not None:
            rows = rows.unionByName(
                also_remove.selectExpr(*key, "true AS _removed"),
                allowMissingColumns=True,
            )
        folders = [*manifest.folders, self._write(rows.write, manifest.number + 1)]
        self._publish(
            manifest.followed_by(
                folders=folders, schema=manifest.schema, merge_key=list(key)
            )
        )
        return _drop_tombstones(self._read_merges(schema, folders[-1:]))

    def rewrite_ranges(
        self,
        rows: DataFrame,
        ranged_by: str,
        key: Sequence[str],
        merge_fn: MergeFunction,
    ) -> None:
        """Rewrite each range partition affected by `rows`, applying `merge_fn` to its existing and new rows.

        `ranged_by` is a non-null integer expression, with one partition folder per value. Other partitions are
        neither read nor written and no compaction is needed, so the cost does not grow with the table.

        A single shuffle, by range and `key`, serves both `merge_fn` and the write. A range that is
        too large for one task is split on key boundaries.
        """
        manifest = self._current()
        counts_by_range = dict(aggregate(rows, [ranged_by], "count(*)").collect())
        affected_folders = manifest.folders
        unchanged_folders = []
        row_count = sum(counts_by_range.values())
        if manifest.ranged_by == ranged_by:
            range_names = {f"_range={range_id}" for range_id in counts_by_range}
            affected_folders = [
                folder
                for folder in manifest.folders
                if posixpath.basename(folder) in range_names
            ]
            unchanged_folders = [
                folder
                for folder in manifest.folders
                if posixpath.basename(folder) not in range_names
            ]
        if affected_folders:
            existing_df = (
                self._read_folders(rows.schema, affected_folders)
                if unchanged_folders
                else self.read()
            )
            rows = rows.unionByName(existing_df)
            row_count = row_count + existing_df.count()
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            min(1 + row_count // MIN_ROWS_PER_TASK, parallelism),
            1 + row_count // MAX_ROWS_PER_TASK,
        )
        group_cols = ["_range", *key]
        merged_df = merge_fn(
            rows.selectExpr("*", f"{ranged_by} AS _range").repartitionByRange(
                num_partitions, *group_cols
            ),
            group_cols,
        )
        folder = self._write(merged_df.write.partitionBy("_range"), manifest.number + 1)
        written_names = Folder(self.spark, f"{self.location}/{folder}").names()
        range_folders = unchanged_folders + [
            f"{folder}/{name}" for name in written_names if name.startswith("_range=")
        ]
        layout = (
            {"folders": range_folders, "ranged_by": ranged_by}
            if range_folders
            else {"folders": [folder]}
        )
        self._publish(
            manifest.followed_by(
                schema=merged_df.drop("_range").schema.jsonValue(), **layout
            )
        )

    def drop(self) -> None:
        manifest = self._current()
        self._publish(_TableManifest(manifest.number + 1, manifest.drops + 1))

    def unused_paths(self) -> list[str]:
        """List replaced or dropped versions and ranges, output of interrupted writes, and obsolete checkpoints.

        The folder of an in-progress write is never included.
        """
        manifest = self._current()
        split_paths = (folder.split("/") for folder in manifest.folders)
        referenced_paths = {
            "/".join(parts[:depth]) for parts in split_paths for depth in (1, 2, 3)
        }

        def find_unused_paths(folder: str) -> list[str]:
            if folder not in referenced_paths:
                return [folder]
            children = (
                []
                if folder in manifest.folders
                else Folder(self.spark, f"{self.location}/{folder}").names()
            )
            return [
                path
                for name in children
                if "=" in name
                for path in find_unused_paths(f"{folder}/{name}")
            ]

        published_versions = {
            f"_version={number}" for number in range(manifest.number + 1)
        }
        candidates = published_versions | {
            f"_progress-{drop_count}" for drop_count in range(manifest.drops)
        }
        names = (
            name
            for name in self._folder.names()
            if name in candidates or name.startswith("_draft-")
        )
        return [
            f"{self.location}/{path}"
            for name in names
            for path in find_unused_paths(name)
        ]

    def _write(self, writer: DataFrameWriter, number: int) -> str:
        folder = _new_version_path(number)
        writer.parquet(f"{self.location}/{folder}")
        return folder

    def _read_folders(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{folder}" for folder in folders)
        )

    def _read_merges(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        read_schema = (
            StructType(list(schema))
            .add("_removed", "boolean")
            .add("_version", "long")
            .add("_attempt", "string")
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.location)
        return reader.parquet(*(f"{self.location}/{folder}" for folder in folders))

    def _publish(self, manifest: _TableManifest) -> None:
        self._folder.add_text(
            _get_manifest_filename(manifest.number), json.dumps(asdict(manifest))
        )

    def _current(self) -> _TableManifest:
        # Manifests are numbered consecutively, so exponential search finds the latest without listing the history.
        upper_bound = 1
        while self._folder.has(_get_manifest_filename(upper_bound)):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._folder.has(_get_manifest_filename(n)),
            )
            - 1
        )
        return (
            _TableManifest(
                **json.loads(self._folder.read_text(_get_manifest_filename(latest)))
            )
            if latest
            else _TableManifest()
        )


def _new_version_path(number: int) -> str:
    # Each attempt gets its own folder, so a retry never conflicts with the output of an interrupted write.
    return f"_version={number}/_attempt={uuid.uuid4().hex}"


def _get_manifest_filename(number: int) -> str:
    return f"_published-{number}.json"


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("_removed IS NULL").drop(
        "_removed", "_version", "_attempt"
    )


class Warehouse:
    """Manages the tables under `<root>/<layer>/<name>`. `root` defaults to a new path in the shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def store(
        self, layer: str, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return its stored rows."""
        table = self.table(layer, name)
        table.replace(rows, partition_by)
        return table.read()

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all existing tables, keyed by (layer, name)."""
        return {
            table_id: table
            for table_id, table in self._table_folders().items()
            if table.exists()
        }

    def row_counts(self) -> DataFrame:
        """Return the exact row count of every table."""
        return row_counts(
            self.spark,
            {table_id: table.read() for table_id, table in self.tables().items()},
        )

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name for use in `spark.sql`."""
        for (_, name), table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def clean(self) -> None:
        """Drop every table. Raw files are not part of the warehouse and are unaffected."""
        for table in self.tables().values():
            table.drop()

    def unused_paths(self) -> list[str]:
        """List the paths that are no longer referenced by any table."""
        return [
            path
            for table in self._table_folders().values()
            for path in table.unused_paths()
        ]

    def _table_folders(self) -> dict[tuple[str, str], Table]:
        return {
            (layer, name): self.table(layer, name)
            for layer in Folder(self.spark, self.root).names()
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        }
