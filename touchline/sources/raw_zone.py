"""A raw zone that stores provider files byte for byte, with one subfolder per file type.

Spark's file sources skip empty files, hold their list of input paths on the driver and cannot control output
file names. These limitations are unacceptable for a raw zone, so files are listed, read and written inside
Spark tasks using PyArrow filesystems.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from touchline.operators.relational import create_literal_df
from touchline.sources.csv_files import MAX_BYTES_WITHOUT_SHUFFLE
from touchline.sources.folder import Folder
from touchline.sources.schemas import FileType, NoFilesError
from touchline.sources.scratch import materialize, new_scratch_path

# Keep tasks small until all cores are used, then increase their size so large builds avoid writing many small files.
MIN_BYTES_PER_TASK = 32 << 20
MAX_BYTES_PER_TASK = 512 << 20
BYTES_PER_PARSER = 1 << 20
BYTES_PER_BATCH = 16 << 20
ENTRIES_PER_PAGE = 10_000

_LISTING_SCHEMA = "path string, size_bytes bigint, landed_at timestamp_ntz"

Batches = Iterator[pa.RecordBatch]


class RawZone:
    """Raw file storage under `root`, which defaults to a new folder in the shared scratch folder.

    All paths are relative to the root, such as `match_info/7_match.json`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.uri = Folder(spark, root or new_scratch_path(spark, "raw")).uri()

    def listing(self, file_types: Sequence[FileType]) -> DataFrame:
        """Return (path, size_bytes, landed_at) for every file currently in the file types' folders; times are UTC.

        Each folder is listed by a single task. If the paths are already known, use `look_up` to avoid the listing.
        """
        folders_df = create_literal_df(
            self.spark,
            [(file_type.folder,) for file_type in file_types],
            "folder string",
        )
        return materialize(
            folders_df.mapInArrow(partial(_list_files, self.uri), _LISTING_SCHEMA)
        )

    def look_up(self, paths_df: DataFrame) -> DataFrame:
        """Return `listing` rows for the paths that exist, including empty files, checked in parallel on executors."""
        partitioned_df = paths_df.select("path").repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        return materialize(
            partitioned_df.mapInArrow(partial(_stat_files, self.uri), _LISTING_SCHEMA)
        )

    def unused_paths(self) -> list[str]:
        """List temporary files left by interrupted tasks. They are safe to delete when no write is in progress."""
        return [
            f"{self.uri}/_incoming/{name}"
            for name in Folder(self.spark, f"{self.uri}/_incoming").names()
        ]

    def contents(self, paths_df: DataFrame) -> DataFrame:
        """Read the files into (path, content) rows, using the existing partitioning of `paths_df`."""
        binary_df = paths_df.select("path").mapInArrow(
            partial(_read_files, self.uri), "path string, content binary"
        )
        return binary_df.selectExpr("path", "string(content) AS content")

    def read(
        self, file_type: FileType, listing_df: DataFrame | None = None
    ) -> DataFrame:
        """Return (path, content) for the files of `file_type` in `listing_df`, which must have path and size_bytes.

        Without `listing_df`, read all files of that type and raise `NoFilesError` if there are none.
        """
        files_df = (
            self.listing([file_type]) if listing_df is None else listing_df
        ).filter(file_type.matches("path"))
        file_count, total_bytes, oversized_count = files_df.selectExpr(
            "count(*)",
            "coalesce(sum(size_bytes), 0)",
            f"count_if(size_bytes > {MAX_BYTES_WITHOUT_SHUFFLE})",
        ).first()
        if not file_count and listing_df is None:
            raise NoFilesError(file_type)
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            min(1 + total_bytes // MIN_BYTES_PER_TASK, parallelism),
            total_bytes // MAX_BYTES_PER_TASK,
        )
        if file_type.extension != "csv":
            return self.contents(files_df.repartition(num_partitions))

        # Parsing is much more expensive than reading, so even a few megabytes justify a separate task.
        num_partitions = max(
            num_partitions, min(1 + total_bytes // BYTES_PER_PARSER, parallelism)
        )
        if not oversized_count:
            return self.contents(files_df.repartition(num_partitions))
        regular_df, oversized_df = (
            self.contents(
                files_df.filter(
                    f"(size_bytes > {MAX_BYTES_WITHOUT_SHUFFLE}) = {oversized}"
                ).repartition(num_partitions)
            ).selectExpr("*", f"{oversized} AS outsized")
            for oversized in (False, True)
        )
        return regular_df.union(oversized_df)

    def write(self, files_df: DataFrame, overwrite: bool = False) -> DataFrame:
        """Eagerly write (path, content) rows and return (path, size_bytes, sha256) for the resulting files.

        Without `overwrite`, an existing file is left unchanged and its metadata is returned, which makes
        the write idempotent across task retries and job restarts.
        """
        write_fn = partial(_write_files, self.uri, overwrite)
        schema = "path string, size_bytes bigint, sha256 string"
        return materialize(
            files_df.select("path", "content").mapInArrow(write_fn, schema)
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and root path for a Hadoop URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _list_files(uri: str, batches: Iterable[pa.RecordBatch]) -> Batches:
    filesystem, root = _resolve_filesystem(uri)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            for entries in _iter_listing_pages(filesystem, f"{root}/{folder}"):
                yield _build_listing_batch(
                    [f"{folder}/{entry.base_name}" for entry in entries], entries
                )


def _iter_listing_pages(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[list[fs.FileInfo]]:
    """Yield a folder's entries in pages. Local folders are streamed; PyArrow can only list other stores in full."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        entries = iter(
            filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        )
        while page := list(islice(entries, ENTRIES_PER_PAGE)):
            yield page
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            while page := [entry.path for entry in islice(entries, ENTRIES_PER_PAGE)]:
                yield filesystem.get_file_info(page)


def _stat_files(uri: str, batches: Iterable[pa.RecordBatch]) -> Batches:
    filesystem, root = _resolve_filesystem(uri)
    for batch in batches:
        paths = batch["path"].to_pylist()
        yield _build_listing_batch(
            paths, filesystem.get_file_info([f"{root}/{path}" for path in paths])
        )


def _build_listing_batch(
    paths: Sequence[str], entries: Sequence[fs.FileInfo]
) -> pa.RecordBatch:
    files = {path: entry for path, entry in zip(paths, entries) if entry.is_file}
    listing = {
        "path": pa.array(list(files), pa.string()),
        "size_bytes": pa.array([file.size for file in files.values()], pa.int64()),
        "landed_at": pa.array(
            [file.mtime_ns // 1000 for file in files.values()], pa.timestamp("us")
        ),
    }
    return pa.record_batch(listing)


def _read_files(uri: str, batches: Iterable[pa.RecordBatch]) -> Batches:
    filesystem, root = _resolve_filesystem(uri)
    records, buffered_bytes = [], 0
    for batch in batches:
        for path in batch["path"].to_pylist():
            content = _read_bytes(filesystem, f"{root}/{path}")
            records.append({"path": path, "content": content})
            buffered_bytes += len(content)
            if buffered_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records)
                records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _write_files(
    uri: str, overwrite: bool, batches: Iterable[pa.RecordBatch]
) -> Batches:
    filesystem, root = _resolve_filesystem(uri)
    for batch in batches:
        results = []
        for path, text in zip(batch["path"].to_pylist(), batch["content"]):
            if overwrite or not filesystem.get_file_info(f"{root}/{path}").is_file:
                content = text.as_buffer()
                _write_atomically(filesystem, root, path, content)
            else:
                content = _read_bytes(filesystem, f"{root}/{path}")
            results.append(
                {
                    "path": path,
                    "size_bytes": len(content),
                    "sha256": hashlib.sha256(content).hexdigest(),
                }
            )
        if results:
            yield pa.RecordBatch.from_pylist(results)


def _write_atomically(
    filesystem: fs.FileSystem, root: str, path: str, content: pa.Buffer
) -> None:
    """Write a temporary file outside the target folder, then move it so readers never see a partial file."""
    temp_path = f"{root}/_incoming/{uuid.uuid4().hex}"
    target_path = f"{root}/{path}"
    for file_path in (temp_path, target_path):
        filesystem.create_dir(posixpath.dirname(file_path))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, target_path)
