"""Load raw files into staging tables and record parse failures.

`files` holds the (path, content) rows of one file type, as returned by `RawZone.read` for a directory or
`Feeds.required_files` for a table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from touchline.ingest.csv_profile import infer_column_types
from touchline.sources import csv_files
from touchline.sources.match_documents import read_documents
from touchline.sources.schemas import FileType
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse


def load_documents(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write `staging.match_documents`, with accepted documents in full and one row per rejected file."""
    return warehouse.store("staging", "match_documents", read_documents(files))


def load_csv_files(
    files: DataFrame, file_type: FileType, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Write the records of one file type to `staging.stg_<folder>`, using the union of all header columns.

    Parse errors and files that appear to have no header are recorded in `audit.<folder>_problems`. With `strict`, a
    malformed record raises `MalformedRecordError` instead, leaving the existing table unchanged.
    """
    headers = materialize(csv_files.with_headers(files).select("path", "header"))
    records = csv_files.read_columns(
        files, csv_files.merge_header_columns(headers, file_type.columns)
    )
    if strict:
        csv_files.require_valid_records(records)
    staged = warehouse.store("staging", f"stg_{file_type.folder}", records)
    problems = csv_files.problems(staged).unionByName(
        csv_files.find_unrecognised_files(headers, file_type.columns)
    )
    warehouse.store("audit", f"{file_type.folder}_problems", problems)
    return staged


def inferred_columns(
    files: DataFrame, file_type: FileType, known: Collection[str] = ()
) -> dict[str, str]:
    """Map each header column not in `known` to the type inferred from its values across all files."""
    inferred_types = infer_column_types(files, [file_type], known).select(
        "column_name", "inferred_type"
    )
    return dict(sorted(inferred_types.collect()))


def staged_columns(files: DataFrame, file_type: FileType, wide: bool) -> dict[str, str]:
    """Return the declared columns. With `wide`, also scan the files and add undeclared columns with inferred types."""
    extra_columns = (
        inferred_columns(files, file_type, known=file_type.columns) if wide else {}
    )
    return {**file_type.columns, **extra_columns}


def read_with_inferred_types(files: DataFrame, file_type: FileType) -> DataFrame:
    """Read files of one type, inferring the schema from all columns and values in every file."""
    return csv_files.read_columns(files, inferred_columns(files, file_type)).drop(
        "_header", "_record", "_problems"
    )
