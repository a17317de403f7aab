"""Catalog a warehouse's tables and find reclaimable storage."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from touchline.functions.text import quoted
from touchline.models.catalog import (
    CORE_MODELS,
    EVENT_GROUP,
    Model,
    get_direct_dependencies,
)
from touchline.operators.relational import create_literal_df
from touchline.sources.csv_files import READER_COLUMNS, get_header_name
from touchline.sources.folder import Folder
from touchline.sources.raw_zone import RawZone
from touchline.sources.scratch import list_scratch_tables
from touchline.sources.warehouse import Warehouse
from touchline.threads import submit

_INTERNAL_COLUMNS = {*READER_COLUMNS, EVENT_GROUP} - {"_source_file"}

_CATALOGUE_SCHEMA = (
    "layer string, model string, column_name string, data_type string, row_count bigint, filled_rows bigint,"
    " checks bigint, depends_on string"
)

# Spark counts a few columns directly from Parquet's columnar batches. With hundreds it builds each row, which is far slower.
COLUMNS_PER_SCAN = 16
MAX_CONCURRENT_SCANS = 4


def catalogue(warehouse: Warehouse, models: Sequence[Model] = CORE_MODELS) -> DataFrame:
    """Return one row per stored model column, with its type, non-null count, check count and model lineage.

    This is read-only and scans each column once. Provider columns are listed under their source header names.
    """
    tables = [(model, warehouse.read(model.layer, model.name)) for model in models]
    with ThreadPoolExecutor(MAX_CONCURRENT_SCANS) as pool:
        futures = [
            submit(pool, warehouse.spark, _profile_columns, model, rows, columns)
            for model, rows in tables
            for columns in _batch_columns(rows)
        ]
    return create_literal_df(
        warehouse.spark,
        [row for future in futures for row in future.result()],
        _CATALOGUE_SCHEMA,
    )


def find_reclaimable_storage(
    warehouse: Warehouse, raw_zone: RawZone | None = None
) -> DataFrame:
    """Return (kind, path, files, size_bytes) for all storage that can be freed while no job is running.

    Landed files are never included, and nothing is deleted here.
    """
    spark = warehouse.spark
    reclaimable = [(_classify_path(path), path) for path in warehouse.unused_paths()]
    reclaimable += [
        ("draft", path) for path in (raw_zone.unused_paths() if raw_zone else [])
    ]
    reclaimable += [("scratch_step", path) for path in list_scratch_tables(spark)]
    usage_rows = [
        (kind, path, *Folder(spark, path).usage()) for kind, path in reclaimable
    ]
    return create_literal_df(
        spark, usage_rows, "kind string, path string, files bigint, size_bytes bigint"
    )


def _classify_path(path: str) -> str:
    prefix = posixpath.basename(path).split("-")[0]
    return {"_progress": "stream_progress", "_draft": "draft"}.get(
        prefix, "old_version"
    )


def _batch_columns(rows: DataFrame) -> list[list[StructField]]:
    """Split the columns to profile into one batch per scan. Batches of the same type reuse generated code."""
    columns = [
        column
        for column in rows.schema
        if column.name not in _INTERNAL_COLUMNS and get_header_name(column)
    ]
    columns.sort(key=lambda column: column.dataType.simpleString())
    return [
        columns[start : start + COLUMNS_PER_SCAN]
        for start in range(0, len(columns), COLUMNS_PER_SCAN)
    ]


def _profile_columns(
    model: Model, rows: DataFrame, columns: Sequence[StructField]
) -> list[tuple]:
    [(row_count, *non_null_counts)] = rows.selectExpr(
        "count(*)", *(f"count({quoted(c.name)})" for c in columns)
    ).collect()
    return [
        (
            model.layer,
            model.name,
            get_header_name(column),
            column.dataType.simpleString(),
            row_count,
            non_null_count,
            sum(rule.column == column.name for rule in model.rules),
            ",".join(get_direct_dependencies(model)) or None,
        )
        for column, non_null_count in zip(columns, non_null_counts)
    ]
