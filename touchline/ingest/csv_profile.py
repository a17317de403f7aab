"""Profile the columns and data types of raw CSV files before modelling them."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from touchline.functions.conversions import CONVERTIBLE_TYPES, convert
from touchline.functions.text import is_in
from touchline.operators.relational import aggregate, union_all
from touchline.sources import csv_files
from touchline.sources.schemas import CSV_FILE_TYPES, FileType, matches_any_file_type
from touchline.sources.scratch import materialize


def _select_files_with_headers(
    files: DataFrame, file_types: Sequence[FileType]
) -> DataFrame:
    matching_files = files.filter(matches_any_file_type(file_types, "path"))
    return csv_files.with_headers(matching_files).selectExpr(
        "*", "substring_index(path, '/', 1) AS file_type"
    )


def infer_column_types(
    files: DataFrame,
    file_types: Sequence[FileType] = CSV_FILE_TYPES,
    known_columns: Collection[str] = (),
) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per file type.

    Values are not sampled, so one fractional value among a billion integers makes a column double.
    `known_columns` are excluded, and a file with no other columns is not split into records.
    """
    # Use only the first occurrence of a duplicate column name.
    column_filter = "array_position(header, name) = i + 1" + (
        f" AND NOT {is_in('name', known_columns)}" if known_columns else ""
    )
    names_expr = (
        f"transform(header, (name, i) -> if({column_filter}, name, NULL)) AS names"
    )
    parsed_files = _select_files_with_headers(files, file_types).selectExpr(
        "*", names_expr
    )
    parsed_files = parsed_files.withColumn(
        "body", expr("if(exists(names, name -> name IS NOT NULL), body, '')")
    )
    lines = csv_files.lines(
        parsed_files, ["path", "file_type", "names"], with_header=True
    )
    # The header line yields one row per column name, with a null value.
    explode_expr = "inline(arrays_zip(names, fields)) AS (name, field)"
    cells = (
        lines.selectExpr("file_type", "header IS NULL AS is_record", explode_expr)
        .filter("name IS NOT NULL AND (field <> '' OR NOT is_record)")
        .selectExpr("file_type", "name", "if(is_record, field, NULL) AS value")
    )
    when_clauses = " ".join(
        f"WHEN count({convert('value', type_name)}) = count(value) THEN '{type_name}'"
        for type_name in CONVERTIBLE_TYPES
    )
    return aggregate(
        cells,
        ["file_type", "name AS column_name"],
        f"CASE WHEN count(value) = 0 THEN 'string' {when_clauses} ELSE 'string' END AS inferred_type",
        "count_if(value IS NULL) AS files",
        "count(value) AS filled_values",
    )


def header_drift(
    files: DataFrame, file_types: Sequence[FileType] = CSV_FILE_TYPES
) -> DataFrame:
    """Report schema drift per file: added, missing or reordered columns relative to its type's most common header."""
    parsed_files = _select_files_with_headers(files, file_types)
    headers = materialize(
        parsed_files.selectExpr("path", "file_type", "array_distinct(header) AS header")
    )
    header_counts = aggregate(
        headers.filter("size(header) > 0"),
        ["file_type", "header"],
        "count(*) AS files",
        "min(path) AS first_path",
    )
    baseline_headers = aggregate(
        header_counts,
        ["file_type"],
        "min_by(header, struct(-files, first_path)) AS usual",
    )
    # The broadcast side has one row per file type.
    joined = headers.join(broadcast(baseline_headers), "file_type", "left").selectExpr(
        "path", "file_type", "header", "coalesce(usual, array()) AS usual"
    )
    return joined.selectExpr(
        "path",
        "file_type",
        "bigint(size(header)) AS column_count",
        "bigint(size(array_except(header, usual))) AS added_columns",
        "bigint(size(array_except(usual, header))) AS missing_columns",
        "array_intersect(header, usual) <> array_intersect(usual, header) AS reordered",
    )


def cast_failures(
    files: DataFrame, file_types: Sequence[FileType] = CSV_FILE_TYPES
) -> DataFrame:
    """Report, by line, values that fail to cast to their declared type and records with the wrong field count."""
    # File types whose shared columns have the same data types are read in a single scan.
    columns = {
        name: type_name
        for file_type in file_types
        for name, type_name in file_type.columns.items()
    }
    if not all(
        file_type.columns.items() <= columns.items() for file_type in file_types
    ):
        return union_all(cast_failures(files, [file_type]) for file_type in file_types)
    failures = csv_files.problems(
        csv_files.read_columns(
            files.filter(matches_any_file_type(file_types, "path")), columns
        )
    )
    declared_filters = (
        f"{file_type.matches('path')} AND {is_in('column_name', file_type.columns)}"
        for file_type in file_types
    )
    return failures.filter(" OR ".join(["column_name IS NULL", *declared_filters]))
