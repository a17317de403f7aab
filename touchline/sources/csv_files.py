"""Read per-match CSV files whose headers differ, matching columns by name.

`spark.read.csv` matches columns across files by position, and silently swaps values when one file
reorders them. Here each file is a (path, content) row: its header is resolved once, and its lines are
exploded and split with built-in functions. Each line is parsed once regardless of the number of layouts,
and streaming is supported. Lines are shuffled only for files that the source flags as `outsized`, so that
they can be parsed in parallel.

Multiline records are not supported. Fields may be double-quoted, with inner quotes escaped by doubling.
An unclosed quote ends at the end of the line, so a truncated file corrupts only its last record.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from touchline.functions.conversions import CONVERTIBLE_TYPES, convert
from touchline.functions.text import literal, quoted

# When reading a directory, files above this size are repartitioned into chunks of lines before parsing.
MAX_BYTES_WITHOUT_SHUFFLE = 8 << 20
LINES_PER_CHUNK = 500

# Enough splits per core to balance the load when split sizes are skewed.
SPLITS_PER_CORE = 4

# Metadata columns that `read_columns` appends to the data columns.
READER_COLUMNS = (
    "_source_file",
    "_loaded_at",
    "_line_number",
    "_header",
    "_record",
    "_problems",
)

_SUPPORTED_TYPES = (*CONVERTIBLE_TYPES, "string")

# Matches a comma and the following field. Capture groups: quoted text, unquoted text.
_FIELD_PATTERN = """r',(?:"((?:[^"]|"")*+)"?)?([^,]*+)'"""

# Whether a record has a non-empty field at index `place`.
_IS_NON_EMPTY_FIELD = "get(fields, place) <> ''"


class MalformedRecordError(ValueError):
    """Raised when a strict load encounters a type conversion failure or an incorrect field count."""


def _split_fields(line_expr: str) -> str:
    """Build a SQL expression that splits a line into unquoted fields. Most lines have no quotes and skip the regex."""
    quoted_expr, unquoted_expr = (
        f"regexp_extract_all(concat(',', {line_expr}), {_FIELD_PATTERN}, {group})"
        for group in (1, 2)
    )
    fields_expr = f"""zip_with({quoted_expr}, {unquoted_expr}, (quoted, bare) -> concat(replace(quoted, '""', '"'), bare))"""
    return f"""if(contains({line_expr}, '"'), {fields_expr}, split({line_expr}, ','))"""


def repartition_for_parsing(files_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the files across all cores if the input has too few partitions.

    Parsing costs far more than reading, so even one split can justify using the whole cluster. One split per core
    is not enough, since the selected files may be concentrated in a few splits. Large inputs already have enough
    splits and are parsed without a shuffle.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    if num_partitions >= SPLITS_PER_CORE * num_cores:
        return files_df
    # Use two tasks per split, rounded up to a multiple of the core count.
    return files_df.repartition(
        num_cores * max(ceil(2 * num_partitions / num_cores), 1), "path"
    )


def with_headers(files_df: DataFrame) -> DataFrame:
    """Return each file's path, `header` names, header line number and `body` starting at the header line."""
    passthrough_columns = [
        name for name in ("path", "outsized") if name in files_df.columns
    ]
    strip_bom_expr = (
        r"if(startswith(content, '\uFEFF'), substring(content, 2), content)"
    )
    # Checking for a carriage return is much faster than running a replace with no matches.
    normalized_text_expr = rf"if(contains(content, '\r'), replace({strip_bom_expr}, '\r\n', '\n'), {strip_bom_expr})"
    first_line_expr = r"substring_index(body, '\n', 1)"
    return (
        files_df.selectExpr(*passthrough_columns, f"{normalized_text_expr} AS text")
        .selectExpr("*", r"trim(LEADING '\n' FROM text) AS body")
        .selectExpr(
            "* EXCEPT (text)",
            "bigint(octet_length(text) - octet_length(body) + 1) AS header_line",
            f"if(body = '', array(), {_split_fields(first_line_expr)}) AS header",
        )
    )


def lines(
    headed_files: DataFrame, carried: Sequence[str], with_header: bool = False
) -> DataFrame:
    """Explode `with_headers` output into records with the `carried` columns, `line_number`, `line` and `fields`.

    `header` is set on each file's first record and null on the rest. If `with_header` is true, the header
    line itself is included as the first record.
    """
    skip_lines = 0 if with_header else 1
    numbered_lines_expr = r"transform(split(body, '\n'), (line, step) -> (header_line + step AS line_number, line AS line))"
    filtered_lines_expr = f"filter({numbered_lines_expr}, (item, step) -> step >= {skip_lines} AND item.line <> '')"
    record_expr = "(item.line_number AS line_number, item.line AS line, if(place = 0, header, NULL) AS header)"
    explode_expr = (
        f"inline(transform({filtered_lines_expr}, (item, place) -> {record_expr}))"
    )
    if "outsized" in headed_files.columns:
        small_file_lines_df = headed_files.filter("NOT outsized").selectExpr(
            *carried, explode_expr
        )
        large_file_lines_df = headed_files.filter("outsized").selectExpr(
            *carried, explode_expr
        )
        lines_df = small_file_lines_df.union(
            large_file_lines_df.repartition(
                "path", F.expr(f"line_number div {LINES_PER_CHUNK}")
            )
        )
    else:
        lines_df = headed_files.selectExpr(*carried, explode_expr)
    return lines_df.selectExpr(
        "*", _build_pushdown_barrier({"fields": _split_fields("line")})
    )


def read_columns(files_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse files into one row per record, with `columns` (header name to type) followed by `READER_COLUMNS`.

    Missing columns, empty fields and values that fail conversion become null. `_problems` lists conversion failures
    and field count mismatches. No data is lost: each file's header is stored in `_header` on its first record, and
    if it has names outside `columns`, its raw lines are kept in `_record` for `with_extra_fields`. The schema
    depends only on `columns`, so it is stable across deliveries.
    """
    # Convert all columns of a type as one array. An expression per column would generate far more
    # code and take up to twice as long.
    columns_by_type = {
        data_type: [name for name in columns if columns[name] == data_type]
        for data_type in _SUPPORTED_TYPES
    }
    layout_exprs = {
        "width": "size(header)",
        "has_others": f"size(array_except(header, {_build_string_array_expr(columns)})) > 0",
        **{
            f"{data_type}_places": _places(names)
            for data_type, names in columns_by_type.items()
        },
    }
    layout_df = with_headers(files_df).selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in layout_exprs.items())
    )
    value_exprs = {
        f"{data_type}_values": f"transform({data_type}_places, place -> if({_IS_NON_EMPTY_FIELD}, {convert('fields[place]', data_type)}, NULL))"
        for data_type in columns_by_type
    }
    value_indices = {
        name: index
        for names in columns_by_type.values()
        for index, name in enumerate(names)
    }
    records_df = (
        lines(layout_df, ["path", *layout_exprs])
        .selectExpr("*", _build_pushdown_barrier(value_exprs))
        .selectExpr(
            *(
                f"get({data_type}_values, {value_indices[name]}) AS value"
                for name, data_type in columns.items()
            ),
            "path",
            "localtimestamp() AS loaded_at",
            "line_number",
            "header",
            "if(has_others, line, NULL) AS record",
            f"{_problems(columns_by_type)} AS problems",
        )
    )
    sanitized_names = _sanitize_column_names(columns)
    records_df = records_df.toDF(*sanitized_names, *READER_COLUMNS)
    renames = ((old, new) for old, new in zip(columns, sanitized_names) if old != new)
    renamed_columns = {
        new: col(quoted(new)).alias(new, metadata={"header": old})
        for old, new in renames
    }
    return (
        records_df.select(
            *(renamed_columns.get(name, quoted(name)) for name in records_df.columns)
        )
        if renamed_columns
        else records_df
    )


def get_header_name(column: StructField) -> str:
    """Return the original CSV header name of a parsed column."""
    return column.metadata.get("header", column.name)


def get_column_types(rows: DataFrame) -> dict[str, str]:
    """Return the mapping of header name to type that `rows` was parsed with."""
    data_columns = (
        column for column in rows.schema if column.name not in READER_COLUMNS
    )
    return {
        get_header_name(column): column.dataType.simpleString()
        for column in data_columns
    }


def get_file_headers(rows: DataFrame) -> DataFrame:
    """Return (path, header) for each source file of the parsed rows."""
    return rows.filter("_header IS NOT NULL").selectExpr(
        "_source_file AS path", "_header AS header"
    )


def with_extra_fields(rows: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Add `_further`, a map of non-empty fields outside the schema, using the table's `get_file_headers` output."""
    known_columns_expr = _build_string_array_expr(get_column_types(rows))
    position_expr = "(name AS name, int(array_position(header, name)) - 1 AS place)"
    extra_positions_expr = f"transform(array_except(header, {known_columns_expr}), name -> {position_expr})"
    joined_df = rows.join(
        headers_df.selectExpr(
            "path AS _source_file", f"{extra_positions_expr} AS _places"
        ),
        "_source_file",
        "left",
    )
    entries_expr = (
        "transform(_places, c -> (c.name AS name, get(_fields, c.place) AS value))"
    )
    extra_fields_expr = (
        f"coalesce(map_from_entries(filter({entries_expr}, c -> c.value <> '')), map())"
    )
    parsed_df = joined_df.selectExpr(
        "*", _build_pushdown_barrier({"_fields": _split_fields("_record")})
    )
    return parsed_df.selectExpr(
        *map(quoted, rows.columns), f"{extra_fields_expr} AS _further"
    )


def merge_header_columns(
    headers_df: DataFrame, declared_columns: Mapping[str, str]
) -> dict[str, str]:
    """Return `declared_columns` followed by any extra header names as string columns."""
    extra_columns = {
        name
        for (name,) in headers_df.selectExpr("explode(header)").distinct().collect()
    } - set(declared_columns)
    return {**declared_columns, **dict.fromkeys(sorted(extra_columns), "string")}


def find_unrecognised_files(
    headers_df: DataFrame, declared_columns: Iterable[str]
) -> DataFrame:
    """Return files whose first line names no declared column (likely a missing header), in the `problems` schema."""
    return headers_df.filter(
        f"size(header) > 0 AND NOT arrays_overlap(header, {_build_string_array_expr(declared_columns)})"
    ).selectExpr(
        "path",
        "bigint(NULL) AS line_number",
        "'no_declared_column' AS problem",
        "string(NULL) AS column_name",
        "string(NULL) AS raw_value",
    )


def problems(rows: DataFrame) -> DataFrame:
    """Return (path, line_number, problem, column_name, raw_value) for each parse error recorded in `rows`."""
    return rows.selectExpr(
        "_source_file AS path", "_line_number AS line_number", "inline(_problems)"
    )


def require_valid_records(rows: DataFrame) -> None:
    """Raise `MalformedRecordError` with the first few parse errors if any record is malformed."""
    errors = problems(rows).orderBy("path", "line_number").take(5)
    if errors:
        raise MalformedRecordError(
            "; ".join(
                " ".join(str(value) for value in row if value is not None)
                for row in errors
            )
        )


def _build_pushdown_barrier(columns: Mapping[str, str]) -> str:
    """Wrap the column expressions in a single-row SQL generator to block predicate pushdown.

    Spark pushes a filter through a plain projection by inlining the projected expressions, which
    would parse each line repeatedly. It cannot push a filter on a generator's output through the generator.
    """
    return f"inline(array(struct({', '.join(f'{expr} AS {name}' for name, expr in columns.items())})))"


def _build_string_array_expr(names: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(literal, names))}) AS array<string>)"


def _places(names: Sequence[str]) -> str:
    """Build a SQL expression for the index of each name in `header`, or -1 if missing.

    The array ends at the last name present, so narrow files skip the work for columns found only in wider files.
    """
    last_position_expr = f"array_max(transform(header, name -> int(array_position({_build_string_array_expr(names)}, name))))"
    return f"transform(slice({_build_string_array_expr(names)}, 1, coalesce({last_position_expr}, 0)), name -> int(array_position(header, name)) - 1)"


def _problems(columns_by_type: Mapping[str, Sequence[str]]) -> str:
    """Build a SQL expression listing any field count mismatch and each non-empty field that failed conversion."""
    field_count_error_expr = "('field_count' AS problem, string(NULL) AS column_name, string(NULL) AS raw_value)"
    error_exprs = [
        f"if(size(fields) <> width, array({field_count_error_expr}), array())"
    ]
    for data_type in CONVERTIBLE_TYPES:
        failed_positions_expr = f"filter({data_type}_places, (place, i) -> {data_type}_values[i] IS NULL AND {_IS_NON_EMPTY_FIELD})"
        column_name_expr = f"element_at({_build_string_array_expr(columns_by_type[data_type])}, int(array_position({data_type}_places, place)))"
        bad_value_expr = f"('bad_value' AS problem, {column_name_expr} AS column_name, fields[place] AS raw_value)"
        error_exprs.append(
            f"transform({failed_positions_expr}, place -> {bad_value_expr})"
        )
    return f"concat({', '.join(error_exprs)})"


def _sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to empty or conflicting header names, comparing case-insensitively as Spark does."""
    used_names = {"", *READER_COLUMNS}
    sanitized_names = []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        sanitized_names.append(name)
    return sanitized_names
