"""Helpers for common relational operations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.text import literal


def aggregate(df: DataFrame, keys: Iterable[str], *aggs: str) -> DataFrame:
    """Group by `keys` and compute `aggs`, both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def filter_by_ids(
    df: DataFrame, column: str, ids: DataFrame, max_pushdown_ids: int = 5000
) -> DataFrame:
    """Keep rows whose integer `column` is in `ids`, which should be distinct and cheap to compute.

    Up to `max_pushdown_ids` ids are pushed down to the scan as an IN predicate, so Parquet row groups
    without them are skipped. Larger sets use a semi join.
    """
    id_literals = [str(value) for (value,) in ids.dropna().take(max_pushdown_ids + 1)]
    if len(id_literals) > max_pushdown_ids:
        return df.join(ids.toDF("_wanted"), expr(f"{column} = _wanted"), "left_semi")
    return df.where(
        f"{column} IN ({', '.join(id_literals)})" if id_literals else "false"
    )


def combine_counts(**counts: DataFrame) -> DataFrame:
    """Combine single-value count DataFrames into one row, with a column named after each argument."""
    stacked = union_all(
        df.toDF("n").selectExpr(f"'{name}' AS name", "n") for name, df in counts.items()
    )
    return stacked.selectExpr(
        *(
            f"coalesce(sum(if(name = '{name}', n, NULL)), 0) AS {name}"
            for name in counts
        )
    )


def row_counts(
    spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    """Return (layer, model, row_count) for each table, ordered by its (layer, name) key."""
    counts = [
        df.selectExpr(
            f"{literal(layer)} AS layer",
            f"{literal(name)} AS model",
            "count(*) AS row_count",
        )
        for (layer, name), df in sorted(tables.items())
    ]
    return (
        union_all(counts)
        if counts
        else create_literal_df(
            spark, [], "layer string, model string, row_count bigint"
        )
    )


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: str
) -> DataFrame:
    """Return the `order_by` columns of the maximum row per key, plus any extra `aggs`. Nulls compare lowest.

    Unlike a ranking window, this allows partial aggregation, so each task shuffles only one row per key.
    """
    max_rows = aggregate(
        df, keys, f"max(struct({', '.join(order_by)})) AS _greatest", *aggs
    )
    return max_rows.selectExpr(*keys, "_greatest.*", *max_rows.columns[len(keys) + 1 :])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct)
