"""Sorting, row numbering and ranking without shuffling a whole table or a large group into one task.

A sort order is a list of column names, where a leading minus means descending. Nulls always sort last.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, row_number

from touchline.operators.relational import aggregate
from touchline.sources.scratch import materialize


def build_sort_keys(order_by: Sequence[str]) -> list[Column]:
    return [
        desc_nulls_last(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in order_by
    ]


def with_global_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a `position` column with the global 1-based row number, sorted by `order_by`.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding
    partitions. Only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*build_sort_keys(order_by)).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partitions = sorted(
        aggregate(
            sorted_df, ["_range"], "min(_serial) AS first", "count(*) AS size"
        ).collect()
    )
    offsets = [0] * (partitions[-1]["_range"] + 1 if partitions else 1)
    for partition, start in zip(
        partitions,
        accumulate((partition["size"] for partition in partitions), initial=1),
    ):
        offsets[partition["_range"]] = start - partition["first"]
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.selectExpr(
        f"_serial + {offset_expr} AS position", "* EXCEPT (_range, _serial)"
    )


def get_top_n(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `position` prepended. Each task keeps only its local top rows."""
    # A sort followed by a limit yields one ordered partition, so the generated ids are consecutive from 0.
    top_rows = df.orderBy(*build_sort_keys(order_by)).limit(limit)
    return top_rows.selectExpr("monotonically_increasing_id() + 1 AS position", "*")


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    limit: int | None = None,
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, after the group columns.

    With a `limit`, Spark truncates each group before the shuffle, so groups can be any size. Without one,
    each group is processed by a single task and should be pre-aggregated.
    """
    position = row_number().over(
        Window.partitionBy(*group_cols).orderBy(*build_sort_keys(order_by))
    )
    numbered = df.withColumn("position", position)
    if limit is not None:
        numbered = numbered.filter(f"position <= {limit:d}")
    other_cols = [name for name in df.columns if name not in group_cols]
    return numbered.selectExpr(*group_cols, "bigint(position) AS position", *other_cols)


def with_rolling_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    size: int,
    block_rows: int = 10_000,
    **aggs: str,
) -> DataFrame:
    """Add `aggs`, each a single aggregate call, over the current row and the `size - 1` preceding rows in its group.

    Groups are split into blocks of at most `block_rows`, each padded with copies of the preceding rows it
    needs. This bounds the size of a window partition regardless of the group size.
    """
    last_block = f"(position + {size - 1}) div {block_rows}"
    blocks = with_global_row_number(df, [*group_cols, *order_by]).selectExpr(
        "*", f"explode(sequence(position div {block_rows}, {last_block})) AS _block"
    )
    window_spec = f"PARTITION BY {', '.join([*group_cols, '_block'])} ORDER BY position ROWS {size - 1} PRECEDING"
    return (
        blocks.selectExpr(
            "*",
            *(f"{agg} OVER ({window_spec}) AS {name}" for name, agg in aggs.items()),
        )
        .filter(f"_block = position div {block_rows}")
        .drop("position", "_block")
    )


def compute_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the group size (`peers`) and the percentage of rows at or below each distinct value (`percentile`).

    The cumulative sum runs over each group's distinct values rather than its rows, so with rounded values
    the window partition stays small for any group size.
    """
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    return aggregate(df, [*group_cols, value_col], "count(*) AS n").selectExpr(
        *group_cols,
        value_col,
        f"sum(n) OVER ({partition_by}) AS peers",
        f"100D * sum(n) OVER ({partition_by} ORDER BY {value_col}) / sum(n) OVER ({partition_by}) AS percentile",
    )
