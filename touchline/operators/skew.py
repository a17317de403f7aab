"""Joins for data with skewed keys that cannot be pre-aggregated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.operators.relational import aggregate
from touchline.sources.scratch import materialize


def left_join_bypassing_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on `keys`. Null-key rows bypass the join, since they never match and would skew one task."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    joined = left.filter(f"NOT ({has_null_key})").join(right, list(keys), "left")
    return joined.unionByName(left.filter(has_null_key), allowMissingColumns=True)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = 10_000,
    strategy: str | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting each key that has more than `rows_per_task` left rows.

    The left keys are counted first. A hot key's left rows are distributed across shards and its right rows
    are replicated to each shard. Other keys are joined as usual. `strategy` is an optional join hint.

    The hot key table is materialized so that Spark knows its size when deciding whether to broadcast it.
    """

    def join_with_hint(left_df: DataFrame, right_df: DataFrame, *on: str) -> DataFrame:
        return left_df.join(
            right_df.hint(strategy) if strategy else right_df, list(on), how
        )

    shards = materialize(
        aggregate(left, keys, f"ceil(count(*) / {rows_per_task}) AS _shards").filter(
            "_shards > 1"
        )
    )
    if shards.isEmpty():
        return join_with_hint(left, right, *keys)

    hot_key_cols = [f"_hot_{key}" for key in keys]
    hot_keys = shards.toDF(*hot_key_cols, "_shards")
    is_hot = expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, is_hot, "left")
            .selectExpr("*", f"{salt_expr} AS _salt")
            .drop(*hot_key_cols, "_shards")
        )

    # Hashing the partition id spreads even identical rows across shards, and is stable across task retries.
    hash_cols = ", ".join(name for name, dtype in left.dtypes if "map<" not in dtype)
    salted_left = with_salt(
        left,
        f"if(_shards IS NULL, 0, pmod(xxhash64(spark_partition_id(), {hash_cols}), _shards))",
    )
    replicated_right = with_salt(
        right, "explode(sequence(0, coalesce(_shards, 1) - 1))"
    )
    return join_with_hint(salted_left, replicated_right, *keys, "_salt").drop("_salt")
