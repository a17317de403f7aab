"""Compare two builds of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions.text import literal


def diff_tables(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in either table, with `change`, `changed_columns` and the `old` and `new` rows.

    `change` is 'added', 'removed', 'changed' or 'same'. Key and value comparisons are null-safe.
    """
    changed_column_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, {literal(name)})"
        for name in sorted(old_df.columns)
        if name not in keys
    )
    join_condition = expr(" AND ".join(f"old.{name} <=> new.{name}" for name in keys))
    joined = old_df.selectExpr("struct(*) AS old").join(
        new_df.selectExpr(f"struct({', '.join(old_df.columns)}) AS new"),
        join_condition,
        "full",
    )
    change_expr = """CASE
        WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN old = new THEN 'same' ELSE 'changed'
    END"""
    return joined.selectExpr("*", f"{change_expr} AS change").selectExpr(
        *(f"coalesce(old.{name}, new.{name}) AS {name}" for name in keys),
        "change",
        f"if(change = 'changed', concat_ws(',', {changed_column_exprs}), NULL) AS changed_columns",
        "old",
        "new",
    )
