"""Profile source data for key uniqueness and column completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.text import literal
from touchline.operators.relational import aggregate


def profile_candidate_key(
    df: DataFrame, source_name: str, id_column: str, scope_column: str
) -> DataFrame:
    """Return one row showing whether `id_column` is a unique key, alone or combined with `scope_column`."""
    pair_counts = aggregate(df, [scope_column, id_column], "count(*) AS n")
    id_counts = aggregate(pair_counts, [id_column], "sum(n) AS n", "count(*) AS pairs")
    totals = id_counts.selectExpr(
        f"{literal(source_name)} AS source",
        "coalesce(sum(n), 0) AS row_count",
        f"count({id_column}) AS distinct_ids",
        "coalesce(sum(pairs), 0) AS distinct_pairs",
    )
    return totals.selectExpr(
        "*",
        "distinct_ids = row_count AS id_is_key",
        "distinct_pairs = row_count AS pair_is_key",
    )


def count_non_nulls(df: DataFrame, by: str) -> DataFrame:
    """Count the non-null values of every other column for each value of `by`, in a single scan."""
    count_exprs = ", ".join(
        f"({literal(name)} AS column_name, count(`{name.replace('`', '``')}`) AS filled_rows)"
        for name in df.columns
        if name != by
    )
    group_counts = aggregate(
        df, [by], "count(*) AS row_count", f"array({count_exprs}) AS filled"
    )
    return group_counts.selectExpr(by, "row_count", "inline_outer(filled)").selectExpr(
        by,
        "column_name",
        "row_count",
        "filled_rows",
        "100D * filled_rows / row_count AS pct_filled",
    )
