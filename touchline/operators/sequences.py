"""Sessionization and point-in-interval joins on integer time columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.operators.relational import aggregate
from touchline.sources.scratch import materialize

# Intervals spanning more slices than this are not exploded into one row per slice.
MAX_LISTED_SLICES = 256


def sessionize(
    df: DataFrame, group_cols: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Add `chain_start`, the start time of the row's session. A gap over `max_gap` starts a new session.

    Rows with a null group or time are dropped. Rows in the same bucket of `max_gap + 1` ticks always share
    a session, so the window sorts only the non-empty buckets rather than all of a group's rows.
    """
    bucketed = df.selectExpr(
        "*", f"{time_col} - pmod({time_col}, {max_gap + 1}) AS _cell"
    )
    bounds = aggregate(
        bucketed,
        [*group_cols, "_cell"],
        f"min({time_col}) AS first",
        f"max({time_col}) AS last",
    )
    over_clause = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _cell)"
    session_starts = bounds.selectExpr(
        "*", f"if(first - {max_gap} <= lag(last) {over_clause}, NULL, first) AS opens"
    )
    sessions = session_starts.selectExpr(
        *group_cols, "_cell", f"max(opens) {over_clause} AS chain_start"
    )
    return bucketed.join(sessions, [*group_cols, "_cell"]).drop("_cell")


def with_covering_interval(
    points: DataFrame, time_col: str, intervals: DataFrame, key: str
) -> DataFrame:
    """Add `covering`, the maximum value among the intervals containing the point, or null if there are none.

    `intervals` has columns `key`, start, end (exclusive) and value. Time is split into slices of 64 ticks,
    and an interval's overlap with a slice is encoded as a bitmask. Bits covered by higher-valued intervals
    are then cleared. Points are joined on key and slice to reduce key skew, and each is compared with at
    most 64 masks, of which at most one has its bit set.
    """
    spans = intervals.filter(f"{key} IS NOT NULL AND start < end").selectExpr(
        "*", "shiftright(start, 6) AS first", "shiftright(end - 1, 6) AS last"
    )
    is_long = f"last - first > {MAX_LISTED_SLICES}"
    start_mask = "shiftleft(-1L, if(slice = first, int(start & 63), 0))"
    end_mask = "shiftrightunsigned(-1L, if(slice = last, 63 - int((end - 1) & 63), 0))"
    exploded = spans.selectExpr(
        "*",
        f"explode(if({is_long}, array(first, last), sequence(first, last))) AS slice",
    )
    masks = exploded.selectExpr(
        key, "slice", f"{start_mask} & {end_mask} AS mask", "value"
    )

    inner_slices = spans.filter(is_long).selectExpr(
        key, "first + 1 AS start", "last AS end", "value"
    )
    if not inner_slices.isEmpty():
        point_slices = points.selectExpr(
            key, f"shiftright({time_col}, 6) AS slice"
        ).distinct()
        masks = masks.union(
            _find_fully_covered_slices(materialize(point_slices), inner_slices, key)
        )

    # Aggregate identical masks first, so the window sorts at most 2080 rows per slice.
    distinct_masks = aggregate(
        masks, [f"{key} AS _key", "slice AS _slice", "mask"], "max(value) AS covering"
    )
    window = "PARTITION BY _key, _slice ORDER BY covering DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    disjoint = distinct_masks.selectExpr(
        "* EXCEPT (mask)",
        f"mask & ~coalesce(bit_or(mask) OVER ({window}), 0) AS _ticks",
    )
    condition = expr(
        f"{key} = _key AND shiftright({time_col}, 6) = _slice AND getbit(_ticks, int({time_col} & 63)) = 1"
    )
    return points.join(disjoint.filter("_ticks <> 0"), condition, "left").drop(
        "_key", "_slice", "_ticks"
    )


def _find_fully_covered_slices(
    slices: DataFrame, long_intervals: DataFrame, key: str
) -> DataFrame:
    """Return a full mask for each slice inside a long interval, by recursing at slice granularity."""
    min_slice, max_slice = slices.selectExpr(
        "coalesce(min(slice), 0)", "coalesce(max(slice), 0)"
    ).first()
    clipped = long_intervals.selectExpr(
        key,
        f"greatest(start, {min_slice}) AS start",
        f"least(end, {max_slice + 1}) AS end",
        "value",
    )
    covered = with_covering_interval(slices, "slice", materialize(clipped), key).filter(
        "covering IS NOT NULL"
    )
    return covered.selectExpr(key, "slice", "-1L", "covering")
