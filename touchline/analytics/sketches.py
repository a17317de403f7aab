"""Approximate statistics whose aggregation state stays small regardless of the number of events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from touchline.functions.text import is_in
from touchline.models.vocabulary import IS_ENGAGEMENT, IS_RUN
from touchline.operators.relational import aggregate
from touchline.quality.versions import HAS_EVENT_KEY

# 2 ** 14 registers: about 8 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

_DISTINCT_COUNT_EXPRS = {
    "distinct_events": f"if({HAS_EVENT_KEY}, xxhash64(match_id, event_id), NULL)",
    "distinct_matches": "match_id",
    "distinct_players": "player_id",
}


def monthly_sketches(events: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HyperLogLog sketches for each landing month."""
    sketches = aggregate(
        events,
        ["trunc(date(landed_at), 'month') AS month"],
        "count(*) AS row_count",
        *(
            f"hll_sketch_agg({expr}, {REGISTER_BITS}) AS {name}"
            for name, expr in _DISTINCT_COUNT_EXPRS.items()
        ),
    )
    return sketches.selectExpr(
        "substring_index(string(month), '-', 2) AS landed_month", "* EXCEPT (month)"
    )


def total_cardinalities(
    sketches: DataFrame, months: Iterable[str] | None = None
) -> DataFrame:
    """Merge the sketches of the given 'YYYY-MM' months (default: all) into one row of counts.

    A value that appears in several months is counted once.
    """
    selected = (
        sketches if months is None else sketches.filter(is_in("landed_month", months))
    )
    return selected.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        *(
            f"hll_sketch_estimate(hll_union_agg({name}, true)) AS {name}"
            for name in _DISTINCT_COUNT_EXPRS
        ),
    )


def cardinalities(sketches: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct counts per month, plus a grand total row labelled 'all'."""
    estimates = (
        f"hll_sketch_estimate({name}) AS {name}" for name in _DISTINCT_COUNT_EXPRS
    )
    grand_total = total_cardinalities(sketches).selectExpr("'all' AS landed_month", "*")
    return sketches.selectExpr("landed_month", "row_count", *estimates).unionByName(
        grand_total
    )


def speed_quantiles(events: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 speeds for each run and engagement subtype."""
    speed_stats = aggregate(
        events.filter(f"({IS_RUN} OR {IS_ENGAGEMENT}) AND speed_avg IS NOT NULL"),
        ["event_type", "event_subtype"],
        "count(*) AS events",
        "min(speed_avg) AS min_kmh",
        f"percentile_approx(speed_avg, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles",
        "max(speed_avg) AS max_kmh",
    )
    return speed_stats.selectExpr(
        "* EXCEPT (quantiles, max_kmh)",
        "quantiles[0] AS p50_kmh",
        "quantiles[1] AS p90_kmh",
        "quantiles[2] AS p99_kmh",
        "max_kmh",
    )
