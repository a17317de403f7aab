"""Measure definitions shared by the batch, incremental and streaming mart builds.

Every measure is an aggregate over the combined event table, so a mart scans and shuffles events once
regardless of which event types it uses.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from touchline.functions.exact import per_30, rounded_mean, rounded_sum
from touchline.models.vocabulary import IS_COUNTED, IS_ENGAGEMENT, IS_OPTION, IS_RUN
from touchline.operators.relational import aggregate

MEASURES = {
    "off_ball_runs": "count_if(is_run)",
    "runs_in_behind": "count_if(is_run AND intended_run_behind)",
    "dangerous_runs": "count_if(is_run AND dangerous)",
    "runs_received": "count_if(is_run AND received)",
    "run_distance_m": rounded_sum("run_distance", 1),
    "avg_run_speed_kmh": rounded_mean("run_speed", 1),
    "passing_options": "count_if(is_option)",
    "dangerous_options": "count_if(is_option AND dangerous)",
    "options_received": "count_if(is_option AND received)",
    "options_breaking_last_line": "count_if(is_option AND last_line_break)",
    "option_xthreat": rounded_sum("option_threat", 4),
    "on_ball_engagements": "count_if(is_engagement)",
    "pressing_engagements": "count_if(is_engagement AND event_subtype = 'pressing')",
    "counter_press_engagements": "count_if(is_engagement AND event_subtype = 'counter_press')",
    "recovery_press_engagements": "count_if(is_engagement AND event_subtype = 'recovery_press')",
    "times_beaten": "count_if(is_engagement AND (beaten_by_possession OR beaten_by_movement))",
    "forced_backward_passes": "count_if(is_engagement AND force_backward)",
    "danger_stopped": "count_if(is_engagement AND stop_possession_danger)",
}

# Maps each rate to its numerator column. Attacking rates divide by time in possession (tip), defensive
# rates by the opponent's time in possession (otip).
RATES = {
    "off_ball_runs_per_30_tip": "off_ball_runs",
    "runs_in_behind_per_30_tip": "runs_in_behind",
    "dangerous_runs_per_30_tip": "dangerous_runs",
    "passing_options_per_30_tip": "passing_options",
    "dangerous_options_per_30_tip": "dangerous_options",
    "engagements_per_30_otip": "on_ball_engagements",
    "counter_press_per_30_otip": "counter_press_engagements",
}


def aggregate_events(
    events: DataFrame,
    keys: Sequence[str],
    measure_names: Iterable[str],
    *extra_aggs: str,
) -> DataFrame:
    """Compute the named measures and any `extra_aggs` per key, excluding events with a null key."""
    counted_events = events.filter(
        " AND ".join([IS_COUNTED, *(f"{key} IS NOT NULL" for key in keys)])
    ).selectExpr(
        "*",
        f"{IS_RUN} AS is_run",
        f"{IS_OPTION} AS is_option",
        f"{IS_ENGAGEMENT} AS is_engagement",
        f"if({IS_RUN}, distance_covered, NULL) AS run_distance",
        f"if({IS_RUN}, speed_avg, NULL) AS run_speed",
        f"if({IS_OPTION}, xthreat, NULL) AS option_threat",
    )
    return aggregate(
        counted_events,
        keys,
        *(f"{MEASURES[name]} AS {name}" for name in measure_names),
        *extra_aggs,
    )


def join_event_totals(
    base_df: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the output of `aggregate_events` to `base_df`, filling null measures other than averages with zero."""
    zero_fill_cols = [
        name
        for name in totals.columns
        if name in MEASURES and not name.startswith("avg_")
    ]
    return base_df.join(totals, list(keys), how).selectExpr(
        f"* EXCEPT ({', '.join(zero_fill_cols)})",
        *(f"coalesce({name}, 0) AS {name}" for name in zero_fill_cols),
    )


def build_rate_exprs(*rate_names: str, clock: str = "minutes") -> list[str]:
    """Build select expressions for the named rates, with `<clock>_tip` or `<clock>_otip` as the denominator."""
    return [
        f"{per_30(RATES[name], clock + name[name.rindex('_') :])} AS {name}"
        for name in rate_names
    ]


def build_sum_exprs(*columns: str) -> list[str]:
    """Build a sum expression for each count column, aliased to the same name."""
    return [f"sum({name}) AS {name}" for name in columns]
