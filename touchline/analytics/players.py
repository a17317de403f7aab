"""Compare players by their possession-adjusted rates, derived from the player match mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.exact import exact_sum, ratio
from touchline.models.measures import build_rate_exprs, build_sum_exprs
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.ranking import compute_percentiles
from touchline.operators.relational import aggregate
from touchline.sources.scratch import materialize

# Minimum minutes in possession to qualify; rates from smaller samples are dominated by noise.
MIN_MINUTES_TIP = 45

# Maps each count column in a profile to the minutes column used as its denominator.
PROFILE_METRICS = {
    "off_ball_runs": "minutes_tip",
    "runs_in_behind": "minutes_tip",
    "passing_options": "minutes_tip",
    "dangerous_options": "minutes_tip",
    "on_ball_engagements": "minutes_otip",
    "counter_press_engagements": "minutes_otip",
}


def _qualified_totals(
    player_matches_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    totals_df = aggregate(
        player_matches_df.dropna(subset=list(group_keys)),
        group_keys,
        f"{exact_sum('minutes_tip')} AS minutes_tip",
        f"{exact_sum('minutes_otip')} AS minutes_otip",
        *build_sum_exprs(*PROFILE_METRICS),
    )
    return totals_df.filter(f"minutes_tip >= {MIN_MINUTES_TIP} AND minutes_otip > 0")


def position_percentiles(player_matches_df: DataFrame) -> DataFrame:
    """Compute each player's run and engagement rate percentiles within their position group."""
    run_rate_col = "off_ball_runs_per_30_tip"
    engagement_rate_col = "engagements_per_30_otip"
    group_keys = ["player_id", "position_group"]
    rates_df = materialize(
        _qualified_totals(player_matches_df, group_keys).selectExpr(
            *group_keys,
            "minutes_tip",
            "minutes_otip",
            *build_rate_exprs(run_rate_col, engagement_rate_col),
        )
    )
    ranked_df = rates_df
    for rate_col, output_col in (
        (run_rate_col, "run_percentile"),
        (engagement_rate_col, "engagement_percentile"),
    ):
        percentiles_df = compute_percentiles(
            rates_df, ["position_group"], rate_col
        ).withColumnRenamed("percentile", output_col)
        ranked_df = ranked_df.drop("peers").join(
            percentiles_df, ["position_group", rate_col]
        )
    return ranked_df.selectExpr(
        *rates_df.columns, "peers", "run_percentile", "engagement_percentile"
    )


def build_profiles(player_matches_df: DataFrame) -> DataFrame:
    """Return player_id, minutes_tip and the per-minute rate of each `PROFILE_METRICS` count for qualifying players."""
    rate_exprs = (
        f"{ratio(metric, minutes_col)} AS {metric}"
        for metric, minutes_col in PROFILE_METRICS.items()
    )
    return _qualified_totals(player_matches_df, ["player_id"]).selectExpr(
        "player_id", "minutes_tip", *rate_exprs
    )


def fit_scaling(profiles_df: DataFrame) -> DataFrame:
    """Return (rate, mean, spread) for each rate from `build_profiles`.

    `spread` is the population standard deviation, and is exactly 0 for a constant rate.
    """
    stats_sql = ", ".join(
        f"""('{name}' AS rate, coalesce(avg({name}), 0D) AS mean,
            if(min({name}) < max({name}), stddev_pop({name}), 0D) AS spread)"""
        for name in PROFILE_METRICS
    )
    return profiles_df.selectExpr(f"array({stats_sql}) AS entries").selectExpr(
        "inline(entries)"
    )


def standardise_profiles(profiles_df: DataFrame, scaling_df: DataFrame) -> DataFrame:
    """Replace the rates from `build_profiles` with a `vector` of z-scores, so each feature has equal weight."""
    z_score_exprs = {
        rate: f"({rate} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for rate, mean, stddev in scaling_df.collect()
    }
    return profiles_df.selectExpr(
        f"* EXCEPT ({', '.join(PROFILE_METRICS)})",
        f"array({', '.join(z_score_exprs[name] for name in PROFILE_METRICS)}) AS vector",
    )


def similar_players(player_matches_df: DataFrame, k: int = 5) -> DataFrame:
    """Find each qualifying player's exact `k` nearest neighbours by standardised profile."""
    profiles_df = materialize(build_profiles(player_matches_df))
    vectors_df = standardise_profiles(profiles_df, fit_scaling(profiles_df)).selectExpr(
        "player_id AS id", "vector"
    )
    return nearest_neighbours(vectors_df, k).toDF(
        "player_id", "position", "similar_player_id", "distance"
    )
