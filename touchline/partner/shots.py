"""The mart that combines both providers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.exact import exact_sum, per_30
from touchline.models.marts import TEAM_MATCH_KEY
from touchline.operators.relational import aggregate
from touchline.partner.mapping import get_mapped_pairs, map_lineup_ids


def team_match_shots(
    team_matches: DataFrame,
    lineups: DataFrame,
    match_mapping: DataFrame,
    team_mapping: DataFrame,
) -> DataFrame:
    """Left join the partner's shots and expected goals onto the team mart.

    These are null rather than 0 where partner data is missing, so a gap is not mistaken for a match without shots.
    """
    shot_totals = aggregate(
        map_lineup_ids(lineups.distinct(), match_mapping, team_mapping),
        TEAM_MATCH_KEY,
        "count(*) AS lineup_rows",
        "sum(shots) AS shots",
        f"{exact_sum('xg')} AS xg",
    )
    return (
        team_matches.join(shot_totals, list(TEAM_MATCH_KEY), "left")
        .join(get_mapped_pairs(match_mapping), "match_id", "left")
        .selectExpr(
            *TEAM_MATCH_KEY,
            "team_name",
            "team_minutes_tip",
            "off_ball_runs",
            "dangerous_options",
            "partner_match_id",
            "coalesce(lineup_rows, 0) AS lineup_rows",
            "shots",
            "xg",
            f"{per_30('shots', 'team_minutes_tip')} AS shots_per_30_tip",
        )
    )
