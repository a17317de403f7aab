"""Rolling and opponent-adjusted team rates, both derived from the team match mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.models.measures import build_rate_exprs
from touchline.operators.linear import solve_symmetric
from touchline.operators.ranking import with_rolling_aggregates
from touchline.operators.relational import aggregate
from touchline.sources.scratch import materialize


def rolling_form(team_matches: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each team's pooled running and pressing rates over a rolling window of `window_size` dated matches."""
    # Team minutes have one decimal place, so converting them to whole tenths makes the sums exact.
    dated_matches = team_matches.filter(
        "team_id IS NOT NULL AND match_date IS NOT NULL"
    ).selectExpr(
        "team_id",
        "match_id",
        "match_date",
        "rint(team_minutes_tip * 10) AS tip",
        "rint(team_minutes_otip * 10) AS otip",
        "off_ball_runs AS runs",
        "on_ball_engagements AS engagements",
    )
    windowed = with_rolling_aggregates(
        dated_matches,
        ["team_id"],
        ["match_date", "match_id"],
        window_size,
        matches_in_window="count(*)",
        tenths_tip="sum(tip)",
        tenths_otip="sum(otip)",
        off_ball_runs="sum(runs)",
        on_ball_engagements="sum(engagements)",
    )
    rolling_totals = windowed.selectExpr(
        "team_id",
        "match_id",
        "match_date",
        "matches_in_window",
        "tenths_tip / 10 AS minutes_tip",
        "tenths_otip / 10 AS minutes_otip",
        "off_ball_runs",
        "on_ball_engagements",
    )
    return rolling_totals.selectExpr(
        "*", *build_rate_exprs("off_ball_runs_per_30_tip", "engagements_per_30_otip")
    )


def opponent_adjusted_run_rates(
    team_matches: DataFrame, shrinkage: float = 5.0
) -> DataFrame:
    """Estimate each team's runs made and conceded per 30 minutes against an average opponent.

    A match's rate is modelled as the overall mean plus the team's attacking effect plus the opponent's
    defending effect, weighted by time in possession. The ridge penalty `shrinkage` pulls teams with few
    matches towards the mean.

    The mart must include competition_name: the solver exploits the fact that teams mostly play within their league.
    """
    matchups = materialize(_aggregate_matchups(team_matches))
    mean_rate = (
        f"{matchups.selectExpr('coalesce(sum(runs) / sum(weight), 0D)').first()[0]!r}D"
    )
    teams = materialize(
        aggregate(
            matchups,
            ["team_id"],
            "sum(matches) AS matches",
            "sum(runs) / sum(weight) AS raw_rate",
            "mode(competition_name) AS league",
        ).selectExpr("*", "2 * monotonically_increasing_id() AS attack")
    ).selectExpr("*", "attack + 1 AS defence")

    indexed_matchups = matchups.join(
        teams.selectExpr("team_id", "attack", "league"), "team_id"
    ).join(
        teams.selectExpr(
            "team_id AS opponent_id", "defence", "league AS opposing_league"
        ),
        "opponent_id",
    )
    terms = indexed_matchups.selectExpr(
        "stack(2, attack, league, defence, defence, opposing_league, attack) AS (unknown, family, other)",
        "weight AS coefficient",
        f"runs - weight * {mean_rate} AS surplus",
    )
    equations = aggregate(
        terms,
        ["unknown", "family"],
        f"sum(coefficient) + {shrinkage!r}D AS diagonal",
        "sum(surplus) AS constant",
    )
    effects = solve_symmetric(
        equations, terms.selectExpr("unknown", "other", "coefficient")
    )
    return (
        teams.join(effects.toDF("attack", "made"), "attack")
        .join(effects.toDF("defence", "conceded"), "defence")
        .selectExpr(
            "team_id",
            "matches",
            "raw_rate",
            f"{mean_rate} + made AS adjusted_rate",
            f"{mean_rate} + conceded AS adjusted_rate_conceded",
        )
    )


def _aggregate_matchups(team_matches: DataFrame) -> DataFrame:
    """Aggregate by team and opponent, over matches with exactly two known teams that both have possession time."""
    team_struct = "(team_id, team_minutes_tip / 30 AS weight, off_ball_runs AS runs)"
    team_pairs = aggregate(
        team_matches,
        ["match_id"],
        "count(*) = 2 AND count_if(team_id IS NOT NULL AND team_minutes_tip > 0) = 2 AS usable",
        f"min({team_struct}) AS one",
        f"max({team_struct}) AS two",
        "max(competition_name) AS competition_name",
    )
    return aggregate(
        team_pairs.filter("usable").selectExpr(
            "competition_name", "stack(2, one, two, two, one) AS (own, opposing)"
        ),
        [
            "own.team_id AS team_id",
            "opposing.team_id AS opponent_id",
            "competition_name",
        ],
        "count(*) AS matches",
        "sum(own.weight) AS weight",
        "sum(own.runs) AS runs",
    )
