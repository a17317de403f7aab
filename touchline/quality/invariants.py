"""Row-level, cross-column invariants derived from the provider's data definitions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from touchline.functions.exact import as_decimal
from touchline.models.catalog import RECEIVED_WITHIN_MADE
from touchline.operators.relational import aggregate, create_literal_df, union_all
from touchline.quality.rules import Rules, forbid_rows

_POSSESSION_EXCEEDS_MINUTES_PLAYED = (
    f"coalesce({as_decimal('minutes_tip')} + {as_decimal('minutes_otip')} > {as_decimal('minutes_played')},"
    " minutes_tip + minutes_otip > minutes_played)"
)

# A run is by definition at least 15 km/h for at least 0.7 seconds.
ROW_INVARIANTS = {
    "player_match_metrics": [RECEIVED_WITHIN_MADE],
    "int_player_matches": [
        forbid_rows("clocks_within_minutes", _POSSESSION_EXCEEDS_MINUTES_PLAYED)
    ],
    "int_off_ball_runs": [
        forbid_rows("run_speed", "speed_avg_kmh < 15"),
        forbid_rows("run_duration", "duration_seconds < 0.7"),
        forbid_rows("received_was_targeted", "was_received AND NOT was_targeted"),
    ],
}


def find_violating_rows(
    tables: Mapping[str, DataFrame], rules: Rules = ROW_INVARIANTS
) -> dict[str, DataFrame]:
    """Return the full rows that violate each invariant, keyed by rule name."""
    return {
        rule.name: tables[model].filter(rule.picks)
        for model, model_rules in rules.items()
        for rule in model_rules
    }


def summarize_invariants(
    tables: Mapping[str, DataFrame], rules: Rules = ROW_INVARIANTS
) -> DataFrame:
    """Count the checked rows, violations and affected matches for each invariant."""
    summaries = []
    for model, model_rules in rules.items():
        count_exprs = ", ".join(
            f"('{rule.name}' AS rule, count_if({rule.picks}) AS broken)"
            for rule in model_rules
        )
        match_counts = aggregate(
            tables[model],
            ["match_id"],
            "count(*) AS n",
            f"array({count_exprs}) AS tallies",
        )
        summaries.append(
            match_counts.selectExpr(
                f"'{model}' AS model", "match_id", "n", "inline_outer(tallies)"
            )
        )
    # Add a zero-count row per rule so that rules on empty tables still appear in the result.
    zero_counts = create_literal_df(
        summaries[0].sparkSession,
        [
            (model, rule.name, None, 0, 0)
            for model, model_rules in rules.items()
            for rule in model_rules
        ],
        "model string, rule string, match_id bigint, n bigint, broken bigint",
    )
    return aggregate(
        union_all([*summaries, zero_counts]),
        ["rule", "model"],
        "sum(n) AS checked_rows",
        "sum(broken) AS violations",
        "count_if(broken > 0 AND match_id IS NOT NULL) AS matches",
    )
