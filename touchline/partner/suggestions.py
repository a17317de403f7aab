"""Fuzzy matching that suggests candidates for unmapped partner matches, for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators.edit_distance import find_candidate_pairs
from touchline.operators.ranking import with_group_row_number
from touchline.operators.relational import aggregate
from touchline.operators.skew import salted_join
from touchline.partner.mapping import FIXTURE_KEY, get_mapped_pairs, with_fixture_key
from touchline.sources.scratch import materialize

# Each internal fixture joins to every partner fixture with a similar name, so limit a task's fixtures per name.
FIXTURES_PER_TASK = 250


def suggest_matches(
    partner_matches: DataFrame,
    matches: DataFrame,
    match_mapping: DataFrame,
    max_edits: int = 8,
    limit: int = 3,
) -> DataFrame:
    """Return the top `limit` unmapped internal matches for each unmapped or ambiguous partner match.

    A candidate must be within one day, with a total team name edit distance of at most `max_edits`, allowing
    home and away to be swapped. Blocking finds every such candidate without cross joining a day's matches.
    """
    unresolved_ids = match_mapping.filter("status IN ('unmapped', 'ambiguous')")
    unresolved = with_fixture_key(
        partner_matches.join(unresolved_ids, "partner_match_id", "left_semi")
    )
    candidates = with_fixture_key(
        matches.join(get_mapped_pairs(match_mapping), "match_id", "left_anti")
    )

    # Deduplicate partner fixtures before searching. Among internal duplicates, only the first `limit` can be chosen.
    searches = (
        unresolved.selectExpr(*FIXTURE_KEY)
        .dropna()
        .distinct()
        .selectExpr("*", "explode(array(-1, 0, 1)) AS days")
        .selectExpr(
            "*",
            "stack(2, false, home, away, true, away, home) AS (swapped, first, second)",
        )
        .selectExpr("*", "date_add(match_date, days) AS block")
    )
    offers = with_group_row_number(
        candidates.selectExpr(*FIXTURE_KEY, "match_id").dropna(),
        FIXTURE_KEY,
        ["match_id"],
        limit,
    )
    offers = offers.selectExpr(
        "match_id", "home AS first", "away AS second", "match_date AS block"
    )

    scored_pairs = aggregate(
        compared_fixtures(materialize(searches), materialize(offers), max_edits).filter(
            "edits IS NOT NULL"
        ),
        [*FIXTURE_KEY, "match_id"],
        "min(edits) AS name_distance",
        "bigint(min(abs(days))) AS day_gap",
        "min_by(swapped, 2 * edits + int(swapped)) AS swapped",
    )
    top_candidates = with_group_row_number(
        scored_pairs, FIXTURE_KEY, ["name_distance", "day_gap", "match_id"], limit
    )
    return unresolved.join(top_candidates, list(FIXTURE_KEY)).selectExpr(
        "partner_match_id",
        "position",
        "match_id",
        "name_distance",
        "day_gap",
        "swapped",
    )


def compared_fixtures(
    searches: DataFrame, offers: DataFrame, max_edits: int
) -> DataFrame:
    """Return candidate pairs of materialized (block, first, second) rows, with `edits` null if over `max_edits`.

    In a qualifying pair, either the first names use at most half the edit budget or the second names use less than
    half. Each block's distinct names are therefore compared once at half the threshold, and fixtures are joined
    only through the resulting name pairs.
    """
    half_edits = max_edits // 2
    stack_expr = "stack(2, 1, first, second, 2, second, first)"
    partner = searches.selectExpr(
        "* EXCEPT (first, second)", f"{stack_expr} AS (side, name, rest)"
    )
    internal = offers.selectExpr(
        "* EXCEPT (first, second)", f"{stack_expr} AS (side, our_name, our_rest)"
    )

    partner_names = partner.selectExpr("block", "name", "name AS text").distinct()
    internal_names = internal.selectExpr(
        "block", "our_name", "our_name AS text", "block AS day"
    ).distinct()
    names = find_candidate_pairs(partner_names, internal_names, half_edits).distinct()
    names = names.selectExpr(
        "day AS block",
        "name",
        "our_name",
        f"levenshtein(name, our_name, {half_edits}) AS spent",
    )

    threshold_expr = f"if(side = 1, {half_edits}, {max_edits - half_edits - 1})"
    candidates = partner.join(names, ["block", "name"]).filter(
        f"spent BETWEEN 0 AND {threshold_expr}"
    )
    pairs = salted_join(
        internal,
        candidates,
        ["block", "side", "our_name"],
        rows_per_task=FIXTURES_PER_TASK,
    )
    edits_expr = f"bigint(spent + nullif(levenshtein(rest, our_rest, {max_edits} - spent), -1)) AS edits"
    return pairs.selectExpr(
        "* EXCEPT (side, name, rest, our_name, our_rest, spent)", edits_expr
    )
