"""Map partner ids to internal ids: matches first, then teams by match, then players by team and shirt number.

Every partner id gets a row, mapped or not, so that unmapped ids are not silently dropped by a join.
`matches` is always the staged match table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.text import normalise_name
from touchline.operators.graphs import connected_components
from touchline.operators.relational import aggregate, union_all
from touchline.operators.skew import left_join_bypassing_nulls, salted_join
from touchline.quality import rules
from touchline.sources.scratch import materialize

FIXTURE_KEY = ("match_date", "home", "away")


class MappingError(ValueError):
    """The match mapping is not one-to-one, so joining through it would duplicate rows."""


def with_fixture_key(df: DataFrame) -> DataFrame:
    """Add the team name columns of `FIXTURE_KEY`, normalised for comparison across providers."""
    return df.selectExpr(
        "*",
        *(
            f"{normalise_name(f'{side}_team_name')} AS {side}"
            for side in ("home", "away")
        ),
    )


def map_matches(partner_matches: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each partner match by its `provider_match_id`, falling back to date and team names.

    The status is 'unmapped' with no candidate, 'ambiguous' with several, 'contested' if another partner
    match maps to the same match, and otherwise 'mapped'.
    """
    fixtures = aggregate(
        with_fixture_key(matches),
        FIXTURE_KEY,
        "count(*) AS namesakes",
        "min(match_id) AS named_id",
    )
    id_lookup = matches.selectExpr(
        "match_id AS provider_match_id", "match_id AS published_id"
    )
    joined_by_id = left_join_bypassing_nulls(
        with_fixture_key(partner_matches), id_lookup, ["provider_match_id"]
    )
    candidates = materialize(
        left_join_bypassing_nulls(joined_by_id, fixtures, FIXTURE_KEY).selectExpr(
            "partner_match_id",
            "coalesce(published_id, if(namesakes = 1, named_id, NULL)) AS match_id",
            "if(published_id IS NOT NULL, 'reference', if(namesakes > 0, 'date_and_names', NULL)) AS method",
            "if(published_id IS NOT NULL, 1, coalesce(namesakes, 0)) AS candidates",
        )
    )
    contested = aggregate(candidates, ["match_id"], "count(*) AS claimants").filter(
        "claimants > 1"
    )
    status_expr = """CASE
        WHEN candidates = 0 THEN 'unmapped'
        WHEN candidates > 1 THEN 'ambiguous'
        WHEN claimants > 1 THEN 'contested'
        ELSE 'mapped'
    END"""
    return left_join_bypassing_nulls(candidates, contested, ["match_id"]).selectExpr(
        "partner_match_id",
        "match_id",
        "method",
        f"{status_expr} AS status",
        "candidates",
    )


def get_mapped_pairs(match_mapping: DataFrame) -> DataFrame:
    """Return the (partner_match_id, match_id) pairs from `map_matches` that are safe to join through."""
    return match_mapping.filter("status = 'mapped'").selectExpr(
        "partner_match_id", "match_id"
    )


def require_one_to_one(match_mapping: DataFrame) -> None:
    """Raise `MappingError` if either side of the mapped pairs contains a duplicate id."""
    uniqueness_rules = {
        "pairs": [rules.unique("partner_match_id"), rules.unique("match_id")]
    }
    violation = rules.find_violations(
        {"pairs": get_mapped_pairs(match_mapping)}, uniqueness_rules
    ).first()
    if violation:
        raise MappingError(
            f"{violation['column_name']} {violation['value']} is mapped {violation['n']} times"
        )


def find_mapping_issues(match_mapping: DataFrame, matches: DataFrame) -> DataFrame:
    """Return (issue, id, n) rows for each id with multiple counterparts and each provider's unmapped match count."""
    ambiguous = match_mapping.filter("status = 'ambiguous'")
    contested = aggregate(
        match_mapping.filter("status = 'contested'"), ["match_id"], "count(*) AS n"
    )
    unmapped = matches.join(get_mapped_pairs(match_mapping), "match_id", "left_anti")
    issues = [
        ambiguous.selectExpr(
            "'partner_match_maps_to_many'", "partner_match_id", "candidates"
        ),
        contested.selectExpr("'match_maps_to_many'", "match_id", "n"),
        match_mapping.selectExpr(
            "'partner_matches_not_mapped'", "NULL", "count_if(status <> 'mapped')"
        ),
        unmapped.selectExpr("'matches_not_mapped'", "NULL", "count(*)"),
    ]
    return union_all(df.toDF("issue", "id", "n") for df in issues)


def map_teams(
    partner_matches: DataFrame, matches: DataFrame, match_mapping: DataFrame
) -> DataFrame:
    """Map each partner team to the team most often on the same side (home or away) of its mapped matches."""
    teams = matches.selectExpr(
        "match_id", "home_team_id AS our_home", "away_team_id AS our_away"
    )
    joined = partner_matches.join(
        get_mapped_pairs(match_mapping).join(teams, "match_id"),
        "partner_match_id",
        "left",
    )
    votes = joined.selectExpr(
        "stack(2, home_team_id, our_home, away_team_id, our_away) AS (partner_team_id, team_id)"
    )
    vote_counts = aggregate(
        votes.filter("partner_team_id IS NOT NULL"),
        votes.columns,
        "count(team_id) AS n",
    )
    return aggregate(
        vote_counts,
        ["partner_team_id"],
        "min_by(team_id, struct(-n, team_id)) AS team_id",
        "max(n) AS votes",
        "sum(n) AS total_votes",
    )


def map_lineup_ids(
    lineups: DataFrame, match_mapping: DataFrame, team_mapping: DataFrame
) -> DataFrame:
    """Add the internal match_id and team_id to the lineups, dropping rows where either is unmapped."""
    teams = team_mapping.filter("team_id IS NOT NULL").selectExpr(
        "partner_team_id", "team_id"
    )
    return salted_join(lineups, teams, ["partner_team_id"]).join(
        get_mapped_pairs(match_mapping), "partner_match_id"
    )


def score_player_links(
    mapped_lineups: DataFrame, player_matches: DataFrame
) -> DataFrame:
    """Score each (partner_player_id, player_id) pair by the number of matches with the same team and shirt number.

    Names are not used, because the providers spell them differently and team-mates can share a name.
    """
    join_keys = ["match_id", "team_id", "shirt_number"]
    partner = mapped_lineups.filter("partner_player_id IS NOT NULL").selectExpr(
        *join_keys, "partner_player_id"
    )
    internal = player_matches.filter("player_id IS NOT NULL").selectExpr(
        *join_keys, "player_id"
    )
    return aggregate(
        partner.distinct().join(internal, join_keys),
        ["partner_player_id", "player_id"],
        "count(DISTINCT match_id) AS score",
    )


def map_players(lineups: DataFrame, links: DataFrame) -> DataFrame:
    """Map each partner player to the internal player they are linked to in the most matches."""
    best_links = aggregate(
        links,
        ["partner_player_id"],
        "min_by(player_id, struct(-score, player_id)) AS player_id",
        "max(score) AS shared_matches",
        "count(*) AS candidates",
    )
    partner_players = (
        lineups.filter("partner_player_id IS NOT NULL")
        .select("partner_player_id")
        .distinct()
    )
    return partner_players.join(best_links, "partner_player_id", "left").fillna(
        0, ["shared_matches", "candidates"]
    )


def resolve_player_identities(links: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Resolve duplicate registrations from either provider to one person, identified by their lowest player_id.

    A link is trusted if it has more than half the total score of either of its ids, which filters out
    mistyped shirt numbers. Each connected component of trusted links is one person.
    """
    links = materialize(links)
    trusted_links = materialize(
        links.join(
            aggregate(links, ["partner_player_id"], "sum(score) AS theirs"),
            "partner_player_id",
        )
        .join(aggregate(links, ["player_id"], "sum(score) AS ours"), "player_id")
        .filter("2 * score > least(theirs, ours)")
        .selectExpr("partner_player_id", "player_id")
    )
    # Represent each partner id by its lowest player_id (the anchor), so most people need no graph edge.
    anchors = aggregate(
        trusted_links, ["partner_player_id"], "min(player_id) AS anchor"
    )
    edges = trusted_links.join(anchors, "partner_player_id").selectExpr(
        "player_id AS a", "anchor AS b"
    )
    appearances = player_matches.filter("player_id IS NOT NULL").selectExpr(
        "player_id", "0 AS n"
    )
    players = aggregate(
        appearances.union(anchors.selectExpr("anchor", "1")),
        ["player_id"],
        "sum(n) AS anchored",
    )
    people = players.join(
        connected_components(edges).toDF("player_id", "component"), "player_id", "left"
    ).selectExpr("player_id", "coalesce(component, player_id) AS person_id", "anchored")
    id_counts = aggregate(
        people, ["person_id"], "count(*) AS player_ids", "sum(anchored) AS partner_ids"
    )
    return people.join(id_counts, "person_id").selectExpr(
        "player_id", "person_id", "player_ids", "partner_ids"
    )
