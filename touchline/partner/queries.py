"""Queries that compute each id mapping directly from a feed directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.models.queries import int_player_matches, stg_matches
from touchline.partner import mapping, suggestions
from touchline.sources.feeds import Feeds


def _load_match_mapping(
    spark: SparkSession, feed_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the partner matches, the internal matches and the mapping between them."""
    partner_matches = Feeds(spark, feed_dir).read("partner_matches")
    matches = stg_matches(spark, feed_dir)
    return partner_matches, matches, mapping.map_matches(partner_matches, matches)


def _load_player_links(spark: SparkSession, feed_dir: str) -> DataFrame:
    partner_matches, matches, match_mapping = _load_match_mapping(spark, feed_dir)
    lineups = Feeds(spark, feed_dir).read("partner_lineups")
    mapped = mapping.map_lineup_ids(
        lineups,
        match_mapping,
        mapping.map_teams(partner_matches, matches, match_mapping),
    )
    return mapping.score_player_links(mapped, int_player_matches(spark, feed_dir))


def map_partner_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the internal id for each partner match, with the mapping method and status."""
    _, _, match_mapping = _load_match_mapping(spark, feed_dir)
    return match_mapping


def check_partner_mapping(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report match mappings that are not one-to-one, and the number of unmapped matches."""
    _, matches, match_mapping = _load_match_mapping(spark, feed_dir)
    return mapping.find_mapping_issues(match_mapping, matches)


def partner_review_candidates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return up to three candidates for each unmapped or ambiguous partner match."""
    return suggestions.suggest_matches(*_load_match_mapping(spark, feed_dir))


def map_partner_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the internal id for each partner team, chosen by plurality vote over its mapped matches."""
    return mapping.map_teams(*_load_match_mapping(spark, feed_dir))


def map_partner_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the internal id for each partner player, linked by match, team and shirt number."""
    return mapping.map_players(
        Feeds(spark, feed_dir).read("partner_lineups"),
        _load_player_links(spark, feed_dir),
    )


def player_identity_groups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the canonical person id for each player id."""
    return mapping.resolve_player_identities(
        _load_player_links(spark, feed_dir), int_player_matches(spark, feed_dir)
    )
