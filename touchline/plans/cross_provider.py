"""Integrate the second provider: stage its data, map its ids and validate the mapping before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.partner import mapping
from touchline.partner.shots import team_match_shots
from touchline.sources.warehouse import Warehouse
from touchline.threads import run_concurrently


def build_cross_provider_mart(
    partner_matches: DataFrame,
    partner_lineups: DataFrame,
    matches: DataFrame,
    team_matches: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Write and return `marts.team_match_shots`, given the internal staged matches and team mart.

    Partner tables are staged in their own layer, `partner_staging`. The id mappings are written to
    `intermediate`, and mapping failures to `audit.partner_mapping_issues`.
    """

    def stage_table(name: str, df: DataFrame) -> DataFrame:
        return warehouse.store(
            "partner_staging",
            name,
            df.selectExpr("*", "localtimestamp() AS _loaded_at"),
        )

    def stage_and_map_matches() -> tuple[DataFrame, DataFrame]:
        staged = stage_table("stg_partner_matches", partner_matches)
        return staged, warehouse.store(
            "intermediate",
            "int_partner_match_ids",
            mapping.map_matches(staged, matches),
        )

    (fixtures, match_mapping), lineups = run_concurrently(
        warehouse.spark,
        stage_and_map_matches,
        lambda: stage_table("stg_partner_lineups", partner_lineups),
    )
    team_votes = mapping.map_teams(fixtures, matches, match_mapping)
    team_mapping, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store("intermediate", "int_partner_team_ids", team_votes),
        lambda: warehouse.store(
            "audit",
            "partner_mapping_issues",
            mapping.find_mapping_issues(match_mapping, matches),
        ),
        lambda: mapping.require_one_to_one(match_mapping),
    )
    return warehouse.store(
        "marts",
        "team_match_shots",
        team_match_shots(team_matches, lineups, match_mapping, team_mapping),
    )
