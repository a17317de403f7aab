"""Quarantine entire matches that would fail validation, so that the rest can be published."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.text import is_in
from touchline.models import intermediate, staging, vocabulary
from touchline.models.vocabulary import IS_ENGAGEMENT, IS_OPTION, IS_RUN
from touchline.operators.relational import aggregate
from touchline.operators.skew import salted_join
from touchline.sources.feeds import with_provenance
from touchline.sources.warehouse import Warehouse
from touchline.threads import run_concurrently

LAYER = "screened"
QUARANTINE_REASONS = (
    "bad_document",
    "bad_roster",
    "no_events",
    "repeated_events",
    "bad_events",
)

_IS_INVALID_EVENT = f"""event_id IS NULL
    OR ({is_in("event_type", vocabulary.EVENT_TYPES)}) IS NOT TRUE
    OR {IS_RUN} AND ({is_in("event_subtype", vocabulary.RUN_TYPES)}) IS NOT TRUE
    OR {IS_ENGAGEMENT} AND ({is_in("event_subtype", vocabulary.ENGAGEMENT_TYPES)}) IS NOT TRUE
    OR ({IS_RUN} OR {IS_OPTION}) AND player_id IS NULL"""

_IS_INVALID_APPEARANCE = f"""team_name IS NULL OR player_name IS NULL OR minutes_tip IS NULL
    OR ({is_in("position_group", vocabulary.POSITION_GROUPS)}) IS FALSE"""


def match_verdicts(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per match in either feed, with the `QUARANTINE_REASONS` flags and `quarantined` if any is set."""
    document_checks = staging.matches(with_provenance(documents)).selectExpr(
        "match_id",
        "match_date IS NOT NULL AND home_team_name IS NOT NULL AND away_team_name IS NOT NULL AS described",
    )
    documents_with_player_ids = documents.filter(
        "forall(players, player -> player.id IS NOT NULL)"
    )
    # Each collect_set is bounded by the roster size of a single document.
    roster_checks = aggregate(
        intermediate.appearances(documents_with_player_ids),
        ["match_id"],
        f"""size(collect_set(team_id)) = 2 AND size(collect_set(player_id)) = count(*)
            AND NOT bool_or({_IS_INVALID_APPEARANCE}) AS sound_roster""",
    )
    event_checks = aggregate(
        events.filter("match_id IS NOT NULL"),
        ["match_id", "event_id"],
        "count(event_id) AS n",
        f"bool_or({_IS_INVALID_EVENT}) AS bad",
    )
    event_checks_by_match = aggregate(
        event_checks, ["match_id"], "max(n) > 1 AS repeated", "bool_or(bad) AS bad"
    )
    flags = (
        document_checks.join(roster_checks, "match_id", "left")
        .join(event_checks_by_match, "match_id", "full")
        .selectExpr(
            "match_id",
            "described IS NOT TRUE AS bad_document",
            "sound_roster IS NOT TRUE AS bad_roster",
            "repeated IS NULL AS no_events",
            "repeated IS TRUE AS repeated_events",
            "bad IS TRUE AS bad_events",
        )
    )
    return flags.selectExpr("*", f"{' OR '.join(QUARANTINE_REASONS)} AS quarantined")


def screen_matches(
    documents: DataFrame, events: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write every feed row unchanged, labeled as passed or quarantined with reasons, and return the match verdicts.

    Each feed is read once and written to two partitions, which `passed` and `quarantined` read.
    """
    verdicts = warehouse.store(
        LAYER, "match_verdicts", match_verdicts(documents, events)
    )
    reasons_expr = (
        "concat_ws(',', "
        + ", ".join(f"if({reason}, '{reason}', NULL)" for reason in QUARANTINE_REASONS)
        + ")"
    )
    quarantined_matches = verdicts.filter("quarantined").selectExpr(
        "match_id", f"{reasons_expr} AS _reasons"
    )

    def write_screened_feed(table_name: str, df: DataFrame, join_key: str) -> None:
        with_reasons = salted_join(
            df, quarantined_matches.toDF(join_key, "_reasons"), [join_key], "left"
        ).selectExpr(
            *df.columns,
            f"if({join_key} IS NULL, 'no_match_id', _reasons) AS quarantine_reasons",
        )
        with_verdict = with_reasons.selectExpr(
            "*", "if(quarantine_reasons IS NULL, 'passed', 'quarantined') AS verdict"
        )
        warehouse.table(LAYER, table_name).replace(
            with_verdict, partition_by=["verdict"]
        )

    run_concurrently(
        warehouse.spark,
        lambda: write_screened_feed("screened_documents", documents, "id"),
        lambda: write_screened_feed("screened_events", events, "match_id"),
    )
    return verdicts


def passed(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read the 'documents' or 'events' that passed validation and can be published."""
    df = warehouse.read(LAYER, f"screened_{feed}")
    return df.filter("verdict = 'passed'").drop("verdict", "quarantine_reasons")


def quarantined(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read the quarantined 'documents' or 'events', with their `quarantine_reasons`."""
    return (
        warehouse.read(LAYER, f"screened_{feed}")
        .filter("verdict = 'quarantined'")
        .drop("verdict")
    )
