"""Tactical analysis of staged events: passing networks, run heatmaps and pressing chains."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.exact import ratio, sum_or_zero
from touchline.models.measures import build_sum_exprs
from touchline.models.vocabulary import IS_COUNTED, IS_ENGAGEMENT, IS_OPTION, IS_RUN
from touchline.operators.graphs import pagerank
from touchline.operators.relational import aggregate
from touchline.operators.sequences import sessionize, with_covering_interval
from touchline.operators.skew import salted_join
from touchline.sources.scratch import materialize

_IS_TEAMMATE_OPTION = (
    f"{IS_OPTION} AND team_id IS NOT NULL AND player_in_possession_id <> player_id"
)


def passing_network(events: DataFrame) -> DataFrame:
    """Aggregate passing options by team, passer and receiver, with counts of those targeted and received."""
    edges = aggregate(
        events.filter(_IS_TEAMMATE_OPTION),
        ["team_id", "player_in_possession_id AS passer_id", "player_id AS receiver_id"],
        "count(*) AS options",
        "count_if(targeted) AS targeted",
        "count_if(received) AS received",
        "count_if(dangerous) AS dangerous_options",
        f"{sum_or_zero('xthreat')} AS xthreat",
        "count(DISTINCT match_id) AS matches",
    )
    return edges.selectExpr(
        "*",
        "100D * options / sum(options) OVER (PARTITION BY team_id, passer_id) AS pct_of_passer_options",
    )


def passing_centrality(events: DataFrame) -> DataFrame:
    """Compute each player's PageRank in their team's network of completed passes."""
    edges = materialize(
        aggregate(
            events.filter(f"{_IS_TEAMMATE_OPTION} AND received"),
            [
                "team_id AS graph",
                "player_in_possession_id AS source",
                "player_id AS target",
            ],
            "count(*) AS weight",
        )
    )
    pass_counts = aggregate(
        edges.selectExpr(
            "graph",
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, made, got)",
        ),
        ["graph", "node"],
        "sum(made) AS passes_made",
        "sum(got) AS passes_received",
    )
    return pass_counts.join(pagerank(edges), ["graph", "node"]).selectExpr(
        "graph AS team_id",
        "node AS player_id",
        "passes_made",
        "passes_received",
        "rank AS centrality",
    )


def events_by_phase(events: DataFrame, phases: DataFrame) -> DataFrame:
    """Count each team's runs, options and engagements by the staged phase of play in which they began.

    Where phases overlap, the one with the latest start is used, so no event is counted twice.
    """
    intervals = phases.selectExpr(
        "match_id",
        "frame_start AS start",
        "frame_end AS end",
        "(frame_start, team_in_possession_phase_type AS label) AS value",
    )
    event_flags = events.filter(IS_COUNTED).selectExpr(
        "match_id",
        "frame_start",
        "team_id",
        f"int({IS_RUN}) AS off_ball_runs",
        f"int({IS_OPTION}) AS passing_options",
        f"int({IS_ENGAGEMENT}) AS on_ball_engagements",
    )
    return aggregate(
        with_covering_interval(event_flags, "frame_start", intervals, "match_id"),
        [
            "team_id",
            "covering IS NOT NULL AS in_phase",
            "covering.label AS in_possession_phase",
        ],
        *build_sum_exprs("off_ball_runs", "passing_options", "on_ball_engagements"),
    )


def pressing_chains(events: DataFrame, max_gap_frames: int = 40) -> DataFrame:
    """Sessionize flagged engagements into pressing chains, with a default inactivity gap of four seconds."""
    partition_keys = ["match_id", "team_id", "period"]
    engagements = events.filter(f"{IS_ENGAGEMENT} AND pressing_chain")
    return aggregate(
        sessionize(engagements, partition_keys, "frame_start", max_gap_frames),
        [*partition_keys, "chain_start AS first_frame"],
        "max(frame_start) AS last_frame",
        "count(*) AS engagements",
        "count(DISTINCT player_id) AS players",
        "count_if(force_backward) > 0 AS forced_backward",
        "count_if(stop_possession_danger) > 0 AS stopped_danger",
    )


def run_zone_heatmap(
    events: DataFrame, matches: DataFrame, num_x_zones: int = 6, num_y_zones: int = 4
) -> DataFrame:
    """Bin each team's runs by end position, on a grid scaled to the pitch dimensions of each staged match."""
    runs = events.filter(
        f"{IS_RUN} AND team_id IS NOT NULL AND x_end IS NOT NULL AND y_end IS NOT NULL"
    )
    pitches = matches.filter("pitch_length > 0 AND pitch_width > 0")
    zone_totals = aggregate(
        salted_join(
            runs.selectExpr(
                "match_id", "team_id", "x_end", "y_end", "received", "xthreat"
            ),
            pitches.selectExpr("match_id", "pitch_length", "pitch_width"),
            ["match_id"],
        ),
        [
            "team_id",
            f"{_zone_index_sql('x_end', 'pitch_length', num_x_zones)} AS zone_x",
            f"{_zone_index_sql('y_end', 'pitch_width', num_y_zones)} AS zone_y",
        ],
        "count(*) AS runs",
        "count_if(received) AS runs_received",
        f"{sum_or_zero('xthreat')} AS xthreat",
    )
    return zone_totals.selectExpr(
        "*", "100D * runs / sum(runs) OVER (PARTITION BY team_id) AS pct_of_team_runs"
    )


def _zone_index_sql(metres_from_centre: str, pitch_size: str, num_zones: int) -> str:
    """Return SQL for a zone index. Boundary points go to the higher zone and off-pitch points to the nearest."""
    half_zones = f"floor(greatest(-{num_zones}, least({num_zones} - 1, {ratio(metres_from_centre, pitch_size, 2 * num_zones)})))"
    return f"({half_zones} + {num_zones}) div 2"
