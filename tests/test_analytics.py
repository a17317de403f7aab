"""Tests for analytics not expressible in SQL, validated against direct solutions, exact counts and held-out data."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests.builders import event, make_feed_df
from tests.support import (
    assert_rows,
    connect_duckdb,
    dense_pagerank,
    collect_rows,
    run_sql_spec,
)
from touchline.analytics import queries, reception, sketches, styles
from touchline.analytics.players import PROFILE_METRICS
from touchline.operators.relational import create_literal_df
from touchline.sources.feeds import Feeds


def load_standardised_profiles(feed_dir):
    """Return the IDs of qualifying players and a matrix of their standardised profiles."""
    rate_exprs = ", ".join(
        f"sum({count_col}) / sum({minutes_col})"
        for count_col, minutes_col in PROFILE_METRICS.items()
    )
    profiles = run_sql_spec(connect_duckdb(feed_dir), "player_match_metrics").query(
        "mart",
        f"""SELECT player_id, {rate_exprs} FROM mart WHERE player_id IS NOT NULL GROUP BY ALL
        HAVING sum(minutes_tip::DECIMAL(18, 6)) >= 45 AND sum(minutes_otip::DECIMAL(18, 6)) > 0 ORDER BY player_id""",
    )
    player_ids, *columns = zip(*profiles.fetchall())
    matrix = np.array(columns).T
    return list(player_ids), (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)


def test_centrality_matches_pagerank_of_completed_passes(spark, awkward_feeds):
    passes = connect_duckdb(awkward_feeds).sql(
        """SELECT team_id, player_in_possession_id, player_id FROM dynamic_events
        WHERE event_type = 'passing_option' AND received AND team_id IS NOT NULL
            AND player_in_possession_id <> player_id"""
    )
    networks = defaultdict(Counter)
    passes_made = Counter()
    passes_received = Counter()
    for team, passer, receiver in passes.fetchall():
        networks[team][passer, receiver] += 1
        passes_made[team, passer] += 1
        passes_received[team, receiver] += 1
    expected = [
        (team, player, passes_made[team, player], passes_received[team, player], rank)
        for team, network in networks.items()
        for player, rank in dense_pagerank(network, 0.85).items()
    ]
    assert_rows(queries.passing_network_centrality(spark, awkward_feeds), expected)


@pytest.mark.parametrize("feeds", ["awkward_feeds", "sample_feeds"])
def test_adjusted_rates_match_closed_form_ridge_solution(spark, request, feeds):
    feed_dir = request.getfixturevalue(feeds)
    mart = run_sql_spec(connect_duckdb(feed_dir), "team_match_summary").select(
        "match_id, team_id, team_minutes_tip, off_ball_runs"
    )
    team_rows_by_match = defaultdict(list)
    for match_id, *team_row in mart.fetchall():
        team_rows_by_match[match_id].append(team_row)
    pairs = [pair for pair in team_rows_by_match.values() if len(pair) == 2]
    valid_pairs = [
        pair
        for pair in pairs
        if all(
            team is not None and (minutes_tip or 0) > 0 for team, minutes_tip, _ in pair
        )
    ]
    team_rows, opponent_rows = (
        [team_row for pair in valid_pairs for team_row in pair[::step]]
        for step in (1, -1)
    )

    teams = sorted({team for team, _, _ in team_rows})
    attack, defence = (
        np.eye(len(teams))[[teams.index(team) for team, _, _ in rows]]
        for rows in (team_rows, opponent_rows)
    )
    weights = np.array([minutes_tip / 30 for _, minutes_tip, _ in team_rows])
    runs = np.array([count for _, _, count in team_rows])
    design_matrix = np.hstack([attack, defence])
    mean_rate = runs.sum() / weights.sum()
    normal_matrix = design_matrix.T * weights @ design_matrix + 5 * np.eye(
        2 * len(teams)
    )
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (runs - weights * mean_rate)
    ).reshape(2, -1)
    expected = np.column_stack(
        [attack.sum(axis=0), runs @ attack / (weights @ attack), *(mean_rate + effects)]
    )

    actual = sorted(collect_rows(queries.opponent_adjusted_run_rates(spark, feed_dir)))
    assert [row[0] for row in actual] == teams
    assert np.array([row[1:] for row in actual]) == pytest.approx(expected, abs=1e-7)


def test_similar_players_are_exact_nearest_neighbours(spark, awkward_feeds):
    player_ids, profiles = load_standardised_profiles(awkward_feeds)
    distances = np.linalg.norm(profiles[:, None] - profiles[None], axis=2)
    actual = collect_rows(queries.similar_players(spark, awkward_feeds))
    assert sorted(row[:2] for row in actual) == [
        (player, rank) for player in player_ids for rank in range(1, 6)
    ]
    for player, rank, neighbour, distance in actual:
        player_distances = distances[player_ids.index(player)]
        assert (
            distance
            == pytest.approx(player_distances[player_ids.index(neighbour)], abs=1e-9)
            == np.sort(player_distances)[rank]
        )


def k_means_cost(points, rng):
    """Return the within-cluster sum of squares after one k-means++ run with six centroids."""

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    for _ in range(5):
        min_sq_distances = squared_distances(centroids).min(axis=1)
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(100):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
    return squared_distances(centroids).min(axis=1).sum()


def test_style_clustering_cost_is_close_to_best_of_ten_k_means_runs(
    spark, sample_feeds
):
    player_ids, profiles = load_standardised_profiles(sample_feeds)
    actual = sorted(collect_rows(queries.player_style_clusters(spark, sample_feeds)))
    actual_ids, _, labels, actual_distances = map(np.array, zip(*actual))
    assert list(actual_ids) == player_ids and set(labels) == set(range(6))

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)
    assert actual_distances == pytest.approx(
        distances[np.arange(len(player_ids)), labels], abs=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (actual_distances**2).sum() <= 1.15 * min(
        k_means_cost(profiles, np.random.default_rng(seed)) for seed in range(10)
    )


def test_saved_style_model_assigns_new_players_and_ignores_constant_features(
    spark, warehouse
):
    def make_profiles_df(*run_rates):
        schema = ", ".join(
            ["player_id bigint", *(f"{name} double" for name in PROFILE_METRICS)]
        )
        return create_literal_df(
            spark, [(n, rate, *[0.1] * 5) for n, rate in enumerate(run_rates)], schema
        )

    (_, low_rate_cluster, _), _, (_, high_rate_cluster, _), _ = sorted(
        collect_rows(styles.fit_styles(make_profiles_df(1.0, 1.0, 3.0, 3.0), warehouse))
    )
    assert low_rate_cluster != high_rate_cluster
    assert_rows(
        styles.assign_styles(make_profiles_df(3.5, 0.0), warehouse),
        [(0, high_rate_cluster, 0.5), (1, low_rate_cluster, 1.0)],
    )


def make_synthetic_passes(count, seed):
    """Generate synthetic passes with known reception probabilities. The second half is held out."""
    rng = np.random.default_rng(seed)
    rows = []
    probabilities = []
    for n in range(count):
        x = rng.uniform(-50, 50)
        is_difficult = [True, False, None][rng.integers(3)]
        probabilities.append(1 / (1 + np.exp(0.03 * x + 2 * bool(is_difficult) - 1.5)))
        fields = {
            "x_start": x,
            "difficult_pass_target": is_difficult,
            "received": bool(rng.random() < probabilities[-1]),
        }
        landed_at = (
            datetime(2026, 1, 1) if 2 * n >= count else datetime(2025, 12, 31, 23, 59)
        )
        rows.append(
            event(
                1,
                n,
                1,
                10,
                "passing_option",
                targeted=True,
                landed_at=landed_at,
                **fields,
            )
        )
    return rows, probabilities


def predict_probabilities(spark, rows, warehouse):
    scored_df = reception.train_and_score(
        make_feed_df(spark, "dynamic_events", rows), warehouse, queries.HELD_OUT_FROM
    )
    return [
        probability
        for _, probability in sorted(
            collect_rows(scored_df.selectExpr("int(event_id)", "probability"))
        )
    ]


def test_reception_model_recovers_true_probabilities_without_label_leakage(
    spark, warehouse
):
    rows, true_probabilities = make_synthetic_passes(8000, seed=6)
    predictions = predict_probabilities(spark, rows, warehouse)
    assert predictions == pytest.approx(true_probabilities, abs=0.05)
    num_held_out, loss, baseline_loss = warehouse.read(
        "learned", "reception_evaluation"
    ).first()
    assert num_held_out == 4000 and loss < 0.85 * baseline_loss

    flipped_rows = rows[:4000] + [
        {**row, "received": not row["received"]} for row in rows[4000:]
    ]
    assert predict_probabilities(spark, flipped_rows, warehouse) == pytest.approx(
        predictions, abs=1e-6
    )


@pytest.mark.parametrize(
    "outcome", [lambda row: True, lambda row: None, lambda row: row["x_start"] > 0]
)
def test_probabilities_are_strictly_between_zero_and_one(spark, warehouse, outcome):
    rows = [
        {**row, "received": outcome(row)}
        for row in make_synthetic_passes(40, seed=7)[0]
    ]
    assert [
        0 < probability < 1
        for probability in predict_probabilities(spark, rows, warehouse)
    ] == [True] * 40


@pytest.mark.parametrize("feeds", ["awkward_feeds", "sample_feeds"])
def test_cardinalities_are_within_five_percent(spark, request, feeds):
    feed_dir = request.getfixturevalue(feeds)
    exact = connect_duckdb(feed_dir).sql(
        """SELECT coalesce(month, 'all'), count(*), count(DISTINCT match_id || '/' || event_id),
            count(DISTINCT match_id), count(DISTINCT player_id)
        FROM (SELECT *, strftime(landed_at, '%Y-%m') AS month FROM dynamic_events) GROUP BY ROLLUP (month) ORDER BY 1"""
    )
    estimated = sorted(
        collect_rows(queries.approx_event_cardinalities(spark, feed_dir))
    )
    for estimated_row, exact_row in zip(estimated, exact.fetchall(), strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_monthly_sketches_merge_over_any_subset_of_months(spark):
    arrivals = [(1, 7, 101), (2, 7, 102), (3, None, None)]
    rows = [
        event(match_id, "a", player_id, 10, landed_at=datetime(2025, month, 1))
        for month, match_id, player_id in arrivals
    ]
    sketches_df = sketches.monthly_sketches(make_feed_df(spark, "dynamic_events", rows))
    assert_rows(
        sketches.total_cardinalities(sketches_df, ["2025-01", "2025-02"]),
        [(2, 1, 1, 2)],
    )
    assert_rows(sketches.total_cardinalities(sketches_df, ["2025-03"]), [(1, 0, 0, 0)])


def test_speed_quantiles_are_observed_values_within_rank_error(spark, sample_feeds):
    groups = connect_duckdb(sample_feeds).sql(
        """SELECT event_type, event_subtype, list(speed_avg ORDER BY speed_avg) FROM dynamic_events
        WHERE event_type IN ('off_ball_run', 'on_ball_engagement') AND speed_avg IS NOT NULL GROUP BY ALL"""
    )
    speeds = {
        (event_type, subtype): np.repeat(values, 20)
        for event_type, subtype, values in groups.fetchall()
    }
    events_df = (
        Feeds(spark, sample_feeds)
        .read("dynamic_events")
        .selectExpr("*", "explode(sequence(1, 20))")
    )
    actual = collect_rows(sketches.speed_quantiles(events_df.repartition(7)))
    assert {row[:2] for row in actual} == set(speeds)
    for event_type, subtype, n, min_speed, *quantiles, max_speed in actual:
        sorted_speeds = speeds[event_type, subtype]
        assert (n, min_speed, max_speed) == (
            len(sorted_speeds),
            sorted_speeds[0],
            sorted_speeds[-1],
        )
        for q, speed in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                np.abs(np.flatnonzero(sorted_speeds == speed) + 1 - q * n).min()
                <= 0.002 * n + 1
            )
