"""Test operators against brute-force implementations on random data with skewed keys, ties and boundary values."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_rows, dense_pagerank, collect_rows
from touchline.operators.diff import diff_tables
from touchline.operators.edit_distance import find_candidate_pairs
from touchline.operators.graphs import connected_components, pagerank
from touchline.operators.linear import solve_symmetric
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.ranking import with_global_row_number, with_rolling_aggregates
from touchline.operators.relational import create_literal_df, filter_by_ids
from touchline.operators.sequences import sessionize, with_covering_interval
from touchline.operators.skew import left_join_bypassing_nulls, salted_join
from touchline.sources.scratch import list_scratch_tables


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.mark.parametrize("max_listed", [1, 10])
def test_filter_by_ids_with_in_list_or_join(spark, max_listed):
    df = create_literal_df(
        spark,
        [("a", 1), ("b", -(2**63)), ("c", 3), ("d", None), ("a", 1)],
        "v string, k bigint",
    )
    ids_df = create_literal_df(spark, [(1,), (-(2**63),), (None,), (9,)], "id bigint")
    assert_rows(
        filter_by_ids(df, "k", ids_df, max_listed),
        [("a", 1), ("a", 1), ("b", -(2**63))],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, rng, many_partitions, how
):
    fact_rows = [
        (rng.choice([7, 7, None, rng.randrange(40)]), n % 50) for n in range(2000)
    ]
    left_df = create_literal_df(spark, fact_rows, "k int, n int")
    right_df = create_literal_df(
        spark,
        [(7, "again"), (None, "none"), *((k, str(k)) for k in range(30))],
        "k int, v string",
    )
    joined_df = salted_join(
        left_df, right_df, ["k"], how, rows_per_task=50, strategy="merge"
    )
    assert_rows(joined_df, collect_rows(left_df.join(right_df, "k", how)))
    hot_key_counts = Counter(
        partition_id
        for k, partition_id in collect_rows(
            joined_df.selectExpr("k", "spark_partition_id()")
        )
        if k == 7
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


def test_null_join_keys_bypass_shuffle(spark, many_partitions):
    left_df = spark.range(0, 900, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, id, NULL) AS k"
    )
    right_df = spark.range(500).selectExpr("id AS k", "-id AS v").hint("merge")
    joined_df = left_join_bypassing_nulls(left_df, right_df, ["k"])
    assert_rows(joined_df, collect_rows(left_df.join(right_df, "k", "left")))
    assert (
        len(
            {
                partition_id
                for k, partition_id in collect_rows(
                    joined_df.selectExpr("k", "spark_partition_id()")
                )
                if k is None
            }
        )
        == 4
    )


def test_global_row_number_is_consecutive_across_partitions_with_nulls_last(
    spark, rng, many_partitions
):
    rows = [(rng.choice([5, 5, 5, None, rng.randrange(50)]), n) for n in range(3000)]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    numbered_df = with_global_row_number(
        create_literal_df(spark, rows, "score int, n int"), ["-score", "n"]
    )
    assert_rows(
        numbered_df,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)],
    )


@pytest.mark.parametrize("block_rows", [2, 7])
def test_rolling_windows_span_block_boundaries(spark, rng, many_partitions, block_rows):
    rows = [
        (rng.choice([0, 0, rng.randrange(30)]), n, rng.randrange(100))
        for n in range(400)
    ]
    df = create_literal_df(spark, rows, "team int, n int, x int")
    expected = [
        (team, n, x, sum([row[2] for row in rows[: n + 1] if row[0] == team][-5:]))
        for team, n, x in rows
    ]
    assert_rows(
        with_rolling_aggregates(df, ["team"], ["n"], 5, block_rows, total="sum(x)"),
        expected,
    )


def test_sessionize_starts_new_session_only_when_gap_is_exceeded(spark, rng):
    rows = [
        (rng.choice([0, rng.randrange(6)]), rng.randrange(-300, 300))
        for _ in range(500)
    ]
    expected = []
    for group in range(6):
        ticks = sorted(tick for key, tick in rows if key == group)
        for previous, tick in zip([None, *ticks], ticks):
            is_new_session = previous is None or tick - previous > 4
            expected.append((group, tick, tick if is_new_session else expected[-1][2]))
    df = create_literal_df(spark, [*rows, (None, 1), (1, None)], "g int, tick bigint")
    assert_rows(sessionize(df, ["g"], "tick", 4), expected)


def test_each_point_matches_latest_covering_interval(spark, rng):
    starts = [rng.randrange(-3000, 3000) for _ in range(150)]
    lengths = [-1, 0, 1, 2, 33, 64, 900]
    intervals = [
        (rng.randrange(3), start, start + rng.choice(lengths), rng.choice("abc"))
        for start in starts * 2
    ]
    intervals += [
        (2, -(2**63), 2**63 - 1, "all"),
        (1, 2**40, 2**62, "far"),
        (0, 5, None, "open"),
        (None, 0, 9, "lost"),
    ]
    boundary_points = [
        (key, bound + offset)
        for key, start, end, _ in intervals[:300]
        for bound in (start, end)
        for offset in (-1, 0)
    ]
    extreme_ticks = (-(2**63), 5, 2**61, 2**62, 2**63 - 2, 2**63 - 1, None)
    extreme_points = [
        (key, tick) for key in (0, 1, 2, 3, None) for tick in extreme_ticks
    ]
    points = [
        *boundary_points,
        *extreme_points,
        *((rng.randrange(3), rng.randrange(-4000, 4000)) for _ in range(1000)),
    ]

    def find_latest_interval(key, tick):
        covering_intervals = [
            (start, label)
            for interval_key, start, end, label in intervals
            if None not in (key, tick, end)
            and interval_key == key
            and start <= tick < end
        ]
        return max(covering_intervals, default=(None, None))

    intervals_df = create_literal_df(
        spark, intervals, "k int, start bigint, end bigint, label string"
    )
    interval_values_df = intervals_df.selectExpr("*", "(start, label) AS value")
    result_df = with_covering_interval(
        create_literal_df(spark, points, "k int, at bigint"),
        "at",
        interval_values_df,
        "k",
    )
    assert_rows(
        result_df.selectExpr("k", "at", "covering.*"),
        [(*point, *find_latest_interval(*point)) for point in points],
    )


@pytest.mark.parametrize("edges_per_task", [0, 40, 10_000])
@pytest.mark.usefixtures("own_scratch")
def test_connected_components_on_path_star_and_random_graphs(
    spark, rng, edges_per_task
):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(2**62, n) for n in range(200, 400)]
        + [(-1, -1), (-5, -4), (-4, -5)]
    )
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    scratch_count_before = len(list_scratch_tables(spark))
    assert_rows(
        connected_components(
            create_literal_df(spark, edges, "a bigint, b bigint"), edges_per_task
        ),
        expected,
    )
    assert len(list_scratch_tables(spark)) == scratch_count_before + 1


def test_single_task_and_distributed_pagerank_match_reference(spark, rng):
    graphs = {
        graph: {
            (rng.randrange(8), rng.randrange(12)): rng.randint(1, 9)
            for _ in range(size)
        }
        for graph, size in enumerate([1, 12, 60])
    }
    rows = [
        (graph, *edge, weight)
        for graph, weights in graphs.items()
        for edge, weight in weights.items()
    ]
    edges_df = create_literal_df(
        spark, rows, "graph bigint, source bigint, target bigint, weight bigint"
    )
    ranks_df = pagerank(edges_df, damping=0.2, tolerance=1e-6, edges_per_task=20)
    expected = {
        (graph, node): rank
        for graph in graphs
        for node, rank in dense_pagerank(graphs[graph], 0.2).items()
    }
    assert {
        (graph, node): rank for graph, node, rank in collect_rows(ranks_df)
    } == pytest.approx(expected, abs=1e-6)


def test_solve_symmetric_matches_numpy_across_families_and_blocks(spark):
    np_rng = np.random.default_rng(8)
    off_diagonal = np.triu(np_rng.random((40, 40)) * (np_rng.random((40, 40)) < 0.1), 1)
    off_diagonal += off_diagonal.T
    diagonal = off_diagonal.sum(axis=1) + 20
    constants = np_rng.normal(size=40)
    equations_df = create_literal_df(
        spark,
        zip(range(40), ["large"] * 30 + [None] * 9 + ["alone"], diagonal, constants),
        "unknown bigint, family string, diagonal double, constant double",
    )
    nonzero_entries = [(i, j, off_diagonal[i, j]) for i, j in np.argwhere(off_diagonal)]
    off_diagonal_df = create_literal_df(
        spark, nonzero_entries, "unknown bigint, other bigint, coefficient double"
    )

    solution = [
        x
        for _, x in sorted(
            collect_rows(
                solve_symmetric(equations_df, off_diagonal_df, unknowns_per_block=10)
            )
        )
    ]
    assert solution == pytest.approx(
        np.linalg.solve(off_diagonal + np.diag(diagonal), constants), abs=1e-8
    )
    with pytest.raises(ArithmeticError):
        solve_symmetric(equations_df, off_diagonal_df, max_steps=1)


def levenshtein(a, b):
    costs = range(len(b) + 1)
    for char_a in a:
        prev_costs, costs = costs, [costs[0] + 1]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 8])
def test_candidate_pairs_have_full_recall_and_prune_most_pairs(spark, rng, max_edits):
    alphabet = "abcdefghijklmnoé\U0001f981"

    def apply_random_edits(text):
        for _ in range(rng.choice([0, max_edits, max_edits, max_edits + 1])):
            pos = rng.randrange(len(text) + 1)
            inserted, num_deleted = rng.choice(
                [(rng.choice(alphabet), 0), (rng.choice(alphabet), 1), ("", 1)]
            )
            text = text[:pos] + inserted + text[pos + num_deleted :]
        return text

    left = [
        "",
        "a",
        "ab" * 150,
        *("".join(rng.choices(alphabet, k=rng.randrange(3, 45))) for _ in range(110)),
    ]
    shifted = [
        variant
        for text in left[:25]
        for variant in (text[max_edits:], "x" * max_edits + text)
    ]
    right = [*map(apply_random_edits, left), *shifted]
    candidates_df = find_candidate_pairs(
        create_literal_df(
            spark,
            [(0, text, i) for i, text in enumerate(left)],
            "block int, text string, i int",
        ),
        create_literal_df(
            spark,
            [(0, text, j) for j, text in enumerate(right)],
            "block int, text string, j int",
        ),
        max_edits,
    )
    candidate_pairs = set(collect_rows(candidates_df.select("i", "j")))
    matching_pairs = {
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if abs(len(a) - len(b)) <= max_edits and levenshtein(a, b) <= max_edits
    }
    assert matching_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(left) * len(right) / 4


@pytest.mark.parametrize(("count", "points_per_cell"), [(900, 40), (3, 1000)])
def test_nearest_neighbours_are_exact_with_duplicate_vectors(
    spark, count, points_per_cell
):
    vectors = np.random.default_rng(4).normal(size=(count, 4)) * [1, 1, 30, 0]
    vectors[: count // 3] = 0
    vectors[::5] = vectors[::5].round()
    points_df = create_literal_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)

    actual = collect_rows(nearest_neighbours(points_df, 5, points_per_cell))
    assert (
        len(actual)
        == len({(point, neighbour) for point, _, neighbour, _ in actual})
        == count * min(5, count - 1)
    )
    for point, rank, neighbour, distance in actual:
        assert point != neighbour
        assert (
            distance
            == pytest.approx(distances[point, neighbour])
            == np.sort(distances[point])[rank]
        )


def test_nearest_neighbours_scales_to_many_duplicate_vectors(spark):
    points_df = spark.range(30_000).selectExpr(
        "id", "array(double(id = 29999), 0D) AS vector"
    )
    neighbours_df = nearest_neighbours(points_df, 2).filter("id <> neighbour")
    assert_rows(
        neighbours_df.groupBy("distance").count(), [(0.0, 2 * 29_999), (1.0, 2)]
    )


def test_diff_tables_detects_all_change_types_and_is_null_safe(spark):
    old_df = create_literal_df(
        spark, [(None, None, "x"), (1, 1, None), (2, 2, "x")], "k int, z int, a string"
    )
    new_df = create_literal_df(
        spark,
        [("x", None, None), ("y", None, 1), (None, None, 3)],
        "a string, z int, k int",
    )
    assert_rows(
        diff_tables(old_df, new_df, ["k"]).drop("old", "new"),
        [
            (None, "same", None),
            (1, "changed", "a,z"),
            (2, "removed", None),
            (3, "added", None),
        ],
    )
