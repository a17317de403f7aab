"""Shared assertion helpers and independent reference implementations."""

from collections import Counter

import duckdb
import numpy as np

from touchline import specs
from touchline.registry import discover_feed_queries
from touchline.sources.schemas import FEED_COLUMNS

QUERIES = discover_feed_queries()


def collect_rows(df):
    """Collect a DataFrame's rows as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_multiset(rows):
    """Convert rows to a multiset, rounding doubles to ignore small floating-point differences."""

    def round_if_float(value):
        return float(f"{round(value, 9):.12g}") if isinstance(value, float) else value

    return Counter(tuple(map(round_if_float, row)) for row in rows)


def assert_same_rows(actual, expected):
    """Assert that rows and their duplicate counts match, ignoring order. Report a few differences on failure."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}, missing: {missing}"


def assert_rows(df, expected):
    assert_same_rows(collect_rows(df), expected)


def connect_duckdb(feed_dir, **replaced):
    """Open an in-process DuckDB connection with a view per feed. Arrow tables in `replaced` override feeds by name."""
    connection = duckdb.connect()
    for name in FEED_COLUMNS:
        if name in replaced:
            connection.register(name, replaced[name])
        else:
            connection.read_parquet(f"{feed_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql_spec(connection, name):
    """Run the library's SQL spec with the given name and return the result."""
    return connection.sql(specs.statement(name))


def dense_pagerank(edge_weights, damping):
    """Compute each node's PageRank with a direct linear solve, given weights keyed by (source, target)."""
    nodes = sorted({node for edge in edge_weights for node in edge})
    transitions = np.array(
        [
            [edge_weights.get((source, target), 0) for target in nodes]
            for source in nodes
        ],
        float,
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )
