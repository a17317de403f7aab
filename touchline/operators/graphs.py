"""Connected components and PageRank over edge tables."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.operators.relational import aggregate
from touchline.sources.scratch import CheckpointManager

# Maximum number of edges in a graph processed by a single task.
EDGES_PER_TASK = 1_000_000
_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for every bigint node connected to another node by the (a, b) `edges`.

    Each component is labelled with its minimum node ID. Every iteration contracts each node into the node
    with the lowest hash among itself and its neighbours. The hash is reseeded each time, which removes a
    constant fraction of the nodes, so even a long chain needs only O(log n) iterations (Bögeholz, Brand and
    Todor, 2020). Once at most `edges_per_task` edges remain, they are processed in a single task.
    """
    checkpoints = CheckpointManager()
    remaining_edges = checkpoints.store(edges.filter("a <> b").select("a", "b"))
    contractions = []
    while remaining_edges.count() > edges_per_task:
        candidates = remaining_edges.selectExpr(
            "explode(array(a, b)) AS node", "a", "b"
        ).selectExpr("node", "explode(array(a, b))")
        leaders = checkpoints.store(
            aggregate(
                candidates,
                ["node"],
                f"min_by(col, xxhash64({len(contractions)}, col)) AS leader",
            )
        )
        contracted = (
            remaining_edges.join(leaders.toDF("a", "x"), "a")
            .join(leaders.toDF("b", "y"), "b")
            .filter("x <> y")
        )
        remaining_edges = checkpoints.store(
            contracted.selectExpr("least(x, y) AS a", "greatest(x, y) AS b").distinct(),
            remaining_edges,
        )
        contractions.append(leaders)

    roots = checkpoints.store(
        remaining_edges.coalesce(1).mapInArrow(
            _label_partition_components, "node bigint, component bigint"
        ),
        remaining_edges,
    )
    if not contractions:
        return roots
    for leaders in reversed(contractions):
        resolved = leaders.join(roots.toDF("leader", "root"), "leader", "left")
        roots = checkpoints.store(
            resolved.selectExpr("node", "coalesce(root, leader) AS leader"),
            leaders,
            roots,
        )
    component_ids = aggregate(roots, ["leader"], "min(node) AS component")
    return roots.join(component_ids, "leader").selectExpr("node", "component")


def compute_component_labels(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes - 1` with the minimum node in their component, given edges between `a` and `b`."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        labels_differ = labels[a] != labels[b]
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
    return labels


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in "ab" for batch in batches]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    compute_component_labels(len(nodes), *np.split(indices, 2))
                ],
            }
        )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return (graph, node, rank) for independent graphs, given bigint (graph, source, target) and weight columns.

    Ranks sum to 1 in each graph, and dangling nodes distribute their rank uniformly. The implementation
    uses the equivalent approach of dropping the dangling mass and normalising at the end.

    Edges are counted per graph first, so `edges` should be materialized. Each graph with at most
    `edges_per_task` edges is solved in a single task. Larger graphs use iterative joins until their ranks
    converge to within `tolerance`.
    """
    large_graphs = aggregate(edges, ["graph"], "count(*) AS n").filter(
        f"n > {edges_per_task}"
    )
    max_iterations = math.ceil(math.log(tolerance * (1 - damping)) / math.log(damping))

    def rank_small_graphs(small_graph_edges: DataFrame) -> DataFrame:
        return small_graph_edges.groupBy("graph").applyInArrow(
            lambda graph: _run_local_pagerank(graph, damping, max_iterations),
            "graph bigint, node bigint, rank double",
        )

    if large_graphs.isEmpty():
        return rank_small_graphs(edges)
    large_graph_ranks = _run_distributed_pagerank(
        edges.join(large_graphs, "graph", "left_semi"),
        damping,
        max_iterations,
        tolerance,
    )
    return rank_small_graphs(
        edges.join(large_graphs, "graph", "left_anti")
    ).unionByName(large_graph_ranks)


def _run_local_pagerank(
    edges: pa.Table, damping: float, num_iterations: int
) -> pa.Table:
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    source, target = np.split(indices, 2)
    weight = edges["weight"].to_numpy().astype(float)
    transition_weight = damping * weight / np.bincount(source, weight)[source]
    mass = np.ones(len(nodes))
    for _ in range(num_iterations):
        mass = 1 + np.bincount(target, transition_weight * mass[source], len(nodes))
    return pa.table(
        {
            "graph": np.full(len(nodes), edges["graph"][0].as_py()),
            "node": nodes,
            "rank": mass / mass.sum(),
        }
    )


def _run_distributed_pagerank(
    edges: DataFrame, damping: float, max_iterations: int, tolerance: float
) -> DataFrame:
    checkpoints = CheckpointManager()
    out_weights = aggregate(edges, ["graph", "source"], "sum(weight) AS total")
    transitions = checkpoints.store(
        edges.join(out_weights, ["graph", "source"]).selectExpr(
            "graph",
            "source AS node",
            "target",
            f"{damping!r}D * weight / total AS share",
        )
    )
    teleport = checkpoints.store(
        edges.selectExpr(
            "graph", "explode(array(source, target)) AS node", "1D AS mass"
        ).distinct()
    )
    # Without dangling nodes this is the steady-state mean mass, so only the distribution has to converge.
    masses = checkpoints.store(
        teleport.selectExpr("graph", "node", f"{1 / (1 - damping)!r}D AS mass")
    )
    # The error contracts by at least this factor between checkpoints, so the latest change gives an error bound.
    contraction_factor = damping**_ITERATIONS_PER_CHECKPOINT
    for _ in range(0, max_iterations, _ITERATIONS_PER_CHECKPOINT):
        updated = masses
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            contributions = transitions.join(updated, ["graph", "node"]).selectExpr(
                "graph", "target AS node", "share * mass AS mass"
            )
            updated = aggregate(
                contributions.unionByName(teleport),
                ["graph", "node"],
                "sum(mass) AS mass",
            )
        previous = masses.selectExpr("graph", "node", "mass AS before")
        masses = checkpoints.store(updated.join(previous, ["graph", "node"]), masses)
        changes = aggregate(
            masses, ["graph"], "sum(abs(mass - before)) / sum(mass) AS change"
        )
        if changes.filter(
            f"2 * change * {contraction_factor!r}D > {tolerance * (1 - contraction_factor)!r}D"
        ).isEmpty():
            break
    totals = aggregate(masses, ["graph"], "sum(mass) AS total")
    ranks = masses.join(totals, "graph").selectExpr(
        "graph", "node", "mass / total AS rank"
    )
    return checkpoints.store(ranks, transitions, teleport, masses)
