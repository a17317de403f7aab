"""Exact k-nearest-neighbour search for low-dimensional points.

A k-d tree partitions the points into cells with roughly equal counts. A query point's own cell gives an upper
bound on the distance to its neighbours, and only cells within that radius are searched. The full set of point
pairs is never materialized as rows; each cell emits only its closest candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.operators.ranking import with_group_row_number
from touchline.operators.relational import aggregate
from touchline.operators.skew import salted_join
from touchline.sources.scratch import materialize

POINTS_PER_CELL = 1024

# The tree is built from a sample, which affects the balance of the cells but never the result.
SAMPLE_PER_CELL = 32
MAX_SAMPLE = 2_000_000

# Maximum number of distances a task holds in memory at once.
DISTANCES_PER_CHUNK = 2_000_000


@dataclass(frozen=True)
class _KDTreeNode:
    """An internal k-d tree node. Points under the threshold go to `below`; leaves are integer cell IDs."""

    axis: int
    threshold: float
    below: _KDTreeNode | int
    above: _KDTreeNode | int


def nearest_neighbours(
    points: DataFrame, k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Return (id, position, neighbour, distance) for the `k` nearest other points to each unique (id, vector) row."""
    # Keeping k + 1 representatives per duplicate vector is enough, and only the first needs to be queried.
    num_candidates = k + 1
    representatives = materialize(
        with_group_row_number(points, ["vector"], ["id"], num_candidates)
    )
    nearest = with_group_row_number(
        _find_neighbour_candidates(representatives, num_candidates, points_per_cell),
        ["asker"],
        ["distance", "neighbour"],
        num_candidates,
    )
    neighbour_lists = aggregate(
        nearest,
        ["asker"],
        "array_sort(collect_list(struct(distance, neighbour))) AS nearest",
    )
    neighbours_by_vector = representatives.selectExpr("id AS asker", "vector").join(
        neighbour_lists, "asker"
    )
    top_k_expr = f"slice(filter(nearest, other -> other.neighbour <> id), 1, {k})"
    exploded = salted_join(points, neighbours_by_vector, ["vector"]).selectExpr(
        "id", f"posexplode({top_k_expr}) AS (place, other)"
    )
    return exploded.selectExpr(
        "id", "place + 1L AS position", "other.neighbour", "other.distance"
    )


def _find_neighbour_candidates(
    points: DataFrame, k: int, points_per_cell: int
) -> DataFrame:
    """Return (asker, neighbour, distance) candidates that include the `k` nearest for each point with position 1."""
    # The tree is serialized to every task; MAX_SAMPLE bounds its size.
    tree = _build_tree_from_sample(points, k, points_per_cell)

    def assign_cells(batches):
        """Append the ID of the cell containing each point."""
        for batch in batches:
            cells = np.zeros(len(batch), np.int64)
            for cell, indices in _find_cells_within_radius(
                tree, _to_matrix(batch), np.zeros(len(batch))
            ):
                cells[indices] = cell
            yield batch.append_column("cell", pa.array(cells))

    def replicate_queries(cell_points):
        """Replicate each query point in a cell to every cell that could contain a neighbour."""
        queries = cell_points.filter(cell_points["position"].to_numpy() == 1).select(
            ["id", "vector"]
        )
        radii = _find_k_nearest(_to_matrix(queries), _to_matrix(cell_points), k)[1].max(
            axis=1
        )
        cells, indices = zip(
            *_find_cells_within_radius(tree, _to_matrix(queries), radii**2)
        )
        return queries.take(np.concatenate(indices)).append_column(
            "cell", pa.array(np.repeat(cells, list(map(len, indices))))
        )

    def search_cell(queries, cell_points):
        """Return the nearest points in one cell for each query point."""
        indices, distances = _find_k_nearest(
            _to_matrix(queries), _to_matrix(cell_points), k
        )
        query_ids = np.repeat(queries["id"].to_numpy(), indices.shape[1])
        neighbour_ids = cell_points["id"].to_numpy()[indices.ravel()]
        return pa.table(
            {
                "asker": query_ids,
                "neighbour": neighbour_ids,
                "distance": distances.ravel(),
            }
        )

    indexed_points = materialize(
        points.mapInArrow(
            assign_cells,
            "vector array<double>, position bigint, id bigint, cell bigint",
        )
    )
    cell_queries = indexed_points.groupBy("cell").applyInArrow(
        replicate_queries, "id bigint, vector array<double>, cell bigint"
    )
    # Both sides of the cogroup come from one table, so re-alias the columns to avoid ambiguous references.
    reference_points = indexed_points.selectExpr(
        "id AS id", "vector AS vector", "cell AS cell"
    )
    cogrouped = cell_queries.groupBy("cell").cogroup(reference_points.groupBy("cell"))
    return cogrouped.applyInArrow(
        search_cell, "asker bigint, neighbour bigint, distance double"
    )


def _build_tree_from_sample(
    points: DataFrame, k: int, points_per_cell: int
) -> _KDTreeNode | int:
    num_points = points.count()
    if num_points <= points_per_cell:
        return 1
    fraction = min(
        1.0, max(SAMPLE_PER_CELL, 4 * k) / points_per_cell, MAX_SAMPLE / num_points
    )
    sample = points.select("vector").sample(fraction, seed=1).toArrow()
    return (
        _build_kd_tree(_to_matrix(sample), max(points_per_cell * fraction, 2 * k), k)
        if len(sample)
        else 1
    )


def _build_kd_tree(
    sample: np.ndarray, leaf_size: float, min_points: int, first_cell: int = 1
) -> _KDTreeNode | int:
    """Recursively split near the median of the highest-variance axis that leaves `min_points` on each side.

    The sample is a subset of the input, so every cell is guaranteed enough points to bound the search radius.
    """
    if len(sample) > leaf_size:
        for axis in np.argsort(-sample.std(axis=0)):
            sorted_sample = sample[np.argsort(sample[:, axis])]
            splits = np.flatnonzero(np.diff(sorted_sample[:, axis]) > 0) + 1
            splits = splits[
                (splits >= min_points) & (splits <= len(sample) - min_points)
            ]
            if len(splits):
                split_index = int(splits[np.argmin(np.abs(splits - len(sample) / 2))])
                below = _build_kd_tree(
                    sorted_sample[:split_index], leaf_size, min_points, first_cell
                )
                above = _build_kd_tree(
                    sorted_sample[split_index:],
                    leaf_size,
                    min_points,
                    first_cell + split_index,
                )
                return _KDTreeNode(
                    int(axis), float(sorted_sample[split_index, axis]), below, above
                )
    return first_cell


def _find_cells_within_radius(
    tree: _KDTreeNode | int, vectors: np.ndarray, squared_radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell with the indices of the `vectors` inside it or strictly within their search radius of it."""
    stack = [
        (
            tree,
            np.arange(len(vectors)),
            np.zeros_like(vectors),
            np.ones(len(vectors), bool),
        )
    ]
    while stack:
        node, indices, sq_distances, in_node = stack.pop()
        if not isinstance(node, _KDTreeNode):
            yield node, indices
            continue
        offset = vectors[indices, node.axis] - node.threshold
        for child, on_side in ((node.below, offset < 0), (node.above, offset >= 0)):
            child_sq_distances = sq_distances.copy()
            child_sq_distances[~on_side, node.axis] = offset[~on_side] ** 2
            should_visit = (in_node & on_side) | (
                child_sq_distances.sum(axis=1) < squared_radii[indices]
            )
            if should_visit.any():
                stack.append(
                    (
                        child,
                        indices[should_visit],
                        child_sq_distances[should_visit],
                        (in_node & on_side)[should_visit],
                    )
                )


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the `k` nearest `points` to each query, unsorted."""
    k = min(k, len(points))
    half_sq_norms = (points**2).sum(axis=1) / 2
    chunks = np.array_split(
        queries, 1 + len(queries) * len(points) // DISTANCES_PER_CHUNK
    )
    indices = np.concatenate(
        [
            np.argpartition(half_sq_norms - chunk @ points.T, k - 1, axis=1)[
                :, :k
            ].copy()
            for chunk in chunks
        ]
    )
    return indices, np.linalg.norm(points[indices] - queries[:, None, :], axis=2)


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = table["vector"]
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(table), -1)
