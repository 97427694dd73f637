"""Jaccard distances, overlapping Voronoi partitioning, and the in-memory similarity join run within a task.

A point represents a set by its ``size``, the ``bundles`` of elements it shares with other points, and their ``weights``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from roadtick.llm.arrays import list_offsets, segment_ids

PIVOTS = 16
#: A split is accepted if its cells contain at most this fraction of the original candidate pairs.
MAX_SPLIT_COST_RATIO = 0.75
#: Tolerance for distance comparisons, applied in the direction that avoids false negatives.
DISTANCE_EPSILON = 1e-9

_LEAF_POINTS = 32
_MATRIX_CELLS = 1 << 22


def pairwise_overlaps(
    left: pa.ListArray, right: pa.ListArray, right_weights: pa.ListArray | None = None
) -> np.ndarray:
    """Compute the weighted intersection size for each pair of lists."""
    values, right_columns = np.unique(right.flatten().to_numpy(), return_inverse=True)
    overlaps = np.zeros((len(left), len(right)))
    if not len(values):
        return overlaps
    left_values = left.flatten().to_numpy()
    left_columns = np.searchsorted(values, left_values)
    left_columns[values.take(left_columns, mode="clip") != left_values] = -1
    weights = (
        np.ones(len(right_columns))
        if right_weights is None
        else right_weights.flatten().to_numpy()
    )
    sides = [
        (
            len(left),
            segment_ids(list_offsets(left)),
            left_columns,
            np.ones(len(left_values)),
        ),
        (len(right), segment_ids(list_offsets(right)), right_columns, weights),
    ]
    block_width = min(len(values), _MATRIX_CELLS // max(overlaps.shape))
    for block_start in range(0, len(values), block_width):
        matrices = []
        for n_rows, rows, columns, entries in sides:
            in_block = (columns >= block_start) & (columns < block_start + block_width)
            matrices.append(np.zeros((n_rows, block_width)))
            matrices[-1][rows[in_block], columns[in_block] - block_start] = entries[
                in_block
            ]
        overlaps += matrices[0] @ matrices[1].T
    return overlaps


def jaccard_distances(points: pa.StructArray, pivots: pa.StructArray) -> np.ndarray:
    """Compute the Jaccard distance from each point to each pivot."""
    intersection_sizes, union_sizes = _intersections_and_unions(points, pivots)
    return 1 - intersection_sizes / union_sizes


def assign_voronoi_cells(pivot_distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a mask assigning each point to its nearest pivot's cell and to lower-indexed cells within its window.

    If a point in cell ``i`` lies within ``radius`` of ``x``, then by the triangle inequality pivot ``i`` is at most
    ``2 * radius`` farther from ``x`` than its nearest pivot is. A pair is compared in the lower-indexed of its two cells.
    """
    in_window = (
        pivot_distances
        <= pivot_distances.min(axis=1, keepdims=True) + 2 * radius + DISTANCE_EPSILON
    )
    return in_window & (
        np.arange(pivot_distances.shape[1])
        <= pivot_distances.argmin(axis=1, keepdims=True)
    )


def links(points: pa.StructArray, min_percent: int) -> np.ndarray:
    """Return the adjacency matrix of points whose Jaccard similarity is at least ``min_percent`` percent."""
    adjacency = np.zeros((len(points), len(points)), bool)

    def join_partition(rows: np.ndarray) -> None:
        members = points.take(rows)
        if len(rows) > _LEAF_POINTS:
            pivots = members.take(np.linspace(0, len(rows) - 1, PIVOTS, dtype=int))
            cells = assign_voronoi_cells(
                jaccard_distances(members, pivots), 1 - min_percent / 100
            )
            if (cells.sum(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(rows) ** 2:
                for cell in cells.T[cells.sum(axis=0) > 1]:
                    join_partition(rows[cell])
                return
        intersection_sizes, union_sizes = _intersections_and_unions(members, members)
        adjacency[np.ix_(rows, rows)] = (
            100 * intersection_sizes >= min_percent * union_sizes
        )

    join_partition(np.arange(len(points)))
    np.fill_diagonal(adjacency, False)
    return adjacency


def label_components(adjacency: np.ndarray, ids: Sequence[int]) -> np.ndarray:
    """Label each point with the smallest id in its connected component."""
    roots = np.array(ids)
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(roots):
        root = roots[start]
        frontier = np.array([start] if unvisited[start] else [], int)
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _intersections_and_unions(
    left: pa.StructArray, right: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    intersection_sizes = pairwise_overlaps(
        left.field("bundles"), right.field("bundles"), right.field("weights")
    )
    return (
        intersection_sizes,
        left.field("size").to_numpy()[:, None]
        + right.field("size").to_numpy()
        - intersection_sizes,
    )
