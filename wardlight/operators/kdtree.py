"""A k-d tree with roughly equal-sized leaves, for nearest-neighbour search without a full scan."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 64
# Prevents rounding errors from excluding a point that lies exactly on the search radius.
_TOLERANCE_FACTOR = 1 + 1e-9


class KdTree(NamedTuple):
    """A complete k-d tree: node n splits on `axes[n]` at `cuts[n]` into nodes 2n and 2n + 1."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray


def build_kd_tree(points: np.ndarray, leaf_size: int) -> KdTree:
    """Split at the median of the widest axis until a leaf has at most about `leaf_size` points."""
    depth = (max(len(points) - 1, 0) // leaf_size).bit_length()
    axes = np.zeros(1 << depth, dtype=int)
    cuts = np.zeros(1 << depth)
    points_by_node = {1: points}
    for node in range(1, 1 << depth):
        node_points = points_by_node.pop(node)
        if len(node_points):
            q1, median, q3 = np.quantile(node_points, (0.25, 0.5, 0.75), axis=0)
            axes[node] = np.argmax(q3 - q1)
            cuts[node] = median[axes[node]]
        is_right = node_points[:, axes[node]] > cuts[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            node_points[~is_right],
            node_points[is_right],
        )
    return KdTree(depth, axes, cuts)


def find_leaf(tree: KdTree, points: np.ndarray) -> np.ndarray:
    """Return the leaf that contains each point."""
    nodes = np.ones(len(points), dtype=np.int64)
    point_idx = np.arange(len(points))
    for _ in range(tree.depth):
        nodes = 2 * nodes + (points[point_idx, tree.axes[nodes]] > tree.cuts[nodes])
    return nodes


def find_leaves_within_radius(
    tree: KdTree, points: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's index, paired with every leaf that intersects its search radius."""
    nodes = np.ones(len(points), dtype=np.int64)
    point_idx = np.arange(len(points))
    axis_offsets = np.zeros_like(points)
    for _ in range(tree.depth):
        split_offset = points[point_idx, tree.axes[nodes]] - tree.cuts[nodes]
        far_offsets = axis_offsets.copy()
        far_offsets[np.arange(len(point_idx)), tree.axes[nodes]] = split_offset
        crosses_split = (
            np.linalg.norm(far_offsets, axis=1) <= radius[point_idx] * _TOLERANCE_FACTOR
        )
        near_children = 2 * nodes + (split_offset > 0)
        nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
        point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
        axis_offsets = np.concatenate([axis_offsets, far_offsets[crosses_split]])
    return point_idx, nodes


def nearest(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the `k` nearest points within each query's radius, including all ties for k-th place.

    Returns arrays of query indexes, point indexes and distances.
    """
    tree = build_kd_tree(points, _LEAF_SIZE)
    idx_by_leaf = dict(_group_indexes_by_label(find_leaf(tree, points)))
    empty_idx = np.empty(0, dtype=int)
    results = []
    for leaf, query_idx in _group_indexes_by_label(find_leaf(tree, queries)):
        leaf_distances = _pairwise_distances(
            queries[query_idx], points[idx_by_leaf.get(leaf, empty_idx)]
        )
        search_radius = np.minimum(radius[query_idx], _kth_smallest(leaf_distances, k))
        _, candidate_leaves = find_leaves_within_radius(
            tree, queries[query_idx], search_radius
        )
        candidate_idx = np.concatenate(
            [idx_by_leaf.get(node, empty_idx) for node in np.unique(candidate_leaves)]
        )
        distances = _pairwise_distances(queries[query_idx], points[candidate_idx])
        search_radius = np.minimum(search_radius, _kth_smallest(distances, k))
        row, column = np.nonzero(distances <= search_radius[:, None])
        results.append((query_idx[row], candidate_idx[column], distances[row, column]))
    return tuple(map(np.concatenate, zip(*results)))


def _group_indexes_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels)
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(order, starts[1:]))


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(np.subtract.outer(q, p) ** 2 for q, p in zip(queries.T, points.T))
    )


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    """Return each row's `k`-th smallest distance, or infinity if it has fewer than `k`."""
    if distances.shape[1] < k:
        return np.full(len(distances), np.inf)
    return np.partition(distances, k - 1, axis=1)[:, k - 1]
