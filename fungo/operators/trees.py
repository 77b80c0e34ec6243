"""Vectorized traversal of binary trees stored as arrays, one array row per tree.

Node 1 is the root, and node n has children 2n and 2n + 1. A row goes to the right child if its value for
the node's ``feature`` exceeds the node's ``threshold``. Trees are complete: an unsplit node has a
threshold that no value exceeds.
"""

from collections.abc import Iterator

import numpy as np

# Sized so that a batch of points and their tree nodes fit in the CPU cache.
_POINT_BATCH_SIZE = 256
_TREE_BATCH_SIZE = 50


def iter_leaf_indices(
    points: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the leaf index of every point, one tree at a time."""
    flat_points = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    for feature, threshold in zip(features, thresholds):
        node = 2 + (points[:, feature[1]] > threshold[1])
        for _ in range(len(feature).bit_length() - 2):
            node += node + (
                flat_points.take(row_offsets + feature.take(node))
                > threshold.take(node)
            )
        yield node


def sum_leaf_values(
    points: np.ndarray, features: np.ndarray, thresholds: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum each point's leaf values across all trees."""
    sums = np.zeros(len(points))
    n_splits = features.shape[1]
    for tree_start in range(0, len(values), _TREE_BATCH_SIZE):
        feature, threshold, value = (
            array[tree_start : tree_start + _TREE_BATCH_SIZE]
            for array in (features, thresholds, values)
        )
        # With each level flattened across trees, index n has children 2n and 2n + 1 in the next level.
        widths = [2**level for level in range(n_splits.bit_length() - 1)]
        levels = [
            (feature[:, n : 2 * n].ravel(), threshold[:, n : 2 * n].ravel())
            for n in widths
        ]
        leaf_values = value[:, n_splits:].ravel()
        for point_start in range(0, len(points), _POINT_BATCH_SIZE):
            batch = slice(point_start, point_start + _POINT_BATCH_SIZE)
            batch_sums = sums[batch]
            for tree_values in leaf_values.take(
                _get_global_leaf_indices(points[batch], levels)
            ):
                batch_sums += tree_values
    return sums


def _get_global_leaf_indices(
    points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return indices into the flattened leaves of all trees, with shape (n_trees, n_points)."""
    flat_points = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    (feature, threshold), *remaining_levels = levels
    node_indices = 2 * np.arange(len(feature))[:, None] + (
        points.T[feature] > threshold[:, None]
    )
    for feature, threshold in remaining_levels:
        flat_indices = feature.take(node_indices)
        flat_indices += row_offsets
        go_right = flat_points.take(flat_indices) > threshold.take(node_indices)
        node_indices += node_indices
        node_indices += go_right
    return node_indices


def get_node_indices(
    bins: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's node index at ``depth`` in a single tree, given one-byte features in column-major order.

    Comparing a whole column of bytes at every split is several times faster than a per-row feature lookup.
    """
    splits = list(zip(feature.tolist(), threshold.tolist()))
    node_indices = np.ones(len(bins), np.min_scalar_type(2**depth))
    no_split_threshold = np.iinfo(bins.dtype).max
    for level in range(depth):
        go_right = np.zeros(len(bins), bool)
        for node in range(2**level, 2 ** (level + 1)):
            column, bin_threshold = splits[node]
            if bin_threshold < no_split_threshold:
                go_right |= (node_indices == node) & (bins[:, column] > bin_threshold)
        node_indices += node_indices + go_right.view(np.uint8)
    return node_indices
