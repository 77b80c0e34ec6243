"""Histogram aggregation of per-row values by feature and bin, for many subsets of one block of binned rows."""

import math
from functools import cached_property

import numpy as np

# A joint histogram with this many cells fits in the CPU cache.
_MAX_JOINT_CELLS = 2**12


class Histograms:
    """Histogram builder for ``bins``, which holds one bin index per row and feature.

    The scatter-add is the expensive step, so features are grouped into joint histograms with one cell per bin
    combination, then marginalised to get per-feature sums. This pays off once a subset has about one row per cell.
    """

    def __init__(self, bins: np.ndarray):
        self._columns = np.ascontiguousarray(bins.T)
        self._sizes = [max_bin + 1 for max_bin in self._columns.max(axis=1).tolist()]

    def of(
        self, row_indices: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Sum ``values`` by feature and bin. ``row_indices`` must be ascending and aligned with ``values``."""
        n_features, n_rows = self._columns.shape
        sums = np.zeros((n_features, n_bins), values.dtype)
        if len(row_indices) < _MAX_JOINT_CELLS:
            cells = (
                self._columns.take(row_indices, axis=1)
                + np.arange(n_features)[:, None] * n_bins
            )
            np.add.at(sums.ravel(), cells.ravel(), np.tile(values, n_features))
            return sums
        for features, cells in self.tables:
            joint = np.zeros(self._n_cells(features), values.dtype)
            np.add.at(
                joint,
                cells if len(row_indices) == n_rows else cells.take(row_indices),
                values,
            )
            for feature in features:
                by_bin = joint.reshape(self._sizes[feature], -1)
                sums[feature, : len(by_bin)], joint = by_bin.sum(axis=1), by_bin.sum(
                    axis=0
                )
        return sums

    @cached_property
    def tables(self) -> list[tuple[list[int], np.ndarray]]:
        """The features and per-row cell indices of each joint histogram."""
        tables = []
        for feature in np.argsort(self._sizes).tolist():
            if tables and self._n_cells([*tables[-1][0], feature]) <= _MAX_JOINT_CELLS:
                features, cells = tables[-1]
                features.append(feature)
                cells *= self._sizes[feature]
                cells += self._columns[feature]
            else:
                tables.append(([feature], self._columns[feature].astype(np.uint16)))
        return tables

    def _n_cells(self, features: list[int]) -> int:
        return math.prod(self._sizes[feature] for feature in features)
