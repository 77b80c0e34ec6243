"""p-stable LSH (Datar et al., 2004) with query-directed probing (Lv et al., 2007) for maximum inner product search.

Indexed vectors are augmented with an extra coordinate that places them on the unit sphere. For a unit-norm query
padded with 0, the smallest Euclidean distance corresponds to the largest inner product (Neyshabur and Srebro, 2015).
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

# Slot width in standard deviations of the projected data, and the resulting collision rate for unrelated vectors.
SLOT_WIDTH = 3.0
SLOT_COLLISION_PROBABILITY = 0.63

_PROBE_OFFSETS = np.array([0, -1, 1])


@dataclass(frozen=True)
class HashTables:
    """LSH tables. The slots ``floor(direction . point + shift)`` are combined into one bucket id using ``salts``."""

    radius: float
    directions: np.ndarray
    shifts: np.ndarray
    salts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, n_tables: int, n_hashes: int, seed: int
    ) -> Self:
        """Draw Gaussian projections scaled to the sample's spread. Vector norms must not exceed ``radius``."""
        rng = np.random.default_rng(seed)
        std = np.sqrt(_augment_to_unit_norm(sample, radius).var(axis=0).sum())
        directions = rng.normal(size=(n_tables, n_hashes, sample.shape[1] + 1)) / (
            SLOT_WIDTH * max(std, 1e-6)
        )
        salts = rng.integers(2**63, size=(n_tables, n_hashes))
        return cls(radius, directions, rng.uniform(size=(n_tables, n_hashes)), salts)

    @property
    def tables(self) -> int:
        return self.shifts.shape[0]

    @property
    def hashes(self) -> int:
        return self.shifts.shape[1]

    def coarser(self, n_hashes: int) -> Self:
        """Return a copy that uses only the first ``n_hashes`` hash functions of each table.

        With no hashes, every table reduces to the same single bucket, so only one table is kept.
        """
        n_tables = self.tables if n_hashes else 1
        truncated = {
            name: getattr(self, name)[:n_tables, :n_hashes]
            for name in ("directions", "shifts", "salts")
        }
        return replace(self, **truncated)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        return (
            np.floor(
                self._positions(_augment_to_unit_norm(vectors, self.radius))
            ).astype(np.int64)
            * self.salts
        ).sum(axis=2)

    def probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets most likely to contain a neighbour for each query and table, best first.

        A probe perturbs some slots by one. A neighbour's projection is Gaussian around the query's, so the success
        probability decreases with the sum of squared distances to the slot boundaries crossed. This cost is additive
        across hashes, so keeping the best ``n_probes`` partial probes at each step yields the exact top probes.
        """
        unit_queries = queries / np.maximum(
            np.linalg.norm(queries, axis=1, keepdims=True), np.finfo(float).tiny
        )
        slots, fractions = np.divmod(
            self._positions(np.pad(unit_queries, [(0, 0), (0, 1)])), 1
        )
        buckets = (slots.astype(np.int64) * self.salts).sum(axis=2, keepdims=True)
        costs = np.zeros(buckets.shape)
        shape = (len(queries), self.tables, -1)
        perturbation_costs = np.stack(
            [np.zeros_like(fractions), fractions**2, (1 - fractions) ** 2], axis=3
        )
        for step in range(self.hashes):
            costs = (
                costs[:, :, None] + perturbation_costs[:, :, step, :, None]
            ).reshape(shape)
            buckets = (
                buckets[:, :, None]
                + (self.salts[:, step, None] * _PROBE_OFFSETS)[:, :, None]
            ).reshape(shape)
            top_indices = np.argsort(costs, axis=2, kind="stable")[:, :, :n_probes]
            costs = np.take_along_axis(costs, top_indices, 2)
            buckets = np.take_along_axis(buckets, top_indices, 2)
        return buckets

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) + self.shifts


def _augment_to_unit_norm(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )
