"""Multi-probe locality-sensitive hashing (LSH) with Gaussian projections (Datar et al., 2004).

Each bucket is a cell of a randomly projected and shifted grid. A neighbour outside the query's
cell most likely lies just across the boundaries closest to the query, so cells are probed in
ascending order of the sum of squared distances to the boundaries crossed (Lv et al., 2007).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np

MAX_PROBES = 512

# Calibration grid: projections per table, and bucket widths relative to the neighbour distance.
PROJECTION_COUNTS = (4, 8, 12, 16, 24)
RELATIVE_WIDTHS = (2.0, 4.0)


@cache
def _build_probe_sequence(num_projections: int) -> np.ndarray:
    """Return the likeliest perturbation vectors, with projections ordered by boundary distance.

    An entry of 1 crosses the nearer boundary and -1 the farther one. Costs are the expected squared
    distances to those boundaries, derived from the order statistics of the uniform distribution.
    """
    perturbations = np.zeros((1, 0))
    costs = np.zeros(1)
    for rank in range(1, num_projections + 1):
        near_cost = (
            rank * (rank + 1) / (4 * (num_projections + 1) * (num_projections + 2))
        )
        costs = (
            costs[:, None]
            + [0, near_cost, 1 - rank / (num_projections + 1) + near_cost]
        ).ravel()
        best = np.argsort(costs, kind="stable")[:MAX_PROBES]
        perturbations = np.column_stack(
            [perturbations[best // 3], np.array([0, 1, -1])[best % 3]]
        )
        costs = costs[best]
    return perturbations


@dataclass(frozen=True)
class HashTables:
    """Hash functions for a set of LSH tables, and the number of buckets to probe per table."""

    directions: (
        np.ndarray
    )  # shape (tables, dimensions, projections), divided by the bucket width
    shifts: np.ndarray  # shape (tables, 1, projections)
    multipliers: (
        np.ndarray
    )  # shape (tables, 1, projections); hash a cell to a 32-bit bucket ID
    probes: int = 1

    @classmethod
    def draw(
        cls,
        num_dimensions: int,
        num_tables: int,
        num_projections: int,
        width: float,
        seed: int = 0,
    ):
        """Create random tables. Zero projections give a single bucket and hence an exact search."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((num_tables, num_dimensions, num_projections)) / width,
            rng.random((num_tables, 1, num_projections)),
            rng.integers(1, 2**32, (num_tables, 1, num_projections)),
        )

    def _folded(self, projected: np.ndarray) -> np.ndarray:
        return (np.floor(projected).astype(np.int64) * self.multipliers).sum(axis=2)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket ID in each table, with shape ``(tables, points)``."""
        return self._folded(points @ self.directions + self.shifts).astype(np.int32)

    def visits(self, points: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per table and point: its own, then by ascending cost."""
        projected = points @ self.directions + self.shifts
        fractions = projected - np.floor(projected)
        distances = np.minimum(fractions, 1 - fractions)
        projection_order = np.argsort(distances, axis=2)
        distances = np.take_along_axis(distances, projection_order, 2)
        boundary_signs = np.where(fractions < 0.5, -1.0, 1.0)
        hash_deltas = np.take_along_axis(
            boundary_signs * self.multipliers, projection_order, 2
        )
        perturbations = _build_probe_sequence(projected.shape[2]).T
        costs = distances**2 @ (perturbations == 1).astype(float) + (
            1 - distances
        ) ** 2 @ (perturbations == -1).astype(float)
        probe_order = np.argsort(costs, axis=2)[:, :, : self.probes]
        bucket_deltas = np.take_along_axis(
            hash_deltas @ perturbations, probe_order, 2
        ).astype(np.int64)
        return (self._folded(projected)[:, :, None] + bucket_deltas).astype(np.int32)


def _first_hit_probes(
    tables: HashTables, probe_buckets: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the first matching probe index per table, query and target, or ``MAX_PROBES``."""
    buckets = tables.buckets(targets.reshape(-1, targets.shape[2]))
    hits = buckets.reshape(-1, *targets.shape[:2], 1) == probe_buckets[:, :, None, :]
    return np.where(hits.any(axis=3), hits.argmax(axis=3), MAX_PROBES)


def calibrate(
    queries: np.ndarray,
    neighbours: np.ndarray,
    random_points: np.ndarray,
    num_rows: int,
    num_tables: int,
    recall: float,
) -> HashTables:
    """Return the lowest-cost tables that reach ``recall`` on the queries' true ``neighbours``.

    ``neighbours`` and ``random_points`` hold several points per query. The cost is the number of
    probes plus the expected number of candidates they retrieve from ``num_rows`` rows. Falls back
    to a single bucket if no configuration reaches the target recall.
    """
    num_dimensions = queries.shape[1]
    distance = max(
        np.quantile(np.linalg.norm(neighbours - queries[:, None], axis=2), 0.9), 1e-6
    )
    options = []
    for num_projections, width in product(PROJECTION_COUNTS, RELATIVE_WIDTHS):
        tables = HashTables.draw(
            num_dimensions, num_tables, num_projections, width * distance
        )
        probe_buckets = replace(tables, probes=MAX_PROBES).visits(queries)
        first_hits = _first_hit_probes(tables, probe_buckets, neighbours).min(axis=0)
        num_probes = int(np.quantile(first_hits, recall, method="higher")) + 1
        if num_probes <= MAX_PROBES:
            cost = num_probes + num_rows * np.mean(
                _first_hit_probes(tables, probe_buckets, random_points) < num_probes
            )
            options.append((cost, replace(tables, probes=num_probes)))
    if not options:
        return HashTables.draw(num_dimensions, 1, 0, 1.0)
    return min(options, key=lambda option: option[0])[1]
