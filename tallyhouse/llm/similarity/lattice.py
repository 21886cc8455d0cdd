"""Multi-probe locality-sensitive hashing (LSH) with the E8 lattice.

Each hash table projects a unit vector onto several blocks of eight random directions and quantises each
block to the nearest E8 point. E8 is the best known lattice quantiser in eight dimensions (Jégou, Amsaleg,
Schmid and Gros, "Query-adaptative locality sensitive hashing", 2008). A vector also probes the
neighbouring Voronoi cells whose boundaries are closest to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

# Lattice scale, as a multiple of the distance between two unit vectors at the similarity threshold.
_CELL_WIDTH = 10
# Wider cells would barely discriminate between unit vectors.
_MAX_CELL_WIDTH = 4.0
# Target upper bound on a vector's expected collisions with unrelated vectors, per table.
_TARGET_RANDOM_COLLISIONS = 0.05
_SIMULATED_PAIRS = 2_000


def nearest_points(positions: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each position along the last axis (Conway and Sloane, 1982).

    E8 consists of the integer points with an even coordinate sum, plus those points shifted by 0.5 on every axis.
    """
    integer_points = _nearest_with_even_sum(positions)
    half_integer_points = _nearest_with_even_sum(positions - 0.5) + 0.5
    is_integer_nearer = np.square(positions - integer_points).sum(axis=-1) <= np.square(
        positions - half_integer_points
    ).sum(axis=-1)
    return np.where(is_integer_nearer[..., None], integer_points, half_integer_points)


def e8_minimal_vectors() -> np.ndarray:
    """Return the 240 offsets from an E8 point to its nearest neighbours."""
    candidates = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return candidates[
        (np.square(candidates).sum(axis=1) == 2) & (candidates.sum(axis=1) % 2 == 0)
    ]


@dataclass(frozen=True)
class LatticeTables:
    """LSH parameters: eight projection ``directions``, ``shifts`` and cell hash ``factors`` per table and block."""

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    steps: np.ndarray
    probes: int

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell ids per vector and table: the vector's own cell, then the neighbouring cells to probe."""
        return self.cells_at(
            np.tensordot(unit_vectors, self.directions, 1) + self.shifts
        )

    def cells_at(self, positions: np.ndarray) -> np.ndarray:
        points = nearest_points(positions)
        cells = np.zeros((len(positions), len(self.factors), 1 + self.probes), np.int64)
        for table, factors in enumerate(self.factors):
            # The hash is linear, so each neighbour offset changes the cell id by a constant.
            hash_deltas = (factors @ (2 * self.steps).astype(np.int64).T).ravel()
            probe_scores = (
                (points - positions)[:, table].reshape(-1, 8) @ self.steps.T
            ).reshape(len(positions), len(hash_deltas))
            cells[:, table, 1:] = hash_deltas[
                np.argpartition(probe_scores, self.probes, axis=1)[:, : self.probes]
            ]
            cells[:, table] += ((2 * points[:, table]).astype(np.int64) * factors).sum(
                axis=(1, 2)
            )[:, None] + table
        return cells


def build_lattice_tables(
    dimension: int, n_vectors: int, cosine: float, recall: float, probes: int, seed: int
) -> LatticeTables:
    """Build LSH tables that separate ``n_vectors`` unrelated vectors and reach ``recall`` at similarity ``cosine``.

    Collision probability depends only on the angle between vectors, so both rates are estimated from simulated pairs.
    """
    rng = np.random.default_rng(seed)
    neighbour_offsets = e8_minimal_vectors()
    threshold_distance = np.sqrt(max(2 - 2 * cosine, 1e-6))
    cell_width = min(_CELL_WIDTH * threshold_distance, _MAX_CELL_WIDTH)

    def sample_tables(n_tables: int, n_blocks: int) -> LatticeTables:
        shape = (n_tables, n_blocks, 8)
        directions = rng.normal(0, 1 / cell_width, (dimension, *shape))
        shifts = rng.uniform(0, 2, shape)
        factors = rng.integers(1 << 63, size=shape)
        return LatticeTables(directions, shifts, factors, neighbour_offsets, probes)

    def simulate_pairs(
        n_pairs: int, n_blocks: int, distance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        first = rng.uniform(0, 2, (n_pairs, 1, n_blocks, 8))
        return first, first + rng.normal(0, distance / cell_width, first.shape)

    first, second = map(
        nearest_points, simulate_pairs(25 * _SIMULATED_PAIRS, 1, np.sqrt(2))
    )
    random_collision_rate = max((first == second).all(axis=-1).mean(), 1e-4)
    n_blocks = int(
        np.ceil(
            np.log(_TARGET_RANDOM_COLLISIONS / (max(n_vectors, 1) * (1 + probes)))
            / np.log(random_collision_rate)
        )
    )

    build_cells, probe_cells = map(
        sample_tables(1, n_blocks).cells_at,
        simulate_pairs(_SIMULATED_PAIRS, n_blocks, threshold_distance),
    )
    recall_per_table = np.clip(
        (probe_cells == build_cells[:, :, :1]).any(axis=2).mean(),
        1 / _SIMULATED_PAIRS,
        0.9,
    )
    return sample_tables(
        int(np.ceil(np.log(1 - recall) / np.log(1 - recall_per_table))), n_blocks
    )


def _nearest_with_even_sum(positions: np.ndarray) -> np.ndarray:
    """Round every coordinate. If the sum is odd, round the one with the largest rounding error the other way."""
    points = np.rint(positions)
    errors = positions - points
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return points + is_max_error * np.copysign(
        points.sum(axis=-1, keepdims=True) % 2, errors
    )
