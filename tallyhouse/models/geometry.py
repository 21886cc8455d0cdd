"""NumPy routines for nearest-neighbour search: spatial partitioning and search within a cell."""

from __future__ import annotations

import numpy as np

# Number of distances computed per block, sized to fit in the CPU cache.
_BLOCK = 1 << 16


class KDTree:
    """A fixed-depth k-d tree split at the medians of a sample. Each leaf is a cell.

    Node n has children 2n (values up to and including its split value) and 2n + 1. A node is split only if
    both children get at least ``min_points`` sample points; otherwise all points go to the left child.
    """

    def __init__(
        self, sample: np.ndarray, weights: np.ndarray, depth: int, min_points: int
    ):
        self.weights = weights
        self.depth = depth
        self.axes = np.zeros(1 << depth, dtype=np.int8)
        self.cuts = np.full(1 << depth, np.inf)
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            if node >= len(self.cuts) or len(points) < 2 * min_points:
                continue
            medians = np.median(points, axis=0)
            is_right = points > medians
            right_sizes = is_right.sum(axis=0)
            min_child_sizes = np.minimum(right_sizes, len(points) - right_sizes)
            spread = np.abs(points - medians).mean(axis=0) * weights
            split_scores = np.where(
                min_child_sizes >= min_points, spread * min_child_sizes, 0
            )
            if split_scores.any():
                axis = split_scores.argmax()
                self.axes[node], self.cuts[node] = axis, medians[axis]
                stack += [
                    (2 * node, points[~is_right[:, axis]]),
                    (2 * node + 1, points[is_right[:, axis]]),
                ]

    def home_cells(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), dtype=np.int32)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and cell IDs, with one entry per cell within a point's radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int32)
        sq_offsets = np.zeros(points.shape)
        # Add a tolerance so rounding error cannot exclude a neighbour exactly at the radius.
        sq_radii = (radii * (1 + 1e-9)) ** 2
        for _ in range(self.depth):
            axes = self.axes[nodes]
            split_values = self.cuts[nodes]
            offsets = points[rows, axes] - split_values
            near_children = 2 * nodes + (offsets > 0)
            split_idx = np.flatnonzero(np.isfinite(split_values))
            far_sq_offsets = sq_offsets[split_idx]
            far_sq_offsets[np.arange(len(split_idx)), axes[split_idx]] = (
                offsets[split_idx] * self.weights[axes[split_idx]]
            ) ** 2
            within_radius = far_sq_offsets.sum(axis=1) <= sq_radii[rows[split_idx]]
            far_idx = split_idx[within_radius]
            rows = np.concatenate([rows, rows[far_idx]])
            nodes = np.concatenate([near_children, near_children[far_idx] ^ 1])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[within_radius]])
        return rows, nodes


def nearest(
    points: np.ndarray,
    candidates: np.ndarray,
    weights: np.ndarray,
    count: int,
    per_cell: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``count`` nearest candidates. Ties go to the lowest index.

    Candidates are partitioned into cells of up to about ``per_cell``, so each point is compared with only
    a small subset regardless of the total number.
    """
    count = min(count, len(candidates))
    tree = KDTree(
        candidates, weights, (len(candidates) // per_cell).bit_length(), count
    )
    members = _group_by_cell(np.arange(len(candidates)), tree.home_cells(candidates))
    indices = np.zeros((len(points), count), dtype=np.int64)
    sq_dists = np.full((len(points), count), np.inf)

    def search(rows: np.ndarray, cells: np.ndarray) -> None:
        for cell, idx in _group_by_cell(rows, cells).items():
            best, best_sq_dists = _nearest_of_all(
                points[idx], candidates[members[cell]], weights, count
            )
            merged = np.hstack([indices[idx], members[cell][best]])
            merged_sq_dists = np.hstack([sq_dists[idx], best_sq_dists])
            order = np.lexsort((merged, merged_sq_dists))[:, :count]
            indices[idx], sq_dists[idx] = np.take_along_axis(
                merged, order, 1
            ), np.take_along_axis(merged_sq_dists, order, 1)

    point_cells = tree.home_cells(points)
    search(np.arange(len(points)), point_cells)
    rows, cells = tree.cells_within(points, np.sqrt(sq_dists[:, -1]))
    search(rows[cells != point_cells[rows]], cells[cells != point_cells[rows]])
    return indices, np.sqrt(sq_dists)


def _group_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells, np.split(rows[order], starts[1:])))


def _nearest_of_all(
    points: np.ndarray, candidates: np.ndarray, weights: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's nearest candidates using brute-force search."""
    count = min(count, len(candidates))
    indices = np.zeros((len(points), count), dtype=np.int64)
    sq_dists = np.zeros((len(points), count))
    by_axis = np.ascontiguousarray(candidates.T)
    rows_per_block = _BLOCK // (len(candidates) + 1) + 1
    for start in range(0, len(points), rows_per_block):
        block = slice(start, start + rows_per_block)
        block_sq_dists = sum(
            ((points[block, axis, None] - coords) * weights[axis]) ** 2
            for axis, coords in enumerate(by_axis)
        )
        rows = np.arange(len(block_sq_dists))
        for rank in range(count):
            best = block_sq_dists.argmin(axis=1)
            indices[block, rank], sq_dists[block, rank] = (
                best,
                block_sq_dists[rows, best],
            )
            block_sq_dists[rows, best] = np.inf
    return indices, sq_dists
