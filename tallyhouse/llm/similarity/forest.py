"""Random-projection forest for maximum inner product search (MIPS).

Points are augmented with one coordinate that gives them all the same norm, and queries are padded with
a zero. This reduces MIPS to nearest-neighbour search (Bachrach et al., 2014). Each tree recursively
splits its points at the median of a random projection (Dasgupta and Freund, 2008).
Trees are complete and use heap indexing: node ``n`` has children ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.similarity.vectors import normalise_rows


@dataclass(frozen=True)
class Forest:
    """Fitted trees, with a unit direction and split threshold per internal node and a sample count per leaf."""

    directions: np.ndarray
    cuts: np.ndarray
    sample_sizes: np.ndarray
    longest: float

    @property
    def dimension(self) -> int:
        return self.directions.shape[2] - 1

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id in each tree. Leaf ids are unique across the forest."""
        lifted, (n_trees, n_leaves) = (
            _lift_to_unit_sphere(points, self.longest),
            self.cuts.shape,
        )
        nodes = np.ones((n_trees, len(points)), int)
        for tree, current in enumerate(nodes):
            for _ in range(n_leaves.bit_length() - 1):
                current[:] = 2 * current + (
                    (lifted * self.directions[tree, current]).sum(axis=1)
                    > self.cuts[tree, current]
                )
        return nodes.T + (np.arange(n_trees) - 1) * n_leaves

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue shared by all trees.

        A node's priority is the sum of squared distances to the split hyperplanes separating it from the query.
        """
        n_trees, n_leaves = self.cuts.shape
        margins = (
            self.directions[:, :, :-1] @ normalise_rows(query[None])[0] - self.cuts
        )
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node

    def leaves_to_search(
        self, query: np.ndarray, count: int, min_points: int
    ) -> list[int]:
        """Return the best ``count`` leaves, plus any more needed to guarantee at least ``min_points`` points."""
        n_trees, n_leaves = self.cuts.shape
        selected_leaves = []
        points_per_tree = [0] * n_trees
        has_min_points = False
        for leaf in self.best_first(query):
            selected_leaves.append(leaf)
            if not has_min_points:
                points_per_tree[leaf // n_leaves] += self.sample_sizes[leaf]
                has_min_points = points_per_tree[leaf // n_leaves] >= min_points
            if has_min_points and len(selected_leaves) >= count:
                break
        return selected_leaves


def fit_forest(
    sample: np.ndarray, max_norm: float, trees: int, depth: int, seed: int
) -> Forest:
    """Fit a forest on a sample of points. ``max_norm`` must bound the norm of every point in the full table.

    Each node projects onto the line through two of its points, so the splits adapt to the data distribution.
    A small amount of noise breaks ties between sparse points.
    """
    rng = np.random.default_rng(seed)
    points = _lift_to_unit_sphere(sample, max_norm)
    n_leaves = 1 << depth
    directions = rng.normal(size=(trees, n_leaves, points.shape[1]))
    thresholds = np.zeros((trees, n_leaves))
    for tree in range(trees):
        points_by_node = {1: points}
        for node in range(1, n_leaves):
            node_points = points_by_node.pop(node)
            direction = directions[tree, node]
            if len(node_points) > 1:
                first, second = node_points[
                    rng.choice(len(node_points), 2, replace=False)
                ]
                direction[:] = first - second + direction * 1e-9
            direction /= np.linalg.norm(direction)
            projections = node_points @ direction
            thresholds[tree, node] = np.median(projections) if len(node_points) else 0
            is_above = projections > thresholds[tree, node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
    sample_leaves = Forest(directions, thresholds, np.zeros(0), max_norm).leaves_of(
        sample
    )
    return Forest(
        directions,
        thresholds,
        np.bincount(sample_leaves.ravel(), minlength=thresholds.size),
        max_norm,
    )


def _lift_to_unit_sphere(points: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = points / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )
