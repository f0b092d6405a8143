"""Cover trees over blocks of integer vectors, and dual-tree maximum inner product search (MIPS).

Based on Beygelzimer, Kakade and Langford (ICML 2006), with the bounds of Curtin and Ram (2014).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flowwarden.llm.words import concat_ranges

# The covering radius shrinks by this factor per level. Distances concentrate in high dimensions,
# so the usual factor of 2 would make every point a child of the root.
BASE = 1.15
LEAF_SIZE = 128

# Approximate number of data points scored against a query node between pruning steps.
_BASE_CASE_POINTS = 2048
_NO_SCORE = np.iinfo(np.int64).min
# Scores that overflow int64 are clamped to this magnitude, preserving their sign.
OVERFLOW = np.iinfo(np.int64).max
# Bounds are doubles, so they are padded by this fraction of the maximum squared norm, well above any rounding error.
BOUND_TOLERANCE = 1e-6


class BoundingBalls(NamedTuple):
    """Bounding balls of point sets, each with a centre, a radius and the maximum norm of its points (`longest`)."""

    centres: np.ndarray
    radii: np.ndarray
    longest: np.ndarray


def score_upper_bounds(
    centre: np.ndarray, radius: float, max_norm: float, balls: BoundingBalls
) -> np.ndarray:
    """Bound the inner product between a query ball and each data ball, using the tighter of two radius-based bounds."""
    margin = radius * np.linalg.norm(balls.centres, axis=1) + balls.radii * (
        np.linalg.norm(centre) + radius
    )
    min_distance = np.maximum(
        np.linalg.norm(balls.centres - centre, axis=1) - radius - balls.radii, 0
    )
    return np.minimum(
        balls.centres @ centre + margin,
        (max_norm**2 + balls.longest**2 - min_distance**2) / 2,
    )


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as flat arrays, with node 0 as the root.

    Node `n` covers the points `starts[n]:starts[n] + sizes[n]`, all within `radii[n]` of the first one. That point is
    the centre of both the node and its first child. The children are the `child_counts[n]` nodes starting at
    `first_children[n]`. `longest[n]` is the maximum norm of a covered point, and `order[p]` is the input index of
    point `p`.
    """

    order: np.ndarray
    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "CoverTree":
        """Build the tree top-down. Requires at least one vector."""
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        norms = np.linalg.norm(points, axis=1)
        ranges, nodes = [(0, len(ids))], []
        for start, size in ranges:
            covered = order[start : start + size]
            offsets = points[covered] - points[covered[0]]
            radius = np.linalg.norm(offsets, axis=1).max()
            max_norm = norms[covered].max()
            first_child = len(ranges)
            if size > leaf_size:
                permutation, child_sizes = _split_node(offsets, radius, leaf_size)
                order[start : start + size] = covered[permutation]
                ranges.extend(
                    zip(start + np.cumsum(child_sizes) - child_sizes, child_sizes)
                )
            nodes.append(
                (start, size, radius, max_norm, first_child, len(ranges) - first_child)
            )
        return cls(order, ids[order], points[order], *map(np.array, zip(*nodes)))

    def opened(self, nodes: np.ndarray, radius_threshold: float) -> np.ndarray:
        """Return `nodes` with each internal node whose radius exceeds `radius_threshold` replaced by its children."""
        expand = (self.child_counts[nodes] > 0) & (self.radii[nodes] > radius_threshold)
        return np.concatenate(
            (
                nodes[~expand],
                concat_ranges(
                    self.first_children[nodes[expand]], self.child_counts[nodes[expand]]
                ),
            )
        )


def _split_node(
    offsets: np.ndarray, radius: float, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split a node, returning a permutation that groups its points by child (centre first) and the child sizes.

    Farthest-first traversal adds centres until every point is within the next covering radius of one, so the centres
    are also separated by more than that radius. If all points are identical, they are chunked into leaves.
    """
    if radius == 0:
        return np.arange(len(offsets)), np.bincount(
            np.arange(len(offsets)) // leaf_size
        )
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    min_sq_dists = sq_norms.copy()
    assignments = np.zeros(len(offsets), np.int64)
    num_children = 1
    min_sq_dists[0] = -np.inf
    while min_sq_dists[centre := min_sq_dists.argmax()] > (radius / BASE) ** 2:
        sq_dists = sq_norms + sq_norms[centre] - 2 * (offsets @ offsets[centre])
        sq_dists[centre] = -np.inf
        assignments[sq_dists < min_sq_dists] = num_children
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        num_children = num_children + 1
    return np.lexsort((min_sq_dists, assignments)), np.bincount(assignments)


def exact_inner_products(
    left: np.ndarray, right: np.ndarray, max_norm_product: float
) -> np.ndarray:
    """Compute exact pairwise inner products of integer rows whose norms multiply to at most `max_norm_product`."""
    if max_norm_product < 2**52:
        return (left @ right.T).astype(np.int64)
    if max_norm_product < 2**62:
        return left.astype(np.int64) @ right.astype(np.int64).T
    may_be_inexact = np.abs(left) @ np.abs(right).T >= 2**52
    products = np.where(may_be_inexact, 0, left @ right.T).astype(np.int64)
    for row, column in zip(*np.nonzero(may_be_inexact)):
        exact = sum(int(x) * int(y) for x, y in zip(left[row], right[column]))
        products[row, column] = max(-OVERFLOW, min(exact, OVERFLOW))
    return products


class DualTreeSearch:
    """Top-`k` inner product search for each query, excluding data points with its own id. Ties go to the smaller id.

    `lower_bounds` holds a known lower bound on each query's k-th best score, in input order. Lower scores are omitted.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        lower_bounds: np.ndarray | None = None,
    ) -> None:
        self.queries, self.data, self.k = queries, data, k
        self.scored_pairs = 0
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)
        # Lower bound on each query's k-th best score.
        self._floors = np.full(len(queries.ids), _NO_SCORE)
        if lower_bounds is not None:
            self._floors[:] = np.floor(
                np.clip(lower_bounds[queries.order], _NO_SCORE, OVERFLOW / 2)
            )
        self._slack = BOUND_TOLERANCE * max(queries.longest[0], data.longest[0]) ** 2
        self._largest_score = queries.longest[0] * data.longest[0]

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return parallel arrays of query ids, data ids and scores."""
        self._descend(0, np.zeros(1, np.int64))
        query_idx, rank = np.nonzero(self._scores > _NO_SCORE)
        return (
            self.queries.ids[query_idx],
            self._ids[query_idx, rank],
            self._scores[query_idx, rank],
        )

    def _descend(self, query_node: int, data_nodes: np.ndarray) -> None:
        """Search the `data_nodes` not pruned by the query node's parent, expanding the side with the larger radius."""
        queries, data = self.queries, self.data
        rows = slice(
            queries.starts[query_node],
            queries.starts[query_node] + queries.sizes[query_node],
        )
        radius_threshold = (
            queries.radii[query_node] if queries.child_counts[query_node] else -1.0
        )
        while True:
            self._raise_floors(rows, data.starts[data_nodes])
            data_nodes = data_nodes[
                self._best_possible(query_node, data_nodes) >= self._floors[rows].min()
            ]
            if len(expanded := data.opened(data_nodes, radius_threshold)) == len(
                data_nodes
            ):
                break
            data_nodes = expanded
        if not queries.child_counts[query_node]:
            self._search_leaves(query_node, rows, data_nodes)
        for child in range(queries.child_counts[query_node]):
            self._descend(queries.first_children[query_node] + child, data_nodes)

    def _best_possible(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        queries, data = self.queries, self.data
        balls = BoundingBalls(
            data.points[data.starts[data_nodes]],
            data.radii[data_nodes],
            data.longest[data_nodes],
        )
        centre = queries.points[queries.starts[query_node]]
        bounds = score_upper_bounds(
            centre, queries.radii[query_node], queries.longest[query_node], balls
        )
        return np.maximum(bounds + self._slack, _NO_SCORE)

    def _score(self, rows: slice, points: np.ndarray) -> np.ndarray:
        scores = exact_inner_products(
            self.queries.points[rows], self.data.points[points], self._largest_score
        )
        self.scored_pairs += scores.size
        return np.where(
            self.queries.ids[rows, None] == self.data.ids[points], _NO_SCORE, scores
        )

    def _raise_floors(self, rows: slice, points: np.ndarray) -> np.ndarray:
        scores = self._score(rows, points)
        if len(points) >= self.k:
            self._floors[rows] = np.maximum(
                self._floors[rows], np.partition(scores, -self.k)[:, -self.k]
            )
        return scores

    def _search_leaves(self, query_node: int, rows: slice, leaves: np.ndarray) -> None:
        """Score leaves by descending upper bound until the rest cannot reach the query node's lowest k-th score."""
        bounds = self._best_possible(query_node, leaves)
        pending = np.argsort(-bounds)
        while len(pending := pending[bounds[pending] >= self._floors[rows].min()]):
            batch_size = 1 + np.searchsorted(
                np.cumsum(self.data.sizes[leaves[pending]]), _BASE_CASE_POINTS
            )
            batch = leaves[pending[:batch_size]]
            pending = pending[batch_size:]
            self._keep_best(
                rows, concat_ranges(self.data.starts[batch], self.data.sizes[batch])
            )

    def _keep_best(self, rows: slice, points: np.ndarray) -> None:
        new_scores = self._raise_floors(rows, points)
        query_idx, point_idx = np.nonzero(new_scores >= self._floors[rows, None])
        scores = np.append(self._scores[rows], new_scores[query_idx, point_idx])
        ids = np.append(self._ids[rows], self.data.ids[points[point_idx]])
        query_rows = np.append(np.repeat(np.arange(len(new_scores)), self.k), query_idx)
        ranked = np.lexsort((ids, ~scores, query_rows))
        top_k = ranked[
            np.searchsorted(query_rows[ranked], np.arange(len(new_scores)))[:, None]
            + np.arange(self.k)
        ]
        self._scores[rows], self._ids[rows] = scores[top_k], ids[top_k]
        self._floors[rows] = np.maximum(self._floors[rows], self._scores[rows, -1])
