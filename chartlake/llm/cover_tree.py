"""Cover trees and dual-tree maximum inner product search.

See Beygelzimer, Kakade and Langford, ICML 2006, and Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The covering radius shrinks by at least this factor at each level.
BASE = 1.3

# Each leaf is scored with one matrix product. Children with fewer than MIN_CHILD_POINTS points are merged into leaves.
LEAF_POINTS = 128
MIN_CHILD_POINTS = 16

# Maximum number of candidate centres whose distances to all uncovered points are computed in one matrix product.
MAX_CANDIDATE_CENTRES = 32

NO_SCORE = -(2**63) + 1


@dataclass(frozen=True)
class Ball:
    """One or more bounding balls. ``length`` is the norm of ``centre``, and ``longest`` bounds the point norms."""

    centre: np.ndarray
    length: float | np.ndarray
    radius: float | np.ndarray
    longest: float | np.ndarray


@dataclass(frozen=True)
class Node(Ball):
    """A tree node: the bounding ball of ``points``, a slice of the vectors in tree order."""

    points: slice
    children: list[Node]


def select_farthest_first_centres(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Select up to ``max_centres`` points by farthest-first traversal (Gonzalez, 1985).

    Like a level of a cover tree, the centres cover all points within some radius and are at least that far apart.
    """
    selected = [0]
    distances = np.linalg.norm(points - points[0], axis=1)
    while len(selected) < max_centres and distances.any():
        selected.append(int(distances.argmax()))
        distances = np.minimum(
            distances, np.linalg.norm(points - points[selected[-1]], axis=1)
        )
    return points[selected]


class CoverTree:
    """A cover tree over integer ``vectors`` and ``ids``, permuted by ``order`` so each node's points are contiguous."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._points = vectors.astype(float)
        self._squares = np.einsum("ij,ij->i", self._points, self._points)
        self.order: list[int] = []
        self.root = self._grow(0, np.arange(len(ids)))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _grow(self, centre: int, members: np.ndarray) -> Node:
        points = self._points[members]
        sq_norms = self._squares[members]
        start = len(self.order)
        radius = float(np.linalg.norm(points - self._points[centre], axis=1).max())
        children = []
        if len(members) <= LEAF_POINTS:
            self.order.extend(members.tolist())
        else:
            children = [
                self._grow(*child)
                for child in self._cover(centre, members, radius / BASE)
            ]
        ball_params = (
            math.sqrt(self._squares[centre]),
            radius,
            math.sqrt(sq_norms.max()),
        )
        return Node(
            self._points[centre], *ball_params, slice(start, len(self.order)), children
        )

    def _cover(
        self, centre: int, members: np.ndarray, radius: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield balls covering ``members``, starting at the parent's centre. Centres are more than ``radius`` apart."""
        remaining = members[np.argsort(members != centre, kind="stable")]
        small_balls = []
        while len(remaining) and radius > 0:
            points = self._points[remaining] - self._points[centre]
            half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
            in_radius = (
                points[:MAX_CANDIDATE_CENTRES] @ points.T - half_sq_norms
                >= half_sq_norms[:MAX_CANDIDATE_CENTRES, None] - radius**2 / 2
            )
            uncovered = np.ones(len(remaining), bool)
            for index, in_ball in enumerate(in_radius):
                if uncovered[index]:
                    ball = remaining[uncovered & in_ball]
                    uncovered &= ~in_ball
                    if len(ball) < MIN_CHILD_POINTS:
                        small_balls.append(ball)
                    else:
                        yield remaining[index], ball
            remaining = remaining[uncovered]
        unassigned = np.concatenate([*small_balls, remaining])
        for start in range(0, len(unassigned), LEAF_POINTS):
            yield unassigned[start], unassigned[start : start + LEAF_POINTS]


def score_bound(queries: Ball, data: Ball) -> float | np.ndarray:
    """Return an upper bound on the inner product between points of two balls, allowing for rounding error.

    A column of query balls and a row of data balls broadcast to a matrix of bounds.
    """
    product = queries.centre @ data.centre.T
    centre_sq_norms = queries.length**2 + data.length**2
    radius_bound = (
        product
        + queries.radius * data.length
        + data.radius * queries.length
        + queries.radius * data.radius
    )
    min_distance = np.maximum(
        np.sqrt(np.maximum(centre_sq_norms - 2 * product, 0))
        - queries.radius
        - data.radius,
        0,
    )
    max_sq_norms = queries.longest**2 + data.longest**2
    norm_bound = np.minimum(
        (max_sq_norms - min_distance**2) / 2, queries.longest * data.longest
    )
    return np.minimum(radius_bound, norm_bound) + 1e-9 * (
        max_sq_norms + centre_sq_norms
    )


class DualTreeSearch:
    """Tracks the top ``k`` ``scores`` and their ``ids`` per query, in query tree order. Ties go to the smaller id.

    ``floors`` gives the minimum accepted score for each query, in the queries' original input order.
    """

    def __init__(
        self,
        queries: CoverTree,
        k: int,
        skip_own_id: bool,
        floors: np.ndarray | None = None,
    ):
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        self.floors = (
            np.full(len(queries.ids), NO_SCORE)
            if floors is None
            else floors[queries.order]
        )
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored_pairs = 0

    def add(self, data: CoverTree) -> None:
        """Traverse both trees, best pairs first, pruning pairs whose bound is below the queries' lowest kth score."""
        # Doubles are faster, and exact as long as no partial sum can exceed 2 ** 53.
        dtype = (
            float if self.queries.root.longest * data.root.longest < 2**52 else np.int64
        )
        query_vectors = self.queries.vectors.astype(dtype)
        data_vectors = data.vectors.astype(dtype)
        stack = [(math.inf, self.queries.root, data.root)]
        while stack:
            bound, query_node, data_node = stack.pop()
            if bound < self.floors[query_node.points].min():
                continue
            if not query_node.children and not data_node.children:
                scores = (
                    query_vectors[query_node.points] @ data_vectors[data_node.points].T
                ).astype(np.int64)
                self._keep_best(query_node.points, data.ids[data_node.points], scores)
                continue
            if query_node.children and (
                not data_node.children or query_node.radius > data_node.radius
            ):
                pairs = [(child, data_node) for child in query_node.children]
            else:
                pairs = [(query_node, child) for child in data_node.children]
            stack += sorted(
                ((score_bound(*pair), *pair) for pair in pairs),
                key=lambda entry: entry[0],
            )

    def _keep_best(
        self, query_slice: slice, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.scored_pairs += scores.size
        is_candidate = scores >= self.floors[query_slice, None]
        if self.skip_own_id:
            is_candidate &= self.queries.ids[query_slice, None] != ids
        rows, columns = np.nonzero(is_candidate)
        if len(rows):
            queries = np.arange(len(scores))
            all_scores = np.append(self.scores[query_slice], scores[rows, columns])
            all_ids = np.append(self.ids[query_slice], ids[columns])
            all_rows = np.append(queries.repeat(self.k), rows)
            order = np.lexsort((all_ids, -all_scores, all_rows))
            top_k = order[
                np.searchsorted(all_rows[order], queries)[:, None] + np.arange(self.k)
            ]
            self.scores[query_slice], self.ids[query_slice] = (
                all_scores[top_k],
                all_ids[top_k],
            )
            self.floors[query_slice] = np.maximum(
                self.floors[query_slice], self.scores[query_slice, -1]
            )
