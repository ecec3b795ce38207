"""Nearest neighbour search for one block of queries against one shard of vectors.

A Gaussian projection is 2-stable: for any two points, their squared distance in m projected
dimensions, divided by their true squared distance, is chi-square with m degrees of freedom. Once
that ratio, for the next projected neighbour and the current k-th best, exceeds a high quantile,
a closer point is unlikely to remain and the search stops early (Sun et al., "SRS", 2014).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linkloom.llm.kd_tree import Boxes, build_kd_tree

_LEAF_SIZE = 64

# Queries are batched so that each step scores about this many vector components.
_COMPONENTS_PER_STEP = 1 << 20

# Rounding tolerance that keeps all duplicates of the k-th best vector within the search radius.
_EPSILON = 1e-12


def chi_square_quantile(dof: int, confidence: float) -> float:
    """Return the chi-square quantile at `confidence`. The degrees of freedom `dof` must be even."""

    def tail_probability(x: float) -> float:
        log_terms = (
            i * math.log(x / 2) - x / 2 - math.lgamma(i + 1) for i in range(dof // 2)
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if tail_probability(middle) > 1 - confidence
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class Points:
    """Vectors with their ids, their L2 norms and the projections of their unit vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    projected: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> "Points":
        return Points(
            self.ids[rows], self.vectors[rows], self.norms[rows], self.projected[rows]
        )


@dataclass(frozen=True)
class Projection:
    """A Gaussian random projection matrix and the chi-square quantile for early termination."""

    matrix: np.ndarray
    quantile: float

    def points(self, rows: pa.RecordBatch) -> Points:
        """Project the `vector` of each row, which must be finite and non-zero."""
        vectors = (
            rows["vector"].flatten().to_numpy().reshape(len(rows), len(self.matrix))
        )
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt(_row_dots(vectors, vectors))
        return Points(
            rows["id"].to_numpy(),
            vectors,
            norms,
            vectors @ self.matrix / norms[:, None],
        )

    def reach(self, cosine: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space for a cosine similarity threshold."""
        return self.quantile * (2 - 2 * cosine + _EPSILON)


class ShardIndex:
    """A kd-tree over the projections of a shard's points."""

    def __init__(self, points: Points, projection: Projection):
        self._points = points[np.argsort(points.ids)]
        self._projection = projection
        _, leaves = build_kd_tree(self._points.projected, _LEAF_SIZE)
        max_leaf_size = max(map(len, leaves))
        self._rows = np.array([np.resize(rows, max_leaf_size) for rows in leaves])
        self._is_filled = np.arange(max_leaf_size) < np.array(
            [[len(rows)] for rows in leaves]
        )
        self._projected = self._points.projected[self._rows]
        self._boxes = Boxes(self._projected.min(axis=1), self._projected.max(axis=1))

    def search(self, queries: Points, min_scores: np.ndarray, k: int) -> pa.Table:
        """Return the top `k` matches per query.

        `min_scores` holds, per query, a cosine similarity that `k` points elsewhere already meet.
        """
        batch_size = max(
            _COMPONENTS_PER_STEP // (_LEAF_SIZE * queries.vectors.shape[1]), 1
        )
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(min_scores), batch_size)
        )
        return pa.concat_tables(
            self._search(queries[batch], min_scores[batch], k) for batch in batches
        )

    def _search(self, queries: Points, min_scores: np.ndarray, k: int) -> pa.Table:
        sq_distances = self._boxes.squared_distances(queries.projected)
        best_scores = np.full((len(sq_distances), k), -np.inf)
        best_ids = np.zeros((len(sq_distances), k), np.int64)
        # In each step, every active query scans its nearest unvisited leaf.
        for leaves in np.argsort(sq_distances, axis=1, kind="stable").T:
            thresholds = np.maximum(min_scores, best_scores[:, -1])
            sq_radii = self._projection.reach(thresholds)
            active = np.flatnonzero(
                sq_distances[np.arange(len(sq_distances)), leaves] <= sq_radii
            )
            if not len(active):
                break
            scores, ids = self._verify(
                queries[active], leaves[active], sq_radii[active]
            )
            meets_threshold = scores.max(axis=1) >= thresholds[active]
            active = active[meets_threshold]
            scores = np.hstack([best_scores[active], scores[meets_threshold]])
            ids = np.hstack([best_ids[active], ids[meets_threshold]])
            order = np.lexsort((ids, -scores))[:, :k]
            best_scores[active] = np.take_along_axis(scores, order, axis=1)
            best_ids[active] = np.take_along_axis(ids, order, axis=1)
        is_match = np.isfinite(best_scores)
        query_ids = queries.ids[np.nonzero(is_match)[0]]
        columns = {
            "query_id": query_ids,
            "vec_id": best_ids[is_match],
            "score": best_scores[is_match],
        }
        return pa.table(columns)

    def _verify(
        self, queries: Points, leaves: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cosine scores and ids for one leaf per query. Points outside the radius get -inf."""
        points, rows = self._points, self._rows[leaves]
        deltas = self._projected[leaves] - queries.projected[:, None]
        ids = points.ids[rows]
        in_radius = self._is_filled[leaves] & (
            _row_dots(deltas, deltas) <= sq_radii[:, None]
        )
        query_rows, slots = np.nonzero(in_radius & (ids != queries.ids[:, None]))
        candidate_rows = rows[query_rows, slots]
        scores = np.full(rows.shape, -np.inf)
        dots = _row_dots(queries.vectors[query_rows], points.vectors[candidate_rows])
        scores[query_rows, slots] = dots / (
            queries.norms[query_rows] * points.norms[candidate_rows]
        )
        return scores, ids


def _row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products.

    Unlike a matrix product, rounding does not depend on row position, so equal vectors tie exactly.
    """
    return np.einsum("...i,...i->...", left, right)
