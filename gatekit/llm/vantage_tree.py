"""A vantage-point tree (Yianilos, 1993) for batched cosine similarity search.

The metric is Euclidean distance between unit vectors. It ranks neighbours in the same order as
cosine distance but also satisfies the triangle inequality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 64
NO_ID = np.iinfo(np.int64).max

# Upper bound on the floating-point error in a distance or cosine similarity.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VantageTree:
    """Array-backed tree in which each node is a row range and its two halves are its children.

    A node's ``vantage`` (a row index) and ``radius`` are stored at the first row of its outer half.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
        """Build a tree by splitting each node at the median distance from an outlying vector."""
        unit_vectors = _normalize(vectors)
        order = np.argsort(ids, kind="stable")
        vantage = np.zeros(len(ids), np.int64)
        radius = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start <= LEAF_ROWS:
                continue
            middle = (start + end) // 2
            node_vectors = unit_vectors[order[start:end]]
            vantage[middle] = order[start + np.argmin(node_vectors @ node_vectors[0])]
            distances = _cosine_to_distance(
                node_vectors @ unit_vectors[vantage[middle]]
            )
            distance_order = np.argsort(distances, kind="stable")
            radius[middle] = distances[distance_order[middle - start]]
            order[start:end] = order[start:end][distance_order]
            stack += [(start, middle), (middle, end)]
        return cls(ids[order], vectors[order], np.argsort(order)[vantage], radius)


class Search:
    """Batched ``k``-nearest-neighbour search that excludes rows with the query's own id.

    A subtree is pruned if its triangle-inequality lower bound exceeds the current ``k``-th distance
    divided by ``relaxation``. ``ids`` and ``scores`` hold the results, sorted by distance and then
    id, and padded with scores of negative infinity. ``compared`` counts the query-row pairs scanned.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self.ids = np.full((len(ids), k), NO_ID)
        self.scores = np.full((len(ids), k), -np.inf)
        self.compared = 0
        self._tree, self._relaxation = tree, relaxation
        self._query_ids = ids
        self._queries = _rescale(vectors)
        self._rows = _rescale(tree.vectors)
        self._query_units = _normalize(vectors)
        self._row_units = _normalize(tree.vectors)
        self._home = np.zeros(len(ids), np.int64)
        # Scan each query's own leaf first to get an initial pruning bound for the full traversal.
        self._descend(0, len(tree.ids), np.arange(len(ids)))
        self._sweep(0, len(tree.ids), np.arange(len(ids)))

    def _beyond_radius(self, middle: int, queries: np.ndarray) -> np.ndarray:
        vantage = self._row_units[self._tree.vantage[middle]]
        return (
            _cosine_to_distance(self._query_units[queries] @ vantage)
            - self._tree.radius[middle]
        )

    def _descend(self, start: int, end: int, queries: np.ndarray) -> None:
        if end - start <= LEAF_ROWS:
            self._home[queries] = start
            self._scan(slice(start, end), queries)
        elif len(queries):
            middle = (start + end) // 2
            within_radius = self._beyond_radius(middle, queries) < 0
            self._descend(start, middle, queries[within_radius])
            self._descend(middle, end, queries[~within_radius])

    def _sweep(self, start: int, end: int, queries: np.ndarray) -> None:
        if end - start <= LEAF_ROWS:
            self._scan(slice(start, end), queries[self._home[queries] != start])
        elif len(queries):
            middle = (start + end) // 2
            margin = self._beyond_radius(middle, queries)
            for child, lower_bound in (
                ((start, middle), margin),
                ((middle, end), -margin),
            ):
                search_radius = (
                    _cosine_to_distance(self.scores[queries, -1]) / self._relaxation
                    + _TOLERANCE
                )
                self._sweep(*child, queries[lower_bound <= search_radius])

    def _scan(self, leaf: slice, queries: np.ndarray) -> None:
        approx_scores = self._query_units[queries] @ self._row_units[leaf].T
        self.compared += approx_scores.size
        queries = queries[
            approx_scores.max(axis=1) + _TOLERANCE >= self.scores[queries, -1]
        ]
        if not len(queries):
            return
        scores = _cosine_similarities(self._queries[queries], self._rows[leaf])
        ids = np.broadcast_to(self._tree.ids[leaf], scores.shape)
        scores[ids == self._query_ids[queries, None]] = -np.inf
        ids = np.hstack([self.ids[queries], ids])
        scores = np.hstack([self.scores[queries], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[queries] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[queries] = np.take_along_axis(scores, top_k, axis=1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two to avoid overflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("id,id->i", vectors, vectors))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / _lengths(scaled)[:, None]


def _cosine_similarities(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities.

    Unlike a matrix product, this rounds every pair the same way, so equal vectors tie exactly.
    """
    return np.einsum("qd,rd->qr", queries, candidates) / np.outer(
        _lengths(queries), _lengths(candidates)
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
