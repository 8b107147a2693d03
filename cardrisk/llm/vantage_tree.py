"""A vantage-point tree for batched maximum inner product search over one shard of vectors.

The inner product is not a metric, so the tree is built on normalized vectors, and each subtree
stores the range of its norms. The triangle inequality bounds a query's cosine similarity with a
subtree, and the norms convert that into a bound on the score. A vector with a very large norm
therefore affects only the subtrees that contain it.
"""

from dataclasses import dataclass

import numpy as np

from cardrisk.llm.batches import lengths_to_offsets, concat_ranges, to_binary

# Rounding tolerances for inner products (relative to the norms) and distances on the unit sphere.
_PRODUCT_TOLERANCE = 1e-11
_DISTANCE_TOLERANCE = 1e-5


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms without squaring, which would overflow or underflow for extreme values."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


@dataclass
class _Node:
    """A subtree of vectors at distances ``near`` to ``far`` from the parent's vantage point."""

    near: float
    far: float
    rows: np.ndarray
    shortest: float
    longest: float
    vantage: np.ndarray | None = None
    halves: tuple["_Node", ...] = ()

    def ceiling(self, distances: np.ndarray, pruning_factor: float) -> np.ndarray:
        """Return score upper bounds for unit queries at ``distances`` from the vantage point.

        ``pruning_factor`` scales the distance lower bound given by the triangle inequality. It
        decays to 1 as norms diverge, since direction is then a poor predictor of the top scores.
        """
        scale = 1 + (pruning_factor - 1) * (self.shortest / self.longest) ** 2
        min_distances = (
            np.maximum(self.near - distances, distances - self.far)
            - _DISTANCE_TOLERANCE
        )
        cosines = 1 - np.square(np.clip(scale * min_distances, 0, 2)) / 2
        upper_bounds = np.maximum(cosines * self.longest, cosines * self.shortest)
        return upper_bounds + _PRODUCT_TOLERANCE * self.longest


class TopKResults:
    """A batch of queries with the running top-k ids and scores for each.

    Empty slots have a score of negative infinity.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> None:
        self.query_ids, self.queries = query_ids, queries
        self.lengths = _lengths(queries)
        self.ids = np.zeros((len(queries), count), np.int64)
        self.scores = np.full((len(queries), count), -np.inf)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top-k results. Candidates must be sorted by query index."""
        affected, starts, row = np.unique(
            query_indices, return_index=True, return_inverse=True
        )
        count = self.ids.shape[1]
        column = count + np.arange(len(query_indices)) - starts[row]
        padding = ((0, 0), (0, column.max(initial=count) + 1 - count))
        all_ids = np.pad(self.ids[affected], padding)
        all_scores = np.pad(self.scores[affected], padding, constant_values=-np.inf)
        all_ids[row, column], all_scores[row, column] = ids, scores
        order = np.lexsort((all_ids, -all_scores))[:, :count]
        self.ids[affected] = np.take_along_axis(all_ids, order, axis=1)
        self.scores[affected] = np.take_along_axis(all_scores, order, axis=1)


class VantageTree:
    """An index that recursively splits vectors at their median distance from a vantage point.

    Identical vectors are deduplicated into one point with all their ids, so they are scored once.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 128
    ) -> None:
        id_order = np.argsort(ids)
        serialized = to_binary(
            vectors[id_order].ravel(), np.arange(len(ids) + 1) * vectors.shape[1]
        )
        point_indices = serialized.dictionary_encode().indices.to_numpy()
        point_order = id_order[np.argsort(point_indices, kind="stable")]
        self._ids = ids[point_order]
        self._copies = np.bincount(point_indices)
        self._leaf_rows = leaf_rows
        self._firsts = lengths_to_offsets(self._copies)[:-1]
        self._vectors = vectors[point_order[self._firsts]]
        self._lengths = _lengths(self._vectors)
        self._points = self._vectors / self._lengths[:, None]
        self._root = self._grow(0.0, np.inf, np.arange(len(self._points)))
        self.products = 0

    def _grow(self, near: float, far: float, rows: np.ndarray) -> _Node:
        min_norm = self._lengths[rows].min()
        max_norm = self._lengths[rows].max()
        if len(rows) <= self._leaf_rows:
            return _Node(near, far, rows, min_norm, max_norm)
        points = self._points[rows]
        # Pick the point farthest from the centroid: its distances vary most, giving the best split.
        vantage = points[np.argmin(points @ points.mean(axis=0))].copy()
        distances = _chord_distance(points @ vantage)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        children = (
            self._grow(*distances[half[[0, -1]]], rows[half]) for half in halves
        )
        return _Node(near, far, rows, min_norm, max_norm, vantage, tuple(children))

    def search(self, top_k: TopKResults, pruning_factor: float) -> None:
        """Search this tree and update ``top_k``, which may already hold results from other trees.

        A subtree is pruned if its upper bound, adjusted by ``pruning_factor``, is below the k-th
        best score. Each query first descends greedily to one leaf, following the higher bound.
        """
        unit_queries = top_k.queries / top_k.lengths[:, None]
        all_indices = np.arange(len(top_k.queries))
        initial_leaves = np.zeros_like(all_indices)
        stack = [(self._root, all_indices)]
        while stack:
            node, query_indices = stack.pop()
            if not node.halves:
                initial_leaves[query_indices] = node.rows[0]
                self._scan(node, query_indices, top_k)
            elif len(query_indices):
                distances = _chord_distance(unit_queries[query_indices] @ node.vantage)
                inner_mask = np.greater_equal(
                    *(child.ceiling(distances, 1) for child in node.halves)
                )
                stack += zip(
                    node.halves, (query_indices[inner_mask], query_indices[~inner_mask])
                )

        stack = [(self._root, all_indices, np.inf)]
        while stack:
            node, query_indices, bounds = stack.pop()
            query_indices = query_indices[
                bounds * top_k.lengths[query_indices] >= top_k.scores[query_indices, -1]
            ]
            if not node.halves:
                self._scan(
                    node,
                    query_indices[initial_leaves[query_indices] != node.rows[0]],
                    top_k,
                )
            elif len(query_indices):
                distances = _chord_distance(unit_queries[query_indices] @ node.vantage)
                for child in reversed(node.halves):
                    stack.append(
                        (child, query_indices, child.ceiling(distances, pruning_factor))
                    )

    def _scan(self, leaf: _Node, query_indices: np.ndarray, top_k: TopKResults) -> None:
        """Prefilter a leaf with one matrix product, then rescore the remaining candidates.

        Rescoring uses a fixed summation order because the matrix product may round the scores of
        equal vectors differently, which would make tie-breaking inconsistent.
        """
        if not len(query_indices):
            return
        queries = top_k.queries[query_indices]
        vectors = self._vectors[leaf.rows]
        approx_scores = queries @ vectors.T
        count = top_k.ids.shape[1]
        thresholds = top_k.scores[query_indices, -1]
        self.products += approx_scores.size
        if len(vectors) > count and np.isinf(thresholds).any():
            thresholds = np.maximum(
                thresholds, np.partition(approx_scores, -count - 1)[:, -count - 1]
            )
        thresholds = (
            thresholds
            - _PRODUCT_TOLERANCE * leaf.longest * top_k.lengths[query_indices]
        )
        query, row = np.divmod(
            np.flatnonzero(approx_scores >= thresholds[:, None]), len(vectors)
        )
        scores = np.zeros(len(query))
        for query_components, vector_components in zip(queries.T, vectors.T):
            scores += query_components[query] * vector_components[row]

        # Duplicates tie, so only the k smallest ids can rank. Take one extra for a self-match.
        id_counts = np.minimum(self._copies[leaf.rows[row]], count + 1)
        ids = self._ids[concat_ranges(self._firsts[leaf.rows[row]], id_counts)]
        query_indices = np.repeat(query_indices[query], id_counts)
        scores = np.repeat(scores, id_counts)
        not_self = top_k.query_ids[query_indices] != ids
        top_k.offer(query_indices[not_self], ids[not_self], scores[not_self])
