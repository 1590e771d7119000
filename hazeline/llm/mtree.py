"""M-tree index (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of vectors.

The inner product is not a metric, so each vector is augmented with one coordinate that gives all vectors the same
norm. A smaller Euclidean distance to a query is then equivalent to a larger inner product (Bachrach et al., 2014).
"""

import heapq
from dataclasses import dataclass
from math import ceil

import numpy as np

# Relative tolerance on pruning bounds, so that rounding errors in squared distances never prune a tie.
_TOLERANCE = 1e-6
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Page:
    """The entries of one tree node. Leaf entries are the indexed vectors, with radius 0 and child -1.

    ``points`` are the augmented vectors, ``parent_distances`` their distances to the parent routing entry, and
    ``radii`` the covering radii of their subtrees.
    """

    ids: np.ndarray
    points: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def _split_members(
    points: np.ndarray, members: np.ndarray, n_groups: int
) -> list[np.ndarray]:
    """Split members into balanced groups along the axis between two distant points. Duplicates also split evenly."""
    if n_groups == 1:
        return [members]
    subset = points[members]
    pivot = subset[_distances(subset, subset[0]).argmax()]
    ordered = members[
        np.argsort(
            subset @ (subset[_distances(subset, pivot).argmax()] - pivot), kind="stable"
        )
    ]
    split = len(members) * (n_groups // 2) // n_groups
    return _split_members(points, ordered[:split], n_groups // 2) + _split_members(
        points, ordered[split:], n_groups - n_groups // 2
    )


def build(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Bulk-load one or more vectors into pages of at most ``page_size`` entries. The root is the last page."""
    squared_norms = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []

    def build_subtree(members: np.ndarray, parent: np.ndarray) -> int:
        if len(members) <= page_size:
            entries = members
            radii = np.zeros(len(members))
            children = np.full(len(members), -1)
        else:
            groups = _split_members(
                points, members, min(page_size, ceil(len(members) / page_size))
            )
            entries = [
                group[_distances(points[group], points[group].mean(axis=0)).argmin()]
                for group in groups
            ]
            clusters = list(zip(groups, points[entries], strict=True))
            radii = np.array(
                [_distances(points[group], centre).max() for group, centre in clusters]
            )
            children = np.array(
                [build_subtree(group, centre) for group, centre in clusters]
            )
        pages.append(
            Page(
                ids[entries],
                points[entries],
                _distances(points[entries], parent),
                radii,
                children,
            )
        )
        return len(pages) - 1

    build_subtree(np.argsort(ids, kind="stable"), np.zeros(points.shape[1]))
    return pages


class BestFirstSearch:
    """Best-first search of one tree for a batch of queries. Page visits are shared; pruning is per query.

    ``ids`` and ``scores`` hold each query's top ``k`` by descending score, then ascending id. Unfilled slots score
    ``-inf``. ``products`` counts the inner products computed. Each query's entry in ``query_ids`` is excluded from
    its results.
    """

    def __init__(
        self,
        pages: list[Page],
        queries: np.ndarray,
        k: int,
        query_ids: np.ndarray | None = None,
    ):
        self.ids = np.full((len(queries), k), _NO_ID)
        self.scores = np.full((len(queries), k), -np.inf)
        self.products = 0
        self._queries, self._own_ids = queries, query_ids
        norms = np.linalg.norm(queries, axis=1)
        self._squares = norms**2 + (pages[-1].points[0] ** 2).sum()
        self._reach = np.full(len(queries), np.inf)
        # Heap items: (priority, page index, query indices, query distances to the parent entry, covering radius).
        heap = [(0.0, len(pages) - 1, np.arange(len(queries)), norms, np.inf)]
        while heap:
            _, page_idx, query_idx, parent_dists, radius = heapq.heappop(heap)
            in_range = parent_dists - radius <= self._reach[query_idx]
            for visit in self._visit(
                pages[page_idx], query_idx[in_range], parent_dists[in_range]
            ):
                heapq.heappush(heap, visit)

    def _distance(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_idx, None] - 2 * scores, 0))

    def _visit(
        self, page: Page, query_idx: np.ndarray, parent_dists: np.ndarray
    ) -> list[tuple]:
        """Update the top-k results from a leaf, or return the child visits to enqueue for an internal node.

        Precomputed distances first prune queries with no candidate entries and entries that no query needs.
        """
        is_candidate = (
            np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
            <= self._reach[query_idx, None]
        )
        query_idx = query_idx[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        scores = self._queries[query_idx] @ page.points[entries, :-1].T
        self.products += scores.size
        if page.children[0] < 0:
            self._take(query_idx, page.ids[entries], scores)
            return []
        visits = []
        for entry, distances in zip(
            entries, self._distance(query_idx, scores).T, strict=True
        ):
            radius = page.radii[entry]
            in_range = distances - radius <= self._reach[query_idx]
            if in_range.any():
                lower_bound = distances[in_range].min() - radius
                visits.append(
                    (
                        lower_bound,
                        page.children[entry],
                        query_idx[in_range],
                        distances[in_range],
                        radius,
                    )
                )
        return visits

    def _take(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if self._own_ids is not None:
            scores[self._own_ids[query_idx, None] == ids] = -np.inf
        can_improve = (scores >= self.scores[query_idx, -1:]).any(axis=1)
        query_idx = query_idx[can_improve]
        scores = np.hstack([self.scores[query_idx], scores[can_improve]])
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, (len(query_idx), len(ids)))]
        )
        k = self.ids.shape[1]
        # Sort only the candidates at or above each query's k-th best score.
        rows, cols = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
        scores, ids = scores[rows, cols], ids[rows, cols]
        top_k = np.lexsort((ids, -scores, rows))[
            np.searchsorted(rows, np.arange(len(query_idx)))[:, None] + np.arange(k)
        ]
        self.scores[query_idx], self.ids[query_idx] = scores[top_k], ids[top_k]
        tolerance = _TOLERANCE * np.sqrt(self._squares[query_idx])
        self._reach[query_idx] = (
            self._distance(query_idx, self.scores[query_idx, -1:])[:, 0] + tolerance
        )
