"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search.

The inner product is not a metric, so vectors are scaled by the maximum norm and projected onto the
unit sphere using an extra coordinate, which is 0 for queries. In that space, distance to a query
decreases as the inner product increases, and the triangle inequality holds.
"""

from dataclasses import dataclass

import numpy as np

NO_ENTRY = -1

# Widen bounds by this tolerance so that rounding errors never prune a match or a tie.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SearchResults:
    """The top-k `rows` and `scores` per query; `computed` counts the inner products evaluated."""

    rows: np.ndarray
    scores: np.ndarray
    computed: int


@dataclass(frozen=True)
class MTree:
    """An M-tree stored as arrays indexed by page and slot. Page 0 is the root.

    Each entry holds a row index into `vectors` and the distance to its parent entry. Entries in
    internal pages also hold a child page and the covering radius of that subtree.
    """

    vectors: np.ndarray
    rows: np.ndarray
    children: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load a balanced tree from the top down."""
        points = _project_to_sphere(vectors)
        pages = []
        queue = [
            (np.arange(len(points)), None, _count_inner_levels(len(points), page_size))
        ]
        for members, parent, level in queue:
            page = np.tile([NO_ENTRY, NO_ENTRY, 0.0, 0.0], (page_size, 1))
            if level:
                n_clusters = -(-len(members) // page_size**level)
                for slot, cluster in enumerate(
                    _split_into_clusters(points, members, n_clusters)
                ):
                    centre = cluster[
                        _distances(
                            points[cluster], points[cluster].mean(axis=0)
                        ).argmin()
                    ]
                    radius = _distances(points[cluster], points[centre]).max()
                    page[slot, :3] = centre, len(queue), radius
                    queue.append((cluster, centre, level - 1))
            else:
                page[: len(members), 0] = members
            if parent is not None:
                page[:, 3] = _distances(points[page[:, 0].astype(int)], points[parent])
            pages.append(page)
        rows, children, radii, parent_distances = np.moveaxis(np.array(pages), 2, 0)
        return cls(
            vectors, rows.astype(int), children.astype(int), radii, parent_distances
        )

    def search(
        self, queries: np.ndarray, k: int, excluded_ranges: np.ndarray
    ) -> SearchResults:
        """Return the top `k` rows per query, padded with `NO_ENTRY`. Ties go to the earlier row.

        `excluded_ranges` holds a half-open range of rows to exclude for each query. Each query has
        its own priority queue and, on every iteration, visits the page with the smallest lower
        bound on distance.
        """
        scale = np.linalg.norm(queries, axis=1) * _max_norm(self.vectors)
        scale[scale == 0] = 1

        def score_to_distance(query: np.ndarray, score: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(2 - 2 * score / scale[query], 0))

        best_rows = np.full((len(queries), k), NO_ENTRY)
        best_scores = np.full((len(queries), k), -np.inf)
        queue = np.full((len(queries), len(self.rows)), np.inf)
        queue[:, 0] = 0
        dist_to_parent = np.zeros_like(queue)
        active, n_computed = np.arange(len(queries)), 0
        while len(active):
            page = queue[active].argmin(axis=1)
            search_radius = (
                score_to_distance(active, best_scores[active, -1]) + _TOLERANCE
            )
            in_range = queue[active, page] < search_radius
            active = active[in_range]
            page = page[in_range]
            search_radius = search_radius[in_range]
            queue[active, page] = np.inf

            lower_bound = np.abs(
                dist_to_parent[active, page, None] - self.parent_distances[page]
            )
            is_candidate = (lower_bound - self.radii[page] < search_radius[:, None]) & (
                self.rows[page] != NO_ENTRY
            )
            active_index, slot = np.nonzero(is_candidate)
            query, entry = active[active_index], (page[active_index], slot)
            row = self.rows[entry]
            child = self.children[entry]
            score = np.einsum("ij,ij->i", queries[query], self.vectors[row])
            n_computed += len(score)

            is_internal = child != NO_ENTRY
            child_index = query[is_internal], child[is_internal]
            dist_to_parent[child_index] = score_to_distance(
                query[is_internal], score[is_internal]
            )
            queue[child_index] = (
                dist_to_parent[child_index] - self.radii[entry][is_internal]
            )

            is_allowed = (row < excluded_ranges[query, 0]) | (
                row >= excluded_ranges[query, 1]
            )
            is_hit = ~is_internal & is_allowed & (score >= best_scores[query, -1])
            _merge_top_k(
                best_rows, best_scores, query[is_hit], row[is_hit], score[is_hit]
            )
        return SearchResults(best_rows, best_scores, n_computed)


def _merge_top_k(
    best_rows: np.ndarray,
    best_scores: np.ndarray,
    query: np.ndarray,
    row: np.ndarray,
    score: np.ndarray,
) -> None:
    """Merge new hits into each query's top-k results in place."""
    updated_queries = np.unique(query)
    k = best_rows.shape[1]
    query = np.concatenate([np.repeat(updated_queries, k), query])
    row = np.concatenate([best_rows[updated_queries].ravel(), row])
    score = np.concatenate([best_scores[updated_queries].ravel(), score])
    sort_order = np.lexsort((row, -score, query))
    top_k = sort_order[
        np.searchsorted(query[sort_order], updated_queries)[:, None] + np.arange(k)
    ]
    best_rows[updated_queries], best_scores[updated_queries] = row[top_k], score[top_k]


def _max_norm(vectors: np.ndarray) -> float:
    return np.linalg.norm(vectors, axis=1).max() or 1.0


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / _max_norm(vectors)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def _count_inner_levels(count: int, page_size: int) -> int:
    """Return the number of internal levels needed to hold `count` entries."""
    levels = 0
    while page_size ** (levels + 1) < count:
        levels += 1
    return levels


def _split_into_clusters(
    points: np.ndarray, members: np.ndarray, n_clusters: int
) -> list[np.ndarray]:
    """Split `members` into balanced clusters by recursive bisection between two distant pivots."""
    if n_clusters == 1:
        return [members]
    member_points = points[members]
    left_distances = _distances(
        member_points,
        member_points[_distances(member_points, member_points[0]).argmax()],
    )
    right_distances = _distances(member_points, member_points[left_distances.argmax()])
    sorted_members = members[
        np.argsort(left_distances - right_distances, kind="stable")
    ]
    n_left = n_clusters // 2
    split = len(members) * n_left // n_clusters
    return _split_into_clusters(
        points, sorted_members[:split], n_left
    ) + _split_into_clusters(points, sorted_members[split:], n_clusters - n_left)
