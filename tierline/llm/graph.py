"""A robust-pruned proximity graph over one shard of unit vectors (Subramanya et al. 2019).

Adjacency lists are stored as a matrix with one row of neighbor indices per node, padded with -1.
"""

from collections.abc import Iterator

import numpy as np

from tierline.llm.arrays import top_k_indices

# A node's candidate neighbors are its nearest nodes, its nearest leaders and a few random nodes.
NEAR_CANDIDATES = 16
LEADER_CANDIDATES = 28
FAR_CANDIDATES = 4
MAX_DEGREE = 20

# A node is a *leader* unless it is a near-duplicate of an earlier one. Many near-duplicates would
# saturate every candidate list and beam, so the search skips non-leaders unless they are at least
# moderately similar to the query.
NEAR_DUPLICATE_SIMILARITY = 0.8
MODERATE_SIMILARITY = 0.6

# An edge is pruned if an already selected neighbor is closer to its target by this factor.
ALPHA = 1.2

NUM_MEDOIDS = 16

# The range search also traverses nodes whose similarity is up to this far below the threshold.
SLACK = 0.05

# Number of nodes or queries processed per batch.
BATCH_ROWS = 256


def is_leader(
    points: np.ndarray, threshold: float = NEAR_DUPLICATE_SIMILARITY
) -> np.ndarray:
    """Return a mask of points whose similarity to every earlier point is below ``threshold``."""
    batches = _batch_indices(len(points))
    duplicate_masks = (
        np.tril(points[nodes] @ points.T >= threshold, nodes[0] - 1)
        for nodes in batches
    )
    return ~np.concatenate([mask.any(axis=1) for mask in duplicate_masks])


def build_robust_graph(points: np.ndarray) -> np.ndarray:
    """Build the robust-pruned graph of a shard and return its padded adjacency lists."""
    rng = np.random.default_rng(0)
    leaders = np.flatnonzero(is_leader(points))
    adjacency_batches = []
    for nodes in _batch_indices(len(points)):
        similarities = points[nodes] @ points.T
        candidates = np.hstack(
            [
                top_k_indices(similarities, NEAR_CANDIDATES),
                leaders[top_k_indices(similarities[:, leaders], LEADER_CANDIDATES)],
                rng.integers(len(points), size=(len(nodes), FAR_CANDIDATES)),
            ]
        )
        order = np.argsort(
            -np.take_along_axis(similarities, candidates, 1), axis=1, kind="stable"
        )
        adjacency_batches.append(
            _robust_prune(points, nodes, np.take_along_axis(candidates, order, 1))
        )
    return np.vstack(adjacency_batches)


def _robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Select neighbors nearest first, pruning candidates much closer to one already selected.

    A strict pass (alpha = 1) runs first, so that dense clusters keep edges to outside nodes.
    """
    candidate_vectors = points[candidates]
    dist_to_node = 1 - (candidate_vectors @ points[nodes][:, :, None])[:, :, 0]
    pairwise_dist = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    pairwise_dist[candidates[:, :, None] == candidates[:, None, :]] = -1
    dist_to_selected = np.where(candidates == nodes[:, None], -1, np.inf).astype(
        np.float32
    )
    neighbors = np.full((len(nodes), MAX_DEGREE), -1)
    degrees = np.zeros(len(nodes), int)
    for squared_alpha in (1, ALPHA**2):
        for rank in range(candidates.shape[1]):
            is_eligible = (
                squared_alpha * dist_to_selected[:, rank] > dist_to_node[:, rank]
            )
            rows = np.flatnonzero(is_eligible & (degrees < MAX_DEGREE))
            neighbors[rows, degrees[rows]] = candidates[rows, rank]
            degrees[rows] += 1
            remaining = np.s_[rows, rank:]
            dist_to_selected[remaining] = np.minimum(
                dist_to_selected[remaining], pairwise_dist[rows, rank, rank:]
            )
    return neighbors


class ShardGraph:
    """A graph index for approximate range search over one shard."""

    def __init__(self, points: np.ndarray, adjacency: np.ndarray):
        self._points = points
        self._adjacency = adjacency
        self._leads = is_leader(points)
        self._medoids = np.flatnonzero(self._leads)[_medoids(points[self._leads])]
        edges = np.zeros((len(points), len(points) + 1), bool)
        np.put_along_axis(edges, adjacency, True, axis=1)
        self._either_way = edges[:, :-1] | edges[:, :-1].T

    def range_search(
        self, queries: np.ndarray, seed_nodes: np.ndarray, threshold: float, beam: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the query index and candidate nodes for each query that has candidates.

        A greedy search starts from the medoids and the query's ``seed_nodes``, its own neighbors in
        this shard. It then expands from the nodes in range until no more are found. Candidates may
        fall up to ``SLACK`` below ``threshold``.
        """
        min_similarity = threshold - SLACK
        for batch in _batch_indices(len(queries)):
            entry_points = np.hstack(
                [np.tile(self._medoids, (len(batch), 1)), seed_nodes[batch]]
            )
            nodes, scores = self._greedy(
                queries[batch],
                entry_points,
                beam,
                min(MODERATE_SIMILARITY, min_similarity),
            )
            is_in_range = scores >= min_similarity
            for i in np.flatnonzero(is_in_range.any(axis=1)):
                frontier = np.unique(nodes[i, is_in_range[i]])
                yield batch[i], self._expand(
                    queries[batch[i]], frontier, min_similarity
                )

    def _greedy(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        beam: int,
        non_leader_threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, keeping the top ``beam`` nodes per query and expanding each once."""
        visited = np.zeros((len(queries), len(self._points) + 1), bool)
        visited[:, -1] = True
        nodes = np.full((len(queries), beam), -1)
        scores = np.full((len(queries), beam), -np.inf, np.float32)
        pending_scores = scores.copy()
        active = np.arange(len(queries))
        while len(active):
            new_scores = (self._points[candidates] @ queries[active][:, :, None])[
                :, :, 0
            ]
            is_skipped = ~self._leads[candidates] & (new_scores < non_leader_threshold)
            new_scores[is_skipped | visited[active[:, None], candidates]] = -np.inf
            visited[active[:, None], candidates] = True
            top_indices = top_k_indices(np.hstack([scores[active], new_scores]), beam)
            for state, new_values in (
                (nodes, candidates),
                (scores, new_scores),
                (pending_scores, new_scores),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), top_indices, 1
                )

            active = active[pending_scores[active].max(axis=1) > -np.inf]
            best_pending = pending_scores[active].argmax(axis=1)
            pending_scores[active, best_pending] = -np.inf
            candidates = self._adjacency[nodes[active, best_pending]]
        return nodes, scores

    def _expand(
        self, query: np.ndarray, frontier: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        unvisited = np.ones(len(self._points), bool)
        unvisited[frontier] = False
        hits = [frontier]
        while len(frontier):
            neighbors = np.flatnonzero(
                self._either_way[frontier].any(axis=0) & unvisited
            )
            unvisited[neighbors] = False
            frontier = neighbors[self._points[neighbors] @ query >= min_similarity]
            hits.append(frontier)
        return np.concatenate(hits)


def _medoids(points: np.ndarray) -> np.ndarray:
    """Cluster the points by farthest-first traversal and return each cluster's medoid index."""
    similarities = [points @ points[0]]
    for _ in range(NUM_MEDOIDS - 1):
        similarities.append(points @ points[np.max(similarities, axis=0).argmin()])
    cluster_masks = np.argmax(similarities, axis=0) == np.arange(NUM_MEDOIDS)[:, None]
    centroids = cluster_masks.astype(np.float32) @ points
    return np.unique(
        np.where(cluster_masks, centroids @ points.T, -np.inf).argmax(axis=1)
    )


def _batch_indices(count: int) -> list[np.ndarray]:
    return [
        np.arange(start, min(start + BATCH_ROWS, count))
        for start in range(0, count, BATCH_ROWS)
    ]
