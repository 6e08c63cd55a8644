"""A forest of random-projection trees over one shard of vectors."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

from tariffloom.llm.vectors import top_k_indices

_PROBES = 64


@dataclass(frozen=True)
class Forest:
    """Balanced trees in a shared binary heap layout: the roots are nodes ``trees`` to
    ``2 * trees - 1``, and node ``n`` has children ``2 * n`` and ``2 * n + 1``.

    An internal node routes a vector to its right child if the projection onto its row of
    ``normals`` exceeds its threshold. ``leaves`` holds each leaf's row indices, and ``effort`` is
    the number of leaves to visit per search.
    """

    ids: np.ndarray
    vectors: np.ndarray
    trees: int
    normals: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    effort: int = 1

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows in the highest-priority leaves."""
        ranked_leaves = self._leaves_by_promise(query)
        seen = np.zeros(len(self.ids), bool)
        seen[self.leaves[list(islice(ranked_leaves, int(self.effort)))]] = True
        while np.count_nonzero(seen) < min(k + 1, len(seen)):
            seen[self.leaves[next(ranked_leaves)]] = True
        rows = np.flatnonzero(seen & (self.ids != query_id))
        # Unlike a matrix product, einsum scores equal vectors identically at any row position.
        scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        top_k = top_k_indices(self.ids[rows], scores, k)
        return self.ids[rows[top_k]], scores[top_k]

    def tuned(self, k: int, recall: float, rng: np.random.Generator) -> "Forest":
        """Return a copy with ``effort`` tuned to reach the target ``recall`` on sampled queries."""
        required_visits = [1]
        for query_row in rng.permutation(len(self.ids))[:_PROBES]:
            query = self.vectors[query_row]
            missing = set(
                top_k_indices(self.ids, self.vectors @ query, k + 1).tolist()
            ) - {query_row}
            for num_visited, leaf in enumerate(self._leaves_by_promise(query), 1):
                found = missing.intersection(self.leaves[leaf].tolist())
                required_visits += [num_visited] * len(found)
                missing -= found
                if not missing:
                    break
        return replace(
            self, effort=int(np.quantile(required_visits, recall, method="higher"))
        )

    def _leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue across all trees.

        A branch's cost is the sum of squared distances from the query to the ancestor hyperplanes
        that separate the query from that branch.
        """
        margins = (
            self.normals @ _l2_normalize(query).astype(np.float32) - self.thresholds
        ).tolist()
        first_leaf = len(margins)
        queue = [(0.0, root) for root in range(self.trees, 2 * self.trees)]
        while queue:
            cost, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = margins[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, node ^ 1))
            yield node - first_leaf


def build_forest(
    ids: np.ndarray,
    vectors: np.ndarray,
    num_trees: int,
    leaf_size: int,
    rng: np.random.Generator,
) -> Forest:
    """Build trees by median splits on random projections until no leaf exceeds ``leaf_size``."""
    points = _map_to_unit_sphere(vectors)
    depth = max(math.ceil(math.log2(len(ids) / leaf_size)), 0)
    padded_size = math.ceil(len(ids) / 2**depth) * 2**depth
    normals = np.zeros((num_trees * 2**depth, vectors.shape[1]), np.float32)
    thresholds = np.zeros(len(normals), np.float32)
    leaves = []
    for root in range(num_trees, 2 * num_trees):
        # Pad with a few duplicate rows so that all nodes at a level have the same size.
        nodes = np.resize(rng.permutation(len(ids)), (1, padded_size))
        for level in range(depth):
            directions, medians, nodes = _split_nodes(points, nodes, rng)
            level_slice = slice(root << level, (root + 1) << level)
            normals[level_slice], thresholds[level_slice] = directions[:, :-1], medians
        leaves.append(nodes.astype(np.int32))
    return Forest(ids, vectors, num_trees, normals, thresholds, np.concatenate(leaves))


def _split_nodes(
    points: np.ndarray, nodes: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Halve each node along the line between two of its points, jittered in case they coincide."""
    num_nodes, size = nodes.shape
    endpoints = points[
        np.take_along_axis(nodes, rng.integers(size, size=(num_nodes, 2)), axis=1)
    ]
    jitter = 1e-4 * rng.standard_normal((num_nodes, points.shape[1]), np.float32)
    directions = _l2_normalize(endpoints[:, 0] - endpoints[:, 1] + jitter)
    projections = (points[nodes] @ directions[:, :, None])[:, :, 0]
    order = np.argsort(projections, axis=1)
    middle = np.take_along_axis(
        projections, order[:, size // 2 - 1 : size // 2 + 1], axis=1
    )
    children = np.take_along_axis(nodes, order, axis=1).reshape(
        2 * num_nodes, size // 2
    )
    return directions, middle.mean(axis=1), children


def _map_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors and append a coordinate so that all have unit norm (Bachrach et al., 2014).

    For a query, whose added coordinate is 0, the nearest point then has the largest inner product.
    """
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.square(scaled).sum(axis=1, keepdims=True)
    augmented = np.hstack([scaled, np.sqrt(sq_norms.max() - sq_norms)]) / np.sqrt(
        sq_norms.max()
    )
    return augmented.astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
