"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2014)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)


def _fit_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids of up to `k` non-empty clusters and each point's label."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        membership = (
            _nearest_centroids(points, centroids) == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    used_clusters, labels = np.unique(
        _nearest_centroids(points, centroids), return_inverse=True
    )
    return centroids[used_clusters], labels


@dataclass(frozen=True)
class KMeansTree:
    """A tree that stores each node's centroid, child range and spread. Node 0 is the root; leaves have no children.

    The spread estimates how much a unit query's inner product with the best centroid below a node exceeds its inner
    product with the node's own centroid.
    """

    centres: np.ndarray
    children: list[range]
    spreads: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Cluster the sample's distinct points until each leaf has at most `leaf_size` points or cannot be split."""
        rng = np.random.default_rng(0)
        queue = deque([np.unique(sample, axis=0)])
        centroids = [sample.mean(axis=0)]
        children = []
        spreads = []
        while queue:
            points, first_child = queue.popleft(), len(centroids)
            k = min(branching, math.ceil(len(points) / leaf_size))
            child_centroids, labels = (
                _fit_kmeans(points, k, rng) if k > 1 else (points[:1], None)
            )
            if len(child_centroids) > 1:
                centroids.extend(child_centroids)
                queue.extend(
                    points[labels == label] for label in range(len(child_centroids))
                )
            children.append(range(first_child, len(centroids)))
            spreads.append(
                math.sqrt(
                    2
                    * math.log(len(child_centroids))
                    * child_centroids.var(axis=0).mean()
                )
            )
        return cls(np.array(centroids), children, np.array(spreads))

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest centroid at every level."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                leaves[rows] = nearest = children.start + _nearest_centroids(
                    points[rows], self.centres[children.start : children.stop]
                )
                stack.extend(
                    (child, rows[nearest == child])
                    for child in np.unique(nearest)
                    if self.children[child]
                )
        return leaves

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order by estimated inner product with `query`, expanding nodes lazily."""
        heap = [(0.0, 0)]
        query_norm = np.linalg.norm(query)
        while heap:
            node = heapq.heappop(heap)[1]
            if not (children := self.children[node]):
                yield node
                continue
            scores = (
                self.centres[children.start : children.stop] @ query
                + query_norm * self.spreads[children.start : children.stop]
            )
            for entry in zip((-scores).tolist(), children):
                heapq.heappush(heap, entry)
