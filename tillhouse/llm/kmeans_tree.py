"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2014)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12
# A bin's priority is the query-centroid inner product plus this many member standard deviations.
_OPTIMISM = 3.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree numbered depth-first from root 0, so that nearby leaves have similar ids.

    For each node, ``centres`` holds the centroid, ``spreads`` the root mean square of its members'
    per-dimension standard deviations, and ``children`` the child ids (empty for a leaf).
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list[list[int]]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at each level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, members = stack.pop()
            leaves[members] = node
            if (children := self.children[node]) and len(members):
                nearest = _find_nearest_centroids(
                    vectors[members], self.centres[children]
                )
                stack += [
                    (child, members[nearest == i]) for i, child in enumerate(children)
                ]
        return leaves

    def grafted(self, subtrees: Mapping[int, KMeansTree]) -> KMeansTree:
        """Return a copy of this tree with the given leaves replaced by subtrees."""
        sizes = np.ones(len(self.children), int)
        sizes[list(subtrees)] = [len(subtree.children) for subtree in subtrees.values()]
        new_ids = np.cumsum(sizes) - sizes
        centroids = self.centres.repeat(sizes, 0)
        spreads = self.spreads.repeat(sizes)
        children = []
        for node, start in enumerate(new_ids.tolist()):
            if (subtree := subtrees.get(node)) is None:
                children.append(new_ids[self.children[node]].tolist())
                continue
            # Keep the leaf's original centroid; changing it would route rows to other leaves.
            descendants = slice(start + 1, start + sizes[node])
            centroids[descendants], spreads[descendants] = (
                subtree.centres[1:],
                subtree.spreads[1:],
            )
            spreads[start] = subtree.spreads[0]
            children += [
                [start + child for child in child_ids] for child_ids in subtree.children
            ]
        return KMeansTree(centroids, spreads, children)

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, expanding the branch with the highest estimated inner product first."""
        spread_weight = _OPTIMISM * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not (children := self.children[node]):
                yield node
                continue
            priorities = (
                self.centres[children] @ query + spread_weight * self.spreads[children]
            )
            for priority, child in zip(priorities.tolist(), children, strict=True):
                heapq.heappush(queue, (-priority, child))


def fit_tree(
    sample: np.ndarray, branching: int, leaf_size: float, seed: int
) -> KMeansTree:
    """Split a sample with k-means until each leaf has at most ``leaf_size`` distinct vectors."""
    rng = np.random.default_rng(seed)
    centroids, spreads, children = [], [], []
    stack = [(None, np.unique(sample, axis=0))]
    while stack:
        parent, members = stack.pop()
        node = len(centroids)
        centroids.append(members.mean(axis=0))
        spreads.append(np.sqrt(members.var(axis=0).mean()))
        children.append([])
        if parent is not None:
            children[parent].append(node)
        if len(members) > leaf_size:
            labels = _kmeans(
                members, min(branching, math.ceil(2 * len(members) / leaf_size)), rng
            )
            if len(clusters := np.unique(labels)) > 1:
                stack += [(node, members[labels == cluster]) for cluster in clusters]
    return KMeansTree(np.array(centroids), np.array(spreads), children)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids * centroids).sum(axis=1) / 2).argmax(
        axis=1
    )


def _kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    labels = _find_nearest_centroids(
        vectors, rng.choice(vectors, min(k, len(vectors)), replace=False)
    )
    for _ in range(_LLOYD_ITERATIONS):
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        labels = _find_nearest_centroids(vectors, centroids)
    return labels
