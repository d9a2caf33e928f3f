"""A partitioned (IVF) vector index that compares each query with only a small fraction of the vectors.

Partitions are spherical k-means clusters. Each vector is assigned to its few nearest centroids and each query
probes its own nearest centroids, so a match is missed only if the two have no centroid in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_CLUSTERS_PER_VECTOR = 3
_K_MEANS_ITERATIONS = 4
_MAX_SCORES_PER_BATCH = 1 << 20
_EPSILON = 1e-6


class SearchResults(NamedTuple):
    query: np.ndarray
    vector: np.ndarray
    cosine: np.ndarray


class VectorIndex:
    """Index ``vectors`` with one centroid per ``cluster_size`` vectors. Each query searches ``probes`` partitions.

    Uses a single partition if there are so few vectors that probing would scan most of them anyway.
    """

    def __init__(
        self, vectors: np.ndarray, probes: int = 8, cluster_size: int = 32
    ) -> None:
        self._lengths = np.maximum(np.linalg.norm(vectors, axis=1), _EPSILON)
        self._directions = vectors / self._lengths[:, None]
        self._probes = probes
        self.centres = None
        self.partitions = [np.arange(len(vectors))]
        if (
            num_clusters := len(vectors) // cluster_size
        ) > 2 * _CLUSTERS_PER_VECTOR * probes:
            self.centres = _fit_k_means(self._directions, num_clusters)
            self.partitions = _group_by_centroid(
                self._directions, self.centres, _CLUSTERS_PER_VECTOR
            )

    def search(
        self, queries: np.ndarray, min_cosine: float, min_projection_ratio: float
    ) -> Iterator[SearchResults]:
        """Yield (query, vector) pairs with a cosine similarity of at least ``min_cosine``. May yield duplicates.

        The query's projection onto the vector must also be at least ``min_projection_ratio`` times the vector's norm.
        """
        norms = np.maximum(np.sqrt(np.vecdot(queries, queries)), _EPSILON)
        eligible = np.flatnonzero(norms >= min_projection_ratio * self._lengths.min())
        query_groups = (
            [slice(None)]
            if self.centres is None
            else _group_by_centroid(queries[eligible], self.centres, self._probes)
        )
        for vector_ids, query_ids in zip(
            self.partitions, (eligible[rows] for rows in query_groups)
        ):
            unit_vectors = self._directions[vector_ids].T
            min_projections = min_projection_ratio * self._lengths[vector_ids]
            batch_size = _MAX_SCORES_PER_BATCH // max(len(vector_ids), 1) + 1
            for batch_ids in (
                query_ids[start : start + batch_size]
                for start in range(0, len(query_ids), batch_size)
            ):
                projections = queries[batch_ids] @ unit_vectors
                query_idx, vector_idx = np.divmod(
                    np.flatnonzero(projections >= min_projections), len(vector_ids)
                )
                cosine = np.minimum(
                    projections[query_idx, vector_idx] / norms[batch_ids[query_idx]], 1
                )
                if (is_match := cosine >= min_cosine).any():
                    yield SearchResults(
                        batch_ids[query_idx[is_match]],
                        vector_ids[vector_idx[is_match]],
                        cosine[is_match],
                    )


def _fit_k_means(unit_vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = unit_vectors[
        np.random.default_rng(0).choice(len(unit_vectors), num_clusters, replace=False)
    ]
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.stack(
            [
                unit_vectors[vector_ids].sum(axis=0)
                for vector_ids in _group_by_centroid(unit_vectors, centroids, 1)
            ]
        )
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), _EPSILON
        )
    return centroids


def _group_by_centroid(
    vectors: np.ndarray, centroids: np.ndarray, top_k: int
) -> list[np.ndarray]:
    """Return, for each centroid, the indices of the vectors that have it among their ``top_k`` nearest centroids."""
    assignments = np.empty((len(vectors), top_k), np.int64)
    batch_size = _MAX_SCORES_PER_BATCH // len(centroids) + 1
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(vectors), batch_size)
    ):
        assignments[rows] = np.argpartition(
            vectors[rows] @ centroids.T, -top_k, axis=1
        )[:, -top_k:]
    counts = np.bincount(assignments.ravel(), minlength=len(centroids))
    return np.split(np.argsort(assignments.ravel()) // top_k, np.cumsum(counts)[:-1])
