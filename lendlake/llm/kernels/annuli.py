"""Geometry for a pivot-distance index: pivot fitting, per-annulus score bounds and top-k search within a cell."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendlake.llm.kernels.texts import concat_ranges

_VECTORS_PER_ANNULUS = 256
_KMEANS_ITERATIONS = 8
_SAMPLE_BATCH_SIZE = 1024
# Upper bounds are padded by this fraction of the squared norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-6


class Annuli(NamedTuple):
    """Groups of vectors between an ``inner`` and ``outer`` radius of a ``pivot``; ``longest`` is their maximum norm."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner-product score for each query and annulus.

        By the triangle inequality, the distance from a query q to a vector x is at least the gap between q and the
        annulus, and 2 q.x = |q|^2 + |x|^2 - |q - x|^2. The score of x also cannot exceed the pivot's score by more
        than |q| times the outer radius. The tighter of the two bounds is used.
        """
        pivot_ids, pivot_idx = np.unique(self.pivot, return_inverse=True)
        centres = pivots[pivot_ids]
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        distances = pairwise_distances(queries, centres)[:, pivot_idx]
        gaps = np.maximum(np.maximum(self.inner - distances, distances - self.outer), 0)
        gap_bound = (norms**2 + self.longest**2 - gaps**2) / 2
        radius_bound = (queries @ centres.T)[:, pivot_idx] + norms * self.outer
        return np.minimum(gap_bound, radius_bound) + _BOUND_TOLERANCE * (
            norms**2 + (self.longest + self.outer) ** 2
        )

    def homes(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the index of the closest annulus around each query's nearest pivot."""
        pivot_ids = np.unique(self.pivot)
        distances = pairwise_distances(queries, pivots[pivot_ids])
        nearest = pivot_ids[distances.argmin(axis=1)]
        radii = distances.min(axis=1)[:, None]
        assignments = np.zeros(len(queries), int)
        for pivot_id in np.unique(nearest):
            annulus_ids = np.flatnonzero(self.pivot == pivot_id)
            query_mask = nearest == pivot_id
            gaps = np.maximum(
                self.inner[annulus_ids] - radii[query_mask],
                radii[query_mask] - self.outer[annulus_ids],
            )
            assignments[query_mask] = annulus_ids[gaps.argmin(axis=1)]
        return assignments


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with ``width`` columns.

    Components beyond ``width`` are truncated, since they would only be multiplied by zeros.
    """
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    vectors = vectors.astype(float)
    squared_distances = (
        (vectors**2).sum(axis=1, keepdims=True)
        - 2 * vectors @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )


def fit_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Fit up to ``max_pivots`` centroids to a shuffled sample with a few k-means iterations."""
    pivots = np.unique(sample[:max_pivots], axis=0).astype(float)
    batches = np.split(
        sample, range(_SAMPLE_BATCH_SIZE, len(sample), _SAMPLE_BATCH_SIZE)
    )
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        nearest = np.concatenate(
            [pairwise_distances(batch, pivots).argmin(axis=1) for batch in batches]
        )
        pivots = np.stack(
            [
                sample[nearest == pivot_id].mean(axis=0)
                for pivot_id in np.unique(nearest)
            ]
        )
    return pivots


def search_cell(
    pivot: np.ndarray,
    radii: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query id, vector id and score of each query's top ``k`` vectors that meet its minimum score.

    The vectors must be sorted by ``radii`` and are split into thin annuli. Each query scans the annuli in descending
    order of upper bound, raising its minimum score as it goes, and stops at the first bound below that score.
    """
    starts = np.arange(0, len(ids), _VECTORS_PER_ANNULUS)
    outer_radii, max_norms = (
        np.maximum.reduceat(values, starts)
        for values in (radii, np.linalg.norm(vectors, axis=1))
    )
    bounds = Annuli(
        np.zeros_like(starts), radii[starts], outer_radii, max_norms
    ).bounds(queries, pivot[None])
    min_scores = min_scores.copy()
    top_k = np.empty((3, 0), np.int64)
    for annulus_ids in np.argsort(-bounds, axis=1).T:
        is_active = bounds[np.arange(len(queries)), annulus_ids] >= min_scores
        if not is_active.any():
            break
        candidates = [top_k]
        for annulus_id in np.unique(annulus_ids[is_active]):
            query_idx = np.flatnonzero(is_active & (annulus_ids == annulus_id))
            vector_slice = slice(*starts[annulus_id] + [0, _VECTORS_PER_ANNULUS])
            scores = _inner_products(queries[query_idx], vectors[vector_slice])
            meets_min_score = scores.max(axis=1) >= min_scores[query_idx]
            query_idx = query_idx[meets_min_score]
            scores = scores[meets_min_score]
            if scores.shape[1] > k:
                # Use the (k + 1)-th best score, since one of the top matches may be the query itself.
                min_scores[query_idx] = np.maximum(
                    min_scores[query_idx],
                    np.partition(scores, -k - 1, axis=1)[:, -k - 1],
                )
            row, column = np.nonzero(
                (scores >= min_scores[query_idx, None])
                & (ids[vector_slice] != query_ids[query_idx, None])
            )
            candidates.append(
                np.stack(
                    [query_idx[row], ids[vector_slice][column], scores[row, column]]
                )
            )
        top_k = np.concatenate(candidates, axis=1)
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = concat_ranges(1, np.bincount(top_k[0]))
        min_scores[top_k[0, ranks == k]] = np.maximum(
            min_scores[top_k[0, ranks == k]], top_k[2, ranks == k]
        )
        top_k = top_k[:, ranks <= k]
    return query_ids[top_k[0]], top_k[1], top_k[2]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 multiplication when all sums stay below 2**53."""
    if (
        int(np.abs(queries).max()) * int(np.abs(vectors).max()) * queries.shape[1]
        < 2**53
    ):
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T
