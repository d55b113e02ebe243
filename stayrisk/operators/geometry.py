"""Distance computations on small matrices, shared by clustering and nearest-neighbor search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from stayrisk.operators.arrays import split_into_slices

# Distance matrices are computed in batches that fit in the CPU cache.
PAIR_BATCH_SIZE = 1 << 18


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, one row per point, with a single matrix product."""
    distances = points @ (-2 * other_points.T)
    distances += squared_norms(other_points)
    distances += squared_norms(points)[:, None]
    return np.maximum(distances, 0, out=distances)


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index."""
    center_norms = squared_norms(centers)
    scaled_centers = -2 * centers.T
    assignments = np.empty(len(points), np.intp)
    for batch in split_into_slices(len(points), PAIR_BATCH_SIZE // len(centers)):
        assignments[batch] = (points[batch] @ scaled_centers + center_norms).argmin(
            axis=1
        )
    return assignments


def cluster_totals(
    points: np.ndarray, centers: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return the weighted sum of the points assigned to each center, with their total weight as the last column."""
    assignments = nearest_center(points, centers)
    weights = np.broadcast_to(weights, len(points))
    sums = np.zeros(centers.shape)
    for batch in split_into_slices(len(points), PAIR_BATCH_SIZE // len(centers)):
        membership = np.zeros((len(centers), batch.stop - batch.start))
        membership[assignments[batch], np.arange(membership.shape[1])] = weights[batch]
        sums += membership @ points[batch]
    return np.column_stack([sums, np.bincount(assignments, weights, len(centers))])


def batch_cluster_totals(
    points: np.ndarray, clusterings: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield unweighted ``cluster_totals`` for many small sets of centers, reusing one transposed copy of the points.

    The distance matrix has one row per center, as a minimum is much faster across a few long rows than along many short ones.
    """
    augmented_points = np.column_stack([points, np.ones(len(points))])
    transposed_points = np.ascontiguousarray(augmented_points.T)
    for centers in clusterings:
        distances = (
            np.column_stack([-2 * centers, squared_norms(centers)]) @ transposed_points
        )
        membership = distances == distances.min(axis=0)
        if np.count_nonzero(membership) != len(points):
            membership = np.arange(len(centers))[:, None] == distances.argmin(axis=0)
        yield membership.astype(float) @ augmented_points


def update_centers(centers: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster's points; an empty cluster keeps its current center."""
    return np.divide(
        totals[:, :-1], totals[:, -1:], out=centers.copy(), where=totals[:, -1:] > 0
    )


def run_lloyd(
    points: np.ndarray,
    centers: np.ndarray,
    max_iterations: int,
    weights: np.ndarray | float = 1.0,
    tolerance: float = 0.0,
) -> np.ndarray:
    """Run up to ``max_iterations`` of Lloyd's algorithm on an in-memory sample and return the centers."""
    for _ in range(max_iterations):
        previous_centers = centers
        centers = update_centers(centers, cluster_totals(points, centers, weights))
        if np.sum((centers - previous_centers) ** 2) <= tolerance:
            break
    return centers
