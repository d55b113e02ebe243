"""Tests for computing cluster totals for several clusterings of the same points in one batch."""

import numpy as np

from stayrisk.operators.geometry import cluster_totals, batch_cluster_totals


def test_batch_totals_assign_tied_points_to_first_center_only():
    points = np.random.default_rng(3).integers(-3, 4, (2_000, 3)).astype(float)
    clusterings = [
        points[:1],
        points[:8],
        points[[0, 0, 5]],
        np.array([[1.0, 0, 0], [-1, 0, 0], [99, 0, 0]]),
    ]
    for centers, totals in zip(
        clusterings, batch_cluster_totals(points, clusterings), strict=True
    ):
        np.testing.assert_array_equal(totals, cluster_totals(points, centers))
