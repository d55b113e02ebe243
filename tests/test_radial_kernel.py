"""Tests for the RBF kernel used to fit, score and explain the support vector machine."""

import numpy as np

from stayrisk.models import linear
from tests.helpers import pairwise_distances


def test_rbf_kernel_makes_at_most_three_passes_over_matrix():
    rng = np.random.default_rng(2)
    full_pass_flags = []
    points = rng.normal(size=(300, 5))
    landmarks = rng.normal(size=(20, 5))
    points[0], points[1] = landmarks[0], 1e6

    class SpyArray(np.ndarray):
        __array_priority__ = 1

        def __array_wrap__(self, result, context=None, return_scalar=False):
            full_pass_flags.append(result.shape == (20, 300))
            return result.view(SpyArray)

    kernel = np.asarray(linear._rbf_kernel(points.view(SpyArray), landmarks, 0.2))
    np.testing.assert_allclose(
        kernel,
        np.exp(np.maximum(-0.2 * pairwise_distances(points, landmarks) ** 2, -100)),
        rtol=1e-12,
    )
    assert kernel.max() <= 1
    assert 0 < sum(full_pass_flags) <= 3
