"""Tests for the loss, gradient and Hessian computation used by Newton's method."""

import tracemalloc

import numpy as np
import pytest

from stayrisk.operators.newton import loss_gradient_hessian


@pytest.mark.parametrize("curved_share", [1.0, 0.3, 0.0])
def test_gradient_and_hessian_do_not_copy_feature_matrix(curved_share):
    rng = np.random.default_rng(1)
    features, (weights, loss, slope, curvature) = rng.normal(
        size=(5_000, 60)
    ), rng.random((4, 5_000))
    curvature *= rng.random(5_000) < curved_share
    tracemalloc.start()
    try:
        total_loss, gradient, hessian = loss_gradient_hessian(
            features, weights, loss, slope, curvature
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    design = np.column_stack([features, np.ones(5_000)])
    assert total_loss == pytest.approx(weights @ loss)
    np.testing.assert_allclose(gradient, design.T @ (weights * slope), atol=1e-9)
    np.testing.assert_allclose(
        hessian, design.T * weights * curvature @ design, atol=1e-9
    )
    assert peak_bytes < features.nbytes / 2
