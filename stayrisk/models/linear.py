"""Class-weighted linear classifiers: logistic regression and an SVM that is linear in kernel features.

Both are fitted with Newton's method. Each task sums the gradient and Hessian over its blocks, so a fit
takes a few passes over the data, compared with about a hundred for a first-order solver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa

from stayrisk.functions.sql import literal
from stayrisk.models.base import AdditiveClassifier, MatrixClassifier, Model
from stayrisk.models.training_set import TrainingSet
from stayrisk.operators.calibration import Sigmoid, fit_sigmoid
from stayrisk.operators.geometry import squared_norms
from stayrisk.operators.newton import cross_entropy, loss_gradient_hessian, minimize
from stayrisk.operators.sampling import class_weights
from stayrisk.operators.summary import Moments

Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]

_TOLERANCE = 1e-5

# (smoothing width, tolerance) per stage. Newton's method needs curvature, so the hinge loss is smoothed, less at each stage.
_HINGE_STAGES = ((2.0, 0.5), (0.5, 1e-2), (0.1, 1e-4))


@dataclass(frozen=True, eq=False)
class Logistic(AdditiveClassifier):
    """Logistic regression classifier, whose log-odds are linear in the feature slots."""

    weights: np.ndarray

    def summed_terms(
        self, indices: Sequence[int] | slice, values: np.ndarray
    ) -> np.ndarray:
        return values @ self.weights[indices]

    def term(self, index: int, value: str) -> str:
        return f"{literal(self.weights[index])} * {value}"


@dataclass(frozen=True, eq=False)
class KernelMachine(MatrixClassifier):
    """Kernel classifier with a sigmoid link, whose margin is a weighted sum of RBF kernels centered on landmarks."""

    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    @property
    def link(self) -> Sigmoid:
        return Sigmoid(self.slope, self.intercept)

    def scores(self, slots: np.ndarray) -> np.ndarray:
        return _rbf_kernel(slots, self.landmarks, self.gamma) @ self.weights + self.bias


def fit_logistic(
    training: TrainingSet, c: float = 1.0, max_iterations: int = 1200
) -> Model:
    """Fit logistic regression, minimizing ``c`` times the class-balanced log loss plus half the squared L2 norm."""
    encoder = training.encoder
    penalty = np.eye(len(encoder.slots)) / c
    solution = _fit_coefficients(
        training, encoder.expand, [(cross_entropy, _TOLERANCE)], penalty, max_iterations
    )
    return Model(encoder, Logistic(solution[-1], solution[:-1]))


def fit_svm(
    training: TrainingSet,
    c: float = 2.0,
    landmarks: int = 256,
    max_iterations: int = 50,
) -> Model:
    """Fit a class-balanced support vector machine with an RBF kernel and hinge loss.

    An exact kernel SVM is quadratic in the row count. This one trains on all rows but uses a Nystroem
    approximation with about ``landmarks`` sampled rows (Williams and Seeger 2001), and is solved in the
    primal (Chapelle 2007).
    """
    encoder = training.encoder
    sample_fraction = landmarks / training.summary.size
    pooled_moments = sum(
        (moments for pair in encoder.moments(training.summary) for moments in pair),
        Moments(),
    )
    gamma = 1 / (len(encoder.slots) * pooled_moments.variance or 1.0)
    sampled_rows = training.blocks.sample(
        lambda block: block[block["draw"] < sample_fraction]
    )
    landmark_points = np.unique(encoder.expand(sampled_rows["vector"]), axis=0)

    def compute_kernel_features(compact_vectors: np.ndarray) -> np.ndarray:
        return _rbf_kernel(encoder.expand(compact_vectors), landmark_points, gamma)

    stages = [
        (partial(_smoothed_hinge_loss, width), tolerance)
        for width, tolerance in _HINGE_STAGES
    ]
    solution = _fit_coefficients(
        training,
        compute_kernel_features,
        stages,
        _rbf_kernel(landmark_points, landmark_points, gamma) / c,
        max_iterations,
    )
    svm = KernelMachine(landmark_points, gamma, solution[:-1], solution[-1])

    def score_block(block: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "label": block["label"],
                "score": svm.scores(encoder.expand(block["vector"])),
            }
        )

    link = fit_sigmoid(
        training.blocks.each_task(
            lambda blocks: map(score_block, blocks), "label int, score double"
        )
    )
    return Model(encoder, replace(svm, slope=link.slope, intercept=link.intercept))


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the RBF kernel with one matrix product by augmenting both inputs with their squared norms."""
    augmented_landmarks = gamma * np.column_stack(
        [2 * landmarks, -squared_norms(landmarks), -np.ones(len(landmarks))]
    )
    exponents = augmented_landmarks @ np.vstack(
        [points.T, np.ones(len(points)), squared_norms(points)]
    )
    # Clip from below so that distant rows do not produce subnormal floats, which slow all later arithmetic.
    return np.exp(np.clip(exponents, -100, 0, out=exponents), out=exponents).T


def _smoothed_hinge_loss(
    width: float, margin: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hinge loss and its derivatives, smoothed quadratically within ``width`` of the hinge point."""
    sign = 2.0 * label - 1
    slack = 1 - sign * margin
    slope = np.clip((slack + width) / (2 * width), 0, 1)
    loss = np.maximum(slack, width * slope**2)
    return loss, -sign * slope, (np.abs(slack) < width) / (2 * width)


def _fit_coefficients(
    training: TrainingSet,
    featurize: Callable[[np.ndarray], np.ndarray],
    stages: Sequence[tuple[Loss, float]],
    penalty: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimize the last stage's class-balanced loss plus a quadratic penalty.

    Each stage is a (loss, tolerance) pair and is warm-started from the previous stage's solution.
    Returns the coefficients followed by the unpenalized intercept.
    """
    training.require_both_labels()
    label_weights = np.array(class_weights(training.summary.sizes))
    penalty = np.pad(penalty, (0, 1))

    def evaluate(loss: Loss, params: np.ndarray) -> tuple[np.ndarray, ...]:
        def evaluate_block(block: np.ndarray) -> list[np.ndarray]:
            features = featurize(block["vector"])
            label = block["label"]
            return loss_gradient_hessian(
                features,
                label_weights[label],
                *loss(features @ params[:-1] + params[-1], label),
            )

        total_loss, gradient, hessian = training.blocks.sum(evaluate_block)
        return (
            total_loss + params @ penalty @ params / 2,
            gradient + penalty @ params,
            hessian + penalty,
        )

    solution = np.zeros(len(penalty))
    for loss, tolerance in stages:
        solution = minimize(
            partial(evaluate, loss), solution, max_iterations, tolerance
        )
    return solution
