"""K-means that fits multiple cluster counts and initializations at once.

Fitting seven values of k with ten initializations each would take about a thousand passes if run
sequentially. Here all runs share each full pass of Lloyd's algorithm, and the best is selected once all have
converged. A small importance sample (Bachem et al. 2018) is used only for initialization, which saves passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stayrisk.functions.sql import array, to_aliased_columns, quoted
from stayrisk.functions.values import random_uniform
from stayrisk.operators.blocks import CachedBlocks
from stayrisk.operators.geometry import (
    update_centers,
    run_lloyd,
    squared_distances,
    squared_norms,
    batch_cluster_totals,
)
from stayrisk.operators.segments import SegmentModel
from stayrisk.operators.silhouette import Separation, measure_separation
from stayrisk.operators.summary import summarize
from stayrisk.schema import SEED, SEGMENT_INPUTS

CLUSTER_COUNTS = range(2, 9)
NUM_INITS = 10
MAX_ITERATIONS = 300
# A run has converged when the sum of squared center shifts is at most this value.
TOLERANCE = 1e-4

_INIT_SAMPLE_SIZE = 4_096
# Scaling the step towards the mean by any factor below 2 still lowers the total squared distance.
_OVERRELAXATION_FACTOR = 1.95


class LloydResult(NamedTuple):
    """The final centers of a Lloyd run, with the cluster sizes from its last assignment step."""

    centers: np.ndarray
    sizes: np.ndarray
    iterations: int


class SegmentCandidate(NamedTuple):
    """A fitted segment model and its cluster separation metrics."""

    model: SegmentModel
    separation: Separation


@contextmanager
def scaled_blocks(
    rows: DataFrame, model: SegmentModel, size: int, seed: int, key: str
) -> Iterator[CachedBlocks]:
    """Apply the model's scaling and cache the rows as blocks with a ``vector`` and a uniform random ``draw``."""
    if not size:
        raise ValueError("Segmentation needs at least one booking.")
    column_exprs = {
        "draw": random_uniform(quoted(key), "segments", seed),
        "vector": array(model.scaled(rows)),
    }
    with CachedBlocks.of(
        rows.select(*to_aliased_columns(column_exprs)), size
    ) as blocks:
        yield blocks


def fit_segments(
    rows: DataFrame,
    k: int,
    inputs: Sequence[str] = SEGMENT_INPUTS,
    seed: int = SEED,
    key: str = "booking_id",
) -> SegmentModel:
    """Standardize the inputs and fit ``k`` centers, keeping the best of ``NUM_INITS`` initializations."""
    base_model, size = _fit_scaling(rows, inputs)
    with scaled_blocks(rows, base_model, size, seed, key) as blocks:
        return replace(base_model, centers=_fit_centers(blocks, [k], seed)[0])


def compare_cluster_counts(
    rows: DataFrame,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    inputs: Sequence[str] = SEGMENT_INPUTS,
    seed: int = SEED,
    key: str = "booking_id",
) -> list[SegmentCandidate]:
    """Fit and evaluate a segment model for each cluster count."""
    base_model, size = _fit_scaling(rows, inputs)
    with scaled_blocks(rows, base_model, size, seed, key) as blocks:
        clusterings = _fit_centers(blocks, cluster_counts, seed)
        separations = measure_separation(blocks, clusterings)
    return [
        SegmentCandidate(replace(base_model, centers=centers), separation)
        for centers, separation in zip(clusterings, separations)
    ]


def select_best_candidate(candidates: Sequence[SegmentCandidate]) -> SegmentCandidate:
    """Return the candidate with the highest silhouette score, breaking ties by fewest clusters."""
    return min(
        candidates,
        key=lambda candidate: (
            -candidate.separation.overall,
            len(candidate.model.centers),
        ),
    )


def refresh_centers(
    rows: DataFrame, model: SegmentModel, key: str = "booking_id"
) -> LloydResult:
    """Refit a model's centers on new rows, preserving its scaling and cluster ids."""
    if not (size := rows.count()):
        return LloydResult(model.centers, np.zeros(len(model.centers), np.int64), 1)
    with scaled_blocks(rows, model, size, SEED, key) as blocks:
        return _run_distributed_lloyd(blocks, [model.centers])[0]


def evaluate_separation(
    rows: DataFrame, model: SegmentModel, seed: int = SEED, key: str = "booking_id"
) -> Separation:
    """Compute a fitted model's cluster separation metrics on the given rows."""
    if not (size := rows.count()):
        return Separation(
            np.zeros(len(model.centers), np.int64), np.zeros(len(model.centers)), 0.0
        )
    with scaled_blocks(rows, model, size, seed, key) as blocks:
        return measure_separation(blocks, [model.centers])[0]


def _fit_scaling(rows: DataFrame, inputs: Sequence[str]) -> tuple[SegmentModel, int]:
    """Return a model with fitted scaling but no centers, along with the row count."""
    summary = summarize(rows.withColumn("label", lit(0)), inputs)
    moments = [summary.numbers[name][0] for name in inputs]
    means, scales = np.array(
        [(stats.mean, stats.deviation or 1.0) for stats in moments]
    ).T
    return (
        SegmentModel(tuple(inputs), means, scales, np.empty((0, len(inputs)))),
        summary.size,
    )


def _fit_centers(
    blocks: CachedBlocks, cluster_counts: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Return the fitted centers with the lowest inertia (total squared distance) for each cluster count."""
    clusterings = [
        centers
        for centers, _, _ in _run_distributed_lloyd(
            blocks,
            _initialize_centers(blocks, cluster_counts, seed),
            _OVERRELAXATION_FACTOR,
        )
    ]

    def compute_inertias(block: np.ndarray) -> list[float]:
        vectors = np.ascontiguousarray(block["vector"])
        return [
            squared_distances(centers, vectors).min(axis=0).sum()
            for centers in clusterings
        ]

    sorted_by_inertia = [
        clusterings[index]
        for index in np.argsort(blocks.sum(compute_inertias), kind="stable")
    ]
    return [
        _sort_centers(
            next(centers for centers in sorted_by_inertia if len(centers) == k)
        )
        for k in cluster_counts
    ]


def _sort_centers(centers: np.ndarray) -> np.ndarray:
    return centers[np.lexsort(centers.T[::-1])]


def _initialize_centers(
    blocks: CachedBlocks, cluster_counts: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Return initial centers for all cluster counts, deduplicated since identical ones give identical results."""
    sample_fraction = _INIT_SAMPLE_SIZE / blocks.size

    def compute_inclusion_probability(block: np.ndarray) -> np.ndarray:
        """Oversample outliers, which influence centers most. Standardized rows have a mean square of at most 1."""
        return np.minimum(
            1,
            sample_fraction
            * (1 + squared_norms(block["vector"]) / block["vector"].shape[1])
            / 2,
        )

    sample = blocks.sample(
        lambda block: block[block["draw"] < compute_inclusion_probability(block)]
    )
    sample = sample[np.argsort(sample["draw"])]
    points = np.ascontiguousarray(sample["vector"])
    weights = 1 / compute_inclusion_probability(sample)

    def fit_on_sample(k: int, init_index: int) -> np.ndarray:
        initial_centers = _kmeans_plus_plus(
            points, weights, k, np.random.default_rng([seed, k, init_index])
        )
        return _sort_centers(
            run_lloyd(points, initial_centers, MAX_ITERATIONS, weights, TOLERANCE)
        )

    initializations = (
        fit_on_sample(k, init_index)
        for k in cluster_counts
        for init_index in range(NUM_INITS)
    )
    return list({centers.tobytes(): centers for centers in initializations}.values())


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii 2007), picking each center from a few distance-weighted samples."""
    centers = [points[rng.choice(len(points), p=weights / weights.sum())]]
    min_distances = squared_norms(points - centers[0])
    while len(centers) < k:
        sampling_weights = weights * min_distances if min_distances.any() else weights
        candidates = points[
            rng.choice(
                len(points),
                2 + int(math.log(k)),
                p=sampling_weights / sampling_weights.sum(),
            )
        ]
        candidate_distances = np.minimum(
            min_distances, squared_distances(candidates, points)
        )
        best_index = (candidate_distances @ weights).argmin()
        centers = [*centers, candidates[best_index]]
        min_distances = candidate_distances[best_index]
    return np.array(centers)


def _run_distributed_lloyd(
    blocks: CachedBlocks,
    initializations: Sequence[np.ndarray],
    relaxation_factor: float = 1.0,
) -> list[LloydResult]:
    """Run Lloyd's algorithm over all rows, updating every unconverged run in each pass.

    When a center keeps moving in the same direction, its step is scaled by ``relaxation_factor`` to speed up convergence.
    """
    results = {}
    active_runs = dict(enumerate(initializations))
    previous_steps = {}
    for iteration in range(1, MAX_ITERATIONS + 1):
        for (run_id, previous_centers), totals in zip(
            list(active_runs.items()),
            _aggregate_cluster_totals(blocks, list(active_runs.values())),
        ):
            results[run_id] = LloydResult(
                update_centers(previous_centers, totals),
                totals[:, -1].astype(np.int64),
                iteration,
            )
            step = results[run_id].centers - previous_centers
            same_direction = (step * previous_steps.get(run_id, 0)).sum(
                axis=1, keepdims=True
            ) > 0
            active_runs[run_id], previous_steps[run_id] = (
                results[run_id].centers
                + (relaxation_factor - 1) * same_direction * step,
                step,
            )
            if np.sum(step**2) <= TOLERANCE:
                del active_runs[run_id]
        if not active_runs:
            break
    return list(results.values())


def _aggregate_cluster_totals(
    blocks: CachedBlocks, clusterings: Sequence[np.ndarray]
) -> Sequence[np.ndarray]:
    return blocks.sum(
        lambda block: list(batch_cluster_totals(block["vector"], clusterings))
    )
