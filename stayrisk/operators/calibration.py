"""Sigmoid calibration of scores (Platt 1999), for any number of groups at once.

An iterative solver would scan the data once per step. Instead, a single pass aggregates each group into
a bounded histogram with the mean and standard deviation of each bin, and the sigmoid is fitted to that.
If the fitted sigmoid is too steep for a group's bins, the group is rebinned using that sigmoid and refitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayrisk.functions.sql import literal, to_aliased_columns, with_columns
from stayrisk.functions.values import clamp, logistic
from stayrisk.operators.frames import broadcast_if_small, union_all
from stayrisk.operators.newton import (
    cross_entropy,
    loss_gradient_hessian,
    minimize,
    sigmoid,
)
from stayrisk.session import materialize, ship_package

_FIT_SCHEMA = "scored_rows bigint, slope double, intercept double, brier_before double, brier_after double, settled boolean"

# At most 41,000 bins per label, narrowest where the current sigmoid is steepest.
_BIN_EXPR = f"floor(asinh({clamp('slope * score + intercept', -1e4, 1e4)}) * 2048)"
_MAX_BIN_WIDTH = 0.02
_SATURATION_LOG_ODDS = 35.0
_MAX_PASSES = 32


class Sigmoid(NamedTuple):
    """Maps a score to the probability ``1 / (1 + exp(-(slope * score + intercept)))``."""

    slope: float
    intercept: float

    def of(self, score: str) -> str:
        """Return a SQL expression that converts ``score`` to a probability."""
        return logistic(f"{literal(self.slope)} * {score} + {literal(self.intercept)}")


def fit_sigmoid(df: DataFrame) -> Sigmoid:
    """Fit a single sigmoid to all rows, which must have a finite ``score`` and a 0/1 ``label``."""
    fit = fit_sigmoids(
        df.selectExpr("score", "label", "0 AS everyone"),
        ["everyone"],
        informative_only=False,
    ).first()
    if fit is None:
        raise ValueError("Calibration needs at least one row.")
    return Sigmoid(fit.slope, fit.intercept)


def fit_sigmoids(
    df: DataFrame, group_cols: Sequence[str], informative_only: bool = True
) -> DataFrame:
    """Fit a sigmoid per group, returning ``scored_rows``, ``slope``, ``intercept`` and the Brier score before and after.

    A group with a single distinct label or score has no slope to estimate. It is dropped, or gets a flat
    sigmoid if ``informative_only`` is false. Raises ``ArithmeticError`` if a fit does not converge.
    """
    ship_package(df.sparkSession)
    df, group_cols = df.select(*group_cols, "score", "label"), list(group_cols)
    schema = f"{df.select(*group_cols).schema.toDDL()}, {_FIT_SCHEMA}"
    aggregations = {
        "size": "count(*)",
        "mean": "avg(score)",
        "spread": "stddev_pop(score)",
        "low": "min(score)",
        "high": "max(score)",
    }

    def fit_group(bins: pa.Table) -> pa.Table:
        columns = {name: bins[name].to_numpy() for name in ("label", *aggregations)}
        if informative_only and (
            np.ptp(columns["label"]) == 0
            or columns["low"].min() == columns["high"].max()
        ):
            return pa.table({})
        return pa.table(
            {name: bins[name][:1] for name in group_cols}
            | {k: [v] for k, v in _fit_histogram(**columns).items()}
        )

    converged_dfs = []
    pending_df = with_columns(df, {"slope": "1D", "intercept": "0D"})
    for _ in range(_MAX_PASSES):
        bins_df = pending_df.groupBy(
            *group_cols, "label", expr(f"{_BIN_EXPR} AS bin")
        ).agg(*to_aliased_columns(aggregations))
        fits_df = materialize(
            bins_df.groupBy(*group_cols).applyInArrow(fit_group, schema)
        )
        unconverged_df = fits_df.filter("NOT settled").select(
            *group_cols, "slope", "intercept"
        )
        if unconverged_df.isEmpty():
            return union_all([*converged_dfs, fits_df]).drop("settled")
        converged_dfs.append(fits_df.filter("settled"))
        pending_df = df.join(broadcast_if_small(unconverged_df), group_cols)
    raise ArithmeticError(f"A sigmoid has not settled after {_MAX_PASSES} passes.")


def _fit_histogram(
    label: np.ndarray,
    size: np.ndarray,
    mean: np.ndarray,
    spread: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> dict[str, float]:
    """Fit a sigmoid to one group's histogram, treating each bin as two points one standard deviation from its mean."""
    scores = np.r_[mean - spread, mean + spread]
    labels = np.tile(label, 2)
    weights = np.tile(size / 2, 2)
    positives = size @ label
    negatives = size @ (1 - label)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    base_rate = np.average(targets, weights=weights)
    slope = 0.0
    intercept = np.log(base_rate / (1 - base_rate))
    if low.min() < high.max():
        mean_score = np.average(scores, weights=weights)
        centered_scores = scores - mean_score

        def evaluate(params: np.ndarray) -> list[np.ndarray]:
            return loss_gradient_hessian(
                centered_scores[:, None],
                weights,
                *cross_entropy(params[0] * centered_scores + params[1], targets),
            )

        slope, centered_intercept = minimize(
            evaluate, np.array([slope, intercept]), max_steps=200, tolerance=1e-14
        )
        intercept = centered_intercept - slope * mean_score

    bin_edges = np.arcsinh(
        np.clip(
            slope * np.array([low, high]) + intercept,
            -_SATURATION_LOG_ODDS,
            _SATURATION_LOG_ODDS,
        )
    )
    return {
        "scored_rows": int(size.sum()),
        "slope": float(slope),
        "intercept": float(intercept),
        "brier_before": np.average((scores - labels) ** 2, weights=weights),
        "brier_after": np.average(
            (sigmoid(slope * scores + intercept) - labels) ** 2, weights=weights
        ),
        "settled": bool(np.ptp(bin_edges, axis=0).max() <= _MAX_BIN_WIDTH),
    }
