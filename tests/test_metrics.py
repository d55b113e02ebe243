"""Tests for evaluation metrics, calibration and the leaderboard."""

import numpy as np
import pandas as pd
import pytest

from stayrisk.operators import metrics
from stayrisk.operators.calibration import fit_sigmoid, fit_sigmoids
from stayrisk.operators.newton import sigmoid
from stayrisk.plans import evaluation
from tests.helpers import pairwise_auc


@pytest.fixture(scope="module")
def trials():
    """Return trials with smooth, tied, tightly clustered, extreme, separable and single-class scores."""
    rng, num_rows = np.random.default_rng(2), 1_500
    signal = rng.normal(size=num_rows)
    label = (rng.random(num_rows) < sigmoid(2 * signal)).astype("int32")
    scores = {
        "smooth": sigmoid(signal),
        "tied": sigmoid(signal).round(1),
        "crowded": np.r_[0.0, 1.0, 0.3 + signal[2:] * 1e-9],
        "narrow": 0.3 + signal * 1e-6,
        "extreme": sigmoid(signal * 30),
        "separable": 0.5 + (label - 0.5) * rng.random(num_rows) ** 2,
    }
    frames = [
        pd.DataFrame({"trial": name, "label": label, "probability": values})
        for name, values in scores.items()
    ]
    pdf = pd.concat(
        [*frames, frames[0].assign(trial="one label", label=np.int32(1))],
        ignore_index=True,
    )
    return pdf.assign(
        prediction=(pdf.probability >= 0.5).astype("int32"), score=pdf.probability
    )


def test_confusion_matrix_counts_and_undefined_rates(spark):
    records = [
        ("a", 0, 0),
        ("a", 0, 1),
        ("a", 1, 1),
        ("a", 1, 1),
        ("a", 1, 0),
        ("a", 0, 0),
        ("b", 0, 0),
    ]
    df = spark.createDataFrame(records, "trial string, label int, prediction int")
    trial_a, trial_b = sorted(metrics.compute_confusion_matrix(df, ["trial"]).collect())
    assert (trial_a.tn, trial_a.fp, trial_a.fn, trial_a.tp, trial_a.accuracy) == (
        2,
        1,
        1,
        2,
        4 / 6,
    )
    assert (
        trial_b.precision,
        trial_b.recall,
        trial_b.f1_score,
        trial_b.specificity,
    ) == (0, 0, 0, 1)


def test_roc_auc_matches_pairwise_auc(spark, trials):
    df = spark.createDataFrame(trials)
    exact_aucs = {
        row.trial: row.roc_auc for row in metrics.roc_auc(df, ["trial"]).collect()
    }
    intervals = {
        row.trial: row for row in metrics.roc_auc_interval(df, ["trial"]).collect()
    }
    assert exact_aucs.pop("one label") is None and set(intervals) == set(exact_aucs)
    for name, auc in exact_aucs.items():
        trial = trials[trials.trial == name]
        interval = intervals[name]
        assert auc == pytest.approx(
            pairwise_auc(trial.label, trial.probability.clip(1e-6, 1 - 1e-6)), abs=1e-12
        )
        assert interval.auc_low <= auc <= interval.auc_high <= interval.auc_low + 0.02
        assert interval.auc_estimate == pytest.approx(auc, abs=0.005)


def assert_optimal(fit, scores, labels):
    """Assert that the sigmoid fit has converged: an exact Newton step over all rows is negligible."""
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    calibrated = sigmoid(fit.slope * scores + fit.intercept)
    design = np.column_stack(
        [(scores - scores.mean()) / scores.std(), np.ones(len(scores))]
    )
    step = np.linalg.solve(
        design.T * calibrated * (1 - calibrated) @ design,
        design.T @ (calibrated - targets),
    )
    assert np.abs(step).max() < 1e-7 * max(1, abs(fit.slope) * scores.std())
    assert fit.scored_rows == len(scores)
    assert fit.brier_before == pytest.approx(np.mean((scores - labels) ** 2), abs=1e-10)
    assert fit.brier_after == pytest.approx(
        np.mean((calibrated - labels) ** 2), abs=1e-8
    )


def test_sigmoid_fits_converge_for_all_score_distributions(spark, trials):
    fits = fit_sigmoids(spark.createDataFrame(trials), ["trial"]).collect()
    assert sorted(fit.trial for fit in fits) == sorted(
        set(trials.trial) - {"one label"}
    )
    for fit in fits:
        trial = trials[trials.trial == fit.trial]
        assert_optimal(fit, trial.score.to_numpy(), trial.label.to_numpy())


def test_constant_score_calibrates_to_base_rate(spark):
    slope, intercept = fit_sigmoid(
        spark.range(1_000).selectExpr("0.7D AS score", "int(id < 200) AS label")
    )
    assert (slope, sigmoid(intercept)) == (0, pytest.approx(0.2, abs=1e-3))


def test_logged_trials_are_calibrated_and_auc_is_within_bounds(spark, data_dir):
    holdout = pd.read_parquet(f"{data_dir}/holdout_scores.parquet")
    holdout["score"] = holdout.probability.fillna(holdout.prediction).clip(0, 1)
    by_trial = {
        key: group
        for key, group in holdout.groupby("trial_id")
        if group.label.nunique() == 2
    }
    fits = evaluation.calibrate_sigmoid(spark, data_dir).collect()
    assert {fit.trial_id for fit in fits} == {
        key for key, group in by_trial.items() if group.score.nunique() > 1
    }
    for fit in fits:
        assert_optimal(
            fit,
            by_trial[fit.trial_id].score.to_numpy(),
            by_trial[fit.trial_id].label.to_numpy(),
        )
    for row in evaluation.roc_auc_approx(spark, data_dir).collect():
        trial = by_trial.pop(row.trial_id)
        assert (
            row.auc_low
            <= pairwise_auc(trial.label, trial.score.clip(1e-6, 1 - 1e-6))
            <= row.auc_high
        )
    assert not by_trial
