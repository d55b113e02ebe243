"""Queries that evaluate logged holdout scores and the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrisk.functions.values import clamp, trim_or_default
from stayrisk.operators import leaderboard, metrics
from stayrisk.operators.calibration import fit_sigmoids
from stayrisk.plans import inputs
from stayrisk.schema import UNKNOWN
from stayrisk.session import fresh_folder
from stayrisk.sources import outputs
from stayrisk.sources.tables import load

_CONFUSION_MATRIX_RATES = ("accuracy", "precision", "recall", "specificity")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's confusion matrix from its logged predictions."""
    confusion_df = metrics.compute_confusion_matrix(
        load(spark, data_dir, "holdout_scores"), ["trial_id"]
    )
    return confusion_df.select(
        "trial_id", *metrics.CONFUSION_COUNTS, "total", *_CONFUSION_MATRIX_RATES
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per trial and market segment."""
    segments_df = load(spark, data_dir, "bookings").select(
        "booking_id", "market_segment"
    )
    scores_df = (
        load(spark, data_dir, "holdout_scores")
        .join(segments_df, "booking_id", "left")
        .selectExpr(
            "trial_id",
            "label",
            "prediction",
            f"{trim_or_default('market_segment', UNKNOWN)} AS market_segment",
        )
    )
    return metrics.compute_confusion_matrix(
        scores_df, ["trial_id", "market_segment"]
    ).selectExpr(
        "trial_id",
        "market_segment",
        "total AS scored_rows",
        "accuracy",
        "precision",
        "recall",
        "f1_score",
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each trial."""
    return metrics.roc_auc(load(spark, data_dir, "holdout_scores"), ["trial_id"])


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each trial's ROC AUC from a histogram, with bounds guaranteed to contain the exact value."""
    return metrics.roc_auc_interval(
        load(spark, data_dir, "holdout_scores"), ["trial_id"]
    )


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss and Brier score for each trial."""
    return metrics.compute_losses(load(spark, data_dir, "holdout_scores"), ["trial_id"])


def calibrate_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibrator for each trial and report the Brier score improvement."""
    score_expr = clamp(metrics.PROBABILITY_OR_PREDICTION, 0.0, 1.0)
    return fit_sigmoids(
        load(spark, data_dir, "holdout_scores").selectExpr(
            "*", f"{score_expr} AS score"
        ),
        ["trial_id"],
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each benchmark run's models by composite score, publish the result as CSV and read it back."""
    return outputs.publish_report(
        _rank_trials(spark, data_dir), output or fresh_folder(spark, "leaderboard")
    )


def metric_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best model by composite score, ROC AUC, F1 and accuracy."""
    return leaderboard.metric_leaders(
        _rank_trials(spark, data_dir), ["run_id"], ["trial_id", "model_name"]
    )


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-hotel confusion matrices for both saved models on the labelled booking history."""
    logistic_scored_df = inputs.load_logistic_model(spark, data_dir).transform(
        inputs.load_history(spark, data_dir)
    )
    scored_df = inputs.load_forest_model(spark, data_dir).transform(
        logistic_scored_df.withColumnRenamed("prediction", "logistic")
    )
    predictions_df = scored_df.selectExpr(
        "hotel",
        "label",
        "stack(2, 'Logistic Regression', logistic, 'Random Forest', prediction) AS (model_name, prediction)",
    )
    group_cols = ["model_name", "hotel"]
    return metrics.compute_confusion_matrix(predictions_df, group_cols).select(
        *group_cols, *metrics.CONFUSION_COUNTS, *_CONFUSION_MATRIX_RATES
    )


def _rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics_df = metrics.quality(
        load(spark, data_dir, "holdout_scores"), ["trial_id"]
    ).filter("roc_auc IS NOT NULL")
    trials_df = load(spark, data_dir, "benchmark_trials").join(metrics_df, "trial_id")
    trials_df = trials_df.select(
        "trial_id", "run_id", "model_name", "complexity", *leaderboard.WEIGHTS
    )
    return leaderboard.rank_models(trials_df, ["run_id"], ["model_name", "trial_id"])
