"""Queries that split, sample and rebalance the booking history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrisk.operators import oversampling, sampling
from stayrisk.operators.frames import union_all
from stayrisk.operators.preparation import fit_preprocessor
from stayrisk.operators.summary import Summary
from stayrisk.plans import inputs
from stayrisk.schema import MODEL_INPUTS, SEED
from stayrisk.sources.tables import load

SAMPLE_SIZES = (10_000, 200, 40)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = sampling.TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split bookings into training and test sets, stratified by cancellation label."""
    return sampling.stratified_split(_load_labels(spark, data_dir), test_fraction, seed)


def stratified_sample(
    spark: SparkSession, data_dir: str, size: int = 1_500
) -> DataFrame:
    """Sample exactly ``size`` bookings, stratified by cancellation label."""
    return sampling.stratified_sample(_load_labels(spark, data_dir), size)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign bookings to five shuffled folds, stratified by cancellation label."""
    return sampling.stratified_folds(_load_labels(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw uniform samples in the sizes used for quick clustering and explainer background data."""
    bookings_df = load(spark, data_dir, "bookings").select(
        "booking_id", "hotel", "lead_time"
    )
    return union_all(
        sampling.sample_rows(bookings_df, size).selectExpr(
            f"{size} AS sample_size", "*"
        )
        for size in SAMPLE_SIZES
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each booking so that both classes have the same total weight."""
    return sampling.with_balanced_weights(_load_labels(spark, data_dir))


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each minority-class booking."""
    return oversampling.find_minority_neighbors(
        *_load_prepared_bookings(spark, data_dir)
    )


def smote_nc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic bookings with SMOTE-NC to bring the minority class up to 85% of the majority class."""
    return oversampling.generate_synthetic_rows(
        *_load_prepared_bookings(spark, data_dir)
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = load(spark, data_dir, "bookings").selectExpr(
        "booking_id", "is_canceled AS label"
    )
    return sampling.impute_majority_label(labels_df)


def _load_prepared_bookings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Summary]:
    history_df = inputs.load_history(spark, data_dir)
    preprocessor, summary = fit_preprocessor(history_df, MODEL_INPUTS)
    return preprocessor.transform(history_df), summary
