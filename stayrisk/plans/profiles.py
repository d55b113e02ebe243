"""Queries that profile the model inputs in the booking history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayrisk.operators import exploration, profiling
from stayrisk.operators.frames import spread
from stayrisk.plans import inputs
from stayrisk.schema import MODEL_INPUTS, NUMERIC_INPUTS, TEXT_INPUTS

# Intake form fields that staff select from a dropdown.
DROPDOWN_FIELDS = (
    "hotel",
    "type_of_meal_plan",
    "market_segment_type",
    "distribution_channel",
    "customer_type",
    "deposit_type",
    "room_type_reserved",
)


def infer_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each model input as numeric, low-cardinality categorical or high-cardinality categorical."""
    return profiling.feature_roles(
        inputs.load_history(spark, data_dir, MODEL_INPUTS), MODEL_INPUTS
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max, median and 1st and 99th percentiles of each numeric input."""
    return profiling.numeric_profile(
        inputs.load_snapshot(spark, data_dir, NUMERIC_INPUTS), NUMERIC_INPUTS
    )


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric input per hotel in a single pass, with bounded approximation error."""
    history_df = inputs.load_history(
        spark, data_dir, ("booking_id", "hotel", *NUMERIC_INPUTS)
    )
    return profiling.approx_numeric_profile(
        spread(history_df, "booking_id"), NUMERIC_INPUTS, ["hotel"]
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical input."""
    return profiling.top_values(
        inputs.load_history(spark, data_dir, TEXT_INPUTS), TEXT_INPUTS
    )


def distinct_values(
    spark: SparkSession,
    data_dir: str,
    fallbacks: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Build the intake form's sorted dropdown options, using ``fallbacks`` for fields with no values."""
    return profiling.build_option_lists(
        inputs.load_history(spark, data_dir, DROPDOWN_FIELDS),
        DROPDOWN_FIELDS,
        fallbacks,
    )


def intake_support_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new bookings with values outside the historical range or categories, per input."""
    return profiling.check_feature_support(
        inputs.load_history(spark, data_dir),
        inputs.load_forms(spark, data_dir),
        MODEL_INPUTS,
    )


def cancellation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's distribution and the cancellation rate per bin or category."""
    return exploration.cancellation_patterns(
        inputs.load_history(spark, data_dir), MODEL_INPUTS
    )


def input_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric inputs and the label to identify predictive and redundant features."""
    columns = ("label", *NUMERIC_INPUTS)
    return exploration.correlations(
        inputs.load_history(spark, data_dir, ("booking_id", *columns)), columns
    )
