"""Queries that score bookings with the saved models and apply the business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrisk.jobs import serving
from stayrisk.jobs.segmentation import named_profiles
from stayrisk.operators import decisions, scenarios
from stayrisk.plans import inputs
from stayrisk.session import fresh_folder
from stayrisk.sources.tables import load, stream_forms, get_table_path
from stayrisk.streaming import forms as live


def score_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid forms with the saved logistic model, publish the cancellation probabilities and read them back."""
    model = inputs.load_logistic_model(spark, data_dir)
    return serving.score_forms(
        load(spark, data_dir, "intake_forms"),
        model,
        output_dir or fresh_folder(spark, "scores"),
    )


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid form's cancellation probability from the saved forest model."""
    scored_df = inputs.load_forest_model(spark, data_dir).transform(
        inputs.load_forms(spark, data_dir)
    )
    return scored_df.selectExpr(
        "form_id", "probability AS cancellation_probability", "prediction"
    )


def history_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the guest-history guardrails to each form's score."""
    guarded_df = decisions.apply_guardrails(_score_forms(spark, data_dir))
    return guarded_df.select(
        "form_id", "guarded_probability", "history_floor", "early_review", "reasons"
    )


def risk_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the ten booking adjustments to each form's score."""
    adjusted_df = decisions.apply_adjustments(_score_forms(spark, data_dir))
    return adjusted_df.select("form_id", "adjusted_probability", "reasons")


def risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's risk band, adjusted probability and reason codes."""
    decisions_df = decisions.apply_decision_rules(_score_forms(spark, data_dir))
    return decisions_df.selectExpr(
        "form_id",
        "probability AS model_probability",
        "adjusted_probability",
        "band",
        "reasons",
    )


def risk_rationale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five factors that raise each form's risk and up to five that lower it."""
    rationale_df = decisions.with_rationale(
        decisions.apply_decision_rules(_score_forms(spark, data_dir))
    )
    return rationale_df.select("form_id", "risk_up", "risk_down")


def input_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid forms that trigger at least one input warning."""
    warnings_df = decisions.with_warnings(inputs.load_forms(spark, data_dir))
    return warnings_df.filter("warning_count > 0").select(
        "form_id", "warnings", "warning_count"
    )


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each form under three deposit policies and up to four nightly prices."""
    return scenarios.price_table(
        inputs.load_forms(spark, data_dir),
        inputs.load_logistic_model(spark, data_dir),
        "form_id",
    )


def review_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full desk review of every valid form and read it back."""
    model = inputs.load_logistic_model(spark, data_dir)
    segment_model = inputs.load_segment_model(spark, data_dir)
    profiles_df = named_profiles(
        inputs.load_guest_behavior(spark, data_dir), segment_model
    )
    output_dir = output_dir or fresh_folder(spark, "review")
    return serving.review_forms(
        load(spark, data_dir, "intake_forms"),
        model,
        segment_model,
        profiles_df,
        output_dir,
    )


def score_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available forms and return the decision log. Reusing ``output_dir`` resumes the stream."""
    output_dir = output_dir or fresh_folder(spark, "live")
    model = inputs.load_logistic_model(spark, data_dir)
    live.decide_stream(
        _read_form_stream(spark, data_dir), model, output_dir
    ).awaitTermination()
    return live.get_decision_log_table(output_dir).read(spark)


def stream_band_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available forms and return daily totals per hotel and band. Reusing ``output_dir`` resumes the stream."""
    output_dir = output_dir or fresh_folder(spark, "live")
    model = inputs.load_logistic_model(spark, data_dir)
    live.total_bands(
        _read_form_stream(spark, data_dir), model, output_dir
    ).awaitTermination()
    return live.get_band_totals_table(output_dir).read(spark)


def _score_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_logistic_model(spark, data_dir).transform(
        inputs.load_forms(spark, data_dir)
    )


def _read_form_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_forms(spark, get_table_path(data_dir, "intake_forms"))
