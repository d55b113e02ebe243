"""Queries for management reports on cancellation risk and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrisk.functions.rules import RULE_INPUTS
from stayrisk.functions.sql import with_columns
from stayrisk.functions.values import trim_whitespace
from stayrisk.jobs.serving import score_and_decide
from stayrisk.models.catalog import LOGISTIC_REGRESSION, fit_model
from stayrisk.models.training_set import NO_OVERSAMPLING_CONFIG
from stayrisk.operators import intake, reports, scenarios
from stayrisk.operators.decisions import apply_decision_rules
from stayrisk.operators.frames import spread
from stayrisk.operators.history import SNAPSHOT_COLUMNS, prepare_history
from stayrisk.operators.metrics import PROBABILITY_OR_PREDICTION
from stayrisk.operators.sampling import stratified_split
from stayrisk.plans import inputs
from stayrisk.sources.tables import load

_MARKET_SEGMENT_COLUMN = "market_segment_type"


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings and room revenue by market segment and risk band, using the saved model."""
    decisions_df = score_and_decide(
        inputs.load_history(spark, data_dir),
        inputs.load_logistic_model(spark, data_dir),
    )
    return reports.revenue_by_band(
        with_columns(
            decisions_df,
            {_MARKET_SEGMENT_COLUMN: trim_whitespace(_MARKET_SEGMENT_COLUMN)},
        ),
        [_MARKET_SEGMENT_COLUMN],
    )


def revenue_at_risk_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end from raw history: train a model, score every booking and aggregate by market segment and risk band."""
    history_df = inputs.load_history(spark, data_dir)
    model = fit_model(
        stratified_split(history_df).filter("split = 'train'"),
        LOGISTIC_REGRESSION,
        NO_OVERSAMPLING_CONFIG,
    )
    return reports.outcomes_by_band(
        with_columns(
            score_and_decide(history_df, model),
            {_MARKET_SEGMENT_COLUMN: trim_whitespace(_MARKET_SEGMENT_COLUMN)},
        ),
        [_MARKET_SEGMENT_COLUMN],
    )


def deposit_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each market segment's risk and expected revenue would change under a uniform deposit policy."""
    history_df = with_columns(
        spread(inputs.load_history(spark, data_dir), "booking_id"),
        {"market": trim_whitespace(_MARKET_SEGMENT_COLUMN)},
    )
    impact_df = scenarios.deposit_policy_impact(
        history_df, inputs.load_logistic_model(spark, data_dir), ["market"]
    )
    return impact_df.withColumnRenamed("market", _MARKET_SEGMENT_COLUMN)


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trial's holdout bookings per risk band and how often the rules override the model's prediction."""
    rule_inputs_df = inputs.load_history(
        spark, data_dir, ("booking_id", *RULE_INPUTS.values())
    )
    scores_df = load(spark, data_dir, "holdout_scores").join(
        rule_inputs_df, "booking_id"
    )
    return reports.rule_outcomes(
        apply_decision_rules(scores_df, PROBABILITY_OR_PREDICTION), ["trial_id"]
    )


def agent_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize booking volume, cancellations, lead time, risk and most common guest segment per travel agency."""
    segment_model = inputs.load_segment_model(spark, data_dir)
    bookings_df = load(spark, data_dir, "bookings").selectExpr("*", "agent AS agency")
    history_df = prepare_history(
        bookings_df, ("agency", "total_guests", *SNAPSHOT_COLUMNS)
    ).filter("agency IS NOT NULL")
    decisions_df = score_and_decide(
        segment_model.assign(spread(history_df, "booking_id")),
        inputs.load_logistic_model(spark, data_dir),
    )
    return reports.risk_profile(
        decisions_df, "agency", len(segment_model.centers)
    ).withColumnRenamed("agency", "agent")


def call_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten guests to call per hotel and day, ranked by revenue at risk."""
    latest_forms_df = intake.accepted(
        intake.get_latest_valid_forms(load(spark, data_dir, "intake_forms"))
    )
    return reports.build_call_queue(
        score_and_decide(latest_forms_df, inputs.load_logistic_model(spark, data_dir))
    )
