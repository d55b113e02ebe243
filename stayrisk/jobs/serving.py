"""Batch jobs that score, review and explain new bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from stayrisk.functions.sql import literal, literals, to_aliased_columns, literal_at
from stayrisk.functions.values import clamp
from stayrisk.jobs.segmentation import load_segments
from stayrisk.jobs.training import BUNDLE, train_if_needed, load_training_history
from stayrisk.models.base import Model
from stayrisk.models.bundle import Bundle, load_bundle
from stayrisk.operators import attribution, decisions, intake, scenarios
from stayrisk.operators.frames import spread
from stayrisk.operators.segments import SegmentModel, attach_segment
from stayrisk.session import run_in_parallel, materialize
from stayrisk.sources import outputs

SCORES = "scores"
DECISIONS = "decisions"
RATIONALE = "rationale"
SCENARIOS = "scenarios"
DRIVERS = "drivers"
EXPLANATIONS = "explanations"
INVALID_FORMS = "quarantine/invalid_forms"

REVIEW_COLUMNS = (
    "form_id",
    "model_probability",
    "adjusted_probability",
    "band",
    "final_label",
    "likely_outcome",
    "confidence",
    "reasons",
    "warnings",
    "segment_name",
)


def prepare_valid_forms(deliveries: DataFrame) -> DataFrame:
    """Deduplicate forms and return the valid ones, normalized and with feature columns added."""
    return intake.accepted(intake.deduplicate_forms(deliveries))


def score_and_decide(bookings_df: DataFrame, model: Model) -> DataFrame:
    """Score bookings and apply the decision rules, keeping the unadjusted score as ``model_probability``."""
    return decisions.apply_decision_rules(
        model.transform(bookings_df)
    ).withColumnRenamed("probability", "model_probability")


def score_forms(deliveries: DataFrame, model: Model, output: str) -> DataFrame:
    """Publish the probability and predicted class of each valid form, and quarantine invalid forms."""
    scored_df = model.transform(prepare_valid_forms(deliveries))
    scores_df = scored_df.selectExpr(
        "form_id", "probability AS cancellation_probability", "prediction"
    )
    return _publish_with_quarantine(scores_df, f"{output}/{SCORES}", deliveries, output)


def review_forms(
    deliveries: DataFrame,
    model: Model,
    segment_model: SegmentModel,
    profiles_df: DataFrame,
    output: str,
) -> DataFrame:
    """Publish the decision, warnings and segment of each valid form, and quarantine invalid forms."""
    reviews_df = _build_reviews(
        prepare_valid_forms(deliveries), model, segment_model, profiles_df
    ).select(*REVIEW_COLUMNS)
    return _publish_with_quarantine(
        reviews_df, f"{output}/{DECISIONS}", deliveries, output
    )


def review_with_deployment(
    deliveries: DataFrame, deployment: str, output: str
) -> DataFrame:
    """Run ``review_forms`` with the models that a training job published to ``deployment``."""
    spark = deliveries.sparkSession
    model = load_bundle(spark, f"{deployment}/{BUNDLE}").model
    return review_forms(deliveries, model, *load_segments(spark, deployment), output)


def review_in_full(deliveries: DataFrame, deployment: str, output: str) -> DataFrame:
    """Publish the decision, rationale, price scenarios and risk drivers for each valid form.

    Requires only the ``deployment`` directory and supports any champion model. Invalid forms are quarantined, and
    a rerun overwrites every table. Returns one row per form, with ``scenarios`` and ``drivers`` as array columns.
    """
    spark = deliveries.sparkSession
    bundle = load_bundle(spark, f"{deployment}/{BUNDLE}")
    forms_df = materialize(spread(prepare_valid_forms(deliveries), "form_id"))

    def publish_decisions() -> DataFrame:
        reviews_df = decisions.with_rationale(
            _build_reviews(forms_df, bundle.model, *load_segments(spark, deployment))
        )
        reviews_df = materialize(
            reviews_df.select(*REVIEW_COLUMNS, "cluster", "risk_up", "risk_down")
        )
        _publish_with_quarantine(
            reviews_df.select(*REVIEW_COLUMNS),
            f"{output}/{DECISIONS}",
            deliveries,
            output,
        )
        outputs.publish_table(
            reviews_df.select("form_id", "risk_up", "risk_down"),
            f"{output}/{RATIONALE}",
        )
        return reviews_df

    def publish_scenarios() -> DataFrame:
        published_df = outputs.publish_table(
            scenarios.price_table(forms_df, bundle.model, "form_id"),
            f"{output}/{SCENARIOS}",
        )
        entries = collect_list(struct(*published_df.drop("form_id").columns))
        return published_df.groupBy("form_id").agg(
            sort_array(entries).alias("scenarios")
        )

    def publish_drivers() -> DataFrame:
        explanation = _compute_explanation(forms_df, bundle, deployment)
        top_drivers_df = attribution.strongest_by_direction(
            explanation, bundle.raw_or_served.encoder, "form_id"
        )
        metadata_exprs = {
            "method": literal(explanation.method),
            "base_value": f"double({literal(explanation.base_value)})",
        }
        published_df = outputs.publish_table(
            top_drivers_df.select("*", *to_aliased_columns(metadata_exprs)),
            f"{output}/{DRIVERS}",
        )
        entries = collect_list(
            struct(
                expr("contribution < 0"),
                struct(*top_drivers_df.columns[1:]).alias("entry"),
            )
        )
        return published_df.groupBy("form_id").agg(
            sort_array(entries)["entry"].alias("drivers")
        )

    decisions_df, scenarios_df, drivers_df = run_in_parallel(
        spark, publish_decisions, publish_scenarios, publish_drivers
    )
    joined_df = decisions_df.join(scenarios_df, "form_id").join(
        drivers_df, "form_id", "left"
    )
    model_name = lit(
        bundle.metadata.get("best_model_name", type(bundle.model.classifier).__name__)
    )
    return joined_df.withColumns(
        {"model_name": model_name, "drivers": coalesce("drivers", array())}
    )


def train_and_review(source: str, deliveries: DataFrame, deployment: str) -> DataFrame:
    """Run ``review_in_full``, first training on the history in ``source`` if the deployment has no model."""
    train_if_needed(deliveries.sparkSession, source, deployment)
    return review_in_full(deliveries, deployment, deployment)


def explain_top_contributions(
    deliveries: DataFrame, deployment: str, output: str
) -> DataFrame:
    """Publish the top 12 feature contributions to each form's uncalibrated score.

    Background data comes from the deployment's snapshot, falling back to its source. If neither
    is available, no background data is used.
    """
    bundle = load_bundle(deliveries.sparkSession, f"{deployment}/{BUNDLE}")
    explanation = _compute_explanation(
        prepare_valid_forms(deliveries), bundle, deployment
    )
    return outputs.publish_table(
        explanation.strongest("form_id"), f"{output}/{EXPLANATIONS}"
    )


def explain_all_contributions(
    deliveries: DataFrame, deployment: str, output: str
) -> DataFrame:
    """Return a sampled Shapley value for every encoded feature of each valid form.

    The background sample is 40 random bookings, listed in ``background_ids``. Supports any published
    classifier, and also publishes each form's top 12 contributions.
    """
    spark = deliveries.sparkSession
    model = load_bundle(spark, f"{deployment}/{BUNDLE}").raw_or_served
    history_df = load_training_history(spark, deployment)
    if history_df is None:
        raise FileNotFoundError(
            f"The deployment in {deployment} has no snapshot, and its source is gone."
        )
    background = attribution.draw_background(history_df, model.encoder)
    explanation = attribution.estimated_shap(
        prepare_valid_forms(deliveries), model, background, "form_id"
    )
    contributions_df = materialize(
        explanation.rows.select("form_id", "feature_values", "contributions")
    )
    outputs.publish_table(
        explanation._replace(rows=contributions_df).strongest("form_id"),
        f"{output}/{EXPLANATIONS}",
    )

    base_value = literal(explanation.base_value)
    # Each sampled permutation ends at the form's own feature values, so base value + contributions = score.
    score = clamp(
        f"aggregate(contributions, {base_value}, (sum, step) -> sum + step)", 0.0, 1.0
    )
    exploded_df = contributions_df.withColumn("probability", expr(score)).selectExpr(
        "*", "posexplode(contributions)"
    )
    return exploded_df.selectExpr(
        "form_id",
        f"{literal_at(explanation.names, 'pos')} AS slot",
        "feature_values[pos] AS slot_value",
        "col AS contribution",
        "probability",
        f"{base_value} AS base_value",
        f"CAST(array({literals(background.ids)}) AS array<bigint>) AS background_ids",
    )


def _build_reviews(
    forms_df: DataFrame,
    model: Model,
    segment_model: SegmentModel,
    profiles_df: DataFrame,
) -> DataFrame:
    decisions_df = decisions.with_warnings(
        decisions.with_decision_labels(score_and_decide(forms_df, model))
    )
    return attach_segment(segment_model.assign(decisions_df), profiles_df)


def _compute_explanation(
    forms_df: DataFrame, bundle: Bundle, deployment: str
) -> attribution.Explanation:
    history_df = load_training_history(forms_df.sparkSession, deployment)
    return attribution.explain(
        forms_df, bundle.raw_or_served, history_df, "form_id", bundle.inputs
    )


def _publish_with_quarantine(
    results_df: DataFrame, table_path: str, deliveries: DataFrame, output: str
) -> DataFrame:
    published_df, _ = run_in_parallel(
        results_df.sparkSession,
        lambda: outputs.publish_table(results_df, table_path),
        lambda: outputs.publish_table(
            intake.get_rejected_forms(intake.deduplicate_forms(deliveries)),
            f"{output}/{INVALID_FORMS}",
        ),
    )
    return published_df
