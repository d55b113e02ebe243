"""Queries that fit an encoder on historical bookings and apply it to new bookings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stayrisk.functions.sql import array, literal, literals, lookup
from stayrisk.operators.cleaning import impute_missing, compute_fill_values
from stayrisk.operators.encoding import Encoder, build_encoder, fit_encoder
from stayrisk.operators.intake import deduplicate_forms
from stayrisk.operators.preparation import Preprocessor, fit_preprocessor
from stayrisk.operators.summary import Summary
from stayrisk.plans import inputs
from stayrisk.schema import FORM_FIELDS, MODEL_INPUTS, NUMERIC_INPUTS, TEXT_INPUTS
from stayrisk.session import fresh_folder
from stayrisk.sources.tables import load


def fitted_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the raw forms with the training medians and modes."""
    fields = list(FORM_FIELDS)
    forms_df = deduplicate_forms(load(spark, data_dir, "intake_forms")).select(
        "form_id", *fields
    )
    return impute_missing(
        forms_df,
        compute_fill_values(inputs.load_history(spark, data_dir, fields), fields),
        count_as="filled_fields",
    )


def fold_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's high-cardinality features, with rare and unseen categories mapped to ``Other``."""
    preprocessor, _ = _fit_categorical_preprocessor(spark, data_dir)
    expr_builders = {
        "category string": lambda name: name,
        "folded string": preprocessor.narrowed,
    }
    return _unpivot_inputs(
        inputs.load_forms(spark, data_dir), preprocessor.frequent, expr_builders
    )


def close_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's low-cardinality features, with unseen categories mapped to ``Unknown``."""
    preprocessor, _ = _fit_categorical_preprocessor(spark, data_dir)
    expr_builders = {
        "category string": lambda name: name,
        "closed string": preprocessor.narrowed,
    }
    return _unpivot_inputs(
        inputs.load_forms(spark, data_dir), preprocessor.vocabularies, expr_builders
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each form's low-cardinality features using the training vocabulary."""
    preprocessor, _ = _fit_categorical_preprocessor(spark, data_dir)

    def active_category_expr(name: str) -> str:
        category_expr = preprocessor.narrowed(name)
        return f"IF({category_expr} IN ({literals(preprocessor.vocabularies[name])}), {category_expr}, NULL)"

    def one_hot_expr(name: str) -> str:
        return array(
            f"int({preprocessor.narrowed(name)} = {literal(value)})"
            for value in preprocessor.vocabularies[name]
        )

    expr_builders = {
        "hot_category string": active_category_expr,
        "flags array<int>": one_hot_expr,
    }
    return _unpivot_inputs(
        inputs.load_forms(spark, data_dir), preprocessor.vocabularies, expr_builders
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each form's high-cardinality features as smoothed cancellation rates, with their training row counts."""
    preprocessor, summary = _fit_categorical_preprocessor(spark, data_dir)
    encoder = build_encoder(preprocessor, summary)

    def training_count_expr(name: str) -> str:
        category_counts = {
            value: label_counts.sum()
            for value, label_counts in summary.categories[name].items()
        }
        return lookup(preprocessor.narrowed(name), category_counts, 0)

    expr_builders = {
        "folded string": preprocessor.narrowed,
        "training_rows bigint": training_count_expr,
        "code double": lambda name: encoder.slot_value(encoder.places[name][0], name),
    }
    return _unpivot_inputs(
        inputs.load_forms(spark, data_dir), preprocessor.frequent, expr_builders
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each form's numeric features using the training mean and standard deviation."""
    encoder = fit_encoder(
        inputs.load_history(spark, data_dir, ("label", *NUMERIC_INPUTS)), NUMERIC_INPUTS
    )
    scaled_exprs = (
        f"{encoder.slot_value(slot_index, name)} AS {name}"
        for slot_index, name in enumerate(NUMERIC_INPUTS)
    )
    return inputs.load_forms(spark, data_dir).selectExpr("form_id", *scaled_exprs)


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save all encoders, then return each form's full feature vector with feature names."""
    output_dir = output_dir or fresh_folder(spark, "encoder")
    fit_encoder(inputs.load_history(spark, data_dir), MODEL_INPUTS).publish(
        spark, output_dir
    )
    return Encoder.load(spark, output_dir).slot_table(
        inputs.load_forms(spark, data_dir), "form_id"
    )


def _fit_categorical_preprocessor(
    spark: SparkSession, data_dir: str
) -> tuple[Preprocessor, Summary]:
    return fit_preprocessor(
        inputs.load_history(spark, data_dir, ("label", *TEXT_INPUTS)), TEXT_INPUTS
    )


def _unpivot_inputs(
    forms_df: DataFrame,
    feature_cols: Iterable[str],
    expr_builders: Mapping[str, Callable[[str], str]],
) -> DataFrame:
    """Unpivot to one row per form and feature.

    ``expr_builders`` maps each output column's DDL definition to a function that builds its SQL
    expression from a feature name.
    """
    row_type = f"struct<feature string, {', '.join(expr_builders)}>"
    structs_expr = array(
        f"CAST(struct({literal(name)}, {', '.join(build_expr(name) for build_expr in expr_builders.values())}) AS {row_type})"
        for name in feature_cols
    )
    return forms_df.selectExpr(
        "form_id", f"inline(CAST({structs_expr} AS array<{row_type}>))"
    )
