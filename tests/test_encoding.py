"""Tests for fitted imputation, rare-category grouping and feature encoding."""

import json

import numpy as np
import pytest

from stayrisk.functions.sql import to_aliased_columns
from stayrisk.operators.encoding import Encoder, fit_encoder, smoothed_target_rate
from stayrisk.operators.preparation import fit_preprocessor
from stayrisk.operators.summary import (
    DEFAULT_ENCODING_CONFIG,
    Moments,
    summarize,
    summarize_with_medians,
)
from stayrisk.schema import MODEL_INPUTS
from tests.helpers import column

INPUTS = ["price", "flat", "meal", "agent"]


@pytest.fixture(scope="module")
def training_rows(spark):
    return spark.range(0, 3_000, 1, 3).selectExpr(
        "int(id % 3 = 0) AS label",
        "IF(id % 10 = 0, NULL, id * 0.5D) AS price",
        "0.1D AS flat",
        "element_at(array('BB', 'BB', 'Unknown', '', NULL), int(id % 5) + 1) AS meal",
        """CASE WHEN id < 1000 THEN 'big' WHEN id < 1010 THEN 'ten' WHEN id < 1019 THEN 'nine'
                ELSE string(id) END AS agent""",
    )


def test_rare_and_unseen_values_are_replaced(spark, training_rows):
    preprocessor, _ = fit_preprocessor(training_rows, INPUTS)
    records = [
        ("x", None, "HB", "ten"),
        ("2", 1.0, None, "nine"),
        (None, 1.0, "", "Unknown"),
        ("3", 1.0, "BB", None),
    ]
    preprocessed_df = preprocessor.transform(
        spark.createDataFrame(
            records, "price string, flat double, meal string, agent string"
        )
    )
    expected = [
        (750, 0.1, "Unknown", "ten"),
        (2, 1, "BB", "Other"),
        (750, 1, "BB", "Unknown"),
        (3, 1, "BB", "big"),
    ]
    assert (
        preprocessed_df.collect()
        == expected
        == preprocessor.transform(preprocessed_df).collect()
    )


def test_summary_caps_categories_and_matches_preprocessed_data(training_rows):
    assert (
        len(summarize(training_rows, INPUTS).categories["agent"])
        == DEFAULT_ENCODING_CONFIG.most_categories + 1
    )
    preprocessor, derived_summary = fit_preprocessor(training_rows, INPUTS)
    measured_summary = summarize(preprocessor.transform(training_rows), INPUTS)
    np.testing.assert_equal(derived_summary.categories, measured_summary.categories)
    for name, class_moments in measured_summary.numbers.items():
        for measured, derived in zip(class_moments, derived_summary.numbers[name]):
            assert vars(measured) == pytest.approx(vars(derived))


@pytest.mark.parametrize("label", ["int(id % 3 = 0)", "1"])
def test_moments_pooled_from_median_histogram_are_exact(spark, label):
    columns = {
        "wide": "pow(id - 900, 5)",
        "far": "1e9 + sin(id)",
        "gaps": "IF(id % 3 = 0, NULL, id)",
        "flat": "0.1D",
    }
    df = spark.range(0, 2_000, 1, 3).select(
        *to_aliased_columns({"label": label, "void": "double('NaN')", **columns})
    )
    summary, medians = summarize_with_medians(df, ["void", *columns])
    pdf = df.toPandas()
    assert medians == pytest.approx(pdf[list(columns)].median().to_dict(), rel=1e-15)
    assert summary.sizes == tuple(np.bincount(pdf.label)) and summary.numbers[
        "void"
    ] == (Moments(), Moments())
    assert summary.numbers["flat"][1] == Moments(summary.sizes[1], 0.1, 0.0)
    for name in columns:
        for class_label, moments in enumerate(summary.numbers[name]):
            values = pdf[name][pdf.label == class_label].dropna()
            expected = (
                Moments(len(values), values.mean(), values.var(ddof=0))
                if len(values)
                else Moments()
            )
            assert vars(moments) == pytest.approx(vars(expected))
    assert summarize_with_medians(df.limit(0), list(columns))[0].sizes == (0, 0)


def test_encodes_unseen_constant_and_missing_inputs(spark, training_rows):
    encoder = fit_encoder(training_rows, INPUTS)
    input_df = spark.createDataFrame(
        [(1, 0.1, "HB", "Unknown")], "id int, flat double, meal string, agent string"
    )
    slot_values = dict(
        encoder.slot_table(input_df, "id").select("slot", "slot_value").collect()
    )
    assert slot_values == {
        "num__price": -encoder.slots[0].mean / encoder.slots[0].scale,
        "num__flat": 0,
        "low_cat__meal_BB": 0,
        "low_cat__meal_Unknown": 1,
        "high_cat__agent": 1 / 3,
    }


def test_target_encoding_shrinks_small_categories_toward_prior():
    assert smoothed_target_rate(0, 0, prior=0.3) == 0.3
    assert smoothed_target_rate(0, 20, prior=0.3) == pytest.approx(0.65)
    assert smoothed_target_rate(0, 2_000, prior=0.3) == pytest.approx(1)


def test_sql_and_numpy_encodings_match_after_json_round_trip(history, forms):
    encoder = fit_encoder(history, MODEL_INPUTS)
    loaded_encoder = Encoder.from_document(
        json.loads(json.dumps(encoder.to_document()))
    )
    encoded_df = forms.selectExpr(
        f"{encoder.vector(forms)} AS slots",
        f"{loaded_encoder.compact(forms)} AS compact",
    )
    np.testing.assert_array_equal(
        column(encoded_df, "slots"),
        loaded_encoder.expand(np.array(column(encoded_df, "compact"))),
    )
