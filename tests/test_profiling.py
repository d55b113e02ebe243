"""Tests for exact and approximate column statistics."""

import numpy as np
import pandas as pd
import pytest

from stayrisk.operators import profiling
from stayrisk.operators.quantiles import exact_quantiles
from stayrisk.plans import profiles
from stayrisk.schema import NUMERIC_INPUTS


def test_quantiles_are_exact_for_any_distribution(spark):
    rng, num_rows = np.random.default_rng(1), 6_000
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=num_rows),
            "crowded": 1 + rng.integers(0, 5_000, num_rows) * np.finfo(float).eps,
            "wide": rng.choice([-1, 1], num_rows)
            * 10 ** rng.uniform(-12, 14, num_rows),
            "hot": np.where(
                rng.random(num_rows) < 1 / 3, 7.25, rng.uniform(7.249, 7.251, num_rows)
            ),
            "gappy": rng.choice([np.nan, np.inf, -np.inf, -0.0, 0.0, 2.0], num_rows),
            "single": np.r_[4.0, np.full(num_rows - 1, np.nan)],
            "absent": np.nan,
        }
    )
    probabilities = [0, 0.01, 0.37, 0.5, 0.99, 1]
    actual = exact_quantiles(
        spark.createDataFrame(pdf).repartition(5), list(pdf), probabilities
    )
    assert set(actual) == set(pdf) - {"absent"}
    for name, quantiles in actual.items():
        expected = np.quantile(pdf[name][np.isfinite(pdf[name])], probabilities)
        np.testing.assert_allclose(quantiles, expected, rtol=1e-15, err_msg=name)


def test_low_cardinality_threshold_is_ten_distinct_values(spark):
    columns = (
        "string(id % 10) AS ten",
        "string(id % 11) AS eleven",
        "string(NULL) AS none",
    )
    df = spark.range(22).selectExpr("id", *columns)
    assert set(profiling.feature_roles(df, df.columns).collect()) == {
        ("id", "numeric", None),
        ("ten", "low", 10),
        ("eleven", "high", 11),
        ("none", "low", 0),
    }


def test_fallback_options_apply_only_to_null_or_missing_columns(spark):
    df = spark.createDataFrame(
        [("b", None), ("B", None), ("b", None)], "hotel string, meal string"
    )
    fallbacks = {"hotel": ["z"], "meal": ["HB", "BB"], "room": ["A"]}
    assert sorted(
        profiling.build_option_lists(df, list(fallbacks), fallbacks).collect()
    ) == [
        ("hotel", "B", 1),
        ("hotel", "b", 2),
        ("meal", "BB", 2),
        ("meal", "HB", 1),
        ("room", "A", 1),
    ]


def test_long_option_lists_are_numbered_across_partitions(spark):
    df = spark.range(150_000).selectExpr(
        "format_string('%06d %s', id + 1, md5(string(id))) AS remark"
    )
    options_df = profiling.build_option_lists(df, ["remark"])
    assert options_df.selectExpr(
        "count(*)", "count_if(int(left(category, 6)) = position)"
    ).first() == (150_000, 150_000)


def test_approximate_profile_is_within_error_bounds(spark, data_dir, history):
    by_hotel = dict(list(history.toPandas().groupby("hotel")))
    profile = profiles.numeric_profile_approx(spark, data_dir).collect()
    assert len(profile) == len(by_hotel) * len(NUMERIC_INPUTS)
    for row in profile:
        values = by_hotel[row.hotel][row.feature]
        assert (row.bookings, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.05)
        for probability, estimate in (
            (0.01, row.q01),
            (0.5, row.median),
            (0.99, row.q99),
        ):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1
