"""Tests for column canonicalization, imputation, label encoding, feature engineering and schema alignment."""

import datetime

import pytest

from stayrisk.functions.sql import literal
from stayrisk.operators import cleaning, features, intake
from stayrisk.operators.history import prepare_history, load_snapshot_or_history
from stayrisk.schema import FORM_FIELDS, MODEL_INPUTS
from stayrisk.sources import outputs
from tests.conftest import EDGE_CASE_STRINGS
from tests.helpers import column

NAN, INF = float("nan"), float("inf")


def test_literals_round_trip_through_sql(spark):
    values = [
        *EDGE_CASE_STRINGS,
        "a\nb",
        "--",
        -5,
        2**63 - 1,
        -(2**63),
        0.1,
        -1e-300,
        1e300,
        INF,
        -INF,
        None,
    ]
    row = (
        spark.range(1)
        .selectExpr(*(f"{literal(value)} AS c{i}" for i, value in enumerate(values)))
        .first()
    )
    assert list(row) == values


def test_canonicalizes_long_layout_column_names_status_and_month(spark):
    raw_df = spark.createDataFrame(
        [
            (1, 2, "\u00a0July\t", 9.0, INF),
            (0, 1, "july", 10.5, 80.0),
            (2, None, None, None, NAN),
        ],
        "is_canceled int, ` adults ` int, arrival_date_month string, agent double, adr double",
    )
    canonical_df = cleaning.canonicalize(raw_df)
    assert column(canonical_df, "booking_status") == ["Canceled", "Not_Canceled", None]
    assert column(canonical_df, "no_of_adults") == [2.0, 1.0, None]
    assert column(canonical_df, "arrival_month") == [7.0, None, None]
    assert column(canonical_df, "agent") == ["9", "10.5", None]
    assert column(canonical_df, "avg_price_per_room") == [None, 80.0, None]
    assert cleaning.canonicalize(canonical_df).collect() == canonical_df.collect()


def test_imputes_missing_values_with_mode_or_median(spark):
    raw_df = spark.createDataFrame(
        [
            ("b", None, 1.0, None, 2),
            ("a", "", 4.0, None, 5),
            ("", None, NAN, None, None),
            ("", "", None, None, None),
        ],
        "hotel string, country string, lead_time double, no_of_children double, arrival_month int",
    )
    cleaned_df = cleaning.clean(cleaning.canonicalize(raw_df))
    assert column(cleaned_df, "hotel") == ["b", "a", "a", "a"]
    assert column(cleaned_df, "lead_time") == [1.0, 4.0, 2.5, 2.5]
    assert column(cleaned_df, "arrival_month_name") == [
        "February",
        "May",
        "March",
        "March",
    ]
    assert set(
        cleaned_df.select("country", "no_of_children", "deposit_type").collect()
    ) == {("Unknown", 0, "No Deposit")}


def test_prepare_history_handles_empty_input(spark):
    df = prepare_history(
        spark.createDataFrame(
            [], "booking_id bigint, is_canceled int, hotel string, adr double"
        )
    )
    assert df.columns == ["booking_id", "label", *MODEL_INPUTS]
    assert df.isEmpty()


def test_unrecognized_status_gives_null_label_or_raises_in_strict_mode(spark):
    df = spark.createDataFrame(
        [(" Canceled",), ("Not_Canceled",), ("canceled",), (None,)],
        "booking_status string",
    )
    assert column(cleaning.encode_label(df), "label") == [1, 0, None, None]
    with pytest.raises(cleaning.InvalidStatusError, match="canceled"):
        cleaning.encode_label(df, strict=True)
    flags_df = spark.createDataFrame([(1.0,), (0.0,)], "no_show double")
    assert column(
        cleaning.encode_label(flags_df, strict=True, target="no_show"), "label"
    ) == [1, 0]


def test_history_and_deposit_features(spark):
    raw_df = spark.createDataFrame(
        [
            (7, 0, 120.0, "Non Refund"),
            (1, 4, 90.0, " Refundable"),
            (None, 0, 50.0, None),
        ],
        """no_of_previous_cancellations int, no_of_previous_bookings_not_canceled int,
           avg_price_per_room double, deposit_type string""",
    )
    features_df = features.engineer_features(raw_df)
    assert column(features_df, "historical_booking_count") == [7, 5, 0]
    assert column(features_df, "historical_cancellation_ratio") == [1, 0.2, 0]
    assert column(features_df, "net_retention_score") == [-7, 3, 0]
    assert column(features_df, "has_non_refundable_deposit") == [1, 0, 0]
    assert column(features_df, "refundable_price_signal") == [0, 90, 0]
    assert not {"total_nights", "season_category", "arrival_weekday"} & set(
        features_df.columns
    )


def test_lead_time_buckets_include_upper_bound(spark):
    buckets = {
        -1: None,
        7: "Immediate",
        8: "Short",
        30: "Short",
        90: "Medium",
        180: "Long",
        181: "Very Long",
    }
    buckets[0] = "Immediate"
    df = features.engineer_features(
        spark.createDataFrame([(days,) for days in buckets], "lead_time int")
    )
    assert dict(df.collect()) == buckets


def test_invalid_arrival_dates_default_to_monday(spark):
    valid_dates = [(2018, 7, day) for day in range(9, 16)] + [
        (2024, 2, 29),
        (1678, 1, 1),
        (2261, 12, 31),
    ]
    invalid_dates = [
        (2018, 2, 29),
        (2018, 13, 1),
        (2018, 4, 31),
        (2018, 7, 0),
        (1677, 7, 7),
        (2018, 7, 3.5),
        (1e18, 1, 1),
    ]
    dates = [tuple(map(float, date)) for date in valid_dates + invalid_dates]
    df = features.engineer_features(
        spark.createDataFrame(dates, ["arrival_year", "arrival_month", "arrival_date"])
    )
    expected_weekdays = [datetime.date(*date).weekday() for date in valid_dates] + [
        0
    ] * len(invalid_dates)
    assert column(df, "arrival_weekday") == expected_weekdays
    assert column(df, "is_weekend_arrival")[:7] == [0, 0, 0, 0, 1, 1, 0]
    assert column(df, "days_until_weekend")[:7] == [4, 3, 2, 1, 0, 6, 5]


def test_align_columns_adds_drops_and_reorders_columns(spark):
    df = spark.createDataFrame(
        [(5, 30.0, "x")], "id int, lead_time double, remark string"
    )
    target_columns = ["hotel", "booking_changes", "lead_time"]
    aligned_df = features.align_columns(df, target_columns, keep=["id"])
    assert (
        aligned_df.collect()
        == [(5, "Unknown", 0, 30)]
        == features.align_columns(aligned_df, target_columns, keep=["id"]).collect()
    )
    assert features.align_columns(df, None) is df


def test_forms_are_either_accepted_or_rejected(spark):
    valid_form = {
        name: {"string": " x ", "int": 1, "double": 1.0}[dtype]
        for name, dtype in FORM_FIELDS.items()
    }
    overrides = [
        {"country": "unknown", "deposit_type": "\t", "no_of_weekend_nights": 2**31 - 1},
        {"country": "straße"},
        {"no_of_adults": 0, "lead_time": None},
        {"avg_price_per_room": NAN},
    ]
    schema = "form_id bigint, " + ", ".join(
        f"{name} {dtype}" for name, dtype in FORM_FIELDS.items()
    )
    forms_df = spark.createDataFrame(
        [
            {"form_id": i, **valid_form, **override}
            for i, override in enumerate(overrides)
        ],
        schema,
    )
    accepted_df = intake.accepted(forms_df).select(
        "country", "deposit_type", "total_nights"
    )
    assert accepted_df.collect() == [
        ("Unknown", "No Deposit", 2**31),
        ("STRASSE", "x", 2),
    ]
    assert column(intake.get_rejected_forms(forms_df), "bad_fields") == [
        "lead_time,no_of_adults",
        "avg_price_per_room",
    ]


def test_published_snapshot_takes_precedence_over_raw_bookings(spark, tmp_path):
    raw_df = spark.createDataFrame([(3,)], "lead_time int")
    snapshot_path = str(tmp_path / "snapshot")
    assert column(
        load_snapshot_or_history(raw_df, snapshot_path, ["lead_time"]), "lead_time"
    ) == [3]
    outputs.publish_table(
        spark.createDataFrame([(8.0,)], "lead_time double"), snapshot_path
    )
    assert column(
        load_snapshot_or_history(raw_df, snapshot_path, ["lead_time"]), "lead_time"
    ) == [8]
