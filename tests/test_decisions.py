"""Tests for the business decision rules and the query plans that apply them."""

import pytest
from stayrisk.operators import decisions
from stayrisk.operators.sampling import stratified_split
from stayrisk.plans import inputs, reports
from stayrisk.sources.tables import load

CANCELS = "no_of_previous_cancellations"
STAYS = "no_of_previous_bookings_not_canceled"

BASELINE_BOOKING = {
    CANCELS: 0,
    STAYS: 0,
    "repeated_guest": 0,
    "booking_changes": 0,
    "days_in_waiting_list": 0,
    "required_car_parking_space": 0,
    "no_of_special_requests": 1,
    "no_of_weekend_nights": 1,
    "no_of_week_nights": 2,
    "lead_time": 45.0,
    "avg_price_per_room": 95.0,
    "market_segment_type": "Aviation",
    "deposit_type": "No Deposit",
}

# Each case is (overrides to BASELINE_BOOKING, model probability, expected (adjusted probability, band, reasons)).
CASES = [
    ({}, 0.6, (0.6, "High Risk", "")),
    ({}, 0.4, (0.4, "Low Risk", "")),
    ({}, 1.0, (0.99, "High Risk", "")),
    ({CANCELS: 1}, 0.2, (0.805, "High Risk", "no_kept_stays")),
    (
        {CANCELS: 4},
        0.2,
        (0.90, "High Risk", "no_kept_stays,repeat_canceller,cancels_4,ratio_high"),
    ),
    (
        {CANCELS: 7},
        0.28,
        (0.955, "High Risk", "no_kept_stays,repeat_canceller,cancels_6,ratio_high"),
    ),
    ({CANCELS: 2, STAYS: 1}, 0.1, (0.53, "Manual Review", "cancels_exceed_stays")),
    (
        {CANCELS: 20, STAYS: 19, "lead_time": 300.0},
        0.52,
        (0.62, "Manual Review", "cancels_exceed_stays,ratio_moderate,history_even"),
    ),
    (
        {CANCELS: 2, STAYS: 2, "lead_time": 0.0},
        0.8,
        (0.72, "High Risk", "ratio_moderate,history_even,lead_short"),
    ),
    (
        {CANCELS: 2, STAYS: 8, "market_segment_type": " Direct"},
        0.46,
        (0.30, "Low Risk", "history_good,segment_stable"),
    ),
    ({CANCELS: 1, STAYS: 2}, 0.5, (0.5, "Manual Review", "")),
    ({"lead_time": 7.9}, 0.5, (0.42, "Manual Review", "lead_short")),
    (
        {"lead_time": 180.0, "required_car_parking_space": 1},
        0.98,
        (0.87, "High Risk", "lead_very_long,parking"),
    ),
    (
        {"market_segment_type": "Groups", "repeated_guest": 1},
        0.5,
        (0.38, "Low Risk", "repeat_guest"),
    ),
    (
        {"deposit_type": "Refundable", "avg_price_per_room": 220.0},
        0.5,
        (0.65, "High Risk", "refundable,refundable_220"),
    ),
    (
        {"deposit_type": " ", "avg_price_per_room": 180.0},
        0.5,
        (0.53, "Manual Review", "no_deposit_180"),
    ),
    (
        {"no_of_week_nights": 6, "days_in_waiting_list": 7},
        0.5,
        (0.555, "Manual Review", "long_stay,some_wait"),
    ),
    (
        {"booking_changes": 4, "no_of_special_requests": None},
        0.5,
        (0.61, "High Risk", "no_requests,many_changes"),
    ),
    ({CANCELS: 9}, None, (None, None, None)),
    ({}, float("nan"), (None, None, None)),
]


@pytest.fixture(scope="module")
def decided(spark):
    df = spark.createDataFrame(
        [
            BASELINE_BOOKING | overrides | {"probability": score}
            for overrides, score, _ in CASES
        ]
    )
    return (
        decisions.apply_decision_rules(df)
        .select("adjusted_probability", "band", "reasons")
        .collect()
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_rules_produce_expected_decision(decided, case):
    assert tuple(decided[case]) == pytest.approx(CASES[case][2])


def test_decisions_for_typical_direct_bookings(spark):
    committed = {
        "repeated_guest": 1,
        "required_car_parking_space": 1,
        "no_of_special_requests": 2,
    }
    speculative = {
        "lead_time": 220.0,
        "market_segment_type": "Online TA",
        "no_of_special_requests": 0,
    }
    cases = [
        (committed, 0.49, 0.12, "Low Risk"),
        (speculative, 0.44, 0.68, "High Risk"),
        ({"deposit_type": "Non Refund"}, 0.44, 0.33, "Low Risk"),
        (
            {"deposit_type": "Refundable", "avg_price_per_room": 220.0},
            0.49,
            0.59,
            "Manual Review",
        ),
        ({"deposit_type": "Refundable", CANCELS: 1}, 0.90, 0.90, "High Risk"),
        (
            {"deposit_type": "Refundable", CANCELS: 1, "avg_price_per_room": 260.0},
            0.90,
            0.99,
            "High Risk",
        ),
        ({"booking_changes": 0}, 0.52, 0.47, "Manual Review"),
        ({"booking_changes": 4}, 0.52, 0.53, "Manual Review"),
        ({CANCELS: 5, STAYS: 4}, 0.52, 0.62, "Manual Review"),
        ({CANCELS: 2}, 0.80, 0.83, "High Risk"),
        ({CANCELS: 6}, 0.80, 0.93, "High Risk"),
    ]
    direct_booking = BASELINE_BOOKING | {"market_segment_type": "Direct"}
    df = spark.createDataFrame(
        [
            direct_booking | overrides | {"probability": score}
            for overrides, score, *_ in cases
        ]
    )
    actual = (
        decisions.apply_decision_rules(df)
        .select("adjusted_probability", "band")
        .collect()
    )
    assert actual == [(pytest.approx(adjusted), band) for *_, adjusted, band in cases]


def test_risk_is_non_decreasing_in_cancellation_count(spark):
    df = spark.createDataFrame(
        [BASELINE_BOOKING | {CANCELS: count, "probability": 0.7} for count in range(12)]
    )
    risks = [
        row.adjusted_probability for row in decisions.apply_decision_rules(df).collect()
    ]
    assert risks == sorted(risks)


def test_missing_columns_default_to_zero_and_intermediate_columns_are_dropped(spark):
    result_df = decisions.apply_decision_rules(
        spark.createDataFrame([(0.5,)], "probability double")
    )
    assert result_df.columns == [
        "probability",
        "adjusted_probability",
        "band",
        "reasons",
    ]
    assert result_df.first().reasons == "lead_short,no_requests"


def test_confidence_tier_bounds_are_inclusive(spark):
    tiers = {
        0.15: "confident",
        0.16: "moderate",
        0.4: "borderline",
        0.6: "borderline",
        0.85: "confident",
        None: None,
    }
    df = spark.createDataFrame(
        [(score, "Low Risk") for score in tiers],
        "adjusted_probability double, band string",
    )
    assert (
        dict(
            decisions.with_decision_labels(df)
            .select("adjusted_probability", "confidence")
            .collect()
        )
        == tiers
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_load_history_prunes_unused_columns(spark, data_dir, capsys):
    plan = get_query_plan(
        inputs.load_history(spark, data_dir, ["total_guests"]), capsys
    )
    assert "ReadSchema: struct<adults:int,children:double>" in plan


def test_trained_model_risk_bands_separate_cancellation_rates(spark, data_dir):
    totals = (
        reports.revenue_at_risk_trained(spark, data_dir)
        .toPandas()
        .sum(numeric_only=True)
    )
    assert (
        totals.bookings
        == totals.high_bookings + totals.review_bookings + totals.low_bookings
        == 2_000
    )
    assert totals.room_revenue == pytest.approx(
        totals.high_revenue + totals.review_revenue + totals.low_revenue
    )
    assert totals.high_canceled / totals.high_bookings >= 0.55
    assert totals.low_canceled / totals.low_bookings <= 0.22
