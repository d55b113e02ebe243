"""Booking feature engineering, shared by training and scoring."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stayrisk.functions.dates import FRIDAY, SATURDAY, season, weekday
from stayrisk.functions.sql import case_when, literal, quoted, with_columns
from stayrisk.functions.values import normalize_deposit_type
from stayrisk.schema import TEXT_COLUMNS, UNKNOWN

# Bin label -> exclusive lower bound in nights or days, in descending order.
STAY_LENGTH_BINS = {"Long": 8, "Medium": 4, "Short": 1, "Very Short": -1}
LEAD_TIME_BINS = {
    "Very Long": 180,
    "Long": 90,
    "Medium": 30,
    "Short": 7,
    "Immediate": -1,
}


class Feature(NamedTuple):
    """A derived column, defined by its input columns and a SQL expression over them."""

    inputs: tuple[str, ...]
    expression: str


def _bucketize_expr(value_expr: str, bins: Mapping[str, int]) -> str:
    return case_when(
        (f"{value_expr} > {lower_bound}", literal(label))
        for label, lower_bound in bins.items()
    )


_DEPOSIT_COLUMNS = ("deposit_type",)
_DEPOSIT_PRICE_COLUMNS = ("deposit_type", "avg_price_per_room")
_GUEST_COUNT_COLUMNS = ("no_of_adults", "no_of_children")
_STAY_COLUMNS = ("no_of_weekend_nights", "no_of_week_nights")
_HISTORY_COLUMNS = (
    "no_of_previous_cancellations",
    "no_of_previous_bookings_not_canceled",
)
_ARRIVAL_COLUMNS = ("arrival_year", "arrival_month", "arrival_date")

_IS_REFUNDABLE = "int(deposit_type = 'Refundable')"
_IS_NON_REFUNDABLE = "int(deposit_type = 'Non Refund')"
_TOTAL_NIGHTS = "(double(no_of_weekend_nights) + no_of_week_nights)"
_CANCELED, _KEPT = (f"coalesce(double({name}), 0D)" for name in _HISTORY_COLUMNS)
_PAST_BOOKINGS_DENOMINATOR = f"IF({_CANCELED} + {_KEPT} = 0, 1D, {_CANCELED} + {_KEPT})"
_WEEKDAY = weekday(*_ARRIVAL_COLUMNS)

FEATURES = {
    "has_refundable_deposit": Feature(_DEPOSIT_COLUMNS, _IS_REFUNDABLE),
    "has_non_refundable_deposit": Feature(_DEPOSIT_COLUMNS, _IS_NON_REFUNDABLE),
    "refundable_price_signal": Feature(
        _DEPOSIT_PRICE_COLUMNS, f"double(avg_price_per_room) * {_IS_REFUNDABLE}"
    ),
    "non_refundable_price_signal": Feature(
        _DEPOSIT_PRICE_COLUMNS, f"double(avg_price_per_room) * {_IS_NON_REFUNDABLE}"
    ),
    "historical_booking_count": Feature(_HISTORY_COLUMNS, f"{_CANCELED} + {_KEPT}"),
    "historical_cancellation_ratio": Feature(
        _HISTORY_COLUMNS, f"{_CANCELED} / {_PAST_BOOKINGS_DENOMINATOR}"
    ),
    "historical_non_cancellation_ratio": Feature(
        _HISTORY_COLUMNS, f"{_KEPT} / {_PAST_BOOKINGS_DENOMINATOR}"
    ),
    "net_retention_score": Feature(_HISTORY_COLUMNS, f"{_KEPT} - {_CANCELED}"),
    "is_family": Feature(_GUEST_COUNT_COLUMNS, "IF(no_of_children > 0, 1, 0)"),
    "total_nights": Feature(_STAY_COLUMNS, _TOTAL_NIGHTS),
    "lead_time_bucket": Feature(
        ("lead_time",), _bucketize_expr("lead_time", LEAD_TIME_BINS)
    ),
    "total_guests": Feature(
        _GUEST_COUNT_COLUMNS, "double(no_of_adults) + no_of_children"
    ),
    "stay_duration_category": Feature(
        _STAY_COLUMNS, _bucketize_expr(_TOTAL_NIGHTS, STAY_LENGTH_BINS)
    ),
    "season_category": Feature(("arrival_month_name",), season("arrival_month_name")),
    "arrival_weekday": Feature(_ARRIVAL_COLUMNS, _WEEKDAY),
    "is_weekend_arrival": Feature(
        _ARRIVAL_COLUMNS, f"int({_WEEKDAY} IN ({FRIDAY}, {SATURDAY}))"
    ),
    "days_until_weekend": Feature(_ARRIVAL_COLUMNS, f"pmod({FRIDAY} - {_WEEKDAY}, 7)"),
}


def source_columns(columns: Iterable[str]) -> set[str]:
    """Return the source columns required for ``columns``, resolving derived features to their inputs."""
    return {
        source
        for name in columns
        for source in (FEATURES[name].inputs if name in FEATURES else (name,))
    }


def derive_features(
    df: DataFrame, feature_names: Collection[str] = FEATURES
) -> DataFrame:
    """Add or recompute the requested features whose inputs exist. Expects a normalized ``deposit_type``."""
    available_columns = set(df.columns)
    return with_columns(
        df,
        {
            name: feature.expression
            for name, feature in FEATURES.items()
            if name in feature_names and available_columns.issuperset(feature.inputs)
        },
    )


def engineer_features(df: DataFrame) -> DataFrame:
    """Add every feature whose inputs exist. Expects canonical column names; the data need not be cleaned."""
    if "deposit_type" in df.columns:
        df = with_columns(df, {"deposit_type": normalize_deposit_type("deposit_type")})
    return derive_features(df)


def align_columns(
    df: DataFrame, inputs: Sequence[str] | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` followed by ``inputs``, or return ``df`` unchanged if no inputs are given.

    Missing input columns default to Unknown for text and 0 otherwise.
    """
    if not inputs:
        return df
    available_columns = set(df.columns)
    return df.selectExpr(
        *map(quoted, keep),
        *(
            (
                quoted(name)
                if name in available_columns
                else f"{literal(missing_column_default(name))} AS {quoted(name)}"
            )
            for name in inputs
        ),
    )


def missing_column_default(name: str) -> str | float:
    """Return the default value for an input column that is missing from the schema."""
    return UNKNOWN if name in TEXT_COLUMNS else 0.0
