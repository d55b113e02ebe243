"""Cleaned booking history with engineered features, used as input by downstream jobs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from stayrisk.functions.sql import quoted, with_columns
from stayrisk.operators.cleaning import canonicalize, clean
from stayrisk.operators.features import (
    FEATURES,
    align_columns,
    derive_features,
    source_columns,
)
from stayrisk.schema import BOOKING_COLUMNS, CANCELED, MODEL_INPUTS
from stayrisk.sources import outputs

SNAPSHOT_COLUMNS = ("booking_id", "label", *MODEL_INPUTS)
ENRICHED_COLUMNS = ("booking_id", *BOOKING_COLUMNS, *FEATURES)

# Cleaned columns that are derived from another source column.
_SOURCE_COLUMN_BY_DERIVED = {
    "label": "booking_status",
    "arrival_month_name": "arrival_month",
}


def available_inputs(
    columns: Collection[str], requested_inputs: Sequence[str]
) -> tuple[str, ...]:
    """Return the requested inputs that can be built from these canonical columns after cleaning, preserving order."""
    cleaned_columns = {
        *columns,
        "deposit_type",
        *(
            name
            for name, source in _SOURCE_COLUMN_BY_DERIVED.items()
            if source in columns
        ),
    }
    return tuple(
        name for name in requested_inputs if cleaned_columns >= source_columns([name])
    )


def prepare_history(
    raw_df: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Clean raw bookings in either source schema and derive the requested ``columns``.

    Only the required source columns are read and have imputation values computed. ``label`` is 1
    for a canceled booking and 0 otherwise.
    """
    canonical_df = canonicalize(raw_df)
    required_columns = {
        _SOURCE_COLUMN_BY_DERIVED.get(name, name) for name in source_columns(columns)
    }
    features_df = derive_features(
        clean(
            canonical_df.select(
                *(
                    quoted(name)
                    for name in canonical_df.columns
                    if name in required_columns
                )
            )
        ),
        columns,
    )
    if "label" in columns and "booking_status" in features_df.columns:
        features_df = with_columns(
            features_df, {"label": f"int(booking_status = '{CANCELED}')"}
        )
    return align_columns(features_df, columns)


def load_snapshot_or_history(
    raw_df: DataFrame, snapshot_path: str, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Read ``columns`` from the feature snapshot if it is published; otherwise derive them from the raw bookings."""
    if outputs.is_published(raw_df.sparkSession, snapshot_path):
        return outputs.read_table(raw_df.sparkSession, snapshot_path).select(*columns)
    return prepare_history(raw_df, columns)
