"""Normalization and validation of booking forms submitted at front desks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayrisk.functions.sql import literal, with_columns
from stayrisk.functions.values import finite_or_null, trim_or_default
from stayrisk.operators.features import derive_features
from stayrisk.operators.frames import top_n_per_group
from stayrisk.schema import (
    FORM_FIELDS,
    MODEL_INPUTS,
    NO_DEPOSIT,
    SEGMENT_INPUTS,
    UNKNOWN,
)
from stayrisk.session import ship_package

TEXT_FIELDS = tuple(
    name for name, sql_type in FORM_FIELDS.items() if sql_type == "string"
)

# Minimum valid value of each numeric field; a booking needs at least one adult.
FIELD_MINIMUMS = {
    name: int(name == "no_of_adults") for name in FORM_FIELDS if name not in TEXT_FIELDS
}

_FIELD_CHECKS = {
    name: f"{finite_or_null(name) if FORM_FIELDS[name] == 'double' else name} >= {minimum}"
    for name, minimum in FIELD_MINIMUMS.items()
}
_IS_VALID = " AND ".join(_FIELD_CHECKS.values())
_BAD_FIELDS = (
    "concat_ws(',', "
    + ", ".join(
        f"IF({condition}, NULL, '{name}')" for name, condition in _FIELD_CHECKS.items()
    )
    + ")"
)


def deduplicate_forms(forms_df: DataFrame) -> DataFrame:
    """Deduplicate by ``form_id``; redelivered forms are exact copies. Streaming state holds only the ids."""
    if not forms_df.isStreaming:
        # Deduplicating by key rather than by whole row lets Spark prune unused columns.
        return forms_df.dropDuplicates(["form_id"])
    # Streaming deduplication has no map-side step, so a repeatedly resent form would overload one task.
    ship_package(forms_df.sparkSession)
    return forms_df.mapInArrow(_deduplicate_batches, forms_df.schema).dropDuplicates(
        ["form_id"]
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(
                batch["form_id"].to_numpy(zero_copy_only=False), return_index=True
            )[1]
        )


def newest_per_session(rows: DataFrame) -> DataFrame:
    """Return the latest row for each desk session, breaking ties by highest ``form_id``."""
    return top_n_per_group(
        rows, ["session_id"], "submitted_at DESC, form_id DESC", 1
    ).drop("rank")


def get_latest_valid_forms(forms_df: DataFrame) -> DataFrame:
    """Return the latest valid form for each desk session."""
    return newest_per_session(forms_df.filter(_IS_VALID))


def _normalize_text_fields(forms_df: DataFrame) -> DataFrame:
    trimmed_df = with_columns(
        forms_df,
        {
            name: trim_or_default(
                name, NO_DEPOSIT if name == "deposit_type" else UNKNOWN
            )
            for name in TEXT_FIELDS
        },
    )
    country_expr = f"coalesce(nullif(upper(country), {literal(UNKNOWN.upper())}), {literal(UNKNOWN)})"
    return with_columns(trimmed_df, {"country": country_expr})


def normalize_forms(forms_df: DataFrame) -> DataFrame:
    """Normalize the text fields of every form and add ``is_valid`` and the comma-separated ``bad_fields``."""
    validation_exprs = {
        "avg_price_per_room": finite_or_null("avg_price_per_room"),
        "is_valid": f"({_IS_VALID}) IS TRUE",
        "bad_fields": _BAD_FIELDS,
    }
    return with_columns(_normalize_text_fields(forms_df), validation_exprs)


def accepted(forms_df: DataFrame) -> DataFrame:
    """Return the valid forms, normalized and with all model and segmentation inputs."""
    valid_df = with_columns(
        _normalize_text_fields(forms_df.filter(_IS_VALID)),
        {name: f"double({name})" for name in FIELD_MINIMUMS},
    )
    return derive_features(valid_df, {*MODEL_INPUTS, *SEGMENT_INPUTS})


def get_rejected_forms(forms_df: DataFrame) -> DataFrame:
    """Return the invalid forms as submitted, with their ``bad_fields``."""
    return with_columns(
        forms_df.filter(f"({_IS_VALID}) IS NOT TRUE"), {"bad_fields": _BAD_FIELDS}
    )
