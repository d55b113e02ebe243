"""Guest segmentation: cluster assignment, cluster profiling and segment naming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stayrisk.functions.sql import (
    array,
    case_when,
    literal,
    to_aliased_columns,
    quoted,
    total,
    with_columns,
)
from stayrisk.functions.values import round_half_even
from stayrisk.operators.frames import window_clause
from stayrisk.schema import SEGMENT_INPUTS

# Maps each segment name to a predicate on the cluster's rounded means; the first match applies.
SEGMENT_NAME_RULES = {
    "Loyal Planned Guests": (
        "(no_of_previous_bookings_not_canceled >= 0.5 OR repeated_guest >= 0.35) AND no_of_special_requests >= 0.7"
    ),
    "Repeat Cancellation Risk": "historical_cancellation_ratio >= 0.35 OR no_of_previous_cancellations >= 0.3",
    "Flexible Change-Prone Guests": (
        "has_refundable_deposit >= 0.35 AND (booking_changes >= 0.6 OR days_in_waiting_list >= 5)"
    ),
    "Committed Rate Guests": "has_non_refundable_deposit >= 0.35 AND no_of_special_requests >= 0.7",
    "Early Uncertain Bookers": "lead_time >= 90 AND no_of_special_requests <= 0.7",
    "Premium Group Stays": "avg_price_per_room >= 120 AND total_guests >= 2.2",
    "Extended Stay Guests": "total_nights >= 4",
    "Drive-In Practical Guests": "required_car_parking_space >= 0.5",
}
DEFAULT_SEGMENT_NAME = "Core Standard Bookers"

# Qualifiers that disambiguate segments with the same base name; the first match applies.
SEGMENT_QUALIFIER_RULES = {
    "repeat-heavy": "repeated_guest >= 0.5",
    "non-refundable": "has_non_refundable_deposit >= 0.4",
    "refundable": "has_refundable_deposit >= 0.4",
    "parking-led": "required_car_parking_space >= 0.5",
    "long-lead": "lead_time >= 120",
}


@dataclass(frozen=True, eq=False)
class SegmentModel:
    """Per-feature scaling parameters and the cluster centers, one row per cluster in scaled space."""

    inputs: Sequence[str]
    means: np.ndarray
    scales: np.ndarray
    centers: np.ndarray

    def scaled(self, df: DataFrame) -> list[str]:
        """Return a SQL expression per scaled feature; nulls and missing columns are treated as 0 before scaling."""
        columns = set(df.columns)
        value_exprs = (
            f"coalesce(double({quoted(name)}), 0D)" if name in columns else "0D"
            for name in self.inputs
        )
        return [
            f"({expr} - {literal(mean)}) / {literal(scale)}"
            for expr, mean, scale in zip(value_exprs, self.means, self.scales)
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` (lowest index on ties) and the ``squared_distance`` to its center."""
        scaled_exprs = {
            f"_scaled_{i}": f"coalesce({expr}, 0D)"
            for i, expr in enumerate(self.scaled(df))
        }
        distances_expr = array(
            total(
                f"pow({name} - {literal(coordinate)}, 2)"
                for name, coordinate in zip(scaled_exprs, center)
            )
            for center in self.centers
        )
        assignment_exprs = {
            "cluster": "int(array_position(_distances, array_min(_distances))) - 1",
            "squared_distance": "array_min(_distances)",
        }
        distances_df = with_columns(
            with_columns(df, scaled_exprs), {"_distances": distances_expr}
        )
        return with_columns(distances_df, assignment_exprs).drop(
            "_distances", *scaled_exprs
        )

    def to_document(self) -> dict[str, Any]:
        """Convert the model to a JSON-serializable dict."""
        arrays = {"means": self.means, "scales": self.scales, "centers": self.centers}
        return {"inputs": list(self.inputs)} | {
            name: values.tolist() for name, values in arrays.items()
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        """Restore a model from the output of ``to_document``."""
        return cls(
            tuple(document["inputs"]),
            *(np.array(document[name]) for name in ("means", "scales", "centers")),
        )


def profile_sum_exprs(feature_cols: Sequence[str] = SEGMENT_INPUTS) -> dict[str, str]:
    """Return the aggregate expressions for a cluster profile. They are additive, so any finer grouping can be rolled up."""
    return {"cluster_size": "count(*)"} | {
        f"summed_{name}": f"sum(double({quoted(name)}))" for name in feature_cols
    }


def profile_from_sums(
    sums_df: DataFrame, feature_cols: Sequence[str] = SEGMENT_INPUTS
) -> DataFrame:
    """Roll up a few rows of ``profile_sum_exprs`` aggregates per cluster into the ``profile_clusters`` output."""
    mean_exprs = {
        name: round_half_even(f"sum({quoted(f'summed_{name}')}) / sum(cluster_size)", 2)
        for name in feature_cols
    }
    clusters_df = (
        sums_df.coalesce(1)
        .groupBy("cluster")
        .agg(*to_aliased_columns({"cluster_size": "sum(cluster_size)", **mean_exprs}))
    )
    share_expr = round_half_even(
        f"cluster_size / sum(cluster_size) {window_clause([])}", 4
    )
    return clusters_df.selectExpr(
        "cluster",
        "cluster_size",
        f"{share_expr} AS cluster_share",
        *map(quoted, feature_cols),
    )


def profile_clusters(
    assigned_df: DataFrame, feature_cols: Sequence[str] = SEGMENT_INPUTS
) -> DataFrame:
    """Return one row per cluster with ``cluster_size``, ``cluster_share`` and the rounded mean of each feature."""
    return profile_from_sums(
        assigned_df.groupBy("cluster").agg(
            *to_aliased_columns(profile_sum_exprs(feature_cols))
        ),
        feature_cols,
    )


def with_segment_names(profiles_df: DataFrame) -> DataFrame:
    """Add ``base_name`` and ``segment_name``, which includes a qualifier if several clusters share the base name."""
    missing_cols = {
        name: "0D" for name in SEGMENT_INPUTS if name not in profiles_df.columns
    }
    base_name_expr = case_when(
        ((condition, literal(name)) for name, condition in SEGMENT_NAME_RULES.items()),
        literal(DEFAULT_SEGMENT_NAME),
    )
    qualifier_expr = case_when(
        (
            (condition, literal(name))
            for name, condition in SEGMENT_QUALIFIER_RULES.items()
        ),
        "'cluster-' || cluster",
    )
    segment_name_expr = f"IF(count(*) {window_clause(['base_name'])} = 1, base_name, concat(base_name, ' (', {qualifier_expr}, ')'))"
    named_df = with_columns(
        with_columns(profiles_df, missing_cols), {"base_name": base_name_expr}
    )
    return with_columns(named_df, {"segment_name": segment_name_expr}).drop(
        *missing_cols
    )


def attach_segment(assigned_df: DataFrame, named_profiles_df: DataFrame) -> DataFrame:
    """Join ``segment_name``, ``cluster_size`` and ``cluster_share`` onto each row.

    A cluster without a profile gets a default name based on its index. Profiles have one row per
    cluster, so they are always small enough to broadcast.
    """
    lookup_df = broadcast(
        named_profiles_df.select(
            "cluster", "segment_name", "cluster_size", "cluster_share"
        )
    )
    joined_df = assigned_df.join(lookup_df, "cluster", "left")
    return with_columns(
        joined_df, {"segment_name": "coalesce(segment_name, 'Cluster ' || cluster)"}
    )
