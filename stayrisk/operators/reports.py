"""Management reports on booking risk decisions.

Every report aggregates before the shuffle, so skew toward one segment, hotel or agency adds no cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayrisk.functions.dates import utc_day
from stayrisk.functions.rules import HIGH_RISK, LOW_RISK, MANUAL_REVIEW
from stayrisk.functions.sql import array, to_aliased_columns, with_columns
from stayrisk.functions.values import predicted_class
from stayrisk.operators import segments
from stayrisk.operators.decisions import ROOM_REVENUE
from stayrisk.operators.frames import (
    window_clause,
    exclusive_running_sum,
    top_n_per_group,
)
from stayrisk.session import materialize

REVENUE_AT_RISK = f"(adjusted_probability * {ROOM_REVENUE})"
REVENUE_TOTALS = {
    "room_revenue": f"sum({ROOM_REVENUE})",
    "revenue_at_risk": f"sum({REVENUE_AT_RISK})",
}

CALLS_PER_DAY = 10

_BAND_PREFIXES = {HIGH_RISK: "high", MANUAL_REVIEW: "review", LOW_RISK: "low"}


def revenue_by_band(decisions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate bookings, mean risk, room revenue and revenue at risk per group and risk band."""
    agg_exprs = {
        "bookings": "count(*)",
        "mean_probability": "avg(adjusted_probability)",
        **REVENUE_TOTALS,
    }
    return decisions_df.groupBy(*group_cols, "band").agg(*to_aliased_columns(agg_exprs))


def outcomes_by_band(decisions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate bookings, cancellations and room revenue per group, both in total and pivoted by risk band."""
    agg_exprs = {
        "bookings": "count(*)",
        "canceled": "count_if(label = 1)",
        "room_revenue": f"sum({ROOM_REVENUE})",
    }
    for band, prefix in _BAND_PREFIXES.items():
        agg_exprs[f"{prefix}_bookings"] = f"count_if(band = '{band}')"
        agg_exprs[f"{prefix}_canceled"] = f"count_if(band = '{band}' AND label = 1)"
        agg_exprs[f"{prefix}_revenue"] = f"sum(IF(band = '{band}', {ROOM_REVENUE}, 0D))"
    return decisions_df.groupBy(*group_cols).agg(*to_aliased_columns(agg_exprs))


def rule_outcomes(decisions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarize outcomes per group and risk band, and count how often the rules made a ``prediction`` right or wrong."""
    adjusted_prediction = predicted_class("adjusted_probability")
    agg_exprs = {
        "scored_rows": "count(*)",
        "cancel_rate": "avg(label)",
        "mean_probability": "avg(adjusted_probability)",
        "corrected": f"count_if({adjusted_prediction} != prediction AND {adjusted_prediction} = label)",
        "spoiled": f"count_if({adjusted_prediction} != prediction AND {adjusted_prediction} != label)",
    }
    return decisions_df.groupBy(*group_cols, "band").agg(*to_aliased_columns(agg_exprs))


def lost_revenue_by_segment(clustered_df: DataFrame, group_col: str) -> DataFrame:
    """Aggregate bookings, cancellations, and booked and lost revenue per named segment and ``group_col``.

    ``group_col`` should have low cardinality. The sums used to name the segments are computed in the same pass.
    """
    agg_exprs = {
        "bookings": "count(*)",
        "canceled": "count_if(label = 1)",
        "cancel_rate": "avg(label)",
        "room_revenue": f"sum({ROOM_REVENUE})",
        "lost_revenue": f"sum(IF(label = 1, {ROOM_REVENUE}, 0D))",
    }
    aggregated_df = materialize(
        clustered_df.groupBy("cluster", group_col).agg(
            *to_aliased_columns(agg_exprs | segments.profile_sum_exprs())
        )
    )
    segment_names_df = segments.with_segment_names(
        segments.profile_from_sums(aggregated_df)
    )
    return segments.attach_segment(
        aggregated_df.drop("cluster_size"), segment_names_df
    ).select("cluster", group_col, "segment_name", *agg_exprs)


def risk_profile(
    decisions_df: DataFrame, group_col: str, num_clusters: int
) -> DataFrame:
    """Compute volume, cancellation rate, exact median lead time, risk and the largest guest segment per group.

    Bookings are pre-aggregated by group and lead time, so the median is computed over a group's distinct
    lead times rather than its individual bookings.
    """
    cluster_count_exprs = {
        f"in_cluster_{cluster_id}": f"count_if(cluster = {cluster_id})"
        for cluster_id in range(num_clusters)
    }
    partial_agg_exprs = {
        "bookings": "count(*)",
        "canceled": "count_if(label = 1)",
        "high_risk_bookings": f"count_if(band = '{HIGH_RISK}')",
        "revenue_at_risk": f"sum({REVENUE_AT_RISK})",
    }
    per_lead_time_df = with_columns(
        decisions_df.groupBy(group_col, "lead_time").agg(
            *to_aliased_columns(partial_agg_exprs | cluster_count_exprs)
        ),
        {
            "earlier": exclusive_running_sum("bookings", [group_col], "lead_time"),
            "size": f"sum(bookings) {window_clause([group_col])}",
        },
    )
    median_low, median_high = (
        f"max(IF(earlier <= ({size_expr}) DIV 2, lead_time, NULL))"
        for size_expr in ("size - 1", "size")
    )
    cluster_sizes = array(f"sum({name})" for name in cluster_count_exprs)
    agg_exprs = {
        "bookings": "sum(bookings)",
        "cancel_rate": "sum(canceled) / sum(bookings)",
        "median_lead_time": f"({median_low} + {median_high}) / 2",
        "high_risk_bookings": "sum(high_risk_bookings)",
        "revenue_at_risk": "sum(revenue_at_risk)",
        "main_cluster": f"int(array_position({cluster_sizes}, array_max({cluster_sizes}))) - 1",
    }
    return per_lead_time_df.groupBy(group_col).agg(*to_aliased_columns(agg_exprs))


def build_call_queue(
    form_decisions_df: DataFrame, calls_per_day: int = CALLS_PER_DAY
) -> DataFrame:
    """Return the top forms by revenue at risk per hotel and UTC day, excluding the low-risk band."""
    with_revenue_df = with_columns(
        form_decisions_df,
        {"submitted_day": utc_day("submitted_at"), "revenue_at_risk": REVENUE_AT_RISK},
    )
    # Rank low-risk forms last and filter them out afterwards. Filtering first would push the predicate
    # down below the rules, duplicating the entire scoring expression for each reference.
    order_by = f"band = '{LOW_RISK}', revenue_at_risk DESC, form_id"
    queue_df = top_n_per_group(
        with_revenue_df, ["hotel", "submitted_day"], order_by, calls_per_day
    ).filter(f"band != '{LOW_RISK}'")
    return queue_df.select(
        "hotel",
        "submitted_day",
        "rank",
        "form_id",
        "band",
        "adjusted_probability",
        "revenue_at_risk",
    )
