"""Classification metrics for DataFrames with ``label``, ``prediction`` and ``probability`` columns.

Every metric function takes grouping columns, so one job can evaluate many models, folds or slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stayrisk.functions.sql import literal, to_aliased_columns, with_columns
from stayrisk.functions.values import clamp, safe_divide
from stayrisk.operators.frames import broadcast_if_small, exclusive_running_sum
from stayrisk.session import materialize

# Probabilities are clipped to [epsilon, 1 - epsilon] before metrics are computed.
PROBABILITY_EPSILON = 1e-6

# Fall back to the hard prediction when a model provides no probability.
PROBABILITY_OR_PREDICTION = "coalesce(nanvl(probability, NULL), double(prediction))"

CONFUSION_COUNTS = {
    "tn": "count_if(label = 0 AND prediction = 0)",
    "fp": "count_if(label = 0 AND prediction = 1)",
    "fn": "count_if(label = 1 AND prediction = 0)",
    "tp": "count_if(label = 1 AND prediction = 1)",
}
CONFUSION_RATES = {
    "accuracy": safe_divide("tp + tn", "tn + fp + fn + tp"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "specificity": safe_divide("tn", "tn + fp"),
    "f1_score": safe_divide("2 * tp", "2 * tp + fp + fn"),
}
QUALITY_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "roc_auc",
    "log_loss",
    "brier_score",
)

_CLASS_SIZES = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}
_LOSSES = {
    "log_loss": "-ln(IF(label = 1, score, 1 - score))",
    "brier_score": "(score - label) * (score - label)",
}
_PAIR_COUNT = "double(positives) * negatives"

# Scores are bucketed at two levels, each using this many bits of the log score, which spans about 14 units.
_BITS = 18
_MAX_LOG_ODDS = -math.log(PROBABILITY_EPSILON)


def clip_probability(probability_expr: str) -> str:
    """Build an expression that clips a probability to at least ``PROBABILITY_EPSILON`` away from 0 and 1."""
    return clamp(probability_expr, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)


def _with_clipped_score(df: DataFrame) -> DataFrame:
    return with_columns(df, {"score": clip_probability(PROBABILITY_OR_PREDICTION)})


def compute_confusion_matrix(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix counts, their ``total`` and the derived rates; undefined rates are 0."""
    return with_columns(
        df.groupBy(*group_by).agg(*to_aliased_columns(CONFUSION_COUNTS)),
        {"total": "tn + fp + fn + tp", **CONFUSION_RATES},
    )


def compute_losses(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``log_loss`` and ``brier_score``, with counts of all rows and of rows without a probability."""
    count_exprs = {
        "scored_rows": "count(*)",
        "fallback_rows": "count_if(nanvl(probability, NULL) IS NULL)",
    }
    return (
        _with_clipped_score(df)
        .groupBy(*group_by)
        .agg(
            *to_aliased_columns(
                count_exprs | {name: f"avg({loss})" for name, loss in _LOSSES.items()}
            )
        )
    )


def roc_auc(
    df: DataFrame,
    group_by: Sequence[str] = (),
    extra_aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``roc_auc``, which is null if only one class is present.

    Ties count as half. To avoid sorting a whole group in one task, rows are first aggregated per distinct
    score. Adjacent score buckets are then merged in three rounds, each bucket adding the concordant pairs it
    forms with lower buckets. No window partition exceeds about two million buckets, regardless of the score
    distribution. ``extra_aggregates`` must be additive and are included in the result.
    """
    aggregates = {**_CLASS_SIZES, **(extra_aggregates or {})}
    buckets_df = (
        _with_clipped_score(df)
        .groupBy(*group_by, expr("score AS part"))
        .agg(*to_aliased_columns(aggregates))
    )
    buckets_df = buckets_df.withColumn("wins", expr(f"{_PAIR_COUNT} / 2"))
    sum_columns = to_aliased_columns(
        {name: f"sum({name})" for name in (*aggregates, "wins")}
    )
    for parent_bucket_expr in (
        f"floor(ln(part) * {literal(4.0**_BITS / _MAX_LOG_ODDS)})",
        f"shiftright(part, {_BITS})",
        "0",
    ):
        negatives_below = exclusive_running_sum(
            "negatives", [*group_by, "whole"], "part"
        )
        buckets_df = with_columns(
            with_columns(buckets_df, {"whole": parent_bucket_expr}),
            {"wins": f"wins + double(positives) * {negatives_below}"},
        )
        buckets_df = (
            buckets_df.groupBy(*group_by, "whole")
            .agg(*sum_columns)
            .withColumnRenamed("whole", "part")
        )
    return buckets_df.select(
        *group_by, *aggregates, expr(f"try_divide(wins, {_PAIR_COUNT}) AS roc_auc")
    )


def quality(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, rates, ``roc_auc``, ``log_loss`` and ``brier_score`` in a single scan."""
    totals_df = roc_auc(
        df,
        group_by,
        CONFUSION_COUNTS | {name: f"sum({loss})" for name, loss in _LOSSES.items()},
    )
    return with_columns(
        totals_df,
        CONFUSION_RATES
        | {name: safe_divide(name, "positives + negatives") for name in _LOSSES},
    )


def roc_auc_interval(
    df: DataFrame,
    group_by: Sequence[str],
    tolerance: float = 0.005,
    bins_per_unit: int = 64,
) -> DataFrame:
    """Estimate ROC AUC to within ``tolerance`` from a fixed-size histogram, for each group with both classes.

    Scores are binned by log-odds. Only pairs within a bin of unequal scores have an unknown order;
    counting them as discordant or concordant gives ``auc_low`` and ``auc_high``. In the rare case that a
    group's scores are too concentrated to meet the tolerance, its AUC is computed exactly instead.
    """
    histogram_df = (
        _with_clipped_score(df)
        .groupBy(
            *group_by, expr(f"floor(ln(score / (1 - score)) * {bins_per_unit}) AS bin")
        )
        .agg(*to_aliased_columns(_CLASS_SIZES | {"mixed": "min(score) < max(score)"}))
        .withColumn(
            "wins",
            expr(
                f"positives * ({exclusive_running_sum('negatives', group_by, 'bin')} + negatives / 2)"
            ),
        )
    )
    sum_exprs = {name: f"sum({name})" for name in (*_CLASS_SIZES, "wins")} | {
        "open": f"sum(IF(mixed, {_PAIR_COUNT}, 0))"
    }
    estimates_df = materialize(
        histogram_df.groupBy(*group_by)
        .agg(*to_aliased_columns(sum_exprs))
        .filter("positives > 0 AND negatives > 0")
        .select(
            *group_by,
            *_CLASS_SIZES,
            *to_aliased_columns(
                {
                    "roc_auc": f"wins / ({_PAIR_COUNT})",
                    "doubt": f"open / ({_PAIR_COUNT}) / 2",
                }
            ),
        )
    )
    imprecise_groups_df = estimates_df.filter(col("doubt") > tolerance).select(
        *group_by
    )
    if not imprecise_groups_df.isEmpty():
        exact_df = roc_auc(
            df.join(broadcast_if_small(imprecise_groups_df), list(group_by), "semi"),
            group_by,
        ).withColumn("doubt", lit(0.0))
        estimates_df = estimates_df.filter(col("doubt") <= tolerance).unionByName(
            exact_df
        )
    # Widen the bounds to cover floating-point error in the sums.
    bound_exprs = {
        "auc_estimate": "roc_auc",
        "auc_low": "greatest(0D, roc_auc - doubt - 1e-12D)",
        "auc_high": "least(1D, roc_auc + doubt + 1e-12D)",
    }
    return estimates_df.select(
        *group_by, *_CLASS_SIZES, *to_aliased_columns(bound_exprs)
    )
