"""Exploratory analysis of labelled bookings: cancellation rates by feature and feature correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from stayrisk.functions.sql import (
    array,
    literal,
    to_aliased_columns,
    literal_at,
    quoted,
    with_columns,
)
from stayrisk.operators.blocks import CachedBlocks
from stayrisk.operators.frames import (
    melt,
    create_local_df,
    exclusive_running_sum,
    union_all,
)
from stayrisk.operators.profiling import split_by_type, value_counts
from stayrisk.operators.sampling import class_sizes
from stayrisk.operators.summary import summarize
from stayrisk.session import materialize

BINS = 10

_GROUP_AGGREGATES = {
    "min_value": "min(value)",
    "max_value": "max(value)",
    "bookings": "sum(bookings)",
    "canceled": "sum(label)",
}


def cancellation_patterns(
    df: DataFrame, columns: Sequence[str], num_bins: int = BINS
) -> DataFrame:
    """Compute booking and cancellation counts, booking share, cancel rate and lift per feature and value group.

    Text columns are grouped by ``category``, with null treated as an empty string. Numeric columns are split
    into up to ``num_bins`` quantile bins by exact rank; equal values share a ``bin``.
    """
    numeric_columns, text_columns = split_by_type(df, columns)
    not_canceled_count, canceled_count = class_sizes(df)
    row_count = max(1, not_canceled_count + canceled_count)
    count_dfs = []
    if text_columns:
        group_exprs = {
            "category": "coalesce(category, '')",
            "bin": "0",
            "value": "double(NULL)",
        }
        count_dfs.append(
            with_columns(value_counts(df, text_columns, ["label"]), group_exprs)
        )
    if numeric_columns:
        group_exprs = {
            "feature": literal_at(numeric_columns, "place"),
            "category": "''",
            "bin": f"int({num_bins} * smaller DIV {row_count})",
        }
        count_dfs.append(
            _rank_distinct_values(df, numeric_columns).select(
                "value", "bookings", "label", *to_aliased_columns(group_exprs)
            )
        )
    rate_exprs = {
        "booking_share": f"bookings / {row_count}",
        "cancel_rate": "canceled / bookings",
        "lift": f"try_divide(canceled / bookings, {literal(canceled_count / row_count)})",
    }
    return with_columns(
        union_all(count_dfs)
        .groupBy("feature", "category", "bin")
        .agg(*to_aliased_columns(_GROUP_AGGREGATES)),
        rate_exprs,
    )


def correlations(
    df: DataFrame, columns: Sequence[str], key: str = "booking_id"
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair, or null if either column is constant.

    The columns must have no missing values. They are standardized using statistics from a first pass, so
    large means do not cause precision loss in the second.
    """
    columns = sorted(columns)
    summary = summarize(df, columns)
    moments = {
        name: not_canceled + canceled
        for name, (not_canceled, canceled) in summary.numbers.items()
    }
    non_constant_columns, correlation_by_pair = [
        name for name in columns if moments[name].variance
    ], {}
    if non_constant_columns:
        z_score_exprs = (
            f"({quoted(n)} - {literal(moments[n].mean)}) / {literal(moments[n].deviation)}"
            for n in non_constant_columns
        )
        blocks = CachedBlocks.of(
            df.select(
                *to_aliased_columns(
                    {"draw": f"hash({quoted(key)})", "z": array(z_score_exprs)}
                )
            ),
            summary.size,
        )
        (gram_matrix,) = blocks.sum(
            lambda block: [np.ascontiguousarray(block["z"].T) @ block["z"]]
        )
        norms = np.sqrt(np.diag(gram_matrix))
        correlation_matrix = np.clip(gram_matrix / np.outer(norms, norms), -1, 1)
        correlation_by_pair = dict(
            zip(
                combinations(non_constant_columns, 2),
                correlation_matrix[
                    np.triu_indices(len(non_constant_columns), 1)
                ].tolist(),
            )
        )
    records = [
        (*pair, correlation_by_pair.get(pair)) for pair in combinations(columns, 2)
    ]
    return create_local_df(
        df.sparkSession,
        records,
        "feature_a string, feature_b string, correlation double",
    )


def _rank_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their counts and the number of rows with a ``smaller`` value.

    Values are range-partitioned and ranked within each partition, so no single task sorts a whole column.
    """
    melted_df = melt(df, [f"double({quoted(name)})" for name in columns], ["label"])
    counts_df = melted_df.groupBy("place", "value").agg(
        *to_aliased_columns({"bookings": "count(*)", "label": "sum(label)"})
    )
    partitioned_df = materialize(
        counts_df.repartitionByRange("place", "value").withColumn(
            "part", spark_partition_id()
        )
    )
    partition_sizes_df = partitioned_df.groupBy("place", "part").agg(
        F.sum("bookings").alias("size")
    )
    offsets_df = partition_sizes_df.selectExpr(
        "place",
        "part",
        f"{exclusive_running_sum('size', ['place'], 'part')} AS earlier",
    )
    rank_expr = (
        f"earlier + {exclusive_running_sum('bookings', ['place', 'part'], 'value')}"
    )
    return partitioned_df.join(broadcast(offsets_df), ["place", "part"]).withColumn(
        "smaller", expr(rank_expr)
    )
