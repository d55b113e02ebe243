"""Exact quantiles of many columns in bounded memory.

Spark's ``percentile`` collects every distinct value of a column in one task. Here the first pass builds
a bounded-size histogram and keeps the buckets that contain the target ranks. That pass usually resolves
counts and prices; a bucket that still contains several distinct values is refined by further passes,
which scan only the unresolved columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from stayrisk.functions.sql import literal, to_aliased_columns, literal_at, quoted
from stayrisk.functions.values import to_finite_double
from stayrisk.operators.frames import melt, window_clause, exclusive_running_sum

# Maps all values monotonically into 2^20 buckets, with cent-level resolution up to about 1,000.
_INITIAL_BUCKET_EXPR = (
    "bigint(signum(value) * (524288D - 524288000D / (abs(value) + 1000D)))"
)
_BUCKETS_PER_SPLIT = 2048


class _Bucket(NamedTuple):
    """A histogram bucket for column index ``place``: ``size`` values in ``[low, high]``, preceded by ``below`` smaller ones."""

    place: int
    low: float
    high: float
    size: int
    below: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank within this bucket, or ``None`` if the bounds do not determine it."""
        if self.low == self.high or rank == self.below:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute each column's quantiles with linear interpolation. Columns with no finite values are omitted."""
    if not columns:
        return {}
    histogram_df = _histogram(rows, _numeric_exprs(rows, columns), _INITIAL_BUCKET_EXPR)
    return _resolve_quantiles(
        rows,
        columns,
        probabilities,
        _collect_quantile_buckets(histogram_df, probabilities),
    )


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's median. Columns with no finite values are omitted."""
    return {
        name: median
        for name, (median,) in exact_quantiles(rows, columns, [0.5]).items()
    }


def medians_and_moments(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, float], dict[tuple, tuple]]:
    """Compute exact medians and, from the same scan, the count, mean and population variance per column and ``label``."""
    extra_aggs = {"mean": "avg(value)", "variance": "var_pop(value)"}
    histogram_df = _histogram(
        rows, _numeric_exprs(rows, columns), _INITIAL_BUCKET_EXPR, "label", **extra_aggs
    ).repartition("place")
    label_window = window_clause(["place", "label"])
    # Derive a constant column's moments from its min and max to avoid floating-point error.
    pooled_df = histogram_df.selectExpr(
        "*",
        f"sum(size) {label_window} AS total",
        f"low = min(low) {label_window} AS lowest",
        f"min(low) {label_window} = max(high) {label_window} AS constant",
        f"sum(size * mean) {label_window} / sum(size) {label_window} AS center",
    ).selectExpr(
        "*",
        f"sum(size * (variance + pow(mean - center, 2))) {label_window} / total AS spread",
    )
    moments_expr = (
        "struct(label, total, IF(constant, low, center), IF(constant, 0D, spread))"
    )
    agg_exprs = {"low": "min(low)", "high": "max(high)", "size": "sum(size)"}
    agg_exprs["moments"] = f"collect_list(IF(lowest, {moments_expr}, NULL))"
    bucket_rows = _collect_quantile_buckets(
        pooled_df.groupBy("place", "bucket").agg(*to_aliased_columns(agg_exprs)),
        [0.5],
        "size(moments) > 0",
    )
    medians = {
        name: median
        for name, (median,) in _resolve_quantiles(
            rows, columns, [0.5], bucket_rows
        ).items()
    }
    return medians, {
        (columns[row.place], moments.label): moments[1:]
        for row in bucket_rows
        for moments in row.moments
    }


def _numeric_exprs(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    dtypes = dict(rows.dtypes)
    return [to_finite_double(quoted(name), dtypes[name]) for name in columns]


def _resolve_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    bucket_rows: Sequence[Row],
) -> dict[str, list[float]]:
    """Compute quantiles from the first-pass buckets, splitting them until every target rank is resolved."""
    value_exprs = _numeric_exprs(rows, columns)
    column_sizes = {row.place: row.column_size for row in bucket_rows}
    buckets = [
        _Bucket(*(row[field] for field in _Bucket._fields)) for row in bucket_rows
    ]
    positions = {
        col_idx: [p * (size - 1) for p in probabilities]
        for col_idx, size in sorted(column_sizes.items())
    }
    pending = {
        (col_idx, round_fn(pos))
        for col_idx in positions
        for pos in positions[col_idx]
        for round_fn in (math.floor, math.ceil)
    }

    rank_values = {}
    while pending:
        rank_buckets = {
            (col_idx, rank): _find_bucket_for_rank(buckets, col_idx, rank)
            for col_idx, rank in pending
        }
        rank_values.update(
            {
                (col_idx, rank): bucket.value_at(rank)
                for (col_idx, rank), bucket in rank_buckets.items()
            }
        )
        pending = {target for target in pending if rank_values[target] is None}
        if pending:
            buckets = _split_buckets(
                rows, value_exprs, sorted({rank_buckets[target] for target in pending})
            )

    return {
        columns[col_idx]: [
            _interpolate(
                rank_values[col_idx, math.floor(pos)],
                rank_values[col_idx, math.ceil(pos)],
                pos % 1,
            )
            for pos in col_positions
        ]
        for col_idx, col_positions in positions.items()
    }


def _interpolate(low: float, high: float, fraction: float) -> float:
    return min(high, max(low, low * (1 - fraction) + high * fraction))


def _find_bucket_for_rank(
    buckets: Iterable[_Bucket], col_idx: int, rank: int
) -> _Bucket:
    return next(
        b for b in buckets if b.place == col_idx and b.below <= rank < b.below + b.size
    )


def _histogram(
    rows: DataFrame,
    value_exprs: Sequence[str],
    bucket_expr: str,
    *group_cols: str,
    **extra_aggs: str,
) -> DataFrame:
    return (
        melt(rows, value_exprs, group_cols)
        .filter("value IS NOT NULL")
        .groupBy("place", expr(f"{bucket_expr} AS bucket"), *group_cols)
        .agg(
            *to_aliased_columns(
                {
                    "low": "min(value)",
                    "high": "max(value)",
                    "size": "count(*)",
                    **extra_aggs,
                }
            )
        )
    )


def _collect_quantile_buckets(
    histogram_df: DataFrame,
    probabilities: Sequence[float],
    extra_condition: str = "false",
) -> list[Row]:
    """Collect the buckets that contain a target rank or match ``extra_condition``, with their rank offset and ``column_size``."""
    position_exprs = [f"{literal(float(p))} * (column_size - 1)" for p in probabilities]
    conditions = [
        f"(below <= ceil({pos}) AND below + size > floor({pos}))"
        for pos in position_exprs
    ]
    ranked_df = histogram_df.selectExpr(
        "*",
        f"{exclusive_running_sum('size', ['place'], 'bucket')} AS below",
        f"sum(size) {window_clause(['place'])} AS column_size",
    )
    return ranked_df.filter(" OR ".join([*conditions, extra_condition])).collect()


def _split_buckets(
    rows: DataFrame, value_exprs: Sequence[str], parents: Sequence[_Bucket]
) -> list[_Bucket]:
    """Split each bucket into equal-width children. Its min and max always separate, so every pass makes progress."""
    in_range_exprs = [
        f"IF({value_exprs[p.place]} BETWEEN {literal(p.low)} AND {literal(p.high)}, {value_exprs[p.place]}, NULL)"
        for p in parents
    ]
    low_expr = literal_at([p.low for p in parents], "place")
    width_expr = literal_at([p.high - p.low for p in parents], "place")
    rank_offsets = [p.below for p in parents]
    children = []
    for row in sorted(
        _histogram(
            rows,
            in_range_exprs,
            f"floor((value - {low_expr}) / {width_expr} * {_BUCKETS_PER_SPLIT})",
        ).collect()
    ):
        children.append(
            _Bucket(
                parents[row.place].place,
                row.low,
                row.high,
                row.size,
                rank_offsets[row.place],
            )
        )
        rank_offsets[row.place] += row.size
    return children
