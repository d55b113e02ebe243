"""Exact-size splits, folds and samples, plus class weights.

Each row gets a deterministic random value derived from its key. Stratified operations find, per label,
the threshold value at which the quota is reached, then assign rows by comparing against those constants.
Only small histograms are shuffled, never the rows, and the result does not depend on row order or
partitioning. Keys must be unique.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayrisk.functions.sql import literal, literal_at, quoted, total, with_columns
from stayrisk.functions.values import random_long, random_uniform
from stayrisk.schema import SEED

TEST_FRACTION = 0.2
NUM_FOLDS = 5

_BITS_PER_PASS = 10
_COLLECT_LIMIT = 2048

ClassSizes = tuple[int, int]


def class_sizes(df: DataFrame) -> ClassSizes:
    """Return the row counts for label 0 and label 1."""
    return tuple(df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first())


def class_weights(sizes: Sequence[int]) -> list[float]:
    """Return per-label row weights that give every non-empty class the same total weight."""
    num_classes = sum(size > 0 for size in sizes)
    return [sum(sizes) / (num_classes * size) if size else 0.0 for size in sizes]


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances canceled and non-canceled bookings."""
    return with_columns(
        df, {"weight": literal_at(class_weights(class_sizes(df)), "label")}
    )


def impute_majority_label(df: DataFrame) -> DataFrame:
    """Replace any ``label`` other than 0 or 1 with the majority class, using 1 on a tie."""
    negative_count, positive_count = class_sizes(df)
    return with_columns(
        df,
        {
            "label": f"IF(label IN (0, 1), label, {int(positive_count >= negative_count)})"
        },
    )


def allocate_class_quotas(sizes: ClassSizes, sample_size: int) -> ClassSizes:
    """Allocate ``sample_size`` rows in proportion to the class sizes; rounding ties go to label 0."""
    positive_quota = math.ceil(
        Fraction(sample_size * sizes[1], sum(sizes) or 1) - Fraction(1, 2)
    )
    return sample_size - positive_quota, positive_quota


def stratified_split(
    df: DataFrame,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: str = "booking_id",
    names: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Add a ``split`` column, stratified by label, that assigns ``fraction`` of the rows (rounded up) to ``names[1]``."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The held-out share must lie between 0 and 1, not {fraction}."
        )

    def get_boundaries(sizes: ClassSizes) -> list[list[int]]:
        return [
            [quota]
            for quota in allocate_class_quotas(
                sizes, math.ceil(Fraction(str(fraction)) * sum(sizes))
            )
        ]

    split_index = _split_index_expr(
        df, random_long(quoted(key), names[1], seed), get_boundaries
    )
    return with_columns(
        df,
        {"split": f"IF({split_index} = 0, {literal(names[1])}, {literal(names[0])})"},
    )


def stratified_sample(
    df: DataFrame, size: int, seed: int = SEED, key: str = "booking_id"
) -> DataFrame:
    """Sample exactly ``size`` rows stratified by label, or all rows if there are fewer."""

    def get_boundaries(sizes: ClassSizes) -> list[list[int]]:
        return [
            [quota] for quota in allocate_class_quotas(sizes, min(size, sum(sizes)))
        ]

    return df.filter(
        f"{_split_index_expr(df, random_long(quoted(key), 'stratified sample', seed), get_boundaries)} = 0"
    )


def stratified_folds(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED, key: str = "booking_id"
) -> DataFrame:
    """Add a zero-based ``fold`` column; within each label, fold sizes differ by at most one."""

    def get_boundaries(sizes: ClassSizes) -> list[list[int]]:
        return [
            [size * fold // num_folds for fold in range(1, num_folds)] for size in sizes
        ]

    return with_columns(
        df,
        {
            "fold": _split_index_expr(
                df, random_long(quoted(key), "fold", seed), get_boundaries
            )
        },
    )


def sample_rows(
    df: DataFrame, size: int, seed: int = SEED, key: str = "booking_id"
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Selects the rows with the lowest random values. A pre-filter drops values too high to be selected, so
    the final merge receives little more than ``size`` rows across all tasks. The filter has a margin of
    ten standard deviations, so the probability of keeping too few rows is below 1e-20.
    """
    rand_expr = random_uniform(quoted(key), f"sample of {size}", seed)
    threshold = (size + 10 * math.sqrt(size) + 100) / max(1, df.count())
    return (
        df.filter(f"{rand_expr} < {literal(threshold)}")
        .orderBy(expr(rand_expr), key)
        .limit(size)
    )


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` random values with the same label and bit ``prefix``.

    ``below`` is the number of values with that label in lower buckets.
    """

    label: int
    prefix: int
    size: int
    below: int


def _split_index_expr(
    df: DataFrame,
    rand_expr: str,
    get_boundaries: Callable[[ClassSizes], list[list[int]]],
) -> str:
    """Build a SQL expression for a row's zero-based split index, ordering each label's rows by ``rand_expr``.

    ``get_boundaries`` maps the class sizes to each label's split boundaries, as cumulative row counts.
    """
    rand_df = df.selectExpr("label", f"{rand_expr} AS draw").filter("label IN (0, 1)")
    buckets = _histogram(rand_df, 64 - _BITS_PER_PASS)
    ranks = get_boundaries(
        tuple(
            sum(bucket.size for bucket in buckets if bucket.label == label)
            for label in (0, 1)
        )
    )
    thresholds = _find_draws_at_ranks(
        rand_df,
        buckets,
        {(label, rank) for label in (0, 1) for rank in ranks[label] if rank},
    )
    index_exprs = [
        total(
            f"int({rand_expr} > {literal(thresholds[label, rank])})" if rank else "1"
            for rank in ranks[label]
        )
        for label in (0, 1)
    ]
    return (
        f"int(CASE label WHEN 0 THEN {index_exprs[0]} WHEN 1 THEN {index_exprs[1]} END)"
    )


def _histogram(rand_df: DataFrame, shift_bits: int) -> list[_Bucket]:
    """Bucket each label's random values, ignoring the lowest ``shift_bits`` bits. Buckets are sorted ascending."""
    counts_df = rand_df.groupBy(
        "label", expr(f"shiftright(draw, {shift_bits})")
    ).count()
    buckets, cumulative_counts = [], Counter()
    for label, prefix, size in sorted(counts_df.collect()):
        buckets.append(_Bucket(label, prefix, size, cumulative_counts[label]))
        cumulative_counts[label] += size
    return buckets


def _find_draws_at_ranks(
    rand_df: DataFrame,
    buckets: Sequence[_Bucket],
    targets: set[tuple[int, int]],
    shift_bits: int = 64 - _BITS_PER_PASS,
) -> dict[tuple[int, int], int]:
    """Find the random value at each ``(label, 1-based rank)``. Each pass refines only the buckets containing a target."""
    bucket_by_target = {
        (label, rank): next(
            b for b in buckets if b.label == label and rank <= b.below + b.size
        )
        for label, rank in targets
    }
    if not (shift_bits and bucket_by_target):
        return {target: bucket.prefix for target, bucket in bucket_by_target.items()}

    target_buckets = sorted(set(bucket_by_target.values()))
    predicates = (
        f"(label = {bucket.label} AND shiftright(draw, {shift_bits}) = {bucket.prefix})"
        for bucket in target_buckets
    )
    filtered_df = rand_df.filter(" OR ".join(predicates))
    filtered_ranks = {
        (label, rank): (
            label,
            rank
            - bucket.below
            + sum(b.size for b in target_buckets if b.label == label and b < bucket),
        )
        for (label, rank), bucket in bucket_by_target.items()
    }
    can_collect = max(bucket.size for bucket in target_buckets) <= _COLLECT_LIMIT
    shift_bits = 0 if can_collect else max(0, shift_bits - _BITS_PER_PASS)
    values = _find_draws_at_ranks(
        filtered_df,
        _histogram(filtered_df, shift_bits),
        set(filtered_ranks.values()),
        shift_bits,
    )
    return {target: values[filtered_ranks[target]] for target in targets}
