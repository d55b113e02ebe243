"""Per-label summary statistics of the training data, used to fit all encoders.

A summary's size is bounded regardless of row count or cardinality: it holds the moments of each
numeric feature, and counts for only those categories that could be frequent enough to keep.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from stayrisk.functions.sql import to_aliased_columns, quoted
from stayrisk.functions.values import to_finite_double, null_if_empty
from stayrisk.operators.frames import melt, top_n_per_group
from stayrisk.operators.profiling import (
    LOW_CARDINALITY_LIMIT,
    split_by_type,
    value_counts,
)
from stayrisk.operators.quantiles import medians_and_moments
from stayrisk.operators.sampling import ClassSizes
from stayrisk.session import run_in_parallel


@dataclass(frozen=True)
class CategoryEncodingConfig:
    """Settings for encoding categorical features.

    A feature with more than ``low_cardinality`` distinct values keeps only the categories that meet both
    the ``frequent_count`` and ``frequent_share`` thresholds. In target encoding, a category's own
    cancellation rate gets half the weight at ``target_midpoint`` rows, and ``target_smoothing`` sets the
    width of the weighting curve.
    """

    low_cardinality: int = LOW_CARDINALITY_LIMIT
    frequent_count: int = 10
    frequent_share: float = 0.003
    target_midpoint: float = 20.0
    target_smoothing: float = 10.0

    def __post_init__(self) -> None:
        if min(self.frequent_count, self.frequent_share, self.target_smoothing) <= 0:
            raise ValueError(
                "The frequent count and share and the smoothing must be positive."
            )

    def frequent_from(self, num_rows: int) -> int:
        """Return the minimum count a category needs to be kept in a dataset of ``num_rows`` rows."""
        return max(
            self.frequent_count,
            math.floor(Fraction(str(self.frequent_share)) * num_rows),
        )

    @property
    def most_categories(self) -> int:
        """Upper bound on the number of categories to track per feature.

        Allows for the frequency threshold being rounded down by less than one part in ``frequent_count``.
        """
        return max(
            self.low_cardinality + 1,
            math.ceil((1 + 1 / self.frequent_count) / self.frequent_share),
        )


DEFAULT_ENCODING_CONFIG = CategoryEncodingConfig()


@dataclass(frozen=True)
class Moments:
    """Count, mean and population variance of a set of values. Adding two instances gives the combined moments."""

    count: int = 0
    mean: float = 0.0
    variance: float = 0.0

    def __add__(self, other: Moments) -> Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        variance = (
            (1 - weight) * self.variance
            + weight * other.variance
            + weight * (1 - weight) * delta * delta
        )
        return Moments(count, self.mean + weight * delta, variance)

    @property
    def deviation(self) -> float:
        """The population standard deviation."""
        return math.sqrt(self.variance)


@dataclass(frozen=True)
class Summary:
    """Summary statistics of labeled rows. Each pair or array is indexed by label (0, 1).

    ``categories`` lists each feature's values by descending frequency; missing values are counted under ``None``.
    """

    inputs: tuple[str, ...]
    sizes: ClassSizes
    numbers: Mapping[str, tuple[Moments, Moments]]
    categories: Mapping[str, Mapping[str | None, np.ndarray]]

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.sizes)

    def __add__(self, other: Summary) -> Summary:
        """Merge two summaries. Only valid if neither has had its category counts truncated."""
        sizes = tuple(map(operator.add, self.sizes, other.sizes))
        moments = {
            name: tuple(map(operator.add, pair, other.numbers[name]))
            for name, pair in self.numbers.items()
        }
        category_counts = {
            name: counts
            | {
                value: counts.get(value, 0) + pair
                for value, pair in other.categories[name].items()
            }
            for name, counts in self.categories.items()
        }
        return Summary(self.inputs, sizes, moments, category_counts)


def summarize(
    df: DataFrame,
    feature_cols: Sequence[str],
    config: CategoryEncodingConfig = DEFAULT_ENCODING_CONFIG,
) -> Summary:
    """Summarize a DataFrame with a binary ``label``, scanning each feature column once."""
    numeric_cols, categorical_cols = split_by_type(df, feature_cols)
    (sizes, moments), category_counts = run_in_parallel(
        df.sparkSession,
        lambda: _compute_moments(df, numeric_cols),
        lambda: _count_top_categories(df, categorical_cols, config),
    )
    return Summary(tuple(feature_cols), sizes, moments, category_counts)


def summarize_with_medians(
    df: DataFrame,
    feature_cols: Sequence[str],
    config: CategoryEncodingConfig = DEFAULT_ENCODING_CONFIG,
) -> tuple[Summary, dict[str, float]]:
    """Like ``summarize``, but also return exact numeric medians. Their first histogram pass also yields the moments."""
    numeric_cols, categorical_cols = split_by_type(df, feature_cols)
    (medians, moments), category_counts = run_in_parallel(
        df.sparkSession,
        lambda: medians_and_moments(df, ["label", *numeric_cols]),
        lambda: _count_top_categories(df, categorical_cols, config),
    )

    def get_label_moments(name: str) -> tuple[Moments, ...]:
        return tuple(Moments(*moments.get((name, label), ())) for label in (0, 1))

    sizes = tuple(label_moments.count for label_moments in get_label_moments("label"))
    summary = Summary(
        tuple(feature_cols),
        sizes,
        {name: get_label_moments(name) for name in numeric_cols},
        category_counts,
    )
    return summary, {name: medians[name] for name in numeric_cols if name in medians}


def _compute_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[ClassSizes, dict[str, tuple[Moments, Moments]]]:
    """Compute the class sizes and each column's per-label moments.

    Columns are unpivoted first, since one wide aggregate is too large for the JVM to compile and takes
    three times as long.
    """
    dtypes = dict(df.dtypes)
    # Detect constant columns with min = max so their moments have no floating-point error.
    agg_exprs = {
        "size": "count(*)",
        "mean": "IF(min(value) = max(value), min(value), avg(value))",
        "variance": "IF(min(value) = max(value), 0D, var_pop(value))",
    }
    # The constant at position 0 is never null, so it provides the row count.
    value_exprs = [
        "0D",
        *(to_finite_double(quoted(name), dtypes[name]) for name in columns),
    ]
    stats_df = (
        melt(df, value_exprs, ["label"])
        .filter("value IS NOT NULL")
        .groupBy("place", "label")
        .agg(*to_aliased_columns(agg_exprs))
    )
    moments = defaultdict(Moments)
    for row in stats_df.collect():
        moments[row.place, row.label] = Moments(row.size, row.mean, row.variance)
    sizes = moments[0, 0].count, moments[0, 1].count
    return sizes, {
        name: (moments[position, 0], moments[position, 1])
        for position, name in enumerate(columns, 1)
    }


def _count_top_categories(
    df: DataFrame, columns: Sequence[str], config: CategoryEncodingConfig
) -> dict[str, dict[str | None, np.ndarray]]:
    category_counts = {name: {} for name in columns}
    if columns:
        normalized_df = df.select(
            "label",
            *to_aliased_columns(
                {name: null_if_empty(quoted(name)) for name in columns}
            ),
        )
        top_categories_df = top_n_per_group(
            value_counts(normalized_df, columns, summed=["label"]),
            ["feature"],
            "category IS NOT NULL, bookings DESC, category",
            config.most_categories + 1,
        )
        for row in sorted(top_categories_df.collect(), key=lambda row: row.rank):
            category_counts[row.feature][row.category] = np.array(
                [row.bookings - row.label, row.label]
            )
    return category_counts
