"""The first fitted training stage: impute missing values, group rare categories and fix low-cardinality vocabularies."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from stayrisk.functions.sql import literal, literals, quoted, with_columns
from stayrisk.operators.cleaning import FillValues, impute_missing
from stayrisk.operators.summary import (
    DEFAULT_ENCODING_CONFIG,
    CategoryEncodingConfig,
    Moments,
    Summary,
    summarize_with_medians,
)
from stayrisk.schema import OTHER, UNKNOWN


@dataclass(frozen=True)
class Preprocessor:
    """Per-feature fill values and vocabularies fitted on the training data.

    ``vocabularies`` holds all values of the low-cardinality features, and ``frequent`` the values
    retained for the high-cardinality features.
    """

    fills: FillValues
    vocabularies: Mapping[str, Sequence[str]]
    frequent: Mapping[str, Sequence[str]]

    def known(self, name: str) -> tuple[Sequence[str], str]:
        """Return a categorical feature's vocabulary and the fallback for out-of-vocabulary values."""
        return (
            (self.vocabularies[name], UNKNOWN)
            if name in self.vocabularies
            else (self.frequent[name], OTHER)
        )

    def narrowed(self, name: str) -> str:
        """Return a SQL expression that replaces a categorical feature's rare and unseen values."""
        vocabulary, fallback = self.known(name)
        return f"IF({quoted(name)} IN ({literals(vocabulary)}), {quoted(name)}, {literal(fallback)})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values and replace rare and unseen categories, without refitting on ``df``."""
        categorical_cols = [*self.vocabularies, *self.frequent]
        return with_columns(
            impute_missing(df, self.fills),
            {name: self.narrowed(name) for name in categorical_cols},
        )

    def transform_summary(self, summary: Summary) -> Summary:
        """Derive the summary of the training data after ``transform``, without rescanning it."""
        numeric_moments = {
            name: tuple(
                moments + Moments(size - moments.count, self.fills[name])
                for moments, size in zip(class_moments, summary.sizes)
            )
            for name, class_moments in summary.numbers.items()
        }
        categories = {}
        for name, counts in summary.categories.items():
            vocabulary, fallback = self.known(name)
            totals = defaultdict(lambda: np.zeros(2, np.int64))
            for value, class_counts in counts.items():
                if (
                    imputed := self.fills[name] if value is None else value
                ) in vocabulary:
                    totals[imputed] += class_counts
            totals[fallback] += np.array(summary.sizes) - sum(totals.values())
            categories[name] = {
                value: class_counts
                for value, class_counts in totals.items()
                if class_counts.any()
            }
        return replace(summary, numbers=numeric_moments, categories=categories)


def fit_preprocessor(
    df: DataFrame,
    feature_cols: Sequence[str],
    config: CategoryEncodingConfig = DEFAULT_ENCODING_CONFIG,
) -> tuple[Preprocessor, Summary]:
    """Fit a preprocessor on labeled rows and return it with the summary of the transformed data."""
    summary, medians = summarize_with_medians(df, feature_cols, config)
    min_count = config.frequent_from(summary.size)
    fill_values = {}
    vocabularies = {}
    frequent_values = {}
    for name in feature_cols:
        if name in summary.numbers:
            fill_values[name] = medians.get(name, 0.0)
            continue
        counts = {
            value: int(class_counts.sum())
            for value, class_counts in summary.categories[name].items()
        }
        null_count = counts.pop(None, 0)
        mode = fill_values[name] = next(iter(counts), UNKNOWN)
        counts[mode] = counts.get(mode, 0) + null_count
        if len(counts) <= config.low_cardinality:
            vocabularies[name] = sorted(counts)
        else:
            frequent_values[name] = sorted(
                {
                    UNKNOWN,
                    *(value for value, count in counts.items() if count >= min_count),
                }
            )
    preprocessor = Preprocessor(fill_values, vocabularies, frequent_values)
    return preprocessor, preprocessor.transform_summary(summary)
