"""Encode model inputs as feature vector slots using standard scaling, one-hot encoding and target encoding."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stayrisk.functions.sql import (
    array,
    literal,
    lookup,
    literal_at,
    position_in,
    quoted,
)
from stayrisk.operators.cleaning import FillValues, missing_to_null_exprs
from stayrisk.operators.features import missing_column_default
from stayrisk.operators.newton import sigmoid
from stayrisk.operators.preparation import Preprocessor, fit_preprocessor
from stayrisk.operators.summary import (
    DEFAULT_ENCODING_CONFIG,
    CategoryEncodingConfig,
    Moments,
    Summary,
)
from stayrisk.schema import OTHER, UNKNOWN
from stayrisk.sources import outputs

NUMBER, FLAG, CODE = "num", "low_cat", "high_cat"


@dataclass(frozen=True)
class Slot:
    """One element of the encoded feature vector.

    A numeric slot holds ``(input - mean) / scale``. A categorical slot holds the input's entry in ``codes``,
    or ``fallback`` for any other value.
    """

    name: str
    kind: str
    feature: str
    category: str = ""
    mean: float = 0.0
    scale: float = 1.0
    codes: Mapping[str, float] = field(default_factory=dict)
    fallback: float = 0.0

    def code(self, value: str | None) -> float:
        """Return the encoded value of a category."""
        return self.codes.get(value, self.fallback)

    @property
    def label(self) -> str:
        """The slot's display name."""
        return (
            f"{self.feature} = {self.category}" if self.kind == FLAG else self.feature
        )


class Encoder:
    """Feature encoder defined by an ordered list of slots and the fill values for missing inputs.

    Slots can be computed as SQL expressions. NumPy tasks instead receive rows in *compact* form, one number
    per input with categories as indices, and expand them to slots locally.
    """

    def __init__(self, slots: Sequence[Slot], fills: FillValues | None = None) -> None:
        self.slots = tuple(slots)
        self.fills = dict(fills or {})
        self.inputs = tuple(self.fills or dict.fromkeys(slot.feature for slot in slots))
        self.places = {
            name: [i for i, slot in enumerate(slots) if slot.feature == name]
            for name in self.inputs
        }
        numeric_features = {slot.feature for slot in slots if slot.kind == NUMBER}
        self.categories = {
            name: list(
                dict.fromkeys(value for i in slot_indices for value in slots[i].codes)
            )
            for name, slot_indices in self.places.items()
            if name not in numeric_features
        }
        self._tables = {
            name: np.array(
                [
                    [slots[i].code(value) for i in self.places[name]]
                    for value in (None, *values)
                ]
            )
            for name, values in self.categories.items()
        }

    @property
    def names(self) -> list[str]:
        """The slot names in order."""
        return [slot.name for slot in self.slots]

    def unscaled(self) -> Encoder:
        """Return a copy of the encoder with numeric scaling disabled, for tree models."""
        return Encoder(
            [replace(slot, mean=0.0, scale=1.0) for slot in self.slots], self.fills
        )

    def input_values(self, df: DataFrame) -> dict[str, str]:
        """Return an expression for each input, imputing missing values and using defaults for columns not in ``df``."""
        nullable_exprs = missing_to_null_exprs(df, self.fills)
        columns = set(df.columns)
        input_exprs = {
            name: (
                quoted(name)
                if name in columns
                else literal(missing_column_default(name))
            )
            for name in self.inputs
        }
        return input_exprs | {
            name: f"coalesce({expr}, {literal(self.fills[name])})"
            for name, expr in nullable_exprs.items()
        }

    def terms(
        self,
        input_exprs: Mapping[str, str],
        numeric_term_fn: Callable[[int, str], str],
        categorical_term_fn: Callable[[Sequence[int], np.ndarray], np.ndarray],
    ) -> dict[str, str]:
        """Return one expression per input for a function that is additive over slots.

        ``numeric_term_fn`` builds a numeric slot's SQL term from its index and value expression.
        ``categorical_term_fn`` sums the terms of a categorical input's slots for each row of their encoded
        values, so the input needs only one lookup regardless of its slot count.
        """
        terms = {}
        for name, slot_indices in self.places.items():
            if name in self.categories:
                fallback_term, *category_terms = categorical_term_fn(
                    slot_indices, self._tables[name]
                )
                terms[name] = lookup(
                    input_exprs[name],
                    dict(zip(self.categories[name], category_terms)),
                    fallback_term,
                )
            else:
                terms[name] = " + ".join(
                    numeric_term_fn(i, self.slot_value(i, input_exprs[name]))
                    for i in slot_indices
                )
        return terms

    def slot_value(self, index: int, input_expr: str) -> str:
        """Return the expression that encodes ``input_expr`` for the slot at ``index``."""
        slot = self.slots[index]
        if slot.kind != NUMBER:
            non_default_codes = {
                category: code
                for category, code in slot.codes.items()
                if code != slot.fallback
            }
            return lookup(input_expr, non_default_codes, slot.fallback)
        if (slot.mean, slot.scale) == (0, 1):
            return f"double({input_expr})"
        return f"(({input_expr} - {literal(slot.mean)}) / {literal(slot.scale)})"

    def vector(self, df: DataFrame) -> str:
        """Return an array expression for the full feature vector."""
        input_exprs = self.input_values(df)
        return array(
            self.slot_value(i, input_exprs[slot.feature])
            for i, slot in enumerate(self.slots)
        )

    def slot_table(self, df: DataFrame, key: str) -> DataFrame:
        """Explode the feature vector into one row per key and slot, with ``position``, ``slot`` and ``slot_value``."""
        exploded_df = df.selectExpr(
            key, f"posexplode({self.vector(df)}) AS (position, slot_value)"
        )
        return exploded_df.selectExpr(
            key,
            "position",
            f"{literal_at(self.names, 'position')} AS slot",
            "slot_value",
        )

    def compact(self, df: DataFrame) -> str:
        """Return an array expression for the compact form of a row."""
        return array(
            f"double({position_in(expr, self.categories[name]) if name in self.categories else expr})"
            for name, expr in self.input_values(df).items()
        )

    def expand(self, compact_rows: np.ndarray) -> np.ndarray:
        """Expand compact rows into a feature matrix with one column per slot."""
        input_columns = np.ascontiguousarray(compact_rows.T)
        slot_columns = np.empty((len(self.slots), len(compact_rows)))
        for values, (name, slot_indices) in zip(input_columns, self.places.items()):
            if name in self.categories:
                slot_columns[slot_indices] = self._tables[name].T.take(
                    values.astype(np.intp), axis=1
                )
            else:
                for i in slot_indices:
                    slot_columns[i] = (values - self.slots[i].mean) / self.slots[
                        i
                    ].scale
        return slot_columns.T

    def moments(self, summary: Summary) -> list[tuple[Moments, ...]]:
        """Compute each slot's per-label moments from a summary of the preprocessed data."""

        def compute_slot_moments(slot: Slot, label: int) -> Moments:
            if slot.kind == NUMBER:
                raw = summary.numbers[slot.feature][label]
                return Moments(
                    raw.count,
                    (raw.mean - slot.mean) / slot.scale,
                    raw.variance / slot.scale**2,
                )
            counts = summary.categories[slot.feature]
            return sum(
                (
                    Moments(int(label_counts[label]), slot.code(value))
                    for value, label_counts in counts.items()
                ),
                Moments(),
            )

        return [
            (compute_slot_moments(slot, 0), compute_slot_moments(slot, 1))
            for slot in self.slots
        ]

    def to_document(self) -> dict[str, Any]:
        """Convert the encoder to a JSON-serializable dict."""
        return {"fills": self.fills, "slots": [asdict(slot) for slot in self.slots]}

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        """Create an encoder from the output of ``to_document``."""
        return cls([Slot(**slot) for slot in document["slots"]], document["fills"])

    def publish(self, spark: SparkSession, output: str) -> None:
        """Save the encoder as a standalone artifact."""
        outputs.publish_document(spark, self.to_document(), output)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> Self:
        """Load an encoder saved by ``publish``."""
        return cls.from_document(outputs.read_document(spark, output))


def smoothed_target_rate(
    not_canceled: int,
    canceled: int,
    prior: float,
    config: CategoryEncodingConfig = DEFAULT_ENCODING_CONFIG,
) -> float:
    """Return a category's cancellation rate, shrunk towards the prior if it has few rows (Micci-Barreca 2001)."""
    row_count = not_canceled + canceled
    if not row_count:
        return prior
    weight = sigmoid((row_count - config.target_midpoint) / config.target_smoothing)
    return float(weight * (canceled / row_count) + (1 - weight) * prior)


def build_encoder(
    preprocessor: Preprocessor,
    summary: Summary,
    config: CategoryEncodingConfig = DEFAULT_ENCODING_CONFIG,
) -> Encoder:
    """Build an encoder from a summary of the preprocessed data: numeric, then one-hot, then target-encoded slots.

    The slot fallbacks handle rare and out-of-vocabulary categories, so input rows need no preprocessing.
    """
    slots = []
    for name, (not_canceled, canceled) in summary.numbers.items():
        pooled = not_canceled + canceled
        slots.append(
            Slot(
                f"{NUMBER}__{name}",
                NUMBER,
                name,
                mean=pooled.mean,
                scale=pooled.deviation or 1.0,
            )
        )
    for name, vocabulary in preprocessor.vocabularies.items():
        for value in vocabulary:
            one_hot_codes = {
                category: float(category == value) for category in vocabulary
            }
            unseen_code = float(value == UNKNOWN)
            slots.append(
                Slot(
                    f"{FLAG}__{name}_{value}",
                    FLAG,
                    name,
                    value,
                    codes=one_hot_codes,
                    fallback=unseen_code,
                )
            )
    prior = summary.sizes[1] / (summary.size or 1)
    for name, frequent_values in preprocessor.frequent.items():
        counts = summary.categories[name]
        codes = {
            value: smoothed_target_rate(*counts.get(value, (0, 0)), prior, config)
            for value in (*counts, *frequent_values, OTHER)
        }
        slots.append(
            Slot(f"{CODE}__{name}", CODE, name, codes=codes, fallback=codes[OTHER])
        )
    return Encoder(slots, preprocessor.fills)


def fit_encoder(df: DataFrame, input_columns: Sequence[str]) -> Encoder:
    """Fit fill values, scaling, vocabularies and target encodings on a labelled DataFrame."""
    return build_encoder(*fit_preprocessor(df, input_columns))
