"""Base classes for fitted classifiers, and the model that pairs a classifier with its feature encoder."""

from __future__ import annotations

import io
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayrisk.functions.sql import total, with_columns
from stayrisk.functions.values import predicted_class
from stayrisk.operators.blocks import apply_vectorized
from stayrisk.operators.calibration import Sigmoid
from stayrisk.operators.encoding import NUMBER, Encoder, Slot
from stayrisk.operators.newton import sigmoid
from stayrisk.sources import files

STANDARD_SIGMOID = Sigmoid(1.0, 0.0)

_BATCH_ROWS = 1_024


class Classifier(ABC):
    """A fitted classifier over encoded features (slots)."""

    @property
    def link(self) -> Sigmoid | None:
        """The sigmoid that maps a score to a probability, or ``None`` if the score is already a probability."""
        return None

    @abstractmethod
    def with_score(self, df: DataFrame, encoder: Encoder) -> DataFrame:
        """Add a ``score`` column that increases with the cancellation probability."""

    def with_slot_score(self, df: DataFrame, encoder: Encoder) -> DataFrame:
        """Add ``score`` from an already encoded ``slots`` array, which need not correspond to a real booking."""
        slot_exprs = {f"_slot_{i}": f"slots[{i}]" for i in range(len(encoder.slots))}
        passthrough_encoder = Encoder([Slot(name, NUMBER, name) for name in slot_exprs])
        return self.with_score(with_columns(df, slot_exprs), passthrough_encoder).drop(
            *slot_exprs
        )

    def slot_scores(self, df: DataFrame, max_rows: int, encoder: Encoder) -> DataFrame:
        """Return ``id`` and ``score`` in one scan of ``df``: at most ``max_rows`` rows of unique ``id`` and ``slots``."""
        return self.with_slot_score(df, encoder).select("id", "score")

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state to a new directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read the state written by ``save``."""


@dataclass(frozen=True, eq=False)
class MatrixClassifier(Classifier):
    """A classifier whose parameters are a few arrays of bounded size, so it can be shipped to any task."""

    @abstractmethod
    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score for each row of an encoded feature matrix."""

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the cancellation probability for each row of an encoded feature matrix."""
        scores = self.scores(features)
        return (
            sigmoid(self.link.slope * scores + self.link.intercept)
            if self.link
            else scores
        )

    def score_column(self, df: DataFrame, encoder: Encoder) -> Column:
        """Return a column expression that scores the rows of ``df``."""

        def score(compact_features: np.ndarray) -> np.ndarray:
            scores = self.scores(encoder.expand(compact_features))
            # Floating-point error in a matrix product depends on row position; round so identical rows score the same.
            return scores.round(8) if self.link else scores

        return apply_vectorized(
            df.sparkSession, score, encoder.compact(df), "double", _BATCH_ROWS
        )

    def with_score(self, df: DataFrame, encoder: Encoder) -> DataFrame:
        return df.withColumn("score", self.score_column(df, encoder))

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        files.write_bytes(spark, f"{path}/parameters.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        params = np.load(io.BytesIO(files.read_bytes(spark, f"{path}/parameters.npz")))
        return cls(
            **{
                name: value if value.ndim else value.item()
                for name, value in params.items()
            }
        )


@dataclass(frozen=True, eq=False)
class AdditiveClassifier(MatrixClassifier):
    """A classifier whose log-odds are an intercept plus one term per slot. Scoring runs in plain Spark SQL."""

    intercept: float

    @property
    def link(self) -> Sigmoid:
        return STANDARD_SIGMOID

    @abstractmethod
    def summed_terms(
        self, slot_indices: Sequence[int] | slice, values: np.ndarray
    ) -> np.ndarray:
        """Sum the log-odds terms of the selected slots for each row of ``values``."""

    @abstractmethod
    def term(self, slot_idx: int, value_expr: str) -> str:
        """Return a SQL expression for one slot's log-odds term."""

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.summed_terms(slice(None), features) + self.intercept

    def input_terms(
        self, encoder: Encoder, input_exprs: Mapping[str, str]
    ) -> dict[str, str]:
        """Return a SQL expression for each input's log-odds contribution, given SQL expressions for the inputs."""
        return encoder.terms(input_exprs, self.term, self.summed_terms)

    def score_column(self, df: DataFrame, encoder: Encoder) -> Column:
        return expr(
            total(self.input_terms(encoder, encoder.input_values(df)).values())
        ) + float(self.intercept)


@dataclass(frozen=True)
class Model:
    """A cancellation model made up of a feature encoder, a classifier and an optional sigmoid calibration."""

    encoder: Encoder
    classifier: Classifier
    calibration: Sigmoid | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the uncalibrated ``raw_probability``, ``probability`` and ``prediction``.

        Missing inputs default to Unknown or 0. Each row is scored independently.
        """
        return self.with_probabilities(self.classifier.with_score(df, self.encoder))

    def with_probabilities(self, scored_df: DataFrame) -> DataFrame:
        """Derive ``raw_probability``, ``probability`` and ``prediction`` from an existing ``score`` column."""
        raw_prob = self.classifier.link.of("score") if self.classifier.link else "score"
        final_prob = self.calibration.of("score") if self.calibration else raw_prob
        output_exprs = {
            "raw_probability": raw_prob,
            "probability": final_prob,
            "prediction": predicted_class(final_prob),
        }
        return with_columns(scored_df, output_exprs)
