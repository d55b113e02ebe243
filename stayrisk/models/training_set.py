"""Prepare training data once for reuse across classifiers."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from stayrisk.functions.sql import to_aliased_columns, quoted
from stayrisk.functions.values import random_uniform
from stayrisk.operators import oversampling
from stayrisk.operators.blocks import CachedBlocks
from stayrisk.operators.encoding import Encoder, build_encoder
from stayrisk.operators.history import available_inputs
from stayrisk.operators.kmeans import CLUSTER_COUNTS
from stayrisk.operators.preparation import fit_preprocessor
from stayrisk.operators.sampling import TEST_FRACTION
from stayrisk.operators.summary import (
    DEFAULT_ENCODING_CONFIG,
    CategoryEncodingConfig,
    Summary,
    summarize,
)
from stayrisk.schema import MODEL_INPUTS, SEED, SEGMENT_INPUTS, STATUS_COLUMN
from stayrisk.session import materialize

# Synthetic IDs count up from the bottom of the bigint range to avoid colliding with real booking IDs.
_SYNTHETIC_ID = f"synthetic_id - {(1 << 63) - 1}L"


class SingleLabelError(ValueError):
    """Raised when the training data does not contain both canceled and kept bookings."""


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for a training job. Set ``oversample_to=None`` to disable oversampling.

    A ``target`` other than the booking status column is read as an integer: 1 for canceled, 0 for kept.
    """

    inputs: Sequence[str] = MODEL_INPUTS
    key: str = "booking_id"
    target: str = STATUS_COLUMN
    test_share: float = TEST_FRACTION
    categories: CategoryEncodingConfig = DEFAULT_ENCODING_CONFIG
    oversample_to: float | None = oversampling.SAMPLING_RATIO
    neighbors: int = oversampling.NUM_NEIGHBORS
    segment_inputs: Sequence[str] = SEGMENT_INPUTS
    segment_counts: Sequence[int] = CLUSTER_COUNTS
    seed: int = SEED

    def fitted_to(self, columns: Collection[str]) -> Self:
        """Return a copy restricted to the inputs that are available from ``columns`` and do not depend on the target."""
        usable_columns = set(columns) - {self.target}
        inputs = available_inputs(usable_columns, self.inputs)
        segment_inputs = available_inputs(usable_columns, self.segment_inputs)
        return replace(self, inputs=inputs, segment_inputs=segment_inputs)


DEFAULT_TRAINING_CONFIG = TrainingConfig()
NO_OVERSAMPLING_CONFIG = TrainingConfig(oversample_to=None)


@dataclass(frozen=True)
class TrainingSet:
    """Real and synthetic training rows, with the encoder fitted on both.

    ``rows`` has ``id``, ``label`` and the input columns. ``compact`` has ``id``, ``label``, a random ``draw``
    in [0, 1) and the encoder's compact ``vector``. ``blocks`` holds the same data, cached on first use.
    """

    rows: DataFrame
    compact: DataFrame
    blocks: CachedBlocks
    summary: Summary
    encoder: Encoder
    seed: int

    def require_both_labels(self) -> None:
        """Raise unless both classes are present, since some classifiers have no finite solution for a single class."""
        if not all(self.summary.sizes):
            raise SingleLabelError(
                "This model needs both canceled and kept bookings to learn from."
            )


@contextmanager
def training_set(
    labelled: DataFrame, recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> Iterator[TrainingSet]:
    """Impute missing values, group rare categories, oversample and fit the encoder, using only the given rows."""
    preprocessor, summary = fit_preprocessor(labelled, recipe.inputs, recipe.categories)
    if not summary.size:
        raise ValueError("Training needs at least one labelled row.")

    training_df = labelled.selectExpr(
        f"bigint({quoted(recipe.key)}) AS id", "label", *map(quoted, recipe.inputs)
    )
    if recipe.oversample_to and oversampling.count_synthetic_rows_needed(
        summary.sizes, recipe.oversample_to
    ):
        synthetic_df = oversampling.generate_synthetic_rows(
            preprocessor.transform(training_df),
            summary,
            recipe.oversample_to,
            recipe.neighbors,
            recipe.seed,
            key="id",
        )
        synthetic_df = materialize(
            synthetic_df.selectExpr(
                f"{_SYNTHETIC_ID} AS id", "label", *map(quoted, recipe.inputs)
            )
        )
        training_df = training_df.union(synthetic_df)
        summary = summary + summarize(synthetic_df, recipe.inputs, recipe.categories)

    encoder = build_encoder(preprocessor, summary, recipe.categories)
    derived_columns = {
        "draw": random_uniform("id", "training", recipe.seed),
        "vector": encoder.compact(training_df),
    }
    compact_df = training_df.select("id", "label", *to_aliased_columns(derived_columns))
    with CachedBlocks.of(compact_df, summary.size) as blocks:
        yield TrainingSet(
            training_df, compact_df, blocks, summary, encoder, recipe.seed
        )
