"""Minority-class oversampling for mixed numeric and categorical features (SMOTE-NC, Chawla et al. 2002)."""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.sql import (
    array,
    to_aliased_columns,
    literal_at,
    position_in,
    quoted,
    with_columns,
)
from stayrisk.functions.values import random_long, random_uniform
from stayrisk.operators.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    with_row_number,
    create_local_df,
)
from stayrisk.operators.neighbors import SEARCH_REACH, NeighborIndex, explode_neighbors
from stayrisk.operators.sampling import ClassSizes
from stayrisk.operators.summary import Summary
from stayrisk.schema import SEED
from stayrisk.session import run_in_parallel, materialize

SAMPLING_RATIO = 0.85
NUM_NEIGHBORS = 5

_ROWS_PER_BUCKET = 10_000


class TooFewMinorityRowsError(ValueError):
    """Raised when the minority class is too small for each row to have the required number of neighbors."""


def minority_label(class_sizes: ClassSizes) -> int:
    """Return the less frequent label, or 1 on a tie."""
    return int(class_sizes[1] <= class_sizes[0])


def count_synthetic_rows_needed(
    class_sizes: ClassSizes, ratio: float = SAMPLING_RATIO
) -> int:
    """Return the number of rows needed to bring the minority class up to ``ratio`` times the majority."""
    return max(
        0, math.floor(Fraction(str(ratio)) * max(class_sizes) - min(class_sizes))
    )


@dataclass(frozen=True)
class _MinoritySpace:
    """The feature space and distance metric of the minority class.

    A row's vector holds its unscaled numeric features, followed by the 1-based indices of its categories
    in sorted order. Each category mismatch adds ``penalty`` squared to the squared distance.
    """

    label: int
    size: int
    numeric: Sequence[str]
    categories: Mapping[str, Sequence[str]]
    penalty: float

    @classmethod
    def of(cls, summary: Summary) -> Self:
        label = minority_label(summary.sizes)
        stddevs = [
            class_moments[label].deviation for class_moments in summary.numbers.values()
        ]
        categories = {
            name: sorted(counts) for name, counts in summary.categories.items()
        }
        return cls(
            label,
            summary.sizes[label],
            list(summary.numbers),
            categories,
            statistics.median(stddevs or [1]),
        )

    def points(self, prepared_df: DataFrame, key: str) -> DataFrame:
        feature_exprs = [
            *map(quoted, self.numeric),
            *(
                position_in(quoted(name), values)
                for name, values in self.categories.items()
            ),
        ]
        vector_expr = array(f"double({expr})" for expr in feature_exprs)
        minority_df = prepared_df.filter(f"label = {self.label}")
        return materialize(
            minority_df.selectExpr(
                f"bigint({quoted(key)}) AS id", f"{vector_expr} AS vector"
            )
        )

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """One-hot encode and scale the categories so that Euclidean distance equals the SMOTE-NC distance."""
        num_numeric = len(self.numeric)
        offsets = np.cumsum([num_numeric, *map(len, self.categories.values())])
        coordinates = np.zeros((len(vectors), offsets[-1]))
        coordinates[:, :num_numeric] = vectors[:, :num_numeric]
        one_hot_indices = offsets[:-1] + vectors[:, num_numeric:].astype(np.intp) - 1
        np.put_along_axis(
            coordinates, one_hot_indices, self.penalty / math.sqrt(2), axis=1
        )
        return coordinates

    def index(self, points_df: DataFrame, k: int) -> NeighborIndex:
        """Build an index for finding ``k`` neighbors, excluding the query row itself."""
        num_distance_features = len(self.numeric) + (
            len(self.categories) if self.penalty else 0
        )
        return NeighborIndex(
            points_df, self.size, k + 1, self.embed, num_distance_features
        )


def find_minority_neighbors(
    prepared_df: DataFrame,
    summary: Summary,
    k: int = NUM_NEIGHBORS,
    key: str = "booking_id",
    reach: float = SEARCH_REACH,
) -> DataFrame:
    """Return ``rank``, ``neighbor_id`` and ``distance`` for each minority row's ``k`` nearest minority neighbors.

    ``summary`` must describe ``prepared_df``. The penalty for a category mismatch is the median
    standard deviation of the minority class's numeric features.
    """
    minority = _MinoritySpace.of(summary)
    points_df = minority.points(prepared_df, key)
    neighbors_df = minority.index(points_df, k).nearest(
        points_df, minority.size, reach=reach, others_only=True
    )
    return explode_neighbors(neighbors_df).selectExpr(
        f"query_id AS {quoted(key)}", "rank", "neighbor_id", "distance"
    )


def generate_synthetic_rows(
    prepared_df: DataFrame,
    summary: Summary,
    ratio: float = SAMPLING_RATIO,
    k: int = NUM_NEIGHBORS,
    seed: int = SEED,
    key: str = "booking_id",
) -> DataFrame:
    """Generate the synthetic rows that bring the minority class up to ``ratio`` times the majority.

    Each is based on a random minority row, ``base_id``. Numeric features are interpolated by a random
    fraction ``gap`` toward ``neighbor_id``, one of that row's ``neighbor_ids``. Categorical features take
    the mode of those neighbors. Output is deterministic for a given input and seed, regardless of partitioning.
    """
    minority = _MinoritySpace.of(summary)
    num_synthetic = count_synthetic_rows_needed(summary.sizes, ratio)
    if not num_synthetic:
        feature_fields = (
            f"{quoted(name)} {'double' if name in summary.numbers else 'string'}"
            for name in summary.inputs
        )
        lineage_columns = "synthetic_id bigint, label int, base_id bigint, neighbor_id bigint, neighbor_ids array<bigint>"
        return create_local_df(
            prepared_df.sparkSession,
            [],
            ", ".join([lineage_columns, "gap double", *feature_fields]),
        )
    if minority.size <= k:
        raise TooFewMinorityRowsError(
            f"Oversampling needs more than {k} minority rows; there are {minority.size}."
        )

    points_df = minority.points(prepared_df, key)
    # Sample base rows with replacement by row number, then run one neighbor search per distinct base row.
    position_expr = (
        f"pmod({random_long('id', 'base', seed)}, {minority.size}) + 1 AS position"
    )
    sampled_positions_df = prepared_df.sparkSession.range(
        1, num_synthetic + 1
    ).selectExpr("id", position_expr)
    numbered_df = _with_position(
        points_df.select("id"), minority.size
    ).withColumnRenamed("id", "base_id")
    index, base_ids_df = run_in_parallel(
        prepared_df.sparkSession,
        lambda: minority.index(points_df, k),
        lambda: materialize(
            numbered_df.join(sampled_positions_df, "position").drop("position")
        ),
    )
    base_points_df = points_df.join(
        base_ids_df.selectExpr("base_id AS id"), "id", "left_semi"
    )
    neighbors_df = index.nearest(
        base_points_df,
        min(num_synthetic, minority.size),
        payload=slice(None),
        others_only=True,
    )
    neighbor_cols = [f"voter_{i}" for i in range(k)]
    samples_df = (
        neighbors_df.selectExpr(
            "query_id AS base_id", "own_payload AS vector", "neighbor_ids", "payloads"
        )
        # Hint a sort-merge join: Spark would estimate the unpacked arrays' size from their compressed blocks.
        .hint("merge")
        .join(broadcast_if_small(base_ids_df), "base_id")
        .selectExpr(
            "*",
            f"int(pmod({random_long('id', 'partner', seed)}, {k})) AS choice",
            f"{random_uniform('id', 'gap', seed)} AS gap",
        )
        .selectExpr(
            "*", *(f"payloads[{i}] AS {name}" for i, name in enumerate(neighbor_cols))
        )
        .withColumn("partner", F.expr("payloads[choice]"))
    )
    feature_exprs = {
        name: f"vector[{i}] + gap * (partner[{i}] - vector[{i}])"
        for i, name in enumerate(minority.numeric)
    }
    vote_exprs = {}
    for i, (name, categories) in enumerate(
        minority.categories.items(), len(minority.numeric)
    ):
        feature_exprs[name] = literal_at(
            [None, *categories], _array_mode_expr(f"votes_{i}", k, len(categories) + 1)
        )
        vote_exprs[f"votes_{i}"] = array(
            f"int({neighbor_col}[{i}])" for neighbor_col in neighbor_cols
        )
    lineage_columns = {
        "synthetic_id": "id",
        "label": str(minority.label),
        "base_id": "base_id",
        "neighbor_id": "neighbor_ids[choice]",
        "neighbor_ids": "neighbor_ids",
        "gap": "gap",
    }
    return with_columns(samples_df, vote_exprs).select(
        *to_aliased_columns(
            lineage_columns | {name: feature_exprs[name] for name in summary.inputs}
        )
    )


def _with_position(points_df: DataFrame, num_rows: int) -> DataFrame:
    num_buckets = min(MAX_BROADCAST_ROWS, math.ceil(num_rows / _ROWS_PER_BUCKET))
    return with_row_number(
        points_df.selectExpr("*", f"pmod(xxhash64(id), {num_buckets}) AS bucket"),
        [],
        "id",
    )


def _array_mode_expr(array_col: str, length: int, upper_bound: int) -> str:
    """Return a SQL expression for the mode of a short array of integers below ``upper_bound``.

    Ties go to the smallest value. The loop is unrolled because Spark has no codegen for higher-order functions.
    """
    sort_keys = array(
        f"size(array_remove({array_col}, {array_col}[{i}])) * {upper_bound} + {array_col}[{i}]"
        for i in range(length)
    )
    return f"array_min({sort_keys}) % {upper_bound}"
