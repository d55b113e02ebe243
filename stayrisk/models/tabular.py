"""Load externally trained models from small parameter tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from stayrisk.models.base import Model
from stayrisk.models.bundle import StaleModelError
from stayrisk.models.forest import Forest
from stayrisk.models.linear import Logistic
from stayrisk.operators.encoding import FLAG, NUMBER, Encoder, Slot
from stayrisk.operators.frames import collect_bounded
from stayrisk.operators.segments import SegmentModel
from stayrisk.schema import MODEL_INPUTS, OTHER, SEGMENT_INPUTS

INTERCEPT = "intercept"
MAX_MODEL_ROWS = 10_000


def logistic_from_table(model_slots: DataFrame) -> Model:
    """Build a logistic model from a table with one row per slot. Its encoder outputs unscaled slots, sorted by name."""
    rows = sorted(
        collect_bounded(model_slots, MAX_MODEL_ROWS, "model slots"),
        key=lambda row: row.slot,
    )
    slot_rows = [row for row in rows if row.kind != INTERCEPT]
    _validate_known_inputs((row.feature for row in slot_rows), MODEL_INPUTS)
    intercept = sum(
        row.weight * ((row.kind == INTERCEPT) - row.slot_mean) / row.slot_scale
        for row in rows
    )
    weights = np.array([row.weight / row.slot_scale for row in slot_rows])
    return Model(
        Encoder([_parse_slot(row) for row in slot_rows]), Logistic(intercept, weights)
    )


def forest_from_table(forest_trees: DataFrame, encoder: Encoder) -> Model:
    """Build a forest from a table with one row per tree. Splits reference the slots of ``encoder`` by name."""
    slot_indices = {name: index for index, name in enumerate(encoder.names)}
    trees = sorted(
        collect_bounded(forest_trees, MAX_MODEL_ROWS, "trees"),
        key=lambda row: row.tree_id,
    )
    return Model(
        encoder, Forest.joined([_build_tree(row.nodes, slot_indices) for row in trees])
    )


def segments_from_table(segment_centers: DataFrame) -> SegmentModel:
    """Build a segment model from a table with one row per input feature."""
    rows = collect_bounded(segment_centers, MAX_MODEL_ROWS, "segmentation inputs")
    _validate_known_inputs((row.feature for row in rows), SEGMENT_INPUTS)
    rows.sort(key=lambda row: SEGMENT_INPUTS.index(row.feature))
    return SegmentModel(
        tuple(row.feature for row in rows),
        np.array([row.input_mean for row in rows]),
        np.array([row.input_scale for row in rows]),
        np.array([row.centers for row in rows]).T.copy(),
    )


def _validate_known_inputs(required: Iterable[str], known: Sequence[str]) -> None:
    if unknown := sorted(set(required) - set(known)):
        raise StaleModelError(
            f"The saved model needs inputs that no longer exist: {', '.join(unknown)}."
        )


def _parse_slot(row: Row) -> Slot:
    if row.kind == NUMBER:
        return Slot(row.slot, row.kind, row.feature)
    if row.kind == FLAG:
        return Slot(
            row.slot, row.kind, row.feature, row.category, codes={row.category: 1.0}
        )
    codes = {entry.category: entry.code for entry in row.codes}
    return Slot(row.slot, row.kind, row.feature, codes=codes, fallback=codes[OTHER])


def _build_tree(nodes: Sequence[Row], slot_indices: Mapping[str, int]) -> Forest:
    columns = zip(
        *(
            (
                (0, 0.0, index, index, node.cover, node.cancel_share)
                if node.left_child is None
                else (
                    slot_indices[node.slot],
                    node.threshold,
                    node.left_child,
                    node.right_child,
                    node.cover,
                    0.0,
                )
            )
            for index, node in enumerate(nodes)
        )
    )
    return Forest(np.array([0]), *map(np.array, columns))
