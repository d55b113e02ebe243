"""Loaders for the prepared tables and saved models that the queries read from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayrisk.jobs.serving import prepare_valid_forms
from stayrisk.jobs.training import SNAPSHOT
from stayrisk.models import tabular
from stayrisk.models.base import Model
from stayrisk.operators.frames import repartition_for_reuse
from stayrisk.operators.history import (
    SNAPSHOT_COLUMNS,
    prepare_history,
    load_snapshot_or_history,
)
from stayrisk.operators.segments import SegmentModel
from stayrisk.schema import SEGMENT_INPUTS
from stayrisk.sources.tables import load


def load_history(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Load the cleaned bookings, selecting the ID, label and model inputs by default."""
    return prepare_history(load(spark, data_dir, "bookings"), columns)


def load_training_history(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Load the cleaned bookings, repartitioned for reuse across the passes of a training job."""
    return repartition_for_reuse(load_history(spark, data_dir, columns), "booking_id")


def load_snapshot(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Load the feature snapshot from ``data_dir``, or compute it from the raw bookings if none is published."""
    return load_snapshot_or_history(
        load(spark, data_dir, "bookings"), f"{data_dir}/{SNAPSHOT}", columns
    )


def load_guest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ID and segmentation inputs of the cleaned bookings."""
    return load_history(spark, data_dir, ("booking_id", *SEGMENT_INPUTS))


def load_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, deduplicated intake forms with their derived features."""
    return prepare_valid_forms(load(spark, data_dir, "intake_forms"))


def load_logistic_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the saved logistic regression model."""
    return tabular.logistic_from_table(load(spark, data_dir, "model_slots"))


def load_forest_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the saved random forest, which shares the logistic model's feature encoder."""
    return tabular.forest_from_table(
        load(spark, data_dir, "forest_trees"),
        load_logistic_model(spark, data_dir).encoder,
    )


def load_segment_model(spark: SparkSession, data_dir: str) -> SegmentModel:
    """Load the saved guest segmentation model."""
    return tabular.segments_from_table(load(spark, data_dir, "segment_centers"))
