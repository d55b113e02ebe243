"""Save and load all model serving artifacts as a single bundle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from stayrisk.models.base import Model
from stayrisk.models.bayes import NaiveBayes
from stayrisk.models.forest import Forest
from stayrisk.models.knn import NearestNeighbors
from stayrisk.models.linear import KernelMachine, Logistic
from stayrisk.models.network import Network
from stayrisk.models.spark_ml import SparkMLClassifier
from stayrisk.operators.calibration import Sigmoid
from stayrisk.operators.encoding import Encoder
from stayrisk.operators.segments import SegmentModel
from stayrisk.schema import MODEL_INPUTS
from stayrisk.sources import files, outputs

_CLASSIFIERS = {
    classifier_cls.__name__: classifier_cls
    for classifier_cls in (
        NaiveBayes,
        Logistic,
        NearestNeighbors,
        Forest,
        Network,
        KernelMachine,
        SparkMLClassifier,
    )
}


class StaleModelError(ValueError):
    """Raised when a saved model's input features are incompatible with the current ones."""


@dataclass(frozen=True)
class Bundle:
    """The serving model, with an optional uncalibrated model, guest segment model and run metadata."""

    model: Model
    raw: Model | None = None
    segments: SegmentModel | None = None
    metadata: Mapping[str, Any] = field(default_factory=dict)

    @property
    def raw_or_served(self) -> Model:
        """The model used for explanations: the uncalibrated model if present, otherwise the serving model."""
        return self.raw or self.model

    @property
    def inputs(self) -> list[str]:
        """The input feature columns from the metadata, falling back to the model's encoder."""
        return list(self.metadata.get("feature_columns") or self.model.encoder.inputs)


def publish_bundle(spark: SparkSession, bundle: Bundle, output_path: str) -> None:
    """Publish a bundle atomically, so readers see either the complete new version or the previous one."""
    with outputs.new_version(spark, output_path) as version_path:
        _save_model(spark, bundle.model, f"{version_path}/model")
        if bundle.raw:
            _save_model(spark, bundle.raw, f"{version_path}/raw_model")
        if bundle.segments:
            files.write_json(
                spark, f"{version_path}/segments.json", bundle.segments.to_document()
            )
        if bundle.metadata:
            files.write_json(spark, f"{version_path}/metadata.json", bundle.metadata)


def load_bundle(
    spark: SparkSession, output_path: str, known_inputs: Sequence[str] = MODEL_INPUTS
) -> Bundle:
    """Load the latest bundle from its self-contained directory. Raise ``StaleModelError`` if it needs unknown inputs."""
    version_path = outputs.get_latest_version_path(spark, output_path)
    raw_path, segments_path, metadata_path = (
        f"{version_path}/{name}"
        for name in ("raw_model", "segments.json", "metadata.json")
    )
    bundle = Bundle(
        _load_model(spark, f"{version_path}/model"),
        _load_model(spark, raw_path) if files.exists(spark, raw_path) else None,
        (
            SegmentModel.from_document(files.read_json(spark, segments_path))
            if files.exists(spark, segments_path)
            else None
        ),
        (
            files.read_json(spark, metadata_path)
            if files.exists(spark, metadata_path)
            else {}
        ),
    )
    if not set(bundle.model.encoder.inputs) <= set(bundle.inputs) <= set(known_inputs):
        raise StaleModelError(
            f"The bundle at {output_path} was trained on other inputs and must be trained again."
        )
    return bundle


def read_metadata(spark: SparkSession, output_path: str) -> dict[str, Any]:
    """Return the latest bundle's run metadata, or an empty dict if the bundle or its metadata is missing."""
    if not outputs.is_published(spark, output_path):
        return {}
    metadata_path = (
        f"{outputs.get_latest_version_path(spark, output_path)}/metadata.json"
    )
    return (
        files.read_json(spark, metadata_path)
        if files.exists(spark, metadata_path)
        else {}
    )


def _save_model(spark: SparkSession, model: Model, path: str) -> None:
    manifest = {
        "classifier": type(model.classifier).__name__,
        "calibration": model.calibration and model.calibration._asdict(),
        "encoder": model.encoder.to_document(),
    }
    files.write_json(spark, f"{path}/model.json", manifest)
    model.classifier.save(spark, path)


def _load_model(spark: SparkSession, path: str) -> Model:
    manifest = files.read_json(spark, f"{path}/model.json")
    return Model(
        Encoder.from_document(manifest["encoder"]),
        _CLASSIFIERS[manifest["classifier"]].load(spark, path),
        manifest["calibration"] and Sigmoid(**manifest["calibration"]),
    )
