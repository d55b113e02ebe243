"""Feature engineering and model training as ``pyspark.ml`` stages, for use in pipelines and hyperparameter tuning."""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.ml import Model as FittedStage
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from stayrisk.models import catalog
from stayrisk.models.base import Model
from stayrisk.models.bundle import Bundle, load_bundle, publish_bundle
from stayrisk.models.training_set import DEFAULT_TRAINING_CONFIG, NO_OVERSAMPLING_CONFIG
from stayrisk.operators.features import align_columns, engineer_features
from stayrisk.schema import MODEL_INPUTS


class BookingFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds every engineered feature whose input columns are present."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return engineer_features(dataset)


class CancellationClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that runs the full training pipeline on a DataFrame with ``booking_id``, ``label`` and the model inputs."""

    modelName = Param(
        Params._dummy(), "modelName", "the classifier to fit", TypeConverters.toString
    )
    oversample = Param(
        Params._dummy(),
        "oversample",
        "add synthetic minority rows",
        TypeConverters.toBoolean,
    )
    calibrate = Param(
        Params._dummy(),
        "calibrate",
        "hold back rows for a sigmoid",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params: str | bool) -> None:
        super().__init__()
        self._setDefault(
            modelName=catalog.LOGISTIC_REGRESSION.name, oversample=True, calibrate=False
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> CancellationModel:
        (spec,) = catalog.resolve_model_specs([self.getOrDefault(self.modelName)])
        config = (
            DEFAULT_TRAINING_CONFIG
            if self.getOrDefault(self.oversample)
            else NO_OVERSAMPLING_CONFIG
        )
        training_df = align_columns(dataset, MODEL_INPUTS, keep=[config.key, "label"])
        if self.getOrDefault(self.calibrate):
            return CancellationModel(
                catalog.fit_calibrated(training_df, spec, config).calibrated
            )
        return CancellationModel(catalog.fit_model(training_df, spec, config))


class CancellationModel(FittedStage, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage wrapping a fitted model, which is saved as a bundle alongside the stage's metadata."""

    def __init__(self, model: Model | None = None) -> None:
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(dataset)

    def write(self) -> DefaultParamsWriter:
        return _BundleWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _BundleReader(cls)


class _BundleWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        publish_bundle(self.sparkSession, Bundle(self.instance.model), f"{path}/bundle")


class _BundleReader(DefaultParamsReader):
    def load(self, path: str) -> CancellationModel:
        stage = super().load(path)
        stage.model = load_bundle(self.sparkSession, f"{path}/bundle").model
        return stage
