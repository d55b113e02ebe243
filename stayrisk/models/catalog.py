"""Registry of available classifiers and helpers to fit them on labelled data."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from stayrisk.models.base import Model
from stayrisk.models.bayes import fit_naive_bayes
from stayrisk.models.knn import fit_knn
from stayrisk.models.linear import fit_logistic, fit_svm
from stayrisk.models.network import fit_network
from stayrisk.models.training_set import (
    DEFAULT_TRAINING_CONFIG,
    TrainingConfig,
    TrainingSet,
    training_set,
)
from stayrisk.models.trees import fit_forest, fit_tree
from stayrisk.operators.calibration import fit_sigmoid
from stayrisk.operators.sampling import stratified_split
from stayrisk.session import run_in_parallel

CALIBRATION_SHARE = 0.15


class ModelSpec(NamedTuple):
    """A classifier that can be benchmarked. Use ``functools.partial`` on ``fit`` to override hyperparameters."""

    name: str
    complexity: str
    fit: Callable[[TrainingSet], Model]


NAIVE_BAYES = ModelSpec("Naive Bayes", "Low", fit_naive_bayes)
LOGISTIC_REGRESSION = ModelSpec("Logistic Regression", "Low", fit_logistic)
KNN = ModelSpec("KNN", "Medium", fit_knn)
DECISION_TREE = ModelSpec("Decision Tree", "Low", fit_tree)
RANDOM_FOREST = ModelSpec("Random Forest", "Medium", fit_forest)
MLP = ModelSpec("MLP", "High", fit_network)
SVM = ModelSpec("SVM", "High", fit_svm)

ALL_MODELS = (
    NAIVE_BAYES,
    LOGISTIC_REGRESSION,
    KNN,
    DECISION_TREE,
    RANDOM_FOREST,
    MLP,
    SVM,
)
LIGHT_MODELS = tuple(spec for spec in ALL_MODELS if spec.complexity == "Low")


class CalibratedFit(NamedTuple):
    """The uncalibrated and calibrated models, and the input rows tagged with their ``split``."""

    raw: Model
    calibrated: Model
    rows: DataFrame
    fit_rows: int
    calibration_rows: int

    @property
    def metadata(self) -> dict[str, Any]:
        """Calibration details to record in the run metadata."""
        row_counts = {
            "fit_rows": self.fit_rows,
            "calibration_rows": self.calibration_rows,
        }
        return {
            "calibrated": True,
            "calibration": row_counts | self.calibrated.calibration._asdict(),
        }


def resolve_model_specs(models: Iterable[str | ModelSpec]) -> list[ModelSpec]:
    """Resolve a non-empty list of model names or specs to specs, deduplicated by name."""
    specs_by_name = {spec.name: spec for spec in ALL_MODELS}
    specs = [
        specs_by_name.get(model) if isinstance(model, str) else model
        for model in models
    ]
    if not specs or None in specs:
        raise ValueError(f"Choose one or more models from: {', '.join(specs_by_name)}.")
    return list({spec.name: spec for spec in specs}.values())


def fit_model(
    labelled_df: DataFrame,
    spec: ModelSpec,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> Model:
    """Preprocess, oversample and encode the data, then fit the classifier. Oversampling applies to training only."""
    with training_set(labelled_df, config) as training:
        return spec.fit(training)


def fit_calibrated(
    labelled_df: DataFrame,
    spec: ModelSpec,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    holdout_fraction: float = CALIBRATION_SHARE,
) -> CalibratedFit:
    """Hold out ``holdout_fraction`` of the rows, fit a model on the rest, and fit a calibration sigmoid on the holdout."""
    split_df = stratified_split(
        labelled_df,
        holdout_fraction,
        config.seed,
        config.key,
        names=("fit", "calibration"),
    )
    raw_model, row_counts = run_in_parallel(
        split_df.sparkSession,
        lambda: fit_model(split_df.filter("split = 'fit'"), spec, config),
        split_df.selectExpr(
            "count_if(split = 'fit')", "count_if(split = 'calibration')"
        ).first,
    )
    sigmoid = fit_sigmoid(raw_model.transform(split_df.filter("split = 'calibration'")))
    return CalibratedFit(
        raw_model, replace(raw_model, calibration=sigmoid), split_df, *row_counts
    )
