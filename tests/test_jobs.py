"""End-to-end tests for the training and serving jobs, from source data to published outputs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from stayrisk import cli
from stayrisk.jobs import serving, training
from stayrisk.models import tabular
from stayrisk.models.bundle import StaleModelError, load_bundle, publish_bundle
from stayrisk.operators.cleaning import InvalidStatusError
from stayrisk.operators.features import derive_features
from stayrisk.sources import outputs
from stayrisk.sources.tables import load
from stayrisk.streaming.exports import get_ingested_bookings_table
from tests.helpers import column


@pytest.fixture(scope="module")
def deployment(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("deployment"))
    cli.main(
        [
            "train",
            f"{data_dir}/bookings.parquet",
            output_dir,
            "--models",
            "Naive Bayes",
            "Logistic Regression",
        ]
    )
    return output_dir


def test_rejects_models_with_mismatched_feature_columns(
    spark, data_dir, deployment, tmp_path
):
    bundle = load_bundle(spark, f"{deployment}/{training.BUNDLE}")
    publish_bundle(
        spark,
        replace(bundle, metadata={"feature_columns": ["lead_time"]}),
        str(tmp_path),
    )
    with pytest.raises(StaleModelError):
        load_bundle(spark, str(tmp_path))
    with pytest.raises(StaleModelError, match="company"):
        tabular.logistic_from_table(
            load(spark, data_dir, "model_slots").replace("agent", "company", "feature")
        )


def test_quick_train_reuses_existing_bundle_unless_forced(
    spark, data_dir, deployment, tmp_path
):
    publish_bundle(
        spark,
        load_bundle(spark, f"{deployment}/{training.BUNDLE}"),
        f"{tmp_path}/{training.BUNDLE}",
    )
    assert training.quick_train(spark, "never read", str(tmp_path)).reused
    result = training.quick_train(
        spark,
        f"{data_dir}/bookings.parquet",
        str(tmp_path),
        ["Naive Bayes"],
        force=True,
    )
    assert (result.reused, result.metadata["best_model_name"]) == (False, "Naive Bayes")
