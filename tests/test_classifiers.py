"""Tests for each classifier's predictive quality, algorithmic correctness and save/load round trip."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from stayrisk.models import catalog, linear
from stayrisk.models.bundle import Bundle, load_bundle, publish_bundle
from stayrisk.models.stages import BookingFeatures, CancellationClassifier
from stayrisk.models.training_set import (
    NO_OVERSAMPLING_CONFIG,
    TrainingConfig,
    SingleLabelError,
    training_set,
)
from stayrisk.operators import blocks
from stayrisk.operators.sampling import class_weights, stratified_split
from stayrisk.plans import inputs
from tests.helpers import column, pairwise_distances, pairwise_auc, to_feature_matrix


@pytest.fixture(scope="module")
def split_rows(history):
    return stratified_split(history)


@pytest.fixture(scope="module")
def training(split_rows):
    with training_set(
        split_rows.where("split = 'train'"), NO_OVERSAMPLING_CONFIG
    ) as train_set:
        yield train_set


@pytest.mark.parametrize("spec", catalog.ALL_MODELS, ids=lambda spec: spec.name)
def test_model_meets_min_auc_and_scores_identically_after_reload(
    spark, tmp_path, split_rows, training, spec
):
    model = spec.fit(training)
    test_df = split_rows.where("split = 'test'")
    scored_pdf = (
        model.transform(test_df).toPandas().set_index("booking_id").sort_index()
    )
    assert len(scored_pdf) == 400 and scored_pdf.probability.between(0, 1).all()
    assert (scored_pdf.prediction == (scored_pdf.probability >= 0.5)).all()
    assert pairwise_auc(scored_pdf.label, scored_pdf.probability) >= (
        0.65 if spec.complexity == "Low" else 0.74
    )

    publish_bundle(spark, Bundle(model), str(tmp_path))
    rescored_df = load_bundle(spark, str(tmp_path)).model.transform(
        test_df.repartition(3)
    )
    assert (
        dict(rescored_df.select("booking_id", "probability").collect())
        == scored_pdf.probability.to_dict()
    )


@pytest.mark.parametrize("spec", catalog.ALL_MODELS[2:], ids=lambda spec: spec.name)
def test_nonlinear_models_learn_circular_decision_boundary(spark, spec):
    points_df = spark.range(0, 3_000, 1, 2).selectExpr(
        "id AS booking_id", "randn(1) AS x", "randn(2) AS y"
    )
    df = points_df.selectExpr("*", "int(x * x + y * y > 1.4) AS label")
    model = catalog.fit_model(
        df.where("booking_id >= 500"),
        spec,
        TrainingConfig(inputs=["x", "y"], oversample_to=None),
    )
    assert (
        model.transform(df.where("booking_id < 500"))
        .where("label = prediction")
        .count()
        >= 470
    )


def test_tree_leaf_probability_equals_weighted_positive_rate(training):
    model = catalog.DECISION_TREE.fit(training)
    scored_pdf = model.transform(training.rows).toPandas()
    scored_pdf["weight"] = np.take(
        class_weights(training.summary.sizes), scored_pdf.label
    )
    assert model.classifier.depth <= 10
    for probability, leaf_pdf in scored_pdf.groupby("probability"):
        assert len(leaf_pdf) >= 4
        assert probability == pytest.approx(
            np.average(leaf_pdf.label, weights=leaf_pdf.weight)
        )


def test_tree_splits_on_every_rare_predictive_flag(spark):
    flag_exprs = {
        f"flag_{i}": f"double(id % 20000 = {i}) AS flag_{i}" for i in range(10)
    }
    df = spark.range(400_000).selectExpr(
        "id AS booking_id", "int(id % 20000 < 10) AS label", *flag_exprs.values()
    )
    model = catalog.fit_model(
        df,
        catalog.DECISION_TREE,
        TrainingConfig(inputs=list(flag_exprs), oversample_to=None),
    )
    assert model.transform(df).where("prediction = 1").groupBy(
        "label"
    ).count().collect() == [(1, 200)]


def test_svm_approximates_exact_hinge_loss_solution(spark):
    points_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS booking_id", "randn(1) AS x", "randn(2) AS y"
    )
    df = points_df.selectExpr("*", "int(x * x + y + randn(3) > 1.5) AS label")
    with training_set(
        df, TrainingConfig(inputs=["x", "y"], oversample_to=None)
    ) as train_set:
        svm = linear.fit_svm(train_set).classifier
        features = to_feature_matrix(df, train_set.encoder)
    labels = np.array(column(df, "label"))
    signs = 2 * labels - 1
    box_constraints = 2 * np.take(class_weights(np.bincount(labels)), labels)
    kernel = np.exp(-svm.gamma * pairwise_distances(features, features) ** 2)

    # Solve the dual problem with SMO, updating the maximal violating pair at each step.
    lower = np.minimum(0, signs * box_constraints)
    upper = np.maximum(0, signs * box_constraints)
    dual_coef = np.zeros(200)
    for _ in range(10_000):
        gradient = signs - kernel @ dual_coef
        i = np.where(dual_coef < upper, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower, gradient, np.inf).argmin()
        unclipped_step = (gradient[i] - gradient[j]) / (2.001 - 2 * kernel[i, j])
        step = min(unclipped_step, upper[i] - dual_coef[i], dual_coef[j] - lower[j])
        dual_coef[[i, j]] += step, -step
    assert (
        np.abs(svm.scores(features) - (kernel @ dual_coef + gradient[i])).mean() < 0.05
    )


def test_block_sums_are_correct_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 2)
    with blocks.CachedBlocks.of(
        spark.range(70_000).selectExpr("id", "hash(id) AS draw"), 70_000
    ) as cached_blocks:
        assert cached_blocks.sum(lambda block: [len(block), block["id"].sum()]) == [
            70_000,
            sum(range(70_000)),
        ]


def test_large_table_fits_without_repartitioning_and_after_unpersist(
    split_rows, training, monkeypatch
):
    expected = catalog.LOGISTIC_REGRESSION.fit(training).classifier.weights
    monkeypatch.setattr(blocks, "SMALL_ROWS_PER_CORE", 1)
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_TASK", 600)
    with training_set(
        split_rows.where("split = 'train'").repartition(7), NO_OVERSAMPLING_CONFIG
    ) as train_set:
        assert (
            train_set.blocks.tasks,
            train_set.blocks.table.rdd.getNumPartitions(),
        ) == (3, 7)
        scored_pdf = (
            catalog.MLP.fit(train_set)
            .transform(split_rows.where("split = 'test'"))
            .toPandas()
        )
        assert pairwise_auc(scored_pdf.label, scored_pdf.probability) >= 0.74
        assert train_set.blocks.sum(lambda block: [len(block)]) == [1_600]
        train_set.blocks.table.unpersist(blocking=True)
        np.testing.assert_allclose(
            catalog.LOGISTIC_REGRESSION.fit(train_set).classifier.weights,
            expected,
            atol=1e-8,
        )


def test_knn_gives_all_weight_to_exact_matches(spark):
    records = [(1, 1, 5.0), (2, 0, 5.0), (3, 1, 5.0), (4, 0, 5.1)]
    df = spark.createDataFrame(records, "booking_id bigint, label int, x double")
    model = catalog.fit_model(
        df, catalog.KNN, TrainingConfig(inputs=["x"], oversample_to=None)
    )
    assert column(model.transform(df.where("booking_id = 2")), "probability") == [2 / 3]


def test_all_models_fit_small_dataset(spark):
    df = spark.range(0, 16, 1, 1).selectExpr(
        "id AS booking_id",
        "int(id >= 10) AS label",
        "id * 9 AS lead_time",
        "string(id) AS agent",
        "'BB' AS meal",
    )
    with training_set(
        df, TrainingConfig(inputs=["lead_time", "agent", "meal"])
    ) as train_set:
        assert train_set.summary.sizes == (10, 8)
        assert set(train_set.summary.categories["agent"]) == {"Other"}
        for spec in catalog.ALL_MODELS:
            assert (
                spec.fit(train_set)
                .transform(df)
                .where("probability BETWEEN 0 AND 1")
                .count()
                == 16
            )


def test_single_class_input_raises_only_for_models_requiring_two_classes(history):
    with training_set(history.where("label = 1"), NO_OVERSAMPLING_CONFIG) as train_set:
        for spec in (catalog.NAIVE_BAYES, catalog.LOGISTIC_REGRESSION, catalog.SVM):
            with pytest.raises(SingleLabelError):
                spec.fit(train_set)
        assert set(
            column(
                catalog.DECISION_TREE.fit(train_set).transform(history), "probability"
            )
        ) == {1}


def test_reloaded_ml_pipeline_matches_directly_fitted_model(history, forms, tmp_path):
    stages = [
        BookingFeatures(),
        CancellationClassifier(modelName="Naive Bayes", oversample=False),
    ]
    Pipeline(stages=stages).fit(history.drop("total_nights")).save(
        str(tmp_path / "fitted")
    )
    loaded_model = PipelineModel.load(str(tmp_path / "fitted"))
    expected_df = catalog.fit_model(
        history, catalog.NAIVE_BAYES, NO_OVERSAMPLING_CONFIG
    ).transform(forms)
    assert column(
        loaded_model.transform(forms.drop("total_nights")), "score"
    ) == column(expected_df, "score")
