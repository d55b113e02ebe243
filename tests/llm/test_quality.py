"""Tests that the ranker recovers known preferences and the score threshold separates held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from stayrisk.llm import corpus, queries
from stayrisk.llm.quality import fit_quality_model, fit_ranker, extract_text_features
from stayrisk.llm.texts import TextBatch
from stayrisk.operators.frames import create_local_df
from stayrisk.operators.newton import sigmoid
from tests.helpers import column, pairwise_auc
from tests.llm.helpers import generate_text, table


@pytest.fixture(scope="module")
def model(spark, large_dir):
    labels_df = corpus.load_training_labels(spark, large_dir, "quality")
    return fit_quality_model(
        corpus.load(spark, large_dir, "documents"), labels_df, max_labelled=1_000
    )


def test_extracts_features_from_short_and_empty_text():
    features = extract_text_features(TextBatch.of(["The 1st, #\nThe 1st, #", ""]))
    ratios = [2 / 21, 2 / 21, 2 / 21, 2 / 21, 2 / 6, 3 / 6, 1 / 4, 1 / 2]
    np.testing.assert_allclose(
        features, [[*ratios, *np.log1p([6, 16 / 6, 3]) / 10], [0] * 11]
    )


def test_ranker_weights_minimize_pairwise_loss(spark):
    rng = np.random.default_rng(6)
    texts = [
        generate_text(rng, 40) + " #" * rng.integers(30) + " XX" * rng.integers(30)
        for _ in range(200)
    ]
    features = extract_text_features(TextBatch.of(texts))
    true_scores = -30 * features[:, 3] - 10 * features[:, 0]
    pairs = rng.integers(200, size=(2, 4_000))
    winners, losers = np.where(
        rng.random(4_000) < sigmoid(np.subtract(*true_scores[pairs])),
        pairs,
        pairs[::-1],
    )
    preferences_df = spark.createDataFrame(
        pa.table({"winner_id": [*winners, 999, None], "loser_id": [*losers, 1, 2]})
    )

    weights = fit_ranker(table(spark, texts), preferences_df).weights
    feature_diffs = features[winners] - features[losers]
    assert (
        np.abs(sigmoid(-feature_diffs @ weights) @ feature_diffs - 1e-3 * weights).max()
        < 0.05
    )
    assert np.corrcoef(features @ weights, true_scores)[0, 1] > 0.99


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scores_pdf = queries.quality_scores(spark, large_dir).toPandas()
    assert len(scores_pdf) == 10_000 and scores_pdf.score.between(0, 1).all()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert scores_pdf.predicted.tolist() == (scores_pdf.score >= 0.3).tolist()
    test_pdf = scores_pdf[scores_pdf.held_out].merge(
        corpus.load(spark, large_dir, "labels").toPandas()
    )
    assert (
        pairwise_auc(test_pdf.quality, test_pdf.score) > 0.995
        and (test_pdf.predicted == test_pdf.quality).mean() > 0.99
    )


def test_training_excludes_held_out_and_invalid_labels(spark, data_dir):
    assert (
        corpus.load_training_labels(spark, data_dir, "quality")
        .where(corpus.IS_HELD_OUT)
        .isEmpty()
    )
    records = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, None),
        (2, 0),
        (2, 1),
        (3, 7),
        (None, 1),
        (9, 1),
    ]
    labels_df = create_local_df(spark, records, "doc_id bigint, label int")
    documents_df = table(spark, ["a"] * 4)
    assert sorted(
        corpus.sample_labelled_documents(documents_df, labels_df).collect()
    ) == [(0, 1), (1, 0)]
    assert (
        corpus.sample_labelled_documents(
            documents_df, labels_df, max_labelled=1
        ).count()
        == 1
    )


def test_default_threshold_keeps_clean_corpus_and_reject_share_is_exact(
    spark, large_dir, model
):
    high_quality_df = corpus.load(spark, large_dir, "labels").where("quality = 1")
    clean_df = (
        corpus.load(spark, large_dir, "documents")
        .join(high_quality_df, "doc_id")
        .dropDuplicates(["text"])
    )
    assert np.mean(column(model.classify(clean_df), "predicted")) > 0.995
    assert model.classify(clean_df, reject_share=0.2).where(
        "predicted = 0"
    ).count() == round(0.2 * clean_df.count())


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, model
):
    rows = model.classify(odd_documents).select("doc_id", "score").collect()
    scores = dict(rows)
    assert len(rows) == 11 and all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == scores[2] and scores[4] == scores[None]
    assert column(
        model.classify(odd_documents.where("doc_id = 4"), reject_share=0.5), "predicted"
    ) == [1, 1]
    assert model.classify(no_documents).isEmpty()
    for documents_df in (odd_documents, no_documents):
        degenerate_model = fit_quality_model(
            documents_df, create_local_df(spark, [(4, 1)], "doc_id bigint, label int")
        )
        assert set(
            degenerate_model.classify(odd_documents)
            .select("score", "predicted")
            .collect()
        ) == {(0.5, 1)}
    minimal_model = fit_quality_model(
        odd_documents,
        create_local_df(spark, [(4, 1), (1, 0)], "doc_id bigint, label int"),
    )
    scores = dict(
        minimal_model.classify(odd_documents).select("doc_id", "score").collect()
    )
    assert scores[4] > scores[1]
