"""Tests that raking matches the target marginals and that sampling follows the fitted probabilities."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stayrisk.llm import mixing, queries
from stayrisk.llm.mixing import Margin, fit_mixture
from stayrisk.llm.raking import rake
from tests.llm.helpers import get_physical_plan


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed toward one hot source, with language correlated with source."""
    return spark.range(0, 60_000, 1, 3).selectExpr(
        "id AS doc_id",
        "IF(id % 2 = 0, 'hot', 's' || id % 3) AS source",
        "IF(pmod(hash(id, 1), 10) < IF(id % 2 = 0, 8, 4), 'en', 'fr') AS lang",
        "pmod(hash(id, 2), 3) AS topic",
        "1 + pmod(hash(id, 3), 200) AS tokens",
    )


@pytest.fixture(scope="module")
def many_sources(corpus):
    """Build a corpus with one hot source and a long tail of thousands of small ones."""
    return corpus.withColumn(
        "source", expr("IF(source = 'hot', source, 's' || doc_id % 3001)")
    )


def compute_shares(pdf, group_column, weights):
    totals = (pdf.tokens * weights).groupby(pdf[group_column]).sum()
    return (totals / totals.sum()).to_dict()


def test_raking_matches_margins_and_preserves_odds_ratio():
    row_codes = np.array([0, 0, 1, 1])
    col_codes = np.array([0, 1, 0, 1])
    tokens = np.array([400.0, 100, 200, 300])
    (row_log_weights, col_log_weights), residual = rake(
        [row_codes, col_codes], tokens, [np.array([30.0, 70]), np.array([50.0, 50])]
    )
    fitted = (
        tokens * np.exp(row_log_weights[row_codes] + col_log_weights[col_codes])
    ).reshape(2, 2)
    np.testing.assert_allclose(
        [fitted.sum(axis=1), fitted.sum(axis=0)], [[30, 70], [50, 50]], atol=1e-3
    )
    assert (
        fitted[0, 0] * fitted[1, 1] / fitted[0, 1] / fitted[1, 0] == pytest.approx(6)
        and residual < 1e-5
    )


def test_expected_and_sampled_shares_match_all_margins(corpus):
    source_targets = {"hot": 0.25, "s0": 0.3, "s1": 0.25, "s2": 0.2}
    lang_targets = {"en": 0.45, "fr": 0.55}
    margins = [
        Margin("source", source_targets),
        Margin("lang", lang_targets),
        Margin("topic", exponent=0),
    ]
    result_df = fit_mixture(corpus, margins, keep_share=0.52).draw(corpus)
    pdf = result_df.toPandas()
    assert (
        "Exchange" not in get_physical_plan(result_df).replace("BroadcastExchange", "")
        and pdf.probability.max() == 1
    )
    assert np.average(pdf.probability, weights=pdf.tokens) == pytest.approx(
        0.52, abs=1e-5
    )
    for name, targets in (
        ("source", source_targets),
        ("lang", lang_targets),
        ("topic", dict.fromkeys(range(3), 1 / 3)),
    ):
        assert compute_shares(pdf, name, pdf.probability) == pytest.approx(
            targets, abs=1e-5
        )
        assert compute_shares(pdf, name, pdf.sampled) == pytest.approx(
            targets, abs=0.01
        )


def test_undersized_source_is_fully_sampled_and_unlisted_sources_are_excluded(corpus):
    mixture = fit_mixture(
        corpus, [Margin("source", {"s0": 9, "hot": 1, "absent": 5})], keep_share=0.4
    )
    probabilities = dict(
        mixture.draw(corpus).select("source", "probability").distinct().collect()
    )
    assert probabilities == pytest.approx(
        {"s0": 1, "hot": (0.4 - 1 / 6) * 2, "s1": 0, "s2": 0}, abs=0.01
    )


def test_high_cardinality_margin_matches_every_target(many_sources):
    pdf = fit_mixture(many_sources, keep_share=0.1).draw(many_sources).toPandas()
    sqrt_tokens = np.sqrt(pdf.groupby("source").tokens.sum())
    assert len(sqrt_tokens) > 3_000
    assert compute_shares(pdf, "source", pdf.probability) == pytest.approx(
        (sqrt_tokens / sqrt_tokens.sum()).to_dict(), rel=1e-4
    )


def test_distributed_raking_and_sampling_match_driver_side_results(many_sources):
    many_sources = many_sources.withColumn(
        "topic", expr("IF(source = 'hot' AND doc_id < 50, NULL, topic)")
    )
    margins = [Margin("source"), Margin("topic", {"0": 10, "1": 11, "2": 9})]
    local, distributed = (
        fit_mixture(many_sources, margins, keep_share=0.3, few=limit)
        for limit in (100_000, 100)
    )
    assert distributed.common_above == [600, 0] and distributed.gap < 1e-5
    assert get_physical_plan(distributed.draw(many_sources)).count("SortMergeJoin") == 1
    expected, actual = (
        mixture.draw(many_sources).orderBy("doc_id").toPandas()
        for mixture in (local, distributed)
    )
    assert (
        actual.probability.min() == 0
        and actual.probability.max() == 1
        and actual.sampled.equals(expected.sampled)
    )
    np.testing.assert_allclose(actual.probability, expected.probability, atol=1e-5)


def test_unseen_category_is_excluded_only_with_explicit_weights(corpus):
    train_df = corpus.where("source <> 's0'")
    unseen_df = corpus.where("source = 's0'")
    for weights, probability in ((None, 1), ({"hot": 1}, 0)):
        result_df = fit_mixture(train_df, [Margin("source", weights)]).draw(unseen_df)
        assert result_df.select("probability").distinct().collect() == [(probability,)]


def test_conflicting_targets_report_residual_and_first_margin_takes_precedence(corpus):
    margins = [Margin("lang", {"en": 1, "fr": 1}), Margin("lang", {"en": 3, "fr": 1})]
    mixture = fit_mixture(corpus, margins, keep_share=0.2)
    pdf = mixture.draw(corpus).toPandas()
    assert mixture.gap == pytest.approx(0.25, abs=0.01)
    assert compute_shares(pdf, "lang", pdf.probability) == pytest.approx(
        {"en": 0.5, "fr": 0.5}
    )


def test_query_rebalances_sources_by_square_root_of_token_count(spark, large_dir):
    pdf = queries.mixed_sources(spark, large_dir).toPandas()
    sqrt_tokens = np.sqrt(pdf.groupby("source").tokens.sum())
    assert len(pdf) == 10_000 and pdf.topic.nunique() == 8
    assert compute_shares(pdf, "source", pdf.probability) == pytest.approx(
        (sqrt_tokens / sqrt_tokens.sum()).to_dict(), abs=1e-4
    )


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    def fit_and_sample(documents_df):
        profiled_df = mixing.with_tokens_and_topic(documents_df)
        result_df = fit_mixture(profiled_df).draw(profiled_df)
        return result_df.select(
            "doc_id", "tokens", "topic", "probability", "sampled"
        ).collect()

    rows = fit_and_sample(odd_documents)
    assert (
        len(rows) == 11
        and len(set(rows)) == 10
        and all(0 <= row.probability <= 1 for row in rows)
    )
    assert {row.doc_id: row.tokens for row in rows}.items() >= {
        1: 0,
        3: 0,
        6: 300_000,
        7: 1,
    }.items()
    assert fit_and_sample(odd_documents.where("doc_id = 1")) == [(1, 0, None, 1, True)]
    assert fit_and_sample(no_documents) == []
