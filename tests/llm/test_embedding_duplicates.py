"""Tests for binary hashing and embedding deduplication against brute-force cosine similarity."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayrisk.llm import embedding_duplicates, queries, queries_sql
from stayrisk.llm.binary_codes import fit_binary_hasher, fit_itq_rotation, l2_normalize
from stayrisk.llm.embedding_duplicates import cluster_embeddings
from stayrisk.operators.frames import create_local_df
from tests.helpers import assert_same_rows, column

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    directions = rng.normal(size=unit_vectors.shape)
    directions = l2_normalize(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * directions


def test_itq_rotation_is_orthogonal_and_reduces_quantization_error():
    points = np.random.default_rng(0).normal(size=(500, 16)) * np.linspace(0.2, 3, 16)
    initial, learned = (
        fit_itq_rotation(points, np.random.default_rng(1), iterations)
        for iterations in (0, 20)
    )
    np.testing.assert_allclose(learned @ learned.T, np.eye(16), atol=1e-10)
    assert np.abs(points @ learned).sum() > 1.03 * np.abs(points @ initial).sum()


@pytest.mark.parametrize(
    ("length", "offset"), [(64, 0.0), (64, 1.5), (200, 0.0), (8, 0.0)]
)
def test_hash_bits_are_balanced_and_holdout_pairs_collide_at_threshold(length, offset):
    rng = np.random.default_rng(length)
    train, holdout = (
        l2_normalize(rng.normal(offset, size=(2_000, length))) for _ in range(2)
    )
    hasher = fit_binary_hasher(train, 0.98, tables=32, recall=0.999, seed=1)
    keys = hasher.keys(holdout)
    assert np.abs(hasher.bits(holdout).mean(axis=0) - 0.5).max() < 0.1
    assert (keys == hasher.keys(make_vectors_at_cosine(rng, holdout, 0.98))).any(
        axis=1
    ).mean() >= 0.99
    assert (keys == np.roll(keys, 1, axis=0)).any(axis=1).mean() < 0.1


def test_small_sample_gives_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(4)
    unit_vectors = l2_normalize(rng.normal(size=(1_000, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            make_vectors_at_cosine(
                rng, unit_vectors, np.repeat([[0.98001], [0.97999]], 500, axis=0)
            ),
        ]
    )
    df = create_local_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    degrees = np.array(
        column(cluster_embeddings(df, sample_size=600).orderBy("vec_id"), "n_links")
    ).reshape(4, 500)
    assert degrees[0].tolist() == degrees[2].tolist() and degrees.max() == 1
    assert degrees[0].mean() >= 0.97 and not degrees[1::2].any()


def test_skewed_buckets_match_brute_force_counts_and_clusters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "VECTORS_PER_BLOCK", 60)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 32))
    vectors[::3] = vectors[0] + rng.normal(0, 0.06, (300, 32))
    vectors[1:300:3], vectors[2:100:3] = vectors[0], vectors[302:400:3] * 7
    float32_vectors = pa.array(vectors.tolist(), pa.list_(pa.float32()))
    labels = rng.integers(2, size=900)
    embeddings = pa.table(
        {"vec_id": rng.permutation(900), "embedding": float32_vectors, "label": labels}
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    with duckdb.connect() as connection:
        connection.register("embeddings", embeddings)
        expected = pa.table(connection.sql(queries_sql.NEAR_DUPLICATE_EMBEDDINGS))
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, str(tmp_path)).toArrow(), expected
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_rerank", lambda *args: 1 / 0)
    vectors = np.random.default_rng(6).normal(1, 0.001, (3_000, 16)).tolist()
    clusters_df = cluster_embeddings(
        create_local_df(
            spark,
            [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)],
            SCHEMA,
        )
    )
    assert clusters_df.groupBy("n_links", "component_id").count().collect() == [
        (2_999, 0, 3_000)
    ]


def test_invalid_vectors_remain_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    records = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    records += [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (3, [1e-300, 2e-300], 0),
    ]
    records += [
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], 1),
        (None, [1.0, 2.0], 0),
    ]
    records += [(7, [1.0, 2.0, 0.0], 0), (8, [1.0, 2.0, 0.01], 0)]
    df = create_local_df(spark, records, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS digest", "3 AS kept"
    )
    expected_clustered = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, *range(10, 22))
    ]
    assert sorted(cluster_embeddings(df).collect()) == sorted(
        expected_clustered + expected_singletons
    )


@pytest.mark.parametrize("records", [[], [(1, [3.0], 0)]])
def test_handles_empty_and_single_row_input(spark, records):
    assert (
        cluster_embeddings(create_local_df(spark, records, SCHEMA)).collect()
        == [(1, 0, 1, True)][: len(records)]
    )
