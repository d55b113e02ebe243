"""Tests for the nearest-neighbor join and oversampling against brute-force results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, expr

from stayrisk.operators import oversampling
from stayrisk.operators.neighbors import IndexLayout, NeighborIndex
from stayrisk.operators.preparation import fit_preprocessor
from stayrisk.operators.summary import summarize
from stayrisk.plans import inputs, samples
from stayrisk.schema import MODEL_INPUTS, NUMERIC_INPUTS, TEXT_INPUTS
from stayrisk.session import materialize
from tests.helpers import pairwise_distances

# Small enough that a few thousand points need a multi-level index and skewed cells span several tasks.
SMALL_CELL_LAYOUT = IndexLayout(
    cell_points=50, max_cell_points=200, fan_out=8, samples_per_cell=16, group_rows=300
)


def search(spark, points, queries, k, layout, reach):
    def to_df(matrix):
        return spark.createDataFrame(
            pa.table({"id": np.arange(len(matrix)), "vector": matrix.tolist()})
        ).repartition(3)

    index = NeighborIndex(
        to_df(points), len(points), k, np.asarray, points.shape[1], layout
    )
    result = (
        index.search(to_df(queries), len(queries), reach=reach)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    return (
        result[name].to_numpy().reshape(len(queries), -1)
        for name in ("neighbor_id", "distance")
    )


def test_full_reach_is_exact_with_duplicates_ties_and_outliers(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3_000, 4))
    queries = rng.normal(size=(1_200, 4))
    points[::3], queries[::3] = points[0], points[0] + 0.01
    points[1::6], queries[1::6] = points[1::6].round(), queries[1::6].round()
    points[5], queries[5], queries[8] = 1e10, 1e10 + 1, -500.0

    ids, distances = search(spark, points, queries, 5, SMALL_CELL_LAYOUT, reach=1.0)
    exact_distances = pairwise_distances(queries, points)
    np.testing.assert_array_equal(
        ids, exact_distances.argsort(axis=1, kind="stable")[:, :5]
    )
    np.testing.assert_allclose(distances, np.sort(exact_distances, axis=1)[:, :5])


def test_half_reach_has_high_recall_and_meets_approximation_bound(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(12_000, 10))
    queries = rng.normal(size=(400, 10))
    _, distances = search(
        spark, points, queries, 11, IndexLayout(cell_points=100), reach=0.5
    )
    exact_distances = np.sort(pairwise_distances(queries, points), axis=1)[:, :11]
    assert (distances <= exact_distances[:, -1:] + 1e-12).mean() >= 0.97
    assert (distances <= 2 * exact_distances).all()


def test_near_duplicate_points_respect_max_cell_size(spark):
    points = spark.range(0, 900, 1, 2).selectExpr(
        "id", "array(1e6 + id * 1e-9D, 1e6D) AS vector"
    )
    index = NeighborIndex(points, 900, 3, np.asarray, 2, SMALL_CELL_LAYOUT)
    assert (
        index._cells.groupBy("cell").sum("size").agg({"sum(size)": "max"}).first()[0]
        <= SMALL_CELL_LAYOUT.max_cell_points
    )
    neighbors = (
        index.search(points.where("id = 0"), 1, reach=1.0).orderBy("rank").collect()
    )
    assert [row.neighbor_id for row in neighbors] == [0, 1, 2]


def test_minority_neighbor_search_has_high_recall_at_scale(spark, medium_dir):
    history = inputs.load_history(spark, medium_dir).withColumn(
        "label", expr("int(pmod(hash(booking_id), 100) < 43)")
    )
    preprocessor, summary = fit_preprocessor(history, MODEL_INPUTS)
    prepared = materialize(preprocessor.transform(history))
    pdf = prepared.where("label = 1").toPandas().set_index("booking_id")
    numeric = pdf[list(NUMERIC_INPUTS)].to_numpy(float)
    categorical = pdf[list(TEXT_INPUTS)].to_numpy()
    assert len(pdf) > 8_000

    def compute_recall(neighbor_lists_df):
        hits = []
        for base_id, neighbor_ids in sorted(neighbor_lists_df.collect())[:100]:
            idx = pdf.index.get_loc(base_id)
            mismatch_penalty = (categorical != categorical[idx]).sum(
                axis=1
            ) * np.median(numeric.std(axis=0)) ** 2
            sq_distances = ((numeric - numeric[idx]) ** 2).sum(
                axis=1
            ) + mismatch_penalty
            hits.append(
                sq_distances[pdf.index.get_indexer(neighbor_ids)]
                <= np.sort(sq_distances)[5] + 1e-9
            )
        return np.mean(hits)

    neighbors = oversampling.find_minority_neighbors(prepared, summary).groupBy(
        "booking_id"
    )
    assert compute_recall(neighbors.agg(collect_list("neighbor_id"))) >= 0.97
    assert (
        compute_recall(
            oversampling.generate_synthetic_rows(prepared, summary).select(
                "base_id", "neighbor_ids"
            )
        )
        >= 0.97
    )


def test_returns_all_points_when_k_exceeds_point_count(spark):
    ids, _ = search(
        spark, np.array([[0.0], [5.0]]), np.array([[4.0], [1.0]]), 11, None, reach=0.5
    )
    assert ids.tolist() == [[1, 0], [0, 1]]


@pytest.fixture(scope="module")
def prepared(spark, rough_dir):
    history = inputs.load_history(spark, rough_dir)
    preprocessor, summary = fit_preprocessor(history, MODEL_INPUTS)
    return materialize(preprocessor.transform(history)), summary


@pytest.fixture(scope="module")
def minority(prepared):
    """Return the minority-class rows indexed by booking ID and their pairwise distance matrix."""
    pdf = prepared[0].toPandas().set_index("booking_id")
    pdf = pdf[pdf.label == pdf.label.value_counts().idxmin()]
    numeric = pdf[list(NUMERIC_INPUTS)].to_numpy(float)
    mismatches = sum(
        pdf[name].to_numpy()[:, None] != pdf[name].to_numpy() for name in TEXT_INPUTS
    )
    distances = np.sqrt(
        pairwise_distances(numeric, numeric) ** 2
        + mismatches * np.median(numeric.std(axis=0)) ** 2
    )
    np.fill_diagonal(distances, np.inf)
    return pdf, pd.DataFrame(distances, pdf.index, pdf.index)


def test_minority_neighbors_match_brute_force(spark, rough_dir, minority):
    pdf, distances = minority
    actual = (
        samples.minority_neighbors(spark, rough_dir)
        .toPandas()
        .sort_values(["booking_id", "rank"])
    )
    assert actual["rank"].tolist() == [1, 2, 3, 4, 5] * len(pdf)
    assert not actual.duplicated(["booking_id", "neighbor_id"]).any()
    np.testing.assert_allclose(
        actual.distance,
        [distances.at[pair] for pair in zip(actual.booking_id, actual.neighbor_id)],
    )
    np.testing.assert_allclose(
        actual.distance,
        np.sort(distances.sort_index().to_numpy(), axis=1)[:, :5].ravel(),
    )


def test_synthetic_rows_are_interpolated_from_base_and_neighbors(
    spark, rough_dir, prepared, minority
):
    pdf, distances = minority
    synthetic = sorted(samples.smote_nc(spark, rough_dir).collect())
    assert [row.synthetic_id for row in synthetic] == list(
        range(1, (2_000 - len(pdf)) * 85 // 100 - len(pdf) + 1)
    )
    assert {row.neighbor_ids.index(row.neighbor_id) for row in synthetic} == set(
        range(5)
    )
    assert np.mean([row.gap for row in synthetic]) == pytest.approx(0.5, abs=0.06)
    for row in synthetic[::5]:
        np.testing.assert_allclose(
            distances.loc[row.base_id, row.neighbor_ids],
            distances.loc[row.base_id].nsmallest(5),
        )
        base, neighbor = pdf.loc[
            [row.base_id, row.neighbor_id], list(NUMERIC_INPUTS)
        ].to_numpy(float)
        np.testing.assert_allclose(
            [row[name] for name in NUMERIC_INPUTS], base + row.gap * (neighbor - base)
        )
        assert [row[name] for name in TEXT_INPUTS] == [
            min(pdf[name][row.neighbor_ids].mode()) for name in TEXT_INPUTS
        ]
    assert (
        sorted(
            oversampling.generate_synthetic_rows(
                prepared[0].repartition(5), prepared[1]
            ).collect()
        )
        == synthetic
    )


def test_oversampling_skips_balanced_data_and_raises_on_too_few_minority_rows(spark):
    df = spark.range(40).selectExpr(
        "id AS booking_id", "double(id) AS price", "'a' AS meal"
    )
    balanced_df, imbalanced_df = (
        df.selectExpr("*", f"int(booking_id < {canceled}) AS label")
        for canceled in (19, 5)
    )
    assert oversampling.generate_synthetic_rows(
        balanced_df, summarize(balanced_df, ["price", "meal"])
    ).isEmpty()
    with pytest.raises(oversampling.TooFewMinorityRowsError):
        oversampling.generate_synthetic_rows(
            imbalanced_df, summarize(imbalanced_df, ["price", "meal"])
        )
    assert oversampling.count_synthetic_rows_needed((10, 6)) == 2
    assert oversampling.count_synthetic_rows_needed((1, 20)) == 16
