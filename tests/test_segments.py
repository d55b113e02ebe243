"""Tests for k-means clustering, silhouette scores and segment naming."""

import numpy as np
import pandas as pd
import pytest
from stayrisk.operators import kmeans
from stayrisk.operators.segments import SegmentModel, attach_segment, with_segment_names
from stayrisk.plans import inputs, segments
from stayrisk.schema import SEGMENT_INPUTS
from tests.helpers import column, pairwise_distances, exact_silhouettes


@pytest.fixture(scope="module")
def behavior(spark, data_dir):
    return (
        inputs.load_guest_behavior(spark, data_dir)
        .toPandas()
        .set_index("booking_id")
        .sort_index()
        .astype(float)
    )


@pytest.fixture(scope="module")
def standardized(behavior):
    return ((behavior - behavior.mean()) / behavior.std(ddof=0)).to_numpy()


def test_kmeans_fit_converges(spark, data_dir, standardized):
    assignments = (
        segments.kmeans_fit(spark, data_dir).toPandas().sort_values("booking_id")
    )
    centroids = np.array(
        [
            standardized[assignments.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    distances = pairwise_distances(standardized, centroids)
    assert (distances.argmin(axis=1) != assignments.cluster).mean() <= 0.01
    assert assignments.squared_distance.mean() == pytest.approx(
        (distances.min(axis=1) ** 2).mean(), rel=1e-3
    )
    assert assignments.squared_distance.mean() < 10


def test_select_k_metrics_match_brute_force(spark, data_dir, standardized):
    candidates = segments.select_k(spark, data_dir).collect()
    assert [row.k for row in candidates] == list(range(2, 9))
    assert [row for row in candidates if row.is_best] == [
        max(candidates, key=lambda row: row.silhouette_score)
    ]
    for row in candidates:
        distances = pairwise_distances(standardized, np.array(row.centers))
        assert (
            row.cluster_sizes
            == np.bincount(distances.argmin(axis=1), minlength=row.k).tolist()
        )
        assert row.inertia == pytest.approx((distances.min(axis=1) ** 2).sum())
        expected = exact_silhouettes(standardized, distances.argmin(axis=1)).mean()
        assert row.silhouette_score == pytest.approx(expected, abs=0.005)


def test_clustering_meets_quality_thresholds_on_medium_dataset(spark, medium_dir):
    candidates = {row.k: row for row in segments.select_k(spark, medium_dir).collect()}
    assert all(
        candidates[k].inertia / 20_000 <= bound
        for k, bound in {2: 13, 5: 9.9, 8: 8.3}.items()
    )
    assert max(row.silhouette_score for row in candidates.values()) >= 0.28
    assert (
        np.mean(column(segments.kmeans_fit(spark, medium_dir), "squared_distance"))
        <= 9.9
    )


def test_recovers_well_separated_clusters(spark):
    df = spark.range(900).selectExpr(
        "id AS booking_id", "id % 3 * 20 + randn(1) AS x", "3D AS constant"
    )
    best = kmeans.select_best_candidate(
        kmeans.compare_cluster_counts(df, inputs=["x", "constant"])
    )
    assert best.separation.sizes.tolist() == [300, 300, 300]


def test_identical_rows_form_one_segment(spark):
    candidates = kmeans.compare_cluster_counts(
        spark.range(5).selectExpr("id AS booking_id", "1D AS x"), inputs=["x"]
    )
    best = kmeans.select_best_candidate(candidates)
    assert (best.separation.sizes.tolist(), best.separation.overall) == ([5, 0], 0)


def test_silhouettes_are_robust_to_outliers_duplicates_and_singletons(spark):
    rng = np.random.default_rng(6)
    points = rng.standard_t(1.5, (9_000, 3)).clip(-300, 300) + 4.0 * rng.integers(
        0, 2, (9_000, 1)
    )
    points[::3], points[1] = points[0], 5_000
    centers = np.array([[0.0] * 3, [4.0] * 3, [5_000.0] * 3, [-9_000.0] * 3])
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=list("xyz")).reset_index(names="booking_id")
    )
    actual = kmeans.evaluate_separation(
        df, SegmentModel("xyz", np.zeros(3), np.ones(3), centers)
    )

    clusters = pairwise_distances(points, centers).argmin(axis=1)
    expected = exact_silhouettes(points, clusters)
    assert actual.sizes.tolist() == [*np.bincount(clusters), 0]
    np.testing.assert_allclose(
        actual.silhouettes[:3],
        [expected[clusters == n].mean() for n in range(3)],
        atol=0.015,
    )
    assert actual.overall == pytest.approx(expected.mean(), abs=0.01)


def test_segment_names_use_first_matching_rule_and_disambiguate_duplicates(spark):
    expected = {
        "Repeat Cancellation Risk (repeat-heavy)": {
            "repeated_guest": 0.99,
            "no_of_previous_cancellations": 0.3,
        },
        "Repeat Cancellation Risk (long-lead)": {
            "lead_time": 120.0,
            "historical_cancellation_ratio": 0.35,
        },
        "Loyal Planned Guests": {
            "repeated_guest": 0.35,
            "no_of_special_requests": 0.7,
            "lead_time": 200.0,
        },
        "Flexible Change-Prone Guests": {
            "has_refundable_deposit": 1.0,
            "days_in_waiting_list": 5.0,
        },
        "Committed Rate Guests": {
            "has_non_refundable_deposit": 0.35,
            "no_of_special_requests": 0.7,
        },
        "Early Uncertain Bookers": {"lead_time": 90.0, "no_of_special_requests": 0.7},
        "Premium Group Stays": {
            "avg_price_per_room": 120.0,
            "total_guests": 2.2,
            "total_nights": 9.0,
        },
        "Extended Stay Guests": {"total_nights": 4.0},
        "Drive-In Practical Guests": {"required_car_parking_space": 0.5},
        "Core Standard Bookers (cluster-9)": {"lead_time": 89.99},
        "Core Standard Bookers (cluster-10)": {},
    }
    defaults = {name: 0.0 for name in SEGMENT_INPUTS if name != "booking_changes"}
    profiles_df = spark.createDataFrame(
        [defaults | means | {"cluster": i} for i, means in enumerate(expected.values())]
    )
    assert column(
        with_segment_names(profiles_df).orderBy("cluster"), "segment_name"
    ) == list(expected)
