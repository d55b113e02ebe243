"""Tests that splits, samples and folds have exact sizes and are independent of partitioning."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayrisk.operators import sampling
from stayrisk.plans import samples


def make_labelled_bookings(spark, num_rows, num_canceled, num_partitions=4):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "id AS booking_id", f"int(id < {num_canceled}) AS label"
    )


def counts(df, *columns):
    return Counter(
        {tuple(row[:-1]): row[-1] for row in df.groupBy(*columns).count().collect()}
    )


@given(st.integers(0, 10**15), st.integers(1, 10**15), st.fractions(0, 1))
def test_quotas_are_feasible_and_proportional(negatives, positives, fraction):
    sample_size = int((negatives + positives) * fraction)
    neg_quota, pos_quota = sampling.allocate_class_quotas(
        (negatives, positives), sample_size
    )
    assert (
        neg_quota + pos_quota == sample_size
        and 0 <= neg_quota <= negatives
        and 0 <= pos_quota <= positives
    )
    assert (
        2 * abs(pos_quota * (negatives + positives) - sample_size * positives)
        <= negatives + positives
    )


@pytest.mark.parametrize(
    ("size", "canceled", "test_kept", "test_canceled"),
    [
        (0, 0, 0, 0),
        (1, 1, 0, 1),
        (4, 2, 1, 0),
        (11, 0, 3, 0),
        (15, 5, 2, 1),
        (4_000_000, 1_000_001, 600_000, 200_000),
    ],
)
def test_split_meets_class_quotas(spark, size, canceled, test_kept, test_canceled):
    actual = counts(
        sampling.stratified_split(make_labelled_bookings(spark, size, canceled)),
        "split",
        "label",
    )
    assert (actual["test", 0], actual["test", 1], actual.total()) == (
        test_kept,
        test_canceled,
        size,
    )


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    df = make_labelled_bookings(spark, 20_000, 7_000)
    split_df = sampling.stratified_split(df)
    assert sorted(split_df.collect()) == sorted(
        sampling.stratified_split(df.repartition(7)).collect()
    )
    assert split_df.collect() != sampling.stratified_split(df, seed=1).collect()
    decile_counts = counts(
        split_df.filter("split = 'test'").selectExpr("booking_id DIV 2000 AS tenth"),
        "tenth",
    )
    assert len(decile_counts) == 10 and all(
        300 <= size <= 500 for size in decile_counts.values()
    )


@pytest.mark.parametrize(("size", "canceled"), [(7, 3), (10_003, 3_334)])
def test_folds_are_balanced_within_each_label(spark, size, canceled):
    fold_counts = counts(
        sampling.stratified_folds(make_labelled_bookings(spark, size, canceled)),
        "label",
        "fold",
    )
    for label, total in enumerate((size - canceled, canceled)):
        sizes = [fold_counts[label, fold] for fold in range(5)]
        assert sum(sizes) == total and max(sizes) - min(sizes) <= 1


def test_sampling_queries_return_expected_row_counts(spark, rough_dir):
    split_counts = counts(samples.stratified_split(spark, rough_dir), "split", "label")
    num_canceled = split_counts["train", 1] + split_counts["test", 1]
    assert (
        split_counts.total(),
        split_counts["test", 0] + split_counts["test", 1],
    ) == (2_000, 400)
    assert (
        counts(samples.stratified_folds(spark, rough_dir), "label")[1,] == num_canceled
    )
    sample_counts = counts(samples.stratified_sample(spark, rough_dir), "label")
    assert (
        sample_counts.total() == 1_500
        and abs(sample_counts[1,] - 0.75 * num_canceled) <= 0.5
    )
    uniform_df = (
        samples.sample_rows(spark, rough_dir)
        .select("sample_size", "booking_id")
        .distinct()
    )
    assert counts(uniform_df, "sample_size") == {
        (10_000,): 2_000,
        (200,): 200,
        (40,): 40,
    }
