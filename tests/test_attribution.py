"""Tests for feature attribution: Shapley values against brute-force enumeration, local effects and method selection."""

import numpy as np
import pandas as pd
import pytest
from stayrisk.models.forest import Forest
from stayrisk.plans import inputs
from tests.helpers import column, exact_shapley


def make_random_tree(rng, depth, slots):
    """Build a random unbalanced tree that can split on the same feature slot several times along a path."""
    nodes = []

    def build_subtree(cover, remaining_depth):
        node_id = len(nodes)
        nodes.append((0, 0.0, node_id, node_id, cover, rng.random()))
        if remaining_depth and rng.random() < 0.9:
            left_fraction = rng.uniform(0.01, 0.99)
            children = build_subtree(
                cover * left_fraction, remaining_depth - 1
            ), build_subtree(cover * (1 - left_fraction), remaining_depth - 1)
            nodes[node_id] = (
                rng.integers(slots),
                float(rng.integers(3)),
                *children,
                cover,
                0.0,
            )
        return node_id

    build_subtree(100.0, depth)
    return Forest(np.array([0]), *map(np.array, zip(*nodes)))


def test_tree_contributions_match_exact_shapley_values():
    rng = np.random.default_rng(8)
    forest = Forest.joined(
        [make_random_tree(rng, depth, slots=7) for depth in (0, 1, 4, 7, 8)]
    )
    rows = rng.integers(4, size=(6, 7)).astype(float)

    def expected_value(row, coalition, node):
        left = forest.left[node]
        right = forest.right[node]
        if left == right:
            return forest.cancel_share[node]
        if forest.slot[node] in coalition:
            return expected_value(
                row,
                coalition,
                left if row[forest.slot[node]] <= forest.threshold[node] else right,
            )
        return (
            sum(
                forest.cover[child] * expected_value(row, coalition, child)
                for child in (left, right)
            )
            / forest.cover[node]
        )

    for row, actual in zip(rows, forest.contributions(rows)):
        expected = exact_shapley(
            lambda coalition: np.mean(
                [expected_value(row, coalition, root) for root in forest.roots]
            ),
            list(range(7)),
        )
        np.testing.assert_allclose(actual, list(expected.values()), atol=1e-14)
    np.testing.assert_allclose(
        forest.base_value + forest.contributions(rows).sum(axis=1), forest.scores(rows)
    )


def estimate_shapley_by_permutation(predict, booking, baselines):
    """Approximate Shapley values by sampling one random feature permutation for each of many baseline rows."""
    ranks = np.random.default_rng(0).random(baselines.shape).argsort(axis=1)
    baseline_idx, slot_idx = np.nonzero(baselines != booking)
    order = np.lexsort((ranks[baseline_idx, slot_idx], baseline_idx))
    baseline_idx = baseline_idx[order]
    slot_idx = slot_idx[order]
    scores_after = predict(
        np.where(
            ranks[baseline_idx] <= ranks[baseline_idx, slot_idx, None],
            booking,
            baselines[baseline_idx],
        )
    )
    scores_before = np.where(
        np.diff(baseline_idx, prepend=-1) > 0,
        predict(baselines)[baseline_idx],
        np.roll(scores_after, 1),
    )
    return np.bincount(slot_idx, scores_after - scores_before, len(booking)) / len(
        baselines
    )
