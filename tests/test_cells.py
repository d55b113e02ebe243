"""Tests that large index cells and their leaves limit query fan-out, distance comparisons and task memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from stayrisk.operators import cells
from stayrisk.operators.arrays import serialize, make_block
from stayrisk.operators.neighbors import IndexLayout
from tests.helpers import pairwise_distances


def matrix_to_block(matrix, **fields):
    random_values = np.random.default_rng(0).random(len(matrix))
    return make_block(
        id=np.arange(len(matrix)), draw=random_values, vector=matrix, **fields
    )


def find_neighbors_in_single_cell(points, queries, k):
    points_table = pa.table({"data": [serialize(matrix_to_block(points))]})
    candidates = cells.search(
        1,
        matrix_to_block(queries),
        points_table,
        np.asarray,
        np.asarray,
        k,
        slice(0),
        1.0,
        leaf_points=40,
    )
    return cells.merge(candidates, k, slice(0), others_only=False)[
        "neighbor_ids"
    ].to_pylist()


def test_cell_count_grows_sublinearly_with_input_size():
    assert [
        IndexLayout().children(size) for size in (20_000, 200_000, 2_000_000, 10**9)
    ] == [20, 64, 125, 1_024]


def test_leaf_search_is_exact_at_full_reach_with_duplicates_ties_and_outliers():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(6_000, 4))
    queries = rng.normal(size=(600, 4))
    points[::3], queries[::3] = points[0], points[0]
    points[1::6], queries[1::6] = points[1::6].round(), queries[1::6].round()
    points[5], queries[5], queries[8] = 1e10, 1e10 + 1, -500.0
    expected = pairwise_distances(queries, points).argsort(axis=1, kind="stable")[:, :5]
    assert find_neighbors_in_single_cell(points, queries, 5) == expected.tolist()


def test_search_prunes_most_points_in_large_cell(monkeypatch):
    comparison_counts = []
    original_closest = cells._closest

    def closest_spy(queries, rows, radius, points, k):
        comparison_counts.append(len(rows) * len(points))
        return original_closest(queries, rows, radius, points, k)

    monkeypatch.setattr(cells, "_closest", closest_spy)
    points = np.random.default_rng(6).normal(size=(20_000, 3))
    find_neighbors_in_single_cell(points, points[:500], 5)
    assert sum(comparison_counts) < 0.05 * 500 * len(points)


def test_routing_queries_to_every_cell_has_bounded_peak_memory():
    sample = matrix_to_block(np.random.default_rng(7).normal(size=(1_000, 80)))
    partitioning = cells.divide(
        cells.ROOT_CELL_ID, sample, np.asarray, least=1, samples_per_cell=20
    )
    queries = matrix_to_block(
        np.zeros((4_000, 80)), radius=np.full(4_000, 1e3), home=np.zeros(4_000, int)
    )
    tracemalloc.start()
    try:
        routed = cells.route(
            cells.ROOT_CELL_ID, queries, partitioning, np.asarray, reach=1.0
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(routed["size"].to_pylist()) == 50 * len(queries)
    assert peak_bytes < 12 * queries.nbytes
