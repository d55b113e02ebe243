"""Tests that a neighbor search task holds about one group of rows in memory, regardless of group and cell count."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from stayrisk.operators import cells
from stayrisk.operators.arrays import serialize, make_block, to_column
from stayrisk.operators.neighbors import IndexLayout, NeighborIndex

VECTOR_DIM = 80


@pytest.fixture(scope="module")
def index(spark):
    vectors = np.random.default_rng(1).normal(size=(2_048, VECTOR_DIM))
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": to_column(vectors)})
    )
    return NeighborIndex(
        points_df, len(vectors), 1, np.asarray, VECTOR_DIM, IndexLayout(cell_points=32)
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_radius_queries(radius, size):
    vectors = np.random.default_rng(2).normal(size=(size, VECTOR_DIM))
    return make_block(
        id=np.arange(size),
        vector=vectors,
        radius=np.full(size, radius),
        home=np.zeros(size, int),
    )


def count_routed_rows(index, blocks):
    """Count the rows a routing task emits, running it in-process so its memory can be traced."""
    batches = (pa.record_batch({"data": [serialize(block)]}) for block in blocks)
    stub_df = SimpleNamespace(mapInArrow=lambda func, schema: func(batches))
    return sum(
        sum(batch["size"].to_pylist())
        for batch in index._enter(stub_df, np.asarray, reach=1.0)
    )


def test_replicated_queries_are_emitted_without_buffering(index):
    queries = make_radius_queries(1e3, 5_000)
    routed_count, peak_bytes = measure_peak_memory(
        lambda: count_routed_rows(index, [queries])
    )
    assert routed_count == 64 * len(queries)
    assert peak_bytes < routed_count * queries.itemsize / 4


def test_group_is_released_before_next_is_buffered(index):
    queries = make_radius_queries(0.0, index.layout.group_rows // 16)
    routed_count, peak_bytes = measure_peak_memory(
        lambda: count_routed_rows(index, [queries] * 48)
    )
    assert routed_count == 48 * count_routed_rows(index, [queries]) > 0
    assert peak_bytes < 2.5 * 16 * queries.nbytes


def test_excess_duplicates_are_dropped_without_copying_group():
    rng = np.random.default_rng(3)
    ids = rng.permutation(60_000)
    distinct_vectors = rng.normal(size=(700, VECTOR_DIM))
    points = make_block(
        id=ids,
        vector=np.column_stack([distinct_vectors[ids % len(distinct_vectors)], ids]),
    )
    retained, peak_bytes = measure_peak_memory(
        lambda: cells.without_surplus_copies(points, measured=VECTOR_DIM, k=6)
    )
    assert np.array_equal(
        retained, points[np.argsort(ids)[: 6 * len(distinct_vectors)]]
    )
    assert peak_bytes < points.nbytes / 2
