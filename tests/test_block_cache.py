"""Tests that blocks are materialized before the first pass over them, so no task needs two Python workers."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from stayrisk.models import catalog
from stayrisk.models.training_set import TrainingConfig
from stayrisk.operators import blocks
from stayrisk.operators.blocks import CachedBlocks


@pytest.fixture(autouse=True)
def packed_in_place(monkeypatch):
    monkeypatch.setattr(blocks, "SMALL_ROWS_PER_CORE", 0)


def test_large_table_is_materialized_before_aggregation_stage(spark):
    def add_stage_id(batches):
        for batch in batches:
            yield batch.append_column(
                "stage", pa.array([TaskContext.get().stageId()] * batch.num_rows)
            )

    df = spark.range(0, 600, 1, 3).mapInArrow(add_stage_id, "id bigint, stage bigint")
    with CachedBlocks.of(df, 600) as cached_blocks:
        assert cached_blocks.sum(
            lambda block: [
                len(block),
                (block["stage"] == TaskContext.get().stageId()).sum(),
            ]
        ) == [600, 0]


def test_mapped_blocks_are_materialized_before_aggregation_stage(spark):
    with (
        CachedBlocks.of(spark.range(0, 600, 1, 3), 600) as cached_blocks,
        cached_blocks.map(
            lambda block: np.full(len(block), TaskContext.get().stageId())
        ) as stage_ids,
    ):
        assert stage_ids.sum(
            lambda block: [len(block), (block == TaskContext.get().stageId()).sum()]
        ) == [600, 0]


def test_calibrated_fit_has_blocks_cached_on_every_pass(spark, monkeypatch):
    def count_cached_partitions():
        return {
            info.id(): info.numCachedPartitions()
            for info in spark._jsc.sc().getRDDStorageInfo()
        }

    def merge_spy(self, partial):
        cached_counts.append(
            sum(
                count
                for rdd_id, count in count_cached_partitions().items()
                if rdd_id not in existing_rdds
            )
        )
        return original_merge(self, partial)

    cached_counts = []
    existing_rdds = count_cached_partitions()
    original_merge = CachedBlocks._merge
    monkeypatch.setattr(CachedBlocks, "_merge", merge_spy)
    df = spark.range(0, 600, 1, 3).selectExpr(
        "id AS booking_id", "int(id % 2) AS label", "sin(id) AS x"
    )
    catalog.fit_calibrated(
        df,
        catalog.LOGISTIC_REGRESSION,
        TrainingConfig(inputs=["x"], oversample_to=None),
    )
    assert set(cached_counts) == {3}
