"""Run NumPy on each Spark task's rows, for dense arithmetic that is inefficient as SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from stayrisk.operators.arrays import (
    BLOCK_ROWS,
    serialize,
    coalesce_blocks,
    load,
    deserialize_column,
    split_into_slices,
    to_block,
    to_column,
    to_matrix,
    deserialize_batches,
)
from stayrisk.session import ship_package

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 5_000_000
# Below this many rows per core, an input may have fewer partitions than there are cores.
SMALL_ROWS_PER_CORE = 1_000_000
MERGE_FAN_IN = 64

PartialSums = Sequence[np.ndarray | float]


def apply_vectorized(
    spark: SparkSession,
    function: Callable[[np.ndarray], np.ndarray],
    vector: str,
    returns: str,
    rows_at_once: int,
) -> Column:
    """Return a column that applies a matrix function to the array expression ``vector`` in batches, using an Arrow UDF."""
    ship_package(spark)

    def apply(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return to_column(
            np.concatenate(
                [
                    function(matrix[row_slice])
                    for row_slice in split_into_slices(len(matrix), rows_at_once)
                ]
            )
        )

    return arrow_udf(apply, returns)(expr(vector))


def _choose_task_count(rows: DataFrame, size: int) -> int:
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(min(num_cores, size // MIN_ROWS_PER_TASK), size // MAX_ROWS_PER_TASK + 1)


def _add_sums(left: PartialSums, right: PartialSums) -> PartialSums:
    return [a + b for a, b in zip(left, right, strict=True)]


def _serialize_to_batches(values: Iterable[Any]) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch({"data": [serialize(value)]}) for value in values)


def _sum_per_task(
    table: DataFrame, function: Callable[[Any], PartialSums]
) -> DataFrame:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = map(function, deserialize_batches(batches))
        first = next(partial_sums, None)
        return _serialize_to_batches(
            [] if first is None else [reduce(_add_sums, partial_sums, first)]
        )

    return table.mapInArrow(sum_partition, "data binary")


class CachedBlocks:
    """A DataFrame cached as NumPy blocks for iterative algorithms.

    Each pass runs ``tasks`` tasks, each producing one partial result. Use it as a context manager so that
    the cache is released on exit. Spark recomputes lost blocks from their lineage.
    """

    def __init__(self, table: DataFrame, size: int, tasks: int) -> None:
        self.table = table
        self.size = size
        self.tasks = tasks
        self._unfilled = False

    @classmethod
    def of(cls, rows: DataFrame, size: int) -> Self:
        """Pack a DataFrame of ``size`` rows into blocks. It must have a random ``draw`` column.

        Large inputs are packed without a shuffle. Small inputs are first repartitioned and sorted by ``draw``.
        """
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = _choose_task_count(rows, size)
        if size <= num_cores * SMALL_ROWS_PER_CORE:
            rows = rows.repartition(num_tasks, "draw").sortWithinPartitions("draw")
        return cls(cls._pack(rows), size, num_tasks)

    @classmethod
    def sharded(cls, rows: DataFrame, size: int, rows_per_shard: int) -> Self:
        """Pack one block of about ``rows_per_shard`` rows per ``draw`` range, sorted by ``draw``. Blocks are identical on any cluster."""
        ship_package(rows.sparkSession)
        num_shards = math.ceil(size / rows_per_shard)
        num_tasks = min(num_shards, _choose_task_count(rows, size))

        def pack_shard(shard: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "data": [
                        serialize(
                            to_block(
                                shard.sort_by("draw").combine_chunks().to_batches()[0]
                            )
                        )
                    ]
                }
            )

        sharded_df = rows.withColumn(
            "shard", expr(f"int(draw * {num_shards})")
        ).repartitionById(num_tasks, "shard")
        return cls(
            sharded_df.groupBy("shard").applyInArrow(pack_shard, "data binary"),
            size,
            num_tasks,
        )

    @staticmethod
    def _pack(rows: DataFrame) -> DataFrame:
        ship_package(rows.sparkSession)

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_to_batches(
                to_block(batch[row_slice])
                for batch in batches
                for row_slice in split_into_slices(batch.num_rows, BLOCK_ROWS)
            )

        return rows.mapInArrow(pack_partition, "data binary")

    def __enter__(self) -> Self:
        self.table.persist()
        self._unfilled = True
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.table.unpersist()
        self._unfilled = False

    def _for_pass(self) -> DataFrame:
        """Return the blocks coalesced to one partition per task, materializing the cache before the first pass.

        A task that both built and consumed blocks would need a Python worker for each step, and executors
        keep every worker, along with its memory, for reuse by later tasks.
        """
        if self._unfilled:
            self.table.count()
            self._unfilled = False
        return self.table.coalesce(self.tasks)

    def map(
        self, function: Callable[[np.ndarray], np.ndarray], min_tasks: int = 1
    ) -> CachedBlocks:
        """Apply a row-preserving function to each block and distribute the result over at least ``min_tasks`` tasks."""
        num_chunks = min_tasks if min_tasks > self.tasks else 1

        def map_partition(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            return _serialize_to_batches(
                chunk
                for block in blocks
                for chunk in np.array_split(function(block), num_chunks)
                if len(chunk)
            )

        mapped_df = self.each_task(map_partition, "data binary")
        return CachedBlocks(
            mapped_df.repartition(min_tasks) if num_chunks > 1 else mapped_df,
            self.size,
            max(min_tasks, self.tasks),
        )

    def each_task(
        self,
        function: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply a function to each partition's iterator of blocks and return the output as a DataFrame."""
        return self._for_pass().mapInArrow(
            lambda batches: function(deserialize_batches(batches)), schema
        )

    def sum(self, function: Callable[[np.ndarray], PartialSums]) -> PartialSums:
        """Sum the fixed-size arrays that ``function`` returns for each block."""
        return self._merge(_sum_per_task(self._for_pass(), function))

    def sum_tasks(
        self, function: Callable[[Iterator[np.ndarray]], PartialSums]
    ) -> PartialSums:
        """Sum the fixed-size arrays that ``function`` returns for each partition's iterator of blocks."""
        return self._merge(
            self.each_task(
                lambda blocks: _serialize_to_batches([function(blocks)]), "data binary"
            )
        )

    def sum_by_key(
        self,
        function: Callable[[Iterator[np.ndarray]], Sequence[np.ndarray]],
        finalize: Callable[[int, np.ndarray], Any],
    ) -> list:
        """Like ``sum_tasks``, but for arrays too large to collect to the driver.

        The n-th arrays from all tasks are summed on an executor, where ``finalize(n, total)`` reduces
        the total to a small result.
        """

        def compute_partial_sums(
            blocks: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for key, partial_sum in enumerate(function(blocks)):
                yield pa.record_batch(
                    {
                        "key": [key],
                        "lane": [partition_id],
                        "data": [serialize(partial_sum)],
                    }
                )

        def merge(
            rows: DataFrame, postprocess: Callable[[int, np.ndarray], Any]
        ) -> DataFrame:
            def sum_group(group: pa.Table) -> pa.Table:
                result = postprocess(
                    group["key"][0].as_py(), sum(deserialize_column(group["data"]))
                )
                return pa.table(
                    {
                        "key": group["key"][:1],
                        "lane": group["lane"][:1],
                        "data": [serialize(result)],
                    }
                )

            bucketed_df = rows.withColumn("lane", expr(f"lane DIV {MERGE_FAN_IN}"))
            return (
                bucketed_df.repartition(self.tasks, "key", "lane")
                .groupBy("key", "lane")
                .applyInArrow(sum_group, rows.schema)
            )

        partials_df, num_partials = (
            self.each_task(
                compute_partial_sums, "key bigint, lane bigint, data binary"
            ),
            self.tasks,
        )
        while num_partials > MERGE_FAN_IN:
            partials_df, num_partials = merge(
                partials_df, lambda _, total: total
            ), math.ceil(num_partials / MERGE_FAN_IN)
        return [
            load(row.data) for row in sorted(merge(partials_df, finalize).collect())
        ]

    def sample(self, sampler: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Collect the records that ``sampler`` selects from each block. Its sampling rate must keep the total bounded."""

        def sample_partition(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            return _serialize_to_batches(
                coalesce_blocks(map(sampler, blocks), BLOCK_ROWS)
            )

        return np.concatenate(
            [
                load(row.data)
                for row in self.each_task(sample_partition, "data binary").collect()
            ]
        )

    def _merge(self, partials_df: DataFrame) -> PartialSums:
        """Merge the per-task results with a tree reduction, so that no single process receives them all."""
        num_tasks = self.tasks
        while num_tasks > MERGE_FAN_IN:
            num_tasks = math.ceil(num_tasks / MERGE_FAN_IN)
            partials_df = _sum_per_task(partials_df.repartition(num_tasks), list)
        return reduce(_add_sums, (load(row.data) for row in partials_df.collect()))
