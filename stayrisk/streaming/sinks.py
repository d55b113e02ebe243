"""Exactly-once Parquet sinks for Structured Streaming.

Spark may replay a micro-batch to ``foreachBatch`` after a failure. To keep writes idempotent, each batch is
published with its batch ID as the version number, and batches already committed are skipped. A table is
tied to one streaming checkpoint, so both are stored in the same output directory.

Batch IDs are consecutive from 0, and batches are stored in fixed-size group directories. Only individual
groups are ever listed, so the cost per batch does not grow with the age of the stream.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayrisk.sources import files, outputs

BATCHES_PER_SHELF = 64


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table of micro-batches with tiered compaction.

    Every ``fan_in`` batches are compacted into one directory, every ``fan_in`` of those into another, and so
    on. The number of directories a reader opens therefore grows logarithmically with the number of batches.
    """

    path: str
    schema: str
    fan_in: int = 16

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed, and run compaction if it is due."""
        spark = rows.sparkSession
        span = self._span(batch_id)
        _publish_batch_if_absent(spark, self.path, batch_id, lambda: rows)
        if span > 1:
            _publish_batch_if_absent(
                spark,
                self._merged,
                batch_id,
                lambda: self.read(spark, batch_id + 1 - span),
            )

    def read(self, spark: SparkSession, since: int = 0) -> DataFrame:
        """Read the rows from batch ``since`` through the last committed batch."""
        batch_dirs = []
        batch_id = _find_last_batch_id(spark, self.path)
        while batch_id >= since:
            start_id = batch_id + 1 - self._span(batch_id)
            compacted_dirs = (
                _find_committed_batch(spark, self._merged, batch_id)
                if since <= start_id < batch_id
                else []
            )
            batch_dirs += compacted_dirs or _find_committed_batch(
                spark, self.path, batch_id
            )
            batch_id = (start_id if compacted_dirs else batch_id) - 1
        return spark.read.schema(self.schema).parquet(*batch_dirs)

    @property
    def _merged(self) -> str:
        return f"{self.path}/merged-by-{self.fan_in}"

    def _span(self, batch_id: int) -> int:
        """Return the number of batches in the compaction ending at ``batch_id``, or 1 if none is due."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key.

    ``combine`` reduces rows to one per key and must give the same result however they are batched. Each batch
    writes only its delta, so its cost does not grow with the table. Every ``compact_every``-th batch writes
    a full snapshot, so readers never merge more than that many versions.
    """

    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    compact_every: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of its last committed batch."""
        last_id = max(0, _find_last_batch_id(spark, self.path))
        batch_ids = range(last_id - last_id % self.compact_every, last_id + 1)
        batch_dirs = [
            batch_dir
            for batch_id in batch_ids
            for batch_dir in _find_committed_batch(spark, self.path, batch_id)
        ]
        return self.combine(spark.read.schema(self.schema).parquet(*batch_dirs))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it is already committed."""
        spark = rows.sparkSession
        if batch_id and batch_id % self.compact_every == 0:
            rows = rows.unionByName(self.read(spark))
        _publish_batch_if_absent(spark, self.path, batch_id, lambda: self.combine(rows))


def _get_batch_group_path(path: str, number: int) -> str:
    return f"{path}/from-{number - number % BATCHES_PER_SHELF:010d}"


def _find_committed_batch(spark: SparkSession, path: str, number: int) -> list[str]:
    """Return a list containing the batch's directory, or an empty list if the batch is not committed."""
    return list(
        outputs.list_versions(
            spark, _get_batch_group_path(path, number), number
        ).values()
    )


def _find_last_batch_id(spark: SparkSession, path: str) -> int:
    """Return the last committed batch ID, or -1 if there is none. Finds its group by exponential search."""

    def is_group_missing(number: int) -> bool:
        return not files.exists(spark, _get_batch_group_path(path, number))

    upper_bound = BATCHES_PER_SHELF
    while not is_group_missing(upper_bound):
        upper_bound *= 2
    group_start_ids = range(0, upper_bound, BATCHES_PER_SHELF)
    # The latest group may contain only an uncommitted write, so fall back to earlier groups.
    for start_id in reversed(
        group_start_ids[: bisect_left(group_start_ids, True, key=is_group_missing)]
    ):
        if committed_batches := outputs.list_versions(
            spark, _get_batch_group_path(path, start_id)
        ):
            return max(committed_batches)
    return -1


def _publish_batch_if_absent(
    spark: SparkSession, path: str, number: int, content: Callable[[], DataFrame]
) -> None:
    if not _find_committed_batch(spark, path, number):
        with outputs.new_version(
            spark, _get_batch_group_path(path, number), number
        ) as batch_dir:
            content().write.parquet(batch_dir)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query with trigger interval ``every``, or with ``availableNow`` if it is unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir)
    )
