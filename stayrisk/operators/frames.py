"""General-purpose DataFrame helpers that are robust to data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayrisk.functions.sql import array, quoted
from stayrisk.sources import files

MAX_BROADCAST_ROWS = 200_000

# Spark's minimum file split size, in bytes.
_SMALLEST_SPLIT = 4 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, records: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few driver-side records, such as statistics or coefficients."""
    struct_type = StructType.fromDDL(schema)
    record_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )


def melt(
    rows: DataFrame, value_exprs: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and expression, with the expression's index (``place``) and ``value``."""
    return rows.selectExpr(
        *map(quoted, keep), f"posexplode({array(value_exprs)}) AS (place, value)"
    )


def window_clause(
    partition_by: Sequence[str], order_by: str = "", frame: str = ""
) -> str:
    """Build an OVER clause. Without ``partition_by`` all rows share one partition, so their count must be bounded."""
    partition_keys = ", ".join(map(quoted, partition_by))
    return f"OVER ({f'PARTITION BY {partition_keys}' if partition_by else ''} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def exclusive_running_sum(
    value: str, partition_by: Sequence[str], order_by: str
) -> str:
    """Build a window expression for the running sum of ``value``, excluding the current row."""
    return f"(sum({value}) {window_clause(partition_by, order_by, 'ROWS UNBOUNDED PRECEDING')} - {value})"


def top_n_per_group(
    rows: DataFrame, partition_by: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles at most ``limit``
    rows per task.
    """
    return rows.withColumn(
        "rank", expr(f"row_number() {window_clause(partition_by, order_by)}")
    ).where(f"rank <= {limit}")


def with_row_number(
    rows: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Add a 1-based ``position`` within each group, without sorting a whole group in one task.

    ``rows`` must have a ``bucket`` column of bounded cardinality, which is dropped. Rows are
    ranked by ``order_by`` within their bucket and offset by the row counts of the preceding buckets.
    """
    bucket_keys = [*partition_by, "bucket"]
    offsets_df = (
        rows.groupBy(*bucket_keys)
        .count()
        .selectExpr(
            *bucket_keys,
            f"{exclusive_running_sum('count', partition_by, 'bucket')} AS earlier",
        )
    )
    ranked_df = rows.withColumn(
        "position", expr(f"row_number() {window_clause(bucket_keys, order_by)}")
    )
    numbered_df = ranked_df.join(broadcast(offsets_df), bucket_keys).withColumn(
        "position", expr("earlier + position")
    )
    return numbered_df.drop("bucket", "earlier")


def broadcast_if_small(rows: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most ``limit`` rows; joins shuffle larger ones."""
    return broadcast(rows) if rows.count() <= limit else rows


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    collected_rows = rows.take(limit + 1)
    if len(collected_rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return collected_rows


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small file input by ``key`` so that expensive per-row work uses all cores.

    An input that already has enough splits is not shuffled.
    """
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)
        if _is_small_input(rows)
        else rows
    )


def materialize_to_scratch(rows: DataFrame, key: str) -> DataFrame:
    """Materialize rows as a scratch Parquet table for repeated reads. The table is deleted on process exit."""
    spark = rows.sparkSession
    scratch_path = files.create_scratch_path(spark, "reused")
    spread(rows, key).write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def repartition_for_reuse(rows: DataFrame, key: str) -> DataFrame:
    """Apply ``spread`` to a projected file scan that is read several times.

    Only small inputs are materialized. Large ones are read in place, as writing a copy costs more than rescanning.
    """
    return materialize_to_scratch(rows, key) if _is_small_input(rows) else rows


def pin_scan_partitions(rows: DataFrame) -> DataFrame:
    """Pin a file scan's partitioning so that it is the same on every read, even if the cluster is resized.

    Nothing is persisted: a retried task rereads its file splits.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def _is_small_input(rows: DataFrame) -> bool:
    """Return whether the input files yield fewer splits than there are cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        0
        < sum(files.get_input_file_sizes(rows, most=num_cores - 1))
        < num_cores * _SMALLEST_SPLIT
    )
