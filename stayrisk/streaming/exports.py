"""Streaming ingestion of CSV exports from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayrisk.functions.sql import to_aliased_columns
from stayrisk.functions.values import trim_whitespace
from stayrisk.schema import CANCELED
from stayrisk.session import run_in_parallel
from stayrisk.sources import exports
from stayrisk.sources.tables import FILES_PER_BATCH
from stayrisk.streaming.sinks import AppendOnlyTable, start


def get_ingested_bookings_table(output: str) -> AppendOnlyTable:
    """Return the canonical bookings table that ``ingest_stream`` appends to."""
    return AppendOnlyTable(f"{output}/ingested_bookings", exports.BOOKINGS_SCHEMA)


def get_rejected_lines_table(output: str) -> AppendOnlyTable:
    """Return the table where ``ingest_stream`` quarantines lines that do not match their file's header."""
    return AppendOnlyTable(
        f"{output}/quarantine/rejected_lines", exports.MALFORMED_SCHEMA
    )


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest each new file exactly once, in either export layout. Files must be added atomically."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = exports.parse(exports.number_lines(batch_df, landing_dir))
        run_in_parallel(
            batch_df.sparkSession,
            lambda: get_ingested_bookings_table(output).write(
                parsed.bookings, batch_id
            ),
            lambda: get_rejected_lines_table(output).write(parsed.malformed, batch_id),
        )

    stream_df = exports.text_of(spark, landing_dir, files_per_batch)
    return start(
        stream_df, process_batch, f"{output}/checkpoints/ingested_bookings", every
    )


def compute_file_totals(bookings_df: DataFrame) -> DataFrame:
    """Compute per-file row counts, cancellations and mean price for reconciliation with the source."""
    agg_exprs = {
        "stored_rows": "count(*)",
        "canceled_rows": f"count_if({trim_whitespace('booking_status')} = '{CANCELED}')",
        "priced_rows": "count(avg_price_per_room)",
        "mean_price": "avg(avg_price_per_room)",
    }
    return bookings_df.groupBy("file_name").agg(*to_aliased_columns(agg_exprs))
