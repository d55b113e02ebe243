"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrisk.schema import FORM_FIELDS
from stayrisk.session import apply_tuning
from stayrisk.sources import files

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 5_000

SCHEMAS = {
    "bookings": """
        booking_id bigint, hotel string, is_canceled int, lead_time int, arrival_date_year int,
        arrival_date_month string, arrival_date_week_number int, arrival_date_day_of_month int,
        stays_in_weekend_nights int, stays_in_week_nights int, adults int, children double, meal string,
        country string, market_segment string, distribution_channel string, is_repeated_guest int,
        previous_cancellations int, previous_bookings_not_canceled int, reserved_room_type string,
        booking_changes int, deposit_type string, agent bigint, days_in_waiting_list int,
        customer_type string, adr double, required_car_parking_spaces int, total_of_special_requests int
    """,
    "reservations": """
        booking_ref string, no_of_adults int, no_of_children int, no_of_weekend_nights int,
        no_of_week_nights int, type_of_meal_plan string, required_car_parking_space int,
        room_type_reserved string, lead_time int, arrival_year int, arrival_month int, arrival_date int,
        market_segment_type string, repeated_guest int, no_of_previous_cancellations int,
        no_of_previous_bookings_not_canceled int, avg_price_per_room double, no_of_special_requests int,
        booking_status string
    """,
    "export_lines": "file_name string, line_no bigint, line_text string",
    "intake_forms": "form_id bigint, session_id bigint, submitted_at timestamp, "
    + ", ".join(f"{name} {sql_type}" for name, sql_type in FORM_FIELDS.items()),
    "holdout_scores": "trial_id bigint, booking_id bigint, label int, prediction int, probability double",
    "benchmark_trials": """
        trial_id bigint, run_id bigint, model_name string, complexity string,
        train_time_seconds double, inference_time_ms_per_100 double
    """,
    "model_slots": """
        slot string, kind string, feature string, category string, slot_mean double, slot_scale double,
        weight double, codes array<struct<category: string, code: double>>
    """,
    "forest_trees": """
        tree_id bigint,
        nodes array<struct<slot: string, threshold: double, left_child: int, right_child: int,
                           cover: double, cancel_share: double>>
    """,
    "segment_centers": "feature string, input_mean double, input_scale double, centers array<double>",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return (
        apply_tuning(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(get_table_path(data_dir, table_name))
    )


def stream_forms(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read front-desk forms as a stream from a Parquet landing directory or a single file."""
    if files.is_file(spark, files.require_path(spark, path)):
        # The file source accepts only directories and globs, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = apply_tuning(spark).readStream.option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.schema(SCHEMAS["intake_forms"]).parquet(path)
