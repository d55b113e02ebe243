"""Queries that ingest, clean and enrich bookings and forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrisk.jobs import ingest, training
from stayrisk.operators import cleaning, features, intake
from stayrisk.operators.history import prepare_history
from stayrisk.plans import inputs
from stayrisk.schema import BOOKING_COLUMNS, FORM_FIELDS, MODEL_INPUTS
from stayrisk.session import fresh_folder
from stayrisk.sources import exports, outputs
from stayrisk.sources.tables import load


def parse_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a table of raw CSV lines into typed booking records with row keys."""
    return ingest.ingest_lines(
        load(spark, data_dir, "export_lines"), fresh_folder(spark, "ingest")
    )


def malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed export lines that ingestion quarantines, so they can be fixed at the source."""
    return exports.parse(load(spark, data_dir, "export_lines")).malformed


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's layout and its counts of valid, empty and malformed lines."""
    return exports.audit(load(spark, data_dir, "export_lines"))


def canonicalize_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the long and short booking layouts under the canonical schema, without cleaning."""
    long_layout_df, short_layout_df = (
        cleaning.add_missing_columns(
            cleaning.canonicalize(load(spark, data_dir, table_name))
        )
        for table_name in ("bookings", "reservations")
    )
    return long_layout_df.selectExpr(
        "'long' AS layout", "string(booking_id) AS booking_ref", *BOOKING_COLUMNS
    ).union(
        short_layout_df.selectExpr("'short' AS layout", "booking_ref", *BOOKING_COLUMNS)
    )


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking history with canonical column names and missing values imputed."""
    return inputs.load_history(spark, data_dir, ("booking_id", *BOOKING_COLUMNS))


def clean_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the booking cleaning rules to the short layout, adding its missing month name and deposit type."""
    return cleaning.clean(cleaning.canonicalize(load(spark, data_dir, "reservations")))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing values in each booking column and the value used to impute them."""
    return cleaning.missing_value_report(
        cleaning.canonicalize(load(spark, data_dir, "bookings"))
    )


def encode_label(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Encode reservation statuses as 0/1 labels. Unrecognized statuses are flagged, or fail the query in strict mode."""
    statuses_df = prepare_history(
        load(spark, data_dir, "reservations"), ("booking_ref", "booking_status")
    )
    return cleaning.encode_label(statuses_df, strict).selectExpr(
        "*", "label IS NOT NULL AS is_valid"
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features from raw reservations, omitting deposit and season features, whose inputs are missing."""
    return features.engineer_features(load(spark, data_dir, "reservations")).select(
        "booking_ref",
        "total_guests",
        "is_family",
        "total_nights",
        "stay_duration_category",
        "lead_time_bucket",
        "historical_booking_count",
        "historical_cancellation_ratio",
        "historical_non_cancellation_ratio",
        "net_retention_score",
        "arrival_weekday",
        "is_weekend_arrival",
        "days_until_weekend",
    )


def align_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align cleaned reservations to the input schema that a trained model expects."""
    return features.align_columns(
        features.derive_features(clean_reservations(spark, data_dir)),
        MODEL_INPUTS,
        keep=["booking_ref"],
    )


def normalize_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and normalize intake forms, listing the numeric fields that fail validation."""
    forms_df = intake.normalize_forms(
        intake.deduplicate_forms(load(spark, data_dir, "intake_forms"))
    )
    return forms_df.select("form_id", *FORM_FIELDS, "is_valid", "bad_fields")


def intake_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model and segmentation inputs for each valid form."""
    return inputs.load_forms(spark, data_dir).select(
        "form_id", *MODEL_INPUTS, "total_guests"
    )


def feature_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the booking history's label and model inputs, overwriting any existing snapshot, and read them back."""
    output = output or fresh_folder(spark, "features")
    return outputs.publish_table(
        inputs.load_history(spark, data_dir), f"{output}/{training.SNAPSHOT}"
    )
