"""Queries that fit, assign and profile guest segments."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from stayrisk.jobs import enrichment, segmentation
from stayrisk.operators import kmeans, reports, segments
from stayrisk.operators.frames import create_local_df, spread
from stayrisk.operators.history import ENRICHED_COLUMNS
from stayrisk.plans import inputs
from stayrisk.schema import SEGMENT_INPUTS, UNKNOWN
from stayrisk.session import fresh_folder
from stayrisk.sources import outputs

_SEGMENT_DETAIL_COLUMNS = ("cluster", "segment_name", "cluster_size", "cluster_share")


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fit k-means with ``k`` clusters and return each booking's cluster assignment."""
    history_df = inputs.load_guest_behavior(spark, data_dir)
    return (
        kmeans.fit_segments(history_df, k)
        .assign(history_df)
        .select("booking_id", "cluster", "squared_distance")
    )


def select_k(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate cluster counts from two to eight, publish the diagnostics and read them back."""
    output = output or fresh_folder(spark, "segments")
    candidates = kmeans.compare_cluster_counts(
        inputs.load_guest_behavior(spark, data_dir)
    )
    outputs.publish_document(
        spark,
        segmentation.diagnostics(candidates),
        f"{output}/{segmentation.DIAGNOSTICS}",
    )
    return segmentation.read_candidates(spark, output)


def segment_guests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the segmentation job and return each booking with its named segment."""
    history_df = inputs.load_guest_behavior(spark, data_dir)
    model, profiles_df, score = segmentation.segment_guests(
        history_df, output or fresh_folder(spark, "segments")
    )
    segmented_df = segments.attach_segment(model.assign(history_df), profiles_df)
    return segmented_df.select(
        "booking_id", *_SEGMENT_DETAIL_COLUMNS, lit(score).alias("silhouette_score")
    )


def kmeans_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the saved cluster centers on the current history, publish them and return their coordinates."""
    saved_model = inputs.load_segment_model(spark, data_dir)
    centers, sizes, iterations = kmeans.refresh_centers(
        inputs.load_guest_behavior(spark, data_dir), saved_model
    )
    segmentation.publish_model(
        spark,
        replace(saved_model, centers=centers),
        output or fresh_folder(spark, "segments"),
    )
    center_rows = [
        (cluster, feature, coordinate, sizes[cluster], iterations)
        for cluster, center in enumerate(centers)
        for feature, coordinate in zip(saved_model.inputs, center)
    ]
    schema = (
        "cluster int, feature string, center double, cluster_size bigint, rounds int"
    )
    return create_local_df(spark, center_rows, schema)


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-cluster and overall silhouette scores of the saved segment model."""
    metrics = kmeans.evaluate_separation(
        inputs.load_guest_behavior(spark, data_dir),
        inputs.load_segment_model(spark, data_dir),
    )
    cluster_rows = [
        (cluster, size, score, metrics.overall)
        for cluster, (size, score) in enumerate(zip(metrics.sizes, metrics.silhouettes))
        if size
    ]
    schema = "cluster int, cluster_size bigint, cluster_silhouette double, overall_silhouette double"
    return create_local_df(spark, cluster_rows, schema)


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's nearest saved cluster and its distance to the cluster center."""
    assigned_df = inputs.load_segment_model(spark, data_dir).assign(
        inputs.load_guest_behavior(spark, data_dir)
    )
    return assigned_df.selectExpr(
        "booking_id", "cluster", "sqrt(squared_distance) AS distance"
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share of bookings and feature means of each saved segment."""
    return segments.profile_clusters(
        inputs.load_segment_model(spark, data_dir).assign(
            inputs.load_guest_behavior(spark, data_dir)
        )
    )


def segment_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the segment profiles as CSV and read back the business name of each saved segment."""
    history_df = inputs.load_guest_behavior(spark, data_dir)
    model = inputs.load_segment_model(spark, data_dir)
    profiles_df = segmentation.publish_profiles(
        history_df, model, output or fresh_folder(spark, "segments")
    )
    return profiles_df.select("cluster", "base_name", "segment_name")


def segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each intake form to a segment and join the segment's name, historical size and share."""
    model = inputs.load_segment_model(spark, data_dir)
    profiles_df = segmentation.named_profiles(
        inputs.load_guest_behavior(spark, data_dir), model
    )
    segmented_df = segments.attach_segment(
        model.assign(inputs.load_forms(spark, data_dir)), profiles_df
    )
    return segmented_df.select("form_id", *_SEGMENT_DETAIL_COLUMNS)


def segment_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations and lost room revenue by saved segment and season."""
    model = inputs.load_segment_model(spark, data_dir)
    history_df = inputs.load_history(
        spark, data_dir, ("label", "season_category", *SEGMENT_INPUTS)
    )
    assigned_df = model.assign(history_df).withColumn(
        "season", coalesce("season_category", lit(UNKNOWN))
    )
    return reports.lost_revenue_by_segment(assigned_df, "season")


def write_enriched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the booking history enriched with all features and the guest cluster, and read it back."""
    history_df = inputs.load_history(spark, data_dir, ENRICHED_COLUMNS)
    output = output or fresh_folder(spark, "features")
    return enrichment.publish_enriched(
        spread(history_df, "booking_id"),
        inputs.load_segment_model(spark, data_dir),
        output,
    )
