"""Training jobs: a full benchmark, a quick bootstrap on sampled data, and single-model training from exports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayrisk.functions.sql import quoted
from stayrisk.jobs.enrichment import extra_columns, publish_enriched
from stayrisk.jobs.ingest import read_source
from stayrisk.jobs.progress import COMPLETED, LEADERBOARD, Progress, read_leaderboard
from stayrisk.jobs.segmentation import segment_guests
from stayrisk.models import catalog, evaluation
from stayrisk.models.bundle import Bundle, publish_bundle, read_metadata
from stayrisk.models.catalog import ALL_MODELS, LOGISTIC_REGRESSION, ModelSpec
from stayrisk.models.training_set import DEFAULT_TRAINING_CONFIG, TrainingConfig
from stayrisk.operators import metrics
from stayrisk.operators.cleaning import encode_label
from stayrisk.operators.frames import spread
from stayrisk.operators.history import (
    ENRICHED_COLUMNS,
    available_inputs,
    prepare_history,
)
from stayrisk.operators.sampling import sample_rows, stratified_sample, stratified_split
from stayrisk.operators.segments import SegmentModel
from stayrisk.schema import TEXT_INPUTS
from stayrisk.session import run_in_parallel, materialize
from stayrisk.sources import files, outputs

BUNDLE = "bundle"
SNAPSHOT = "snapshot"
INVALID_LABELS = "quarantine/invalid_labels"

QUICK_TRAIN_ROWS = 1_500
QUICK_SEGMENT_ROWS = 10_000


class BootstrapResult(NamedTuple):
    """Metadata of the active bundle, and whether an existing bundle was reused."""

    metadata: dict[str, Any]
    reused: bool


def train_and_publish(
    spark: SparkSession,
    source: str,
    output: str,
    models: Iterable[str | ModelSpec] = ALL_MODELS,
    cross_validate: bool = False,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    stop_after: int | None = None,
    strict: bool = True,
) -> DataFrame:
    """Benchmark classifiers, calibrate the champion model, segment guests and publish the results.

    ``source`` is Parquet or CSV in either schema, and only the input columns it contains are used. The job fails
    if the source is missing. It also fails on an unknown status, unless ``strict=False``, which quarantines those rows.
    Progress is checkpointed after each model, so rerunning with the same output directory resumes the job.
    ``stop_after`` stops the run once that many models have completed. Returns the leaderboard.
    """
    specs = {spec.name: spec for spec in catalog.resolve_model_specs(models)}
    files.require_path(spark, source)
    with Progress(spark, output) as progress:
        history_df, config, _ = _load_labelled_history(
            spark, source, output, config, strict
        )
        snapshot_df = outputs.publish_table(
            spread(_build_snapshot(history_df, config), config.key),
            f"{output}/{SNAPSHOT}",
        )
        split_df, fingerprint = run_in_parallel(
            spark,
            lambda: stratified_split(snapshot_df, config.test_share, config.seed),
            snapshot_df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first,
        )
        settings = {
            "models": list(specs),
            "cross_validate": cross_validate,
            "recipe": repr(config),
        }
        progress.resume_or_begin({"content": list(fingerprint), **settings})

        if pending_specs := [
            spec
            for spec in list(specs.values())[:stop_after]
            if spec.name not in progress.trials
        ]:
            _benchmark(split_df, pending_specs, cross_validate, config, progress)
        if len(progress.trials) == len(specs):
            _publish_champion(
                snapshot_df,
                history_df,
                specs[progress.status["best_model_name"]],
                source,
                config,
                progress,
            )
    return read_leaderboard(spark, output)


def train_if_needed(spark: SparkSession, source: str, output: str) -> None:
    """Run ``train_and_publish`` unless ``output`` already contains a published bundle."""
    if not outputs.is_published(spark, f"{output}/{BUNDLE}"):
        train_and_publish(spark, source, output)


def quick_train(
    spark: SparkSession,
    source: str,
    output: str,
    models: Iterable[str | ModelSpec] = ALL_MODELS,
    force: bool = False,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> BootstrapResult:
    """Publish an initial uncalibrated bundle trained on sampled data. Reuse an existing one unless ``force`` is set.

    Models are compared on 1,500 bookings and segments are fitted on 10,000, but segment profiles use all bookings.
    """
    if not force and (existing_metadata := read_metadata(spark, f"{output}/{BUNDLE}")):
        return BootstrapResult(existing_metadata, reused=True)
    specs = {spec.name: spec for spec in catalog.resolve_model_specs(models)}
    history_df, config, _ = _load_labelled_history(
        spark, source, output, config, strict=True
    )
    segment_features_df = history_df.select("booking_id", *config.segment_inputs)
    materialized_sample_df, segment_sample_df = run_in_parallel(
        spark,
        lambda: materialize(
            stratified_sample(
                _build_snapshot(history_df, config), QUICK_TRAIN_ROWS, config.seed
            ).repartition(1)
        ),
        lambda: materialize(
            sample_rows(segment_features_df, QUICK_SEGMENT_ROWS, config.seed)
        ),
    )
    # The sample size is fixed. coalesce(1) tells the planner it is a single partition, which avoids shuffles.
    sample_df = materialized_sample_df.coalesce(1)
    with evaluation.holdout_trials(
        stratified_split(sample_df, config.test_share, config.seed), config
    ) as run_trials:
        results = {
            trial.result["model_name"]: trial.result
            for trial in run_trials(*specs.values())
        }
    leaderboard_df = outputs.publish_report(
        evaluation.leaderboard(spark, results.values()), f"{output}/{LEADERBOARD}"
    )
    best_row = leaderboard_df.filter("rank = 1").first()

    model, segment_model = run_in_parallel(
        spark,
        lambda: catalog.fit_model(sample_df, specs[best_row.model_name], config),
        lambda: segment_guests(
            segment_features_df, output, segment_sample_df, config
        ).model,
    )
    metadata = _build_metadata(source, config, results[best_row.model_name])
    metadata["sample_rows"] = best_row.train_rows + best_row.test_rows
    publish_bundle(
        spark,
        Bundle(model, segments=segment_model, metadata=metadata),
        f"{output}/{BUNDLE}",
    )
    return BootstrapResult(metadata, reused=False)


def train_from_exports(
    spark: SparkSession,
    source: str,
    output: str,
    model: str | ModelSpec = LOGISTIC_REGRESSION,
    strict: bool = False,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> dict[str, Any]:
    """Train a single model on a directory of raw exports, evaluate it on a holdout set and publish it.

    Malformed lines and rows with an invalid status are quarantined; in strict mode an invalid status
    fails the job instead. Returns the run metadata.
    """
    (spec,) = catalog.resolve_model_specs([model])
    history_df, config, invalid_count = _load_labelled_history(
        spark, source, output, config, strict
    )
    split_df = stratified_split(
        _build_snapshot(history_df, config), config.test_share, config.seed
    )
    with evaluation.holdout_trials(split_df, config) as run_trials:
        ((fitted_model, result),) = run_trials(spec)
    counts = {
        "rows_read": result["train_rows"] + result["test_rows"] + invalid_count,
        "invalid_labels": invalid_count,
    }
    metadata = _build_metadata(source, config, result) | counts
    publish_bundle(spark, Bundle(fitted_model, metadata=metadata), f"{output}/{BUNDLE}")
    return metadata


def load_training_history(spark: SparkSession, deployment: str) -> DataFrame | None:
    """Load a deployment's prepared bookings from its snapshot or recorded source, or return None if neither exists."""
    if outputs.is_published(spark, f"{deployment}/{SNAPSHOT}"):
        return outputs.read_table(spark, f"{deployment}/{SNAPSHOT}")
    source = read_metadata(spark, f"{deployment}/{BUNDLE}").get("source")
    if source and files.exists(spark, source):
        return prepare_history(
            read_source(spark, source, files.create_scratch_path(spark, "source"))
        )
    return None


def describe_inputs(source: str, config: TrainingConfig) -> dict[str, Any]:
    """Return the run metadata that describes the training source, features and settings."""
    return {
        "source": source,
        "target_column": config.target,
        "feature_columns": list(config.inputs),
        "categorical_columns": [name for name in config.inputs if name in TEXT_INPUTS],
        "oversampling": config.oversample_to
        and {"ratio": config.oversample_to, "neighbors": config.neighbors},
        "categories": asdict(config.categories),
        "segmentation_features": list(config.segment_inputs),
        "segment_counts": list(config.segment_counts),
        "seed": config.seed,
    }


def _build_metadata(
    source: str, config: TrainingConfig, result: Mapping[str, Any]
) -> dict[str, Any]:
    metric_names = (
        "train_rows",
        "test_rows",
        *metrics.CONFUSION_COUNTS,
        *metrics.QUALITY_METRICS,
    )
    return describe_inputs(source, config) | {
        "best_model_name": result["model_name"],
        "calibrated": False,
        "holdout": {"test_share": config.test_share}
        | {name: result[name] for name in metric_names},
    }


def _load_labelled_history(
    spark: SparkSession, source: str, output: str, config: TrainingConfig, strict: bool
) -> tuple[DataFrame, TrainingConfig, int]:
    """Return the enriched rows with valid labels, the config adapted to the schema, and the quarantined row count."""
    bookings_df = read_source(spark, source, output)
    if config.target not in bookings_df.columns:
        raise ValueError(f"The source has no column {config.target} to learn from.")
    columns = [
        *available_inputs(bookings_df.columns, ENRICHED_COLUMNS),
        *extra_columns(bookings_df.columns),
    ]
    history_df = encode_label(
        prepare_history(bookings_df, columns), strict, config.target
    )
    invalid_count = 0
    if not strict:
        invalid_count = outputs.publish_table(
            history_df.filter("label IS NULL"), f"{output}/{INVALID_LABELS}"
        ).count()
    return (
        history_df.filter("label IS NOT NULL") if invalid_count else history_df,
        config.fitted_to(bookings_df.columns),
        invalid_count,
    )


def _build_snapshot(history_df: DataFrame, config: TrainingConfig) -> DataFrame:
    return history_df.select("booking_id", "label", *map(quoted, config.inputs))


def _benchmark(
    split_df: DataFrame,
    specs: Sequence[ModelSpec],
    cross_validate: bool,
    config: TrainingConfig,
    progress: Progress,
) -> None:
    cv_means = {}
    if cross_validate:
        progress.report("cross-validating")
        cv_report = evaluation.cross_validate(
            split_df.filter("split = 'train'"), specs, recipe=config
        )
        cv_means = evaluation.fold_means(cv_report)
    progress.report("benchmarking")
    with evaluation.holdout_trials(split_df, config) as run_trials:
        for spec in specs:
            progress.add(*run_trials(spec), cv_means.get(spec.name))


def _publish_champion(
    snapshot_df: DataFrame,
    history_df: DataFrame,
    champion: ModelSpec,
    source: str,
    config: TrainingConfig,
    progress: Progress,
) -> None:
    def segment_and_enrich() -> SegmentModel:
        segment_features_df = history_df.select("booking_id", *config.segment_inputs)
        model = segment_guests(
            segment_features_df, progress.output, recipe=config
        ).model
        publish_enriched(
            spread(history_df, "booking_id").drop("label"), model, progress.output
        )
        return model

    progress.report("calibrating and segmenting")
    fit_result, segment_model = run_in_parallel(
        progress.spark,
        lambda: catalog.fit_calibrated(snapshot_df, champion, config),
        segment_and_enrich,
    )

    progress.report("publishing")
    metadata = _build_metadata(
        source, config, progress.trials[champion.name]["result"]
    ) | {
        **fit_result.metadata,
        "cv_summary": {
            name: trial["cv"] for name, trial in progress.trials.items() if trial["cv"]
        },
    }
    publish_bundle(
        progress.spark,
        Bundle(fit_result.calibrated, fit_result.raw, segment_model, metadata),
        f"{progress.output}/{BUNDLE}",
    )
    progress.report("done", COMPLETED)
