"""Command-line interface: ``python -m stayrisk <job> ...``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayrisk.jobs import enrichment, ingest, segmentation, serving, training
from stayrisk.models.bundle import load_bundle
from stayrisk.models.catalog import ALL_MODELS, LOGISTIC_REGRESSION
from stayrisk.models.training_set import TrainingConfig
from stayrisk.operators.history import prepare_history
from stayrisk.operators.summary import CategoryEncodingConfig
from stayrisk.session import build_session
from stayrisk.sources.tables import SCHEMAS, stream_forms
from stayrisk.streaming import exports, forms

_MODEL_NAMES = [spec.name for spec in ALL_MODELS]
_FORM_STREAM_JOBS = {
    "decisions": forms.decide_stream,
    "sessions": forms.track_sessions,
    "totals": forms.total_bands,
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn CSV exports in mixed layouts into one canonical table."""
    print(
        f"{ingest.ingest_exports(spark, args.source, args.output).count()} bookings ingested"
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Benchmark models, then publish the calibrated champion and guest segments."""
    leaderboard_df = training.train_and_publish(
        spark, args.source, args.output, args.models, args.cross_validate, args.recipe
    )
    leaderboard_df.show(truncate=False)


def _quick_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish an initial model bundle trained on sampled data, unless one already exists."""
    result = training.quick_train(
        spark, args.source, args.output, args.models, args.force, args.recipe
    )
    print(json.dumps(result._asdict(), indent=2))


def _train_from_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and publish a single model, quarantining invalid records."""
    metadata = training.train_from_exports(
        spark, args.source, args.output, args.model, args.strict, args.recipe
    )
    print(json.dumps(metadata, indent=2))


def _segment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit, label and publish guest segments."""
    bookings_df = ingest.read_source(spark, args.source, args.output)
    config = args.recipe.fitted_to(bookings_df.columns)
    history_df = prepare_history(bookings_df, ("booking_id", *config.segment_inputs))
    profiles_df = segmentation.segment_guests(
        history_df, args.output, recipe=config
    ).profiles
    profiles_df.select("cluster", "segment_name", "cluster_size", "cluster_share").show(
        truncate=False
    )


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the enriched table from CSV exports, preserving each row's source file, line and extra columns."""
    segment_model, _ = segmentation.load_segments(spark, args.deployment)
    print(
        f"{enrichment.enrich_exports(spark, args.source, segment_model, args.output).count()} bookings enriched"
    )


def _review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and score a table of forms, then apply decision rules and assign segments."""
    review_fn = serving.review_in_full if args.full else serving.review_with_deployment
    review_fn(_read_forms(spark, args), args.deployment, args.output).groupBy(
        "band"
    ).count().show()


def _explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the top feature contributions to each form's score."""
    serving.explain_top_contributions(
        _read_forms(spark, args), args.deployment, args.output
    ).show(truncate=False)


def _stream_forms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table as new forms arrive."""
    model = load_bundle(spark, f"{args.deployment}/{training.BUNDLE}").model
    _FORM_STREAM_JOBS[args.table](
        stream_forms(spark, args.source), model, args.output, args.every
    ).awaitTermination()


def _stream_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest CSV exports as they land."""
    exports.ingest_stream(
        spark, args.source, args.output, args.every
    ).awaitTermination()


def _read_forms(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["intake_forms"]).parquet(args.source)


def _parse_training_config(text: str) -> TrainingConfig:
    settings = json.loads(text)
    return TrainingConfig(
        **{
            **settings,
            "categories": CategoryEncodingConfig(**settings.get("categories", {})),
        }
    )


_OPTIONS = {
    "--recipe": {
        "type": _parse_training_config,
        "default": "{}",
        "help": 'settings as JSON, such as {"test_share": 0.25}',
    },
    "--full": {
        "action": "store_true",
        "help": "also publish rationale, price what-ifs and risk drivers",
    },
    "--models": {
        "nargs": "+",
        "choices": _MODEL_NAMES,
        "default": _MODEL_NAMES,
        "help": "the models to compare",
    },
    "--model": {
        "choices": _MODEL_NAMES,
        "default": LOGISTIC_REGRESSION.name,
        "help": "the model to train",
    },
    "--cross-validate": {
        "action": "store_true",
        "help": "also record five-fold means for every model",
    },
    "--force": {"action": "store_true", "help": "train even if a bundle exists"},
    "--strict": {"action": "store_true", "help": "stop on an invalid booking status"},
    "--deployment": {"required": True, "help": "the output folder of a training job"},
    "--table": {
        "choices": list(_FORM_STREAM_JOBS),
        "default": "decisions",
        "help": "the table to keep",
    },
    "--every": {
        "help": "run at this interval, such as '1 minute', instead of stopping once caught up"
    },
}

_JOBS = {
    "ingest": (_ingest, []),
    "train": (_train, ["--models", "--cross-validate", "--recipe"]),
    "quick-train": (_quick_train, ["--models", "--force", "--recipe"]),
    "train-from-exports": (_train_from_exports, ["--model", "--strict", "--recipe"]),
    "segment": (_segment, ["--recipe"]),
    "enrich": (_enrich, ["--deployment"]),
    "review": (_review, ["--deployment", "--full"]),
    "explain": (_explain, ["--deployment"]),
    "stream-forms": (_stream_forms, ["--deployment", "--table", "--every"]),
    "stream-exports": (_stream_exports, ["--every"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="stayrisk", description="Cancellation risk and guest segments on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("source", help="the input file or folder")
        subparser.add_argument("output", help="the folder to publish to")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args)
