"""Streaming jobs that score front-desk forms and record the decisions.

A form may be redelivered arbitrarily late, so no watermark can safely expire deduplication state. Jobs that
must count each form once keep every form ID, and nothing else, in RocksDB, where state can outgrow the heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stayrisk.functions.dates import utc_day
from stayrisk.functions.sql import to_aliased_columns
from stayrisk.jobs.serving import score_and_decide
from stayrisk.models.base import Model
from stayrisk.operators import intake
from stayrisk.operators.decisions import ROOM_REVENUE, with_decision_labels
from stayrisk.operators.reports import REVENUE_AT_RISK
from stayrisk.session import run_in_parallel, set_defaults
from stayrisk.sources.tables import SCHEMAS
from stayrisk.streaming.sinks import AppendOnlyTable, UpsertTable, start

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_DECISION_COLUMNS = {
    "form_id": "bigint",
    "model_probability": "double",
    "adjusted_probability": "double",
    "band": "string",
    "reasons": "string",
    "final_label": "string",
    "likely_outcome": "string",
}
_SESSION_COLUMNS = {
    "session_id": "bigint",
    "submitted_at": "timestamp",
    "form_id": "bigint",
    "deposit_type": "string",
    "avg_price_per_room": "double",
    "adjusted_probability": "double",
    "band": "string",
}
_BAND_TOTAL_KEY_COLUMNS = {"submitted_day": "date", "hotel": "string", "band": "string"}
_BAND_TOTAL_SUM_COLUMNS = {
    "forms": "bigint",
    "room_revenue": "double",
    "revenue_at_risk": "double",
}


def _to_ddl_schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def get_decision_log_table(output: str) -> AppendOnlyTable:
    """Return the table written by ``decide_stream``, with one decision per valid form."""
    return AppendOnlyTable(f"{output}/decision_log", _to_ddl_schema(_DECISION_COLUMNS))


def get_rejected_forms_table(output: str) -> AppendOnlyTable:
    """Return the table where ``decide_stream`` quarantines invalid forms, with the fields that failed validation."""
    return AppendOnlyTable(
        f"{output}/quarantine/rejected_forms",
        f"{SCHEMAS['intake_forms']}, bad_fields string",
    )


def get_session_decisions_table(output: str) -> UpsertTable:
    """Return the table maintained by ``track_sessions``, with the latest decision per front-desk session."""
    return UpsertTable(
        f"{output}/session_decisions",
        _to_ddl_schema(_SESSION_COLUMNS),
        intake.newest_per_session,
    )


def get_band_totals_table(output: str) -> UpsertTable:
    """Return the table maintained by ``total_bands``, with form counts and revenue per UTC day, hotel and band."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*_BAND_TOTAL_KEY_COLUMNS).agg(
            *to_aliased_columns(
                {name: f"sum({name})" for name in _BAND_TOTAL_SUM_COLUMNS}
            )
        )

    return UpsertTable(
        f"{output}/band_totals",
        _to_ddl_schema(_BAND_TOTAL_KEY_COLUMNS | _BAND_TOTAL_SUM_COLUMNS),
        sum_by_key,
    )


def decide_stream(
    deliveries: DataFrame, model: Model, output: str, every: str | None = None
) -> StreamingQuery:
    """Append one decision per valid form to the decision log, and quarantine each invalid form once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = with_decision_labels(
            score_and_decide(intake.accepted(batch_df), model)
        ).select(*_DECISION_COLUMNS)
        run_in_parallel(
            batch_df.sparkSession,
            lambda: get_decision_log_table(output).write(decisions_df, batch_id),
            lambda: get_rejected_forms_table(output).write(
                intake.get_rejected_forms(batch_df), batch_id
            ),
        )

    return _start_deduplicated_stream(
        deliveries, process_batch, f"{output}/checkpoints/decision_log", every
    )


def track_sessions(
    deliveries: DataFrame, model: Model, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each session's decision. The latest form is kept regardless of arrival order, so no state is needed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = score_and_decide(
            intake.accepted(intake.get_latest_valid_forms(batch_df)), model
        )
        get_session_decisions_table(output).write(
            decisions_df.select(*_SESSION_COLUMNS), batch_id
        )

    return start(
        deliveries, process_batch, f"{output}/checkpoints/session_decisions", every
    )


def total_bands(
    deliveries: DataFrame, model: Model, output: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate valid forms by day, hotel and band, counting each exactly once however late it arrives."""
    column_exprs = {
        "submitted_day": utc_day("submitted_at"),
        "forms": "1L",
        "room_revenue": ROOM_REVENUE,
        "revenue_at_risk": REVENUE_AT_RISK,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = score_and_decide(intake.accepted(batch_df), model)
        get_band_totals_table(output).write(
            decisions_df.select("hotel", "band", *to_aliased_columns(column_exprs)),
            batch_id,
        )

    return _start_deduplicated_stream(
        deliveries, process_batch, f"{output}/checkpoints/band_totals", every
    )


def _start_deduplicated_stream(
    deliveries: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that deduplicates forms across micro-batches."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Spark adds IDs to the state store only as the batch is read, so read it even if a replay writes nothing.
            batch_df.count()
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    # A streaming query copies the session config when it starts, so these settings can be unset afterwards.
    applied_keys = set_defaults(deliveries.sparkSession, _ROCKSDB_STATE_SETTINGS)
    try:
        return start(
            intake.deduplicate_forms(deliveries),
            process_cached_batch,
            checkpoint_dir,
            every,
        )
    finally:
        for key in applied_keys:
            deliveries.sparkSession.conf.unset(key)
