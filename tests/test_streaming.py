"""Tests that streaming matches batch results despite duplicates, out-of-order data, restarts and replays."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from stayrisk.plans import decisions_sql, inputs, preparation_sql
from stayrisk.sources import files
from stayrisk.sources.tables import stream_forms
from stayrisk.streaming import exports, forms, sinks
from stayrisk.streaming.sinks import AppendOnlyTable, UpsertTable
from tests.helpers import assert_same_rows, column, run_sql


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(output_dir.glob("checkpoints/*/commits/[0-9]*"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.fixture
def deliver_all(spark, data_dir, tmp_path):
    """Return a function that runs a job on two overlapping, out-of-order files, with a crash and restart in between."""

    def run(job) -> str:
        table = pq.read_table(f"{data_dir}/intake_forms.parquet")
        model = inputs.load_logistic_model(spark, data_dir)
        shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
        landing_dir = tmp_path / "landing"
        output_dir = tmp_path / "out"
        landing_dir.mkdir()
        for file_index, row_indices in enumerate(
            (shuffled_indices[:180], shuffled_indices[120:])
        ):
            if file_index:
                delete_last_commit(output_dir)
            pq.write_table(
                table.take(row_indices), landing_dir / f"{file_index}.parquet"
            )
            job(
                stream_forms(spark, str(landing_dir)), model, str(output_dir)
            ).awaitTermination()
        return str(output_dir)

    return run


def test_every_form_is_decided_or_rejected_exactly_once(spark, data_dir, deliver_all):
    output_dir = deliver_all(forms.decide_stream)
    decisions_df = forms.get_decision_log_table(output_dir).read(spark)
    assert_same_rows(
        decisions_df.toArrow(), run_sql(decisions_sql.LABELLED_DECISIONS, data_dir)
    )
    invalid_sql = f"SELECT form_id, bad_fields FROM ({preparation_sql.NORMALIZED_FORMS}) WHERE NOT is_valid"
    rejected_df = (
        forms.get_rejected_forms_table(output_dir)
        .read(spark)
        .select("form_id", "bad_fields")
    )
    assert_same_rows(rejected_df.toArrow(), run_sql(invalid_sql, data_dir))


def test_totals_count_each_form_once_by_utc_date(spark, data_dir, deliver_all):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        totals = (
            forms.get_band_totals_table(deliver_all(forms.total_bands))
            .read(spark)
            .toArrow()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(totals, run_sql(decisions_sql.DAILY_BAND_TOTALS, data_dir))


def test_sessions_keep_latest_valid_form(spark, data_dir, deliver_all):
    sessions_df = (
        forms.get_session_decisions_table(deliver_all(forms.track_sessions))
        .read(spark)
        .drop("submitted_at")
    )
    expected_sql = f"SELECT {', '.join(sessions_df.columns)} FROM ({decisions_sql.LATEST_SESSION_FORMS})"
    assert_same_rows(sessions_df.toArrow(), run_sql(expected_sql, data_dir))


def test_upsert_table_merges_across_compactions_and_ignores_replays(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").sum("amount").toDF("key", "amount")

    table = UpsertTable(
        str(tmp_path), "key bigint, amount bigint", sum_by_key, compact_every=2
    )
    assert table.read(spark).isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.write(
            spark.range(batch_id + 1).selectExpr("id AS key", "1L AS amount"), batch_id
        )
        assert dict(table.read(spark).collect()) == {
            key: batch_id + 1 - key for key in range(batch_id + 1)
        }


def test_append_only_table_compacts_batches_into_few_directories(spark, tmp_path):
    table = AppendOnlyTable(str(tmp_path), "id bigint", fan_in=8)
    for batch_id in sorted([*range(100), 7, 63, 64]):
        table.write(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert sorted(column(table.read(spark), "id")) == list(range(100))
    assert (
        len({Path(file).parent for file in table.read(spark).inputFiles()}) == 1 + 4 + 4
    )


def test_directory_listings_are_bounded_and_uncommitted_batch_is_ignored(
    spark, tmp_path, monkeypatch
):
    listing_sizes = []
    original_list_dirs = files.folders_holding

    def spy_list_dirs(spark, parent, *args):
        listing_sizes.append(len(list(Path(parent).glob("*"))))
        return original_list_dirs(spark, parent, *args)

    monkeypatch.setattr(sinks, "BATCHES_PER_SHELF", 2)
    monkeypatch.setattr(files, "folders_holding", spy_list_dirs)
    table = AppendOnlyTable(str(tmp_path), "id bigint", fan_in=3)
    for batch_id in range(10):
        table.write(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    spark.range(5).write.parquet(f"{tmp_path}/from-{10:010d}/{10:010d}-crashed")
    assert (
        sorted(column(table.read(spark), "id")) == list(range(10))
        and max(listing_sizes) == 2
    )
    assert sorted(column(table.read(spark, since=4), "id")) == list(range(4, 10))


def test_each_export_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    # Synthetic test data, including the line with too many fields.
    (landing_dir / "long.csv").write_text("is_canceled,adr\n1,80\n1,80\n0,NA\n0,1,2\n")
    exports.ingest_stream(spark, str(landing_dir), str(output_dir)).awaitTermination()
    delete_last_commit(output_dir)
    (landing_dir / "short.csv").write_text("booking_status,lead_time\n Canceled,4\n")
    (landing_dir / "empty.csv").write_text("hotel\n")
    exports.ingest_stream(spark, str(landing_dir), str(output_dir)).awaitTermination()

    totals_df = exports.compute_file_totals(
        exports.get_ingested_bookings_table(str(output_dir)).read(spark)
    )
    assert sorted(totals_df.collect()) == [
        ("long.csv", 3, 2, 2, 80),
        ("short.csv", 1, 1, 0, None),
    ]
    assert column(
        exports.get_rejected_lines_table(str(output_dir)).read(spark), "line_text"
    ) == ["0,1,2"]
