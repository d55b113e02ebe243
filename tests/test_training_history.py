"""Tests that the training history is copied only when needed to increase parallelism."""

from stayrisk.operators import frames
from stayrisk.plans import inputs
from stayrisk.sources.tables import load


def test_history_with_enough_partitions_is_read_in_place(
    spark, data_dir, history, monkeypatch
):
    monkeypatch.setattr(frames, "_SMALLEST_SPLIT", 1)
    df = inputs.load_training_history(spark, data_dir)
    assert df.inputFiles() == load(spark, data_dir, "bookings").inputFiles()
    assert sorted(df.collect()) == sorted(history.collect())
