"""Tests that neighbor lists stay intact when building minority pairs and synthetic rows."""

import pytest

from stayrisk.operators import oversampling
from stayrisk.operators.summary import summarize


@pytest.fixture(scope="module")
def prepared(spark):
    columns = (
        "id AS booking_id",
        "int(id < 20) AS label",
        "double(greatest(id, 9)) AS price",
        "'a' AS meal",
    )
    df = spark.range(0, 100, 1, 2).selectExpr(*columns)
    return df, summarize(df, ["price", "meal"])


def test_minority_pairs_are_ranked_without_window_function(prepared, capsys):
    pairs_df = oversampling.find_minority_neighbors(*prepared)
    pairs_df.explain()
    assert "Window" not in capsys.readouterr().out
    neighbor_ids = (
        pairs_df.toPandas()
        .sort_values("rank")
        .groupby("booking_id")
        .neighbor_id.agg(list)
    )
    assert neighbor_ids[[2, 9, 19]].tolist() == [
        [0, 1, 3, 4, 5],
        [0, 1, 2, 3, 4],
        [18, 17, 16, 15, 14],
    ]
