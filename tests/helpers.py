"""Assertion helpers and brute-force reference implementations for tests."""

from __future__ import annotations

from itertools import combinations
from math import comb

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from stayrisk.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row and column order and comparing floats with a tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
        pdf = table.select(float_columns).to_pandas().astype(float)
        pdf["exact"] = [repr(row) for row in table.select(exact_columns).to_pylist()]
        return pdf.loc[pdf.round(6).sort_values(["exact", *float_columns]).index]

    actual_pdf = to_sorted_pandas(actual)
    expected_pdf = to_sorted_pandas(expected)
    assert [
        pair
        for pair in zip(actual_pdf["exact"], expected_pdf["exact"])
        if pair[0] != pair[1]
    ][:3] == []
    for name in float_columns:
        np.testing.assert_allclose(
            actual_pdf[name], expected_pdf[name], rtol=1e-7, atol=1e-7, err_msg=name
        )


def column(df, name: str) -> list:
    """Collect a DataFrame column into a list."""
    return [row[0] for row in df.select(name).collect()]


def to_feature_matrix(df, encoder) -> np.ndarray:
    """Encode the rows and collect them into a feature matrix."""
    return np.array(column(df.selectExpr(f"{encoder.vector(df)} AS slots"), "slots"))


def exact_knn_scores(
    queries: np.ndarray, points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute distance-weighted k-NN scores with k=11, breaking ties by lowest point index."""
    squared_norms = (points**2).sum(axis=1) + 1e-11 * np.arange(len(points))
    neighbor_indices = (squared_norms - 2 * queries @ points.T).argpartition(
        11, axis=1
    )[:, :11]
    distances = np.linalg.norm(points[neighbor_indices] - queries[:, None], axis=2)
    return np.average(
        labels[neighbor_indices], axis=1, weights=1 / np.maximum(distances, 1e-100)
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance matrix, with one row for each of ``points``."""
    return np.array(
        [np.sqrt(((other_points - point) ** 2).sum(axis=1)) for point in points]
    )


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def exact_silhouettes(points: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    cluster_sizes = np.bincount(cluster_ids)
    scores = []
    for point, cluster_id in zip(points, cluster_ids):
        distance_sums = np.bincount(
            cluster_ids, np.sqrt(((points - point) ** 2).sum(axis=1))
        )
        inter_distances = [
            distance_sums[i] / size
            for i, size in enumerate(cluster_sizes)
            if size and i != cluster_id
        ]
        if cluster_sizes[cluster_id] == 1 or not inter_distances:
            scores.append(0.0)
        else:
            intra_distance = distance_sums[cluster_id] / (cluster_sizes[cluster_id] - 1)
            scores.append(
                (min(inter_distances) - intra_distance)
                / max(min(inter_distances), intra_distance)
            )
    return np.array(scores)


def exact_shapley(value_fn, players: list[int]) -> dict[int, float]:
    """Compute Shapley values by enumerating every coalition; ``value_fn`` takes a frozenset of players."""
    num_players = len(players)
    coalitions = (
        frozenset(subset)
        for size in range(num_players + 1)
        for subset in combinations(players, size)
    )
    coalition_values = {coalition: value_fn(coalition) for coalition in coalitions}
    return {
        player: sum(
            (coalition_values[coalition | {player}] - value)
            / (num_players * comb(num_players - 1, len(coalition)))
            for coalition, value in coalition_values.items()
            if player not in coalition
        )
        for player in players
    }
