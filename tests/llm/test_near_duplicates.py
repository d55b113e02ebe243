"""Tests for similarity sketches, connected components and near-duplicate detection against brute-force results."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from stayrisk.llm import grouping, near_duplicates, queries, queries_sql
from stayrisk.llm.sketches import (
    EMPTY_BIN,
    compute_band_keys,
    compute_similarity_sketches,
)
from stayrisk.llm.texts import HashSequences
from tests.helpers import assert_same_rows, column
from tests.llm.helpers import (
    jaccard_components,
    generate_near_duplicates,
    generate_text,
    shingles,
    smallest_reachable,
    table,
)


@pytest.mark.parametrize("union", [5, 20, 100, 1_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_across_set_sizes(union):
    elements = np.random.default_rng(union).integers(
        1 << 64, size=(400, union), dtype=np.uint64
    )
    full_sketches, subset_sketches = (
        compute_similarity_sketches(
            HashSequences(elements[:, :size].ravel(), np.arange(401) * size), 200
        )
        for size in (union, union * 4 // 5)
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert EMPTY_BIN not in subset_sketches
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert jaccard_estimates.std() <= np.sqrt(0.8 * 0.2 / 200)
    assert (
        (compute_band_keys(full_sketches, 40) == compute_band_keys(subset_sketches, 40))
        .any(axis=1)
        .all()
    )


def test_sketch_is_independent_of_other_sets_in_batch():
    values = np.arange(301, dtype=np.uint64)
    batch_sketches = compute_similarity_sketches(
        HashSequences(values, np.array([0, 1, 1, 301])), 64
    )
    assert (
        batch_sketches[0].tolist()
        == compute_similarity_sketches(HashSequences(values[:1], np.array([0, 1])), 64)[
            0
        ].tolist()
    )
    assert set(batch_sketches[1]) == {EMPTY_BIN}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = np.random.default_rng(2)
    edges = (
        [(n, n + 1) for n in range(60)] + [(900, n) for n in range(500, 800)] + [(7, 7)]
    )
    edges += rng.integers(1_000, 1_400, (260, 2)).tolist()
    components_df = grouping.connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["node", "other"]))
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert sorted(components_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    ("width", "block"), [(4, 3_000), (5, near_duplicates.SHINGLES_PER_BLOCK)]
)
def test_clusters_match_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", block)
    texts = generate_near_duplicates(width)
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in jaccard_components(shingle_sets, 80).items()
    ]
    assert (
        sorted(
            near_duplicates.cluster_near_duplicates(
                table(spark, texts), width
            ).collect()
        )
        == expected
    )


def test_threshold_is_exact_and_boilerplate_is_pruned_before_tiled_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    captured_dfs = []
    original_compare = grouping.compare_in_tiles
    monkeypatch.setattr(
        grouping,
        "compare_in_tiles",
        lambda df, *args: captured_dfs.append(df) or original_compare(df, *args),
    )
    boundary_texts = [
        " ".join(f"{letter}{n}" for n in range(size + 4))
        for letter, size in zip("aabb", (100, 80, 100, 79))
    ]
    boilerplate = generate_text(rng, 100)
    texts = [
        *boundary_texts,
        *(f"{boilerplate} {generate_text(rng, 40)}" for _ in range(1_000)),
    ]
    clusters_df = near_duplicates.cluster_near_duplicates(table(spark, texts))
    assert clusters_df.filter("NOT kept").collect() == [(1, 80, 0, False)]
    assert captured_dfs[0].isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries_sql.NEAR_DUPLICATE_DOCUMENTS))
    assert False in expected["kept"].to_pylist()
    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dir).toArrow(), expected
    )


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    deduplicated_df = near_duplicates.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert sorted(column(deduplicated_df, "doc_id"), key=str) == [
        -(2**63),
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        None,
    ]
    assert near_duplicates.cluster_near_duplicates(no_documents).isEmpty()
    with pytest.raises(ValueError):
        near_duplicates.cluster_near_duplicates(no_documents, min_percent=0)
