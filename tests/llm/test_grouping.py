"""Tests that connected components converges in few iterations regardless of graph topology."""

from stayrisk.llm.grouping import connected_components


def test_long_path_graph_collapses_to_single_star(spark):
    components_df = connected_components(
        spark.range(1, 20_001, 1, 2).selectExpr("id AS node", "id - 1 AS other")
    )
    assert components_df.selectExpr(
        "count(DISTINCT node)", "count(*)", "max(other)"
    ).first() == (20_000, 20_000, 0)
