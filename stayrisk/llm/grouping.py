"""Skew-resistant grouping and graph operations shared by the deduplication pipelines.

The documents or vectors being compared are treated as graph nodes, identified by the ``node`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from stayrisk.functions.sql import to_aliased_columns
from stayrisk.operators.frames import materialize_to_scratch
from stayrisk.session import materialize, ship_package

TILE_COLUMNS = ("bucket", "low", "high")

_NUM_SALTS = 32


def meets_jaccard_threshold(
    overlap: str, size: str, other_size: str, min_percent: int
) -> str:
    """Build a SQL predicate for whether Jaccard similarity is at least ``min_percent``, using integer arithmetic."""
    return (
        f"{100 + min_percent}L * {overlap} >= {min_percent}L * ({size} + {other_size})"
    )


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    totals: Mapping[str, str],
    having: str = "true",
    salt_by: str = "node",
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    A window function would put an entire group in one task. Instead, groups are partially aggregated before
    the shuffle and joined back on a salted key, which lets Spark split skewed partitions. ``rows`` is read twice.

    Iterative callers must write the result to a table and read it back. The join squares Spark's size estimate
    and checkpointing preserves it, so after about twenty calls planning stalls on numbers with millions of digits.
    """
    salted = rows.withColumn("salt", expr(f"pmod(hash({salt_by}), {_NUM_SALTS})"))
    groups = (
        salted.groupBy(key)
        .agg(*to_aliased_columns({**totals, "salts": "bit_or(shiftleft(1L, salt))"}))
        .filter(having)
    )
    used_salts = expr(
        f"explode(filter(sequence(0, {_NUM_SALTS - 1}), s -> getbit(salts, s) = 1))"
    )
    return salted.join(groups.withColumn("salt", used_salts), [key, "salt"]).drop(
        "salt", "salts"
    )


def split_exact_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by ``digest``, returning the rows with the smallest ``node`` and edges from their duplicates."""
    duplicate_groups = with_group_aggregates(
        rows.select("node", "digest"),
        "digest",
        {"other": "min(node)", "n": "count(*)"},
        "n > 1",
    )
    duplicates = materialize(duplicate_groups.filter("node <> other").drop("n"))
    return rows.join(duplicates, ["node", "digest"], "left_anti"), duplicates.select(
        "node", "other"
    )


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return entries whose ``bucket`` contains more than one node, adding the smallest node as ``leader``.

    Each bucket id is replaced by a hash of its members, so that identical buckets can be deduplicated.
    """
    aggregates = {
        "leader": "min(node)",
        "last": "max(node)",
        "members": "bit_xor(xxhash64(node))",
    }
    shared_buckets = with_group_aggregates(
        entries, "bucket", aggregates, "leader < last"
    )
    return shared_buckets.withColumn(
        "bucket", expr("xxhash64(leader, last, members)")
    ).drop("last", "members")


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to the smallest node in its component, as ``other``. That root node has no row.

    ``links`` is an edge list with the same two columns. Small-star and large-star steps alternate until the
    graph is a star forest (Kiveris et al. 2014), which takes few iterations even for long chains.
    """
    oriented_edges = links.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.filter("node > other").distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_scratch(
            _large_star(materialize(_small_star(edges))), "node"
        )
    return edges


def with_component_id(
    rows: DataFrame, components: DataFrame, key: str = "node"
) -> DataFrame:
    """Add ``component_id`` from the output of ``connected_components``. An unlinked row is its own component."""
    joined = rows.join(
        components.selectExpr(f"node AS {key}", "other AS component_id"), key, "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", key))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (id, upper)").groupBy(
        "id"
    )
    return (
        endpoints.agg(expr("max(upper) = 1 AND count(*) > 1 AS inside"))
        .filter("inside")
        .count()
        == 0
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of them."""
    with_min_neighbor = with_group_aggregates(
        edges, "node", {"smallest": "min(other)"}, salt_by="other"
    )
    return with_min_neighbor.selectExpr(
        "IF(other = smallest, node, other) AS node", "smallest AS other"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbors to the smallest among itself and its neighbors."""
    neighbors = edges.selectExpr("stack(2, node, other, other, node) AS (center, node)")
    with_min_neighbor = with_group_aggregates(
        neighbors, "center", {"smallest": "min(least(center, node))"}
    )
    return (
        with_min_neighbor.filter("node > center")
        .selectExpr("node", "smallest AS other")
        .distinct()
    )


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Replicate each member once per tile it belongs to. ``TILE_COLUMNS`` identifies the tile.

    ``members`` has the columns ``bucket``, ``node``, ``weight`` and ``resting``; two ``resting`` members need
    not be compared with each other. Each bucket is hash-partitioned into blocks with a total weight of about
    ``capacity``, and each pair of blocks forms a tile. Within a tile, ``probe`` rows are to be compared with
    ``target`` rows. When a block is paired with itself, every row is both.
    """
    block_counts = {
        "active_blocks": f"ceil(sum(IF(resting, 0, weight)) / {capacity})",
        "resting_blocks": f"ceil(sum(IF(resting, weight, 0)) / {capacity})",
    }
    block_id = "IF(resting, active_blocks, 0) + pmod(xxhash64(node, bucket), IF(resting, resting_blocks, active_blocks))"
    paired_block_ids = (
        "sequence(0L, active_blocks + IF(resting, 0, resting_blocks) - 1)"
    )
    return (
        with_group_aggregates(members, "bucket", block_counts, "active_blocks > 0")
        .selectExpr(
            "*", f"{block_id} AS block", f"explode({paired_block_ids}) AS partner"
        )
        .selectExpr(
            *members.columns,
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block <= partner AS probe",
            "block >= partner AS target",
        )
    )


def repartition_by_tile(rows: DataFrame) -> DataFrame:
    """Repartition by tile with an explicit partition count, so AQE does not coalesce small but CPU-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *TILE_COLUMNS
    )


def compare_in_tiles(
    members: DataFrame,
    contents: DataFrame,
    capacity: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile from ``assign_tiles``, joined with ``contents``, without materializing pairs."""
    ship_package(members.sparkSession)
    tiles = repartition_by_tile(assign_tiles(members, capacity).join(contents, "node"))
    return tiles.groupBy(*TILE_COLUMNS).applyInArrow(
        lambda tile: compare(tile.combine_chunks()), schema
    )


def union_groups(roots: np.ndarray, indices: np.ndarray) -> None:
    """Merge the groups of the tile rows at ``indices`` under their smallest root, updating ``roots`` in place."""
    selected_roots = roots[indices]
    if selected_roots.min() < selected_roots.max():
        roots[np.isin(roots, selected_roots)] = selected_roots.min()
