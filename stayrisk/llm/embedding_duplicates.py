"""Find near-duplicate embeddings with binary hash tables and verify candidates on the original vectors.

Identical vectors are deduplicated into one representative with a copy count. Vectors within half the
maximum angle of the same pivot all match each other, so they are counted as a clique without pairwise
comparison. The remaining members of a bucket are compared in bounded-size tiles, which return match counts
and spanning edges rather than all pairs. A pair that collides in several tables is counted only in the first.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, expr, lit

from stayrisk.functions.sql import literal
from stayrisk.llm import grouping
from stayrisk.llm.binary_codes import fit_binary_hasher, l2_normalize
from stayrisk.operators.arrays import split_into_slices, to_column, to_matrix
from stayrisk.operators.sampling import sample_rows
from stayrisk.schema import SEED
from stayrisk.session import materialize, ship_package

VECTORS_PER_BLOCK = 1_500

_IS_VALID_EMBEDDING = """
    vec_id IS NOT NULL AND label IS NOT NULL
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x <> 0)
"""
_DIGEST = "struct(xxhash64(label, embedding), xxhash64(embedding, label))"


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    tables: int = 32,
    recall: float = 0.999,
    sample_size: int = 8_192,
    seed: int = SEED,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two rows are linked if they have the same ``label`` and ``embedding`` dimension and their double-precision
    cosine similarity is at least ``min_cosine``. ``component_id`` is the smallest id in the connected
    component, and ``kept`` marks that row. The hasher is fitted on ``sample_size`` distinct vectors and tuned
    to reach ``recall`` for pairs exactly at the threshold; recall is higher for more similar pairs. Every row
    is indexed. Vectors whose dimension differs from the most common one are compared by brute force.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a non-finite
    value. Rows are deduplicated by id, keeping one of their vectors. Rows with a null id are dropped.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"The cosine must be above 0 and at most 1, not {min_cosine}.")
    embeddings = embeddings.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding")
    valid_embeddings = embeddings.filter(_IS_VALID_EMBEDDING).withColumn(
        "digest", expr(_DIGEST)
    )
    digests = materialize(
        valid_embeddings.groupBy("vec_id").agg(F.max("digest").alias("digest"))
    )
    aggregates = {"node": "min(vec_id)", "copies": "count(*)"}
    digest_groups = materialize(
        grouping.with_group_aggregates(digests, "digest", aggregates, salt_by="vec_id")
    )

    join_keys = ["vec_id", "digest"]
    representatives = (
        digest_groups.filter("vec_id = node")
        .join(valid_embeddings, join_keys)
        .dropDuplicates(join_keys)
    )
    representatives = materialize(
        representatives.select("node", "copies", "label", "embedding")
    )
    hashed_vectors = materialize(
        representatives.withColumn(
            "keys",
            _fit_hash_keys(
                representatives, min_cosine, tables, recall, sample_size, seed
            ),
        )
    )
    links = materialize(_find_similar_links(hashed_vectors, min_cosine))

    link_counts = digest_groups.join(
        materialize(links.groupBy("node").agg(F.sum("links").alias("links"))),
        "node",
        "left",
    )
    clustered = grouping.with_component_id(
        materialize(link_counts), grouping.connected_components(links)
    )
    all_vectors = (
        embeddings.select("vec_id")
        .dropna()
        .distinct()
        .join(clustered, "vec_id", "left")
    )
    return all_vectors.selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).withColumn("kept", expr("vec_id = component_id"))


def _fit_hash_keys(
    vectors: DataFrame,
    min_cosine: float,
    tables: int,
    recall: float,
    sample_size: int,
    seed: int,
) -> Column:
    """Fit a hasher and return a column of hash keys. Vectors not of the most common dimension get key 0."""
    sample = (
        sample_rows(vectors, sample_size, seed, key="node")
        .select("embedding")
        .toArrow()[0]
        .combine_chunks()
    )
    if not len(sample):
        return array_repeat(lit(0).cast("bigint"), tables)
    dims = sample.value_lengths().to_numpy()
    most_common_dim = np.bincount(dims).argmax()
    hasher = fit_binary_hasher(
        l2_normalize(to_matrix(sample.filter(dims == most_common_dim))),
        min_cosine,
        tables,
        recall,
        seed,
    )

    def encode(column: pa.Array) -> pa.Array:
        keys = np.zeros((len(column), tables), np.int64)
        indices = np.flatnonzero(column.value_lengths().to_numpy() == most_common_dim)
        for batch in split_into_slices(len(indices), VECTORS_PER_BLOCK):
            keys[indices[batch]] = hasher.keys(
                l2_normalize(to_matrix(column.take(indices[batch])))
            )
        return to_column(keys)

    ship_package(vectors.sparkSession)
    return arrow_udf(encode, "array<bigint>")("embedding")


def _find_similar_links(hashed_vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return rows of ``node``, an ``other`` node in the same component, and a partial match count in ``links``."""
    entries = hashed_vectors.selectExpr(
        "node",
        "label",
        "size(embedding) AS length",
        "posexplode(keys) AS (table_no, key)",
    )
    bucketed = entries.selectExpr(
        "node", "table_no", "xxhash64(label, length, table_no, key) AS bucket"
    )
    # Deduplicate buckets with identical members; only the one from the first table is needed.
    buckets = grouping.find_shared_buckets(bucketed).groupBy("bucket", "leader", "node")
    members = materialize(buckets.agg(F.min("table_no").alias("table_no")))

    cliques = materialize(_find_cliques(members, hashed_vectors, min_cosine))
    with_cliques = materialize(members.join(cliques, "node", "left"))
    tile_members = grouping.with_group_aggregates(
        with_cliques, "bucket", {"largest": "max(struct(fellows, clique)).clique"}
    ).selectExpr(
        "bucket",
        "node",
        "table_no",
        "clique",
        "1 AS weight",
        "coalesce(clique = largest, false) AS resting",
    )
    rerank = partial(_rerank, min_cosine)
    schema = "node bigint, other bigint, links bigint"
    tile_links = grouping.compare_in_tiles(
        materialize(tile_members), hashed_vectors, VECTORS_PER_BLOCK, rerank, schema
    )
    return tile_links.union(cliques.selectExpr("node", "other", "fellows - copies"))


def _find_cliques(
    members: DataFrame, hashed_vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Group nodes within half the maximum angle of their smallest bucket leader into cliques, with row counts."""

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (sum, term) -> sum + term)"

    pivots = members.groupBy("node").agg(F.min("leader").alias("clique"))
    pivot_pairs = pivots.join(hashed_vectors, "node").join(
        hashed_vectors.selectExpr("node AS clique", "embedding AS center"), "clique"
    )
    # If a squared norm overflows or underflows, the cosine is underestimated and the node falls back to tile comparison.
    norms = (
        f"sqrt(greatest({dot(name, name)}, 1e-200D))"
        for name in ("embedding", "center")
    )
    cosine = f"nanvl({dot('embedding', 'center')} / {' / '.join(norms)}, 0D)"
    clique_members = pivot_pairs.filter(
        f"{cosine} >= {literal(math.cos(math.acos(min_cosine) / 2) + 1e-9)}"
    )
    aggregates = {"other": "min(node)", "fellows": "sum(copies)"}
    return grouping.with_group_aggregates(
        materialize(clique_members.select("node", "copies", "clique")),
        "clique",
        aggregates,
    )


def _rerank(min_cosine: float, tile: pa.Table) -> pa.Table:
    """Return the match count and the smallest id in its local component for each matched vector in a tile.

    Pairs within the same clique are skipped because they are counted separately. Nodes without a clique
    get NaN as their clique id, which never compares equal.
    """
    unit_vectors = l2_normalize(to_matrix(tile["embedding"].chunk(0)))
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    probes = np.flatnonzero(tile["probe"].to_numpy())
    targets = np.flatnonzero(tile["target"].to_numpy())

    is_match = unit_vectors[probes] @ unit_vectors[targets].T >= min_cosine
    if np.array_equal(probes, targets):
        is_match = np.triu(is_match, 1)
    if is_match.any():
        clique_ids = (
            tile["clique"]
            .chunk(0)
            .dictionary_encode()
            .indices.to_numpy(zero_copy_only=False)
        )
        is_match &= clique_ids[probes, None] != clique_ids[targets]
        for earlier_keys in to_matrix(tile["keys"].chunk(0)).T[
            : tile["table_no"][0].as_py()
        ]:
            is_match &= earlier_keys[probes, None] != earlier_keys[targets]

    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    link_counts[probes] += is_match @ copy_counts[targets]
    link_counts[targets] += copy_counts[probes] @ is_match
    for row in np.flatnonzero(is_match.any(axis=1)):
        grouping.union_groups(roots, np.append(targets[is_match[row]], probes[row]))
    return pa.table({"node": nodes, "other": roots, "links": link_counts}).filter(
        link_counts > 0
    )
