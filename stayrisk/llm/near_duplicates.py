"""Near-duplicate detection using LSH banding of similarity sketches and exact Jaccard similarity of word shingles.

Documents that match in a band share a bucket. Candidate pairs within a bucket are never enumerated:

1. Documents with identical shingle sets are deduplicated.
2. Each member is compared with its bucket's leader, which links most near-duplicates in linear time.
3. If a bucket still spans several components, members that share too few shingles with other components are
   pruned. This bound loses no matches, and removes documents that only quote a common passage.
4. The remaining members are compared in bounded-size tiles, which return only edges that merge components.

The connected components are therefore the same as with an all-pairs comparison in every bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stayrisk.llm import grouping
from stayrisk.llm.sketches import compute_band_keys, compute_similarity_sketches
from stayrisk.llm.texts import (
    HashSequences,
    TextBatch,
    sizes_to_offsets,
    to_list_array,
    mix64,
    map_text_batches,
    concat_ranges,
    to_struct_array,
)
from stayrisk.operators.arrays import to_column
from stayrisk.operators.frames import broadcast_if_small, union_all
from stayrisk.session import materialize

SHINGLES_PER_BLOCK = 250_000

# Added to each document's shingle count, so that the number of documents per block is also bounded.
_ROW_WEIGHT = 100
_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: struct<plain: bigint, mixed: bigint>, buckets: array<bigint>>"
_COMPONENT_RANGE_AGGS = {
    "first_id": "min(component_id)",
    "last_id": "max(component_id)",
}


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 40,
    band_rows: int = 5,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` for each ``doc_id``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``min_percent``. There are no false positives, and with the
    default bands the false negative rate for a pair at 80% is about one in eight million.

    A text with fewer than ``shingle_words`` words yields one shingle. A null or blank text yields none and is
    never linked. Rows that share an id are treated as one document, with the links of all its texts and the
    largest shingle count. Rows with a null id are dropped.
    """
    if not 0 < min_percent <= 100 or min(shingle_words, bands, band_rows) < 1:
        raise ValueError(
            "The similarity must be 1 to 100 percent, and shingles and bands must not be empty."
        )
    documents = documents.selectExpr("bigint(doc_id) AS node", "text").filter(
        "node IS NOT NULL"
    )
    sketch_col = map_text_batches(
        documents,
        partial(_compute_sketches, shingle_words, bands, band_rows),
        _SKETCH_SCHEMA,
    )
    sketches = materialize(
        documents.select("node", sketch_col.alias("sketch")).select("node", "sketch.*")
    )

    unique_docs, duplicate_edges = grouping.split_exact_duplicates(
        sketches.filter("n_shingles > 0")
    )
    bucket_entries = unique_docs.selectExpr("node", "explode(buckets) AS bucket")
    members = materialize(grouping.find_shared_buckets(bucket_entries).distinct())

    candidates = documents.join(
        broadcast_if_small(materialize(members.select("node").distinct())),
        "node",
        "left_semi",
    )
    shingles_col = map_text_batches(
        candidates, partial(_build_shingle_lists, shingle_words), "array<bigint>"
    )
    shingle_sets = materialize(
        candidates.select("node", shingles_col.alias("shingles"))
    )

    non_leaders = members.filter("node <> leader")
    leader_components = grouping.connected_components(
        _link_to_leaders(non_leaders, shingle_sets, min_percent)
    )
    unresolved = _find_unresolved_members(
        materialize(grouping.with_component_id(non_leaders, leader_components)),
        shingle_sets,
        min_percent,
    )
    cross_edges = grouping.compare_in_tiles(
        unresolved,
        shingle_sets,
        SHINGLES_PER_BLOCK,
        partial(_find_cross_component_links, min_percent),
        "node bigint, other bigint",
    )

    shingle_counts = sketches.groupBy(col("node").alias("doc_id")).agg(
        F.max("n_shingles").alias("n_shingles")
    )
    clustered = grouping.with_component_id(
        shingle_counts,
        grouping.connected_components(
            union_all([duplicate_edges, leader_components, cross_edges])
        ),
        "doc_id",
    )
    return clustered.withColumn("kept", expr("doc_id = component_id"))


def drop_near_duplicates(documents: DataFrame, **cluster_options: int) -> DataFrame:
    """Keep one full row per cluster from ``cluster_near_duplicates``. Rows with a null id are preserved."""
    kept_ids = (
        cluster_near_duplicates(documents, **cluster_options)
        .filter("kept")
        .select("doc_id")
    )
    deduplicated = documents.join(kept_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return documents.filter("doc_id IS NULL").unionByName(deduplicated)


def _build_shingle_sets(width: int, texts: TextBatch) -> HashSequences:
    return texts.lowered().words().shingles(width).distinct()


def _build_shingle_lists(width: int, texts: TextBatch) -> pa.Array:
    shingle_sets = _build_shingle_sets(width, texts)
    return to_list_array(shingle_sets.values.view(np.int64), shingle_sets.bounds)


def _compute_sketches(
    width: int, bands: int, band_rows: int, texts: TextBatch
) -> pa.Array:
    shingle_sets = _build_shingle_sets(width, texts)
    digest = to_struct_array(
        plain=shingle_sets.totals(shingle_sets.values).view(np.int64),
        mixed=shingle_sets.totals(mix64(shingle_sets.values)).view(np.int64),
    )
    band_keys = compute_band_keys(
        compute_similarity_sketches(shingle_sets, bands * band_rows), bands
    )
    return to_struct_array(
        n_shingles=shingle_sets.sizes,
        digest=digest,
        buckets=to_column(band_keys.view(np.int64)),
    )


def _link_to_leaders(
    non_leaders: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    pairs = non_leaders.selectExpr("node", "leader AS other").distinct()
    pair_shingles = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "theirs"), "other"
    )
    overlap_expr = "size(array_intersect(shingles, theirs))"
    return pair_shingles.filter(
        grouping.meets_jaccard_threshold(
            overlap_expr, "size(shingles)", "size(theirs)", percent
        )
    ).select("node", "other")


def _find_unresolved_members(
    non_leaders: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the members that may still link to another component, as input for ``compare_in_tiles``.

    Buckets with the same largest component are merged, since the bands of near-duplicates overlap heavily.
    Members of that component are flagged ``resting``, as they need not be compared with each other.
    """
    mixed_buckets = materialize(
        grouping.with_group_aggregates(
            non_leaders, "bucket", _COMPONENT_RANGE_AGGS, "first_id < last_id"
        )
    )
    member_shingles = (
        mixed_buckets.select("node", "component_id")
        .distinct()
        .join(shingle_sets, "node")
    )
    postings = member_shingles.selectExpr(
        "node", "component_id", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    candidates = materialize(
        grouping.with_group_aggregates(
            postings, "shingle", _COMPONENT_RANGE_AGGS, "first_id < last_id"
        )
        .groupBy("node", "component_id", "size")
        .count()
        .filter(f"100 * count >= {percent}L * size")
    )
    candidates = grouping.with_group_aggregates(
        candidates, "component_id", {"fellows": "count(*)"}
    )
    remaining = materialize(
        mixed_buckets.select("bucket", "node").join(candidates, "node")
    )
    agg_exprs = {
        **_COMPONENT_RANGE_AGGS,
        "home": "max(struct(fellows, component_id)).component_id",
        "shortest": "min(size)",
    }
    with_bucket_stats = grouping.with_group_aggregates(
        remaining, "bucket", agg_exprs, "first_id < last_id"
    )
    merged = with_bucket_stats.filter(
        grouping.meets_jaccard_threshold("count", "size", "shortest", percent)
    ).selectExpr(
        "home AS bucket",
        "node",
        "component_id",
        f"size + {_ROW_WEIGHT} AS weight",
        "component_id = home AS resting",
    )
    return materialize(merged.distinct())


def _find_cross_component_links(percent: int, tile: pa.Table) -> pa.Table:
    """Return edges between the components of one tile, using an inverted index to count exact overlaps."""
    shingle_lists = tile["shingles"].chunk(0)
    shingle_sets = HashSequences(
        shingle_lists.flatten().to_numpy(),
        sizes_to_offsets(shingle_lists.value_lengths().to_numpy()),
    )
    sizes = shingle_sets.sizes
    initial_roots = tile["component_id"].to_numpy()
    target_positions = np.flatnonzero(np.repeat(tile["target"].to_numpy(), sizes))
    target_positions = target_positions[
        np.argsort(shingle_sets.values[target_positions])
    ]
    index_shingles = shingle_sets.values[target_positions]
    index_rows = shingle_sets.owners[target_positions]

    roots = initial_roots.copy()
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        probe_shingles = shingle_sets.values[
            shingle_sets.bounds[probe] : shingle_sets.bounds[probe + 1]
        ]
        starts = np.searchsorted(index_shingles, probe_shingles)
        matched_rows = index_rows[
            concat_ranges(
                starts,
                np.searchsorted(index_shingles, probe_shingles, "right") - starts,
            )
        ]
        overlaps = np.bincount(matched_rows, minlength=len(sizes))
        similar_rows = np.flatnonzero(
            (100 + percent) * overlaps >= percent * (sizes + sizes[probe])
        )
        grouping.union_groups(roots, np.append(similar_rows, probe))
    return pa.table(
        {
            "node": initial_roots[roots != initial_roots],
            "other": roots[roots != initial_roots],
        }
    )
