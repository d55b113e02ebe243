"""Per-cell tasks of the k-nearest-neighbor join: splitting, routing and search."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from stayrisk.operators.arrays import (
    BLOCK_ROWS,
    serialize,
    coalesce_blocks,
    deserialize_column,
    make_block,
    split_into_slices,
    to_column,
    to_matrix,
)
from stayrisk.operators.geometry import (
    PAIR_BATCH_SIZE,
    nearest_center,
    run_lloyd,
    squared_distances,
    squared_norms,
)

Embedding = Callable[[np.ndarray], np.ndarray]

ROOT_CELL_ID = 0

# One row per child of a split cell; ``extent`` is the distance from a center to its farthest point.
CELL_SPLIT_SCHEMA = "cell bigint, child bigint, center array<double>, extent double"
BLOCK_SCHEMA = "cell bigint, size bigint, extent double, data binary"
# Queries forwarded together from their home cell share a ``batch`` ID, the grouping key for merging their matches.
SEARCH_RESULT_SCHEMA = "batch bigint, data binary, matches binary"
NEIGHBORS_SCHEMA = """query_id bigint, neighbor_ids array<bigint>, distances array<double>, payloads array<array<double>>,
             own_payload array<double>"""

EMPTY_CELL_SPLITS = pa.table({})

_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "size": pa.int64(),
        "extent": pa.float64(),
        "data": pa.binary(),
    }
)
_SEARCH_RESULT_ARROW_SCHEMA = pa.schema(
    {"batch": pa.int64(), "data": pa.binary(), "matches": pa.binary()}
)
_LLOYD_ITERATIONS = 4
_DOMINANT_SHARE = 0.9
_DISTANCE_TOLERANCE = 1e-6
_SAMPLES_PER_LEAF = 16
# Cells whose points fit in this many leaves are searched by brute force.
_MIN_LEAVES = 16
_QUERY_BATCH_SIZE = 16_384

# Parallel arrays of query indices, point indices and distances.
Pairs = tuple[np.ndarray, ...]


def divide(
    cell: int, sample: np.ndarray, embed: Embedding, least: int, samples_per_cell: int
) -> pa.Table:
    """Split a cell by clustering a sample of its points, with at least ``least`` sampled points per center.

    A skewed child that would receive nearly all points is salted into two children that share its center
    and split its points by ID hash. Every split therefore shrinks the cells, even if all points are identical.
    """
    points = np.ascontiguousarray(embed(sample["vector"][np.argsort(sample["draw"])]))
    centers = _fit_sample_centers(points, samples_per_cell, least)
    cluster_sizes = np.bincount(nearest_center(points, centers), minlength=len(centers))
    centers = np.repeat(
        centers, 1 + (cluster_sizes > _DOMINANT_SHARE * len(points)), axis=0
    )
    return pa.table(
        {
            "cell": [cell] * len(centers),
            "child": [hash((cell, i)) for i in range(len(centers))],
            "center": to_column(centers),
            "extent": np.full(len(centers), np.inf),
        }
    )


def _fit_sample_centers(
    sample: np.ndarray, samples_per_center: int, least: int
) -> np.ndarray:
    """Fit k-means centers to a shuffled sample, dropping those assigned fewer than ``least`` points."""
    centers = np.unique(sample[: max(2, len(sample) // samples_per_center)], axis=0)
    centers = run_lloyd(sample, centers, _LLOYD_ITERATIONS)
    cluster_sizes = np.bincount(nearest_center(sample, centers), minlength=len(centers))
    return centers[cluster_sizes >= min(least, cluster_sizes.max())]


def count_prior_duplicates(
    points: np.ndarray, rows: np.ndarray | None = None
) -> np.ndarray:
    """Count the earlier duplicates of each point indexed by ``rows`` (default: all points, in order).

    Only indices are sorted, to avoid copying the full array of points.
    """
    rows = np.arange(len(points)) if rows is None else rows
    weights = np.sqrt(np.arange(points.shape[1]) + np.pi)
    keys = np.empty(len(points))
    for chunk in split_into_slices(len(points), BLOCK_ROWS):
        keys[chunk] = (points[chunk] * weights).sum(axis=1)
    order = np.argsort(keys[rows], kind="stable")
    positions = np.arange(len(rows))
    is_first = np.ones(len(rows), bool)
    for chunk in split_into_slices(len(rows) - 1, BLOCK_ROWS):
        sorted_points = points[rows[order[chunk.start : chunk.stop + 1]]]
        is_first[1:][chunk] = (sorted_points[1:] != sorted_points[:-1]).any(axis=1)
    duplicate_counts = np.empty(len(rows), np.intp)
    duplicate_counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return duplicate_counts


def without_surplus_copies(points: np.ndarray, measured: int, k: int) -> np.ndarray:
    """Keep at most ``k`` duplicates of each point, comparing the first ``measured`` dimensions.

    Ties are broken by smallest ID, so later duplicates can never be nearest neighbors.
    """
    id_order = np.argsort(points["id"])
    return points[
        id_order[count_prior_duplicates(points["vector"][:, :measured], id_order) < k]
    ]


def attach_extents(division: pa.Table, measured: pa.Table) -> pa.Table:
    """Set each child's measured extent, dropping children that received no points."""
    extents = dict(zip(measured["cell"].to_pylist(), measured["extent"].to_pylist()))
    extent_column = pa.array(
        [extents.get(child) for child in division["child"].to_pylist()], pa.float64()
    )
    return (
        division.drop_columns("extent")
        .append_column("extent", extent_column)
        .drop_null()
    )


def route(
    cell: int,
    block: np.ndarray,
    division: pa.Table,
    embed: Embedding,
    reach: float | None,
) -> pa.Table:
    """Collect the record batches from ``routed`` into one table."""
    return pa.Table.from_batches(
        routed(cell, block, division, embed, reach), _BLOCK_ARROW_SCHEMA
    )


def routed(
    cell: int,
    block: np.ndarray,
    division: pa.Table,
    embed: Embedding,
    reach: float | None,
) -> Iterator[pa.RecordBatch]:
    """Route each row to its nearest child or, if ``reach`` is set, to every child that could hold a closer point.

    Query fan-out grows with the number of cells, so the replicated rows are yielded lazily.
    """
    if not division.num_rows:
        return _build_block_batches([(cell, block, 0.0)])
    return _build_block_batches(
        (
            child,
            block[assignments["row"][indices]],
            np.sqrt(assignments["squared"][indices].max()),
        )
        for assignments in coalesce_blocks(
            _route_to_children(block, division, embed, reach), PAIR_BATCH_SIZE
        )
        for child, indices in _group_indices(assignments["child"])
    )


def _route_to_children(
    block: np.ndarray, division: pa.Table, embed: Embedding, reach: float | None
) -> Iterator[np.ndarray]:
    """Yield assignments for each chunk of the block: ``row`` index, target ``child`` and ``squared`` distance."""
    division = division.sort_by("child")
    children = division["child"].to_numpy()
    extents = division["extent"].to_numpy()
    centers, child_to_center = np.unique(
        to_matrix(division["center"].combine_chunks()), axis=0, return_inverse=True
    )
    center_order = np.argsort(child_to_center, kind="stable")
    child_counts = np.bincount(child_to_center)
    salted_children = center_order[
        np.array([np.cumsum(child_counts) - child_counts, np.cumsum(child_counts) - 1])
    ]
    row_salts = (
        block["id"].astype(np.uint64) * np.uint64(int(children[0]) % (1 << 64) | 1)
        >> 63
    ).astype(np.intp)
    origin = np.median(centers, axis=0)
    centers = centers - origin
    gaps = None if reach is None else _doubled_center_distances(centers)

    for chunk in split_into_slices(
        len(block), min(BLOCK_ROWS, PAIR_BATCH_SIZE // len(centers))
    ):
        squared = squared_distances(embed(block["vector"][chunk]) - origin, centers)
        if reach is None:
            row_idx = np.arange(len(squared))
            child_idx = salted_children[row_salts[chunk], squared.argmin(axis=1)]
        else:
            row_idx, center_idx, min_extent = _find_candidate_centers(
                squared, gaps, reach * block["radius"][chunk]
            )
            salt, pair_idx = np.nonzero(
                np.arange(2)[:, None] < child_counts[center_idx]
            )
            row_idx = row_idx[pair_idx]
            child_idx = salted_children[salt, center_idx[pair_idx]]
            is_candidate = (min_extent[pair_idx] <= extents[child_idx]) & (
                block["home"][chunk][row_idx] != children[child_idx]
            )
            row_idx = row_idx[is_candidate]
            child_idx = child_idx[is_candidate]
        yield make_block(
            row=row_idx + chunk.start,
            child=children[child_idx],
            squared=squared[row_idx, child_to_center[child_idx]],
        )


def _doubled_center_distances(centers: np.ndarray) -> np.ndarray:
    """Return twice the pairwise distances between centers."""
    return np.maximum(
        2 * np.sqrt(squared_distances(centers, centers)), _DISTANCE_TOLERANCE
    )


def _find_candidate_centers(
    squared: np.ndarray, gaps: np.ndarray, limit: np.ndarray
) -> Pairs:
    """Return the (row, center) pairs that could match within the row's limit, and the minimum extent each requires.

    Pruning relies on a center's points lying beyond the hyperplane that bisects it and the row's nearest center.
    """
    nearest = squared.argmin(axis=1)
    min_squared = squared[np.arange(len(squared)), nearest]
    padded_limit = limit + _DISTANCE_TOLERANCE * np.sqrt(squared.max(axis=1))
    row_idx, center_idx = np.divmod(
        np.flatnonzero(
            squared <= gaps[nearest] * padded_limit[:, None] + min_squared[:, None]
        ),
        len(gaps),
    )
    distance = np.sqrt(squared[row_idx, center_idx])
    limit = limit[row_idx] + _DISTANCE_TOLERANCE * distance
    is_candidate = (squared[row_idx, center_idx] - min_squared[row_idx]) / gaps[
        nearest[row_idx], center_idx
    ] <= limit
    return (
        row_idx[is_candidate],
        center_idx[is_candidate],
        (distance - limit)[is_candidate],
    )


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)
    return ((keys[indices[0]], indices) for indices in groups if len(indices))


def _build_block_batches(
    cell_blocks: Iterable[tuple[int, np.ndarray, float]],
) -> Iterator[pa.RecordBatch]:
    """Serialize each cell's rows into blocks, packing small blocks into the same record batch."""
    records, row_count = [], 0
    for cell, block, extent in cell_blocks:
        for chunk in split_into_slices(len(block), BLOCK_ROWS):
            records.append(
                {
                    "cell": cell,
                    "size": chunk.stop - chunk.start,
                    "extent": extent,
                    "data": serialize(block[chunk]),
                }
            )
            row_count += chunk.stop - chunk.start
            if row_count >= BLOCK_ROWS:
                yield pa.RecordBatch.from_pylist(records, _BLOCK_ARROW_SCHEMA)
                records, row_count = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _BLOCK_ARROW_SCHEMA)


def search(
    cell: int,
    queries: np.ndarray,
    residents: pa.Table,
    embed: Embedding,
    locate: Embedding,
    k: int,
    payload: slice,
    reach: float,
    leaf_points: int,
) -> pa.Table:
    """Find each query's nearest points in a cell. Queries in their home cell are also returned with their search radius.

    ``embed`` maps point vectors to coordinates, and ``locate`` does the same for query vectors.
    """
    points = np.concatenate(list(deserialize_column(residents["data"])))
    points = points[np.argsort(points["id"])]
    leaf_index = _LeafIndex(points, embed, k, leaf_points)
    is_home_cell = "radius" not in queries.dtype.names
    records = []
    for chunk in split_into_slices(len(queries), _QUERY_BATCH_SIZE):
        query_block = queries[chunk]
        radius = (
            np.full(len(query_block), np.inf) if is_home_cell else query_block["radius"]
        )
        query_idx, point_idx, distance = leaf_index.closest(
            query_block["vector"], locate, radius, reach
        )
        if is_home_cell:
            query_block = make_block(
                id=query_block["id"],
                vector=query_block["vector"],
                radius=_shrink_search_radius(radius, query_idx, distance, k),
                home=np.full(len(query_block), cell),
                batch=query_block["id"][
                    np.arange(len(query_block)) // BLOCK_ROWS * BLOCK_ROWS
                ],
            )
        for batch_id, match_idx in _group_indices(query_block["batch"][query_idx]):
            matches = make_block(
                query_id=query_block["id"][query_idx[match_idx]],
                neighbor_id=points["id"][point_idx[match_idx]],
                distance=distance[match_idx],
                payload=points["vector"][:, payload][point_idx[match_idx]],
            )
            forwarded_queries = (
                serialize(query_block[query_block["batch"] == batch_id])
                if is_home_cell
                else None
            )
            records.append(
                {
                    "batch": batch_id,
                    "data": forwarded_queries,
                    "matches": serialize(matches),
                }
            )
    return pa.Table.from_pylist(records, _SEARCH_RESULT_ARROW_SCHEMA)


def merge(
    search_results: pa.Table, k: int, payload: slice, others_only: bool
) -> pa.Table:
    """Merge one batch's matches from all searched cells into one row per query with its ``k`` nearest neighbors."""
    matches = np.concatenate(list(deserialize_column(search_results["matches"])))
    query_ids = matches["query_id"]
    neighbor_ids = matches["neighbor_id"]
    distance = matches["distance"]
    match_idx = (
        np.flatnonzero(query_ids != neighbor_ids)
        if others_only
        else np.arange(len(query_ids))
    )
    match_idx = match_idx[
        _top_k_indices(
            query_ids[match_idx], neighbor_ids[match_idx], distance[match_idx], k
        )
    ]
    unique_ids, starts = np.unique(query_ids[match_idx], return_index=True)
    query_payloads = np.empty((len(unique_ids), 0))
    if others_only:
        (queries,) = deserialize_column(search_results["data"].drop_null())
        id_order = np.argsort(queries["id"])
        query_payloads = queries["vector"][:, payload][
            id_order[np.searchsorted(queries["id"], unique_ids, sorter=id_order)]
        ]
    offsets = pa.array(np.r_[starts, len(match_idx)], pa.int32())
    list_columns = {
        f"{name}s": pa.ListArray.from_arrays(
            offsets, to_column(matches[name][match_idx])
        )
        for name in ("neighbor_id", "distance", "payload")
    }
    return pa.table(
        {
            "query_id": unique_ids,
            **list_columns,
            "own_payload": to_column(query_payloads),
        }
    )


class _LeafIndex:
    """Index that clusters a cell's points into leaves, so each query scans only a subset of them."""

    def __init__(
        self, points: np.ndarray, embed: Embedding, k: int, leaf_points: int
    ) -> None:
        self.vectors = points["vector"]
        self.embed = embed
        self.k = k
        self.members = [np.arange(len(points))]
        if len(points) > _MIN_LEAVES * leaf_points:
            self._divide(
                np.argsort(points["draw"])[
                    : len(points) // leaf_points * _SAMPLES_PER_LEAF
                ]
            )
        self.members = [
            indices[count_prior_duplicates(self._coordinates(indices)) < k]
            for indices in self.members
        ]

    def _coordinates(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.ascontiguousarray(self.embed(self.vectors[indices]))

    def _divide(self, sample: np.ndarray) -> None:
        centers = _fit_sample_centers(
            self._coordinates(sample), _SAMPLES_PER_LEAF, least=2
        )
        self.origin = np.median(centers, axis=0)
        self.centers = centers - self.origin
        leaf_idx = np.empty(len(self.vectors), np.intp)
        min_squared = np.empty(len(self.vectors))
        for chunk in self._pieces(len(self.vectors)):
            squared = squared_distances(
                self._coordinates(chunk) - self.origin, self.centers
            )
            leaf_idx[chunk], min_squared[chunk] = squared.argmin(axis=1), squared.min(
                axis=1
            )
        nonempty_leaves, self.members = map(list, zip(*_group_indices(leaf_idx)))
        self.centers, self.gaps = self.centers[
            nonempty_leaves
        ], _doubled_center_distances(self.centers[nonempty_leaves])
        self.extents = np.sqrt([min_squared[indices].max() for indices in self.members])

    def _pieces(self, size: int) -> Iterator[slice]:
        return split_into_slices(size, PAIR_BATCH_SIZE // sum(self.centers.shape))

    def closest(
        self, vectors: np.ndarray, locate: Embedding, radius: np.ndarray, reach: float
    ) -> Pairs:
        """Find each query's ``k`` nearest points.

        Probes the nearest leaf first, then the other leaves within ``reach`` times the resulting search radius.
        """
        queries = np.ascontiguousarray(locate(vectors))
        if len(self.members) == 1:
            return self._visit(
                queries,
                radius,
                np.arange(len(queries)),
                np.zeros(len(queries), np.intp),
            )
        squared = np.empty((len(queries), len(self.centers)))
        for chunk in self._pieces(len(queries)):
            squared[chunk] = squared_distances(
                queries[chunk] - self.origin, self.centers
            )
        nearest_leaf = squared.argmin(axis=1)
        matches = self._visit(queries, radius, np.arange(len(queries)), nearest_leaf)
        radius = _shrink_search_radius(radius, matches[0], matches[2], self.k)
        probes = []
        for chunk in self._pieces(len(queries)):
            row_idx, leaf_idx, min_extent = _find_candidate_centers(
                squared[chunk], self.gaps, reach * radius[chunk]
            )
            is_candidate = (min_extent <= self.extents[leaf_idx]) & (
                leaf_idx != nearest_leaf[chunk][row_idx]
            )
            probes.append((row_idx[is_candidate] + chunk.start, leaf_idx[is_candidate]))
        return self._visit(queries, radius, *map(np.concatenate, zip(*probes)), matches)

    def _visit(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        row: np.ndarray,
        leaf_idx: np.ndarray,
        *prior_matches: Pairs,
    ) -> Pairs:
        """Probe each (``row``, ``leaf_idx``) pair, merge with ``prior_matches`` and keep the top ``k`` per query."""
        matches = list(prior_matches)
        for leaf, probe_idx in _group_indices(leaf_idx):
            query_rows = row[probe_idx]
            member_idx = self.members[leaf]
            query_idx, point_idx, distance = _closest(
                queries, query_rows, radius, self._coordinates(member_idx), self.k
            )
            matches.append((query_idx, member_idx[point_idx], distance))
        query_idx, point_idx, distance = map(np.concatenate, zip(*matches))
        top_k = _top_k_indices(query_idx, point_idx, distance, self.k)
        return query_idx[top_k], point_idx[top_k], distance[top_k]


def _rank_within_groups(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its run of equal keys."""
    positions = np.arange(len(keys))
    return positions - np.maximum.accumulate(positions * (keys != np.roll(keys, 1)))


def _top_k_indices(
    query_ids: np.ndarray, point_ids: np.ndarray, distance: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest pairs, sorted by query, distance and point."""
    order = np.lexsort((point_ids, distance, query_ids))
    return order[_rank_within_groups(query_ids[order]) < k]


def _shrink_search_radius(
    radius: np.ndarray, query_idx: np.ndarray, distance: np.ndarray, k: int
) -> np.ndarray:
    """Cap each query's radius at the distance of its ``k``-th match, if it has one. Matches must be sorted."""
    radius = radius.copy()
    is_kth = _rank_within_groups(query_idx) == k - 1
    radius[query_idx[is_kth]] = np.minimum(radius[query_idx[is_kth]], distance[is_kth])
    return radius


def _closest(
    queries: np.ndarray,
    rows: np.ndarray,
    radius: np.ndarray,
    points: np.ndarray,
    k: int,
) -> Pairs:
    """Return a small superset of the ``k`` nearest points within the radius of each query in ``rows``.

    A fast single-precision matrix product gives a lower bound on every squared distance. Exact distances
    are computed only for the pairs that cannot be pruned after allowing for rounding error.
    """
    sorted_sample = np.sort(points[:: max(1, len(points) // 15)], axis=0)
    origin = sorted_sample[len(sorted_sample) // 2]
    centered_points = points - origin
    point_norms = squared_norms(centered_points)
    scaled_points_by_dtype = {}
    matches = []
    for chunk in split_into_slices(len(rows), PAIR_BATCH_SIZE // sum(points.shape)):
        chunk_rows = rows[chunk]
        chunk_queries = queries[chunk_rows]
        chunk_queries -= origin
        query_norms = squared_norms(chunk_queries)
        approx_dtype = (
            np.float32
            if max(point_norms.max(), query_norms.max()) < 1e18
            else np.float64
        )
        error_bound = 2 * (points.shape[1] + 4) * float(np.finfo(approx_dtype).eps)
        if approx_dtype not in scaled_points_by_dtype:
            scaled_points_by_dtype[approx_dtype] = (
                -2 * centered_points.astype(approx_dtype).T
            )
        approx = (
            chunk_queries.astype(approx_dtype) @ scaled_points_by_dtype[approx_dtype]
        )
        approx += ((1 - error_bound) * point_norms).astype(approx_dtype)
        offset = (1 - error_bound) * query_norms
        limit = radius[chunk_rows] ** 2

        candidate_idx = np.flatnonzero(approx.min(axis=1) + offset <= limit)
        approx = approx[candidate_idx]
        offset = offset[candidate_idx]
        limit = limit[candidate_idx]
        if len(points) > k:
            kth_squared = np.maximum(
                np.partition(approx, k - 1, axis=1)[:, k - 1] + offset, 0
            )
            limit = np.minimum(
                limit,
                kth_squared
                + 8 * error_bound * (kth_squared + query_norms[candidate_idx]),
            )
        query_idx, point_idx = np.divmod(
            np.flatnonzero(approx <= (limit - offset)[:, None]), len(points)
        )
        query_idx = chunk_rows[candidate_idx[query_idx]]

        distance = np.empty(len(query_idx))
        for pair_chunk in split_into_slices(len(query_idx), 256):
            differences = queries[query_idx[pair_chunk]]
            differences -= points[point_idx[pair_chunk]]
            distance[pair_chunk] = np.sqrt(
                np.square(differences, out=differences).sum(axis=1)
            )
        selected = (
            _top_k_indices(query_idx, point_idx, distance, k)
            if len(query_idx) > 2 * k * len(chunk_rows)
            else slice(None)
        )
        matches.append((query_idx[selected], point_idx[selected], distance[selected]))
    return tuple(map(np.concatenate, zip(*matches)))
