"""An approximate k-nearest-neighbor join that avoids a cross join.

Points are partitioned into cells around k-means centroids, and oversized cells are split recursively,
so cell sizes stay bounded at any scale. A query first searches its own cell to get a search radius,
then probes every other cell within ``reach`` times that radius; there is no cap on the number of
cells probed. ``reach = 1`` is exact. A lower value probes far fewer cells and still guarantees that
no neighbor is more than ``1 / reach`` times as far as the true neighbor of that rank (Arya et al. 1998).

Cells are the unit of shuffle. Large tables use large cells, so each query is replicated to few of them.
Within a cell, a task prunes small leaves with the same bounds, so each query is compared with few points.

Skew is handled on both sides of the join: a task indexes only as many duplicate points as could ever
be returned, points too close to separate are distributed across duplicate cells, and a cell that
receives many queries is salted across several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayrisk.functions.sql import to_aliased_columns
from stayrisk.functions.values import random_uniform
from stayrisk.operators import cells
from stayrisk.operators.arrays import (
    serialize,
    coalesce_blocks,
    deserialize_column,
    to_block,
    deserialize_batches,
)
from stayrisk.operators.frames import broadcast_if_small, union_all
from stayrisk.schema import SEED
from stayrisk.session import materialize, ship_package

SEARCH_REACH = 0.5

# K-means cells vary in size, so the target size is the maximum size divided by this factor.
_HEADROOM = 4


@dataclass(frozen=True)
class IndexLayout:
    """Partitioning settings for the index, including how many rows of a cell a task processes at a time.

    One cell is created per ``cell_points`` points, up to ``small_cells`` cells. Beyond that, cells grow
    before more are added.
    """

    cell_points: int = 1_000
    max_cell_points: int = 64_000
    fan_out: int = 1_024
    samples_per_cell: int = 32
    group_rows: int = 65_536
    small_cells: int = 64
    leaf_points: int = 400

    def children(self, size: int) -> int:
        """Return the number of cells in the top-level split of ``size`` points."""
        num_small_cells = min(self.small_cells, math.ceil(size / self.cell_points))
        return min(
            self.fan_out,
            max(num_small_cells, math.ceil(_HEADROOM * size / self.max_cell_points)),
        )

    def sampling_rate(self, size: str) -> str:
        """Return a SQL expression for the fraction of an oversized cell's points sampled to fit its split."""
        num_children_expr = f"least({self.fan_out}, ceil({_HEADROOM} * {size} / {self.max_cell_points}))"
        return f"{num_children_expr} * {self.samples_per_cell} / {size}"


class NeighborIndex:
    """A cell-partitioned index for ``k``-nearest-neighbor search.

    ``points`` has ``size`` rows with a unique ``id bigint`` and a ``vector array<double>``. Distance is
    Euclidean after ``embed``, which maps a matrix of vectors to coordinates on the executors. It reads
    only the first ``measured`` elements of a vector; the remaining elements are passed through.
    """

    def __init__(
        self,
        points: DataFrame,
        size: int,
        k: int,
        embed: cells.Embedding,
        measured: int,
        layout: IndexLayout | None = None,
    ) -> None:
        ship_package(points.sparkSession)
        self.k = k
        self.embed = embed
        self.layout = layout or IndexLayout()
        self._divide = partial(
            cells.divide,
            embed=embed,
            least=k,
            samples_per_cell=self.layout.samples_per_cell,
        )
        # The top-level split is small enough to send to every task; deeper levels are joined.
        self._top = cells.EMPTY_CELL_SPLITS
        self._levels: list[tuple[DataFrame, DataFrame]] = []
        drop_excess_duplicates = partial(
            cells.without_surplus_copies, measured=measured, k=k
        )

        points = points.selectExpr(
            "id", f"{random_uniform('id', 'cells', SEED)} AS draw", "vector"
        )
        # A single cell needs no centroid.
        if size <= self.layout.cell_points:
            self._cells = materialize(self._enter(points, embed))
            return
        sample_df = points.filter(
            f"draw < {self.layout.children(size) * self.layout.samples_per_cell} / {size}"
        )
        sample_block = to_block(sample_df.toArrow().combine_chunks().to_batches()[0])
        self._top = self._divide(cells.ROOT_CELL_ID, sample_block)
        blocks_df = materialize(self._enter(points, embed, thin=drop_excess_duplicates))
        sizes_df = _cell_sizes(blocks_df)
        sizes_table = sizes_df.toArrow()
        self._top = cells.attach_extents(self._top, sizes_table)
        has_oversized_cells = (
            max(sizes_table["points"].to_pylist()) > self.layout.max_cell_points
        )
        self._cells = (
            self._divide_large_cells(blocks_df, sizes_df)
            if has_oversized_cells
            else blocks_df
        )

    def search(
        self,
        queries_df: DataFrame,
        size: int,
        payload: slice = slice(0),
        reach: float = SEARCH_REACH,
        embed: cells.Embedding | None = None,
    ) -> DataFrame:
        """Find the nearest neighbors of at most ``size`` queries, each with a unique ``id`` and a ``vector``.

        Returns ``query_id``, ``neighbor_id``, their exact ``distance``, the ``payload`` slice of the
        neighbor's vector, and a 1-based ``rank``; ties go to the smaller id. Pass ``embed`` if the
        query vectors have a different format from the indexed points.
        """
        return explode_neighbors(self.nearest(queries_df, size, payload, reach, embed))

    def nearest(
        self,
        queries_df: DataFrame,
        size: int,
        payload: slice = slice(0),
        reach: float = SEARCH_REACH,
        embed: cells.Embedding | None = None,
        others_only: bool = False,
    ) -> DataFrame:
        """Like ``search``, but return one row per ``query_id`` with ``neighbor_ids``, ``distances`` and ``payloads`` arrays.

        The queries are scanned once. With ``others_only`` they must be indexed points; each gets ``k - 1``
        neighbors excluding itself, plus its ``own_payload``.
        """
        embed = embed or self.embed
        k = self.k - others_only
        search_kwargs = {
            "k": self.k,
            "payload": payload,
            "reach": reach,
            "leaf_points": self.layout.leaf_points,
        }
        search_cell = partial(
            cells.search, embed=self.embed, locate=embed, **search_kwargs
        )
        own_cell_queries_df = self._descend(
            queries_df.select("id", "vector"), size, embed
        )
        candidates_df = self._meet(
            own_cell_queries_df,
            size,
            self._cells,
            search_cell,
            cells.SEARCH_RESULT_SCHEMA,
        )
        if self._top.num_rows:
            candidates_df = materialize(candidates_df)
            probes_df = self._descend(candidates_df.select("data"), size, embed, reach)
            candidates_df = candidates_df.union(
                self._meet(
                    probes_df,
                    size,
                    self._cells,
                    search_cell,
                    cells.SEARCH_RESULT_SCHEMA,
                )
            )

        def merge(batch: pa.Table) -> pa.Table:
            return cells.merge(batch, k, payload, others_only)

        return (
            (candidates_df if others_only else candidates_df.drop("data"))
            .groupBy("batch")
            .applyInArrow(merge, cells.NEIGHBORS_SCHEMA)
        )

    def _enter(
        self,
        df: DataFrame,
        embed: cells.Embedding,
        reach: float | None = None,
        thin: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Route rows, or blocks of queries with a known search radius, through the top-level split."""
        route = partial(
            cells.routed,
            cells.ROOT_CELL_ID,
            division=self._top,
            embed=embed,
            reach=reach,
        )
        group_rows = self.layout.group_rows

        def route_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                map(to_block, batches)
                if reach is None
                else deserialize_batches(batches)
            )
            # Use map: a loop variable would keep each group in memory while the next one is built.
            return chain.from_iterable(
                map(route, map(thin, coalesce_blocks(blocks, group_rows)))
            )

        return df.mapInArrow(route_partition, cells.BLOCK_SCHEMA)

    def _descend(
        self,
        df: DataFrame,
        size: int,
        embed: cells.Embedding,
        reach: float | None = None,
    ) -> DataFrame:
        """Route rows through every index level. For large inputs, only rows in split cells are reshuffled."""
        blocks_df = self._enter(df, embed, reach)
        finished_dfs = []
        is_large_input = size > self.layout.group_rows
        for split_cells_df, level_df in self._levels:
            if is_large_input:
                blocks_df = materialize(blocks_df)
                finished_dfs.append(blocks_df.join(split_cells_df, "cell", "anti"))
                blocks_df = blocks_df.join(split_cells_df, "cell", "semi")
            blocks_df = self._meet(
                blocks_df,
                size,
                level_df,
                partial(cells.route, embed=embed, reach=reach),
                cells.BLOCK_SCHEMA,
            )
        return (
            union_all([*finished_dfs, materialize(blocks_df)])
            if is_large_input
            else blocks_df
        )

    def _meet(
        self,
        blocks_df: DataFrame,
        size: int,
        index_df: DataFrame,
        func: Callable[[int, np.ndarray, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``blocks_df`` with ``index_df`` by cell and apply ``func``, salting skewed cells to bound group size.

        If ``size`` exceeds ``group_rows``, ``blocks_df`` is scanned twice and must be materialized.
        """
        group_keys = ["cell"]
        if size > self.layout.group_rows:
            group_keys.append("salt")
            salt_counts_df = _cell_sizes(blocks_df).selectExpr(
                "cell", f"ceil(points / {self.layout.group_rows}) AS salts"
            )
            skewed_cells_df = broadcast_if_small(
                materialize(salt_counts_df.filter("salts > 1"))
            )
            salt = expr("pmod(xxhash64(data), coalesce(salts, 1))")
            exploded_salts = expr("explode(sequence(0L, coalesce(salts, 1) - 1))")
            blocks_df = blocks_df.join(skewed_cells_df, "cell", "left").withColumn(
                "salt", salt
            )
            index_df = index_df.join(skewed_cells_df, "cell", "left").withColumn(
                "salt", exploded_salts
            )

        def process_group(
            key: tuple, blocks_table: pa.Table, index_table: pa.Table
        ) -> pa.Table:
            if not blocks_table.num_rows:
                return pa.table({})
            return func(
                key[0].as_py(),
                np.concatenate(list(deserialize_column(blocks_table["data"]))),
                index_table,
            )

        return (
            blocks_df.groupBy(*group_keys)
            .cogroup(index_df.groupBy(*group_keys))
            .applyInArrow(process_group, schema)
        )

    def _divide_large_cells(
        self, blocks_df: DataFrame, sizes_df: DataFrame
    ) -> DataFrame:
        """Add index levels until no cell is oversized, and return the blocks of all final cells."""
        layout = self.layout
        split_cell = self._divide
        finished_dfs = []

        def fit_split(key: tuple, samples: pa.Table) -> pa.Table:
            return split_cell(
                key[0].as_py(),
                np.concatenate(list(deserialize_column(samples["data"]))),
            )

        while True:
            oversized_df = materialize(
                sizes_df.filter(f"points > {layout.max_cell_points}").select(
                    "cell", "points"
                )
            )
            (max_cell_size,) = oversized_df.selectExpr("max(points)").first()
            if max_cell_size is None:
                return union_all([*finished_dfs, blocks_df])
            oversized_df = broadcast_if_small(oversized_df)
            finished_dfs.append(blocks_df.join(oversized_df, "cell", "anti"))
            to_split_df = blocks_df.join(oversized_df, "cell")
            with_rate_df = to_split_df.selectExpr(
                "cell", "data", f"{layout.sampling_rate('points')} AS rate"
            )
            samples_df = with_rate_df.mapInArrow(
                _sample_blocks, "cell bigint, data binary"
            )
            level_df = materialize(
                samples_df.groupBy("cell").applyInArrow(
                    fit_split, cells.CELL_SPLIT_SCHEMA
                )
            )
            route = partial(cells.route, embed=self.embed, reach=None)
            blocks_df = materialize(
                self._meet(
                    to_split_df.drop("points"),
                    max_cell_size,
                    level_df,
                    route,
                    cells.BLOCK_SCHEMA,
                )
            )
            sizes_df = materialize(_cell_sizes(blocks_df))
            extents_df = sizes_df.selectExpr("cell AS child", "extent")
            self._levels.append(
                (
                    oversized_df,
                    materialize(level_df.drop("extent").join(extents_df, "child")),
                )
            )


def explode_neighbors(neighbors_df: DataFrame) -> DataFrame:
    """Explode the arrays from ``NeighborIndex.nearest`` into one row per query and neighbor."""
    exploded_df = neighbors_df.selectExpr(
        "*", "posexplode(neighbor_ids) AS (place, neighbor_id)"
    )
    column_exprs = {
        "distance": "distances[place]",
        "payload": "payloads[place]",
        "rank": "place + 1",
    }
    return exploded_df.select(
        "query_id", "neighbor_id", *to_aliased_columns(column_exprs)
    )


def _cell_sizes(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.groupBy("cell").agg(
        *to_aliased_columns({"points": "sum(size)", "extent": "max(extent)"})
    )


def _sample_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sampled_blocks = [
            block[block["draw"] < rate]
            for block, rate in zip(
                deserialize_column(batch["data"]), batch["rate"].to_pylist()
            )
        ]
        sampled_batch = pa.record_batch(
            {
                "cell": batch["cell"],
                "data": [serialize(block) for block in sampled_blocks],
            }
        )
        yield sampled_batch.filter([len(block) > 0 for block in sampled_blocks])
