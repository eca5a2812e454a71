"""Exact k-nearest-neighbour join that avoids a cross join.

1. Among pool rows with identical vectors, only the k with the smallest ids can be neighbours, so the rest are dropped.
2. The pool is partitioned into spatially compact tiles of bounded size.
3. Each query searches its own tile. The k-th distance found there is an upper bound on its search radius.
4. The query is then sent only to the other tiles whose bounding box is within that radius, and the candidates are
   merged. If there is no such tile, its candidates are final and are not shuffled.

Tiles with many queries are salted across several tasks, so neither side has a hot key. A task keeps one tile in memory
and streams the queries through it. The two-phase plan follows Lu et al., "Efficient processing of k nearest neighbor
joins using MapReduce" (VLDB 2012).
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from arrears.functions.arrow import batches_to_matrix, to_list_array, to_matrix
from arrears.functions.geometry import (
    KDTreePartitioner,
    LeafIndex,
    get_partitioner_class,
    ranks,
    rank_distances,
)
from arrears.functions.sql import map_lookup, quoted
from arrears.operators.ordering import over
from arrears.operators.tiling import assign_tile, build_tiles, find_nearby_tiles
from arrears.session import share, task_slots
from arrears.sources.workspace import (
    MAX_BROADCAST_BYTES,
    materialize,
    materialize_with_size,
)

EXACT = 1.0
# Searching this fraction of the radius gives about 98% recall and avoids many searches of other tiles.
APPROXIMATE = 0.5

TILE_ROWS = 100_000
_MAX_BROADCAST_TILES = 1_000_000
_TASKS_PER_SLOT = 2
_LANES_PER_TASK = 2
_MOST_VISITS_PER_TILE_ROW = 8
_VISITORS_AT_ONCE = 10_000
_ROWS_PER_ARRIVAL = 2_000
_QUERIES_PER_MERGE = 2_048
# Over-fetch factor: a search shared by several subsets retrieves this multiple of k rows.
_JOINT_SURPLUS = 2
# Bit widths in the packed ``arrival`` sort key: the tile, then the salt (lane), then the order in the group (turn).
# Pool rows have turn 0, so they sort before the queries.
_LANE_BITS, _TURN_BITS = 28, 8


def nearest_neighbors(
    queries_df: DataFrame,
    pool_df: DataFrame,
    k: int,
    reach: float = EXACT,
    tile_rows: int = TILE_ROWS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return each query's k nearest pool rows (all if fewer) by Euclidean distance, breaking ties by smaller id.

    Both inputs need a ``vector`` of finite numbers, and the pool needs an ``id``. If they have a ``set_no``
    column, each set is searched independently. The result has one row per query and neighbour: the query's
    other columns, a unique ``query_no``, a 1-based ``rank_no``, ``distance``, and the pool row's other columns
    prefixed with ``neighbor_``.

    Overlapping subsets of one pool, such as cross-validation training sets, can be searched without duplicating rows.
    Give both inputs a ``subsets`` array of distinct integers: the subsets that a pool row belongs to, or that a query
    searches. Each query then gets k neighbours per ``subset_no``. Subsets share the same tiles, which works best when
    they are spatially interleaved.

    A ``reach`` below 1 makes the search approximate by pruning cells no closer than that fraction of the radius.
    The returned distances are still accurate, and at most 1 / reach times those of the exact neighbours.
    Distances within the relative ``tolerance`` of each other are treated as ties.
    """
    lists_df = neighbor_lists(queries_df, pool_df, k, reach, tile_rows, tolerance)
    columns = [quoted(name) for name in lists_df.columns if name != "found"]
    exploded_df = lists_df.selectExpr(
        *columns, "posexplode(found) AS (_place, _neighbor)"
    )
    return exploded_df.selectExpr(*columns, "_neighbor.*", "_place + 1 AS rank_no")


def neighbor_lists(
    queries_df: DataFrame,
    pool_df: DataFrame,
    k: int,
    reach: float = EXACT,
    tile_rows: int = TILE_ROWS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Like ``nearest_neighbors``, but return one row per query and subset, with the ranked neighbours in ``found``."""
    for name, default, output_col in (
        ("set_no", F.lit(0), "set_no"),
        ("subsets", F.array(F.lit(0)), "subset_no"),
    ):
        if name not in pool_df.columns:
            inputs = [df.withColumn(name, default) for df in (queries_df, pool_df)]
            return neighbor_lists(*inputs, k, reach, tile_rows, tolerance).drop(
                output_col
            )

    casts = {
        "vector": F.col("vector").cast("array<double>"),
        "subsets": F.col("subsets").cast("array<int>"),
    }
    queries_df, pool_df = queries_df.withColumns(casts), _limit_duplicate_vectors(
        pool_df.withColumns(casts), k
    )
    partitioners = build_tiles(pool_df, tile_rows, get_partitioner_class(reach))
    *tile_offsets, num_tiles = accumulate(
        (2**tree.depth for tree in partitioners.values()), initial=0
    )
    knn_join = _KnnJoin(
        cells=share(pool_df.sparkSession, partitioners),
        first_tiles=dict(zip(partitioners, tile_offsets)) or {0: 0},
        tiles=num_tiles,
        query_columns=[
            *(name for name in queries_df.columns if name not in casts),
            "query_no",
        ],
        neighbor_columns=[
            name for name in pool_df.columns if name.startswith("neighbor_")
        ],
        k=k,
        reach=reach,
        tolerance=tolerance,
        tile_rows=tile_rows,
    )
    tile_col = assign_tile(knn_join.cells)
    local_metrics = Observation()
    nearby_metrics = Observation()
    pool_df = pool_df.withColumn("tile", tile_col)
    queries_df = queries_df.filter(F.col("set_no").isin(list(partitioners)))
    queries_df = queries_df.withColumns(
        {"tile": tile_col, "query_no": F.monotonically_increasing_id()}
    )
    tiled_queries_df = materialize(
        queries_df.observe(local_metrics, F.expr("count(*) AS visits"))
    )
    local_df = knn_join.first_visit(
        tiled_queries_df, pool_df, local_metrics.get["visits"]
    )
    if knn_join.tiles == len(partitioners):
        return knn_join.merged(local_df, pool_df)
    local_df = materialize(
        local_df.observe(
            nearby_metrics, F.expr("coalesce(sum(size(tiles)), 0) AS visits")
        )
    )
    nearby_df = knn_join.later_visits(local_df, pool_df, nearby_metrics.get["visits"])
    pending_df = local_df.filter("size(tiles) > 0").select(
        *map(quoted, nearby_df.columns)
    )
    return knn_join.merged(
        nearby_df.unionByName(pending_df),
        pool_df,
        settled=local_df.filter("size(tiles) = 0"),
    )


class _TileIndex:
    """In-memory search index over one tile's pool rows, sorted in tie-breaking order."""

    def __init__(
        self,
        batches: Iterable[pa.RecordBatch],
        columns: list[str],
        k: int,
        reach: float,
    ):
        metadata_batches = []

        def extract_vectors(batch: pa.RecordBatch) -> pa.Array:
            # Copy the other columns: a batch's columns share one buffer, which any view would keep alive.
            metadata_batches.append(
                batch.select([*columns, "subsets"]).take(np.arange(len(batch)))
            )
            return batch["vector"]

        points = batches_to_matrix(map(extract_vectors, batches))
        metadata = pa.Table.from_batches(metadata_batches)
        order = (
            pc.sort_indices(metadata, [(name, "ascending") for name in columns])
            .to_numpy()
            .astype(np.intp)
        )
        self.details = metadata.select(columns).take(order)
        subsets = metadata["subsets"].take(order).combine_chunks()
        self._subset = subsets.flatten().to_numpy()
        self._member = subsets.value_parent_indices().to_numpy()
        for coordinate in points.T:
            coordinate[:] = coordinate.take(order)
        max_subset_size = np.unique_counts(self._subset).counts.max(initial=0)
        self.leaves = (
            LeafIndex(points, k, max_subset_size, reach) if len(metadata) else None
        )

    def is_in(self, subset_no: int) -> np.ndarray:
        is_member = np.zeros(len(self.details), bool)
        is_member[self._member[self._subset == subset_no]] = True
        return is_member


@dataclass(frozen=True)
class _KnnJoin:
    """The stages of a kNN join. Between stages, a query's candidates are stored as arrays in ``_find_columns``."""

    cells: Broadcast[Mapping[int, KDTreePartitioner]]
    first_tiles: Mapping[int, int]
    tiles: int
    query_columns: list[str]
    neighbor_columns: list[str]
    k: int
    reach: float
    tolerance: float
    tile_rows: int

    def first_visit(
        self, queries_df: DataFrame, pool_df: DataFrame, num_queries: int
    ) -> DataFrame:
        """Search each query's own tile and return its candidates, per-subset ``radius`` and ``tiles`` left to check."""
        passthrough_cols = [*self.query_columns, "vector", "subsets"]

        def search_local_tile(queries: pa.Table, tile: _TileIndex) -> pa.Table:
            subset_counts = pc.list_value_length(queries["subsets"]).to_numpy()
            candidates, radius = self._search_tile(
                queries, np.full(subset_counts.sum(), np.inf), tile
            )
            max_radius = np.zeros(len(queries))
            np.maximum.at(
                max_radius, np.arange(len(queries)).repeat(subset_counts), radius
            )
            partitioner = self.cells.value[queries["set_no"][0].as_py()]
            tile_id = queries["tile"][0].as_py()
            nearby_tiles = find_nearby_tiles(
                partitioner,
                to_matrix(queries["vector"]),
                self.reach * max_radius,
                tile_id,
            )
            routing = {
                "radius": to_list_array(radius, subset_counts),
                "tiles": nearby_tiles,
            }
            return pa.table(
                {
                    **{name: queries[name] for name in passthrough_cols},
                    **routing,
                    **candidates,
                }
            )

        columns = f"{_nullable_ddl(queries_df, passthrough_cols)}, radius array<double>, tiles array<bigint>"
        return self._meet(queries_df, pool_df, num_queries, search_local_tile, columns)

    def later_visits(
        self, first: DataFrame, pool_df: DataFrame, num_queries: int
    ) -> DataFrame:
        """Search the remaining tiles and return one row per query and tile with candidates within the radius."""

        def search_nearby_tile(queries: pa.Table, tile: _TileIndex) -> pa.Table:
            candidates, _ = self._search_tile(
                queries, pc.list_flatten(queries["radius"]).to_numpy(), tile
            )
            results = pa.table(
                {**{name: queries[name] for name in self.query_columns}, **candidates}
            )
            return results.filter(candidates["distance"].value_lengths().to_numpy() > 0)

        passthrough_cols = map(
            quoted, [*self.query_columns, "vector", "subsets", "radius"]
        )
        queries_df = first.selectExpr(*passthrough_cols, "explode(tiles) AS tile")
        return self._meet(
            queries_df,
            pool_df,
            num_queries,
            search_nearby_tile,
            _nullable_ddl(first, self.query_columns),
        )

    def merged(
        self,
        candidates_df: DataFrame,
        pool_df: DataFrame,
        settled: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the candidates from all searched tiles into the top k per query and subset.

        Queries in ``settled`` were fully resolved in their own tile, so they are processed without a shuffle.
        """

        def merge_top_k(results: pa.Table) -> pa.Table:
            candidates = pa.table(
                {name: pc.list_flatten(results[name]) for name in self._find_columns}
            )
            row_idx = np.arange(len(results)).repeat(
                pc.list_value_length(results["distance"]).to_numpy()
            )
            query_idx = np.unique_inverse(
                results["query_no"].to_numpy()
            ).inverse_indices
            subset = candidates["subset_no"].combine_chunks().dictionary_encode()
            group_ids = (
                query_idx[row_idx] * len(subset.dictionary) + subset.indices.to_numpy()
            )
            ranked = candidates.append_column(
                "tier",
                [
                    rank_distances(
                        group_ids, candidates["distance"].to_numpy(), self.tolerance
                    )
                ],
            )
            sort_keys = [
                (name, "ascending") for name in ("tier", *self.neighbor_columns)
            ]
            order = pc.sort_indices(
                ranked.combine_chunks(), sort_keys, null_placement="at_start"
            ).to_numpy()
            order = order[ranks(group_ids[order]) < self.k]
            starts = np.flatnonzero(ranks(group_ids[order]) == 0)
            neighbors = candidates.drop_columns("subset_no").take(order)
            entries = [column.combine_chunks() for column in neighbors.columns]
            entries = pa.StructArray.from_arrays(entries, neighbors.column_names)
            output = results.select(self.query_columns).take(row_idx[order[starts]])
            output = output.append_column(
                "subset_no", candidates["subset_no"].take(order[starts])
            )
            return output.append_column(
                "found", to_list_array(entries, np.diff(starts, append=len(order)))
            )

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERIES_PER_MERGE):
                    yield from merge_top_k(
                        pa.table(batch[start : start + _QUERIES_PER_MERGE])
                    ).to_batches()

        neighbors_type = f"array<struct<distance double, {_nullable_ddl(pool_df, self.neighbor_columns)}>>"
        schema = f"{_nullable_ddl(candidates_df, self.query_columns)}, subset_no int, found {neighbors_type}"
        columns = [quoted(name) for name in (*self.query_columns, *self._find_columns)]
        bucketed_df = candidates_df.selectExpr(
            *columns, f"query_no DIV {_QUERIES_PER_MERGE} AS bundle"
        )
        merged_df = bucketed_df.groupBy("bundle").applyInArrow(merge_top_k, schema)
        return (
            merged_df
            if settled is None
            else merged_df.union(
                settled.select(*columns).mapInArrow(merge_partition, schema)
            )
        )

    @property
    def _find_columns(self) -> list[str]:
        return ["subset_no", "distance", *self.neighbor_columns]

    def _meet(
        self,
        queries_df: DataFrame,
        pool_df: DataFrame,
        num_queries: int,
        search_fn: Callable,
        columns: str,
    ) -> DataFrame:
        """Co-partition each tile with its queries and apply ``search_fn``, replicating the tile once per salt."""

        def process_group(
            group: Iterator[tuple[int, bool, pa.RecordBatch]],
        ) -> Iterator[pa.RecordBatch]:
            tile = None
            for is_query, runs in groupby(group, key=lambda run: run[1]):
                run_batches = (run[2] for run in runs)
                if not is_query:
                    tile = _TileIndex(
                        run_batches, self.neighbor_columns, self.k, self.reach
                    )
                    continue
                for queries in _coalesce_batches(run_batches):
                    tile = tile or _TileIndex(
                        [queries.to_batches()[0][:0]],
                        self.neighbor_columns,
                        self.k,
                        self.reach,
                    )
                    yield from search_fn(queries, tile).to_batches()

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, group in groupby(_iter_group_runs(batches), key=lambda run: run[0]):
                yield from process_group(group)
                pa.default_memory_pool().release_unused()

        num_slots = task_slots(pool_df.sparkSession)
        max_rows_per_salt = _MOST_VISITS_PER_TILE_ROW * self.tile_rows
        rows_per_salt = min(
            max(
                num_queries // (_TASKS_PER_SLOT * num_slots),
                min(self.tile_rows, TILE_ROWS),
            ),
            max_rows_per_salt,
        )
        salt_counts_df = queries_df.groupBy("set_no", "tile").agg(
            F.expr(f"ceil(count(*) / {rows_per_salt}) AS lanes")
        )
        if self.tiles <= _MAX_BROADCAST_TILES:
            salt_counts_df = F.broadcast(salt_counts_df)
        # Searches cost far more than their data size suggests, so assign them to tasks round-robin rather than by size.
        max_groups = self.tiles + num_queries // rows_per_salt
        num_tasks = max(
            1,
            min(max_groups, _TASKS_PER_SLOT * num_slots),
            max_groups // _LANES_PER_TASK,
        )
        subset_order = f"1 + pmod(coalesce(get(subsets, 0), 0), {2**_TURN_BITS - 1})"
        salted_df = self._deal(
            queries_df,
            salt_counts_df,
            "pmod(xxhash64(query_no), lanes)",
            subset_order,
            num_tasks,
        )
        replicated_df = self._deal(
            pool_df, salt_counts_df, "explode(sequence(0L, lanes - 1))", "0", num_tasks
        )
        partitioned_df = (
            salted_df.unionByName(replicated_df, allowMissingColumns=True)
            .repartitionById(num_tasks, "task")
            .drop("task")
        )
        arrays_df = pool_df.select(
            *(F.array(quoted(name)).alias(name) for name in self.neighbor_columns)
        )
        schema = f"{columns}, subset_no array<int>, distance array<double>, {_nullable_ddl(arrays_df, arrays_df.columns)}"
        return partitioned_df.sortWithinPartitions("arrival").mapInArrow(
            process_partition, schema
        )

    def _deal(
        self,
        df: DataFrame,
        salt_counts_df: DataFrame,
        salt_expr: str,
        order_expr: str,
        num_tasks: int,
    ) -> DataFrame:
        """Salt one side of the join, adding each row's partition id (``task``) and sort key (``arrival``)."""
        tile_expr = f"({map_lookup('set_no', self.first_tiles)} + tile)"
        sort_key = f"shiftleft(shiftleft({tile_expr}, {_LANE_BITS}) + lane, {_TURN_BITS}) + {order_expr} AS arrival"
        # A prime stride spreads the salts of one tile across different tasks.
        task_expr = f"int(pmod({tile_expr} + 7919 * lane, {num_tasks})) AS task"
        salted_df = df.join(salt_counts_df, ["set_no", "tile"]).withColumn(
            "lane", F.expr(salt_expr)
        )
        return salted_df.selectExpr(*map(quoted, df.columns), sort_key, task_expr)

    def _search_tile(
        self, queries: pa.Table, radius: np.ndarray, tile: _TileIndex
    ) -> tuple[dict[str, pa.ListArray], np.ndarray]:
        """Return each query's candidates in the tile and its per-subset radius, tightened where k rows were found."""
        subsets = queries["subsets"].combine_chunks()
        vectors = to_matrix(queries["vector"])
        subset = subsets.flatten().to_numpy()
        query_idx = subsets.value_parent_indices().to_numpy()
        results = [(np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0))]
        is_pending = np.full(len(subset), tile.leaves is not None)
        if (
            tile.leaves
            and self.reach >= EXACT
            and not self.tolerance
            and len(subset) > _JOINT_SURPLUS * len(queries)
        ):
            for resolved_idx, candidates in self._search_jointly(
                vectors, subset, query_idx, radius, tile
            ):
                is_pending[resolved_idx] = False
                results.append(candidates)
        for subset_no in np.unique(subset[is_pending]):
            pending_idx = np.flatnonzero(is_pending & (subset == subset_no))
            search_args = tile.is_in(subset_no), self.tolerance
            query, point, distance = tile.leaves.nearest(
                vectors[query_idx[pending_idx]], radius[pending_idx], *search_args
            )
            results.append((pending_idx[query], point, distance))
        search_idx, point, distance = (
            np.concatenate(column) for column in zip(*results)
        )
        order = search_idx.argsort(kind="stable")
        search_idx = search_idx[order]
        distance = distance[order]
        metadata = tile.details.take(point[order])
        new_radius = radius.copy()
        is_kth = ranks(search_idx) == self.k - 1
        new_radius[search_idx[is_kth]] = distance[is_kth] * (1 + 2 * self.tolerance)
        counts = np.bincount(query_idx[search_idx], minlength=len(queries))
        candidates = (
            subset[search_idx],
            distance,
            *(column.combine_chunks() for column in metadata.columns),
        )
        return {
            name: to_list_array(values, counts)
            for name, values in zip(self._find_columns, candidates)
        }, new_radius

    def _search_jointly(
        self,
        vectors: np.ndarray,
        subset: np.ndarray,
        query_idx: np.ndarray,
        radius: np.ndarray,
        tile: _TileIndex,
    ) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
        """Over-fetch from the whole tile once, then yield per subset the searches this resolves and their candidates.

        Filtering a query's overall nearest rows by subset gives its nearest rows in that subset. The result is complete
        if the filtered list has k rows, or if the unfiltered list includes every row within the radius.
        """
        fetch_size = _JOINT_SURPLUS * self.k
        max_radius = np.zeros(len(vectors))
        np.maximum.at(max_radius, query_idx, radius)
        query, point, distance = tile.leaves.nearest(
            vectors, max_radius, np.ones(len(tile.details), bool), 0.0, fetch_size
        )
        points = np.zeros((len(vectors), fetch_size), int)
        distances = np.full((len(vectors), fetch_size), np.nan)
        positions = query, ranks(query)
        points[positions], distances[positions] = point, distance
        for subset_no in np.unique(subset):
            search_idx = np.flatnonzero(subset == subset_no)
            point = points[query_idx[search_idx]]
            distance = distances[query_idx[search_idx]]
            in_radius = distance <= radius[search_idx, None]
            is_match = in_radius & tile.is_in(subset_no)[point]
            rank_no = is_match.cumsum(axis=1)
            is_resolved = (rank_no[:, -1] >= self.k) | ~in_radius[:, -1]
            top_k = np.nonzero(is_match & (rank_no <= self.k) & is_resolved[:, None])
            yield search_idx[is_resolved], (
                search_idx[top_k[0]],
                point[top_k],
                distance[top_k],
            )


def _iter_group_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split sorted batches into short (group id, is_query, rows) runs, each from one salted tile and one join side."""
    for batch in filter(len, batches):
        group_ids, order_in_group = np.divmod(
            batch["arrival"].to_numpy(), 2**_TURN_BITS
        )
        boundaries = np.flatnonzero(np.diff(2 * group_ids + (order_in_group > 0))) + 1
        starts = sorted(
            {*range(0, len(batch), _ROWS_PER_ARRIVAL), *boundaries.tolist()}
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield group_ids[start], order_in_group[start] > 0, batch[start:stop]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small batches into tables just large enough to amortize the overhead of a search."""
    for batch in batches:
        buffer = [batch]
        while (
            sum(map(len, buffer)) < _VISITORS_AT_ONCE
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        yield pa.Table.from_batches(buffer).combine_chunks()


def _nullable_ddl(df: DataFrame, columns: list[str]) -> str:
    return df.select(*map(quoted, columns)).schema.toNullable().toDDL()


def _limit_duplicate_vectors(pool_df: DataFrame, k: int) -> DataFrame:
    """Materialize the pool and keep only the first k rows, by id, for each (set_no, subsets, vector).

    Spark applies the limit in each task before the shuffle. Duplicates are identified by 128 bits of hashes, which
    sort many times faster than arrays. The hashes are counted first, so that usually only vectors with more than k
    duplicates are shuffled.
    """
    key_cols = ["set_no", "subsets", "vector"]
    metadata_cols = [
        "id",
        *(name for name in pool_df.columns if name not in ("id", *key_cols)),
    ]
    hashes = {
        f"hash_{i}": F.expr(f"xxhash64({i}, size(subsets), {', '.join(key_cols)})")
        for i in (1, 2)
    }
    hashed_df = materialize(pool_df).withColumns(hashes)

    def keep_first_k(df: DataFrame) -> DataFrame:
        window = over(list(hashes), ", ".join(map(quoted, metadata_cols)))
        numbered_df = df.selectExpr("*", f"row_number() {window} AS copy_no")
        return materialize(numbered_df.filter(f"copy_no <= {k}").drop("copy_no"))

    hot_keys_df, size_bytes = materialize_with_size(
        hashed_df.groupBy("hash_1").count().filter(f"count > {k}").drop("count")
    )
    if size_bytes > MAX_BROADCAST_BYTES:
        hashed_df = keep_first_k(hashed_df)
    elif size_bytes:
        rare_df, hot_df = (
            hashed_df.join(F.broadcast(hot_keys_df), "hash_1", how)
            for how in ("left_anti", "left_semi")
        )
        hashed_df = rare_df.unionByName(keep_first_k(hot_df))
    return hashed_df.select(
        *key_cols,
        *(F.col(quoted(name)).alias(f"neighbor_{name}") for name in metadata_cols),
    )
