"""Cutting a table of vectors into tiles of bounded size that are compact in space."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.arrow import to_list_array, to_matrix
from arrears.functions.draws import uniform
from arrears.functions.geometry import (
    SPLIT_DTYPE,
    KDTreePartitioner,
    ClusterPartitioner,
    min_tree_depth,
    merge_bounding_boxes,
)
from arrears.functions.sql import map_lookup
from arrears.session import share

# A pool gets at least this many tiles, whatever the cluster, unless they would be tiny.
_MIN_TILES = 16
_MIN_TILE_ROWS = 1_000
_FIRST_DEPTH = 9
# The cells are broadcast, at 40 bytes each. Beyond this number they hold more rows, which each task cuts into leaves.
_MAX_CELLS = 2**22


def build_tiles(
    pool: DataFrame, tile_rows: int, kind: type[KDTreePartitioner] = KDTreePartitioner
) -> dict[int, KDTreePartitioner]:
    """The tiles of each set in a pool of (set_no, neighbor_id, vector). Samples shape them, but every row gets one.

    A small collected sample gives the first cells. A larger pool has each of these divided further by a task.
    """
    sizes = dict(pool.groupBy("set_no").count().collect())
    if not sizes:
        return {}
    few_cells = _MIN_TILES / len(sizes)
    most_cells = _MAX_CELLS / len(sizes)
    depths = {
        set_no: min_tree_depth(
            min(
                max(rows / tile_rows, min(few_cells, rows // _MIN_TILE_ROWS)),
                most_cells,
            )
        )
        for set_no, rows in sizes.items()
    }

    def sample_for(wanted: Mapping[int, int]) -> DataFrame:
        shares = {
            set_no: kind.sample_rows * (2**depth + 8) / sizes[set_no]
            for set_no, depth in wanted.items()
        }
        return pool.filter(
            f"{uniform(0, 'neighbor_id', 'vector')} < {map_lookup('set_no', shares)}"
        )

    first_depths = {
        set_no: min(depth, _FIRST_DEPTH) for set_no, depth in depths.items()
    }
    sample = sample_for(first_depths).toArrow().sort_by("neighbor_id")
    points = to_matrix(sample["vector"])
    set_nos = sample["set_no"].to_numpy()
    cells = {
        set_no: kind.fit(points[set_nos == set_no], depth)
        for set_no, depth in first_depths.items()
    }
    if kind is ClusterPartitioner and any(depths.values()):
        cells = _with_bounding_boxes(cells, pool)
    return (
        cells
        if depths == first_depths
        else _subdivide_cells(cells, depths, sample_for(depths))
    )


def _with_bounding_boxes(
    cells: Mapping[int, ClusterPartitioner], pool: DataFrame
) -> dict[int, ClusterPartitioner]:
    """The cells with the boxes around all of their rows, since a sample would miss the outermost."""
    shared = share(pool.sparkSession, cells)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extents = {}
        for batch in filter(len, batches):
            set_nos = batch["set_no"].to_numpy()
            vectors = to_matrix(batch["vector"])
            for set_no in np.unique(set_nos).tolist():
                own = shared.value[set_no]
                points = vectors[set_nos == set_no]
                further = own.extents(points, own.locate(points))
                extents[set_no] = merge_bounding_boxes(
                    further, extents.get(set_no, further)
                )
        for set_no, corners in extents.items():
            cell, axis = np.nonzero(~np.isnan(corners[:, 0]))
            ends = {"low": corners[cell, 0, axis], "high": corners[cell, 1, axis]}
            yield pa.record_batch(
                {
                    "set_no": np.full(len(cell), set_no),
                    "cell": cell,
                    "axis": axis,
                    **ends,
                }
            )

    schema = "set_no bigint, cell bigint, axis bigint, low double, high double"
    parts = (
        pool.select("set_no", "vector")
        .mapInArrow(measure, schema)
        .groupBy("set_no", "cell", "axis")
    )
    set_nos, cell, axis, *ends = (
        one.to_numpy()
        for one in parts.agg(F.min("low"), F.max("high")).toArrow().columns
    )
    enclosed = {}
    for set_no, own in cells.items():
        corners, rows = (
            np.full((2**own.depth, 2, own.rotation.shape[1]), np.nan),
            set_nos == set_no,
        )
        corners[cell[rows], :, axis[rows]] = np.column_stack(ends)[rows]
        enclosed[set_no] = own.enclosed(corners)
    return enclosed


def _subdivide_cells(
    cells: Mapping[int, KDTreePartitioner], depths: Mapping[int, int], sample: DataFrame
) -> dict[int, KDTreePartitioner]:
    def divide(rows: pa.Table) -> pa.Table:
        set_no = rows["set_no"][0].as_py()
        cell = rows["tile"][0].as_py()
        splits = cells[set_no].split_cell(
            cell, to_matrix(rows.sort_by("neighbor_id")["vector"]), depths[set_no]
        )
        return pa.table({"set_no": [set_no], "splits": [splits.tobytes()]})

    located = sample.withColumn("tile", assign_tile(share(sample.sparkSession, cells)))
    further = {set_no: bytearray() for set_no in cells}
    for row in (
        located.groupBy("set_no", "tile")
        .applyInArrow(divide, "set_no bigint, splits binary")
        .collect()
    ):
        further[row.set_no] += row.splits
    return {
        no: own.deepened(depths[no], np.frombuffer(further[no], SPLIT_DTYPE))
        for no, own in cells.items()
    }


def assign_tile(cells: Broadcast[Mapping[int, KDTreePartitioner]]) -> Column:
    """The tile that a row's ``vector`` belongs to in its set."""

    @F.arrow_udf("bigint")
    def locate(set_nos: pa.Array, vectors: pa.Array) -> pa.Array:
        set_nos = set_nos.to_numpy()
        points = to_matrix(vectors)
        tiles = np.zeros(len(points), dtype=np.int64)
        for set_no in np.unique(set_nos):
            tiles[set_nos == set_no] = cells.value[set_no].locate(
                points[set_nos == set_no]
            )
        return pa.array(tiles)

    # Known to be filled, the tile isn't computed a second time for a join's null check.
    return F.coalesce(locate("set_no", "vector"), F.lit(0))


def find_nearby_tiles(
    cells: KDTreePartitioner, points: np.ndarray, radius: np.ndarray, visited: int
) -> pa.ListArray:
    """For each point, the tiles within its radius except the one already visited."""
    rows, tiles = cells.within(points, radius) if cells.depth else np.zeros((2, 0), int)
    return to_list_array(
        tiles[tiles != visited],
        np.bincount(rows[tiles != visited], minlength=len(points)),
    )
