"""The working memory of the code that runs inside tasks."""

import tracemalloc

import numpy as np
import pyarrow as pa

from arrears.functions.arrow import batches_to_matrix, to_matrix, to_vectors
from arrears.functions.geometry import nearest_in_tile
from arrears.models.blocks import Binning, Block
from arrears.models.grove import ForestSettings, TreeGroup, count_labels
from arrears.operators import information, neighbors


def measure_peak_memory_mb(action, *arguments):
    tracemalloc.start()
    try:
        return action(*arguments), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_queries_that_reach_every_leaf_need_no_list_of_their_visits():
    queries, points = np.random.default_rng(0).normal(size=(2, 26_000, 16))
    (query, _, _), peak = measure_peak_memory_mb(
        nearest_in_tile, queries, np.full(len(queries), np.inf), points, 2, 1.0
    )
    assert len(query) == 2 * len(queries) and peak < 50


def test_the_visitors_of_a_tile_are_taken_a_few_batches_at_a_time():
    batches = iter([pa.record_batch({"id": np.arange(4_000)})] * 100)
    assert (
        len(next(neighbors._coalesce_batches(batches))) == 12_000
        and len(list(batches)) == 97
    )


def test_visitors_that_begin_within_a_batch_do_not_double_a_search():
    turns = (np.arange(40_000) >= 100).astype(int)
    batches = (pa.record_batch({"arrival": part}) for part in np.split(turns, 4))
    visitors = (
        rows
        for _, are_visitors, rows in neighbors._iter_group_runs(batches)
        if are_visitors
    )
    sizes = [len(asking) for asking in neighbors._coalesce_batches(visitors)]
    assert sum(sizes) == 39_900 and max(sizes) <= 12_000


def build_streamed_tile(points, reach):
    """A tile of points that arrive last id first, and the most bytes of earlier batches that it held at a time."""
    before, held = pa.total_allocated_bytes(), []

    def batches():
        for ids in np.array_split(np.arange(len(points))[::-1], 40):
            batch = pa.record_batch(
                {
                    "id": ids,
                    "vector": to_vectors(points[ids]),
                    "subsets": [[0]] * len(ids),
                }
            )
            held.append(pa.total_allocated_bytes() - before)
            yield pa.ipc.read_record_batch(batch.serialize(), batch.schema)

    return neighbors._TileIndex(batches(), ["id"], 5, reach), max(held)


def test_a_tile_lets_go_of_each_batch_that_it_has_copied():
    points = np.random.default_rng(0).normal(size=(20_000, 42))
    tile, held = build_streamed_tile(points, neighbors.EXACT)
    _, point, _ = tile.leaves.nearest(
        points[:50], np.full(50, np.inf), tile.is_in(0), 0.0
    )
    assert (
        tile.details["id"].take(point[::5]).to_pylist() == list(range(50))
        and held < points.nbytes / 4
    )


def test_a_stacked_matrix_outgrows_its_first_room(monkeypatch):
    monkeypatch.setattr("arrears.functions.arrow._FIRST_ROOM_BYTES", 100)
    matrix = np.arange(300.0).reshape(100, 3)
    assert (
        batches_to_matrix(map(to_vectors, np.split(matrix, [0, 3, 4, 50]))).tolist()
        == matrix.tolist()
    )


def test_the_vectors_of_gathered_visitors_are_read_without_a_copy():
    points = np.arange(30.0).reshape(10, 3)
    [asking] = neighbors._coalesce_batches(
        iter([pa.record_batch({"vector": to_vectors(points)})[2:]])
    )
    matrix = to_matrix(asking["vector"])
    assert np.shares_memory(matrix, points) and matrix.tolist() == points[2:].tolist()


def test_splits_of_a_wide_level_are_chosen_in_little_memory():
    bins = np.random.default_rng(0).integers(0, 64, (42, 20_000), dtype=np.uint8)
    block = Block(
        bins,
        (bins.sum(axis=0) > 42 * 31.5).astype(np.uint8),
        np.arange(20_000, dtype=np.uint64),
    )
    binning = Binning(
        tuple(map(str, range(42))),
        np.tile([*range(63), np.inf], (42, 1)),
        20_000,
        10_000,
    )
    grove = TreeGroup(ForestSettings(max_depth=9), binning, [0], False)
    while len(grove.waiting):
        frontier = grove.frontier()
        splits, peak = measure_peak_memory_mb(
            frontier.best_splits, dict(count_labels({0: frontier}, [block]))[0]
        )
        grove.settle(splits)
    assert len(splits) > 200 and peak < 10


def test_batches_wait_for_joint_counting_as_one_byte_per_value():
    batches = [
        information._encode_columns(
            np.array([[5.0, value], [7.0, 0.5]]), {1: np.array([1.0])}
        )
        for value in (0.0, 9.0)
    ]
    assert {codes.itemsize for batch in batches for _, codes in batch} == {1}
    levels, codes = information._merge_encodings([batch[1] for batch in batches])
    assert levels[codes].tolist() == [0, 0, 1, 0] and codes.itemsize == 1
