"""Tests for the k-NN join and SMOTE against brute-force reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrears.functions.arrow import to_vectors
from arrears.functions.geometry import KDTreePartitioner, nearest_in_tile
from arrears.operators import oversampling
from arrears.operators.neighbors import nearest_neighbors
from arrears.operators.tiling import assign_tile, build_tiles
from arrears.plans import neighbors
from arrears.schema import FEATURE_TYPES, FEATURES
from arrears.session import share
from arrears.sources.splits import get_test_rows, get_train_rows
from arrears.sources.tables import read_table
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    get_executed_plan,
    to_sorted_pandas,
    matrix_of,
    collect_sorted_rows,
)

POINT_GENERATORS = {
    "heavy tails": lambda rng, n: rng.lognormal(5, 2.5, (n, 6)).round(),
    "a lattice full of ties": lambda rng, n: rng.integers(0, 6, (n, 4)).astype(float),
    "a third are copies": lambda rng, n: rng.normal(size=(n, 3))
    * (np.arange(n) % 3 > 0)[:, None],
    "tiny gaps far from zero": lambda rng, n: 1e9 * rng.integers(0, 2, (n, 1))
    + rng.integers(0, 9, (n, 5)) / 8,
    "many dimensions": lambda rng, n: rng.normal(size=(n, 30)),
}


def create_points_df(spark, points):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "vector": to_vectors(points)})
    )


def brute_force_knn(queries, pool, k):
    distances = pairwise_distances(queries, pool)
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def assert_matches_brute_force(actual, queries, pool, k):
    expected_indices, expected_distances = brute_force_knn(queries, pool, k)
    actual = to_sorted_pandas(actual, "id", "rank_no")
    assert actual["neighbor_id"].tolist() == expected_indices.ravel().tolist()
    assert actual["distance"].tolist() == expected_distances.ravel().tolist()


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(list(POINT_GENERATORS)),
    st.integers(1, 3000),
    st.integers(1, 40),
    st.integers(0, 99),
)
def test_tile_search_matches_brute_force(shape, pool_size, k, seed):
    rng = np.random.default_rng(seed)
    queries = POINT_GENERATORS[shape](rng, 60)
    pool = POINT_GENERATORS[shape](rng, pool_size)
    _, indices, distances = nearest_in_tile(
        queries, np.full(60, np.inf), pool, k, reach=1.0
    )
    expected_indices, expected_distances = brute_force_knn(queries, pool, k)
    assert (indices.tolist(), distances.tolist()) == (
        expected_indices.ravel().tolist(),
        expected_distances.ravel().tolist(),
    )


def test_kd_tree_cells_are_balanced_and_radius_search_prunes_most():
    points = np.random.default_rng(0).lognormal(size=(6400, 3))
    partitioner = KDTreePartitioner.fit(points, depth=6)
    assert set(np.bincount(partitioner.locate(points))) == {100}
    query_indices, _ = partitioner.within(
        points[:500], brute_force_knn(points[:500], points, 6)[1][:, -1]
    )
    assert len(query_indices) / 500 < 4


@pytest.mark.parametrize("shape", POINT_GENERATORS)
def test_knn_join_is_exact_across_many_small_tiles(spark, shape):
    rng = np.random.default_rng(1)
    queries = POINT_GENERATORS[shape](rng, 400)
    pool = POINT_GENERATORS[shape](rng, 1500)
    neighbors_df = nearest_neighbors(
        create_points_df(spark, queries), create_points_df(spark, pool), 7, tile_rows=60
    )
    assert_matches_brute_force(neighbors_df, queries, pool, 7)
    assert "NestedLoop" not in get_executed_plan(
        neighbors_df
    ) and "Cartesian" not in get_executed_plan(neighbors_df)


def test_distributed_cell_splitting_produces_balanced_tiles(spark, monkeypatch):
    monkeypatch.setattr("arrears.operators.tiling._FIRST_DEPTH", 2)
    points = POINT_GENERATORS["heavy tails"](np.random.default_rng(4), 32_000)
    pool_df = create_points_df(spark, points).selectExpr(
        "0 AS set_no", "id AS neighbor_id", "vector"
    )
    tile_col = assign_tile(share(spark, build_tiles(pool_df, tile_rows=1000)))
    tile_sizes = [row[1] for row in pool_df.groupBy(tile_col).count().collect()]
    assert len(tile_sizes) == 32 and max(tile_sizes) < 2000


@pytest.mark.parametrize(("limit", "value"), [("_MAX_CELLS", 4), ("_FIRST_DEPTH", 2)])
def test_knn_join_is_exact_with_large_pool_tiling(spark, monkeypatch, limit, value):
    monkeypatch.setattr(f"arrears.operators.tiling.{limit}", value)
    rng = np.random.default_rng(2)
    queries = POINT_GENERATORS["a third are copies"](rng, 100)
    pool = POINT_GENERATORS["a third are copies"](rng, 300)
    neighbors_df = nearest_neighbors(
        create_points_df(spark, queries),
        create_points_df(spark, pool),
        12,
        tile_rows=10,
    )
    assert_matches_brute_force(neighbors_df, queries, pool, 12)


def test_approximate_knn_is_independent_of_partitioning_and_parallelism(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    queries_df, pool_df = (
        create_points_df(spark, rng.normal(size=(n_rows, 8))) for n_rows in (200, 9_000)
    )
    expected = (
        nearest_neighbors(queries_df, pool_df, 5, reach=0.2)
        .select("id", "rank_no", "neighbor_id")
        .collect()
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    actual_df = nearest_neighbors(
        queries_df.repartition(3), pool_df.repartition(5), 5, reach=0.2
    )
    assert sorted(actual_df.select("id", "rank_no", "neighbor_id").collect()) == sorted(
        expected
    )


def test_distance_ties_within_tolerance_are_broken_by_smaller_id(spark):
    lattice = np.random.default_rng(6).integers(0, 9, (700, 3)).astype(float)
    queries_df, pool_df = (
        create_points_df(spark, (points - 3.7) / 1.3)
        for points in (lattice[:100], lattice[100:])
    )
    actual_df = nearest_neighbors(
        queries_df, pool_df, 4, tile_rows=80, tolerance=1e-12
    ).select("id", "rank_no", "neighbor_id")
    expected_df = nearest_neighbors(
        create_points_df(spark, lattice[:100]),
        create_points_df(spark, lattice[100:]),
        4,
    )
    assert sorted(actual_df.collect()) == sorted(
        expected_df.select(*actual_df.columns).collect()
    )


def test_knn_join_handles_extreme_outliers(spark):
    pool = np.random.default_rng(3).normal(size=(300, 2))
    queries = np.array([[1e12, 0.0], [-1e30, 1.0], [1e308, -1e308]])
    assert_matches_brute_force(
        nearest_neighbors(
            create_points_df(spark, queries),
            create_points_df(spark, pool),
            3,
            tile_rows=50,
        ),
        queries,
        pool,
        3,
    )


def test_knn_join_handles_pool_smaller_than_k_and_empty_inputs(spark):
    points = np.array([[0.0], [3.0]])
    df = create_points_df(spark, points)
    assert_matches_brute_force(nearest_neighbors(df, df, 5), points, points, 5)
    assert nearest_neighbors(df, df.where("false"), 5).count() == 0
    assert nearest_neighbors(df.where("false"), df, 5).count() == 0


def test_approximate_knn_has_high_recall(spark, medium_dir):
    splits_df = read_table(spark, medium_dir, "feature_splits")
    train_pdf = to_sorted_pandas(get_train_rows(splits_df), "id")
    test_pdf = to_sorted_pandas(get_test_rows(splits_df), "id")
    distances = pairwise_distances(matrix_of(test_pdf), matrix_of(train_pdf))
    neighbors_pdf = to_sorted_pandas(
        neighbors.approx_nearest_neighbors(spark, medium_dir), "id", "rank_no"
    )
    assert neighbors_pdf["id"].tolist() == test_pdf["id"].repeat(5).tolist()
    assert not neighbors_pdf.duplicated(["id", "neighbor_id"]).any()
    true_distances = np.take_along_axis(
        distances,
        np.searchsorted(train_pdf["id"], neighbors_pdf["neighbor_id"]).reshape(-1, 5),
        axis=1,
    )
    assert (
        neighbors_pdf["distance"].tolist()
        == true_distances.ravel().tolist()
        == np.sort(true_distances).ravel().tolist()
    )
    assert (true_distances <= np.sort(distances)[:, [4]]).mean() >= 0.95


@pytest.mark.parametrize(
    ("query", "tables", "true_share"),
    [
        (neighbors.smote_oversample, "awkward_dir", 1.0),
        (neighbors.approx_smote_oversample, "medium_dir", 0.95),
    ],
)
def test_smote_interpolates_between_minority_neighbors(
    spark, request, query, tables, true_share
):
    data_dir = request.getfixturevalue(tables)
    train_pdf = to_sorted_pandas(
        get_train_rows(read_table(spark, data_dir, "feature_splits")), "id"
    )
    minority_pdf = train_pdf[train_pdf["label"] == 1].set_index("id")
    synthetic_pdf = to_sorted_pandas(query(spark, data_dir), "synthetic_no")
    assert synthetic_pdf["synthetic_no"].tolist() == list(
        range(1, len(train_pdf) - 2 * len(minority_pdf) + 1)
    )
    assert (
        set(synthetic_pdf["label"]) == {1}
        and synthetic_pdf["gap"].between(0, 1, inclusive="left").all()
    )
    assert synthetic_pdf["gap"].mean() == pytest.approx(0.5, abs=0.08)
    assert synthetic_pdf["base_id"].nunique() > 0.8 * len(minority_pdf)

    distances = pairwise_distances(
        matrix_of(minority_pdf), matrix_of(minority_pdf)
    ) + np.diag(np.full(len(minority_pdf), np.inf))
    ranks = np.argsort(np.argsort(distances, kind="stable"))
    neighbor_ranks = ranks[
        tuple(
            minority_pdf.index.get_indexer(synthetic_pdf[id_col])
            for id_col in ("base_id", "neighbor_id")
        )
    ]
    assert (neighbor_ranks < 5).mean() >= true_share and np.bincount(neighbor_ranks)[
        :5
    ].min() > len(neighbor_ranks) / 10

    base, neighbor = (
        matrix_of(minority_pdf.loc[synthetic_pdf[id_col]])
        for id_col in ("base_id", "neighbor_id")
    )
    interpolated = base + synthetic_pdf[["gap"]].to_numpy() * (neighbor - base)
    for values, (name, data_type) in zip(interpolated.T, FEATURE_TYPES.items()):
        expected = {"double": values, "int": np.trunc(values), "boolean": values != 0}[
            data_type
        ]
        assert synthetic_pdf[name].tolist() == expected.tolist()


def test_oversampling_balances_train_deterministically_and_preserves_original_rows(
    splits,
):
    balanced_df = oversampling.oversample(splits, FEATURES).cache()
    label_counts = dict(get_train_rows(balanced_df).groupBy("label").count().collect())
    assert label_counts[0] == label_counts[1]
    assert_same_rows(balanced_df.join(splits, "id", "left_semi"), splits, atol=0)
    assert collect_sorted_rows(
        oversampling.oversample(splits.repartition(5), FEATURES)
    ) == collect_sorted_rows(balanced_df)


def test_label_0_is_oversampled_when_it_is_the_minority_class(spark):
    train_df = spark.range(26).selectExpr(
        "string(id) AS id", "int(id >= 6) AS label", "double(id) AS x"
    )
    synthetic_df = oversampling.synthetic_rows(train_df, ["x"])
    assert tuple(
        synthetic_df.agg(F.count("*"), F.max("label"), F.max("x") <= 5).first()
    ) == (14, 0, True)


def test_smote_raises_on_too_few_minority_rows_unless_already_balanced(spark):
    train_df = spark.range(20).selectExpr(
        "id", "int(id < 5) AS label", "double(id) AS x"
    )
    with pytest.raises(ValueError, match="at least 6 rows"):
        oversampling.synthetic_rows(train_df, ["x"])
    assert oversampling.synthetic_rows(train_df.where("id < 10"), ["x"]).count() == 0
