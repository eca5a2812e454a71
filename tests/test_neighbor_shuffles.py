"""Tests for the data shuffled by the k-NN join."""

import numpy as np

from arrears.operators import neighbors
from arrears.operators.neighbors import nearest_neighbors
from tests.support import collect_sorted_rows
from tests.test_neighbors import create_points_df, assert_matches_brute_force


def test_knn_join_preserves_duplicate_and_null_ids_and_labels(spark):
    rows = [(None, 1, [0.0]), (7, None, [1.0]), (7, None, [1.0]), (2**40, 0, [300.0])]
    pool_df = spark.createDataFrame(rows, "id bigint, label int, vector array<double>")
    neighbors_df = nearest_neighbors(
        pool_df.filter("id IS NULL"), pool_df, 4, tile_rows=2
    )
    actual = collect_sorted_rows(
        neighbors_df.select("rank_no", "id", "neighbor_id", "neighbor_label")
    )
    assert actual == [
        (1, None, None, 1),
        (2, None, 7, None),
        (3, None, 7, None),
        (4, None, 2**40, 0),
    ]


def test_single_tile_queries_skip_merge_shuffle(spark, monkeypatch):
    merged_query_counts = []
    original_merged = neighbors._KnnJoin.merged

    def spy_merged(knn_join, candidates_df, *args, **kwargs):
        merged_query_counts.append(candidates_df.select("query_no").distinct().count())
        return original_merged(knn_join, candidates_df, *args, **kwargs)

    monkeypatch.setattr(neighbors._KnnJoin, "merged", spy_merged)
    monkeypatch.setattr(neighbors, "_QUERIES_PER_MERGE", 16)
    queries, pool = np.random.default_rng(1).normal(size=(2, 2_000, 2))
    neighbors_df = nearest_neighbors(
        create_points_df(spark, queries),
        create_points_df(spark, pool),
        3,
        tile_rows=500,
    )
    assert_matches_brute_force(neighbors_df, queries, pool, 3)
    assert 0 < merged_query_counts[0] < len(queries) / 4


def test_single_tile_queries_handle_duplicate_ids_null_ids_and_no_matches(spark):
    pool_df = spark.range(400).selectExpr(
        "id", "array(double(id)) AS vector", "array(0) AS subsets"
    )
    rows = [
        (None, [0.1], [0]),
        (5, [399.0], [0]),
        (5, [399.0], [0]),
        (6, [0.0], []),
        (7, [0.0], [1]),
    ]
    queries_df = spark.createDataFrame(
        rows, "id bigint, vector array<double>, subsets array<int>"
    )
    neighbors_df = nearest_neighbors(queries_df, pool_df, 1, tile_rows=100)
    assert collect_sorted_rows(neighbors_df.select("id", "neighbor_id")) == [
        (5, 399),
        (5, 399),
        (None, 0),
    ]
    assert (
        nearest_neighbors(
            queries_df.filter("id = 6"), pool_df, 1, tile_rows=100
        ).count()
        == 0
    )
