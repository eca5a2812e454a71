"""Tests for cluster-based spatial partitioning and the pruning it enables in exact nearest-neighbour search."""

import numpy as np

from arrears.functions import geometry
from arrears.functions.geometry import (
    KDTreePartitioner,
    ClusterPartitioner,
    nearest_in_tile,
)
from arrears.operators.neighbors import nearest_neighbors
from tests.test_neighbors import (
    create_points_df,
    assert_matches_brute_force,
    brute_force_knn,
)


def make_mixed_features(num_rows, seed):
    rng = np.random.default_rng(seed)
    return np.hstack(
        [rng.random((num_rows, 10)) < 0.25, rng.lognormal(0, 0.4, (num_rows, 2))]
    )


def test_binary_features_prune_most_comparisons_within_tile(monkeypatch):
    comparison_counts = []
    original_admit = geometry._NeighborCandidates._admit

    def spy_admit(self, rows, leaf, *distances):
        comparison_counts.append(len(rows) * len(leaf))
        original_admit(self, rows, leaf, *distances)

    monkeypatch.setattr(geometry._NeighborCandidates, "_admit", spy_admit)
    queries = make_mixed_features(200, 0)
    candidates = make_mixed_features(50_000, 1)
    _, neighbor_indices, _ = nearest_in_tile(
        queries, np.full(len(queries), np.inf), candidates, 20, reach=1.0
    )
    assert (
        neighbor_indices.tolist()
        == brute_force_knn(queries, candidates, 20)[0].ravel().tolist()
    )
    assert sum(comparison_counts) / len(queries) < 1_000


def test_bounding_boxes_halve_cross_cell_visits():
    points = make_mixed_features(20_000, 2)
    radius, clusters = brute_force_knn(points[:200], points, 10)[1][
        :, -1
    ], ClusterPartitioner.fit(points, 5)
    clusters = clusters.enclosed(clusters.extents(points, clusters.locate(points)))
    cluster_visits, kd_tree_visits = (
        len(partitioner.within(points[:200], radius)[0]) - 200
        for partitioner in (clusters, KDTreePartitioner.fit(points, 5))
    )
    assert (
        cluster_visits < kd_tree_visits / 2
        and np.bincount(clusters.locate(points)).max() < 1.5 * len(points) / 32
    )


def test_finds_neighbors_with_unsampled_fractional_values_in_binary_features(spark):
    queries = make_mixed_features(150, 3)
    candidates = make_mixed_features(20_000, 4)
    queries[:, :10] = np.random.default_rng(5).uniform(0.45, 0.55, (150, 10))
    candidates[:8, :10] = 1 - queries[:8, :10]
    assert_matches_brute_force(
        nearest_neighbors(
            create_points_df(spark, queries), create_points_df(spark, candidates), 3
        ),
        queries,
        candidates,
        3,
    )
