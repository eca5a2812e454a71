"""Nearest-neighbor searches over overlapping subsets of one pool, and how much data they shuffle."""

import numpy as np
import pyarrow as pa

from arrears.functions.arrow import to_vectors
from arrears.models import knn
from arrears.models.tuning import expand_grid, make_folds
from arrears.operators.neighbors import nearest_neighbors
from tests.support import pairwise_distances, to_sorted_pandas


def test_each_subset_is_searched_independently(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 7, (600, 3)) * (np.arange(600) % 4 > 0)[:, None].astype(
        float
    )
    membership = rng.random((600, 3)) < [0.9, 0.3, 0.005]
    subsets = [np.flatnonzero(mask).tolist() for mask in membership]
    pool = spark.createDataFrame(
        pa.table(
            {"id": np.arange(600), "vector": to_vectors(points), "subsets": subsets}
        )
    )
    queries = pool.selectExpr("id", "vector", "array(2, 0, 1, 9) AS subsets")
    actual = to_sorted_pandas(
        nearest_neighbors(queries, pool, 5, tile_rows=50), "subset_no", "id", "rank_no"
    )
    expected = [
        members[
            np.argsort(pairwise_distances(points, points[members]), kind="stable")[
                :, :5
            ]
        ].ravel()
        for members in map(np.flatnonzero, membership.T)
    ]
    assert actual["neighbor_id"].tolist() == np.concatenate(expected).tolist()


def test_ten_fold_search_uses_one_copy_of_each_row(spark, monkeypatch):
    pool_sizes = []

    def spy_nearest_neighbors(queries, pool, *args, **kwargs):
        pool_sizes.append(pool.count())
        return nearest_neighbors(queries, pool, *args, **kwargs)

    monkeypatch.setattr(knn, "nearest_neighbors", spy_nearest_neighbors)
    df = spark.range(200).selectExpr(
        "id", "int(id % 2) AS label", "array(id % 2 + sin(id) / 9) AS vector"
    )
    search = knn.search_neighbors(
        make_folds(df, {"x": "double"}, [10])[10], expand_grid({"k": [3]})
    )
    assert pool_sizes == [200] and (search.scores == 1).all()
