"""Work shared by cross-validation training sets runs once and matches computing each fold separately."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from arrears.functions.arrow import to_matrix, to_vectors
from arrears.functions.geometry import LeafIndex
from arrears.models import ensemble, forest, grove
from arrears.models.blocks import FittingSets
from arrears.models.grove import ForestSettings, TreeGroup, Sapling, count_labels
from arrears.models.tree_search import FitSpec
from arrears.models.tuning import make_folds
from arrears.operators import neighbors, oversampling
from tests.support import get_executed_plan
from tests.test_shared_trees import BINNING, BINS, BLOCK, train_forests


def test_per_fold_forests_train_from_one_copy_of_each_row(spark, monkeypatch):
    stored_row_counts = []
    original_best_splits = forest._best_splits

    def spy_best_splits(blocks, *args):
        stored_row_counts.append(sum(len(block.labels) for block in blocks.collect()))
        return original_best_splits(blocks, *args)

    monkeypatch.setattr(forest, "_best_splits", spy_best_splits)
    monkeypatch.setattr("arrears.models.blocks.task_slots", lambda spark: 1)
    df = spark.range(600).selectExpr(
        "id",
        "int(sin(id) + cos(3 * id) > 0.8) AS label",
        "array(sin(id), tan(id)) AS vector",
    )
    folds = make_folds(df, {"a": "double", "b": "double"}, [5], smote=True)[5]
    train_sets = FittingSets.of_folds([folds, replace(folds, synthetic=None)], bins=32)
    fits = [
        FitSpec(set_no, ForestSettings(trees=3, max_depth=3)) for set_no in range(12)
    ]
    shared_forests = forest.grow_forests(fits, train_sets, "forest")
    assert set(stored_row_counts) == {2 * 600 + folds.synthetic.count()}
    separate_forests = forest.grow_forests(
        fits, FittingSets(train_sets.rows, train_sets.binnings), "forest"
    )
    assert [shared_forests[fit].outlines() for fit in fits] == [
        separate_forests[fit].outlines() for fit in fits
    ]
    sizes = (
        train_sets.rows.selectExpr("set_no", "1 AS one", "label")
        .groupBy("set_no")
        .sum("one", "label")
        .collect()
    )
    assert sorted(map(tuple, sizes)) == [
        (i, binning.rows, binning.defaults)
        for i, binning in enumerate(train_sets.binnings)
    ]


def test_node_shared_by_different_trees_is_counted_once(monkeypatch):
    groups = [TreeGroup(ForestSettings(), BINNING, [0], True) for _ in range(2)]
    for i, group in enumerate(groups):
        for cuts in ([3], [2, 2 + i]):
            splits = group.frontier().best_splits(
                dict(count_labels({0: group.frontier()}, [BLOCK]))[0]
            )
            splits["cut"] = cuts
            group.settle(splits)
    frontiers = {i: group.frontier() for i, group in enumerate(groups)}
    node_counts = []
    original_count = Sapling.count
    expected = [
        dict(count_labels({0: frontier}, [BLOCK]))[0].tolist()
        for frontier in frontiers.values()
    ]
    monkeypatch.setattr(
        Sapling,
        "count",
        lambda tree, *args: node_counts.append(len(tree.tried))
        or original_count(tree, *args),
    )
    assert [
        counts.tolist() for _, counts in count_labels(frontiers, [BLOCK])
    ] == expected and expected[0] != expected[1]
    assert node_counts == [4, 2]


def test_columnar_and_row_wise_traversal_reach_same_leaves(monkeypatch):
    def train_and_score():
        forests = train_forests(1, 400, 2_000)
        scores = ensemble.CandidateBatch([(model, 4) for model in forests]).scores(
            BINS.T.astype(float)
        )
        return [model.outlines() for model in forests], {
            i: values.tolist() for i, values in scores
        }

    columnar_result = train_and_score()
    for module in (grove, ensemble):
        monkeypatch.setattr(module, "SHALLOW", 0)
    assert train_and_score() == columnar_result


@pytest.mark.parametrize("radii", [[np.inf], [0.0, 1.0, 2.0, np.inf]])
@pytest.mark.parametrize("are_mixed", [True, False])
def test_tile_search_is_shared_across_query_subsets(monkeypatch, radii, are_mixed):
    query_counts = []
    original_nearest = LeafIndex.nearest
    rng = np.random.default_rng(0)

    def spy_nearest(index, queries, *args):
        query_counts.append(len(queries))
        return original_nearest(index, queries, *args)

    monkeypatch.setattr(LeafIndex, "nearest", spy_nearest)
    points = rng.integers(0, 10, (1_000, 3)).astype(float)
    folds = rng.integers(0, 5, 1_000) if are_mixed else points[:, 0] // 2
    subsets = [[i for i in range(6) if i != fold] for fold in folds]
    pool = pa.record_batch(
        {"id": np.arange(1_000), "vector": to_vectors(points), "subsets": subsets}
    )
    query_table = pa.table({"vector": pool["vector"], "subsets": [[*range(6)]] * 1_000})
    radius = rng.choice(radii, 6_000)
    knn_join = neighbors._KnnJoin(
        None,
        {},
        1,
        [],
        ["id"],
        k=6,
        reach=neighbors.EXACT,
        tolerance=0.0,
        tile_rows=1_000,
    )
    matches, _ = knn_join._search_tile(
        query_table, radius, neighbors._TileIndex([pool], ["id"], 6, neighbors.EXACT)
    )
    for point, subset_radii, subset_nos, ids in zip(
        points, radius.reshape(-1, 6), matches["subset_no"], matches["id"]
    ):
        distance = np.linalg.norm(points - point, axis=1)
        order = distance.argsort(kind="stable")
        expected = [
            (i, row)
            for i in range(6)
            for row in order[((folds != i) & (distance <= subset_radii[i]))[order]][:6]
        ]
        assert list(zip(subset_nos.as_py(), ids.as_py())) == expected
    assert sum(query_counts) < (1_100 if are_mixed else 2_200)


def test_narrow_vector_interpolation_avoids_python_udf_and_matches_numpy(
    spark, monkeypatch
):
    df = spark.range(500).selectExpr(
        "array(tan(id), id % 7 - 3, id % 2) AS vector",
        "array(sin(id), id % 5 - 2, int(id % 3 = 0)) AS neighbor",
        "id % 97 / 97 AS gap",
    )
    sql_df = df.select(oversampling._interpolate_vector(["double", "int", "boolean"]))
    assert "EvalPython" not in get_executed_plan(sql_df)
    monkeypatch.setattr(oversampling, "_MOST_FEATURES_IN_SQL", 0)
    numpy_df = df.select(oversampling._interpolate_vector(["double", "int", "boolean"]))
    np.testing.assert_array_equal(
        to_matrix(sql_df.toArrow()[0]), to_matrix(numpy_df.toArrow()[0])
    )
