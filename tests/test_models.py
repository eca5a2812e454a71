"""Tests for classifier correctness, equivalence of batched and separate fits, and model persistence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pytest import approx

from arrears.jobs import training
from arrears.models.blocks import FittingSets
from arrears.models.booster import BoostingSettings
from arrears.models.boosting import fit_boosting, grow_boosted, tune_boosting
from arrears.models.forest import BINS, fit_forest, grow_forests, tune_forest
from arrears.models.grove import UNLIMITED_DEPTH, ForestSettings
from arrears.models.knn import search_neighbors
from arrears.models.scorer import Preparation, Scorer
from arrears.models.tree_search import FitSpec
from arrears.models.tuning import Search, expand_grid
from arrears.plans import features_sql
from arrears.plans import training as queries
from arrears.schema import FEATURES
from arrears.sources.files import write_json
from arrears.sources.splits import get_test_rows, get_train_rows
from arrears.sources.tables import read_table
from tests.support import (
    pairwise_distances,
    to_sorted_pandas,
    matrix_of,
    reference_bayes_scores,
    reference_pca,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
)

SMALL_BOOSTING_SETTINGS = BoostingSettings(trees=10, max_depth=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def vectors(splits):
    return Preparation().vectors(get_train_rows(splits))


@pytest.fixture(scope="module")
def folds(splits):
    return training.prepare_folds(get_train_rows(splits), 3, Preparation(), smote=True)


def collect_features_and_labels(df):
    pdf = to_sorted_pandas(df, "id", "label")
    return np.stack(pdf["vector"]), pdf["label"].to_numpy()


def predict_scores(model, matrix):
    return model.staged_scores(matrix, [len(model.roots)])[0]


def recall_on_first_fold(model, folds):
    matrix, labels = collect_features_and_labels(folds.held_out().where("set_no = 0"))
    return (predict_scores(model, matrix)[labels == 1] > 0.5).mean()


def test_grid_search_breaks_ties_by_candidate_order(spark):
    search = Search(
        expand_grid({"a": [1, 2], "b": ["x", "y"]}),
        "f1",
        np.array([[0.1], [0.3], [0.1 + 0.2], [0.2]]),
    )
    assert search.best == {"a": 1, "b": "y"}
    assert collect_sorted_rows(search.validation_curve(spark, "a")) == [
        (1, approx(0.2)),
        (2, approx(0.25)),
    ]


def test_smote_balances_each_training_set_without_leaking_held_out_fold(spark):
    # The features one-hot encode the fold, which exposes any synthetic row derived from the held-out fold.
    fold_indicators = [
        f"id DIV 100 = {fold_no} AS in_{fold_no}" for fold_no in range(3)
    ]
    train_df = spark.range(300).selectExpr(
        "id", "int(id % 5 = 0) AS label", *fold_indicators
    )
    folds = training.prepare_folds(
        train_df, 3, training.fit_preprocessor(train_df), smote=True
    )
    training_sets_df = folds.fitting(range(4)).selectExpr(
        "set_no", "label", "coalesce(get(vector, set_no), 0) AS leaked"
    )
    expected = [
        (set_no, label, 0, 240 if set_no == 3 else 160)
        for set_no in range(4)
        for label in (0, 1)
    ]
    assert (
        collect_sorted_rows(
            training_sets_df.groupBy("set_no", "label", "leaked").count()
        )
        == expected
    )


def test_knn_search_f1_matches_brute_force_for_every_k(folds):
    search = search_neighbors(folds, expand_grid({"k": [1, 4, 9]}))
    (train_matrix, train_labels), (matrix, labels) = collect_features_and_labels(
        folds.fitting([1])
    ), collect_features_and_labels(folds.held_out().where("set_no = 1"))
    neighbor_labels = train_labels[
        np.argsort(pairwise_distances(matrix, train_matrix), kind="stable")
    ]
    predictions = [neighbor_labels[:, :k].mean(axis=1) > 0.5 for k in (1, 4, 9)]
    assert search.scores[:, 1] == approx(
        [
            2 * (y_pred @ labels) / (y_pred.sum() + labels.sum())
            for y_pred in predictions
        ]
    )


@pytest.mark.parametrize(("kind", "counts"), [("tree", [1]), ("forest", [3, 30])])
def test_pruned_candidates_match_separately_trained_trees(folds, kind, counts):
    size_grid = {
        "max_depth": [2, 6],
        "min_leaf": [4],
        "min_split": [2, 60],
        "trees": counts,
    }
    grid = {"impurity": ["gini", "entropy"], **size_grid}
    [(best_model, search)] = tune_forest([folds], kind, expand_grid(grid))
    specs = [FitSpec(0, ForestSettings(**candidate)) for candidate in search.candidates]
    best_spec = FitSpec(folds.full_set, ForestSettings(**search.best))
    matrix = collect_features_and_labels(folds.held_out())[0]
    models = grow_forests(
        [*specs, best_spec], FittingSets.of_folds([folds], BINS[kind]), kind
    )
    assert search.scores[:, 0] == approx(
        [recall_on_first_fold(models[spec], folds) for spec in specs]
    )
    np.testing.assert_array_equal(
        predict_scores(best_model, matrix), predict_scores(models[best_spec], matrix)
    )
    for _, settings in specs:
        largest_model = models[
            0, replace(settings, trees=counts[-1], max_depth=6, min_split=2)
        ]
        pruned_scores = largest_model.pruned(
            settings.max_depth, settings.min_split
        ).staged_scores(matrix, [settings.trees])[0]
        np.testing.assert_array_equal(
            pruned_scores, predict_scores(models[0, settings], matrix)
        )
    rules_pdf = models[specs[-1]].rules(folds.rows.sparkSession, max_depth=9).toPandas()
    assert (
        rules_pdf["n"].min() >= 4
        and rules_pdf.dropna()["n"].min() >= 60
        and 2 < rules_pdf["depth"].max() <= 6
    )


def reference_tree_predictions(
    matrix, edges, depth, score_fn, leaf_value_fn, mask=True
):
    """Return each row's leaf value in a greedy tree built by trying every threshold on the unbinned rows."""
    mask = np.broadcast_to(mask, len(matrix))
    left_masks = [
        mask & (column <= edge)
        for column, column_edges in zip(matrix.T, edges)
        for edge in column_edges[np.isfinite(column_edges)]
    ]
    gains = np.array(
        [score_fn(left) + score_fn(mask & ~left) for left in left_masks]
        if depth
        else [-np.inf]
    ) - score_fn(mask)
    if gains.max() <= 1e-6:
        return mask * leaf_value_fn(mask)
    left = left_masks[np.argmax(gains >= gains.max() - 1e-9)]
    return sum(
        reference_tree_predictions(
            matrix, edges, depth - 1, score_fn, leaf_value_fn, child_mask
        )
        for child_mask in (left, mask & ~left)
    )


@pytest.fixture(scope="module")
def waves(spark):
    df = spark.range(900).selectExpr(
        "id", "array(sin(id), cos(3 * id), sin(id * id)) AS vector"
    )
    df = df.selectExpr(
        "*", "int(vector[0] * vector[1] + sin(7 * id * id) / 2 > 0.2) AS label"
    )
    return FittingSets.single(df, "abc", bins=32)


def test_gini_and_entropy_trees_match_greedy_reference(waves):
    matrix, labels = collect_features_and_labels(waves.rows)
    impurities = {
        "gini": lambda p: p * (1 - p),
        "entropy": lambda p: -sum(q * np.log(q or 1) for q in (p, 1 - p)),
    }
    depths = 3, UNLIMITED_DEPTH
    specs = [
        FitSpec(0, ForestSettings(max_depth=depth, impurity=name))
        for name in impurities
        for depth in depths
    ]
    for (_, settings), tree in grow_forests(specs, waves, "tree").items():

        def node_score(mask):
            return (
                -mask.sum() * impurities[settings.impurity](labels[mask].mean())
                if mask.any()
                else -np.inf
            )

        edges = waves.binnings[0].edges
        expected = reference_tree_predictions(
            matrix,
            edges,
            settings.max_depth,
            node_score,
            lambda mask: labels[mask].mean(),
        )
        np.testing.assert_allclose(predict_scores(tree, matrix), expected)


def test_forest_is_independent_of_partitioning_and_parallelism(waves, monkeypatch):
    spec = FitSpec(0, ForestSettings(trees=30, max_depth=2))
    matrix = collect_features_and_labels(waves.rows)[0]
    baseline_model = grow_forests([spec], waves, "forest")[spec]
    monkeypatch.setattr("arrears.models.blocks.task_slots", lambda spark: 3)
    monkeypatch.setattr("arrears.models.forest._FAN_IN", 2)
    monkeypatch.setattr("arrears.models.grove._NODES_PER_PASS", 30)
    repartitioned_sets = FittingSets.single(waves.rows.repartition(3), "abc", bins=32)
    multi_block_model = grow_forests(
        [spec], repartitioned_sets, "forest", block_rows=50
    )[spec]
    np.testing.assert_array_equal(
        predict_scores(multi_block_model, matrix),
        predict_scores(baseline_model, matrix),
    )


def test_boosting_matches_sequential_reference(waves):
    matrix, labels = collect_features_and_labels(waves.rows)
    specs = [
        FitSpec(
            0,
            replace(
                SMALL_BOOSTING_SETTINGS,
                max_depth=depth,
                row_share=1.0,
                feature_share=1.0,
            ),
        )
        for depth in (3, 6)
    ]
    for (_, settings), model in grow_boosted(specs, waves).items():
        margins = np.full(
            len(labels), np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
        )
        for _ in range(settings.trees):
            p = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - p, p * (1 - p)

            def newton_step(mask):
                return residuals @ mask / (hessians @ mask + 1)

            def node_score(mask):
                return (
                    newton_step(mask) * (residuals @ mask)
                    if hessians @ mask >= 1
                    else -np.inf
                )

            edges = waves.binnings[0].edges
            margins += settings.learning_rate * reference_tree_predictions(
                matrix, edges, settings.max_depth, node_score, newton_step
            )
        np.testing.assert_allclose(
            predict_scores(model, matrix), 1 / (1 + np.exp(-margins)), atol=1e-5
        )


def test_boosting_splits_on_rare_binary_feature(spark):
    flag_expr = "id % 20000 = 1"
    columns = (
        "id",
        f"int({flag_expr} OR id % 5 = 0) AS label",
        f"array(double({flag_expr})) AS vector",
    )
    df = spark.range(2_000_000).selectExpr(*columns)
    model = fit_boosting(df, ["flag"], BoostingSettings(trees=1, max_depth=1))
    assert np.diff(predict_scores(model, np.array([[0.0], [1.0]]))) > 0.05


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_tree_score_equals_leaf_default_rate(vectors, impurity):
    matrix, labels = collect_features_and_labels(vectors)
    scores = predict_scores(
        fit_forest(
            vectors, FEATURES, "tree", ForestSettings(max_depth=3, impurity=impurity)
        ),
        matrix,
    )
    assert len(set(scores)) > 2
    assert [labels[scores == score].mean() for score in set(scores)] == approx(
        list(set(scores))
    )


def test_tree_rule_statistics_match_training_rows(spark, medium_dir):
    train_pdf = get_train_rows(
        read_table(spark, medium_dir, "feature_splits")
    ).toPandas()
    rows_by_node = {"T": train_pdf}
    rules = queries.tree_rules(spark, medium_dir).collect()
    for rule in rules:
        node_pdf = rows_by_node[rule.node_path]
        assert (rule.n, rule.n_defaults) == (len(node_pdf), node_pdf["label"].sum())
        assert rule.impurity == approx(2 * node_pdf["label"].var(ddof=0))
        if rule.feature:
            left_mask = node_pdf[rule.feature] <= rule.threshold
            rows_by_node |= {
                rule.node_path + "L": node_pdf[left_mask],
                rule.node_path + "R": node_pdf[~left_mask],
            }

    def split_gains(feature):
        left = (
            train_pdf.groupby(feature)["label"].agg(["size", "sum"]).cumsum().iloc[:-1]
        )
        return (left["sum"] - left["size"] * train_pdf["label"].mean()) ** 2 / (
            left["size"] * (len(train_pdf) - left["size"])
        )

    root_gains = split_gains(rules[0].feature)
    assert root_gains[root_gains.index <= rules[0].threshold].iloc[-1] >= 0.9 * max(
        max(split_gains(name), default=0) for name in FEATURES
    )
    assert max(rule.depth for rule in rules) == 3


def test_tree_grid_search_flags_first_best_candidate_and_averages_recall_by_depth(
    spark, small_dir
):
    results_pdf = to_sorted_pandas(
        queries.tree_grid_search(spark, small_dir), "max_depth", "min_leaf", "min_split"
    )
    assert (
        len(results_pdf) == 48
        and results_pdf["mean_recall"].between(0, 1).all()
        and results_pdf["mean_recall"].nunique() > 3
    )
    assert results_pdf.index[results_pdf["is_best"]].tolist() == [
        results_pdf["mean_recall"].round(12).idxmax()
    ]
    np.testing.assert_allclose(
        results_pdf["depth_recall"],
        results_pdf.groupby("max_depth")["mean_recall"].transform("mean"),
    )


def test_boosted_leaf_values_are_newton_steps_on_residuals(vectors):
    settings = replace(SMALL_BOOSTING_SETTINGS, row_share=1.0)
    model, (matrix, labels) = fit_boosting(
        vectors, FEATURES, settings
    ), collect_features_and_labels(vectors)
    staged_scores = model.staged_scores(matrix, range(1, 11))
    for before, after in zip(staged_scores, staged_scores[1:]):
        margin_delta = np.log(after / (1 - after)) - np.log(before / (1 - before))
        for leaf_value in set(margin_delta.round(9)):
            leaf_mask = abs(margin_delta - leaf_value) < 1e-8
            newton_step = (labels - before)[leaf_mask].sum() / (
                (before * (1 - before))[leaf_mask].sum() + 1
            )
            assert leaf_value == approx(settings.learning_rate * newton_step, abs=1e-5)


def test_boosting_selects_best_split_and_respects_min_gain(spark):
    df = spark.range(400).selectExpr(
        "id", "int(id % 20 > 12) AS label", "array(double(id % 3), id % 20) AS vector"
    )
    stump_settings = BoostingSettings(
        trees=1, max_depth=1, row_share=1.0, feature_share=1.0
    )
    model = fit_boosting(df, ["a", "b"], stump_settings)
    root = model.to_table(spark).where("node_no = 0").first()
    p = 140.5 / 401
    node_scores = [
        (n * p - n_defaults) ** 2 / (n * p * (1 - p) + 1)
        for n, n_defaults in [(260, 0), (140, 140), (400, 140)]
    ]
    gain = node_scores[0] + node_scores[1] - node_scores[2]
    assert (root.feature, root.threshold, model.gain[model.roots[0]]) == (
        "b",
        12,
        approx(gain, rel=1e-4),
    )
    assert (
        fit_boosting(df, ["a", "b"], replace(stump_settings, min_gain=gain + 1))
        .to_table(spark)
        .count()
        == 1
    )


def test_boosting_is_independent_of_block_size_and_merge_fan_in(waves, monkeypatch):
    spec = FitSpec(0, replace(SMALL_BOOSTING_SETTINGS, max_depth=2))
    matrix = collect_features_and_labels(waves.rows)[0]
    baseline_model = grow_boosted([spec], waves)[spec]
    monkeypatch.setattr("arrears.models.boosting._FAN_IN", 2)
    monkeypatch.setattr("arrears.models.boosting._PASSES_PER_UPDATE", 1)
    multi_block_model = grow_boosted([spec], waves, block_rows=50)[spec]
    np.testing.assert_array_equal(
        predict_scores(multi_block_model, matrix),
        predict_scores(baseline_model, matrix),
    )


def test_batched_boosting_candidates_match_separate_fits(folds):
    candidates = expand_grid(
        {
            "max_depth": [1, 3],
            "trees": [2, 4],
            "learning_rate": [0.5],
            "min_gain": [0.0, 9.0],
        }
    )
    [(best_model, search)] = tune_boosting([folds], candidates, seed=3)
    training_sets = FittingSets.of_folds([folds], bins=32)
    matrix = collect_features_and_labels(folds.held_out())[0]

    def fit_separately(set_no, candidate):
        [model] = grow_boosted(
            [FitSpec(set_no, BoostingSettings(seed=3, **candidate))], training_sets
        ).values()
        return model

    assert search.scores[4:6, 0] == approx(
        [
            recall_on_first_fold(fit_separately(0, candidate), folds)
            for candidate in candidates[4:6]
        ]
    )
    np.testing.assert_array_equal(
        predict_scores(best_model, matrix),
        predict_scores(fit_separately(folds.full_set, search.best), matrix),
    )


def test_bayes_handles_extreme_values_and_single_class(spark):
    train_df = spark.range(20).selectExpr(
        "id", "int(id % 2) AS label", "double(id * (1 + 9 * (id % 2))) AS x", "1D AS y"
    )
    test_df = spark.createDataFrame(
        [(1, 0, 1e308, 1.0), (2, 0, -1e200, 1.0), (3, 0, 8.0, 1.0)], train_df.columns
    )
    assert [
        row.prediction
        for row in training.fit_untuned(train_df, "bayes").score(test_df).collect()
    ] == [1, 1, 0]
    single_class_model = training.fit_untuned(train_df.where("id = 0"), "bayes")
    assert [row.score for row in single_class_model.score(test_df).collect()] == [
        0,
        0,
        0,
    ]


def test_bayes_on_each_dataset_matches_numpy(spark, awkward_dir, splits):
    train_pdf = to_sorted_pandas(get_train_rows(splits), "id")
    test_pdf = to_sorted_pandas(get_test_rows(splits), "id")
    project = reference_pca(matrix_of(train_pdf))[2]
    selected_features = (
        run_sql(features_sql.BUILD_MRMR_DATASET, awkward_dir)["feature"]
        .unique()
        .to_pylist()
    )
    transforms = {
        "original": matrix_of,
        "pca": lambda pdf: project(matrix_of(pdf)),
        "mrmr": lambda pdf: matrix_of(pdf, selected_features),
    }
    metrics_by_dataset = {
        row.dataset: row
        for row in queries.bayes_variant_comparison(spark, awkward_dir).collect()
    }
    for name, transform in transforms.items():
        scores = reference_bayes_scores(
            transform(train_pdf), train_pdf["label"].to_numpy(), transform(test_pdf)
        )
        expected = (
            ((scores > 0.5) == test_pdf["label"]).mean(),
            pairwise_auc(test_pdf["label"], scores),
        )
        assert (
            metrics_by_dataset[name].accuracy,
            metrics_by_dataset[name].roc_auc,
        ) == approx(expected)


def test_single_leaf_tree_scores_after_save_and_load(spark, output):
    train_df = spark.range(30).selectExpr("id", "0 AS label", "double(id) AS x")
    training.fit_untuned(train_df, "tree").save(spark, output)
    assert collect_sorted_rows(
        Scorer.load(spark, output).score(train_df).select("score").distinct()
    ) == [(0,)]


def test_scoring_raises_on_missing_or_null_feature(spark, splits, small_dir):
    forest = Scorer.load(spark, small_dir, "forest")
    with pytest.raises(ValueError, match="absent: age"):
        forest.score(splits.drop("age"))
    with pytest.raises(PythonException, match="must not be missing"):
        forest.score(splits.replace(30.0, None, "age")).collect()


def test_load_raises_on_incomplete_or_missing_model(spark, output, small_dir):
    write_json(spark, f"{output}/model.json", {"kind": None})
    for model_dir, kind in [(output, "tree"), (output, None), (small_dir, None)]:
        with pytest.raises(ValueError, match="holds no complete"):
            Scorer.load(spark, model_dir, kind)


@pytest.mark.parametrize(
    "query", [queries.forest_classifier, queries.boosting_classifier]
)
def test_ensembles_meet_min_auc_on_held_out_accounts(spark, medium_dir, query):
    scored_pdf = query(spark, medium_dir).toPandas()
    assert (
        len(scored_pdf) == 600
        and (scored_pdf["prediction"] == (scored_pdf["score"] > 0.5)).all()
    )
    assert pairwise_auc(scored_pdf["label"], scored_pdf["score"]) > 0.7


def test_feature_importances_are_normalized_with_latest_delay_in_top_three(
    spark, medium_dir
):
    importance_pdf = to_sorted_pandas(
        queries.feature_importance(spark, medium_dir), "model_kind", "rank_no"
    )
    assert importance_pdf.groupby("model_kind")["feature"].nunique().to_dict() == {
        "boosting": 15,
        "forest": 15,
        "tree": 15,
    }
    for _, model_pdf in importance_pdf.groupby("model_kind"):
        assert (
            model_pdf["importance"].is_monotonic_decreasing
            and 0.5 < model_pdf["importance"].sum() <= 1 + 1e-9
        )
        assert "pay_1_delay" in model_pdf["feature"].head(3).tolist()
