"""Check training queries with their full parameter grids against NumPy references or a minimum AUC."""

import numpy as np
import pytest
from pytest import approx

from arrears.jobs import datasets, reduction_size, training
from arrears.operators.scaling import numeric_features, standardize
from arrears.operators.selection import binned_information, select_features
from arrears.plans import features_sql, preparation_sql, uploads_sql
from arrears.plans import training as queries
from arrears.schema import FEATURE_TYPES, FEATURES
from arrears.sources.splits import get_test_rows, get_train_rows
from arrears.sources.tables import read_table
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    to_sorted_pandas,
    matrix_of,
    reference_bayes_scores,
    reference_pca,
    pairwise_auc,
    run_sql,
)


@pytest.fixture(scope="module")
def sets(spark, small_dir):
    """The train rows with their fold assignments and the test rows, as pandas DataFrames."""
    splits = read_table(spark, small_dir, "feature_splits")
    folds = run_sql(preparation_sql.STRATIFIED_FOLDS, small_dir).to_pandas()
    return to_sorted_pandas(get_train_rows(splits), "id").merge(
        folds
    ), to_sorted_pandas(get_test_rows(splits), "id")


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (queries.train_bayes_pca_smote, 0.55),
        (queries.train_knn_pca_smote, 0.53),
        (queries.train_tree_mrmr_smote, 0.52),
        (queries.train_forest_mrmr_smote, 0.6),
        (queries.train_boosting_pca_smote, 0.54),
    ],
)
def test_tuned_model_exceeds_minimum_auc_on_test_set(
    spark, medium_dir, query, least_auc
):
    scored = query(spark, medium_dir).toPandas()
    assert (
        scored["id"].nunique() == len(scored) == 600
        and scored["score"].between(0, 1).all()
    )
    assert (scored["prediction"] == (scored["score"] > 0.5)).all()
    assert pairwise_auc(scored["label"], scored["score"]) > least_auc


def test_upload_scores_from_stored_dataset_models_match_numpy(spark, small_dir, sets):
    train = sets[0]
    actual = to_sorted_pandas(
        queries.train_stored_and_score(spark, small_dir), "upload_id", "line_no"
    )
    upload_rows = (
        run_sql(uploads_sql.PREPARE_UPLOADS, small_dir)
        .to_pandas()
        .sort_values(["upload_id", "line_no"])
    )
    project = reference_pca(matrix_of(train))[2]
    selected_features = (
        run_sql(features_sql.BUILD_MRMR_DATASET, small_dir)["feature"]
        .unique()
        .to_pylist()
    )
    transforms = {
        "pca": lambda pdf: project(matrix_of(pdf)),
        "mrmr": lambda pdf: matrix_of(pdf, selected_features),
    }
    for name, transform in transforms.items():
        expected = reference_bayes_scores(
            transform(train), train["label"].to_numpy(), transform(upload_rows)
        )
        np.testing.assert_allclose(
            actual.loc[actual["dataset"] == name, "score"], expected, atol=2e-9
        )
    assert list(actual) == [
        "dataset",
        "upload_id",
        "line_no",
        "id",
        "score",
        "prediction",
    ]


def test_standardized_knn_matches_numpy(spark, small_dir, sets):
    train, test = sets
    labels = train["label"].to_numpy()
    folds = train["fold_10"].to_numpy()
    std = np.where(
        [FEATURE_TYPES[name] == "boolean" for name in FEATURES],
        0,
        matrix_of(train).std(axis=0),
    )

    def get_neighbor_labels(query_rows, train_mask):
        distances = pairwise_distances(
            *(
                matrix_of(pdf) / np.where(std > 0, std, 1)
                for pdf in (query_rows, train[train_mask])
            )
        )
        return labels[train_mask][distances.round(10).argsort(kind="stable")]

    def compute_f1(neighbor_labels, true_labels, k):
        predictions = neighbor_labels[:, :k].mean(axis=1) > 0.5
        return 2 * (predictions @ true_labels) / (predictions.sum() + true_labels.sum())

    fold_results = [
        (
            get_neighbor_labels(train[folds == fold], folds != fold),
            labels[folds == fold],
        )
        for fold in range(10)
    ]
    best_k = max(
        range(2, 40, 2),
        key=lambda k: round(
            np.mean([compute_f1(*result, k) for result in fold_results]), 12
        ),
    )
    actual = to_sorted_pandas(queries.train_knn_standardized(spark, small_dir), "id")
    assert set(actual["k"]) == {best_k} and actual["score"].tolist() == approx(
        get_neighbor_labels(test, folds >= 0)[:, :best_k].mean(axis=1)
    )


def test_standardized_dataset_stores_z_scores_and_rejects_further_reduction(
    splits, output
):
    stored_df = datasets.build_standardized_dataset(splits, output)
    assert_same_rows(stored_df, standardize(splits, numeric_features(splits, FEATURES)))
    preparation = training.Preparation.load(splits.sparkSession, output)
    with pytest.raises(ValueError, match="already scaled"):
        training.train_model(
            stored_df, f"{output}/model", "bayes", "pca", made_by=preparation
        )


def test_reduction_sizes_are_cross_validated_without_leakage(spark, small_dir, sets):
    train, fold_aucs = sets[0], {}
    for fold_train, held_out in (
        (train[train["fold_5"] != fold], train[train["fold_5"] == fold])
        for fold in range(5)
    ):
        values = matrix_of(fold_train)
        loadings = (
            reference_pca(values)[1]
            / np.where(values.std(axis=0) > 0, values.std(axis=0), np.inf)[:, None]
        )
        mutual_info = binned_information(spark.createDataFrame(fold_train), FEATURES)
        for size in reduction_size.CANDIDATE_SIZES:
            selection_matrix = np.eye(len(FEATURES))[
                :, list(map(FEATURES.index, select_features(mutual_info, size)))
            ]
            for dataset, weights in {
                "pca": loadings[:, :size],
                "mrmr": selection_matrix,
            }.items():
                scores = reference_bayes_scores(
                    values @ weights,
                    fold_train["label"].to_numpy(),
                    matrix_of(held_out) @ weights,
                )
                fold_aucs.setdefault((dataset, size), []).append(
                    pairwise_auc(held_out["label"], scores)
                )
    mean_aucs = {key: np.mean(aucs) for key, aucs in fold_aucs.items()}
    result_df = queries.tune_reduction_size(spark, small_dir)
    assert dict(result_df.dtypes) == {
        "dataset": "string",
        "n_features": "int",
        "mean_auc": "double",
        "is_best": "boolean",
    }
    assert {row[:2]: row.mean_auc for row in result_df.collect()} == approx(mean_aucs)
    assert [row[:2] for row in result_df.collect() if row.is_best] == [
        max(mean_aucs, key=mean_aucs.get)
    ]


def test_reduction_size_tuning_requires_both_labels_in_every_fold(splits, output):
    with pytest.raises(ValueError, match="both labels"):
        reduction_size.tune_reduction_size(splits.where("label = 0"), output)


def test_experiments_without_smote_match_variant_comparison(spark, small_dir):
    runs_df = queries.bayes_experiments(spark, small_dir)
    shared_cols = ["dataset", "tp", "fp", "fn", "tn", "f1", "roc_auc"]
    assert runs_df.select("dataset", "smote").distinct().count() == 6
    assert_same_rows(
        runs_df.where("NOT smote").select(shared_cols),
        queries.bayes_variant_comparison(spark, small_dir)[shared_cols],
    )
