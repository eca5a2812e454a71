"""Queries that fit, tune, explain and compare classifiers on the stored train/test split."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import datasets, experiments, reduction_size, scoring, training
from arrears.models.grids import RECIPES
from arrears.models.knn import search_neighbors
from arrears.models.scorer import Preparation, Scorer
from arrears.models.tuning import expand_grid
from arrears.operators.ordering import over
from arrears.session import run_concurrently
from arrears.sources.splits import get_test_rows, read_splits, get_train_rows
from arrears.sources.tables import read_table
from arrears.sources.workspace import new_scratch_path

NUM_TOP_FEATURES = 15


def bayes_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes and score the test set."""
    return training.fit_and_score(
        _read_feature_splits(spark, data_dir), new_scratch_path(spark, "bayes"), "bayes"
    )


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-NN with k=10 and score the test set."""
    splits = _read_feature_splits(spark, data_dir)
    return training.fit_untuned(get_train_rows(splits), "knn").score(
        get_test_rows(splits)
    )


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 100 trees and score the test set."""
    return training.fit_and_score(
        _read_feature_splits(spark, data_dir),
        new_scratch_path(spark, "forest"),
        "forest",
    )


def boosting_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 boosted trees and score the test set."""
    return training.fit_and_score(
        _read_feature_splits(spark, data_dir),
        new_scratch_path(spark, "boosting"),
        "boosting",
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top rules of a decision tree, with the account and default counts for each."""
    return training.fit_untuned(
        get_train_rows(_read_feature_splits(spark, data_dir)), "tree"
    ).classifier.rules(spark)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features per model for a decision tree, a random forest and boosted trees."""
    train_df = get_train_rows(_read_feature_splits(spark, data_dir))
    scorers = run_concurrently(
        spark,
        lambda kind: training.fit_untuned(train_df, kind),
        ["tree", "forest", "boosting"],
    )
    importances = reduce(
        DataFrame.unionByName,
        (scorer.classifier.importances(spark) for scorer in scorers),
    )
    return importances.filter(f"rank_no <= {NUM_TOP_FEATURES}")


def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-fold cross-validated F1 score for each candidate k."""
    search_config = RECIPES["knn"]
    train_df = get_train_rows(_read_feature_splits(spark, data_dir))
    folds = training.prepare_folds(
        train_df, search_config.folds, training.fit_preprocessor(train_df)
    )
    return search_neighbors(
        folds, expand_grid(search_config.grid), search_config.measure
    ).candidate_table(spark)


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-fold cross-validated recall of 48 tree hyperparameter combinations, and the mean per depth."""
    candidates = training.grid_search(
        _read_feature_splits(spark, data_dir),
        new_scratch_path(spark, "tree-search"),
        "tree",
    )
    depth_recall_expr = f"avg(mean_recall) {over(['max_depth'])} AS depth_recall"
    return candidates.selectExpr(
        "max_depth",
        "min_leaf",
        "min_split",
        "mean_recall",
        depth_recall_expr,
        "is_best",
    )


def train_bayes_pca_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on PCA features with SMOTE and score the test set."""
    return training.train_model(
        _read_feature_splits(spark, data_dir),
        new_scratch_path(spark, "bayes"),
        "bayes",
        "pca",
        smote=True,
    )


def train_knn_pca_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune k-NN on PCA features with SMOTE and return the test scores with the best k."""
    output_dir = new_scratch_path(spark, "knn")
    return _add_k_column(
        training.train_model(
            _read_feature_splits(spark, data_dir), output_dir, "knn", "pca", smote=True
        ),
        output_dir,
    )


def train_knn_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune k-NN on a stored standardized dataset and score the test set.

    Standardizing prevents monetary amounts from outweighing boolean flags in the distance.
    """
    dataset_dir = new_scratch_path(spark, "standardized")
    output_dir = new_scratch_path(spark, "knn")
    standardized_df = datasets.build_standardized_dataset(
        _read_feature_splits(spark, data_dir), dataset_dir
    )
    return _add_k_column(
        training.train_model(
            standardized_df,
            output_dir,
            "knn",
            made_by=Preparation.load(spark, dataset_dir),
        ),
        output_dir,
    )


def train_stored_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploads with naive Bayes models trained on the stored PCA and mRMR datasets.

    Dataset building, training and scoring are separate steps, each reading only the previous step's persisted output.
    """
    builders = {"pca": datasets.build_pca_dataset, "mrmr": datasets.build_mrmr_dataset}

    def run_pipeline(dataset_name: str) -> DataFrame:
        dataset_dir, training_dir, scores_dir = (
            new_scratch_path(spark, f"{dataset_name}-{step}")
            for step in ("dataset", "bayes", "scores")
        )
        builders[dataset_name](_read_feature_splits(spark, data_dir), dataset_dir)
        training.train_model(
            read_splits(spark, dataset_dir),
            training_dir,
            "bayes",
            made_by=Preparation.load(spark, dataset_dir),
        )
        lines = read_table(spark, data_dir, "upload_lines")
        scorer = Scorer.load(spark, f"{training_dir}/model")
        return scoring.score_uploads(lines, scorer, scores_dir).selectExpr(
            f"'{dataset_name}' AS dataset", "*"
        )

    return reduce(DataFrame.union, run_concurrently(spark, run_pipeline, builders))


def tune_reduction_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-fold cross-validated AUC of naive Bayes on 5 to 20 principal components or selected features."""
    return reduction_size.tune_reduction_size(
        _read_feature_splits(spark, data_dir), new_scratch_path(spark, "reduction-size")
    )


def train_tree_mrmr_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a decision tree on mRMR features with SMOTE and score the test set."""
    return training.train_model(
        _read_feature_splits(spark, data_dir),
        new_scratch_path(spark, "tree"),
        "tree",
        "mrmr",
        smote=True,
    )


def train_forest_mrmr_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest on mRMR features with SMOTE and score the test set."""
    return training.train_model(
        _read_feature_splits(spark, data_dir),
        new_scratch_path(spark, "forest"),
        "forest",
        "mrmr",
        smote=True,
    )


def train_boosting_pca_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees on PCA features with SMOTE and score the test set."""
    return training.train_model(
        _read_feature_splits(spark, data_dir),
        new_scratch_path(spark, "boosting"),
        "boosting",
        "pca",
        smote=True,
    )


def bayes_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes test metrics on the original, PCA and mRMR features."""
    return experiments.bayes_variant_comparison(_read_feature_splits(spark, data_dir))


def experiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for five tuned classifiers on three datasets, with and without oversampling."""
    return experiments.experiment_matrix(
        _read_feature_splits(spark, data_dir), new_scratch_path(spark, "experiments")
    )


def bayes_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for naive Bayes on three datasets, with and without oversampling."""
    return _experiments(spark, data_dir, "bayes")


def knn_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for tuned k-NN on three datasets, with and without oversampling."""
    return _experiments(spark, data_dir, "knn")


def tree_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the tuned decision tree on three datasets, with and without oversampling."""
    return _experiments(spark, data_dir, "tree")


def forest_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the tuned random forest on three datasets, with and without oversampling."""
    return _experiments(spark, data_dir, "forest")


def _experiments(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return experiments.experiment_matrix(
        _read_feature_splits(spark, data_dir),
        new_scratch_path(spark, f"{kind}-experiments"),
        [kind],
    )


def _add_k_column(predictions: DataFrame, output_dir: str) -> DataFrame:
    k = Scorer.load(predictions.sparkSession, f"{output_dir}/model").classifier.k
    return predictions.selectExpr("id", "label", f"{k} AS k", "score", "prediction")


def _read_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_splits")
