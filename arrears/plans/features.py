"""Queries for PCA and feature selection."""

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import datasets, exploration
from arrears.operators import components, information, selection
from arrears.operators.neighbor_information import neighbor_relevance
from arrears.operators.rows import unpivot_features, with_feature_names
from arrears.schema import FEATURES
from arrears.sources.splits import SPLIT_KEYS, get_feature_columns, get_train_rows
from arrears.sources.tables import read_table, create_small_df
from arrears.sources.workspace import new_scratch_path


def build_pca_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the principal components explaining 80% of training variance; return one row per account and component."""
    dataset_df = datasets.build_pca_dataset(
        read_table(spark, data_dir, "feature_splits"), new_scratch_path(spark, "pca")
    )
    unpivoted_df = unpivot_features(
        dataset_df, get_feature_columns(dataset_df), SPLIT_KEYS
    )
    return unpivoted_df.selectExpr(
        "id",
        "feature_no + 1 AS component",
        "split_name",
        "label",
        "value AS component_value",
    )


def build_mrmr_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 15 features selected by mRMR; return one row per account and feature."""
    dataset_df = datasets.build_mrmr_dataset(
        read_table(spark, data_dir, "feature_splits"), new_scratch_path(spark, "mrmr")
    )
    selected_features = get_feature_columns(dataset_df)
    unpivoted_df = with_feature_names(
        unpivot_features(dataset_df, selected_features, SPLIT_KEYS), selected_features
    )
    return unpivoted_df.selectExpr(
        "id", "feature", "split_name", "label", "value AS feature_value"
    )


def build_relevance_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 20 features selected by relevance alone; return one row per account and feature."""
    splits_df = read_table(spark, data_dir, "feature_splits")
    dataset_df = datasets.build_relevance_dataset(
        splits_df, new_scratch_path(spark, "relevance")
    )
    selected_features = get_feature_columns(dataset_df)
    unpivoted_df = with_feature_names(
        unpivot_features(dataset_df, selected_features, SPLIT_KEYS).selectExpr(
            "*", "feature_no + 1 AS slot"
        ),
        selected_features,
    )
    return unpivoted_df.selectExpr(
        "id", "feature", "slot", "split_name", "label", "value AS feature_value"
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance of each principal component on the training set."""
    return components.fit_components(
        _read_train_rows(spark, data_dir), FEATURES
    ).variance_table(spark)


def pca_loadings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each feature's loadings on the first five components, fitted on all complete accounts."""
    return exploration.write_loadings_report(
        read_table(spark, data_dir, "card_accounts"),
        new_scratch_path(spark, "loadings"),
    )


def pca_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by absolute loading for each of the first five components."""
    return components.top_loadings(_compute_loadings(spark, data_dir))


def pca_signed_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest and five lowest loadings for each of the first five components."""
    return components.top_signed_loadings(_compute_loadings(spark, data_dir))


def pca_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features across the first five components."""
    return components.feature_ranking(_compute_loadings(spark, data_dir))


def pca_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loadings by feature group for each of the first five components."""
    return components.group_stats(_compute_loadings(spark, data_dir))


def mutual_info_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by binned mutual information with the label."""
    return information.label_mutual_info(_read_train_rows(spark, data_dir), FEATURES)


def mutual_info_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's mutual information with the label using k-nearest neighbors (k=3)."""
    return with_feature_names(
        neighbor_relevance(_read_train_rows(spark, data_dir), FEATURES), FEATURES
    )


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise mutual information between features."""
    return information.feature_redundancy(_read_train_rows(spark, data_dir), FEATURES)


def mrmr_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 features in mRMR selection order, using binned mutual information."""
    mutual_info = selection.binned_information(
        _read_train_rows(spark, data_dir), FEATURES
    )
    return selection.steps_table(spark, selection.mrmr_steps(mutual_info))


def mrmr_neighbor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 features in mRMR selection order, using k-nearest-neighbor mutual information estimates (k=10)."""
    mutual_info = selection.neighbor_information(
        _read_train_rows(spark, data_dir), FEATURES
    )
    return selection.steps_table(spark, selection.mrmr_steps(mutual_info))


def top_features_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 features by relevance alone, with ``avg_bill`` pinned to the last position."""
    relevance = selection.binned_relevance(_read_train_rows(spark, data_dir), FEATURES)
    ranked_features = enumerate(selection.top_features(relevance), start=1)
    rows = [
        (slot, name, relevance[name], name == selection.PINNED_FEATURE)
        for slot, name in ranked_features
    ]
    return create_small_df(
        spark, rows, "slot int, feature string, mutual_info double, pinned boolean"
    )


def selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 features selected by mRMR on all complete accounts, with their group, type and relevance."""
    return exploration.selection_report(read_table(spark, data_dir, "card_accounts"))


def selection_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mRMR-selected features per group and report the percentage reduction in feature count."""
    return selection.group_counts(selection_report(spark, data_dir), len(FEATURES))


def feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the PCA and selection reports; return each feature's weight in the top components and selection rank."""
    return exploration.write_feature_report(
        read_table(spark, data_dir, "card_accounts"),
        new_scratch_path(spark, "features"),
    )


def _read_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_train_rows(read_table(spark, data_dir, "feature_splits"))


def _compute_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.compute_pca_loadings(
        read_table(spark, data_dir, "card_accounts")
    )
