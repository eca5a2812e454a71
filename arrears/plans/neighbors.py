"""Queries for nearest-neighbor search and minority-class oversampling."""

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs.datasets import build_balanced_dataset
from arrears.operators import neighbors, oversampling
from arrears.operators.rows import with_vector
from arrears.schema import FEATURES
from arrears.sources.splits import get_test_rows, get_train_rows
from arrears.sources.tables import read_table
from arrears.sources.workspace import new_scratch_path

SIMILAR_ACCOUNTS = 5


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbors of each test row in the training set."""
    neighbors_df = _find_similar_accounts(spark, data_dir, neighbors.EXACT)
    return neighbors_df.select(
        "id", "rank_no", "neighbor_id", "neighbor_label", "distance"
    )


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors of each test row in the training set by searching fewer tiles."""
    return _find_similar_accounts(spark, data_dir, neighbors.APPROXIMATE).select(
        "id", "rank_no", "neighbor_id", "distance"
    )


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbors of each minority-class training row."""
    return oversampling.minority_neighbors(
        get_train_rows(read_table(spark, data_dir, "feature_splits")), FEATURES
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set with SMOTE, write the balanced dataset and return the synthetic rows."""
    return build_balanced_dataset(
        read_table(spark, data_dir, "feature_splits"),
        new_scratch_path(spark, "balanced"),
    )


def approx_smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample like ``smote_oversample``, using approximate neighbors for very large training sets."""
    splits_df = read_table(spark, data_dir, "feature_splits")
    return build_balanced_dataset(
        splits_df, new_scratch_path(spark, "balanced"), approximate=True
    )


def _find_similar_accounts(
    spark: SparkSession, data_dir: str, search_radius_factor: float
) -> DataFrame:
    splits_df = read_table(spark, data_dir, "feature_splits")
    queries_df = with_vector(get_test_rows(splits_df), FEATURES, keep=["id"])
    candidates_df = with_vector(
        get_train_rows(splits_df), FEATURES, keep=["id", "label"]
    )
    return neighbors.nearest_neighbors(
        queries_df, candidates_df, SIMILAR_ACCOUNTS, search_radius_factor
    )
