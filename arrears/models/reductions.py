"""Feature scaling, dimensionality reduction and feature selection, each fitted on the training split only."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from arrears.models.scorer import Preparation
from arrears.operators.components import fit_components
from arrears.operators.scaling import fit_scaler
from arrears.operators.selection import (
    ESTIMATORS,
    RANKED_FEATURES,
    SELECTED_FEATURES,
    binned_relevance,
    select_features,
    top_features,
)
from arrears.sources.splits import get_feature_columns

DATASET_KINDS = ("original", "standardized", "pca", "mrmr", "relevance")


@dataclass(frozen=True)
class Reduction:
    """A preprocessing method: passthrough, z-score standardization, PCA, mRMR selection or relevance ranking.

    By default, PCA retains 80% of the variance, mRMR selects 15 features and relevance ranking selects 20.
    ``estimator`` is the mutual information estimator for mRMR, either 'bins' or 'neighbors'.
    """

    dataset: str = "original"
    components: int | None = None
    features: int | None = None
    estimator: str = "bins"

    def fit(self, train_df: DataFrame) -> Preparation:
        feature_cols = get_feature_columns(train_df)
        match self.dataset:
            case "original":
                return Preparation(tuple(feature_cols))
            case "standardized":
                return Preparation.projecting(fit_scaler(train_df, feature_cols))
            case "pca":
                return Preparation.projecting(
                    fit_components(train_df, feature_cols).projection(self.components)
                )
            case "mrmr":
                mutual_info = ESTIMATORS[self.estimator](train_df, feature_cols)
                return Preparation(
                    tuple(
                        select_features(mutual_info, self.features or SELECTED_FEATURES)
                    )
                )
            case "relevance":
                relevance = binned_relevance(train_df, feature_cols)
                return Preparation(
                    tuple(top_features(relevance, self.features or RANKED_FEATURES))
                )
        raise ValueError(
            f"A dataset is one of {', '.join(DATASET_KINDS)}, not {self.dataset}"
        )
