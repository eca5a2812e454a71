"""Principal component analysis (PCA) on standardized features, with loading reports.

The correlation matrix (the covariance of the standardized features) is computed in a single pass over the data.
The eigendecomposition runs on the driver, since the matrix has only one row per feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix, to_vectors
from arrears.functions.sql import array_to_columns, feature_group
from arrears.operators.moments import correlate
from arrears.operators.ordering import rank_features
from arrears.operators.rows import with_vector
from arrears.sources.tables import create_small_df

VARIANCE_TO_KEEP = 0.8
REPORTED_COMPONENTS = 5
# Floating-point tolerance: smaller variance ratios and loadings are treated as zero, and closer loadings as ties.
EPSILON = 1e-9


@dataclass(frozen=True)
class Projection:
    """A fitted scaler and projection: component j of a row is sum((value - center) / spread * weights[:, j]).

    Components are named pc1 to pck unless ``names`` is provided.
    """

    features: tuple[str, ...]
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    names: tuple[str, ...] = ()

    @property
    def components(self) -> tuple[str, ...]:
        return self.names or tuple(f"pc{i + 1}" for i in range(self.weights.shape[1]))

    def project(self, vector: Column) -> Column:
        """Project a feature vector column onto the components, returning an array column."""

        @F.arrow_udf("array<double>")
        def project_batch(vectors: pa.Array) -> pa.Array:
            scaled = (to_matrix(vectors) - self.center) / self.spread
            # Unlike a BLAS product, einsum gives bit-identical results regardless of a row's position in the batch.
            return to_vectors(np.einsum("rf,fc->rc", scaled, self.weights))

        return project_batch(vector)

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns followed by one column per component."""
        projected_df = with_vector(df, self.features, keep).withColumn(
            "vector", self.project(F.col("vector"))
        )
        return projected_df.selectExpr(
            *keep, *array_to_columns("vector", self.components)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.features, self.center, self.spread, self.weights.tolist())
        return create_small_df(
            spark,
            rows,
            "feature string, center double, spread double, weights array<double>",
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Projection":
        features, *params = zip(
            *df.select("feature", "center", "spread", "weights").collect()
        )
        return cls(features, *map(np.array, params))


@dataclass(frozen=True)
class Components:
    """All principal components in descending order of variance, with their explained variance ratios."""

    everything: Projection
    shares: np.ndarray

    def count_for(self, variance_ratio: float = VARIANCE_TO_KEEP) -> int:
        """Return the minimum number of components that explain at least ``variance_ratio`` of the variance."""
        return min(
            int(np.searchsorted(np.cumsum(self.shares), variance_ratio)) + 1,
            len(self.shares),
        )

    def projection(self, n_components: int | None = None) -> Projection:
        """Return the projection onto the first ``n_components``, by default enough to explain 80% of the variance."""
        full = self.everything
        return Projection(
            full.features,
            full.center,
            full.spread,
            full.weights[:, : n_components or self.count_for()].copy(),
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return the scree table, flagging the components retained by the default projection."""
        component_nos = np.arange(1, len(self.shares) + 1)
        rows = zip(
            component_nos,
            self.shares,
            np.cumsum(self.shares).clip(max=1),
            component_nos <= self.count_for(),
        )
        return create_small_df(
            spark,
            rows,
            "component int, variance_share double, cumulative_share double, kept boolean",
        )

    def loadings(
        self, spark: SparkSession, n_components: int = REPORTED_COMPONENTS
    ) -> DataFrame:
        """Return the loadings of the first ``n_components``, with one row per feature and component."""
        rows = [
            (
                feature_no,
                feature,
                i + 1,
                loading if abs(loading) >= EPSILON else 0.0,
                self.shares[i],
            )
            for feature_no, feature in enumerate(self.everything.features)
            for i, loading in enumerate(
                self.everything.weights[feature_no, :n_components]
            )
        ]
        schema = "feature_no int, feature string, component int, loading double, variance_share double"
        return create_small_df(spark, rows, schema)


def fit_components(df: DataFrame, features: Sequence[str]) -> Components:
    """Fit PCA on the features, standardized by their mean and population standard deviation.

    Each component's sign is chosen so that its largest-magnitude entry is positive; ties go to the first entry.
    """
    moments = correlate(df, features)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.matrix)
    eigenvalues = eigenvalues[::-1]
    eigenvectors = eigenvectors[:, ::-1]
    variance_ratios = eigenvalues / (eigenvalues.sum() or 1.0)
    variance_ratios[variance_ratios < EPSILON] = 0.0
    magnitudes = np.abs(eigenvectors)
    max_abs_idx = (magnitudes >= magnitudes.max(axis=0) - EPSILON).argmax(axis=0)
    weights = eigenvectors * np.sign(
        eigenvectors[max_abs_idx, np.arange(len(features))]
    )
    # Zero out the weights of constant features so rounding error can't affect the output if they vary after training.
    weights[np.ix_(moments.deviation == 0, variance_ratios > 0)] = 0.0
    scale = np.where(moments.deviation > 0, moments.deviation, 1.0)
    return Components(
        Projection(tuple(features), moments.mean, scale, weights), variance_ratios
    )


def loadings_by_component(
    loadings_df: DataFrame, n_components: int = REPORTED_COMPONENTS
) -> DataFrame:
    """Pivot ``Components.loadings`` to one row per feature and one column per component."""
    pivot_cols = (
        F.expr(f"max(IF(component = {i}, loading, NULL)) AS pc{i}")
        for i in range(1, n_components + 1)
    )
    return (
        loadings_df.groupBy("feature_no", "feature")
        .agg(*pivot_cols)
        .orderBy("feature_no")
        .drop("feature_no")
    )


def top_loadings(loadings_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each component's top features by absolute loading, preserving the sign of the loading."""
    ranked_df = rank_features(loadings_df, ["component"], "abs(loading)", EPSILON)
    return ranked_df.filter(f"rank_no <= {top_n}").select(
        "component", "rank_no", "feature", "loading"
    )


def top_signed_loadings(loadings_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the 'largest' and 'smallest' signed loadings of each component."""
    stacked_df = loadings_df.selectExpr(
        "*", "stack(2, 'largest', 1, 'smallest', -1) AS (side, direction)"
    )
    ranked_df = rank_features(
        stacked_df, ["component", "side"], "direction * loading", EPSILON
    )
    return ranked_df.filter(f"rank_no <= {top_n}").select(
        "component", "side", "rank_no", "feature", "loading"
    )


def feature_ranking(loadings_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top features by sum of absolute loadings."""
    importance_df = loadings_df.groupBy("feature_no", "feature").agg(
        F.expr("sum(abs(loading)) AS importance")
    )
    ranked_df = rank_features(importance_df, [], "importance", EPSILON)
    return ranked_df.filter(f"rank_no <= {top_n}").select(
        "rank_no", "feature", "importance"
    )


def group_stats(loadings_df: DataFrame) -> DataFrame:
    """Summarize loadings by component and feature group, rounded to three decimals."""
    return loadings_df.groupBy(
        "component", F.expr(feature_group("feature")).alias("feature_group")
    ).agg(
        F.expr("int(count(*)) AS n_features"),
        F.expr("round(avg(abs(loading)), 3) AS mean_abs"),
        F.expr("round(max(abs(loading)), 3) AS max_abs"),
        F.expr("round(sum(abs(loading)), 3) AS sum_abs"),
        F.expr("round(avg(loading), 3) AS mean_loading"),
    )
