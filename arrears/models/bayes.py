"""Gaussian naive Bayes. Fitting takes a single aggregation, and scoring requires no shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix
from arrears.functions.sql import array, literal, literal_array
from arrears.operators.moments import value_moments
from arrears.operators.ordering import over
from arrears.operators.rows import unpivot_vectors
from arrears.sources.tables import create_small_df

VARIANCE_SMOOTHING = 1e-9
SCORE_DECIMALS = 9
# Larger rows are scaled down to this magnitude, where the score is already saturated and squaring can't overflow.
_MAX_MAGNITUDE = 1e100


@dataclass(frozen=True)
class ClassDensity:
    label: int
    prior: float
    means: Sequence[float]
    variances: Sequence[float]

    def log_likelihood(self, matrix: np.ndarray) -> np.ndarray:
        """Return the joint log-likelihood, log(prior * density), of each row up to an additive constant."""
        # A variance is 0 only if every feature is constant, in which case any value shared by the classes works.
        variances = np.array([variance or 1.0 for variance in self.variances])
        return (
            np.log(self.prior)
            - (
                np.log(variances).sum()
                + ((matrix - self.means) ** 2 / variances).sum(axis=1)
            )
            / 2
        )


@dataclass(frozen=True)
class GaussianBayes:
    kind: ClassVar[str] = "bayes"
    classes: Sequence[ClassDensity]

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Likelihoods are compared in log space to avoid underflow."""
        matrix = np.nan_to_num(matrix)
        matrix *= _MAX_MAGNITUDE / np.abs(matrix).max(
            axis=1, initial=_MAX_MAGNITUDE, keepdims=True
        )
        log_likelihoods = np.full((2, len(matrix)), -np.inf)
        for density in self.classes:
            log_likelihoods[density.label] = density.log_likelihood(matrix)
        return np.exp(-np.logaddexp(0, log_likelihoods[0] - log_likelihoods[1])).round(
            SCORE_DECIMALS
        )

    def score(self, df: DataFrame) -> DataFrame:
        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(to_matrix(vectors)))

        return df.withColumn("score", predict_probability("vector")).drop("vector")

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (density.label, density.prior, density.means, density.variances)
            for density in self.classes
        ]
        schema = "label bigint, class_prior double, means array<double>, variances array<double>"
        return create_small_df(spark, rows, schema)

    @classmethod
    def from_table(cls, table: DataFrame) -> "GaussianBayes":
        return cls(
            [
                ClassDensity(*row)
                for row in table.select(
                    "label", "class_prior", "means", "variances"
                ).collect()
            ]
        )

    @classmethod
    def from_moments(cls, moments: DataFrame) -> "GaussianBayes":
        return cls.from_parameters(bayes_parameters(moments).toPandas())

    @classmethod
    def from_parameters(cls, parameters: pd.DataFrame) -> "GaussianBayes":
        by_label = parameters.sort_values("feature_no").groupby("label")
        return cls(
            [
                ClassDensity(
                    int(label),
                    group["class_prior"].iloc[0],
                    group["mean"].tolist(),
                    group["variance"].tolist(),
                )
                for label, group in by_label
            ]
        )


def bayes_parameters(moments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute n, class_prior, mean and smoothed variance from the moments of each label and feature.

    Smoothing adds a small fraction of the largest feature variance over all rows to every variance. Each distinct
    value of ``keys`` defines a separate model.
    """
    feature_window = over([*keys, "feature_no"])
    return (
        moments.selectExpr(
            "*",
            f"n / sum(n) {feature_window} AS class_prior",
            f"sum(n * mean) {feature_window} / sum(n) {feature_window} AS pooled_mean",
        )
        .selectExpr(
            "*",
            f"sum(class_prior * (variance + pow(mean - pooled_mean, 2))) {feature_window} AS pooled_variance",
        )
        .selectExpr(
            *keys,
            "label",
            "feature_no",
            "n",
            "class_prior",
            "mean",
            f"variance + {literal(VARIANCE_SMOOTHING)} * max(pooled_variance) {over(keys)} AS variance",
        )
    )


def fit_bayes(df: DataFrame) -> GaussianBayes:
    """Fit the model to rows of (label, vector)."""
    return GaussianBayes.from_moments(
        value_moments(unpivot_vectors(df, ["label"]), ["label"])
    )


def fit_bayes_to_subsets(
    df: DataFrame, subsets: Sequence[Sequence[int]]
) -> list[GaussianBayes]:
    """Fit one model per feature subset in a single pass. Each subset is an ascending list of vector indices."""
    moments = value_moments(unpivot_vectors(df, ["label"]), ["label"])
    exploded = moments.selectExpr(
        "*", f"posexplode({array(map(literal_array, subsets))}) AS (subset_no, members)"
    )
    parameters = bayes_parameters(
        exploded.where("array_contains(members, feature_no)"), ["subset_no"]
    ).toPandas()
    return [
        GaussianBayes.from_parameters(parameters[parameters["subset_no"] == subset_no])
        for subset_no in range(len(subsets))
    ]
