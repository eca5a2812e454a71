"""Means, variances and correlations, each computed in a single pass over the data."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix
from arrears.operators.ordering import over
from arrears.operators.rows import unpivot_features, with_vector
from arrears.sources.tables import create_small_df

_PAIR_MOMENTS_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, scatter double, low double, high double"


def feature_moments(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute n, mean, population variance, min_value and max_value per group and ``feature_no``."""
    return value_moments(unpivot_features(df, features, keys), keys)


def value_moments(values_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``feature_moments`` for data already unpivoted to ``feature_no`` and ``value`` columns."""
    return values_df.groupBy(*keys, "feature_no").agg(
        F.expr("count(value) AS n"),
        F.expr("IF(min(value) = max(value), min(value), avg(value)) AS mean"),
        F.expr("var_pop(value) AS variance"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )


def pool_moments(moments_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge the ``feature_moments`` of disjoint sets of rows into the moments of their union."""
    group_keys = [*keys, "feature_no"]
    return (
        moments_df.selectExpr(
            "*",
            f"sum(n * mean) {over(group_keys)} / sum(n) {over(group_keys)} AS pooled_mean",
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("first(pooled_mean) AS mean"),
            F.expr(
                "sum(n * (variance + pow(mean - pooled_mean, 2))) / sum(n) AS variance"
            ),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
        )
    )


@dataclass(frozen=True)
class Correlations:
    """Means, population standard deviations and Pearson correlations; the last two are 0 for constant features."""

    features: tuple[str, ...]
    mean: np.ndarray
    deviation: np.ndarray
    matrix: np.ndarray


def correlate(df: DataFrame, features: Sequence[str]) -> Correlations:
    """Compute Pearson correlations between features, which must have no missing values.

    Each partition is reduced to one centered scatter matrix using a matrix product. Spark then merges
    the matrices element-wise, so only one row per feature pair is collected to the driver.
    """
    pair_window = over(["a", "b"])
    pooled_df = (
        with_vector(df, features, keep=[])
        .mapInArrow(_partition_scatter, _PAIR_MOMENTS_SCHEMA)
        .selectExpr(
            "*",
            *(
                f"sum(n * mean_{side}) {pair_window} / sum(n) {pair_window} AS pooled_{side}"
                for side in "ab"
            ),
        )
        .groupBy("a", "b")
        .agg(
            F.expr("IF(min(low) < max(high), first(pooled_a), min(low)) AS mean"),
            F.expr(
                "sum(scatter + n * (mean_a - pooled_a) * (mean_b - pooled_b)) / sum(n) AS covariance"
            ),
            F.expr("min(low) < max(high) AS varies"),
        )
    )
    n_features = len(features)
    mean = np.zeros(n_features)
    stddev = np.zeros(n_features)
    covariance = np.zeros((n_features, n_features))
    for row in pooled_df.collect():
        covariance[row.a, row.b] = covariance[row.b, row.a] = row.covariance
        if row.a == row.b:
            mean[row.a], stddev[row.a] = row.mean, (
                np.sqrt(row.covariance) if row.varies else 0.0
            )
    scale = np.outer(stddev, stddev)
    corr_matrix = np.divide(
        covariance, scale, out=np.zeros_like(scale), where=scale > 0
    ).clip(-1, 1)
    np.fill_diagonal(corr_matrix, stddev > 0)
    return Correlations(tuple(features), mean, stddev, corr_matrix)


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of every ordered feature pair, or null if either feature is constant."""
    correlations = correlate(df, features)
    has_variance = correlations.deviation > 0
    rows = [
        (
            name_a,
            name_b,
            correlations.matrix[a, b] if has_variance[a] and has_variance[b] else None,
        )
        for a, name_a in enumerate(features)
        for b, name_b in enumerate(features)
    ]
    return create_small_df(
        df.sparkSession, rows, "feature_a string, feature_b string, correlation double"
    )


def _partition_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one partition's moments incrementally, batch by batch (Chan, Golub and LeVeque, 1979)."""
    n = 0
    mean = 0.0
    scatter = 0.0
    mins = np.inf
    maxs = -np.inf
    for batch in filter(len, batches):
        rows = to_matrix(batch["vector"])
        batch_mean = rows.mean(axis=0)
        centered = rows - batch_mean
        delta = batch_mean - mean
        batch_weight = len(rows) / (n + len(rows))
        scatter = (
            scatter + centered.T @ centered + np.outer(delta * n * batch_weight, delta)
        )
        n = n + len(rows)
        mean = mean + delta * batch_weight
        mins = np.minimum(mins, rows.min(axis=0))
        maxs = np.maximum(maxs, rows.max(axis=0))
    if n:
        a, b = np.array(np.triu_indices(len(mean)), dtype=np.int32)
        columns = [
            a,
            b,
            np.full(len(a), n),
            mean[a],
            mean[b],
            scatter[a, b],
            mins[a],
            maxs[a],
        ]
        yield pa.record_batch(
            columns, names=["a", "b", "n", "mean_a", "mean_b", "scatter", "low", "high"]
        )
