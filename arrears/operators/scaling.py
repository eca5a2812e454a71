"""Drop constant features and standardize the rest, always using training set statistics."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import literal, quoted
from arrears.operators.components import Projection
from arrears.operators.moments import feature_moments
from arrears.operators.rows import with_feature_names
from arrears.sources.splits import get_train_rows


def numeric_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the non-boolean features."""
    dtypes = dict(df.dtypes)
    return [name for name in features if dtypes[name] != "boolean"]


def feature_extremes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's min and max, and a ``kept`` flag that is true if they differ."""
    moments_df = with_feature_names(feature_moments(df, features), features)
    return moments_df.selectExpr(
        "feature", "min_value", "max_value", "min_value < max_value AS kept"
    )


def varying_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the non-constant features in their input order."""
    flags_row = df.selectExpr(
        "count(*)", *(f"min({name}) < max({name})" for name in map(quoted, features))
    ).first()
    return [name for name, is_varying in zip(features, flags_row[1:]) if is_varying]


def drop_constant(df: DataFrame, extremes_df: DataFrame) -> DataFrame:
    """Drop the features that ``feature_extremes`` flagged as constant."""
    return df.drop(*(row.feature for row in extremes_df.collect() if not row.kept))


def standardize(splits_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature with its z-score, using the train split's mean and population standard deviation.

    A feature that is constant in training is only centred. (MLlib's scaler uses the sample standard deviation
    and zeroes constant features, in the test set too.)
    """
    return _apply_z_scores(
        splits_df, _compute_mean_and_stddev(get_train_rows(splits_df), features)
    )


def fit_scaler(train_df: DataFrame, features: Sequence[str]) -> Projection:
    """Fit a ``Projection`` that scales numeric features like ``standardize`` and leaves booleans unchanged."""
    stats = _compute_mean_and_stddev(train_df, numeric_features(train_df, features))
    means, stddevs = np.transpose([stats.get(name, (0.0, 1.0)) for name in features])
    return Projection(
        tuple(features), means, stddevs, np.eye(len(features)), names=tuple(features)
    )


def apply_scaler(df: DataFrame, scaler: Projection) -> DataFrame:
    """Standardize the numeric features using a scaler from ``fit_scaler``."""
    stats = dict(zip(scaler.features, zip(scaler.center, scaler.spread)))
    return _apply_z_scores(
        df, {name: stats[name] for name in numeric_features(df, scaler.features)}
    )


def _apply_z_scores(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    def z_score(name: str, mean: float, stddev: float) -> Column:
        return F.expr(f"(double({quoted(name)}) - {literal(mean)}) / {literal(stddev)}")

    return df.withColumns(
        {name: z_score(name, *feature_stats) for name, feature_stats in stats.items()}
    )


def _compute_mean_and_stddev(
    train_df: DataFrame, features: Sequence[str]
) -> dict[str, tuple[float, float]]:
    moments = feature_moments(train_df, features).collect()
    return {
        features[row.feature_no]: (row.mean, math.sqrt(row.variance) or 1.0)
        for row in moments
    }
