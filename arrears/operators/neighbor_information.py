"""Mutual information, in nats, estimated from nearest-neighbour distances over the whole table without binning.

Uses the estimator of Ross (PLoS ONE, 2014) for a discrete and a continuous variable, and that of Kraskov,
Stögbauer and Grassberger (Phys. Rev. E, 2004) for two continuous variables. Ties are broken by seeded jitter that
never reorders distinct values or distances.
"""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.draws import random_bits
from arrears.functions.special import digamma
from arrears.functions.sql import vector
from arrears.operators.information import pairwise_mutual_info
from arrears.operators.moments import feature_moments
from arrears.operators.neighbor_counts import NeighborCounts
from arrears.operators.rows import unpivot_features
from arrears.sources.tables import create_small_df

JITTER_SEED = 12345
RANGE_ROWS = 250_000


def neighbor_relevance(
    df: DataFrame,
    features: Sequence[str],
    k: int = 3,
    seed: int = JITTER_SEED,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Estimate each feature's mutual information with the label using Ross's estimator.

    Returns (feature_no, mutual_info). Estimates are null if there is only one class or any class has k rows or fewer.
    """
    label_counts = np.array(
        [row["count"] for row in df.groupBy("label").count().collect()]
    )
    estimates = [None] * len(features)
    if features and len(label_counts) > 1 and label_counts.min() > k:
        num_rows = int(label_counts.sum())
        counts = NeighborCounts(
            _keyed(df, features, ["label"], seed),
            num_rows,
            np.ones(len(features)),
            k,
            range_rows,
        )
        sums = [
            total
            for _, total in sorted(counts.digamma_sums(discrete=1, pairs=[]).items())
        ]
        estimates = [
            max(_level_terms(label_counts, num_rows, k).sum() - total, 0) / num_rows
            for total in sums
        ]
    return create_small_df(
        df.sparkSession, enumerate(estimates), "feature_no int, mutual_info double"
    )


def neighbor_redundancy(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = JITTER_SEED,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Return (a, b, mutual_info) for every pair of features, where ``a`` and ``b`` are indices into ``features``.

    Floating-point columns are treated as continuous and scaled by their standard deviation. Pairs of discrete features
    are computed from their joint counts and need no neighbour search. In a mixed pair, a row that is the only one in
    its level contributes nothing.
    """
    dtypes, num_rows = dict(df.dtypes), df.count()
    continuous = [name for name in features if dtypes[name] in ("float", "double")]
    discrete = [name for name in features if name not in continuous]
    totals = np.zeros((len(features), len(features)))
    if continuous and len(features) > 1 and num_rows > 1:
        k = min(k, num_rows - 1)
        pairs = list(itertools.combinations(range(len(continuous)), 2))
        keyed_df = _keyed(df, continuous, discrete, seed)
        counts = NeighborCounts(
            keyed_df, num_rows, _compute_scale_factors(df, continuous), k, range_rows
        )
        totals[: len(continuous), : len(continuous)] = num_rows * (
            digamma(num_rows) + digamma(k)
        )
        totals[: len(continuous), len(continuous) :] = _level_totals(
            df, discrete, num_rows, k
        )
        for pair, total in counts.digamma_sums(len(discrete), pairs).items():
            totals[min(pair), max(pair)] -= total
    if len(discrete) > 1:
        discrete_mi_df = pairwise_mutual_info(
            df, discrete, list(itertools.combinations(range(len(discrete)), 2))
        )
        for a, b, mutual_info in discrete_mi_df.collect():
            totals[len(continuous) + a, len(continuous) + b] = num_rows * mutual_info

    positions = enumerate(map(features.index, continuous + discrete))
    estimates = totals.clip(min=0) / max(num_rows, 1)
    records = [
        (*sorted([a, b]), estimates[i, j])
        for (i, a), (j, b) in itertools.combinations(positions, 2)
    ]
    return create_small_df(df.sparkSession, records, "a int, b int, mutual_info double")


def _keyed(
    df: DataFrame, continuous: Sequence[str], discrete: Sequence[str], seed: int
) -> DataFrame:
    key_expr = f"{random_bits(seed, 'id')} AS key"
    return df.selectExpr(
        key_expr, f"{vector(continuous)} AS vector", f"{vector(discrete)} AS levels"
    )


def _compute_scale_factors(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Return 1 / stddev per feature, rounded to 20 bits so that equal gaps between integers stay exactly equal."""
    variances = [
        row.variance or 1
        for row in feature_moments(df, features).orderBy("feature_no").collect()
    ]
    mantissas, exponents = np.frexp(1 / np.sqrt(variances))
    return np.ldexp(np.rint(mantissas * 2**20), exponents - 20)


def _level_terms(sizes: np.ndarray, num_rows: int, k: int) -> np.ndarray:
    """Return each level's contribution to Ross's sum, given its size, before subtracting the neighbour-count terms."""
    return (
        sizes
        * (sizes > 1)
        * (digamma(num_rows) + digamma(np.clip(sizes - 1, 1, k)) - digamma(sizes))
    )


def _level_totals(
    df: DataFrame, features: Sequence[str], num_rows: int, k: int
) -> np.ndarray:
    """Sum ``_level_terms`` over the levels of each discrete feature.

    Levels are grouped by size, so at most sqrt(2 * num_rows) rows per feature are collected to the driver.
    """
    level_sizes_df = (
        unpivot_features(df, features)
        .groupBy("feature_no", "value")
        .agg(F.count("*").alias("size"))
    )
    size_counts = level_sizes_df.groupBy("feature_no", "size").count().toArrow()
    feature, size, count = (column.to_numpy() for column in size_counts.columns)
    return np.bincount(feature, count * _level_terms(size, num_rows, k), len(features))
