"""Feature selection by minimum redundancy and maximum relevance (mRMR; Ding and Peng, 2005).

Spark computes the pairwise mutual information once. Greedy selection then runs on that small matrix on the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.sql import feature_group, literal_array
from arrears.operators.information import (
    EPSILON,
    to_symmetric_matrix,
    mutual_info_matrix,
    label_mutual_info,
)
from arrears.operators.neighbor_information import (
    neighbor_redundancy,
    neighbor_relevance,
)
from arrears.operators.ordering import rank_features
from arrears.operators.scaling import varying_features
from arrears.schema import NUMERIC_COLUMNS
from arrears.sources.tables import create_small_df

PINNED_FEATURE = "avg_bill"
RANKED_FEATURES = 20
SELECTED_FEATURES = 15
# Scores within this relative tolerance of the best are treated as tied. Ties are broken by feature order.
_TIE_TOLERANCE = 1e-6


class SelectionStep(NamedTuple):
    """A selected feature, its relevance, and its mean redundancy with the previously selected features, if any."""

    feature: str
    relevance: float
    redundancy: float | None


@dataclass(frozen=True)
class MutualInformation:
    """Mutual information of the non-constant features with the label and with each other, in feature order.

    Redundancy below ``resolution`` is indistinguishable from zero and is clamped to ``resolution``.
    """

    relevance: dict[str, float]
    redundancy: np.ndarray
    resolution: float = EPSILON


def binned_information(table: DataFrame, features: Sequence[str]) -> MutualInformation:
    """Estimate relevance and redundancy from binned joint counts computed in one pass."""
    nonconstant_features = varying_features(table, features)
    mi_matrix = (
        mutual_info_matrix(table, [*nonconstant_features, "label"])
        if nonconstant_features
        else np.zeros((1, 1))
    )
    return MutualInformation(
        dict(zip(nonconstant_features, mi_matrix[-1])), mi_matrix[:-1, :-1]
    )


def neighbor_information(
    table: DataFrame, features: Sequence[str], k: int = 10
) -> MutualInformation:
    """Estimate relevance and redundancy from the k nearest neighbours, with a resolution of about 1 / sqrt(rows)."""
    nonconstant_features = varying_features(table, features)
    relevance = dict(neighbor_relevance(table, nonconstant_features, k).collect())
    return MutualInformation(
        {name: relevance[i] or 0.0 for i, name in enumerate(nonconstant_features)},
        to_symmetric_matrix(
            neighbor_redundancy(table, nonconstant_features, k),
            len(nonconstant_features),
        ),
        resolution=1 / math.sqrt(table.count() or 1),
    )


ESTIMATORS = {"bins": binned_information, "neighbors": neighbor_information}


def binned_relevance(table: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Compute only the relevance of the non-constant features, preserving their input order."""
    mi_by_feature = dict(
        label_mutual_info(table, features).select("feature", "mutual_info").collect()
    )
    return {name: mi_by_feature[name] for name in varying_features(table, features)}


def mrmr_steps(
    mutual_info: MutualInformation, count: int = RANKED_FEATURES
) -> list[SelectionStep]:
    """Take the most relevant feature, then again and again the best by relevance over mean redundancy."""
    names = list(mutual_info.relevance)
    relevance = np.array(list(mutual_info.relevance.values()))
    selected_indices, steps = [], []
    for _ in range(min(count, len(names))):
        redundancy = (
            mutual_info.redundancy[:, selected_indices].mean(axis=1)
            if selected_indices
            else np.ones(len(names))
        )
        scores = relevance / np.maximum(redundancy, mutual_info.resolution)
        scores[selected_indices] = -np.inf
        best_idx = int(np.argmax(scores >= scores.max() * (1 - _TIE_TOLERANCE)))
        steps.append(
            SelectionStep(
                names[best_idx],
                relevance[best_idx],
                redundancy[best_idx] if selected_indices else None,
            )
        )
        selected_indices.append(best_idx)
    return steps


def sort_by_relevance(relevance: dict[str, float]) -> list[str]:
    """Sort the features by descending relevance, preserving input order for ties."""
    remaining, ranked = dict(relevance), []
    while remaining:
        max_relevance = max(remaining.values())
        ranked.append(
            next(
                name
                for name, value in remaining.items()
                if value >= max_relevance - EPSILON
            )
        )
        del remaining[ranked[-1]]
    return ranked


def select_features(
    mutual_info: MutualInformation,
    count: int = SELECTED_FEATURES,
    pinned: str = PINNED_FEATURE,
) -> list[str]:
    """Select ``count`` features by mRMR, reserving one slot for the pinned feature unless it is constant.

    If mRMR already selects the pinned feature, the slot goes to the most relevant remaining feature.
    """
    has_pinned = pinned in mutual_info.relevance
    selected = [step.feature for step in mrmr_steps(mutual_info, count - has_pinned)]
    candidates = [
        name
        for name in (pinned, *sort_by_relevance(mutual_info.relevance))
        if name not in selected
    ]
    return selected + candidates[:has_pinned]


def top_features(
    relevance: dict[str, float],
    count: int = RANKED_FEATURES,
    pinned: str = PINNED_FEATURE,
) -> list[str]:
    """Select ``count`` features by relevance alone, ending with the pinned feature unless it is constant."""
    pinned_features = [pinned] if pinned in relevance else []
    return [name for name in sort_by_relevance(relevance) if name != pinned][
        : count - len(pinned_features)
    ] + pinned_features


def steps_table(spark: SparkSession, steps: Sequence[SelectionStep]) -> DataFrame:
    rows = [(step_no, *step) for step_no, step in enumerate(steps, start=1)]
    return create_small_df(
        spark, rows, "step int, feature string, relevance double, redundancy double"
    )


def selection_summary(
    spark: SparkSession, relevance: dict[str, float], selected: Sequence[str]
) -> DataFrame:
    """Rank the selected features by descending relevance and add their feature group and type."""
    rows = [
        (i, name, value)
        for i, (name, value) in enumerate(relevance.items())
        if name in selected
    ]
    relevance_df = create_small_df(
        spark, rows, "feature_no int, feature string, mutual_info double"
    )
    return rank_features(relevance_df, [], "mutual_info", EPSILON).selectExpr(
        "feature",
        "rank_no",
        f"{feature_group('feature')} AS feature_group",
        f"IF(array_contains({literal_array(NUMERIC_COLUMNS)}, feature), 'Numerical', 'Discrete') AS feature_type",
        "mutual_info",
    )


def group_counts(summary_df: DataFrame, num_available: int) -> DataFrame:
    """Count the features per group in a ``selection_summary`` and add the percent reduction from ``num_available``."""
    counts_df = summary_df.groupBy("feature_group").agg(
        F.expr("int(count(*)) AS n_selected")
    )
    return counts_df.selectExpr(
        "*",
        f"100 * (1 - sum(n_selected) OVER () / {num_available}) AS reduction_percent",
    )
