"""Exact ROC and precision-recall curves and the areas under them, for many models at once.

``threshold_counts`` does the distributed work: it counts labels per distinct score and computes running totals by
score range, so it tolerates data skewed towards one model. Curves and areas are projections and sums of its output.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import finite_or_null, literal_array
from arrears.operators.ordering import over, running_totals, with_ranges
from arrears.sources.workspace import materialize

_IS_VALID_ROW = f"label IN (0, 1) AND {finite_or_null('score')} IS NOT NULL"
_IS_FIRST = "tp = pos AND fp = neg"
_PRECISION = "tp / (tp + fp)"


def threshold_counts(
    scored_df: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count labels per group and distinct score, using only labelled rows with a finite score.

    ``pos`` and ``neg`` count the labels at that ``threshold``, ``pos_next`` and ``neg_next`` at the next lower
    one, ``tp`` and ``fp`` at or above it, and ``positives`` and ``negatives`` in the whole group.
    """
    score_counts_df = materialize(
        scored_df.filter(_IS_VALID_ROW)
        .groupBy(*keys, F.col("score").alias("threshold"))
        .agg(
            F.expr(f"sum(label * {weight}) AS pos"),
            F.expr(f"sum((1 - label) * {weight}) AS neg"),
        )
    )
    totals_df = running_totals(
        with_ranges(score_counts_df, "threshold"),
        keys,
        ["threshold"],
        ["pos", "neg"],
        descending=True,
    )
    return totals_df.withColumnsRenamed(
        {
            "pos_running": "tp",
            "neg_running": "fp",
            "pos_total": "positives",
            "neg_total": "negatives",
        }
    )


def roc_curve(thresholds_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the ROC curve from ``threshold_counts``, starting at (0, 0) and dropping points between identical steps."""
    point = "struct(tp, fp, threshold)"
    origin = "struct(0L AS tp, 0L AS fp, double('inf') AS threshold)"
    vertices_df = thresholds_df.filter(
        f"{_IS_FIRST} OR NOT (pos <=> pos_next AND neg <=> neg_next)"
    )
    points_df = vertices_df.selectExpr(
        *keys,
        "positives",
        "negatives",
        f"inline(IF({_IS_FIRST}, array({origin}, {point}), array({point})))",
    )
    return points_df.selectExpr(
        *keys,
        "tp",
        "fp",
        "threshold",
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
    )


def precision_recall_curve(
    thresholds_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the curve from ``threshold_counts``: one point per threshold, plus an endpoint with no predicted positives."""
    recall = "coalesce(try_divide(tp, positives), 1D)"
    point = f"struct(tp + fp AS flagged, threshold, {_PRECISION} AS precision, {recall} AS recall)"
    endpoint = "struct(0L AS flagged, double(NULL) AS threshold, 1D AS precision, 0D AS recall)"
    return thresholds_df.selectExpr(
        *keys, f"inline(IF({_IS_FIRST}, array({endpoint}, {point}), array({point})))"
    )


def curve_areas(thresholds_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``threshold_counts`` into positives, negatives, n_thresholds and three summary metrics per group.

    ``roc_auc`` is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half.
    ``average_precision`` weights each precision by its increase in recall, and ``mean_precision`` is the unweighted
    mean precision over the precision-recall curve, including the endpoint.
    """
    return thresholds_df.groupBy(*keys).agg(
        F.expr("sum(pos) AS positives"),
        F.expr("sum(neg) AS negatives"),
        F.expr("count(*) AS n_thresholds"),
        F.expr(
            "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
        ),
        F.expr(
            f"sum(pos * ({_PRECISION})) / greatest(sum(pos), 1) AS average_precision"
        ),
        F.expr(f"(1 + sum({_PRECISION})) / (1 + count(*)) AS mean_precision"),
    )


def approx_roc_auc(
    scored_df: DataFrame, keys: Sequence[str] = (), max_error: float = 0.002
) -> DataFrame:
    """Approximate ROC AUC to within ``max_error`` in one pass, without sorting the scores.

    Each label's scores are replaced by evenly spaced quantiles from a mergeable sketch. This shifts the label's
    CDF by at most half a quantile step plus the sketch's rank error, and the AUC by at most the sum of both
    labels' shifts. The bound is rank-based, so it also holds for clustered or tied scores.
    """
    n_quantiles = math.ceil(2 / max_error)
    probabilities = literal_array((i + 0.5) / n_quantiles for i in range(n_quantiles))
    sketches_df = (
        scored_df.filter(_IS_VALID_ROW)
        .groupBy(*keys, "label")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"percentile_approx(score, {probabilities}, {4 * n_quantiles}) AS quantiles"
            ),
        )
    )
    score_counts_df = (
        sketches_df.selectExpr(*keys, "label", "n", "explode(quantiles) AS score")
        .groupBy(*keys, "score")
        .agg(
            F.expr("sum(label) AS pos"),
            F.expr("sum(1 - label) AS neg"),
            F.expr("max(n * label) AS positives"),
            F.expr("max(n * (1 - label)) AS negatives"),
        )
    )
    return (
        score_counts_df.selectExpr("*", f"sum(pos) {over(keys, 'score DESC')} AS tp")
        .groupBy(*keys)
        .agg(
            F.expr("max(positives) AS positives"),
            F.expr("max(negatives) AS negatives"),
            F.expr(
                "try_divide(sum(neg * (tp - pos / 2)), sum(pos) * sum(neg)) AS roc_auc"
            ),
        )
    )
