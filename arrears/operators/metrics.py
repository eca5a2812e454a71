"""Binary classification metrics, with label 1 (default) as the positive class.

``confusion_counts`` scans the predictions once, with map-side aggregation. The reports are projections of its output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import safe_divide

# A row is predicted to default if its score is above this threshold.
DECISION_THRESHOLD = 0.5
# The (label, prediction) of each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
_N = "(tp + fp + fn + tn)"


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": safe_divide(tp, f"{tp} + {fp}"),
        "recall": safe_divide(tp, f"{tp} + {fn}"),
        "f1": safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


# SQL expression for each metric in terms of tp, fp, fn and tn. Division by zero returns 0.
METRIC_EXPRS = {
    "accuracy": safe_divide("tp + tn", _N),
    **_class_metric_exprs("tp", "fp", "fn"),
    "actual_default_rate": safe_divide("tp + fn", _N),
    "predicted_default_rate": safe_divide("tp + fp", _N),
}


def metric_columns(*names: str) -> list[str]:
    """Return aliased SQL expressions that compute the named metrics from the tp, fp, fn and tn columns."""
    return [f"{METRIC_EXPRS[name]} AS {name}" for name in names]


def confusion_count_exprs(weight: str = "1") -> list[str]:
    """Return aggregate expressions for tp, fp, fn and tn, weighting each row by ``weight``."""
    return [
        f"coalesce(sum(IF(label = {label} AND prediction = {prediction}, {weight}, 0)), 0) AS {cell}"
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def confusion_counts(
    scored_df: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count tp, fp, fn and tn per group, using only rows whose label and prediction are both 0 or 1."""
    valid_df = scored_df.filter("label IN (0, 1) AND prediction IN (0, 1)")
    return valid_df.groupBy(*keys).agg(*map(F.expr, confusion_count_exprs(weight)))


def roll_up_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``confusion_counts`` to a coarser grain."""
    return counts_df.groupBy(*keys).agg(
        *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
    )


def binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and the actual and predicted default rates from ``confusion_counts``."""
    return counts_df.selectExpr(
        *_get_group_keys(counts_df),
        f"{_N} AS n",
        *CONFUSION_CELLS,
        *metric_columns(*METRIC_EXPRS),
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot ``confusion_counts`` to one row per label and prediction, with its percentage of the group."""
    stack_args = ", ".join(
        f"{label}, {prediction}, {cell}, {safe_divide(f'100D * {cell}', _N)}"
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        *_get_group_keys(counts_df),
        f"stack(4, {stack_args}) AS (label, prediction, n, percent)",
    )


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages, from ``confusion_counts``."""
    negative_metrics = list(_class_metric_exprs("tn", "fn", "fp").values())
    positive_metrics = list(_class_metric_exprs("tp", "fp", "fn").values())
    metric_pairs = list(zip(negative_metrics, positive_metrics))
    entries = {
        "0": [*negative_metrics, "tn + fp"],
        "1": [*positive_metrics, "tp + fn"],
        "accuracy": ["NULL", "NULL", METRIC_EXPRS["accuracy"], _N],
        "macro avg": [*(f"({neg} + {pos}) / 2" for neg, pos in metric_pairs), _N],
        "weighted avg": [
            *(
                safe_divide(f"{neg} * (tn + fp) + {pos} * (tp + fn)", _N)
                for neg, pos in metric_pairs
            ),
            _N,
        ],
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(values)}" for entry, values in entries.items()
    )
    return counts_df.selectExpr(
        *_get_group_keys(counts_df),
        f"stack(5, {stack_args}) AS (entry, precision, recall, f1, support)",
    )


def prediction_counts(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count 'No Default' and 'Default' predictions per group, including zero counts."""
    counts_df = scored_df.groupBy(*keys).agg(
        *(F.expr(f"count_if(prediction = {pred}) AS n_{pred}") for pred in (0, 1))
    )
    return counts_df.selectExpr(
        *keys, "stack(2, 'No Default', n_0, 'Default', n_1) AS (outcome, n)"
    )


def _get_group_keys(counts_df: DataFrame) -> list[str]:
    return [name for name in counts_df.columns if name not in CONFUSION_CELLS]
