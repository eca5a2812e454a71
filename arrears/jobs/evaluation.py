"""Evaluation jobs: metrics, classification report, confusion matrix and curves for one model or a whole score log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import finite_or_null
from arrears.operators import curves, distributions, metrics
from arrears.operators.ordering import over
from arrears.operators.rows import Lookup, full_outer_join
from arrears.operators.score_log import deduplicate_events
from arrears.sources.tables import write_tables
from arrears.sources.workspace import materialize

SCORE_BINS = 20
RUN_KEYS = ["run_id"]


def build_evaluation_tables(
    scored_df: DataFrame, keys: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the per-group evaluation tables from (label, prediction, score) rows, keyed by table name.

    The predictions are scanned once and aggregated into counts that all tables share. Groups without scores have no
    curves.
    """
    counts_df = materialize(
        scored_df.groupBy(*keys, "label", "prediction", "score").agg(
            F.count("*").alias("n")
        )
    )
    confusion_counts = metrics.confusion_counts(counts_df, keys, weight="n")
    thresholds_df = materialize(curves.threshold_counts(counts_df, keys, weight="n"))
    auc_df = curves.curve_areas(thresholds_df, keys).select(
        *keys, "roc_auc", "average_precision", "mean_precision"
    )
    return {
        "metrics": full_outer_join(
            [metrics.binary_metrics(confusion_counts), auc_df], keys
        ),
        "confusion_matrix": metrics.confusion_matrix(confusion_counts),
        "classification_report": metrics.classification_report(confusion_counts),
        "roc_curve": curves.roc_curve(thresholds_df, keys),
        "precision_recall_curve": curves.precision_recall_curve(thresholds_df, keys),
    }


def evaluate_predictions(scored_df: DataFrame, output: str) -> DataFrame:
    """Write the evaluation tables for one model's predictions and return its metrics."""
    return write_tables(build_evaluation_tables(scored_df), output)["metrics"]


def evaluate_runs(log_df: DataFrame, runs_df: DataFrame, output: str) -> DataFrame:
    """Write the evaluation tables for every run in ``runs_df`` and return the metrics, one row per run."""
    matched_df = Lookup.of(runs_df.select(*RUN_KEYS).distinct(), RUN_KEYS).attach_to(
        log_df, spread_by="score_id"
    )
    tables = build_evaluation_tables(deduplicate_events(matched_df), RUN_KEYS)
    tables["metrics"] = runs_df.join(tables["metrics"], RUN_KEYS, "left").selectExpr(
        *runs_df.columns,
        "coalesce(n, 0) AS n",
        *metrics.METRIC_EXPRS,
        "roc_auc",
        "average_precision",
    )
    return write_tables(tables, output)["metrics"]


def compare_variants(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return every run in ``runs_df`` with its ROC AUC and its rank by AUC within its ``model_kind``."""
    auc_df = curves.curve_areas(
        curves.threshold_counts(deduplicate_events(log_df), RUN_KEYS), RUN_KEYS
    )
    rank_expr = (
        f"row_number() {over(['model_kind'], 'roc_auc DESC NULLS LAST, run_id')}"
    )
    return runs_df.join(auc_df, RUN_KEYS, "left").selectExpr(
        *runs_df.columns,
        "coalesce(positives + negatives, 0) AS n",
        "roc_auc",
        f"IF(roc_auc IS NULL, NULL, {rank_expr}) AS rank_no",
    )


def prepare_score_chart(
    scored_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Lookup]:
    """Return the value counts and chart axis of each group's finite scores, for ``histogram`` and ``density``."""
    values_df = scored_df.selectExpr(*keys, "score AS value").filter(
        f"{finite_or_null('value')} IS NOT NULL"
    )
    counts_df = distributions.count_values(values_df, keys)
    return counts_df, distributions.value_axes(counts_df, keys, str(SCORE_BINS))


def build_distribution_tables(
    scored_df: DataFrame, keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the per-group ``score_histogram`` and ``score_density`` tables."""
    chart_data = prepare_score_chart(scored_df, keys)
    return {
        "score_histogram": distributions.histogram(*chart_data),
        "score_density": distributions.density(*chart_data),
    }


def score_distributions(log_df: DataFrame, output: str) -> DataFrame:
    """Write each run's ``score_histogram`` and ``score_density``, and return the histogram."""
    return write_tables(
        build_distribution_tables(deduplicate_events(log_df), RUN_KEYS), output
    )["score_histogram"]
