"""Queries that evaluate each model run from its prediction log."""

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import evaluation
from arrears.jobs.evaluation import RUN_KEYS
from arrears.operators import curves, distributions, metrics, score_log
from arrears.sources.tables import read_table
from arrears.sources.workspace import new_scratch_path


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to each account's actual outcome, dropping unmatched predictions."""
    return score_log.attach_outcomes(
        _read_score_log(spark, data_dir), read_table(spark, data_dir, "card_accounts")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return metrics.confusion_matrix(_counts(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and default rates for each run."""
    return metrics.binary_metrics(_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run, plus accuracy and macro and weighted averages."""
    return metrics.classification_report(_counts(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's default rates, precision and recall by sex, education and marital status."""
    segments_df = score_log.metrics_by_segment(
        _read_score_log(spark, data_dir), read_table(spark, data_dir, "card_accounts")
    )
    metric_columns = [
        "actual_default_rate",
        "predicted_default_rate",
        "precision",
        "recall",
    ]
    return segments_df.select("run_id", "feature", "level", "n", *metric_columns)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each run, dropping redundant points."""
    return curves.roc_curve(_compute_threshold_counts(spark, data_dir), RUN_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold for each run."""
    return curves.precision_recall_curve(
        _compute_threshold_counts(spark, data_dir), RUN_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return curves.curve_areas(
        _compute_threshold_counts(spark, data_dir), RUN_KEYS
    ).select("run_id", "positives", "negatives", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.002, without sorting."""
    return curves.approx_roc_auc(_read_unique_events(spark, data_dir), RUN_KEYS)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision and the unweighted mean precision for each run."""
    areas_df = curves.curve_areas(_compute_threshold_counts(spark, data_dir), RUN_KEYS)
    return areas_df.select(
        "run_id", "n_thresholds", "average_precision", "mean_precision"
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's 20-bin score histogram and density curve, and return the histograms."""
    return evaluation.score_distributions(
        _read_score_log(spark, data_dir), new_scratch_path(spark, "score-distributions")
    )


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each run's scores, scaled to overlay its histogram."""
    return distributions.density(
        *evaluation.prepare_score_chart(_read_unique_events(spark, data_dir), RUN_KEYS)
    )


def compare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by ROC AUC within each model type."""
    return evaluation.compare_variants(
        _read_score_log(spark, data_dir), read_table(spark, data_dir, "model_runs")
    )


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full evaluation of each run in ``model_runs`` and return its metrics."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return evaluation.evaluate_runs(
        _read_score_log(spark, data_dir), runs_df, new_scratch_path(spark, "evaluation")
    )


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _read_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_log.deduplicate_events(_read_score_log(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_read_unique_events(spark, data_dir), RUN_KEYS)


def _compute_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(_read_unique_events(spark, data_dir), RUN_KEYS)
