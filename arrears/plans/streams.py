"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from arrears.models.scorer import Scorer
from arrears.sources.tables import (
    FEATURE_SPLITS_SCHEMA,
    MODEL_SCORES_SCHEMA,
    UPLOAD_LINES_SCHEMA,
    table_path,
)
from arrears.sources.workspace import new_scratch_path
from arrears.streaming.bayes import track_bayes_model
from arrears.streaming.runner import read_stream
from arrears.streaming.scores import track_daily_metrics, track_latest_scores
from arrears.streaming.uploads import audit_upload_stream, score_upload_stream


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each usable uploaded line exactly once with the saved boosted trees."""
    lines = read_stream(
        spark, table_path(data_dir, "upload_lines"), UPLOAD_LINES_SCHEMA
    )
    return score_upload_stream(
        lines,
        Scorer.load(spark, data_dir, "boosting"),
        new_scratch_path(spark, "upload-scores"),
    )


def stream_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable, incomplete, malformed and rejected lines per day."""
    lines = read_stream(
        spark, table_path(data_dir, "upload_lines"), UPLOAD_LINES_SCHEMA
    )
    return audit_upload_stream(lines, new_scratch_path(spark, "upload-audit"))


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each account and model."""
    score_events = read_stream(
        spark, table_path(data_dir, "model_scores"), MODEL_SCORES_SCHEMA
    )
    return track_latest_scores(score_events, new_scratch_path(spark, "latest-scores"))


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, recall and predicted default rate per model and day."""
    score_events = read_stream(
        spark, table_path(data_dir, "model_scores"), MODEL_SCORES_SCHEMA
    )
    return track_daily_metrics(score_events, new_scratch_path(spark, "daily-metrics"))


def stream_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes incrementally over micro-batches and return its parameters."""
    splits = read_stream(
        spark, table_path(data_dir, "feature_splits"), FEATURE_SPLITS_SCHEMA
    )
    return track_bayes_model(splits, new_scratch_path(spark, "bayes-stream"))
