"""Streaming jobs match the batch result after several micro-batches, a crash and a restart."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from arrears.models.scorer import Scorer
from arrears.plans import streams_sql, training_sql, uploads_sql
from arrears.sources import tables
from arrears.sources.batch_table import BatchTable
from arrears.sources.splits import get_test_rows
from arrears.streaming import bayes, scores, uploads
from arrears.streaming.runner import read_stream
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def rough_run(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job on one file, crash it right after it writes the second, and restart it with a backdated third."""

    def run(table_name, schema, job):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        first, second, third = sorted(
            Path(awkward_dir, f"{table_name}.parquet").iterdir()
        )
        original_apply = BatchTable.apply

        def apply_and_crash(*args):
            original_apply(*args)
            raise RuntimeError("stopped by the test")

        def ingest_file(file, **utime_kwargs):
            os.utime(shutil.copy(file, landing_dir), **utime_kwargs)
            return job(read_stream(spark, str(landing_dir), schema, files_per_batch=1))

        ingest_file(third)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(BatchTable, "apply", apply_and_crash)
            ingest_file(first)
        return ingest_file(second, times=(10**9, 10**9))

    return run


def test_uploaded_lines_are_scored_exactly_once(spark, rough_run, awkward_dir, output):
    scorer = Scorer.load(spark, awkward_dir, "boosting")
    scored_df = rough_run(
        "upload_lines",
        tables.UPLOAD_LINES_SCHEMA,
        lambda lines: uploads.score_upload_stream(lines, scorer, output),
    )
    assert_same_rows(scored_df, run_sql(streams_sql.STREAM_SCORE_UPLOADS, awkward_dir))


def test_uploaded_lines_are_counted_and_quarantined_exactly_once(
    spark, rough_run, awkward_dir, output
):
    counts_df = rough_run(
        "upload_lines",
        tables.UPLOAD_LINES_SCHEMA,
        lambda lines: uploads.audit_upload_stream(lines, output),
    )
    assert_same_rows(counts_df, run_sql(streams_sql.STREAM_UPLOAD_AUDIT, awkward_dir))
    invalid_sql = f"SELECT upload_id, line_no, status AS reason FROM ({uploads_sql.PARSED_LINES}) WHERE status != 'usable'"
    quarantine_df = BatchTable(
        spark, f"{output}/quarantine", uploads.QUARANTINE_SCHEMA
    ).read()
    assert_same_rows(quarantine_df.drop("line_text"), run_sql(invalid_sql, awkward_dir))


def test_late_and_duplicate_rows_do_not_overwrite_latest_score(
    rough_run, awkward_dir, output
):
    latest_df = rough_run(
        "model_scores",
        tables.MODEL_SCORES_SCHEMA,
        lambda log: scores.track_latest_scores(log, output),
    )
    assert_same_rows(latest_df, run_sql(streams_sql.STREAM_LATEST_SCORES, awkward_dir))


def test_daily_metrics_count_each_prediction_once_by_event_date(
    rough_run, awkward_dir, output
):
    daily_df = rough_run(
        "model_scores",
        tables.MODEL_SCORES_SCHEMA,
        lambda log: scores.track_daily_metrics(log, output),
    )
    assert_same_rows(daily_df, run_sql(streams_sql.STREAM_DAILY_METRICS, awkward_dir))


def test_streaming_model_matches_batch_model(
    spark, rough_run, awkward_dir, splits, output
):
    model_df = rough_run(
        "feature_splits",
        tables.FEATURE_SPLITS_SCHEMA,
        lambda df: bayes.track_bayes_model(df, output),
    )
    assert_same_rows(model_df, run_sql(streams_sql.STREAM_BAYES_FIT, awkward_dir))
    scored_df = Scorer.load(spark, f"{output}/models/2").score(
        get_test_rows(splits).filter("NOT education_others")
    )
    included_ids_sql = "SELECT id FROM feature_splits WHERE NOT education_others"
    expected = run_sql(
        f"SELECT * FROM ({training_sql.BAYES_CLASSIFIER}) WHERE id IN ({included_ids_sql})",
        awkward_dir,
    )
    assert_same_rows(scored_df, expected, atol=1.1e-9)
