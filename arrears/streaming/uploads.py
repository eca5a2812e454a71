"""Score and audit a stream of uploaded lines. Each line is counted exactly once, even if it is redelivered or late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import utc_date
from arrears.models.scorer import Scorer
from arrears.operators.uploads import (
    LINE_KEY,
    deduplicate_lines,
    parse_upload_lines,
    parse_valid_lines,
)
from arrears.sources.batch_table import BatchTable
from arrears.sources.workspace import cached
from arrears.streaming.runner import run_stream

PREDICTIONS_SCHEMA = "upload_id bigint, line_no bigint, uploaded_at timestamp, id string, score double, prediction int"
QUARANTINE_SCHEMA = "upload_id bigint, line_no bigint, reason string, line_text string"
DAILY_COUNTS_SCHEMA = "upload_day date, status string, n bigint"

_UPLOAD_EVENT_KEY = (*LINE_KEY, "uploaded_at")


def score_upload_stream(
    lines_df: DataFrame,
    scorer: Scorer,
    output: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append a prediction for every valid line to ``predictions``, and return that table."""
    predictions_table = BatchTable(
        lines_df.sparkSession, f"{output}/predictions", PREDICTIONS_SCHEMA
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df = parse_valid_lines(batch_df, _UPLOAD_EVENT_KEY, are_distinct=True)
            predictions_table.apply(
                batch_id, scorer.score(valid_df, keep=[*_UPLOAD_EVENT_KEY, "id"])
            )

    run_stream(deduplicate_lines(lines_df), output, score_batch, trigger_interval)
    return predictions_table.read()


def audit_upload_stream(
    lines_df: DataFrame, output: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append invalid lines to ``quarantine``, and maintain and return ``daily_counts`` of lines by status."""
    quarantine_table = BatchTable(
        lines_df.sparkSession, f"{output}/quarantine", QUARANTINE_SCHEMA
    )
    counts_table = BatchTable(
        lines_df.sparkSession,
        f"{output}/daily_counts",
        DAILY_COUNTS_SCHEMA,
        _aggregate_daily_counts,
    )

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            status_df = parse_upload_lines(
                batch_df, [*_UPLOAD_EVENT_KEY, "line_text"], are_distinct=True
            ).selectExpr(
                *_UPLOAD_EVENT_KEY,
                "status",
                "IF(status = 'usable', NULL, line_text) AS line_text",
            )
            with cached(status_df):
                invalid_df = status_df.filter("status != 'usable'")
                quarantine_table.apply(
                    batch_id,
                    invalid_df.selectExpr(*LINE_KEY, "status AS reason", "line_text"),
                )
                upload_day_expr = f"{utc_date('uploaded_at')} AS upload_day"
                counts_table.apply(
                    batch_id, status_df.selectExpr(upload_day_expr, "status", "1L AS n")
                )

    run_stream(deduplicate_lines(lines_df), output, audit_batch, trigger_interval)
    return counts_table.read()


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("upload_day", "status").agg(F.sum("n").alias("n"))
