"""Stream the prediction log to maintain the latest prediction per account and daily metrics per model run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import utc_date
from arrears.operators.metrics import (
    CONFUSION_CELLS,
    confusion_count_exprs,
    metric_columns,
)
from arrears.operators.score_log import latest_scores
from arrears.sources.batch_table import BatchTable
from arrears.streaming.runner import run_stream

LATEST_SCORES_SCHEMA = "run_id bigint, id bigint, score_id bigint, scored_at timestamp, prediction int, score double"
DAILY_METRICS_SCHEMA = """run_id bigint, score_day date, n bigint, flagged bigint, tp bigint, fp bigint, fn bigint, tn bigint,
                   predicted_default_rate double, recall double"""

_DAILY_METRICS_KEY = ["run_id", "score_day"]


def track_latest_scores(
    log_df: DataFrame, output: str, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert each run's most recent prediction per account into ``latest_scores``, and return that table.

    The upsert keeps the latest record regardless of arrival order, so the streaming query is stateless.
    """
    latest_table = BatchTable(
        log_df.sparkSession,
        f"{output}/latest_scores",
        LATEST_SCORES_SCHEMA,
        latest_scores,
        ["run_id", "id"],
    )
    run_stream(
        log_df.drop("label"),
        output,
        lambda batch_df, batch_id: latest_table.apply(batch_id, batch_df),
        trigger_interval,
    )
    return latest_table.read()


def track_daily_metrics(
    log_df: DataFrame, output: str, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain and return ``daily_metrics``: each run's counts, recall and predicted default rate per UTC day.

    Late rows are counted under their event date, and redelivered rows are deduplicated by ``score_id``.
    """
    metrics_table = BatchTable(
        log_df.sparkSession,
        f"{output}/daily_metrics",
        DAILY_METRICS_SCHEMA,
        _aggregate_daily_metrics,
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(
            "run_id", F.expr(utc_date("scored_at")).alias("score_day")
        )
        counts_df = grouped.agg(
            *map(
                F.expr,
                [
                    "count(*) AS n",
                    "sum(prediction) AS flagged",
                    *confusion_count_exprs(),
                ],
            )
        )
        metrics_table.apply(batch_id, _add_rate_columns(counts_df))

    predictions_df = log_df.filter("prediction IN (0, 1)").drop("id", "score")
    run_stream(
        predictions_df.dropDuplicates(["score_id"]),
        output,
        update_metrics,
        trigger_interval,
    )
    return metrics_table.read().drop("flagged")


def _aggregate_daily_metrics(metrics_df: DataFrame) -> DataFrame:
    return _add_rate_columns(
        metrics_df.groupBy(*_DAILY_METRICS_KEY).agg(
            *(F.sum(name).alias(name) for name in ("n", "flagged", *CONFUSION_CELLS))
        )
    )


def _add_rate_columns(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "*", "flagged / n AS predicted_default_rate", *metric_columns("recall")
    )
