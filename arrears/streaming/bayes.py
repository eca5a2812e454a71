"""Incrementally update a naive Bayes model from a stream of training rows."""

from pyspark.sql import DataFrame

from arrears.models.bayes import GaussianBayes, bayes_parameters
from arrears.models.scorer import Scorer
from arrears.operators.moments import feature_moments, pool_moments
from arrears.operators.rows import with_feature_names
from arrears.schema import FEATURES
from arrears.sources.batch_table import BatchTable
from arrears.sources.splits import get_train_rows
from arrears.streaming.runner import run_stream

MOMENTS_SCHEMA = "label int, feature_no int, n bigint, mean double, variance double, min_value double, max_value double"


def track_bayes_model(
    splits_df: DataFrame, output: str, trigger_interval: str | None = None
) -> DataFrame:
    """Save a scoring model to ``models/<batch_id>`` after each micro-batch, and return the final parameters.

    Each micro-batch is aggregated into moments per label and feature. Pooling these gives the model for all rows
    seen so far, without rereading earlier batches.
    """
    spark = splits_df.sparkSession
    moments_table = BatchTable(
        spark,
        f"{output}/moments",
        MOMENTS_SCHEMA,
        lambda df: pool_moments(df, ["label"]),
    )

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        moments_table.apply(batch_id, feature_moments(batch_df, FEATURES, ["label"]))
        Scorer(GaussianBayes.from_moments(moments_table.read())).save(
            spark, f"{output}/models/{batch_id}"
        )

    run_stream(get_train_rows(splits_df), output, update_model, trigger_interval)
    return with_feature_names(bayes_parameters(moments_table.read()), FEATURES)
