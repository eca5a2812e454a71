"""Deduplicate the prediction log and join it to the accounts table.

Both tables grow over time, so neither gets a broadcast hint. They are shuffle-joined on the account id,
with only the required columns selected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.cells import to_binary_label
from arrears.operators.cleaning import clean, coerce_numbers, normalize_columns
from arrears.operators.metrics import (
    CONFUSION_CELLS,
    roll_up_counts,
    binary_metrics,
    confusion_counts,
)
from arrears.operators.rows import find_hot_keys, skew_join, latest_per_key
from arrears.schema import CATEGORY_CODES

_SCORE = "nanvl(score, NULL) AS score"


def deduplicate_events(log_df: DataFrame) -> DataFrame:
    """Deduplicate scoring events by ``score_id``, since an event may be delivered more than once."""
    return log_df.dropDuplicates(["score_id"])


def attach_outcomes(log_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Inner join each event to its account's ground-truth ``outcome``, which is null unless the label is 0 or 1."""
    labels_df = coerce_numbers(
        normalize_columns(accounts_df).select("id", "label"), ["label"]
    )
    outcomes_df = labels_df.selectExpr("id", f"{to_binary_label('label')} AS outcome")
    joined_df = skew_join(
        deduplicate_events(log_df),
        outcomes_df,
        "id",
        find_hot_keys(log_df, "id"),
        spread_by="score_id",
    )
    return joined_df.selectExpr(
        "score_id", "run_id", "id", "prediction", _SCORE, "outcome"
    )


def metrics_by_segment(log_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Compute ``binary_metrics`` per run and level of sex, education and marriage, for accounts with complete data.

    The log is pre-aggregated by account and run before the join, so no account becomes a hot key.
    """
    segments_df = clean(
        accounts_df.withColumn("account", F.col("id")), keep=["account"]
    ).selectExpr("account AS id", *CATEGORY_CODES)
    counts_df = confusion_counts(deduplicate_events(log_df), ["id", "run_id"]).join(
        segments_df, "id"
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in CATEGORY_CODES)
    unpivoted_df = counts_df.selectExpr(
        "run_id",
        *CONFUSION_CELLS,
        f"stack({len(CATEGORY_CODES)}, {stack_args}) AS (feature, level)",
    )
    return binary_metrics(roll_up_counts(unpivoted_df, ["run_id", "feature", "level"]))


def latest_scores(log_df: DataFrame) -> DataFrame:
    """Return the latest prediction for each run and account, breaking ties by the highest ``score_id``."""
    valid_df = log_df.filter("id IS NOT NULL AND prediction IS NOT NULL")
    events_df = valid_df.selectExpr(
        "run_id", "id", "score_id", "scored_at", "prediction", _SCORE
    )
    return latest_per_key(events_df, ["run_id", "id"], ["scored_at", "score_id"])
