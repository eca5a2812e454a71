"""Queries that validate, prepare and score uploaded files using the models saved in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import scoring
from arrears.jobs.training import fit_untuned
from arrears.models.scorer import Scorer
from arrears.operators import uploads
from arrears.sources.splits import get_train_rows
from arrears.sources.tables import read_table
from arrears.sources.workspace import new_scratch_path


def check_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout, size and missing required columns of each upload."""
    return uploads.check_headers(_lines(spark, data_dir))


def upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each upload."""
    return uploads.infer_column_types(_lines(spark, data_dir))


def prepare_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each usable uploaded line, raw or encoded, to the 42 features."""
    return scoring.prepare_uploads(
        _lines(spark, data_dir), new_scratch_path(spark, "prepared-uploads")
    )


def score_uploads_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploaded lines with the saved PCA projection and naive Bayes model."""
    return _score(spark, data_dir, Scorer.load(spark, data_dir, "bayes"))


def score_uploads_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploaded lines with the saved PCA projection and boosted trees."""
    return _score(spark, data_dir, Scorer.load(spark, data_dir, "boosting"))


def score_uploads_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploaded lines with both the saved decision tree and the saved random forest."""
    scorers = [Scorer.load(spark, data_dir, kind) for kind in ("tree", "forest")]
    return scoring.score_uploads_with_models(
        _lines(spark, data_dir), scorers, new_scratch_path(spark, "scored-uploads")
    )


def score_uploads_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploaded lines with k-NN (k=10) fitted on the stored training set."""
    return _score(
        spark,
        data_dir,
        fit_untuned(
            get_train_rows(read_table(spark, data_dir, "feature_splits")), "knn"
        ),
    )


def upload_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predicted defaults and non-defaults per upload, using the saved naive Bayes model."""
    return scoring.count_predictions_by_upload(
        _lines(spark, data_dir), Scorer.load(spark, data_dir, "bayes")
    )


def retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain naive Bayes on all accounts, save and reload the model, then score the uploaded lines."""
    accounts = read_table(spark, data_dir, "card_accounts")
    return scoring.retrain_and_score(
        accounts, _lines(spark, data_dir), new_scratch_path(spark, "retrained")
    )


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all complete raw accounts with the saved decision tree, write the evaluation and return the scores."""
    accounts = read_table(spark, data_dir, "card_accounts")
    scorer = Scorer.load(spark, data_dir, "tree")
    return scoring.score_table(
        accounts, scorer, new_scratch_path(spark, "scored-accounts")
    )


def score_account_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a seeded sample of exactly 200 raw accounts with the saved random forest."""
    accounts = read_table(spark, data_dir, "card_accounts")
    scorer = Scorer.load(spark, data_dir, "forest")
    return scoring.score_account_sample(
        accounts, scorer, new_scratch_path(spark, "sample")
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def _score(spark: SparkSession, data_dir: str, scorer: Scorer) -> DataFrame:
    return scoring.score_uploads(
        _lines(spark, data_dir), scorer, new_scratch_path(spark, "scored-uploads")
    )
