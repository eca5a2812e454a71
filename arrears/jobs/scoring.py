"""Score new accounts with saved models. Scoring never refits, so each row is scored independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.jobs.evaluation import (
    build_distribution_tables,
    evaluate_predictions,
    build_evaluation_tables,
)
from arrears.jobs.training import fit_untuned
from arrears.models.ensemble import Trees
from arrears.models.scorer import Scorer
from arrears.operators.cleaning import clean, normalize_columns
from arrears.operators.encoding import encode, prepare_table
from arrears.operators.metrics import prediction_counts
from arrears.operators.sampling import SAMPLE_SEED, exact_sample
from arrears.operators.uploads import LINE_KEY, rejected_uploads, parse_valid_lines
from arrears.schema import FEATURES
from arrears.sources.tables import write_table, write_tables
from arrears.sources.workspace import materialize

SAMPLE_SIZE = 200

_LINE_ID_COLUMNS = (*LINE_KEY, "id")


def prepare_uploads(lines: DataFrame, output: str) -> DataFrame:
    """Write the 42 ``features`` of every valid line and the ``rejected_uploads``; return the features."""
    tables = {
        "features": parse_valid_lines(lines),
        "rejected_uploads": rejected_uploads(lines),
    }
    return write_tables(tables, output)["features"]


def score_lines(lines: DataFrame, scorer: Scorer) -> DataFrame:
    """Return a score and prediction for each valid line."""
    return scorer.score(parse_valid_lines(lines), keep=_LINE_ID_COLUMNS)


def score_uploads(lines: DataFrame, scorer: Scorer, output: str) -> DataFrame:
    """Write the ``predictions`` for all valid lines and the ``rejected_uploads``; return the predictions."""
    return _write_predictions(score_lines(lines, scorer), lines, output)


def score_uploads_with_models(
    lines: DataFrame, scorers: Sequence[Scorer], output: str
) -> DataFrame:
    """Like ``score_uploads``, but apply models of distinct kinds in one pass, with a row per line and ``model_kind``."""
    scored = parse_valid_lines(lines)
    kinds = [scorer.classifier.kind for scorer in scorers]
    for kind, scorer in zip(kinds, scorers):
        scored = scorer.score(scored, keep=scored.columns)
        scored = scored.withColumnsRenamed(
            {"score": f"{kind}_score", "prediction": f"{kind}_prediction"}
        )
    stack_args = ", ".join(
        f"'{kind}', id, {kind}_score, {kind}_prediction" for kind in kinds
    )
    unpivot_expr = (
        f"stack({len(kinds)}, {stack_args}) AS (model_kind, id, score, prediction)"
    )
    return _write_predictions(scored.selectExpr(*LINE_KEY, unpivot_expr), lines, output)


def count_predictions_by_upload(lines: DataFrame, scorer: Scorer) -> DataFrame:
    """Count predicted defaults and non-defaults per upload, including rejected uploads."""
    upload_ids = lines.select("upload_id").distinct()
    predictions = score_lines(lines, scorer).select("upload_id", "prediction")
    return prediction_counts(
        predictions.unionByName(upload_ids, allowMissingColumns=True), ["upload_id"]
    )


def retrain_and_score(accounts: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Fit naive Bayes on all complete accounts, save the ``model``, then reload it and score the uploads."""
    spark = accounts.sparkSession
    model_path = f"{output}/model"
    fit_untuned(encode(clean(accounts)), "bayes").save(spark, model_path)
    return score_uploads(lines, Scorer.load(spark, model_path), output)


def score_table(table: DataFrame, scorer: Scorer, output: str) -> DataFrame:
    """Write and return ``predictions`` for a table of raw or encoded accounts.

    Also writes prediction counts and distributions, evaluation tables if the accounts are labeled, and
    ``feature_importance`` if the model provides it.
    """
    prepared = prepare_table(table)
    classifier = scorer.classifier
    passthrough_columns = [name for name in prepared.columns if name not in FEATURES]
    predictions = write_table(
        scorer.score(prepared, passthrough_columns), f"{output}/predictions"
    )
    reports = build_distribution_tables(
        predictions.withColumn("model_kind", F.lit(classifier.kind)), ["model_kind"]
    )
    reports["prediction_counts"] = prediction_counts(predictions)
    if "label" in passthrough_columns:
        reports.update(build_evaluation_tables(predictions))
    if isinstance(classifier, Trees) and classifier.gain is not None:
        reports["feature_importance"] = classifier.importances(table.sparkSession)
    write_tables(reports, output)
    return predictions


def score_account_sample(
    accounts: DataFrame,
    scorer: Scorer,
    output: str,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Spot-check a model on a random sample of raw accounts, and write the sample's evaluation tables.

    Incomplete accounts can also be sampled; they are returned with a null label, score and prediction.
    """
    sample = materialize(exact_sample(normalize_columns(accounts), size, seed))
    encoded = encode(clean(sample, keep=["draw_no"]), keep=["draw_no", "label"])
    scored = sample.select("draw_no", "id").join(
        scorer.score(encoded, ["draw_no", "label"]), "draw_no", "left"
    )
    predictions = write_table(scored, f"{output}/predictions")
    evaluate_predictions(predictions, output)
    return predictions


def _write_predictions(
    predictions: DataFrame, lines: DataFrame, output: str
) -> DataFrame:
    tables = {"predictions": predictions, "rejected_uploads": rejected_uploads(lines)}
    return write_tables(tables, output)["predictions"]
