"""Command-line interface: ``python -m arrears JOB --input PATH --output PATH [options]``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import (
    datasets,
    evaluation,
    experiments,
    exploration,
    exports,
    reduction_size,
    scoring,
    training,
)
from arrears.models.grids import MODEL_KINDS, WIDE_GRIDS
from arrears.models.reductions import DATASET_KINDS, Reduction
from arrears.models.scorer import Preparation, Scorer
from arrears.models.tuning import Grid
from arrears.operators.encoding import restore_types
from arrears.operators.sampling import SAMPLE_SEED, SPLIT_SEED, TEST_SHARE
from arrears.operators.selection import ESTIMATORS, RANKED_FEATURES, SELECTED_FEATURES
from arrears.session import build_session
from arrears.sources import tables
from arrears.sources.csv_files import (
    read_csv_text,
    read_export_files,
    read_upload_files,
)
from arrears.sources.splits import WRITERS, read_splits
from arrears.streaming.bayes import track_bayes_model
from arrears.streaming.runner import read_stream
from arrears.streaming.scores import track_daily_metrics, track_latest_scores
from arrears.streaming.uploads import audit_upload_stream, score_upload_stream

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], DataFrame]


def _parse_grids(text: str) -> dict[str, Grid]:
    return WIDE_GRIDS if text == "wide" else json.loads(text)


_OPTIONS: dict[str, dict[str, Any]] = {
    "input": {"required": True, "help": "the location to read"},
    "output": {"required": True, "help": "the folder to write to"},
    "show": {
        "type": int,
        "default": 0,
        "metavar": "ROWS",
        "help": "print this many rows of the main result",
    },
    "input-format": {"choices": list(WRITERS), "default": "parquet"},
    "output-format": {"choices": list(WRITERS), "default": "parquet"},
    "cleaned": {"action": "store_true", "help": "the input is already cleaned"},
    "test-share": {"type": float, "default": TEST_SHARE},
    "split-seed": {"type": int, "default": SPLIT_SEED},
    "components": {
        "type": int,
        "help": "how many to keep; by default those that explain 80%% of the variance",
    },
    "features": {
        "type": int,
        "help": "how many to select; by default 15 with mRMR and 20 by relevance alone",
    },
    "sizes": {
        "type": int,
        "nargs": "+",
        "default": reduction_size.CANDIDATE_SIZES,
        "help": "the numbers of features to try",
    },
    "estimator": {
        "choices": list(ESTIMATORS),
        "default": "bins",
        "help": "how to estimate mutual information",
    },
    "approximate": {"action": "store_true", "help": "use approximate neighbours"},
    "batches": {"type": int, "default": exports.NUM_MERGE_BATCHES},
    "kind": {"choices": MODEL_KINDS, "required": True},
    "kinds": {"choices": MODEL_KINDS, "nargs": "+", "default": MODEL_KINDS},
    "dataset": {"choices": DATASET_KINDS, "default": "original"},
    "datasets": {"choices": DATASET_KINDS, "nargs": "+", "default": datasets.DATASETS},
    "smote": {
        "action": "store_true",
        "help": "oversample the rarer label of the fitting rows",
    },
    "grids": {
        "type": _parse_grids,
        "default": {},
        "help": """'wide', or JSON such as '{"knn": {"k": [5, 15]}}'""",
    },
    "model": {"required": True, "help": "the folder of a saved model"},
    "model-kind": {
        "choices": MODEL_KINDS,
        "help": "which model to load from a folder of bare tables",
    },
    "size": {"type": int, "default": scoring.SAMPLE_SIZE},
    "sample-seed": {"type": int, "default": SAMPLE_SEED},
    "runs": {
        "required": True,
        "help": "the Parquet table of the models behind the log",
    },
    "every": {
        "help": "keep running with a batch per interval, such as '1 minute'; by default catch up and stop"
    },
    "files-per-batch": {"type": int},
}
_STREAM_OPTIONS = ("every", "files-per-batch")
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *extra_options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand with the given extra options, using its docstring as the help text."""

    def register(job: Job) -> Job:
        _JOBS[name] = job, ("input", "output", *extra_options, "show")
        return job

    return register


@_register_job("clean", "input-format", "output-format")
def _clean(spark: SparkSession, options: Options) -> DataFrame:
    """Cast and decode a raw table and write the complete account records."""
    return datasets.clean_accounts(
        _table(spark, options), options.output, options.output_format
    )


@_register_job("clean-exports", "input-format")
def _clean_exports(spark: SparkSession, options: Options) -> DataFrame:
    """Clean spreadsheet exports and quarantine invalid lines."""
    return exports.clean_export_files(
        _table(spark, options, read_export_files), options.output
    )


@_register_job("merge-exports", "input-format", "batches")
def _merge_exports(spark: SparkSession, options: Options) -> DataFrame:
    """Upsert new spreadsheet exports into the stored account table."""
    return exports.merge_export_files(
        _table(spark, options, read_export_files), options.output, options.batches
    )


@_register_job("explore", "input-format")
def _explore(spark: SparkSession, options: Options) -> DataFrame:
    """Write all data profiling reports for a raw table."""
    return exploration.write_exploration_report(_table(spark, options), options.output)


@_register_job("explore-features", "input-format")
def _explore_features(spark: SparkSession, options: Options) -> DataFrame:
    """Write the PCA and feature selection reports for a raw table."""
    return exploration.write_feature_report(_table(spark, options), options.output)


@_register_job(
    "split", "input-format", "output-format", "cleaned", "test-share", "split-seed"
)
def _split(spark: SparkSession, options: Options) -> DataFrame:
    """Clean, encode and split a table into train and test sets."""
    split_fn = (
        datasets.split_cleaned if options.cleaned else datasets.build_training_split
    )
    return split_fn(
        _table(spark, options),
        options.output,
        options.test_share,
        options.split_seed,
        options.output_format,
    )


@_register_job("pca", "input-format", "output-format", "components")
def _pca(spark: SparkSession, options: Options) -> DataFrame:
    """Reduce a train/test set to its principal components."""
    splits = _read_unscaled_splits(spark, options)
    return datasets.build_pca_dataset(
        splits, options.output, options.components, options.output_format
    )


@_register_job("select", "input-format", "output-format", "features", "estimator")
def _select(spark: SparkSession, options: Options) -> DataFrame:
    """Reduce a train/test set to the features selected by mRMR."""
    splits = _read_unscaled_splits(spark, options)
    num_features = options.features or SELECTED_FEATURES
    return datasets.build_mrmr_dataset(
        splits, options.output, num_features, options.estimator, options.output_format
    )


@_register_job("select-relevant", "input-format", "output-format", "features")
def _select_relevant(spark: SparkSession, options: Options) -> DataFrame:
    """Reduce a train/test set to the features most relevant to the label."""
    splits = _read_unscaled_splits(spark, options)
    num_features = options.features or RANKED_FEATURES
    return datasets.build_relevance_dataset(
        splits, options.output, num_features, options.output_format
    )


@_register_job("standardize", "input-format", "output-format")
def _standardize(spark: SparkSession, options: Options) -> DataFrame:
    """Standardize the numeric features of a train/test set."""
    return datasets.build_standardized_dataset(
        _read_unscaled_splits(spark, options), options.output, options.output_format
    )


@_register_job("balance", "input-format", "approximate")
def _balance(spark: SparkSession, options: Options) -> DataFrame:
    """Balance the training rows of a train/test set with SMOTE."""
    if preparation := Preparation.load(spark, options.input):
        preparation.save(spark, options.output)
    return datasets.build_balanced_dataset(
        _read_splits(spark, options), options.output, options.approximate
    )


@_register_job("datasets", "input-format", "test-share", "split-seed")
def _datasets(spark: SparkSession, options: Options) -> DataFrame:
    """Build the cleaned table and all three training sets, skipping completed stages on restart."""
    return datasets.build_all_datasets(
        _table(spark, options), options.output, options.test_share, options.split_seed
    )


@_register_job(
    "train",
    "input-format",
    "kind",
    "dataset",
    "components",
    "features",
    "estimator",
    "smote",
    "grids",
)
def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Tune, save and evaluate one classifier on a train/test set."""
    splits = _read_splits(spark, options)
    grid = options.grids.get(options.kind)
    reduction = Reduction(
        options.dataset, options.components, options.features, options.estimator
    )
    preparation = Preparation.load(spark, options.input)
    return training.train_model(
        splits,
        options.output,
        options.kind,
        reduction,
        options.smote,
        grid,
        preparation,
    )


@_register_job("tune-size", "input-format", "sizes", "estimator")
def _tune_reduction_size(spark: SparkSession, options: Options) -> DataFrame:
    """Tune the number of components or selected features for naive Bayes and train with the best setting."""
    splits = _read_unscaled_splits(spark, options)
    return reduction_size.tune_reduction_size(
        splits, options.output, options.sizes, options.estimator
    )


@_register_job("experiments", "input-format", "kinds", "datasets", "grids")
def _experiments(spark: SparkSession, options: Options) -> DataFrame:
    """Compare classifiers across datasets, skipping completed runs on restart."""
    splits = _read_splits(spark, options)
    return experiments.experiment_matrix(
        splits, options.output, options.kinds, options.datasets, options.grids
    )


@_register_job("score", "input-format", "model", "model-kind")
def _score(spark: SparkSession, options: Options) -> DataFrame:
    """Score a table of raw or encoded accounts and evaluate the predictions if labels are present."""
    return scoring.score_table(
        _table(spark, options), _load_scorer(spark, options), options.output
    )


@_register_job("score-uploads", "input-format", "model", "model-kind")
def _score_uploads(spark: SparkSession, options: Options) -> DataFrame:
    """Score uploaded files, each with its own header."""
    lines = _table(spark, options, read_upload_files)
    if "file_name" in lines.columns:
        tables.write_table(
            lines.select("upload_id", "file_name").distinct(),
            f"{options.output}/uploads",
        )
    return scoring.score_uploads(lines, _load_scorer(spark, options), options.output)


@_register_job(
    "spot-check", "input-format", "model", "model-kind", "size", "sample-seed"
)
def _spot_check(spark: SparkSession, options: Options) -> DataFrame:
    """Score and evaluate a random sample of a raw table."""
    raw_df = _table(spark, options)
    scorer = _load_scorer(spark, options)
    return scoring.score_account_sample(
        raw_df, scorer, options.output, options.size, options.sample_seed
    )


@_register_job("evaluate", "runs")
def _evaluate(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate every model in a prediction log."""
    return evaluation.evaluate_runs(
        spark.read.parquet(options.input),
        spark.read.parquet(options.runs),
        options.output,
    )


@_register_job("stream-scores", "model", "model-kind", *_STREAM_OPTIONS)
def _stream_scores(spark: SparkSession, options: Options) -> DataFrame:
    """Score uploaded lines as they arrive."""
    lines = _read_input_stream(spark, options, tables.UPLOAD_LINES_SCHEMA)
    return score_upload_stream(
        lines, _load_scorer(spark, options), options.output, options.every
    )


@_register_job("stream-audit", *_STREAM_OPTIONS)
def _stream_audit(spark: SparkSession, options: Options) -> DataFrame:
    """Quarantine and count invalid uploaded lines as they arrive."""
    return audit_upload_stream(
        _read_input_stream(spark, options, tables.UPLOAD_LINES_SCHEMA),
        options.output,
        options.every,
    )


@_register_job("stream-latest", *_STREAM_OPTIONS)
def _stream_latest_predictions(spark: SparkSession, options: Options) -> DataFrame:
    """Maintain the latest prediction for each account and model."""
    return track_latest_scores(
        _read_input_stream(spark, options, tables.MODEL_SCORES_SCHEMA),
        options.output,
        options.every,
    )


@_register_job("stream-metrics", *_STREAM_OPTIONS)
def _stream_metrics(spark: SparkSession, options: Options) -> DataFrame:
    """Maintain daily metrics for each model."""
    return track_daily_metrics(
        _read_input_stream(spark, options, tables.MODEL_SCORES_SCHEMA),
        options.output,
        options.every,
    )


@_register_job("stream-bayes", *_STREAM_OPTIONS)
def _stream_train_naive_bayes(spark: SparkSession, options: Options) -> DataFrame:
    """Incrementally update a naive Bayes model as training rows arrive."""
    return track_bayes_model(
        _read_input_stream(spark, options, tables.FEATURE_SPLITS_SCHEMA),
        options.output,
        options.every,
    )


def parse_options(argv: Sequence[str] | None = None) -> Options:
    parser = argparse.ArgumentParser(
        prog="arrears", description="Card-account default modelling on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, option_names) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for option in option_names:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("arrears").setLevel(logging.INFO)
    result = options.job(build_session(), options)
    if options.show:
        result.show(options.show, truncate=False)


def _table(
    spark: SparkSession,
    options: Options,
    csv_reader: Callable[[SparkSession, str], DataFrame] = read_csv_text,
) -> DataFrame:
    return (
        csv_reader(spark, options.input)
        if options.input_format == "csv"
        else spark.read.parquet(options.input)
    )


def _read_splits(spark: SparkSession, options: Options) -> DataFrame:
    splits = read_splits(spark, options.input, options.input_format)
    # Scaled payment delays are no longer integers, so only the other columns are cast back to their original types.
    return restore_types(splits, keep_doubles=_is_scaled(spark, options))


def _read_unscaled_splits(spark: SparkSession, options: Options) -> DataFrame:
    if _is_scaled(spark, options):
        raise ValueError(
            f"{options.input} is already scaled or projected; start from the original features"
        )
    return _read_splits(spark, options)


def _is_scaled(spark: SparkSession, options: Options) -> bool:
    preparation = Preparation.load(spark, options.input)
    return bool(preparation and preparation.projection)


def _read_input_stream(spark: SparkSession, options: Options, schema: str) -> DataFrame:
    return read_stream(spark, options.input, schema, options.files_per_batch)


def _load_scorer(spark: SparkSession, options: Options) -> Scorer:
    return Scorer.load(spark, options.model, options.model_kind)
