"""Jobs that build training datasets from raw data: original features, principal components and selected features."""

import logging
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from arrears.functions.sql import zero_below
from arrears.models.scorer import Preparation
from arrears.operators.cleaning import clean, normalize_columns
from arrears.operators.components import fit_components
from arrears.operators.distributions import count_values, describe
from arrears.operators.encoding import encode, restore_types, zero_fill
from arrears.operators.neighbors import APPROXIMATE, EXACT
from arrears.operators.oversampling import synthetic_rows, with_synthetic
from arrears.operators.rows import unpivot_features, with_feature_names
from arrears.operators.sampling import SPLIT_SEED, TEST_SHARE, split_with_balance
from arrears.operators.scaling import (
    apply_scaler,
    drop_constant,
    feature_extremes,
    fit_scaler,
    numeric_features,
    standardize,
)
from arrears.operators.selection import (
    ESTIMATORS,
    RANKED_FEATURES,
    SELECTED_FEATURES,
    binned_relevance,
    select_features,
    top_features,
)
from arrears.schema import CLEAN_COLUMNS
from arrears.session import run_concurrently
from arrears.sources.files import write_json
from arrears.sources.splits import (
    SPLIT_KEYS,
    WRITERS,
    get_feature_columns,
    read_splits,
    get_train_rows,
    write_splits,
)
from arrears.sources.stages import StageTracker
from arrears.sources.tables import require_columns, write_table

log = logging.getLogger(__name__)

DATASETS = ("original", "pca", "mrmr")


def clean_accounts(raw: DataFrame, output: str, file_format: str = "csv") -> DataFrame:
    """Write the complete, decoded accounts to ``cleaned`` and their number to ``cleaned.json``."""
    require_columns(normalize_columns(raw), CLEAN_COLUMNS)
    observation = Observation()
    cleaned_df = WRITERS[file_format](
        clean(raw).observe(observation, F.count("*").alias("rows_kept")),
        f"{output}/cleaned",
    )
    write_json(raw.sparkSession, f"{output}/cleaned.json", observation.get)
    log.info("Kept %d complete accounts", observation.get["rows_kept"])
    return cleaned_df


def build_training_split(
    raw: DataFrame,
    output: str,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
    file_format: str = "parquet",
) -> DataFrame:
    """Clean, encode and split the raw data, writing ``cleaned``, ``train``, ``test`` and a ``class_balance`` report."""
    return split_cleaned(
        clean_accounts(raw, output, file_format), output, test_share, seed, file_format
    )


def split_cleaned(
    cleaned: DataFrame,
    output: str,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
    file_format: str = "parquet",
) -> DataFrame:
    """Encode and split accounts that are already cleaned, such as merged exports. IDs must be unique."""
    encoded_df = encode(restore_types(cleaned))
    Preparation().save(cleaned.sparkSession, output)
    splits, balance_df = split_with_balance(encoded_df, test_share, seed)
    written_df = write_splits(splits, output, file_format)
    for row in write_table(balance_df, f"{output}/class_balance").collect():
        log.info(
            "%s has %d rows, %.1f%% with label %d",
            row.split_name,
            row.split_rows,
            100 * row.share,
            row.label,
        )
    return written_df


def drop_constant_features(
    splits: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Write both splits without the features that are constant in training, and return the ``extremes`` table."""
    extremes_df = write_table(
        feature_extremes(get_train_rows(splits), get_feature_columns(splits)),
        f"{output}/extremes",
    )
    write_splits(drop_constant(splits, extremes_df), output, file_format)
    return extremes_df


def build_pca_dataset(
    splits: DataFrame,
    output: str,
    components: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Fit PCA on the training set, write both projected splits, and save the projection for scoring."""
    projection = fit_components(
        get_train_rows(splits), get_feature_columns(splits)
    ).projection(components)
    Preparation.projecting(projection).save(splits.sparkSession, output)
    log.info("Kept %d principal components", len(projection.components))
    return write_splits(
        projection.transform(splits, keep=SPLIT_KEYS), output, file_format
    )


def build_mrmr_dataset(
    splits: DataFrame,
    output: str,
    features: int = SELECTED_FEATURES,
    estimator: str = "bins",
    file_format: str = "parquet",
) -> DataFrame:
    """Select features by mRMR on the training set, write both splits with them, and list them in ``selection.json``.

    ``estimator`` is the mutual information estimator, either 'bins' or 'neighbors'. Missing values are filled with 0,
    and features that are constant in training are never selected.
    """
    splits = zero_fill(splits, get_feature_columns(splits))
    mutual_info = ESTIMATORS[estimator](
        get_train_rows(splits), get_feature_columns(splits)
    )
    return _write_selected_features(
        splits,
        select_features(mutual_info, features),
        mutual_info.relevance,
        output,
        file_format,
    )


def build_relevance_dataset(
    splits: DataFrame,
    output: str,
    features: int = RANKED_FEATURES,
    file_format: str = "parquet",
) -> DataFrame:
    """Like ``build_mrmr_dataset``, but select by mutual information with the label only, ignoring redundancy."""
    splits = zero_fill(splits, get_feature_columns(splits))
    relevance = binned_relevance(get_train_rows(splits), get_feature_columns(splits))
    return _write_selected_features(
        splits, top_features(relevance, features), relevance, output, file_format
    )


def build_standardized_dataset(
    splits: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Standardize numeric features with training set statistics, write both splits, and save the scaler for scoring."""
    scaler = fit_scaler(get_train_rows(splits), get_feature_columns(splits))
    Preparation.projecting(scaler).save(splits.sparkSession, output)
    return write_splits(apply_scaler(splits, scaler), output, file_format)


def build_balanced_dataset(
    splits: DataFrame, output: str, approximate: bool = False
) -> DataFrame:
    """Write ``train`` oversampled with SMOTE and ``test`` unchanged, and return the ``synthetic`` rows."""
    smote_df = synthetic_rows(
        get_train_rows(splits),
        get_feature_columns(splits),
        APPROXIMATE if approximate else EXACT,
    )
    synthetic_df = write_table(smote_df, f"{output}/synthetic")
    write_splits(with_synthetic(splits, synthetic_df), output)
    return synthetic_df


def build_all_datasets(
    raw: DataFrame, output: str, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Write ``cleaned``, build ``original``, ``pca`` and ``mrmr`` from a single split, and return their sizes.

    Each stage reads the previous stage's stored output, so a restart skips completed stages and produces the
    same tables as an uninterrupted run.
    """
    spark = raw.sparkSession
    stages = StageTracker(raw, output)
    settings = {"test_share": test_share, "seed": seed}

    def build_original_dataset() -> None:
        split_cleaned(
            spark.read.parquet(f"{output}/cleaned"),
            f"{output}/original",
            test_share,
            seed,
        )

    def build_reduced_dataset(name: str) -> None:
        build = {"pca": build_pca_dataset, "mrmr": build_mrmr_dataset}[name]
        stages.run(
            name,
            lambda: build(read_splits(spark, f"{output}/original"), f"{output}/{name}"),
            settings,
        )

    def compute_sizes(name: str) -> DataFrame:
        splits = read_splits(spark, f"{output}/{name}")
        counts_df = splits.groupBy("split_name", "label").agg(
            F.count("*").alias("n_rows")
        )
        return counts_df.selectExpr(
            f"'{name}' AS dataset",
            "*",
            f"{len(get_feature_columns(splits))} AS n_features",
        )

    stages.run("cleaned", lambda: clean_accounts(raw, output, "parquet"))
    stages.run("original", build_original_dataset, settings)
    run_concurrently(spark, build_reduced_dataset, ["pca", "mrmr"])
    return reduce(
        DataFrame.unionByName, run_concurrently(spark, compute_sizes, DATASETS)
    )


def summarize_reloaded_splits(splits: DataFrame, output: str) -> DataFrame:
    """Round-trip both splits through CSV with their declared schema, standardize, and return summary statistics."""
    reloaded_df = write_splits(splits, output, "csv")
    numeric_cols = numeric_features(reloaded_df, get_feature_columns(reloaded_df))
    keys = ["split_name", "feature_no"]
    summary_df = describe(
        count_values(
            unpivot_features(
                standardize(reloaded_df, numeric_cols), numeric_cols, ["split_name"]
            ),
            keys,
        ),
        keys,
    )
    stat_exprs = (
        f"{zero_below(name, 1e-9)} AS {name}"
        for name, dtype in summary_df.dtypes
        if dtype == "double"
    )
    return with_feature_names(
        summary_df.selectExpr(*keys, "n", *stat_exprs), numeric_cols
    )


def _write_selected_features(
    splits: DataFrame,
    chosen: list[str],
    non_constant_cols: Collection[str],
    output: str,
    file_format: str,
) -> DataFrame:
    constant_cols = [
        name for name in get_feature_columns(splits) if name not in non_constant_cols
    ]
    write_json(
        splits.sparkSession,
        f"{output}/selection.json",
        {"chosen": chosen, "constant": constant_cols},
    )
    Preparation(tuple(chosen)).save(splits.sparkSession, output)
    log.info("Chose %s; dropped the constant features %s", chosen, constant_cols)
    return write_splits(
        splits.select("id", *chosen, "label", "split_name"), output, file_format
    )
