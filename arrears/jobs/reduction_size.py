"""Cross-validate the number of principal components or selected features for naive Bayes."""

import itertools
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix, to_vectors
from arrears.jobs.training import fit_untuned, save_and_evaluate
from arrears.models.bayes import fit_bayes_to_subsets
from arrears.models.reductions import Reduction
from arrears.models.tuning import Candidate, Search
from arrears.operators.components import fit_components
from arrears.operators.curves import curve_areas, threshold_counts
from arrears.operators.rows import with_vector
from arrears.operators.sampling import stratified_folds
from arrears.operators.selection import ESTIMATORS, select_features
from arrears.session import run_concurrently
from arrears.sources.splits import get_feature_columns, get_train_rows
from arrears.sources.workspace import materialize

CANDIDATE_SIZES = (5, 10, 15, 20)
NUM_FOLDS = 5

_CANDIDATE_FOLD_KEYS = ["candidate_no", "fold"]


def tune_reduction_size(
    splits: DataFrame,
    output: str,
    sizes: Sequence[int] = CANDIDATE_SIZES,
    estimator: str = "bins",
) -> DataFrame:
    """Compare PCA and mRMR at each size by mean validation AUC, train the best model and return ``candidates``.

    Reductions are fitted per fold to avoid leaking validation data. Ties prefer the smaller size, then PCA.
    The output layout matches ``train_model``. Every fold must contain both labels.
    """
    spark = splits.sparkSession
    train = get_train_rows(splits)
    features = get_feature_columns(splits)
    combinations = itertools.product(sorted(sizes), ("pca", "mrmr"))
    candidates = [
        {"dataset": dataset, "n_features": size} for size, dataset in combinations
    ]
    folds_df = materialize(stratified_folds(train, [NUM_FOLDS]))
    fold_col = F.col(f"fold_{NUM_FOLDS}")
    if folds_df.select(fold_col, "label").distinct().count() < 2 * NUM_FOLDS:
        raise ValueError(f"An AUC needs both labels in each of the {NUM_FOLDS} folds")

    def score_fold(fold: int) -> DataFrame:
        train_df = folds_df.filter(fold_col != fold)
        validation_df = folds_df.filter(fold_col == fold)
        return _scores(
            train_df, validation_df, features, candidates, estimator
        ).withColumn("fold", F.lit(fold))

    scored = reduce(
        DataFrame.union, run_concurrently(spark, score_fold, range(NUM_FOLDS))
    )
    auc_rows = sorted(
        curve_areas(
            threshold_counts(scored, _CANDIDATE_FOLD_KEYS), _CANDIDATE_FOLD_KEYS
        )
        .select(*_CANDIDATE_FOLD_KEYS, "roc_auc")
        .collect()
    )
    search = Search(
        candidates,
        "auc",
        np.reshape([row.roc_auc for row in auc_rows], (len(candidates), NUM_FOLDS)),
    )

    dataset, size = search.best.values()
    scorer = fit_untuned(
        train, "bayes", Reduction(dataset, size, size, estimator).fit(train)
    )
    candidates_df = search.candidate_table(spark)
    reports = {
        "candidates": candidates_df,
        "winner": candidates_df.filter("is_best"),
        "fold_scores": search.fold_table(spark),
    }
    save_and_evaluate(scorer, splits, output, reports)
    return candidates_df


def _scores(
    train_df: DataFrame,
    validation_df: DataFrame,
    features: list[str],
    candidates: Sequence[Candidate],
    estimator: str,
) -> DataFrame:
    """Return (label, candidate_no, score) for each validation row and candidate.

    Each candidate uses a subset of one combined vector (the features followed by the top principal components),
    so all candidates are fitted in one pass and scored in another.
    """
    projection = fit_components(train_df, features).projection(
        max(candidate["n_features"] for candidate in candidates)
    )
    mutual_info = ESTIMATORS[estimator](train_df, features)

    def get_feature_indices(dataset: str, n_features: int) -> list[int]:
        if dataset == "pca":
            return [len(features) + i for i in range(len(projection.components))][
                :n_features
            ]
        return sorted(map(features.index, select_features(mutual_info, n_features)))

    def assemble_vectors(df: DataFrame) -> DataFrame:
        combined_vector = F.concat("vector", projection.project(F.col("vector")))
        return with_vector(df, features, ["label"]).withColumn(
            "vector", combined_vector
        )

    subsets = [get_feature_indices(**candidate) for candidate in candidates]
    models = fit_bayes_to_subsets(assemble_vectors(train_df), subsets)

    @F.arrow_udf("array<double>")
    def score_candidates(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return to_vectors(
            np.column_stack(
                [
                    model.probabilities(matrix[:, subset])
                    for model, subset in zip(models, subsets)
                ]
            )
        )

    return assemble_vectors(validation_df).select(
        "label",
        F.posexplode_outer(score_candidates("vector")).alias("candidate_no", "score"),
    )
