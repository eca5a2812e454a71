"""Train a classifier: preprocess features, tune, refit, save, and evaluate on the test set."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs.evaluation import build_evaluation_tables
from arrears.models.bayes import fit_bayes
from arrears.models.boosting import fit_boosting, tune_boosting
from arrears.models.ensemble import Trees
from arrears.models.forest import fit_forest, tune_forest
from arrears.models.grids import RECIPES
from arrears.models.knn import KnnClassifier, tune_neighbors
from arrears.models.reductions import Reduction
from arrears.models.scorer import Classifier, Preparation, Scorer
from arrears.models.tuning import Folds, Grid, Search, balanced, expand_grid, make_folds
from arrears.session import run_concurrently
from arrears.sources.splits import get_test_rows, get_train_rows
from arrears.sources.tables import write_table, write_tables


def fit_preprocessor(
    train: DataFrame, dataset: str | Reduction = "original"
) -> Preparation:
    """Fit a dimensionality reduction, given as a ``Reduction`` or by name to use its default sizes."""
    return (Reduction(dataset) if isinstance(dataset, str) else dataset).fit(train)


def fit_untuned(
    train: DataFrame,
    kind: str,
    preprocessor: Preparation | None = None,
    smote: bool = False,
) -> Scorer:
    """Fit a classifier with default hyperparameters. Without a preprocessor, all features are used unchanged."""
    preprocessor = preprocessor or fit_preprocessor(train)
    vectors_df = preprocessor.vectors(train)
    if smote:
        vectors_df = balanced(vectors_df, preprocessor.feature_types(train))
    if kind == "bayes":
        return Scorer(fit_bayes(vectors_df), preprocessor)
    if kind == "knn":
        return Scorer(
            KnnClassifier(vectors_df, tolerance=preprocessor.tolerance), preprocessor
        )
    if kind == "boosting":
        return Scorer(fit_boosting(vectors_df, preprocessor.features), preprocessor)
    return Scorer(fit_forest(vectors_df, preprocessor.features, kind), preprocessor)


def prepare_folds(
    train: DataFrame, num_folds: int, preprocessor: Preparation, smote: bool = False
) -> Folds:
    """Convert the training rows to feature vectors and split them into ``num_folds`` folds."""
    return prepare_fold_sets(train, [num_folds], preprocessor, smote)[num_folds]


def prepare_fold_sets(
    train: DataFrame, fold_counts: Sequence[int], preprocessor: Preparation, smote: bool
) -> dict[int, Folds]:
    """Like ``prepare_folds``, but for several fold counts at once."""
    feature_types = preprocessor.feature_types(train)
    return make_folds(
        preprocessor.vectors(train),
        feature_types,
        fold_counts,
        smote,
        preprocessor.tolerance,
    )


def tune(
    kind: str, datasets: Sequence[Folds], grid: Grid | None = None
) -> list[tuple[Classifier, Search]]:
    """For each dataset, return the best candidate refitted on all rows, along with the search results."""
    metric = RECIPES[kind].measure
    candidates = expand_grid(grid or RECIPES[kind].grid)
    if kind == "boosting":
        return tune_boosting(datasets, candidates, metric)
    if kind == "knn":
        spark = datasets[0].rows.sparkSession
        return run_concurrently(
            spark, lambda folds: tune_neighbors(folds, candidates, metric), datasets
        )
    return tune_forest(datasets, kind, candidates, metric)


def build_search_tables(
    spark: SparkSession, kind: str, search: Search
) -> dict[str, DataFrame]:
    """Return the report tables for a hyperparameter search, keyed by table name."""
    candidates = search.candidate_table(spark)
    curve_param = (
        RECIPES[kind].curve
        if RECIPES[kind].curve in search.best
        else next(iter(search.best))
    )
    return {
        "candidates": candidates,
        "winner": candidates.filter("is_best").drop("is_best"),
        "fold_scores": search.fold_table(spark),
        "validation_curve": search.validation_curve(spark, curve_param),
    }


def grid_search(
    splits: DataFrame, output: str, kind: str, grid: Grid | None = None
) -> DataFrame:
    """Tune on the original features, write the search tables, save the refitted ``model``, return the candidates."""
    spark = splits.sparkSession
    train = get_train_rows(splits)
    preprocessor = fit_preprocessor(train)
    [(classifier, search)] = tune(
        kind, [prepare_folds(train, RECIPES[kind].folds, preprocessor)], grid
    )
    Scorer(classifier, preprocessor).save(spark, f"{output}/model")
    return write_tables(build_search_tables(spark, kind, search), output)["candidates"]


def fit_and_score(splits: DataFrame, output: str, kind: str) -> DataFrame:
    """Fit on the original features with default hyperparameters, save the ``model`` and score the test set."""
    scorer = fit_untuned(get_train_rows(splits), kind)
    scorer.save(splits.sparkSession, f"{output}/model")
    return scorer.score(get_test_rows(splits))


def train_model(
    splits: DataFrame,
    output: str,
    kind: str,
    dataset: str | Reduction = "original",
    smote: bool = False,
    grid: Grid | None = None,
    made_by: Preparation | None = None,
) -> DataFrame:
    """Train a classifier end to end and return its test predictions.

    Writes the ``model``, its ``predictions``, the evaluation tables and, where applicable, the search tables,
    ``feature_importance`` and ``rules``. Predictions come from the reloaded model. Test rows are never used for
    fitting or tuning.

    If ``splits`` is already preprocessed, pass the preprocessor that produced it as ``made_by``. It is saved with
    the model so that the model can score accounts that have not been preprocessed.
    """
    spark = splits.sparkSession
    train = get_train_rows(splits)
    reports = {}
    preprocessor = saved_preprocessor = fit_preprocessor(train, dataset)
    if made_by and made_by.projection:
        if preprocessor.projection or preprocessor.inputs != made_by.features:
            raise ValueError(
                "A dataset that is already scaled or projected can't be reduced again"
            )
        saved_preprocessor = made_by
    if kind in RECIPES:
        folds = prepare_folds(train, RECIPES[kind].folds, preprocessor, smote)
        [(classifier, search)] = tune(
            kind, [replace(folds, tolerance=saved_preprocessor.tolerance)], grid
        )
        reports.update(build_search_tables(spark, kind, search))
    else:
        classifier = fit_untuned(train, kind, preprocessor, smote).classifier
    if isinstance(classifier, Trees):
        reports["feature_importance"] = classifier.importances(spark)
    if kind == "tree":
        reports["rules"] = classifier.rules(spark)
    return save_and_evaluate(
        Scorer(classifier, saved_preprocessor),
        splits,
        output,
        reports,
        is_prepared=saved_preprocessor is made_by,
    )


def save_and_evaluate(
    scorer: Scorer,
    splits: DataFrame,
    output: str,
    reports: Mapping[str, DataFrame],
    is_prepared: bool = False,
) -> DataFrame:
    """Save and reload the ``model``, then write its test ``predictions``, evaluation tables and the given reports."""
    scorer.save(splits.sparkSession, f"{output}/model")
    loaded_scorer = Scorer.load(splits.sparkSession, f"{output}/model")
    if is_prepared:
        loaded_scorer = Scorer(
            loaded_scorer.classifier, Preparation(loaded_scorer.preparation.features)
        )
    predictions = write_table(
        loaded_scorer.score(get_test_rows(splits)), f"{output}/predictions"
    )
    write_tables({**build_evaluation_tables(predictions), **reports}, output)
    return predictions
