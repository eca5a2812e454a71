"""Cross-validation folds for hyperparameter tuning, and the grid search results."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix, to_vectors
from arrears.functions.sql import literal_array
from arrears.operators.distributions import count_values, values_at
from arrears.operators.metrics import metric_columns
from arrears.operators.oversampling import synthetic_vectors
from arrears.operators.rows import unpivot_vectors
from arrears.operators.sampling import stratified_folds
from arrears.session import memoize
from arrears.sources.workspace import materialize

Grid = Mapping[str, Sequence[Any]]
Candidate = dict[str, Any]

QUANTILES = 64

# Mean scores within this tolerance are treated as tied, and the earlier candidate is selected.
_TIE = 1e-12
_GAPS = 2_048
_LEAST_ROWS_PER_GAP = 16


def expand_grid(grid: Grid) -> list[Candidate]:
    """Return the Cartesian product of a parameter grid, with earlier parameters varying slowest."""
    return [dict(zip(grid, values)) for values in itertools.product(*grid.values())]


@dataclass(frozen=True)
class Folds:
    """Training data split into ``count`` stratified folds.

    Training set f contains every fold except f. Training set ``count`` contains all rows and is used for the
    final model. Original rows are stored once. Each training set has its own synthetic rows, which prevents
    leakage into its validation fold. ``quantiles`` returns the ``feature_quantiles`` of the original rows.
    Distances between vectors are treated as equal if they are within the relative ``tolerance`` of each other.
    """

    features: tuple[str, ...]
    count: int
    rows: DataFrame
    quantiles: Callable[[], np.ndarray]
    tolerance: float = 0.0
    synthetic: DataFrame | None = None

    @property
    def full_set(self) -> int:
        return self.count

    def held_out(self) -> DataFrame:
        """Return the validation rows: each original row with the ``set_no`` of the training set that excludes it."""
        return self.rows.selectExpr("fold AS set_no", "id", "label", "vector")

    def fitting(self, set_nos: Sequence[int]) -> DataFrame:
        """Return the rows of the given training sets as (set_no, id, label, vector)."""
        return self.members(set_nos).selectExpr(
            "explode(subsets) AS set_no", "id", "label", "vector"
        )

    def members(self, set_nos: Sequence[int]) -> DataFrame:
        """Return each training row once as (subsets, id, label, vector). ``subsets`` lists the sets containing it."""
        subsets_col = F.array_remove(F.array(*map(F.lit, set_nos)), F.col("fold"))
        original_df = self.rows.select(
            subsets_col.alias("subsets"), "id", "label", "vector"
        )
        if self.synthetic is None:
            return original_df
        synthetic_df = self.synthetic.filter(F.col("set_no").isin(list(set_nos)))
        return original_df.unionByName(
            synthetic_df.selectExpr("array(set_no) AS subsets", "id", "label", "vector")
        )


def make_folds(
    rows: DataFrame,
    feature_types: Mapping[str, str],
    counts: Sequence[int],
    smote: bool = False,
    tolerance: float = 0.0,
) -> dict[int, Folds]:
    """Split (id, label, vector) rows into stratified folds for each fold count in ``counts``.

    ``feature_types`` maps each feature in the vector to its data type. The rows are ranked and materialized
    once, and the training sets for all fold counts are oversampled together.
    """
    folds_df = materialize(stratified_folds(rows, counts))
    quantiles = memoize(lambda: feature_quantiles(folds_df))
    views = {
        count: folds_df.selectExpr("id", "label", "vector", f"fold_{count} AS fold")
        for count in counts
    }
    folds_by_count = {
        count: Folds(tuple(feature_types), count, view, quantiles, tolerance)
        for count, view in views.items()
    }
    if not smote:
        return folds_by_count

    *offsets, full_set = itertools.accumulate(counts, initial=0)
    excluded_sets = ", ".join(
        f"{offset} + fold_{count}" for offset, count in zip(offsets, counts)
    )
    subsets_expr = f"array_except({literal_array(range(full_set + 1))}, array({excluded_sets})) AS subsets"
    synthetic_df = materialize(
        _generate_synthetic_rows(
            folds_df.selectExpr(subsets_expr, "id", "label", "vector"), feature_types
        )
    )
    for offset, count in zip(offsets, counts):
        fold_synthetic_df = synthetic_df.filter(
            f"set_no - {offset} BETWEEN 0 AND {count - 1} OR set_no = {full_set}"
        )
        fold_synthetic_df = fold_synthetic_df.withColumn(
            "set_no", F.expr(f"least(set_no - {offset}, {count})")
        )
        folds_by_count[count] = replace(
            folds_by_count[count], synthetic=fold_synthetic_df
        )
    return folds_by_count


def feature_quantiles(rows: DataFrame) -> np.ndarray:
    """Compute exact, evenly spaced quantiles of each feature in ``vector``, including the minimum and maximum."""
    value_counts = count_values(
        unpivot_vectors(_coarsen_vectors(rows.select("vector")), []), ["feature_no"]
    )
    positions = [
        f"{step} * (size - 1) DIV {QUANTILES}" for step in range(QUANTILES + 1)
    ]
    return np.array(
        [
            row.found
            for row in sorted(
                values_at(value_counts, ["feature_no"], positions).collect()
            )
        ],
        float,
    )


def balanced(rows: DataFrame, feature_types: Mapping[str, str]) -> DataFrame:
    """Oversample (id, label, vector) rows by adding synthetic rows until both classes are the same size."""
    return rows.unionByName(
        _generate_synthetic_rows(
            rows.withColumn("subsets", F.array(F.lit(0))), feature_types
        ).drop("set_no")
    )


@dataclass(frozen=True)
class Search:
    """Grid search results. ``scores`` holds the validation ``measure`` by candidate (rows) and fold (columns)."""

    candidates: Sequence[Candidate]
    measure: str
    scores: np.ndarray

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        candidates: Sequence[Candidate],
        num_folds: int,
        measure: str,
    ) -> "Search":
        """Build results from confusion matrix counts per ``candidate_no`` and ``set_no``. An empty fold scores 0."""
        scores = np.zeros((len(candidates), num_folds))
        for candidate_no, fold, score in counts.selectExpr(
            "candidate_no", "set_no", *metric_columns(measure)
        ).collect():
            scores[candidate_no, fold] = score
        return cls(candidates, measure, scores)

    @property
    def best_no(self) -> int:
        mean_scores = self.scores.mean(axis=1)
        return int(np.argmax(mean_scores >= mean_scores.max() - _TIE))

    @property
    def best(self) -> Candidate:
        return self.candidates[self.best_no]

    def candidate_table(self, spark: SparkSession) -> DataFrame:
        """Return each candidate's parameters, its mean score across folds and an ``is_best`` flag."""
        best_no = self.best_no
        rows = [
            {
                **candidate,
                f"mean_{self.measure}": scores.mean(),
                "is_best": candidate_no == best_no,
            }
            for candidate_no, (candidate, scores) in enumerate(
                zip(self.candidates, self.scores)
            )
        ]
        return _parameter_table(spark, rows)

    def fold_table(self, spark: SparkSession) -> DataFrame:
        """Return each candidate's score on each fold."""
        rows = [
            {**candidate, "fold": fold, self.measure: score}
            for candidate, scores in zip(self.candidates, self.scores)
            for fold, score in enumerate(scores)
        ]
        return _parameter_table(spark, rows)

    def validation_curve(self, spark: SparkSession, parameter: str) -> DataFrame:
        """Return the mean score for each value of ``parameter``, averaged over the other parameters."""
        mean_col = f"mean_{self.measure}"
        return (
            self.candidate_table(spark)
            .groupBy(parameter)
            .agg(F.avg(mean_col).alias(mean_col))
        )


def _coarsen_vectors(rows: DataFrame) -> DataFrame:
    """Reduce feature cardinality while preserving quantiles, so fewer distinct values are shuffled and sorted.

    Each feature is binned using edges taken from a sample. Values in a bin that contains no quantile are
    rounded up to the bin's upper edge.
    """
    num_rows = rows.count()
    if num_rows <= _LEAST_ROWS_PER_GAP * _GAPS:
        return rows
    sample = to_matrix(rows.sample(_GAPS / num_rows, seed=0).toArrow()["vector"])
    bin_edges = np.sort(np.pad(sample.T, ((0, 0), (0, 1)), constant_values=np.nan))

    def assign_bins(vectors: pa.Array) -> np.ndarray:
        feature_bins = [
            edges.searchsorted(values)
            for edges, values in zip(bin_edges, to_matrix(vectors).T)
        ]
        return (
            np.transpose(feature_bins) + np.arange(len(bin_edges)) * bin_edges.shape[1]
        )

    def compute_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bin_counts = np.zeros(bin_edges.size, np.int64)
        for batch in filter(len, batches):
            bin_counts += np.bincount(
                assign_bins(batch["vector"]).ravel(), minlength=bin_edges.size
            )
        yield pa.record_batch(
            {"gap": np.flatnonzero(bin_counts), "n": bin_counts[bin_counts > 0]}
        )

    histogram = (
        rows.mapInArrow(compute_histogram, "gap bigint, n bigint")
        .groupBy("gap")
        .sum("n")
        .toArrow()
        .sort_by("gap")
    )
    bin_ids, bin_counts = (column.to_numpy() for column in histogram.columns)
    positions = (
        num_rows * np.arange(len(bin_edges))[:, None]
        + np.arange(QUANTILES + 1) * (num_rows - 1) // QUANTILES
    )
    contains_quantile = np.isin(
        np.arange(bin_edges.size),
        bin_ids[bin_counts.cumsum().searchsorted(positions, "right")],
    )

    @F.arrow_udf("array<double>")
    def round_to_bin_edges(vectors: pa.Array) -> pa.Array:
        value_bins = assign_bins(vectors)
        return to_vectors(
            np.where(
                contains_quantile[value_bins],
                to_matrix(vectors),
                bin_edges.ravel()[value_bins],
            )
        )

    return rows.select(round_to_bin_edges("vector").alias("vector"))


def _generate_synthetic_rows(
    sets: DataFrame, feature_types: Mapping[str, str]
) -> DataFrame:
    synthetic_df = synthetic_vectors(sets, list(feature_types.values()))
    return synthetic_df.selectExpr(
        "set_no",
        f"CAST(-synthetic_no AS {dict(sets.dtypes)['id']}) AS id",
        "label",
        "vector",
    )


def _parameter_table(spark: SparkSession, rows: list[dict[str, Any]]) -> DataFrame:
    table = pa.Table.from_pylist(rows)
    downcast_schema = pa.schema(
        field.with_type(pa.int32()) if field.type == pa.int64() else field
        for field in table.schema
    )
    return spark.createDataFrame(table.cast(downcast_schema)).coalesce(1)
