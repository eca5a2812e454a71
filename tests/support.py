"""Table comparison helpers and NumPy reference implementations of the library's Spark computations."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from arrears.schema import FEATURES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-12
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats must match to nine digits; null is distinct from NaN."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            expected_values = expected[name].cast(pa.float64()).to_numpy()
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected_values,
                rtol=1e-9,
                atol=atol,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


def matrix_of(pdf: pd.DataFrame, features=FEATURES) -> np.ndarray:
    return pdf[list(features)].to_numpy(dtype=float)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def pairwise_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt(
            sum(
                (queries[:, [dim]] - candidates[:, dim]) ** 2
                for dim in range(candidates.shape[1])
            )
        )


def reference_pca(train: np.ndarray):
    """Return explained variance ratios, loadings, and a function projecting onto the components that explain 80%."""
    mean = train.mean(axis=0)
    std = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0), 1)
    _, singular_values, components = np.linalg.svd(
        (train - mean) / std, full_matrices=False
    )
    loadings = np.array(
        [row * np.sign(row[np.abs(row).round(9).argmax()]) for row in components]
    ).T
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    retained_loadings = loadings[:, : (variance_ratios.cumsum() < 0.8).sum() + 1]
    return (
        variance_ratios,
        loadings,
        lambda rows: (rows - mean) / std @ retained_loadings,
    )


def reference_bayes_scores(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    joint_log_likelihoods = []
    for class_rows in (train[labels == 0], train[labels == 1]):
        variance = class_rows.var(axis=0) + 1e-9 * train.var(axis=0).max()
        joint_log_likelihoods.append(
            np.log(len(class_rows))
            - (np.log(variance) + (test - class_rows.mean(axis=0)) ** 2 / variance).sum(
                axis=1
            )
            / 2
        )
    return np.exp(
        joint_log_likelihoods[1] - np.logaddexp(*joint_log_likelihoods)
    ).round(9)
