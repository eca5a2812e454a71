"""Mutual information, in nats, computed from contingency tables of discrete levels.

Booleans and integers are used as is. Doubles are binned into exact deciles: floor(10 * c / N), where c of
the N rows have a strictly smaller value.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix
from arrears.functions.sql import literal_array, zero_below
from arrears.operators.distributions import count_values, values_at
from arrears.operators.ordering import over, rank_features
from arrears.operators.rows import unpivot_features, with_feature_names, with_vector

BINS = 10
# Floating-point tolerance: smaller mutual information values are treated as zero, and closer values as ties.
EPSILON = 1e-12

_BATCHES_PER_COUNT = 10
_CONTINGENCY_COLUMNS = ["a", "b", "level_a", "level_b", "n"]

Pair = tuple[int, int]
# A dictionary-encoded column: its distinct levels, and each row's index into them in the smallest dtype that fits.
EncodedColumn = tuple[np.ndarray, np.ndarray]


def pairwise_mutual_info(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[Pair], n_bins: int = BINS
) -> DataFrame:
    """Return (a, b, mutual_info) for the given pairs of indices into ``columns``, which must have no missing values.

    Joint counts for all pairs are computed per partition with NumPy, because exploding each row into hundreds of
    pairs is ten times as expensive. Spark then sums the partial counts and derives the marginals.
    """
    bin_edges = _compute_bin_edges(df, columns, n_bins)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            _encode_columns(to_matrix(batch["vector"]), bin_edges)
            for batch in filter(len, batches)
        )
        for chunk in itertools.batched(encoded_batches, _BATCHES_PER_COUNT):
            yield _joint_counts(
                [_merge_encodings(encodings) for encodings in zip(*chunk)], pairs
            )

    joint_counts_df = (
        with_vector(df, columns, keep=[])
        .mapInArrow(
            count_partition, "a int, b int, level_a double, level_b double, n bigint"
        )
        .groupBy("a", "b", "level_a", "level_b")
        .agg(F.expr("double(sum(n)) AS n"))
    )
    marginals_df = joint_counts_df.selectExpr(
        "*", f"sum(n) {over(['a', 'b'])} AS total"
    ).selectExpr(
        "*",
        *(f"sum(n) {over(['a', 'b', f'level_{side}'])} AS n_{side}" for side in "ab"),
    )
    mutual_info_expr = zero_below(
        "sum(n / total * ln(n * total / (n_a * n_b)))", EPSILON
    )
    return marginals_df.groupBy("a", "b").agg(
        F.expr(f"{mutual_info_expr} AS mutual_info")
    )


def label_mutual_info(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's ``mutual_info`` with the label and the resulting ``rank_no``."""
    pairs = [(i, len(features)) for i in range(len(features))]
    mutual_info_df = pairwise_mutual_info(df, [*features, "label"], pairs).selectExpr(
        "a AS feature_no", "mutual_info"
    )
    return with_feature_names(
        rank_features(mutual_info_df, [], "mutual_info", EPSILON), features
    )


def feature_redundancy(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``mutual_info`` of each feature pair, with the earlier entry in ``features`` as ``feature_a``."""
    pairs_df = pairwise_mutual_info(
        df, features, list(itertools.combinations(range(len(features)), 2))
    )
    return pairs_df.selectExpr(
        *(f"{literal_array(features)}[{side}] AS feature_{side}" for side in "ab"),
        "mutual_info",
    )


def mutual_info_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the symmetric matrix of pairwise mutual information between columns."""
    pairs = list(itertools.combinations(range(len(columns)), 2))
    return to_symmetric_matrix(pairwise_mutual_info(df, columns, pairs), len(columns))


def to_symmetric_matrix(pairs_df: DataFrame, size: int) -> np.ndarray:
    """Collect (a, b, mutual_info) rows into a symmetric matrix."""
    matrix = np.zeros((size, size))
    for a, b, mutual_info in pairs_df.collect():
        matrix[a, b] = matrix[b, a] = mutual_info
    return matrix


def _compute_bin_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[int, np.ndarray]:
    """Return the quantile bin edges (exclusive lower bounds) of each floating-point column, keyed by column index.

    A value is in bin j or higher if at least ceil(j * N / n_bins) rows are smaller, so the edge is the value at that rank.
    """
    dtypes = dict(df.dtypes)
    float_cols = [name for name in columns if dtypes[name] in ("float", "double")]
    if not float_cols:
        return {}
    counts_df = count_values(unpivot_features(df, float_cols), ["feature_no"])
    positions = [
        f"({level} * size + {n_bins - 1}) DIV {n_bins} - 1"
        for level in range(1, n_bins)
    ]
    edge_rows = values_at(counts_df, ["feature_no"], positions).collect()
    return {
        columns.index(float_cols[row.feature_no]): np.array(row.found)
        for row in edge_rows
    }


def _encode_columns(
    matrix: np.ndarray, bin_edges: Mapping[int, np.ndarray]
) -> list[EncodedColumn]:
    columns = (
        np.searchsorted(bin_edges[i], column) if i in bin_edges else column
        for i, column in enumerate(matrix.T)
    )
    encodings = (np.unique(column, return_inverse=True) for column in columns)
    return [
        (levels, codes.astype(np.min_scalar_type(len(levels))))
        for levels, codes in encodings
    ]


def _merge_encodings(encodings: Sequence[EncodedColumn]) -> EncodedColumn:
    """Concatenate a column's per-batch encodings, remapping the codes to the union of their levels."""
    levels = np.unique(np.concatenate([batch_levels for batch_levels, _ in encodings]))
    dtype = np.min_scalar_type(len(levels))
    return levels, np.concatenate(
        [
            levels.searchsorted(batch_levels).astype(dtype).take(codes)
            for batch_levels, codes in encodings
        ]
    )


def _joint_counts(
    encoded_columns: Sequence[EncodedColumn], pairs: Sequence[Pair]
) -> pa.RecordBatch:
    """Return the non-zero cells of each pair's contingency table, given each column's (levels, codes)."""
    contingency_tables = []
    for a, b in pairs:
        (levels_a, codes_a), (levels_b, codes_b) = (
            encoded_columns[a],
            encoded_columns[b],
        )
        joint_codes = codes_a * np.intp(len(levels_b)) + codes_b
        if len(levels_a) * len(levels_b) <= len(joint_codes):
            counts = np.bincount(joint_codes)
            cells = np.flatnonzero(counts)
            counts = counts[counts > 0]
        else:
            cells, counts = np.unique(joint_codes, return_counts=True)
        pair_indices = np.full((len(cells), 2), (a, b), dtype=np.int32).T
        levels = np.array(
            [levels_a[cells // len(levels_b)], levels_b[cells % len(levels_b)]],
            dtype=float,
        )
        contingency_tables.append((*pair_indices, *levels, counts))
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*contingency_tables)],
        names=_CONTINGENCY_COLUMNS,
    )
