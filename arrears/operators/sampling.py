"""Train/test splits, cross-validation folds and exact-size samples that are independent of partitioning."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from arrears.functions.draws import random_bits
from arrears.functions.sql import any_of, literal, quoted
from arrears.operators.ordering import (
    over,
    shuffled_positions,
    sorted_positions,
    with_random_ranges,
)
from arrears.sources.tables import create_small_df

TEST_SHARE = 0.2
SPLIT_SEED = 12345
SAMPLE_SEED = 42


def holdout_quotas(
    label_counts: Mapping[int, int], test_share: float = TEST_SHARE
) -> dict[int, int]:
    """Allocate ceil(test_share * total rows) test rows across the labels using the largest remainder method."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    total_rows = sum(label_counts.values())
    test_size = math.ceil(Fraction(str(test_share)) * total_rows)
    quotas = {
        label: test_size * count // total_rows for label, count in label_counts.items()
    }
    labels_by_remainder = sorted(
        label_counts,
        key=lambda label: (-(test_size * label_counts[label] % total_rows), label),
    )
    for label in labels_by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split_name``: 'test' for an exact random quota of each label, 'train' for the rest.

    Each label's cutoff is its last test row in a seeded random order. It is found by counting the ids per range
    of that order and sorting only the range in which the quota is reached. Rows are then compared with the cutoff
    without a shuffle.
    """
    return split_with_balance(df, test_share, seed)[0]


def split_with_balance(
    df: DataFrame, test_share: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``stratified_split`` and its ``class_balance``, derived from the quotas without another pass."""
    keys_df = with_random_ranges(df.select("id", "label"), "id", seed)
    range_counts = keys_df.groupBy("label", "range_no").count().collect()
    label_counts = _count_by_label(range_counts)
    quotas = holdout_quotas(label_counts, test_share)
    random_key = random_bits(seed, "id")
    test_conditions = [
        f"(label = {cutoff.label} AND ({random_key} < {cutoff.draw} OR {random_key} = {cutoff.draw} AND id <= {literal(cutoff.id)}))"
        for cutoff in _find_test_cutoffs(keys_df, range_counts, quotas)
    ]
    other_cols = (quoted(name) for name in df.columns if name != "id")
    splits_df = df.selectExpr(
        "id",
        f"IF({any_of(test_conditions)}, 'test', 'train') AS split_name",
        *other_cols,
    )
    counts_by_split = {"train": label_counts - Counter(quotas), "test": quotas}
    balance_rows = [
        (name, label, n)
        for name, counts in counts_by_split.items()
        for label, n in counts.items()
        if n
    ]
    schema = f"split_name string, label {dict(df.dtypes)['label']}, n bigint"
    return splits_df, _with_shares(
        create_small_df(df.sparkSession, balance_rows, schema)
    )


def class_balance(splits_df: DataFrame) -> DataFrame:
    """Return the size of each split and the count and share of each label in it."""
    return _with_shares(
        splits_df.groupBy("split_name", "label").agg(F.count("*").alias("n"))
    )


def stratified_folds(df: DataFrame, fold_counts: Sequence[int]) -> DataFrame:
    """Add a zero-based ``fold_k`` column for each k in ``fold_counts``.

    Each label's rows are divided into k contiguous folds whose sizes differ by at most 1. Numeric ids are sorted
    in ascending order. String ids have no natural order, so they are shuffled with a fixed seed.
    """
    if dict(df.dtypes)["id"] == "string":
        indexed_df = shuffled_positions(df, ["label"], "id", seed=0)
    else:
        indexed_df = sorted_positions(df, ["label"], "id")
    fold_exprs = (
        f"int(position * {num_folds} DIV group_size) AS fold_{num_folds}"
        for num_folds in fold_counts
    )
    return indexed_df.selectExpr(*map(quoted, df.columns), *fold_exprs)


def exact_sample(df: DataFrame, size: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """Sample exactly ``size`` random rows (or all rows if there are fewer), numbered from 1 in ``draw_no``.

    Each task keeps only its top ``size`` rows by random key, which avoids a global sort.
    """
    random_key = random_bits(seed, "id")
    sample_df = df.orderBy(F.expr(random_key), "id").limit(size)
    return sample_df.selectExpr(
        f"row_number() {over([], f'{random_key}, id')} AS draw_no", "*"
    )


def _with_shares(counts_df: DataFrame) -> DataFrame:
    with_totals_df = counts_df.selectExpr(
        "*", f"sum(n) {over(['split_name'])} AS split_rows"
    )
    return with_totals_df.selectExpr("*", "n / split_rows AS share")


def _count_by_label(range_counts: Sequence[Row]) -> Counter[int]:
    label_counts: Counter[int] = Counter()
    for label, _, row_count in range_counts:
        label_counts[label] += row_count
    if None in label_counts:
        raise ValueError(f"{label_counts[None]} rows have no label to stratify by")
    return label_counts


def _find_test_cutoffs(
    keys_df: DataFrame, range_counts: Sequence[Row], quotas: Mapping[int, int]
) -> list[Row]:
    """Return the label, random key (``draw``) and id of the last row within each label's test quota."""
    remaining_quotas = dict(quotas)
    range_conditions = []
    cutoff_conditions = []
    for label, range_no, row_count in sorted(range_counts):
        if 0 < remaining_quotas[label] <= row_count:
            range_conditions.append(f"(label = {label} AND range_no = {range_no})")
            cutoff_conditions.append(
                f"(label = {label} AND place = {remaining_quotas[label]})"
            )
        remaining_quotas[label] -= row_count
    ranked_df = keys_df.filter(any_of(range_conditions)).selectExpr(
        "*", f"row_number() {over(['label'], 'draw, id')} AS place"
    )
    return ranked_df.filter(any_of(cutoff_conditions)).collect()
