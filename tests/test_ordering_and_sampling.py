"""Tests that running totals, splits, folds and samples are exact and independent of partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.operators import ordering, sampling
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(5003).selectExpr("id * 7 AS id", "int(id % 9 < 2) AS label")


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_running_totals_match_window_functions(spark, direction):
    df = spark.range(2000).selectExpr(
        "nullif(id % 7 DIV 3, 2) AS key", "sin(id) * id AS value", "id % 5 AS n"
    )
    bucketed_df = ordering.with_ranges(df, "value")
    window = f"OVER (PARTITION BY key ORDER BY value {direction})"
    expected_df = df.selectExpr(
        "*",
        f"sum(n) {window} AS n_running",
        "sum(n) OVER (PARTITION BY key) AS n_total",
        f"lead(n) {window} AS n_next",
    )
    assert_same_rows(
        ordering.running_totals(
            bucketed_df, ["key"], ["value"], ["n"], direction == "DESC"
        ),
        expected_df,
    )


def test_range_buckets_stay_balanced_on_skewed_values(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "IF(id < 100, id * 1e9, 1 + id * 1e-15) AS value"
    )
    bucket_sizes = [
        row[1]
        for row in ordering.with_ranges(skewed_df, "value")
        .groupBy("range_no")
        .count()
        .collect()
    ]
    assert max(bucket_sizes) < 20_000 / 16


def test_ids_beyond_double_precision_sort_correctly(spark):
    ids_df = (
        spark.range(3000)
        .selectExpr("id AS expected", f"{2**62} + id AS id")
        .repartition(5)
    )
    assert (
        ordering.sorted_positions(ids_df, [], "id")
        .filter("position != expected")
        .count()
        == 0
    )


def test_rank_ties_within_tolerance_are_broken_by_feature_order(spark):
    scores_df = spark.createDataFrame(
        [(0, 0.5), (1, 0.7), (2, 0.7 + 1e-12), (3, 0.9)], "feature_no int, x double"
    )
    assert collect_sorted_rows(
        ordering.rank_features(scores_df, [], "x", 1e-9).drop("x")
    ) == [(0, 4), (1, 2), (2, 3), (3, 1)]


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ({0: 80, 1: 21}, 0.2, {0: 17, 1: 4}),
        ({1: 7, 0: 7}, 0.2, {0: 2, 1: 1}),
        ({0: 10, 1: 5}, 0.2, {0: 2, 1: 1}),
        ({0: 1, 1: 2}, 0.2, {0: 0, 1: 1}),
        ({0: 100}, 0.07, {0: 7}),
        ({}, 0.2, {}),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(sizes, share, quotas):
    assert sampling.holdout_quotas(sizes, share) == quotas


def test_stratified_split_has_exact_sizes_and_avoids_shuffle(labelled):
    split_df = sampling.stratified_split(labelled)
    quotas = sampling.holdout_quotas(dict(labelled.groupBy("label").count().collect()))
    assert (
        dict(split_df.filter("split_name = 'test'").groupBy("label").count().collect())
        == quotas
    )
    assert "Exchange" not in get_executed_plan(split_df)


def test_stratified_split_depends_only_on_seed(labelled):
    split_rows = collect_sorted_rows(sampling.stratified_split(labelled))
    assert (
        collect_sorted_rows(
            sampling.stratified_split(
                labelled.repartition(3).sortWithinPartitions(F.desc("id"))
            )
        )
        == split_rows
    )
    assert (
        collect_sorted_rows(sampling.stratified_split(labelled, seed=1)) != split_rows
    )
    assert (
        abs(
            np.corrcoef(
                np.arange(len(split_rows)),
                [split_name == "test" for _, split_name, _ in split_rows],
            )[0, 1]
        )
        < 0.05
    )


def test_stratified_split_raises_on_null_labels(spark):
    with pytest.raises(ValueError, match="2 rows have no label"):
        sampling.stratified_split(
            spark.range(6).selectExpr("id", "nullif(int(id % 3), 2) AS label")
        )


def test_stratified_folds_are_balanced_for_string_ids(labelled):
    folds_df = sampling.stratified_folds(
        labelled.withColumn("id", F.expr("concat('a', id)")), [10]
    )
    counts_by_label = folds_df.groupBy("label", "fold_10").count().groupBy("label")
    fold_stats_df = counts_by_label.agg(F.count("*"), F.expr("max(count) - min(count)"))
    assert collect_sorted_rows(fold_stats_df) == [(0, 10, 1), (1, 10, 1)]


def test_sample_has_exact_size_and_is_deterministic_and_unbiased(labelled):
    sample_rows = collect_sorted_rows(sampling.exact_sample(labelled, 200))
    assert [draw_no for draw_no, *_ in sample_rows] == list(range(1, 201))
    assert (
        collect_sorted_rows(sampling.exact_sample(labelled.repartition(3), 200))
        == sample_rows
    )
    assert np.mean([account_id for _, account_id, _ in sample_rows]) == pytest.approx(
        7 * 2501, rel=0.15
    )
    assert sampling.exact_sample(labelled.filter("id < 21"), 200).count() == 3
